"""Hex text <-> bytes column functions.

Ids are stored as bytes and shown as lower-case hex without prefix. Text ids
arrive in many forms (``0x``/``0X``/``\\x`` prefixes, upper case, padding
spaces); ``normalize_hex`` folds them to one form before decoding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_hex(col: Column | str, prefix: bool = False) -> Column:
    """Bytes as lower-case hex text, optionally with a ``0x`` prefix."""
    text = F.lower(F.hex(_c(col)))
    if prefix:
        text = F.when(text.isNotNull(), F.concat(F.lit("0x"), text))
    return text


def normalize_hex(col: Column | str) -> Column:
    """Trim, drop one leading ``0x``, ``0X`` or ``\\x`` prefix, lower-case."""
    text = F.trim(_c(col))
    return F.lower(F.regexp_replace(text, r"^(0[xX]|\\[xX])", ""))


def is_hex_of(col: Column | str, n_bytes: int | None = None) -> Column:
    """True when normalized text is hex of exactly ``n_bytes`` bytes (any even
    length when ``n_bytes`` is None)."""
    text = normalize_hex(col)
    pattern = f"^[0-9a-f]{{{2 * n_bytes}}}\\z" if n_bytes else "^([0-9a-f]{2})*\\z"
    return F.coalesce(text.rlike(pattern), F.lit(False))


def from_hex(col: Column | str, n_bytes: int | None = None) -> Column:
    """Hex text to bytes; NULL for odd lengths, wrong widths or non-hex text."""
    text = normalize_hex(col)
    return F.when(is_hex_of(col, n_bytes), F.unhex(text))


def hex_bytes(value: str) -> bytes:
    """Python bytes from hex text in any accepted form."""
    text = value.strip().lower()
    for p in ("0x", "\\x"):
        if text.startswith(p):
            text = text[len(p):]
    return bytes.fromhex(text)
