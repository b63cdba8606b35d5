"""Column functions for hex ids, times and decoded log words."""

from swaplake.functions.hex import from_hex, hex_bytes, is_hex_of, normalize_hex, to_hex
from swaplake.functions.time import age_hours, block_date, lag_hours, run_stamp, ts_literal

__all__ = [
    "age_hours", "block_date", "from_hex", "hex_bytes", "is_hex_of", "lag_hours",
    "normalize_hex", "run_stamp", "to_hex", "ts_literal",
]
