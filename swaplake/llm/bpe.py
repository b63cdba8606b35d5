"""Byte-pair encoding and decoding with a tokenization automaton.

The automaton reads token ids. Its states are the tokens read last, and an arc
from state ``a`` labelled ``b`` exists if byte-pair merging leaves ``a`` and
``b`` as neighbours. It is built by adding one gadget for each merge, in rank
order: the gadget of ``x + y -> xy`` adds the state ``xy`` and removes the arcs
over which ``x`` and ``y`` would still meet when that merge has its turn. A word
has exactly one path through the automaton, which is its encoding; decoding
emits the labels of the arcs.

Gadgets are stored by what an arc test needs: for each token the pieces that
stand at its left and right edge while merges proceed, and the rank at which
each piece is merged away. An arc is looked up in a table and worked out from
the gadgets the first time it is needed.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from swaplake.llm.pieces import PieceEncoder

_NEVER = 1 << 60


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes get the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Automaton:
    """The compiled merges of one vocabulary."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]],
                 added: dict[str, int] | None = None):
        self.added = added or {}
        to_byte = {c: b for b, c in byte_letters().items()}
        self.labels = [b""] * (1 + max([*vocab.values(), *self.added.values()]))
        #: The next node of the tree of all tokens, by node and byte.
        self.next: list[dict[int, int]] = [{}]
        self.token_at: list[int] = [-1]
        #: Pieces at each token's edges as (piece, rank of the merge that takes it).
        self.left: dict[int, tuple[tuple[int, int], ...]] = {}
        self.right: dict[int, tuple[tuple[int, int], ...]] = {}
        self.rank: dict[tuple[int, int], int] = {}
        self.arcs: dict[tuple[int, int], bool] = {}
        for c, b in to_byte.items():
            self._add_state(vocab[c], bytes([b]))
            self.left[vocab[c]] = self.right[vocab[c]] = ((vocab[c], _NEVER),)
        for rank, (x, y) in enumerate(merges):
            self._add_gadget(rank, vocab[x], vocab[y], vocab[x + y])
        for text, token in self.added.items():
            self.labels[token] = text.encode()

    def _add_state(self, token: int, label: bytes) -> None:
        self.labels[token] = label
        node = 0
        for b in label:
            if b not in self.next[node]:
                self.next[node][b] = len(self.next)
                self.next.append({})
                self.token_at.append(-1)
            node = self.next[node][b]
        self.token_at[node] = token

    def _add_gadget(self, rank: int, x: int, y: int, xy: int) -> None:
        self.rank[x, y] = rank
        if xy in self.left:
            return
        self._add_state(xy, self.labels[x] + self.labels[y])
        self.left[xy] = ((xy, _NEVER), (x, rank), *self.left[x][1:])
        self.right[xy] = ((xy, _NEVER), (y, rank), *self.right[y][1:])

    def has_arc(self, a: int, b: int) -> bool:
        """Whether merging leaves ``a`` and ``b`` side by side.

        A merge across the border breaks them if it comes before the merges that
        take its two pieces; of equal merges the one further left comes first.
        """
        known = self.arcs.get((a, b))
        if known is None:
            known, rank_of, left = True, self.rank.get, self.left[b]
            for x, x_gone in self.right[a]:
                for y, y_gone in left:
                    rank = rank_of((x, y))
                    if rank is not None and rank < x_gone and rank <= y_gone:
                        known = False
            if len(self.arcs) > 2_000_000:
                self.arcs.clear()
            self.arcs[a, b] = known
        return known

    def encode_word(self, word: bytes) -> list[int]:
        """The labels of the one path that spells ``word``."""
        path: list[int] = []
        ends = [0]
        options = [self._tokens_from(word, 0)]
        dead: set[tuple[int, int]] = set()
        while ends[-1] < len(word):
            if options[-1]:
                end, token = options[-1].pop()
                if (end, token) in dead or path and not self.has_arc(path[-1], token):
                    continue
                path.append(token)
                ends.append(end)
                options.append(self._tokens_from(word, end))
            else:
                options.pop()
                dead.add((ends.pop(), path.pop()))
        return path

    def _tokens_from(self, word: bytes, start: int) -> list[tuple[int, int]]:
        """Tokens that ``word`` has at ``start`` with their ends, longest last."""
        found, node = [], 0
        for i in range(start, len(word)):
            node = self.next[node].get(word[i])
            if node is None:
                break
            if self.token_at[node] >= 0:
                found.append((i + 1, self.token_at[node]))
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text whose arcs carry ``ids``; broken UTF-8 becomes U+FFFD."""
        return b"".join(map(self.labels.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_automaton(path: str) -> Automaton:
    """Compile the byte-level vocabulary file at ``path`` (tokenizers JSON)."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
    added = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
    return Automaton(spec["model"]["vocab"], merges, added)


#: How byte-level encoders cut a text into words.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@lru_cache(maxsize=2)
def text_encoder(path: str) -> PieceEncoder:
    """Encodes whole texts with the automaton of ``path``."""
    import regex

    automaton, words = load_automaton(path), regex.compile(WORDS)
    added = regex.compile("(" + "|".join(
        regex.escape(t) for t in sorted(automaton.added, key=len, reverse=True)) + ")"
    ) if automaton.added else None

    def encode(text: str) -> bytes:
        ids: list[int] = []
        for part in added.split(text) if added else [text]:
            if part in automaton.added:
                ids.append(automaton.added[part])
            else:
                for word in words.findall(part):
                    ids += automaton.encode_word(word.encode())
        return np.array(ids, dtype="<u4").tobytes()

    return PieceEncoder(lambda texts: [encode(t) for t in texts], True, automaton.added)


def encode_texts(docs: DataFrame, tokenizer: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Encode each text and decode it again: (id, ids binary, decoded string).

    ``tokenizer`` is the path of a byte-level vocabulary file that every
    executor can read. ``ids`` holds little-endian unsigned 32-bit integers. A
    null or empty text has no ids and decodes to an empty text; other columns
    are ignored, and repeated rows are encoded each.
    """
    return _encoded(docs, tokenizer, id_column, text_column,
                    "ids binary, decoded string", lambda ids, decoded: (ids, decoded))


def digest_texts(docs: DataFrame, tokenizer: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """As ``encode_texts``, but with digests in place of ids and decoded text.

    Returns (id, n_tokens, ids_sha256, decoded_sha256), the digests in lower-case
    hex; they are taken where the text is encoded, so no ids are moved.
    """
    from hashlib import sha256

    return _encoded(
        docs, tokenizer, id_column, text_column,
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
        lambda ids, decoded: (len(ids) // 4, sha256(ids).hexdigest(),
                              sha256(decoded.encode()).hexdigest()))


def _encoded(docs, tokenizer, id_column, text_column, schema, result) -> DataFrame:
    kind = docs.schema[id_column].dataType.simpleString()
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches):
        encode, automaton = text_encoder(tokenizer), load_automaton(tokenizer)
        for batch in batches:
            rows = []
            for ids in encode.encode_all(batch["text"]):
                rows.append(result(ids, automaton.decode(np.frombuffer(ids, dtype="<u4"))))
            out = pd.DataFrame(rows, columns=names)
            out.insert(0, "id", batch["id"].to_numpy())
            yield out

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    return rows.mapInPandas(run, f"id {kind}, {schema}").withColumnRenamed("id", id_column)
