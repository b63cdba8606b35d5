"""Documents that share most of their word shingles, by a parity-sketch join.

A document is its set of five-word shingles. Each shingle flips one bit of a wide
sketch, so bits that two sketches differ in are never more than the shingles that
only one document has. Documents of like size that reach the wanted similarity
differ in at most D shingles; with more than D blocks in the sketch some block
must be equal in both. Equal blocks are the join keys. A short dense sketch rules
out most pairs that meet by chance, and the rest are compared exactly.

A wide block holds few set bits and is stored as the XOR of the hashes of its
shingles. Blocks without shingles would bring unrelated documents together, so none is
a key by itself. A document with so many of them that it could share nothing else with a
partner, which then has as many, adds a key for each two of them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from swaplake.llm.linking import link, sent_if_small
from swaplake.llm.staging import discard, staged

WORDS = 5
#: Linked: 100 * shared >= PERCENT * all shingles of both.
PERCENT = 80
_ODD = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, hashes: dict[bytes, int]) -> np.ndarray:
    """The sorted distinct shingle hashes of a text; ASCII letters count as lower case.

    Words end at ASCII white space. A text of fewer than five words is one shingle,
    one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, "u8")
    h = np.fromiter(map(hashes.__getitem__, words), "u8", len(words))
    n = min(WORDS, len(h))
    total = np.full(len(h) - n + 1, n, "u8")
    for k in range(n):
        total = _mix(total * _ODD + h[k:len(h) - n + 1 + k])
    return np.unique(total)


def _bands(most: int = 1 << 40) -> list[tuple[int, int, int]]:
    """Sizes in steps of a quarter: (smallest size, first size beyond, blocks) of each band.

    A band serves pairs whose larger set lies in it. Five is the smallest size at
    which two different sets can link.
    """
    bands, low = [], 5
    while low < most:
        high = low + max(1, low // 4)
        differ = _differ(high - 1, high - 1)
        bands.append((low, high, differ + max(2, differ // 8)))
        low = high
    return bands


def _differ(a: int, b: int) -> int:
    """The most shingles in which linked sets of these sizes can differ."""
    return (a + b) * (100 - PERCENT) // (100 + PERCENT)


_BANDS = _bands()
_LOWS = np.array([b[0] for b in _BANDS])


def join_keys(found: np.ndarray) -> np.ndarray:
    """The keys of the equal blocks that a set may share with a partner."""
    n, keys = len(found), [np.zeros(0, "u8")]
    band = max(int(np.searchsorted(_LOWS, n, side="right")) - 1, 0)
    while 100 * n >= PERCENT * _BANDS[band][0]:
        _, high, blocks = _BANDS[band]
        at = ((found >> np.uint64(20)) % np.uint64(blocks)).astype("i8")
        content = np.zeros(blocks, "u8")
        np.bitwise_xor.at(content, at, found)
        filled = np.bincount(at, minlength=blocks) > 0
        place = np.arange(blocks, dtype="u8") + np.uint64(band << 40)
        keys.append(_mix(content[filled] ^ _mix(place[filled] * _ODD)))
        empty = place[~filled]
        if len(empty) >= blocks - _differ(n, min(high - 1, 100 * n // PERCENT)):
            first, second = np.triu_indices(len(empty), 1)
            keys.append(_mix(_mix(empty[first]) + empty[second]))
        band += 1
    return np.concatenate(keys)


def parity_sketch(found: np.ndarray) -> bytes:
    """Bits flipped once by each shingle: two to four for each, so that the sketches of
    unlike sets differ in far more bits than those of linked ones, whatever the size."""
    bits = 64 << max(len(found) // 32, 0).bit_length()
    flips = np.bincount((found & np.uint64(bits - 1)).astype("i8"), minlength=bits)
    return np.packbits((flips & 1).astype("u1")).tobytes()


def _compare(sets: pd.DataFrame) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of two arrays of row positions: 0 where sizes or sketches rule the wanted
    similarity out, else more for fewer differing bits."""
    n, length = sets["n"].to_numpy(), sets["sketch"].map(len).to_numpy()
    place, tables = np.zeros(len(sets), "i8"), {}
    for size in np.unique(length):
        rows = np.flatnonzero(length == size)
        place[rows] = np.arange(len(rows))
        tables[size] = np.frombuffer(b"".join(sets["sketch"].iloc[rows]), "u8").reshape(len(rows), -1)

    def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        total = n[a] + n[b]
        out = np.zeros(len(a))
        possible = np.minimum(n[a], n[b]) * 100 >= PERCENT * np.maximum(n[a], n[b])
        pair = length[a] << 32 | length[b]
        for kind in np.unique(pair[possible]):
            at = np.flatnonzero(possible & (pair == kind))
            sides = [tables[length[x[at[0]]]][place[x[at]]] for x in (a, b)]
            # of two lengths, the longer sketch is folded to the shorter
            short = min(x.shape[1] for x in sides)
            x, y = (np.bitwise_xor.reduce(x.reshape(len(at), -1, short), axis=1) if x.shape[1] > short else x
                    for x in sides)
            differ = np.bitwise_count(x ^ y).sum(1, dtype="i8")
            near = differ * (100 + PERCENT) <= total[at] * (100 - PERCENT)
            out[at] = near * total[at] / (1 + differ)
        return out

    return likeness


def sketch_documents(docs: DataFrame, key: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, set_id, n, sketch, keys); equal sets have the same ``set_id``."""

    def run(batches):
        hashes = _WordHashes()
        parts = (batch.iloc[start:start + 500] for batch in batches for start in range(0, len(batch), 500))
        for batch in parts:  # the keys of a whole batch would take up more memory
            rows = []
            for text in batch["text"]:
                found = shingles(text, hashes)
                rows.append((xxhash.xxh3_64_intdigest(found.tobytes()) - 2**63, len(found),
                             parity_sketch(found), join_keys(found).view("i8")))
            out = pd.DataFrame(rows, columns=["set_id", "n", "sketch", "keys"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return docs.select(docs[key].cast("long").alias("doc_id"),
                       docs[text_column].alias("text")).where("doc_id IS NOT NULL").mapInPandas(
        run, "doc_id long, set_id long, n long, sketch binary, keys array<long>")


def link_documents(docs: DataFrame, key: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Documents link if they share at least 80 % of their joint shingles;
    ``component_id`` is the smallest id that a document reaches over links, its own
    included. Documents with equal sets are compared as one. Texts without words
    link with nothing. Rows without an id are left out, and repeated ids count as
    documents that stand together.
    """
    sketched = staged(sketch_documents(docs, key, text_column), "sketches")
    sets = staged(sketched.where("n > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.max("n").alias("n"), F.max("sketch").alias("sketch")),
        "sets")

    def verify(pairs: DataFrame) -> DataFrame:
        """Compare the whole shingle sets, made anew from the texts that need it."""
        ids = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
        wanted = staged(ids.join(sets, "set_id").select("set_id", F.col("doc_id").alias("_id")),
                        "wanted")
        texts = docs.select(docs[key].cast("long").alias("_id"), docs[text_column].alias("text"))
        texts = texts.join(sent_if_small(wanted), "_id").select("set_id", "text")

        def expand(batches):
            hashes = _WordHashes()
            for batch in batches:
                found = [shingles(t, hashes) for t in batch["text"]]
                same = [xxhash.xxh3_64_intdigest(f.tobytes()) - 2**63 for f in found]
                out = pd.DataFrame({"set_id": batch["set_id"], "set": [f.view("i8") for f in found]})
                yield out[out["set_id"] == same]  # repeated ids may have other texts

        full = staged(texts.mapInPandas(expand, "set_id long, set array<long>").dropDuplicates(
            ["set_id"]), "shingles")

        def compare(batches):
            for batch in batches:
                shared = [len(np.intersect1d(x, y, assume_unique=True))
                          for x, y in zip(batch["x"], batch["y"], strict=True)]
                union = batch["x"].map(len) + batch["y"].map(len) - shared
                yield batch.loc[np.array(shared, "i8") * 100 >= PERCENT * union, ["a", "b"]]

        sides = [full.select(F.col("set_id").alias(s), F.col("set").alias(v))
                 for s, v in (("a", "x"), ("b", "y"))]
        linked = staged(pairs.join(sides[0], "a").join(sides[1], "b").mapInPandas(
            compare, "a long, b long"), "links")
        discard(full)
        return linked

    # keys of equal sets come once, from the document that stands for them
    firsts = sent_if_small(sets.select("set_id", "doc_id"))
    keys = sketched.join(firsts, ["set_id", "doc_id"], "left_semi").select(
        F.explode("keys").alias("key"), F.col("set_id").alias("id"))
    items = sets.select(F.col("set_id").alias("id"), "n", "sketch")
    joined = link(keys, items, _compare, verify)
    classes = sets.select("set_id", "doc_id").join(
        joined, sets["set_id"] == joined["id"], "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    lowest = staged(classes.groupBy("component").agg(F.min("doc_id").alias("component_id")), "lowest")
    classes = staged(classes.join(lowest, "component").select("set_id", "component_id"), "classes")
    return sketched.select("doc_id", "set_id", F.col("n").alias("n_shingles")).join(
        sent_if_small(classes), "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
