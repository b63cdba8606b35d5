"""Removing repeated lines, also those that differ a little.

Lines are normalised and compared through pairs of neighbouring words. A word that
is changed, added or left out breaks two pairs at most, so of any two lines that
differ in up to a fifth of their words, the first half of one's pairs, in an order
common to all lines, holds a pair of the other's first half. These are the join
keys. Long words come first in that order, as they are rare. SimHashes over groups of
six letters then rule out most pairs of unlike lines, and those left are kept as alike
if their edit similarity is high enough. Of each connected group of lines the first
occurrence stays, in the order of documents and lines.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from swaplake.llm.linking import link, sent_if_small
from swaplake.llm.staging import discard, staged

MIN_SIMILARITY = 0.8
#: Shorter lines, such as headings and greetings, are alike only if they are equal.
MIN_WORDS = 5
#: SimHashes of 64 bits for each line, and the bits of each in which those of like lines may differ on
#: average. Lines with a fifth of their words or a twentieth of their letters changed stay below; those of
#: unlike lines differ in about 30, also where both are made of the same common syllables.
HASHES = 4
MAX_BITS = 24
#: Shorter lines have fewer groups of letters: their SimHashes may differ in two bits more.
SKETCHED_CHARS = 150
#: Lines this short have too few for a steady SimHash and are compared without.
FEW_CHARS = 60
GROUP_SLOTS = 1024
#: Groups of four letters that only one of two like lines has, for each letter of the longer one.
#: Of lines with 19 % of their letters changed, at scattered places, 99 % stay below.
MAX_FOURS = 1.15
_VOTES = np.random.default_rng(64).choice(np.array([-1, 1], "f4"), (GROUP_SLOTS, 64 * HASHES))
_SKETCH = [f"simhash{k}" for k in range(HASHES)]
_WORD = re.compile(r"\w+")
_ODD = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """The hash of each word, with its length (127 at most) in the lowest seven bits."""

    def __missing__(self, word: str) -> int:
        if len(self) > 100_000:
            self.clear()
        value = xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace"))
        value = self[word] = value >> 7 << 7 | min(len(word), 127)
        return value


def normal_words(line: str) -> list[str]:
    """A line's words and numbers in lower case, without marks."""
    return _WORD.findall(line.lower())


def join_keys(lines: list[list[str]], hashes: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """The word pairs that each line may share with a like one, and their number by line.

    Lines within a fifth of the longer one's words differ in at most a quarter of the
    shorter one's, and each such word breaks two pairs. A pair's repeats count apart.
    """
    sizes = np.array([len(words) for words in lines])
    wanted = np.where(sizes > 0, 2 * (sizes // 4) + 1, 0)
    h = np.fromiter((hashes[w] for words in lines for w in words), "u8", sizes.sum())
    line = np.repeat(np.arange(len(lines)), sizes)
    short = np.uint64(255) - (h[:-1] & np.uint64(127)) - (h[1:] & np.uint64(127))
    pairs = (h[:-1] * _ODD ^ h[1:]) * _ODD >> np.uint64(8) | short << np.uint64(56)
    inside = line[:-1] == line[1:]
    pairs, line = pairs[inside], line[:-1][inside]
    bits = np.uint64(len(lines).bit_length())  # one number sorts faster than two columns
    order = np.argsort(line.astype("u8") << np.uint64(64) - bits | pairs >> bits)
    pairs, at = pairs[order], np.arange(len(pairs))
    new = np.ones(len(pairs), bool)
    new[1:] = (pairs[1:] != pairs[:-1]) | (line[1:] != line[:-1])
    repeat = at - np.maximum.accumulate(np.where(new, at, 0))
    own = np.maximum(sizes - 1, 0)
    starts = np.cumsum(own) - own
    keys = (pairs + repeat.astype("u8") * _ODD)[at - starts[line] < wanted[line]]
    return keys.view("i8"), wanted


def edit_distance(a: str, b: str, most: int | None = None) -> int:
    """Insertions, deletions and replacements that turn ``a`` into ``b``.

    Equal beginnings and ends are skipped; the rest is worked out for a whole column
    of the table at once, held as the bits of integers. Once the distance must be over
    ``most``, some number above that is returned.
    """
    start, common = 0, min(len(a), len(b))
    while start < common and a[start] == b[start]:
        start += 1
    end = 0
    while end < common - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start:len(a) - end], b[start:len(b) - end]
    if not a or not b:
        return len(a) + len(b)
    where: dict[str, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << i
    full, last = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, distance = full, 0, len(a)
    bound = len(b) + (len(a) + len(b) if most is None else most)
    for c in b:
        match = where.get(c, 0)
        level = (((match & up) + up) ^ up) | match | down
        right, left = down | ~(level | up) & full, up & level
        distance += bool(right & last) - bool(left & last)
        bound -= 1
        if distance > bound:  # each letter left can lower it by one
            break
        right, left = (right << 1 | 1) & full, left << 1 & full
        up, down = left | ~(level | right) & full, right & level
    return distance


def _sixes(text: str) -> np.ndarray:
    """Hashes of the groups of six letters in a text."""
    c = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    mixed = c[:-5]
    for k in range(1, 6):
        mixed = mixed * np.uint32(0x01000193) ^ c[k:len(c) - 5 + k]
    return (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x9E3779B1)


def _fours(text: str, slots: int) -> np.ndarray:
    """Slots of the groups of four letters in a text; ``slots`` is a power of two."""
    c = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    mixed = ((c[:-3] * np.uint32(31) + c[1:-2]) * np.uint32(31) + c[2:-1]) * np.uint32(31) + c[3:]
    return (mixed * np.uint32(0x9E3779B1) >> np.uint32(8)) & np.uint32(slots - 1)


def simhashes(texts: list[str], hashes: int = 1) -> np.ndarray:
    """A 64-bit SimHash of each text, or a row of several: every group of six letters votes
    on each bit, so texts that share most groups agree in most bits."""
    out = np.zeros((len(texts), hashes), "u8")
    for start in range(0, len(texts), 1000):
        part = texts[start:start + 1000]
        sizes = np.array([len(t) + 5 for t in part])
        ends, owner = np.cumsum(sizes), np.repeat(np.arange(len(part)), sizes)
        inside = np.ones(ends[-1], bool)
        for k in range(1, 6):
            inside[ends - k] = False  # groups that reach into the next text
        groups = _sixes("".join(f"{t}\n\n\n\n\n" for t in part))
        inside = inside[:len(groups)]
        groups, owner = groups[inside], owner[:len(inside)][inside]
        # half of all groups count against their slot, so that chance meetings in a slot cancel out
        signs = (groups >> np.uint32(8) & np.uint32(1)) * 2.0 - 1
        counts = np.bincount(owner * GROUP_SLOTS + (groups >> np.uint32(22)), signs, len(part) * GROUP_SLOTS)
        votes = counts.reshape(len(part), GROUP_SLOTS).astype("f4") @ _VOTES[:, :64 * hashes]
        out[start:start + 1000] = np.packbits(votes > 0, axis=1).view("u8")
    return out[:, 0] if hashes == 1 else out


def similar(a: str, b: str) -> bool:
    """Whether the edit distance is small against the longer text.

    Longer texts that differ in too many groups of four letters are not compared further.
    """
    most = max(len(a), len(b))
    allowed = int(most * (1 - MIN_SIMILARITY) + 1e-9)
    if abs(len(a) - len(b)) > allowed:
        return False
    if most >= SKETCHED_CHARS:
        slots = 4096 << max(0, most.bit_length() - 10)  # more for longer texts, so that few share one
        groups = [np.bincount(_fours(t, slots), minlength=slots) for t in (a, b)]
        if np.abs(groups[0] - groups[1]).sum() > MAX_FOURS * most:
            return False
    return edit_distance(a, b, allowed) <= allowed


def _lines(text: str | None) -> list[tuple[int, list[str], int]]:
    """Position, words and identity of all lines but blank ones; short lines have no words."""
    found = []
    for at, line in enumerate((text or "").split("\n")):
        words = normal_words(line)
        if len(words) < MIN_WORDS:
            words, name = [], " ".join(line.lower().split())
        else:
            name = " ".join(words)
        if name:
            name = name.encode("utf-8", "replace")
            found.append((at, words, xxhash.xxh3_64_intdigest(name) - 2**63))
    return found


def _compare(lines: pd.DataFrame) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Likeness of lines by their positions: 0 where lengths or SimHashes speak against it."""
    size = lines["size"].to_numpy()
    sketches = [lines[name].to_numpy().view("u8") for name in _SKETCH]

    def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        longer = np.maximum(size[a], size[b])
        fits = np.minimum(size[a], size[b]) >= MIN_SIMILARITY * longer
        differ = sum(np.bitwise_count(s[a] ^ s[b]).astype("i8") for s in sketches)
        most = HASHES * (MAX_BITS + 2 * (longer < SKETCHED_CHARS))
        return (fits & ((differ <= most) | (longer < FEW_CHARS))) * (64 * HASHES + 1 - differ)

    return likeness


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """Take repeated lines out of ``text`` and add ``n_removed``, their number.

    All documents stay; one whose lines all stand elsewhere has an empty text. Lines
    under five words go only if they are equal but for case and spacing; blank lines
    stay. Null texts stay null, rows without an id
    keep their text, rows with the same id count as one document, and a column
    named ``n_removed`` is replaced.
    """
    docs = docs.drop("n_removed")
    texts = docs.select(docs[key].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    texts = texts.where("doc_id IS NOT NULL AND text IS NOT NULL")

    def hashed(batches):
        hashes, seen = _WordHashes(), set()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [(doc_id, *line) for doc_id, text in zip(
                    part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True)
                    for line in _lines(text)]
                if not found:
                    continue
                doc_ids, at, words, names = zip(*found, strict=True)
                # lines that this task has met before need no keys again
                new = [bool(w) and not (name in seen or seen.add(name))
                       for w, name in zip(words, names, strict=True)]
                if len(seen) > 1_000_000:
                    seen.clear()
                words = [w if n else [] for w, n in zip(words, new, strict=True)]
                keys, counts = join_keys(words, hashes)
                ends = np.concatenate([[0], np.cumsum(counts)]).astype("i4")
                normal = [" ".join(w) for w in words]
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids, pa.int64()), pa.array(at, pa.int32()), pa.array(names, pa.int64()),
                    pa.array(list(map(len, normal)), pa.int32()),
                    *map(pa.array, np.ascontiguousarray(simhashes(normal, HASHES).view("i8").T)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys))],
                    ["doc_id", "line", "id", "size", *_SKETCH, "keys"])

    lines = staged(texts.mapInArrow(hashed, "doc_id long, line int, id long, size int, " + "".join(
        f"{name} long, " for name in _SKETCH) + "keys array<long>"), "lines")
    items = staged(lines.where("size > 0").select("id", "size", *_SKETCH).dropDuplicates(["id"]), "distinct-lines")
    places = staged(lines.select("doc_id", "line", "id"), "places")
    keys = lines.select("id", F.explode("keys").alias("key"))

    def verify(pairs: DataFrame) -> DataFrame:
        wanted = staged(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(),
                        "wanted")
        # one document that holds each wanted line is read again
        holders = staged(places.join(sent_if_small(wanted), "id").groupBy("id").agg(
            F.min(F.struct("doc_id", "line")).alias("at")).select("id", "at.*"), "holders")

        def normalise(batches):
            for batch in batches:
                yield pd.DataFrame({"id": batch["id"], "words": [
                    " ".join(normal_words(line)) for line in batch["text"]]})

        full = texts.join(sent_if_small(holders), "doc_id").select(
            "id", F.get(F.split("text", "\n"), F.col("line")).alias("text"))
        full = staged(full.where("text IS NOT NULL").mapInPandas(
            normalise, "id long, words string").dropDuplicates(["id"]), "line-texts")

        def compare(batches):
            for batch in batches:
                hit = [similar(x, y) for x, y in zip(batch["x"], batch["y"], strict=True)]
                yield batch.loc[np.array(hit, bool), ["a", "b"]]

        sides = [full.select(F.col("id").alias(s), F.col("words").alias(v))
                 for s, v in (("a", "x"), ("b", "y"))]
        # few bytes, but much work: dealt out by number, so that small parts are not put together
        tasks = 4 * docs.sparkSession.sparkContext.defaultParallelism
        linked = staged(pairs.join(sides[0], "a").join(sides[1], "b").repartition(tasks).mapInPandas(
            compare, "a long, b long"), "links")
        discard(full)
        return linked

    joined = link(keys, items, _compare, verify, lines)
    discard(items)
    groups = places.join(joined, "id", "left").select(
        "doc_id", "line", F.coalesce("component", "id").alias("group"))
    groups = staged(groups, "line-groups")
    first = staged(groups.groupBy("group").agg(
        F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n")).where("n > 1")
        .select("group", "first"), "first-lines")
    repeated = groups.join(first, "group").where(F.struct("doc_id", "line") != F.col("first"))
    repeated = staged(repeated.groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_set("line").alias("_lines")), "repeated-lines")  # lines of one document
    kept = F.array_join(F.filter(F.split(F.col(text_column), "\n"), lambda line, at: ~F.coalesce(
        F.array_contains("_lines", at), F.lit(False))), "\n")
    out = docs.join(repeated, docs[key].cast("long") == repeated["_doc"], "left")
    return out.select(*[
        F.when(F.col("_lines").isNull(), F.col(f"`{c}`")).otherwise(kept).alias(c)
        if c == text_column else F.col(f"`{c}`") for c in docs.columns],
        F.coalesce(F.size("_lines"), F.lit(0)).alias("n_removed"))
