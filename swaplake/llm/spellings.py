"""Words grouped with their rarer spelling variants.

Two words are near if one letter more, less or other turns one into the other. Such
words share all letters before the odd place and all after it. Picture the words in
two tries, one read forwards and one backwards, with every node numbered: a word with
a letter skipped is then a pair of numbers (node before the letter, node after it),
and a word with room for a letter is the pair of nodes that meet there. Near words
are those with equal pairs:

* skipped in both: one letter was replaced,
* skipped in one, room in the other: one letter was inserted or deleted.

A node's number follows from its parent's and the letter in between, so no table of
nodes is built, and every task numbers alike. The letters that can stand in one place
bound the words of a pair, so no group grows with the data; within a group, the most
frequent words answer for all, and no pair of words is written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from swaplake.llm.linking import sent_if_small, whole_groups
from swaplake.llm.staging import staged

LETTERS = "A-Za-zÀ-ÿ"
#: Letters that one task numbers at a time.
BLOCK_LETTERS = 1 << 21
_ROOTS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_STEP = np.uint64(0xFF51AFD7ED558CCD)
_HALF = np.uint64(32)


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave all other letters alone."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_words(texts: DataFrame, text_column: str = "text", *keep: str) -> DataFrame:
    """One row per run of letters in whole texts: the columns to ``keep`` and ``word``,
    its A to Z lower-cased."""
    runs = F.regexp_extract_all(text_column, F.lit(f"[{LETTERS}]+"), F.lit(0))
    return texts.select(*keep, F.explode(runs).alias("_run")).select(
        *keep, lower_ascii(F.col("_run")).alias("word"))


def _child(node: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """The numbers of child nodes; children of one node never share a number."""
    node = (node ^ letter) * _STEP
    return node ^ (node >> _HALF)


def _blocks(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of words of like length, a bounded number of letters at a time."""
    doublings = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
    for k in np.unique(doublings):
        alike, step = np.flatnonzero(doublings == k), max(1, BLOCK_LETTERS >> int(k))
        for start in range(0, len(alike), step):
            yield alike[start:start + step]


def _places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The node pairs of each word. ``role``: 0 for room between letters, 1 for a skipped
    letter, 2 for one skipped like the letter before it, which gives the same shorter word."""
    for batch in batches:
        words, lengths = batch["word"].to_numpy(object), batch["word"].str.len().to_numpy()
        for block in _blocks(lengths):
            size, longest = lengths[block], int(lengths[block].max())
            text = np.array([w.ljust(longest) for w in words[block]], f"<U{longest}")
            letters = text.view(np.uint32).reshape(len(block), longest).astype(np.uint64)
            before = np.full(len(block), _ROOTS[0])
            after = np.full((longest + 1, len(block)), _ROOTS[1])
            for i in range(longest - 1, -1, -1):
                after[i] = np.where(i < size, _child(after[i + 1], letters[:, i]), _ROOTS[1])
            own = batch.iloc[block]
            for i in range(longest + 1):
                here = i <= size
                yield pd.DataFrame({"before": before[here].view("int64"), "after": after[i][here].view("int64"),
                                    "role": np.int8(0), "id": own["id"][here], "n": own["n"][here]})
                if i < longest:
                    here = i < size
                    same = letters[:, i] == letters[:, i - 1] if i else np.zeros(len(block), bool)
                    yield pd.DataFrame({
                        "before": before[here].view("int64"), "after": after[i + 1][here].view("int64"),
                        "role": np.where(same, 2, 1).astype("int8")[here], "id": own["id"][here],
                        "n": own["n"][here]})
                    before = _child(before, letters[:, i])


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per word and node pair, how many near words it meets there and the most frequent one.
    Rows come sorted by pair, then room first, then by falling frequency."""
    pair = ["before", "after"]
    for rows in whole_groups(batches, pair):
        a, b = (rows[c].to_numpy() for c in pair)
        new = np.ones(len(rows), bool)
        new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        start = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        role, ids, n = (rows[c].to_numpy() for c in ("role", "id", "n"))
        at, out = np.arange(len(rows)), []

        def claim(who: np.ndarray, count: np.ndarray, best: np.ndarray) -> None:
            out.append(pd.DataFrame({"id": ids[who], "near": count, "best_n": n[best], "best": -ids[best]}))

        # replaced letters: all skipped places of the pair but one's own
        room = role[start] == 0
        first = start + room
        skipped = np.diff(np.append(start, len(rows))) - room
        who = at[(role > 0) & (skipped[group] > 1)]
        top = first[group[who]]
        claim(who, skipped[group[who]] - 1, np.where(top == who, top + 1, top))
        # a letter more or less: the word with room there, and each word that skips one
        who = at[(role == 1) & room[group]]
        claim(who, np.ones(len(who), "int64"), start[group[who]])
        groups, top, count = np.unique(group[who], return_index=True, return_counts=True)
        claim(start[groups], count, who[top])
        yield pd.concat(out, ignore_index=True)


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (id, word, n) that has near words: ``near``, their number, and
    the ``best`` of them, that of largest n (on ties, of smallest id), with its ``best_n``."""
    places = words.select("id", "word", "n").mapInPandas(
        _places, "before long, after long, role byte, id long, n long")
    placed = places.repartition("before", "after").sortWithinPartitions(
        "before", "after", F.col("role") > 0, F.desc("n"), "id")
    found = placed.mapInPandas(_neighbours, "id long, near long, best_n long, best long")
    best = F.max(F.struct("best_n", "best"))
    return found.groupBy("id").agg(F.sum("near").alias("near"), best.alias("_best")).select(
        "id", "near", "_best.best_n", (-F.col("_best.best")).alias("best"))


def follow(steps: DataFrame) -> DataFrame:
    """(id, last): where the chain of ``steps`` (id, next), which has no cycle, ends for each
    id. Each round doubles the steps taken."""
    reached = staged(steps.select("id", F.col("next").alias("last")), "chains")
    while True:
        ahead = reached.select(F.col("id").alias("last"), F.col("last").alias("_further"))
        joined = reached.join(sent_if_small(ahead), "last", "left")
        moved = staged(joined.select("id", F.coalesce("_further", "last").alias("last"),
                                     F.col("_further").isNotNull().alias("moved")), "chains")
        reached = moved.select("id", "last")
        if moved.where("moved").isEmpty():
            return reached


def group_spellings(words: DataFrame, min_letters: int = 7, min_count: int = 2,
                    ratio: int = 10) -> DataFrame:
    """Each distinct word with its usual form.

    ``words`` has one row per occurrence (``word``; others and nulls are ignored). Words
    shorter than ``min_letters`` or rarer than ``min_count`` are left out. A word's
    ``form`` is its most frequent near word (on ties the first in code-point order), if
    that is at least ``ratio`` times as frequent, else null; ``root`` is where its forms
    lead in the end, the word itself without one. ``n``, ``form_n`` and ``n_near`` count
    occurrences and near words. An empty table gives no rows.
    """
    counted = (words.where(F.length("word") >= min_letters).groupBy("word")
               .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))
    # ids in code-point order
    known = staged(counted.orderBy("word").withColumn("id", F.monotonically_increasing_id()), "words")
    near = staged(near_words(known), "near-words")
    formed = known.join(near, "id", "left").withColumn(
        "form_id", F.when(F.col("best_n") >= ratio * F.col("n"), F.col("best")))
    formed = staged(formed.select("id", "word", "n", "form_id", F.coalesce("near", F.lit(0)).alias("n_near")),
                    "forms")
    last = follow(formed.where("form_id IS NOT NULL").select("id", F.col("form_id").alias("next")))
    chained = formed.join(last, "id", "left")
    named = lambda name, *more: known.select(F.col("id").alias(f"{name}_id"), F.col("word").alias(name), *more)
    return (chained.withColumnRenamed("last", "root_id")
            .join(named("form", F.col("n").alias("form_n")), "form_id", "left")
            .join(named("root"), "root_id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
