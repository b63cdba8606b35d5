"""Linking like items: candidate groups, pairs inside them, connected components.

Near-duplicate operators put items that may be alike into groups by a key. Large
groups are never expanded into all their pairs: each item is first held against
the head of its group, which connects most of a group of copies. Only groups
that still hold several components are searched pair by pair, inside tasks that
hold a bounded block of a group and return no pair of the same component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from swaplake.llm.staging import discard, staged, staged_in_parts

#: Rows of traits to a function of two arrays of row positions that gives their likeness.
Compare = Callable[[pd.DataFrame], Callable[[np.ndarray, np.ndarray], np.ndarray]]
#: Members of a group that one task compares with as many others.
BLOCK = 2_000
#: Rows of two numbers each that may be sent to every task (16 MB).
MAX_SENT_ROWS = 1_000_000
#: Edges that a task reduces to stars at once (4 MB).
EDGES = 250_000
#: Keys whose shuffle files may take up disk together; more are worked through in parts.
PART_KEYS = 16_000_000
MAX_PARTS = 4


def sent_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a stored table of a few numbers a row if it is small; else leave the join open."""
    return F.broadcast(df) if df.limit(MAX_SENT_ROWS + 1).count() <= MAX_SENT_ROWS else df


def _roots(batches: Iterator[pd.DataFrame], hubs: bool = False) -> Iterator[pd.DataFrame]:
    """Replace edges by edges to the smallest node of their component, ``EDGES`` at a time.

    With ``hubs`` the smallest nodes get an edge to themselves.
    """
    held: list[np.ndarray] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch[["a", "b"]].to_numpy())
        rows = sum(map(len, held))
        if not rows or batch is not None and rows < EDGES:
            continue
        nodes, ends = np.unique(np.concatenate(held), return_inverse=True)
        held = []
        a, b = ends.reshape(-1, 2).T
        root = np.arange(len(nodes))
        while True:
            low = np.minimum(root[a], root[b])
            new = root.copy()
            np.minimum.at(new, root[a], low)
            np.minimum.at(new, root[b], low)
            new = new[new[root]]
            if (new == root).all():
                break
            root = new
        shown = hubs | (np.arange(len(nodes)) != root)
        yield pd.DataFrame({"a": nodes[shown], "b": nodes[root[shown]]})


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node has one edge at most to a smaller one, which has none itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("hub")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("hub").alias("hub")).where(
        "up + hub > 1").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node of ``edges`` (a, b): the smallest id it reaches.

    Up to ``EDGES`` edges are reduced to stars at once, so a table of no more takes one
    step. In larger ones each task does so first. Until only stars remain, all nodes
    then hook their larger and their smaller neighbours to the smallest one in
    turn; the number of rounds grows with the logarithm of the longest chain. A
    node's smallest neighbour is a partial aggregate and stored, so that joins on
    busy nodes can be split.
    """
    if edges.limit(EDGES).count() < EDGES:
        return edges.select("a", "b").where("a <> b").coalesce(1).mapInPandas(
            lambda batches: _roots(batches, hubs=True), "a long, b long").toDF("id", "component")
    reduced = lambda e: staged(e.mapInPandas(_roots, "a long, b long").distinct(), "edges")
    edges, larger = reduced(edges.where("a <> b").select("a", "b")), True
    while not _are_stars(edges):
        ends = edges.union(edges.select("b", "a")) if larger else edges
        least = staged(ends.groupBy("a").agg(F.min("b").alias("low")).withColumn(
            "low", F.least("a", "low")), "lowest")
        hooked = ends.join(sent_if_small(least), "a")
        if larger:
            edges = reduced(hooked.where("b > a").select(F.col("b").alias("a"),
                                                         F.col("low").alias("b")))
        else:
            edges = reduced(hooked.where("b > low").select(F.col("b").alias("a"), F.col(
                "low").alias("b")).union(least.select("a", "low")))
        larger = not larger
    hubs = edges.select("b").distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        hubs.select(F.col("b").alias("id"), F.col("b").alias("component")))


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Batches of sorted rows, cut so that no group is spread over two of them."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
        start = len(batch) if not last.any() else int(last.argmax())
        if start == 0 and held and (held[-1][keys].iloc[-1] == batch[keys].iloc[0]).all():
            held.append(batch)
            continue
        held.append(batch.iloc[:start])
        yield pd.concat(held, ignore_index=True)
        held = [batch.iloc[start:]]
    if held:
        yield pd.concat(held, ignore_index=True)


def in_blocks(members: DataFrame, key: str) -> DataFrame:
    """Add ``part``, ``first`` and ``second``: groups cut into blocks for comparison.

    Groups of up to ``BLOCK`` rows are one block. Larger ones are dealt into parts,
    and each pair of parts meets in a block of its own.
    """
    large = staged(members.groupBy(key).count().where(F.col("count") > BLOCK).select(
        key, F.ceil(F.col("count") / BLOCK).cast("int").alias("parts")), "large-groups")
    parts = F.coalesce("parts", F.lit(1))
    return members.join(sent_if_small(large), key, "left").withColumn(
        "part", F.pmod(F.xxhash64("id"), parts).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), parts - 1))).withColumn(
        "first", F.least("part", "other")).withColumn("second", F.greatest("part", "other")).drop(
        "parts", "other")


def pairs_in_groups(rows: pd.DataFrame, keys: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of rows of the same group, many groups at a time."""
    group = rows.groupby(keys, sort=False).ngroup().to_numpy()
    at, step = np.arange(len(group)), 1
    while len(at := at[at + step < len(group)]) and len(at := at[group[at] == group[at + step]]):
        yield at, at + step
        step += 1


def _unsettled(members: DataFrame, joined: DataFrame, parts: int) -> DataFrame:
    """(key, id, component) of the groups that hold several components and more than two items.

    The one pair of a group of two has been compared already.
    """
    joined = sent_if_small(joined)

    def mixed(part: DataFrame) -> DataFrame:
        part = part.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
        groups = part.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.count("*").alias("n")).where("low <> high AND n > 2")
        return part.join(groups.select("key"), "key")

    return staged_in_parts(members, "key", mixed, "unsettled", parts)


def _search(members: DataFrame, items: DataFrame, compare: Compare, every: bool) -> DataFrame:
    """Candidate pairs (a, b) of different components in each ``key``: every pair if they are no
    more than the items or if ``every`` is set; else for each item the most alike other one, and
    whether it has ``more``."""
    block, traits = ["key", "first", "second"], [c for c in items.columns if c != "id"]

    def search(batches):
        for rows in filter(len, whole_groups(batches, block)):
            part, component = rows["part"].to_numpy(), rows["component"].to_numpy()
            likeness, mixed = compare(rows[traits]), (rows["first"] != rows["second"]).to_numpy()
            best, count = np.zeros(len(rows)), np.zeros(len(rows), "i8")
            partner, pairs, total = np.zeros(len(rows), "i8"), [], 0
            for a, b in pairs_in_groups(rows, block):
                wanted = (component[a] != component[b]) & ~(mixed[a] & (part[a] == part[b]))
                a, b = a[wanted], b[wanted]
                if not len(a):
                    continue
                score = likeness(a, b)
                a, b, score = a[score > 0], b[score > 0], score[score > 0]
                if pairs is not None:
                    pairs.append((a, b))
                    total += len(a)
                if every:
                    continue
                if total > len(rows):
                    pairs = None
                for x, y in ((a, b), (b, a)):
                    count[x] += 1
                    closer = score > best[x]
                    best[x[closer]], partner[x[closer]] = score[closer], y[closer]
            if pairs is None:
                pairs = [(np.flatnonzero(count), partner[count > 0])]
            else:
                count[:] = 0
            a, b = (np.concatenate([np.zeros(0, "i8"), *[p[k] for p in pairs]]) for k in (0, 1))
            ids = rows["id"].to_numpy()
            yield pd.DataFrame({"key": rows["key"].to_numpy()[a], "a": np.minimum(ids[a], ids[b]),
                                "b": np.maximum(ids[a], ids[b]), "more": (count[a] > 1) | (count[b] > 1)})

    return in_blocks(members, "key").join(items, "id").repartition(*block).sortWithinPartitions(
        *block).mapInPandas(search, "key long, a long, b long, more boolean")


def link(keys: DataFrame, items: DataFrame, compare: Compare,
         verify: Callable[[DataFrame], DataFrame], source: DataFrame | None = None) -> DataFrame:
    """(id, component) of all items that link with another.

    ``keys`` has (key, id): items that may be alike share a key. ``items`` is a
    stored table with the id and traits that rule out pairs quickly: ``compare`` takes rows
    of traits and returns a function of two arrays of row positions. That gives 0 for pairs
    that ``verify`` would refuse for sure, else a number that grows with likeness.
    ``verify`` takes pairs (a, b) and returns a stored table of those that do link. Repeated
    rows of ``keys`` do no harm. ``source`` is a stored table that only ``keys`` reads; it is
    deleted once the groups are stored.
    """
    parts = min(keys.count() // PART_KEYS + 1, MAX_PARTS)
    group = Window.partitionBy("key").orderBy("id")
    # each item once, and none that is alone with its key; a group of two needs no row for its head,
    # as its one pair is all there is to compare
    star = staged_in_parts(keys, "key", lambda part: part.select(
        "key", "id", F.first("id").over(group).alias("head"), F.lag("id").over(group).alias("before"),
        F.lead("id", 2).over(group).alias("third")).where(
        "id <> before OR (before IS NULL AND third IS NOT NULL)").select("key", "id", "head"), "stars", parts)
    if source is not None:
        discard(source)
    traits = [c for c in items.columns if c != "id"]
    sides = [items.select(F.col("id").alias(s), *[
        F.col(t).alias(f"{t}_{s}") for t in traits]) for s in "ab"]

    def test(batches):
        for batch in batches:
            if len(batch):
                both = pd.concat([batch[[f"{t}_{s}" for t in traits]].set_axis(traits, axis=1) for s in "ab"],
                                 ignore_index=True)
                at = np.arange(len(batch))
                yield batch.loc[compare(both)(at, at + len(batch)) > 0, ["a", "b"]]

    def alike(pairs: DataFrame) -> DataFrame:
        return pairs.distinct().join(sides[0], "a").join(sides[1], "b").mapInPandas(test, "a long, b long")

    first = star.where("id <> head").select(F.col("head").alias("a"), F.col("id").alias("b"))
    joined = staged(components(verify(staged_in_parts(first, "a", alike, "pairs", parts))), "components")

    left, every = _unsettled(star.select("key", "id"), joined, parts), False
    discard(star)
    while not left.isEmpty():
        found = staged_in_parts(left, "key", lambda part, every=every: _search(
            part, items, compare, every), "found", parts)
        linked = verify(staged(found.select("a", "b").distinct(), "pairs"))
        news = not linked.isEmpty()
        if news:
            known = joined.select(F.col("id").alias("a"), F.col("component").alias("b"))
            joined = staged(components(known.union(linked)), "components")
        if every:
            discard(found)
            break
        # most groups are settled now; in the others, some items had more candidates
        searched, every = left, True
        left = _unsettled(searched.select("key", "id").join(
            found.where("more").select("key").distinct(), "key", "left_semi"), joined, parts)
        discard(searched, found)
    discard(left)
    return joined
