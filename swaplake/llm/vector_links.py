"""Near-duplicate embeddings with an inverted multi-index.

Vectors are cut into halves, and each half has a codebook of its own; the pairs of
codes form a grid of cells. Every vector lives in the cell nearest to it. Looking
for its neighbours, it visits cells in the order of their distance, which two
sorted lists of half distances give without listing the grid, and stops where the
wanted share of neighbours has been passed. All vectors that meet in a cell are
compared by cosine in double precision.
"""

from __future__ import annotations

import heapq
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from swaplake.llm.linking import _roots, components, in_blocks, sent_if_small, whole_groups
from swaplake.llm.staging import staged

#: Vectors that the codebooks are fitted to, at most.
SAMPLE = 10_000
#: Codes for each half, at most: a million cells, and ten sampled vectors for each code.
MAX_CODES = SAMPLE // 10


def fit_codebook(x: np.ndarray, codes: int, rounds: int = 12) -> np.ndarray:
    """``codes`` centres of the rows of ``x`` by k-means."""
    draw = np.random.default_rng(7)
    centres = x[draw.choice(len(x), min(codes, len(x)), replace=False)]
    for _ in range(rounds):
        nearest = _distances(x, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        n = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(n > 0, sums / np.maximum(n, 1), centres)
    return centres


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x**2).sum(1)[:, None] - 2 * x @ centres.T + (centres**2).sum(1)


class Grid:
    """Two codebooks, and how much further than the nearest cell a search goes."""

    def __init__(self, sample: np.ndarray, codes: int, cosine: float, recall: float):
        self.half = sample.shape[1] // 2
        self.books = [fit_codebook(h, codes) for h in self._halves(sample)]
        # neighbours just near enough to link are the hardest to find: make one for each
        # vector and see how much further than the nearest cell they live
        noise = np.random.default_rng(8).normal(size=sample.shape)
        noise -= (noise * sample).sum(1, keepdims=True) * sample
        noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
        mates = cosine * sample + np.sqrt(1 - cosine**2) * noise
        own = [_distances(h, b) for h, b in zip(self._halves(sample), self.books, strict=True)]
        further = np.zeros(len(sample))
        for d, h, b in zip(own, self._halves(mates), self.books, strict=True):
            further += d[np.arange(len(d)), _distances(h, b).argmin(1)] - d.min(1)
        self.reach = float(np.quantile(further, recall))

    def _halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x[:, :self.half], x[:, self.half:]

    def visits(self, x: np.ndarray) -> list[list[int]]:
        """The cells that each vector visits, nearest first; it lives in the first."""
        d = [_distances(h, b) for h, b in zip(self._halves(x), self.books, strict=True)]
        order = [np.argsort(m, axis=1, kind="stable") for m in d]
        d = [np.take_along_axis(m, o, 1) for m, o in zip(d, order, strict=True)]
        width = len(self.books[1])
        return [[int(o1[i]) * width + int(o2[j]) for i, j in self._nearest(d1.tolist(), d2.tolist())]
                for d1, d2, o1, o2 in zip(*d, *order, strict=True)]

    def _nearest(self, d1: list[float], d2: list[float]):
        """Walk the sums of two sorted lists upward until they are out of reach."""
        last, heap = d1[0] + d2[0] + self.reach, [(d1[0] + d2[0], 0, 0)]
        while heap and heap[0][0] <= last:
            _, i, j = heapq.heappop(heap)
            yield i, j
            if j + 1 < len(d2):
                heapq.heappush(heap, (d1[i] + d2[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(d1):
                heapq.heappush(heap, (d1[i + 1] + d2[0], i + 1, 0))


def _unit(vectors: list, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of length one in double precision, and which vectors can be compared."""
    usable = np.array([v is not None and len(v) == size for v in vectors], bool)
    x = np.array([v for v, ok in zip(vectors, usable, strict=True) if ok], "f8").reshape(-1, size)
    with np.errstate(all="ignore"):
        largest = np.abs(x).max(1, initial=0, keepdims=True)
        x = x / largest  # so that no square runs over
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
    fine = np.isfinite(x).all(1)
    usable[usable] = fine
    return x[fine], usable


def link_vectors(rows: DataFrame, cosine: float = 0.95, recall: float = 0.9, key: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every vector.

    ``n_links`` counts the other vectors with at least ``cosine`` that were found;
    ``component_id`` is the smallest id that a vector reaches over links and ``kept``
    marks it. The codebooks are fitted to at most ``SAMPLE`` vectors, but all are
    indexed. A pair is found if either vector visits the other's cell; ``recall`` is
    aimed at for each of the two ways and for pairs at the limit. Equal vectors
    are looked up once and counted each. Vectors that are null, empty, zero or not
    finite link with nothing, and vectors of different lengths don't link; each length
    has an index of its own. Rows without an id are left out.
    """
    rows = rows.select(rows[key].cast("long").alias("id"), rows[vector_column].alias("v")).where(
        "id IS NOT NULL")
    size = F.coalesce(F.size("v"), F.lit(0))
    lengths = [r["size"] for r in rows.where(size > 0).select(size.alias("size")).distinct().orderBy("size").collect()]
    alone = rows.where(size <= 0).select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found = [_link_length(rows.where(size == n), n, cosine, recall) for n in lengths]
    return reduce(DataFrame.unionByName, found, alone).withColumnRenamed("id", key)


def _link_length(rows: DataFrame, size: int, cosine: float, recall: float) -> DataFrame:
    """``link_vectors`` for (id, v) rows whose vectors have ``size`` components."""
    if size == 1:  # halves need a component each; a zero leaves the cosine as it is
        rows, size = rows.select("id", F.array(F.get("v", F.lit(0)).cast("double"), F.lit(0.0)).alias("v")), 2

    def identify(batches):
        for batch in batches:
            x, usable = _unit(batch["v"].tolist(), size)
            names = np.full(len(batch), None, object)
            names[usable] = [xxhash.xxh3_128_digest(np.asarray(v).tobytes())
                             for v, ok in zip(batch["v"], usable, strict=True) if ok]
            yield pd.DataFrame({"id": batch["id"], "name": names})

    named = staged(rows.mapInPandas(identify, "id long, name binary"), "vector-names")
    copies = staged(named.where("name IS NOT NULL").groupBy("name").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")), "vector-copies")
    n = copies.count()
    firsts = rows.join(sent_if_small(copies.select(F.col("first").alias("id"), "copies")), "id")
    firsts = staged(firsts.dropDuplicates(["id"]), "distinct-vectors")
    sample = firsts.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").toPandas()
    x, _ = _unit(sample["v"].tolist(), size)
    if not len(x):
        return named.select("id", F.lit(0).cast("long").alias("n_links"),
                            F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    codes = int(min(MAX_CODES, max(2, round((n / 16) ** 0.5))))
    grid = rows.sparkSession.sparkContext.broadcast(Grid(x, codes, cosine, recall))  # codebooks

    def place(batches):
        for batch in batches:
            x, usable = _unit(batch["v"].tolist(), size)
            batch = batch[usable]
            visits = grid.value.visits(x) if len(x) else []
            yield pd.DataFrame({"id": batch["id"], "copies": batch["copies"], "v": list(x),
                                "visits": visits})

    placed = firsts.mapInPandas(place, "id long, copies long, v array<double>, visits array<int>")
    placed = placed.select("*", F.explode("visits").alias("key"))
    block = ["key", "first", "second"]
    met = in_blocks(staged(placed, "cells"), "key").repartition(*block).sortWithinPartitions(*block)

    def compare(batches):
        for group in whole_groups(batches, block):
            for _, g in group.groupby(block, sort=False):
                yield from _links(g, cosine)

    found = staged(met.mapInPandas(compare, "id long, links long, root long"), "vector-links")
    joined = components(found.where("root IS NOT NULL").select(F.col("id").alias("a"),
                                                               F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = copies.join(links, copies["first"] == links["id"], "left").drop("id").join(
        joined, F.col("first") == joined["id"], "left").select(
        "name", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"))
    return named.join(staged(classes, "vector-classes"), "name", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.col("id") == F.coalesce("component_id", "id")).alias("kept"))


def _links(g: pd.DataFrame, cosine: float):
    """Count the links in one block of a cell and reduce them to stars.

    A pair counts in the cell where the vector with the smaller id lives. Only if
    the other one does not come there, it counts where that one lives.
    """
    cell, mixed = g["key"].iloc[0], g["first"].iloc[0] != g["second"].iloc[0]
    x, ids = np.array(g["v"].tolist()), g["id"].to_numpy()
    part, copies = g["part"].to_numpy(), g["copies"].to_numpy()
    visits = g["visits"].tolist()
    home = np.array([v[0] for v in visits])
    at_home = np.flatnonzero(home == cell)
    counts, edges = np.zeros(len(g), "i8"), []
    for start in range(0, len(at_home), 500):
        mine = at_home[start:start + 500]
        a, b = np.nonzero(x[mine] @ x.T >= cosine)
        a = mine[a]
        ok = np.where(home[b] == cell, ids[a] < ids[b], True) & (ids[a] != ids[b])
        ok &= ~(mixed & (part[a] == part[b]))
        a, b = a[ok], b[ok]
        twice = np.array([h != cell and i > j and h in visits[k] for h, i, j, k in zip(
            home[b].tolist(), ids[a].tolist(), ids[b].tolist(), a.tolist(), strict=True)], bool)
        a, b = a[~twice], b[~twice]
        np.add.at(counts, a, copies[b])
        np.add.at(counts, b, copies[a])
        edges += _roots([pd.DataFrame({"a": ids[a], "b": ids[b]})]) if len(a) else []
    hit = counts > 0
    yield pd.DataFrame({"id": ids[hit], "links": counts[hit], "root": None}).astype(
        {"root": "Int64"})
    for e in edges:
        yield pd.DataFrame({"id": e["a"], "links": 0, "root": e["b"]})
