"""Document quality learned from good examples and unmarked text.

Good documents are easy to name; a fair sample of all the ways to be bad is not.
So the classifier learns from trusted good documents and plain web text that
nobody has judged. If a share ``prior`` of web text is good, the risk of calling
web text bad, less that of calling good documents bad, is the risk on bad
documents alone. On a sample this difference can fall below zero, which means
that the model learns single rows by heart; training then takes it back up
(non-negative risk). The prior itself is estimated from how a first model ranks
held-back rows of both kinds.

A text is described by how its kinds of characters follow each other and by how
often a word is said again at once. That takes one pass and no vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

#: Kinds of bytes; every other byte below 128 is a control character or a blank.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "\n", ".", ",",
         "!?", ":;", "'\"", "-_/\\", "()[]{}", "#*$%&|<>", "+=~^`@"]
_KIND_OF = np.full(256, len(KINDS), np.uint16)
for _kind, _bytes in enumerate(KINDS):
    _KIND_OF[list(_bytes.encode())] = _kind
_KIND_OF[128:] = len(KINDS) + 1
_N_KINDS = len(KINDS) + 2
#: Pairs of kinds, the share of repeated words, and a constant for texts of any length.
N_FEATURES = _N_KINDS**2 + 2


class QualityModel(NamedTuple):
    """Weights of the features, and the estimated share of good documents."""
    weights: np.ndarray
    prior: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """How likely each row is good, between 0 and 1."""
        return _sigmoid(x @ self.weights)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def text_features(text: str | None) -> np.ndarray:
    """The features of a whole text; a null one counts as empty."""
    kinds = _KIND_OF[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)]
    pairs = np.bincount(kinds[:-1] * _N_KINDS + kinds[1:], minlength=_N_KINDS**2)
    words = (text or "").split()
    again = sum(map(eq, words, words[1:])) / max(len(words), 1)
    return np.concatenate([np.sqrt(pairs / max(len(kinds) - 1, 1)), [np.sqrt(again), 1.0]])


def _train(good: np.ndarray, web: np.ndarray, prior: float | None, steps: int = 600) -> np.ndarray:
    """Weights that minimise the non-negative risk; without a prior, those that
    tell the two samples apart."""
    w, speed, size = np.zeros(good.shape[1]), np.zeros(good.shape[1]), np.zeros(good.shape[1])
    for step in range(1, steps + 1):
        p, u = good @ w, web @ w
        # slopes of the logistic loss for calling a row good, and for calling it bad
        good_as_good = -good.T @ _sigmoid(-p) / len(p)
        good_as_bad = good.T @ _sigmoid(p) / len(p)
        web_as_bad = web.T @ _sigmoid(u) / len(u)
        if prior is None:
            slope = good_as_good + web_as_bad
        else:
            on_bad = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
            slope = web_as_bad - prior * good_as_bad
            slope = prior * good_as_good + slope if on_bad >= 0 else -slope
        slope = slope + 1e-4 * w
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        w = w - 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return w


def estimate_prior(good: np.ndarray, web: np.ndarray, least_share: float = 0.2) -> float:
    """The share of web text that is good, from scores of held-back rows.

    Above any score lies at least ``prior`` times the share of good documents that
    lie there, and no more where no bad document comes so high: the smallest ratio
    is the estimate. Scores that fewer than ``least_share`` of the good documents
    reach say too little.
    """
    cuts = np.quantile(good, np.linspace(0, 1 - least_share, 50))
    ratios = [(web >= c).mean() / (good >= c).mean() for c in cuts]
    return float(np.clip(min(ratios), 0.01, 0.99))


def train_model(good: np.ndarray, web: np.ndarray) -> QualityModel:
    """Train on features of good documents and of unjudged text, both in any fixed order."""
    if not len(good) or not len(web):
        raise ValueError("training needs good documents and web text")
    first = _train(good[::2], web[::2], None)
    held_back = [rows[1::2] if len(rows) > 1 else rows for rows in (good, web)]
    prior = estimate_prior(*[rows @ first for rows in held_back])
    return QualityModel(_train(good, web, prior), prior)


def _with_features(docs: DataFrame, key: str) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"key": batch["key"], "good": batch["good"],
                                "x": [text_features(t) for t in batch["text"]]})
    return docs.mapInPandas(run, f"key {docs.schema[key].dataType.simpleString()}, good boolean, x array<double>")


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                max_rows: int = 4_000, key: str = "doc_id", text_column: str = "text") -> QualityModel:
    """Train on a bounded sample of documents.

    ``labels`` has (key, quality); only marks of 1 are used, as trusted good documents.
    ``usable`` is a condition on the key that all training rows must meet. Of good
    documents and of all documents ``max_rows`` each are drawn, by the smallest hash
    of their key; only their features reach the driver.
    """
    usable = F.lit(True) if usable is None else usable
    order = [F.xxhash64(key), F.col(key)]
    good = labels.where((F.col("quality") == 1) & usable).select(key).distinct().orderBy(*order).limit(max_rows)
    web = docs.where(usable).select(key).distinct().orderBy(*order).limit(max_rows)
    drawn = good.withColumn("good", F.lit(True)).union(web.withColumn("good", F.lit(False)))
    rows = docs.select(key, F.col(text_column).alias("text")).join(F.broadcast(drawn), key)
    sample = _with_features(rows.withColumnRenamed(key, "key"), "key").toPandas().sort_values(
        ["key", "good"], kind="stable")
    x = np.stack(sample["x"]) if len(sample) else np.zeros((0, N_FEATURES))
    is_good = sample["good"].to_numpy(bool)
    return train_model(x[is_good], x[~is_good])


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3,
                  text_column: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher for better text) and ``predicted`` (1 from
    ``threshold`` on) and drop the text.

    Whole texts are read. A null text is scored as an empty one; columns of the added
    names are replaced; repeated rows stay.
    """
    added = ("score", "predicted")
    kept = docs.select(*[f"`{c}`" for c in docs.columns if c not in added or c == text_column])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array([text_features(t) for t in batch[text_column]]).reshape(-1, N_FEATURES)
            scores = model.scores(x)
            yield batch.drop(columns=text_column).assign(
                score=scores, predicted=(scores >= threshold).astype("int32"))

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields if f.name != text_column]
    return kept.mapInPandas(run, ", ".join([*fields, "score double", "predicted int"]))
