"""The quality classifier on made-up good and poor text."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from swaplake.llm.quality_classifier import (N_FEATURES, estimate_prior, fit_quality, score_quality,
                                             text_features)

DRAW = random.Random(3)


def document(poor: bool) -> str:
    words = ["".join(DRAW.choice("abcdefghij") for _ in range(DRAW.randint(2, 9))) for _ in range(80)]
    if not poor:
        return " ".join(words).capitalize() + "."
    return DRAW.choice([" | ".join(words), "!! ".join(words).upper(), " ".join(w for w in words for _ in "1234")])


def test_good_and_poor_documents_are_told_apart(spark):
    poor = [DRAW.random() < 0.3 for _ in range(900)]
    rows = [(i, document(p), "x") for i, p in enumerate(poor)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    # marks of poor documents are never read: here they are wrong
    labels = spark.createDataFrame([(i, 1 if i % 3 else 0) for i, p in enumerate(poor) if not p and i < 600],
                                   "doc_id long, quality int")
    model = fit_quality(docs, labels, usable=F.col("doc_id") < 600)
    assert abs(model.prior - 0.7) < 0.12
    found = {r.doc_id: r.predicted for r in score_quality(docs, model).collect()}
    right = [found[i] == (not poor[i]) for i in range(600, 900)]
    assert np.mean(right) > 0.97


def test_odd_texts_have_a_score(spark):
    docs = spark.createDataFrame([(1, "One text."), (2, "And another one."), (3, None), (None, "")],
                                 "doc_id long, text string")
    model = fit_quality(docs, spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int"))
    long = spark.createDataFrame([(None, None), (5, ""), (5, ""), (6, "word " * 400_000), (7, "퟿\U0001f4a7")],
                                 "doc_id long, text string")
    scores = {}
    for r in score_quality(long, model).collect():
        assert 0 <= r.score <= 1
        scores.setdefault(r.doc_id, []).append(r.score)
    assert len(scores[5]) == 2 and scores[5][0] == scores[None][0]
    assert score_quality(docs.limit(0), model).collect() == []


def test_features_follow_the_text():
    assert text_features(None).shape == text_features("a b").shape == (N_FEATURES,)
    assert text_features("x x x y")[-2] == np.sqrt(0.5)


def test_prior_is_the_smallest_ratio_above_a_score():
    good, bad = np.linspace(1, 2, 1000), np.linspace(0, 1.2, 1000)
    assert abs(estimate_prior(good, np.concatenate([good[::2], bad[::2]])) - 0.5) < 0.02
