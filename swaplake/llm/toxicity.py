"""Toxic spans and document scores with a linear-chain conditional random field.

The field tags each word of a line as ordinary or toxic; lines of over 200 words
are tagged in stretches. It weighs a word by its
form and its edges and lets a tag depend on the tag before; forward and backward
passes give each word's probability. Documents are labelled but words are not,
so the first word tags come from words and stems that toxic documents hold far
more often than chance allows; the field then tags the toxic documents anew and
is trained again.

A document's score is the probability of its most toxic word on a scale that is
fitted to the training documents, so that long clean texts do not add up.
"""

from __future__ import annotations

import math
import re
import zlib
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

_WORD = re.compile(r"\w+")
#: Weights are found by a hash of the feature.
WEIGHTS = 1 << 18
#: Words scored together; bounds memory, as a longer text is taken alone.
CHUNK_WORDS = 300_000
#: Words that are tagged as one chain at most.
STRETCH = 200


def features(word: str) -> list[str]:
    """What the field sees of a word: its form, beginnings and ending in lower case."""
    w = word.lower()
    return ["=" + w, *(f"^{w[:k]}" for k in range(3, 7) if len(w) >= k), w[-3:] + "$"]


def _slots(word: str) -> list[int]:
    return [zlib.crc32(f.encode("utf-8", "replace")) % WEIGHTS for f in features(word)]


class Chains:
    """Lines of words laid out by position, so that all lines advance together."""

    def __init__(self, lengths: np.ndarray):
        order = np.argsort(-lengths, kind="stable")
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])[order]
        self.active = [int(n) for n in np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0)), side="left")]
        self.starts = starts

    def marginals(self, gain: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability of being toxic, and expected counts of tag pairs.

        ``gain`` is a word's log weight for toxic over ordinary; ``moves`` holds the
        weights of tag pairs.
        """
        psi = np.exp(np.clip(gain, -30, 30))
        n = len(gain)
        front, back = np.ones((n, 2)), np.ones((n, 2))
        pairs, last = np.zeros((2, 2)), None
        for t, k in enumerate(self.active):
            at = self.starts[:k] + t
            a = np.ones((k, 2)) if last is None else last[:k] @ moves
            a[:, 1] *= psi[at]
            last = a / a.sum(1, keepdims=True)
            front[at] = last
        for t in range(len(self.active) - 2, -1, -1):
            at = self.starts[:self.active[t + 1]] + t
            ahead = back[at + 1].copy()
            ahead[:, 1] *= psi[at + 1]
            both = front[at][:, :, None] * moves * ahead[:, None, :]
            pairs += (both / both.sum((1, 2), keepdims=True)).sum(0)
            b = ahead @ moves.T
            back[at] = b / b.sum(1, keepdims=True)
        tags = front * back
        return tags[:, 1] / tags.sum(1), pairs


def _split(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """All words, the words in each stretch, and the words in each text."""
    words, lines, sizes = [], [], []
    for text in texts:
        before = len(words)
        for line in text.split("\n"):
            found = _WORD.findall(line)
            words += found
            while found:
                lines.append(len(found[:STRETCH]))
                found = found[STRETCH:]
        sizes.append(len(words) - before)
    return words, np.array(lines, "i8"), np.array(sizes, "i8")


@dataclass
class ToxicTagger:
    """A trained field; small enough to send to every task."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(WEIGHTS, "f4"))
    bias: float = -8.0
    moves: np.ndarray = field(default_factory=lambda: np.ones((2, 2)))
    scale: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))

    def gains(self) -> dict[str, float]:
        """A table of word weights that fills itself."""
        weights, bias = self.weights, self.bias

        class Gains(dict):
            def __missing__(self, word):
                if len(self) > 500_000:
                    self.clear()
                value = self[word] = bias + float(weights[_slots(word)].sum())
                return value

        return Gains()

    def tag(self, texts: list[str], gains: dict[str, float]) -> list[np.ndarray]:
        """The toxic probability of each word of each text, in order."""
        words, lines, sizes = _split(texts)
        gain = np.fromiter(map(gains.__getitem__, words), float, len(words))
        p, _ = Chains(lines).marginals(gain, self.moves)
        return np.split(p, np.cumsum(sizes)[:-1]) if len(texts) else []

    def score(self, p: np.ndarray) -> float:
        """The document's score from its words' probabilities."""
        x = self.scale @ _summary(p)
        return float(1 / (1 + math.exp(-max(-30.0, min(30.0, x)))))


def _summary(p: np.ndarray) -> np.ndarray:
    top = min(max(float(p.max(initial=0)), 1e-6), 1 - 1e-6)
    return np.array([1.0, math.log(top / (1 - top))])


def _first_tags(texts: list[str], toxic: np.ndarray) -> set[str]:
    """Features that so many toxic documents and hardly any others hold.

    If toxic documents were a random draw, a feature of k documents would stand
    in toxic ones alone with a chance of share ** k; the chance must be too small
    for any of the features to reach it.
    """
    counts: dict[str, list[int]] = {}
    for text, is_toxic in zip(texts, toxic.tolist(), strict=True):
        for f in {f for w in set(_WORD.findall(text)) for f in features(w)[:-1]}:
            counts.setdefault(f, [0, 0])[is_toxic] += 1
    share = max(toxic.mean(), 1e-3)
    enough = math.log(max(2, sum(k > 1 for _, k in counts.values()))) / -math.log(share)
    return {f for f, (clean, k) in counts.items() if k >= max(3, enough) and clean * 50 <= k}


def train_tagger(texts: list[str], toxic: np.ndarray, steps: int = 30,
                 max_stretches: int = 3_000) -> ToxicTagger:
    """Train on documents with labels; with one kind of label alone nothing is toxic.

    The field learns from at most ``max_stretches`` stretches, half of them with
    tagged words if there are as many; all documents count for the first tags and
    for the final scale.
    """
    tagger = ToxicTagger()
    marks = _first_tags(texts, toxic) if 0 < toxic.sum() < len(toxic) else set()
    if not marks:
        return tagger
    words, lines, sizes = _split(texts)
    in_toxic = np.repeat(toxic, sizes)
    is_marked: dict[str, bool] = {w: not marks.isdisjoint(features(w)) for w in set(words)}
    tags = np.fromiter(map(is_marked.__getitem__, words), bool, len(words)) & in_toxic
    line_of = np.repeat(np.arange(len(lines)), lines)
    has_tag = np.bincount(line_of, tags, len(lines)) > 0
    draw = np.random.default_rng(7)
    some = [draw.permutation(np.flatnonzero(m))[:max_stretches // 2] for m in (has_tag, ~has_tag)]
    chosen = np.zeros(len(lines), bool)
    chosen[np.concatenate(some)] = True
    at = np.flatnonzero(chosen[line_of])
    tagger = _train_field([words[i] for i in at], lines[chosen], tags[at], in_toxic[at], steps)
    gains = tagger.gains()
    x = np.array([_summary(p) for i in range(0, len(texts), 200)
                  for p in tagger.tag(texts[i:i + 200], gains)])
    for _ in range(60):  # Newton's steps for a logistic fit, kept short and near 0 by a penalty
        q = 1 / (1 + np.exp(-np.clip(x @ tagger.scale, -30, 30)))
        curve = (x * (q * (1 - q))[:, None]).T @ x + 0.02 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (toxic - q) - 0.02 * tagger.scale)
        tagger.scale = tagger.scale + step / max(1.0, np.abs(step).max())
    return tagger


def _train_field(words: list[str], lines: np.ndarray, tags: np.ndarray, in_toxic: np.ndarray,
                 steps: int) -> ToxicTagger:
    """Fit the weights to word tags by gradient steps, tag toxic texts anew, and fit again."""
    known: dict[str, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), "i8", len(words))
    slots = [_slots(w) for w in known]
    used, flat = np.unique(np.concatenate(slots), return_inverse=True)
    owner = np.repeat(np.arange(len(known)), [len(s) for s in slots])
    chains, n = Chains(lines), len(used)
    inner = np.ones(len(words), bool)
    inner[np.concatenate([[0], np.cumsum(lines)[:-1]])] = False
    later = np.flatnonzero(inner)  # words with one before them in their stretch
    for _ in range(2):
        seen = np.zeros((2, 2))
        np.add.at(seen, (tags[later - 1].astype(int), tags[later].astype(int)), 1)
        params, speed, size = np.zeros(n + 5), np.zeros(n + 5), np.zeros(n + 5)
        params[n] = -6
        for step in range(1, steps + 1):
            moves = np.exp(params[n + 1:].reshape(2, 2))
            gain = params[n] + np.bincount(owner, params[flat], len(known))
            p, pairs = chains.marginals(gain[ids], moves)
            miss = np.bincount(ids, tags - p, len(known))
            slope = np.concatenate([np.bincount(flat, miss[owner], n), [miss.sum()],
                                    (seen - pairs).ravel()]) - 0.05 * params
            speed = 0.8 * speed + 0.2 * slope
            size = 0.95 * size + 0.05 * slope**2
            params += 0.3 * (speed / (1 - 0.8**step)) / (np.sqrt(size / (1 - 0.95**step)) + 1e-3)
        tags = (p >= 0.5) & in_toxic
    weights = np.zeros(WEIGHTS, "f4")
    weights[used] = params[:n]
    return ToxicTagger(weights, float(params[n]), np.exp(params[n + 1:].reshape(2, 2)))


def fit_tagger(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
               max_documents: int = 4_000, max_chars: int = 20_000, key: str = "doc_id",
               text_column: str = "text") -> ToxicTagger:
    """Train on a bounded sample of labelled documents.

    ``labels`` has (key, toxic). ``usable`` is a condition on the labels' columns that
    training rows must meet. At most ``max_documents`` labels are drawn, by the
    smallest hash of their key and a third of them toxic if there are as many; of
    their documents those of up to ``max_chars`` characters are used.
    """
    marks = labels.where(F.col("toxic").isNotNull() & (F.lit(True) if usable is None else usable))
    marks = marks.groupBy(labels[key].alias("_key")).agg(F.max("toxic").alias("_toxic"))
    order, few = [F.xxhash64("_key"), F.col("_key")], max_documents // 3
    drawn = marks.where("_toxic = 1").orderBy(*order).limit(few).union(
        marks.where("_toxic = 0").orderBy(*order).limit(max_documents - few))
    rows = docs.select(docs[key].alias("_doc"), docs[text_column].alias("_text")).where(
        F.length("_text").between(1, max_chars))
    sample = rows.join(F.broadcast(drawn), F.col("_doc") == F.col("_key")).select(
        "_doc", "_text", "_toxic").toPandas().sort_values(["_doc", "_text"])
    return train_tagger(sample["_text"].tolist(), sample["_toxic"].to_numpy(int) == 1)


def score_toxicity(docs: DataFrame, tagger: ToxicTagger, threshold: float = 0.7,
                   text_column: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``score``, ``predicted`` and ``spans``, and drop the text unless it is to be kept.

    ``score`` lies between 0 and 1, ``predicted`` is 1 from ``threshold`` on, and
    ``spans`` lists the toxic words as (start, stop, probability), offsets in code
    points. Whole texts are read. A null or empty text has the lowest score and no
    spans; columns of the added names are replaced.
    """
    added = ("score", "predicted", "spans")
    kept = docs.select(*[f"`{c}`" for c in docs.columns if c not in added or c == text_column])
    dropped = [] if keep_text else [text_column]
    sent = docs.sparkSession.sparkContext.broadcast(tagger)  # about 1 MB, whatever the input

    def chunks(texts: list[str]):
        start = size = 0
        for i, text in enumerate(texts):
            if size and size + len(text) > 5 * CHUNK_WORDS:
                yield texts[start:i]
                start, size = i, 0
            size += len(text)
        yield texts[start:]

    def spans(text: str, p: np.ndarray) -> list[dict]:
        if not (p >= 0.5).any():
            return []
        found = (m for line in re.finditer(r"[^\n]+", text)
                 for m in _WORD.finditer(text, line.start(), line.end()))
        return [{"start": m.start(), "stop": m.end(), "probability": float(q)}
                for m, q in zip(found, p, strict=True) if q >= 0.5]

    def run(batches):
        model = sent.value
        gains = model.gains()
        for batch in batches:
            scores, places = [], []
            for texts in chunks([t or "" for t in batch[text_column]]):
                for text, p in zip(texts, model.tag(texts, gains), strict=True):
                    scores.append(model.score(p))
                    places.append(spans(text, p))
            yield batch.drop(columns=dropped).assign(
                score=scores, predicted=[int(s >= threshold) for s in scores], spans=places)

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields
              if f.name not in dropped]
    return kept.mapInPandas(run, ", ".join([
        *fields, "score double, predicted int",
        "spans array<struct<start:int,stop:int,probability:double>>"]))
