"""Document quality by a learned decision list.

Each rule is a conjunction of thresholds on text statistics that marks a document
as poor, as in ``dup_line_share >= 0.41 and words < 300``. Rules are learned one
after another by sequential covering: a rule grows condition by condition on two
thirds of the rows still uncovered, is pruned on the other third, and takes the
rows it covers out. The list becomes one Spark ``CASE`` expression, so a
judgement can be read and costs no Python.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

_WORD = re.compile("[^\x20\x09-\x0D]+")
_SYMBOL = re.compile(r"[#*$%&|<>]")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_distinct_words", "n_upper", "n_digits", "n_lines"]
#: The statistics that rules may test, as SQL over the counts.
FEATURES = {
    "words": "n_words",
    "mean_word": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
}
Rule = list[tuple[str, str, float]]


def count_text(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; zeros for null."""
    words = _WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if _WORD.search(line)]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    seen: dict[tuple, int] = {}
    repeated = bytearray(len(words))
    for i, window in enumerate(windows):
        first = seen.setdefault(window, i)
        if first != i:
            repeated[first:first + 3] = repeated[i:i + 3] = b"\1\1\1"
    joined = "".join(words)
    return (len(words), len(joined), len(_SYMBOL.findall(joined)), len(lines) - len(set(lines)),
            sum(repeated), len(set(words)), sum(map(str.isupper, joined)),
            sum(map(str.isdigit, joined)), len(lines))


def text_counts(docs: DataFrame, text_column: str = "text", keep_text: bool = False) -> DataFrame:
    """Add the ``COUNTS`` of each text and drop the text unless it is to be kept.

    Other columns with such names are replaced.
    """
    dropped = [] if keep_text else [text_column]
    kept = docs.select(*[f"`{c}`" for c in docs.columns if c not in COUNTS or c == text_column])

    def run(batches):
        for batch in batches:
            counts = pd.DataFrame(list(map(count_text, batch[text_column])), columns=COUNTS,
                                  index=batch.index, dtype="int64")
            yield pd.concat([batch.drop(columns=dropped), counts], axis=1)

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields
              if f.name not in dropped]
    return kept.mapInPandas(run, ", ".join([*fields, *(f"{c} long" for c in COUNTS)]))


def _covers(rule: Rule, x: dict[str, np.ndarray], n: int) -> np.ndarray:
    mask = np.ones(n, bool)
    for name, sign, bound in rule:
        mask &= x[name] >= bound if sign == ">=" else x[name] < bound
    return mask


def _grow(x: dict[str, np.ndarray], poor: np.ndarray) -> Rule:
    """Add the condition with the best information gain until no good row is covered."""
    rule, inside = [], np.ones(len(poor), bool)
    while inside.any() and not poor[inside].all() and len(rule) < 5:
        p, n = poor[inside].sum(), inside.sum()
        best, most = None, 1e-9
        for name, values in x.items():
            v = values[inside]
            order = np.argsort(v, kind="stable")
            v, hits = v[order], np.concatenate([[0], np.cumsum(poor[inside][order])])
            cuts = np.flatnonzero(v[1:] > v[:-1]) + 1
            for sign, tp, size in ((">=", p - hits[cuts], n - cuts), ("<", hits[cuts], cuts)):
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(tp > 0, tp * (np.log2(tp / size) - np.log2(p / n)), 0)
                if len(gain) and gain.max() > most:
                    k = cuts[gain.argmax()]
                    best, most = (name, sign, float(v[k - 1] + v[k]) / 2), gain.max()
        if best is None:
            break
        rule.append(best)
        inside &= _covers([best], x, len(poor))
    return rule


def learn_rules(rows: pd.DataFrame, poor: np.ndarray, precision: float = 0.9,
                seed: int = 7) -> list[Rule]:
    """An ordered list of rules that mark poor rows.

    A rule stays if it is right in at least ``precision`` of the rows it covers,
    both where it grew and where it was pruned; the first that is not ends the list.
    """
    x = {name: rows[name].to_numpy(float) for name in FEATURES}
    draw, rules, left = np.random.default_rng(seed), [], np.ones(len(poor), bool)
    while (poor & left).sum() >= 5:
        at = draw.permutation(np.flatnonzero(left))
        grow, prune = at[: 2 * len(at) // 3], at[2 * len(at) // 3:]
        part = lambda rows: {k: v[rows] for k, v in x.items()}
        rule = _grow(part(grow), poor[grow])

        def worth(r: Rule) -> float:
            hit = poor[prune][_covers(r, part(prune), len(prune))]
            return (2 * hit.sum() - len(hit)) / (len(hit) + 1)

        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=[])
        covered = _covers(rule, x, len(poor)) & left
        right = [poor[s][covered[s]] for s in (grow, prune)]
        if not rule or covered.sum() < 5 or any(len(r) and r.mean() < precision for r in right):
            break
        rules.append(rule)
        left &= ~covered
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """The number of the first rule that a row meets, from 1; null if it meets none."""
    found = F.lit(None).cast("int")
    for k in range(len(rules), 0, -1):
        met = F.lit(True)
        for name, sign, bound in rules[k - 1]:
            value = F.expr(FEATURES[name])
            met &= value >= bound if sign == ">=" else value < bound
        found = F.when(met, F.lit(k)).otherwise(found)
    return found


def fit_rules(docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000,
              key: str = "doc_id", text_column: str = "text") -> list[Rule]:
    """Learn the list from a bounded sample of labelled documents.

    ``labels`` has (key, quality), where 0 marks poor documents. At most
    ``max_training_rows`` labels are drawn, those with the smallest hash of their
    key. Without labels there are no rules; null or repeated labels do no harm.
    """
    marks = labels.where("quality IS NOT NULL").groupBy(labels[key].alias("_key")).agg(
        F.min("quality").alias("_quality")).orderBy(F.xxhash64("_key"), "_key").limit(max_training_rows)
    rows = docs.select(docs[key].alias("_doc"), docs[text_column].alias("_text"))
    rows = rows.join(F.broadcast(marks), F.col("_doc") == F.col("_key")).drop("_key")
    sample = text_counts(rows, "_text").select("_doc", "_quality", *[
        F.expr(e).cast("double").alias(n) for n, e in FEATURES.items()]).toPandas()
    sample = sample.sort_values(["_doc", *FEATURES], ignore_index=True)
    return learn_rules(sample, (sample["_quality"] == 0).to_numpy()) if len(sample) else []


def judge_quality(docs: DataFrame, rules: list[Rule], text_column: str = "text",
                  keep_text: bool = False) -> DataFrame:
    """Add counts, ``base_failed``, ``rule`` and ``kept`` to each document.

    ``base_failed`` holds for texts under 50 words or with more than half of their
    words in repeated 3-word windows. ``kept`` is false for these and where a rule
    is met. Null and empty texts have no words and fail. Repeated rows stay, and
    columns of the added names are replaced.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return text_counts(docs.drop("base_failed", "rule", "kept"), text_column, keep_text).withColumns(
        {"base_failed": failed, "rule": first_rule(rules)}).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull())
