"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

from swaplake.llm.spellings import group_spellings, split_words


def near(a: str, b: str) -> bool:
    """Whether one letter more, less or other turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[i:] == b[i + 1:] if len(a) < len(b) else a[i + 1:] == b[i + 1:]


def brute_force(counts: dict[str, int], min_letters: int, min_count: int) -> set[tuple]:
    known = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    others = {w: [o for o in known if near(w, o)] for w in known}
    form = {}
    for w, around in others.items():
        best = min(around, key=lambda o: (-known[o], o), default=None)
        if best is not None and known[best] >= 10 * known[w]:
            form[w] = best

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(others[w]), known.get(form.get(w))) for w, n in known.items()}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    counts: dict[str, int] = {"": 4, "aaaaaaa": 2, "aaaaaaaa": 30, "aaaaaaaaa": 400, "b" * 3000: 3, "b" * 3001: 40,
                              "zzézzzz": 2, "zzÿzzzz": 2, "zzzzzzz": 20, "zzyzzzz": 20, "zyzzzzz": 20}
    for _ in range(400):
        counts["".join(draw.choice("abü") for _ in range(draw.randint(5, 9)))] = draw.choice([1, 2, 3, 30, 400])
    rows = [(w, "other") for w, n in counts.items() for _ in range(n)] + [(None, None)] * 3
    words = spark.createDataFrame(rows, "word string, id string").repartition(5)
    found = [tuple(r) for r in group_spellings(words).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force(counts, 7, 2)


def test_letters_are_runs_of_two_alphabets(spark):
    texts = spark.createDataFrame([(1, "It's ÄRGER÷x Łódź 7up\n"), (2, None), (3, ""), (4, "B")],
                                  "id long, text string")
    got = [tuple(r) for r in split_words(texts, "text", "id").collect()]
    assert got == [(1, "it"), (1, "s"), (1, "Ärger÷x"), (1, "ód"), (1, "up"), (4, "b")]


def test_no_words_give_no_rows(spark):
    assert group_spellings(spark.createDataFrame([], "word string")).collect() == []
