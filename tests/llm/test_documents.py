"""Sharding, links, lines, page text, quality and toxicity on small made-up rows."""

from __future__ import annotations

import random

import numpy as np

from swaplake.llm import line_dedup, linking, shingle_join, staging
from swaplake.llm.line_dedup import HASHES, MAX_BITS, drop_repeated_lines, edit_distance, simhashes
from swaplake.llm.linking import components
from swaplake.llm.main_text import extract_main_text, main_text
from swaplake.llm.quality_rules import count_text, fit_rules, judge_quality
from swaplake.llm.sharding import MULTIPLIER, shard_rows
from swaplake.llm.shingle_join import link_documents
from swaplake.llm.toxicity import fit_tagger, score_toxicity
from swaplake.llm.vector_links import link_vectors

DRAW = random.Random(11)
VOCABULARY = ["".join(DRAW.choice("abcdefghij") for _ in range(6)) for _ in range(2000)]


def words(n: int) -> list[str]:
    return [DRAW.choice(VOCABULARY) for _ in range(n)]


def groups(links: list[tuple[int, int]], nodes) -> dict[int, int]:
    """The smallest node that each node reaches."""
    low = {n: n for n in nodes}
    while True:
        before = dict(low)
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
        if low == before:
            return low


def jump(key: int, shards: int) -> int:
    key, at, ahead = key % 2**64, -1, 0
    while ahead < shards:
        at, key = ahead, (key * MULTIPLIER + 1) % 2**64
        ahead = int((at + 1) * (2**31 / ((key >> 33) + 1)))
    return at


def test_shards_follow_the_jumps_and_slots_have_no_gaps(spark):
    keys = [*range(-20, 400), 2**63 - 1, -2**63, 7, None, None]
    rows = spark.createDataFrame([(k, "x") for k in keys], "doc_id long, slot string")
    found = shard_rows(rows.repartition(5), 10).collect()
    slots: dict[int, list[int]] = {}
    for r in sorted(found, key=lambda r: (r.doc_id is not None, r.doc_id)):
        assert (r.shard, r.grown_shard) == (jump(r.doc_id or 0, 10), jump(r.doc_id or 0, 11))
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(found) == len(keys)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_rows(rows.limit(0), 10).count() == 0


def test_components_of_chains_and_clumps(spark):
    edges = [(i, i + 1) for i in range(200)] + [
        (1000 + DRAW.randrange(90), 1000 + DRAW.randrange(90)) for _ in range(60)]
    found = components(spark.createDataFrame(edges, "a long, b long").repartition(9)).collect()
    expected = groups(edges, {n for e in edges for n in e})
    assert {r.id: r.component for r in found} == {
        n: c for n, c in expected.items() if any(n in e and e[0] != e[1] for e in edges)}


def test_components_of_more_edges_than_a_task_takes(spark, monkeypatch):
    monkeypatch.setattr(linking, "EDGES", 20)
    test_components_of_chains_and_clumps(spark)


def test_small_tables_link_in_few_jobs(spark, monkeypatch):
    names, staged = [], linking.staged
    for module in (linking, staging):
        monkeypatch.setattr(module, "staged", lambda df, name: names.append(name) or staged(df, name))
    text = words(150)
    docs = [(i, " ".join([*text[:i], "other", *text[i + 1:]])) for i in (5, 20, 35)] + [(50, " ".join(words(60)))]
    found = link_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {5: 5, 20: 5, 35: 5, 50: 50}
    assert names.count("stars") == 1 and "edges" not in names


def test_near_duplicate_documents_match_brute_force(spark):
    texts: list[str | None] = [None, "", " \n", "one two", "One  TWO", "Ä b c d e", "ä b c d e"]
    for n in (5, 9, 40, 130, 400):
        for _ in range(4):
            base = words(n)
            texts.append(" ".join(base))
            for edits in range(4):
                copy = list(base)
                for _ in range(edits * max(1, n // 60)):
                    copy[DRAW.randrange(n)] = DRAW.choice(VOCABULARY)
                texts.append(" ".join(copy).upper())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def shingles(text):
        w = "".join(c.lower() if c < "\x80" else c for c in text or "").split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    expected = groups(links, range(len(texts)))
    found = link_documents(docs.repartition(4)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(sets[i]), expected[i]) for i in range(len(texts))}


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(60, 16))
    x = np.concatenate([base, base[:30] + 0.05 * draw.normal(size=(30, 16)), base[:3], base[:3]])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0]), (904, [])]
    found = {r.vec_id: r for r in link_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    expected = near.sum(1)
    n_links = np.array([found[i].n_links for i in range(len(x))])
    assert (n_links <= expected).all() and n_links.sum() >= 0.9 * expected.sum()
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)


def test_vectors_link_with_those_of_their_length(spark):
    rows = [(5, [1.0, 2.0, 3.0]), (4, [2.0, 4.0, 6.0]), (3, [1.0, 2.0]), (2, [1.0, 2.0]), (1, [3.0]), (0, [4.0]),
            (6, [-1.0]), (7, [1.0, 2.0, -3.0])]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        5: (1, 4, False), 4: (1, 4, True), 3: (1, 2, False), 2: (1, 2, True), 1: (1, 0, False), 0: (1, 0, True),
        6: (0, 6, True), 7: (0, 7, True)}


def test_repeated_lines_go_once(spark):
    first, two = words(60), " ".join(words(30))
    one, changed = " ".join(first), " ".join([*first[:20], "other", *first[21:]]).upper() + " !"
    docs = [(1, f"{one}\nHi there"), (2, f"Hi there\n{changed}\n{two}"), (3, two), (4, None), (5, "")]
    found = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in found} == {
        1: (docs[0][1], 0), 2: (two, 2), 3: ("", 1), 4: (None, 0), 5: ("", 0)}


def test_an_exact_copy_leaves_no_short_lines(spark):
    text = f"Title 1\n\n{' '.join(words(20))}\n* * *\nAll rights reserved."
    docs = [(1, text), (2, text), (3, "Title 2\nall  rights reserved.")]
    found = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in found} == {
        1: (text, 0), 2: ("", 4), 3: ("Title 2", 1)}


def test_changed_lines_of_any_length_are_found(spark):
    docs, expected = [], {}
    for n in (5, 6, 8, 12, 20, 50, 100):
        for _ in range(12):
            line = words(n)
            docs.append((len(docs), " ".join(line)))
            copy = list(line)
            for at in DRAW.sample(range(n), n // 5):
                copy[at] = DRAW.choice(VOCABULARY)
            a, b = " ".join(line), " ".join(copy)
            docs.append((len(docs), b))
            expected[len(docs) - 1] = int(len(a) - edit_distance(a, b) >= 0.8 * len(a))
    found = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sum(expected.values()) > 60
    assert {r.doc_id: r.n_removed for r in found} == {i: expected.get(i, 0) for i, _ in docs}


def test_word_hashes_stay_small():
    for hashes, names in ((line_dedup._WordHashes(), map(str, range(150_000))),
                          (shingle_join._WordHashes(), (b"%d" % i for i in range(150_000)))):
        assert max(len(hashes) for name in names if hashes[name]) <= 100_001


def test_edit_distance():
    assert [edit_distance(*p) for p in (("", ""), ("abc", ""), ("kitten", "sitting"), ("ab", "ba"))] \
        == [0, 3, 3, 2]


def test_main_text_leaves_page_furniture_out(spark):
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body>
    <header>Site name</header><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies.</div>
    <article><h1>A &amp; B</h1><p>First   paragraph, with <b>bold</b> words; and more.<p>Second one.
    </article><section id="comments"><p>I agree, I agree, I agree, very much so.</p></section>
    <footer>&copy; 2020</footer></body></html>"""
    expected = "A & B\nFirst paragraph, with bold words; and more.\nSecond one."
    assert main_text(page) == expected
    rows = spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", None), (4, "<p", None)],
                                 "page_id long, html string, text string")
    found = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(rows).collect()}
    assert found[1] == (expected, len(expected)) and found[2] == found[3] == ("", 0)


def test_text_counts():
    counts = dict(zip(["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
                      count_text("a b c d\na b c d\n\n\n#x a b c"), strict=False))
    assert counts == {"n_words": 12, "word_chars": 13, "n_symbols": 1, "n_dup_lines": 1,
                      "n_repeat_words": 11}
    assert set(count_text(None)) == {0}


def test_learned_rules_find_poor_texts(spark):
    rows = [(i, " ".join(words(80)) if i % 4 else " ".join(w + "***" for w in words(80)))
            for i in range(200)] + [(500, None), (501, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 4 > 0) quality").where("doc_id < 120")
    judged = judge_quality(docs, fit_rules(docs, labels)).collect()
    assert all(r.kept == (r.doc_id % 4 > 0 and r.doc_id < 500) for r in judged)
    assert judge_quality(docs, fit_rules(docs, labels.limit(0))).where("kept").count() == 200


def test_toxic_words_are_found_in_held_out_texts(spark):
    bad = ["gnarfle", "gnarflix", "blorptang"]  # made-up words that mark toxic texts
    rows = []
    for i in range(400):
        text = words(40)
        if i % 4 == 0:
            text[DRAW.randrange(40)], text[DRAW.randrange(40)] = bad[i % 3], bad[i // 4 % 3]
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 4 = 0) toxic").where("doc_id < 300")
    found = {r.doc_id: r for r in score_toxicity(docs, fit_tagger(docs, labels)).collect()}
    assert all(found[i].predicted == (i % 4 == 0) for i in range(300, 400))
    text = dict(rows)[300]
    assert {text[s.start:s.stop] for s in found[300].spans} <= set(bad) and found[300].spans
    assert found[900].predicted == found[901].predicted == 0


def test_tables_of_figures_keep_their_rows(spark):
    rows = ["2021 12 34 56 78 90 11", "2022 98 76 51 39 44 27", "Plain words stand in this line too"]
    docs = spark.createDataFrame([(1, "\n".join(rows)), (2, "other\n" + rows[0])], "doc_id long, text string")
    found = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert found == {1: "\n".join(rows), 2: "other"}


def test_simhash_of_a_text_does_not_depend_on_its_neighbours():
    texts = [" ".join(words(n)) for n in (5, 9, 40)]
    alone = [simhashes([t])[0] for t in texts]
    assert list(simhashes([texts[0], "", *texts[1:]])) == [alone[0], 0, *alone[1:]]
    changed = texts[2].replace("a", "b", 9)
    assert np.bitwise_count(simhashes([changed])[0] ^ alone[2]) <= MAX_BITS


def test_simhashes_tell_lines_of_the_same_syllables_apart():
    # a made-up language
    syllables = ("the and ing tion er on of st ha re en le ou at es or te is ti ed ar nd to it th al ly be wh "
                 "sh").split()
    word = lambda: "".join(DRAW.choices(syllables, k=DRAW.randint(1, 3)))
    lines = [" ".join(word() for _ in range(80)) for _ in range(60)]
    edited = []
    for line in lines:
        own = line.split()
        for at in DRAW.sample(range(80), 16):
            own[at] = word()
        edited.append(" ".join(own))
    hashes, changed = simhashes(lines, HASHES), simhashes(edited, HASHES)
    bits = lambda a, b: np.bitwise_count(a ^ b).sum(axis=1)
    assert (bits(hashes, changed) <= MAX_BITS * HASHES).all()
    assert (bits(hashes[:-1], hashes[1:]) > MAX_BITS * HASHES).mean() > 0.9
