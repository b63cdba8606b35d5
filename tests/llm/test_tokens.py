"""Encoding, token files and packing against the tokenizers library itself.

The texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from swaplake.llm import bpe, packing, token_files
from swaplake.llm.pieces import library_encoder

ODD_TEXTS = [
    "", " ", "\n", "  a  b ", "it's  \n\n x\n y", "aaaaaaaaaaaaaa", "x　y  z  q",
    "<|endoftext|> a<|endoftext|>", "İ Σας 漢字 \U0001f600 1234 ² \x1c \x85 q",
    "a\tb\r\nc  ", "'s 't'LL", "word " * 3000, "y" * 2000]


@pytest.fixture(scope="module")
def vocabularies() -> str:
    """The folder of vocabulary files."""
    return os.environ["TOKENIZER_DIR"]


def some_texts() -> list[str]:
    draw = random.Random(5)
    return ODD_TEXTS + ["".join(draw.choice(" \n\t'sab1.é漢\x1c ") for _ in range(30))
                        for _ in range(500)]


def test_encoders_agree_with_the_library(vocabularies):
    for name, spaces in (("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)):
        library = Tokenizer.from_file(f"{vocabularies}/{name}")
        encoders = [library_encoder(f"{vocabularies}/{name}", spaces)]
        if spaces:
            encoders.append(bpe.text_encoder(f"{vocabularies}/{name}"))
        for text in some_texts():
            expected = library.encode(text, add_special_tokens=False).ids
            for encode in encoders:
                assert np.frombuffer(encode(text), "<u4").tolist() == expected, repr(text)[:80]


def test_texts_encoded_together_keep_their_order(vocabularies, monkeypatch):
    monkeypatch.setattr("swaplake.llm.pieces.CHUNK_CHARS", 20)
    texts = ["one two", None, "", "\n", " \n x", "a\n\n\nb", "long " * 30, "end.  ", "two, one\ntwo", "\tx"]
    for name, spaces in (("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)):
        library = Tokenizer.from_file(f"{vocabularies}/{name}")
        found = library_encoder(f"{vocabularies}/{name}", spaces).encode_all(texts)
        for text, ids in zip(texts, found, strict=True):
            expected = library.encode(text or "", add_special_tokens=False).ids
            assert np.frombuffer(ids, "<u4").tolist() == expected, text


def test_words_are_encoded_together(vocabularies, monkeypatch):
    import tokenizers

    path, given = f"{vocabularies}/word_bpe_49k.json", []
    tokenizer = tokenizers.Tokenizer.from_file(path)

    class Counting:
        """The library's tokenizer, noting how many texts it is given."""

        def __getattr__(self, name):
            return getattr(tokenizer, name)

        def encode_batch_fast(self, texts, **options):
            given.append(len(texts))
            return tokenizer.encode_batch_fast(texts, **options)

    monkeypatch.setattr(tokenizers, "Tokenizer", type("Files", (), {"from_file": lambda _: Counting()}))
    # lower case makes two characters of the letter in the second text, which cut the word there
    for text, most in (" ".join("word" + chr(97 + i % 26) * (i // 26) for i in range(1000)), 20), (
            "plain words and \u0130stanbul, then more", 20):
        given.clear()
        ids = library_encoder.__wrapped__(path, False)(text)
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert sum(given) <= most


def test_decoding_gives_the_text_back(spark, vocabularies):
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(1, "again", None), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = bpe.encode_texts(docs, f"{vocabularies}/byte_bpe_50k.json").collect()
    assert sorted(r.decoded for r in found) == sorted(t or "" for _, t, _ in rows)
    assert bpe.encode_texts(docs.limit(0), f"{vocabularies}/byte_bpe_50k.json").count() == 0


@pytest.mark.parametrize("bits", [1, 8])
def test_planes_and_files_round_trip(tmp_path, bits):
    draw = np.random.default_rng(1)
    docs = [(i, draw.integers(0, 2**32, n, dtype="u4")) for i, n in enumerate([0, 5, 900, 1, 0, 64])]
    path = tmp_path / "ids"
    with path.open("wb") as f:
        writer = token_files.PlaneWriter(f, bits, chunk_ids=100)
        for doc_id, ids in docs:
            writer.add(doc_id, ids.tobytes())
        writer.close()
    with path.open("rb") as f:
        found = [(i, b"".join(parts)) for i, parts in token_files.read_file(f, path.stat().st_size)]
    assert found == [(i, ids.tobytes()) for i, ids in docs]


def test_token_files_keep_order_and_content(spark, vocabularies):
    path = f"{vocabularies}/word_bpe_49k.json"
    rows = [(9, "last one"), (2, None), (2, "b"), (5, ""), (1, "First words, here")]
    found = token_files.round_trip(spark.createDataFrame(rows, "doc_id long, text string"), path, 1)
    library, start, expected = Tokenizer.from_file(path), 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == expected
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.round_trip(empty, path, 1).count() == 0


def test_packing_places_every_token_once(spark, vocabularies):
    draw = random.Random(3)
    rows = [(i, "word " * draw.randint(0, 150)) for i in range(300)] + [(300, None), (300, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = packing.pack_documents(docs, f"{vocabularies}/byte_bpe_50k.json", 2, 64).collect()
    at: dict[int, int] = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at.get(r.sequence_id, 0) and 0 < r.length <= 64
        at[r.sequence_id] = r.offset + r.length
    assert max(at.values()) <= 64
    assert len(at) <= -(-sum(at.values()) // 64) + 2


def test_swaps_empty_a_sequence():
    lengths = [6, 3, 5, 4, 2, 4, 6]
    bins = packing.improve([[0], [1, 2], [3, 4], [5], [6]], lengths, 10)
    assert sorted(i for b in bins for i in b) == list(range(7))
    assert len([b for b in bins if b]) == 3
