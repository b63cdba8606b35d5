"""Encoding texts by their distinct pieces.

Byte-pair encoders cut a text into words before they merge anything, so equal
words always get equal ids. Texts are therefore cut at places where the encoder
is sure to cut as well, each distinct piece is encoded once, and the ids of a
text are gathered from those of its pieces. Cutting, numbering and gathering work
on whole columns; only distinct pieces are handled one by one.

Ids are kept as little-endian unsigned 32-bit integers in ``bytes``.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Three white-space characters in a row, or two at the end. Encoders split such runs by
#: rules of their own; shorter ones they cut before each space and line break.
_LONG_GAP = re.compile(r"\s\s(?:\s|\Z)")
#: A word with one mark after it, which encoders always cut off.
_MARK_AFTER_WORD = re.compile("(\n?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u017E]+)([.,;:!?])")
#: Characters that are cut together; bounds memory, as a longer text is taken alone.
CHUNK_CHARS = 4_000_000
#: Words that the tokenizers library gets as one text, which costs less than one by one.
WORDS_AT_ONCE = 200

EncodeMany = Callable[[list[str]], list[bytes]]


class PieceEncoder:
    """Encodes whole texts through stored pieces.

    ``keeps_space``: the encoder joins a space to the word after it, as byte-level
    ones do; otherwise it drops all white space. ``whole`` lists strings that the
    encoder finds anywhere in a text, also inside words; texts that hold one are
    encoded in one go. Once ``most`` pieces are held they become the old generation,
    of which only those asked for again are taken over.
    """

    def __init__(self, encode: EncodeMany, keeps_space: bool, whole: Iterable[str] = (),
                 most: int = 400_000):
        self.encode, self.keeps_space, self.most = encode, keeps_space, most
        self.whole = re.compile("|".join(map(re.escape, whole))) if whole else None
        self.ids: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}
        self.line_break = encode(["\n"])[0] if keeps_space else b""

    def __call__(self, text: str | None) -> bytes:
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order; none for a null or empty one."""
        held: list[str] = []
        size = 0
        for text in texts:
            text = text or ""
            if self.whole and self.whole.search(text) or self.keeps_space and _LONG_GAP.search(text):
                yield from self._gather(held)
                yield self.encode([text])[0]
                held, size = [], 0
                continue
            if size + len(text) > CHUNK_CHARS:
                yield from self._gather(held)
                held, size = [], 0
            held.append(text)
            size += len(text)
        yield from self._gather(held)

    def _gather(self, texts: list[str]) -> Iterator[bytes]:
        if not texts:
            return
        # a line break opens each text, so that no first piece gets a space
        opening = "\n" if self.keeps_space else ""
        column = pa.array([opening + t for t in texts], pa.large_string())
        column = pc.replace_substring(column, "\n", " \n" if self.keeps_space else " ")
        cut = pc.split_pattern(column, " ")
        numbered = cut.flatten().dictionary_encode()
        found = self._look_up(numbered.dictionary.to_pylist())
        ids = np.frombuffer(b"".join(found), "<u4")
        sizes = np.fromiter(map(len, found), "i8", len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        pieces = numbered.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(cut).to_numpy())])
        n = sizes[pieces]
        if self.keeps_space:
            n[ends[:-1]] = 0  # what stands before the opening line break
        after = np.concatenate([[0], np.cumsum(n)])
        at = np.repeat(starts[pieces] - after[:-1], n) + np.arange(after[-1])
        joined, bounds = ids[at].tobytes(), (4 * after[ends]).tolist()
        skipped = len(self.line_break)
        for text, start, end in zip(texts, bounds, bounds[1:], strict=False):
            yield joined[start + skipped:end] if text else b""

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        if len(self.ids) > self.most:
            self.ids, self.old = {}, self.ids
        if missing := [p for p in pieces if p not in self.ids]:
            self._learn(missing)
        return list(map(self.ids.__getitem__, pieces))

    def _learn(self, missing: list[str]) -> None:
        new, split = {}, []
        for piece in missing:
            if piece in self.old:
                self.ids[piece] = self.old[piece]
            elif marked := _MARK_AFTER_WORD.fullmatch(piece):
                split.append((piece, *marked.groups()))
            else:
                new[piece] = None
        new |= dict.fromkeys(w for _, w, _ in split if w not in self.ids)
        lines = [p.startswith("\n") for p in new]
        space = " " if self.keeps_space else ""
        ids = self.encode([p[1:] if line else space + p for p, line in zip(new, lines, strict=True)])
        self.ids.update((p, self.line_break + i if line else i)
                        for p, i, line in zip(new, ids, lines, strict=True))
        if marks := {m for _, _, m in split if m not in self.marks}:
            self.marks.update(zip(marks, self.encode(list(marks)), strict=True))
        for piece, word, mark in split:
            self.ids[piece] = self.ids[word] + self.marks[mark]


def _word_ends(tokenizer) -> np.ndarray | None:
    """Whether a token ends a word, by id; None if the vocabulary doesn't show it for every word."""
    from tokenizers.pre_tokenizers import ByteLevel

    suffix, vocab = getattr(tokenizer.model, "end_of_word_suffix", None), tokenizer.get_vocab()
    if not suffix or any(c + suffix not in vocab for c in ByteLevel.alphabet()):
        return None
    ends = np.zeros(1 + max(vocab.values()), bool)
    ends[[i for token, i in vocab.items() if token.endswith(suffix)]] = True
    return ends


@lru_cache(maxsize=2)
def library_encoder(path: str, keeps_space: bool) -> PieceEncoder:
    """A piece encoder over the tokenizers library and its file at ``path``.

    Truncation and padding that the file may ask for are switched off, so that
    every text is encoded whole. Tasks of one Python process share the encoder.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    ends = None if keeps_space else _word_ends(tokenizer)

    def each(texts: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def encode(texts: list[str]) -> list[bytes]:
        if ends is None:
            return each(texts)
        words = [t for t in texts if t.isalpha()]
        parts = [words[i:i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        known: dict[str, bytes] = {}
        for part, ids in zip(parts, each([" ".join(part) for part in parts]), strict=True):
            stops = (4 * np.flatnonzero(ends[np.frombuffer(ids, "<u4")]) + 4).tolist()
            if len(stops) == len(part):  # else the encoder cuts one of the words
                known.update(zip(part, map(ids.__getitem__, map(slice, [0, *stops], stops)), strict=False))
        rest = [t for t in texts if t not in known]
        known.update(zip(rest, each(rest), strict=True))
        return [known[t] for t in texts]

    added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    return PieceEncoder(encode, keeps_space, added)
