"""Packing tokenized documents into sequences of a fixed length.

Documents longer than a sequence are cut into whole sequences plus one shorter
first piece. The pieces are placed by best fit, longest first, and a local
search then improves the sequences that are not full: it moves a piece, swaps
one for one or two for one whenever this raises the sum of squared fills. Rising
squares fill some sequences at the cost of others until those stand empty.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from swaplake.llm.pieces import library_encoder
from swaplake.llm.staging import staged

#: Pieces that one task packs together. Larger groups hardly fill better.
GROUP_PIECES = 40_000


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Place pieces, longest first, where the least room is left; returns bins of indices."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set if a bin has room r
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        n = lengths[i]
        fitting = rooms >> n
        if fitting and n:
            room = n + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
            bins[at].append(i)
        else:
            room, at = size, len(bins)
            bins.append([i])
        if room > n:
            with_room[room - n].append(at)
            rooms |= 1 << room - n
    return bins


def improve(bins: list[list[int]], lengths: list[int], size: int,
            patience: int = 20, givers: int = 300) -> list[list[int]]:
    """Shift pieces from emptier to fuller bins while squared fills rise.

    Each pass takes the emptiest bin as giver and offers its pieces to the other
    underfull bins, fullest first: as a move, for one smaller piece, or for two
    that are smaller together. The search ends once ``patience`` givers in a row had
    nothing to give, or after ``givers`` of them; nothing is lost by ending early.
    """
    fill = lambda b: sum(lengths[i] for i in b)
    full = [b for b in bins if fill(b) == size]
    under = sorted((b for b in bins if fill(b) < size), key=fill)
    stuck: list[list[int]] = []
    while len(under) > 1 and len(stuck) < patience and givers:
        giver, gave, givers = under.pop(0), False, givers - 1
        for taker in reversed(under):
            room = size - fill(taker)
            while giver and room and (swap := _best_swap(giver, taker, lengths, room)):
                gives, takes = swap
                giver[:] = [i for i in giver if i != gives] + list(takes)
                taker[:] = [i for i in taker if i not in takes] + [gives]
                room, gave = size - fill(taker), True
            if not giver:
                break
        if gave:
            under, stuck = under + stuck + [giver] * bool(giver), []
        else:
            stuck.append(giver)
        full += [b for b in under if fill(b) == size]
        under = sorted((b for b in under if fill(b) < size), key=fill)
    return full + under + stuck


def _best_swap(giver, taker, lengths, room):
    """The exchange that fills ``taker`` most: (piece given, pieces taken back).

    The taker is at least as full as the giver, so any gain of it raises the sum
    of squares.
    """
    offers = sorted(((lengths[i], (i,)) for i in taker), key=lambda x: x[0])
    if len(taker) <= 40:
        offers += [(lengths[a] + lengths[b], (a, b)) for k, a in enumerate(taker)
                   for b in taker[k + 1:]]
    offers = sorted([(0, ()), *offers], key=lambda x: x[0])
    sizes, best, most = [n for n, _ in offers], None, 0
    for i in giver:
        # the smallest return that still leaves room gives the largest gain
        k = bisect_right(sizes, lengths[i] - room - 1)
        if k < len(offers) and (gain := lengths[i] - sizes[k]) > most:
            best, most = (i, offers[k][1]), gain
    return best


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize and cut: (id, piece, start, length, ids_crc32) of each piece.

    ``tokenizer`` is a byte-level vocabulary file of the tokenizers library;
    ``end_id`` closes each document. A null text is an empty one.
    """
    kind, end = docs.schema[id_column].dataType.simpleString(), int(end_id).to_bytes(4, "little")

    def cut(batches):
        encode = library_encoder(tokenizer, True)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["id"], encode.encode_all(batch["text"]), strict=True):
                ids += end
                stop, piece = (len(ids) // 4 - 1) % size + 1, 0
                start = 0
                while start * 4 < len(ids):
                    rows.append((doc_id, piece, start, stop - start,
                                 zlib.crc32(ids[4 * start:4 * stop])))
                    start, stop, piece = stop, stop + size, piece + 1
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])

    return docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).mapInPandas(
        cut, f"id {kind}, piece int, start long, length long, ids_crc32 long"
    ).withColumnRenamed("id", id_column)


def pack_pieces(pieces: DataFrame, size: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of a ``length`` up to ``size``.

    Pieces are dealt at random into groups of about ``group_pieces``, each packed
    by a task of its own, so a sequence never mixes groups; at most a few
    sequences a group stay underfull. Columns of the added names are replaced.
    """
    pieces = staged(pieces.drop("sequence_id", "offset"), "pieces")
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack(batches):
        rows = pd.concat(list(batches), ignore_index=True)  # a group, which is bounded
        lengths = rows["length"].tolist()
        if lengths and max(lengths) > size:
            raise ValueError(f"a piece is longer than a sequence of {size}")
        sequence, offset = np.zeros(len(rows), "i8"), np.zeros(len(rows), "i8")
        first = TaskContext.get().partitionId() << 32
        for k, members in enumerate(improve(best_fit(lengths, size), lengths, size)):
            at = 0
            for i in members:
                sequence[i], offset[i] = first + k, at
                at += lengths[i]
        yield rows.assign(sequence_id=sequence, offset=offset)

    def pack_any(batches):
        first = next(batches, None)
        if first is not None:
            yield from pack(iter([first, *batches]))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return pieces.repartition(groups).mapInPandas(
        pack_any, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 1024) -> DataFrame:
    """Cut ``docs`` and place every piece; see ``cut_documents`` and ``pack_pieces``."""
    return pack_pieces(cut_documents(docs, tokenizer, end_id, size), size)
