"""Token-id files with byte or bit planes.

A file holds the ids of many documents one after another. Ids are unsigned
32-bit integers, cut into chunks of a fixed number. In a chunk, the first bytes
(or bits) of all ids stand together, then the second ones and so on; such planes
are far more alike inside than whole ids are, and each is compressed by itself
with zstandard. Layout:

    b"IDPLANE1" | compressed planes of all chunks | documents | index | index size, 8 bytes

``documents`` is a compressed array of (doc_id int64, n_ids uint64). ``index`` is
JSON: the plane width in bits, the sizes of each chunk's planes with its number
of ids, and the size of ``documents``. Numbers are little-endian.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window, functions as F

from swaplake.llm.pieces import library_encoder
from swaplake.llm.staging import staged
from swaplake.session import new_state_dir

MAGIC = b"IDPLANE1"
CHUNK_IDS = 1 << 18


def to_planes(ids: np.ndarray, bits: int) -> list[bytes]:
    """The planes of one chunk, lowest bits first; ``bits`` is 8 or 1."""
    planes = np.ascontiguousarray(ids.astype("<u4").view("u1").reshape(-1, 4).T)
    if bits == 8:
        return [p.tobytes() for p in planes]
    return [np.packbits(p >> b & 1).tobytes() for p in planes for b in range(8)]


def from_planes(planes: list[bytes], n: int, bits: int) -> np.ndarray:
    """The ids of a chunk of ``n`` from its planes."""
    if bits == 8:
        rows = [np.frombuffer(p, "u1") for p in planes]
    else:
        flat = [np.unpackbits(np.frombuffer(p, "u1"), count=n) for p in planes]
        rows = [sum((flat[8 * k + b] << b for b in range(8)), np.zeros(n, "u1")) for k in range(4)]
    return np.ascontiguousarray(np.stack(rows).T).view("<u4").reshape(-1)


class PlaneWriter:
    """Writes one file, holding no more than a chunk of ids in memory."""

    def __init__(self, stream, bits: int = 8, chunk_ids: int = CHUNK_IDS):
        self.stream, self.bits, self.chunk_ids = stream, bits, chunk_ids
        self.press = zstandard.ZstdCompressor(level=3)
        self.waiting, self.chunks, self.docs = bytearray(), [], []
        stream.write(MAGIC)

    def add(self, doc_id: int, ids: bytes) -> None:
        self.docs.append((doc_id, len(ids) // 4))
        self.waiting += ids
        size, at = 4 * self.chunk_ids, 0
        while len(self.waiting) - at >= size:
            self._write(bytes(self.waiting[at:at + size]))
            at += size
        del self.waiting[:at]

    def _write(self, ids: bytes) -> None:
        planes = [self.press.compress(p) for p in to_planes(np.frombuffer(ids, "<u4"), self.bits)]
        self.stream.write(b"".join(planes))
        self.chunks.append([len(ids) // 4, *map(len, planes)])

    def close(self) -> None:
        if self.waiting:
            self._write(bytes(self.waiting))
        docs = self.press.compress(np.array(self.docs, dtype="<i8").tobytes())
        index = json.dumps({"bits": self.bits, "chunks": self.chunks, "docs": len(docs)}).encode()
        self.stream.write(docs + index + len(index).to_bytes(8, "little"))


def read_file(stream, size: int) -> Iterator[tuple[int, list[bytes]]]:
    """Each document's id and the parts of its ids, one chunk in memory at a time."""
    press = zstandard.ZstdDecompressor()
    stream.seek(size - 8)
    index_size = int.from_bytes(stream.read(8), "little")
    stream.seek(size - 8 - index_size)
    index = json.loads(stream.read(index_size))
    stream.seek(size - 8 - index_size - index["docs"])
    docs = np.frombuffer(press.decompress(stream.read(index["docs"])), "<i8").reshape(-1, 2)
    stream.seek(0)
    if stream.read(len(MAGIC)) != MAGIC:
        raise ValueError("this is no file of id planes")
    chunks, held = iter(index["chunks"]), memoryview(b"")
    for doc_id, n in docs.tolist():
        parts, wanted = [], 4 * n
        while wanted:
            if not held:
                n_ids, *sizes = next(chunks)
                planes = [press.decompress(stream.read(s)) for s in sizes]
                held = memoryview(from_planes(planes, n_ids, index["bits"]).tobytes())
            parts.append(bytes(held[:wanted]))
            held, wanted = held[wanted:], wanted - len(parts[-1])
        yield doc_id, parts


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, bits: int = 8,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode ``docs`` and write them to files in ``folder``, in ascending id order.

    ``tokenizer`` is a vocabulary file of the tokenizers library that drops white
    space; ``end_id`` closes each document. Returns the list of files: (path,
    first_id, n_docs, n_ids, start), where ``start`` counts the ids in the files
    before. Only listed files count: a task that is run again writes a new file.
    A null text is an empty one, a null id is stored as the lowest long, and
    repeated ids are each written, in the order of their texts.
    """
    end = int(end_id).to_bytes(4, "little")

    def write(batches):
        store = path = None
        for batch in batches:
            if store is None:
                store, base = fs.FileSystem.from_uri(folder)
                store.create_dir(base)
                name = f"{uuid.uuid4().hex}.ids"
                path, encode = f"{folder}/{name}", library_encoder(tokenizer, False)
                stream = store.open_output_stream(f"{base}/{name}")
                writer, first, n_docs, n_ids = PlaneWriter(stream, bits), int(batch["id"][0]), 0, 0
            for doc_id, ids in zip(batch["id"].tolist(), encode.encode_all(batch["text"]), strict=True):
                ids += end
                writer.add(doc_id, ids)
                n_docs, n_ids = n_docs + 1, n_ids + len(ids) // 4
        if path:
            writer.close()
            stream.close()
            yield pd.DataFrame({"path": [path], "first_id": first, "n_docs": n_docs, "n_ids": n_ids})

    lowest = F.lit(-(2**63)).cast("long")
    rows = docs.select(F.coalesce(docs[id_column].cast("long"), lowest).alias("id"),
                       docs[text_column].alias("text"))
    files = staged(rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInPandas(
        write, "path string, first_id long, n_docs long, n_ids long"), "token-files")
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)  # a row a file
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def digest_token_files(files: DataFrame) -> DataFrame:
    """Read the listed files: (doc_id, start, n_tokens, ids_crc32) of each document.

    ``start`` counts the ids of all documents before it; the checksum is over its
    ids as little-endian unsigned 32-bit integers.
    """

    def read(batches):
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"].tolist(), strict=True):
                store, at = fs.FileSystem.from_uri(path)
                rows = []
                with store.open_input_file(at) as stream:
                    for doc_id, parts in read_file(stream, stream.size()):
                        crc = n = 0
                        for part in parts:
                            crc, n = zlib.crc32(part, crc), n + len(part) // 4
                        rows.append((doc_id, start, n, crc))
                        start += n
                        if len(rows) == 20_000:
                            yield pd.DataFrame(rows, columns=names)
                            rows = []
                yield pd.DataFrame(rows, columns=names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    n = max(1, files.count())
    return files.select("path", "start").repartition(n).mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def round_trip(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write ``docs`` to token files in the shared folder and digest what they hold."""
    folder = new_state_dir(docs.sparkSession, "ids")
    folder = folder if "://" in folder else f"file://{folder}"
    return digest_token_files(write_token_files(docs, folder, tokenizer, end_id))
