"""Token ids in compact binary files: shuffled planes, compressed, with a chunk index.

Layout of a file (integers little-endian):

- ``PLANES1\\n``
- blocks of ``block`` ids. A block is transposed into 4 byte planes or 32
  bit planes, and each plane is one zstandard frame. High planes are nearly
  constant, so they shrink to almost nothing.
- the chunk index: a JSON object with ``planes`` ("byte" or "bit") and, for
  each block, its offset, number of ids and plane lengths
- the document table: two zstandard frames with doc ids (int64) and numbers
  of ids (int64), then a bitmap frame for missing doc ids
- a footer of four unsigned 64-bit integers: offset and length of the index,
  offset of the document table, number of documents

Documents are in ascending doc_id order over all files (NULL first).
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.files import new_file, read_file
from riskframe.llm.texts import map_texts, read_corpus, utf8
from riskframe.llm.tokenizing import vocabulary_file, word_ids
from riskframe.plans.base import write_table
from riskframe.session import run_folder, ship_package

MAGIC = b"PLANES1\n"
BLOCK = 1 << 16
FOOTER = struct.Struct("<4Q")
OUT_BYTES = 8 << 20


def to_planes(ids: np.ndarray, planes: str) -> list[bytes]:
    """Transpose ids into byte planes (4) or bit planes (32)."""
    by_byte = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    if planes == "byte":
        return [row.tobytes() for row in by_byte]
    return [np.packbits(row & np.uint8(1 << bit) != 0).tobytes() for row in by_byte for bit in range(8)]


def from_planes(parts: list[bytes], n: int) -> np.ndarray:
    """Inverse of :func:`to_planes`."""
    if len(parts) == 4:
        rows = [np.frombuffer(p, np.uint8) for p in parts]
    else:
        bits = [np.unpackbits(np.frombuffer(p, np.uint8), count=n) for p in parts]
        rows = [sum((bits[8 * row + bit] << np.uint8(bit) for bit in range(8)), np.zeros(n, np.uint8))
                for row in range(4)]
    return np.ascontiguousarray(np.stack(rows, axis=1)).reshape(-1).view("<u4")


class PlaneWriter:
    """Writes one file; holds at most one block of ids."""

    def __init__(self, out, planes: str = "byte", block: int = BLOCK) -> None:
        self.out, self.planes, self.block = out, planes, block
        self.packer = zstandard.ZstdCompressor(level=3)
        self.pending, self.waiting, self.at = [], 0, len(MAGIC)
        self.blocks, self.doc_ids, self.lengths = [], [], []
        out.write(MAGIC)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids) // 4)
        self.pending.append(ids)
        self.waiting += len(ids) // 4
        if self.waiting >= self.block:
            self._flush(whole=True)

    def _flush(self, whole: bool) -> None:
        data = np.frombuffer(b"".join(self.pending), "<u4")
        end = len(data) // self.block * self.block if whole else len(data)
        for start in range(0, end, self.block):
            part = data[start:min(start + self.block, end)]
            frames = [self.packer.compress(p) for p in to_planes(part, self.planes)]
            self.blocks.append([self.at, len(part), *map(len, frames)])
            self._write(b"".join(frames))
        self.pending, self.waiting = [data[end:].tobytes()], len(data) - end

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)

    def close(self) -> int:
        """Finish the file; the number of ids in it."""
        self._flush(whole=False)
        index_at, index = self.at, json.dumps({"planes": self.planes, "blocks": self.blocks}).encode()
        self._write(index)
        table_at = self.at
        missing = np.array([d is None for d in self.doc_ids], bool)
        for column in (np.array([d or 0 for d in self.doc_ids], "<i8"), np.array(self.lengths, "<i8"),
                       np.packbits(missing)):
            frame = self.packer.compress(column.tobytes())
            self._write(struct.pack("<Q", len(frame)) + frame)
        self._write(FOOTER.pack(index_at, len(index), table_at, len(self.doc_ids)))
        self.out.close()
        return sum(self.lengths)


def read_planes(source) -> Iterator[tuple[int | None, bytes]]:
    """(doc_id, ids) of a file in order, reading one block at a time."""
    unpack = zstandard.ZstdDecompressor().decompress
    size = source.size()
    index_at, index_length, table_at, n_docs = FOOTER.unpack(source.read_at(FOOTER.size, size - FOOTER.size))
    if source.read_at(len(MAGIC), 0) != MAGIC:
        raise ValueError("not a token file")
    index = json.loads(source.read_at(index_length, index_at))
    table, columns = source.read_at(size - FOOTER.size - table_at, table_at), []
    for _ in range(3):
        (length,) = struct.unpack_from("<Q", table)
        columns.append(unpack(table[8:8 + length]))
        table = table[8 + length:]
    doc_ids, lengths = np.frombuffer(columns[0], "<i8").tolist(), np.frombuffer(columns[1], "<i8").tolist()
    missing = np.unpackbits(np.frombuffer(columns[2], np.uint8), count=n_docs).tolist()

    held, at, blocks = b"", 0, iter(index["blocks"])
    for doc_id, gone, length in zip(doc_ids, missing, lengths):
        parts, need = [], 4 * length
        while need:
            if at == len(held):
                offset, n, *sizes = next(blocks)
                frames, start = source.read_at(sum(sizes), offset), 0
                planes = []
                for s in sizes:
                    planes.append(unpack(frames[start:start + s]))
                    start += s
                held, at = from_planes(planes, n).tobytes(), 0
            parts.append(held[at:at + need])
            at += len(parts[-1])
            need -= len(parts[-1])
        yield (None if gone else doc_id), b"".join(parts)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int,
                      planes: str = "byte", block: int = BLOCK) -> DataFrame:
    """Encode every text, append ``end_id`` and write the ids below ``folder``.

    Returns the stored list of files: part (their order), path, n_ids and the
    number of ids before each. A NULL text counts as empty. Documents with
    the same id stay next to each other. An empty table gives no files.
    """
    end = np.array([end_id], "<u4").tobytes()

    def work(batches):
        writer, path, words = None, None, word_ids(vocabulary)
        for batch in batches:
            if writer is None:
                out, path = new_file(f"{folder}/tokens", ".planes")
                writer = PlaneWriter(out, planes, block)
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                writer.add(doc_id, words.encode(text) + end)
        if writer is not None:
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_ids": writer.close()}])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = write_table(map_texts(ordered, work, "part bigint, path string, n_ids bigint"), f"{folder}/files")
    # One row per file, so the running total is a small table.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("ids_before", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before) and ids (little-endian unsigned 32-bit) of every document."""
    def work(batches):
        for batch in batches:
            for row in batch.to_pylist():
                start, rows, held = row["ids_before"], [], 0
                with read_file(row["path"]) as source:
                    for doc_id, ids in read_planes(source):
                        rows.append((doc_id, start, ids))
                        start += len(ids) // 4
                        held += len(ids)
                        if held >= OUT_BYTES:
                            yield _documents(rows)
                            rows, held = [], 0
                yield _documents(rows)

    ship_package(files.sparkSession)
    each = files.select("path", "ids_before").repartition(max(1, files.count()))
    return each.mapInArrow(work, "doc_id bigint, start bigint, ids binary")


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    doc_ids, starts, ids = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())],
        ["doc_id", "start", "ids"])


def token_file_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None,
                       end_id: int = 2) -> DataFrame:
    """Write the corpus as token files, read them back and describe each document's ids."""
    files = write_token_files(read_corpus(spark, data_dir), run_folder(spark, "token_files"),
                              vocabulary_file(vocabulary), end_id)
    return read_token_files(files).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
