"""Find exact copies through an extendible-hash index on shared files.

Each text has a 64-bit key. The high bits give the owner task of a key range;
the low bits lead through the directory of the owner's index to a bucket. An
overfull bucket splits in two, and the directory doubles when the bucket used
all of its bits. Different texts with the same key form a chain, and texts
count as copies only if their bytes agree.

Each task first merges the copies among its own rows, so a text that makes up
a third of all rows reaches its owner a few times only. Owners take their texts
bucket by bucket, so they hold one bucket in memory, however large the index. An
index file is an Arrow file with one record batch per bucket; the directory comes last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.files import new_file, read_file
from riskframe.llm.texts import map_texts, read_corpus, utf8
from riskframe.plans.base import write_table
from riskframe.session import run_folder, ship_package

BUCKET_KEYS = 1024
BUCKET_BYTES = 16 << 20
ENTRY = pa.schema([("key", pa.uint64()), ("sha256", pa.string()), ("keep_id", pa.int64()),
                   ("n_keep", pa.int64()), ("group_size", pa.int64()), ("text", pa.binary())])


def _later(a: tuple, b: tuple) -> tuple:
    """Merge (largest id, rows with it, rows) of two sets of copies; a missing id is the smallest."""
    rank = lambda x: (x[0] is not None, x[0] or 0)
    if rank(a) == rank(b):
        return a[0], a[1] + b[1], a[2] + b[2]
    return (*max(a, b, key=rank)[:2], a[2] + b[2])


def reversed_bits(keys: np.ndarray) -> np.ndarray:
    """64-bit keys with their lowest bit first."""
    bits = np.unpackbits(keys.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(bits[:, ::-1], axis=1).view(">u8").ravel().astype(np.uint64)


class IndexWriter:
    """Writes an extendible-hash index of texts whose keys come lowest bit first.

    A bucket holds the keys that end in the same bits. In this order they
    follow each other, so only the current bucket is in memory. If it gets
    overfull, it splits by one more bit; the upper half comes later.
    """

    def __init__(self, out, bucket_keys: int = BUCKET_KEYS, bucket_bytes: int = BUCKET_BYTES) -> None:
        self._out, self._file = out, pa.ipc.new_file(out, ENTRY)
        self._limits, self._unpack = (bucket_keys, bucket_bytes), zstandard.ZstdDecompressor().decompress
        self._ending, self._depth = 0, 0  # of the keys in the current bucket
        self._later: list[tuple[int, int]] = []  # endings and depths of the buckets that follow, last one first
        self._chains: dict[int, list] = {}
        self._bytes = self.n_texts = self.most_keys = 0
        self._written: list[tuple[int, int]] = []

    def add(self, key: int, packed: bytes, found: tuple) -> None:
        """Add a text (compressed) with its (largest id, rows with it, rows)."""
        while key & ((1 << self._depth) - 1) != self._ending:
            self._write(self._chains)
            self._chains, self._bytes = {}, 0
            self._ending, self._depth = self._later.pop()
        chain = self._chains.setdefault(key, [])
        for entry in chain:
            if entry[0] == packed or self._unpack(entry[0]) == self._unpack(packed):
                entry[1] = _later(entry[1], found)
                return
        chain.append([packed, found])
        self._bytes += len(packed)
        self.most_keys = max(self.most_keys, len(self._chains))
        while len(self._chains) > 1 and (len(self._chains) > self._limits[0] or self._bytes > self._limits[1]):
            self._split()

    def _split(self) -> None:
        bit = 1 << self._depth
        self._depth += 1
        upper = {key: chain for key, chain in self._chains.items() if key & bit}
        if upper:
            self._write({key: chain for key, chain in self._chains.items() if not key & bit})
            self._ending |= bit
            self._chains, self._bytes = upper, sum(len(packed) for chain in upper.values() for packed, _ in chain)
        else:
            self._later.append((self._ending | bit, self._depth))

    def _write(self, chains: dict[int, list]) -> None:
        rows = [(key, hashlib.sha256(self._unpack(packed)).hexdigest(), *found, packed)
                for key, chain in chains.items() for packed, found in chain]
        self._file.write_batch(pa.record_batch(
            [pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [()] * len(ENTRY), ENTRY)], schema=ENTRY))
        depth = self._depth
        self._written.append((min(chains) & ((1 << depth) - 1) if chains else self._ending, depth))
        self.n_texts += len(rows)

    def close(self) -> int:
        """Write what is left and the directory; the number of different texts."""
        while True:
            self._write(self._chains)
            if not self._later:
                break
            self._chains = {}
            self._ending, self._depth = self._later.pop()
        depth = max(d for _, d in self._written)
        directory = np.zeros(1 << depth, np.int32)
        for number, (ending, d) in enumerate(self._written):
            directory[ending::1 << d] = number
        last = [[depth], [None], [None], [None], [None], [directory.tobytes()]]
        self._file.write_batch(pa.record_batch([pa.array(c, f.type) for c, f in zip(last, ENTRY)], schema=ENTRY))
        self._file.close()
        self._out.close()
        return self.n_texts


def find_text(path: str, text: bytes) -> dict | None:
    """The entry of ``text`` in an index file, reading the directory and its bucket only; None if there is none."""
    key = xxhash.xxh3_64_intdigest(text)
    with read_file(path) as source, pa.ipc.open_file(source) as index:
        last = index.get_batch(index.num_record_batches - 1).to_pylist()[0]
        slot = key & ((1 << last["key"]) - 1)
        for row in index.get_batch(int(np.frombuffer(last["text"], np.int32)[slot])).to_pylist():
            if row["key"] == key and zstandard.ZstdDecompressor().decompress(row["text"]) == text:
                return row
    return None


def build_index(docs: DataFrame, folder: str, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Index every text of ``docs`` below ``folder``; returns the stored list of index files."""
    def combine(batches):
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            groups: dict[bytes, tuple] = {}
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                one = (doc_id, 1, 1)
                groups[text] = _later(groups[text], one) if text in groups else one
            keys = np.fromiter(map(xxhash.xxh3_64_intdigest, groups), np.uint64, len(groups))
            ids, keeps, rows = zip(*groups.values())
            yield pa.RecordBatch.from_arrays(
                [pa.array((keys >> np.uint64(40)).astype(np.int32)), pa.array(reversed_bits(keys).view(np.int64)),
                 pa.array(ids, pa.int64()), pa.array(keeps), pa.array(rows), pa.array(map(pack, groups))],
                ["key_range", "backwards", "keep_id", "n_keep", "n", "text"])

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, path = None, None
        for batch in batches:
            if batch.num_rows and index is None:
                out, path = new_file(f"{folder}/index", ".arrow")
                index = IndexWriter(out, bucket_keys)
            keys = reversed_bits(batch.column("backwards").to_numpy().view(np.uint64)).tolist()
            for key, *found, text in zip(keys, *(batch.column(c).to_pylist() for c in ("keep_id", "n_keep", "n", "text"))):
                index.add(key, text, tuple(found))
        if index:
            yield pa.RecordBatch.from_pylist([{"path": path, "n_texts": index.close()}])

    distinct = map_texts(docs.select("doc_id", "text"), combine,
                         "key_range int, backwards bigint, keep_id bigint, n_keep bigint, n bigint, text binary")
    # Signed numbers sort as unsigned ones do once the sign bit is flipped.
    unsigned = F.col("backwards").bitwiseXOR(F.lit(-(1 << 63)))
    owned = distinct.repartition("key_range").sortWithinPartitions(unsigned).mapInArrow(own, "path string, n_texts bigint")
    return write_table(owned, f"{folder}/files")


def read_index(files: DataFrame) -> DataFrame:
    """One row per different text: sha256, keep_id, n_keep (rows with that id) and group_size."""
    wanted = ["sha256", "keep_id", "n_keep", "group_size"]

    def work(batches):
        options = pa.ipc.IpcReadOptions(included_fields=[ENTRY.get_field_index(c) for c in wanted])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with read_file(path) as source, pa.ipc.open_file(source, options=options) as index:
                    for i in range(index.num_record_batches - 1):
                        yield pa.RecordBatch.from_arrays(index.get_batch(i).columns, wanted)

    ship_package(files.sparkSession)
    return files.select("path").repartition(max(1, files.count())).mapInArrow(
        work, "sha256 string, keep_id bigint, n_keep bigint, group_size bigint")


def with_copies(docs: DataFrame, folder: str) -> DataFrame:
    """Every row of ``docs`` with text_sha256, keep_id, n_keep and group_size of its text.

    A NULL text counts as empty, and a NULL doc_id is smaller than any other.
    """
    entries = read_index(build_index(docs, folder))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return (docs.withColumn("text_sha256", digest)
            # The planner can't know the size of the index, so it must not broadcast it.
            .join(entries.withColumnRenamed("sha256", "text_sha256").hint("merge"), "text_sha256"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy of its text that stays: the one with the largest doc_id.

    Of several rows with that id and text, one stays.
    """
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    found = with_copies(docs, run_folder(spark, "exact_copies"))
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    repeated = stays & (F.col("n_keep") > 1)
    single = found.where(~repeated).withColumn("kept", stays).select(columns)
    rest = (found.where(repeated).groupBy("doc_id", "keep_id", "group_size", "text_sha256").count()
            .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("count"))))
            .withColumn("kept", F.col("row") == 1).select(columns))
    return single.unionByName(rest)


def drop_copies(docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one row for each text, the one with the largest doc_id; all columns kept."""
    keepers = read_index(build_index(docs.select("doc_id", "text"), folder))
    digest = F.sha2(F.coalesce(F.col("d.text"), F.lit("")), 256)
    found = docs.alias("d").join(
        keepers.alias("k").hint("merge"), F.col("d.doc_id").eqNullSafe(F.col("k.keep_id")) & (digest == F.col("k.sha256")))
    if keepers.where("n_keep > 1").isEmpty():
        return found.select("d.*")
    single = found.where(F.col("k.n_keep") == 1).select("d.*")
    return single.unionByName(found.where(F.col("k.n_keep") > 1).select("d.*").dropDuplicates(["doc_id", "text"]))
