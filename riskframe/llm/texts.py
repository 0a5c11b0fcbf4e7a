"""Words of whole texts as arrays: the shared first step of the text operators.

Texts reach Python as Arrow batches. They are cut into slices of bounded
size, so memory does not depend on how long the documents are, and all words
of a slice are handled by one set of array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import ship_package

SLICE_BYTES = 2 << 20
REMEMBERED_WORDS = 150_000
_BASE = 0x9E3779B97F4A7C15 | 3
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def read_corpus(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """The table ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def shared_bucket(key: str, modulus: int):
    """A fixed bucket of a document: crc32 of its id as text, modulo ``modulus``."""
    return F.crc32(F.col(key).cast("string")) % modulus


def hashed_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows, chosen by a hash of ``key``; all rows if there are no more.

    Tasks choose on their own, so nothing is sorted or gathered. Reruns agree.
    """
    n = rows.count()
    if n <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 40)) < (most << 40) // n)


def map_texts(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """``mapInArrow`` over slices that hold about ``SLICE_BYTES`` at most (one row at least)."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return work(piece for batch in batches for piece in slices(batch))

    return df.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` whose strings and binaries stay near ``limit`` bytes."""
    if batch.num_rows == 0:
        return
    sizes = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_binary(column.type) \
                or pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type):
            lengths = pc.binary_length(column).fill_null(0)
            sizes += lengths.to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        yield batch.slice(start, end - start)


def utf8(column: pa.Array) -> list[bytes]:
    """Each text as UTF-8 bytes; NULL counts as empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).fill_null(b"").to_pylist()


class WordHashes(dict):
    """word -> 64-bit hash, remembered for a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value
        return value


def split_all(texts: list[bytes]) -> tuple[list[list[bytes]], np.ndarray]:
    """The words of each text, and where each text starts among all words (one more entry: the end)."""
    words = [text.split() for text in texts]  # bytes split at exactly the word separators
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(w) for w in words], out=starts[1:])
    return words, starts


def hash_words(words: list[list[bytes]], total: int, memory: WordHashes) -> np.ndarray:
    """Hashes of all words in order."""
    return np.fromiter(map(memory.__getitem__, chain.from_iterable(words)), np.uint64, total)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser); a bijection."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Windows:
    """Hashes of every run of ``width`` consecutive words, in time independent of ``width``."""

    def __init__(self) -> None:
        self._power = self._inverse = np.ones(0, np.uint64)

    def _powers(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._power) < n:
            size = max(n, 2 * len(self._power))
            steps = np.full((2, size), _BASE, np.uint64)
            steps[1] = _BASE_INVERSE
            steps[:, 0] = 1
            self._power, self._inverse = np.multiply.accumulate(steps, axis=1)
        return self._power[:n], self._inverse[:n]

    def __call__(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """One value for each start; empty with fewer than ``width`` words."""
        n = len(hashes)
        if n < width:
            return np.zeros(0, np.uint64)
        power, inverse = self._powers(n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * power, out=sums[1:])
        return mix((sums[width:] - sums[:-width]) * inverse[: n - width + 1])


def window_owner(starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window start in the joined words: its text, and whether the window lies within it."""
    total = int(starts[-1])
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    first = np.arange(max(0, total - width + 1))
    owner = owner[: len(first)]
    return owner, first + width <= starts[1:][owner]


def owned(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Keys that agree only within the same text."""
    return keys ^ mix(owner.astype(np.uint64) + np.uint64(1))


def contained(keys: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Whether each key occurs in ``among``."""
    if not len(among):
        return np.zeros(len(keys), bool)
    among = np.sort(among)
    return among[np.minimum(np.searchsorted(among, keys), len(among) - 1)] == keys


def per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[starts[1:]] - sums[starts[:-1]]


SEPARATORS = np.zeros(256, bool)
SEPARATORS[[9, 10, 11, 12, 13, 32]] = True


def joined_bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes with a blank before each text, and the position of that blank for each text."""
    data = np.frombuffer(b" " + b" ".join(texts), np.uint8)
    at = np.zeros(len(texts), np.int64)
    np.cumsum([len(t) + 1 for t in texts[:-1]], out=at[1:])
    return data, at


def sum_bytes(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Number of set flags in each text of :func:`joined_bytes`."""
    return np.add.reduceat(flags, at, dtype=np.int64)


def count_words(texts: list[bytes]) -> np.ndarray:
    """Number of words of each text."""
    data, at = joined_bytes(texts)
    inside = ~SEPARATORS[data]
    inside[1:] &= ~inside[:-1]
    return sum_bytes(inside, at)
