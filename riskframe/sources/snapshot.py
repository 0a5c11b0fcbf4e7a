"""Tables that change batch by batch: keyed tables in buckets or in runs, and an append-once table.

A keyed table hashes its keys into buckets. A merge rewrites only the buckets
that its rows touch, into new files, and then writes a new listing: the current
folder of every bucket. Readers take the newest complete listing. Nothing is
deleted or overwritten, so a crashed merge leaves the previous version current.

Versions are ordered by a sequence number. A stream passes its batch id, and a
merge builds on the newest version before its own number. So a batch that is
replayed after a restart starts from the same rows and gives the same table.

A table in runs is for streams of many batches. Each batch writes a run of its
own, and takes in the runs before it that hold no more batches than it has
taken in so far. So a row is written about log2(batches) times, not once per batch,
and readers combine as few runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.operators.joins import latest_per_key

BUCKETS = 32


def _children(spark: SparkSession, folder: str, complete: bool = True) -> list[str]:
    """Names of the folders in ``folder``, with ``complete`` only those whose write has finished."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = [status.getPath() for status in fs.listStatus(path) if status.isDirectory()]
    return sorted(p.getName() for p in found if not complete or fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def _version_name(sequence: int) -> str:
    return f"v{sequence:012d}-{uuid.uuid4().hex}"


def _sequence(name: str) -> int:
    return int(name[1:13])


def bucket_folders(spark: SparkSession, table: str, before: int | None = None) -> dict[int, str]:
    """The current folder of every bucket of a keyed table, or those before version ``before``."""
    names = [n for n in _children(spark, f"{table}/versions") if before is None or _sequence(n) < before]
    if not names:
        return {}
    listing = spark.read.schema("bucket int, path string").parquet(f"{table}/versions/{names[-1]}")
    return {r["bucket"]: r["path"] for r in listing.collect()}


def _read(spark: SparkSession, paths: list[str], schema: StructType | str) -> DataFrame:
    # With the limit the planner knows that no rows follow, and leaves out joins with them.
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema).limit(0)


def read_snapshot(spark: SparkSession, table: str, schema: StructType | str) -> DataFrame:
    """Rows of a keyed table; empty if it has no version yet."""
    return _read(spark, list(bucket_folders(spark, table).values()), schema)


def merge_buckets(incoming: DataFrame, table: str, key: str, combine: Callable[[DataFrame], DataFrame],
                  sequence: int | None = None, buckets: int = BUCKETS) -> None:
    """Merge ``incoming`` into the keyed table.

    ``combine`` turns the old rows of the touched buckets together with the
    incoming ones into their new rows. A table keeps its number of buckets for
    life; a bucket's rows should fit the memory of a few tasks.
    """
    spark = incoming.sparkSession
    if sequence is None:
        sequence = max([_sequence(n) + 1 for n in _children(spark, f"{table}/versions")], default=0)
    number = F.pmod(F.hash(key), F.lit(buckets))
    touched = {r[0] for r in incoming.select(number).distinct().collect()}
    old = bucket_folders(spark, table, sequence)
    rows = _read(spark, [path for b, path in old.items() if b in touched], incoming.schema).unionByName(incoming)
    data = f"{table}/data/{_version_name(sequence)}"
    (combine(rows).withColumn("_bucket", number).hint("rebalance", "_bucket")
     .write.partitionBy("_bucket").parquet(data))
    new = {int(name.split("=")[1]): f"{data}/{name}" for name in _children(spark, data, complete=False)}
    listing = [*new.items(), *((b, path) for b, path in old.items() if b not in touched)]
    spark.createDataFrame(listing, "bucket int, path string").coalesce(1).write.parquet(
        f"{table}/versions/{_version_name(sequence)}")


def merge_latest(incoming: DataFrame, table: str, key: str = "loan_id", order: str = "last_period",
                 sequence: int | None = None, buckets: int = BUCKETS) -> None:
    """Merge rows into the table: per key the row with the largest ``order`` stays, whatever the order of merges."""
    merge_buckets(incoming, table, key, lambda rows: latest_per_key(rows, key, order).select(*incoming.columns),
                  sequence, buckets=buckets)


def run_folders(spark: SparkSession, table: str, before: int | None = None) -> list[tuple[int, int, str]]:
    """(first batch, last batch, folder) of the runs that make up a table, newest first."""
    found = [(*map(int, name.split("-")[:2]), f"{table}/{name}") for name in _children(spark, table)]
    runs = []
    for run in sorted(found, key=lambda r: (-r[1], r[0])):
        if (before is None or run[1] < before) and (not runs or run[1] < runs[-1][0]):
            runs.append(run)
    return runs


def merge_run(incoming: DataFrame, table: str, combine: Callable[[DataFrame], DataFrame], sequence: int) -> None:
    """Add the rows of batch ``sequence`` to a table in runs.

    ``combine`` turns the rows of several batches into those that the table
    keeps. It may be applied to its own results again.
    """
    first, rows = sequence, incoming
    for start, end, path in run_folders(incoming.sparkSession, table, before=sequence):
        if end - start > sequence - first:
            break
        first, rows = start, rows.unionByName(_read(incoming.sparkSession, [path], incoming.schema))
    combine(rows).write.parquet(f"{table}/{first:012d}-{sequence:012d}-{uuid.uuid4().hex}")


def read_runs(spark: SparkSession, table: str, schema: StructType | str, combine: Callable[[DataFrame], DataFrame],
              before: int | None = None) -> DataFrame:
    """Rows of a table in runs, as they were before batch ``before`` if given; empty without a run."""
    paths = [path for *_, path in run_folders(spark, table, before)]
    rows = _read(spark, paths, schema)
    return combine(rows) if len(paths) > 1 else rows


def append_batch(rows: DataFrame, table: str, sequence: int) -> DataFrame:
    """Store the rows of batch ``sequence`` and return them as stored; a replayed batch takes its own place."""
    path = f"{table}/{_version_name(sequence)}"
    rows.write.parquet(path)
    return _read(rows.sparkSession, [path], rows.schema)


def read_batches(spark: SparkSession, table: str, schema: StructType | str) -> DataFrame:
    """All rows appended so far, each batch once."""
    newest = {_sequence(name): f"{table}/{name}" for name in _children(spark, table)}
    return _read(spark, list(newest.values()), schema)
