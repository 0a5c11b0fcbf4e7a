"""Stream sources and run helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskframe.sources.tables import SCHEMAS, stream_path


def read_stream(spark: SparkSession, data_dir: str, name: str, source: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` as a file stream with its declared schema.

    ``source`` (a folder of parts) overrides the table file in ``data_dir``.
    A micro-batch takes every file that waits, as the order of files that were
    written together says nothing about their rows, and each further batch
    starts jobs of its own. ``max_files_per_trigger`` cuts it into smaller ones.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source or stream_path(data_dir, name))


def run_available(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its source, then surface any failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
