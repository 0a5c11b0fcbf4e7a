"""Shared plumbing for jobs: reading inputs and writing result tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.session import run_folder
from riskframe.sources.tables import read_table


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the table read back.

    Reading the written table back cuts the lineage, so callers build on
    stored rows rather than recomputing the plan.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def job_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """The caller's output folder, or a new run folder under the checkpoint root."""
    return out_dir.rstrip("/") if out_dir else run_folder(spark, job)
