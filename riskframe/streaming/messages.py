"""Broker messages routed into an all-messages table and an error table, as streams.

Each channel table is written by its own query with a file sink, whose
commit log makes every micro-batch land exactly once, also after a restart
from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.plans.base import job_folder
from riskframe.plans.orders import route
from riskframe.streaming.common import read_stream, run_available

CHANNELS = ("all", "error")


def stream_message_routing(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           source: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Route the streamed messages into one table per channel; return both tables together."""
    out = job_folder(spark, "stream_message_routing", out_dir)
    for channel in CHANNELS:
        routed = route(read_stream(spark, data_dir, "broker_messages", source, max_files_per_trigger))
        rows = routed.filter(F.col("channel") == channel)
        query = (rows.writeStream.format("parquet").option("path", f"{out}/{channel}")
                 .option("checkpointLocation", f"{out}/checkpoint_{channel}")
                 .outputMode("append").trigger(availableNow=True).start())
        run_available(query)
    tables = [spark.read.parquet(f"{out}/{c}") for c in CHANNELS]
    return tables[0].unionByName(tables[1])
