"""Order numbering and open orders from the order log read as a stream.

A table of counters holds, per account, the last numbered seq, the ids issued so
far and the last cancel-all. Each micro-batch numbers its new orders after the
counters as they were before the batch, and then updates them under its batch
id. So a batch that is replayed after a restart issues the same ids.

Orders are numbered with range sections (see ``operators.ordering``), so the
rows of one busy account are spread over many tasks. A row whose seq is not above
the last numbered one of its account is late (a redelivered copy or an
out-of-order row): it is not numbered but goes to a table of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.operators.ordering import running_totals
from riskframe.plans.base import job_folder
from riskframe.plans.orders import (
    OPEN_ORDER_COLUMNS,
    PLACE,
    TICKET_COLUMNS,
    TICKET_FIELDS,
    last_cancels,
    ticket_checks,
)
from riskframe.sources.snapshot import append_batch, merge_run, read_batches, read_runs
from riskframe.sources.tables import SCHEMAS
from riskframe.streaming.common import read_stream, run_available

COUNTERS = "account bigint, last_seq bigint, issued bigint, last_cancel bigint"
# Named before the batch is cut: a batch function can't narrow the scan any more.
LOG_COLUMNS = ("seq", "account", "type_name", *TICKET_FIELDS)


def _ticket_schema(spark: SparkSession) -> StructType:
    log = spark.createDataFrame([], SCHEMAS["order_log"]).withColumn("order_id", F.lit(0).cast("bigint"))
    return ticket_checks(log).select(*TICKET_COLUMNS).schema


def _largest(counters: DataFrame) -> DataFrame:
    return counters.groupBy("account").agg(*[F.max(c).alias(c) for c in ("last_seq", "issued", "last_cancel")])


def number_orders(log: DataFrame, batch_id: int, out: str, start: int) -> DataFrame:
    """Number the new orders of one batch of the log; stores tickets, late rows and counters, returns the tickets."""
    spark = log.sparkSession
    counters = read_runs(spark, f"{out}/counters", COUNTERS, _largest, before=batch_id)
    places = (log.filter(F.col("type_name") == PLACE).select("seq", "account", *TICKET_FIELDS)
              .join(counters, "account", "left"))
    late = F.coalesce(F.col("seq") <= F.col("last_seq"), F.lit(False))
    numbered = running_totals(places.filter(~late), ["seq"], by=["account"], position="_n", distinct=True)
    order_id = (F.coalesce("issued", F.lit(start)) + F.col("_n")).cast("bigint")
    tickets = append_batch(ticket_checks(numbered.withColumn("order_id", order_id)).select(*TICKET_COLUMNS),
                           f"{out}/tickets", batch_id)
    append_batch(places.filter(late).dropDuplicates(["seq"]).select("seq", "account", *TICKET_FIELDS),
                 f"{out}/late", batch_id)

    none = F.lit(None).cast("bigint")
    issued = tickets.groupBy("account").agg(F.max("seq").alias("last_seq"), F.max("order_id").alias("issued"),
                                            none.alias("last_cancel"))
    cancelled = last_cancels(log).select("account", none.alias("last_seq"), none.alias("issued"),
                                         F.col("_cancel_seq").alias("last_cancel"))
    merge_run(issued.unionByName(cancelled), f"{out}/counters", _largest, batch_id)
    return tickets


def stream_order_tickets(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         source: str | None = None, max_files_per_trigger: int | None = None,
                         start: int = 0) -> DataFrame:
    """Number the streamed orders exactly once, with late rows in a table of their own; return all tickets."""
    out = job_folder(spark, "stream_order_tickets", out_dir)

    def number(log: DataFrame, batch_id: int) -> None:
        number_orders(log, batch_id, out, start)

    log = read_stream(spark, data_dir, "order_log", source, max_files_per_trigger).select(*LOG_COLUMNS)
    query = (log.writeStream.foreachBatch(number)
             .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    run_available(query)
    return read_batches(spark, f"{out}/tickets", _ticket_schema(spark))


def late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The late rows of a stream run in ``out_dir``."""
    schema = spark.createDataFrame([], SCHEMAS["order_log"]).select("seq", "account", *TICKET_FIELDS).schema
    return read_batches(spark, f"{out_dir}/late", schema)


def stream_open_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       source: str | None = None, max_files_per_trigger: int | None = None,
                       start: int = 0) -> DataFrame:
    """Maintain the open-order table batch by batch; return it after the log is drained.

    Each batch adds its accepted orders as a run. Orders placed before their
    account's latest cancel-all leave the table when runs are merged or read.
    """
    out = job_folder(spark, "stream_open_orders", out_dir)
    table = f"{out}/open_orders"

    def still_open(rows: DataFrame) -> DataFrame:
        counters = read_runs(rows.sparkSession, f"{out}/counters", COUNTERS, _largest)
        known = rows.join(counters.select("account", "last_cancel"), "account", "left")
        return known.filter("last_cancel IS NULL OR seq > last_cancel").select(*OPEN_ORDER_COLUMNS)

    def merge(log: DataFrame, batch_id: int) -> None:
        tickets = number_orders(log, batch_id, out, start)
        merge_run(tickets.filter("accepted").select(*OPEN_ORDER_COLUMNS), table, still_open, batch_id)

    log = read_stream(spark, data_dir, "order_log", source, max_files_per_trigger).select(*LOG_COLUMNS)
    query = (log.writeStream.foreachBatch(merge).option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    run_available(query)
    schema = _ticket_schema(spark)
    return read_runs(spark, table, StructType([schema[c] for c in OPEN_ORDER_COLUMNS]), still_open)
