"""Order-log and broker-message jobs.

Requests are numbered per account in sequence order. One market-maker
account sends a large share of all rows, so per-account order is computed
with range sections (see ``operators.ordering``), never with a window that
would gather the whole account into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.ordering import running_totals, with_previous
from riskframe.plans.base import job_folder, load, write_table

# Security types the order builder supports; others are rejected.
SUPPORTED_SEC_TYPES = ("STK", "CASH")
REJECT_UNSUPPORTED = "unsupported sec_type"
PLACE = "Place"
CANCEL_ALL = "GlobalCancel"
TICKET_FIELDS = ("symbol", "sec_type", "exch", "prim_exch", "curr", "action", "order_type",
                 "quantity", "price", "time_in_force")
TICKET_COLUMNS = ("seq", "account", "order_id", *TICKET_FIELDS, "accepted", "reject_reason")
OPEN_ORDER_COLUMNS = ("account", "seq", "order_id", "symbol", "sec_type", "action", "quantity", "price")


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per seq (redelivered copies are identical)."""
    return log.dropDuplicates(["seq"])


def ticket_checks(df: DataFrame) -> DataFrame:
    ok = F.coalesce(F.col("sec_type").isin(list(SUPPORTED_SEC_TYPES)), F.lit(False))
    return df.withColumns({"accepted": ok,
                           "reject_reason": F.when(~ok, F.lit(REJECT_UNSUPPORTED))})


def assign_order_ids(requests: DataFrame, account: str = "account", order: str = "seq",
                     start: int = 0, out: str = "order_id") -> DataFrame:
    """Consecutive ids per account in ``order``, from ``start + 1``; redelivered copies are dropped."""
    numbered = running_totals(requests, [order], by=[account], position="_n", distinct=True)
    return numbered.withColumn(out, (F.col("_n") + F.lit(start)).cast("bigint")).drop("_n")


def build_tickets(log: DataFrame, start: int = 0) -> DataFrame:
    """Tickets for every distinct Place request, numbered per account from start + 1."""
    places = log.filter(F.col("type_name") == PLACE).select("seq", "account", *TICKET_FIELDS)
    return ticket_checks(assign_order_ids(places, start=start)).select(*TICKET_COLUMNS)


def order_tickets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the ticket table."""
    out = job_folder(spark, "order_tickets", out_dir)
    return write_table(build_tickets(load(spark, data_dir, "order_log")), f"{out}/tickets")


def last_cancels(log: DataFrame) -> DataFrame:
    return log.filter(F.col("type_name") == CANCEL_ALL).groupBy("account") \
        .agg(F.max("seq").alias("_cancel_seq"))


def open_from_tickets(tickets: DataFrame, log: DataFrame) -> DataFrame:
    """Accepted tickets placed after their account's last cancel-all."""
    rows = tickets.filter("accepted").join(last_cancels(log), "account", "left")
    rows = rows.filter(F.col("_cancel_seq").isNull() | (F.col("seq") > F.col("_cancel_seq")))
    return rows.select(*OPEN_ORDER_COLUMNS)


def open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted orders of each account placed after its last cancel-all."""
    log = load(spark, data_dir, "order_log")
    return open_from_tickets(build_tickets(log), log)


def answers(messages: DataFrame) -> DataFrame:
    """Per order_ref: distinct messages, errors, the latest status text and the latest error code."""
    when = F.struct("ts", "msg_id")
    status, error = F.col("type_name") == "OrderStatus", F.col("type_name") == "Error"
    return messages.groupBy("order_ref").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if(error).alias("n_errors"),
        F.max_by("payload", F.when(status, when)).alias("last_status"),
        F.max_by("code", F.when(error, when)).alias("last_error_code"))


def reconcile_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every accepted order with what the broker said about it: failed and unanswered orders stand out.

    Writes ``orders`` (returned) and ``unmatched``: the messages that refer to
    no accepted order, or to none at all.
    """
    out = job_folder(spark, "reconcile_orders", out_dir)
    messages = load(spark, data_dir, "broker_messages").dropDuplicates(["msg_id"])
    accepted = build_tickets(load(spark, data_dir, "order_log")).where("accepted").select("seq", "account", "order_id")
    found = accepted.join(answers(messages.where("order_ref IS NOT NULL")), F.col("seq") == F.col("order_ref"), "left")
    orders = write_table(found.select(
        "seq", "account", "order_id", F.coalesce("n_messages", F.lit(0)).alias("n_messages"),
        F.coalesce("n_errors", F.lit(0)).alias("n_errors"), "last_status", "last_error_code"), f"{out}/orders")
    known = orders.select(F.col("seq").alias("order_ref"))
    write_table(messages.join(known, "order_ref", "left_anti").select(*messages.columns), f"{out}/unmatched")
    return orders


def next_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: requests, last request seq, next order id and cancel-alls."""
    rows = distinct_requests(load(spark, data_dir, "order_log").select("seq", "account", "type_name"))
    out = rows.groupBy("account").agg(
        F.count_if(F.col("type_name") == PLACE).alias("n_requests"),
        F.max(F.when(F.col("type_name") == PLACE, F.col("seq"))).alias("last_seq"),
        F.count_if(F.col("type_name") == CANCEL_ALL).alias("n_cancels"))
    out = out.filter(F.col("n_requests") > 0)
    return out.select("account", "n_requests", "last_seq",
                      (F.col("n_requests") + 1).alias("next_order_id"), "n_cancels")


def order_gap_exponential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponential fit to the gaps between an account's requests, and its one-hour tail."""
    places = load(spark, data_dir, "order_log").filter(F.col("type_name") == PLACE).select("account", "seq", "ts")
    prev = with_previous(places, ["ts", "seq"], ["account"], ["ts"], distinct=True)
    gaps = prev.filter(F.col("prev_ts").isNotNull()).select(
        "account",
        (F.unix_micros("ts") - F.unix_micros("prev_ts")).cast("double").alias("_gap_us"))
    out = gaps.groupBy("account").agg(
        F.count(F.lit(1)).alias("n_gaps"),
        (F.avg("_gap_us") / 1e6).alias("scale_s"),
        F.avg((F.col("_gap_us") > 3600e6).cast("double")).alias("p_observed"))
    p_model = F.when(F.col("scale_s") > 0, F.exp(-3600.0 / F.col("scale_s")))
    return out.select("account", "n_gaps", "scale_s", p_model.alias("p_model"), "p_observed")


def route(messages: DataFrame) -> DataFrame:
    """Every message on channel 'all'; Error messages also on 'error'."""
    channels = F.when(F.col("type_name") == "Error", F.array(F.lit("all"), F.lit("error"))) \
        .otherwise(F.array(F.lit("all")))
    return messages.select(F.explode(channels).alias("channel"), "msg_id", "ts", "account",
                           "type_name", "code", "payload")


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker messages routed to the general and error channels."""
    return route(load(spark, data_dir, "broker_messages"))


def error_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct error messages per account and code, with first and last times."""
    msgs = load(spark, data_dir, "broker_messages").filter(F.col("type_name") == "Error") \
        .dropDuplicates(["msg_id"])
    return msgs.groupBy("account", "code").agg(
        F.count(F.lit(1)).alias("n_errors"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
