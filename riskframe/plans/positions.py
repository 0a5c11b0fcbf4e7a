"""What accounts hold after their filled orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.scalar import nan_to_null
from riskframe.operators.ordering import running_totals
from riskframe.plans.base import job_folder, load, write_table
from riskframe.plans.orders import PLACE, distinct_requests, ticket_checks

FILLED = "type_name = 'OrderStatus' AND payload = 'status=Filled'"


def filled_orders(log: DataFrame, messages: DataFrame) -> DataFrame:
    """Accepted orders that the broker filled, with the time of the first message that says so."""
    requests = log.where(F.col("type_name") == PLACE).select(
        "seq", "account", "symbol", "sec_type", "curr", "action", "quantity", "price")
    fills = messages.where(FILLED).groupBy(F.col("order_ref").alias("seq")).agg(F.min("ts").alias("filled_at"))
    return ticket_checks(distinct_requests(requests)).where("accepted").join(fills, "seq")


def positions(filled: DataFrame) -> DataFrame:
    """Holdings, their largest size at any time, and cash per account, symbol, security type and currency.

    An unknown quantity, or an action other than BUY and SELL, moves nothing.
    The running position of a busy account is spread over many tasks. The four
    keys travel as one struct, because any of them but the account may be NULL.
    """
    side = F.when(F.col("action") == "BUY", 1).when(F.col("action") == "SELL", -1).otherwise(0)
    moved = F.coalesce("quantity", F.lit(0).cast("bigint"))
    price = nan_to_null("price")
    orders = filled.select(
        F.struct("account", F.upper(F.trim("symbol")).alias("symbol"), "sec_type", "curr").alias("holding"),
        "filled_at", "seq", (side * moved).alias("change"), price.isNull().alias("unpriced"),
        F.coalesce(-side * moved * price, F.lit(0.0)).alias("paid"))
    after = running_totals(orders, ["filled_at", "seq"], by=["holding"], sums={"held": F.col("change")})
    return after.groupBy("holding").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum(F.greatest("change", F.lit(0))).alias("bought"),
        F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("sold"), F.sum("change").alias("position"),
        F.max(F.abs("held")).alias("peak"), F.sum("paid").alias("cash"), F.count_if("unpriced").alias("n_unpriced"),
    ).select("holding.*", "n_orders", "bought", "sold", "position", "peak", "cash", "n_unpriced")


def account_positions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return what each account holds after its filled orders."""
    out = job_folder(spark, "account_positions", out_dir)
    filled = filled_orders(load(spark, data_dir, "order_log"), load(spark, data_dir, "broker_messages"))
    return write_table(positions(filled), f"{out}/positions")
