"""Volatility-signal study over many daily market series.

Per series: drop placeholder zero volatility rows (NULL and NaN stay, NaN as
NULL), order by date, and count offsets in remaining rows. The 21-row
volatility change is ranked within its trailing 252-row range; days at the
top of the range are spike signals, and their 252-row forward equity returns
are compared with those of all days.

All window steps share one partitioning by series and one sort. The calendar
bounds a series: one row per trading day, 26,000 rows in a century.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.scalar import nan_to_null
from riskframe.operators import aggregates as agg
from riskframe.operators.filters import drop_sentinel, select_signals
from riskframe.operators.windows import (
    difference,
    forward_return,
    rolling_rescale,
    series_window,
    trailing_return,
    trim_warmup,
)
from riskframe.plans.base import job_folder, load, write_table

BY = ["series_id"]
ORDER = ["trade_date"]
DELTA = 21
LOOKBACK = 252
HORIZON = 252
SHORT_HORIZON = 60


def clean_series(market: DataFrame) -> DataFrame:
    """Placeholder zero volatility rows removed; NaN volatility as NULL."""
    rows = drop_sentinel(market, "vol", 0.0)
    return rows.withColumn("vol", nan_to_null("vol"))


def signal_table(market: DataFrame, delta: int = DELTA, lookback: int = LOOKBACK,
                 horizon: int = HORIZON) -> DataFrame:
    """Per row: d21, the forward return, the rolling range of d21, its 1-50 score and the signal."""
    w = series_window(BY, ORDER)
    rows = clean_series(market).select("series_id", "trade_date", "vol", "price").withColumns({
        "d21": difference("vol", delta, w), "fwd": forward_return("price", horizon, w)})
    rows = rolling_rescale(rows, "d21", lookback, BY, ORDER)
    return rows.withColumn("signal", F.coalesce(F.col("score") == 50.0, F.lit(False)))


def study(market: DataFrame) -> DataFrame:
    """Return statistics of the forward returns on signal days and on all days."""
    rows = signal_table(market).filter(F.col("fwd").isNotNull())
    cohorts = F.when(F.col("signal"), F.array(F.lit("all"), F.lit("signal"))).otherwise(F.array(F.lit("all")))
    tagged = rows.withColumn("cohort", F.explode(cohorts))
    return agg.return_stats(tagged, "fwd", ["series_id", "cohort"])


def volatility_study(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the per-series study of spike-day forward returns."""
    out = job_folder(spark, "volatility_study", out_dir)
    return write_table(study(load(spark, data_dir, "market_daily")), f"{out}/study")


def series_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing and forward gross returns and volatility differences for every day."""
    w = series_window(BY, ORDER)
    return clean_series(load(spark, data_dir, "market_daily")).select(
        "series_id", "trade_date",
        trailing_return("price", 1, w).alias("ret_1"),
        forward_return("price", SHORT_HORIZON, w).alias("fwd_60"),
        forward_return("price", HORIZON, w).alias("fwd_252"),
        difference("vol", 1, w).alias("dvol_1"),
        difference("vol", DELTA, w).alias("dvol_21"))


def volatility_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling range of the 21-day volatility change and its 1-50 score, warm-up removed."""
    rows = signal_table(load(spark, data_dir, "market_daily"))
    return trim_warmup(rows, "score").select(
        "series_id", "trade_date", "d21", "roll_max", "roll_min", "spread", "score")


def volatility_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spike days of every series, with their forward return."""
    rows = signal_table(load(spark, data_dir, "market_daily"))
    return select_signals(rows, "score").select("series_id", "trade_date", "d21", F.col("fwd").alias("fwd_252"))


def trades(market: DataFrame, hold: int = HORIZON) -> DataFrame:
    """One row per trade: bought at a spike, sold ``hold`` rows later, one open position per series.

    Each trade depends on the one before, so a series' spike days are folded
    in date order; the accumulator holds the trades so far, at most one per
    ``hold`` rows. A spike without a positive price opens nothing. A trade
    that has no closing row yet has no exit; a missing exit price leaves
    ``gross`` NULL and ``wealth`` as it was.
    """
    w = series_window(BY, ORDER)
    price = nan_to_null("price")
    days = signal_table(market, horizon=hold).withColumns({
        "at": F.row_number().over(w), "entry": price,
        "exit_date": F.lead("trade_date", hold).over(w), "exit": F.lead(price, hold).over(w)})
    spikes = days.where("signal AND entry > 0").groupBy(*BY).agg(F.array_sort(F.collect_list(
        F.struct("at", "trade_date", "exit_date", (F.col("exit") / F.col("entry")).alias("gross")))).alias("spikes"))
    folded = F.expr(f"""aggregate(spikes,
        named_struct('free', 0, 'wealth', 1D, 'trades', CAST(array() AS
            array<struct<entry_date: date, exit_date: date, gross: double, wealth: double>>)),
        (a, s) -> IF(s.at < a.free, a, named_struct(
            'free', s.at + {int(hold)}, 'wealth', a.wealth * coalesce(s.gross, 1D),
            'trades', array_append(a.trades, named_struct('entry_date', s.trade_date, 'exit_date', s.exit_date,
                'gross', s.gross, 'wealth', a.wealth * coalesce(s.gross, 1D))))),
        a -> a.trades)""")
    return spikes.select(*BY, F.posexplode(folded).alias("n", "t")).select(
        *BY, (F.col("n") + 1).alias("trade_no"), "t.*")


def volatility_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade of the spike strategy (252-day holding period) with the wealth it leaves."""
    return trades(load(spark, data_dir, "market_daily"))


def returns_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, year and cohort: count, min, mean and max forward return minus one."""
    rows = signal_table(load(spark, data_dir, "market_daily"))
    out = agg.returns_by_year(trim_warmup(rows, "score"), "trade_date", "fwd", "signal", BY)
    return out.select("series_id", "year", "cohort", "n", "min_r", "mean_r", "max_r")


def series_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed minimum and maximum of volatility and price per series."""
    ranges = agg.column_range(load(spark, data_dir, "market_daily"), ["vol", "price"], BY)
    return ranges.select("series_id", "min_vol", "max_vol", "min_price", "max_price")


def rescale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's volatility mapped from its series' observed range onto 1 to 50."""
    from riskframe.operators.features import rescale

    rows = clean_series(load(spark, data_dir, "market_daily"))
    out = rescale(rows, "vol", 1.0, 50.0, by=BY, out="vol_scaled")
    return out.select("series_id", "trade_date", "vol_scaled")
