"""Choose the volatility signal's window lengths on past data, and check the choice on the year after.

All 40 combinations share one pass over the series: every row is marked for each
pair of windows, and only sums per year of the day and year of its closing day
are kept. What follows works on that table, whose size depends on the calendar alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.scalar import safe_div
from riskframe.operators.windows import difference, forward_return, rescale_expr, rolling_extrema, series_window
from riskframe.plans.base import load
from riskframe.plans.market import BY, DELTA, HORIZON, LOOKBACK, ORDER, clean_series
from riskframe.session import cut_lineage

DELTAS = (5, 10, 21, 42, 63)
LOOKBACKS = (63, 126, 252, 504)
HORIZONS = (60, 252)
COMBINATION = ("delta", "lookback", "horizon")
TIE = 1e-12


def rolling_ranges(rows: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_<n>_max`` and ``_min`` over the last n rows for every lookback, NULL unless all are known.

    Only the shortest range is read row by row. Each longer one is at most
    twice the one before, so two of those, one of them from earlier rows, cover it.
    """
    w = series_window(BY, ORDER)
    rows = rolling_extrema(rows, column, LOOKBACKS[0], BY, ORDER, f"{column}_{LOOKBACKS[0]}_").drop("spread")
    for short, n in zip(LOOKBACKS, LOOKBACKS[1:]):
        joined = {}
        for end, pick in (("max", F.greatest), ("min", F.least)):
            late = F.col(f"{column}_{short}_{end}")
            early = F.lag(late, n - short).over(w)
            joined[f"{column}_{n}_{end}"] = F.when(late.isNotNull() & early.isNotNull(), pick(early, late))
        rows = rows.withColumns(joined)
    return rows


def _is_spike(column: str, n: int) -> Column:
    """Whether the volatility change is at the top of its range over the last ``n`` rows."""
    score = rescale_expr(F.col(column), F.col(f"{column}_{n}_min"), F.col(f"{column}_{n}_max"))
    return F.coalesce(score == 50.0, F.lit(False))


def yearly_sums(market: DataFrame) -> DataFrame:
    """Counts and summed log returns, of signal days and of all, per combination, year and closing year."""
    w = series_window(BY, ORDER)
    rows = clean_series(market).select(*BY, *ORDER, "price", *[difference("vol", d, w).alias(f"d{d}") for d in DELTAS])
    for d in DELTAS:
        rows = rolling_ranges(rows, f"d{d}")
    pairs = [(d, n) for d in DELTAS for n in LOOKBACKS]
    returns = []
    for h in HORIZONS:
        gross = forward_return("price", h, w)
        returns.append(F.struct(F.lit(h).alias("horizon"), F.year(F.lead("trade_date", h).over(w)).alias("closing_year"),
                                F.when((gross > 0) & ~F.isnan(gross), F.ln(gross)).alias("log")))
    marked = rows.select(F.year("trade_date").alias("year"), F.array(*returns).alias("returns"),
                         *[_is_spike(f"d{d}", n).alias(f"s{d}_{n}") for d, n in pairs])
    sums = marked.select("*", F.inline("returns")).where("log IS NOT NULL").groupBy("year", "closing_year", "horizon").agg(
        F.count(F.lit(1)).alias("n_all"), F.sum("log").alias("log_all"),
        *[F.struct(F.lit(d).alias("delta"), F.lit(n).alias("lookback"), F.count_if(f"s{d}_{n}").alias("n_signals"),
                   F.sum(F.when(F.col(f"s{d}_{n}"), F.col("log")).otherwise(0.0)).alias("log_signals")).alias(f"s{d}_{n}")
          for d, n in pairs])
    return sums.select("year", "closing_year", "horizon", "n_all", "log_all",
                       F.inline(F.array(*[f"s{d}_{n}" for d, n in pairs])))


def edges(sums: DataFrame) -> DataFrame:
    """Per year and combination: signal days, and how much more they return a year than all days (log)."""
    total = sums.groupBy("year", *COMBINATION).agg(
        *[F.sum(c).alias(c) for c in ("n_all", "log_all", "n_signals", "log_signals")])
    edge = (safe_div("log_signals", "n_signals") - safe_div("log_all", "n_all")) * 252 / F.col("horizon")
    return total.select("year", *COMBINATION, "n_signals", edge.alias("edge"))


def search(market: DataFrame) -> DataFrame:
    """Each year's best combination by the returns known before it, and how that one did in the year."""
    sums = cut_lineage(yearly_sums(market))
    years = clean_series(market).select(F.year("trade_date").alias("year")).distinct()
    last = F.lit(years.agg(F.max("year")).first()[0]).cast("int")
    # A return counts for every year after the one in which it was known.
    known = sums.where(F.col("closing_year") < last).withColumn(
        "year", F.explode(F.sequence(F.col("closing_year") + 1, last)))
    trained = edges(known).where("edge IS NOT NULL").withColumn(
        "best", F.max("edge").over(Window.partitionBy("year")))
    winners = trained.where(F.col("edge") >= F.col("best") - TIE).groupBy("year").agg(
        F.min(F.struct(*COMBINATION, F.col("edge").alias("train_edge"))).alias("w")).select("year", "w.*")
    tested = edges(sums)
    usual = tested.where((F.col("delta") == DELTA) & (F.col("lookback") == LOOKBACK) & (F.col("horizon") == HORIZON))
    return (winners.join(years, "year").join(tested, ["year", *COMBINATION], "left")
            .join(usual.select("year", F.col("edge").alias("usual_edge")), "year", "left")
            .select("year", *COMBINATION, "train_edge", F.coalesce("n_signals", F.lit(0)).alias("n_signals"),
                    F.col("edge").alias("test_edge"), "usual_edge"))


def volatility_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether window lengths chosen on past data beat the usual ones, year by year."""
    return search(load(spark, data_dir, "market_daily"))
