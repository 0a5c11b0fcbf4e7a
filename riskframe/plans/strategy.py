"""Does buying after volatility spikes pay? A shared portfolio, and a test against chance.

The calendar bounds both a series and the table of all days (one row per
trading day), so one task may hold either in order.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.scalar import nan_to_null, safe_div
from riskframe.operators.ordering import SECTION, range_sections, running_totals
from riskframe.operators.windows import series_window
from riskframe.plans.base import load
from riskframe.plans.market import BY, ORDER, clean_series, signal_table, trades
from riskframe.session import cut_lineage, ship_package

TIE = 1e-12


def daily_returns(market: DataFrame) -> DataFrame:
    """Per remaining day: price over the latest earlier usable price, minus 1; 0 where either is missing."""
    price = F.when(nan_to_null("price") > 0, F.col("price"))
    before = series_window(BY, ORDER).rowsBetween(Window.unboundedPreceding, -1)
    rows = clean_series(market).select(*BY, *ORDER, price.alias("usable"))
    change = F.col("usable") / F.last("usable", ignorenulls=True).over(before) - 1
    return rows.select(*BY, *ORDER, F.coalesce(change, F.lit(0.0)).alias("r"))


def _holdings(market: DataFrame, days: DataFrame) -> DataFrame:
    """Per series: first and last day, and its trades as (start, end]; an open trade ends with the series."""
    spans = days.groupBy(*BY).agg(F.min("trade_date").alias("first"), F.max("trade_date").alias("last"))
    held = trades(market).groupBy(*BY).agg(F.collect_list(F.struct("entry_date", "exit_date")).alias("held"))
    ended = F.transform("held", lambda t: F.struct(
        t["entry_date"].alias("start"), F.coalesce(t["exit_date"], F.col("last")).alias("end")))
    return spans.join(held, BY, "left").select(
        *BY, F.coalesce(ended, F.array().cast("array<struct<start: date, end: date>>")).alias("trades"),
        F.array(F.struct(F.col("first").alias("start"), F.col("last").alias("end"))).alias("whole"))


def portfolio(market: DataFrame) -> DataFrame:
    """Daily wealth and drawdown of the spike trades with shared capital, next to holding every series.

    A holding earns from the day after its start to its end. On a day without
    a row in its series it still takes part, with a return of 0. So returns are
    summed by day, and the number of holdings follows from the starts and ends
    before that day.
    """
    days = daily_returns(market)
    holdings = _holdings(market, days)
    inside = lambda name: F.exists(name, lambda h: (F.col("trade_date") > h["start"]) & (F.col("trade_date") <= h["end"]))
    kinds = {"trades": "", "whole": "bench_"}
    sums = days.join(holdings, BY).groupBy("trade_date").agg(
        *[F.sum(F.when(inside(k), F.col("r")).otherwise(0.0)).alias(f"{k}_r") for k in kinds])
    move = lambda day, kind, n: F.struct(F.col(day).alias("trade_date"), F.lit(kind).alias("kind"), F.lit(n).alias("move"))
    moves = [holdings.select(F.inline(k)).select(F.inline(F.array(move("start", k, 1), move("end", k, -1)))) for k in kinds]
    counts = moves[0].union(moves[1]).groupBy("trade_date").agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("move")).otherwise(0)).alias(f"{k}_n") for k in kinds])

    so_far = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    out = sums.join(counts, "trade_date", "left").withColumns(
        {f"{p}n_open": F.coalesce(F.sum(f"{k}_n").over(before), F.lit(0)) for k, p in kinds.items()})
    out = out.withColumns({f"{p}ret": F.coalesce(safe_div(f"{k}_r", f"{p}n_open"), F.lit(0.0)) for k, p in kinds.items()})
    out = out.withColumns({f"{p}wealth": F.exp(F.sum(F.log1p(f"{p}ret")).over(so_far)) for p in kinds.values()})
    out = out.withColumns({f"{p}drawdown": 1 - F.col(f"{p}wealth") / F.greatest(F.lit(1.0), F.max(f"{p}wealth").over(so_far))
                           for p in kinds.values()})
    return out.select("trade_date", "n_open", "ret", "wealth", "drawdown", "bench_ret", "bench_wealth", "bench_drawdown")


def volatility_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The volatility strategy over all series with shared capital, day by day."""
    return portfolio(load(spark, data_dir, "market_daily"))


def shift_test(parts):
    """Per series: how many circular shifts of its signal days do at least as well as the real ones."""
    import pandas as pd

    for part in parts:
        results = []
        for series, logs, places in zip(part["series_id"], part["logs"], part["places"]):
            logs, places = np.asarray(logs, float), np.asarray(places, int)
            total = np.zeros(len(logs))  # by shift
            for place in places:
                total += np.roll(logs, -place)
            means = total / len(places)
            results.append((series, len(logs), len(places), np.exp(means[0]), np.exp(logs.mean()),
                            float((means >= means[0] - TIE).mean())))
        yield pd.DataFrame(results, columns=["series_id", "n", "n_signals", "geo_signal", "geo_all", "p_value"])


def false_discovery(tests: DataFrame, p: str = "p_value", out: str = "q_value") -> DataFrame:
    """Correct p-values for the number of tests: the smallest p * m / (tests with at most that p) from its own p on."""
    steps = running_totals(tests.groupBy(p).agg(F.count(F.lit(1)).alias("_n")), [p], sums={"_upto": F.col("_n")},
                           totals=True)
    raw = steps.select(p, (F.col(p) * F.col("_upto_total") / F.col("_upto")).alias("_q"))
    # A running minimum from the largest p down: within each section, then with the sections before it.
    ranged = range_sections(raw, [F.col(p).desc()])
    earlier = Window.orderBy(SECTION).rowsBetween(Window.unboundedPreceding, -1)
    lowest = ranged.groupBy(SECTION).agg(F.min("_q").alias("_low")).select(SECTION, F.min("_low").over(earlier).alias("_low"))
    within = Window.partitionBy(SECTION).orderBy(F.col(p).desc()).rowsBetween(Window.unboundedPreceding, 0)
    found = ranged.join(lowest, SECTION).select(p, F.least(F.min("_q").over(within), "_low").alias(out))
    return tests.join(found, p)


def signal_shifts(market: DataFrame) -> DataFrame:
    """Returns after spikes against those after the same days shifted along the series, corrected for many series."""
    rows = signal_table(market).where("score IS NOT NULL AND fwd > 0 AND NOT isnan(fwd)")
    series = rows.groupBy(*BY).agg(F.array_sort(F.collect_list(F.struct("trade_date", "fwd", "signal"))).alias("days"))
    places = F.filter(F.transform("days", lambda d, i: F.when(d["signal"], i)), lambda i: i.isNotNull())
    series = series.select(*BY, F.transform("days", lambda d: F.ln(d["fwd"])).alias("logs"), places.alias("places"))
    tests = series.where(F.size("places") > 0).mapInPandas(
        shift_test, "series_id string, n bigint, n_signals bigint, geo_signal double, geo_all double, p_value double")
    return false_discovery(cut_lineage(tests)).select("series_id", "n", "n_signals", "geo_signal", "geo_all", "p_value", "q_value")


def signal_shift_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether returns after volatility spikes beat chance, per series."""
    ship_package(spark)
    return signal_shifts(load(spark, data_dir, "market_daily"))
