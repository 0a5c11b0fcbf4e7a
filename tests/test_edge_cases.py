"""Hand-checkable cases for the operators, on small frames built in the tests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskframe.functions.scalar import parse_percent, threshold_flag
from riskframe.operators import aggregates as agg
from riskframe.operators.distributions import geometric
from riskframe.operators.features import equal_width_bin, loan_profit
from riskframe.operators.filters import drop_missing, drop_sentinel, filter_range
from riskframe.operators.windows import rolling_extrema, rolling_rescale, roc_curve
from riskframe.plans import orders


def test_drop_missing_keeps_everything_when_nothing_is_missing(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 3.0)], "a int, b double")
    assert drop_missing(df, ["a", "b"]).count() == 2


def test_drop_sentinel_keeps_null(spark):
    df = spark.createDataFrame([(0.0,), (12.5,), (None,)], "v double")
    assert sorted(r.v for r in drop_sentinel(df, "v", 0.0).collect() if r.v is not None) == [12.5]
    assert drop_sentinel(df, "v", 0.0).count() == 2


def test_filter_range_drops_nan_and_null(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (-1.0,), (float("nan"),), (None,)], "v double")
    assert sorted(r.v for r in filter_range(df, "v", lo=0).collect()) == [0.0, 5.0]


def test_parse_percent(spark):
    df = spark.createDataFrame([(" 83.7%",), ("",), ("83.7% ",), ("abc",), ("n/a",), (None,), ("%% 5 %",)],
                               "s string")
    got = [r.v for r in df.select(parse_percent("s").alias("v")).collect()]
    assert got == [83.7, None, 83.7, None, None, None, 5.0]


def test_threshold_flag(spark):
    df = spark.createDataFrame([(100.0,), (99.0,), (9.5,), (None,)], "v double")
    got = [r.f for r in df.select(threshold_flag("v", 99).alias("f")).collect()]
    assert got == ["Flag", "No_Flag", "No_Flag", "No_Flag"]


@pytest.mark.parametrize("closed,expected", [("left", [1, 2, 3, 3]), ("right", [1, 1, 2, 3])])
def test_equal_width_bins(spark, closed, expected):
    df = spark.createDataFrame([(0,), (3,), (6,), (9,)], "v int")
    b = equal_width_bin(F.col("v"), F.lit(0), F.lit(9), 3, closed)
    assert [r.b for r in df.select(b.alias("b")).collect()] == expected


def test_rolling_max_needs_a_full_window(spark):
    df = spark.createDataFrame([("s", i, v) for i, v in enumerate([1.0, None, 2.0, 3.0, 4.0])],
                               "sid string, t int, v double")
    out = rolling_extrema(df, "v", 3, ["sid"], ["t"]).orderBy("t")
    assert [r.roll_max for r in out.collect()] == [None, None, None, None, 4.0]


def test_rolling_rescale_of_a_constant_series_is_null(spark):
    df = spark.createDataFrame([("s", i, 7.0) for i in range(10)], "sid string, t int, v double")
    out = rolling_rescale(df, "v", 3, ["sid"], ["t"])
    assert all(r.score is None for r in out.collect())


def test_roc_per_row(spark):
    df = spark.createDataFrame([(1, 0.9, 1), (2, 0.8, 0), (3, 0.7, 1), (4, 0.1, 0)],
                               "k int, s double, y int")
    out = roc_curve(df, "y", "s", ties="row", key="k").orderBy("position").collect()
    assert [(r.tpr, r.fpr) for r in out] == [(0.5, 0.0), (0.5, 0.5), (1.0, 0.5), (1.0, 1.0)]


def test_roc_ties_enter_together(spark):
    df = spark.createDataFrame([(1, 0.5, 1), (2, 0.5, 0), (3, 0.2, 1)], "k int, s double, y int")
    out = roc_curve(df, "y", "s").orderBy(F.desc("s")).collect()
    assert [(r.s, r.tpr, r.fpr) for r in out] == [(0.5, 0.5, 1.0), (0.2, 1.0, 1.0)]


def test_roll_rate_by_period_and_by_loan(spark):
    grace, co, cur = "In Grace Period", "Charged Off", "Current"
    rows = [(1, 1, grace), (1, 2, grace), (1, 3, co), (2, 1, grace), (2, 2, cur), (3, 1, grace)]
    hist = spark.createDataFrame(rows, "loan_id long, period long, period_end_lstat string")
    by_period = {r.state: r for r in agg.roll_rates(hist, weight="period").collect()}
    by_loan = {r.state: r for r in agg.roll_rates(hist, weight="loan").collect()}
    assert (by_period[grace].n_charged_off, by_period[grace].n_rows) == (2, 3)
    assert (by_loan[grace].n_charged_off, by_loan[grace].n_loans) == (1, 2)
    assert by_period["Late (16-30 days)"].roll_rate is None


def test_confusion_metrics(spark):
    df = spark.createDataFrame([(1, 0), (0, 0), (0, 0), (0, 0)], "y int, p int")
    r = agg.confusion_metrics(df, "y", "p").first()
    assert (r.accuracy, r.sensitivity, r.specificity) == (0.75, 0.0, 1.0)


def test_portfolio_return(spark):
    df = spark.createDataFrame([(1000.0, 0.10, 1, 0, 0), (500.0, 0.20, 0, 1, 1)],
                               "loan_amnt double, int_rate double, good int, bad int, pred int")
    r = agg.portfolio_return(loan_profit(df), pred="pred").first()
    assert (r.profit, r.capital) == pytest.approx((-400.0, 1500.0))
    assert (r.profit_screened, r.capital_screened) == pytest.approx((100.0, 1000.0))


def test_return_stats(spark):
    df = spark.createDataFrame([(1.0,), (4.0,)], "r double")
    r = agg.return_stats(df, "r").first()
    assert r.geo_mean == pytest.approx(2.0) and r.sd == pytest.approx(1.5)
    assert r.ratio == pytest.approx(2.0 / 3.0)


def test_return_stats_non_positive_return_gives_null_geo_mean(spark):
    df = spark.createDataFrame([(1.0,), (0.0,)], "r double")
    assert agg.return_stats(df, "r").first().geo_mean is None


def test_geometric_at_zero(spark):
    d, c = geometric(F.lit(0.0), F.lit(0.5))
    r = spark.range(1).select(d.alias("d"), c.alias("c")).first()
    assert (r.d, r.c) == (0.0, 0.0)


def test_order_ids_and_open_orders(spark):
    # Made-up order log: one account places STK, places OPT, cancels all, places CASH.
    cols = ("seq long, account long, ts timestamp, type_name string, symbol string, sec_type string, "
            "exch string, prim_exch string, curr string, order_type string, action string, "
            "time_in_force string, quantity long, price double, client_tag string")
    import datetime as dt

    t = dt.datetime(2026, 1, 5)
    place = ("TSLA", "SMART", "SMART", "USD", "LMT", "BUY", "GTC", 100, 310.0, None)
    rows = [(1, 7, t, "Place", place[0], "STK", *place[1:]),
            (2, 7, t, "Place", place[0], "OPT", *place[1:]),
            (3, 7, t, "GlobalCancel", *([None] * 11)),
            (4, 7, t, "Place", "EUR", "CASH", *place[1:])]
    log = spark.createDataFrame(rows, cols)
    tickets = orders.build_tickets(log).orderBy("seq").collect()
    assert [(r.order_id, r.accepted) for r in tickets] == [(1, True), (2, False), (3, True)]
    assert tickets[1].reject_reason == "unsupported sec_type"
    open_rows = orders.open_from_tickets(orders.build_tickets(log), log).collect()
    assert [r.seq for r in open_rows] == [4]


def test_route_repeats_redelivered_rows(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 5)
    rows = [(1, t, 7, "Error", 5, 200, "x"), (1, t, 7, "Error", 5, 200, "x"), (2, t, 7, "OpenOrder", 5, None, "y")]
    msgs = spark.createDataFrame(rows, "msg_id long, ts timestamp, account long, type_name string, "
                                       "order_ref long, code long, payload string")
    out = orders.route(msgs).groupBy("channel").count().collect()
    assert {r.channel: r["count"] for r in out} == {"all": 3, "error": 2}


def test_special_functions_accept_nulls(spark):
    from riskframe.functions.special import log_gamma

    r = spark.range(1).select(log_gamma(F.lit(None).cast("double")).alias("a"),
                              log_gamma(F.lit(5.0)).alias("b")).first()
    assert r.a is None and r.b == pytest.approx(math.lgamma(5.0), rel=1e-14)


def test_rescale_whole_column_and_by_group(spark):
    from riskframe.operators.features import rescale

    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 10.0), ("b", 20.0), ("b", float("nan"))],
                               "g string, v double")
    whole = sorted((r.v for r in rescale(df, "v", 1.0, 50.0).collect()), key=lambda v: (v is None, v))
    assert whole[:4] == pytest.approx([1.0, 1.0 + 2 / 19 * 49, 1.0 + 9 / 19 * 49, 50.0]) and whole[4] is None
    grouped = {(r.g, r.v) for r in rescale(df, "v", 1.0, 50.0, by=["g"]).collect() if r.v is not None}
    assert grouped == {("a", 1.0), ("a", 50.0), ("b", 1.0), ("b", 50.0)}
