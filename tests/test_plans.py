"""Physical plans keep the properties the jobs are designed for."""

from __future__ import annotations

import re

from riskframe.plans import curves, grade_model, history, market, orders, tape


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_series_jobs_shuffle_once_and_prune_columns(spark, sf001):
    plan = _plan(market.series_returns(spark, sf001))
    assert plan.count("Exchange") == 1
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "volume" not in schema


def test_volatility_study_reuses_the_series_partitioning(spark, sf001):
    plan = _plan(market.study(market.load(spark, sf001, "market_daily")))
    assert plan.count("Exchange") == 1


def test_parse_reads_two_columns(spark, sf001):
    plan = _plan(tape.revol_util_parse(spark, sf001))
    assert re.search(r"ReadSchema: struct<loan_id:bigint,revol_util:string>", plan)


def test_row_level_orders_never_gather_in_one_partition(spark, sf001):
    # The per-row window is partitioned by section; only the small table of
    # section totals may be ordered in one partition.
    plan = _plan(grade_model.grade_roc_per_row(spark, sf001))
    assert re.search(r"Window \[.*sum\(.*windowspecdefinition\(_section", plan)


def test_positions_need_no_exchange_after_the_range_shuffle(spark, sf001):
    """Ranked rows are stored in order; only the section totals are aggregated and joined to them."""
    plan = _plan(grade_model.loan_risk_rank(spark, sf001))
    rows = plan[:plan.index("BroadcastExchange")]
    assert "loan_id" in rows and "Exchange" not in rows and "Window" not in rows


def test_redelivered_orders_cost_no_extra_shuffle(spark, sf001):
    log = orders.load(spark, sf001, "order_log").select("account", "seq", "price")
    ranged = log.repartitionByRange("account", "seq").dropDuplicates(["account", "seq"])
    assert len(re.findall(r"Exchange (range|hash)", _plan(ranged))) == 1


def test_scoring_by_grade_shuffles_no_loans(spark, sf001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for df in (grade_model.grade_logit_scores(spark, sf001), curves.income_normal_score(spark, sf001)):
            assert "Exchange" not in _plan(df)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_history_jobs_have_no_single_partition_exchange(spark, sf001):
    for df in (history.history_with_latest(spark, sf001), history.roll_rates_by_loan(spark, sf001)):
        assert "SinglePartition" not in _plan(df)
