"""Charge-off forecasts, vintage returns and tracked default rates against direct calculations."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskframe.operators.labels import LOAN_STATUSES
from riskframe.plans import curves, performance
from tests.conftest import data_root


def test_absorption_equals_matrix_powers():
    states, rng = ["a", "b", "c", "d", "e", "gone", "paid"], np.random.default_rng(2)
    counts = {(x, y): int(rng.integers(0, 9)) for x in states[:4] for y in states}
    counts |= {("gone", "a"): 5, ("b", "d"): 0, ("d", "a"): 0, ("d", "b"): 0, ("d", "c"): 0}  # "e" has no moves
    steps, ever = performance.absorption(counts, states, ("gone", "paid"), "gone", 60)
    chance = np.array([[float(counts.get((x, y), 0)) if x in "abcd" else float(x == y) for y in states] for x in states])
    chance /= chance.sum(axis=1, keepdims=True)
    for h in (1, 2, 17, 60):
        assert np.allclose(steps[h - 1], np.linalg.matrix_power(chance, h)[:, 5], rtol=1e-12)
    assert np.all(np.diff(steps, axis=0) >= 0)
    assert np.allclose(ever, np.linalg.matrix_power(chance, 100_000)[:, 5], rtol=1e-9)


def test_limit_with_states_that_never_end():
    counts = {("a", "b"): 1, ("a", "gone"): 1, ("b", "c"): 1, ("c", "b"): 1}
    _, ever = performance.absorption(counts, ["a", "b", "c", "gone"], ("gone",), "gone", 5)
    assert ever.tolist() == [0.5, 0.0, 0.0, 1.0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_charge_off_forecast(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    history = pd.read_parquet(f"{data_dir}/loan_history.parquet").drop_duplicates(["loan_id", "period"])
    after = history.assign(period=history["period"] - 1)[["loan_id", "period", "period_end_lstat"]]
    moves = history.merge(after, on=["loan_id", "period"], suffixes=("", "_to"))
    first = moves.groupby(["period_end_lstat", "period_end_lstat_to"]).size()
    last = history.sort_values("period").groupby("loan_id").tail(1)
    got = performance.charge_off_forecast(spark, data_dir).collect()
    assert len(got) == 5 * 60
    for row in got:
        if row["horizon"] == 1 and row["status"] in first:
            known = first[row["status"]][lambda s: s.index.isin(LOAN_STATUSES)]
            assert row["p_charged_off"] == pytest.approx(known.get("Charged Off", 0) / known.sum())
        now = last[last["period_end_lstat"] == row["status"]]
        assert row["n_loans"] == len(now) and row["exposure"] == pytest.approx(now["balance"].sum())
        assert row["p_charged_off"] <= row["p_ever"] + 1e-12


def test_monthly_rate(spark):
    flows = {"loan": ([(0, -100.0), (1, 60.0), (2, 60.0)], 0.13066238629180749), "loss": ([(0, -100.0), (9, 1.0)], 0.01 ** (1 / 9) - 1),
             "deposit": ([(0, 5.0), (3, 0.0), (4, -10.0)], 2 ** 0.25 - 1), "twice": ([(0, -1.0), (1, 3.0), (2, -1.0)], None),
             "never": ([(0, -1.0), (2, 0.0)], None), "none": ([], None)}
    df = spark.createDataFrame([(k, f) for k, (f, _) in flows.items()], "k string, flows array<struct<month:bigint,flow:double>>")
    got = {r["k"]: r["r"] for r in df.select("k", performance.monthly_rate(F.col("flows")).alias("r")).collect()}
    assert got == {k: want if want is None else pytest.approx(want, rel=1e-9) for k, (_, want) in flows.items()}


def test_realised_returns(spark, sf001):
    tape = pd.read_parquet(f"{sf001}/loan_tape.parquet")
    ended = tape[tape["loan_status"].isin(["Fully Paid", "Charged Off"])]
    issued = pd.to_datetime(ended["issue_d"]).dt.year
    rows = performance.realised_return_by_vintage(spark, sf001).collect()
    assert sum(r["n"] for r in rows if r["grade"]) == sum(r["n"] for r in rows if not r["grade"]) == len(ended)
    assert {r["issue_year"]: r["invested"] for r in rows if not r["grade"]} == pytest.approx(
        ended["loan_amnt"].groupby(issued).sum().to_dict())


def test_tracked_rates(spark, sf001):
    day = lambda month: dt.date(2020, month, 1)
    seen = {("A", 1): (4, 1), ("A", 4): (2, 2), ("B", 2): (1, 0)}
    months = spark.createDataFrame([(g, day(m), *v) for (g, m), v in seen.items()],
                                   "grade string, issue_month date, n bigint, n_bad bigint")
    got = {(r["grade"], r["issue_month"]): (r["n"], r["n_bad"], r["a"], r["b"]) for r in performance.track_rate(months, "grade", 0.5).collect()}
    for grade in "AB":
        a = b = 1.0
        for month in range(1, 5):
            n, bad = seen.get((grade, month), (0, 0))
            a, b = 1 + 0.5 * (a - 1) + bad, 1 + 0.5 * (b - 1) + n - bad
            assert got.pop((grade, day(month))) == (n, bad, a, b)
    assert not got


def test_tracking_with_full_weight_ends_at_the_posterior(spark, sf001):
    rows = performance.default_rate_tracking(spark, sf001)
    months = rows.select("grade", "issue_month", "n", "n_bad").where("n > 0")
    whole = performance.track_rate(months, "grade", 1.0)
    last = whole.agg(F.max("issue_month")).first()[0]
    got = {r["grade"]: (r["a"], r["b"]) for r in whole.where(F.col("issue_month") == last).collect()}
    assert got == {r["grade"]: (r["a"], r["b"]) for r in curves.beta_posterior_by_grade(spark, sf001).collect()}
