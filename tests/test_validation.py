"""Cut-off curves and backtests equal a brute-force pandas version."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskframe.plans import validation
from tests.conftest import assert_same_rows, data_root


@pytest.mark.parametrize("n", [7, 100, 251])
def test_cutoff_curve_matches_pandas(spark, n):
    rng = np.random.default_rng(n)
    pdf = pd.DataFrame({"loan_id": rng.permutation(n), "loan_amnt": rng.integers(1, 50, n) * 100.0,
                        "profit": rng.normal(size=n), "bad": rng.integers(0, 2, n), "s": rng.integers(0, 9, n) / 8})
    got = validation.cutoff_curve(spark.createDataFrame(pdf), {"up": F.col("s"), "down": -F.col("s")})
    want = []
    for model, sign in (("up", 1), ("down", -1)):
        rows = pdf.assign(s=sign * pdf.s).sort_values(["s", "loan_id"])
        for percent in range(1, 101):
            part = rows.head(-(-percent * n // 100))
            want.append((model, percent, len(part), part.loan_amnt.sum(), part.profit.sum(),
                         part.profit.sum() / part.loan_amnt.sum(), 1 - part.bad.sum() / pdf.bad.sum()))
    assert_same_rows([tuple(r) for r in got.collect()], want, abs_tol=1e-9)


def test_ranking_power_counts_pairs(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame({"m": rng.integers(0, 2, 90), "score": rng.integers(0, 12, 90) / 7, "bad": rng.integers(0, 2, 90)})
    pdf = pd.concat([pdf, pd.DataFrame({"m": [5, 5], "score": [0.1, 0.2], "bad": [1, 1]})])
    got = {r.m: r.auc for r in validation.ranking_power(spark.createDataFrame(pdf), ["m"]).collect()}
    for m, rows in pdf.groupby("m"):
        bad, other = (rows[rows.bad == b].score.to_numpy() for b in (1, 0))
        if len(other):
            gap = bad[:, None] - other[None, :]
            assert got[m] == pytest.approx(((gap > 0) + (gap == 0) / 2).mean())
        else:
            assert got[m] is None


def test_later_loans_change_no_earlier_year(spark, sf001):
    rows = validation.known_employment(spark, sf001).withColumn("issue_year", F.year("issue_d")).where(
        "issue_year < 2016").persist()
    whole = [tuple(r) for r in validation.backtest(rows).collect()]
    early = [tuple(r) for r in validation.backtest(rows.where("issue_year < 2015")).collect()]
    assert early and len(whole) == len(early) + 3
    assert_same_rows(early, [r for r in whole if r[0] < 2015])
    assert all(0 <= r[5] <= 1 for r in whole if r[5] is not None)


def test_validation_of_odd_tables(spark):
    odd = os.path.join(data_root(), "odd")
    curve = validation.screen_cutoff_curve(spark, odd).toPandas()
    assert sorted(curve.groupby("model").percent.nunique()) == [100, 100]
    assert validation.backtest_default_models(spark, odd).where("n_test < n_bad").count() == 0
