"""Estimates that exist are found, missing ones are reported, and large counts stay exact."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.models.lasso import fit_lasso_logits
from riskframe.models.newton import ConvergenceError, SeparationError, newton_logit
from riskframe.operators.distributions import beta_quantile, binomial
from riskframe.plans.history import vintage_charge_off_curves


def _frame(spark, x, y):
    return spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")


@pytest.fixture(scope="module")
def sample():
    random = np.random.default_rng(1)
    x = random.normal(size=800)
    return x, (random.random(800) < 1 / (1 + np.exp(-x))).astype(float)


def test_one_far_out_row_leaves_the_estimate(spark, sample):
    x, y = np.append(sample[0], 40.0), np.append(sample[1], 1.0)
    got = newton_logit(_frame(spark, x, y), "y", ["x"])
    design, w = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(40):
        p = 1 / (1 + np.exp(-design @ w))
        w += np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]), design.T @ (y - p))
    assert [got["intercept"], got["x"]] == pytest.approx(w.tolist(), rel=1e-9)


def test_separated_classes_have_no_estimate(spark, sample):
    x = sample[0]
    with pytest.raises(SeparationError):
        newton_logit(_frame(spark, x, x > 0.1), "y", ["x"])


def test_too_few_steps_are_an_error_of_their_own(spark, sample):
    with pytest.raises(ConvergenceError):
        newton_logit(_frame(spark, *sample), "y", ["x"], max_iter=2)


def test_slopes_at_the_largest_penalty_are_exactly_zero(spark, sample):
    x, y = sample
    score = abs(np.mean((x - x.mean()) / x.std() * (y - y.mean())))
    (fit,) = fit_lasso_logits(_frame(spark, x, y), "y", ["x"], [(-1, score)])
    assert fit.coefficients.tolist() == [0.0]


@pytest.mark.parametrize("n,k,p", [(3_000_000, 30_100, 0.01), (30_000_000, 300_400, 0.01), (20, 7, 0.3), (20, 0, 0.3)])
def test_binomial_mass_of_many_trials(spark, n, k, p):
    got = spark.range(1).select(binomial(F.lit(k), F.lit(n), F.lit(p))[0]).first()[0]
    i = np.arange(1, k + 1, dtype=float)
    want = math.exp(math.fsum([*np.log((n - k + i) / i), k * math.log(p), (n - k) * math.log1p(-p)]))
    assert got == pytest.approx(want, rel=1e-9)


def test_beta_quantile_without_python(spark):
    df = spark.createDataFrame([(19.0, 47.0), (-1.0, 2.0)], "a double, b double").select(beta_quantile(F.lit(0.001), "a", "b"))
    assert df.collect()[0][0] == pytest.approx(0.138716711462922, rel=1e-12)
    assert df.collect()[1][0] is None
    assert "Python" not in df._jdf.queryExecution().toString()


def test_vintage_curve_ends_with_the_history(spark, tmp_path):
    import datetime as dt

    old, young = dt.date(2024, 1, 1), dt.date(2026, 6, 1)
    spark.createDataFrame([(1, old), (2, young)], "loan_id bigint, issue_d date").withColumn(
        "term_months", F.lit(36).cast("bigint")).write.parquet(f"{tmp_path}/loan_tape.parquet")
    spark.createDataFrame([(1, 1, "Current"), (1, 2, "Current"), (1, 3, "Charged Off"), (2, 1, "Current")],
                          "loan_id bigint, period bigint, period_end_lstat string").write.parquet(
        f"{tmp_path}/loan_history.parquet")
    rows = vintage_charge_off_curves(spark, str(tmp_path)).orderBy("issue_month", "months_on_book").collect()
    assert [(r[0], r[1], r[3]) for r in rows] == [(old, 1, 0), (old, 2, 0), (old, 3, 1), (young, 1, 0)]
