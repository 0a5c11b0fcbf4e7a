"""The MLlib-backed fits agree with the exact Newton solver on a generated frame."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from riskframe.models.logit import (
    coefficients,
    fit_glm_logit,
    fit_ridge_logit,
    glm_summary_table,
    predict_proba,
    selected_terms,
)
from riskframe.models.newton import newton_logit_fit


@pytest.fixture(scope="module")
def frame(spark):
    rnd = random.Random(11)
    rows = []
    for _ in range(3000):
        a, b = rnd.gauss(0, 1), rnd.uniform(0, 3)
        p = 1 / (1 + math.exp(-(-1.0 + 0.8 * a - 0.5 * b)))
        rows.append((a, b, 1 if rnd.random() < p else 0))
    return spark.createDataFrame(rows, "a double, b double, y int")


def test_glm_matches_newton_with_standard_errors(spark, frame):
    model = fit_glm_logit(frame, "y", ["a", "b"])
    table = {r.term: r for r in glm_summary_table(model, ["a", "b"], spark).collect()}
    coefs, cov, _ = newton_logit_fit(frame, "y", ["a", "b"], l2=0.0)
    for i, t in enumerate(["intercept", "a", "b"]):
        assert table[t].estimate == pytest.approx(coefs[t], rel=1e-6)
        assert table[t].std_error == pytest.approx(math.sqrt(cov[i, i]), rel=1e-4)


def test_lbfgs_ridge_is_close_to_the_exact_optimum(spark, frame):
    model = fit_ridge_logit(frame, "y", ["a", "b"])
    got = {r.term: r.estimate for r in coefficients(model, ["a", "b"], spark).collect()}
    coefs, _, _ = newton_logit_fit(frame, "y", ["a", "b"], l2=1.0)
    for t in ("intercept", "a", "b"):
        assert got[t] == pytest.approx(coefs[t], rel=1e-5)
    p = predict_proba(model, frame).select("p_default").toPandas()["p_default"].to_numpy()
    assert np.all((p > 0) & (p < 1))


def test_selected_terms(spark):
    terms = spark.createDataFrame([("intercept", 1.0), ("a", 0.0), ("b", -0.2)], "term string, estimate double")
    assert [r.term for r in selected_terms(terms).collect()] == ["b"]
