"""The batched L1 logit solver reaches the LASSO optimum (checked by its optimality conditions)."""

from __future__ import annotations

import numpy as np
import pytest

from riskframe.models.lasso import fit_lasso_logits, penalised_least_squares


def _data(n=600, seed=11):
    rng = np.random.default_rng(seed)
    x1 = rng.normal(size=n)
    x2 = rng.normal(scale=1e5, size=n) + 3e5      # large scale, far from zero
    x3 = 0.7 * x1 + rng.normal(scale=0.3, size=n)  # correlated with x1
    x4 = np.full(n, 2.0)                           # constant: never enters
    x5 = rng.integers(0, 2, size=n).astype(float)  # indicator
    eta = -0.5 + 1.2 * x1 - 0.8 * (x2 - 3e5) / 1e5 + 0.6 * x5
    y = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(float)
    fold = np.arange(n) % 3
    return np.column_stack([x1, x2, x3, x4, x5]), y, fold


def _kkt(x, y, intercept, coef, penalty):
    """Largest violation of the LASSO optimality conditions on standardised regressors."""
    mean, sd = x.mean(axis=0), x.std(axis=0)
    p = 1 / (1 + np.exp(-(intercept + x @ coef)))
    worst = abs(np.mean(y - p))
    for j in range(x.shape[1]):
        if sd[j] == 0:
            assert coef[j] == 0
            continue
        g = np.mean((x[:, j] - mean[j]) / sd[j] * (y - p))
        if coef[j] != 0:
            worst = max(worst, abs(g - penalty * np.sign(coef[j])))
        else:
            worst = max(worst, max(0.0, abs(g) - penalty))
    return worst


@pytest.mark.parametrize("penalty", [0.2, 0.05, 0.01, 0.001])
def test_whole_data_fits_meet_optimality(spark, penalty):
    x, y, fold = _data()
    names = [f"x{i}" for i in range(x.shape[1])]
    rows = [(*map(float, r), float(t), int(f)) for r, t, f in zip(x, y, fold)]
    df = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names) + ", label double, fold int")
    fits = fit_lasso_logits(df.repartition(5), "label", names, [(-1, penalty), (1, penalty)], fold="fold")
    whole, cv = fits
    assert whole.converged and cv.converged
    assert _kkt(x, y, whole.intercept, whole.coefficients, penalty) < 1e-7
    # The fold fit is the fit on the other folds' rows alone.
    keep = fold != 1
    xs, ys = x[keep], y[keep]
    assert whole.train_rows == len(y) and cv.train_rows == int(keep.sum())
    # Standardisation uses the whole design's moments, so check against those.
    mean, sd = x.mean(axis=0), x.std(axis=0)
    p = 1 / (1 + np.exp(-(cv.intercept + xs @ cv.coefficients)))
    assert abs(np.mean(ys - p)) < 1e-7
    for j in range(x.shape[1]):
        if sd[j] == 0:
            continue
        g = np.mean((xs[:, j] - mean[j]) / sd[j] * (ys - p))
        bound = penalty + 1e-7
        assert abs(g) <= bound
    held = ~keep
    ph = 1 / (1 + np.exp(-(cv.intercept + x[held] @ cv.coefficients)))
    dev = -2 * np.sum(y[held] * np.log(ph) + (1 - y[held]) * np.log(1 - ph))
    assert cv.held_out_rows == int(held.sum())
    assert cv.held_out_deviance == pytest.approx(dev, rel=1e-9)


def test_large_penalty_keeps_only_the_intercept(spark):
    x, y, _ = _data(200)
    names = [f"x{i}" for i in range(x.shape[1])]
    rows = [(*map(float, r), float(t)) for r, t in zip(x, y)]
    df = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names) + ", label double")
    (fit,) = fit_lasso_logits(df, "label", names, [(-1, 10.0)])
    assert np.all(fit.coefficients == 0)
    assert fit.intercept == pytest.approx(np.log(y.mean() / (1 - y.mean())), rel=1e-9)


@pytest.mark.parametrize("penalty", [0.3, 0.05, 0.004])
def test_penalised_least_squares_with_copies_and_whole_categories(penalty):
    rng = np.random.default_rng(5)
    level = rng.integers(0, 4, 500)
    levels = np.stack([level == k for k in range(4)], axis=1).astype(float)  # sum to one: dependent
    x = np.column_stack([rng.normal(size=(500, 5)), levels])
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    x = np.column_stack([np.ones(500), x, -x[:, 0], np.full(500, 0.3)])  # a negated copy and a constant
    y = x[:, 1] - 0.5 * x[:, 2] + 0.2 * (level == 3) - 0.4 * (level == 1) + rng.normal(size=500)
    gram, c = x.T @ x / 500, x.T @ y / 500
    for start in (np.zeros(12), np.append(rng.normal(size=3), np.zeros(9))):
        b = penalised_least_squares(gram, c, penalty, start)
        slope = c - gram @ b
        assert abs(slope[0]) < 1e-12 and np.all(np.abs(slope[1:]) <= penalty * (1 + 1e-6))
        used = np.flatnonzero(b[1:]) + 1
        assert np.allclose(slope[used], penalty * np.sign(b[used]), atol=1e-12)
        assert b[10] == b[11] == 0 and b[1] != 0 or penalty == 0.3
