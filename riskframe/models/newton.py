"""Exact logistic fits by Newton's method, one distributed pass per step.

Each step, every task sums its rows' gradient ``X'(p - y)`` and Hessian
``X' diag(p(1-p)) X`` with NumPy over Arrow batches and emits one row of
partial sums; Spark adds the partials (one row per task, merged in parallel
chunks), and only the (d+1)^2 matrix reaches the driver, which adds the
penalty ``P`` (``l2`` on the slopes, 0 on the intercept) and solves for the
step. Newton converges quadratically, so the result is the optimum to
machine precision in a few passes, where first-order solvers stop at their
tolerance.

With ``l2 = 0`` the fit is the unpenalised maximum-likelihood logit. When
that does not exist (complete or quasi-complete separation) the iterates
diverge; :class:`SeparationError` is raised instead of returning them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.models.partials import PARTIAL, cutter, sum_vectors


class SeparationError(RuntimeError):
    """The unpenalised maximum-likelihood estimate does not exist."""


SETTLED_STEPS = 8


class ConvergenceError(RuntimeError):
    """The steps ran out before the estimate was reached."""


def _partials(w: np.ndarray, k: int):
    """Per-partition gradient, Hessian and row count; all merge by addition."""
    cut = cutter()

    def run(batches):
        import numpy as np

        d = k + 1
        g = np.zeros(d)
        h = np.zeros((d, d))
        rows = 0
        for b in batches:
            if len(b) == 0:
                continue
            x = np.column_stack([np.ones(len(b))] + [b[f"_x{i}"].to_numpy(float) for i in range(k)])
            y = b["_y"].to_numpy(float)
            eta = x @ w
            p = 1.0 / (1.0 + np.exp(-np.clip(eta, -700.0, 700.0)))
            g += x.T @ (p - y)
            h += x.T @ (x * (p * (1.0 - p))[:, None])
            rows += len(b)
        yield cut(np.concatenate([g, h.ravel(), [float(rows)]]))

    return run


def _separates(data: DataFrame, direction: np.ndarray) -> bool:
    """Whether no row lies on the wrong side of ``direction`` (one aggregate)."""
    margin = F.lit(float(direction[0]))
    for i, slope in enumerate(direction[1:]):
        margin += F.col(f"_x{i}") * float(slope)
    worst, widest = data.agg(F.min(margin * (2 * F.col("_y") - 1)), F.max(F.abs(margin))).first()
    return worst >= -1e-6 * widest


def newton_logit(df: DataFrame, label: str, features: Sequence[str], l2: float = 0.0,
                 max_iter: int = 60, tol: float = 1e-11) -> dict[str, float]:
    """Coefficients (``intercept`` and one per feature) of an L2 or plain logit.

    Minimises ``0.5*l2*|w|^2 + sum(log loss)`` (intercept unpenalised, no
    standardisation). Rows must have no NULL feature.
    """
    return newton_logit_fit(df, label, features, l2, max_iter, tol)[0]


def newton_logit_fit(df: DataFrame, label: str, features: Sequence[str], l2: float = 0.0,
                     max_iter: int = 60, tol: float = 1e-11) -> tuple[dict[str, float], np.ndarray, int]:
    """Coefficients, their covariance (inverse Hessian at the optimum) and the row count."""
    names = list(features)
    k = len(names)
    d = k + 1
    data = df.select(*[F.col(f).cast("double").alias(f"_x{i}") for i, f in enumerate(names)],
                     F.col(label).cast("double").alias("_y")).persist()
    try:
        pen = np.full(d, float(l2))
        pen[0] = 0.0
        w = np.zeros(d)
        last = np.inf
        for number in range(max_iter):
            flat = sum_vectors(data.mapInPandas(_partials(w.copy(), k), PARTIAL), d + d * d + 1)
            g = flat[:d].copy()
            h = flat[d:d + d * d].reshape(d, d).copy()
            rows = int(round(flat[-1]))
            if rows == 0:
                raise ValueError("no rows to fit")
            g += pen * w
            h += np.diag(pen)
            try:
                step = np.linalg.solve(h, g)
            except np.linalg.LinAlgError as exc:
                raise SeparationError("singular Hessian: the estimate is not identified") from exc
            w = w - step
            size = np.max(np.abs(step))
            if size <= tol * (1.0 + np.max(np.abs(w))):
                return dict(zip(["intercept", *names], map(float, w))), np.linalg.inv(h), rows
            # Steps of an existing estimate shrink; those along a separating direction do not.
            if l2 == 0 and number >= SETTLED_STEPS and size > 0.5 * last and _separates(data, -step):
                raise SeparationError("a combination of the features separates the classes")
            last = size
        raise ConvergenceError(f"no convergence in {max_iter} steps")
    finally:
        data.unpersist()


def single_level_separation(df: DataFrame, label: str, indicators: Sequence[str]) -> list[str]:
    """Indicators whose rows (value 1) all share one label: a sure sign of separation.

    One aggregate; lets a fit report a missing estimate without iterating.
    """
    y = F.col(label)
    aggs = []
    for i, c in enumerate(indicators):
        on = F.col(c) == 1
        aggs += [F.count_if(on & (y == 1)).alias(f"a{i}"), F.count_if(on & (y == 0)).alias(f"b{i}")]
    if not aggs:
        return []
    r = df.agg(*aggs).first()
    return [c for i, c in enumerate(indicators) if r[f"a{i}"] == 0 or r[f"b{i}"] == 0]
