"""L1 logistic regression paths by IRLS with working sets, many fits per pass.

Every fit minimises ``-loglik / n + penalty * sum_j |b_j|`` over regressors
standardised to mean 0 and population sd 1 (intercept unpenalised), the
binomial LASSO of glmnet. An outer step replaces the log-likelihood by its
quadratic (weighted least-squares) approximation at the current
coefficients. The approximation's statistics, the weighted Gram matrix
``Z' W Z`` and the gradient ``Z'(y - p)``, are summed over the data in one
distributed pass *for every fit at once*: each row adds to the fits whose
held-out fold it is not in. The driver receives those small matrices and
solves each penalised least-squares problem exactly.

Most regressors of a fit stay zero. So after the first pass a fit's Gram matrix
covers only its working set: the regressors in use and those close to the
penalty. The gradient still covers all, and any regressor whose slope exceeds
the penalty joins the set before the fit may end. Finished fits leave the passes.

A cross-validated path of F folds and P penalties is F*P + P fits sharing
each pass, and takes about ten passes in all; a first-order solver makes about
a hundred passes per fit.

Partial sums leave each task as one vector and are merged in parallel
chunks (:mod:`riskframe.models.partials`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.models.partials import PARTIAL, cutter, sum_vectors

ZERO_MARGIN = 1e-7
MIN_WEIGHT = 1e-5
DEPENDENT = 1e-9
NEARLY = 0.8


@dataclass
class LassoFit:
    """One fitted model: held-out fold (-1 for none), penalty and raw-scale coefficients."""

    held_out: int
    penalty: float
    intercept: float
    coefficients: np.ndarray
    train_rows: int
    held_out_rows: int
    held_out_deviance: float
    converged: bool

    def score(self, names: Sequence[str]) -> Column:
        """Default probability as a column expression (stays in generated code)."""
        eta = F.lit(self.intercept)
        for name, b in zip(names, self.coefficients):
            if b != 0.0:
                eta = eta + F.lit(float(b)) * F.col(name)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


def _pass(beta: np.ndarray, held: np.ndarray, working: list[np.ndarray], mean: np.ndarray, scale: np.ndarray):
    """Per-task sums of every fit: Gram matrix of its working set, whole gradient, deviances and row counts."""
    cut = cutter()

    def run(batches):
        import numpy as np

        m, d = beta.shape
        halves = [np.triu_indices(len(w)) for w in working]
        gram = [np.zeros(len(rows)) for rows, _ in halves]
        grad = np.zeros((m, d))
        dev_in, dev_out = np.zeros(m), np.zeros(m)
        n_in, n_out = np.zeros(m), np.zeros(m)
        for b in batches:
            if len(b) == 0:
                continue
            x = np.column_stack([b[f"_x{i}"].to_numpy(float) for i in range(len(mean))])
            z = np.column_stack([np.ones(len(b)), (x - mean) / scale])
            y = b["_y"].to_numpy(float)[:, None]
            train = b["_f"].to_numpy()[:, None] != held[None, :]
            eta = z @ beta.T
            p = 1.0 / (1.0 + np.exp(-eta))
            w = np.maximum(p * (1.0 - p), MIN_WEIGHT) * train
            for j in range(m):
                used = z[:, working[j]]
                gram[j] += (used.T @ (used * w[:, j:j + 1]))[halves[j]]
            grad += ((y - p) * train).T @ z
            # log p and log(1 - p) from eta, without overflow.
            loss = np.logaddexp(0.0, -eta) * y + np.logaddexp(0.0, eta) * (1.0 - y)
            dev_in += 2.0 * (loss * train).sum(axis=0)
            dev_out += 2.0 * (loss * ~train).sum(axis=0)
            n_in += train.sum(axis=0)
            n_out += (~train).sum(axis=0)
        yield cut(np.concatenate([*gram, grad.ravel(), dev_in, dev_out, n_in, n_out]))

    return run


@dataclass
class _Sums:
    """What one pass over the data tells about one fit."""

    gram: np.ndarray  # of the working set
    grad: np.ndarray  # of all regressors
    deviance: float
    held_out_deviance: float
    rows: float
    held_out_rows: float


def _sums(data: DataFrame, beta: np.ndarray, held: np.ndarray, working: list[np.ndarray],
          mean: np.ndarray, scale: np.ndarray) -> list[_Sums]:
    """One pass over the data for all fits given by their coefficients, held-out folds and working sets."""
    m, d = beta.shape
    sizes = [len(w) * (len(w) + 1) // 2 for w in working]
    flat = sum_vectors(data.mapInPandas(_pass(beta.copy(), held, working, mean, scale), PARTIAL), sum(sizes) + m * (d + 4))
    *grams, rest = np.split(flat, np.cumsum(sizes))
    grad, counts = rest[:m * d].reshape(m, d), rest[m * d:].reshape(4, m)
    found = []
    for j, half in enumerate(grams):
        gram = np.zeros((len(working[j]),) * 2)
        gram[np.triu_indices(len(gram))] = half
        found.append(_Sums(gram + np.triu(gram, 1).T, grad[j], *counts[:, j]))
    return found


def penalised_least_squares(gram: np.ndarray, c: np.ndarray, penalty: float, beta: np.ndarray) -> np.ndarray:
    """Minimise ``0.5 b'Gb - c'b + penalty * sum_{j>=1} |b_j|``, starting from ``beta``.

    Regressors in use have fixed signs, so their optimum is a linear system.
    On the way there, one whose sign would change drops out. Then the
    regressor that violates the penalty most comes in; of equal ones, the first.
    One that the others explain fully (the last level of a category) takes
    the place of another. Regressors in use thus stay independent, and the
    search ends at the optimum itself.
    """
    beta, sign = beta.copy(), np.sign(beta)
    sign[0] = 0.0
    used = [0, *(np.flatnonzero(beta[1:]) + 1).tolist()]
    for _ in range(100 + 20 * len(beta)):
        target = np.linalg.solve(gram[np.ix_(used, used)], c[used] - penalty * sign[used])
        now = beta[used]
        crossing = (target * sign[used] < 0) & (np.arange(len(used)) > 0)
        if crossing.any():
            share = np.where(crossing, now / np.where(crossing, now - target, 1.0), np.inf)
            out = int(np.argmin(share))
            beta[used] = now + share[out] * (target - now)
            beta[used[out]] = sign[used[out]] = 0.0
            del used[out]
            continue
        beta[used] = target
        slope = c - gram @ beta
        size = np.abs(slope)
        size[used] = 0.0
        if size.max() <= penalty * (1.0 + ZERO_MARGIN):
            return beta
        new = int(np.argmax(size >= size.max() * (1.0 - ZERO_MARGIN)))
        sign[new] = np.sign(slope[new])
        others = np.linalg.solve(gram[np.ix_(used, used)], gram[used, new])
        if gram[new, new] - gram[used, new] @ others <= DEPENDENT * gram[new, new]:
            move = -sign[new] * others  # leaves the fitted values as they are
            shrinking = (move * sign[used] < 0) & (np.arange(len(used)) > 0)
            if not shrinking.any():
                return beta
            share = np.where(shrinking, -beta[used] / np.where(shrinking, move, 1.0), np.inf)
            out = int(np.argmin(share))
            beta[used] += share[out] * move
            beta[new] = share[out] * sign[new]
            beta[used[out]] = sign[used[out]] = 0.0
            del used[out]
        used.append(new)
    return beta


def standardisation(df: DataFrame, names: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Means and population standard deviations of the regressors (one aggregate)."""
    stats = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(names)],
                   *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(names)]).first()
    mean = np.array([stats[f"m{i}"] or 0.0 for i in range(len(names))])
    sd = np.array([stats[f"s{i}"] or 0.0 for i in range(len(names))])
    return mean, sd


def fit_lasso_logits(df: DataFrame, label: str, names: Sequence[str], fits: Sequence[tuple[int, float]],
                     fold: str | None = None, max_iter: int = 100, tol: float = 1e-15) -> list[LassoFit]:
    """Fit every (held-out fold, penalty) pair together; fold -1 trains on all rows.

    Rows must have no NULL regressor. ``fold`` names an integer column; rows
    of a fit's held-out fold are left out of its training and give its
    held-out deviance (``-2 * loglik``, summed). Every step reads ``df`` once,
    so persist it first.
    """
    names = list(names)
    d, m = len(names) + 1, len(fits)
    mean, sd = standardisation(df, names)
    scale = np.where(sd > 0, sd, np.inf)  # a constant regressor never enters
    fold_col = F.col(fold).cast("long") if fold else F.lit(-2).cast("long")
    data = df.select(*[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(names)],
                     F.col(label).cast("double").alias("_y"), fold_col.alias("_f"))
    held = np.array([h for h, _ in fits], dtype=np.int64)
    beta, every = np.zeros((m, d)), np.arange(d)
    working = [every] * m
    before = [(np.inf, beta[0])] * m  # objective and coefficients of the last step
    done: dict[int, _Sums] = {}

    # All fits start alike, so those with the same training rows share their first sums.
    folds, of = np.unique(held, return_inverse=True)
    first = _sums(data, beta[:len(folds)], folds, working[:len(folds)], mean, scale)
    open_fits, sums = list(range(m)), [first[i] for i in of]
    for _ in range(max_iter):
        for j, found in zip(open_fits, sums):
            used, penalty = working[j], fits[j][1] * found.rows
            objective = found.deviance / 2 + penalty * np.abs(beta[j, 1:]).sum()
            if objective > before[j][0] * (1 + 1e-9):  # the step went too far
                beta[j] = (beta[j] + before[j][1]) / 2
                continue
            # Regressors outside the working set are zero; they come in if their slope exceeds the penalty.
            entering = np.setdiff1d(np.flatnonzero(np.abs(found.grad) > penalty * (1 + ZERO_MARGIN)), used)
            start, new = beta[j, used], np.zeros(d)
            new[used] = penalised_least_squares(found.gram, found.gram @ start + found.grad[used], penalty, start)
            change = np.max(np.diag(found.gram) * (new[used] - start) ** 2, initial=0.0) / max(found.rows, 1.0)
            if change <= tol and not len(entering):
                done[j] = found
                continue
            slope = np.zeros(d)
            slope[used] = found.grad[used] - found.gram @ (new[used] - start)
            close = (new != 0) | (np.abs(slope) > NEARLY * penalty)
            close[[0, *entering]] = True
            before[j], beta[j], working[j] = (objective, beta[j].copy()), new, np.flatnonzero(close)
        open_fits = [j for j in open_fits if j not in done]
        if not open_fits:
            break
        sums = _sums(data, beta[open_fits], held[open_fits], [working[j] for j in open_fits], mean, scale)
    if open_fits:
        raise RuntimeError(f"{len(open_fits)} of {m} fits did not converge in {max_iter} steps")
    out = []
    for j, (h, pen) in enumerate(fits):
        slopes = beta[j, 1:] / scale
        out.append(LassoFit(
            held_out=int(h), penalty=float(pen),
            intercept=float(beta[j, 0] - np.sum(slopes * mean)), coefficients=slopes,
            train_rows=int(round(done[j].rows)), held_out_rows=int(round(done[j].held_out_rows)),
            held_out_deviance=float(done[j].held_out_deviance), converged=True))
    return out
