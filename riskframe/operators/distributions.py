"""Distribution scoring as column expressions.

Each family gives ``(density, cumulative)`` columns from parameter columns,
so parameters may vary by row or come from a group aggregate. Outside the
support the density is 0 and the cumulative 0 below, 1 above; mass families
give 0 mass at non-integers. Invalid parameters give NULL in both.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.scalar import ColumnOrName, col
from riskframe.functions.special import (
    SQRT_2PI,
    beta_i,
    gamma_p,
    gamma_q,
    log_beta,
    log_gamma,
    std_normal_cdf,
)

INF = float("inf")

FAMILIES = ("binomial", "geometric", "poisson", "exponential", "gamma", "normal", "beta")


def _is_int(c: Column) -> Column:
    return c == F.floor(c)


def _stirling_rest(n: Column) -> Column:
    """ln n! minus Stirling's leading terms; a short series once n is large."""
    series = (1 / 12 - (1 / 360 - (1 / 1260 - (1 / 1680) / (n * n)) / (n * n)) / (n * n)) / n
    exact = log_gamma(n + 1) - (n + 0.5) * F.log(n) + n - math.log(SQRT_2PI)
    return F.when(n > 15, series).otherwise(exact)


def _deviance(x: Column, mean: Column) -> Column:
    """x ln(x / mean) + mean - x, also accurate where x is close to the mean."""
    v = (x - mean) / (x + mean)
    odd = F.lit(0.0)
    for power in range(19, 1, -2):
        odd = (odd + 1 / power) * v * v
    return F.when(F.abs(v) < 0.1, (x - mean) * v + 2 * x * v * odd).otherwise(x * F.log(x / mean) + mean - x)


def binomial(x: ColumnOrName, n: ColumnOrName, p: ColumnOrName) -> tuple[Column, Column]:
    """Successes in n trials: mass at integer x in 0..n, P(K <= floor x)."""
    x, n, p = col(x).cast("double"), col(n).cast("double"), col(p).cast("double")
    valid = (n >= 0) & _is_int(n) & (p >= 0) & (p <= 1)
    k = F.floor(x).cast("double")
    in_support = _is_int(x) & (x >= 0) & (x <= n)
    # Saddle-point form: no large terms that cancel, so the error does not grow with n.
    log_mass = (_stirling_rest(n) - _stirling_rest(x) - _stirling_rest(n - x)
                - _deviance(x, n * p) - _deviance(n - x, n * (1 - p)))
    inner = F.exp(log_mass) * F.sqrt(n / (2 * math.pi * x * (n - x)))
    mass = (F.when(~in_support, F.lit(0.0))
            .when(p == 0, F.when(x == 0, 1.0).otherwise(0.0))
            .when(p == 1, F.when(x == n, 1.0).otherwise(0.0))
            .when(x == 0, F.exp(n * F.log1p(-p)))
            .when(x == n, F.exp(n * F.log(p)))
            .otherwise(inner))
    cum = (F.when(k < 0, F.lit(0.0))
           .when(k >= n, F.lit(1.0))
           .when(p == 0, F.lit(1.0))
           .when(p == 1, F.lit(0.0))
           .otherwise(beta_i(1 - p, n - k, k + 1)))
    return F.when(valid, mass), F.when(valid, cum)


def geometric(x: ColumnOrName, p: ColumnOrName) -> tuple[Column, Column]:
    """Trial of the first success, counted from 1: p(1-p)^(x-1), 1-(1-p)^floor(x)."""
    x, p = col(x).cast("double"), col(p).cast("double")
    valid = (p > 0) & (p <= 1)
    k = F.floor(x)
    mass = (F.when(~(_is_int(x) & (x >= 1)), F.lit(0.0))
            .when(p == 1, F.when(x == 1, 1.0).otherwise(0.0))
            .otherwise(p * F.exp((x - 1) * F.log1p(-p))))
    cum = (F.when(k < 1, F.lit(0.0))
           .when(p == 1, F.lit(1.0))
           .otherwise(-F.expm1(k * F.log1p(-p))))
    return F.when(valid, mass), F.when(valid, cum)


def poisson(x: ColumnOrName, mean: ColumnOrName) -> tuple[Column, Column]:
    """Events per period: exp(-mu) mu^x / x! at integer x >= 0, P(X <= floor x)."""
    x, mu = col(x).cast("double"), col(mean).cast("double")
    valid = mu > 0
    k = F.floor(x)
    mass = F.when(~(_is_int(x) & (x >= 0)), F.lit(0.0)) \
        .otherwise(F.exp(x * F.log(mu) - mu - log_gamma(x + 1)))
    cum = F.when(k < 0, F.lit(0.0)).otherwise(gamma_q(k + 1, mu))
    return F.when(valid, mass), F.when(valid, cum)


def exponential(x: ColumnOrName, scale: ColumnOrName, loc: ColumnOrName = 0.0) -> tuple[Column, Column]:
    """Gap between events: with z = (x - loc)/scale, exp(-z)/scale and 1 - exp(-z) for z >= 0."""
    x, scale = col(x).cast("double"), col(scale).cast("double")
    loc = F.coalesce(col(loc) if not isinstance(loc, (int, float)) else F.lit(float(loc)), F.lit(0.0))
    valid = scale > 0
    z = (x - loc) / scale
    dens = F.when(z < 0, F.lit(0.0)).otherwise(F.exp(-z) / scale)
    cum = F.when(z < 0, F.lit(0.0)).otherwise(-F.expm1(-z))
    return F.when(valid, dens), F.when(valid, cum)


def gamma(x: ColumnOrName, shape: ColumnOrName, scale: ColumnOrName) -> tuple[Column, Column]:
    """Wait for ``shape`` events of mean gap ``scale`` (location 0)."""
    x, k, s = col(x).cast("double"), col(shape).cast("double"), col(scale).cast("double")
    valid = (k > 0) & (s > 0)
    z = x / s
    at_zero = F.when(k < 1, F.lit(INF)).when(k == 1, 1.0 / s).otherwise(F.lit(0.0))
    dens = (F.when(x < 0, F.lit(0.0)).when(x == 0, at_zero)
            .otherwise(F.exp((k - 1) * F.log(z) - z - log_gamma(k)) / s))
    cum = F.when(x <= 0, F.lit(0.0)).otherwise(gamma_p(k, z))
    return F.when(valid, dens), F.when(valid, cum)


def normal(x: ColumnOrName, mean: ColumnOrName, sd: ColumnOrName) -> tuple[Column, Column]:
    """Normal density and cumulative probability."""
    x, m, s = col(x).cast("double"), col(mean).cast("double"), col(sd).cast("double")
    valid = s > 0
    z = (x - m) / s
    dens = F.exp(-z * z / 2.0) / (s * F.lit(SQRT_2PI))
    return F.when(valid, dens), F.when(valid, std_normal_cdf(z))


def beta(x: ColumnOrName, a: ColumnOrName, b: ColumnOrName) -> tuple[Column, Column]:
    """Beta(a, b) on [0, 1]."""
    x, a, b = col(x).cast("double"), col(a).cast("double"), col(b).cast("double")
    valid = (a > 0) & (b > 0)
    edge0 = F.when(a < 1, F.lit(INF)).when(a == 1, b).otherwise(F.lit(0.0))
    edge1 = F.when(b < 1, F.lit(INF)).when(b == 1, a).otherwise(F.lit(0.0))
    inner = F.exp((a - 1) * F.log(x) + (b - 1) * F.log1p(-x) - log_beta(a, b))
    dens = (F.when((x < 0) | (x > 1), F.lit(0.0)).when(x == 0, edge0).when(x == 1, edge1)
            .otherwise(inner))
    cum = F.when(x <= 0, F.lit(0.0)).when(x >= 1, F.lit(1.0)).otherwise(beta_i(x, a, b))
    return F.when(valid, dens), F.when(valid, cum)


def score_family(family: Column, x: Column, p1: Column, p2: Column) -> tuple[Column, Column]:
    """Dispatch on the family name; parameters are (param_1, param_2) per family."""
    pairs = {
        "binomial": binomial(x, p1, p2),
        "geometric": geometric(x, p1),
        "poisson": poisson(x, p1),
        "exponential": exponential(x, p1, p2),
        "gamma": gamma(x, p1, p2),
        "normal": normal(x, p1, p2),
        "beta": beta(x, p1, p2),
    }
    dens = cum = None
    for name, (d, c) in pairs.items():
        hit = family == name
        dens = F.when(hit, d) if dens is None else dens.when(hit, d)
        cum = F.when(hit, c) if cum is None else cum.when(hit, c)
    return dens.cast("double"), cum.cast("double")


def distribution_grid(params: DataFrame, lo: str = "lo", hi: str = "hi", points: str = "points",
                      index: str = "point_index", out: str = "x") -> DataFrame:
    """Expand each parameter row into an even grid, both ends included.

    x = lo + i*(hi - lo)/(points - 1) for i = 0..points-1 (x = lo when
    points = 1); the last point is exactly hi. Rows with NULL bounds or
    fewer than one point give no rows. A narrow projection: no shuffle.
    """
    ok = params.filter(F.col(lo).isNotNull() & F.col(hi).isNotNull()
                       & F.col(points).isNotNull() & (F.col(points) >= 1))
    grid = ok.withColumn(index, F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                     F.col(points).cast("bigint") - 1)))
    i, n = F.col(index), F.col(points)
    x = (F.when(n == 1, F.col(lo))
         .when(i == n - 1, F.col(hi))
         .otherwise(F.col(lo) + i * (F.col(hi) - F.col(lo)) / (n - 1)))
    return grid.withColumn(out, x.cast("double"))


def score_distribution(df: DataFrame, x: str = "x", family: str = "family",
                       p1: str = "param_1", p2: str = "param_2") -> DataFrame:
    """Add ``density`` and ``cumulative`` to every row.

    The special-function calls are non-deterministic to Catalyst, so they
    are computed in their own projection before any aggregation.
    """
    dens, cum = score_family(F.col(family), F.col(x), F.col(p1), F.col(p2))
    return df.withColumns({"density": dens, "cumulative": cum})


def beta_posterior(df: DataFrame, outcome: str, by: list[str], a0: float = 1.0, b0: float = 1.0) -> DataFrame:
    """Per segment: a = a0 + successes, b = b0 + failures, and the posterior mean."""
    y = F.col(outcome).cast("double")
    out = df.filter(F.col(outcome).isNotNull()).groupBy(*by).agg(
        (F.lit(a0) + F.sum(y)).alias("a"), (F.lit(b0) + F.sum(1 - y)).alias("b"))
    return out.withColumn("posterior_mean", F.col("a") / (F.col("a") + F.col("b")))


def beta_quantile(prob: ColumnOrName, a: ColumnOrName, b: ColumnOrName, steps: int = 80) -> Column:
    """x with I_x(a, b) = prob, by halving [0, 1] ``steps`` times; NULL for invalid parameters."""
    prob, a, b = (col(c).cast("double") for c in (prob, a, b))
    middle = lambda s: (s["lo"] + s["hi"]) / 2

    def halve(s: Column, _: Column) -> Column:
        below = beta_i(middle(s), a, b) < prob
        return F.struct(F.when(below, middle(s)).otherwise(s["lo"]).alias("lo"),
                        F.when(below, s["hi"]).otherwise(middle(s)).alias("hi"))

    whole = F.struct(F.lit(0.0).alias("lo"), F.lit(1.0).alias("hi"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), whole, halve, middle)
    return F.when((a > 0) & (b > 0) & (prob >= 0) & (prob <= 1), found)


def beta_interval(df: DataFrame, a: str = "a", b: str = "b", lo: float = 0.001,
                  hi: float = 0.999) -> DataFrame:
    """Add ``q_lo`` and ``q_hi``: beta quantiles for every segment."""
    return df.withColumns({"q_lo": beta_quantile(F.lit(lo), a, b),
                           "q_hi": beta_quantile(F.lit(hi), a, b)})
