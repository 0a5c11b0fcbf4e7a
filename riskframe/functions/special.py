"""Special functions as column expressions, for distribution scoring.

Spark SQL has no log-gamma, incomplete gamma, incomplete beta or erfc. The
Apache Commons Math library that ships with Spark has them, and ``try_reflect``
calls its static methods on the executors inside the JVM: no Python worker,
no per-row serialisation. ``try_reflect`` returns text and gives NULL instead
of failing (NULL or invalid arguments), so each call is cast back to double.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.scalar import ColumnOrName, col

_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"

SQRT_2 = math.sqrt(2.0)
SQRT_2PI = math.sqrt(2.0 * math.pi)


def _call(cls: str, method: str, *args: ColumnOrName) -> Column:
    parts = [F.lit(cls), F.lit(method)] + [col(a).cast("double") for a in args]
    return F.call_function("try_reflect", *parts).cast("double")


def log_gamma(x: ColumnOrName) -> Column:
    """ln Gamma(x) for x > 0."""
    return _call(_GAMMA, "logGamma", x)


def log_beta(a: ColumnOrName, b: ColumnOrName) -> Column:
    """ln B(a, b) for a, b > 0."""
    return _call(_BETA, "logBeta", a, b)


def gamma_p(a: ColumnOrName, x: ColumnOrName) -> Column:
    """Regularised lower incomplete gamma P(a, x)."""
    return _call(_GAMMA, "regularizedGammaP", a, x)


def gamma_q(a: ColumnOrName, x: ColumnOrName) -> Column:
    """Regularised upper incomplete gamma Q(a, x) = 1 - P(a, x)."""
    return _call(_GAMMA, "regularizedGammaQ", a, x)


def beta_i(x: ColumnOrName, a: ColumnOrName, b: ColumnOrName) -> Column:
    """Regularised incomplete beta I_x(a, b)."""
    return _call(_BETA, "regularizedBeta", x, a, b)


def erfc(x: ColumnOrName) -> Column:
    """Complementary error function."""
    return _call(_ERF, "erfc", x)


def std_normal_cdf(z: ColumnOrName) -> Column:
    """Phi(z) = erfc(-z / sqrt 2) / 2, accurate in both tails."""
    return erfc(-col(z) / F.lit(SQRT_2)) / F.lit(2.0)


def two_sided_normal_p(z: ColumnOrName) -> Column:
    """2 * (1 - Phi(|z|)) = erfc(|z| / sqrt 2)."""
    return erfc(F.abs(col(z)) / F.lit(SQRT_2))
