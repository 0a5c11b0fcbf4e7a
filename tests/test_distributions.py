"""Distribution jobs against textbook values and brute-force Python arithmetic."""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from riskframe.operators import distributions as dist
from riskframe.plans import curves
from tests.conftest import close


def _at(spark, pair):
    d, c = pair
    r = spark.range(1).select(d.alias("d"), c.alias("c")).first()
    return r.d, r.c


# Textbook values: (family call, x, density, cumulative).
KNOWN = [
    (lambda x: dist.binomial(x, F.lit(100.0), F.lit(0.7)), 70.0, 0.0867838648, 0.5376602640),
    (lambda x: dist.geometric(x, F.lit(0.5)), 3.0, 0.125, 0.875),
    (lambda x: dist.poisson(x, F.lit(5.0)), 5.0, 0.1754673698, 0.6159606548),
    (lambda x: dist.exponential(x, F.lit(10.0), F.lit(0.0)), 10.0, 0.0367879441, 0.6321205588),
    (lambda x: dist.gamma(x, F.lit(7.0), F.lit(2.0)), 14.0, 0.0745013898, 0.5502889442),
    (lambda x: dist.normal(x, F.lit(50.0), F.lit(15.0)), 65.0, 0.0161313816, 0.8413447461),
    (lambda x: dist.beta(x, F.lit(152.0), F.lit(226.0)), 0.4, 15.7795798737, 0.4692866898),
]


@pytest.mark.parametrize("case", range(len(KNOWN)))
def test_textbook_values(spark, case):
    fn, x, dens, cum = KNOWN[case]
    d, c = _at(spark, fn(F.lit(x)))
    assert d == pytest.approx(dens, abs=1e-10) and c == pytest.approx(cum, abs=1e-10)


def _binom_cdf(k, n, p):
    if k < 0:
        return 0.0
    if k >= n:
        return 1.0
    return math.fsum(math.comb(n, j) * p ** j * (1 - p) ** (n - j) for j in range(0, k + 1))


def _poisson_cdf(k, mu):
    if k < 0:
        return 0.0
    return math.fsum(math.exp(j * math.log(mu) - mu - math.lgamma(j + 1)) for j in range(0, k + 1))


def _gamma_p(a, x):
    """Series for the regularised lower incomplete gamma."""
    if x <= 0:
        return 0.0
    term = 1.0 / a
    total = term
    n = 0
    while abs(term) > 1e-18 * abs(total):
        n += 1
        term *= x / (a + n)
        total += term
    return total * math.exp(a * math.log(x) - x - math.lgamma(a))


def _beta_cdf_int(x, a, b):
    """I_x(a, b) for integer a, b: a binomial tail."""
    n = a + b - 1
    return math.fsum(math.comb(n, j) * x ** j * (1 - x) ** (n - j) for j in range(a, n + 1))


def expected_curve(family, p1, p2, x):
    nan = None
    if family == "binomial":
        n, p = p1, p2
        if not (n >= 0 and n == int(n) and 0 <= p <= 1):
            return nan, nan
        n = int(n)
        k = math.floor(x)
        if x == int(x) and 0 <= x <= n:
            mass = math.comb(n, int(x)) * p ** int(x) * (1 - p) ** (n - int(x))
        else:
            mass = 0.0
        return mass, _binom_cdf(k, n, p)
    if family == "geometric":
        p = p1
        if not (0 < p <= 1):
            return nan, nan
        mass = p * (1 - p) ** (x - 1) if x == int(x) and x >= 1 else 0.0
        k = math.floor(x)
        return mass, (1 - (1 - p) ** k if k >= 1 else 0.0)
    if family == "poisson":
        mu = p1
        if not mu > 0:
            return nan, nan
        mass = math.exp(x * math.log(mu) - mu - math.lgamma(x + 1)) if x == int(x) and x >= 0 else 0.0
        return mass, _poisson_cdf(math.floor(x), mu)
    if family == "exponential":
        scale, loc = p1, (p2 or 0.0)
        if not scale > 0:
            return nan, nan
        z = (x - loc) / scale
        return (0.0, 0.0) if z < 0 else (math.exp(-z) / scale, 1 - math.exp(-z))
    if family == "gamma":
        k, s = p1, p2
        if not (k > 0 and s > 0):
            return nan, nan
        if x < 0:
            return 0.0, 0.0
        if x == 0:
            return (math.inf if k < 1 else (1 / s if k == 1 else 0.0)), 0.0
        dens = math.exp((k - 1) * math.log(x / s) - x / s - math.lgamma(k)) / s
        return dens, _gamma_p(k, x / s)
    if family == "normal":
        m, sd = p1, p2
        if not sd > 0:
            return nan, nan
        z = (x - m) / sd
        return math.exp(-z * z / 2) / (sd * math.sqrt(2 * math.pi)), math.erfc(-z / math.sqrt(2)) / 2
    if family == "beta":
        a, b = p1, p2
        if not (a > 0 and b > 0):
            return nan, nan
        if x < 0 or x > 1:
            return 0.0, (0.0 if x < 0 else 1.0)
        if x == 0:
            return (math.inf if a < 1 else (b if a == 1 else 0.0)), 0.0
        if x == 1:
            return (math.inf if b < 1 else (a if b == 1 else 0.0)), 1.0
        lb = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
        dens = math.exp((a - 1) * math.log(x) + (b - 1) * math.log1p(-x) - lb)
        if a == int(a) and b == int(b):
            cum = _beta_cdf_int(x, int(a), int(b))
        elif a == 0.5 and b == 0.5:
            cum = 2 / math.pi * math.asin(math.sqrt(x))
        else:
            pytest.skip("no closed form for this beta")
        return dens, cum
    raise AssertionError(family)


def test_curve_density_matches_brute_force(spark, sf001):
    got = curves.curve_density(spark, sf001).collect()
    params = {r.curve_id: r for r in curves.curve_grid(spark, sf001).select(
        "curve_id", "family", "param_1", "param_2").distinct().collect()}
    assert len(got) > 0
    for r in got:
        p = params[r.curve_id]
        dens, cum = expected_curve(p.family, p.param_1, p.param_2, r.x)
        # Near 0 the textbook sums lose relative accuracy; compare absolutely there.
        assert close(r.density, dens, rel=1e-9, abs_tol=1e-12), (p, r)
        assert close(r.cumulative, cum, rel=1e-9, abs_tol=1e-12), (p, r)


def test_grade_default_binomial(spark, sf001):
    rows = curves.grade_default_binomial(spark, sf001).collect()
    total_n = sum(r.n for r in rows)
    total_k = sum(r.k for r in rows)
    for r in rows:
        p = total_k / total_n
        assert r.p == pytest.approx(p, rel=1e-15)
        lm = (math.lgamma(r.n + 1) - math.lgamma(r.k + 1) - math.lgamma(r.n - r.k + 1)
              + r.k * math.log(p) + (r.n - r.k) * math.log1p(-p))
        assert close(r.mass, math.exp(lm), rel=1e-9)
        assert close(r.cumulative, min(1.0, _binom_cdf(r.k, r.n, p)), rel=1e-9)


def test_inquiry_poisson_fit(spark, sf001):
    con = duckdb.connect()
    inq = [v for (v,) in con.execute(
        f"SELECT inq_last_6mths FROM '{sf001}/loan_tape.parquet' WHERE inq_last_6mths IS NOT NULL").fetchall()]
    mean = math.fsum(inq) / len(inq)
    rows = curves.inquiry_poisson_fit(spark, sf001).collect()
    assert sum(r.n_observed for r in rows) == len(inq)
    for r in rows:
        assert r.n_observed == inq.count(r.k)
        mass = math.exp(-mean) * mean ** r.k / math.factorial(int(r.k))
        assert close(r.mass, mass, rel=1e-9)
        assert close(r.cumulative, _poisson_cdf(int(r.k), mean), rel=1e-9)
        assert close(r.expected, len(inq) * mass, rel=1e-9)


def test_beta_interval_round_trip(spark, sf001):
    rows = curves.beta_interval_by_grade(spark, sf001).collect()
    assert rows
    for r in rows:
        assert 0 < r.q_lo < r.q_hi < 1
        # Moving 1e-9 either side of each quantile crosses the target probability.
        for q, target in ((r.q_lo, 0.001), (r.q_hi, 0.999)):
            assert _beta_cdf_int(q - 1e-9, int(r.a), int(r.b)) <= target + 1e-12
            assert _beta_cdf_int(q + 1e-9, int(r.a), int(r.b)) >= target - 1e-12


def test_income_normal_score(spark, sf001):
    con = duckdb.connect()
    tape = con.execute(f"SELECT loan_id, grade, annual_inc FROM '{sf001}/loan_tape.parquet'").fetchall()
    by_grade: dict[str, list[float]] = {}
    for _, g, v in tape:
        by_grade.setdefault(g, []).append(v)
    stats = {}
    for g, vs in by_grade.items():
        m = math.fsum(vs) / len(vs)
        stats[g] = (m, math.sqrt(math.fsum((v - m) ** 2 for v in vs) / len(vs)))
    got = {r.loan_id: r for r in curves.income_normal_score(spark, sf001).collect()}
    assert len(got) == len(tape)
    for loan_id, g, v in tape:
        m, sd = stats[g]
        r = got[loan_id]
        assert close(r.mean, m, rel=1e-12) and close(r.sd, sd, rel=1e-9)
        z = (v - m) / sd
        assert close(r.density, math.exp(-z * z / 2) / (sd * math.sqrt(2 * math.pi)), rel=1e-9, abs_tol=1e-15)
        assert close(r.cumulative, math.erfc(-z / math.sqrt(2)) / 2, rel=1e-9, abs_tol=1e-15)


def test_charge_off_timing_gamma(spark, sf001):
    con = duckdb.connect()
    ms = [m for (m,) in con.execute(
        f"SELECT min(period) FROM '{sf001}/loan_history.parquet' WHERE period_end_lstat = 'Charged Off' "
        "GROUP BY loan_id").fetchall()]
    mean = math.fsum(ms) / len(ms)
    var = math.fsum((m - mean) ** 2 for m in ms) / len(ms)
    shape, scale = mean * mean / var, var / mean
    rows = curves.charge_off_timing_gamma(spark, sf001).collect()
    assert sum(r.n_loans for r in rows) == len(ms)
    for r in rows:
        assert close(r.shape, shape, rel=1e-9) and close(r.scale, scale, rel=1e-9)
        dens, cum = expected_curve("gamma", shape, scale, float(r.m))
        assert close(r.density, dens, rel=1e-9) and close(r.cumulative, cum, rel=1e-9)
