"""Distribution jobs: parameter grids, curve scoring and fitted-distribution checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.scalar import by_level
from riskframe.operators import distributions as dist
from riskframe.operators.labels import CHARGED_OFF
from riskframe.plans.base import load
from riskframe.plans.tape import prepared

# History statuses that count as a loan turning late.
LATE_STATUSES = ("Late (16-30 days)", "Late (31-120 days)")


def curve_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parameter row expanded into its even grid of points."""
    grid = dist.distribution_grid(load(spark, data_dir, "curve_params"))
    return grid.select("curve_id", "point_index", "family", "param_1", "param_2", "x")


def curve_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density (or mass) and cumulative probability at every grid point."""
    grid = dist.distribution_grid(load(spark, data_dir, "curve_params"))
    return dist.score_distribution(grid).select("curve_id", "point_index", "x", "density", "cumulative")


def _grade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    table = prepared(spark, data_dir)
    return table.groupBy("grade").agg(F.count(F.lit(1)).alias("n"),
                                      F.sum("defaulted").cast("bigint").alias("k"))


def grade_default_binomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each grade's default count at the book's overall rate."""
    counts = _grade_counts(spark, data_dir)
    book = counts.agg(F.sum("n").alias("n"), F.sum("k").alias("k")).first()
    p = book["k"] / book["n"] if book["n"] else None
    with_p = counts.withColumn("p", F.lit(p).cast("double"))
    mass, cum = dist.binomial(F.col("k"), F.col("n"), F.col("p"))
    return with_p.select("grade", "n", "k", "p", mass.alias("mass"), cum.alias("cumulative"))


def inquiry_poisson_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed counts of recent inquiries against a Poisson of the same mean."""
    tape = load(spark, data_dir, "loan_tape")
    x = F.when(~F.isnan("inq_last_6mths"), F.col("inq_last_6mths"))
    obs = tape.select(x.alias("k")).filter(F.col("k").isNotNull())
    book = obs.agg(F.count(F.lit(1)).alias("n"), F.avg("k").alias("mean")).first()
    counts = obs.groupBy("k").agg(F.count(F.lit(1)).alias("n_observed"))
    mean = F.lit(book["mean"]).cast("double")
    mass, cum = dist.poisson(F.col("k"), mean)
    zero = F.col("k") == 0
    mass = F.when(mean == 0, F.when(zero, 1.0).otherwise(0.0)).otherwise(mass)
    cum = F.when(mean == 0, F.when(F.col("k") >= 0, 1.0).otherwise(0.0)).otherwise(cum)
    out = counts.select("k", "n_observed", mean.alias("mean"), mass.alias("mass"), cum.alias("cumulative"))
    return out.withColumn("expected", F.lit(book["n"]).cast("double") * F.col("mass"))


def beta_posterior_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beta posterior of each grade's default rate from a uniform prior."""
    table = prepared(spark, data_dir)
    return dist.beta_posterior(table, "defaulted", ["grade"], 1.0, 1.0)


def beta_interval_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0.1% and 99.9% quantiles of each grade's posterior default rate."""
    post = beta_posterior_by_grade(spark, data_dir)
    return dist.beta_interval(post, "a", "b", 0.001, 0.999).select("grade", "a", "b", "q_lo", "q_hi")


def income_normal_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loan's income scored against a normal fitted to its grade."""
    tape = load(spark, data_dir, "loan_tape").select("loan_id", "grade", "annual_inc")
    fits = tape.groupBy("grade").agg(F.avg("annual_inc").alias("mean"),
                                     F.stddev_pop("annual_inc").alias("sd")).collect()
    rows = tape.withColumns({v: by_level("grade", {r["grade"]: r[v] for r in fits}) for v in ("mean", "sd")})
    dens, cum = dist.normal(F.col("annual_inc"), F.col("mean"), F.col("sd"))
    return rows.select("loan_id", "grade", "mean", "sd", dens.alias("density"), cum.alias("cumulative"))


def _first_period(history: DataFrame, statuses) -> DataFrame:
    hit = history.filter(F.col("period_end_lstat").isin(list(statuses)))
    return hit.groupBy("loan_id").agg(F.min("period").alias("k"))


def first_late_geometric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months until a loan first turns late against a geometric of the same mean."""
    firsts = _first_period(load(spark, data_dir, "loan_history"), LATE_STATUSES)
    book = firsts.agg(F.avg("k").alias("mean")).first()
    p = 1.0 / book["mean"] if book["mean"] else None
    counts = firsts.groupBy("k").agg(F.count(F.lit(1)).alias("n_loans"))
    pc = F.lit(p).cast("double")
    mass, cum = dist.geometric(F.col("k"), pc)
    return counts.select("k", "n_loans", pc.alias("p"), mass.alias("mass"), cum.alias("cumulative"))


def charge_off_timing_gamma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months until charge-off against a gamma fitted by moments."""
    firsts = _first_period(load(spark, data_dir, "loan_history"), [CHARGED_OFF]) \
        .withColumnRenamed("k", "m")
    book = firsts.agg(F.avg("m").alias("mean"), F.var_pop("m").alias("v")).first()
    mean, v = book["mean"], book["v"]
    shape = mean * mean / v if v else None
    scale = v / mean if v and mean else None
    counts = firsts.groupBy("m").agg(F.count(F.lit(1)).alias("n_loans"))
    k, s = F.lit(shape).cast("double"), F.lit(scale).cast("double")
    dens, cum = dist.gamma(F.col("m"), k, s)
    return counts.select("m", "n_loans", k.alias("shape"), s.alias("scale"),
                         dens.alias("density"), cum.alias("cumulative"))
