"""The grade-only default logit and its evaluation.

A logit on grade dummies alone is saturated: its maximum-likelihood fitted
probability for a loan is its grade's observed default rate. The model is
therefore one aggregate over the prepared tape, a few numbers that score the
loans as a column expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.scalar import by_level
from riskframe.models.logit import binomial_loglik, group_logit_terms, group_rates, wald_columns
from riskframe.operators import aggregates as agg
from riskframe.operators.ordering import rank_by_score
from riskframe.operators.windows import lift_table, roc_curve
from riskframe.plans.tape import prepared


def grade_rates(table: DataFrame, label: str = "defaulted") -> DataFrame:
    """Loans, defaults and default rate per grade, as model parameters held on the driver."""
    rates = group_rates(table, label, "grade")
    return table.sparkSession.createDataFrame(rates.collect(), rates.schema)


def grade_scores(table: DataFrame) -> DataFrame:
    """loan_id, grade, defaulted and p_default (the grade's default rate)."""
    rates = {r["grade"]: r["rate"] for r in grade_rates(table).collect()}
    return table.select("loan_id", "grade", "defaulted", by_level("grade", rates).alias("p_default"))


def _terms(rates: DataFrame) -> DataFrame:
    return group_logit_terms(rates, "grade", rates.agg(F.min("grade")).first()[0])


def grade_logit_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept (first grade) and per-grade log-odds differences."""
    return _terms(grade_rates(prepared(spark, data_dir))).select("term", "estimate")


def grade_logit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard errors, z values, p-values and the null and residual deviances."""
    rates = grade_rates(prepared(spark, data_dir))
    book = rates.agg(F.sum("n").alias("n"), F.sum("k").alias("k"),
                     F.sum(binomial_loglik(F.col("k"), F.col("n"), F.col("rate"))).alias("ll")).first()
    n, k = book["n"], book["k"]
    p = k / n if n else None
    null_ll = spark.range(1).select(
        binomial_loglik(F.lit(k).cast("double"), F.lit(n).cast("double"), F.lit(p).cast("double"))
    ).first()[0]
    terms = wald_columns(_terms(rates))
    return terms.select(
        "term", "estimate",
        F.when(F.col("estimate").isNotNull(), F.col("std_error")).alias("std_error"),
        F.when(F.col("estimate").isNotNull(), F.col("z_value")).alias("z_value"),
        F.when(F.col("estimate").isNotNull(), F.col("p_value")).alias("p_value"),
        F.lit(-2.0 * null_ll if null_ll is not None else None).cast("double").alias("null_deviance"),
        F.lit(-2.0 * book["ll"] if book["ll"] is not None else None).cast("double").alias("residual_deviance"),
        F.lit(n).cast("bigint").alias("n"))


def grade_logit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default probability of every prepared loan under the grade-only logit."""
    return grade_scores(prepared(spark, data_dir))


def grade_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve with one point per distinct score."""
    scores = grade_scores(prepared(spark, data_dir))
    return roc_curve(scores, "defaulted", "p_default", ties="group") \
        .withColumnRenamed("p_default", "score")


def grade_roc_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve with one point per loan, ties broken by loan id."""
    scores = grade_scores(prepared(spark, data_dir))
    out = roc_curve(scores, "defaulted", "p_default", ties="row", key="loan_id")
    return out.select("loan_id", F.col("position").cast("bigint").alias("position"),
                      F.col("p_default").alias("score"), "tpr", "fpr")


def grade_lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-count buckets by ascending score with default rate and lift."""
    scores = grade_scores(prepared(spark, data_dir))
    return lift_table(scores, "defaulted", "p_default", "loan_id", 10) \
        .select("bucket", "n", "n_bad", "default_rate", "lift")


def grade_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and rates of the grade logit at a 0.5 threshold."""
    scores = grade_scores(prepared(spark, data_dir))
    scored = scores.withColumn("pred", (F.col("p_default") > 0.5).cast("int"))
    return agg.confusion_metrics(scored, "defaulted", "pred") \
        .select("n", "tp", "tn", "fp", "fn", "accuracy", "sensitivity", "specificity")


def loan_risk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prepared loan ranked from riskiest to safest (ties by loan id)."""
    scores = grade_scores(prepared(spark, data_dir)).select("loan_id", "p_default")
    return rank_by_score(scores, "p_default", "loan_id").select("loan_id", "p_default", "rank")
