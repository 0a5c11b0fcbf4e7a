"""Logistic default models.

- The grade-only logit has a closed form: its fitted probability for a loan
  is its grade's default rate, so it is an aggregate, not an iterative fit.
- Unpenalised logits with several terms use MLlib's IRLS
  (``GeneralizedLinearRegression``), which also gives standard errors.
- L2 logits minimising ``0.5*|w|^2 + sum(log loss)`` map onto MLlib's
  ``LogisticRegression`` objective ``mean(log loss) + regParam/2*|w|^2`` with
  ``regParam = 1/(C*n)``; the intercept is unpenalised and features are not
  standardised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.scalar import safe_div
from riskframe.functions.special import two_sided_normal_p


def _logit(p: Column) -> Column:
    return F.when((p > 0) & (p < 1), F.log(p / (1 - p)))


def group_rates(df: DataFrame, label: str, group: str) -> DataFrame:
    """Rows, defaults and default rate per level: the grade logit's fitted values."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col(label).cast("long")).alias("k"),
    ).withColumn("rate", safe_div("k", "n"))


def group_logit_terms(rates: DataFrame, group: str, baseline: str) -> DataFrame:
    """Coefficients of a logit on one categorical term, from its per-level rates.

    intercept = logit(rate of the baseline level); each other level's
    estimate = logit(its rate) - intercept. Rates of 0 or 1 give NULL. Also
    carries the Wald standard errors (1/(n r (1-r)) per level, the
    baseline's added for differences).
    """
    v = F.try_divide(F.lit(1.0), F.col("n") * F.col("rate") * (1 - F.col("rate")))
    v = F.when((F.col("rate") > 0) & (F.col("rate") < 1), v)
    base = rates.filter(F.col(group) == baseline).select(
        _logit(F.col("rate")).alias("b0"), v.alias("v0")).first()
    b0 = F.lit(base["b0"] if base else None).cast("double")
    v0 = F.lit(base["v0"] if base else None).cast("double")
    levels = rates
    is_base = F.col(group) == baseline
    est = F.when(is_base, b0).otherwise(_logit(F.col("rate")) - b0)
    var = F.when(is_base, v).otherwise(v + v0)
    term = F.when(is_base, F.lit("intercept")).otherwise(F.concat(F.lit(f"{group}_"), F.col(group)))
    return levels.select(term.alias("term"), est.alias("estimate"),
                         F.when(est.isNotNull(), F.sqrt(var)).alias("std_error"),
                         F.col("n"), F.col("k"), F.col("rate"))


def wald_columns(df: DataFrame) -> DataFrame:
    """z value and two-sided p-value from estimate and std_error."""
    z = safe_div("estimate", "std_error")
    return df.withColumn("z_value", z).withColumn("p_value", two_sided_normal_p(F.col("z_value")))


def binomial_loglik(k: Column, n: Column, p: Column) -> Column:
    """k ln p + (n - k) ln(1 - p), with 0 * ln 0 = 0."""
    a = F.when(k > 0, k * F.log(p)).otherwise(F.lit(0.0))
    b = F.when(n - k > 0, (n - k) * F.log1p(-p)).otherwise(F.lit(0.0))
    return a + b


def fit_glm_logit(df: DataFrame, label: str, features: Sequence[str], max_iter: int = 100,
                  tol: float = 1e-10):
    """Unpenalised binomial logit by IRLS; returns the fitted pipeline model."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_x", handleInvalid="error")
    glm = GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="_x",
                                      labelCol=label, maxIter=max_iter, tol=tol, regParam=0.0)
    data = df.select(*features, F.col(label).cast("double").alias(label))
    return Pipeline(stages=[assembler, glm]).fit(data)


def fit_ridge_logit(df: DataFrame, label: str, features: Sequence[str], c: float = 1.0,
                    n: int | None = None, max_iter: int = 1000, tol: float = 1e-12) -> PipelineModel:
    """L2 logistic regression minimising 0.5*|w|^2/C + sum(log loss).

    The intercept is unpenalised and the features are not standardised.
    ``n`` (the training row count) is counted when not given.
    """
    data = df.select(*features, F.col(label).cast("double").alias(label))
    if n is None:
        n = data.count()
    if n == 0:
        raise ValueError("no training rows")
    assembler = VectorAssembler(inputCols=list(features), outputCol="_x", handleInvalid="error")
    lr = LogisticRegression(featuresCol="_x", labelCol=label, regParam=1.0 / (c * n),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=max_iter, tol=tol, family="binomial")
    return Pipeline(stages=[assembler, lr]).fit(data)


def coefficients(model: PipelineModel, names: Sequence[str], spark) -> DataFrame:
    """Named coefficients and the intercept as a (term, estimate) table."""
    last = model.stages[-1]
    coef = list(last.coefficients)
    rows = [("intercept", float(last.intercept))] + [(t, float(v)) for t, v in zip(names, coef)]
    return spark.createDataFrame(rows, "term string, estimate double")


def glm_summary_table(model: PipelineModel, names: Sequence[str], spark) -> DataFrame:
    """Estimates with standard errors, z values and p-values from an IRLS fit."""
    glm = model.stages[-1]
    s = glm.summary
    se, z, p = s.coefficientStandardErrors, s.tValues, s.pValues
    est = [float(glm.intercept)] + [float(v) for v in glm.coefficients]
    terms = ["intercept"] + list(names)
    # MLlib lists the intercept's statistics last.
    se = [se[-1]] + list(se[:-1])
    z = [z[-1]] + list(z[:-1])
    p = [p[-1]] + list(p[:-1])
    rows = [(t, e, float(a), float(b), float(c)) for t, e, a, b, c in zip(terms, est, se, z, p)]
    return spark.createDataFrame(
        rows, "term string, estimate double, std_error double, z_value double, p_value double")


def predict_proba(model: PipelineModel, df: DataFrame, out: str = "p_default") -> DataFrame:
    """Default probability (class 1) for each row; scored by column name."""
    scored = model.transform(df)
    stage = model.stages[-1]
    if hasattr(stage, "getProbabilityCol"):
        p = vector_to_array(F.col(stage.getProbabilityCol()))[1]
        drop = [stage.getProbabilityCol(), stage.getRawPredictionCol(), stage.getPredictionCol()]
    else:
        p = F.col(stage.getPredictionCol())
        drop = [stage.getPredictionCol()]
    drop.append(model.stages[0].getOutputCol())
    return scored.withColumn(out, p).drop(*drop)


def predict_label(p: Column, threshold: float = 0.5) -> Column:
    """1 when the default probability exceeds the threshold, else 0 (NULL stays NULL)."""
    return (p > threshold).cast("int")


def selected_terms(terms: DataFrame) -> DataFrame:
    """Terms with a non-zero coefficient (intercept excluded), ready for an unpenalised refit."""
    return terms.filter((F.col("term") != "intercept") & (F.abs(F.col("estimate")) > 0))
