"""Multinomial naive Bayes fitted with one aggregate.

The model is per-class feature sums, so fitting is one ``groupBy(label)``
with map-side partial sums; only the (classes x features) parameters reach
the driver, and scoring is a column expression.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_naive_bayes(df: DataFrame, label: str, features: Sequence[str], alpha: float = 1.0,
                    prior: Mapping[int, float] | None = None) -> DataFrame:
    """Per class and feature: ``feature_sum``, ``theta`` and ``log_prior``.

    theta = ln((S_cf + alpha) / (sum_f S_cf + alpha * d)) for d features.
    The class prior is normalised to sum to one (by default the class
    shares). Every class of ``prior`` gets its rows, also without any data. A
    negative feature value fails the job, as multinomial naive Bayes needs counts.
    """
    d = len(features)
    sums = df.groupBy(F.col(label).cast("int").alias("class_label")).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(f).cast("double").alias(f"_s{i}") for i, f in enumerate(features)],
        *[F.min(f).alias(f"_m{i}") for i, f in enumerate(features)],
    )
    if prior is not None:
        classes = df.sparkSession.createDataFrame([(c,) for c in prior], "class_label int")
        sums = F.broadcast(classes).join(sums, "class_label", "left")
    non_negative = F.lit(True)
    for i in range(d):
        non_negative = non_negative & F.coalesce(F.col(f"_m{i}") >= 0, F.lit(True))
    sums = sums.fillna(0.0, [f"_s{i}" for i in range(d)])
    total = sum((F.col(f"_s{i}") for i in range(1, d)), F.col("_s0"))
    long = sums.select(
        "class_label", "_rows", total.alias("_total"), non_negative.alias("_ok"),
        F.explode(F.array(*[F.struct(F.lit(i).alias("idx"), F.lit(f).alias("feature"),
                                     F.col(f"_s{i}").alias("feature_sum"))
                            for i, f in enumerate(features)])).alias("p"))
    theta = F.log((F.col("p.feature_sum") + alpha) / (F.col("_total") + alpha * d))
    failed = F.raise_error(F.lit("naive Bayes needs non-negative feature values"))
    out = long.select(
        "class_label", "_rows", "p.idx", "p.feature", "p.feature_sum",
        F.when(F.col("_ok"), theta).otherwise(failed).alias("theta"))
    if prior is not None:
        norm = sum(prior.values())
        expr = None
        for c, v in prior.items():
            lp = F.lit(math.log(v / norm))
            expr = F.when(F.col("class_label") == c, lp) if expr is None \
                else expr.when(F.col("class_label") == c, lp)
        out = out.withColumn("log_prior", expr)
    else:
        total_rows = df.count()
        out = out.withColumn("log_prior", F.log(F.col("_rows") / F.lit(float(total_rows))))
    return out.drop("_rows")


def naive_bayes_scores(model_rows: Sequence, features: Sequence[str]) -> dict[int, Column]:
    """Joint log-likelihood column per class from collected model rows."""
    by_class: dict[int, dict] = {}
    for r in model_rows:
        entry = by_class.setdefault(r["class_label"], {"prior": r["log_prior"], "theta": {}})
        entry["theta"][r["feature"]] = r["theta"]
    scores = {}
    for c, entry in by_class.items():
        expr = F.lit(entry["prior"])
        for f in features:
            expr = expr + F.col(f) * F.lit(entry["theta"][f])
        scores[c] = expr
    return scores


def predict_naive_bayes(df: DataFrame, model: DataFrame, features: Sequence[str],
                        out: str = "pred") -> DataFrame:
    """Predict class 1 when its score is strictly larger; a tie predicts class 0."""
    scores = naive_bayes_scores(model.collect(), features)
    one = scores.get(1, F.lit(float("-inf")))
    zero = scores.get(0, F.lit(float("-inf")))
    return df.withColumn(out, (one > zero).cast("int"))
