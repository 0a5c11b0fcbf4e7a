"""How well the default models rank the loans within every segment of the tape.

Ranking power (AUC) needs each segment's loans in order of their score. Instead
of ordering all loans once per segment column, scores are counted in narrow
ranges: a sketch of a few thousand counts at most per segment, which Spark merges on
the map side. The pairs that share a range bound the sketch's error. Segments
where the bound is too wide are ranked exactly, from their own loans only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.scalar import by_level, safe_div
from riskframe.models.logit import group_rates
from riskframe.operators.features import with_year
from riskframe.plans.validation import known_employment, ranking_power, screen_scores, stacked
from riskframe.session import cut_lineage

SEGMENT_COLUMNS = ("grade", "sub_grade", "term_months", "purpose", "home_ownership", "emp_length", "emp_title",
                   "verification_status", "application_type", "initial_list_status", "issue_year")
# Scores within one range differ by at most 0.1%, or by a millionth close to 0.
RANGES_PER_E = 1000
SMALL = 1e-3


def score_range(score: Column) -> Column:
    """The number of a score's range; grows with the score, negative ones included."""
    return F.floor(F.signum(score) * F.asinh(F.abs(score) / SMALL) * RANGES_PER_E)


def ranking_sketch(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: n, n_bad, auc as counted from score ranges, and the largest error it can have.

    A bad and another loan in the same range count half. That is exact if the range
    holds one score only; otherwise the pair is off by a half at most.
    """
    ranges = scored.groupBy(*by, score_range(F.col("score")).alias("range")).agg(
        F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("n"), F.min("score").alias("lo"), F.max("score").alias("hi"))
    below = Window.partitionBy(*by).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    other = F.col("n") - F.col("bad")
    steps = ranges.withColumns({"other": other, "below": F.coalesce(F.sum(other).over(below), F.lit(0))})
    shared = F.col("bad").cast("double") * F.col("other") / 2
    pairs = F.sum("bad").cast("double") * F.sum("other")
    return steps.groupBy(*by).agg(
        F.sum("n").alias("n"), F.sum("bad").alias("n_bad"),
        safe_div(F.sum(F.col("bad").cast("double") * F.col("below") + shared), pairs).alias("auc"),
        safe_div(F.sum(F.when(F.col("lo") < F.col("hi"), shared).otherwise(0.0)), pairs).alias("error"))


def segment_rows(scored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per loan, model and segment column; ``of`` holds the three keys.

    As one struct they can be joined on although a segment may be NULL.
    """
    groups = F.array(*[F.struct("model", F.lit(c).alias("segment_column"), F.col(c).cast("string").alias("segment"))
                       for c in columns])
    return scored.select("score", "bad", F.explode(groups).alias("of"))


def segment_auc(scored: DataFrame, columns: Sequence[str], error: float = 0.01) -> DataFrame:
    """Ranking power per model and segment, off by at most ``error`` times its exact value.

    ``scored`` has model, score, bad (0 or 1) and the segment columns. NULL is
    a segment of its own. auc is NULL where a segment's loans are all bad or
    none is.
    """
    rows = segment_rows(scored, columns)
    sketch = cut_lineage(ranking_sketch(rows, ["of"]))
    loose = sketch.where(F.col("error") > error * (F.col("auc") - F.col("error"))).select("of")
    if not loose.isEmpty():
        exact = ranking_power(rows.join(loose, "of", "left_semi"), ["of"]).withColumnRenamed("auc", "exact")
        sketch = sketch.join(exact, "of", "left").withColumn("auc", F.coalesce("exact", "auc"))
    return sketch.select("of.*", "n", "n_bad", "auc")


def auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking power of the grade, ridge and naive Bayes models in every borrower segment.

    The models are fitted on all loans of the screen and scored on the same loans.
    """
    loans = known_employment(spark, data_dir).withColumn("bad", F.col("bad").cast("bigint")).persist()
    try:
        grades = {r["grade"]: r["rate"] for r in group_rates(loans, "bad", "grade").collect()}
        scores = {"grade": by_level("grade", grades, None), **screen_scores(loans)}
        scored = with_year(loans, "issue_d", out="issue_year").select("*", stacked(scores))
        return segment_auc(scored, SEGMENT_COLUMNS)
    finally:
        loans.unpersist()
