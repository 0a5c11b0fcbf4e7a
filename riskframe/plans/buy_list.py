"""Which new applications to buy: those with the highest return expected after defaults and recoveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.scalar import by_level, nan_to_null, safe_div
from riskframe.operators.ordering import running_totals
from riskframe.plans.base import job_folder, load, write_table
from riskframe.plans.screening import score_applications
from riskframe.plans.tape import expected_loss_by_grade


def ranked_applications(scored: DataFrame) -> DataFrame:
    """Rank applications by expected return and total the capital and profit down to each.

    ``scored`` has app_id, int_rate, loan_amnt, p_default and lgd. The return
    is one period of simple interest less the expected loss. Applications
    without one stay in, unranked.
    """
    p, lgd = F.col("p_default"), F.col("lgd")
    rows = scored.select(
        "app_id", "p_default", "lgd", (nan_to_null("int_rate") * (1 - p) - lgd * p).alias("expected_return"),
        safe_div(lgd * p, 1 - p).alias("break_even_rate"), "loan_amnt")
    known = F.col("expected_return").isNotNull()
    ranked = running_totals(rows.where(known), [F.col("expected_return").desc(), F.col("app_id").asc()], sums={
        "capital_so_far": F.col("loan_amnt"), "profit_so_far": F.col("loan_amnt") * F.col("expected_return")})
    out = ranked.withColumn("position", F.col("position").cast("bigint")).unionByName(
        rows.where(~known), allowMissingColumns=True)
    return out.select("app_id", "p_default", "lgd", "expected_return", "break_even_rate", "position",
                      "capital_so_far", "profit_so_far")


def application_buy_list(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the ranked applications, with the L2 logit's default probability and their grade's loss.

    A grade without defaults takes the loss given default of the whole book.
    """
    out = job_folder(spark, "application_buy_list", out_dir)
    losses = expected_loss_by_grade(spark, data_dir).select("grade", "n", "lgd").orderBy(F.desc("n")).collect()
    book = next((r["lgd"] for r in losses if r["grade"] is None), None)
    lgd = F.coalesce(by_level("grade", {r["grade"]: r["lgd"] for r in losses}), F.lit(book).cast("double"))
    scores = score_applications(spark, data_dir, f"{out}/scoring").select("app_id", "p_default")
    applications = load(spark, data_dir, "loan_applications").select("app_id", "int_rate", "loan_amnt", lgd.alias("lgd"))
    return write_table(ranked_applications(applications.join(scores, "app_id")), f"{out}/buy_list")
