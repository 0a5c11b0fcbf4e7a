"""Early warning: the risk that a live loan is charged off within the next months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.scalar import indicator
from riskframe.operators.features import combine_indicators, with_doubles
from riskframe.operators.filters import filter_status
from riskframe.operators.labels import CHARGED_OFF
from riskframe.plans.base import job_folder, load, write_table
from riskframe.plans.screening import complete, fit_l2, linear_probability, model_terms

# Live statuses with an indicator each; the other live status, Current, is the baseline.
TROUBLED = {"in_grace": "In Grace Period", "late_16_30": "Late (16-30 days)",
            "late_31_120": "Late (31-120 days)", "in_default": "Default"}
LIVE = ("Current", *TROUBLED.values())
FEATURES = (*TROUBLED, "period", "n_late", "int_rate", "dti")
MONTHS_AHEAD = 3


def behaviour(history: DataFrame, tape: DataFrame, months: int = MONTHS_AHEAD) -> DataFrame:
    """One row per live month of a loan: its features, whether it is the last, and what came next.

    ``charged_off`` is 1 if the loan is charged off within ``months`` periods, 0
    if it is known not to be (it was seen later, or paid in full), else NULL.
    All windows share one shuffle by loan; a loan has a row per month at most.
    """
    status = F.col("period_end_lstat")
    months_of = Window.partitionBy("loan_id").orderBy("period")
    soon, later = months_of.rangeBetween(1, months), months_of.rangeBetween(1, Window.unboundedFollowing)
    last = F.max("period").over(Window.partitionBy("loan_id"))
    known = (last >= F.col("period") + months) | (F.count(F.when(status == "Fully Paid", 1)).over(later) > 0)
    rows = (history.select("loan_id", "period", "period_end_lstat").dropDuplicates(["loan_id", "period"])
            .withColumns({name: indicator("period_end_lstat", value) for name, value in TROUBLED.items()}))
    rows = combine_indicators(rows, ["late_16_30", "late_31_120"], "late").withColumns({
        "n_late": F.sum("late").over(months_of), "latest": F.col("period") == last,
        "charged_off": F.when(F.count(F.when(status == CHARGED_OFF, 1)).over(soon) > 0, 1).when(known, 0)})
    terms = with_doubles(tape.select("loan_id", "int_rate", "dti"), ["int_rate", "dti"])
    return filter_status(rows, "period_end_lstat", LIVE).drop("late").join(terms, "loan_id", "left")


def early_warning_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fitted model, and write and return each live loan's risk of a charge-off within three months.

    The probability is NULL where a feature is missing, and everywhere if the
    history doesn't hold both outcomes.
    """
    out = job_folder(spark, "early_warning_scores", out_dir)
    rows = behaviour(load(spark, data_dir, "loan_history"), load(spark, data_dir, "loan_tape")).persist()
    try:
        past = complete(rows.where("charged_off IS NOT NULL"), FEATURES)
        chance = F.lit(None).cast("double")
        if past.select("charged_off").distinct().count() == 2:
            weights = fit_l2(past, "charged_off", FEATURES)
            write_table(model_terms(spark, weights, FEATURES), f"{out}/model")
            chance = linear_probability(weights, FEATURES)
        return write_table(rows.where("latest").select(
            "loan_id", "period", F.col("period_end_lstat").alias("status"), "n_late", chance.alias("p_charge_off")),
            f"{out}/scores")
    finally:
        rows.unpersist()
