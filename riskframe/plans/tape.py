"""Originations-tape jobs: profiling, labelling, parsing and feature preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.scalar import (
    category_flag,
    nan_to_null,
    parse_percent,
    presence_flag,
    threshold_flag,
)
from riskframe.operators import aggregates as agg
from riskframe.operators import features as feat
from riskframe.operators.filters import fill_missing, recode
from riskframe.operators.joins import exclude_keys
from riskframe.operators.labels import delinquent_label, is_known_status, label_loans
from riskframe.plans.base import job_folder, load, write_table

# Categorical columns of the raw tape whose levels are counted and stored.
TAPE_CATEGORICALS = (
    "grade", "sub_grade", "loan_status", "emp_length", "home_ownership",
    "verification_status", "purpose", "initial_list_status", "application_type", "pymnt_plan",
)
# Categorical columns of the prepared tape, one-hot encoded for the design matrix.
PREPARED_CATEGORICALS = (
    "grade", "emp_flag", "home_ownership", "verification_status", "purpose_flag", "cr_bin",
    "initial_list_status", "application_type", "bc75_flag", "joint_inc_present", "joint_dti_present",
)
# Columns of the prepared feature table, in order.
PREPARED_COLUMNS = (
    "loan_id", "defaulted", "grade", "home_ownership", "verification_status", "emp_flag",
    "purpose_flag", "cr_bin", "bc75_flag", "joint_inc_present", "joint_dti_present", "revol_util",
    "bc_open_to_buy", "bc_util", "loan_inst_ratio", "int_rate_sq", "curr_acc_status",
    "hist_acc_status",
)
# Recodes applied while preparing: merged ownership and verification levels.
HOME_OWNERSHIP_RECODE = {"ANY": "MORTGAGE"}
VERIFICATION_RECODE = {"Source Verified": "Verified"}


def model_features(rows: DataFrame) -> DataFrame:
    """Merged levels, flags, filled gaps and credit ratios, alike for loans and applications."""
    rows = recode(rows, "home_ownership", HOME_OWNERSHIP_RECODE)
    rows = recode(rows, "verification_status", VERIFICATION_RECODE)
    rows = rows.withColumns({
        "emp_flag": category_flag("emp_length", "n/a"),
        "purpose_flag": category_flag("purpose", "other"),
        "bc75_flag": threshold_flag("percent_bc_gt_75", 99),
        "joint_inc_present": presence_flag("annual_inc_joint"),
        "joint_dti_present": presence_flag("dti_joint"),
    })
    rows = fill_missing(rows, {"bc_open_to_buy": 0.0, "bc_util": 0.0})
    return feat.credit_ratios(rows)


def prepare_features(tape: DataFrame, edges: tuple | None = None,
                     with_bins: bool = True) -> tuple[DataFrame, tuple | None]:
    """Labelled feature table from the raw tape, keeping every raw column too.

    Drops rows without dti, a parsable revol_util or num_rev_accts, and rows
    with a NULL or unknown status. Adds ``defaulted`` (delinquency policy),
    merges ANY into MORTGAGE and Source Verified into Verified, flags
    ``emp_length = 'n/a'``, ``purpose = 'other'`` and ``percent_bc_gt_75 > 99``,
    fills bc_open_to_buy and bc_util with 0, adds presence flags for the
    joint fields, the four credit ratios and ``cr_bin``: earliest_cr_line in
    three equal-width ranges of the kept rows (left-closed, maximum in the
    last). Returns the table and the (lo, hi) bin edges in day numbers.
    """
    # Conditions on the raw columns reach the scan; those below refine them.
    complete = tape.where("dti IS NOT NULL AND revol_util IS NOT NULL AND num_rev_accts IS NOT NULL "
                          "AND loan_status IS NOT NULL")
    t = complete.withColumns({
        "revol_util": parse_percent("revol_util"),
        "dti": nan_to_null("dti"),
        "num_rev_accts": nan_to_null("num_rev_accts"),
    })
    kept = t.filter(F.col("dti").isNotNull() & F.col("revol_util").isNotNull()
                    & F.col("num_rev_accts").isNotNull() & is_known_status("loan_status"))
    kept = kept.withColumn("defaulted", delinquent_label("loan_status"))
    kept = model_features(kept)
    if with_bins:
        kept, edges = feat.equal_width_bins(kept, "earliest_cr_line", out="cr_bin", edges=edges)
    return kept, edges


def prepared(spark: SparkSession, data_dir: str, with_bins: bool = False) -> DataFrame:
    return prepare_features(load(spark, data_dir, "loan_tape"), with_bins=with_bins)[0]


def prepare_tape(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the labelled feature table and its credit-line bin edges; return the table."""
    out = job_folder(spark, "prepare_tape", out_dir)
    table, edges = prepare_features(load(spark, data_dir, "loan_tape"))
    lo, hi = edges
    spark.createDataFrame(
        [("earliest_cr_line", lo, hi, ",".join(feat.VINTAGE_LABELS))],
        "column_name string, lo_day int, hi_day int, labels string",
    ).withColumns({"lo_date": F.date_from_unix_date("lo_day"),
                   "hi_date": F.date_from_unix_date("hi_day")}) \
        .write.parquet(f"{out}/bin_edges")
    return write_table(table.select(*PREPARED_COLUMNS), f"{out}/features")


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the tape with missing values (NULL or NaN), with counts and shares."""
    return agg.missing_profile(load(spark, data_dir, "loan_tape"))


def redundancy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-NULL, constant, copied and fixed-offset tape columns."""
    return agg.redundancy_profile(load(spark, data_dir, "loan_tape"))


def level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per level of each categorical tape column, NULL as its own level."""
    return agg.level_counts(load(spark, data_dir, "loan_tape"), TAPE_CATEGORICALS)


def category_levels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the sorted level table of the tape's categorical columns for scoring jobs."""
    out = job_folder(spark, "category_levels", out_dir)
    table = feat.fit_levels(load(spark, data_dir, "loan_tape"), TAPE_CATEGORICALS)
    return write_table(table, f"{out}/levels")


def revol_util_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revolving utilisation percent text of every loan as a number."""
    tape = load(spark, data_dir, "loan_tape")
    return tape.select("loan_id", parse_percent("revol_util").alias("revol_util_pct"))


def credit_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four derived credit ratios of every loan."""
    out = feat.credit_ratios(load(spark, data_dir, "loan_tape"))
    return out.select("loan_id", "loan_inst_ratio", "int_rate_sq", "curr_acc_status", "hist_acc_status")


def dummy_source(df: DataFrame) -> dict:
    return {c: F.col(c).cast("string") for c in PREPARED_CATEGORICALS}


def tape_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form one-hot indicators of the prepared tape's categorical columns."""
    table = prepared(spark, data_dir, with_bins=True)
    levels = feat.collect_levels(feat.fit_levels(table, PREPARED_CATEGORICALS))
    levels = {c: levels.get(c, []) for c in PREPARED_CATEGORICALS}
    return feat.long_dummies(table, "loan_id", levels, source=dummy_source(table))


def exclude_bad_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tape loans not listed as known bad records."""
    tape = load(spark, data_dir, "loan_tape").select("loan_id")
    return exclude_keys(tape, load(spark, data_dir, "bad_loan_ids"), "loan_id")


def loan_labels_delinquent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loan labelled under the delinquency policy."""
    tape = load(spark, data_dir, "loan_tape")
    return label_loans(tape, "delinquent").select("loan_id", "bad")


def charged_off_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_loans(load(spark, data_dir, "loan_tape"), "charged_off")


def loan_labels_charged_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans labelled under the charged-off policy (late, grace and default dropped)."""
    return charged_off_labels(spark, data_dir).select("loan_id", "good", "bad")


def loan_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-period profit of each charged-off-policy loan, with no recoveries."""
    out = feat.loan_profit(charged_off_labels(spark, data_dir))
    return out.select("loan_id", "gain", "loss", "profit")


def portfolio_return_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capital, gains, losses, profit and return per grade and for the whole book."""
    rows = feat.loan_profit(charged_off_labels(spark, data_dir))
    return agg.portfolio_return(rows, by=["grade"], with_total=True).select(
        "grade", "n", "capital", "gains", "losses", "profit", "ret")


def expected_loss_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected loss per grade and for the whole book, after what was recovered.

    Default probability times loss given default times exposure, each worked
    out from the loans of the group (charged-off policy). Redelivered
    recoveries count once, a missing collection fee is 0. Loss given default
    is NULL, and the expected loss 0, where no loan is bad.
    """
    recovered = (load(spark, data_dir, "loan_recoveries").dropDuplicates(["recovery_id"]).groupBy("loan_id")
                 .agg(F.sum(F.col("recovered") - F.coalesce("collection_fee", F.lit(0.0))).alias("net")))
    bad = F.col("bad") == 1
    loans = charged_off_labels(spark, data_dir).join(recovered, "loan_id", "left")
    out = loans.rollup("grade").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("n"), F.count_if(bad).alias("n_bad"), F.sum("loan_amnt").alias("exposure"),
        F.coalesce(F.sum(F.when(bad, F.col("net"))), F.lit(0.0)).alias("recovered_net"),
        F.sum(F.when(bad, F.col("loan_amnt"))).alias("_lost"))
    p_default, lgd = F.col("n_bad") / F.col("n"), 1 - F.try_divide("recovered_net", "_lost")
    return out.where("n > 0").select(
        "grade", "n", "n_bad", p_default.alias("p_default"), "exposure", "recovered_net", lgd.alias("lgd"),
        F.coalesce(p_default * lgd * F.col("exposure"), F.lit(0.0)).alias("expected_loss"))


def default_rate_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad loans per grade under the delinquency policy, with the book total."""
    labelled = label_loans(load(spark, data_dir, "loan_tape"), "delinquent")
    out = agg.default_rate(labelled, "bad", ["grade"], with_total=True)
    return out.select("grade", "n", "n_bad", "default_rate")


def credit_line_vintage_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate by credit-history vintage (three equal-width ranges)."""
    table = prepared(spark, data_dir, with_bins=True)
    out = table.groupBy("cr_bin").agg(F.count(F.lit(1)).alias("n"),
                                      F.sum("defaulted").cast("bigint").alias("n_bad"))
    return out.withColumn("default_rate", F.try_divide(F.col("n_bad"), F.col("n")))
