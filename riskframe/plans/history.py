"""Payment-history jobs: latest records, roll rates and the loan status snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from riskframe.operators import aggregates as agg
from riskframe.operators.joins import attach_latest, latest_per_key
from riskframe.plans.base import job_folder, load, write_table
from riskframe.sources.snapshot import merge_latest, read_snapshot

SNAPSHOT_COLUMNS = ("loan_id", "last_period", "last_period_end", "last_status", "last_balance")


def history_with_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history row with its loan's last record (suffix ``_last``) and ``moved_on``."""
    hist = load(spark, data_dir, "loan_history")
    rows = hist.select("loan_id", "period", "period_end_lstat")
    out = attach_latest(rows, hist.select("loan_id", "period", "period_end_lstat", "balance"),
                        "loan_id", "period", cols=["period", "period_end_lstat", "balance"])
    a, b = F.col("period_end_lstat"), F.col("period_end_lstat_last")
    moved = F.when(a.isNotNull() & b.isNotNull(), a != b)
    return out.select("loan_id", "period", "period_end_lstat", "period_last",
                      "period_end_lstat_last", "balance_last", moved.alias("moved_on"))


def roll_rate_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per delinquent state, the share of its rows on loans that moved on that ended charged off."""
    out = job_folder(spark, "roll_rate_report", out_dir)
    report = agg.roll_rates(load(spark, data_dir, "loan_history"), weight="period")
    return write_table(report, f"{out}/report")


def roll_rates_by_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll rates counted by distinct loans instead of loan-periods."""
    return agg.roll_rates(load(spark, data_dir, "loan_history"), weight="loan")


def snapshot_rows(history: DataFrame) -> DataFrame:
    """Every history record under the column names of the snapshot."""
    return history.select("loan_id", F.col("period").alias("last_period"),
                          F.col("period_end").alias("last_period_end"),
                          F.col("period_end_lstat").alias("last_status"),
                          F.col("balance").alias("last_balance"))


def latest_rows(rows: DataFrame) -> DataFrame:
    """Of snapshot rows, each loan's with the largest period."""
    return latest_per_key(rows, "loan_id", "last_period")


def latest_records(history: DataFrame) -> DataFrame:
    """Snapshot rows: each loan's record with the largest period."""
    return latest_rows(snapshot_rows(history))


def loan_status_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         parts: list[str] | None = None) -> DataFrame:
    """Upsert each loan's latest history record into the snapshot table and return it.

    The history (or each of ``parts``, Parquet paths of history parts, in
    the order given) is merged into the table; a loan's row is replaced only
    by a larger period, so merging again (a rerun) or in another order
    leaves the same table. Reusing ``out_dir`` merges into the existing table.
    """
    from riskframe.sources.tables import SCHEMAS

    out = job_folder(spark, "loan_status_snapshot", out_dir)
    table = f"{out}/snapshot"
    if parts is None:
        sources = [load(spark, data_dir, "loan_history")]
    else:
        sources = [spark.read.schema(SCHEMAS["loan_history"]).parquet(p) for p in parts]
    for hist in sources:
        merge_latest(latest_records(hist), table)
    return read_snapshot(spark, table, latest_records(sources[0]).schema)


def by_period(history: DataFrame) -> tuple[DataFrame, WindowSpec]:
    """The history without copies, and a window over each loan's periods; one shuffle by loan serves both."""
    rows = history.repartition("loan_id").dropDuplicates(["loan_id", "period"])
    return rows, Window.partitionBy("loan_id").orderBy("period")


def status_moves(history: DataFrame) -> DataFrame:
    """from_status, to_status and n_transitions: a loan's status in one period and in the next.

    Repeated rows count once; gaps in the periods and NULL statuses give no
    move. Staying is a move too.
    """
    rows, periods = by_period(history.select("loan_id", "period", "period_end_lstat")
                              .filter(F.col("period_end_lstat").isNotNull()))
    moves = rows.select(F.col("period_end_lstat").alias("from_status"), "period",
                        F.lead("period_end_lstat").over(periods).alias("to_status"),
                        F.lead("period").over(periods).alias("_next")).filter(F.col("_next") == F.col("period") + 1)
    return moves.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("n_transitions"))


def status_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-month status transitions: counts and shares per starting status.

    share = transitions from a status to another / all transitions from that
    status. The table behind the roll rates.
    """
    counts = status_moves(load(spark, data_dir, "loan_history"))
    totals = F.sum("n_transitions").over(Window.partitionBy("from_status"))
    return counts.withColumn("share", F.col("n_transitions") / totals)


def vintage_charge_off_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative charge-off rate by issue month and months on book.

    Loans of the tape grouped by issue month; a loan is charged off at the
    first history period whose status is Charged Off. For each cohort and
    month m from 1 to the last one that the history holds for the cohort:
    n_charged_off = loans charged off at a period <= m, cum_rate =
    n_charged_off / n_loans. Cohorts without history have no rows.
    """
    from riskframe.operators.labels import CHARGED_OFF

    tape = load(spark, data_dir, "loan_tape").select("loan_id", "issue_d")
    seen = load(spark, data_dir, "loan_history").groupBy("loan_id").agg(
        F.min(F.when(F.col("period_end_lstat") == CHARGED_OFF, F.col("period"))).alias("m"),
        F.max("period").alias("_last"))
    loans = tape.join(seen, "loan_id", "left")
    cohorts = loans.groupBy("issue_d").agg(F.count(F.lit(1)).alias("n_loans"), F.max("_last").alias("_months"))
    per_month = loans.filter(F.col("m").isNotNull()).groupBy("issue_d", "m") \
        .agg(F.count(F.lit(1)).alias("_new"))
    grid = cohorts.filter(F.col("_months") >= 1).select(
        "issue_d", "n_loans", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_months"))).alias("m"))
    joined = grid.join(per_month, ["issue_d", "m"], "left")
    upto = Window.partitionBy("issue_d").orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    cum = F.sum(F.coalesce(F.col("_new"), F.lit(0))).over(upto)
    return joined.select(F.col("issue_d").alias("issue_month"), F.col("m").alias("months_on_book"),
                         "n_loans", cum.cast("bigint").alias("n_charged_off")) \
        .withColumn("cum_rate", F.col("n_charged_off") / F.col("n_loans"))
