"""Ingest jobs: read raw tables with their declared schemas, validate, and store.

Every job writes into a folder of its own (a new run folder unless the
caller names one) and never overwrites or deletes existing data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.scalar import nan_to_null
from riskframe.operators.labels import is_known_status
from riskframe.operators.sets import append_parts
from riskframe.plans.base import job_folder, write_table
from riskframe.sources.files import CSV_OPTIONS, read_series_csv
from riskframe.sources.tables import SCHEMAS, read_table, table_path

# Validation rules of the tape, in the order they are checked.
TAPE_RULES = ("bad_record", "unknown_status", "zero_installment", "bad_amount")
SERIES_TYPES = {"trade_date": "date", "series_id": "string", "vol": "double", "price": "double", "volume": "bigint"}


def validate_tape(tape: DataFrame, bad_ids: DataFrame) -> DataFrame:
    """Add ``reason`` (the first failing rule, or NULL) and ``accepted``.

    Rules: listed in the known-bad table; status NULL or not one of the
    seven exactly; instalment 0 or NULL; loan amount not positive. Text is
    kept exactly as read.
    """
    flagged = tape.join(bad_ids.select("loan_id").distinct().withColumn("_bad", F.lit(True)),
                        "loan_id", "left")
    reason = (F.when(F.col("_bad"), F.lit("bad_record"))
              .when(~is_known_status("loan_status"), F.lit("unknown_status"))
              .when(F.coalesce(F.col("installment") == 0, F.lit(True)), F.lit("zero_installment"))
              .when(~F.coalesce(F.col("loan_amnt") > 0, F.lit(False)), F.lit("bad_amount")))
    return flagged.withColumn("reason", reason).drop("_bad") \
        .withColumn("accepted", F.col("reason").isNull())


def ingest_loan_tape(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the tape into accepted and quarantined loans; write both and a reason report.

    Returns one row per tape loan: loan_id, accepted, reason.
    """
    out = job_folder(spark, "ingest_loan_tape", out_dir)
    checked = validate_tape(read_table(spark, data_dir, "loan_tape"),
                            read_table(spark, data_dir, "bad_loan_ids"))
    checked = checked.persist()
    try:
        accepted = checked.filter("accepted").drop("accepted", "reason")
        accepted = write_table(accepted.repartition("loan_id").sortWithinPartitions("loan_id"),
                               f"{out}/accepted")
        quarantine = write_table(checked.filter(~F.col("accepted")).drop("accepted"),
                                 f"{out}/quarantine")
        checked.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{out}/report")
    finally:
        checked.unpersist()
    return accepted.select("loan_id", F.lit(True).alias("accepted"),
                           F.lit(None).cast("string").alias("reason")) \
        .unionByName(quarantine.select("loan_id", F.lit(False).alias("accepted"), "reason"))


def ingest_loan_history(spark: SparkSession, parts: Sequence[str] | str,
                        out_dir: str | None = None) -> DataFrame:
    """Append every history part (each read once, with the declared schema) and summarise per loan.

    ``parts`` is a data folder holding ``loan_history`` or a list of part
    paths. Repeated rows are kept in the appended table. The summary has
    n_rows (repeats included), n_periods (distinct), last_period and the
    status on that period's row.
    """
    spark_parts = [table_path(parts, "loan_history")] if isinstance(parts, str) else list(parts)
    out = job_folder(spark, "ingest_loan_history", out_dir)
    frames = [spark.read.schema(SCHEMAS["loan_history"]).parquet(p) for p in spark_parts]
    history = write_table(append_parts(*frames), f"{out}/history")
    per_period = history.groupBy("loan_id", "period").agg(
        F.count(F.lit(1)).alias("_copies"), F.max("period_end_lstat").alias("_status"))
    return per_period.groupBy("loan_id").agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_periods"),
        F.max("period").alias("last_period"),
        F.max_by("_status", "period").alias("last_status"))


def ingest_market_series(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the market series by series (NaN as NULL, repeats rejected) and report per series.

    Rows repeating a (series_id, trade_date) key are copies: the first is
    kept and the others go to a rejects table.
    """
    out = job_folder(spark, "ingest_market_series", out_dir)
    # One shuffle by series serves the key check, the write and the report:
    # grouping by (series_id, trade_date) is already satisfied by it.
    raw = read_table(spark, data_dir, "market_daily").repartition("series_id")
    counted = raw.groupBy("series_id", "trade_date").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.count_if(F.col("vol") == 0).alias("_zero"),
        F.count_if(F.col("vol").isNull() | F.isnan("vol")).alias("_missing_vol"),
        F.count_if(F.col("price").isNull() | F.isnan("price")).alias("_missing_price"),
        F.first("vol").alias("vol"), F.first("price").alias("price"), F.first("volume").alias("volume"))
    keyed = counted.select("series_id", "trade_date", nan_to_null("vol").alias("vol"),
                           nan_to_null("price").alias("price"), "volume",
                           (F.col("_copies") - 1).alias("_extra"),
                           F.least(F.col("_zero"), F.lit(1)).alias("_zero"),
                           F.least(F.col("_missing_vol"), F.lit(1)).alias("_missing_vol"),
                           F.least(F.col("_missing_price"), F.lit(1)).alias("_missing_price"))
    keyed = keyed.persist()
    try:
        keyed.select("series_id", "trade_date", "vol", "price", "volume") \
            .sortWithinPartitions("series_id", "trade_date") \
            .write.partitionBy("series_id").parquet(f"{out}/series")
        keyed.filter(F.col("_extra") > 0).select("series_id", "trade_date", F.col("_extra").alias("copies")) \
            .write.parquet(f"{out}/rejected")
        report = keyed.groupBy("series_id").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("_zero").cast("bigint").alias("n_placeholder"),
            F.sum("_missing_vol").cast("bigint").alias("n_missing_vol"),
            F.sum("_missing_price").cast("bigint").alias("n_missing_price"),
            F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"))
        return write_table(report, f"{out}/report")
    finally:
        keyed.unpersist()


def ingest_series_csv(spark: SparkSession, path: str, out_dir: str | None = None,
                      date_format: str = "MM/dd/yyyy") -> DataFrame:
    """Load market series from headed CSV files and report good and rejected records per series.

    Writes ``series`` (typed rows; missing numbers and NaN are NULL),
    ``rejected`` (the whole text of every other record and why it was
    rejected) and the report that is returned. Reasons, the first one counts:
    ``fields`` (too few or too many), ``date`` (none, or no such day), ``number``.
    """
    out = job_folder(spark, "ingest_series_csv", out_dir)
    text = read_series_csv(spark, path, ", ".join(f"{c} string" for c in SERIES_TYPES), record="_record", multi_line=True)
    typed = {c: F.col(c).try_cast(t) for c, t in SERIES_TYPES.items()} | {
        "trade_date": F.try_to_timestamp("trade_date", F.lit(date_format)).cast("date")}
    unreadable = F.lit(False)
    for c in ("vol", "price", "volume"):
        unreadable = unreadable | (F.col(c).isNotNull() & typed[c].isNull())
    reason = (F.when(F.col("_record").isNotNull(), "fields").when(typed["trade_date"].isNull(), "date")
              .when(unreadable, "number"))
    record = F.coalesce("_record", F.to_csv(F.struct(*SERIES_TYPES), CSV_OPTIONS | {"nullValue": ""}))
    checked = text.select(reason.alias("reason"), F.when(reason.isNotNull(), record).alias("record"),
                          *[c.alias(name) for name, c in typed.items()])
    checked = checked.withColumns({c: nan_to_null(c) for c in ("vol", "price")}).persist()
    try:
        good = F.col("reason").isNull()
        checked.where(good).drop("record", "reason").write.parquet(f"{out}/series")
        checked.where(~good).select("series_id", "record", "reason").write.parquet(f"{out}/rejected")
        return write_table(checked.groupBy("series_id").agg(
            F.count(F.lit(1)).alias("n_records"), F.count_if(good).alias("n_good"),
            *[F.count_if(F.coalesce(F.col("reason") == r, F.lit(False))).alias(f"n_{r}") for r in ("fields", "date", "number")],
            F.min(F.when(good, F.col("trade_date"))).alias("first_date"),
            F.max(F.when(good, F.col("trade_date"))).alias("last_date"),
            F.min(F.when(good, F.col("price"))).alias("min_price"),
            F.max(F.when(good, F.col("price"))).alias("max_price")), f"{out}/report")
    finally:
        checked.unpersist()
