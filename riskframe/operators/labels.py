"""Loan status vocabularies and the two labelling policies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The seven loan statuses of the tape and the history, compared exactly.
LOAN_STATUSES = (
    "Current",
    "Fully Paid",
    "Charged Off",
    "Default",
    "In Grace Period",
    "Late (16-30 days)",
    "Late (31-120 days)",
)
CHARGED_OFF = "Charged Off"
# Delinquency policy: bad and good statuses.
DELINQUENT_BAD = ("Charged Off", "Default", "Late (16-30 days)", "Late (31-120 days)")
DELINQUENT_GOOD = ("Current", "Fully Paid", "In Grace Period")
# Charged-off policy: statuses removed before labelling, and the good ones.
CHARGED_OFF_DROPPED = ("Late (16-30 days)", "Late (31-120 days)", "In Grace Period", "Default")
CHARGED_OFF_GOOD = ("Current", "Fully Paid")
# Delinquent states whose roll rates into charge-off are measured.
DELINQUENT_STATES = ("In Grace Period", "Late (16-30 days)", "Late (31-120 days)")


def is_known_status(status: str | Column) -> Column:
    c = F.col(status) if isinstance(status, str) else status
    return F.coalesce(c.isin(list(LOAN_STATUSES)), F.lit(False))


def delinquent_label(status: str | Column) -> Column:
    """1 for charged off, default and late; 0 for current, paid, grace; else NULL."""
    c = F.col(status) if isinstance(status, str) else status
    return (F.when(c.isin(list(DELINQUENT_BAD)), F.lit(1))
            .when(c.isin(list(DELINQUENT_GOOD)), F.lit(0))
            .cast("int"))


def label_loans(df: DataFrame, policy: str = "delinquent", status: str = "loan_status") -> DataFrame:
    """Label loans bad or good.

    ``policy="delinquent"`` keeps every row and adds ``bad`` (NULL for a
    NULL or unknown status). ``policy="charged_off"`` drops late, grace and
    default rows, then adds ``bad`` (Charged Off) and ``good`` (Current or
    Fully Paid); a NULL or unknown status stays with both 0.
    """
    c = F.col(status)
    if policy == "delinquent":
        return df.withColumn("bad", delinquent_label(c))
    if policy == "charged_off":
        kept = df.filter(~F.coalesce(c.isin(list(CHARGED_OFF_DROPPED)), F.lit(False)))
        return kept.withColumns({
            "good": F.coalesce(c.isin(list(CHARGED_OFF_GOOD)), F.lit(False)).cast("int"),
            "bad": F.coalesce(c == CHARGED_OFF, F.lit(False)).cast("int"),
        })
    raise ValueError(f"unknown labelling policy {policy!r}")
