"""Joins: latest record per key, derived columns, known-bad exclusions.

No join here forces a strategy. Catalyst and adaptive execution broadcast a
side once its measured size is under the broadcast threshold, and otherwise
shuffle both sides on the key; skewed keys are split by adaptive skew-join
handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str] | str, order: Sequence[str] | str,
                   cols: Sequence[str] | None = None) -> DataFrame:
    """The whole last row of each key by ``order`` (largest wins).

    One aggregation with map-side partial ``max_by``: a hot key is reduced
    before the shuffle, never gathered into one task.
    """
    key = [key] if isinstance(key, str) else list(key)
    order = [order] if isinstance(order, str) else list(order)
    cols = [c for c in (cols or df.columns) if c not in key]
    last = F.max_by(F.struct(*cols), F.struct(*order)).alias("_last")
    return df.groupBy(*key).agg(last).select(*key, *[F.col("_last")[c].alias(c) for c in cols])


def attach_latest(rows: DataFrame, history: DataFrame, key: str, order: str,
                  suffix: str = "_last", cols: Sequence[str] | None = None) -> DataFrame:
    """Left-join each row to its key's last history record; those columns get ``suffix``."""
    latest = latest_per_key(history, key, order, cols)
    renamed = latest.select(key, *[F.col(c).alias(c + suffix) for c in latest.columns if c != key])
    return rows.join(renamed, key, "left")


def exclude_keys(df: DataFrame, bad_keys: DataFrame, key: str = "loan_id") -> DataFrame:
    """Remove rows whose key is listed in ``bad_keys``; unknown listed keys change nothing."""
    return df.join(bad_keys.select(key).filter(F.col(key).isNotNull()), key, "left_anti")
