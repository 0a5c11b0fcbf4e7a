"""Projections, row filters and recodes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.scalar import col


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove columns; names that are not present are ignored."""
    return df.drop(*names)


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove rows lacking any listed column. With nothing missing every row stays."""
    cond = F.lit(True)
    for c in cols:
        dtype = df.schema[c].dataType.typeName()
        missing = F.col(c).isNull()
        if dtype in ("double", "float"):
            missing = missing | F.isnan(c)
        cond = cond & ~missing
    return df.filter(cond)


def drop_sentinel(df: DataFrame, column: str, value=0) -> DataFrame:
    """Remove placeholder rows (``column == value``); NULL and NaN rows stay."""
    return df.filter(~F.col(column).eqNullSafe(F.lit(value)))


def filter_status(df: DataFrame, column: str, values: Sequence[str], keep: bool = True) -> DataFrame:
    """Keep (or exclude) a set of categories. Exclusion keeps NULLs."""
    hit = F.col(column).isin(list(values))
    if keep:
        return df.filter(hit)
    return df.filter(~F.coalesce(hit, F.lit(False)))


def filter_range(df: DataFrame, column: str | Column, lo=None, hi=None) -> DataFrame:
    """Inclusive bounds; NULL and NaN fail."""
    c = col(column)
    cond = c.isNotNull() & ~F.isnan(c)
    if lo is not None:
        cond = cond & (c >= lo)
    if hi is not None:
        cond = cond & (c <= hi)
    return df.filter(cond)


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill NULLs (and NaN in doubles) with a constant per column."""
    return df.withColumns({
        c: F.coalesce(F.when(~F.isnan(c), F.col(c)) if df.schema[c].dataType.typeName() == "double"
                      else F.col(c), F.lit(v))
        for c, v in values.items()
    })


def recode(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Merge or rename categories; values not in ``mapping`` pass through."""
    expr = F.col(column)
    out = None
    for old, new in mapping.items():
        out = (F.when(expr == old, F.lit(new)) if out is None
               else out.when(expr == old, F.lit(new)))
    if out is None:
        return df
    return df.withColumn(column, out.otherwise(expr))


def select_signals(df: DataFrame, score: str, level: float = 50.0) -> DataFrame:
    """Keep rows whose rescaled score reaches ``level`` (the top of its range)."""
    return df.filter(F.col(score) >= level)
