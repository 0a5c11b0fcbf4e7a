"""Feature engineering: ratios, bins, indicators, profit and rescaling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.scalar import safe_div, to_double

# Labels of the three equal-width credit-history ranges, oldest first.
VINTAGE_LABELS = ("Early", "Middle", "Recent")


def with_doubles(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cast columns to double; unreadable values and NaN become NULL."""
    return df.withColumns({c: to_double(c) for c in cols})


def credit_ratios(df: DataFrame) -> DataFrame:
    """Amount to instalment, squared rate and satisfactory shares of open and all accounts."""
    return df.withColumns({
        "loan_inst_ratio": safe_div("loan_amnt", "installment"),
        "int_rate_sq": F.col("int_rate") * F.col("int_rate"),
        "curr_acc_status": safe_div("num_sats", "open_acc"),
        "hist_acc_status": safe_div("num_accts_ever_120_pd", "total_acc"),
    })


def equal_width_bin(x: Column, lo: Column, hi: Column, n: int, closed: str = "left") -> Column:
    """Bin 1..n of ``x`` in ``n`` equal widths of [lo, hi].

    ``closed="left"``: bins are [a, b) and the maximum goes in the last bin.
    ``closed="right"``: bins are (a, b] and the minimum goes in the first.
    A constant range puts every value in bin 1. NULL stays NULL. Dates are
    binned on their day numbers, in exact integer arithmetic.
    """
    width = hi - lo
    scaled = (x - lo) * n
    if closed == "left":
        b = F.floor(F.try_divide(scaled, width)) + 1
    elif closed == "right":
        b = F.ceil(F.try_divide(scaled, width))
    else:
        raise ValueError("closed must be 'left' or 'right'")
    b = F.least(F.greatest(b, F.lit(1)), F.lit(n))
    return F.when(x.isNull(), F.lit(None)).when(width == 0, F.lit(1)).otherwise(b).cast("int")


def equal_width_bins(df: DataFrame, column: str, labels: Sequence[str] = VINTAGE_LABELS,
                     closed: str = "left", out: str | None = None,
                     edges: tuple | None = None) -> tuple[DataFrame, tuple]:
    """Cut ``column`` into len(labels) equal-width ranges of its observed range.

    Returns the binned DataFrame and the ``(lo, hi)`` edges used, so that
    later data is cut at the same edges. Dates are binned by day number.
    """
    is_date = df.schema[column].dataType.typeName() == "date"
    value = F.unix_date(column) if is_date else F.col(column)
    if edges is None:
        row = df.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
        edges = (row["lo"], row["hi"])
    lo, hi = edges
    if lo is None:
        return df.withColumn(out or column, F.lit(None).cast("string")), edges
    b = equal_width_bin(value, F.lit(lo), F.lit(hi), len(labels), closed)
    label = None
    for i, name in enumerate(labels, start=1):
        label = F.when(b == i, F.lit(name)) if label is None else label.when(b == i, F.lit(name))
    return df.withColumn(out or column, label), edges


def combine_indicators(df: DataFrame, cols: Sequence[str], out: str) -> DataFrame:
    """Add mutually exclusive 0/1 indicators into one."""
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in cols[1:]), F.coalesce(F.col(cols[0]), F.lit(0)))
    return df.withColumn(out, total)


def loan_profit(df: DataFrame, pred: str | None = None, amount: str = "loan_amnt",
                rate: str = "int_rate") -> DataFrame:
    """One period of simple interest with no recoveries.

    gain = amount * rate * good, loss = -amount * bad, profit = gain + loss;
    with ``pred``, ``screened_profit`` = profit * |1 - pred|.
    """
    out = df.withColumns({
        "gain": F.col(amount) * F.col(rate) * F.col("good"),
        "loss": F.lit(0.0) - F.col(amount) * F.col("bad"),
    }).withColumn("profit", F.col("gain") + F.col("loss"))
    if pred is not None:
        out = out.withColumn("screened_profit", F.col("profit") * F.abs(1 - F.col(pred)))
    return out


def rescale(df: DataFrame, column: str, lo: float = 1.0, hi: float = 50.0,
            source: tuple[float, float] | None = None, by: Sequence[str] = (),
            out: str | None = None) -> DataFrame:
    """Linear map of a whole column onto [lo, hi], unclamped.

    The source range defaults to the observed one (per ``by`` group,
    NULL and NaN skipped), computed with a window on the group so no join
    is needed, or with one aggregate when there are no groups; NULL when
    the range is empty or constant.
    """
    from riskframe.operators.windows import rescale_expr

    x = F.when(~F.isnan(column), F.col(column))
    if source is None and not by:
        # One range for the whole column: a one-row aggregate, not a window
        # over every row in a single partition.
        row = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
        source = (row["lo"], row["hi"])
    if source is not None:
        s_lo, s_hi = F.lit(source[0]).cast("double"), F.lit(source[1]).cast("double")
    else:
        w = Window.partitionBy(*by)
        s_lo, s_hi = F.min(x).over(w), F.max(x).over(w)
    return df.withColumn(out or column, rescale_expr(x, s_lo, s_hi, lo, hi))


def fit_levels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sorted level table: one row per column and distinct non-NULL value.

    ``level_index`` counts a column's levels from 0 in ascending code-point
    order (Spark compares strings by their UTF-8 bytes, which is code-point
    order). The distinct step combines on the map side; the window numbers
    only the distinct levels.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in cols
    ])).alias("p")).select("p.column_name", "p.level")
    distinct = long.filter(F.col("level").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("level")
    return distinct.withColumn("level_index", (F.row_number().over(w) - 1).cast("int"))


def collect_levels(level_table: DataFrame) -> dict[str, list[str]]:
    """Level lists by column, sorted by index: model metadata, bounded by the level count."""
    out: dict[str, list[str]] = {}
    for r in level_table.orderBy("column_name", "level_index").collect():
        out.setdefault(r["column_name"], []).append(r["level"])
    return out


def one_hot_exprs(levels: Mapping[str, Sequence[str]], drop_first: bool = False,
                  source: Mapping[str, Column] | None = None) -> dict[str, Column]:
    """``<col>_<level>`` 0/1 expressions for every level (NULL gives 0s)."""
    exprs: dict[str, Column] = {}
    for c, lv in levels.items():
        src = (source or {}).get(c, F.col(c).cast("string"))
        for level in (lv[1:] if drop_first else lv):
            exprs[f"{c}_{level}"] = src.eqNullSafe(F.lit(level)).cast("int")
    return exprs


def one_hot(df: DataFrame, cols: Sequence[str], levels: Mapping[str, Sequence[str]] | None = None,
            drop_first: bool = False) -> DataFrame:
    """One indicator column per level of each column, in one projection.

    Levels are learned from ``df`` when not given (see ``fit_levels``).
    An unknown column is rejected.
    """
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    if levels is None:
        levels = collect_levels(fit_levels(df, cols))
    levels = {c: list(levels.get(c, [])) for c in cols}
    return df.withColumns(one_hot_exprs(levels, drop_first))


def long_dummies(df: DataFrame, key: str, levels: Mapping[str, Sequence[str]],
                 source: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per key and level: ``term`` = column_level, ``value`` 0/1."""
    exprs = one_hot_exprs(levels, source=source)
    pairs = F.array(*[F.struct(F.lit(t).alias("term"), e.alias("value")) for t, e in exprs.items()])
    return df.select(key, F.explode(pairs).alias("p")).select(key, "p.term", "p.value")


def with_year(df: DataFrame, column: str, fmt: str | None = None, out: str = "year") -> DataFrame:
    """Calendar year of a date column, or of date text in ``fmt`` (unreadable text gives NULL)."""
    from riskframe.functions.scalar import year_of

    return df.withColumn(out, year_of(column, fmt))
