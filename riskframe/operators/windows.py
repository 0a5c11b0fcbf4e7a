"""Window operators over ordered series, and curves over a global order.

Series operators take ``by`` (the series key) and ``order`` (unique within a
series) and offsets count rows, not calendar days. A series has one row per
trading day, so the calendar bounds it: a century is 26,000 rows, however
many series there are. One task therefore orders a whole series, and all
windows of a job share one exchange. ROC and lift, which need one order over
the whole table, use :mod:`riskframe.operators.ordering` instead of an
unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.scalar import safe_div
from riskframe.operators.ordering import ntile_of, running_totals


def series_window(by: Sequence[str], order: Sequence[str]):
    """Rows of one series in order. A series key is required: without one
    every row of the table would be ordered in a single task."""
    if not by:
        raise ValueError("series operators need a series key (by)")
    return Window.partitionBy(*by).orderBy(*order)


def trailing_return(x: str, n: int, w) -> Column:
    """Gross return x[t] / x[t-n]; NULL without a previous row or with a zero base."""
    return safe_div(F.col(x), F.lag(x, n).over(w))


def forward_return(x: str, n: int, w) -> Column:
    """Gross return x[t+n] / x[t]; the last n rows are NULL."""
    return safe_div(F.lead(x, n).over(w), F.col(x))


def difference(x: str, n: int, w) -> Column:
    """x[t] - x[t-n]."""
    return F.col(x) - F.lag(x, n).over(w)


def rolling_extrema(df: DataFrame, column: str, n: int, by: Sequence[str], order: Sequence[str],
                    prefix: str = "roll_") -> DataFrame:
    """Max, min and spread over the last ``n`` rows, current row included.

    NULL unless all ``n`` values are present.
    """
    frame = series_window(by, order).rowsBetween(1 - n, 0)
    full = F.count(column).over(frame) == n
    return df.withColumns({
        f"{prefix}max": F.when(full, F.max(column).over(frame)),
        f"{prefix}min": F.when(full, F.min(column).over(frame)),
    }).withColumn("spread", F.col(f"{prefix}max") - F.col(f"{prefix}min"))


def rescale_expr(x: Column, lo: Column, hi: Column, new_lo: float = 1.0, new_hi: float = 50.0) -> Column:
    """``new_lo + (x - lo)/(hi - lo) * (new_hi - new_lo)``, unclamped; NULL when hi = lo.

    Dividing before multiplying makes the top of the range exactly ``new_hi``.
    """
    return F.lit(new_lo) + safe_div(x - lo, hi - lo) * F.lit(new_hi - new_lo)


def rolling_rescale(df: DataFrame, column: str, n: int, by: Sequence[str], order: Sequence[str],
                    lo: float = 1.0, hi: float = 50.0, out: str = "score") -> DataFrame:
    """Rescale ``column`` from its rolling ``n``-row range onto [lo, hi] (continuous)."""
    ext = rolling_extrema(df, column, n, by, order)
    return ext.withColumn(out, rescale_expr(F.col(column), F.col("roll_min"), F.col("roll_max"), lo, hi))


def trim_warmup(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where the rolling score is undefined."""
    return df.filter(F.col(column).isNotNull())


def roc_curve(df: DataFrame, label: str, score: str, ties: str = "group",
              key: str | None = None, num_sections: int | None = None) -> DataFrame:
    """Running true- and false-positive rates by descending score.

    ``ties="group"``: one point per distinct score, tied rows entering
    together (counts per score first, so only distinct scores are ordered).
    ``ties="row"``: one point per row, ties broken by ascending ``key``.
    No origin point; the last point is (1, 1). NULL rates when a class is
    empty.
    """
    y = F.col(label).cast("long")
    if ties == "group":
        base = df.groupBy(score).agg(F.sum(y).alias("_pos"), F.sum(1 - y).alias("_neg"))
        order = [F.col(score).desc()]
        keep = [score]
    elif ties == "row":
        if key is None:
            raise ValueError("ties='row' needs a key to order tied rows")
        base = df.select(key, score, y.alias("_pos"), (1 - y).alias("_neg"))
        order = [F.col(score).desc(), F.col(key).asc()]
        keep = [key, "position", score]
    else:
        raise ValueError(f"ties must be 'group' or 'row', not {ties!r}")
    run = running_totals(base, order, sums={"_cp": F.col("_pos"), "_cn": F.col("_neg")},
                         num_sections=num_sections, totals=True)
    return run.select(*keep,
                      safe_div(F.col("_cp"), F.col("_cp_total")).alias("tpr"),
                      safe_div(F.col("_cn"), F.col("_cn_total")).alias("fpr"))


def lift_table(df: DataFrame, label: str, score: str, key: str, n: int = 10,
               num_sections: int | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Equal-count buckets by ascending (score, key): size, bad count, rate and lift.

    With ``by`` (such as a column that names the model), each group has its own buckets.
    """
    ranked = running_totals(df.select(*by, key, score, F.col(label).cast("long").alias("_y")),
                            [F.col(score).asc(), F.col(key).asc()], by=by, sums={"_cy": F.col("_y")},
                            num_sections=num_sections, totals=True)
    bucketed = ranked.withColumn("bucket", ntile_of(F.col("position"), F.col("position_total"), n))
    out = bucketed.groupBy(*by, "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_y").cast("bigint").alias("n_bad"),
        F.first("position_total").alias("_rows"), F.first("_cy_total").alias("_bad"))
    out = out.withColumn("default_rate", safe_div("n_bad", "n"))
    rate = safe_div("_bad", "_rows")
    return out.withColumn("lift", safe_div(F.col("default_rate"), rate)).drop("_rows", "_bad")
