"""Global order without a single-task window.

A window with no partition (or partitioned by a hot key) sends every row of
the group to one task. The operators here instead range-partition the rows
on (group, order) into *sections* of similar size, total each section,
prefix-sum the section totals (a table with one row per section and group),
and finish each section on its own. Positions follow from the rows' places in
their sorted section; only running sums need a window. A group that holds a third
of all rows is then spread over many sections and tasks.

Range boundaries are sampled, so the sectioned rows are checkpointed once
and both passes read the same sections.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import cut_lineage

SECTION = "_section"
PLACE = "_place"


def _names(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def range_sections(
    df: DataFrame,
    order: Sequence[str | Column],
    by: Sequence[str] = (),
    num_sections: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Range-partition on (by, order) and tag each row with its section and its place there.

    Without ``num_sections`` the shuffle uses the session's partition count
    and adaptive execution merges neighbouring small ranges, so section
    sizes follow the data volume; merged sections stay contiguous and in
    order. With ``distinct`` (and named columns in ``order``), rows that repeat
    a (by, order) key are dropped; they share a section, so no further shuffle
    is needed.
    """
    keys = [*_names(by), *_names(order)]
    ranged = df.repartitionByRange(num_sections, *keys) if num_sections else df.repartitionByRange(*keys)
    if distinct:
        ranged = ranged.dropDuplicates([*by, *order])
    return cut_lineage(ranged.sortWithinPartitions(*keys).withColumns(
        {SECTION: F.spark_partition_id(), PLACE: F.monotonically_increasing_id()}))


def running_totals(
    df: DataFrame,
    order: Sequence[str | Column],
    by: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    position: str = "position",
    num_sections: int | None = None,
    totals: bool = False,
    distinct: bool = False,
) -> DataFrame:
    """Add a 1-based position and running sums in ``order`` within each ``by`` group.

    ``order`` must be unique within a group (add a key as the last column) so
    the result does not depend on partitioning. ``sums`` maps an output name
    to a numeric column; each output is the sum over the rows up to and
    including the current one. ``totals=True`` also adds the group's row
    count (``<position>_total``) and each sum's group total
    (``<name>_total``), taken from the section totals without another pass
    over the rows. ``distinct`` first drops rows that repeat a (by, order) key.
    """
    sums = dict(sums or {})
    values = {f"_v{i}": c for i, c in enumerate(sums.values())}
    base = df.withColumns(values) if values else df
    ranged = range_sections(base, order, by, num_sections, distinct)

    section_totals = ranged.groupBy(SECTION, *by).agg(
        F.count(F.lit(1)).alias("_n"), F.min(PLACE).alias("_first"),
        *[F.sum(v).alias(f"_t{v}") for v in values],
    )
    before = Window.partitionBy(*by).orderBy(SECTION).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    grand = []
    if totals:
        grand = [F.sum("_n").over(whole).alias(f"{position}_total"),
                 *[F.sum(f"_t{v}").over(whole).alias(f"{name}_total") for name, v in zip(sums, values)]]
    offsets = section_totals.select(
        SECTION,
        *by,
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_off_n"),
        *[F.coalesce(F.sum(f"_t{v}").over(before), F.lit(0)).alias(f"_off{v}")
          for v in values],
        *grand,
    )
    if not by:
        # One row per section: bounded by the section count, not the data.
        offsets = F.broadcast(offsets)
    joined = ranged.join(offsets, [SECTION, *by], "inner")

    within = Window.partitionBy(SECTION, *by).orderBy(*_names(order))
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.withColumn(position, F.col("_off_n") + F.col(PLACE))
    for (name, _), v in zip(sums.items(), values):
        out = out.withColumn(name, F.col(f"_off{v}") + F.sum(v).over(upto))
    drop = [SECTION, PLACE, "_off_n", *values, *[f"_off{v}" for v in values]]
    return out.drop(*drop)


def with_previous(
    df: DataFrame,
    order: Sequence[str],
    by: Sequence[str],
    cols: Sequence[str],
    num_sections: int | None = None,
    prefix: str = "prev_",
    distinct: bool = False,
) -> DataFrame:
    """Add ``prev_<c>``: the value of ``c`` on the previous row of the group.

    ``order`` is ascending column names, unique within a group. The first row
    of each section takes its predecessor from the last row of the same group
    in the section before, so hot groups never gather in one task.
    ``distinct`` first drops rows that repeat a (by, order) key.
    """
    ranged = range_sections(df, order, by, num_sections, distinct)
    within = Window.partitionBy(SECTION, *by).orderBy(*order)
    tagged = ranged.withColumn("_rn", F.row_number().over(within)).withColumns(
        {f"{prefix}{c}": F.lag(c).over(within) for c in cols})

    last = ranged.groupBy(SECTION, *by).agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("_last"))
    carry = last.select(
        SECTION, *by,
        F.lag("_last").over(Window.partitionBy(*by).orderBy(SECTION)).alias("_carry"))

    joined = tagged.join(carry, [SECTION, *by], "left")
    out = joined.withColumns({
        f"{prefix}{c}": F.when(F.col("_rn") == 1, F.col("_carry")[c])
        .otherwise(F.col(f"{prefix}{c}"))
        for c in cols
    })
    return out.drop(SECTION, PLACE, "_rn", "_carry")


def ntile_of(position: Column, total: Column, buckets: int) -> Column:
    """Bucket 1..buckets of a 1-based position among ``total`` ordered rows.

    Sizes differ by at most one, the larger buckets first (``ntile``
    semantics), computed from the position so no window is needed.
    """
    q = F.floor(total / buckets)
    r = total - q * buckets
    big = r * (q + 1)
    first = F.ceil(position / (q + 1))
    rest = r + F.ceil(F.try_divide(position - big, q))
    return F.when(position <= big, first).otherwise(rest).cast("int")


def rank_by_score(df: DataFrame, score: str, key: str, out: str = "rank",
                  num_sections: int | None = None) -> DataFrame:
    """Rank 1..n by descending score, ties by ascending key, over the whole table."""
    ranked = running_totals(df, [F.col(score).desc(), F.col(key).asc()], position=out,
                            num_sections=num_sections)
    return ranked.withColumn(out, F.col(out).cast("bigint"))


def preview(df: DataFrame, order: Sequence[str | Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-n, computed with per-partition top-n first)."""
    return df.orderBy(*_names(order)).limit(n)
