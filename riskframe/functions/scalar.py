"""Scalar column expressions: guarded arithmetic, parsing and flags."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

FLAG = "Flag"
NO_FLAG = "No_Flag"

# A plain decimal number: optional sign, digits with an optional fraction.
_DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL so that every missing double is a NULL."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def safe_div(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as a double; NULL for a NULL operand or a zero denominator."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def parse_percent(c: ColumnOrName) -> Column:
    """Percent text to a number, not divided by 100.

    Every leading and trailing '%' or blank is removed in any mix
    (' 52.3%' and '52.3% ' both give 52.3). Text that is not then a plain
    decimal number (empty, 'n/a', anything else) gives NULL, never an error.
    """
    stripped = F.btrim(col(c), F.lit("% "))
    return F.when(stripped.rlike(_DECIMAL_TEXT), stripped.try_cast("double"))


def to_double(c: ColumnOrName) -> Column:
    """Cast to double without failing; unreadable values and NaN become NULL."""
    return nan_to_null(col(c).try_cast("double"))


def category_flag(c: ColumnOrName, value: str) -> Column:
    """'Flag' for one level, 'No_Flag' for any other; NULL stays NULL."""
    c = col(c)
    return F.when(c == value, F.lit(FLAG)).when(c != value, F.lit(NO_FLAG))


def threshold_flag(c: ColumnOrName, above: float) -> Column:
    """'Flag' when the value exceeds ``above``; 'No_Flag' otherwise, NULL included."""
    return F.when(col(c) > above, F.lit(FLAG)).otherwise(F.lit(NO_FLAG))


def presence_flag(c: ColumnOrName) -> Column:
    """Whether an optional field (such as a joint-application value) is filled in."""
    return col(c).isNotNull()


def indicator(c: ColumnOrName, value) -> Column:
    """1 when the column equals ``value``, else 0; NULL gives 0 (dummy coding)."""
    return col(c).eqNullSafe(F.lit(value)).cast("int")


def by_level(c: ColumnOrName, values: Mapping[str, float | None], otherwise: float | None = None) -> Column:
    """A number for each level of a category, ``otherwise`` for a level without one; NULL stays NULL."""
    c = col(c)
    found = F.when(c.isNotNull(), F.lit(otherwise).cast("double"))
    for level, value in values.items():
        if level is not None:
            found = F.when(c == level, F.lit(value).cast("double")).otherwise(found)
    return found


def year_of(c: ColumnOrName, fmt: str | None = None) -> Column:
    """Calendar year of a date, or of date text in ``fmt``; unreadable text gives NULL."""
    c = col(c)
    if fmt is None:
        return F.year(c)
    return F.year(F.try_to_date(c, F.lit(fmt)))
