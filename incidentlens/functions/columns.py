"""Column expressions shared by the studies.

Every function returns a ``Column`` built from Spark's own expressions, so the
work stays inside whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGRAL_TYPES = {"tinyint", "smallint", "int", "bigint", "byte", "short", "integer", "long"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: str | Column, dtype: str = "bigint") -> Column:
    """Parse a count: round to two decimals, then truncate toward zero.

    ``3.0`` gives 3, ``2.5`` gives 2 and ``2.999`` gives 3.  Blank, ``NaN`` and
    unparseable values give NULL instead of failing the job.
    """
    return _col(c).try_cast("decimal(20,2)").try_cast(dtype)


def decade_bucket(year: str | Column) -> Column:
    """First year of the calendar decade: 1970-1979 gives 1970."""
    y = _col(year)
    return (y - F.pmod(y, F.lit(10))).cast("int")


def sum_or_zero(c: str | Column) -> Column:
    """A sum where no value (or only NULLs) counts as 0."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast("bigint")


def count_where(condition: Column) -> Column:
    """Number of rows for which ``condition`` is true (NULL is not true)."""
    return F.count(F.when(condition, F.lit(1)))


def victim_measures(killed: str = "killed", wounded: str = "wounded") -> list[Column]:
    """``killed``, ``wounded`` and ``victims`` aggregates, NULL counting as 0."""
    k = sum_or_zero(killed)
    w = sum_or_zero(wounded)
    return [k.alias("killed"), w.alias("wounded"), (k + w).alias("victims")]


def cell_edge(degrees: str | Column, size: float) -> Column:
    """Southern or western edge of the cell of ``size`` degrees."""
    # Adding zero turns -0.0 into 0.0.
    return F.floor(_col(degrees) / size) * F.lit(float(size)) + F.lit(0.0)


def month_length(year: str | Column, month: str | Column) -> Column:
    """Days in the given month of the given year (29 for February of a leap year)."""
    y, m = _col(year), _col(month)
    return F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))


def event_date(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """The event's calendar date, an unknown month (0) read as January and an
    unknown day (0) as the 1st; NULL when that is no valid date."""
    y, m, d = _col(year), _col(month), _col(day)
    m1 = F.when(m == 0, F.lit(1)).otherwise(m)
    d1 = F.when(d == 0, F.lit(1)).otherwise(d)
    # Years outside 1..9999 are no calendar dates (and would make make_date fail).
    year_ok = y.between(1, 9999)
    valid = (
        year_ok & m1.between(1, 12) & (d1 >= 1)
        & (d1 <= month_length(F.when(year_ok, y), F.when(m1.between(1, 12), m1)))
    )
    return F.when(valid, F.make_date(y, m1, d1))
