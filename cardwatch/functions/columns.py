"""Column expressions used across the warehouse jobs.

Every helper returns a built-in Spark ``Column`` so that the expression
stays inside whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwatch.schemas import DECLINED, SUCCESS


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_success(result: str | Column = "oper_result") -> Column:
    """True for a successful operation; NULL or other results are false."""
    return F.coalesce(_c(result) == F.lit(SUCCESS), F.lit(False))


def is_declined(result: str | Column = "oper_result") -> Column:
    """True for a declined operation; NULL or other results are false."""
    return F.coalesce(_c(result) == F.lit(DECLINED), F.lit(False))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (timestamps without zone)."""
    return F.timestamp_diff("SECOND", _c(start), _c(end))


def whole_minutes(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from ``start`` to ``end``, rounded down (an int)."""
    return F.floor(seconds_between(start, end) / F.lit(60)).cast("int")


def full_name(last: str | Column, first: str | Column, middle: str | Column) -> Column:
    """Last, first and middle name joined by single spaces.

    Uses ``concat``, so a missing part makes the whole name NULL, which is
    how the report has always printed clients without a patronymic.
    """
    return F.concat(_c(last), F.lit(" "), _c(first), F.lit(" "), _c(middle))


def token_date(token: str | Column) -> Column:
    """Reads an eight-digit ``DDMMYYYY`` token as a date; NULL if it is not
    eight digits or not a real calendar date."""
    t = _c(token)
    return F.when(t.rlike("^[0-9]{8}$"), F.try_to_date(t, "ddMMyyyy"))


def at_hour(day: str | Column, hour: int) -> Column:
    """The timestamp (without zone) of ``day`` at ``hour``:00:00."""
    return F.make_timestamp_ntz(
        F.year(_c(day)), F.month(_c(day)), F.dayofmonth(_c(day)),
        F.lit(hour), F.lit(0), F.lit(0),
    )


def plain_differs(a: Column, b: Column) -> Column:
    """``a <> b`` where a NULL on either side never counts as a difference."""
    return F.coalesce(a != b, F.lit(False))


def null_safe_differs(a: Column, b: Column) -> Column:
    """``a`` differs from ``b`` with NULL equal to NULL and unequal to any value."""
    return ~a.eqNullSafe(b)
