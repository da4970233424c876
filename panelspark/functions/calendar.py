"""Business-day calendar as column expressions: Monday to Friday, no holidays.

Dates map to a business-day index with closed-form integer arithmetic, so shifting by n business
days is two expressions inside whole-stage codegen (no calendar table, no join, no UDF).

Day numbers count from 1970-01-01 (a Thursday); ``m = day + 3`` makes ``pmod(m, 7)`` equal 0 on
Monday and 6 on Sunday. A weekday's index is ``5 * floor(m / 7) + pmod(m, 7)``. A weekend day takes
the index of the next Monday (``roll="forward"``) or of the previous Friday (``roll="backward"``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def business_index(d: Column | str, roll: str = "forward") -> Column:
    """Business-day index of a date; weekends roll to the next Monday or the previous Friday."""
    cap = 5 if roll == "forward" else 4
    m = F.unix_date(_col(d)) + F.lit(3)
    return F.floor(m / 7).cast("long") * 5 + F.least(F.pmod(m, F.lit(7)), F.lit(cap)).cast("long")


def date_of_business_index(k: Column) -> Column:
    """Inverse of :func:`business_index` for weekday dates."""
    day = F.floor(k / 5).cast("long") * 7 + F.pmod(k, F.lit(5)) - 3
    return F.date_from_unix_date(day.cast("int"))


def add_business_days(d: Column | str, n: int | Column) -> Column:
    """Shift a date by ``n`` business days.

    A weekend start first rolls forward for ``n <= 0`` (so Saturday minus two is Thursday) and
    backward for ``n > 0`` (so Saturday plus one is Monday). ``n = 0`` gives the next business day.
    """
    if isinstance(n, int):
        roll = "forward" if n <= 0 else "backward"
        return date_of_business_index(business_index(d, roll) + F.lit(n))
    forward = date_of_business_index(business_index(d, "forward") + n)
    backward = date_of_business_index(business_index(d, "backward") + n)
    return F.when(n <= 0, forward).otherwise(backward)


def next_business_day(d: Column | str) -> Column:
    """The date itself on a weekday, else the following Monday."""
    return date_of_business_index(business_index(d, "forward"))


def iso_weekday(d: Column | str) -> Column:
    """ISO weekday: 1 Monday to 7 Sunday."""
    return (F.pmod(F.unix_date(_col(d)) + F.lit(3), F.lit(7)) + 1).cast("int")


def is_weekday(d: Column | str) -> Column:
    return iso_weekday(d) <= 5
