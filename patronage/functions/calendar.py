"""Calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekdays numbered Monday = 1 .. Sunday = 7.
WEEKDAY_NUMBERS = {
    "monday": 1, "tuesday": 2, "wednesday": 3, "thursday": 4,
    "friday": 5, "saturday": 6, "sunday": 7,
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_number(day: int | str) -> int:
    """Monday = 1 .. Sunday = 7, from a number or an English name."""
    if isinstance(day, str):
        return WEEKDAY_NUMBERS[day.strip().lower()]
    if not 1 <= day <= 7:
        raise ValueError(f"weekday number must be 1..7, got {day}")
    return day


def week_of_year(d: Column | str, first_weekday: int | str = 5) -> Column:
    """Week number where week 1 holds 1 January and each week starts on ``first_weekday``.

    Days before the first ``first_weekday`` of the year are week 1, as are the
    days from 1 January to the next start day.  ``weekday()`` counts Monday
    as 0, so ``weekday + 1`` is the 1-7 numbering.
    """
    n = weekday_number(first_weekday)
    d = _col(d)
    jan1 = F.trunc(d, "year")
    lead_days = F.pmod(F.weekday(jan1) + 1 - n, F.lit(7))
    return (F.call_function("div", F.dayofyear(d) - 1 + lead_days, F.lit(7)) + 1).cast("int")


def minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``: both truncated to the minute, then subtracted.

    10:00:59 to 10:01:00 crosses one boundary.  Built from the date and the
    clock fields, so it works on ``timestamp_ntz`` with no time zone.
    """
    s, e = _col(start), _col(end)
    days = F.datediff(F.to_date(e), F.to_date(s)).cast("bigint")
    clock_e = F.hour(e) * 60 + F.minute(e)
    clock_s = F.hour(s) * 60 + F.minute(s)
    return (days * 1440 + clock_e - clock_s).cast("bigint")


def month_start(d: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(d)), "month")


def weekday_name(d: Column | str, shift_days: int = 0) -> Column:
    """Full English weekday name of a date or timestamp shifted by ``shift_days`` days."""
    day = F.date_add(F.to_date(_col(d)), shift_days) if shift_days else F.to_date(_col(d))
    return F.date_format(day, "EEEE")
