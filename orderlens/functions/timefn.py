"""Time helpers: business-local time, delivery slots and date parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_local_time(col: Column | str) -> Column:
    """UTC ``timestamp_ntz`` to business time (UTC+05:30), still ``timestamp_ntz``."""
    return _col(col) + F.expr("INTERVAL '05:30' HOUR TO MINUTE")


def local_date(col: Column | str) -> Column:
    """Business-local calendar date of a UTC instant."""
    return F.to_date(to_local_time(col))


def month_start(col: Column | str) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_col(col)), "month")


def date_parts(col: Column | str) -> dict[str, Column]:
    """Day of month, month number, year and three-letter English month name."""
    c = _col(col)
    return {
        "day": F.dayofmonth(c),
        "month": F.month(c),
        "year": F.year(c),
        "month_name": F.date_format(c, "MMM"),
    }


# A time of day written H or H:MM, with hour 0 to 24 and minutes 0 to 59.
_TIME_OF_DAY = r"^([0-9]{1,2})(:([0-9]{2}))?$"


def _part_minutes(text: Column) -> Column:
    """Minutes after midnight of one side of a slot, or NULL when malformed."""
    t = F.trim(text)
    hour = F.regexp_extract(t, _TIME_OF_DAY, 1)
    minute = F.regexp_extract(t, _TIME_OF_DAY, 3)
    ok = t.rlike(_TIME_OF_DAY)
    h = F.when(ok, hour.cast("int"))
    m = F.when(ok, F.when(minute == "", F.lit(0)).otherwise(minute.cast("int")))
    valid = ok & (h <= 24) & (m <= 59)
    return F.when(valid, h * 60 + m)


def slot_bounds(slot_date: Column | str, slot_text: Column | str) -> tuple[Column, Column]:
    """Start and end of a delivery slot as local ``timestamp_ntz``.

    The text is split at its first ``-`` and both sides are trimmed; each
    must be ``H`` or ``H:MM`` (hour 24 means the next midnight). Bad or
    missing text, or a missing date, gives NULL for both bounds.
    """
    text = _col(slot_text)
    dash = F.instr(text, "-")
    left = F.when(dash > 0, F.substring_index(text, "-", 1))
    right = F.when(dash > 0, text.substr(dash + 1, F.lit(1 << 30)))
    lo, hi = _part_minutes(left), _part_minutes(right)
    both = lo.isNotNull() & hi.isNotNull()
    base = F.to_timestamp_ntz(F.date_format(_col(slot_date), "yyyy-MM-dd"))
    start = F.when(both, F.timestamp_add("MINUTE", lo, base))
    end = F.when(both, F.timestamp_add("MINUTE", hi, base))
    return start, end
