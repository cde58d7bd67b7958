"""Time ranges over UTC ``timestamp_ntz`` columns.

The reports mix open, half-open and inclusive bounds, so a ``Period`` carries
its closedness. Predicates compare the raw UTC column with constant bounds,
which keeps them pushable into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Business time is UTC+05:30.
LOCAL_OFFSET = timedelta(hours=5, minutes=30)


def ts_lit(value: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.expr(f"TIMESTAMP_NTZ '{value}'")


def date_lit(value: date | str) -> Column:
    if isinstance(value, date):
        value = value.isoformat()
    return F.expr(f"DATE '{value}'")


def parse_ts(value: datetime | str) -> datetime:
    return value if isinstance(value, datetime) else datetime.fromisoformat(value)


@dataclass(frozen=True)
class Period:
    """A UTC range with its bounds' closedness: ``"both"``, ``"left"``, ``"right"`` or ``"neither"``.

    ``start`` or ``end`` may be None for an unbounded side.
    """

    start: datetime | None
    end: datetime | None
    closed: str = "left"

    def __post_init__(self):
        if self.closed not in ("both", "left", "right", "neither"):
            raise ValueError(f"bad closedness {self.closed!r}")
        object.__setattr__(self, "start", None if self.start is None else parse_ts(self.start))
        object.__setattr__(self, "end", None if self.end is None else parse_ts(self.end))

    def contains(self, col: Column | str) -> Column:
        c = F.col(col) if isinstance(col, str) else col
        preds = []
        if self.start is not None:
            lo = ts_lit(self.start)
            preds.append(c >= lo if self.closed in ("both", "left") else c > lo)
        if self.end is not None:
            hi = ts_lit(self.end)
            preds.append(c <= hi if self.closed in ("both", "right") else c < hi)
        if not preds:
            return c.isNotNull()
        out = preds[0]
        for p in preds[1:]:
            out = out & p
        return out


def after(instant: datetime | str) -> Period:
    """Strictly after ``instant``."""
    return Period(instant, None, "neither")


def since(instant: datetime | str) -> Period:
    """At or after ``instant``."""
    return Period(instant, None, "left")


def local_midnight_utc(day: date) -> datetime:
    """The UTC instant of local midnight at the start of ``day``."""
    return datetime(day.year, day.month, day.day) - LOCAL_OFFSET


def local_month_bounds(year: int, month: int) -> tuple[datetime, datetime]:
    """UTC instants of local midnight at the start of the month and of the next month."""
    start = local_midnight_utc(date(year, month, 1))
    ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
    return start, local_midnight_utc(date(ny, nm, 1))


def month_to_date(as_of: datetime | str, closed: str = "right") -> Period:
    """The month to date at ``as_of``: from local midnight starting the month
    to ``as_of``.

    The month is the UTC calendar month of the last instant before ``as_of``,
    so a run at 00:00 UTC on the first covers the month that just ended.
    """
    as_of = parse_ts(as_of)
    last = as_of - timedelta(microseconds=1)
    start, _ = local_month_bounds(last.year, last.month)
    return Period(start, as_of, closed)


def trailing(as_of: datetime | str, span: timedelta, closed: str = "left") -> Period:
    """``[as_of - span, as_of)`` by default: the last n minutes or hours."""
    as_of = parse_ts(as_of)
    return Period(as_of - span, as_of, closed)


def months_back(as_of: datetime | str, months: int) -> datetime:
    """``as_of`` minus whole calendar months, clamping the day to the month's end."""
    as_of = parse_ts(as_of)
    y, m = as_of.year, as_of.month - months
    while m <= 0:
        y, m = y - 1, m + 12
    import calendar

    day = min(as_of.day, calendar.monthrange(y, m)[1])
    return as_of.replace(year=y, month=m, day=day)


def local_day(as_of: datetime | str, days_back: int = 0, closed: str = "left") -> Period:
    """The local calendar day of ``as_of`` (``days_back=0``: today,
    1: yesterday) as a UTC range."""
    as_of = parse_ts(as_of)
    local = as_of + LOCAL_OFFSET - timedelta(days=days_back)
    start = local_midnight_utc(local.date())
    return Period(start, start + timedelta(days=1), closed)
