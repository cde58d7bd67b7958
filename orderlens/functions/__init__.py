"""Scalar building blocks: periods, code tables, labels, money and time."""

from orderlens.functions import codes
from orderlens.functions.labels import (
    channel_label,
    decode,
    matches,
    new_user_scheme,
    order_scheme,
    status_label,
    summary_outcome,
    summary_scheme,
)
from orderlens.functions.money import MONEY, to_major_units
from orderlens.functions.periods import (
    LOCAL_OFFSET,
    Period,
    after,
    local_day,
    month_to_date,
    months_back,
    since,
    trailing,
    ts_lit,
)
from orderlens.functions.timefn import date_parts, local_date, month_start, slot_bounds, to_local_time

__all__ = [
    "codes", "channel_label", "decode", "matches", "new_user_scheme", "order_scheme", "status_label", "summary_outcome",
    "summary_scheme", "MONEY", "to_major_units", "LOCAL_OFFSET", "Period", "after", "local_day", "month_to_date", "months_back", "since",
    "trailing", "ts_lit", "date_parts", "local_date", "month_start", "slot_bounds", "to_local_time",
]
