"""Parameters of the scheduled runs over the bundled extracts.

The extracts end on 2025-06-30 (UTC), so scheduled runs use a fixed report
clock of 2025-07-01 00:00 UTC instead of the wall clock; operators never read
the clock themselves.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from orderlens.functions import codes
# LOCAL_OFFSET is offered here too, for the day bounds of the stock reports.
from orderlens.functions.periods import LOCAL_OFFSET, Period, local_month_bounds, month_to_date

REPORT_CLOCK = datetime(2025, 7, 1, 0, 0)
HOME_CITY = codes.HOME_CITY
MARKER = codes.PARTNER_MARKER

# Local June 2025 in UTC: 2025-05-31 18:30 to 2025-06-30 18:30.
JUNE_START, JUNE_END = local_month_bounds(2025, 6)
MAY_START, MAY_END = local_month_bounds(2025, 5)

# The month to date at the report clock, (start, clock].
MONTH_TO_DATE = month_to_date(REPORT_CLOCK, closed="right")
# The same range, half-open, as the item and stock reports bound it.
MONTH_TO_DATE_HALF_OPEN = Period(JUNE_START, REPORT_CLOCK, "left")

HISTORY_START = datetime(2022, 12, 31, 18, 30)
TIERS_AFTER = datetime(2023, 12, 31, 18, 31)
PURCHASERS_AFTER = datetime(2023, 12, 31, 18, 30)
CHURN_CUTOFF = datetime(2025, 3, 31, 18, 30)
NEW_USER_SINCE = datetime(2025, 3, 31, 18, 30)
CARE_SINCE = datetime(2024, 12, 31, 18, 30)
FIRST_ORDER_FROM = datetime(2024, 12, 31, 18, 30)
PROMOTION_IDS = (504, 510)
ALERT_CLOCK = datetime(2025, 6, 30, 12, 0)
BOUNCE_SPAN = timedelta(hours=12)
