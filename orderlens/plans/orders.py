"""Order and fulfilment reports.

All of them start from the status log reduced to one row per order (see
``orderlens.operators.logs``) and join the order headers on ``order_id``;
buyer attributes are reduced to one row per user before they are joined.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import codes
from orderlens.functions.labels import new_user_scheme, order_scheme, status_label, summary_outcome, summary_scheme
from orderlens.functions.money import MONEY, to_major_units
from orderlens.functions.periods import Period, after, months_back, parse_ts, ts_lit
from orderlens.functions.timefn import local_date, month_start, slot_bounds, to_local_time
from orderlens.operators.keyed import greatest_phone
from orderlens.operators.logs import confirmations, confirmed_with_outcomes, milestones
from orderlens.operators.sequence import first_per_key, sequence_number
from orderlens.plans import defaults as D
from orderlens.sources.tables import Tables

# ---------------------------------------------------------------------------
# Channel summary


def channel_summary(
    t: Tables, period: Period, city: int = D.HOME_CITY, marker: str = D.MARKER
) -> DataFrame:
    """Per sales channel: value and count of delivered, cancelled, returned
    (rto) and in-progress orders confirmed in ``period``, with totals and shares.

    Orders: header state at least 3, in ``city``, buyer present in ``users``,
    and a confirmation in the period; each order counts once, under the
    largest channel of its confirmations in the period. Values drop the paise
    (integer division of the paise by 100). Shares are fractions of the
    order count; the parts always add up to the totals.
    """
    conf = confirmations(t.order_status_logs, period).select("order_id", "channel")
    hdr = t.order_headers.where((F.col("state") >= 3) & (F.col("city_id") == city)).select(
        F.col("id").alias("order_id"), "user_id", "state", "order_total_paise", "delivery_remarks"
    )
    buyers = t.users.select(F.col("id").alias("user_id"), "is_partner")
    orders = hdr.join(conf, "order_id").join(buyers, "user_id")
    labelled = orders.select(
        summary_scheme("channel", "delivery_remarks", "is_partner", marker).alias("channel_name"),
        summary_outcome("state").alias("outcome"),
        to_major_units("order_total_paise", truncate=True).alias("value"),
    )
    return _outcome_totals(labelled, ["channel_name"]).select(
        "channel_name",
        "delivered_value", "delivered_count",
        "cancelled_value", "cancelled_count",
        "rto_value", "rto_count",
        "in_progress_value", "in_progress_count",
        "order_value", "order_count",
        "delivered_share", "cancelled_share", "in_progress_share",
    )


def _outcome_totals(labelled: DataFrame, keys: list[str]) -> DataFrame:
    zero = F.lit(0).cast(MONEY)
    aggs = []
    for outcome in ("delivered", "cancelled", "rto", "in_progress"):
        hit = F.col("outcome") == outcome
        aggs.append(F.coalesce(F.sum(F.when(hit, F.col("value"))), zero).cast(MONEY).alias(f"{outcome}_value"))
        aggs.append(F.count(F.when(hit, F.lit(1))).alias(f"{outcome}_count"))
    aggs.append(F.coalesce(F.sum("value"), zero).cast(MONEY).alias("order_value"))
    aggs.append(F.count(F.lit(1)).alias("order_count"))
    out = labelled.groupBy(*keys).agg(*aggs)
    n = F.col("order_count").cast("double")
    return out.select(
        "*",
        (F.col("delivered_count") / n).alias("delivered_share"),
        (F.col("cancelled_count") / n).alias("cancelled_share"),
        (F.col("in_progress_count") / n).alias("in_progress_share"),
    )


CHANNEL_SUMMARY_PERIOD = Period(D.JUNE_START, D.JUNE_END, "both")


def channel_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Channel summary of the home city for local June 2025, both ends included."""
    return channel_summary(Tables.at(spark, root), CHANNEL_SUMMARY_PERIOD)


# Oracle: the channel summary in plain SQL over the extracts.
CHANNEL_SUMMARY_SQL = """
WITH conf AS (
  SELECT order_id, max(channel) AS channel
  FROM order_status_logs
  WHERE to_state = 3
    AND state_changed_on >= TIMESTAMP '2025-05-31 18:30:00'
    AND state_changed_on <= TIMESTAMP '2025-06-30 18:30:00'
  GROUP BY order_id
), o AS (
  SELECT
    CASE
      WHEN c.channel = 0 AND lower(h.delivery_remarks) LIKE '%assist%' THEN 'Partner CC'
      WHEN c.channel = 0 THEN 'Call Center'
      WHEN c.channel = 4 THEN 'Website'
      WHEN c.channel = 1 AND coalesce(u.is_partner, false) THEN 'Partner App'
      WHEN c.channel = 1 THEN 'Mobile'
      ELSE 'Other'
    END AS channel_name,
    CASE h.state WHEN 6 THEN 'delivered' WHEN 7 THEN 'cancelled' WHEN 14 THEN 'rto' ELSE 'in_progress' END AS outcome,
    CAST(CAST(h.order_total_paise - h.order_total_paise % 100 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS value
  FROM order_headers h
  JOIN conf c ON c.order_id = h.id
  JOIN users u ON u.id = h.user_id
  WHERE h.state >= 3 AND h.city_id = 13
)
SELECT channel_name,
  coalesce(sum(value) FILTER (WHERE outcome = 'delivered'), 0) AS delivered_value,
  count(*) FILTER (WHERE outcome = 'delivered') AS delivered_count,
  coalesce(sum(value) FILTER (WHERE outcome = 'cancelled'), 0) AS cancelled_value,
  count(*) FILTER (WHERE outcome = 'cancelled') AS cancelled_count,
  coalesce(sum(value) FILTER (WHERE outcome = 'rto'), 0) AS rto_value,
  count(*) FILTER (WHERE outcome = 'rto') AS rto_count,
  coalesce(sum(value) FILTER (WHERE outcome = 'in_progress'), 0) AS in_progress_value,
  count(*) FILTER (WHERE outcome = 'in_progress') AS in_progress_count,
  coalesce(sum(value), 0) AS order_value,
  count(*) AS order_count,
  count(*) FILTER (WHERE outcome = 'delivered') / count(*) AS delivered_share,
  count(*) FILTER (WHERE outcome = 'cancelled') / count(*) AS cancelled_share,
  count(*) FILTER (WHERE outcome = 'in_progress') / count(*) AS in_progress_share
FROM o GROUP BY channel_name
"""


def channel_monthly_trend(
    t: Tables, period: Period, city: int = D.HOME_CITY, marker: str = D.MARKER
) -> DataFrame:
    """The channel summary per local month: order count, value (paise dropped)
    and delivered and cancelled shares per month and channel.

    Each order belongs to the local month of its latest confirmation in the
    period and takes the largest channel of those confirmations.
    """
    conf = confirmations(t.order_status_logs, period).select("order_id", "channel", "confirmed_at")
    hdr = t.order_headers.where((F.col("state") >= 3) & (F.col("city_id") == city)).select(
        F.col("id").alias("order_id"), "user_id", "state", "order_total_paise", "delivery_remarks"
    )
    buyers = t.users.select(F.col("id").alias("user_id"), "is_partner")
    orders = hdr.join(conf, "order_id").join(buyers, "user_id")
    labelled = orders.select(
        month_start(to_local_time("confirmed_at")).alias("month"),
        summary_scheme("channel", "delivery_remarks", "is_partner", marker).alias("channel_name"),
        summary_outcome("state").alias("outcome"),
        to_major_units("order_total_paise", truncate=True).alias("value"),
    )
    return _outcome_totals(labelled, ["month", "channel_name"]).select(
        "month", "channel_name", "order_count", "order_value", "delivered_share", "cancelled_share"
    )


TREND_PERIOD = Period(datetime(2024, 6, 30, 18, 30), D.JUNE_END, "left")


def channel_monthly_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Channel summary per local month for July 2024 to June 2025."""
    return channel_monthly_trend(Tables.at(spark, root), TREND_PERIOD)


CHANNEL_MONTHLY_TREND_SQL = """
WITH conf AS (
  SELECT order_id, max(channel) AS channel, max(state_changed_on) AS confirmed_at
  FROM order_status_logs
  WHERE to_state = 3
    AND state_changed_on >= TIMESTAMP '2024-06-30 18:30:00'
    AND state_changed_on < TIMESTAMP '2025-06-30 18:30:00'
  GROUP BY order_id
), o AS (
  SELECT
    CAST(date_trunc('month', c.confirmed_at + INTERVAL 330 MINUTE) AS DATE) AS month,
    CASE
      WHEN c.channel = 0 AND lower(h.delivery_remarks) LIKE '%assist%' THEN 'Partner CC'
      WHEN c.channel = 0 THEN 'Call Center'
      WHEN c.channel = 4 THEN 'Website'
      WHEN c.channel = 1 AND coalesce(u.is_partner, false) THEN 'Partner App'
      WHEN c.channel = 1 THEN 'Mobile'
      ELSE 'Other'
    END AS channel_name,
    h.state,
    CAST(CAST(h.order_total_paise - h.order_total_paise % 100 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS value
  FROM order_headers h
  JOIN conf c ON c.order_id = h.id
  JOIN users u ON u.id = h.user_id
  WHERE h.state >= 3 AND h.city_id = 13
)
SELECT month, channel_name, count(*) AS order_count, coalesce(sum(value), 0) AS order_value,
  count(*) FILTER (WHERE state = 6) / count(*) AS delivered_share,
  count(*) FILTER (WHERE state = 7) / count(*) AS cancelled_share
FROM o GROUP BY month, channel_name
"""

# ---------------------------------------------------------------------------
# Milestones, attribution and delivery adherence


def order_milestones(t: Tables, period: Period) -> DataFrame:
    """Per order confirmed in ``period``: latest confirmation time, channel and
    actor (each its own maximum), and the latest shipping, out-for-delivery,
    delivery and cancellation at any time, with the shipper and the cancel
    reason and remarks of the latest such rows (ties to the higher log id).
    Times are UTC as stored."""
    return milestones(t.order_status_logs, period)


def order_milestones_job(spark: SparkSession, root: str) -> DataFrame:
    return order_milestones(Tables.at(spark, root), D.MONTH_TO_DATE)


ORDER_MILESTONES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_status_logs),
conf AS (
  SELECT order_id, max(state_changed_on) AS confirmed_at, max(channel) AS confirm_channel,
         max(modified_by_id) AS confirm_actor
  FROM l WHERE to_state = 3
    AND state_changed_on > TIMESTAMP '2025-05-31 18:30:00'
    AND state_changed_on <= TIMESTAMP '2025-07-01 00:00:00'
  GROUP BY order_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, to_state ORDER BY state_changed_on DESC, id DESC) AS rn
  FROM l WHERE to_state IN (4, 5, 6, 7)
)
SELECT c.order_id, c.confirmed_at, c.confirm_channel, c.confirm_actor,
  s.state_changed_on AS shipped_at, s.modified_by_id AS shipped_by,
  o.state_changed_on AS out_for_delivery_at,
  d.state_changed_on AS delivered_at,
  x.state_changed_on AS cancelled_at, x.reason AS cancel_reason, x.remarks AS cancel_remarks
FROM conf c
LEFT JOIN ranked s ON s.order_id = c.order_id AND s.to_state = 4 AND s.rn = 1
LEFT JOIN ranked o ON o.order_id = c.order_id AND o.to_state = 5 AND o.rn = 1
LEFT JOIN ranked d ON d.order_id = c.order_id AND d.to_state = 6 AND d.rn = 1
LEFT JOIN ranked x ON x.order_id = c.order_id AND x.to_state = 7 AND x.rn = 1
"""


def order_channel_attribution(
    t: Tables, marker: str = D.MARKER, agent_ids: Iterable[int] = codes.ECOMMERCE_AGENTS
) -> DataFrame:
    """Label every confirmed order under the three attribution schemes.

    One row per order with any confirmation; channel and actor are the
    largest over its confirmations. ``order_scheme`` is the order report's,
    ``summary_scheme`` the channel summary's and ``new_user_scheme`` the
    new-user report's. A missing header or buyer leaves its fields NULL.
    """
    conf = confirmations(t.order_status_logs).select("order_id", "channel", "actor")
    hdr = t.order_headers.select(F.col("id").alias("order_id"), "user_id", "customer_id", "delivery_remarks")
    buyers = t.users.select(F.col("id").alias("user_id"), "is_partner")
    rows = conf.join(hdr, "order_id", "left").join(buyers, "user_id", "left")
    return rows.select(
        "order_id",
        "channel",
        order_scheme("channel", "customer_id", "delivery_remarks", "actor", marker, agent_ids).alias("order_scheme"),
        summary_scheme("channel", "delivery_remarks", "is_partner", marker).alias("summary_scheme"),
        new_user_scheme("channel", "customer_id").alias("new_user_scheme"),
    )


def order_channel_attribution_job(spark: SparkSession, root: str) -> DataFrame:
    return order_channel_attribution(Tables.at(spark, root))


ORDER_CHANNEL_ATTRIBUTION_SQL = """
WITH conf AS (
  SELECT order_id, max(channel) AS channel, max(modified_by_id) AS actor
  FROM order_status_logs WHERE to_state = 3 GROUP BY order_id
)
SELECT c.order_id, c.channel,
  CASE
    WHEN c.channel = 1 AND h.customer_id IS NULL THEN 'Mobile'
    WHEN c.channel = 0 AND h.delivery_remarks LIKE '%ASSIST%' THEN 'Partner'
    WHEN c.channel = 0 AND c.actor IN (21, 22, 23, 24) THEN 'E-commerce CC'
    WHEN c.channel = 0 THEN 'Call Center'
    WHEN c.channel = 1 THEN 'Partner App'
    ELSE 'Website'
  END AS order_scheme,
  CASE
    WHEN c.channel = 0 AND lower(h.delivery_remarks) LIKE '%assist%' THEN 'Partner CC'
    WHEN c.channel = 0 THEN 'Call Center'
    WHEN c.channel = 4 THEN 'Website'
    WHEN c.channel = 1 AND coalesce(u.is_partner, false) THEN 'Partner App'
    WHEN c.channel = 1 THEN 'Mobile'
    ELSE 'Other'
  END AS summary_scheme,
  CASE
    WHEN c.channel = 0 THEN 'Call Center'
    WHEN c.channel = 4 THEN 'Website'
    WHEN c.channel = 1 AND h.customer_id IS NOT NULL THEN 'Partner App'
    WHEN c.channel = 1 THEN 'Mobile'
    ELSE 'Others'
  END AS new_user_scheme
FROM conf c
LEFT JOIN order_headers h ON h.id = c.order_id
LEFT JOIN users u ON u.id = h.user_id
"""


def adherence_flag(delivered_local, start, end):
    return (
        F.when(delivered_local.isNull(), "Undelivered")
        .when(delivered_local < start, "Early")
        .when(delivered_local > end, "Delay")
        .otherwise("Between Slot")
    )


def delivery_adherence(t: Tables, period: Period) -> DataFrame:
    """Per order confirmed in ``period``: slot start and end and the delivery
    time in local time, and whether delivery was Early, Between Slot (both
    ends inside, and also when the slot is unknown), Delay or Undelivered."""
    co = confirmed_with_outcomes(t.order_status_logs, period).select("order_id", "delivered_at")
    hdr = t.order_headers.select(F.col("id").alias("order_id"), "slot_date", "slot_description")
    rows = co.join(hdr, "order_id", "left")
    start, end = slot_bounds("slot_date", "slot_description")
    delivered = to_local_time("delivered_at")
    return rows.select(
        "order_id",
        "slot_description",
        start.alias("slot_start"),
        end.alias("slot_end"),
        delivered.alias("delivered_local"),
    ).withColumn("flag", adherence_flag(F.col("delivered_local"), F.col("slot_start"), F.col("slot_end")))


def delivery_adherence_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_adherence(Tables.at(spark, root), D.MONTH_TO_DATE)


# A slot side is H or H:MM with hour up to 24; regexp_matches keeps the SQL plain.
DELIVERY_ADHERENCE_SQL = """
WITH conf AS (
  SELECT DISTINCT order_id FROM order_status_logs
  WHERE to_state = 3
    AND state_changed_on > TIMESTAMP '2025-05-31 18:30:00'
    AND state_changed_on <= TIMESTAMP '2025-07-01 00:00:00'
), dlv AS (
  SELECT order_id, max(state_changed_on) + INTERVAL 330 MINUTE AS delivered_local
  FROM order_status_logs WHERE to_state = 6 GROUP BY order_id
), parts AS (
  SELECT c.order_id, h.slot_date, h.slot_description,
    CASE WHEN strpos(h.slot_description, '-') > 0 THEN trim(split_part(h.slot_description, '-', 1)) END AS a,
    CASE WHEN strpos(h.slot_description, '-') > 0
         THEN trim(substr(h.slot_description, strpos(h.slot_description, '-') + 1)) END AS b
  FROM conf c LEFT JOIN order_headers h ON h.id = c.order_id
), mins AS (
  SELECT *,
    CASE WHEN regexp_matches(a, '^[0-9]{1,2}(:[0-9]{2})?$')
         AND CAST(split_part(a, ':', 1) AS INT) <= 24
         AND coalesce(CAST(nullif(split_part(a, ':', 2), '') AS INT), 0) <= 59
      THEN CAST(split_part(a, ':', 1) AS INT) * 60 + coalesce(CAST(nullif(split_part(a, ':', 2), '') AS INT), 0) END AS am,
    CASE WHEN regexp_matches(b, '^[0-9]{1,2}(:[0-9]{2})?$')
         AND CAST(split_part(b, ':', 1) AS INT) <= 24
         AND coalesce(CAST(nullif(split_part(b, ':', 2), '') AS INT), 0) <= 59
      THEN CAST(split_part(b, ':', 1) AS INT) * 60 + coalesce(CAST(nullif(split_part(b, ':', 2), '') AS INT), 0) END AS bm
  FROM parts
), b AS (
  SELECT m.order_id, m.slot_description,
    CASE WHEN am IS NOT NULL AND bm IS NOT NULL THEN CAST(slot_date AS TIMESTAMP) + to_minutes(am) END AS slot_start,
    CASE WHEN am IS NOT NULL AND bm IS NOT NULL THEN CAST(slot_date AS TIMESTAMP) + to_minutes(bm) END AS slot_end,
    d.delivered_local
  FROM mins m LEFT JOIN dlv d ON d.order_id = m.order_id
)
SELECT *, CASE WHEN delivered_local IS NULL THEN 'Undelivered'
               WHEN delivered_local < slot_start THEN 'Early'
               WHEN delivered_local > slot_end THEN 'Delay'
               ELSE 'Between Slot' END AS flag
FROM b
"""

# ---------------------------------------------------------------------------
# First orders and the flagship order report


def first_confirmations(t: Tables, history_start: datetime, buyers: DataFrame | None = None) -> DataFrame:
    """Each buyer's first order since ``history_start``: the order whose latest
    confirmation after that instant is earliest, ties to the lower order id.
    Orders without a header have no buyer and never count.

    With ``buyers`` (a ``user_id`` column plus attributes to carry) only those
    buyers are ranked. Restricting by buyer never changes a buyer's first
    order, and it shrinks the per-buyer aggregation to the buyers wanted.
    """
    conf = confirmations(t.order_status_logs, after(history_start)).select("order_id", "confirmed_at")
    hdr = t.order_headers.select(F.col("id").alias("order_id"), "user_id")
    rows = conf.join(hdr, "order_id")
    extra: list[str] = []
    if buyers is not None:
        rows = rows.join(buyers, "user_id")
        extra = [c for c in buyers.columns if c != "user_id"]
    return first_per_key(rows, ["user_id"], ["confirmed_at", "order_id"], ["order_id", "confirmed_at", *extra])


def _recent_buyers(t: Tables, as_of: datetime, months: int) -> DataFrame:
    bound = months_back(as_of, months)
    return t.users.where(F.col("created_at") >= ts_lit(bound)).select(
        F.col("id").alias("user_id"), F.col("created_at").alias("registered_at")
    )


def first_orders(
    t: Tables, history_start: datetime, as_of: datetime, months: int = 12, confirmed_from: datetime | None = None
) -> DataFrame:
    """Each recent user's first confirmed order since ``history_start``.

    The first order is chosen before any other filter; it is kept when the
    buyer registered within ``months`` of ``as_of`` (a missing registration
    fails) and it was confirmed at or after ``confirmed_from``.
    """
    firsts = first_confirmations(t, history_start, _recent_buyers(t, as_of, months))
    if confirmed_from is not None:
        firsts = firsts.where(F.col("confirmed_at") >= ts_lit(confirmed_from))
    return firsts.select("user_id", "order_id", "confirmed_at", "registered_at")


def first_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return first_orders(Tables.at(spark, root), D.HISTORY_START, D.REPORT_CLOCK, 12, D.FIRST_ORDER_FROM)


FIRST_ORDERS_SQL = """
WITH conf AS (
  SELECT order_id, max(state_changed_on) AS confirmed_at FROM order_status_logs
  WHERE to_state = 3 AND state_changed_on > TIMESTAMP '2022-12-31 18:30:00' GROUP BY order_id
), ranked AS (
  SELECT h.user_id, c.order_id, c.confirmed_at,
    row_number() OVER (PARTITION BY h.user_id ORDER BY c.confirmed_at, c.order_id) AS rn
  FROM conf c JOIN order_headers h ON h.id = c.order_id
)
SELECT r.user_id, r.order_id, r.confirmed_at, u.created_at AS registered_at
FROM ranked r JOIN users u ON u.id = r.user_id
WHERE r.rn = 1 AND u.created_at >= TIMESTAMP '2024-07-01 00:00:00'
  AND r.confirmed_at >= TIMESTAMP '2024-12-31 18:30:00'
"""


def first_order_flags(t: Tables, period: Period, history_start: datetime, as_of: datetime, months: int = 12) -> DataFrame:
    """``order_id`` and ``new_flag`` '1st Order' of recent buyers' first orders that lie in ``period``."""
    firsts = first_confirmations(t, history_start, _recent_buyers(t, as_of, months).select("user_id"))
    return firsts.where(period.contains("confirmed_at")).select("order_id", F.lit("1st Order").alias("new_flag"))


def order_report(
    t: Tables, period: Period, history_start: datetime, as_of: datetime, months: int = 12
) -> DataFrame:
    """The flagship order report: one row per order confirmed in ``period``.

    Confirmation (latest in the period), largest channel, latest delivery and
    cancellation at any time, all shown in local time; status from the header
    (a missing header is in progress); exact value; the buyer's greatest live
    phone; ``nth_order``, the rank of the confirmation among the buyer's rows
    of this report (ties to the lower order id); and ``new_flag``, '1st Order'
    when the order is the buyer's first since ``history_start``, the buyer
    registered within ``months`` of ``as_of`` and that first confirmation
    lies in the period. Newest confirmation first.
    """
    co = confirmed_with_outcomes(t.order_status_logs, period)
    hdr = t.order_headers.select(F.col("id").alias("order_id"), "user_id", "state", "order_total_paise")
    phones = greatest_phone(t.phones, live_only=True)
    firsts = first_order_flags(t, period, history_start, as_of, months)
    # Number the buyer's rows on the narrow order frame, then attach the rest.
    ranked = sequence_number(co.join(hdr, "order_id", "left"), ["user_id"], "confirmed_at", ["order_id"], out="nth_order")
    rows = ranked.join(phones, "user_id", "left").join(firsts, "order_id", "left")
    return rows.select(
        "order_id",
        "user_id",
        status_label("state", "coarse").alias("status"),
        to_major_units("order_total_paise").alias("order_value"),
        to_local_time("confirmed_at").alias("confirmed_on"),
        "channel",
        to_local_time("delivered_at").alias("delivered_date"),
        to_local_time("cancelled_at").alias("cancelled_date"),
        "number",
        "nth_order",
        F.coalesce("new_flag", F.lit("Not First Order")).alias("new_flag"),
    ).orderBy(F.col("confirmed_on").desc(), F.col("order_id"))


def order_report_hourly_job(spark: SparkSession, root: str) -> DataFrame:
    """The hourly run: month to date at the report clock."""
    return order_report(Tables.at(spark, root), D.MONTH_TO_DATE, D.HISTORY_START, D.REPORT_CLOCK)


ORDER_REPORT_HOURLY_SQL = """
WITH l AS (SELECT * FROM order_status_logs),
co AS (
  SELECT order_id,
    max(state_changed_on) FILTER (WHERE to_state = 3 AND state_changed_on > TIMESTAMP '2025-05-31 18:30:00'
                                   AND state_changed_on <= TIMESTAMP '2025-07-01 00:00:00') AS confirmed_at,
    max(channel) FILTER (WHERE to_state = 3 AND state_changed_on > TIMESTAMP '2025-05-31 18:30:00'
                          AND state_changed_on <= TIMESTAMP '2025-07-01 00:00:00') AS channel,
    max(state_changed_on) FILTER (WHERE to_state = 6) AS delivered_at,
    max(state_changed_on) FILTER (WHERE to_state = 7) AS cancelled_at
  FROM l GROUP BY order_id
), hist AS (
  SELECT order_id, max(state_changed_on) AS confirmed_at FROM l
  WHERE to_state = 3 AND state_changed_on > TIMESTAMP '2022-12-31 18:30:00' GROUP BY order_id
), firsts AS (
  SELECT h.user_id, c.order_id, c.confirmed_at,
    row_number() OVER (PARTITION BY h.user_id ORDER BY c.confirmed_at, c.order_id) AS rn
  FROM hist c JOIN order_headers h ON h.id = c.order_id
), flagged AS (
  SELECT f.order_id FROM firsts f JOIN users u ON u.id = f.user_id
  WHERE f.rn = 1 AND u.created_at >= TIMESTAMP '2024-07-01 00:00:00'
    AND f.confirmed_at > TIMESTAMP '2025-05-31 18:30:00' AND f.confirmed_at <= TIMESTAMP '2025-07-01 00:00:00'
), ph AS (
  SELECT user_id, max(number) AS number FROM phones WHERE deleted_at IS NULL GROUP BY user_id
), rows AS (
  SELECT co.*, h.user_id, h.state, h.order_total_paise FROM co LEFT JOIN order_headers h ON h.id = co.order_id
  WHERE co.confirmed_at IS NOT NULL
)
SELECT r.order_id, r.user_id,
  CASE r.state WHEN 0 THEN 'cart' WHEN 1 THEN 'pre_checkout' WHEN 2 THEN 'Checkout' WHEN 6 THEN 'Delivered'
    WHEN 7 THEN 'Cancelled' WHEN 14 THEN 'Return_completed' ELSE 'In-Progress' END AS status,
  CAST(CAST(r.order_total_paise AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS order_value,
  r.confirmed_at + INTERVAL 330 MINUTE AS confirmed_on,
  r.channel,
  r.delivered_at + INTERVAL 330 MINUTE AS delivered_date,
  r.cancelled_at + INTERVAL 330 MINUTE AS cancelled_date,
  p.number,
  CAST(row_number() OVER (PARTITION BY r.user_id ORDER BY r.confirmed_at, r.order_id) AS INT) AS nth_order,
  CASE WHEN f.order_id IS NOT NULL THEN '1st Order' ELSE 'Not First Order' END AS new_flag
FROM rows r
LEFT JOIN ph p ON p.user_id = r.user_id
LEFT JOIN flagged f ON f.order_id = r.order_id
"""


def order_report_promotions(t: Tables, period: Period) -> DataFrame:
    """Orders confirmed in ``period``, one row per order and applied promotion.

    An order without promotions gives one row with NULL promotion columns;
    two rows of one promotion on an order both stay. Discount and cashback
    drop the paise. Oldest confirmation first.
    """
    conf = confirmations(t.order_status_logs, period).select("order_id", "confirmed_at")
    hdr = t.order_headers.select(F.col("id").alias("order_id"), "user_id", "state", "order_total_paise")
    promos = t.order_promotions.select(
        F.col("id").alias("order_promotion_id"),
        "order_id",
        "promotion_id",
        "coupon_code",
        "promotion_total_paise",
        "cash_back_total_paise",
    )
    rows = conf.join(hdr, "order_id", "left").join(promos, "order_id", "left")
    return rows.select(
        "order_id",
        "order_promotion_id",
        "user_id",
        status_label("state", "coarse").alias("status"),
        to_major_units("order_total_paise").alias("order_value"),
        to_local_time("confirmed_at").alias("confirmed_on"),
        "promotion_id",
        "coupon_code",
        to_major_units("promotion_total_paise", truncate=True).alias("amount_discounted"),
        to_major_units("cash_back_total_paise", truncate=True).alias("cashback"),
    ).orderBy("confirmed_on", "order_id", "order_promotion_id")


FOUR_MONTHS = Period(datetime(2025, 2, 28, 18, 30), D.REPORT_CLOCK, "right")


def order_report_four_months_job(spark: SparkSession, root: str) -> DataFrame:
    """The two-hourly run over the last four local months to the report clock."""
    return order_report_promotions(Tables.at(spark, root), FOUR_MONTHS)


ORDER_REPORT_FOUR_MONTHS_SQL = """
WITH conf AS (
  SELECT order_id, max(state_changed_on) AS confirmed_at FROM order_status_logs
  WHERE to_state = 3 AND state_changed_on > TIMESTAMP '2025-02-28 18:30:00'
    AND state_changed_on <= TIMESTAMP '2025-07-01 00:00:00'
  GROUP BY order_id
)
SELECT c.order_id, p.id AS order_promotion_id, h.user_id,
  CASE h.state WHEN 0 THEN 'cart' WHEN 1 THEN 'pre_checkout' WHEN 2 THEN 'Checkout' WHEN 6 THEN 'Delivered'
    WHEN 7 THEN 'Cancelled' WHEN 14 THEN 'Return_completed' ELSE 'In-Progress' END AS status,
  CAST(CAST(h.order_total_paise AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS order_value,
  c.confirmed_at + INTERVAL 330 MINUTE AS confirmed_on,
  p.promotion_id, p.coupon_code,
  CAST(CAST(p.promotion_total_paise - p.promotion_total_paise % 100 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS amount_discounted,
  CAST(CAST(p.cash_back_total_paise - p.cash_back_total_paise % 100 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS cashback
FROM conf c
LEFT JOIN order_headers h ON h.id = c.order_id
LEFT JOIN order_promotions p ON p.order_id = c.order_id
"""

# ---------------------------------------------------------------------------
# Abandoned carts


def abandoned_carts(
    t: Tables, as_of: datetime, city: int = D.HOME_CITY, channels: Iterable[int] = (codes.MOBILE, codes.WEBSITE)
) -> DataFrame:
    """This month's abandoned carts: orders still in cart state, created in
    the UTC calendar month of ``as_of`` before ``as_of``, in ``city``, with a
    cart log row on one of ``channels``.

    Cart time is shown in local time; the value drops the paise; the phone
    number and verification time come from the buyer's phone row with the
    greatest number, deleted phones included. ``day`` is the UTC day of month.
    Newest cart first.
    """
    as_of = parse_ts(as_of)
    month_start_utc = as_of.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    carts = t.order_headers.where(
        (F.col("state") == codes.CART)
        & (F.col("city_id") == city)
        & Period(month_start_utc, as_of, "left").contains("created_at")
    ).select(F.col("id").alias("order_id"), "user_id", "created_at", "order_total_paise")
    cart_logs = t.order_status_logs.where(
        (F.col("to_state") == codes.CART) & F.col("channel").isin(list(channels))
    ).select("order_id")
    carts = carts.join(cart_logs, "order_id", "left_semi")
    users = t.users.select(F.col("id").alias("user_id"), "name")
    phone = greatest_phone(t.phones, live_only=False, with_cols=["otp_verified_at"])
    rows = carts.join(users, "user_id", "left").join(phone, "user_id", "left")
    return rows.select(
        "order_id",
        to_local_time("created_at").alias("cart_created_at"),
        to_major_units("order_total_paise", truncate=True).alias("cart_value"),
        "name",
        "number",
        "otp_verified_at",
        F.dayofmonth("created_at").alias("day"),
    ).orderBy(F.col("cart_created_at").desc(), "order_id")


CART_CLOCK = datetime(2025, 6, 20, 0, 0)


def abandoned_carts_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return abandoned_carts(Tables.at(spark, root), CART_CLOCK)


ABANDONED_CARTS_DAILY_SQL = """
WITH ph AS (
  SELECT user_id, arg_max(otp_verified_at, number) AS otp_verified_at, max(number) AS number
  FROM phones WHERE number IS NOT NULL GROUP BY user_id
)
SELECT h.id AS order_id, h.created_at + INTERVAL 330 MINUTE AS cart_created_at,
  CAST(CAST(h.order_total_paise - h.order_total_paise % 100 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS cart_value,
  u.name, p.number, p.otp_verified_at, CAST(day(h.created_at) AS INT) AS day
FROM order_headers h
LEFT JOIN users u ON u.id = h.user_id
LEFT JOIN ph p ON p.user_id = h.user_id
WHERE h.state = 0 AND h.city_id = 13
  AND h.created_at >= TIMESTAMP '2025-06-01 00:00:00' AND h.created_at < TIMESTAMP '2025-06-20 00:00:00'
  AND EXISTS (SELECT 1 FROM order_status_logs l WHERE l.order_id = h.id AND l.to_state = 0 AND l.channel IN (1, 4))
"""

# ---------------------------------------------------------------------------
# Store scorecard and refreshed snapshots


def store_daily_scorecard(t: Tables, period: Period) -> DataFrame:
    """Per store and local day: orders confirmed, delivered, cancelled, hit by
    a stock-out, and delivered inside their slot.

    Each order confirmed in ``period`` counts once, on the local date of its
    latest confirmation there, under its header store (a missing store or
    header is its own group). On time means delivered between known slot
    bounds, both ends included.
    """
    co = confirmed_with_outcomes(t.order_status_logs, period).select("order_id", "confirmed_at", "delivered_at")
    hdr = t.order_headers.select(F.col("id").alias("order_id"), "store_id", "state", "slot_date", "slot_description")
    bounced = t.deficit_logs.groupBy("order_id").agg(F.lit(True).alias("_bounced"))
    rows = co.join(hdr, "order_id", "left").join(bounced, "order_id", "left")
    start, end = slot_bounds("slot_date", "slot_description")
    delivered = to_local_time("delivered_at")
    on_time = delivered.isNotNull() & start.isNotNull() & (delivered >= start) & (delivered <= end)
    return (
        rows.select(
            "store_id",
            local_date("confirmed_at").alias("day"),
            (F.col("state") == codes.DELIVERED).alias("_d"),
            (F.col("state") == codes.CANCELLED).alias("_c"),
            F.coalesce(F.col("_bounced"), F.lit(False)).alias("_b"),
            on_time.alias("_t"),
        )
        .groupBy("store_id", "day")
        .agg(
            F.count(F.lit(1)).alias("confirmed_orders"),
            F.count(F.when(F.col("_d"), 1)).alias("delivered_orders"),
            F.count(F.when(F.col("_c"), 1)).alias("cancelled_orders"),
            F.count(F.when(F.col("_b"), 1)).alias("bounced_orders"),
            F.count(F.when(F.col("_t"), 1)).alias("on_time_orders"),
        )
    )


SCORECARD_PERIOD = Period(D.JUNE_START, D.JUNE_END, "left")


def store_daily_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    return store_daily_scorecard(Tables.at(spark, root), SCORECARD_PERIOD)


STORE_DAILY_SCORECARD_SQL = """
WITH conf AS (
  SELECT order_id, max(state_changed_on) AS confirmed_at FROM order_status_logs
  WHERE to_state = 3 AND state_changed_on >= TIMESTAMP '2025-05-31 18:30:00'
    AND state_changed_on < TIMESTAMP '2025-06-30 18:30:00' GROUP BY order_id
), dlv AS (
  SELECT order_id, max(state_changed_on) + INTERVAL 330 MINUTE AS delivered_local
  FROM order_status_logs WHERE to_state = 6 GROUP BY order_id
), parts AS (
  SELECT c.order_id, c.confirmed_at, h.store_id, h.state, h.slot_date,
    CASE WHEN strpos(h.slot_description, '-') > 0 THEN trim(split_part(h.slot_description, '-', 1)) END AS a,
    CASE WHEN strpos(h.slot_description, '-') > 0
         THEN trim(substr(h.slot_description, strpos(h.slot_description, '-') + 1)) END AS b
  FROM conf c LEFT JOIN order_headers h ON h.id = c.order_id
), mins AS (
  SELECT *,
    CASE WHEN regexp_matches(a, '^[0-9]{1,2}(:[0-9]{2})?$') AND CAST(split_part(a, ':', 1) AS INT) <= 24
         AND coalesce(CAST(nullif(split_part(a, ':', 2), '') AS INT), 0) <= 59
      THEN CAST(split_part(a, ':', 1) AS INT) * 60 + coalesce(CAST(nullif(split_part(a, ':', 2), '') AS INT), 0) END AS am,
    CASE WHEN regexp_matches(b, '^[0-9]{1,2}(:[0-9]{2})?$') AND CAST(split_part(b, ':', 1) AS INT) <= 24
         AND coalesce(CAST(nullif(split_part(b, ':', 2), '') AS INT), 0) <= 59
      THEN CAST(split_part(b, ':', 1) AS INT) * 60 + coalesce(CAST(nullif(split_part(b, ':', 2), '') AS INT), 0) END AS bm
  FROM parts
), o AS (
  SELECT m.*, d.delivered_local,
    CAST(slot_date AS TIMESTAMP) + to_minutes(am) AS s0, CAST(slot_date AS TIMESTAMP) + to_minutes(bm) AS s1,
    EXISTS (SELECT 1 FROM deficit_logs x WHERE x.order_id = m.order_id) AS bounced
  FROM mins m LEFT JOIN dlv d ON d.order_id = m.order_id
)
SELECT store_id, CAST(confirmed_at + INTERVAL 330 MINUTE AS DATE) AS day,
  count(*) AS confirmed_orders,
  count(*) FILTER (WHERE state = 6) AS delivered_orders,
  count(*) FILTER (WHERE state = 7) AS cancelled_orders,
  count(*) FILTER (WHERE bounced) AS bounced_orders,
  count(*) FILTER (WHERE am IS NOT NULL AND bm IS NOT NULL AND s0 IS NOT NULL AND delivered_local IS NOT NULL
                   AND delivered_local >= s0 AND delivered_local <= s1) AS on_time_orders
FROM o GROUP BY 1, 2
"""


def order_status_snapshot(t: Tables, period: Period) -> DataFrame:
    """Orders confirmed in ``period`` with a short status: Delivered,
    Cancelled or Open. The snapshot agents annotate."""
    conf = confirmations(t.order_status_logs, period).select("order_id")
    hdr = t.order_headers.select(F.col("id").alias("order_id"), "state")
    return conf.join(hdr, "order_id", "left").select(
        "order_id",
        F.when(F.col("state") == codes.DELIVERED, "Delivered")
        .when(F.col("state") == codes.CANCELLED, "Cancelled")
        .otherwise("Open")
        .alias("status"),
    )
