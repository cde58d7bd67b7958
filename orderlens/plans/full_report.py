"""The order report with all its published columns, and as it stood at past month ends."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import codes
from orderlens.functions.labels import channel_label, decode, order_scheme, status_label
from orderlens.functions.money import to_major_units
from orderlens.functions.periods import Period, date_lit, local_month_bounds
from orderlens.functions.timefn import month_start, slot_bounds, to_local_time
from orderlens.operators.keyed import any_value_flags, greatest_phone
from orderlens.operators.logs import milestones
from orderlens.operators.sequence import sequence_number
from orderlens.plans import defaults as D
from orderlens.plans.orders import FOUR_MONTHS, adherence_flag, first_order_flags
from orderlens.sources.files import publish_monthly, shared_work_dir
from orderlens.sources.tables import Tables

#: Accounts of the systems that ship orders.
SHIPPERS = {8: "ERP API", 9: "Courier API"}

FULL_COLUMNS = [
    "order_id", "created_by_id", "status", "city_id", "delivery_remarks", "payment_method", "new_flag", "order_value",
    "shipping_charge", "detailed_status", "out_for_delivery", "confirmed_on", "channel_name", "shipped", "fulfillment_center",
    "slot_description", "expected_delivery", "modified_by", "reason", "remarks", "cancelled_date", "delivered_date", "channel2",
    "invoiced_amt", "shipped_by", "exp_delivery_start", "exp_delivery_end", "delivery_flag", "number", "user_name", "pincode",
    "wallet_amount", "order_action", "actual_mapped_dc", "registration_date",
]


def latest_invoices(t: Tables) -> DataFrame:
    """Per order, the amounts of the invoice with the latest time; a missing time is the earliest."""
    latest = F.max(F.struct("invoiced_at", "id", "amount_paise", "wallet_amount")).alias("invoice")
    return t.invoice_items.groupBy("order_id").agg(latest).select("order_id", "invoice.amount_paise", "invoice.wallet_amount")


def assignment_actions(t: Tables) -> DataFrame:
    """Per order with store assignments, their outcome: a time-out counts before a rejection, and that before an acceptance."""
    flags = any_value_flags(t.order_assignments, "order_id", {a: F.col("action") == a for a in codes.ASSIGNMENT_ACTIONS})
    outcome = F.when(F.col("time_out"), "timeout").when(F.col("reject"), "rejected").when(F.col("accept"), "accepted")
    return flags.select("order_id", outcome.alias("order_action"))


def _full_rows(t: Tables, period: Period, history_start: datetime, as_of: datetime, months: int) -> DataFrame:
    header = t.order_headers.withColumnRenamed("id", "order_id").drop("created_by_id", "created_at")
    store = lambda key, name: t.stores.select(F.col("id").alias(key), F.col("code").alias(name))
    buyer = t.users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"), F.col("created_at").alias("registration_date"))
    actor = t.users.select(F.col("id").alias("confirm_actor"), F.col("name").alias("modified_by"))
    rows = (
        milestones(t.order_status_logs, period)
        .join(header, "order_id", "left")
        .join(latest_invoices(t), "order_id", "left")
        .join(assignment_actions(t), "order_id", "left")
        .join(first_order_flags(t, period, history_start, as_of, months), "order_id", "left")
        .join(buyer, "user_id", "left")
        .join(greatest_phone(t.phones), "user_id", "left")
        .join(actor, "confirm_actor", "left")
        .join(store("fulfillment_center_id", "fulfillment_center"), "fulfillment_center_id", "left")
        .join(store("store_id", "actual_mapped_dc"), "store_id", "left")
    )
    start, end = slot_bounds("slot_date", "slot_description")
    delivered = to_local_time("delivered_at")
    return rows.withColumns({
        "created_by_id": F.col("user_id"),
        "status": status_label("state"),
        "new_flag": F.coalesce("new_flag", F.lit("Not First Order")),
        "order_value": to_major_units("order_total_paise"),
        "shipping_charge": to_major_units("shipping_total_paise"),
        "detailed_status": status_label("state", "detailed"),
        "out_for_delivery": to_local_time("out_for_delivery_at"),
        "confirmed_on": to_local_time("confirmed_at"),
        "channel_name": channel_label("confirm_channel"),
        "shipped": to_local_time("shipped_at"),
        "expected_delivery": F.col("slot_date"),
        "reason": F.col("cancel_reason"),
        "remarks": F.col("cancel_remarks"),
        "cancelled_date": to_local_time("cancelled_at"),
        "delivered_date": delivered,
        "channel2": order_scheme("confirm_channel", "customer_id", "delivery_remarks", "confirm_actor"),
        "invoiced_amt": to_major_units("amount_paise", truncate=True),
        "shipped_by": decode("shipped_by", SHIPPERS, "Others"),
        "exp_delivery_start": start,
        "exp_delivery_end": end,
        "delivery_flag": adherence_flag(delivered, start, end),
        "pincode": F.col("shipping_pincode"),
        "order_action": F.coalesce("order_action", F.lit("pending")),
    }).select(FULL_COLUMNS)


def order_report_full(t: Tables, period: Period, history_start: datetime, as_of: datetime, months: int = 12) -> DataFrame:
    """One row per order confirmed in ``period`` with lifecycle, channel, slot, stores, invoice, assignment and buyer.

    Columns that ``order_report`` has too mean the same. The log is reduced
    once, and invoices, assignments and phones to one row per key before they
    are joined. ``channel2`` is the order report's channel attribution,
    ``modified_by`` who confirmed, ``order_action`` how store assignment went.
    Newest confirmation first.
    """
    return _full_rows(t, period, history_start, as_of, months).orderBy(F.col("confirmed_on").desc(), "order_id")


def order_report_full_job(spark: SparkSession, root: str) -> DataFrame:
    """The month to date at the report clock."""
    return order_report_full(Tables.at(spark, root), D.MONTH_TO_DATE, D.HISTORY_START, D.REPORT_CLOCK)


def order_report_four_months_full(t: Tables, period: Period, history_start: datetime, as_of: datetime) -> DataFrame:
    """The full report with one row for each promotion applied to an order.

    Orders without promotions have one row. Oldest confirmation first.
    """
    promotions = t.order_promotions.select(
        F.col("id").alias("order_promotion_id"), "order_id", "promotion_id", "coupon_code",
        to_major_units("promotion_total_paise", truncate=True).alias("amount_discounted"),
        to_major_units("cash_back_total_paise", truncate=True).alias("cashback"),
    )
    rows = _full_rows(t, period, history_start, as_of, 12).join(promotions, "order_id", "left")
    first, *rest = FULL_COLUMNS
    return rows.select(first, "order_promotion_id", *rest, "promotion_id", "coupon_code", "amount_discounted", "cashback").orderBy(
        "confirmed_on", "order_id", "order_promotion_id"
    )


def order_report_four_months_full_job(spark: SparkSession, root: str) -> DataFrame:
    return order_report_four_months_full(Tables.at(spark, root), FOUR_MONTHS, D.HISTORY_START, D.REPORT_CLOCK)


_FULL_SELECT = """
WITH m AS (
  SELECT order_id,
    max(state_changed_on) FILTER (WHERE to_state = 3 AND state_changed_on > $start AND state_changed_on <= TIMESTAMP '2025-07-01') AS c_at,
    max(channel) FILTER (WHERE to_state = 3 AND state_changed_on > $start AND state_changed_on <= TIMESTAMP '2025-07-01') AS ch,
    max(modified_by_id) FILTER (WHERE to_state = 3 AND state_changed_on > $start AND state_changed_on <= TIMESTAMP '2025-07-01') AS actor,
    max(state_changed_on) FILTER (WHERE to_state = 4) AS s_at, max(state_changed_on) FILTER (WHERE to_state = 5) AS o_at,
    max(state_changed_on) FILTER (WHERE to_state = 6) AS d_at, max(state_changed_on) FILTER (WHERE to_state = 7) AS x_at
  FROM order_status_logs GROUP BY order_id
), ship AS (SELECT order_id, modified_by_id AS shipper FROM order_status_logs WHERE to_state = 4
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY state_changed_on DESC, id DESC) = 1),
cancel AS (SELECT order_id, reason, remarks FROM order_status_logs WHERE to_state = 7
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY state_changed_on DESC, id DESC) = 1),
inv AS (SELECT order_id, amount_paise, wallet_amount FROM invoice_items
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY invoiced_at DESC NULLS LAST, id DESC) = 1),
firsts AS (
  SELECT c.order_id, c.at, h.user_id FROM (
    SELECT order_id, max(state_changed_on) AS at FROM order_status_logs WHERE to_state = 3 AND state_changed_on > TIMESTAMP '2022-12-31 18:30:00' GROUP BY order_id) c
  JOIN order_headers h ON h.id = c.order_id QUALIFY row_number() OVER (PARTITION BY h.user_id ORDER BY c.at, c.order_id) = 1
), slot AS (
  SELECT id, slot_date, trim(split_part(slot_description, '-', 1)) AS a, trim(substr(slot_description, strpos(slot_description, '-') + 1)) AS b
  FROM order_headers WHERE strpos(slot_description, '-') > 0
), mins AS (
  SELECT id, slot_date, CAST(split_part(a, ':', 1) AS INT) * 60 + coalesce(CAST(nullif(split_part(a, ':', 2), '') AS INT), 0) AS lo,
    CAST(split_part(b, ':', 1) AS INT) * 60 + coalesce(CAST(nullif(split_part(b, ':', 2), '') AS INT), 0) AS hi
  FROM slot WHERE regexp_full_match(a, '([01]?[0-9]|2[0-4])(:[0-5][0-9])?') AND regexp_full_match(b, '([01]?[0-9]|2[0-4])(:[0-5][0-9])?')
), full_rows AS (
  SELECT m.order_id, h.user_id AS created_by_id,
    CASE h.state WHEN 0 THEN 'cart' WHEN 1 THEN 'pre_checkout' WHEN 2 THEN 'Checkout' WHEN 6 THEN 'Delivered' WHEN 7 THEN 'Cancelled'
      WHEN 14 THEN 'Return_completed' ELSE 'In-Progress' END AS status,
    h.city_id, h.delivery_remarks, h.payment_method,
    CASE WHEN f.at > $start AND f.at <= TIMESTAMP '2025-07-01' AND u.created_at >= TIMESTAMP '2024-07-01' THEN '1st Order' ELSE 'Not First Order' END AS new_flag,
    CAST(CAST(h.order_total_paise AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS order_value,
    CAST(CAST(h.shipping_total_paise AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS shipping_charge,
    CASE h.state WHEN 0 THEN 'cart' WHEN 1 THEN 'pre_checkout' WHEN 2 THEN 'Checkout' WHEN 3 THEN 'order_received' WHEN 4 THEN 'shipped'
      WHEN 5 THEN 'out_for_delivery' WHEN 6 THEN 'Delivered' WHEN 7 THEN 'Cancelled' WHEN 14 THEN 'Return_completed' WHEN 17 THEN 'rescheduled'
      ELSE 'In-Progress' END AS detailed_status,
    o_at + INTERVAL 330 MINUTE AS out_for_delivery, c_at + INTERVAL 330 MINUTE AS confirmed_on,
    CASE ch WHEN 0 THEN 'Call Center' WHEN 1 THEN 'Mobile' ELSE 'Website' END AS channel_name, s_at + INTERVAL 330 MINUTE AS shipped,
    fc.code AS fulfillment_center, h.slot_description, h.slot_date AS expected_delivery, w.name AS modified_by, x.reason, x.remarks,
    x_at + INTERVAL 330 MINUTE AS cancelled_date, d_at + INTERVAL 330 MINUTE AS delivered_date,
    CASE WHEN ch = 1 AND h.customer_id IS NULL THEN 'Mobile' WHEN ch = 0 AND h.delivery_remarks LIKE '%ASSIST%' THEN 'Partner'
      WHEN ch = 0 AND actor IN (21, 22, 23, 24) THEN 'E-commerce CC' WHEN ch = 0 THEN 'Call Center' WHEN ch = 1 THEN 'Partner App' ELSE 'Website' END AS channel2,
    CAST(i.amount_paise // 100 AS DECIMAL(18,2)) AS invoiced_amt,
    CASE shipper WHEN 8 THEN 'ERP API' WHEN 9 THEN 'Courier API' ELSE 'Others' END AS shipped_by,
    CAST(s.slot_date AS TIMESTAMP) + to_minutes(s.lo) AS exp_delivery_start, CAST(s.slot_date AS TIMESTAMP) + to_minutes(s.hi) AS exp_delivery_end,
    CASE WHEN d_at IS NULL THEN 'Undelivered' WHEN d_at + INTERVAL 330 MINUTE < CAST(s.slot_date AS TIMESTAMP) + to_minutes(s.lo) THEN 'Early'
      WHEN d_at + INTERVAL 330 MINUTE > CAST(s.slot_date AS TIMESTAMP) + to_minutes(s.hi) THEN 'Delay' ELSE 'Between Slot' END AS delivery_flag,
    (SELECT max(number) FROM phones p WHERE p.user_id = h.user_id AND p.deleted_at IS NULL) AS number, u.name AS user_name, h.shipping_pincode AS pincode, i.wallet_amount,
    CASE WHEN m.order_id IN (SELECT order_id FROM order_assignments WHERE action = 'time_out') THEN 'timeout'
      WHEN m.order_id IN (SELECT order_id FROM order_assignments WHERE action = 'reject') THEN 'rejected'
      WHEN m.order_id IN (SELECT order_id FROM order_assignments WHERE action = 'accept') THEN 'accepted' ELSE 'pending' END AS order_action,
    st.code AS actual_mapped_dc, u.created_at AS registration_date
  FROM m LEFT JOIN order_headers h ON h.id = m.order_id LEFT JOIN ship ON ship.order_id = m.order_id LEFT JOIN cancel x ON x.order_id = m.order_id
  LEFT JOIN inv i ON i.order_id = m.order_id LEFT JOIN firsts f ON f.order_id = m.order_id LEFT JOIN mins s ON s.id = m.order_id
  LEFT JOIN users u ON u.id = h.user_id LEFT JOIN users w ON w.id = m.actor
  LEFT JOIN stores fc ON fc.id = h.fulfillment_center_id LEFT JOIN stores st ON st.id = h.store_id
  WHERE c_at IS NOT NULL
)
"""
ORDER_REPORT_FULL_SQL = _FULL_SELECT.replace("$start", "TIMESTAMP '2025-05-31 18:30:00'") + "SELECT * FROM full_rows"
ORDER_REPORT_FOUR_MONTHS_FULL_SQL = _FULL_SELECT.replace("$start", "TIMESTAMP '2025-02-28 18:30:00'") + """
SELECT r.order_id, p.id AS order_promotion_id, r.* EXCLUDE (order_id), p.promotion_id, p.coupon_code,
  CAST(p.promotion_total_paise // 100 AS DECIMAL(18,2)) AS amount_discounted, CAST(p.cash_back_total_paise // 100 AS DECIMAL(18,2)) AS cashback
FROM full_rows r LEFT JOIN order_promotions p ON p.order_id = r.order_id
"""

# ---------------------------------------------------------------------------
# Month ends

#: January 2024 to June 2025.
MONTHS = [date(2024 + i // 12, i % 12 + 1, 1) for i in range(18)]


def order_report_month_ends(t: Tables, months: Sequence[date] = MONTHS) -> DataFrame:
    """The order report of each of ``months`` (their first days) as it stood when the month ended.

    One row per month and order confirmed in it. Times are local, and log rows
    of later months don't count: not for the status, which is the state of the
    order's latest row, nor for deliveries and cancellations. ``nth_order`` ranks the
    buyer's orders of the month. '1st Order' also needs that no earlier month has an
    order of the buyer that wasn't confirmed again in this one, and a registration in the
    month or the eleven before.

    The log is reduced once, to a row for each order and month with changes; running
    maxima over an order's few months give its state at each month's end.
    """
    end = local_month_bounds(max(months).year, max(months).month)[1]
    state, at, local = F.col("to_state"), F.col("state_changed_on"), to_local_time("state_changed_on")
    latest = lambda code: F.max(F.when(state == code, at))
    changes = t.order_status_logs.where(Period(None, end).contains("state_changed_on")).groupBy("order_id", month_start(local).alias("month")).agg(
        latest(codes.CONFIRMED).alias("confirmed_at"), latest(codes.DELIVERED).alias("delivered_at"), latest(codes.CANCELLED).alias("cancelled_at"),
        F.max(F.struct("state_changed_on", "id", "to_state")).alias("last"),
    )
    so_far = Window.partitionBy("order_id").orderBy("month")
    confirmed_before = F.max("confirmed_at").over(so_far.rowsBetween(Window.unboundedPreceding, -1)).isNotNull()
    states = changes.select(
        "order_id", "month", "confirmed_at", confirmed_before.alias("again"),
        *[F.max(c).over(so_far).alias(c) for c in ("delivered_at", "cancelled_at", "last")],
    ).where("confirmed_at is not null")
    orders = t.order_headers.select(F.col("id").alias("order_id"), "user_id", "order_total_paise")
    rows = sequence_number(states.join(orders, "order_id", "left"), ["user_id", "month"], "confirmed_at", ["order_id"], out="nth_order")

    # A buyer's orders up to a month are all confirmed in it only if they are as many as the month's.
    monthly = rows.groupBy("user_id", "month").agg(F.count("*").alias("here"), F.count(F.when(~F.col("again"), 1)).alias("new"))
    ever = F.sum("new").over(Window.partitionBy("user_id").orderBy("month"))
    starters = monthly.where("user_id is not null").select("user_id", "month", (ever == F.col("here")).alias("starts")).where("starts")
    users = t.users.select(F.col("id").alias("user_id"), month_start(to_local_time("created_at")).alias("registered"))
    recent = F.months_between("month", "registered").between(0, 11)
    fresh = starters.join(users, "user_id").where(recent).select("user_id", "month", F.lit(True).alias("fresh"))

    known = F.col("user_id").isNotNull()
    return rows.where(F.col("month").isin([date_lit(m) for m in months])).join(fresh, ["user_id", "month"], "left").select(
        "month", "order_id", "user_id",
        status_label("last.to_state", "outcome").alias("status"),
        to_major_units("order_total_paise").alias("order_value"),
        to_local_time("confirmed_at").alias("confirmed_on"),
        to_local_time("delivered_at").alias("delivered_date"),
        to_local_time("cancelled_at").alias("cancelled_date"),
        F.when(known, F.col("nth_order")).alias("nth_order"),
        F.when(F.col("fresh") & (F.col("nth_order") == 1), "1st Order").otherwise("Not First Order").alias("new_flag"),
    )


def publish_month_ends(spark: SparkSession, root: str, path: str, months: Sequence[date] = MONTHS) -> None:
    """Replace the partition of each of ``months`` below ``path``, also by no rows; other months stay."""
    publish_monthly(order_report_month_ends(Tables.at(spark, root), months), path, months=[m.isoformat() for m in months])


def order_report_month_ends_job(spark: SparkSession, root: str) -> DataFrame:
    """All months of the extracts, published to a new folder and read back."""
    path = shared_work_dir(spark, "month_ends")
    publish_month_ends(spark, root, path)
    report = order_report_month_ends(Tables.at(spark, root))
    return spark.read.schema(report.schema).parquet(path).select(report.columns)


ORDER_REPORT_MONTH_ENDS_SQL = """
WITH months AS (SELECT CAST(DATE '2024-01-01' + to_months(CAST(n AS INT)) AS DATE) AS month FROM range(18) r(n)),
l AS (SELECT DISTINCT order_id, id, to_state, state_changed_on + INTERVAL 330 MINUTE AS moment FROM order_status_logs),
seen AS (SELECT m.month, l.* FROM months m JOIN l ON l.moment < m.month + INTERVAL 1 MONTH),
o AS (
  SELECT month, order_id, max(moment) FILTER (WHERE to_state = 3) AS conf, max(moment) FILTER (WHERE to_state = 6) AS dlv,
    max(moment) FILTER (WHERE to_state = 7) AS can, arg_max(to_state, (moment, id)) AS state FROM seen GROUP BY month, order_id
), h AS (
  SELECT o.*, h.user_id, h.order_total_paise, u.created_at + INTERVAL 330 MINUTE AS reg,
    row_number() OVER (PARTITION BY o.month, h.user_id ORDER BY o.conf, o.order_id) AS overall
  FROM o LEFT JOIN order_headers h ON h.id = o.order_id LEFT JOIN users u ON u.id = h.user_id WHERE o.conf IS NOT NULL
)
SELECT month, order_id, user_id,
  CASE state WHEN 6 THEN 'Delivered' WHEN 7 THEN 'Cancelled' WHEN 14 THEN 'Return_completed' ELSE 'In-Progress' END AS status,
  CAST(CAST(order_total_paise AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS order_value, conf AS confirmed_on, dlv AS delivered_date, can AS cancelled_date,
  CASE WHEN user_id IS NOT NULL THEN CAST(row_number() OVER (PARTITION BY month, user_id ORDER BY conf, order_id) AS INT) END AS nth_order,
  CASE WHEN user_id IS NOT NULL AND overall = 1 AND date_diff('month', date_trunc('month', reg), month) BETWEEN 0 AND 11 THEN '1st Order' ELSE 'Not First Order' END AS new_flag
FROM h WHERE conf >= month
"""
