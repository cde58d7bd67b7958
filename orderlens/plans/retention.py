"""Who the customers are, whether they come back, and when they need the next pack."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import codes
from orderlens.functions.periods import LOCAL_OFFSET, Period, date_lit
from orderlens.functions.timefn import local_date, month_start, to_local_time
from orderlens.operators.components import connected_members
from orderlens.operators.keyed import greatest_phone
from orderlens.operators.logs import confirmations
from orderlens.operators.relational import with_group_total
from orderlens.plans import defaults as D
from orderlens.sources.files import shared_work_dir
from orderlens.sources.tables import Tables

# ---------------------------------------------------------------------------
# Accounts of one customer


def customer_identity_groups(t: Tables, folder: str) -> DataFrame:
    """Every account with the group of accounts that belong to the same customer.

    Accounts that share a live phone number or an e-mail address are one
    customer, also through other accounts. Of a number only the last ten digits
    count; shorter ones link nobody. Addresses are compared without outer blanks
    and in lower case. ``group_id`` is the smallest account id of the group.
    ``folder`` is for tables between the rounds of linking.
    """
    digits = F.regexp_replace("number", "[^0-9]", "")
    phones = t.phones.where(F.col("deleted_at").isNull() & (F.length(digits) >= 10)).select(
        F.col("user_id").alias("member"), F.concat(F.lit("phone "), F.right(digits, F.lit(10))).alias("key")
    )
    users = t.users.select(F.col("id").alias("user_id"), "email")
    mail = F.lower(F.trim("email"))
    mails = users.where(mail != "").select(F.col("user_id").alias("member"), F.concat(F.lit("mail "), mail).alias("key"))
    known = phones.join(users.select(F.col("user_id").alias("member")), "member", "left_semi")
    groups = connected_members(known.unionByName(mails), folder).withColumnRenamed("member", "user_id")
    rows = users.select("user_id").join(groups, "user_id", "left").select("user_id", F.coalesce("group_id", "user_id").alias("group_id"))
    return with_group_total(rows, ["group_id"], "user_id", "count", "accounts").select("user_id", "group_id", "accounts")


def customer_identity_groups_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_identity_groups(Tables.at(spark, root), shared_work_dir(spark, "identity"))


# ---------------------------------------------------------------------------
# Reorders by cohort


def reorder_cohorts(t: Tables, period: Period) -> DataFrame:
    """Per month of first order and months since: buyers who ordered, their orders and value.

    An order counts once, in the local month of its latest confirmation in
    ``period`` (half-open), whatever became of it. Every cohort has a row for each month
    up to the last of the period, with zeros where nobody ordered.
    """
    last_month = (period.end - timedelta(microseconds=1) + LOCAL_OFFSET).date().replace(day=1)
    orders = t.order_headers.select(F.col("id").alias("order_id"), "user_id", "order_total_paise")
    confirmed = confirmations(t.order_status_logs, period).select("order_id", month_start(to_local_time("confirmed_at")).alias("month"))
    # A buyer has one row a month at most, so the window over a buyer stays small.
    monthly = confirmed.join(orders, "order_id").groupBy("user_id", "month").agg(
        F.count("*").alias("orders"), F.sum("order_total_paise").alias("paise")
    )
    cohort = F.min("month").over(Window.partitionBy("user_id")).alias("cohort_month")
    active = monthly.select("*", cohort).groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_buyers"), F.sum("orders").alias("orders"), F.sum("paise").alias("paise")
    )
    months = F.sequence("cohort_month", date_lit(last_month), F.expr("interval 1 month"))
    grid = active.where("month = cohort_month").select("cohort_month", F.col("active_buyers").alias("cohort_buyers"), F.explode(months).alias("month"))
    none = F.lit(0).cast("bigint")
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_buyers",
        F.coalesce("active_buyers", none).alias("active_buyers"),
        F.coalesce("orders", none).alias("orders"),
        (F.coalesce("paise", none).cast("decimal(24,0)") / 100).cast("decimal(28,2)").alias("order_value"),
        (F.coalesce("active_buyers", none) / F.col("cohort_buyers")).alias("retention"),
    )


def reorder_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    return reorder_cohorts(Tables.at(spark, root), Period("2023-12-31 18:30", D.JUNE_END, "left"))


REORDER_COHORTS_SQL = """
WITH conf AS (
  SELECT order_id, date_trunc('month', max(state_changed_on) + INTERVAL 330 MINUTE) AS m FROM order_status_logs
  WHERE to_state = 3 AND state_changed_on >= TIMESTAMP '2023-12-31 18:30:00' AND state_changed_on < TIMESTAMP '2025-06-30 18:30:00'
  GROUP BY order_id
), o AS (
  SELECT h.user_id, c.m, h.order_total_paise, min(c.m) OVER (PARTITION BY h.user_id) AS cohort
  FROM conf c JOIN order_headers h ON h.id = c.order_id
), size AS (SELECT cohort, count(DISTINCT user_id) AS buyers FROM o GROUP BY cohort),
grid AS (SELECT cohort, buyers, unnest(generate_series(0, date_diff('month', cohort, DATE '2025-06-01'))) AS n FROM size)
SELECT CAST(g.cohort AS DATE) AS cohort_month, CAST(g.n AS INT) AS months_since, g.buyers AS cohort_buyers,
  count(DISTINCT o.user_id) AS active_buyers, count(o.user_id) AS orders,
  CAST(coalesce(sum(o.order_total_paise), 0) AS DECIMAL(26,0)) * 0.01 AS order_value, count(DISTINCT o.user_id) / g.buyers AS retention
FROM grid g LEFT JOIN o ON o.cohort = g.cohort AND date_diff('month', o.cohort, o.m) = g.n
GROUP BY g.cohort, g.n, g.buyers
"""

# ---------------------------------------------------------------------------
# Refills


def refill_due(t: Tables) -> DataFrame:
    """When each buyer of a chronic medicine needs the next pack, by the rhythm of past purchases.

    Purchases are lines of delivered orders, on the local day of the order's
    latest confirmation; everything bought on one day is one purchase. A buyer needs
    purchases on two days at least. ``gap_days`` is their mean distance in whole
    days, and the next pack is due that long after the last one.
    """
    label = F.lower(F.trim("property_value"))
    chronic = t.item_properties.where((F.col("property_id") == codes.ACUTE_CHRONIC) & (label == "chronic")).select(F.col("item_id").alias("variant_id")).distinct()
    delivered = t.order_headers.where((F.col("state") == codes.DELIVERED) & F.col("user_id").isNotNull()).select(F.col("id").alias("order_id"), "user_id")
    days = confirmations(t.order_status_logs).select("order_id", local_date("confirmed_at").alias("day"))
    lines = t.line_items.select("order_id", "variant_id").join(chronic, "variant_id", "left_semi")
    bought = lines.join(delivered, "order_id").join(days, "order_id").select("user_id", "variant_id", "day").distinct()
    rhythm = bought.groupBy("user_id", "variant_id").agg(
        F.count("*").alias("purchase_days"), F.max("day").alias("last_bought"), F.min("day").alias("first_bought")
    ).where("purchase_days > 1")
    gap = F.floor(F.datediff("last_bought", "first_bought") / (F.col("purchase_days") - 1)).cast("int")
    return rhythm.withColumn("gap_days", gap).join(greatest_phone(t.phones), "user_id", "left").select(
        "user_id", "variant_id", "purchase_days", "last_bought", "gap_days", F.date_add("last_bought", F.col("gap_days")).alias("next_due"), "number"
    )


def refill_due_job(spark: SparkSession, root: str) -> DataFrame:
    return refill_due(Tables.at(spark, root))


REFILL_DUE_SQL = """
WITH conf AS (
  SELECT order_id, CAST(max(state_changed_on) + INTERVAL 330 MINUTE AS DATE) AS day FROM order_status_logs WHERE to_state = 3 GROUP BY order_id
), b AS (
  SELECT DISTINCT h.user_id, l.variant_id, c.day FROM line_items l
  JOIN order_headers h ON h.id = l.order_id AND h.state = 6 AND h.user_id IS NOT NULL JOIN conf c ON c.order_id = l.order_id
  WHERE l.variant_id IN (SELECT item_id FROM item_properties WHERE property_id = 1352 AND lower(trim(property_value)) = 'chronic')
), r AS (
  SELECT user_id, variant_id, count(*) AS purchase_days, max(day) AS last_bought,
    CAST((max(day) - min(day)) // (count(*) - 1) AS INT) AS gap_days FROM b GROUP BY user_id, variant_id HAVING count(*) > 1
)
SELECT r.user_id, r.variant_id, purchase_days, last_bought, gap_days, last_bought + gap_days AS next_due,
  (SELECT max(number) FROM phones p WHERE p.user_id = r.user_id AND p.deleted_at IS NULL) AS number
FROM r
"""
