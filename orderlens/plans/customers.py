"""Customer segments, contact lists and catalogue lookups."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import codes
from orderlens.functions.money import MONEY, to_major_units
from orderlens.functions.periods import Period, after, since, ts_lit
from orderlens.operators.keyed import greatest_phone, property_columns
from orderlens.operators.logs import confirmations
from orderlens.operators.relational import not_in
from orderlens.plans import defaults as D
from orderlens.sources.tables import Tables

# Loyalty tiers by active months, for buyers with a mean ticket above 500
# rupees and at least one order per active month: (tier, minimum months).
TIERS = (("Platinum", 10), ("Diamond", 7), ("Gold", 5), ("Silver", 3))
TIER_MIN_TICKET = 500
TIER_MIN_MONTHLY_ORDERS = 1


def _buyer_orders(t: Tables, conf: DataFrame) -> DataFrame:
    """Attach the header's buyer; orders without a header are left out."""
    hdr = t.order_headers.select(F.col("id").alias("order_id"), "user_id", "order_total_paise")
    return conf.join(hdr, "order_id")


def loyalty_tiers(t: Tables, after_instant: datetime) -> DataFrame:
    """Per buyer: mean monthly orders, orders, active months, mean ticket and
    total value, and a loyalty tier.

    Each order counts once, in the UTC calendar month of its latest
    confirmation after ``after_instant``; cancelled orders count. The mean
    ticket is the mean of the monthly mean order values. Tiers compare the
    unrounded figures.
    """
    conf = confirmations(t.order_status_logs, after(after_instant)).select("order_id", "confirmed_at")
    return tiers_from_orders(_buyer_orders(t, conf))


def tiers_from_orders(orders: DataFrame) -> DataFrame:
    """Loyalty tiers from one row per order: ``user_id``, ``confirmed_at``
    (the counted confirmation) and ``order_total_paise``."""
    orders = orders.select(
        "user_id", F.trunc(F.to_date("confirmed_at"), "month").alias("month"), to_major_units("order_total_paise").alias("value")
    )
    monthly = orders.groupBy("user_id", "month").agg(
        F.count(F.lit(1)).alias("n"),
        # Unrounded monthly mean; a decimal average would round it to 6 places.
        (F.sum("value").cast("double") / F.count("value")).alias("mean"),
        F.sum("value").alias("total"),
    )
    per_user = monthly.groupBy("user_id").agg(
        F.sum("n").alias("total_orders"),
        F.count(F.lit(1)).alias("active_months"),
        F.avg("mean").alias("ticket"),
        F.sum("total").alias("value"),
    )
    monthly_rate = F.col("total_orders") / F.col("active_months")
    eligible = (F.col("ticket") > F.lit(TIER_MIN_TICKET)) & (monthly_rate >= TIER_MIN_MONTHLY_ORDERS)
    tier = None
    for name, months in TIERS:
        cond = eligible & (F.col("active_months") >= months)
        tier = F.when(cond, name) if tier is None else tier.when(cond, name)
    tier = tier.otherwise("Others")
    return per_user.select(
        "user_id",
        monthly_rate.cast("double").alias("avg_monthly_orders"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("active_months").cast("bigint").alias("active_months"),
        F.col("ticket").cast("double").alias("avg_ticket_size"),
        F.col("value").cast(MONEY).alias("customer_yearly_value"),
        tier.alias("user_category"),
    )


def loyalty_tiers_job(spark: SparkSession, root: str) -> DataFrame:
    return loyalty_tiers(Tables.at(spark, root), D.TIERS_AFTER)


LOYALTY_TIERS_SQL = """
WITH conf AS (
  SELECT order_id, max(state_changed_on) AS confirmed_at FROM order_status_logs
  WHERE to_state = 3 AND state_changed_on > TIMESTAMP '2023-12-31 18:31:00' GROUP BY order_id
), m AS (
  SELECT h.user_id, date_trunc('month', c.confirmed_at) AS month, count(*) AS n,
    avg(CAST(h.order_total_paise AS DECIMAL(18,0)) * 0.01) AS mean,
    sum(CAST(h.order_total_paise AS DECIMAL(18,0)) * 0.01) AS total
  FROM conf c JOIN order_headers h ON h.id = c.order_id GROUP BY 1, 2
), u AS (
  SELECT user_id, sum(n) AS total_orders, count(*) AS active_months, avg(mean) AS ticket, sum(total) AS value
  FROM m GROUP BY user_id
)
SELECT user_id, CAST(total_orders AS DOUBLE) / active_months AS avg_monthly_orders,
  CAST(total_orders AS BIGINT) AS total_orders, CAST(active_months AS BIGINT) AS active_months,
  CAST(ticket AS DOUBLE) AS avg_ticket_size, CAST(value AS DECIMAL(18,2)) AS customer_yearly_value,
  CASE WHEN ticket > 500 AND total_orders / active_months >= 1 AND active_months >= 10 THEN 'Platinum'
       WHEN ticket > 500 AND total_orders / active_months >= 1 AND active_months >= 7 THEN 'Diamond'
       WHEN ticket > 500 AND total_orders / active_months >= 1 AND active_months >= 5 THEN 'Gold'
       WHEN ticket > 500 AND total_orders / active_months >= 1 AND active_months >= 3 THEN 'Silver'
       ELSE 'Others' END AS user_category
FROM u
"""


def purchasers(t: Tables, after_instant: datetime) -> DataFrame:
    """One row per buyer with an order confirmed after ``after_instant``: name
    and greatest live phone number."""
    conf = confirmations(t.order_status_logs, after(after_instant)).select("order_id")
    buyers = _buyer_orders(t, conf).select("user_id").distinct()
    users = t.users.select(F.col("id").alias("user_id"), "name")
    return buyers.join(users, "user_id", "left").join(greatest_phone(t.phones, live_only=True), "user_id", "left").select(
        "user_id", "name", "number"
    )


def purchasers_job(spark: SparkSession, root: str) -> DataFrame:
    return purchasers(Tables.at(spark, root), D.PURCHASERS_AFTER)


PURCHASERS_SQL = """
WITH b AS (
  SELECT DISTINCT h.user_id FROM order_status_logs l JOIN order_headers h ON h.id = l.order_id
  WHERE l.to_state = 3 AND l.state_changed_on > TIMESTAMP '2023-12-31 18:30:00'
), ph AS (SELECT user_id, max(number) AS number FROM phones WHERE deleted_at IS NULL GROUP BY user_id)
SELECT b.user_id, u.name, p.number FROM b LEFT JOIN users u ON u.id = b.user_id LEFT JOIN ph p ON p.user_id = b.user_id
"""


def churned_customers(
    t: Tables, cutoff: datetime, channels: Iterable[int] = (codes.CALL_CENTRE, codes.MOBILE, codes.WEBSITE)
) -> DataFrame:
    """Buyers with a confirmation on ``channels`` strictly before ``cutoff``
    and none strictly after it, with name, e-mail and greatest live phone.
    A confirmation exactly at the cutoff is on neither side.

    Confirmations are first reduced to each order's earliest and latest
    instant, then to each buyer's, so no per-buyer row set is ever gathered.
    """
    cut = ts_lit(cutoff)
    rows = t.order_status_logs.where((F.col("to_state") == codes.CONFIRMED) & F.col("channel").isin(list(channels)))
    per_order = rows.groupBy("order_id").agg(
        F.max((F.col("state_changed_on") < cut)).alias("before"), F.max((F.col("state_changed_on") > cut)).alias("later")
    )
    per_buyer = _buyer_orders(t, per_order).groupBy("user_id").agg(
        F.max("before").alias("before"), F.max("later").alias("later")
    )
    churned = per_buyer.where(F.col("before") & ~F.col("later")).select("user_id")
    users = t.users.select(F.col("id").alias("user_id"), "name", "email")
    return churned.join(users, "user_id", "left").join(greatest_phone(t.phones, live_only=True), "user_id", "left").select(
        "user_id", "name", "email", "number"
    )


def churned_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return churned_customers(Tables.at(spark, root), D.CHURN_CUTOFF)


CHURNED_CUSTOMERS_SQL = """
WITH r AS (
  SELECT h.user_id, l.state_changed_on AS ts FROM order_status_logs l JOIN order_headers h ON h.id = l.order_id
  WHERE l.to_state = 3 AND l.channel IN (0, 1, 4)
), c AS (
  SELECT user_id FROM r GROUP BY user_id
  HAVING bool_or(ts < TIMESTAMP '2025-03-31 18:30:00') AND NOT bool_or(ts > TIMESTAMP '2025-03-31 18:30:00')
), ph AS (SELECT user_id, max(number) AS number FROM phones WHERE deleted_at IS NULL GROUP BY user_id)
SELECT c.user_id, u.name, u.email, p.number FROM c LEFT JOIN users u ON u.id = c.user_id LEFT JOIN ph p ON p.user_id = c.user_id
"""


def _registered(t: Tables, period: Period, sources: Iterable[int]) -> DataFrame:
    return t.users.where(period.contains("created_at") & F.col("registration_source").isin(list(sources)))


def registered_not_ordered(
    t: Tables, period: Period, sources: Iterable[int] = (codes.MOBILE, codes.WEBSITE)
) -> DataFrame:
    """Phones of users who registered in ``period`` from ``sources`` and are
    not the actor of any confirmation from the period start on. NULL actors
    exclude nobody. One row per phone, deleted ones included."""
    users = _registered(t, period, sources).select(F.col("id").alias("user_id"))
    actors = t.order_status_logs.where(
        (F.col("to_state") == codes.CONFIRMED) & since(period.start).contains("state_changed_on")
    ).select(F.col("modified_by_id").alias("user_id")).distinct()
    kept = users.join(actors, "user_id", "left_anti")
    return kept.join(t.phones.select("user_id", F.col("id").alias("phone_id"), "number"), "user_id").select(
        "user_id", "phone_id", "number"
    )


NUDGE_PERIOD = Period(D.MAY_START, D.MAY_END, "left")


def registered_not_ordered_job(spark: SparkSession, root: str) -> DataFrame:
    return registered_not_ordered(Tables.at(spark, root), NUDGE_PERIOD)


REGISTERED_NOT_ORDERED_SQL = """
SELECT u.id AS user_id, p.id AS phone_id, p.number
FROM users u JOIN phones p ON p.user_id = u.id
WHERE u.created_at >= TIMESTAMP '2025-04-30 18:30:00' AND u.created_at < TIMESTAMP '2025-05-31 18:30:00'
  AND u.registration_source IN (1, 4)
  AND NOT EXISTS (SELECT 1 FROM order_status_logs l WHERE l.to_state = 3
                  AND l.state_changed_on >= TIMESTAMP '2025-04-30 18:30:00' AND l.modified_by_id = u.id)
"""


def registered_not_ordered_strict(
    t: Tables, period: Period, sources: Iterable[int] = (codes.MOBILE, codes.WEBSITE)
) -> DataFrame:
    """The registered-but-not-ordered users under SQL ``NOT IN`` rules, as the
    reports once ran it: one NULL actor among the confirmations empties it."""
    users = _registered(t, period, sources).select(F.col("id").alias("user_id"))
    actors = t.order_status_logs.where(
        (F.col("to_state") == codes.CONFIRMED) & since(period.start).contains("state_changed_on")
    )
    return not_in(users, "user_id", actors, "modified_by_id")


def null_aware_not_in_job(spark: SparkSession, root: str) -> DataFrame:
    return registered_not_ordered_strict(Tables.at(spark, root), NUDGE_PERIOD)


NULL_AWARE_NOT_IN_SQL = """
SELECT id AS user_id FROM users
WHERE created_at >= TIMESTAMP '2025-04-30 18:30:00' AND created_at < TIMESTAMP '2025-05-31 18:30:00'
  AND registration_source IN (1, 4)
  AND id NOT IN (SELECT modified_by_id FROM order_status_logs
                 WHERE to_state = 3 AND state_changed_on >= TIMESTAMP '2025-04-30 18:30:00')
"""


def _care_flags(t: Tables) -> DataFrame:
    """Per variant: whether any acute/chronic value is chronic or acute
    (trimmed, ignoring case)."""
    v = F.lower(F.trim(F.col("property_value")))
    return (
        t.item_properties.where(F.col("property_id") == codes.ACUTE_CHRONIC)
        .groupBy(F.col("item_id").alias("variant_id"))
        .agg(F.max(F.coalesce(v == "chronic", F.lit(False))).alias("chronic"), F.max(F.coalesce(v == "acute", F.lit(False))).alias("acute"))
        .where(F.col("chronic") | F.col("acute"))
    )


def acute_chronic_master(t: Tables, since_instant: datetime, city: int = D.HOME_CITY) -> DataFrame:
    """One label per buyer from the acute/chronic property of the items on
    their ``city`` orders confirmed after ``since_instant``: Chronic if any line
    is chronic, else Acute if any is acute; buyers with neither have no row."""
    conf = confirmations(t.order_status_logs, after(since_instant)).select("order_id")
    hdr = t.order_headers.where(F.col("city_id") == city).select(F.col("id").alias("order_id"), "user_id")
    return care_labels(t, conf.join(hdr, "order_id"))


def care_labels(t: Tables, orders: DataFrame) -> DataFrame:
    """Acute/chronic label per buyer from one row per order (``order_id``,
    ``user_id``)."""
    lines = t.line_items.select("order_id", "variant_id").join(_care_flags(t), "variant_id")
    # Reduce lines to one row per order before meeting the buyer.
    per_order = lines.groupBy("order_id").agg(F.max("chronic").alias("chronic"), F.max("acute").alias("acute"))
    per_buyer = per_order.join(orders, "order_id").groupBy("user_id").agg(
        F.max("chronic").alias("chronic"), F.max("acute").alias("acute")
    )
    return per_buyer.select("user_id", F.when(F.col("chronic"), "Chronic").otherwise("Acute").alias("label"))


def acute_chronic_master_job(spark: SparkSession, root: str) -> DataFrame:
    return acute_chronic_master(Tables.at(spark, root), D.CARE_SINCE)


ACUTE_CHRONIC_MASTER_SQL = """
WITH o AS (
  SELECT DISTINCT h.id AS order_id, h.user_id FROM order_status_logs l JOIN order_headers h ON h.id = l.order_id
  WHERE l.to_state = 3 AND l.state_changed_on > TIMESTAMP '2024-12-31 18:30:00' AND h.city_id = 13
), lab AS (
  SELECT o.user_id, lower(trim(p.property_value)) AS v
  FROM o JOIN line_items li ON li.order_id = o.order_id
  JOIN item_properties p ON p.item_id = li.variant_id AND p.property_id = 1352
)
SELECT user_id, CASE WHEN bool_or(v = 'chronic') THEN 'Chronic' ELSE 'Acute' END AS label
FROM lab WHERE v IN ('chronic', 'acute') GROUP BY user_id
"""


def _variant_condition(t: Tables) -> DataFrame:
    return property_columns(t.item_properties, {"condition": codes.CONDITION}, key="variant_id").where(
        F.col("condition").isNotNull()
    )


def condition_popularity(t: Tables, city: int = D.HOME_CITY) -> DataFrame:
    """Number of order lines per condition in ``city``, any order state,
    largest first. A line's condition is its variant's greatest value."""
    hdr = t.order_headers.where(F.col("city_id") == city).select(F.col("id").alias("order_id"))
    lines = t.line_items.select("order_id", "variant_id").join(hdr, "order_id")
    return (
        lines.join(_variant_condition(t), "variant_id")
        .groupBy("condition")
        .agg(F.count(F.lit(1)).alias("line_count"))
        .orderBy(F.col("line_count").desc(), "condition")
    )


def condition_popularity_job(spark: SparkSession, root: str) -> DataFrame:
    return condition_popularity(Tables.at(spark, root))


CONDITION_POPULARITY_SQL = """
WITH c AS (SELECT item_id, max(property_value) AS condition FROM item_properties WHERE property_id = 1351 GROUP BY item_id)
SELECT c.condition, count(*) AS line_count
FROM line_items li JOIN order_headers h ON h.id = li.order_id AND h.city_id = 13
JOIN c ON c.item_id = li.variant_id WHERE c.condition IS NOT NULL GROUP BY c.condition
"""


def customers_by_condition(t: Tables, conditions: Iterable[str]) -> DataFrame:
    """Distinct buyers of items for ``conditions`` (any order state) with the
    condition, name, e-mail and each phone number, deleted or not; buyers
    without a phone row are left out."""
    cond = _variant_condition(t).where(F.col("condition").isin(list(conditions)))
    pairs = (
        t.line_items.select("order_id", "variant_id")
        .join(cond, "variant_id")
        .select("order_id", "condition")
        .distinct()
        .join(t.order_headers.select(F.col("id").alias("order_id"), "user_id"), "order_id")
        .select("user_id", "condition")
        .distinct()
    )
    users = t.users.select(F.col("id").alias("user_id"), "name", "email")
    phones = t.phones.select("user_id", "number")
    return pairs.join(phones, "user_id").join(users, "user_id", "left").select(
        "user_id", "condition", "name", "email", "number"
    ).distinct()


def customers_by_condition_job(spark: SparkSession, root: str) -> DataFrame:
    return customers_by_condition(Tables.at(spark, root), ["Diabetes", "Thyroid"])


CUSTOMERS_BY_CONDITION_SQL = """
WITH c AS (SELECT item_id, max(property_value) AS condition FROM item_properties WHERE property_id = 1351 GROUP BY item_id)
SELECT DISTINCT h.user_id, c.condition, u.name, u.email, p.number
FROM line_items li JOIN order_headers h ON h.id = li.order_id
JOIN c ON c.item_id = li.variant_id AND c.condition IN ('Diabetes', 'Thyroid')
JOIN phones p ON p.user_id = h.user_id
LEFT JOIN users u ON u.id = h.user_id
"""


def chronic_customers(t: Tables) -> DataFrame:
    """Distinct buyers with a phone row who ever ordered a variant labelled
    chronic, in any order state."""
    chronic = _care_flags(t).where(F.col("chronic")).select("variant_id")
    orders = t.line_items.select("order_id", "variant_id").join(chronic, "variant_id", "left_semi").select("order_id").distinct()
    buyers = orders.join(t.order_headers.select(F.col("id").alias("order_id"), "user_id"), "order_id").select("user_id").distinct()
    return buyers.join(t.phones.select("user_id"), "user_id", "left_semi")


def chronic_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return chronic_customers(Tables.at(spark, root))


CHRONIC_CUSTOMERS_SQL = """
SELECT DISTINCT h.user_id FROM line_items li JOIN order_headers h ON h.id = li.order_id
WHERE li.variant_id IN (SELECT item_id FROM item_properties WHERE property_id = 1352
                        AND lower(trim(property_value)) = 'chronic')
  AND h.user_id IN (SELECT user_id FROM phones)
"""


def user_directory(t: Tables) -> DataFrame:
    """Every user with registration time, source and each phone number,
    deleted ones included; a user without phones gives one row."""
    users = t.users.select(F.col("id").alias("user_id"), F.col("created_at").alias("registered_at"), "registration_source")
    phones = t.phones.select("user_id", F.col("id").alias("phone_id"), "number", "deleted_at")
    return users.join(phones, "user_id", "left")


def user_directory_job(spark: SparkSession, root: str) -> DataFrame:
    return user_directory(Tables.at(spark, root))


USER_DIRECTORY_SQL = """
SELECT u.id AS user_id, u.created_at AS registered_at, u.registration_source, p.id AS phone_id, p.number, p.deleted_at
FROM users u LEFT JOIN phones p ON p.user_id = u.id
"""


def users_with_role(t: Tables, role: str) -> DataFrame:
    """Users whose roles text contains ``role`` (case-sensitive)."""
    return t.users.where(F.col("roles").contains(role)).select(F.col("id").alias("user_id"), "name", "roles")


def users_with_role_job(spark: SparkSession, root: str) -> DataFrame:
    return users_with_role(Tables.at(spark, root), "partner")


USERS_WITH_ROLE_SQL = "SELECT id AS user_id, name, roles FROM users WHERE strpos(roles, 'partner') > 0"


def variant_properties_wide(t: Tables) -> DataFrame:
    """One row per variant with its condition, acute/chronic label, ERP code
    and pack size: the greatest value of each property, as stored."""
    props = property_columns(
        t.item_properties,
        {
            "condition": codes.CONDITION,
            "acute_chronic": codes.ACUTE_CHRONIC,
            "erp_code": codes.ERP_ITEM_CODE,
            "pack_size": codes.UNITS_PER_PACK,
        },
        key="variant_id",
    )
    return t.variants.select(F.col("id").alias("variant_id"), "sku").join(props, "variant_id", "left")


def variant_properties_wide_job(spark: SparkSession, root: str) -> DataFrame:
    return variant_properties_wide(Tables.at(spark, root))


VARIANT_PROPERTIES_WIDE_SQL = """
SELECT v.id AS variant_id, v.sku,
  max(p.property_value) FILTER (WHERE p.property_id = 1351) AS condition,
  max(p.property_value) FILTER (WHERE p.property_id = 1352) AS acute_chronic,
  max(p.property_value) FILTER (WHERE p.property_id = 1184) AS erp_code,
  max(p.property_value) FILTER (WHERE p.property_id = 1190) AS pack_size
FROM variants v LEFT JOIN item_properties p ON p.item_id = v.id GROUP BY v.id, v.sku
"""


def item_property_lookup(t: Tables, property_id: int) -> DataFrame:
    """Every property row of one property id, such as ERP code or pack size."""
    return t.item_properties.where(F.col("property_id") == property_id).select(
        F.col("id").alias("property_row_id"), "item_id", F.col("property_value").alias("value")
    )


def item_property_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    return item_property_lookup(Tables.at(spark, root), codes.ERP_ITEM_CODE)


ITEM_PROPERTY_LOOKUP_SQL = """
SELECT id AS property_row_id, item_id, property_value AS value FROM item_properties WHERE property_id = 1184
"""


def pincode_coverage(t: Tables, city: int = D.HOME_CITY) -> DataFrame:
    """Postal codes the stores of ``city`` serve, with fulfilment level and
    delivery turnaround."""
    return t.stores.where(F.col("city_id") == city).select(
        F.col("id").alias("store_id"), "pincode", "code", "area_name", "fulfillment_center_level", "delivery_tat"
    )


def pincode_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return pincode_coverage(Tables.at(spark, root))


PINCODE_COVERAGE_SQL = """
SELECT id AS store_id, pincode, code, area_name, fulfillment_center_level, delivery_tat FROM stores WHERE city_id = 13
"""


def customer_segment_profile(
    t: Tables, tiers_after: datetime, care_since: datetime, churn_cutoff: datetime, city: int = D.HOME_CITY,
    churn_channels: Iterable[int] = (codes.CALL_CENTRE, codes.MOBILE, codes.WEBSITE),
) -> DataFrame:
    """One profile per buyer of the loyalty tiers: tier and orders, the
    acute/chronic label, whether they churned, and their summed available
    wallet points (NULL without a wallet or with only NULL balances).

    The three segments read one aggregate of the confirmations per order
    (latest after ``tiers_after``, any after ``care_since``, any on
    ``churn_channels`` before and after ``churn_cutoff``), joined to the
    headers once, instead of reducing the log three times.
    """
    ts, cut = F.col("state_changed_on"), ts_lit(churn_cutoff)
    on_channel = F.col("channel").isin(list(churn_channels))
    per_order = (
        t.order_status_logs.where(F.col("to_state") == codes.CONFIRMED)
        .groupBy("order_id")
        .agg(
            F.max(F.when(ts > ts_lit(tiers_after), ts)).alias("confirmed_at"),
            F.max(ts > ts_lit(care_since)).alias("care_hit"),
            F.max(F.when(on_channel, ts < cut)).alias("before"),
            F.max(F.when(on_channel, ts > cut)).alias("later"),
        )
    )
    hdr = t.order_headers.select(F.col("id").alias("order_id"), "user_id", "city_id", "order_total_paise")
    # Each segment prunes different columns, which would stop Spark from
    # reusing the shuffle; keeping the frame makes the log reduction run once.
    orders = per_order.join(hdr, "order_id").persist(StorageLevel.MEMORY_AND_DISK)
    tiers = tiers_from_orders(orders.where(F.col("confirmed_at").isNotNull())).select("user_id", "user_category", "total_orders")
    care = care_labels(t, orders.where(F.col("care_hit") & (F.col("city_id") == city)).select("order_id", "user_id")).select(
        "user_id", F.col("label").alias("care_label")
    )
    churn = (
        orders.groupBy("user_id")
        .agg(F.max("before").alias("before"), F.max("later").alias("later"))
        .where(F.col("before") & ~F.coalesce(F.col("later"), F.lit(False)))
        .select("user_id", F.lit(True).alias("_churned"))
    )
    points = t.health_wallets.groupBy("user_id").agg(F.sum("available_points").alias("available_points"))
    out = tiers.join(care, "user_id", "left").join(churn, "user_id", "left").join(points, "user_id", "left")
    return out.select(
        "user_id",
        "user_category",
        "total_orders",
        "care_label",
        F.coalesce(F.col("_churned"), F.lit(False)).alias("churned"),
        F.col("available_points").cast("bigint").alias("available_points"),
    )


def customer_segment_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_segment_profile(Tables.at(spark, root), D.TIERS_AFTER, D.CARE_SINCE, D.CHURN_CUTOFF)


CUSTOMER_SEGMENT_PROFILE_SQL = (
    "WITH tiers AS (" + LOYALTY_TIERS_SQL + "), care AS (" + ACUTE_CHRONIC_MASTER_SQL + "), churn AS ("
    + CHURNED_CUSTOMERS_SQL
    + """), pts AS (SELECT user_id, sum(available_points) AS available_points FROM health_wallets GROUP BY user_id)
SELECT t.user_id, t.user_category, t.total_orders, c.label AS care_label, ch.user_id IS NOT NULL AS churned,
  CAST(p.available_points AS BIGINT) AS available_points
FROM tiers t LEFT JOIN care c ON c.user_id = t.user_id LEFT JOIN churn ch ON ch.user_id = t.user_id
LEFT JOIN pts p ON p.user_id = t.user_id
"""
)
