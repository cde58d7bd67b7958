"""Item-level sales reports.

Lines are joined to orders already reduced to one row per order, and to
catalogue attributes already reduced to one row per variant, so a line never
repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import codes
from orderlens.functions.labels import channel_label, new_user_scheme, status_label
from orderlens.functions.money import to_major_units
from orderlens.functions.periods import Period, ts_lit
from orderlens.functions.timefn import date_parts, to_local_time
from orderlens.operators.keyed import greatest_phone, property_columns
from orderlens.operators.logs import confirmations
from orderlens.operators.sequence import sequence_number
from orderlens.plans import defaults as D
from orderlens.sources.tables import Tables


def confirmed_city_orders(t: Tables, period: Period, city: int, header_cols: Iterable[str] = ()) -> DataFrame:
    """Orders of ``city`` confirmed in ``period``: latest confirmation and largest channel."""
    conf = confirmations(t.order_status_logs, period).select("order_id", "confirmed_at", "channel")
    hdr = t.order_headers.where(F.col("city_id") == city).select(F.col("id").alias("order_id"), *header_cols)
    return conf.join(hdr, "order_id")


def item_sales(t: Tables, period: Period, city: int = D.HOME_CITY) -> DataFrame:
    """Every line of ``city`` orders confirmed in ``period``, cancelled ones
    included, with catalogue, money in rupees (exact), channel, local
    confirmation time, status, fulfilment centre and the greatest condition
    and acute/chronic values of the variant. A missing variant or store gives
    NULLs, never a lost line."""
    orders = confirmed_city_orders(t, period, city, ["state", "fulfillment_center_id"])
    lines = t.line_items.join(orders, "order_id")
    cat = t.variants.select(F.col("id").alias("variant_id"), "product_name", F.col("category_name").alias("category"))
    props = property_columns(t.item_properties, {"d_profile": codes.CONDITION, "acute_chronic": codes.ACUTE_CHRONIC}, key="variant_id")
    stores = t.stores.select(F.col("id").alias("fulfillment_center_id"), "dc_code")
    rows = lines.join(cat, "variant_id", "left").join(props, "variant_id", "left").join(stores, "fulfillment_center_id", "left")
    return rows.select(
        F.col("id").alias("line_item_id"),
        "order_id",
        "variant_id",
        "product_name",
        "category",
        "quantity",
        to_major_units("mrp_paise").alias("mrp"),
        to_major_units("sales_price_paise").alias("sales_price"),
        to_major_units("total_paise").alias("total_price"),
        to_major_units("discount_amount_paise").alias("discount"),
        "channel",
        to_local_time("confirmed_at").alias("confirmed_on"),
        status_label("state", "coarse").alias("status"),
        "dc_code",
        "d_profile",
        "acute_chronic",
    )


def item_sales_hourly_job(spark: SparkSession, root: str) -> DataFrame:
    return item_sales(Tables.at(spark, root), D.MONTH_TO_DATE_HALF_OPEN)


ITEM_SALES_HOURLY_SQL = """
WITH conf AS (
  SELECT order_id, max(state_changed_on) AS confirmed_at, max(channel) AS channel FROM order_status_logs
  WHERE to_state = 3 AND state_changed_on >= TIMESTAMP '2025-05-31 18:30:00'
    AND state_changed_on < TIMESTAMP '2025-07-01 00:00:00' GROUP BY order_id
), props AS (
  SELECT item_id, max(property_value) FILTER (WHERE property_id = 1351) AS d_profile,
         max(property_value) FILTER (WHERE property_id = 1352) AS acute_chronic
  FROM item_properties GROUP BY item_id
)
SELECT li.id AS line_item_id, li.order_id, li.variant_id, v.product_name, v.category_name AS category, li.quantity,
  CAST(CAST(li.mrp_paise AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS mrp,
  CAST(CAST(li.sales_price_paise AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS sales_price,
  CAST(CAST(li.total_paise AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS total_price,
  CAST(CAST(li.discount_amount_paise AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS discount,
  c.channel, c.confirmed_at + INTERVAL 330 MINUTE AS confirmed_on,
  CASE h.state WHEN 0 THEN 'cart' WHEN 1 THEN 'pre_checkout' WHEN 2 THEN 'Checkout' WHEN 6 THEN 'Delivered'
    WHEN 7 THEN 'Cancelled' WHEN 14 THEN 'Return_completed' ELSE 'In-Progress' END AS status,
  s.dc_code, p.d_profile, p.acute_chronic
FROM line_items li
JOIN conf c ON c.order_id = li.order_id
JOIN order_headers h ON h.id = li.order_id AND h.city_id = 13
LEFT JOIN variants v ON v.id = li.variant_id
LEFT JOIN props p ON p.item_id = li.variant_id
LEFT JOIN stores s ON s.id = h.fulfillment_center_id
"""


def sku_lists(spark: SparkSession, lists: Mapping[str, Iterable[int]]) -> DataFrame:
    """Named SKU lists as a ``(list_name, variant_id)`` relation."""
    rows = [(name, int(v)) for name, ids in lists.items() for v in ids]
    return spark.createDataFrame(rows, "list_name string, variant_id bigint")


def product_list_sales(t: Tables, period: Period, lists: DataFrame, city: int = D.HOME_CITY) -> DataFrame:
    """Lines of ``city`` orders confirmed in ``period`` whose variant is on one
    of the named lists: one row per list and line. A variant named twice on a
    list gives one row. Local day and three-letter month name of the
    confirmation are added.

    ``lists`` may have any size; Spark broadcasts it if it measures small.
    """
    orders = confirmed_city_orders(t, period, city)
    members = lists.select("list_name", "variant_id").distinct()
    lines = t.line_items.join(orders, "order_id").join(members, "variant_id")
    cat = t.variants.select(F.col("id").alias("variant_id"), "sku", "name")
    rows = lines.join(cat, "variant_id", "left").withColumn("confirmed_on", to_local_time("confirmed_at"))
    parts = date_parts("confirmed_on")
    return rows.select(
        "list_name",
        F.col("id").alias("line_item_id"),
        "order_id",
        "variant_id",
        "sku",
        "name",
        "quantity",
        to_major_units("total_paise").alias("total_price"),
        "confirmed_on",
        F.to_date("confirmed_on").alias("day"),
        parts["month_name"].alias("month_name"),
    )


# The two named lists of the hourly run: own brand holds variant ids
# 200001 to 200401, generics 200402 to 201330, with 200402 named twice.
DEFAULT_LISTS = {
    "own_brand": list(range(200001, 200402)),
    "generics": [200402, *range(200402, 201331)],
}


def product_list_sales_hourly_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables.at(spark, root)
    return product_list_sales(t, D.MONTH_TO_DATE_HALF_OPEN, sku_lists(spark, DEFAULT_LISTS))


PRODUCT_LIST_SALES_HOURLY_SQL = """
WITH conf AS (
  SELECT order_id, max(state_changed_on) AS confirmed_at FROM order_status_logs
  WHERE to_state = 3 AND state_changed_on >= TIMESTAMP '2025-05-31 18:30:00'
    AND state_changed_on < TIMESTAMP '2025-07-01 00:00:00' GROUP BY order_id
), lists AS (
  SELECT 'own_brand' AS list_name, range AS variant_id FROM range(200001, 200402)
  UNION SELECT 'generics', range FROM range(200402, 201331)
)
SELECT l.list_name, li.id AS line_item_id, li.order_id, li.variant_id, v.sku, v.name, li.quantity,
  CAST(CAST(li.total_paise AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS total_price,
  c.confirmed_at + INTERVAL 330 MINUTE AS confirmed_on,
  CAST(c.confirmed_at + INTERVAL 330 MINUTE AS DATE) AS day,
  strftime(c.confirmed_at + INTERVAL 330 MINUTE, '%b') AS month_name
FROM line_items li
JOIN conf c ON c.order_id = li.order_id
JOIN order_headers h ON h.id = li.order_id AND h.city_id = 13
JOIN lists l ON l.variant_id = li.variant_id
LEFT JOIN variants v ON v.id = li.variant_id
"""


def condition_sales(
    t: Tables, period: Period, conditions: Iterable[str], city: int = D.HOME_CITY
) -> DataFrame:
    """Lines of ``city`` orders confirmed in ``period`` whose variant's
    condition (its greatest condition value, as stored) is one of
    ``conditions``, with buyer name, greatest live phone, product, channel
    label and local confirmation time."""
    orders = confirmed_city_orders(t, period, city, ["user_id"])
    cond = property_columns(t.item_properties, {"condition": codes.CONDITION}, key="variant_id").where(
        F.col("condition").isin(list(conditions))
    )
    lines = t.line_items.join(cond, "variant_id").join(orders, "order_id")
    users = t.users.select(F.col("id").alias("user_id"), "name")
    cat = t.variants.select(F.col("id").alias("variant_id"), "product_name")
    rows = (
        lines.join(users, "user_id", "left")
        .join(greatest_phone(t.phones, live_only=True), "user_id", "left")
        .join(cat, "variant_id", "left")
    )
    return rows.select(
        F.col("id").alias("line_item_id"),
        "order_id",
        "user_id",
        "name",
        "number",
        "product_name",
        "condition",
        channel_label("channel").alias("channel_name"),
        to_local_time("confirmed_at").alias("confirmed_on"),
    )


def condition_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return condition_sales(Tables.at(spark, root), D.MONTH_TO_DATE_HALF_OPEN, ["Diabetes", "Hypertension"])


CONDITION_SALES_SQL = """
WITH conf AS (
  SELECT order_id, max(state_changed_on) AS confirmed_at, max(channel) AS channel FROM order_status_logs
  WHERE to_state = 3 AND state_changed_on >= TIMESTAMP '2025-05-31 18:30:00'
    AND state_changed_on < TIMESTAMP '2025-07-01 00:00:00' GROUP BY order_id
), cond AS (
  SELECT item_id, max(property_value) AS condition FROM item_properties WHERE property_id = 1351 GROUP BY item_id
), ph AS (SELECT user_id, max(number) AS number FROM phones WHERE deleted_at IS NULL GROUP BY user_id)
SELECT li.id AS line_item_id, li.order_id, h.user_id, u.name, p.number, v.product_name, cd.condition,
  CASE c.channel WHEN 0 THEN 'Call Center' WHEN 1 THEN 'Mobile' ELSE 'Website' END AS channel_name,
  c.confirmed_at + INTERVAL 330 MINUTE AS confirmed_on
FROM line_items li
JOIN conf c ON c.order_id = li.order_id
JOIN order_headers h ON h.id = li.order_id AND h.city_id = 13
JOIN cond cd ON cd.item_id = li.variant_id AND cd.condition IN ('Diabetes', 'Hypertension')
LEFT JOIN users u ON u.id = h.user_id
LEFT JOIN ph p ON p.user_id = h.user_id
LEFT JOIN variants v ON v.id = li.variant_id
"""


def new_user_order_sequence(
    t: Tables,
    since: datetime,
    as_of: datetime,
    city: int = D.HOME_CITY,
    sources: Iterable[int] = (codes.CALL_CENTRE, codes.MOBILE, codes.WEBSITE),
) -> DataFrame:
    """Placed orders of users who registered after ``since``, numbered per buyer.

    Orders: placed (state above 2), in ``city``, created after ``since``,
    placed by a creator who registered after ``since`` from one of
    ``sources``, for a buyer who registered on or after the UTC date of
    ``since``. ``confirmed_at`` is the latest confirmation in
    ``(since, as_of]`` or NULL. ``seq`` numbers a buyer's orders by
    confirmation (unconfirmed last, ties to the lower order id);
    ``sequence_sum`` is the sum of ``seq`` over the buyer's orders;
    ``order_count`` the largest ``seq`` among the orders of the same creator;
    ``number`` the buyer's greatest phone, deleted ones included;
    ``channel`` the largest channel of the confirmations counted (the
    first-order items report labels it; the scheduled run leaves it out).
    """
    since_day = datetime(since.year, since.month, since.day)
    creators = t.users.where(
        (F.col("created_at") > ts_lit(since)) & F.col("registration_source").isin(list(sources))
    ).select(F.col("id").alias("created_by_id"))
    buyers = t.users.where(F.col("created_at") >= ts_lit(since_day)).select(F.col("id").alias("user_id"))
    hdr = (
        t.order_headers.where(
            (F.col("state") > 2) & (F.col("city_id") == city) & (F.col("created_at") > ts_lit(since))
        )
        .select(F.col("id").alias("order_id"), "user_id", "created_by_id")
        .join(creators, "created_by_id", "left_semi")
        .join(buyers, "user_id", "left_semi")
    )
    conf = confirmations(t.order_status_logs, Period(since, as_of, "right")).select("order_id", "confirmed_at", "channel")
    rows = hdr.join(conf, "order_id", "left")
    ranked = sequence_number(rows, ["user_id"], "confirmed_at", ["order_id"], out="seq")
    # seq runs 1..n over a buyer's n orders, so its sum is n(n+1)/2; counting
    # the buyer's rows gives it without reading the numbered rows again.
    n = F.count(F.lit(1))
    per_buyer = rows.groupBy("user_id").agg((n * (n + 1) / 2).cast("bigint").alias("sequence_sum"))
    per_creator = ranked.groupBy("created_by_id").agg(F.max("seq").alias("order_count"))
    phone = greatest_phone(t.phones, live_only=False)
    out = ranked.join(per_buyer, "user_id").join(per_creator, "created_by_id").join(phone, "user_id", "left")
    return out.select(
        "order_id",
        "user_id",
        "created_by_id",
        "confirmed_at",
        "seq",
        F.col("sequence_sum").cast("bigint").alias("sequence_sum"),
        F.col("order_count").cast("int").alias("order_count"),
        "number",
        "channel",
    )


def new_user_order_sequence_job(spark: SparkSession, root: str) -> DataFrame:
    return new_user_order_sequence(Tables.at(spark, root), D.NEW_USER_SINCE, D.REPORT_CLOCK).drop("channel")


NEW_USER_ORDER_SEQUENCE_SQL = """
WITH conf AS (
  SELECT order_id, max(state_changed_on) AS confirmed_at FROM order_status_logs
  WHERE to_state = 3 AND state_changed_on > TIMESTAMP '2025-03-31 18:30:00'
    AND state_changed_on <= TIMESTAMP '2025-07-01 00:00:00' GROUP BY order_id
), o AS (
  SELECT h.id AS order_id, h.user_id, h.created_by_id, c.confirmed_at
  FROM order_headers h
  LEFT JOIN conf c ON c.order_id = h.id
  WHERE h.state > 2 AND h.city_id = 13 AND h.created_at > TIMESTAMP '2025-03-31 18:30:00'
    AND h.created_by_id IN (SELECT id FROM users WHERE created_at > TIMESTAMP '2025-03-31 18:30:00'
                             AND registration_source IN (0, 1, 4))
    AND h.user_id IN (SELECT id FROM users WHERE created_at >= TIMESTAMP '2025-03-31 00:00:00')
), s AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY confirmed_at NULLS LAST, order_id) AS INT) AS seq FROM o
), ph AS (SELECT user_id, max(number) AS number FROM phones GROUP BY user_id)
SELECT s.order_id, s.user_id, s.created_by_id, s.confirmed_at, s.seq,
  CAST(sum(s.seq) OVER (PARTITION BY s.user_id) AS BIGINT) AS sequence_sum,
  CAST(max(s.seq) OVER (PARTITION BY s.created_by_id) AS INT) AS order_count,
  p.number
FROM s LEFT JOIN ph p ON p.user_id = s.user_id
"""


def first_order_items(
    t: Tables, since: datetime, period: Period, as_of: datetime, city: int = D.HOME_CITY,
    sources: Iterable[int] = (codes.CALL_CENTRE, codes.MOBILE, codes.WEBSITE),
) -> DataFrame:
    """Lines of new users' first orders confirmed in ``period``.

    First orders are the ``seq`` 1 rows of ``new_user_order_sequence``. Each
    line carries the detailed status, the new-user channel label of the
    order's largest confirmation channel, a display key ``order-variant`` and
    the order and line amounts in rupees.
    """
    seq = new_user_order_sequence(t, since, as_of, city, sources)
    firsts = seq.where((F.col("seq") == 1) & period.contains("confirmed_at")).select("order_id", "channel")
    hdr = t.order_headers.select(F.col("id").alias("order_id"), "state", "customer_id", "order_total_paise")
    orders = firsts.join(hdr, "order_id")
    lines = t.line_items.join(orders, "order_id")
    return lines.select(
        F.col("id").alias("line_item_id"),
        "order_id",
        "variant_id",
        status_label("state", "detailed").alias("detailed_status"),
        new_user_scheme("channel", "customer_id").alias("channel_name"),
        F.concat_ws("-", F.col("order_id").cast("string"), F.col("variant_id").cast("string")).alias("order_item_key"),
        to_major_units("order_total_paise").alias("order_value"),
        to_major_units("total_paise").alias("line_value"),
    )


def first_order_items_job(spark: SparkSession, root: str) -> DataFrame:
    return first_order_items(Tables.at(spark, root), D.NEW_USER_SINCE, D.MONTH_TO_DATE_HALF_OPEN, D.REPORT_CLOCK)


FIRST_ORDER_ITEMS_SQL = """
WITH conf AS (
  SELECT order_id, max(state_changed_on) AS confirmed_at, max(channel) AS channel FROM order_status_logs
  WHERE to_state = 3 AND state_changed_on > TIMESTAMP '2025-03-31 18:30:00'
    AND state_changed_on <= TIMESTAMP '2025-07-01 00:00:00' GROUP BY order_id
), o AS (
  SELECT h.id AS order_id, h.user_id, h.state, h.customer_id, h.order_total_paise, c.confirmed_at, c.channel
  FROM order_headers h
  LEFT JOIN conf c ON c.order_id = h.id
  WHERE h.state > 2 AND h.city_id = 13 AND h.created_at > TIMESTAMP '2025-03-31 18:30:00'
    AND h.created_by_id IN (SELECT id FROM users WHERE created_at > TIMESTAMP '2025-03-31 18:30:00'
                             AND registration_source IN (0, 1, 4))
    AND h.user_id IN (SELECT id FROM users WHERE created_at >= TIMESTAMP '2025-03-31 00:00:00')
), s AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY confirmed_at NULLS LAST, order_id) AS seq FROM o
)
SELECT li.id AS line_item_id, li.order_id, li.variant_id,
  CASE s.state WHEN 0 THEN 'cart' WHEN 1 THEN 'pre_checkout' WHEN 2 THEN 'Checkout' WHEN 3 THEN 'order_received'
    WHEN 4 THEN 'shipped' WHEN 5 THEN 'out_for_delivery' WHEN 6 THEN 'Delivered' WHEN 7 THEN 'Cancelled'
    WHEN 14 THEN 'Return_completed' WHEN 17 THEN 'rescheduled' ELSE 'In-Progress' END AS detailed_status,
  CASE WHEN s.channel = 0 THEN 'Call Center' WHEN s.channel = 4 THEN 'Website'
    WHEN s.channel = 1 AND s.customer_id IS NOT NULL THEN 'Partner App' WHEN s.channel = 1 THEN 'Mobile'
    ELSE 'Others' END AS channel_name,
  CAST(li.order_id AS VARCHAR) || '-' || CAST(li.variant_id AS VARCHAR) AS order_item_key,
  CAST(CAST(s.order_total_paise AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS order_value,
  CAST(CAST(li.total_paise AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS line_value
FROM s JOIN line_items li ON li.order_id = s.order_id
WHERE s.seq = 1 AND s.confirmed_at >= TIMESTAMP '2025-05-31 18:30:00' AND s.confirmed_at < TIMESTAMP '2025-07-01 00:00:00'
"""
