"""Stock-out, stock and integration reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import codes
from orderlens.functions.labels import channel_label, decode, status_label
from orderlens.functions.periods import Period, parse_ts, trailing, ts_lit
from orderlens.functions.timefn import to_local_time
from orderlens.operators.keyed import property_columns
from orderlens.operators.logs import confirmations
from orderlens.plans import defaults as D
from orderlens.sources.tables import Tables

# ---------------------------------------------------------------------------
# Stock-outs ("bounces")


def bounced_items(t: Tables, period: Period) -> DataFrame:
    """Stock-deficit rows of placed orders confirmed in ``period``.

    Each deficit row stays (two rows for one order and variant give two
    rows). ``order_qty`` sums the order's lines of that variant, matched on
    both ids. The store code comes from the deficit's warehouse, the postal
    code from the store serving the deficit's area. Local confirmation time.
    """
    conf = confirmations(t.order_status_logs, period).select("order_id", "confirmed_at")
    hdr = t.order_headers.where(F.col("state") > 2).select(F.col("id").alias("order_id"), "state")
    deficits = t.deficit_logs.join(conf, "order_id").join(hdr, "order_id")
    ordered = (
        t.line_items.join(deficits.select("order_id").distinct(), "order_id", "left_semi")
        .groupBy("order_id", "variant_id")
        .agg(F.sum("quantity").alias("order_qty"))
    )
    cat = t.variants.select(F.col("id").alias("variant_id"), "sku", "name")
    store_code = t.stores.select(F.col("id").alias("warehouse_id"), F.col("code").alias("level_1_store"))
    area_pin = t.stores.groupBy("area_id").agg(F.max("pincode").alias("pincode"))
    rows = (
        deficits.join(ordered, ["order_id", "variant_id"], "left")
        .join(cat, "variant_id", "left")
        .join(store_code, "warehouse_id", "left")
        .join(area_pin, "area_id", "left")
    )
    return rows.select(
        F.col("id").alias("deficit_id"),
        "order_id",
        status_label("state", "detailed").alias("status"),
        "variant_id",
        "sku",
        "name",
        F.col("order_qty").cast("bigint").alias("order_qty"),
        "deficit_quantity",
        "level_1_store",
        "pincode",
        to_local_time("confirmed_at").alias("confirmed_on"),
    )


def bounce_report_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return bounced_items(Tables.at(spark, root), D.MONTH_TO_DATE_HALF_OPEN)


BOUNCE_REPORT_DAILY_SQL = """
WITH conf AS (
  SELECT order_id, max(state_changed_on) AS confirmed_at FROM order_status_logs
  WHERE to_state = 3 AND state_changed_on >= TIMESTAMP '2025-05-31 18:30:00'
    AND state_changed_on < TIMESTAMP '2025-07-01 00:00:00' GROUP BY order_id
), q AS (SELECT order_id, variant_id, sum(quantity) AS order_qty FROM line_items GROUP BY 1, 2),
pin AS (SELECT area_id, max(pincode) AS pincode FROM stores GROUP BY area_id)
SELECT d.id AS deficit_id, d.order_id,
  CASE h.state WHEN 0 THEN 'cart' WHEN 1 THEN 'pre_checkout' WHEN 2 THEN 'Checkout' WHEN 3 THEN 'order_received'
    WHEN 4 THEN 'shipped' WHEN 5 THEN 'out_for_delivery' WHEN 6 THEN 'Delivered' WHEN 7 THEN 'Cancelled'
    WHEN 14 THEN 'Return_completed' WHEN 17 THEN 'rescheduled' ELSE 'In-Progress' END AS status,
  d.variant_id, v.sku, v.name, CAST(q.order_qty AS BIGINT) AS order_qty, d.deficit_quantity,
  s.code AS level_1_store, p.pincode, c.confirmed_at + INTERVAL 330 MINUTE AS confirmed_on
FROM deficit_logs d JOIN conf c ON c.order_id = d.order_id
JOIN order_headers h ON h.id = d.order_id AND h.state > 2
LEFT JOIN q ON q.order_id = d.order_id AND q.variant_id = d.variant_id
LEFT JOIN variants v ON v.id = d.variant_id
LEFT JOIN stores s ON s.id = d.warehouse_id
LEFT JOIN pin p ON p.area_id = d.area_id
"""


def recent_bounces(t: Tables, as_of: datetime, hours: int = 12) -> DataFrame:
    """Deficit rows of orders confirmed in ``[as_of - hours, as_of)``, with the
    raw header state (NULL without a header), channel label, SKU, store code
    and local confirmation time."""
    period = trailing(as_of, timedelta(hours=hours), closed="left")
    conf = confirmations(t.order_status_logs, period).select("order_id", "confirmed_at", "channel")
    hdr = t.order_headers.select(F.col("id").alias("order_id"), "state")
    cat = t.variants.select(F.col("id").alias("variant_id"), "sku")
    store_code = t.stores.select(F.col("id").alias("warehouse_id"), F.col("code").alias("level_1_store"))
    rows = (
        t.deficit_logs.join(conf, "order_id")
        .join(hdr, "order_id", "left")
        .join(cat, "variant_id", "left")
        .join(store_code, "warehouse_id", "left")
    )
    return rows.select(
        F.col("id").alias("deficit_id"),
        "order_id",
        "state",
        channel_label("channel").alias("channel_name"),
        "variant_id",
        "sku",
        "deficit_quantity",
        "level_1_store",
        to_local_time("confirmed_at").alias("confirmed_on"),
    )


def recent_bounces_job(spark: SparkSession, root: str) -> DataFrame:
    return recent_bounces(Tables.at(spark, root), D.ALERT_CLOCK, 12)


RECENT_BOUNCES_SQL = """
WITH conf AS (
  SELECT order_id, max(state_changed_on) AS confirmed_at, max(channel) AS channel FROM order_status_logs
  WHERE to_state = 3 AND state_changed_on >= TIMESTAMP '2025-06-30 00:00:00'
    AND state_changed_on < TIMESTAMP '2025-06-30 12:00:00' GROUP BY order_id
)
SELECT d.id AS deficit_id, d.order_id, h.state,
  CASE c.channel WHEN 0 THEN 'Call Center' WHEN 1 THEN 'Mobile' ELSE 'Website' END AS channel_name,
  d.variant_id, v.sku, d.deficit_quantity, s.code AS level_1_store, c.confirmed_at + INTERVAL 330 MINUTE AS confirmed_on
FROM deficit_logs d JOIN conf c ON c.order_id = d.order_id
LEFT JOIN order_headers h ON h.id = d.order_id
LEFT JOIN variants v ON v.id = d.variant_id
LEFT JOIN stores s ON s.id = d.warehouse_id
"""


def variant_bounce_rate(t: Tables, period: Period) -> DataFrame:
    """Per variant ordered on orders confirmed in ``period``: ordered quantity
    and orders, orders hit by a deficit of that variant (matched on both
    ids), total deficit quantity and the bounce rate."""
    orders = confirmations(t.order_status_logs, period).select("order_id")
    lines = t.line_items.select("order_id", "variant_id", "quantity").join(orders, "order_id")
    per_order = lines.groupBy("order_id", "variant_id").agg(F.sum("quantity").alias("qty"))
    deficits = t.deficit_logs.groupBy("order_id", "variant_id").agg(F.sum("deficit_quantity").alias("deficit"), F.count("*").alias("deficits"))
    joined = per_order.join(deficits, ["order_id", "variant_id"], "left")
    out = joined.groupBy("variant_id").agg(
        F.sum("qty").alias("ordered_qty"),
        F.count(F.lit(1)).alias("ordered_orders"),
        F.count("deficits").alias("bounced_orders"),
        F.coalesce(F.sum("deficit"), F.lit(0)).alias("deficit_qty"),
    )
    return out.select(
        "variant_id",
        F.col("ordered_qty").cast("bigint").alias("ordered_qty"),
        "ordered_orders",
        "bounced_orders",
        F.col("deficit_qty").cast("bigint").alias("deficit_qty"),
        (F.col("bounced_orders") / F.col("ordered_orders")).alias("bounce_rate"),
    )


def variant_bounce_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return variant_bounce_rate(Tables.at(spark, root), D.MONTH_TO_DATE_HALF_OPEN)


VARIANT_BOUNCE_RATE_SQL = """
WITH o AS (
  SELECT DISTINCT order_id FROM order_status_logs WHERE to_state = 3
    AND state_changed_on >= TIMESTAMP '2025-05-31 18:30:00' AND state_changed_on < TIMESTAMP '2025-07-01 00:00:00'
), l AS (
  SELECT li.order_id, li.variant_id, sum(li.quantity) AS qty FROM line_items li JOIN o ON o.order_id = li.order_id
  GROUP BY 1, 2
), d AS (SELECT order_id, variant_id, sum(deficit_quantity) AS deficit, count(*) AS deficits FROM deficit_logs GROUP BY 1, 2)
SELECT l.variant_id, CAST(sum(l.qty) AS BIGINT) AS ordered_qty, count(*) AS ordered_orders,
  count(d.deficits) AS bounced_orders, CAST(coalesce(sum(d.deficit), 0) AS BIGINT) AS deficit_qty,
  count(d.deficits) / count(*) AS bounce_rate
FROM l LEFT JOIN d ON d.order_id = l.order_id AND d.variant_id = l.variant_id GROUP BY l.variant_id
"""

# ---------------------------------------------------------------------------
# Stock and store network. Sync calls, stock payloads and store managers come
# from other systems and are passed in the bundle.


def warehouse_stock(t: Tables, warehouse_ids: Iterable[int]) -> DataFrame:
    """Available quantity and last sync time per variant for chosen stores."""
    return t.warehouse_variants.where(F.col("warehouse_id").isin(list(warehouse_ids))).select(
        "warehouse_id", "variant_id", "available_quantity", "last_synced_at"
    )


def warehouse_stock_of(t: Tables, stores: DataFrame) -> DataFrame:
    """Available quantity and last sync time per variant for the stores in
    ``stores`` (a ``warehouse_id`` column), chosen by a query rather than a list."""
    return t.warehouse_variants.join(stores.select("warehouse_id"), "warehouse_id", "left_semi").select(
        "warehouse_id", "variant_id", "available_quantity", "last_synced_at"
    )


def inventory_dump(t: Tables, warehouse_labels: Mapping[int, str], sku_prefix: str = "HX") -> DataFrame:
    """Stock of all stores with the prefixed SKU (prefix and variant id), a
    store label from ``warehouse_labels`` (else the store code) and the
    variant's ERP item code."""
    erp = property_columns(t.item_properties, {"erp_code": codes.ERP_ITEM_CODE}, key="variant_id")
    stores = t.stores.select(F.col("id").alias("warehouse_id"), "code")
    rows = t.warehouse_variants.join(stores, "warehouse_id", "left").join(erp, "variant_id", "left")
    return rows.select(
        "warehouse_id",
        decode("warehouse_id", warehouse_labels, None).alias("_label"),
        "code",
        F.concat_ws("", F.lit(sku_prefix), F.col("variant_id").cast("string")).alias("sku"),
        "variant_id",
        "available_quantity",
        "erp_code",
    ).select(
        "warehouse_id",
        F.coalesce("_label", "code").alias("store_label"),
        "sku",
        "variant_id",
        "available_quantity",
        "erp_code",
    )


def stock_sync_status(t: Tables, day: datetime | None = None) -> DataFrame:
    """Per ERP store code: the greatest store code and name and the latest
    stock-sync time of its stores; with ``day``, only stores synced on that
    local day."""
    syncs = t.warehouse_variants.groupBy("warehouse_id").agg(F.max("last_synced_at").alias("last_synced_at"))
    stores = t.stores.where(F.col("eg_code").isNotNull()).select(F.col("id").alias("warehouse_id"), "eg_code", "code", "store_name")
    rows = stores.join(syncs, "warehouse_id", "left")
    if day is not None:
        start = datetime(day.year, day.month, day.day) - D.LOCAL_OFFSET
        rows = rows.where(Period(start, start + timedelta(days=1), "left").contains("last_synced_at"))
    return rows.groupBy("eg_code").agg(
        F.max("code").alias("code"), F.max("store_name").alias("store_name"), F.max("last_synced_at").alias("last_synced_at")
    )


def stale_stores(t: Tables, roster: DataFrame, as_of: datetime) -> DataFrame:
    """Roster stores with no stock sync on the local day of ``as_of``,
    returned by store id, so a sibling sharing an ERP code that did sync is
    never flagged for another."""
    as_of = parse_ts(as_of)
    local = as_of + D.LOCAL_OFFSET
    start = datetime(local.year, local.month, local.day) - D.LOCAL_OFFSET
    synced = t.warehouse_variants.where(Period(start, start + timedelta(days=1), "left").contains("last_synced_at")).select(
        "warehouse_id"
    )
    stores = t.stores.select(F.col("id").alias("warehouse_id"), "code", "store_name", "eg_code")
    return (
        roster.select("warehouse_id")
        .distinct()
        .join(synced, "warehouse_id", "left_anti")
        .join(stores, "warehouse_id", "left")
    )


def sync_failures(t: Tables, as_of: datetime, services: Iterable[str]) -> DataFrame:
    """Pending or failed integration calls of ``services`` updated on the UTC
    day before ``as_of``, with status label, error text and retry count."""
    as_of = parse_ts(as_of)
    today = datetime(as_of.year, as_of.month, as_of.day)
    yesterday = Period(today - timedelta(days=1), today, "left")
    rows = t.sync_services.where(
        F.col("status").isin(0, 2) & F.col("type").isin(list(services)) & yesterday.contains("updated_at")
    )
    return rows.select(
        F.col("id").alias("sync_id"),
        "order_id",
        "type",
        "type_order_id",
        "type_of_api",
        decode("status", codes.SYNC_STATUS).alias("status"),
        "error_message",
        "retry_counts",
        "updated_at",
    )


def sync_request_search(t: Tables, item_code: str, store_code: str, store_prefix: str = "EG") -> DataFrame:
    """Stock sync requests whose payload mentions both ``item_code`` and the
    prefixed ``store_code``."""
    return t.stock_sync_requests.where(
        F.col("parameters").contains(item_code) & F.col("parameters").contains(store_prefix + store_code)
    ).select("id", "parameters", "created_at")


def store_staff(t: Tables) -> DataFrame:
    """Store managers with their store code, name and e-mail."""
    users = t.users.select(F.col("id").alias("user_id"), "name", "email")
    stores = t.stores.select(F.col("id").alias("warehouse_id"), F.col("code").alias("store_code"), "store_name")
    return t.store_managers.join(stores, "warehouse_id", "left").join(users, "user_id", "left").select(
        "warehouse_id", "store_code", "store_name", "user_id", "name", "email"
    )

# ---------------------------------------------------------------------------
# Store assignment and invoices


def assignment_outcome(t: Tables) -> DataFrame:
    """Per order, the latest time of each store-assignment action and the
    outcome by priority, not recency: timeout, else rejected, else accepted,
    else pending (also for orders never assigned)."""
    a = t.order_assignments
    per_order = a.groupBy("order_id").agg(
        F.max(F.when(F.col("action") == "time_out", F.col("created_at"))).alias("timeout_at"),
        F.max(F.when(F.col("action") == "accept", F.col("created_at"))).alias("accepted_at"),
        F.max(F.when(F.col("action") == "reject", F.col("created_at"))).alias("rejected_at"),
    )
    orders = t.order_headers.select(F.col("id").alias("order_id"))
    rows = orders.join(per_order, "order_id", "left")
    outcome = (
        F.when(F.col("timeout_at").isNotNull(), "timeout")
        .when(F.col("rejected_at").isNotNull(), "rejected")
        .when(F.col("accepted_at").isNotNull(), "accepted")
        .otherwise("pending")
    )
    return rows.select("order_id", outcome.alias("outcome"), "timeout_at", "accepted_at", "rejected_at")


def shipped_quantities(t: Tables, since_instant: datetime, keyed: bool = False) -> DataFrame:
    """Invoiced and shipped quantity per order and variant for invoices raised
    after ``since_instant``, grouped on both ids (never on joined text).

    An invoice without a time counts by the time its items were recorded.
    ``keyed`` also requires the invoice item itself to be recorded after the
    instant, and adds a display key ``order-variant``."""
    items = t.invoice_items.where(F.coalesce("invoiced_at", "created_at") > ts_lit(since_instant))
    if keyed:
        items = items.where(F.col("created_at") > ts_lit(since_instant))
    out = items.groupBy("order_id", "variant_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("invoiced_qty"),
        F.coalesce(F.sum("shipped_qty"), F.lit(0)).cast("bigint").alias("shipped_qty"),
    )
    if keyed:
        out = out.withColumn("order_item_key", F.concat_ws("-", F.col("order_id").cast("string"), F.col("variant_id").cast("string")))
    return out


def invoice_extract(t: Tables, since_instant: datetime, level: str = "items") -> DataFrame:
    """Recent invoice items (``level="items"``) or one row with the order and
    invoice ids of each recent invoice (``level="keys"``), for finance reconciliation."""
    recent = t.invoice_items.where(F.col("created_at") > ts_lit(since_instant))
    if level == "items":
        return recent
    if level == "keys":
        key = F.concat_ws("-", F.col("order_id").cast("string"), F.col("invoice_id").cast("string"))
        return recent.select("order_id", "invoice_id", key.alias("invoice_key")).distinct()
    raise ValueError(f"unknown level {level!r}")


def shipment_reconciliation(t: Tables) -> DataFrame:
    """Ordered, missing, invoiced and shipped quantity per variant of every
    invoiced order, with an outcome that names shortages no stock-out explains.

    A variant appears if the order has a line or an invoice item for it. The
    three ledgers are appended and summed once, on order and variant, so rows
    missing from any of them are kept and repeated rows add up.
    """
    qty = lambda c, name: F.coalesce(F.col(c), F.lit(0)).alias(name)
    ledgers = (
        t.line_items.select("order_id", "variant_id", qty("quantity", "ordered"), F.lit("line").alias("ledger"))
        .unionByName(t.deficit_logs.select("order_id", "variant_id", qty("deficit_quantity", "deficit"), F.lit("deficit").alias("ledger")), allowMissingColumns=True)
        .unionByName(
            t.invoice_items.select("order_id", "variant_id", qty("quantity", "invoiced"), qty("shipped_qty", "shipped"), F.lit("invoice").alias("ledger")),
            allowMissingColumns=True,
        )
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(f"{c}_qty")
    has = lambda ledger: F.max(F.col("ledger") == ledger).alias(f"_{ledger}")
    # Dealt by order, which serves both the sums and the look at the order's other variants.
    sums = ledgers.repartition("order_id").groupBy("order_id", "variant_id").agg(
        *map(total, ("ordered", "deficit", "invoiced", "shipped")), has("line"), has("invoice")
    )
    billed = sums.withColumn("_billed", F.max("_invoice").over(Window.partitionBy("order_id")))
    outcome = (
        F.when(~F.col("_line"), "not ordered")
        .when(F.col("shipped_qty") > F.col("ordered_qty"), "over")
        .when(F.col("shipped_qty") == F.col("ordered_qty"), "complete")
        .when(F.col("deficit_qty") >= F.col("ordered_qty") - F.col("shipped_qty"), "stock-out")
        .otherwise("unexplained")
    )
    return billed.where(F.col("_billed") & (F.col("_line") | F.col("_invoice"))).select(
        "order_id", "variant_id", "ordered_qty", "deficit_qty", "invoiced_qty", "shipped_qty", outcome.alias("outcome")
    )


def shipment_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return shipment_reconciliation(Tables.at(spark, root))


SHIPMENT_RECONCILIATION_SQL = """
WITH o AS (SELECT order_id, variant_id, sum(coalesce(quantity, 0)) AS q FROM line_items GROUP BY ALL),
d AS (SELECT order_id, variant_id, sum(coalesce(deficit_quantity, 0)) AS q FROM deficit_logs GROUP BY ALL),
i AS (SELECT order_id, variant_id, sum(coalesce(quantity, 0)) AS q, sum(coalesce(shipped_qty, 0)) AS s FROM invoice_items GROUP BY ALL),
k AS (SELECT order_id, variant_id FROM o UNION SELECT order_id, variant_id FROM i)
SELECT k.order_id, k.variant_id, CAST(coalesce(o.q, 0) AS BIGINT) AS ordered_qty, CAST(coalesce(d.q, 0) AS BIGINT) AS deficit_qty,
  CAST(coalesce(i.q, 0) AS BIGINT) AS invoiced_qty, CAST(coalesce(i.s, 0) AS BIGINT) AS shipped_qty,
  CASE WHEN o.order_id IS NULL THEN 'not ordered' WHEN coalesce(i.s, 0) > o.q THEN 'over' WHEN coalesce(i.s, 0) = o.q THEN 'complete'
    WHEN coalesce(d.q, 0) >= o.q - coalesce(i.s, 0) THEN 'stock-out' ELSE 'unexplained' END AS outcome
FROM k LEFT JOIN o USING (order_id, variant_id) LEFT JOIN d USING (order_id, variant_id) LEFT JOIN i USING (order_id, variant_id)
WHERE k.order_id IN (SELECT order_id FROM invoice_items)
"""


def store_replenishment(t: Tables, period: Period) -> DataFrame:
    """What each store sold in ``period``, what it lacked and has, and what to order.

    Demand counts the lines of all orders confirmed in the period, under the
    store in their header. Stock is the latest count of the store and variant;
    a missing or negative one counts as none.
    """
    orders = (
        t.order_headers.where(F.col("store_id").isNotNull()).select(F.col("id").alias("order_id"), "store_id")
        .join(confirmations(t.order_status_logs, period).select("order_id"), "order_id", "left_semi")
    )
    lines = t.line_items.select("order_id", "variant_id", F.col("quantity").alias("ordered"), F.lit(True).alias("line"))
    deficits = t.deficit_logs.select("order_id", "variant_id", F.col("deficit_quantity").alias("deficit"))
    demand = (
        lines.unionByName(deficits, allowMissingColumns=True).join(orders, "order_id").groupBy("store_id", "variant_id").agg(
            F.coalesce(F.sum("ordered"), F.lit(0)).alias("ordered_qty"), F.coalesce(F.sum("deficit"), F.lit(0)).alias("deficit_qty"), F.max("line").alias("line")
        ).where("line")
    )
    latest = F.max(F.struct("last_synced_at", "id", "available_quantity")).alias("stock")
    stock = t.warehouse_variants.groupBy(F.col("warehouse_id").alias("store_id"), "variant_id").agg(latest)
    available = F.greatest(F.coalesce("stock.available_quantity", F.lit(0)), F.lit(0))
    return demand.join(stock, ["store_id", "variant_id"], "left").select(
        "store_id", "variant_id", "ordered_qty", "deficit_qty", "stock.available_quantity", "stock.last_synced_at",
        F.greatest(F.col("ordered_qty") - available, F.lit(0)).alias("reorder_qty"),
    )


def store_replenishment_job(spark: SparkSession, root: str) -> DataFrame:
    """Demand of the last local month."""
    return store_replenishment(Tables.at(spark, root), Period(D.JUNE_START, D.JUNE_END, "left"))


STORE_REPLENISHMENT_SQL = """
WITH o AS (
  SELECT id AS order_id, store_id FROM order_headers WHERE store_id IS NOT NULL AND id IN (
    SELECT order_id FROM order_status_logs WHERE to_state = 3
      AND state_changed_on >= TIMESTAMP '2025-05-31 18:30:00' AND state_changed_on < TIMESTAMP '2025-06-30 18:30:00')
), l AS (SELECT store_id, variant_id, sum(coalesce(quantity, 0)) AS q FROM line_items JOIN o USING (order_id) GROUP BY ALL),
d AS (SELECT store_id, variant_id, sum(coalesce(deficit_quantity, 0)) AS q FROM deficit_logs JOIN o USING (order_id) GROUP BY ALL),
w AS (SELECT * FROM warehouse_variants QUALIFY row_number() OVER (PARTITION BY warehouse_id, variant_id ORDER BY last_synced_at DESC NULLS LAST, id DESC) = 1)
SELECT l.store_id, l.variant_id, CAST(l.q AS BIGINT) AS ordered_qty, CAST(coalesce(d.q, 0) AS BIGINT) AS deficit_qty,
  w.available_quantity, w.last_synced_at, CAST(greatest(l.q - greatest(coalesce(w.available_quantity, 0), 0), 0) AS BIGINT) AS reorder_qty
FROM l LEFT JOIN d ON d.store_id = l.store_id AND d.variant_id = l.variant_id
LEFT JOIN w ON w.warehouse_id = l.store_id AND w.variant_id = l.variant_id
"""


def pincode_store_mapping(t: Tables, city: int = D.HOME_CITY) -> DataFrame:
    """The stores that serve each delivery area of ``city``, with their level and turnaround there.

    One row per mapping, also when its store no longer exists; postal codes
    shared by several areas appear with each.
    """
    stores = t.stores.select(F.col("id").alias("warehouse_id"), "store_name", "eg_code")
    return t.area_warehouses.where(F.col("city_id") == city).join(stores, "warehouse_id", "left").select(
        F.col("id").alias("mapping_id"), "pincode", "city_id", "fulfillment_center_level", "area_name", "warehouse_id",
        "store_name", "eg_code", "delivery_tat",
    )


def pincode_store_mapping_job(spark: SparkSession, root: str) -> DataFrame:
    return pincode_store_mapping(Tables.at(spark, root))


PINCODE_STORE_MAPPING_SQL = """
SELECT a.id AS mapping_id, a.pincode, a.city_id, a.fulfillment_center_level, a.area_name, a.warehouse_id, s.store_name, s.eg_code, a.delivery_tat
FROM area_warehouses a LEFT JOIN stores s ON s.id = a.warehouse_id WHERE a.city_id = 13
"""


# ---------------------------------------------------------------------------
# Scheduled runs on the stock, assignment and invoice extracts


def assignment_outcome_job(spark: SparkSession, root: str) -> DataFrame:
    return assignment_outcome(Tables.at(spark, root))


def shipped_quantities_job(spark: SparkSession, root: str) -> DataFrame:
    return shipped_quantities(Tables.at(spark, root), D.TIERS_AFTER)


def invoice_extract_job(spark: SparkSession, root: str) -> DataFrame:
    return invoice_extract(Tables.at(spark, root), D.JUNE_START)


def warehouse_stock_job(spark: SparkSession, root: str) -> DataFrame:
    """Stock of the home city's stores."""
    t = Tables.at(spark, root)
    return warehouse_stock_of(t, _home_stores(t))


def _home_stores(t: Tables) -> DataFrame:
    return t.stores.where(F.col("city_id") == D.HOME_CITY).select(F.col("id").alias("warehouse_id"))


def inventory_dump_job(spark: SparkSession, root: str) -> DataFrame:
    return inventory_dump(Tables.at(spark, root), {})


def stock_sync_status_job(spark: SparkSession, root: str) -> DataFrame:
    return stock_sync_status(Tables.at(spark, root))


def stale_stores_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables.at(spark, root)
    return stale_stores(t, _home_stores(t), D.ALERT_CLOCK)


ASSIGNMENT_OUTCOME_SQL = """
WITH a AS (
  SELECT order_id, max(created_at) FILTER (WHERE action = 'time_out') AS timeout_at,
    max(created_at) FILTER (WHERE action = 'accept') AS accepted_at, max(created_at) FILTER (WHERE action = 'reject') AS rejected_at
  FROM order_assignments GROUP BY order_id
)
SELECT h.id AS order_id, CASE WHEN timeout_at IS NOT NULL THEN 'timeout' WHEN rejected_at IS NOT NULL THEN 'rejected'
  WHEN accepted_at IS NOT NULL THEN 'accepted' ELSE 'pending' END AS outcome, timeout_at, accepted_at, rejected_at
FROM order_headers h LEFT JOIN a ON a.order_id = h.id
"""

SHIPPED_QUANTITIES_SQL = """
SELECT order_id, variant_id, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS invoiced_qty, CAST(sum(coalesce(shipped_qty, 0)) AS BIGINT) AS shipped_qty
FROM invoice_items WHERE coalesce(invoiced_at, created_at) > TIMESTAMP '2023-12-31 18:31:00' GROUP BY order_id, variant_id
"""

STALE_STORES_SQL = """
SELECT id AS warehouse_id, code, store_name, eg_code FROM stores
WHERE city_id = 13 AND id NOT IN (
  SELECT warehouse_id FROM warehouse_variants
  WHERE last_synced_at >= TIMESTAMP '2025-06-29 18:30:00' AND last_synced_at < TIMESTAMP '2025-06-30 18:30:00')
"""
