"""Runnable examples of the reusable building blocks, over the extracts.

Each ``*_job(spark, root)`` applies one block the way the reports use it, on
whole tables, so every block can be run and checked on its own. Blocks that
are a single Spark call are shown as that call.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import codes
from orderlens.functions.labels import channel_label, decode, matches, status_label
from orderlens.functions.money import to_major_units
from orderlens.functions.periods import Period, local_day, months_back, trailing, ts_lit
from orderlens.functions.timefn import date_parts, month_start, slot_bounds, to_local_time
from orderlens.operators.keyed import property_columns
from orderlens.operators.logs import confirmations
from orderlens.operators.relational import in_list, inline_values, set_except, stack_metrics, string_agg, union_all, with_group_total
from orderlens.operators.sequence import first_per_key, sequence_number
from orderlens.plans import defaults as D
from orderlens.plans.ingest import table_columns_grouped
from orderlens.plans.promotions import CASHBACK_PATTERNS
from orderlens.sources.files import publish_monthly, publish_snapshot, refresh_keep_notes, scan_csv, shared_work_dir, write_csv
from orderlens.sources.tables import Tables, read_table


def _t(spark, root) -> Tables:
    return Tables.at(spark, root)


# --- Scans, sources and sinks ------------------------------------------------


def scan_table_job(spark: SparkSession, root: str) -> DataFrame:
    """A whole extract, read against its declared schema."""
    return read_table(spark, root, "order_headers")


def scan_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Users written as CSV and read back with their schema."""
    users = _t(spark, root).users
    path = write_csv(users, shared_work_dir(spark, "csv") + "/users")
    return scan_csv(spark, path, users.schema)


def inline_roster_job(spark: SparkSession, root: str) -> DataFrame:
    """A literal store roster as a relation, joined to the stores."""
    roster = inline_values(spark, [1001, 1002, 1003, 1010, 1050], "warehouse_id")
    return roster.join(_t(spark, root).stores.withColumnRenamed("id", "warehouse_id"), "warehouse_id")


def catalog_columns_grouped_job(spark: SparkSession, root: str) -> DataFrame:
    return table_columns_grouped(spark, root)


def write_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Deficit rows written as CSV with a header, one file for each task, then read back."""
    deficits = _t(spark, root).deficit_logs
    path = write_csv(deficits, shared_work_dir(spark, "csv") + "/deficits")
    return scan_csv(spark, path, deficits.schema)


def publish_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """The channel summary published to two targets; returns the second."""
    from orderlens.plans.orders import channel_summary_job

    base = shared_work_dir(spark, "publish")
    publish_snapshot(channel_summary_job(spark, root), [f"{base}/a", f"{base}/b"])
    return spark.read.parquet(f"{base}/b")


def publish_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    """Order headers published into monthly partitions."""
    path = shared_work_dir(spark, "monthly") + "/orders"
    hdr = _t(spark, root).order_headers.select("id", "state", F.date_format("created_at", "yyyy-MM").alias("month"))
    publish_monthly(hdr, path)
    return spark.read.parquet(path)


def refresh_keep_notes_job(spark: SparkSession, root: str) -> DataFrame:
    """Stores with a remark column carried from a previous snapshot by id."""
    stores = _t(spark, root).stores
    previous = stores.select("id", F.concat(F.lit("checked "), F.col("code")).alias("remark"))
    return refresh_keep_notes(stores.select("id", "store_name"), previous, "id", ["remark"])


# --- Projections, filters and labels ------------------------------------------


def project_columns_job(spark: SparkSession, root: str) -> DataFrame:
    h = _t(spark, root).order_headers.alias("o")
    return h.select(F.col("o.id").alias("order_id"), F.col("o.user_id").alias("buyer"), "o.state", "o.order_total_paise")


def filter_compare_job(spark: SparkSession, root: str) -> DataFrame:
    h = _t(spark, root).order_headers
    return h.where((F.col("state") >= 3) & ((F.col("city_id") == D.HOME_CITY) | (F.col("order_total_paise") > 100000)))


def filter_period_job(spark: SparkSession, root: str) -> DataFrame:
    """Status rows in local June, inclusive at both ends, filtered on raw UTC."""
    logs = _t(spark, root).order_status_logs
    return logs.where(Period(D.JUNE_START, D.JUNE_END, "both").contains("state_changed_on"))


def filter_relative_job(spark: SparkSession, root: str) -> DataFrame:
    """Confirmations in the last 12 hours, today and yesterday (local), and
    the last 2 months, each tagged, at the alert clock."""
    logs = _t(spark, root).order_status_logs.where(F.col("to_state") == codes.CONFIRMED)
    clock = D.ALERT_CLOCK
    spans = {
        "last_12_hours": trailing(clock, timedelta(hours=12)),
        "today": local_day(clock, 0),
        "yesterday": local_day(clock, 1),
        "last_2_months": Period(months_back(clock, 2), clock, "left"),
    }
    return union_all(*[logs.where(p.contains("state_changed_on")).select("id", "order_id", F.lit(k).alias("span")) for k, p in spans.items()])


def filter_in_list_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines of a literal SKU list, and of the variants of one category (a relation)."""
    t = _t(spark, root)
    literal = in_list(t.line_items, "variant_id", list(range(200001, 200402)))
    category = t.variants.where(F.col("category_id") == F.lit(40)).select("id")
    return literal.unionByName(in_list(t.line_items, "variant_id", category, "id"))


def filter_like_job(spark: SparkSession, root: str) -> DataFrame:
    """Remarks matching the partner marker ignoring case, and ledger entries
    matching any of several spellings exactly."""
    t = _t(spark, root)
    marked = t.order_headers.where(matches("delivery_remarks", [D.MARKER], ignore_case=True)).select(
        F.col("id").alias("ref"), F.lit("remark").alias("kind")
    )
    ledger = t.wallet_transactions.where(matches("summary", CASHBACK_PATTERNS)).select(
        F.col("id").alias("ref"), F.lit("ledger").alias("kind")
    )
    return marked.unionByName(ledger)


def filter_null_job(spark: SparkSession, root: str) -> DataFrame:
    """Live phones (not soft-deleted) that have a number."""
    p = _t(spark, root).phones
    return p.where(F.col("deleted_at").isNull() & F.col("number").isNotNull())


def status_label_job(spark: SparkSession, root: str) -> DataFrame:
    h = _t(spark, root).order_headers
    return h.select(
        F.col("id").alias("order_id"), "state",
        status_label("state", "coarse").alias("coarse"),
        status_label("state", "detailed").alias("detailed"),
        status_label("state", "outcome").alias("outcome"),
    )


def channel_label_job(spark: SparkSession, root: str) -> DataFrame:
    conf = confirmations(_t(spark, root).order_status_logs)
    return conf.select("order_id", "channel", channel_label("channel").alias("label"), channel_label("channel", strict=True).alias("strict_label"))


def attribute_channel_job(spark: SparkSession, root: str) -> DataFrame:
    from orderlens.plans.orders import order_channel_attribution

    return order_channel_attribution(_t(spark, root))


def decode_job(spark: SparkSession, root: str) -> DataFrame:
    """Shipping actor names: the automation account, agents, else the id."""
    ms = confirmations(_t(spark, root).order_status_logs, state=codes.SHIPPED)
    names = {codes.AUTOMATION_ACCOUNT: "automation", **{a: "e-commerce agent" for a in codes.ECOMMERCE_AGENTS}}
    return ms.select("order_id", "actor", F.coalesce(decode("actor", names), F.col("actor").cast("string")).alias("shipped_by"))


# --- Joins --------------------------------------------------------------------


def join_left_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines with variant, fulfilment store and mapped store (one table in two roles)."""
    t = _t(spark, root)
    stores = t.stores
    hdr = t.order_headers.select(F.col("id").alias("order_id"), "store_id", "fulfillment_center_id")
    return (
        t.line_items.join(hdr, "order_id", "left")
        .join(t.variants.select(F.col("id").alias("variant_id"), "sku"), "variant_id", "left")
        .join(stores.select(F.col("id").alias("store_id"), F.col("code").alias("store_code")), "store_id", "left")
        .join(stores.select(F.col("id").alias("fulfillment_center_id"), F.col("dc_code")), "fulfillment_center_id", "left")
    )


def join_inner_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return t.order_promotions.join(t.order_headers.withColumnRenamed("id", "order_id").select("order_id", "user_id", "state"), "order_id")


def join_left_filtered_job(spark: SparkSession, root: str) -> DataFrame:
    """Every order with its cancellation rows, unmatched orders kept; copies of a row count once."""
    t = _t(spark, root)
    cancels = t.order_status_logs.where(F.col("to_state") == codes.CANCELLED).dropDuplicates(["id"]).select("order_id", F.col("reason").alias("cancel_reason"))
    return t.order_headers.select(F.col("id").alias("order_id"), "state").join(cancels, "order_id", "left")


def join_semi_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return t.order_headers.join(t.order_status_logs.where(F.col("to_state") == codes.DELIVERED).select(F.col("order_id").alias("id")), "id", "left_semi")


def join_anti_job(spark: SparkSession, root: str) -> DataFrame:
    """Users who never placed an order; carts are no orders."""
    t = _t(spark, root)
    placed = t.order_headers.where(F.col("state") >= codes.CONFIRMED)
    return t.users.join(placed.select(F.col("user_id").alias("id")), "id", "left_anti")


def join_not_in_job(spark: SparkSession, root: str) -> DataFrame:
    from orderlens.plans.customers import null_aware_not_in_job

    return null_aware_not_in_job(spark, root)


def join_composite_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Deficits with the ordered quantity of the same order and variant."""
    t = _t(spark, root)
    ordered = t.line_items.groupBy("order_id", "variant_id").agg(F.sum("quantity").alias("order_qty"))
    return t.deficit_logs.join(ordered, ["order_id", "variant_id"], "left").withColumn(
        "order_item_key", F.concat_ws("-", F.col("order_id").cast("string"), F.col("variant_id").cast("string"))
    )


def attach_properties_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    props = property_columns(t.item_properties, {"condition": codes.CONDITION, "care": codes.ACUTE_CHRONIC}, key="variant_id")
    return t.line_items.join(props, "variant_id", "left")


# --- Aggregations -------------------------------------------------------------


def agg_max_per_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Per buyer: name and greatest live phone, as independent maxima."""
    t = _t(spark, root)
    phones = t.phones.where(F.col("deleted_at").isNull()).groupBy("user_id").agg(F.max("number").alias("number"))
    buyers = t.order_headers.where(F.col("state") >= codes.CONFIRMED).select("user_id").distinct()
    return t.users.select(F.col("id").alias("user_id"), "name").join(buyers, "user_id", "left_semi").join(phones, "user_id")


def agg_sum_count_avg_job(spark: SparkSession, root: str) -> DataFrame:
    h = _t(spark, root).order_headers
    value = to_major_units("order_total_paise")
    return h.groupBy("city_id", "state").agg(F.sum(value).alias("value"), F.count("*").alias("orders"), F.avg(value).alias("mean"))


def agg_count_distinct_job(spark: SparkSession, root: str) -> DataFrame:
    logs = _t(spark, root).order_status_logs
    return logs.groupBy("to_state").agg(F.count_distinct("order_id").alias("orders"), F.count_distinct("modified_by_id").alias("actors"))


def agg_conditional_job(spark: SparkSession, root: str) -> DataFrame:
    h = _t(spark, root).order_headers
    n = F.count(F.lit(1))
    return h.groupBy("city_id").agg(
        F.count(F.when(F.col("state") == 6, 1)).alias("delivered"),
        F.count(F.when(F.col("state") == 7, 1)).alias("cancelled"),
        F.try_divide(F.count(F.when(F.col("state") == 6, 1)), n).alias("delivered_share"),
    )


def agg_two_level_job(spark: SparkSession, root: str) -> DataFrame:
    from orderlens.plans.customers import loyalty_tiers_job

    return loyalty_tiers_job(spark, root)


def agg_having_job(spark: SparkSession, root: str) -> DataFrame:
    """Buyers with at least two delivered orders."""
    t = _t(spark, root)
    delivered = t.order_headers.where(F.col("state") == codes.DELIVERED)
    return delivered.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= 2)


def agg_string_job(spark: SparkSession, root: str) -> DataFrame:
    """Per wallet, its ledger summaries joined in time order."""
    tx = _t(spark, root).wallet_transactions
    return tx.groupBy("health_wallet_id").agg(string_agg("summary", ", ", "created_at", "summary", "id").alias("summaries"))


def distinct_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root).order_status_logs.distinct()


# --- Windows, sorts and sets ---------------------------------------------------


def window_sequence_job(spark: SparkSession, root: str) -> DataFrame:
    """Each buyer's orders numbered by confirmation time."""
    t = _t(spark, root)
    conf = confirmations(t.order_status_logs).select("order_id", "confirmed_at")
    rows = conf.join(t.order_headers.select(F.col("id").alias("order_id"), "user_id"), "order_id")
    return sequence_number(rows, ["user_id"], "confirmed_at", ["order_id"], out="nth_order")


def window_first_per_key_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    conf = confirmations(t.order_status_logs).select("order_id", "confirmed_at")
    rows = conf.join(t.order_headers.select(F.col("id").alias("order_id"), "user_id"), "order_id")
    return first_per_key(rows, ["user_id"], ["confirmed_at", "order_id"], ["order_id", "confirmed_at"])


def window_partition_sum_job(spark: SparkSession, root: str) -> DataFrame:
    h = _t(spark, root).order_headers.select("id", "user_id", "order_total_paise")
    return with_group_total(h, ["user_id"], "order_total_paise", "sum", "buyer_total_paise")


def window_partition_max_job(spark: SparkSession, root: str) -> DataFrame:
    h = _t(spark, root).order_headers.select("id", "created_by_id", "order_total_paise")
    return with_group_total(h, ["created_by_id"], "order_total_paise", "max", "creator_max_paise")


def sort_rows_job(spark: SparkSession, root: str) -> DataFrame:
    h = _t(spark, root).order_headers
    return h.orderBy(F.col("created_at").desc_nulls_first(), F.col("order_total_paise").asc_nulls_last(), "id")


def set_except_job(spark: SparkSession, root: str) -> DataFrame:
    """Buyers who confirmed before the churn cutoff minus those who did after."""
    t = _t(spark, root)
    conf = t.order_status_logs.where(F.col("to_state") == codes.CONFIRMED).join(
        t.order_headers.select(F.col("id").alias("order_id"), "user_id"), "order_id"
    )
    cut = ts_lit(D.CHURN_CUTOFF)
    return set_except(conf.where(F.col("state_changed_on") < cut).select("user_id"), conf.where(F.col("state_changed_on") > cut).select("user_id"))


def set_union_all_job(spark: SparkSession, root: str) -> DataFrame:
    from orderlens.plans.customers import acute_chronic_master_job

    labelled = acute_chronic_master_job(spark, root)
    others = _t(spark, root).order_headers.select("user_id").distinct().join(labelled, "user_id", "left_anti")
    return union_all(labelled, others.withColumn("label", F.lit(None).cast("string")))


def stack_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    from orderlens.plans.funnels import open_funnel_job

    wide = open_funnel_job(spark, root).withColumn("cohort", F.lit("since 2025-03-31"))
    steps = {c: c for c in ["registered", "otp_requested", "otp_verified", "any_order", "placed_order"]}
    return stack_metrics(wide, ["cohort"], steps)


# --- Scalar functions -----------------------------------------------------------


def to_major_units_job(spark: SparkSession, root: str) -> DataFrame:
    h = _t(spark, root).order_headers
    return h.select("id", to_major_units("order_total_paise").alias("exact"), to_major_units("order_total_paise", truncate=True).alias("truncated"))


def to_local_time_job(spark: SparkSession, root: str) -> DataFrame:
    logs = _t(spark, root).order_status_logs
    return logs.select("id", "state_changed_on", to_local_time("state_changed_on").alias("local_time"))


def slot_bounds_job(spark: SparkSession, root: str) -> DataFrame:
    h = _t(spark, root).order_headers
    start, end = slot_bounds("slot_date", "slot_description")
    return h.select("id", "slot_date", "slot_description", start.alias("slot_start"), end.alias("slot_end"))


def date_parts_job(spark: SparkSession, root: str) -> DataFrame:
    h = _t(spark, root).order_headers
    parts = date_parts("created_at")
    return h.select("id", *[v.alias(k) for k, v in parts.items()])


def month_bucket_job(spark: SparkSession, root: str) -> DataFrame:
    h = _t(spark, root).order_headers
    return h.groupBy(month_start("created_at").alias("month")).agg(F.count(F.lit(1)).alias("orders"))


def clock_offset_job(spark: SparkSession, root: str) -> DataFrame:
    """Users registered within 12 months of the report clock."""
    return _t(spark, root).users.where(F.col("created_at") >= ts_lit(months_back(D.REPORT_CLOCK, 12)))


def concat_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Display keys built from mixed types, skipping NULLs."""
    li = _t(spark, root).line_items
    return li.select("id", F.concat_ws("", F.lit("HX"), F.col("variant_id").cast("string"), F.col("quantity").cast("string")).alias("key"))


def coalesce_default_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return t.order_headers.join(t.users.select(F.col("id").alias("user_id"), "is_partner"), "user_id", "left").select(
        F.col("id").alias("order_id"),
        F.coalesce("delivery_remarks", F.lit("")).alias("remarks"),
        F.coalesce("is_partner", F.lit(False)).alias("is_partner"),
        F.coalesce("slot_date", F.to_date("created_at")).alias("slot_date"),
    )
