"""Declared schemas of the source extracts.

Every timestamp column is ``timestamp_ntz`` holding UTC. Money columns named
``*_paise`` are hundredths of a rupee. ``REQUIRED`` names the columns a row
must carry to be usable; the loader checks that they exist, and the ingest job
quarantines rows where they are NULL.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "ts": TimestampNTZType(),
}


def _schema(spec: str) -> StructType:
    """Build a StructType from ``"name type, name type, ..."``."""
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


# The twelve extracts the reports read.
SCHEMAS: dict[str, StructType] = {
    "stores": _schema(
        "id bigint, code string, store_name string, eg_code string, dc_code string, "
        "city_id int, area_id bigint, area_name string, pincode string, "
        "fulfillment_center_level int, delivery_tat int"
    ),
    "variants": _schema(
        "id bigint, product_id bigint, sku string, name string, product_name string, "
        "category_id bigint, category_name string"
    ),
    "item_properties": _schema("id bigint, item_id bigint, property_id int, property_value string"),
    "users": _schema(
        "id bigint, name string, email string, roles string, registration_source int, "
        "is_partner boolean, created_at ts"
    ),
    "phones": _schema(
        "id bigint, user_id bigint, number string, otp_requested_at ts, otp_verified_at ts, deleted_at ts"
    ),
    "order_headers": _schema(
        "id bigint, user_id bigint, created_by_id bigint, customer_id bigint, store_id bigint, "
        "fulfillment_center_id bigint, shipping_address_id bigint, order_total_paise bigint, "
        "shipping_total_paise bigint, state int, city_id int, delivery_remarks string, "
        "payment_method string, doctor_names string, auto_completed boolean, created_at ts, "
        "slot_date date, slot_description string, shipping_pincode string"
    ),
    "order_status_logs": _schema(
        "id bigint, order_id bigint, modified_by_id bigint, from_state int, to_state int, "
        "channel int, state_changed_on ts, reason string, remarks string"
    ),
    "line_items": _schema(
        "id bigint, order_id bigint, variant_id bigint, quantity bigint, mrp_paise bigint, "
        "sales_price_paise bigint, total_paise bigint, discount_amount_paise bigint"
    ),
    "deficit_logs": _schema(
        "id bigint, order_id bigint, variant_id bigint, warehouse_id bigint, area_id bigint, "
        "deficit_quantity bigint, created_at ts"
    ),
    "order_promotions": _schema(
        "id bigint, order_id bigint, promotion_id bigint, promotion_name string, coupon_code string, "
        "starts_at ts, expires_at ts, promotion_updated_at ts, promotion_total_paise bigint, "
        "cash_back_total_paise bigint"
    ),
    "health_wallets": _schema(
        "id bigint, user_id bigint, earned_points bigint, spent_points bigint, "
        "available_points bigint, updated_at ts"
    ),
    "wallet_transactions": _schema(
        "id bigint, health_wallet_id bigint, points bigint, transaction_type string, summary string, "
        "created_at ts"
    ),
}

# Tables beside the order extracts: delivery areas, stock, store assignment and
# invoices are extracts too; integration calls, stock payloads and store
# managers come from other systems and are passed in by the caller.
AUXILIARY_SCHEMAS: dict[str, StructType] = {
    "area_warehouses": _schema(
        "id bigint, area_id bigint, area_name string, pincode string, city_id int, warehouse_id bigint, "
        "fulfillment_center_level int, delivery_tat int"
    ),
    "warehouse_variants": _schema(
        "id bigint, warehouse_id bigint, variant_id bigint, available_quantity bigint, last_synced_at ts"
    ),
    "order_assignments": _schema("id bigint, order_id bigint, action string, created_at ts"),
    # One row per billed item; amount, wallet amount and invoiced_at are the whole invoice's.
    "invoice_items": _schema(
        "id bigint, invoice_id bigint, order_id bigint, amount_paise bigint, wallet_amount bigint, invoiced_at ts, "
        "variant_id bigint, quantity bigint, shipped_qty bigint, created_at ts"
    ),
    "sync_services": _schema(
        "id bigint, order_id bigint, type string, type_order_id string, type_of_api string, "
        "error_message string, status int, retry_counts int, created_at ts, updated_at ts"
    ),
    "stock_sync_requests": _schema("id bigint, parameters string, created_at ts"),
    "store_managers": _schema("user_id bigint, warehouse_id bigint"),
}

# Columns a row must carry: the key, the parent key of child tables, and the
# event time of the status log.
REQUIRED: dict[str, tuple[str, ...]] = {
    "stores": ("id",),
    "variants": ("id",),
    "item_properties": ("id",),
    "users": ("id",),
    "phones": ("id", "user_id"),
    "order_headers": ("id",),
    "order_status_logs": ("id", "order_id", "state_changed_on"),
    "line_items": ("id", "order_id"),
    "deficit_logs": ("id", "order_id"),
    "order_promotions": ("id", "order_id"),
    "health_wallets": ("id", "user_id"),
    "wallet_transactions": ("id", "health_wallet_id"),
}

# Main event-time column of each extract, used to partition landed tables.
EVENT_TIME: dict[str, str | None] = {
    "stores": None,
    "variants": None,
    "item_properties": None,
    "users": "created_at",
    "phones": None,
    "order_headers": "created_at",
    "order_status_logs": "state_changed_on",
    "line_items": None,
    "deficit_logs": "created_at",
    "order_promotions": "promotion_updated_at",
    "health_wallets": "updated_at",
    "wallet_transactions": "created_at",
}


def schema_of(name: str) -> StructType:
    if name in SCHEMAS:
        return SCHEMAS[name]
    if name in AUXILIARY_SCHEMAS:
        return AUXILIARY_SCHEMAS[name]
    raise KeyError(f"no declared schema for table {name!r}")
