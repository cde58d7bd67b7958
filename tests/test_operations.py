"""Hand-made cases for the stock, sync, staff and invoice reports.

Store names, codes, payloads and error texts below are made up for the tests.
"""

from datetime import datetime

from orderlens.plans import inventory
from tests.builders import tables, ts

STORES = [
    {"id": 1, "code": "S1", "store_name": "One", "eg_code": "EG01", "dc_code": "D", "city_id": 13, "area_id": 1, "area_name": "a"},
    {"id": 2, "code": "S2", "store_name": "Two", "eg_code": "EG01", "dc_code": "D", "city_id": 13, "area_id": 2, "area_name": "b"},
    {"id": 3, "code": "S3", "store_name": "Three", "eg_code": None, "dc_code": "D", "city_id": 9, "area_id": 3, "area_name": "c"},
]
STOCK = [
    {"warehouse_id": 1, "variant_id": 200010, "available_quantity": 4, "last_synced_at": ts("2025-06-29 20:00")},
    {"warehouse_id": 2, "variant_id": 200010, "available_quantity": 0, "last_synced_at": ts("2025-06-30 09:00")},
    {"warehouse_id": 3, "variant_id": 200011, "available_quantity": 7, "last_synced_at": ts("2025-06-01 09:00")},
]


def test_inventory_dump_labels_and_codes(spark):
    t = tables(
        spark,
        stores=STORES,
        warehouse_variants=STOCK,
        item_properties=[{"id": 1, "item_id": 200010, "property_id": 1184, "property_value": "ERP-9"}],
    )
    got = sorted(tuple(r) for r in inventory.inventory_dump(t, {1: "Main"}, "HX").collect())
    assert got == [
        (1, "Main", "HX200010", 200010, 4, "ERP-9"),
        (2, "S2", "HX200010", 200010, 0, "ERP-9"),
        (3, "S3", "HX200011", 200011, 7, None),
    ]


def test_stock_sync_status_per_erp_code_and_day(spark):
    t = tables(spark, stores=STORES, warehouse_variants=STOCK)
    rows = {r.eg_code: r for r in inventory.stock_sync_status(t).collect()}
    assert set(rows) == {"EG01"}
    assert (rows["EG01"].code, rows["EG01"].last_synced_at) == ("S2", datetime(2025, 6, 30, 9, 0))
    # Local 2025-06-30 runs from 2025-06-29 18:30 UTC: both stores synced that day.
    today = inventory.stock_sync_status(t, datetime(2025, 6, 30)).collect()
    assert [r.last_synced_at for r in today] == [datetime(2025, 6, 30, 9, 0)]


def test_sync_failures_of_yesterday(spark):
    base = {"order_id": 1, "type": "order_push", "type_order_id": "X", "type_of_api": "POST", "created_at": ts("2025-06-28 00:00")}
    t = tables(
        spark,
        sync_services=[
            {**base, "id": 1, "status": 2, "retry_counts": 3, "error_message": "timeout", "updated_at": ts("2025-06-29 10:00")},
            {**base, "id": 2, "status": 0, "retry_counts": 0, "updated_at": ts("2025-06-29 23:59")},
            {**base, "id": 3, "status": 1, "retry_counts": 0, "updated_at": ts("2025-06-29 10:00")},
            {**base, "id": 4, "status": 2, "retry_counts": 1, "updated_at": ts("2025-06-30 01:00")},
            {**base, "id": 5, "status": 2, "retry_counts": 1, "updated_at": ts("2025-06-29 01:00"), "type": "stock_pull"},
        ],
    )
    got = sorted((r.sync_id, r.status, r.retry_counts) for r in inventory.sync_failures(t, datetime(2025, 6, 30, 12), ["order_push"]).collect())
    assert got == [(1, "failure", 3), (2, "pending", 0)]


def test_sync_request_search_needs_both_codes(spark):
    t = tables(
        spark,
        stock_sync_requests=[
            {"id": 1, "parameters": '{"store":"EG0390","item":"IT7"}', "created_at": ts("2025-06-01 00:00")},
            {"id": 2, "parameters": '{"store":"EG0391","item":"IT7"}', "created_at": ts("2025-06-01 00:00")},
            {"id": 3, "parameters": '{"store":"EG0390","item":"IT8"}', "created_at": ts("2025-06-01 00:00")},
            {"id": 4, "parameters": None, "created_at": ts("2025-06-01 00:00")},
        ],
    )
    assert [r.id for r in inventory.sync_request_search(t, "IT7", "0390").collect()] == [1]


def test_store_staff_keeps_managers_of_unknown_users(spark):
    t = tables(
        spark,
        stores=STORES,
        users=[{"id": 50, "name": "Asha", "email": "a@example.test", "created_at": ts("2024-01-01 00:00")}],
        store_managers=[{"user_id": 50, "warehouse_id": 1}, {"user_id": 51, "warehouse_id": 2}],
    )
    got = sorted((r.warehouse_id, r.store_code, r.name) for r in inventory.store_staff(t).collect())
    assert got == [(1, "S1", "Asha"), (2, "S2", None)]


def test_shipped_quantities_group_on_both_ids(spark):
    t = tables(
        spark,
        invoice_items=[
            {"id": 1, "invoice_id": 10, "invoiced_at": ts("2025-01-05 00:00"), "order_id": 1, "variant_id": 23, "quantity": 2, "shipped_qty": 1, "created_at": ts("2025-01-05 00:00")},
            {"id": 2, "invoice_id": 10, "invoiced_at": ts("2025-01-05 00:00"), "order_id": 1, "variant_id": 23, "quantity": 1, "shipped_qty": 1, "created_at": ts("2023-01-05 00:00")},
            {"id": 3, "invoice_id": 11, "invoiced_at": ts("2025-01-05 00:00"), "order_id": 12, "variant_id": 3, "quantity": 5, "shipped_qty": 5, "created_at": ts("2025-01-05 00:00")},
            {"id": 4, "invoice_id": 12, "invoiced_at": ts("2023-01-05 00:00"), "order_id": 1, "variant_id": 23, "quantity": 9, "shipped_qty": 9, "created_at": ts("2023-01-05 00:00")},
        ],
    )
    since = datetime(2024, 1, 1)
    plain = sorted(tuple(r) for r in inventory.shipped_quantities(t, since).collect())
    assert plain == [(1, 23, 3, 2), (12, 3, 5, 5)]
    keyed = sorted((r.order_id, r.invoiced_qty, r.order_item_key) for r in inventory.shipped_quantities(t, since, keyed=True).collect())
    assert keyed == [(1, 2, "1-23"), (12, 5, "12-3")]
    keys = sorted((r.order_id, r.invoice_key) for r in inventory.invoice_extract(t, since, "keys").collect())
    assert keys == [(1, "1-10"), (12, "12-11")]
