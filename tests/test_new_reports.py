"""Hand-made cases for the full order report, stock, invoices, refills, cohorts and coupons.

All ids, names, numbers and amounts are made up for the tests.
"""

from datetime import date
from decimal import Decimal

from orderlens.functions.periods import Period
from orderlens.plans import full_report, inventory, promotions, retention
from tests.builders import tables, ts
from tests.test_traps import MAY_JUNE, log


def test_full_report_columns(spark):
    t = tables(
        spark,
        order_headers=[dict(
            id=1, user_id=10, store_id=5, fulfillment_center_id=6, state=4, city_id=13, order_total_paise=12399, shipping_total_paise=4950,
            delivery_remarks="ASSIST", payment_method="cod", slot_date=date(2025, 6, 3), slot_description=" 10 - 14", shipping_pincode=" 500001",
        )],
        users=[dict(id=10, name="Buyer", created_at=ts("2025-05-01 10:00")), dict(id=21, name="Agent")],
        stores=[dict(id=5, code="S5"), dict(id=6, code="F6")],
        phones=[dict(id=1, user_id=10, number="51"), dict(id=2, user_id=10, number="52")],
        order_status_logs=[
            log(1, 1, 3, "2025-06-02 10:00", channel=0, actor=21), log(2, 1, 4, "2025-06-02 12:00", actor=8),
            log(3, 1, 4, "2025-06-02 13:00", actor=9), log(4, 1, 6, "2025-06-03 04:29"), log(4, 1, 6, "2025-06-03 04:29"),
        ],
        # Two items of one invoice, and a later one without a time.
        invoice_items=[
            dict(id=1, order_id=1, invoice_id=7, amount_paise=10099, wallet_amount=3, invoiced_at=ts("2025-06-02 11:00")),
            dict(id=2, order_id=1, invoice_id=7, amount_paise=10099, wallet_amount=3, invoiced_at=ts("2025-06-02 11:00")),
            dict(id=3, order_id=1, invoice_id=8, amount_paise=500, wallet_amount=0),
        ],
        order_assignments=[dict(id=1, order_id=1, action="accept"), dict(id=2, order_id=1, action="reject"), dict(id=3, order_id=1), dict(id=4, order_id=1, action="reassign")],
        order_promotions=[dict(id=i, order_id=1, promotion_id=504, promotion_total_paise=199) for i in (1, 2)],
    )
    args = (t, MAY_JUNE, ts("2022-12-31 18:30"), ts("2025-07-01 00:00"))
    (row,) = full_report.order_report_full(*args).collect()
    assert (row.created_by_id, row.user_name, row.number, row.registration_date, row.new_flag) == (10, "Buyer", "52", ts("2025-05-01 10:00"), "1st Order")
    assert (row.status, row.detailed_status, row.order_value, row.shipping_charge) == ("In-Progress", "shipped", Decimal("123.99"), Decimal("49.50"))
    assert (row.channel_name, row.channel2, row.modified_by, row.shipped_by) == ("Call Center", "Partner", "Agent", "Courier API")
    assert (row.fulfillment_center, row.actual_mapped_dc, row.pincode) == ("F6", "S5", " 500001")
    assert (row.exp_delivery_start, row.exp_delivery_end, row.delivery_flag) == (ts("2025-06-03 10:00"), ts("2025-06-03 14:00"), "Early")
    assert (row.invoiced_amt, row.wallet_amount, row.order_action) == (Decimal("100.00"), 3, "rejected")
    many = full_report.order_report_four_months_full(*args).collect()
    assert [(r.order_promotion_id, r.amount_discounted, r.order_value) for r in many] == [(1, Decimal("1.00"), row.order_value), (2, Decimal("1.00"), row.order_value)]


def test_month_ends_see_no_later_rows(spark):
    """Order 1 is confirmed in January and again in February, where order 2 comes first; order 3 has no header."""
    t = tables(
        spark,
        users=[dict(id=10, created_at=ts("2024-01-05"))],
        order_headers=[dict(id=i, user_id=10, state=7) for i in (1, 2)],
        order_status_logs=[
            log(1, 1, 3, "2024-01-10"), log(2, 1, 6, "2024-01-31 18:29"), log(3, 1, 3, "2024-02-20"), log(4, 2, 3, "2024-02-10"), log(5, 1, 7, "2024-03-01"),
            log(6, 3, 3, "2024-02-10"),
        ],
    )
    rows = full_report.order_report_month_ends(t, [date(2024, 1, 1), date(2024, 2, 1)]).collect()
    got = sorted((r.month.month, r.order_id, r.status, r.nth_order, r.new_flag) for r in rows)
    assert got == [
        (1, 1, "Delivered", 1, "1st Order"), (2, 1, "In-Progress", 2, "Not First Order"),
        (2, 2, "In-Progress", 1, "1st Order"), (2, 3, "In-Progress", None, "Not First Order"),
    ]


def test_refill_rhythm_counts_days(spark):
    days = ["2025-03-01", "2025-03-31", "2025-05-05", "2025-05-05"]
    t = tables(
        spark,
        order_headers=[dict(id=i, user_id=1, state=6) for i in range(4)],
        order_status_logs=[log(i, i, 3, f"{d} 06:00") for i, d in enumerate(days)],
        line_items=[dict(id=i, order_id=i, variant_id=5) for i in range(4)] + [dict(id=9, order_id=0, variant_id=6)],
        item_properties=[dict(id=1, item_id=5, property_id=1352, property_value="CHRONIC "), dict(id=2, item_id=5, property_id=1352, property_value="Acute"), dict(id=3, item_id=6, property_id=1352, property_value="chronic")],
    )
    assert [tuple(r) for r in retention.refill_due(t).collect()] == [(1, 5, 3, date(2025, 5, 5), 32, date(2025, 6, 6), None)]


def test_cohorts_have_every_month(spark):
    t = tables(
        spark,
        order_headers=[dict(id=i, user_id=u, order_total_paise=p) for i, u, p in ((1, 1, 100), (2, 1, 50), (3, 2, None))],
        order_status_logs=[log(1, 1, 3, "2025-01-10"), log(2, 2, 3, "2025-03-10"), log(3, 3, 3, "2025-01-31 18:30"), log(4, 9, 3, "2025-01-10")],
    )
    rows = retention.reorder_cohorts(t, Period("2024-12-31 18:30", "2025-03-31 18:30", "left")).collect()
    got = sorted((r.cohort_month.month, r.months_since, r.cohort_buyers, r.active_buyers, r.orders, str(r.order_value)) for r in rows)
    assert got == [(1, 0, 1, 1, 1, "1.00"), (1, 1, 1, 0, 0, "0.00"), (1, 2, 1, 1, 1, "0.50"), (2, 0, 1, 1, 1, "0.00"), (2, 1, 1, 0, 0, "0.00")]


def test_shipment_outcomes(spark):
    """Ordered, deficit, shipped: every outcome, a substitute, and a variant that only lacked stock."""
    cases = {1: (5, 2, 3), 2: (5, 1, 3), 3: (2, None, 2), 4: (2, None, 3), 5: (None, None, 1)}
    t = tables(
        spark,
        line_items=[dict(id=v, order_id=1, variant_id=v, quantity=q) for v, (q, _, _) in cases.items() if q] + [dict(id=8, order_id=2, variant_id=1, quantity=1)],
        deficit_logs=[dict(id=v, order_id=1, variant_id=v, deficit_quantity=d) for v, (_, d, _) in cases.items() if d] + [dict(id=9, order_id=1, variant_id=77, deficit_quantity=1)],
        invoice_items=[dict(id=10 * v + i, order_id=1, invoice_id=i, variant_id=v, shipped_qty=s if i else None) for v, (_, _, s) in cases.items() for i in (0, 1)],
    )
    got = {r.variant_id: r.outcome for r in inventory.shipment_reconciliation(t).collect()}
    assert got == {1: "stock-out", 2: "unexplained", 3: "complete", 4: "over", 5: "not ordered"}


def test_coupon_buyers_who_return(spark):
    """Buyer 1 orders twice at one time, which is no return; buyer 2 comes back without the promotion; order 9 has no header."""
    t = tables(
        spark,
        order_headers=[dict(id=i, user_id=u, state=6, order_total_paise=100) for i, u in ((1, 1), (2, 1), (3, 2), (4, 2))],
        order_status_logs=[log(1, 1, 3, "2025-01-01"), log(2, 2, 3, "2025-01-01"), log(3, 3, 3, "2025-01-01"), log(4, 4, 3, "2025-01-02")],
        order_promotions=[dict(id=i, order_id=o, promotion_id=7, promotion_total_paise=50, promotion_updated_at=ts("2025-01-01")) for i, o in enumerate((1, 2, 3, 3, 9))],
    )
    (r,) = promotions.coupon_performance(t).collect()
    assert (r.orders, r.delivered_value, r.discount, r.first_orders, r.buyers, r.returning_buyers) == (3, Decimal("3.00"), Decimal("2.00"), 2, 2, 1)
    assert retention.refill_due(t).count() == 0


def test_reorder_quantity(spark):
    t = tables(
        spark,
        order_headers=[dict(id=1, store_id=5)],
        order_status_logs=[log(1, 1, 3, "2025-06-10")],
        line_items=[dict(id=i, order_id=1, variant_id=v, quantity=12) for i, v in enumerate((1, 2, 3))],
        deficit_logs=[dict(id=1, order_id=1, variant_id=1, deficit_quantity=2), dict(id=2, order_id=1, variant_id=9, deficit_quantity=2)],
        warehouse_variants=[
            dict(id=1, warehouse_id=5, variant_id=1, available_quantity=5, last_synced_at=ts("2025-06-02")), dict(id=2, warehouse_id=5, variant_id=1, available_quantity=99),
            dict(id=3, warehouse_id=5, variant_id=2, available_quantity=-3),
        ],
    )
    rows = inventory.store_replenishment(t, MAY_JUNE).collect()
    assert sorted((r.variant_id, r.deficit_qty, r.available_quantity, r.reorder_qty) for r in rows) == [(1, 2, 5, 7), (2, 0, -3, 12), (3, 0, None, 12)]
