"""Hand-made cases for the semantic decisions of the reports.

All names, numbers and ids below are made up for the tests.
"""

from datetime import date, datetime

from orderlens.functions.money import to_major_units
from orderlens.functions.periods import Period
from orderlens.functions.timefn import to_local_time
from orderlens.plans import alerts, customers, funnels, inventory, orders, promotions, sales
from orderlens.sources.files import publish_snapshot
from tests.builders import tables, ts

MAY_JUNE = Period("2025-05-31 18:30", "2025-07-01 00:00", "right")


def log(i, order, to_state, at, channel=None, actor=None, from_state=None, reason=None):
    return {
        "id": i, "order_id": order, "to_state": to_state, "state_changed_on": ts(at), "channel": channel,
        "modified_by_id": actor, "from_state": from_state, "reason": reason,
    }


def test_money_exact_and_truncated(spark):
    row = spark.createDataFrame([(12399,)], "p long").select(
        to_major_units("p").cast("string").alias("exact"), to_major_units("p", truncate=True).cast("string").alias("cut")
    ).first()
    assert (row.exact, row.cut) == ("123.99", "123.00")


def test_local_time_and_utc_tier_month(spark):
    t = tables(
        spark,
        order_headers=[{"id": 1, "user_id": 10, "state": 6, "created_at": ts("2024-01-30 00:00"), "order_total_paise": 10000}],
        order_status_logs=[log(1, 1, 3, "2024-01-31 18:31")],
    )
    shown = spark.createDataFrame([(ts("2024-01-31 18:31"),)], "t timestamp_ntz").select(to_local_time("t").alias("x")).first().x
    assert shown == datetime(2024, 2, 1, 0, 1)
    tiers = customers.loyalty_tiers(t, datetime(2023, 12, 31)).first()
    assert tiers.active_months == 1 and tiers.total_orders == 1


def test_order_report_reduces_each_side_to_one_row(spark):
    t = tables(
        spark,
        order_headers=[{"id": 1, "user_id": 10, "state": 6, "created_at": ts("2025-06-01 00:00"), "order_total_paise": 500}],
        users=[{"id": 10, "created_at": ts("2025-06-01 00:00")}],
        phones=[
            {"id": 1, "user_id": 10, "number": "5000000001"},
            {"id": 2, "user_id": 10, "number": "5000000002"},
            {"id": 3, "user_id": 10, "number": "5999999999", "deleted_at": ts("2025-06-02 00:00")},
        ],
        order_status_logs=[
            log(1, 1, 3, "2025-06-02 10:00", channel=1),
            log(2, 1, 6, "2025-06-03 10:00"),
            log(3, 1, 6, "2025-06-04 10:00"),
            log(3, 1, 6, "2025-06-04 10:00"),
        ],
    )
    rows = orders.order_report(t, MAY_JUNE, datetime(2022, 12, 31, 18, 30), datetime(2025, 7, 1)).collect()
    assert len(rows) == 1
    assert rows[0].delivered_date == datetime(2025, 6, 4, 15, 30)
    assert rows[0].number == "5000000002"
    assert rows[0].new_flag == "1st Order"


def test_confirmation_maxima_are_independent(spark):
    t = tables(spark, order_status_logs=[log(1, 1, 3, "2025-06-02 10:00", channel=4, actor=5), log(2, 1, 3, "2025-06-02 11:00", channel=0, actor=9)])
    r = orders.order_milestones(t, MAY_JUNE).first()
    assert (r.confirmed_at, r.confirm_channel, r.confirm_actor) == (datetime(2025, 6, 2, 11, 0), 4, 9)


def test_nth_order_is_period_relative_and_first_order_ranked_before_filters(spark):
    t = tables(
        spark,
        order_headers=[
            {"id": 1, "user_id": 10, "state": 6, "created_at": ts("2025-05-10 00:00")},
            {"id": 2, "user_id": 10, "state": 6, "created_at": ts("2025-06-10 00:00")},
            {"id": 3, "user_id": 11, "state": 6, "created_at": ts("2025-06-10 00:00")},
        ],
        users=[{"id": 10, "created_at": ts("2025-01-01 00:00")}, {"id": 11, "created_at": ts("2024-05-01 00:00")}],
        order_status_logs=[log(1, 1, 3, "2025-05-11 10:00"), log(2, 2, 3, "2025-06-11 10:00"), log(3, 3, 3, "2025-06-11 10:00")],
    )
    rows = {r.order_id: r for r in orders.order_report(t, MAY_JUNE, datetime(2022, 12, 31, 18, 30), datetime(2025, 7, 1)).collect()}
    assert set(rows) == {2, 3}
    assert (rows[2].nth_order, rows[2].new_flag) == (1, "Not First Order")
    # Registered 14 months before the clock: never a first order.
    assert rows[3].new_flag == "Not First Order"


def test_wallet_totals_are_not_multiplied(spark):
    tx = [
        {"id": i, "health_wallet_id": 1, "points": p, "transaction_type": k, "summary": f"s{i}", "created_at": ts(f"2025-01-0{i} 00:00")}
        for i, (p, k) in enumerate([(10, "credit"), (20, "credit"), (1, "debit"), (2, "debit"), (3, "debit")], start=1)
    ]
    t = tables(spark, wallet_transactions=tx, health_wallets=[{"id": 1, "user_id": 5, "earned_points": 30, "spent_points": 6, "updated_at": ts("2025-02-01 00:00")}])
    r = promotions.wallet_statement(t, datetime(2024, 1, 1)).first()
    assert (r.total_credit_points, r.total_debit_points) == (30, 6)
    assert r.credit_summary == "s1, s2" and r.debit_summary == "s3, s4, s5"


def test_null_actor_empties_not_in_only(spark):
    t = tables(
        spark,
        users=[{"id": 10, "created_at": ts("2025-05-05 00:00"), "registration_source": 1}],
        phones=[{"id": 1, "user_id": 10, "number": "5000000001"}],
        order_status_logs=[log(1, 1, 3, "2025-05-06 00:00", actor=None)],
    )
    period = Period("2025-04-30 18:30", "2025-05-31 18:30", "left")
    assert customers.registered_not_ordered_strict(t, period).count() == 0
    assert customers.registered_not_ordered(t, period).count() == 1


def test_order_and_variant_are_two_keys(spark):
    t = tables(
        spark,
        order_status_logs=[log(1, 1, 3, "2025-06-02 00:00"), log(2, 12, 3, "2025-06-02 00:00")],
        line_items=[{"id": 1, "order_id": 1, "variant_id": 23, "quantity": 2}, {"id": 2, "order_id": 12, "variant_id": 3, "quantity": 5}],
        deficit_logs=[{"id": 1, "order_id": 1, "variant_id": 23, "deficit_quantity": 1, "created_at": ts("2025-06-02 00:00")}],
    )
    rows = {r.variant_id: r for r in inventory.variant_bounce_rate(t, MAY_JUNE).collect()}
    assert (rows[23].ordered_qty, rows[23].bounced_orders) == (2, 1)
    assert (rows[3].ordered_qty, rows[3].bounced_orders) == (5, 0)


def test_delivery_slots(spark):
    deliveries = {1: "2025-06-02 04:29", 2: "2025-06-02 04:30", 3: "2025-06-02 08:30", 4: "2025-06-02 08:31", 5: None}
    headers = [{"id": i, "user_id": 1, "state": 6, "created_at": ts("2025-06-01 00:00"), "slot_date": date(2025, 6, 2), "slot_description": "10 - 14"} for i in deliveries]
    headers += [
        {"id": 6, "user_id": 1, "state": 6, "created_at": ts("2025-06-01 00:00")},
        {"id": 7, "user_id": 1, "state": 6, "created_at": ts("2025-06-01 00:00"), "slot_date": date(2025, 6, 2), "slot_description": "14-"},
        {"id": 8, "user_id": 1, "state": 6, "created_at": ts("2025-06-01 00:00"), "slot_date": date(2025, 6, 2), "slot_description": " 20:30-24 "},
    ]
    logs = [log(100 + i, i, 3, "2025-06-01 10:00") for i in range(1, 9)]
    logs += [log(200 + i, i, 6, at) for i, at in deliveries.items() if at]
    logs += [log(206, 6, 6, "2025-06-02 04:30"), log(207, 7, 6, "2025-06-02 04:30")]
    t = tables(spark, order_headers=headers, order_status_logs=logs)
    rows = {r.order_id: r for r in orders.delivery_adherence(t, MAY_JUNE).collect()}
    assert [rows[i].flag for i in range(1, 6)] == ["Early", "Between Slot", "Between Slot", "Delay", "Undelivered"]
    assert rows[6].flag == "Between Slot" and rows[6].slot_start is None
    assert rows[7].slot_start is None and rows[7].slot_end is None
    assert (rows[8].slot_start, rows[8].slot_end) == (datetime(2025, 6, 2, 20, 30), datetime(2025, 6, 3, 0, 0))


def test_channel_summary_shares_have_distinct_columns(spark):
    states = [6, 6, 7, 3]
    t = tables(
        spark,
        order_headers=[{"id": i, "user_id": 1, "state": s, "city_id": 13, "created_at": ts("2025-06-01 00:00"), "order_total_paise": 12399} for i, s in enumerate(states, 1)],
        users=[{"id": 1, "created_at": ts("2025-01-01 00:00")}],
        order_status_logs=[log(i, i, 3, "2025-06-02 00:00", channel=4) for i in range(1, 5)],
    )
    r = orders.channel_summary(t, Period("2025-05-31 18:30", "2025-06-30 18:30", "both")).first()
    assert (r.delivered_share, r.cancelled_share, r.in_progress_share) == (0.5, 0.25, 0.25)
    assert str(r.delivered_value) == "246.00" and str(r.order_value) == "492.00"


def test_new_user_sequence_sum_and_creator_count(spark):
    since = datetime(2025, 3, 31, 18, 30)
    t = tables(
        spark,
        users=[{"id": 10, "created_at": ts("2025-04-02 00:00"), "registration_source": 1}],
        order_headers=[{"id": i, "user_id": 10, "created_by_id": 10, "state": 6, "city_id": 13, "created_at": ts("2025-04-10 00:00")} for i in (1, 2, 3, 4)],
        order_status_logs=[log(1, 1, 3, "2025-04-11 00:00"), log(2, 2, 3, "2025-04-11 00:00"), log(3, 3, 3, "2025-04-12 00:00")],
    )
    rows = {r.order_id: r for r in sales.new_user_order_sequence(t, since, datetime(2025, 7, 1)).collect()}
    # Ties go to the lower order id; the unconfirmed order comes last.
    assert [rows[i].seq for i in (1, 2, 3, 4)] == [1, 2, 3, 4]
    assert {r.sequence_sum for r in rows.values()} == {10} and {r.order_count for r in rows.values()} == {4}


def test_churn_cutoff_is_on_neither_side(spark):
    t = tables(
        spark,
        order_headers=[{"id": 1, "user_id": 10, "state": 6, "created_at": ts("2025-01-01 00:00")}, {"id": 2, "user_id": 10, "state": 6, "created_at": ts("2025-03-31 00:00")}],
        order_status_logs=[log(1, 1, 3, "2025-02-01 00:00", channel=1), log(2, 2, 3, "2025-03-31 18:30", channel=1)],
    )
    assert [r.user_id for r in customers.churned_customers(t, datetime(2025, 3, 31, 18, 30)).collect()] == [10]


def test_mean_ticket_is_mean_of_monthly_means(spark):
    totals = [(1, 10000, "2025-01-05"), (2, 10000, "2025-01-06"), (3, 100000, "2025-02-05")]
    t = tables(
        spark,
        order_headers=[{"id": i, "user_id": 10, "state": 6, "created_at": ts(d + " 00:00"), "order_total_paise": p} for i, p, d in totals],
        order_status_logs=[log(i, i, 3, d + " 10:00") for i, _, d in totals],
    )
    r = customers.loyalty_tiers(t, datetime(2024, 1, 1)).first()
    assert r.avg_ticket_size == 550.0 and r.avg_monthly_orders == 1.5


def test_publish_replaces_all_rows(spark, scratch):
    target = f"{scratch}/snap"
    publish_snapshot(spark.range(5), [target, f"{scratch}/copy"])
    publish_snapshot(spark.range(3), [target, f"{scratch}/copy"])
    assert spark.read.parquet(target).count() == 3 and spark.read.parquet(f"{scratch}/copy").count() == 3


def test_funnel_counts_actor_of_cohort_order_once(spark):
    t = tables(
        spark,
        users=[{"id": 10, "created_at": ts("2025-01-10 00:00"), "registration_source": 1}, {"id": 99, "created_at": ts("2024-01-10 00:00")}],
        order_headers=[{"id": 1, "user_id": 10, "state": 6, "created_at": ts("2025-03-01 00:00")}],
        order_status_logs=[log(1, 1, 3, "2025-03-10 00:00", channel=1, actor=99), log(2, 1, 3, "2025-03-11 00:00", channel=1, actor=99)],
    )
    got = funnels.signup_funnel(t, spark, date(2025, 1, 1), date(2025, 3, 1), [1]).where("source = 1")
    counts = {(r.month, r.step): r["count"] for r in got.collect()}
    assert counts[(date(2025, 1, 1), "Placed_Order")] == 1
    assert counts[(date(2025, 3, 1), "Placed_Order")] == 0
    assert len(counts) == 12


def test_sibling_store_sharing_erp_code_is_not_stale(spark):
    t = tables(
        spark,
        stores=[{"id": 1, "code": "A", "store_name": "a", "eg_code": "EG1", "city_id": 13, "area_id": 1, "area_name": "x", "dc_code": "d"},
                {"id": 2, "code": "B", "store_name": "b", "eg_code": "EG1", "city_id": 13, "area_id": 1, "area_name": "x", "dc_code": "d"}],
        warehouse_variants=[{"warehouse_id": 1, "variant_id": 1, "available_quantity": 3, "last_synced_at": ts("2025-06-30 05:00")},
                            {"warehouse_id": 2, "variant_id": 1, "available_quantity": 3, "last_synced_at": ts("2025-06-30 06:00")}],
    )
    roster = spark.createDataFrame([(1,), (2,)], "warehouse_id long")
    assert inventory.stale_stores(t, roster, datetime(2025, 6, 30, 12)).count() == 0


def test_alert_batches_and_recipients(spark):
    t = tables(
        spark,
        stores=[{"id": 1001, "code": "A", "store_name": "Alpha ", "city_id": 13, "area_id": 1, "area_name": "x", "dc_code": "d"}],
        order_headers=[{"id": i, "user_id": 1, "store_id": 1001, "state": 3, "created_at": ts("2025-06-30 11:00")} for i in (1, 2, 3, 4, 5)],
        order_status_logs=[
            log(1, 1, 3, "2025-06-30 11:55", from_state=2),
            log(2, 2, 3, "2025-06-30 11:56", from_state=2),
            log(3, 3, 3, "2025-06-30 11:57", from_state=2),
            log(4, 4, 3, "2025-06-30 11:40", from_state=2),
            log(5, 5, 3, "2025-06-30 11:58", from_state=2),
            log(6, 5, 7, "2025-06-30 11:59"),
        ],
    )
    found = alerts.new_orders(t, datetime(2025, 6, 30, 12), 15)
    assert sorted(r.order_id for r in found.collect()) == [1, 2, 3]
    out = alerts.alert_outbox(spark, found, t.stores, ["admin-a", "admin-b"], {1001: "admin-a"}, "New order:", 2, " -Team")
    rows = sorted((r.batch_no, r.recipient, r.message) for r in out.collect())
    assert len(rows) == 4
    assert rows[0] == (1, "admin-a", "New order: 1 Alpha , 2 Alpha  -Team")
    assert rows[2][2] == "New order: 3 Alpha  -Team"


def test_assignment_priority_beats_recency(spark):
    t = tables(
        spark,
        order_headers=[{"id": 1, "user_id": 1, "state": 3, "created_at": ts("2025-06-01 00:00")}, {"id": 2, "user_id": 1, "state": 3, "created_at": ts("2025-06-01 00:00")}],
        order_assignments=[{"id": 1, "order_id": 1, "action": "time_out", "created_at": ts("2025-06-01 00:01")},
                           {"id": 2, "order_id": 1, "action": "accept", "created_at": ts("2025-06-01 00:05")}],
    )
    got = {r.order_id: r.outcome for r in inventory.assignment_outcome(t).collect()}
    assert got == {1: "timeout", 2: "pending"}


def test_chronic_beats_acute(spark):
    t = tables(
        spark,
        order_headers=[{"id": 1, "user_id": 10, "state": 6, "city_id": 13, "created_at": ts("2025-02-01 00:00")}],
        order_status_logs=[log(1, 1, 3, "2025-02-02 00:00")],
        line_items=[{"id": 1, "order_id": 1, "variant_id": 7}, {"id": 2, "order_id": 1, "variant_id": 8}, {"id": 3, "order_id": 1, "variant_id": 8}],
        item_properties=[{"id": 1, "item_id": 7, "property_id": 1352, "property_value": " acute"},
                         {"id": 2, "item_id": 8, "property_id": 1352, "property_value": "CHRONIC "}],
    )
    assert [(r.user_id, r.label) for r in customers.acute_chronic_master(t, datetime(2024, 12, 31, 18, 30)).collect()] == [(10, "Chronic")]
