"""Building-block jobs on small hand-made extracts with their expected rows."""

import pytest

from orderlens.plans import blocks, inventory
from tests.builders import frame, ts


@pytest.fixture()
def extracts(spark, scratch):
    def make(**tables):
        for name, rows in tables.items():
            frame(spark, name, rows).write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return make


USERS = [dict(id=1, name="cart only"), dict(id=2, name="buyer"), dict(id=3, name=None)]
ORDERS = [dict(id=10, user_id=1, state=0), dict(id=11, user_id=2, state=6), dict(id=12, user_id=None, state=3)]


def test_users_without_orders_include_those_with_carts(spark, extracts):
    root = extracts(users=USERS, order_headers=ORDERS)
    assert sorted(r.id for r in blocks.join_anti_job(spark, root).collect()) == [1, 3]


def test_greatest_phone_of_buyers_only(spark, extracts):
    phones = [dict(id=i, user_id=u, number=n, deleted_at=d) for i, u, n, d in [(1, 1, "5", None), (2, 2, "51", None), (3, 2, "52", None), (4, 2, "59", ts("2025-01-01"))]]
    root = extracts(users=USERS, order_headers=ORDERS, phones=phones)
    assert [tuple(r) for r in blocks.agg_max_per_key_job(spark, root).collect()] == [(2, "buyer", "52")]


def test_copied_cancellations_count_once(spark, extracts):
    logs = [dict(id=5, order_id=11, to_state=7, reason="late")] * 2 + [dict(id=6, order_id=11, to_state=3, reason=None)]
    root = extracts(order_headers=ORDERS, order_status_logs=logs)
    assert sorted((r.order_id, r.cancel_reason) for r in blocks.join_left_filtered_job(spark, root).collect()) == [(10, None), (11, "late"), (12, None)]


def test_largest_value_of_orders_without_creator(spark, extracts):
    rows = [dict(id=i, created_by_id=c, order_total_paise=v) for i, c, v in [(1, None, 100), (2, None, 300), (3, 4, 200), (4, 4, None)]]
    got = blocks.window_partition_max_job(spark, extracts(order_headers=rows)).collect()
    assert len(got) == 4 and all(row[-1] is not None for row in got)


def test_all_cashback_spellings(spark, extracts):
    spellings = ["2nd order cashback", "2nd order Cashback", "2nd Order cashback", "2nd Order Cashback", "Points expired", None]
    root = extracts(order_headers=[dict(id=1, delivery_remarks="x assist y"), dict(id=2)], wallet_transactions=[dict(id=i, summary=s) for i, s in enumerate(spellings)])
    got = sorted((r.kind, r.ref) for r in blocks.filter_like_job(spark, root).collect())
    assert got == [("ledger", 0), ("ledger", 1), ("ledger", 2), ("ledger", 3), ("remark", 1)]


def test_lines_of_a_category(spark, extracts):
    root = extracts(variants=[dict(id=1, category_id=40), dict(id=2, category_id=41)], line_items=[dict(id=7, variant_id=1), dict(id=8, variant_id=2), dict(id=9)])
    assert [r.id for r in blocks.filter_in_list_job(spark, root).collect()] == [7]


def test_deficit_without_quantity_is_a_bounce(spark, extracts):
    root = extracts(
        order_status_logs=[dict(id=1, order_id=11, to_state=3, state_changed_on=ts("2025-06-10 08:00"))],
        line_items=[dict(id=1, order_id=11, variant_id=5, quantity=2)],
        deficit_logs=[dict(id=1, order_id=11, variant_id=5, deficit_quantity=None)],
    )
    row = inventory.variant_bounce_rate_job(spark, root).first()
    assert (row.ordered_orders, row.bounced_orders, row.deficit_qty, row.bounce_rate) == (1, 1, 0, 1.0)


def test_every_task_writes_its_own_csv_file(spark, sf001, scratch):
    deficits = spark.read.parquet(f"{sf001}/deficit_logs.parquet")
    deficits.repartition(4).write.parquet(f"{scratch}/deficit_logs.parquet")
    back = blocks.write_csv_job(spark, scratch)
    assert len(back.inputFiles()) > 1 and back.count() == deficits.count()
