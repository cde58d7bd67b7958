"""Hand-made cases for cashback, the age of points, cycle times, backlogs and the sales cube.

All ids, times, summaries and amounts are made up for the tests.
"""

from datetime import date
from decimal import Decimal

from orderlens.plans import ledgers, performance
from tests.builders import tables, ts
from tests.test_traps import log


def test_cashback_outcomes(spark):
    def credit(i, wallet, points, summary, kind="credit"):
        return dict(id=i, health_wallet_id=wallet, points=points, transaction_type=kind, summary=summary)

    t = tables(
        spark,
        order_headers=[dict(id=i, user_id=i * 10, state=7 if i == 5 else 6) for i in (1, 2, 3, 4, 5, 12, 123)],
        order_promotions=[dict(id=i, order_id=o, cash_back_total_paise=p) for i, (o, p) in enumerate([(1, 199), (1, 250), (1, None), (2, 500), (3, 500), (4, 500), (5, 500), (12, 99)])],
        health_wallets=[dict(id=o, user_id=o * 10) for o in (1, 2, 3, 123)],
        wallet_transactions=[
            credit(1, 1, 3, " CASHBACK for order 1 ", " Credit"), credit(2, 2, 2, "Cashback for order 2"), credit(3, 2, 1, "Cashback for order 2"),
            credit(4, 1, 4, "Cashback for order 3"), credit(5, 99, 2, "Cashback for order 3"), credit(6, 123, 7, "Cashback for order 123"),
            credit(7, 3, 5, "Cashback for order 4 again"), credit(8, 3, 5, "Cashback for order 4", "debit"), credit(9, 3, 5, "Cashback for order 77777777777777777777"),
        ],
    )
    got = {r.order_id: tuple(r)[1:] for r in ledgers.cashback_reconciliation(t).collect()}
    assert got == {
        1: (10, 3, 1, 3, 0, "paid"),
        2: (20, 5, 2, 3, 0, "short"),
        3: (30, 5, 2, 6, 6, "over"),
        4: (40, 5, 0, 0, 0, "missing"),
        123: (1230, 0, 1, 7, 0, "over"),
    }


def test_oldest_points_are_spent_first(spark):
    def entry(i, wallet, kind, points, at):
        return dict(id=i, health_wallet_id=wallet, transaction_type=kind, points=points, created_at=ts(at))

    t = tables(
        spark,
        health_wallets=[dict(id=1, user_id=10), dict(id=2, user_id=20)],
        wallet_transactions=[
            # Two credits at one time; the debit comes before both and still uses the first.
            entry(1, 1, "debit", 120, "2025-01-01"), entry(2, 1, "Credit ", 100, "2025-04-02 00:00"), entry(3, 1, "credit", 50, "2025-04-02 00:00"),
            entry(4, 1, "credit", 5, "2025-07-01"), entry(5, 1, "credit", -5, "2025-06-01"), entry(6, 1, "expired", 5, "2025-06-01"),
            entry(7, 2, "credit", 10, "2025-04-01 23:59:59.999999"), entry(8, 2, "credit", 20, "2024-07-01"), entry(9, 2, "credit", 40, "2024-06-30 23:00"),
            entry(10, 2, "credit", 7, "2024-06-30 23:30"), entry(11, 2, "debit", 41, "2025-06-01"),
            entry(12, 3, "debit", 9, "2025-06-01"), entry(13, 3, "credit", 4, "2025-06-01"),
        ],
    )
    got = {r.health_wallet_id: tuple(r)[1:] for r in ledgers.wallet_points_ageing(t, "2025-07-01 00:00").collect()}
    assert got == {
        1: (10, 30, 30, 0, 0, 0, ts("2025-04-02"), 0),
        2: (20, 36, 0, 10, 20, 6, ts("2024-06-30 23:30"), 0),
        3: (None, 0, 0, 0, 0, 0, None, 5),
    }


def test_cycle_times_take_whole_places(spark):
    t = tables(
        spark,
        order_headers=[dict(id=i) for i in range(1, 6)],
        order_status_logs=[log(i, i, 3, "2025-06-30 18:30:00") for i in range(1, 6)]
        + [log(10 + i, i, 4, f"2025-06-30 18:30:{i}0.9") for i in range(1, 5)] * 2
        + [log(20, 1, 4, "2025-07-02"), log(21, 9, 3, "2025-06-01"), log(22, 9, 4, "2025-06-02")],
    )
    assert [tuple(r) for r in performance.fulfilment_cycle_times(t).collect()] == [(None, date(2025, 7, 1), "confirmed to shipped", 4, 20, 40)]


def test_backlog_of_quiet_days(spark):
    t = tables(
        spark,
        order_headers=[dict(id=1, slot_date=date(2025, 6, 1)), dict(id=2, store_id=5, slot_date=date(2025, 6, 28)), dict(id=3, store_id=5), dict(id=4, store_id=5)],
        order_status_logs=[
            log(1, 1, 3, "2025-06-29 10:00"), log(2, 2, 7, "2025-06-26 10:00"), log(3, 2, 3, "2025-06-27 10:00"), log(3, 2, 3, "2025-06-27 10:00"),
            log(4, 2, 6, "2025-06-29 18:30"), log(5, 3, 3, "2025-06-27 10:00"), log(6, 3, 6, "2025-06-27 11:00"), log(7, 4, 3, "2025-07-02"),
        ],
    )
    got = sorted((r.store_id or 0, r.day.day, *tuple(r)[2:]) for r in performance.store_backlog_daily(t, "2025-06-30").collect())
    assert got == [(0, 29, 1, 0, 1, 1), (0, 30, 0, 0, 1, 1), (5, 27, 2, 1, 1, 0), (5, 28, 0, 0, 1, 1), (5, 29, 0, 0, 1, 1), (5, 30, 0, 1, 0, 0)]


def test_cube_tells_missing_from_all(spark):
    t = tables(
        spark,
        variants=[dict(id=1, category_name="A")],
        order_headers=[dict(id=1, user_id=10, state=6), dict(id=2, user_id=10, city_id=13, state=7)],
        order_status_logs=[log(1, 1, 3, "2025-05-01"), log(2, 1, 3, "2025-06-01"), log(3, 2, 3, "2025-06-02")],
        line_items=[dict(id=1, order_id=1, variant_id=1, quantity=2, total_paise=150), dict(id=2, order_id=1, variant_id=9, total_paise=1), dict(id=3, order_id=2, variant_id=1, quantity=1)],
    )
    rows = performance.sales_cube(t).collect()
    assert {r.level for r in rows} == {"all", "month", "city_id", "category_name", "month+city_id", "month+category_name", "city_id+category_name", "month+city_id+category_name"}
    (total,) = [r for r in rows if r.level == "all"]
    assert tuple(total)[1:] == (None, None, None, 2, 1, 3, Decimal("1.51"), Decimal("1.51"))
    assert sorted((r.city_id or 0, r.orders, r.quantity) for r in rows if r.level == "city_id") == [(0, 1, 2), (13, 1, 1)]
