"""Properties of the reports on generated inputs (made up for the tests)."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlens.functions.periods import Period
from orderlens.plans import orders, promotions
from tests.builders import tables

START = datetime(2025, 6, 1)
PERIOD = Period("2025-05-31 18:30", "2025-07-01 00:00", "right")

log_rows = st.lists(
    st.tuples(
        st.integers(1, 12),  # order id
        st.sampled_from([0, 2, 3, 3, 4, 5, 6, 7, 14]),  # to_state
        st.integers(0, 60 * 24 * 28),  # minutes after the start
        st.one_of(st.none(), st.sampled_from([0, 1, 2, 4])),  # channel
    ),
    min_size=1,
    max_size=40,
)
header_rows = st.lists(
    st.tuples(st.integers(1, 12), st.integers(1, 4), st.sampled_from([3, 6, 7, 14, 9]), st.one_of(st.none(), st.integers(0, 10**7))),
    max_size=12,
    unique_by=lambda r: r[0],
)


def _bundle(spark, logs, headers):
    return tables(
        spark,
        order_status_logs=[
            {"id": i, "order_id": o, "to_state": s, "state_changed_on": START + timedelta(minutes=m), "channel": c}
            for i, (o, s, m, c) in enumerate(logs)
        ],
        order_headers=[
            {"id": o, "user_id": u, "state": s, "city_id": 13, "order_total_paise": p, "created_at": START} for o, u, s, p in headers
        ],
        users=[{"id": u, "created_at": START - timedelta(days=30 * u)} for u in range(1, 5)],
    )


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(logs=log_rows, headers=header_rows)
def test_order_report_one_row_per_order_and_ranks_dense(spark, logs, headers):
    t = _bundle(spark, logs, headers)
    rows = orders.order_report(t, PERIOD, datetime(2022, 12, 31, 18, 30), datetime(2025, 7, 1)).collect()
    ids = [r.order_id for r in rows]
    assert len(ids) == len(set(ids))
    expected = {o for o, s, m, c in logs if s == 3}
    assert set(ids) == expected
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append(r.nth_order)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in by_user.values())
    firsts = [r.user_id for r in rows if r.new_flag == "1st Order"]
    assert len(firsts) == len(set(firsts))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(logs=log_rows, headers=header_rows)
def test_channel_summary_parts_add_up(spark, logs, headers):
    t = _bundle(spark, logs, headers)
    for r in orders.channel_summary(t, Period("2025-05-31 18:30", "2025-06-30 18:30", "both")).collect():
        assert r.delivered_count + r.cancelled_count + r.rto_count + r.in_progress_count == r.order_count
        assert r.delivered_value + r.cancelled_value + r.rto_value + r.in_progress_value == r.order_value


def test_wallet_totals_equal_ledger(spark, sf001):
    from orderlens.sources.tables import Tables

    t = Tables.at(spark, sf001)
    since = datetime(2023, 12, 31, 18, 30)
    st_ = promotions.wallet_statement(t, since).agg(F.sum("total_credit_points").alias("c")).first().c
    ledger = t.wallet_transactions.where((F.col("created_at") > since) & (F.col("transaction_type") == "credit")).agg(F.sum("points").alias("c")).first().c
    assert st_ == ledger


def test_results_do_not_depend_on_session_zone_or_partitions(spark, sf001):
    base = orders.order_report_hourly_job(spark, sf001).collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = orders.order_report_hourly_job(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert base == other
