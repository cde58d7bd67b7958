"""Streams against the batch answer, with copies, shuffled arrival and a restart."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderlens.plans import defaults as D
from orderlens.plans.orders import ORDER_REPORT_HOURLY_SQL
from orderlens.sources.tables import SchemaMismatch, Tables
from orderlens.streaming import alerts, hourly, ingest, jobs, refresh
from orderlens.streaming.sources import run_to_end
from tests.builders import frame, ts
from tests.oracle import assert_same, run_sql


@pytest.fixture(scope="module")
def log_parts(sf001, tmp_path_factory):
    """The sf0.01 log in four files, in arrival order, as the extracts promise:
    rows may arrive a few days out of event-time order, never more. Within
    each block of 100 rows (about two days) the order is reversed, and every
    50th row is repeated right after its block."""
    table = pq.read_table(os.path.join(sf001, "order_status_logs.parquet"))
    n = table.num_rows
    order = []
    for start in range(0, n, 100):
        block = list(range(start, min(start + 100, n)))
        order.extend(reversed(block))
        order.extend(i for i in block if i % 50 == 0)
    arranged = table.take(pa.array(order))
    folder = tmp_path_factory.mktemp("parts")
    size = (arranged.num_rows + 3) // 4
    paths = []
    for i in range(4):
        p = folder / f"part{i}.parquet"
        pq.write_table(arranged.slice(i * size, size), p)
        paths.append(str(p))
    return paths


def _feed(paths, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        target = os.path.join(folder, f"order_status_logs_{i}.parquet")
        if not os.path.exists(target):
            os.link(p, target)


@pytest.fixture(scope="module")
def parted(sf001, log_parts, tmp_path_factory):
    """The extracts of sf0.01, with the log as a folder of part files."""
    root = tmp_path_factory.mktemp("parted")
    for name in os.listdir(sf001):
        if name != "order_status_logs.parquet":
            os.symlink(os.path.join(sf001, name), root / name)
    (root / "order_status_logs.parquet").mkdir()
    for i, path in enumerate(log_parts):
        os.link(path, root / "order_status_logs.parquet" / f"part-{i}.parquet")
    return str(root)


FOLDER_JOBS = [
    (jobs.hourly_confirmations_stream_job, hourly.HOURLY_CONFIRMATIONS_STREAM_SQL),
    (jobs.new_order_alert_stream_job, alerts.NEW_ORDER_ALERT_STREAM_SQL),
    (jobs.order_report_stream_refresh_job, ORDER_REPORT_HOURLY_SQL),
    (jobs.status_log_stream_ingest_job, ingest.STATUS_LOG_STREAM_INGEST_SQL),
]


@pytest.mark.parametrize("job, sql", FOLDER_JOBS)
def test_log_may_be_a_folder_of_part_files(spark, sf001, parted, job, sql):
    assert_same(job(spark, parted), run_sql(sf001, sql), job.__name__)


def test_ingest_stream_restart(spark, sf001, log_parts, scratch):
    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    _feed(log_parts, src, 2)
    table, ckpt = f"{work}/t", f"{work}/ckpt"
    run_to_end(ingest.status_log_ingest_stream(spark, src, table, ckpt, max_files=2))
    _feed(log_parts, src, 4)
    run_to_end(ingest.status_log_ingest_stream(spark, src, table, ckpt, max_files=2))
    # A rerun with nothing new changes nothing.
    run_to_end(ingest.status_log_ingest_stream(spark, src, table, ckpt, max_files=2))
    got = ingest.read_landed_log(spark, table)
    assert_same(got, run_sql(sf001, ingest.STATUS_LOG_STREAM_INGEST_SQL), "ingest stream")


def test_ingest_keeps_late_rows_and_skips_repeated_files(spark, scratch):
    """Rows made up for the test: one is 11 days late, one file comes twice."""
    src, table, ckpt = f"{scratch}/new files", f"{scratch}/table", f"{scratch}/ckpt"
    row = lambda i, at: dict(id=i, order_id=1, to_state=3, state_changed_on=ts(at) if at else None)
    files = [[row(1, "2025-06-20 10:00"), row(2, None)], [row(3, "2025-06-09 10:00"), row(3, "2025-06-09 10:00")], [row(1, "2025-06-20 10:00"), row(2, None)]]
    for i, rows in enumerate(files):
        frame(spark, "order_status_logs", rows).coalesce(1).write.parquet(f"{scratch}/made{i}")
        part = next(f for f in os.listdir(f"{scratch}/made{i}") if f.startswith("part"))
        os.makedirs(src, exist_ok=True)
        os.link(f"{scratch}/made{i}/{part}", f"{src}/order_status_logs_{i}.parquet")
        run_to_end(ingest.status_log_ingest_stream(spark, src, table, ckpt))
    # A batch that is run again overwrites its own rows.
    again = spark.read.schema(ingest.LOG).parquet(f"{src}/order_status_logs_1.parquet")
    ingest.land_batch(again, 1, table)
    assert sorted((r.id, str(r.local_date)) for r in ingest.read_landed_log(spark, table).collect()) == [(1, "2025-06-20"), (2, "None"), (3, "2025-06-09")]


def test_ingest_writes_few_files_for_each_date(spark, scratch):
    rows = [dict(id=i, order_id=i, to_state=3, state_changed_on=ts(f"2025-06-{1 + i % 20:02} 10:00")) for i in range(400)]
    frame(spark, "order_status_logs", rows).coalesce(1).write.parquet(f"{scratch}/src/order_status_logs_0.parquet")
    settings = {"spark.sql.shuffle.partitions": "8", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        ingest.land_batch(spark.read.schema(ingest.LOG).parquet(f"{scratch}/src/order_status_logs_0.parquet"), 0, f"{scratch}/table")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(ingest.read_landed_log(spark, f"{scratch}/table").inputFiles()) == 20
    assert ingest.read_landed_log(spark, f"{scratch}/table").count() == 400


def test_ingest_rejects_file_without_a_column(spark, scratch):
    frame(spark, "order_status_logs", [dict(id=1)]).drop("channel").coalesce(1).write.parquet(f"{scratch}/src/order_status_logs_0.parquet")
    files = spark.read.schema(ingest.LOG).parquet(f"{scratch}/src/order_status_logs_0.parquet")
    with pytest.raises(SchemaMismatch, match="channel"):
        ingest.land_batch(files, 0, f"{scratch}/table")


def test_hourly_stream_restart(spark, sf001, log_parts, scratch):
    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    _feed(log_parts, src, 3)
    out, ckpt = f"{work}/inc", f"{work}/ckpt"
    run_to_end(hourly.hourly_confirmations_stream(spark, src, out, ckpt, max_files=2))
    _feed(log_parts, src, 4)
    run_to_end(hourly.hourly_confirmations_stream(spark, src, out, ckpt, max_files=2))
    got = hourly.hourly_counts(spark, out)
    assert_same(got, run_sql(sf001, hourly.HOURLY_CONFIRMATIONS_STREAM_SQL), "hourly stream")


def test_alert_stream_restart(spark, sf001, log_parts, scratch):
    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    headers = Tables.at(spark, sf001).order_headers
    _feed(log_parts, src, 2)
    run_to_end(alerts.new_order_alert_stream(spark, src, work, max_files=1))
    _feed(log_parts, src, 4)
    run_to_end(alerts.new_order_alert_stream(spark, src, work, max_files=1))
    got = alerts.final_alerts(spark, work, headers)
    expected = run_sql(sf001, alerts.NEW_ORDER_ALERT_STREAM_SQL)
    assert_same(got, expected, "alert stream")
    # The outbox never holds an order twice, and only holds final alerts.
    outbox = spark.read.parquet(f"{work}/outbox")
    assert outbox.count() == outbox.select("order_id").distinct().count() > 0
    assert outbox.join(got, "order_id", "left_anti").count() == 0
    # Orders wait no longer than rows can be late.
    oldest = spark.read.parquet(f"{work}/waiting/v=3").agg({"confirmed_at": "min"}).first()[0]
    newest = spark.read.parquet(f"{work}/clock/v=3").first()[0]
    assert newest - oldest <= alerts.LATENESS + alerts.GRACE


def test_an_order_is_alerted_once_however_late_it_is_confirmed_again(spark, scratch):
    """Invented log: order 1 is confirmed again 20 days on, order 2 was cancelled at once before that,
    order 3 has its cancellation before its confirmation in the file, order 4 is still open."""
    row = lambda order, state, at: dict(order_id=order, from_state=2, to_state=state, state_changed_on=ts(at), id=1)
    batches = [
        [row(1, 3, "2025-06-01 10:00"), row(2, 3, "2025-06-01 10:00"), row(2, 7, "2025-06-01 10:30"), row(3, 7, "2025-06-01 10:29")],
        [row(3, 3, "2025-06-01 10:00"), row(9, 0, "2025-06-10 10:00")],
        [row(1, 3, "2025-06-21 10:00"), row(2, 3, "2025-06-21 10:00"), row(9, 0, "2025-06-28 10:00")],
        [row(4, 3, "2025-06-28 11:00"), row(1, 3, "2025-06-28 11:00")],
    ]
    for number, rows in enumerate(batches):
        for _ in range(1 + number % 2):  # every other batch runs twice, as after a failure
            alerts.decide_batch(frame(spark, "order_status_logs", rows), number, scratch)
    sent = [tuple(r) for r in spark.read.parquet(f"{scratch}/outbox").select("order_id", "confirmed_at").collect()]
    assert sent == [(1, ts("2025-06-01 10:00"))]
    final = alerts.final_alerts(spark, scratch, frame(spark, "order_headers", [dict(id=4, store_id=7)]))
    assert sorted(map(tuple, final.collect())) == [(1, None, ts("2025-06-01 10:00")), (4, 7, ts("2025-06-28 11:00"))]


def test_report_refresh_stream(spark, sf001, log_parts, scratch):
    """The last part, which has all of the report's month, comes in two pieces."""
    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    t, last = Tables.at(spark, sf001), pq.read_table(log_parts[3])
    _feed(log_parts, src, 3)
    pq.write_table(last.slice(0, last.num_rows * 9 // 10), f"{src}/order_status_logs_3.parquet")
    run = lambda: refresh.order_report_refreshed(spark, t, src, work, D.MONTH_TO_DATE, D.HISTORY_START, D.REPORT_CLOCK)
    assert run().count() > 0
    refresh.compact_report(spark, work)
    rest = last.slice(last.num_rows * 9 // 10)
    pq.write_table(rest, f"{src}/order_status_logs_4.parquet")
    assert_same(run(), run_sql(sf001, ORDER_REPORT_HOURLY_SQL), "report refresh")
    # Only buyers with new log rows were written again.
    orders = set(rest["order_id"].to_pylist())
    buyers = {r.user_id for r in t.order_headers.collect() if r.id in orders}
    assert {r.user_id for r in spark.read.parquet(f"{work}/report/v=1").collect()} <= buyers
    refresh.compact_report(spark, work)
    assert_same(refresh.published_report(spark, work), run_sql(sf001, ORDER_REPORT_HOURLY_SQL), "merged report")
