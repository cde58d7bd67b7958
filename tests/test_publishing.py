"""Scheduled runs publish the way their consumers read them."""

import os
from datetime import datetime, timedelta

import pytest

from orderlens.functions.periods import parse_ts
from orderlens.plans import defaults as D
from orderlens.plans import publishing
from orderlens.plans.alerts import new_order_alerts_job, new_orders
from orderlens.sources.tables import Tables


def test_hourly_report_overwrites_every_target(spark, sf001, scratch):
    targets = [f"{scratch}/a", f"{scratch}/b"]
    spark.range(10_000).write.parquet(targets[0])
    publishing.publish_order_report_hourly(spark, sf001, targets)
    counts = {spark.read.parquet(t).count() for t in targets}
    assert counts == {366}


def test_item_sales_skips_while_locked(spark, sf001, scratch):
    locks = f"{scratch}/locks"
    with publishing.run_lock(spark, locks, "item_sales_hourly"):
        assert publishing.publish_item_sales_hourly(spark, sf001, f"{scratch}/items", locks) is False
    assert publishing.publish_item_sales_hourly(spark, sf001, f"{scratch}/items", locks) is True
    assert not [f for f in os.listdir(f"{locks}/_locks") if f.startswith("item_sales")]


def test_lock_of_a_killed_run_expires(spark, scratch):
    os.makedirs(f"{scratch}/_locks")
    killed = f"{scratch}/_locks/alerts.1"
    open(killed, "w").close()
    with pytest.raises(publishing.RunInProgress), publishing.run_lock(spark, scratch, "alerts"):
        pass
    os.utime(killed, (0, 0))
    with publishing.run_lock(spark, scratch, "alerts"):
        with pytest.raises(publishing.RunInProgress), publishing.run_lock(spark, scratch, "alerts"):
            pass
    assert os.path.exists(killed)


def test_bounce_export_is_one_csv_file(spark, sf001, scratch):
    path = publishing.export_bounce_report(spark, sf001, f"{scratch}/bounces")
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as fh:
        assert fh.readline().startswith("deficit_id,order_id,status")


def test_carts_replace_only_their_month(spark, sf001, scratch):
    path = f"{scratch}/carts"
    spark.createDataFrame([(1, "2025-05")], "order_id long, month string").write.partitionBy("month").parquet(path)
    publishing.publish_abandoned_carts(spark, sf001, path)
    months = {r.month for r in spark.read.parquet(path).select("month").distinct().collect()}
    assert months == {"2025-05", "2025-06"}


def test_reports_follow_their_clock(spark, sf001, scratch):
    path = f"{scratch}/carts"
    # Made-up rows of earlier runs: April gets real carts, and 2019 has none.
    spark.createDataFrame([(-1, "2025-04"), (-2, "2019-01"), (-3, "2025-03")], "order_id long, month string").write.partitionBy("month").parquet(path)
    for as_of in (datetime(2025, 4, 30, 12), datetime(2019, 1, 20)):
        publishing.publish_abandoned_carts(spark, sf001, path, as_of)
    rows = spark.read.parquet(path).select("order_id", "month").collect()
    assert {r.month for r in rows} == {"2025-04", "2025-03"}
    assert {r.order_id for r in rows if r.order_id < 0} == {-3}
    publishing.publish_order_report_hourly(spark, sf001, [f"{scratch}/april"], datetime(2025, 4, 30, 12))
    publishing.publish_order_report_hourly(spark, sf001, [f"{scratch}/june"])
    april, june = ({r.order_id for r in spark.read.parquet(f"{scratch}/{m}").select("order_id").collect()} for m in ("april", "june"))
    assert april and june and april != june


def test_alert_outbox_never_resends(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.1")
    first = publishing.append_new_order_alerts(spark, root, f"{scratch}/outbox")
    assert first.count() == new_order_alerts_job(spark, root).count() > 0
    second = publishing.append_new_order_alerts(spark, root, f"{scratch}/outbox")
    assert second.count() == 0


def test_alerts_of_missed_runs_follow(spark, data_dir, scratch):
    root, outbox, clock = os.path.join(data_dir, "sf0.1"), f"{scratch}/outbox", parse_ts(D.ALERT_CLOCK)
    publishing.append_new_order_alerts(spark, root, outbox, clock - timedelta(minutes=60))
    with publishing.run_lock(spark, outbox, "new_order_alerts"), pytest.raises(publishing.RunInProgress):
        publishing.append_new_order_alerts(spark, root, outbox, clock - timedelta(minutes=30))
    publishing.append_new_order_alerts(spark, root, outbox, clock)
    sent = {x for row in spark.read.parquet(outbox).select("order_ids").collect() for x in row.order_ids}
    assert sent == {row.order_id for row in new_orders(Tables.at(spark, root), clock, 75).collect()}


def test_command_line_runs_a_report(spark, sf001, scratch):
    from orderlens.__main__ import main, reports

    assert {"channel_summary", "order_report_hourly", "bounce_report_daily"} <= set(reports())
    main(["run", "channel_summary", "--root", sf001, "--out", f"{scratch}/cs", "--cores", "8"])
    assert spark.read.parquet(f"{scratch}/cs").count() == 6
