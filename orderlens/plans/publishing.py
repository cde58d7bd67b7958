"""Scheduled runs that compute a report and publish it.

Each function computes its report once and writes it the way its consumers
read it: whole targets overwritten, one month's partition replaced, a single
CSV file for hand-over, or an append-only alert outbox.
"""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.periods import month_to_date, parse_ts
from orderlens.plans import alerts, customers, defaults as D, funnels, inventory, orders, sales
from orderlens.sources.files import hadoop_fs, publish_monthly, publish_snapshot, write_csv
from orderlens.sources.tables import Tables


class RunInProgress(RuntimeError):
    """A previous run of the same job still holds its lock."""


#: A run that takes longer has failed without giving its lock back.
LONGEST_RUN = timedelta(hours=6)


@contextmanager
def run_lock(spark: SparkSession, folder: str, name: str, longest: timedelta = LONGEST_RUN):
    """Hold ``<folder>/_locks/<name>.<number>`` for the duration of a run.

    The lock file is created atomically on the shared file system. While another
    run holds one, ``RunInProgress`` is raised so the caller skips this run. The
    lock of a run that was killed stays, but counts for ``longest`` only; after that the
    next number is free. A run removes only its own lock.
    """
    fs, held = hadoop_fs(spark, f"{folder}/_locks/{name}.*")
    locks = {int(s.getPath().getName().rpartition(".")[2]): s.getModificationTime() for s in fs.globStatus(held) or ()}
    if locks and time.time() * 1000 - max(locks.values()) < longest.total_seconds() * 1000:
        raise RunInProgress(name)
    _, lock = hadoop_fs(spark, f"{folder}/_locks/{name}.{max(locks, default=0) + 1}")
    if not fs.createNewFile(lock):
        raise RunInProgress(name)
    try:
        yield
    finally:
        fs.delete(lock, False)


def publish_order_report_hourly(spark: SparkSession, root: str, targets: Sequence[str], as_of: datetime = D.REPORT_CLOCK) -> None:
    """The order report of the month to date at ``as_of`` (UTC), every target overwritten in full."""
    report = orders.order_report(Tables.at(spark, root), month_to_date(as_of, closed="right"), D.HISTORY_START, as_of)
    publish_snapshot(report, targets)


def publish_order_report_four_months(spark: SparkSession, root: str, targets: Sequence[str]) -> None:
    publish_snapshot(orders.order_report_four_months_job(spark, root), targets)


def publish_item_sales_hourly(spark: SparkSession, root: str, target: str, lock_folder: str) -> bool:
    """Item sales, overwritten in full; skipped (returns False) while the
    previous run is still running."""
    try:
        with run_lock(spark, lock_folder, "item_sales_hourly"):
            publish_snapshot(sales.item_sales_hourly_job(spark, root), [target])
            return True
    except RunInProgress:
        return False


def publish_product_list_sales(spark: SparkSession, root: str, targets: Sequence[str]) -> None:
    publish_snapshot(sales.product_list_sales_hourly_job(spark, root), targets)


def export_bounce_report(spark: SparkSession, root: str, path: str, as_of: datetime = D.REPORT_CLOCK) -> str:
    """The stock-outs of the month to date at ``as_of`` (UTC) as one UTF-8 CSV
    file with a header, replacing the previous day's file."""
    bounces = inventory.bounced_items(Tables.at(spark, root), month_to_date(as_of, closed="left"))
    return write_csv(bounces, path, single_file=True)


def export_pincode_mapping(spark: SparkSession, root: str, path: str) -> str:
    """The home city's postal codes and their stores as one UTF-8 CSV file, replaced in full."""
    return write_csv(inventory.pincode_store_mapping_job(spark, root), path, single_file=True)


def publish_abandoned_carts(spark: SparkSession, root: str, path: str, as_of: datetime = orders.CART_CLOCK) -> None:
    """The abandoned carts of the UTC month of ``as_of`` into that month's
    partition only, which is emptied if there are none."""
    month = f"{as_of:%Y-%m}"
    carts = orders.abandoned_carts(Tables.at(spark, root), as_of).withColumn("month", F.lit(month))
    publish_monthly(carts, path, "month", months=[month])


def publish_signup_funnel(spark: SparkSession, root: str, csv_path: str, target: str) -> None:
    """All months and both sources in one run: a CSV file and a table."""
    funnel = funnels.signup_funnel_monthly_job(spark, root)
    publish_snapshot(funnel, [target])
    write_csv(spark.read.parquet(target), csv_path, single_file=True)


def export_acute_chronic_master(spark: SparkSession, root: str, path: str) -> str:
    return write_csv(customers.acute_chronic_master_job(spark, root), path, single_file=True)


OUTBOX_SCHEMA = "store_id bigint, batch_no int, recipient string, message string, order_ids array<bigint>"


#: How the folder of an alert run states its clock.
RUN_CLOCK = "%Y%m%dT%H%M%S"


def _last_alert_run(spark: SparkSession, outbox: str, as_of: datetime) -> datetime | None:
    """The clock of the latest committed run up to ``as_of``."""
    fs, _ = hadoop_fs(spark, outbox)
    done = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{outbox}/run=*T*-*/_SUCCESS"))
    names = [status.getPath().getParent().getName() for status in done or ()]
    clocks = [datetime.strptime(name.removeprefix("run=").split("-")[0], RUN_CLOCK) for name in names]
    return max((clock for clock in clocks if clock <= as_of), default=None)


def append_new_order_alerts(spark: SparkSession, root: str, outbox: str, as_of=D.ALERT_CLOCK, minutes: int = 15) -> DataFrame:
    """Append this run's alert messages to the outbox; no order is alerted twice.

    Each outbox row carries the order ids its message covers, and a run's
    rows are one write under their own ``run=<clock>-<id>`` folder, committed as a
    whole. Orders in the committed outbox are left out. The run looks back
    ``minutes``, or to the clock of the last committed run if that is longer
    ago, so it picks up the orders of runs that failed. Raises
    ``RunInProgress`` while another run holds the outbox.
    """
    t, as_of = Tables.at(spark, root), parse_ts(as_of)
    with run_lock(spark, outbox, "new_order_alerts"):
        last = _last_alert_run(spark, outbox, as_of)
        if last is not None:
            minutes = max(minutes, math.ceil((as_of - last).total_seconds() / 60))
        # An order confirmed in the look-back was alerted after its start, so older runs need no reading.
        start = f"{as_of - timedelta(minutes=minutes):{RUN_CLOCK}}"
        sent = spark.read.schema(f"{OUTBOX_SCHEMA}, run string").parquet(outbox).where(F.col("run") >= start)
        already = sent.select(F.explode("order_ids").alias("order_id"))
        found = alerts.new_orders(t, as_of, minutes, already_sent=already)
        messages = alerts.alert_outbox(
            spark, found, t.stores, alerts.ALERT_ADMINS, alerts.ALERT_CONTACTS, alerts.ALERT_PREFIX, 2, alerts.ALERT_SIGNATURE,
            with_orders=True,
        )
        run = f"{as_of:{RUN_CLOCK}}-{uuid.uuid4().hex}"
        messages.write.mode("errorifexists").parquet(f"{outbox}/run={run}")
    return spark.read.parquet(f"{outbox}/run={run}").select("store_id", "batch_no", "recipient", "message")
