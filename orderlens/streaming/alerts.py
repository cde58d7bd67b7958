"""Streaming new-order alerts: every confirmed order once, unless it is cancelled at once.

Rows are at most ``lateness`` behind the newest row. Orders therefore wait until no
earlier confirmation and no cancellation inside the grace span can still arrive;
then they are decided, and alerted unless such a cancellation came. Each
micro-batch does this for all orders together, with joins and aggregates:

* ``waiting`` has the orders that aren't decided yet, and cancellations whose
  confirmation may still come. The lateness bounds it.
* ``decided`` has every decision, in blocks of order ids. An order confirmed again
  long after its decision is found there before anything is appended, so it is
  never sent twice.
* ``outbox`` has the alerts, one folder for each batch.

A batch reads only what batches before it wrote, and replaces its own folders when
it is run again, so a restart neither loses nor repeats an alert.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import codes
from orderlens.functions.periods import ts_lit
from orderlens.sources.files import list_versions
from orderlens.streaming.sources import run_to_end, status_log_stream

GRACE, LATENESS = timedelta(minutes=30), timedelta(days=4)
#: Order ids in one block of decisions; ids rise with time, so a batch touches few blocks.
BLOCK = 1_000_000
WAITING = "order_id long, confirmed_at timestamp_ntz, cancels array<timestamp_ntz>"
DECIDED = "order_id long, confirmed_at timestamp_ntz, alerted boolean, batch long, block long"


def _previous(spark: SparkSession, work_dir: str, batch: int | None) -> tuple[int, DataFrame, datetime | None]:
    """The last batch before ``batch`` (or of all), the orders waiting after it, and the newest time seen."""
    done = [v for v in list_versions(spark, f"{work_dir}/waiting") if batch is None or v < batch]
    if not done:
        return -1, spark.createDataFrame([], WAITING), None
    newest = spark.read.parquet(f"{work_dir}/clock/v={done[-1]}").first()[0]
    return done[-1], spark.read.schema(WAITING).parquet(f"{work_dir}/waiting/v={done[-1]}"), newest


def _not_decided(orders: DataFrame, work_dir: str, last: int) -> DataFrame:
    """Orders without a decision in the batches up to ``last``; reads only the blocks that they touch."""
    if last < 0:
        return orders
    blocks = [row[0] for row in orders.select(F.floor(F.col("order_id") / BLOCK)).distinct().collect()]
    known = orders.sparkSession.read.schema(DECIDED).parquet(f"{work_dir}/decided")
    return orders.join(known.where((F.col("batch") <= last) & F.col("block").isin(blocks)), "order_id", "left_anti")


def _judged(orders: DataFrame, grace: timedelta) -> DataFrame:
    """Orders with ``alerted``: no cancellation from the confirmation to the end of the grace span."""
    inside = F.exists("cancels", lambda c: (c >= F.col("confirmed_at")) & (c <= F.col("confirmed_at") + F.lit(grace)))
    return orders.select("order_id", "confirmed_at", (~inside).alias("alerted"))


def decide_batch(logs: DataFrame, batch: int, work_dir: str, grace: timedelta = GRACE, lateness: timedelta = LATENESS) -> None:
    """Take in the log rows of one micro-batch and append the alerts that are decided now."""
    spark = logs.sparkSession
    last, waiting, newest = _previous(spark, work_dir, batch)
    confirmed = (F.col("from_state") == codes.CHECKOUT) & (F.col("to_state") == codes.CONFIRMED)
    cancelled = F.col("to_state") == codes.CANCELLED
    at = F.col("state_changed_on")
    rows = logs.where(confirmed | cancelled).groupBy("order_id").agg(
        F.min(F.when(confirmed, at)).alias("confirmed_at"), F.collect_set(F.when(cancelled, at)).alias("cancels")
    )
    merged = waiting.unionByName(rows).groupBy("order_id").agg(
        F.min("confirmed_at").alias("confirmed_at"), F.array_distinct(F.flatten(F.collect_list("cancels"))).alias("cancels")
    )
    newest = max((t for t in (newest, logs.agg(F.max(at)).first()[0]) if t is not None), default=datetime.min)
    # Later rows are never before this time.
    settled = newest - lateness if newest > datetime.min + lateness else datetime.min
    final = F.coalesce(F.col("confirmed_at") + F.lit(grace) < ts_lit(settled), F.lit(False)) if settled > datetime.min else F.lit(False)
    useful = F.col("confirmed_at").isNotNull() | (F.array_max("cancels") >= ts_lit(settled) if settled > datetime.min else F.lit(True))

    decisions = _judged(_not_decided(merged.where(final), work_dir, last), grace)
    (
        decisions.withColumns({"batch": F.lit(batch).cast("long"), "block": F.floor(F.col("order_id") / BLOCK)})
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch", "block").parquet(f"{work_dir}/decided")
    )
    made = spark.read.schema(DECIDED).parquet(f"{work_dir}/decided").where(F.col("batch") == batch)
    made.where("alerted").select("order_id", "confirmed_at").write.mode("overwrite").parquet(f"{work_dir}/outbox/batch_id={batch}")
    spark.createDataFrame([(newest,)], "newest timestamp_ntz").write.mode("overwrite").parquet(f"{work_dir}/clock/v={batch}")
    # Written last: with it the batch counts as done.
    merged.where(~final & useful).write.mode("overwrite").parquet(f"{work_dir}/waiting/v={batch}")


def new_order_alert_stream(
    spark: SparkSession, source_folder: str, work_dir: str, grace: timedelta = GRACE, lateness: timedelta = LATENESS, max_files: int | None = None
):
    """Start the alert stream; decided alerts go to ``<work_dir>/outbox``."""
    return (
        status_log_stream(spark, source_folder, max_files=max_files)
        .writeStream.foreachBatch(lambda logs, batch: decide_batch(logs, batch, work_dir, grace, lateness))
        .option("checkpointLocation", f"{work_dir}/_checkpoints/alerts")
        .trigger(availableNow=True)
        .start()
    )


def final_alerts(spark: SparkSession, work_dir: str, headers: DataFrame, grace: timedelta = GRACE) -> DataFrame:
    """Every alert as of the end of the input, with the store from the order header.

    Orders still waiting are judged by the rows so far.
    """
    last, waiting, _ = _previous(spark, work_dir, None)
    sent = spark.read.schema(DECIDED).parquet(f"{work_dir}/decided").where(F.col("batch") <= last).select("order_id", "confirmed_at", "alerted")
    open_orders = _judged(_not_decided(waiting.where("confirmed_at is not null"), work_dir, last), grace)
    stores = headers.select(F.col("id").alias("order_id"), "store_id")
    return sent.unionByName(open_orders).where("alerted").join(stores, "order_id", "left").select("order_id", "store_id", "confirmed_at")


def new_order_alerts_streamed(spark: SparkSession, source_folder: str, work_dir: str, headers: DataFrame, max_files: int | None = None) -> DataFrame:
    run_to_end(new_order_alert_stream(spark, source_folder, work_dir, max_files=max_files))
    return final_alerts(spark, work_dir, headers)


# Oracle: the final alerts over the whole log.
NEW_ORDER_ALERT_STREAM_SQL = """
WITH c AS (
  SELECT order_id, min(state_changed_on) AS confirmed_at FROM order_status_logs
  WHERE from_state = 2 AND to_state = 3 GROUP BY order_id
)
SELECT c.order_id, h.store_id, c.confirmed_at
FROM c LEFT JOIN order_headers h ON h.id = c.order_id
WHERE NOT EXISTS (
  SELECT 1 FROM order_status_logs x WHERE x.order_id = c.order_id AND x.to_state = 7
    AND x.state_changed_on >= c.confirmed_at AND x.state_changed_on <= c.confirmed_at + INTERVAL 30 MINUTE)
"""
