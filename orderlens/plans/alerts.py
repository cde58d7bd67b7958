"""New-order alerts: detection and the message outbox."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import codes
from orderlens.functions.periods import Period, parse_ts
from orderlens.operators.relational import string_agg
from orderlens.operators.sequence import sequence_number
from orderlens.plans import defaults as D
from orderlens.sources.tables import Tables


def new_orders(t: Tables, as_of: datetime, minutes: int = 15, already_sent: DataFrame | None = None) -> DataFrame:
    """Orders that moved from checkout to confirmed in ``(as_of - minutes,
    as_of]`` and have no cancellation row at all, with the header's store.
    Orders in ``already_sent`` (an ``order_id`` column) are left out, so a
    rerun never alerts an order twice."""
    as_of = parse_ts(as_of)
    window = Period(as_of - timedelta(minutes=minutes), as_of, "right")
    logs = t.order_status_logs
    fresh = logs.where(
        (F.col("from_state") == codes.CHECKOUT) & (F.col("to_state") == codes.CONFIRMED) & window.contains("state_changed_on")
    ).select("order_id").distinct()
    # Only the new orders' cancellations are looked at, not all there ever were.
    cancelled = logs.where(F.col("to_state") == codes.CANCELLED).select("order_id").join(fresh, "order_id", "left_semi")
    alerts = fresh.join(cancelled, "order_id", "left_anti")
    if already_sent is not None:
        alerts = alerts.join(already_sent.select("order_id"), "order_id", "left_anti")
    hdr = t.order_headers.select(F.col("id").alias("order_id"), "store_id")
    return alerts.join(hdr, "order_id", "left")


def alert_outbox(
    spark: SparkSession,
    alerts: DataFrame,
    stores: DataFrame,
    admins: Sequence[str],
    contacts: Mapping[int, str],
    prefix: str,
    batch_size: int = 1,
    signature: str = "",
    with_orders: bool = False,
) -> DataFrame:
    """Batch each store's alerted orders into messages, one row per message
    and recipient.

    A store's orders, sorted by id, are cut into consecutive batches of
    ``batch_size``. The text is ``prefix``, a space, the batch's items
    ("order_id store_name") joined by ', ', then ``signature``. Recipients are
    every admin plus the store's contact when it has one that is not already
    an admin. No alerts, no rows. With ``with_orders`` each row also carries
    the ``order_ids`` its message covers (at most ``batch_size``).
    """
    names = stores.select(F.col("id").alias("store_id"), "store_name")
    numbered = sequence_number(alerts.select("order_id", "store_id"), ["store_id"], "order_id", out="_rank")
    items = numbered.join(names, "store_id", "left").select(
        "store_id",
        ((F.col("_rank") - 1) / batch_size).cast("int").alias("_b"),
        "order_id",
        F.concat_ws(" ", F.col("order_id").cast("string"), F.coalesce(F.col("store_name"), F.lit(""))).alias("item"),
    )
    messages = items.groupBy("store_id", "_b").agg(
        string_agg("item", ", ", "order_id").alias("_items"),
        F.array_sort(F.collect_list("order_id")).alias("order_ids"),
    ).select(
        "store_id",
        (F.col("_b") + 1).cast("int").alias("batch_no"),
        F.concat(F.lit(prefix + " "), F.col("_items"), F.lit(signature)).alias("message"),
        "order_ids",
    )
    cols = ["store_id", "batch_no", "recipient", "message"] + (["order_ids"] if with_orders else [])
    admin_rows = messages.select(
        "store_id", "batch_no", F.explode(F.array(*[F.lit(a) for a in admins])).alias("recipient"), "message", "order_ids"
    ).select(*cols)
    contact_rows = [(int(k), v) for k, v in contacts.items() if v not in set(admins)]
    if not contact_rows:
        return admin_rows
    store_contacts = F.broadcast(spark.createDataFrame(contact_rows, "store_id bigint, recipient string"))
    own = messages.join(store_contacts, "store_id").select(*cols)
    return admin_rows.unionByName(own)


# The recipients and text of the scheduled alert run.
ALERT_ADMINS = ("admin-a", "admin-b")
ALERT_CONTACTS = {1001: "admin-a", 1002: "c-1002"}
ALERT_PREFIX = "New order:"
ALERT_SIGNATURE = " -Team"


def new_order_alerts(t: Tables, spark: SparkSession, as_of: datetime, minutes: int = 15, batch_size: int = 2) -> DataFrame:
    """The 15-minute alert run: new orders batched into store messages."""
    alerts = new_orders(t, as_of, minutes)
    return alert_outbox(spark, alerts, t.stores, ALERT_ADMINS, ALERT_CONTACTS, ALERT_PREFIX, batch_size, ALERT_SIGNATURE)


def new_order_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return new_order_alerts(Tables.at(spark, root), spark, D.ALERT_CLOCK)


NEW_ORDER_ALERTS_SQL = """
WITH a AS (
  SELECT DISTINCT l.order_id FROM order_status_logs l
  WHERE l.from_state = 2 AND l.to_state = 3
    AND l.state_changed_on > TIMESTAMP '2025-06-30 11:45:00' AND l.state_changed_on <= TIMESTAMP '2025-06-30 12:00:00'
    AND NOT EXISTS (SELECT 1 FROM order_status_logs c WHERE c.order_id = l.order_id AND c.to_state = 7)
), i AS (
  SELECT h.store_id, a.order_id,
    CAST((row_number() OVER (PARTITION BY h.store_id ORDER BY a.order_id) - 1) / 2 AS INT) + 1 AS batch_no,
    CAST(a.order_id AS VARCHAR) || ' ' || coalesce(s.store_name, '') AS item
  FROM a LEFT JOIN order_headers h ON h.id = a.order_id LEFT JOIN stores s ON s.id = h.store_id
), m AS (
  SELECT store_id, batch_no, 'New order: ' || string_agg(item, ', ' ORDER BY order_id) || ' -Team' AS message
  FROM i GROUP BY store_id, batch_no
), r AS (
  SELECT m.*, x.recipient FROM m CROSS JOIN (VALUES ('admin-a'), ('admin-b')) x(recipient)
  UNION ALL
  SELECT m.*, 'c-1002' FROM m WHERE m.store_id = 1002
)
SELECT store_id, batch_no, recipient, message FROM r
"""
