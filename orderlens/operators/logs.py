"""Reductions of the order status log to one row per order.

The status log is the largest input and holds several rows per order, some of
them exact copies. Every reduction here is a single ``groupBy(order_id)`` with
conditional aggregates, so the log is shuffled once, with map-side partial
aggregation, and copies change nothing (maxima are idempotent).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import codes
from orderlens.functions.periods import Period


def _latest(cond: Column, value: Column) -> Column:
    """``value`` of the latest row meeting ``cond``; ties go to the higher log id."""
    picked = F.max(F.when(cond, F.struct(F.col("state_changed_on"), F.col("id"), value.alias("v"))))
    return picked.getField("v")


def confirmations(logs: DataFrame, period: Period | None = None, state: int = codes.CONFIRMED) -> DataFrame:
    """One row per order with a ``to_state`` row (default: confirmation) in ``period``.

    ``confirmed_at``, ``channel`` and ``actor`` are the maxima of
    ``state_changed_on``, ``channel`` and ``modified_by_id`` over those rows,
    each taken on its own, as the published reports do; NULLs are ignored.
    """
    rows = logs.where(F.col("to_state") == state)
    if period is not None:
        rows = rows.where(period.contains("state_changed_on"))
    return rows.groupBy("order_id").agg(
        F.max("state_changed_on").alias("confirmed_at"),
        F.max("channel").alias("channel"),
        F.max("modified_by_id").alias("actor"),
    )


def milestones(logs: DataFrame, period: Period) -> DataFrame:
    """Per order confirmed in ``period``: confirmation and later milestones.

    Confirmation time, channel and actor are independent maxima over the
    order's confirmations in the period. Shipping, out-for-delivery, delivery
    and cancellation are the latest such rows at any time; the shipper and the
    cancel reason and remarks come from the latest row of their kind.
    """
    s = F.col("to_state")
    in_period = (s == codes.CONFIRMED) & period.contains("state_changed_on")
    relevant = logs.where(s.isin(codes.CONFIRMED, codes.SHIPPED, codes.OUT_FOR_DELIVERY, codes.DELIVERED, codes.CANCELLED))
    agg = relevant.groupBy("order_id").agg(
        F.max(F.when(in_period, F.col("state_changed_on"))).alias("confirmed_at"),
        F.max(F.when(in_period, F.col("channel"))).alias("confirm_channel"),
        F.max(F.when(in_period, F.col("modified_by_id"))).alias("confirm_actor"),
        F.max(F.when(s == codes.SHIPPED, F.col("state_changed_on"))).alias("shipped_at"),
        _latest(s == codes.SHIPPED, F.col("modified_by_id")).alias("shipped_by"),
        F.max(F.when(s == codes.OUT_FOR_DELIVERY, F.col("state_changed_on"))).alias("out_for_delivery_at"),
        F.max(F.when(s == codes.DELIVERED, F.col("state_changed_on"))).alias("delivered_at"),
        F.max(F.when(s == codes.CANCELLED, F.col("state_changed_on"))).alias("cancelled_at"),
        _latest(s == codes.CANCELLED, F.struct(F.col("reason"), F.col("remarks"))).alias("_cancel"),
        F.max(F.when(in_period, F.lit(1))).alias("_hit"),
    )
    return agg.where(F.col("_hit") == 1).select(
        "order_id",
        "confirmed_at",
        "confirm_channel",
        "confirm_actor",
        "shipped_at",
        "shipped_by",
        "out_for_delivery_at",
        "delivered_at",
        "cancelled_at",
        F.col("_cancel.reason").alias("cancel_reason"),
        F.col("_cancel.remarks").alias("cancel_remarks"),
    )


def confirmed_with_outcomes(logs: DataFrame, period: Period) -> DataFrame:
    """Per order confirmed in ``period``: latest confirmation, largest channel,
    and the latest delivery and cancellation at any time.

    The period's orders come from a date-pruned scan; delivery and
    cancellation rows are then semi-joined to them before aggregating, so the
    log's history is filtered (broadcast or bloom-filtered by Spark) rather
    than aggregated in full.
    """
    s = F.col("to_state")
    conf = confirmations(logs, period).select("order_id", "confirmed_at", "channel")
    outcomes = (
        logs.where(s.isin(codes.DELIVERED, codes.CANCELLED))
        .join(conf.select("order_id"), "order_id", "left_semi")
        .groupBy("order_id")
        .agg(
            F.max(F.when(s == codes.DELIVERED, F.col("state_changed_on"))).alias("delivered_at"),
            F.max(F.when(s == codes.CANCELLED, F.col("state_changed_on"))).alias("cancelled_at"),
        )
    )
    return conf.join(outcomes, "order_id", "left")


def latest_state_time(logs: DataFrame, state: int, name: str) -> DataFrame:
    """Per order, the latest time it entered ``state`` at any time."""
    return logs.where(F.col("to_state") == state).groupBy("order_id").agg(F.max("state_changed_on").alias(name))
