"""Whether wallets hold what they should: cashback owed and paid, and the age of unspent points."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import codes
from orderlens.functions.periods import ts_lit
from orderlens.sources.tables import Tables


def _kind() -> Column:
    return F.lower(F.trim("transaction_type"))


def _none() -> Column:
    return F.lit(0).cast("bigint")


def cashback_reconciliation(t: Tables) -> DataFrame:
    """Per order with cashback owed or credited: what is due, what was paid, and to whose wallet.

    Delivered orders are owed the whole rupees of each of their promotions, one
    point a rupee. A credit belongs to the order that its summary names in
    full. Credits in wallets of others, or in none, are ``misdirected_points``.
    """
    orders = t.order_headers.select(F.col("id").alias("order_id"), "user_id", "state")
    promised = t.order_promotions.groupBy("order_id").agg(F.sum(F.expr("cash_back_total_paise div 100")).alias("promised"))
    named = F.regexp_extract(F.lower(F.trim("summary")), "^cashback for order (0|[1-9][0-9]*)$", 1)
    credits = t.wallet_transactions.where((_kind() == "credit") & (named != "")).select(
        named.try_cast("bigint").alias("order_id"), "health_wallet_id", "points"
    )
    per_wallet = credits.groupBy("order_id", "health_wallet_id").agg(F.count("*").alias("entries"), F.sum("points").alias("points"))
    owners = t.health_wallets.select(F.col("id").alias("health_wallet_id"), F.col("user_id").alias("owner"))
    buyers = orders.select("order_id", "user_id")
    astray = F.coalesce(F.col("owner") != F.col("user_id"), F.lit(True))
    paid = per_wallet.join(owners, "health_wallet_id", "left").join(buyers, "order_id").groupBy("order_id").agg(
        F.sum("entries").alias("entries"), F.sum("points").alias("credited"), F.sum(F.when(astray, F.col("points"))).alias("misdirected")
    )
    due = F.when(F.col("state") == codes.DELIVERED, F.col("promised"))
    rows = orders.join(promised, "order_id", "left").join(paid, "order_id", "left").select(
        "order_id",
        "user_id",
        F.coalesce(due, _none()).alias("due_points"),
        F.coalesce("entries", _none()).alias("entries"),
        F.coalesce("credited", _none()).alias("credited_points"),
        F.coalesce("misdirected", _none()).alias("misdirected_points"),
    )
    difference = F.col("credited_points") - F.col("due_points")
    outcome = F.when(F.col("entries") == 0, "missing").when(difference == 0, "paid").when(difference < 0, "short").otherwise("over")
    return rows.where("due_points > 0 or entries > 0").withColumn("outcome", outcome)


def cashback_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return cashback_reconciliation(Tables.at(spark, root))


CASHBACK_RECONCILIATION_SQL = """
WITH e AS (
  SELECT h.id AS order_id, w.points, b.user_id IS NULL OR h.user_id IS NULL OR b.user_id <> h.user_id AS astray
  FROM wallet_transactions w JOIN order_headers h ON lower(trim(w.summary)) = 'cashback for order ' || h.id
  LEFT JOIN health_wallets b ON b.id = w.health_wallet_id WHERE lower(trim(w.transaction_type)) = 'credit'
), p AS (
  SELECT order_id, count(*) AS entries, coalesce(sum(points), 0) AS credited, coalesce(sum(points) FILTER (WHERE astray), 0) AS misdirected
  FROM e GROUP BY order_id
), d AS (SELECT order_id, sum(cash_back_total_paise // 100) AS due FROM order_promotions GROUP BY order_id),
r AS (
  SELECT h.id AS order_id, h.user_id, CAST(CASE WHEN h.state = 6 THEN coalesce(d.due, 0) ELSE 0 END AS BIGINT) AS due_points,
    coalesce(p.entries, 0) AS entries, CAST(coalesce(p.credited, 0) AS BIGINT) AS credited_points,
    CAST(coalesce(p.misdirected, 0) AS BIGINT) AS misdirected_points
  FROM order_headers h LEFT JOIN d ON d.order_id = h.id LEFT JOIN p ON p.order_id = h.id
)
SELECT *, CASE WHEN entries = 0 THEN 'missing' WHEN credited_points = due_points THEN 'paid' WHEN credited_points < due_points THEN 'short' ELSE 'over' END AS outcome
FROM r WHERE due_points > 0 OR entries > 0
"""


def wallet_points_ageing(t: Tables, clock: datetime | str) -> DataFrame:
    """What is left of each wallet's credits at ``clock``, by age, if the oldest are spent first.

    Credits are added up by days of age before they are set against the debits,
    so a busy wallet has one row a day in the window; only the day of
    the oldest credit with points left is looked at entry by entry.
    """
    entries = t.wallet_transactions.where(_kind().isin("credit", "debit") & (F.col("points") > 0) & (F.col("created_at") < ts_lit(clock)))
    day = 86_400_000_000
    age = F.floor((F.timestamp_diff("MICROSECOND", F.col("created_at"), ts_lit(clock)) + (day - 1)) / day)
    entries = entries.select("health_wallet_id", "id", "created_at", "points", (_kind() == "credit").alias("credit"), age.alias("age"))
    # Debits count from the start, so they stand before all credits.
    days = entries.groupBy("health_wallet_id", F.when(F.col("credit"), F.col("age")).alias("age")).agg(F.sum("points").alias("points"))
    wallet = Window.partitionBy("health_wallet_id")
    debits = F.coalesce(F.sum(F.when(F.col("age").isNull(), F.col("points"))).over(wallet), _none())
    credited = F.sum(F.when(F.col("age").isNotNull(), F.col("points"))).over(wallet.orderBy(F.desc_nulls_first("age")))
    running = days.select("*", debits.alias("debits"), F.coalesce(credited, _none()).alias("credited"))
    left = F.when(F.col("age").isNull(), _none()).otherwise(F.greatest(_none(), F.least("points", F.col("credited") - F.col("debits"))))
    running = running.withColumn("left", left)

    def between(low: int, high: int | None):
        inside = F.col("age") > low if high is None else (F.col("age") > low) & (F.col("age") <= high)
        return F.coalesce(F.sum(F.when(inside, F.col("left"))), _none())

    totals = running.groupBy("health_wallet_id").agg(
        F.sum("left").alias("unspent_points"),
        between(0, 90).alias("points_90"),
        between(90, 180).alias("points_180"),
        between(180, 365).alias("points_365"),
        between(365, None).alias("points_older"),
        F.greatest(_none(), F.max("debits") - F.max("credited")).alias("overdrawn_points"),
        F.max(F.when(F.col("left") > 0, F.struct("age", (F.col("credited") - F.col("points")).alias("before"), "debits"))).alias("oldest"),
    )
    open_days = totals.where("oldest is not null").select("health_wallet_id", "oldest.*")
    in_order = Window.partitionBy("health_wallet_id").orderBy("created_at", "id").rowsBetween(Window.unboundedPreceding, 0)
    used_up = entries.where("credit").join(open_days, ["health_wallet_id", "age"]).withColumn("credited", F.col("before") + F.sum("points").over(in_order))
    oldest = used_up.where("credited > debits").groupBy("health_wallet_id").agg(F.min("created_at").alias("oldest_unspent"))
    owners = t.health_wallets.select(F.col("id").alias("health_wallet_id"), "user_id")
    return totals.join(oldest, "health_wallet_id", "left").join(owners, "health_wallet_id", "left").select(
        "health_wallet_id", "user_id", "unspent_points", "points_90", "points_180", "points_365", "points_older", "oldest_unspent", "overdrawn_points"
    )


def wallet_points_ageing_job(spark: SparkSession, root: str) -> DataFrame:
    return wallet_points_ageing(Tables.at(spark, root), "2025-07-01 00:00")


WALLET_POINTS_AGEING_SQL = """
WITH e AS (
  SELECT *, lower(trim(transaction_type)) AS kind FROM wallet_transactions
  WHERE points > 0 AND created_at < TIMESTAMP '2025-07-01' AND lower(trim(transaction_type)) IN ('credit', 'debit')
), r AS (
  SELECT health_wallet_id, created_at, kind, points, coalesce(sum(points) FILTER (WHERE kind = 'debit') OVER (PARTITION BY health_wallet_id), 0) AS debits,
    coalesce(sum(points) FILTER (WHERE kind = 'credit') OVER (PARTITION BY health_wallet_id ORDER BY created_at, id ROWS UNBOUNDED PRECEDING), 0) AS credited
  FROM e
), l AS (SELECT *, CASE WHEN kind = 'credit' THEN greatest(0, least(points, credited - debits)) ELSE 0 END AS rest FROM r)
SELECT l.health_wallet_id, any_value(w.user_id) AS user_id, CAST(sum(rest) AS BIGINT) AS unspent_points,
  CAST(coalesce(sum(rest) FILTER (WHERE l.created_at >= TIMESTAMP '2025-07-01' - INTERVAL 90 DAY), 0) AS BIGINT) AS points_90,
  CAST(coalesce(sum(rest) FILTER (WHERE l.created_at < TIMESTAMP '2025-07-01' - INTERVAL 90 DAY AND l.created_at >= TIMESTAMP '2025-07-01' - INTERVAL 180 DAY), 0) AS BIGINT) AS points_180,
  CAST(coalesce(sum(rest) FILTER (WHERE l.created_at < TIMESTAMP '2025-07-01' - INTERVAL 180 DAY AND l.created_at >= TIMESTAMP '2025-07-01' - INTERVAL 365 DAY), 0) AS BIGINT) AS points_365,
  CAST(coalesce(sum(rest) FILTER (WHERE l.created_at < TIMESTAMP '2025-07-01' - INTERVAL 365 DAY), 0) AS BIGINT) AS points_older,
  min(l.created_at) FILTER (WHERE rest > 0) AS oldest_unspent, CAST(greatest(0, max(debits) - max(credited)) AS BIGINT) AS overdrawn_points
FROM l LEFT JOIN health_wallets w ON w.id = l.health_wallet_id GROUP BY l.health_wallet_id
"""
