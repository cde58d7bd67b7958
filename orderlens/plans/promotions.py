"""Promotion and points-wallet reports."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import codes
from orderlens.functions.labels import channel_label, status_label
from orderlens.functions.money import to_major_units
from orderlens.functions.periods import Period, after
from orderlens.functions.timefn import to_local_time
from orderlens.operators.logs import confirmations
from orderlens.operators.relational import string_agg
from orderlens.plans import defaults as D
from orderlens.sources.tables import Tables

# ---------------------------------------------------------------------------
# Promotions


def promotion_catalog(t: Tables) -> DataFrame:
    """All promotions seen on orders, with the attributes of each promotion's
    most recently updated row (ties to the greatest row id), most recently
    updated first."""
    latest = F.max(
        F.struct(
            F.col("promotion_updated_at").alias("updated_at"),
            F.col("id"),
            F.col("promotion_name").alias("name"),
            "coupon_code",
            "starts_at",
            "expires_at",
        )
    ).alias("p")
    return (
        t.order_promotions.groupBy("promotion_id")
        .agg(latest)
        .select("promotion_id", "p.name", "p.coupon_code", "p.starts_at", "p.expires_at", "p.updated_at")
        .orderBy(F.col("updated_at").desc(), "promotion_id")
    )


def promotion_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return promotion_catalog(Tables.at(spark, root))


PROMOTION_CATALOG_SQL = """
SELECT promotion_id, name, coupon_code, starts_at, expires_at, updated_at FROM (
  SELECT promotion_id, promotion_name AS name, coupon_code, starts_at, expires_at, promotion_updated_at AS updated_at,
    row_number() OVER (PARTITION BY promotion_id ORDER BY promotion_updated_at DESC, id DESC) AS rn
  FROM order_promotions) WHERE rn = 1
"""


def coupon_usage(t: Tables, promotion_ids: Iterable[int], period: Period, city: int | None = D.HOME_CITY) -> DataFrame:
    """Order promotion rows of ``promotion_ids`` whose order (in ``city``, if
    given) was confirmed in ``period``: promotion details, local order time,
    channel label, buyer, detailed status and value with the paise dropped."""
    promos = t.order_promotions.where(F.col("promotion_id").isin(list(promotion_ids)))
    conf = confirmations(t.order_status_logs, period).select("order_id", "confirmed_at", "channel")
    hdr = t.order_headers
    if city is not None:
        hdr = hdr.where(F.col("city_id") == city)
    hdr = hdr.select(F.col("id").alias("order_id"), "user_id", "state", "order_total_paise")
    rows = promos.join(conf, "order_id").join(hdr, "order_id")
    return rows.select(
        F.col("id").alias("order_promotion_id"),
        "order_id",
        "promotion_id",
        F.col("promotion_name").alias("promo_name"),
        "coupon_code",
        "starts_at",
        "expires_at",
        to_local_time("confirmed_at").alias("order_date"),
        channel_label("channel").alias("channel_name"),
        "user_id",
        status_label("state", "detailed").alias("status"),
        to_major_units("order_total_paise", truncate=True).alias("order_value"),
    )


def coupon_usage_job(spark: SparkSession, root: str) -> DataFrame:
    return coupon_usage(Tables.at(spark, root), D.PROMOTION_IDS, Period(D.MAY_START, D.MAY_END, "neither"))


COUPON_USAGE_SQL = """
WITH conf AS (
  SELECT order_id, max(state_changed_on) AS confirmed_at, max(channel) AS channel FROM order_status_logs
  WHERE to_state = 3 AND state_changed_on > TIMESTAMP '2025-04-30 18:30:00'
    AND state_changed_on < TIMESTAMP '2025-05-31 18:30:00' GROUP BY order_id
)
SELECT p.id AS order_promotion_id, p.order_id, p.promotion_id, p.promotion_name AS promo_name, p.coupon_code,
  p.starts_at, p.expires_at, c.confirmed_at + INTERVAL 330 MINUTE AS order_date,
  CASE c.channel WHEN 0 THEN 'Call Center' WHEN 1 THEN 'Mobile' ELSE 'Website' END AS channel_name,
  h.user_id,
  CASE h.state WHEN 0 THEN 'cart' WHEN 1 THEN 'pre_checkout' WHEN 2 THEN 'Checkout' WHEN 3 THEN 'order_received'
    WHEN 4 THEN 'shipped' WHEN 5 THEN 'out_for_delivery' WHEN 6 THEN 'Delivered' WHEN 7 THEN 'Cancelled'
    WHEN 14 THEN 'Return_completed' WHEN 17 THEN 'rescheduled' ELSE 'In-Progress' END AS status,
  CAST(CAST(h.order_total_paise - h.order_total_paise % 100 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS order_value
FROM order_promotions p JOIN conf c ON c.order_id = p.order_id
JOIN order_headers h ON h.id = p.order_id AND h.city_id = 13
WHERE p.promotion_id IN (504, 510)
"""


def promotion_orders(t: Tables, promotion_ids: Iterable[int], period: Period) -> DataFrame:
    """Placed orders that used ``promotion_ids``, one row per order, with
    outcome status, exact value, and the largest channel and latest local
    confirmation time inside ``period``; an order confirmed outside the
    period keeps its row with NULL time and channel."""
    used = t.order_promotions.where(F.col("promotion_id").isin(list(promotion_ids))).select("order_id")
    hdr = (
        t.order_headers.where(F.col("state") > 2)
        .select(F.col("id").alias("order_id"), "user_id", "state", "order_total_paise")
        .join(used, "order_id", "left_semi")
    )
    conf = confirmations(t.order_status_logs, period).select("order_id", "confirmed_at", "channel")
    rows = hdr.join(conf, "order_id", "left")
    return rows.select(
        "order_id",
        "user_id",
        status_label("state", "outcome").alias("status"),
        to_major_units("order_total_paise").alias("order_value"),
        "channel",
        to_local_time("confirmed_at").alias("confirmed_on"),
    )


def promotion_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return promotion_orders(Tables.at(spark, root), D.PROMOTION_IDS, Period(D.MAY_START, D.MAY_END, "left"))


PROMOTION_ORDERS_SQL = """
WITH conf AS (
  SELECT order_id, max(state_changed_on) AS confirmed_at, max(channel) AS channel FROM order_status_logs
  WHERE to_state = 3 AND state_changed_on >= TIMESTAMP '2025-04-30 18:30:00'
    AND state_changed_on < TIMESTAMP '2025-05-31 18:30:00' GROUP BY order_id
)
SELECT h.id AS order_id, h.user_id,
  CASE h.state WHEN 6 THEN 'Delivered' WHEN 7 THEN 'Cancelled' WHEN 14 THEN 'Return_completed' ELSE 'In-Progress' END AS status,
  CAST(CAST(h.order_total_paise AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS order_value,
  c.channel, c.confirmed_at + INTERVAL 330 MINUTE AS confirmed_on
FROM order_headers h LEFT JOIN conf c ON c.order_id = h.id
WHERE h.state > 2 AND h.id IN (SELECT order_id FROM order_promotions WHERE promotion_id IN (504, 510))
"""


def _contains_any(col: str, patterns: Iterable[str]) -> Column:
    cond = None
    for p in patterns:
        c = F.col(col).contains(p)
        cond = c if cond is None else cond | c
    return F.coalesce(cond, F.lit(False))


# Spellings of the second-order cashback entry in the points ledger.
CASHBACK_PATTERNS = ("2nd order cashback", "2nd order Cashback", "2nd Order cashback", "2nd Order Cashback")


def promotion_order_history(t: Tables) -> DataFrame:
    """Every use of a promotion on an order, at any time and in any state, carts included.

    Orders never confirmed, or without a header, stay with empty columns.
    """
    orders = t.order_headers.select(F.col("id").alias("order_id"), "state", "order_total_paise")
    confirmed = confirmations(t.order_status_logs).select("order_id", "confirmed_at", "channel")
    return t.order_promotions.join(orders, "order_id", "left").join(confirmed, "order_id", "left").select(
        F.col("id").alias("order_promotion_id"), "order_id", "promotion_id", "coupon_code",
        to_major_units("promotion_total_paise", truncate=True).alias("amount_discounted"),
        to_major_units("cash_back_total_paise", truncate=True).alias("cashback"),
        status_label("state").alias("status"),
        to_major_units("order_total_paise").alias("order_value"),
        "channel",
        to_local_time("confirmed_at").alias("confirmed_on"),
    )


def promotion_order_history_job(spark: SparkSession, root: str) -> DataFrame:
    return promotion_order_history(Tables.at(spark, root))


PROMOTION_ORDER_HISTORY_SQL = """
WITH conf AS (SELECT order_id, max(state_changed_on) AS confirmed_at, max(channel) AS channel FROM order_status_logs WHERE to_state = 3 GROUP BY order_id)
SELECT p.id AS order_promotion_id, p.order_id, p.promotion_id, p.coupon_code,
  CAST(p.promotion_total_paise // 100 AS DECIMAL(18,2)) AS amount_discounted, CAST(p.cash_back_total_paise // 100 AS DECIMAL(18,2)) AS cashback,
  CASE h.state WHEN 0 THEN 'cart' WHEN 1 THEN 'pre_checkout' WHEN 2 THEN 'Checkout' WHEN 6 THEN 'Delivered'
    WHEN 7 THEN 'Cancelled' WHEN 14 THEN 'Return_completed' ELSE 'In-Progress' END AS status,
  CAST(CAST(h.order_total_paise AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS order_value, c.channel,
  c.confirmed_at + INTERVAL 330 MINUTE AS confirmed_on
FROM order_promotions p LEFT JOIN order_headers h ON h.id = p.order_id LEFT JOIN conf c ON c.order_id = p.order_id
"""


def coupon_performance(t: Tables) -> DataFrame:
    """What each promotion brought: orders, outcomes, value, first orders and buyers who came back.

    Orders without a header don't count. A buyer came back if any order of
    theirs was confirmed after their earliest one under the promotion; the time of
    their last confirmation tells, so orders are never joined with each other.
    """
    uses = t.order_promotions.groupBy("promotion_id", "order_id").agg(
        F.sum("promotion_total_paise").alias("discount"), F.sum("cash_back_total_paise").alias("cashback")
    )
    confirmed = confirmations(t.order_status_logs).select("order_id", "confirmed_at")
    orders = t.order_headers.select(F.col("id").alias("order_id"), "user_id", "state", "order_total_paise").join(confirmed, "order_id", "left")
    buyers = orders.where("confirmed_at is not null and user_id is not null").groupBy("user_id").agg(
        F.min(F.struct("confirmed_at", "order_id"))["order_id"].alias("first_order"), F.max("confirmed_at").alias("last_confirmed")
    )
    delivered, cancelled = F.col("state") == codes.DELIVERED, F.col("state") == codes.CANCELLED
    count = lambda condition, name: F.sum(F.when(condition, 1).otherwise(0)).alias(name)
    total = lambda c: F.sum(F.coalesce(F.when(delivered, F.col(c)), F.lit(0))).alias(c)
    # First each buyer under each promotion, then the promotions.
    of_buyer = uses.join(orders, "order_id").join(buyers, "user_id", "left").groupBy("promotion_id", "user_id").agg(
        F.count("*").alias("orders"), count(delivered, "delivered_orders"), count(cancelled, "cancelled_orders"),
        total("order_total_paise"), total("discount"), total("cashback"),
        count(F.col("order_id") == F.col("first_order"), "first_orders"),
        F.min("confirmed_at").alias("earliest"), F.max("last_confirmed").alias("last"),
    )
    known = F.col("earliest").isNotNull() & F.col("user_id").isNotNull()
    counts, sums = ("orders", "delivered_orders", "cancelled_orders", "first_orders"), ("order_total_paise", "discount", "cashback")
    figures = of_buyer.groupBy("promotion_id").agg(
        *[F.sum(c).alias(c) for c in (*counts, *sums)], count(known, "buyers"), count(known & (F.col("last") > F.col("earliest")), "returning_buyers")
    )
    named = t.order_promotions.groupBy("promotion_id").agg(F.max(F.struct("promotion_updated_at", "id", "promotion_name", "coupon_code")).alias("p"))
    whole = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    money = lambda c, name: (F.coalesce(c, F.lit(0)).cast("decimal(24,0)") / 100).cast("decimal(28,2)").alias(name)
    return named.join(figures, "promotion_id", "left").select(
        "promotion_id", "p.promotion_name", "p.coupon_code", whole("orders"), whole("delivered_orders"), whole("cancelled_orders"),
        money("order_total_paise", "delivered_value"), money("discount", "discount"), money("cashback", "cashback"),
        whole("first_orders"), whole("buyers"), whole("returning_buyers"),
    )


def coupon_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return coupon_performance(Tables.at(spark, root))


COUPON_PERFORMANCE_SQL = """
WITH conf AS (SELECT order_id, max(state_changed_on) AS moment FROM order_status_logs WHERE to_state = 3 GROUP BY order_id),
o AS (SELECT h.id, h.user_id, h.state, h.order_total_paise, c.moment FROM order_headers h LEFT JOIN conf c ON c.order_id = h.id),
ranked AS (SELECT id, row_number() OVER (PARTITION BY user_id ORDER BY moment, id) AS n FROM o WHERE moment IS NOT NULL AND user_id IS NOT NULL),
u AS (SELECT DISTINCT p.promotion_id, o.* FROM order_promotions p JOIN o ON o.id = p.order_id),
e AS (SELECT promotion_id, user_id, min(moment) AS first_at FROM u WHERE moment IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL),
names AS (SELECT promotion_id, promotion_name, coupon_code FROM order_promotions
  QUALIFY row_number() OVER (PARTITION BY promotion_id ORDER BY promotion_updated_at DESC, id DESC) = 1),
money AS (SELECT p.promotion_id, sum(p.promotion_total_paise) AS d, sum(p.cash_back_total_paise) AS c
  FROM order_promotions p JOIN o ON o.id = p.order_id AND o.state = 6 GROUP BY p.promotion_id)
SELECT n.promotion_id, n.promotion_name, n.coupon_code, count(u.id) AS orders, count(u.id) FILTER (WHERE state = 6) AS delivered_orders,
  count(u.id) FILTER (WHERE state = 7) AS cancelled_orders,
  CAST(coalesce(sum(order_total_paise) FILTER (WHERE state = 6), 0) AS DECIMAL(26,0)) * 0.01 AS delivered_value,
  CAST(coalesce(max(m.d), 0) AS DECIMAL(26,0)) * 0.01 AS discount, CAST(coalesce(max(m.c), 0) AS DECIMAL(26,0)) * 0.01 AS cashback,
  count(u.id) FILTER (WHERE u.id IN (SELECT id FROM ranked WHERE n = 1)) AS first_orders,
  (SELECT count(*) FROM e WHERE e.promotion_id = n.promotion_id) AS buyers,
  (SELECT count(*) FROM e WHERE e.promotion_id = n.promotion_id AND EXISTS (SELECT 1 FROM o x WHERE x.user_id = e.user_id AND x.moment > e.first_at)) AS returning_buyers
FROM names n LEFT JOIN u ON u.promotion_id = n.promotion_id LEFT JOIN money m ON m.promotion_id = n.promotion_id
GROUP BY n.promotion_id, n.promotion_name, n.coupon_code
"""


def second_order_cashback(
    t: Tables, promotion_ids: Iterable[int], patterns: Iterable[str] = CASHBACK_PATTERNS, min_orders: int = 2
) -> DataFrame:
    """Users owed a second-order cashback: one of their delivered orders used
    ``promotion_ids``, they have at least ``min_orders`` distinct delivered
    orders, and no wallet they own has a ledger entry matching ``patterns``.
    NULLs in the ledger never empty the result (an anti join, not NOT IN)."""
    delivered = t.order_status_logs.where(F.col("to_state") == codes.DELIVERED).select("order_id").distinct()
    promo = (
        t.order_promotions.where(F.col("promotion_id").isin(list(promotion_ids)))
        .select("order_id")
        .distinct()
        .withColumn("_promo", F.lit(True))
    )
    per_user = (
        delivered.join(t.order_headers.select(F.col("id").alias("order_id"), "user_id"), "order_id")
        .join(promo, "order_id", "left")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max(F.coalesce(F.col("_promo"), F.lit(False))).alias("promo"))
    )
    qualified = per_user.where(F.col("promo") & (F.col("n") >= min_orders)).select("user_id")
    paid_wallets = t.wallet_transactions.where(_contains_any("summary", patterns)).select(
        F.col("health_wallet_id").alias("id")
    )
    paid_users = t.health_wallets.join(paid_wallets, "id", "left_semi").select("user_id")
    return qualified.join(paid_users, "user_id", "left_anti")


def second_order_cashback_job(spark: SparkSession, root: str) -> DataFrame:
    return second_order_cashback(Tables.at(spark, root), [504])


SECOND_ORDER_CASHBACK_SQL = """
WITH d AS (
  SELECT DISTINCT h.user_id, h.id AS order_id FROM order_status_logs l JOIN order_headers h ON h.id = l.order_id
  WHERE l.to_state = 6
), q AS (
  SELECT user_id FROM d GROUP BY user_id
  HAVING count(*) >= 2
     AND bool_or(order_id IN (SELECT order_id FROM order_promotions WHERE promotion_id IN (504)))
)
SELECT user_id FROM q WHERE NOT EXISTS (
  SELECT 1 FROM health_wallets w JOIN wallet_transactions x ON x.health_wallet_id = w.id
  WHERE w.user_id = q.user_id AND (x.summary LIKE '%2nd order cashback%' OR x.summary LIKE '%2nd order Cashback%'
    OR x.summary LIKE '%2nd Order cashback%' OR x.summary LIKE '%2nd Order Cashback%'))
"""

# ---------------------------------------------------------------------------
# Wallets


def wallet_statement(t: Tables, since_instant: datetime) -> DataFrame:
    """Per wallet with a credit after ``since_instant``: credit and debit
    totals, each summed on its own (never multiplied by the other side's row
    count), and the non-NULL summaries joined by ', ' in time order (then
    summary, then id). Types match exactly 'credit' or 'debit'. Owner and
    balances come from the wallet only when it was updated after the instant.
    """
    tx = t.wallet_transactions.where(after(since_instant).contains("created_at"))
    is_credit = F.col("transaction_type") == "credit"
    is_debit = F.col("transaction_type") == "debit"
    order = ("created_at", "summary", "id")
    per_wallet = tx.groupBy("health_wallet_id").agg(
        F.count(F.when(is_credit, 1)).alias("_credits"),
        F.coalesce(F.sum(F.when(is_credit, F.col("points"))), F.lit(0)).alias("total_credit_points"),
        F.coalesce(F.sum(F.when(is_debit, F.col("points"))), F.lit(0)).alias("total_debit_points"),
        string_agg(F.when(is_credit, F.col("summary")), ", ", *order).alias("credit_summary"),
        string_agg(F.when(is_debit, F.col("summary")), ", ", *order).alias("debit_summary"),
    )
    fresh = after(since_instant).contains("updated_at")
    wallets = t.health_wallets.select(
        F.col("id").alias("health_wallet_id"),
        *[
            F.when(fresh, F.col(c)).alias(c)
            for c in ("user_id", "earned_points", "spent_points", "available_points", "updated_at")
        ],
    )
    return per_wallet.where(F.col("_credits") > 0).join(wallets, "health_wallet_id", "left").select(
        "health_wallet_id",
        "user_id",
        F.col("total_credit_points").cast("bigint").alias("total_credit_points"),
        F.col("total_debit_points").cast("bigint").alias("total_debit_points"),
        "earned_points",
        "spent_points",
        "available_points",
        "updated_at",
        "credit_summary",
        "debit_summary",
    )


def wallet_statement_job(spark: SparkSession, root: str) -> DataFrame:
    return wallet_statement(Tables.at(spark, root), D.PURCHASERS_AFTER)


WALLET_STATEMENT_SQL = """
WITH x AS (SELECT * FROM wallet_transactions WHERE created_at > TIMESTAMP '2023-12-31 18:30:00'),
w AS (
  SELECT health_wallet_id,
    CAST(coalesce(sum(points) FILTER (WHERE transaction_type = 'credit'), 0) AS BIGINT) AS total_credit_points,
    CAST(coalesce(sum(points) FILTER (WHERE transaction_type = 'debit'), 0) AS BIGINT) AS total_debit_points,
    string_agg(summary, ', ' ORDER BY created_at, summary, id) FILTER (WHERE transaction_type = 'credit' AND summary IS NOT NULL) AS credit_summary,
    string_agg(summary, ', ' ORDER BY created_at, summary, id) FILTER (WHERE transaction_type = 'debit' AND summary IS NOT NULL) AS debit_summary
  FROM x GROUP BY health_wallet_id HAVING count(*) FILTER (WHERE transaction_type = 'credit') > 0
)
SELECT w.health_wallet_id,
  CASE WHEN h.updated_at > TIMESTAMP '2023-12-31 18:30:00' THEN h.user_id END AS user_id,
  w.total_credit_points, w.total_debit_points,
  CASE WHEN h.updated_at > TIMESTAMP '2023-12-31 18:30:00' THEN h.earned_points END AS earned_points,
  CASE WHEN h.updated_at > TIMESTAMP '2023-12-31 18:30:00' THEN h.spent_points END AS spent_points,
  CASE WHEN h.updated_at > TIMESTAMP '2023-12-31 18:30:00' THEN h.available_points END AS available_points,
  CASE WHEN h.updated_at > TIMESTAMP '2023-12-31 18:30:00' THEN h.updated_at END AS updated_at,
  w.credit_summary, w.debit_summary
FROM w LEFT JOIN health_wallets h ON h.id = w.health_wallet_id
"""


def wallet_campaign_credits(t: Tables, pattern: str, period: Period) -> DataFrame:
    """Ledger entries whose summary contains ``pattern`` (case-sensitive) in
    ``period``, with the wallet's balances and the owner's registration
    source."""
    tx = t.wallet_transactions.where(F.col("summary").contains(pattern) & period.contains("created_at"))
    wallets = t.health_wallets.select(
        F.col("id").alias("health_wallet_id"), "user_id", "earned_points", "spent_points", "available_points"
    )
    users = t.users.select(F.col("id").alias("user_id"), "registration_source")
    rows = tx.join(wallets, "health_wallet_id", "left").join(users, "user_id", "left")
    return rows.select(
        F.col("id").alias("transaction_id"),
        "health_wallet_id",
        "user_id",
        "registration_source",
        "earned_points",
        "spent_points",
        "available_points",
        "created_at",
        "transaction_type",
        "points",
        "summary",
    )


def wallet_campaign_credits_job(spark: SparkSession, root: str) -> DataFrame:
    period = Period(datetime(2024, 11, 30, 18, 30), D.JUNE_END, "neither")
    return wallet_campaign_credits(Tables.at(spark, root), "Welcome", period)


WALLET_CAMPAIGN_CREDITS_SQL = """
SELECT x.id AS transaction_id, x.health_wallet_id, h.user_id, u.registration_source, h.earned_points, h.spent_points,
  h.available_points, x.created_at, x.transaction_type, x.points, x.summary
FROM wallet_transactions x
LEFT JOIN health_wallets h ON h.id = x.health_wallet_id
LEFT JOIN users u ON u.id = h.user_id
WHERE strpos(x.summary, 'Welcome') > 0
  AND x.created_at > TIMESTAMP '2024-11-30 18:30:00' AND x.created_at < TIMESTAMP '2025-06-30 18:30:00'
"""

_WALLET_COLS = ("health_wallet_id", "user_id", "earned_points", "spent_points", "available_points", "updated_at")


def _wallets(t: Tables) -> DataFrame:
    return t.health_wallets.withColumnRenamed("id", "health_wallet_id").select(*_WALLET_COLS)


def promotion_wallets(t: Tables, promotion_ids: Iterable[int]) -> DataFrame:
    """Wallets of buyers of orders (any state) that used ``promotion_ids``;
    a buyer with two wallets gives two rows."""
    used = t.order_promotions.where(F.col("promotion_id").isin(list(promotion_ids))).select(F.col("order_id").alias("id"))
    buyers = t.order_headers.join(used, "id", "left_semi").select("user_id")
    return _wallets(t).join(buyers, "user_id", "left_semi").select(*_WALLET_COLS)


def promotion_wallets_job(spark: SparkSession, root: str) -> DataFrame:
    return promotion_wallets(Tables.at(spark, root), D.PROMOTION_IDS)


PROMOTION_WALLETS_SQL = """
SELECT id AS health_wallet_id, user_id, earned_points, spent_points, available_points, updated_at FROM health_wallets
WHERE user_id IN (SELECT user_id FROM order_headers WHERE id IN
                  (SELECT order_id FROM order_promotions WHERE promotion_id IN (504, 510)))
"""


def wallet_history(t: Tables, user_ids: Iterable[int]) -> DataFrame:
    """Every ledger entry of the wallets owned by ``user_ids``."""
    owners = t.health_wallets.where(F.col("user_id").isin(list(user_ids))).select(
        F.col("id").alias("health_wallet_id"), "user_id"
    )
    return t.wallet_transactions.join(owners, "health_wallet_id").select(
        F.col("id").alias("transaction_id"), "user_id", "health_wallet_id", "points", "transaction_type", "summary", "created_at"
    )


HISTORY_USERS = (1000003, 1000010, 1000042, 1000077)


def wallet_history_job(spark: SparkSession, root: str) -> DataFrame:
    return wallet_history(Tables.at(spark, root), HISTORY_USERS)


WALLET_HISTORY_SQL = """
SELECT x.id AS transaction_id, h.user_id, x.health_wallet_id, x.points, x.transaction_type, x.summary, x.created_at
FROM wallet_transactions x JOIN health_wallets h ON h.id = x.health_wallet_id
WHERE h.user_id IN (1000003, 1000010, 1000042, 1000077)
"""


def wallet_balances(t: Tables, role: str | None = None, positive_only: bool = False) -> DataFrame:
    """Wallet balances, optionally only for owners whose roles contain
    ``role`` and only wallets with points available."""
    wallets = _wallets(t)
    if role is not None:
        owners = t.users.where(F.col("roles").contains(role)).select(F.col("id").alias("user_id"))
        wallets = wallets.join(owners, "user_id", "left_semi")
    if positive_only:
        wallets = wallets.where(F.col("available_points") > 0)
    return wallets.select(*_WALLET_COLS)


def wallet_balances_job(spark: SparkSession, root: str) -> DataFrame:
    return wallet_balances(Tables.at(spark, root), "partner", True)


WALLET_BALANCES_SQL = """
SELECT id AS health_wallet_id, user_id, earned_points, spent_points, available_points, updated_at FROM health_wallets
WHERE available_points > 0 AND user_id IN (SELECT id FROM users WHERE strpos(roles, 'partner') > 0)
"""

# Summaries of gift entries in the points ledger.
GIFT_PATTERNS = ("Festive gift", "Gift points")


def gift_wallet_debits(t: Tables, patterns: Iterable[str] = GIFT_PATTERNS) -> DataFrame:
    """All debits, at any time, of wallets that ever received a gift entry."""
    gifted = t.wallet_transactions.where(_contains_any("summary", patterns)).select("health_wallet_id")
    return (
        t.wallet_transactions.where(F.col("transaction_type") == "debit")
        .join(gifted, "health_wallet_id", "left_semi")
        .select(F.col("id").alias("transaction_id"), "health_wallet_id", "points", "summary", "created_at")
    )


def gift_wallet_debits_job(spark: SparkSession, root: str) -> DataFrame:
    return gift_wallet_debits(Tables.at(spark, root))


GIFT_WALLET_DEBITS_SQL = """
SELECT id AS transaction_id, health_wallet_id, points, summary, created_at FROM wallet_transactions
WHERE transaction_type = 'debit' AND health_wallet_id IN (
  SELECT health_wallet_id FROM wallet_transactions
  WHERE summary LIKE '%Festive gift%' OR summary LIKE '%Gift points%')
"""


def wallet_reconciliation(t: Tables) -> DataFrame:
    """Each wallet's stored balance against its ledger.

    Types are trimmed and compared ignoring case. ``mismatch`` when the
    stored available points are NULL or differ from credits minus debits;
    ``stale`` when the latest ledger entry is after the wallet's update time.
    """
    kind = F.lower(F.trim(F.col("transaction_type")))
    ledger = t.wallet_transactions.groupBy("health_wallet_id").agg(
        F.sum(F.when(kind == "credit", F.col("points"))).alias("credit"),
        F.sum(F.when(kind == "debit", F.col("points"))).alias("debit"),
        F.max("created_at").alias("latest"),
    )
    rows = _wallets(t).join(ledger, "health_wallet_id", "left")
    credit = F.coalesce(F.col("credit"), F.lit(0)).cast("bigint")
    debit = F.coalesce(F.col("debit"), F.lit(0)).cast("bigint")
    return rows.select(
        "health_wallet_id",
        "user_id",
        "available_points",
        credit.alias("ledger_credit"),
        debit.alias("ledger_debit"),
        (credit - debit).alias("ledger_balance"),
        (F.col("available_points").isNull() | (F.col("available_points") != credit - debit)).alias("mismatch"),
        F.coalesce(F.col("latest") > F.col("updated_at"), F.lit(False)).alias("stale"),
    )


def wallet_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return wallet_reconciliation(Tables.at(spark, root))


WALLET_RECONCILIATION_SQL = """
WITH l AS (
  SELECT health_wallet_id,
    sum(points) FILTER (WHERE lower(trim(transaction_type)) = 'credit') AS credit,
    sum(points) FILTER (WHERE lower(trim(transaction_type)) = 'debit') AS debit,
    max(created_at) AS latest
  FROM wallet_transactions GROUP BY health_wallet_id
)
SELECT h.id AS health_wallet_id, h.user_id, h.available_points,
  CAST(coalesce(l.credit, 0) AS BIGINT) AS ledger_credit, CAST(coalesce(l.debit, 0) AS BIGINT) AS ledger_debit,
  CAST(coalesce(l.credit, 0) - coalesce(l.debit, 0) AS BIGINT) AS ledger_balance,
  h.available_points IS NULL OR h.available_points <> coalesce(l.credit, 0) - coalesce(l.debit, 0) AS mismatch,
  coalesce(l.latest > h.updated_at, false) AS stale
FROM health_wallets h LEFT JOIN l ON l.health_wallet_id = h.id
"""
