"""Sign-up funnels.

All months and sources are grouping columns of one plan, so a year of
cohorts is one job with one aggregation instead of a query per month, source
and step.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import codes
from orderlens.functions.periods import ts_lit
from orderlens.functions.timefn import to_local_time
from orderlens.plans import defaults as D
from orderlens.sources.tables import Tables

STEPS = ("OTP_requested", "OTP_Verified", "Added_to_Cart", "Placed_Order")


def _local_month(ts: Column) -> Column:
    """Local month of a UTC instant, NULL exactly at a month boundary.

    A cohort month is the open range between local midnights starting this
    month and the next, so an instant exactly on a boundary is in neither.
    """
    local = to_local_time(ts)
    month = F.trunc(F.to_date(local), "month")
    on_boundary = local == F.to_timestamp_ntz(F.date_format(month, "yyyy-MM-dd"))
    return F.when(~on_boundary, month)


def month_grid(spark: SparkSession, first: date, last: date, sources: Iterable[int]) -> DataFrame:
    """Every (month, source, step) of the report, so empty steps show 0."""
    months = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        months.append(date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    rows = [(mo, int(s), st) for mo in months for s in sources for st in STEPS]
    return spark.createDataFrame(rows, "month date, source int, step string")


def _funnel_members(t: Tables, first: date, last: date, sources: Iterable[int]) -> DataFrame:
    """One row per (month, source, step, member) meeting the step's rule."""
    sources = list(sources)
    lo, hi = F.lit(first), F.lit(last)
    cohort = (
        t.users.where(F.col("registration_source").isin(sources))
        .select(F.col("id").alias("user_id"), F.col("registration_source").alias("source"), _local_month(F.col("created_at")).alias("month"))
        .where(F.col("month").between(lo, hi))
    )
    phones = t.phones.select("user_id", "otp_requested_at", "otp_verified_at").join(cohort, "user_id")
    requested = phones.where(_local_month(F.col("otp_requested_at")) == F.col("month")).select(
        "month", "source", F.lit(STEPS[0]).alias("step"), F.col("user_id").alias("member")
    )
    verified = phones.where(_local_month(F.col("otp_verified_at")) == F.col("month")).select(
        "month", "source", F.lit(STEPS[1]).alias("step"), F.col("user_id").alias("member")
    )
    logs = t.order_status_logs.where(
        (((F.col("from_state") == codes.CART) & (F.col("to_state") == codes.CART)) | (F.col("to_state") == codes.CONFIRMED))
        & F.col("channel").isin(sources)
        & F.col("modified_by_id").isNotNull()
    ).select(
        "order_id",
        "channel",
        F.when(F.col("to_state") == codes.CONFIRMED, STEPS[3]).otherwise(STEPS[2]).alias("step"),
        F.col("modified_by_id").alias("member"),
    )
    # Repeated log rows need no separate de-duplication shuffle: the distinct
    # count below ignores them.
    acts = (
        logs.join(t.order_headers.select(F.col("id").alias("order_id"), "user_id"), "order_id")
        .join(cohort, "user_id")
        .where(F.col("channel") == F.col("source"))
        .select("month", "source", "step", "member")
    )
    return requested.unionByName(verified).unionByName(acts)


def signup_funnel(
    t: Tables, spark: SparkSession, first: date, last: date, sources: Iterable[int] = (codes.MOBILE, codes.WEBSITE),
    approximate: bool = False, rsd: float = 0.01,
) -> DataFrame:
    """Monthly sign-up funnel per registration source.

    Cohort (month, source): users from ``source`` who registered inside the
    local month (open at both ends). Steps, each counted on its own as
    distinct users: OTP requested in the month, OTP verified in the month,
    actors of a cart (0 to 0) log and actors of a confirmation on the cohort's
    orders on the source's channel at any time. Steps with nobody show 0.

    With ``approximate`` the distinct counts are HyperLogLog estimates with
    relative standard deviation ``rsd``: one sketch per group instead of a
    distinct-value shuffle.
    """
    sources = list(sources)
    members = _funnel_members(t, first, last, sources)
    if approximate:
        counted = members.groupBy("month", "source", "step").agg(F.approx_count_distinct("member", rsd).alias("n"))
    else:
        counted = members.groupBy("month", "source", "step").agg(F.count_distinct("member").alias("n"))
    grid = month_grid(spark, first, last, sources)
    return grid.join(counted, ["month", "source", "step"], "left").select(
        "month", "source", "step", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count")
    )


FUNNEL_FIRST, FUNNEL_LAST = date(2024, 1, 1), date(2025, 6, 1)


def signup_funnel_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return signup_funnel(Tables.at(spark, root), spark, FUNNEL_FIRST, FUNNEL_LAST)


def signup_funnel_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return signup_funnel(Tables.at(spark, root), spark, FUNNEL_FIRST, FUNNEL_LAST, approximate=True)


SIGNUP_FUNNEL_MONTHLY_SQL = """
WITH months AS (
  SELECT CAST(m AS DATE) AS month,
    CAST(m AS TIMESTAMP) - INTERVAL 330 MINUTE AS lo,
    CAST(m AS TIMESTAMP) + INTERVAL 1 MONTH - INTERVAL 330 MINUTE AS hi
  FROM range(DATE '2024-01-01', DATE '2025-07-01', INTERVAL 1 MONTH) r(m)
), src AS (SELECT * FROM (VALUES (1), (4)) s(source)),
steps AS (SELECT * FROM (VALUES ('OTP_requested'), ('OTP_Verified'), ('Added_to_Cart'), ('Placed_Order')) s(step)),
cohort AS (
  SELECT u.id AS user_id, u.registration_source AS source, m.month, m.lo, m.hi
  FROM users u JOIN months m ON u.created_at > m.lo AND u.created_at < m.hi
  WHERE u.registration_source IN (1, 4)
), c AS (
  SELECT month, source, 'OTP_requested' AS step, count(DISTINCT c.user_id) AS n
  FROM cohort c JOIN phones p ON p.user_id = c.user_id AND p.otp_requested_at > c.lo AND p.otp_requested_at < c.hi
  GROUP BY 1, 2
  UNION ALL
  SELECT month, source, 'OTP_Verified', count(DISTINCT c.user_id)
  FROM cohort c JOIN phones p ON p.user_id = c.user_id AND p.otp_verified_at > c.lo AND p.otp_verified_at < c.hi
  GROUP BY 1, 2
  UNION ALL
  SELECT month, source, 'Added_to_Cart', count(DISTINCT l.modified_by_id)
  FROM cohort c JOIN order_headers h ON h.user_id = c.user_id
  JOIN order_status_logs l ON l.order_id = h.id AND l.from_state = 0 AND l.to_state = 0 AND l.channel = c.source
  GROUP BY 1, 2
  UNION ALL
  SELECT month, source, 'Placed_Order', count(DISTINCT l.modified_by_id)
  FROM cohort c JOIN order_headers h ON h.user_id = c.user_id
  JOIN order_status_logs l ON l.order_id = h.id AND l.to_state = 3 AND l.channel = c.source
  GROUP BY 1, 2
)
SELECT m.month, s.source, st.step, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM months m CROSS JOIN src s CROSS JOIN steps st
LEFT JOIN c ON c.month = m.month AND c.source = s.source AND c.step = st.step
"""


def open_funnel(t: Tables, since: datetime, source: int) -> DataFrame:
    """For users registered after ``since`` from ``source``: how many
    registered, requested an OTP, verified it, bought any order and bought a
    placed order (distinct buyers). One row."""
    cohort = t.users.where((F.col("created_at") > ts_lit(since)) & (F.col("registration_source") == source)).select(
        F.col("id").alias("user_id")
    )
    otp = t.phones.groupBy("user_id").agg(
        F.max(F.col("otp_requested_at").isNotNull()).alias("req"), F.max(F.col("otp_verified_at").isNotNull()).alias("ver")
    )
    bought = t.order_headers.groupBy("user_id").agg(F.lit(True).alias("any"), F.max(F.col("state") > 2).alias("placed"))
    flags = cohort.join(otp, "user_id", "left").join(bought, "user_id", "left")

    def n(c: str) -> Column:
        return F.count(F.when(F.coalesce(F.col(c), F.lit(False)), 1))

    return flags.agg(
        F.count(F.lit(1)).alias("registered"),
        n("req").alias("otp_requested"),
        n("ver").alias("otp_verified"),
        n("any").alias("any_order"),
        n("placed").alias("placed_order"),
    )


def open_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    return open_funnel(Tables.at(spark, root), D.NEW_USER_SINCE, codes.MOBILE)


OPEN_FUNNEL_SQL = """
WITH c AS (SELECT id FROM users WHERE created_at > TIMESTAMP '2025-03-31 18:30:00' AND registration_source = 1)
SELECT count(*) AS registered,
  count(*) FILTER (WHERE id IN (SELECT user_id FROM phones WHERE otp_requested_at IS NOT NULL)) AS otp_requested,
  count(*) FILTER (WHERE id IN (SELECT user_id FROM phones WHERE otp_verified_at IS NOT NULL)) AS otp_verified,
  count(*) FILTER (WHERE id IN (SELECT user_id FROM order_headers)) AS any_order,
  count(*) FILTER (WHERE id IN (SELECT user_id FROM order_headers WHERE state > 2)) AS placed_order
FROM c
"""
