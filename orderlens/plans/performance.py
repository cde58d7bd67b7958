"""How fast orders move, what stores still have open, and sales by every subtotal."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import codes
from orderlens.functions.periods import date_lit
from orderlens.functions.timefn import local_date, month_start, to_local_time
from orderlens.operators.logs import confirmations
from orderlens.sources.tables import Tables

#: Stages of an order by the states that begin and end them.
STAGES = (
    ("confirmed to shipped", codes.CONFIRMED, codes.SHIPPED),
    ("shipped to out for delivery", codes.SHIPPED, codes.OUT_FOR_DELIVERY),
    ("out for delivery to delivered", codes.OUT_FOR_DELIVERY, codes.DELIVERED),
    ("confirmed to delivered", codes.CONFIRMED, codes.DELIVERED),
)


def fulfilment_cycle_times(t: Tables) -> DataFrame:
    """Median and 90th percentile of every stage's seconds, per fulfilment centre and month of confirmation.

    Both are exact: orders are counted per duration first, and only these counts
    are put in order, so a large centre's group has one row for each different duration.
    """
    states = sorted({s for _, *both in STAGES for s in both})
    firsts = [F.min(F.when(F.col("to_state") == s, F.col("state_changed_on"))).alias(f"at_{s}") for s in states]
    reached = t.order_status_logs.where(F.col("to_state").isin(states)).groupBy("order_id").agg(*firsts).where(F.col(f"at_{codes.CONFIRMED}").isNotNull())
    centres = t.order_headers.select(F.col("id").alias("order_id"), "fulfillment_center_id")
    stages = F.array(*(
        F.struct(F.lit(name).alias("stage"), F.timestamp_diff("SECOND", F.col(f"at_{a}"), F.col(f"at_{b}")).alias("seconds")) for name, a, b in STAGES
    ))
    month = month_start(to_local_time(f"at_{codes.CONFIRMED}")).alias("month")
    group = ["fulfillment_center_id", "month", "stage"]
    durations = reached.join(centres, "order_id").select("fulfillment_center_id", month, F.inline(stages)).where("seconds is not null")
    counts = durations.groupBy(*group, "seconds").agg(F.count("*").alias("n"))
    up_to = F.sum("n").over(Window.partitionBy(*group).orderBy("seconds")).alias("up_to")
    total = F.sum("n").over(Window.partitionBy(*group)).alias("orders")
    return counts.select("*", up_to, total).groupBy(*group).agg(
        F.max("orders").alias("orders"),
        F.min(F.when(2 * F.col("up_to") >= F.col("orders"), F.col("seconds"))).alias("median_seconds"),
        F.min(F.when(10 * F.col("up_to") >= 9 * F.col("orders"), F.col("seconds"))).alias("p90_seconds"),
    )


def fulfilment_cycle_times_job(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment_cycle_times(Tables.at(spark, root))


FULFILMENT_CYCLE_TIMES_SQL = """
WITH s AS (
  SELECT order_id, min(state_changed_on) FILTER (WHERE to_state = 3) AS c, min(state_changed_on) FILTER (WHERE to_state = 4) AS s,
    min(state_changed_on) FILTER (WHERE to_state = 5) AS o, min(state_changed_on) FILTER (WHERE to_state = 6) AS d
  FROM order_status_logs GROUP BY order_id
), x AS (
  SELECT order_id, c, 'confirmed to shipped' AS stage, c AS a, s AS b FROM s UNION ALL SELECT order_id, c, 'shipped to out for delivery', s, o FROM s
  UNION ALL SELECT order_id, c, 'out for delivery to delivered', o, d FROM s UNION ALL SELECT order_id, c, 'confirmed to delivered', c, d FROM s
), r AS (
  SELECT h.fulfillment_center_id, CAST(date_trunc('month', c + INTERVAL 330 MINUTE) AS DATE) AS month, stage, (epoch_us(b) - epoch_us(a)) // 1000000 AS sec
  FROM x JOIN order_headers h ON h.id = x.order_id WHERE c IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL
), l AS (SELECT fulfillment_center_id, month, stage, count(*) AS orders, list_sort(list(sec)) AS v FROM r GROUP BY ALL)
SELECT fulfillment_center_id, month, stage, orders, v[(orders + 1) // 2] AS median_seconds, v[(9 * orders + 9) // 10] AS p90_seconds FROM l
"""


def store_backlog_daily(t: Tables, last_day: date | str) -> DataFrame:
    """Orders opened, closed, still open and overdue per store at the end of every local day up to ``last_day``.

    An order opens with its first confirmation and closes with the first delivery or
    cancellation from then on. It is overdue from its delivery date until it closes.
    Each order becomes a few dated changes; their daily sums are added up, so a
    store has one row a day whatever its size.
    """
    end = date_lit(last_day)
    log = t.order_status_logs
    opened = log.where(F.col("to_state") == codes.CONFIRMED).groupBy("order_id").agg(F.min("state_changed_on").alias("opened_at"))
    ends = log.where(F.col("to_state").isin(codes.DELIVERED, codes.CANCELLED)).select("order_id", "state_changed_on")
    closed = ends.join(opened, "order_id").where("state_changed_on >= opened_at").groupBy("order_id").agg(F.min("state_changed_on").alias("closed_at"))
    headers = t.order_headers.select(F.col("id").alias("order_id"), "store_id", "slot_date")
    orders = opened.join(closed, "order_id", "left").join(headers, "order_id").select(
        "store_id", "slot_date", local_date("opened_at").alias("from_day"), local_date("closed_at").alias("to_day")
    )
    late_from = F.when(F.col("slot_date").isNotNull(), F.greatest("slot_date", "from_day"))
    late = late_from.isNotNull() & (F.col("to_day").isNull() | (late_from < F.col("to_day")))

    def change(day, opened: int = 0, closed: int = 0, overdue: int = 0):
        return F.struct(day.alias("day"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"), F.lit(overdue).alias("overdue"))

    changes = F.array(
        change(F.col("from_day"), opened=1), change(F.col("to_day"), closed=1),
        change(F.when(late, late_from), overdue=1), change(F.when(late, F.col("to_day")), overdue=-1),
    )
    daily = orders.select("store_id", F.inline(changes)).where(F.col("day") <= end).groupBy("store_id", "day").agg(
        *(F.sum(c).alias(c) for c in ("opened", "closed", "overdue"))
    )
    days = daily.groupBy("store_id").agg(F.min("day").alias("first")).select("store_id", F.explode(F.sequence("first", end)).alias("day"))
    none = [F.lit(0).cast("bigint").alias(c) for c in ("opened", "closed", "overdue")]
    # A union and not a join, as orders without a store are a group too.
    full = daily.unionByName(days.select("store_id", "day", *none)).groupBy("store_id", "day").agg(*(F.sum(c).alias(c) for c in ("opened", "closed", "overdue")))
    so_far = Window.partitionBy("store_id").orderBy("day")
    return full.select(
        "store_id", "day", "opened", "closed",
        F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open_orders"),
        F.sum("overdue").over(so_far).alias("overdue_orders"),
    )


def store_backlog_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return store_backlog_daily(Tables.at(spark, root), "2025-06-30")


STORE_BACKLOG_DAILY_SQL = """
WITH c AS (SELECT order_id, min(state_changed_on) AS a FROM order_status_logs WHERE to_state = 3 GROUP BY order_id),
o AS (
  SELECT h.store_id, h.slot_date, CAST(c.a + INTERVAL 330 MINUTE AS DATE) AS f, (
    SELECT CAST(min(l.state_changed_on) + INTERVAL 330 MINUTE AS DATE) FROM order_status_logs l
    WHERE l.order_id = c.order_id AND l.to_state IN (6, 7) AND l.state_changed_on >= c.a) AS e
  FROM c JOIN order_headers h ON h.id = c.order_id
), g AS (
  SELECT store_id, CAST(unnest(generate_series(min(f), DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS day FROM o WHERE f <= DATE '2025-06-30' GROUP BY store_id
)
SELECT g.store_id, g.day, count(*) FILTER (WHERE f = day) AS opened, count(*) FILTER (WHERE e = day) AS closed,
  count(*) FILTER (WHERE e IS NULL OR e > day) AS open_orders, count(*) FILTER (WHERE (e IS NULL OR e > day) AND slot_date <= day) AS overdue_orders
FROM g JOIN o ON o.store_id IS NOT DISTINCT FROM g.store_id AND o.f <= g.day GROUP BY g.store_id, g.day
"""


def sales_cube(t: Tables) -> DataFrame:
    """Sales of confirmed orders by month, city and category, with every subtotal and the grand total.

    ``level`` names the columns that a row is totalled by, so a missing city is told
    apart from all cities. Lines are added up per order and category before
    they are repeated for the eight levels.
    """
    month = month_start(to_local_time("confirmed_at")).alias("month")
    headers = t.order_headers.select(F.col("id").alias("order_id"), "user_id", "city_id", "state")
    orders = confirmations(t.order_status_logs).select("order_id", month).join(headers, "order_id")
    categories = t.variants.select(F.col("id").alias("variant_id"), "category_name")
    lines = t.line_items.join(categories, "variant_id", "left").groupBy("order_id", "category_name").agg(
        F.sum("quantity").alias("quantity"), F.sum("total_paise").alias("paise")
    )
    kept = [F.when(F.grouping(c) == 0, c) for c in ("month", "city_id", "category_name")]

    def rupees(paise):
        return (F.coalesce(F.sum(paise), F.lit(0)).cast("decimal(24,0)") / 100).cast("decimal(28,2)")

    return lines.join(orders, "order_id").cube("month", "city_id", "category_name").agg(
        F.concat_ws("+", *kept).alias("level"),
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("user_id").alias("buyers"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        rupees(F.col("paise")).alias("sales_value"),
        rupees(F.when(F.col("state") == codes.DELIVERED, F.col("paise"))).alias("delivered_value"),
    ).select(
        F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"),
        "month", "city_id", "category_name", "orders", "buyers", "quantity", "sales_value", "delivered_value",
    )


def sales_cube_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_cube(Tables.at(spark, root))


SALES_CUBE_SQL = """
WITH c AS (SELECT order_id, CAST(date_trunc('month', max(state_changed_on) + INTERVAL 330 MINUTE) AS DATE) AS month FROM order_status_logs WHERE to_state = 3 GROUP BY order_id),
l AS (
  SELECT c.month, h.city_id, v.category_name, h.id, h.user_id, h.state, i.quantity, i.total_paise
  FROM line_items i JOIN c ON c.order_id = i.order_id JOIN order_headers h ON h.id = i.order_id LEFT JOIN variants v ON v.id = i.variant_id
)
SELECT CASE grouping(month, city_id, category_name) WHEN 0 THEN 'month+city_id+category_name' WHEN 1 THEN 'month+city_id' WHEN 2 THEN 'month+category_name'
    WHEN 3 THEN 'month' WHEN 4 THEN 'city_id+category_name' WHEN 5 THEN 'city_id' WHEN 6 THEN 'category_name' ELSE 'all' END AS level,
  month, city_id, category_name, count(DISTINCT id) AS orders, count(DISTINCT user_id) AS buyers, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
  CAST(coalesce(sum(total_paise), 0) AS DECIMAL(26,0)) * 0.01 AS sales_value,
  CAST(coalesce(sum(total_paise) FILTER (WHERE state = 6), 0) AS DECIMAL(26,0)) * 0.01 AS delivered_value
FROM l GROUP BY CUBE (month, city_id, category_name)
"""
