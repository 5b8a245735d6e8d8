"""How long paying subscribers stay, and what moves recurring revenue from month to month.

A customer's changes are ordered by ``start_date`` then ``plan_id``; repeated
rows are one change.  Windows run over one customer's distinct changes or over
small tables that are already aggregated, never over all customers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions.calendar import month_start
from patronage.functions.numeric import rounded_ratio
from patronage.operators.history import CHANGE_ORDER, distinct_changes
from patronage.plans.subscriptions import PAID_PLANS
from patronage.sources.tables import load_many


def paying_spells(subscriptions: DataFrame, plans: DataFrame, paid: Sequence[str] = PAID_PLANS, churn: str = "churn") -> DataFrame:
    """From each customer's first paid plan to their first churn after it: ``plan_id``, ``days`` and whether they ``left``.

    Spells of customers who never left end with the newest change in the table.
    """
    named = distinct_changes(subscriptions).join(plans.select("plan_id", "plan_name"), "plan_id")
    change = F.struct(*CHANGE_ORDER)
    first = F.min(F.when(F.col("plan_name").isin(*paid), change)).over(Window.partitionBy("customer_id"))
    ended = F.min(F.when((F.col("plan_name") == churn) & (change > F.col("first")), F.col("start_date")))
    spells = named.withColumn("first", first).where("first IS NOT NULL").groupBy("customer_id", "first").agg(ended.alias("ended"))
    newest = subscriptions.select(F.max("start_date")).scalar()
    return spells.select(
        "customer_id", "first.plan_id", F.datediff(F.coalesce("ended", newest), "first.start_date").alias("days"),
        F.col("ended").isNotNull().alias("left"),
    )


def subscriber_survival(subscriptions: DataFrame, plans: DataFrame, paid: Sequence[str] = PAID_PLANS, churn: str = "churn") -> DataFrame:
    """Share of subscribers still there after each number of days, per first paid plan (Kaplan-Meier).

    Customers who have not left count as at risk up to the day they were last
    seen, so short histories don't pass for short stays.  Spells are counted per
    plan and day first, so the running sums go over one row a day.
    """
    cells = paying_spells(subscriptions, plans, paid, churn).groupBy("plan_id", "days").agg(
        F.count("*").alias("spells"), F.count_if("left").alias("churned")
    )
    later = Window.partitionBy("plan_id").orderBy(F.desc("days"))
    earlier = Window.partitionBy("plan_id").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = cells.withColumn("at_risk", F.sum("spells").over(later)).where("churned > 0")
    stayed = left.withColumn("survival", F.product(1 - F.col("churned") / F.col("at_risk")).over(earlier))
    return stayed.join(plans.select("plan_id", "plan_name"), "plan_id").select(
        "plan_id", "plan_name", "days", "at_risk", "churned", "survival"
    )


SUBSCRIBER_SURVIVAL_SQL = """
WITH c AS (SELECT DISTINCT s.customer_id, s.start_date, s.plan_id, p.plan_name FROM subscriptions s JOIN plans p USING (plan_id)),
f AS (SELECT customer_id, MIN((start_date, plan_id)) AS first FROM c
      WHERE plan_name IN ('basic monthly', 'pro monthly', 'pro annual') GROUP BY customer_id),
g AS (SELECT f.customer_id, f.first, MIN(c.start_date) AS ended FROM f LEFT JOIN c
      ON c.customer_id = f.customer_id AND c.plan_name = 'churn' AND (c.start_date, c.plan_id) > f.first GROUP BY 1, 2),
s AS (SELECT first[2] AS plan_id, coalesce(ended, (SELECT MAX(start_date) FROM subscriptions)) - first[1] AS days,
             ended IS NOT NULL AS gone FROM g),
e AS (SELECT a.plan_id, a.days, COUNT(*) AS at_risk, COUNT(*) FILTER (WHERE s.days = a.days AND s.gone) AS churned
      FROM (SELECT DISTINCT plan_id, days FROM s WHERE gone) a JOIN s ON s.plan_id = a.plan_id AND s.days >= a.days GROUP BY 1, 2)
SELECT e.plan_id, p.plan_name, CAST(e.days AS INTEGER) AS days, e.at_risk, e.churned,
  PRODUCT(1 - CAST(e.churned AS DOUBLE) / e.at_risk) OVER (PARTITION BY e.plan_id ORDER BY e.days) AS survival
FROM e JOIN plans p USING (plan_id)
"""

MOVES = ("started", "returned", "upgraded", "downgraded", "lost")


def recurring_revenue_changes(subscriptions: DataFrame, plans: DataFrame, yearly: Sequence[str] = ("pro annual",)) -> DataFrame:
    """Recurring revenue at each month's end, and the sums gained and lost since the last one, by cause.

    A customer is worth the price of their plan a month; ``yearly`` plans a
    twelfth of it.  Only months in which a customer changed plans can move
    their value, so a customer adds a row for each of those, not for each month.
    """
    price = F.when(F.col("plan_name").isin(*yearly), rounded_ratio("price", F.lit(12), 2, scale=2)).otherwise(F.col("price"))
    values = plans.select("plan_id", F.coalesce(price.cast("decimal(18,2)"), F.lit(0)).cast("decimal(18,2)").alias("value"))
    month_ends = subscriptions.groupBy("customer_id", month_start("start_date").alias("month")).agg(
        F.max(F.struct(*CHANGE_ORDER))["plan_id"].alias("plan_id")
    )
    zero = F.lit(0).cast("decimal(18,2)")
    valued = month_ends.join(values, "plan_id", "left").select("customer_id", "month", F.coalesce("value", zero).alias("value"))
    order = Window.partitionBy("customer_id").orderBy("month")
    moves = valued.select(
        "month", "value", F.lag("value", 1, 0).over(order).cast("decimal(18,2)").alias("before"),
        F.coalesce(F.max("value").over(order.rowsBetween(Window.unboundedPreceding, -1)), zero).alias("highest"),
    )
    gained = F.col("value") - F.col("before")
    cause = (
        F.when(gained == 0, None).when(F.col("value") == 0, "lost").when(gained < 0, "downgraded").when(F.col("before") > 0, "upgraded")
        .when(F.col("highest") > 0, "returned").otherwise("started")
    )
    sums = moves.withColumns({"gained": gained, "cause": cause}).groupBy("month").agg(
        *(F.sum(F.when(F.col("cause") == name, F.col("gained"))).alias(name) for name in MOVES)
    )
    span = subscriptions.agg(month_start(F.min("start_date")).alias("low"), month_start(F.max("start_date")).alias("high"))
    each = F.expr("INTERVAL 1 MONTH")
    months = span.where("low IS NOT NULL").select(F.explode(F.sequence("low", "high", each)).alias("month"), "high")
    filled = months.join(sums, "month", "left").select(
        "month", "high", *(F.coalesce(name, zero).cast("decimal(18,2)").alias(name) for name in MOVES)
    )

    def counted_in(month: Column) -> Column:
        """What a month adds to itself or to a later one: its moves stay its own, their sum lasts."""
        own = (F.when(month == F.col("month"), F.col(name)).otherwise(zero).alias(name) for name in MOVES)
        return F.struct(month.alias("month"), *own, sum(map(F.col, MOVES), F.lit(0)).alias("closing"))

    return filled.select(F.inline(F.transform(F.sequence("month", "high", each), counted_in))).groupBy("month").agg(
        *(F.sum(name).cast("decimal(18,2)").alias(name) for name in (*MOVES, "closing"))
    )


RECURRING_REVENUE_CHANGES_SQL = """
WITH m AS (SELECT CAST(range AS DATE) AS month, last_day(CAST(range AS DATE)) AS month_end
           FROM range((SELECT date_trunc('month', MIN(start_date)) FROM subscriptions),
                      (SELECT date_trunc('month', MAX(start_date)) + INTERVAL 1 DAY FROM subscriptions), INTERVAL 1 MONTH)),
c AS (SELECT m.month, s.customer_id, arg_max(s.plan_id, (s.start_date, s.plan_id)) AS plan_id
      FROM m JOIN subscriptions s ON s.start_date <= m.month_end GROUP BY 1, 2),
v AS (SELECT c.month, c.customer_id,
        CAST(coalesce(CASE WHEN p.plan_name = 'pro annual' THEN round(CAST(p.price AS DECIMAL(18,6)) / 12, 2) ELSE p.price END, 0)
             AS DECIMAL(18,2)) AS v
      FROM c LEFT JOIN plans p USING (plan_id)),
d AS (SELECT month, v, coalesce(LAG(v) OVER w, 0) AS b,
             coalesce(MAX(v) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS h
      FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY month))
SELECT m.month,
  CAST(coalesce(SUM(v - b) FILTER (WHERE b = 0 AND h = 0), 0) AS DECIMAL(18,2)) AS started,
  CAST(coalesce(SUM(v - b) FILTER (WHERE b = 0 AND h > 0), 0) AS DECIMAL(18,2)) AS returned,
  CAST(coalesce(SUM(v - b) FILTER (WHERE b > 0 AND v > b), 0) AS DECIMAL(18,2)) AS upgraded,
  CAST(coalesce(SUM(v - b) FILTER (WHERE v > 0 AND v < b), 0) AS DECIMAL(18,2)) AS downgraded,
  CAST(coalesce(SUM(v - b) FILTER (WHERE v = 0 AND b > 0), 0) AS DECIMAL(18,2)) AS lost,
  CAST(coalesce(SUM(v), 0) AS DECIMAL(18,2)) AS closing
FROM m LEFT JOIN d USING (month) GROUP BY m.month
"""


def run_subscriber_survival(spark: SparkSession, root: str) -> DataFrame:
    return subscriber_survival(*load_many(spark, root, "subscriptions", "plans"))


def run_recurring_revenue_changes(spark: SparkSession, root: str) -> DataFrame:
    return recurring_revenue_changes(*load_many(spark, root, "subscriptions", "plans"))
