"""Loyalty analyses over purchases, the menu and members.

*Priced* purchases are purchases rows whose ``product_id`` is on the menu; a
NULL or unknown product earns nothing and is left out.  One row is one unit
bought, so identical rows are separate purchases and all count.  Members are
de-duplicated first: a customer has at most one distinct member row.

Each job is a pure function of DataFrames.  ``run_*`` functions read the
tables from a folder and call the job.  The ``*_SQL`` constants state each
result in DuckDB SQL over views named like the tables; the tests compare
both.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions.calendar import month_start
from patronage.operators.ranking import label_count, rank_by_earlier_units, rows_on_extreme
from patronage.sources.tables import load_many

# Menu items that earn the points multiplier, matched exactly on product_name.
BONUS_PRODUCTS = ("smoked broth",)
# Points per currency unit and the multiplier for bonus purchases and the welcome week.
POINTS_RATE = 10
POINTS_MULTIPLIER = 2


def priced(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases with product_id on the menu, with product_name and price; repeats kept."""
    return purchases.join(menu, "product_id", "inner").select(
        "customer_id", "order_date", "product_id", "product_name", "price"
    )


def distinct_members(members: DataFrame) -> DataFrame:
    """Members with repeated rows collapsed (a customer has at most one distinct row)."""
    return members.select("customer_id", "join_date").distinct()


def customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Total price of each customer's priced purchases."""
    return priced(purchases, menu).groupBy("customer_id").agg(F.sum("price").cast("bigint").alias("total_spent"))


CUSTOMER_SPEND_SQL = """
SELECT p.customer_id, CAST(SUM(m.price) AS BIGINT) AS total_spent
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
"""


def visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct purchase days per customer, whatever the product."""
    return purchases.groupBy("customer_id").agg(F.count_distinct("order_date").alias("visit_days"))


VISIT_DAYS_SQL = """
SELECT customer_id, COUNT(DISTINCT order_date) AS visit_days FROM purchases GROUP BY customer_id
"""


def first_purchases(purchases: DataFrame, menu: DataFrame, distinct: bool = False) -> DataFrame:
    """Every priced row on each customer's earliest priced day; ``distinct`` drops repeated output rows."""
    rows = rows_on_extreme(priced(purchases, menu), ["customer_id"], "order_date", "min")
    out = rows.select("customer_id", "order_date", "product_name")
    return out.distinct() if distinct else out


FIRST_PURCHASES_SQL = """
WITH p AS (SELECT s.customer_id, s.order_date, m.product_name FROM purchases s JOIN menu m USING (product_id)),
f AS (SELECT customer_id, MIN(order_date) AS d FROM p GROUP BY customer_id)
SELECT p.customer_id, p.order_date, p.product_name FROM p JOIN f ON p.customer_id = f.customer_id AND p.order_date = f.d
"""


def top_product_buyers(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """The most-bought product (ties to the lowest id) and each buyer's units of it."""
    rows = priced(purchases, menu)
    counts = rows.groupBy("product_id").agg(F.count("*").alias("n"))
    top_id = counts.select(F.max_by("product_id", F.struct(F.col("n"), -F.col("product_id")))).scalar()
    return (
        rows.where(F.col("product_id") == top_id)
        .groupBy("customer_id", "product_id", "product_name")
        .agg(F.count("*").alias("purchases"))
    )


TOP_PRODUCT_BUYERS_SQL = """
WITH p AS (SELECT s.customer_id, s.product_id, m.product_name FROM purchases s JOIN menu m USING (product_id)),
t AS (SELECT product_id FROM p GROUP BY product_id ORDER BY COUNT(*) DESC, product_id LIMIT 1)
SELECT customer_id, product_id, product_name, COUNT(*) AS purchases
FROM p WHERE product_id = (SELECT product_id FROM t)
GROUP BY customer_id, product_id, product_name
"""


def favourite_products(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most-bought products, ties kept, labelled 'name (n times)'.

    Counts are per customer and product first (at most one row per menu item
    per customer), so the window over a customer sorts menu items, not units.
    """
    counts = priced(purchases, menu).groupBy("customer_id", "product_id", "product_name").agg(F.count("*").alias("n"))
    best = F.max("n").over(Window.partitionBy("customer_id"))
    return (
        counts.withColumn("best", best)
        .where(F.col("n") == F.col("best"))
        .select("customer_id", "product_id", label_count("product_name", "n").alias("label"))
    )


FAVOURITE_PRODUCTS_SQL = """
WITH c AS (SELECT s.customer_id, s.product_id, m.product_name, COUNT(*) AS n
           FROM purchases s JOIN menu m USING (product_id) GROUP BY 1, 2, 3),
b AS (SELECT *, MAX(n) OVER (PARTITION BY customer_id) AS best FROM c)
SELECT customer_id, product_id, product_name || ' (' || CAST(n AS VARCHAR) || ' times)' AS label FROM b WHERE n = best
"""


def _member_cells(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Members' priced purchases counted per customer, day and product (``units``), with the join date.

    Counting before the joins (map-side) turns a customer with a huge share
    of the rows into at most one row per day and product, so neither join
    nor the per-customer steps after it see the raw rows.
    """
    cells = purchases.groupBy("customer_id", "order_date", "product_id").agg(F.count("*").alias("units"))
    named = cells.join(menu.select("product_id", "product_name", "price"), "product_id", "inner")
    return named.join(distinct_members(members), "customer_id", "inner")


def _priced_on(purchases: DataFrame, menu: DataFrame, days: DataFrame) -> DataFrame:
    """Every priced row on the given customers' days; a busy customer's rows may be split over tasks."""
    rows = priced(purchases, menu).join(days, ["customer_id", "order_date"], "left_semi")
    return rows.select("customer_id", "order_date", "product_name")


def first_purchase_as_member(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every priced row on each member's first day on or after joining (the join day counts)."""
    cells = _member_cells(purchases, menu, members).where(F.col("order_date") >= F.col("join_date"))
    return _priced_on(purchases, menu, cells.groupBy("customer_id").agg(F.min("order_date").alias("order_date")))


FIRST_PURCHASE_AS_MEMBER_SQL = """
WITH mb AS (SELECT DISTINCT customer_id, join_date FROM members),
p AS (SELECT s.customer_id, s.order_date, m.product_name FROM purchases s JOIN menu m USING (product_id)
      JOIN mb ON s.customer_id = mb.customer_id WHERE s.order_date >= mb.join_date),
f AS (SELECT customer_id, MIN(order_date) AS d FROM p GROUP BY customer_id)
SELECT p.customer_id, p.order_date, p.product_name FROM p JOIN f ON p.customer_id = f.customer_id AND p.order_date = f.d
"""


def last_purchase_before_joining(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every priced row on each member's last day strictly before joining."""
    cells = _member_cells(purchases, menu, members).where(F.col("order_date") < F.col("join_date"))
    return _priced_on(purchases, menu, cells.groupBy("customer_id").agg(F.max("order_date").alias("order_date")))


LAST_PURCHASE_BEFORE_JOINING_SQL = """
WITH mb AS (SELECT DISTINCT customer_id, join_date FROM members),
p AS (SELECT s.customer_id, s.order_date, m.product_name FROM purchases s JOIN menu m USING (product_id)
      JOIN mb ON s.customer_id = mb.customer_id WHERE s.order_date < mb.join_date),
f AS (SELECT customer_id, MAX(order_date) AS d FROM p GROUP BY customer_id)
SELECT p.customer_id, p.order_date, p.product_name FROM p JOIN f ON p.customer_id = f.customer_id AND p.order_date = f.d
"""


def spend_before_joining(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Units and spend of each member before joining; members with none are absent."""
    cells = _member_cells(purchases, menu, members).where(F.col("order_date") < F.col("join_date"))
    return cells.groupBy("customer_id").agg(
        F.sum("units").cast("bigint").alias("items"),
        F.sum(F.col("units") * F.col("price")).cast("bigint").alias("total_spent"),
    )


SPEND_BEFORE_JOINING_SQL = """
WITH mb AS (SELECT DISTINCT customer_id, join_date FROM members)
SELECT s.customer_id, COUNT(*) AS items, CAST(SUM(m.price) AS BIGINT) AS total_spent
FROM purchases s JOIN menu m USING (product_id) JOIN mb ON s.customer_id = mb.customer_id
WHERE s.order_date < mb.join_date GROUP BY s.customer_id
"""


def _points(price, bonus, rate: int, multiplier: int):
    return (price * F.lit(rate) * F.when(bonus, F.lit(multiplier)).otherwise(F.lit(1))).cast("bigint")


def loyalty_points(
    purchases: DataFrame,
    menu: DataFrame,
    bonus_products: Sequence[str] = BONUS_PRODUCTS,
    rate: int = POINTS_RATE,
    multiplier: int = POINTS_MULTIPLIER,
) -> DataFrame:
    """Points per customer: price * rate, times ``multiplier`` for bonus products; members or not."""
    rows = priced(purchases, menu)
    pts = _points(F.col("price"), F.col("product_name").isin(*bonus_products), rate, multiplier)
    return rows.groupBy("customer_id").agg(F.sum(pts).cast("bigint").alias("points"))


LOYALTY_POINTS_SQL = """
SELECT s.customer_id,
       CAST(SUM(m.price * 10 * CASE WHEN m.product_name IN ('smoked broth') THEN 2 ELSE 1 END) AS BIGINT) AS points
FROM purchases s JOIN menu m USING (product_id) GROUP BY s.customer_id
"""


def welcome_points(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    bonus_products: Sequence[str] = BONUS_PRODUCTS,
    rate: int = POINTS_RATE,
    multiplier: int = POINTS_MULTIPLIER,
    promo_days: int = 7,
    month: int = 1,
    year: int | None = None,
) -> DataFrame:
    """Members' points in one calendar month, doubled in the first ``promo_days`` days from joining.

    The multiplier applies from the join day to join day + promo_days - 1, or
    to bonus products; it never stacks.  Purchases before joining still earn.
    ``year=None`` counts that month of every year.
    """
    if year is None:
        in_month = purchases.where(F.month("order_date") == month)
    else:
        first = dt.date(year, month, 1)
        after = dt.date(year + (month == 12), month % 12 + 1, 1)
        in_month = purchases.where((F.col("order_date") >= F.lit(first)) & (F.col("order_date") < F.lit(after)))
    cells = _member_cells(in_month, menu, members)
    in_promo = F.col("order_date").between(F.col("join_date"), F.date_add("join_date", promo_days - 1))
    doubled = in_promo | F.col("product_name").isin(*bonus_products)
    return cells.groupBy("customer_id").agg(
        F.sum(F.col("units") * _points(F.col("price"), doubled, rate, multiplier)).cast("bigint").alias("points")
    )


WELCOME_POINTS_SQL = """
WITH mb AS (SELECT DISTINCT customer_id, join_date FROM members)
SELECT s.customer_id,
       CAST(SUM(m.price * 10 * CASE WHEN s.order_date BETWEEN mb.join_date AND mb.join_date + INTERVAL 6 DAY
                                      OR m.product_name IN ('smoked broth') THEN 2 ELSE 1 END) AS BIGINT) AS points
FROM purchases s JOIN menu m USING (product_id) JOIN mb ON s.customer_id = mb.customer_id
WHERE month(s.order_date) = 1 GROUP BY s.customer_id
"""


def member_spend_uplift(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Per member: visit days and spend per visit day before joining and from the join day on.

    Measures whether joining the programme changes how much a customer spends
    on a day they visit.  A side with no visit days has NULL spend per day.
    Members with no priced purchase are absent.
    """
    cells = _member_cells(purchases, menu, members)
    before = F.col("order_date") < F.col("join_date")
    per = cells.groupBy("customer_id").agg(
        F.count_distinct(F.when(before, F.col("order_date"))).alias("days_before"),
        F.sum(F.when(before, F.col("units") * F.col("price"))).alias("spend_before"),
        F.count_distinct(F.when(~before, F.col("order_date"))).alias("days_after"),
        F.sum(F.when(~before, F.col("units") * F.col("price"))).alias("spend_after"),
    )

    def per_day(spend: str, days: str):
        return F.when(F.col(days) > 0, F.col(spend).cast("double") / F.col(days))

    return per.select(
        "customer_id",
        "days_before",
        per_day("spend_before", "days_before").alias("spend_per_day_before"),
        "days_after",
        per_day("spend_after", "days_after").alias("spend_per_day_after"),
    )


MEMBER_SPEND_UPLIFT_SQL = """
WITH mb AS (SELECT DISTINCT customer_id, join_date FROM members),
p AS (SELECT s.customer_id, s.order_date, m.price, s.order_date < mb.join_date AS before
      FROM purchases s JOIN menu m USING (product_id) JOIN mb ON s.customer_id = mb.customer_id),
a AS (SELECT customer_id,
        COUNT(DISTINCT CASE WHEN before THEN order_date END) AS days_before,
        SUM(CASE WHEN before THEN price END) AS spend_before,
        COUNT(DISTINCT CASE WHEN NOT before THEN order_date END) AS days_after,
        SUM(CASE WHEN NOT before THEN price END) AS spend_after
      FROM p GROUP BY customer_id)
SELECT customer_id,
  days_before, CASE WHEN days_before > 0 THEN CAST(spend_before AS DOUBLE) / days_before END AS spend_per_day_before,
  days_after, CASE WHEN days_after > 0 THEN CAST(spend_after AS DOUBLE) / days_after END AS spend_per_day_after
FROM a
"""


def purchases_with_membership(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every priced row flagged 'Y' from the customer's join date on, else 'N' (non-members always 'N')."""
    rows = priced(purchases, menu).join(distinct_members(members), "customer_id", "left")
    flag = F.when(F.col("join_date").isNotNull() & (F.col("order_date") >= F.col("join_date")), "Y").otherwise("N")
    return rows.select("customer_id", "order_date", "product_name", "price", flag.alias("member"))


PURCHASES_WITH_MEMBERSHIP_SQL = """
WITH mb AS (SELECT DISTINCT customer_id, join_date FROM members)
SELECT s.customer_id, s.order_date, m.product_name, m.price,
       CASE WHEN mb.join_date IS NOT NULL AND s.order_date >= mb.join_date THEN 'Y' ELSE 'N' END AS member
FROM purchases s JOIN menu m USING (product_id) LEFT JOIN mb ON s.customer_id = mb.customer_id
"""


def member_purchase_ranks(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """``purchases_with_membership`` plus SQL ``RANK()`` by date of each 'Y' row within its customer.

    Equal dates share a rank and the next rank skips; 'N' rows get NULL.  The
    ranks come from purchases counted per customer and day before any join.
    The raw rows then meet them in a single join, which can be split where a
    customer holds many rows; a day with a rank is a day as a member.
    """
    cells = _member_cells(purchases, menu, members).where(F.col("order_date") >= F.col("join_date"))
    days = cells.groupBy("customer_id", "order_date").agg(F.sum("units").alias("units"))
    ranks = rank_by_earlier_units(days, ["customer_id"], "order_date")
    rows = priced(purchases, menu).join(ranks, ["customer_id", "order_date"], "left")
    member = F.when(F.col("ranking").isNotNull(), "Y").otherwise("N")
    return rows.select(
        "customer_id", "order_date", "product_name", "price", member.alias("member"), F.col("ranking").cast("int").alias("ranking")
    )


MEMBER_PURCHASE_RANKS_SQL = """
WITH mb AS (SELECT DISTINCT customer_id, join_date FROM members),
r AS (SELECT s.customer_id, s.order_date, m.product_name, m.price,
             CASE WHEN mb.join_date IS NOT NULL AND s.order_date >= mb.join_date THEN 'Y' ELSE 'N' END AS member
      FROM purchases s JOIN menu m USING (product_id) LEFT JOIN mb ON s.customer_id = mb.customer_id)
SELECT customer_id, order_date, product_name, price, member,
       CAST(CASE WHEN member = 'Y' THEN RANK() OVER (PARTITION BY customer_id, member ORDER BY order_date) END AS INTEGER)
         AS ranking
FROM r
"""


def member_join_lag(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Days from each member's first purchase (any product) to joining; negative if they joined first."""
    first = purchases.groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"))
    rows = first.join(distinct_members(members), "customer_id", "inner")
    return rows.select(
        "customer_id",
        "first_order_date",
        "join_date",
        F.datediff("join_date", "first_order_date").cast("int").alias("lag_days"),
    )


MEMBER_JOIN_LAG_SQL = """
WITH mb AS (SELECT DISTINCT customer_id, join_date FROM members),
f AS (SELECT customer_id, MIN(order_date) AS first_order_date FROM purchases GROUP BY customer_id)
SELECT f.customer_id, f.first_order_date, mb.join_date, CAST(mb.join_date - f.first_order_date AS INTEGER) AS lag_days
FROM f JOIN mb ON f.customer_id = mb.customer_id
"""


def visit_gap_stats(purchases: DataFrame) -> DataFrame:
    """Visit days per customer with the mean and longest gap in days between consecutive visits.

    Visits are distinct days, so each customer's window holds at most one
    row per calendar day however many units they buy.
    """
    visits = purchases.select("customer_id", "order_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = visits.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
    return gaps.groupBy("customer_id").agg(
        F.count("*").alias("visits"),
        F.avg("gap").cast("double").alias("mean_gap_days"),
        F.max("gap").cast("int").alias("max_gap_days"),
    )


VISIT_GAP_STATS_SQL = """
WITH v AS (SELECT DISTINCT customer_id, order_date FROM purchases),
g AS (SELECT customer_id, order_date - LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM v)
SELECT customer_id, COUNT(*) AS visits, CAST(AVG(gap) AS DOUBLE) AS mean_gap_days, CAST(MAX(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_id
"""


def purchase_retention_cohorts(purchases: DataFrame) -> DataFrame:
    """Customers active in each month after their first-purchase month, per monthly cohort."""
    active = purchases.select("customer_id", month_start("order_date").alias("month")).distinct()
    cohort = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    cells = active.join(cohort, "customer_id")
    months_after = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("int")
    grid = cells.groupBy("cohort_month", months_after.alias("months_after")).agg(F.count("*").alias("active"))
    sizes = cohort.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    return grid.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_after",
        "cohort_size",
        "active",
        (F.col("active") / F.col("cohort_size")).cast("double").alias("share"),
    )


PURCHASE_RETENTION_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM purchases),
c AS (SELECT customer_id, MIN(month) AS cohort_month FROM a GROUP BY customer_id),
g AS (SELECT c.cohort_month,
             CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) AS INTEGER)
               AS months_after,
             COUNT(*) AS active
      FROM a JOIN c USING (customer_id) GROUP BY 1, 2),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT g.cohort_month, g.months_after, s.cohort_size, g.active, CAST(g.active AS DOUBLE) / s.cohort_size AS share
FROM g JOIN s USING (cohort_month)
"""


def points_ledger_monthly(
    purchases: DataFrame,
    menu: DataFrame,
    bonus_products: Sequence[str] = BONUS_PRODUCTS,
    rate: int = POINTS_RATE,
    multiplier: int = POINTS_MULTIPLIER,
) -> DataFrame:
    """Points earned per customer and month, with the running total over the customer's months."""
    rows = priced(purchases, menu)
    pts = _points(F.col("price"), F.col("product_name").isin(*bonus_products), rate, multiplier)
    monthly = rows.groupBy("customer_id", month_start("order_date").alias("month")).agg(
        F.sum(pts).cast("bigint").alias("points")
    )
    w = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("running_points", F.sum("points").over(w).cast("bigint"))


POINTS_LEDGER_MONTHLY_SQL = """
WITH m AS (SELECT s.customer_id, CAST(date_trunc('month', s.order_date) AS DATE) AS month,
                  CAST(SUM(mn.price * 10 * CASE WHEN mn.product_name IN ('smoked broth') THEN 2 ELSE 1 END) AS BIGINT)
                    AS points
           FROM purchases s JOIN menu mn USING (product_id) GROUP BY 1, 2)
SELECT customer_id, month, points,
       CAST(SUM(points) OVER (PARTITION BY customer_id ORDER BY month) AS BIGINT) AS running_points
FROM m
"""


def approx_customer_visit_days(purchases: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct visit days per customer from a mergeable HLL sketch.

    Each task builds a DataSketches HLL sketch per customer and the shuffle
    merges them, so no task holds a customer's raw days.  Small sketches stay
    in list/set mode, which is near exact for the few hundred days a customer
    can have; ``lg_config_k`` = 12 bounds the large-set relative error near
    1.6%.  Days are hashed as their day number.
    """
    sketch = F.hll_sketch_agg(F.unix_date("order_date"), lg_config_k)
    return purchases.groupBy("customer_id").agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("visit_days"))


# Runners over a folder of tables.


def run_customer_spend(spark: SparkSession, root: str) -> DataFrame:
    return customer_spend(*load_many(spark, root, "purchases", "menu"))


def run_visit_days(spark: SparkSession, root: str) -> DataFrame:
    return visit_days(*load_many(spark, root, "purchases"))


def run_first_purchases(spark: SparkSession, root: str) -> DataFrame:
    return first_purchases(*load_many(spark, root, "purchases", "menu"))


def run_top_product_buyers(spark: SparkSession, root: str) -> DataFrame:
    return top_product_buyers(*load_many(spark, root, "purchases", "menu"))


def run_favourite_products(spark: SparkSession, root: str) -> DataFrame:
    return favourite_products(*load_many(spark, root, "purchases", "menu"))


def run_first_purchase_as_member(spark: SparkSession, root: str) -> DataFrame:
    return first_purchase_as_member(*load_many(spark, root, "purchases", "menu", "members"))


def run_last_purchase_before_joining(spark: SparkSession, root: str) -> DataFrame:
    return last_purchase_before_joining(*load_many(spark, root, "purchases", "menu", "members"))


def run_spend_before_joining(spark: SparkSession, root: str) -> DataFrame:
    return spend_before_joining(*load_many(spark, root, "purchases", "menu", "members"))


def run_loyalty_points(spark: SparkSession, root: str) -> DataFrame:
    return loyalty_points(*load_many(spark, root, "purchases", "menu"))


def run_welcome_points(spark: SparkSession, root: str) -> DataFrame:
    return welcome_points(*load_many(spark, root, "purchases", "menu", "members"))


def run_member_spend_uplift(spark: SparkSession, root: str) -> DataFrame:
    return member_spend_uplift(*load_many(spark, root, "purchases", "menu", "members"))


def run_purchases_with_membership(spark: SparkSession, root: str) -> DataFrame:
    return purchases_with_membership(*load_many(spark, root, "purchases", "menu", "members"))


def run_member_purchase_ranks(spark: SparkSession, root: str) -> DataFrame:
    return member_purchase_ranks(*load_many(spark, root, "purchases", "menu", "members"))


def run_member_join_lag(spark: SparkSession, root: str) -> DataFrame:
    return member_join_lag(*load_many(spark, root, "purchases", "members"))


def run_visit_gap_stats(spark: SparkSession, root: str) -> DataFrame:
    return visit_gap_stats(*load_many(spark, root, "purchases"))


def run_purchase_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return purchase_retention_cohorts(*load_many(spark, root, "purchases"))


def run_points_ledger_monthly(spark: SparkSession, root: str) -> DataFrame:
    return points_ledger_monthly(*load_many(spark, root, "purchases", "menu"))


def run_approx_customer_visit_days(spark: SparkSession, root: str) -> DataFrame:
    return approx_customer_visit_days(*load_many(spark, root, "purchases"))
