"""Jobs that publish tables: validated loads, staging tables, audits and whole-script reports.

Each ``build_*`` / ``write_*`` function takes the input DataFrames and an
output folder, writes with overwrite (a rerun replaces, never appends), and
returns the written table read back, so later steps start from files instead
of re-running the lineage.  ``run_*`` functions read the inputs from a folder
of tables and publish under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from patronage.functions import text
from patronage.functions.numeric import percent
from patronage.plans.cleaning import STAGED_DELIVERIES_CTE, STAGED_DELIVERIES_SQL, STAGED_LINES_CTE
from patronage.plans.cleaning import clean_order_lines, staged_deliveries
from patronage.plans.loyalty import BONUS_PRODUCTS, MEMBER_PURCHASE_RANKS_SQL, POINTS_MULTIPLIER, POINTS_RATE
from patronage.plans.loyalty import distinct_members, member_purchase_ranks
from patronage.plans.subscriptions import current_plans, plan_intervals
from patronage.operators.history import distinct_changes
from patronage.sources.store import job_folder, publish
from patronage.sources.tables import load_many


# Loyalty load and validation.


def validate_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Every purchases row with its menu fields and a rejection ``reason`` (NULL when the row is priced).

    A row is rejected as 'null field' when customer_id, order_date or
    product_id is NULL, else as 'unknown product' when product_id is not on
    the menu.  Kept plus rejected is every input row.
    """
    rows = purchases.join(menu.select("product_id", "product_name", "price"), "product_id", "left")
    null_field = F.col("customer_id").isNull() | F.col("order_date").isNull() | F.col("product_id").isNull()
    reason = F.when(null_field, "null field").when(F.col("price").isNull() & F.col("product_name").isNull(), "unknown product")
    return rows.select("customer_id", "order_date", "product_id", "product_name", "price", reason.alias("reason"))


def load_and_validate_loyalty(purchases: DataFrame, menu: DataFrame, members: DataFrame, out_dir: str) -> DataFrame:
    """Publish priced purchases, quarantined rejects with their reason, and members once per customer.

    Returns the priced purchases table.
    """
    checked = validate_purchases(purchases, menu)
    publish(checked.where(F.col("reason").isNotNull()).select("customer_id", "order_date", "product_id", "reason"),
            f"{out_dir}/rejected_purchases")
    publish(distinct_members(members), f"{out_dir}/members")
    kept = checked.where(F.col("reason").isNull()).drop("reason")
    return publish(kept, f"{out_dir}/priced_purchases")


LOYALTY_LOAD_VALIDATE_SQL = """
SELECT s.customer_id, s.order_date, s.product_id, m.product_name, m.price
FROM purchases s JOIN menu m USING (product_id)
WHERE s.customer_id IS NOT NULL AND s.order_date IS NOT NULL
"""


def loyalty_report(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    bonus_products=BONUS_PRODUCTS,
    rate: int = POINTS_RATE,
    multiplier: int = POINTS_MULTIPLIER,
) -> DataFrame:
    """One row per purchasing customer: spend, visit days, points, membership and pre-join figures.

    Purchases are first counted per customer, day and product (map-side), so
    a customer holding a large share of the rows becomes at most one row per
    day and product before the joins with the menu and members.
    """
    cells = purchases.groupBy("customer_id", "order_date", "product_id").agg(F.count("*").alias("units"))
    rows = cells.join(menu.select("product_id", "product_name", "price"), "product_id", "left").join(
        distinct_members(members), "customer_id", "left"
    )
    priced = F.col("price").isNotNull()
    units = F.col("units")
    bonus = F.col("product_name").isin(*bonus_products)
    pts = F.col("price") * F.lit(rate) * F.when(bonus, F.lit(multiplier)).otherwise(F.lit(1)) * units
    before = priced & (F.col("order_date") < F.col("join_date"))
    report = rows.groupBy("customer_id").agg(
        F.coalesce(F.sum(F.when(priced, F.col("price") * units)), F.lit(0)).cast("bigint").alias("total_spent"),
        F.count_distinct("order_date").alias("visit_days"),
        F.coalesce(F.sum(F.when(priced, pts)), F.lit(0)).cast("bigint").alias("points"),
        F.max("join_date").alias("join_date"),
        F.coalesce(F.sum(F.when(before, units)), F.lit(0)).cast("bigint").alias("items"),
        F.coalesce(F.sum(F.when(before, F.col("price") * units)), F.lit(0)).cast("bigint").alias("spent"),
    )
    member = F.col("join_date").isNotNull()
    return report.select(
        "customer_id",
        "total_spent",
        "visit_days",
        "points",
        F.when(member, "Y").otherwise("N").alias("member"),
        "join_date",
        F.when(member, F.col("items")).alias("items_before_join"),
        F.when(member, F.col("spent")).alias("spent_before_join"),
    )


def build_loyalty_report(purchases: DataFrame, menu: DataFrame, members: DataFrame, out_dir: str) -> DataFrame:
    """Publish the loyalty report table."""
    return publish(loyalty_report(purchases, menu, members), f"{out_dir}/loyalty_report")


LOYALTY_REPORT_BUILD_SQL = """
WITH mb AS (SELECT DISTINCT customer_id, join_date FROM members),
r AS (SELECT s.customer_id, s.order_date, m.price, m.product_name, mb.join_date
      FROM purchases s LEFT JOIN menu m USING (product_id) LEFT JOIN mb ON s.customer_id = mb.customer_id)
SELECT customer_id,
  CAST(coalesce(SUM(price), 0) AS BIGINT) AS total_spent,
  COUNT(DISTINCT order_date) AS visit_days,
  CAST(coalesce(SUM(price * 10 * CASE WHEN product_name = 'smoked broth' THEN 2 ELSE 1 END), 0) AS BIGINT) AS points,
  CASE WHEN MAX(join_date) IS NOT NULL THEN 'Y' ELSE 'N' END AS member,
  MAX(join_date) AS join_date,
  CASE WHEN MAX(join_date) IS NOT NULL
       THEN CAST(COUNT(*) FILTER (WHERE price IS NOT NULL AND order_date < join_date) AS BIGINT) END AS items_before_join,
  CASE WHEN MAX(join_date) IS NOT NULL
       THEN CAST(coalesce(SUM(price) FILTER (WHERE order_date < join_date), 0) AS BIGINT) END AS spent_before_join
FROM r GROUP BY customer_id
"""


def write_member_purchase_table(purchases: DataFrame, menu: DataFrame, members: DataFrame, out_dir: str) -> DataFrame:
    """Publish priced purchases with the membership flag and member-only ranking."""
    return publish(member_purchase_ranks(purchases, menu, members), f"{out_dir}/member_purchases")


MEMBER_PURCHASE_TABLE_WRITE_SQL = MEMBER_PURCHASE_RANKS_SQL


# Delivery staging, audit and report.


def build_delivery_staging(order_lines: DataFrame, deliveries: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Publish staged order lines and staged deliveries; returns both, read back."""
    lines = publish(clean_order_lines(order_lines), f"{out_dir}/staged_order_lines")
    staged = publish(staged_deliveries(deliveries), f"{out_dir}/staged_deliveries")
    return lines, staged


DELIVERY_STAGING_BUILD_SQL = STAGED_DELIVERIES_SQL


#: Raw columns that the audit covers.
AUDITED = ("deliveries.pickup_time", "deliveries.distance", "deliveries.duration", "order_lines.exclusions", "order_lines.extras")


def _audit_status(missing, valid):
    return F.when(missing, "missing").when(valid, "valid").otherwise("invalid")


def audited_values(order_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per audited raw value: column, order_id, value and status (valid, missing or invalid).

    Delivery measures are audited over distinct deliveries rows, list
    columns over every order line.
    """
    d = deliveries.distinct()
    checks = [
        ("deliveries.pickup_time", "pickup_time", text.pickup_timestamp("pickup_time").isNotNull()),
        ("deliveries.distance", "distance", text.distance_text("distance").isNotNull()),
        ("deliveries.duration", "duration", text.duration_text("duration").isNotNull()),
    ]
    delivery_cells = d.select(
        "order_id",
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("column"), F.col(c).alias("value"),
                     _audit_status(text.is_missing(c), ok).alias("status"))
            for name, c, ok in checks
        ])),
    )
    line_cells = order_lines.select(
        "order_id",
        F.inline(F.array(*[
            F.struct(F.lit(f"order_lines.{c}").alias("column"), F.col(c).alias("value"),
                     _audit_status(text.is_missing(c), text.id_list_is_valid(c)).alias("status"))
            for c in ("exclusions", "extras")
        ])),
    )
    return delivery_cells.unionByName(line_cells)


def delivery_quality_audit(order_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Counts of valid, missing and invalid values per audited raw column (non-zero counts only)."""
    return audited_values(order_lines, deliveries).groupBy("column", "status").agg(F.count("*").alias("values"))


def write_delivery_audit(order_lines: DataFrame, deliveries: DataFrame, out_dir: str) -> DataFrame:
    """Publish the audit counts and a quarantine of invalid values with their order id.

    The values are counted while the quarantine is written, so the raw text
    is parsed once.
    """
    cells = {f"{column} {status}": (column, status) for column in AUDITED for status in ("valid", "missing", "invalid")}
    counts = Observation()
    values = audited_values(order_lines, deliveries).observe(counts, *[
        F.count_if((F.col("column") == column) & (F.col("status") == status)).alias(name)
        for name, (column, status) in cells.items()
    ])
    publish(values.where(F.col("status") == "invalid").select("column", "order_id", "value"), f"{out_dir}/quarantine")
    found = [(*cells[name], number) for name, number in counts.get.items() if number]
    audit = order_lines.sparkSession.createDataFrame(found, "column string, status string, values bigint")
    return publish(audit.coalesce(1), f"{out_dir}/audit")


DELIVERY_QUALITY_AUDIT_SQL = "WITH " + STAGED_DELIVERIES_CTE + """,
v AS (
  SELECT 'deliveries.pickup_time' AS "column",
    CASE WHEN pickup_time IS NULL OR trim(pickup_time) = '' OR lower(trim(pickup_time)) = 'null' THEN 'missing'
         WHEN regexp_matches(trim(pickup_time), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              AND TRY_CAST(trim(pickup_time) AS TIMESTAMP) IS NOT NULL THEN 'valid' ELSE 'invalid' END AS status FROM dd
  UNION ALL
  SELECT 'deliveries.distance',
    CASE WHEN distance IS NULL OR trim(distance) = '' OR lower(trim(distance)) = 'null' THEN 'missing'
         WHEN regexp_matches(trim(distance), '^([0-9]+(\\.[0-9]+)?) ?(km)?$', 'i') THEN 'valid' ELSE 'invalid' END FROM dd
  UNION ALL
  SELECT 'deliveries.duration',
    CASE WHEN duration IS NULL OR trim(duration) = '' OR lower(trim(duration)) = 'null' THEN 'missing'
         WHEN regexp_matches(trim(duration), '^([0-9]+) ?(mins|minutes|minute)?$', 'i') THEN 'valid' ELSE 'invalid' END
  FROM dd
  UNION ALL
  SELECT 'order_lines.exclusions',
    CASE WHEN exclusions IS NULL OR trim(exclusions) = '' OR lower(trim(exclusions)) = 'null' THEN 'missing'
         WHEN list_bool_and(list_transform(string_split(exclusions, ','), lambda t: regexp_matches(trim(t), '^[0-9]+$')))
         THEN 'valid' ELSE 'invalid' END FROM order_lines
  UNION ALL
  SELECT 'order_lines.extras',
    CASE WHEN extras IS NULL OR trim(extras) = '' OR lower(trim(extras)) = 'null' THEN 'missing'
         WHEN list_bool_and(list_transform(string_split(extras, ','), lambda t: regexp_matches(trim(t), '^[0-9]+$')))
         THEN 'valid' ELSE 'invalid' END FROM order_lines)
SELECT "column", status, COUNT(*) AS "values" FROM v GROUP BY 1, 2
"""


def delivery_report(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The delivery headline as one row, from staged lines and staged deliveries.

    Lines are reduced to one row per order, full-outer-joined with the
    deliveries (one row per order) and summed in a single aggregate, so all
    figures come from one join and one pass.
    """
    both = (F.size("exclusions") > 0) & (F.size("extras") > 0)
    per_order = lines.groupBy("order_id").agg(F.count("*").alias("units"), F.count_if(both).alias("full"))
    orders = per_order.join(deliveries.select("order_id", "delivered", "duration"), "order_id", "full")
    has_lines = F.col("units").isNotNull()
    delivered = F.coalesce(F.col("delivered"), F.lit(False))
    cancelled = F.col("delivered").isNotNull() & ~F.col("delivered")
    return orders.agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units_ordered"),
        F.count_if(has_lines).alias("orders_placed"),
        F.count_if(has_lines & delivered).alias("delivered_orders"),
        F.count_if(cancelled).alias("cancelled_orders"),
        F.max(F.when(has_lines & delivered, F.col("units"))).cast("bigint").alias("max_units_delivered_order"),
        F.coalesce(F.sum(F.when(delivered, F.col("full"))), F.lit(0)).cast("bigint").alias("fully_customised_units"),
        (F.max(F.when(delivered, F.col("duration"))) - F.min(F.when(delivered, F.col("duration"))))
        .cast("int").alias("duration_range_minutes"),
    )


def build_delivery_report(order_lines: DataFrame, deliveries: DataFrame, out_dir: str) -> DataFrame:
    """Clean the raw tables and publish the one-row delivery report."""
    return publish(delivery_report(clean_order_lines(order_lines), staged_deliveries(deliveries)),
                   f"{out_dir}/delivery_report")


DELIVERY_REPORT_BUILD_SQL = "WITH " + STAGED_LINES_CTE + "," + STAGED_DELIVERIES_CTE + """,
po AS (SELECT order_id, COUNT(*) AS units, COUNT(*) FILTER (WHERE len(exclusions) > 0 AND len(extras) > 0) AS n_full
       FROM staged_lines GROUP BY order_id)
SELECT
  (SELECT COUNT(*) FROM staged_lines) AS units_ordered,
  (SELECT COUNT(DISTINCT order_id) FROM staged_lines) AS orders_placed,
  (SELECT COUNT(*) FROM po WHERE order_id IN (SELECT order_id FROM delivered)) AS delivered_orders,
  (SELECT COUNT(DISTINCT order_id) FROM staged_deliveries WHERE cancellation IS NOT NULL) AS cancelled_orders,
  (SELECT CAST(MAX(units) AS BIGINT) FROM po WHERE order_id IN (SELECT order_id FROM delivered))
    AS max_units_delivered_order,
  (SELECT CAST(coalesce(SUM(n_full), 0) AS BIGINT) FROM po WHERE order_id IN (SELECT order_id FROM delivered))
    AS fully_customised_units,
  (SELECT CAST(MAX(duration) - MIN(duration) AS INTEGER) FROM delivered) AS duration_range_minutes
"""


# Subscription summary and interval table.


def subscription_report(
    subscriptions: DataFrame, plans: DataFrame, since: dt.date = dt.date(2021, 1, 1), as_of: dt.date = dt.date(2020, 12, 31)
) -> DataFrame:
    """Per plan: all-time starts, starts since ``since``, and the plan mix on ``as_of`` with its share."""
    changes = distinct_changes(subscriptions)
    starts = changes.groupBy("plan_id").agg(
        F.count("*").alias("starts"), F.count_if(F.col("start_date") >= F.lit(since)).alias("starts_since")
    )
    mix = current_plans(subscriptions, as_of).groupBy("plan_id").agg(F.count("*").alias("customers_as_of"))
    everyone = subscriptions.select(F.count_distinct("customer_id")).scalar()
    rows = plans.select("plan_id", "plan_name").join(starts, "plan_id", "left").join(mix, "plan_id", "left")
    zero = F.lit(0).cast("bigint")
    return rows.select(
        "plan_id",
        "plan_name",
        F.coalesce("starts", zero).alias("starts"),
        F.coalesce("starts_since", zero).alias("starts_since"),
        F.coalesce("customers_as_of", zero).alias("customers_as_of"),
        F.coalesce(percent(F.coalesce("customers_as_of", zero), everyone, 1), F.lit(0).cast("decimal(4,1)")).alias("pct_as_of"),
    )


def build_subscription_report(subscriptions: DataFrame, plans: DataFrame, out_dir: str) -> DataFrame:
    """Publish the per-plan summary, sorted by plan id."""
    return publish(subscription_report(subscriptions, plans), f"{out_dir}/subscription_report", sort_by=["plan_id"])


SUBSCRIPTION_REPORT_BUILD_SQL = """
WITH d AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions),
s AS (SELECT plan_id, COUNT(*) AS starts, COUNT(*) FILTER (WHERE start_date >= DATE '2021-01-01') AS starts_since
      FROM d GROUP BY plan_id),
cur AS (SELECT customer_id, arg_max(plan_id, (start_date, plan_id)) AS plan_id FROM d
        WHERE start_date <= DATE '2020-12-31' GROUP BY customer_id),
m AS (SELECT plan_id, COUNT(*) AS c FROM cur GROUP BY plan_id),
tot AS (SELECT COUNT(DISTINCT customer_id) AS t FROM subscriptions)
SELECT p.plan_id, p.plan_name, coalesce(s.starts, 0) AS starts, coalesce(s.starts_since, 0) AS starts_since,
  coalesce(m.c, 0) AS customers_as_of,
  CAST(CAST((2 * CAST(coalesce(m.c, 0) AS HUGEINT) * 1000 + (SELECT t FROM tot)) // (2 * (SELECT t FROM tot))
            AS DECIMAL(18,0)) * 0.1 AS DECIMAL(4,1)) AS pct_as_of
FROM plans p LEFT JOIN s USING (plan_id) LEFT JOIN m USING (plan_id) ORDER BY p.plan_id
"""


def write_plan_intervals(subscriptions: DataFrame, plans: DataFrame, out_dir: str) -> DataFrame:
    """Publish each customer's plan history as validity intervals."""
    return publish(plan_intervals(subscriptions, plans), f"{out_dir}/plan_intervals")


PLAN_INTERVAL_TABLE_WRITE_SQL = """
WITH d AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions)
SELECT d.customer_id, d.plan_id, p.plan_name, d.start_date,
  LEAD(d.start_date) OVER w AS end_date, LEAD(d.plan_id) OVER w AS next_plan_id
FROM d LEFT JOIN plans p USING (plan_id)
WINDOW w AS (PARTITION BY d.customer_id ORDER BY d.start_date, d.plan_id)
"""


# Runners over a folder of tables.


def run_loyalty_load_validate(spark: SparkSession, root: str) -> DataFrame:
    return load_and_validate_loyalty(*load_many(spark, root, "purchases", "menu", "members"),
                                     job_folder(spark, "loyalty_load_validate", source=root))


def run_loyalty_report_build(spark: SparkSession, root: str) -> DataFrame:
    return build_loyalty_report(*load_many(spark, root, "purchases", "menu", "members"),
                                job_folder(spark, "loyalty_report_build", source=root))


def run_member_purchase_table_write(spark: SparkSession, root: str) -> DataFrame:
    return write_member_purchase_table(*load_many(spark, root, "purchases", "menu", "members"),
                                       job_folder(spark, "member_purchase_table_write", source=root))


def run_delivery_staging_build(spark: SparkSession, root: str) -> DataFrame:
    _, staged = build_delivery_staging(*load_many(spark, root, "order_lines", "deliveries"),
                                       job_folder(spark, "delivery_staging_build", source=root))
    return staged


def run_delivery_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    return write_delivery_audit(*load_many(spark, root, "order_lines", "deliveries"),
                                job_folder(spark, "delivery_quality_audit", source=root))


def run_delivery_report_build(spark: SparkSession, root: str) -> DataFrame:
    return build_delivery_report(*load_many(spark, root, "order_lines", "deliveries"),
                                 job_folder(spark, "delivery_report_build", source=root))


def run_subscription_report_build(spark: SparkSession, root: str) -> DataFrame:
    return build_subscription_report(*load_many(spark, root, "subscriptions", "plans"),
                                     job_folder(spark, "subscription_report_build", source=root))


def run_plan_interval_table_write(spark: SparkSession, root: str) -> DataFrame:
    return write_plan_intervals(*load_many(spark, root, "subscriptions", "plans"),
                                job_folder(spark, "plan_interval_table_write", source=root))
