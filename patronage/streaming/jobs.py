"""Structured Streaming jobs: running totals and current-state tables fed by arriving files.

Every job reads its tables as file streams and keeps its progress and its rows
under one folder (see :mod:`~patronage.streaming.batches`).  A restart with the
same folder goes on after the last batch.  Rows count however late they
arrive, since no batch ever closes a day or an order.  Pass
``max_files_per_trigger`` to bound each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.numeric import truncated_percent
from patronage.functions.text import is_missing
from patronage.operators.history import latest_change
from patronage.plans.cleaning import STAGED_DELIVERIES_SQL, staged_deliveries
from patronage.plans.delivery import COURIER_SUCCESS_RATE_SQL
from patronage.plans.loyalty import CUSTOMER_SPEND_SQL
from patronage.sources.store import job_folder
from patronage.sources.streams import read_stream
from patronage.sources.tables import load
from patronage.streaming.batches import drain


def stream_customer_spend(
    spark: SparkSession, source_root: str, menu: DataFrame, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running spend per customer from purchases arriving as files."""
    purchases = read_stream(spark, source_root, "purchases", max_files_per_trigger)
    prices = menu.select("product_id", "price")

    def spend(rows: DataFrame) -> DataFrame:
        return rows.join(prices, "product_id").groupBy("customer_id").agg(F.sum("price").cast("bigint").alias("total_spent"))

    batches = drain(purchases, f"{out_dir}/spend", spend)
    return batches.groupBy("customer_id").agg(F.sum("total_spent").alias("total_spent"))


def stream_hourly_units(
    spark: SparkSession, source_root: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Lines per clock hour of order time from order lines arriving as files.

    Hours are those of the clock that wrote the order time, whatever the time
    zone of the session.
    """
    lines = read_stream(spark, source_root, "order_lines", max_files_per_trigger)

    def units(rows: DataFrame) -> DataFrame:
        return rows.groupBy(F.window("order_time", "1 hour").start.alias("window_start")).agg(F.count("*").alias("units"))

    batches = drain(lines, f"{out_dir}/hours", units)
    return batches.groupBy("window_start").agg(F.sum("units").alias("units"))


def stream_courier_success(
    spark: SparkSession, source_root: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Assigned and delivered orders per courier from deliveries arriving as files.

    Rows that share an order id are copies, so de-duplication on the order
    id drops a repeat however late it arrives; its state is one key per order.
    """
    deliveries = read_stream(spark, source_root, "deliveries", max_files_per_trigger)

    def counts(rows: DataFrame) -> DataFrame:
        return rows.groupBy("courier_id").agg(
            F.count("*").alias("assigned"), F.count_if(is_missing("cancellation")).alias("delivered")
        )

    batches = drain(deliveries.dropDuplicates(["order_id"]), f"{out_dir}/couriers", counts)
    table = batches.groupBy("courier_id").agg(F.sum("assigned").alias("assigned"), F.sum("delivered").alias("delivered"))
    return table.withColumn("success_pct", truncated_percent("delivered", "assigned"))


def upsert_current_plans(
    spark: SparkSession, source_root: str, plans: DataFrame, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Each customer's current plan, kept from batches of plan changes.

    A batch is reduced to each customer's latest change by (start date, plan
    id), and so are all batches when read: a late older change never wins.
    """
    changes = read_stream(spark, source_root, "subscriptions", max_files_per_trigger)
    latest = latest_change(drain(changes, f"{out_dir}/current", latest_change))
    return latest.join(plans.select("plan_id", "plan_name"), "plan_id", "left").select(
        "customer_id", "plan_id", "plan_name", F.col("start_date").alias("plan_since")
    )


def stream_current_plan(
    spark: SparkSession, source_root: str, plans: DataFrame, out_dir: str, max_files_per_trigger: int | None = None,
    churn: str = "churn",
) -> tuple[DataFrame, DataFrame]:
    """Current plan per customer kept from plan changes arriving as files, plus a log of churn events.

    A second query appends each distinct churn change once to
    ``churn_events``.  Returns the current plans and the churn events.
    """
    current = upsert_current_plans(spark, source_root, plans, out_dir, max_files_per_trigger)
    changes = read_stream(spark, source_root, "subscriptions", max_files_per_trigger)
    churn_ids = plans.where(F.col("plan_name") == churn).select("plan_id")
    events = changes.join(churn_ids, "plan_id", "inner").dropDuplicates(["customer_id", "plan_id", "start_date"])
    query = (
        events.select("customer_id", "plan_id", F.col("start_date").alias("churned_on"))
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/churn_events")
        .option("checkpointLocation", f"{out_dir}/checkpoint-churn")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    churn_log = spark.read.schema(
        "customer_id bigint, plan_id int, churned_on date"
    ).parquet(f"{out_dir}/churn_events")
    return current, churn_log


def upsert_staged_deliveries(
    spark: SparkSession, source_root: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The typed staged deliveries, one row per order, kept from batches of raw deliveries.

    Rows sharing an order id are copies, so whichever batch brings an order
    first or again, the table ends with the same single typed row.
    """
    raw = read_stream(spark, source_root, "deliveries", max_files_per_trigger)
    return drain(raw, f"{out_dir}/staged", staged_deliveries).dropDuplicates(["order_id"])


def _order_state(rows: DataFrame) -> DataFrame:
    """What is known of each order: sums and minima, so that reducing parts and then their results is the same as reducing all."""
    return rows.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("order_time").alias("order_time"),
        F.sum("units").alias("units"), F.max("assigned").alias("assigned"),
    )


def stream_order_status(
    spark: SparkSession, source_root: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Each order's size, courier and status, kept from order lines and deliveries that arrive as two streams.

    Both streams become rows of one table of order facts, so either side of an
    order may come first, and neither waits for the other.  An order shows
    once a line of it has come; until its delivery comes it is 'unassigned'.
    Rows that share an order id among deliveries are copies.
    """
    lines = read_stream(spark, source_root, "order_lines", max_files_per_trigger)
    deliveries = read_stream(spark, source_root, "deliveries", max_files_per_trigger)
    assigned = F.struct("courier_id", is_missing("cancellation").alias("delivered"))
    facts = lines.select("order_id", "customer_id", "order_time", F.lit(1).cast("bigint").alias("units")).unionByName(
        deliveries.select("order_id", F.lit(0).cast("bigint").alias("units"), assigned.alias("assigned")), allowMissingColumns=True
    )
    orders = _order_state(drain(facts, f"{out_dir}/orders", _order_state)).where("units > 0")
    status = F.when(F.col("assigned").isNull(), "unassigned").when(F.col("assigned.delivered"), "delivered").otherwise("cancelled")
    return orders.select("order_id", "customer_id", "order_time", "units", "assigned.courier_id", status.alias("status"))


# DuckDB statements of the final tables: a stream over the whole input must end where a batch job would.

PURCHASES_STREAM_SPEND_SQL = CUSTOMER_SPEND_SQL

ORDER_LINES_STREAM_HOURLY_UNITS_SQL = """
SELECT date_trunc('hour', order_time) AS window_start, COUNT(*) AS units FROM order_lines GROUP BY 1
"""

DELIVERIES_STREAM_COURIER_SUCCESS_SQL = COURIER_SUCCESS_RATE_SQL

CURRENT_PLAN_UPSERT_SQL = """
WITH c AS (SELECT customer_id, arg_max(plan_id, (start_date, plan_id)) AS plan_id, MAX(start_date) AS plan_since
           FROM subscriptions GROUP BY customer_id)
SELECT c.customer_id, c.plan_id, p.plan_name, c.plan_since FROM c LEFT JOIN plans p USING (plan_id)
"""

SUBSCRIPTIONS_STREAM_CURRENT_PLAN_SQL = CURRENT_PLAN_UPSERT_SQL

DELIVERIES_UPSERT_SQL = STAGED_DELIVERIES_SQL

ORDERS_STREAM_STATUS_SQL = """
WITH o AS (SELECT order_id, MIN(customer_id) AS customer_id, MIN(order_time) AS order_time, COUNT(*) AS units
           FROM order_lines GROUP BY order_id),
d AS (SELECT DISTINCT order_id, courier_id,
             cancellation IS NULL OR trim(cancellation) = '' OR lower(trim(cancellation)) = 'null' AS delivered FROM deliveries)
SELECT o.*, d.courier_id,
  CASE WHEN d.order_id IS NULL THEN 'unassigned' WHEN d.delivered THEN 'delivered' ELSE 'cancelled' END AS status
FROM o LEFT JOIN d USING (order_id)
"""


# Runners over a folder of tables.  With ``state``, a folder that outlives the run, a job goes on where
# the last run with that folder stopped; without it, it starts afresh in a run folder of its own.


def run_purchases_stream_spend(spark: SparkSession, root: str, state: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    out = state or job_folder(spark, "purchases_stream_spend", fresh=True)
    return stream_customer_spend(spark, root, load(spark, root, "menu"), out, files_per_batch)


def run_order_lines_stream_hourly_units(spark: SparkSession, root: str, state: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    out = state or job_folder(spark, "order_lines_stream_hourly_units", fresh=True)
    return stream_hourly_units(spark, root, out, files_per_batch)


def run_deliveries_stream_courier_success(spark: SparkSession, root: str, state: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    out = state or job_folder(spark, "deliveries_stream_courier_success", fresh=True)
    return stream_courier_success(spark, root, out, files_per_batch)


def run_subscriptions_stream_current_plan(spark: SparkSession, root: str, state: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    out = state or job_folder(spark, "subscriptions_stream_current_plan", fresh=True)
    current, _ = stream_current_plan(spark, root, load(spark, root, "plans"), out, files_per_batch)
    return current


def run_current_plan_upsert(spark: SparkSession, root: str, state: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    out = state or job_folder(spark, "current_plan_upsert", fresh=True)
    return upsert_current_plans(spark, root, load(spark, root, "plans"), out, files_per_batch)


def run_deliveries_upsert(spark: SparkSession, root: str, state: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    out = state or job_folder(spark, "deliveries_upsert", fresh=True)
    return upsert_staged_deliveries(spark, root, out, files_per_batch)


def run_orders_stream_status(spark: SparkSession, root: str, state: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    out = state or job_folder(spark, "orders_stream_status", fresh=True)
    return stream_order_status(spark, root, out, files_per_batch)
