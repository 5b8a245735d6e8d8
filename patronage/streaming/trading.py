"""Daily trading figures, kept right while order lines and deliveries arrive in batches, often weeks late.

A batch only looks up the orders and customers that it holds, and writes by how
much it changes the days that they fall on: a late line adds to its own day, a
cancellation takes revenue off an earlier one, and a customer's new first day
takes a new customer off the old one.  The table is the sum of these changes,
so other days stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions.text import is_missing
from patronage.sources.store import job_folder
from patronage.sources.streams import read_stream
from patronage.sources.tables import load
from patronage.streaming import batches

#: Figures of a day, and their types.
FIGURES = {
    "orders": "bigint", "units": "bigint", "customers": "bigint", "new_customers": "bigint", "cancelled_orders": "bigint",
    "revenue": "decimal(18,2)",
}
#: What is kept of each order: its lines by customer and day, and its deliveries in a row without a day.
ORDER_FACTS = "order_id bigint, customer_id bigint, day date, units bigint, amount decimal(18,2), delivered boolean"


def _order_figures(facts: DataFrame) -> DataFrame:
    """Each day's orders, units, cancelled orders and revenue; an order without a delivery is neither cancelled nor paid."""
    delivered = F.max("delivered").over(Window.partitionBy("order_id"))
    lines = facts.withColumn("delivered", delivered).where("day IS NOT NULL").groupBy("order_id", "day", "delivered")
    return lines.agg(F.sum("units").alias("units"), F.sum("amount").alias("amount")).groupBy("day").agg(
        F.count("*").alias("orders"), F.sum("units").alias("units"), F.count_if(~F.col("delivered")).alias("cancelled_orders"),
        F.sum(F.when(F.col("delivered"), F.col("amount"))).alias("revenue"),
    )


def _customer_figures(facts: DataFrame) -> DataFrame:
    """Each day's customers, and those of them without a line on an earlier day."""
    visits = facts.where("day IS NOT NULL").select("customer_id", "day").distinct()
    first = F.min("day").over(Window.partitionBy("customer_id"))
    return visits.withColumn("first", first).groupBy("day").agg(
        F.count("*").alias("customers"), F.count_if(F.col("day") == F.col("first")).alias("new_customers")
    )


def _changes(figures: Callable[[DataFrame], DataFrame], old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """What ``new`` adds to the figures: those of its keys with it, less those of the same keys without it."""
    before = old.join(new.select(key).distinct(), key, "left_semi")
    without = figures(before)
    less = without.select("day", *((-F.col(name)).alias(name) for name in without.columns if name != "day"))
    return figures(before.unionByName(new)).unionByName(less)


def _summed(days: DataFrame) -> DataFrame:
    return days.groupBy("day").agg(*(F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in FIGURES.items()))


def merge_batch(arrived: DataFrame, dish_prices: DataFrame, folder: str, batch_id: int) -> None:
    """Add a batch of lines (``order_id``, ``customer_id``, ``dish_id``, ``day``) and deliveries (``order_id``, ``delivered``).

    Batches are numbered in the order of their arrival.  Merging one again
    replaces what it wrote before, which changes nothing.
    """
    spark = arrived.sparkSession
    facts = arrived.join(dish_prices.select("dish_id", "price"), "dish_id", "left").groupBy("order_id", "customer_id", "day").agg(
        F.count("day").alias("units"), F.sum("price").cast("decimal(18,2)").alias("amount"), F.max("delivered").alias("delivered")
    )
    batches.write_batch(facts, f"{folder}/orders", batch_id)
    kept = spark.read.schema(f"{ORDER_FACTS}, batch bigint").parquet(f"{folder}/orders")
    old, new = kept.where(F.col("batch") < batch_id).drop("batch"), kept.where(F.col("batch") == batch_id).drop("batch")
    changes = _changes(_order_figures, old, new, "order_id").unionByName(
        _changes(_customer_figures, old, new, "customer_id"), allowMissingColumns=True
    )
    changed = " OR ".join(f"{name} <> 0" for name in FIGURES)
    batches.write_batch(_summed(changes).where(changed), f"{folder}/days", batch_id)


def refresh_daily_trading(
    spark: SparkSession, source_root: str, dish_prices: DataFrame, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One row per day of order time, from all order lines and deliveries that have arrived.

    Identical lines are separate units, deliveries that share an order id are
    copies, and lines without a price add nothing to the revenue.  A later call
    with the same ``out_dir`` goes on after the last batch.
    """
    lines = read_stream(spark, source_root, "order_lines", max_files_per_trigger)
    deliveries = read_stream(spark, source_root, "deliveries", max_files_per_trigger)
    arriving = lines.select("order_id", "customer_id", "dish_id", F.to_date("order_time").alias("day")).unionByName(
        deliveries.select("order_id", is_missing("cancellation").alias("delivered")), allowMissingColumns=True
    )
    schema = "day date, " + ", ".join(f"{name} {kind}" for name, kind in FIGURES.items())
    batches.write_batch(spark.createDataFrame([], schema), f"{out_dir}/days", -1)  # so that there is a table before the first row arrives
    batches.follow(arriving, out_dir, lambda batch, batch_id: merge_batch(batch, dish_prices, out_dir, batch_id))
    return _summed(spark.read.schema(schema).parquet(f"{out_dir}/days"))


#: The same table by DuckDB, once everything has arrived.
DAILY_TRADING_REFRESH_SQL = """
WITH l AS (SELECT order_id, customer_id, dish_id, CAST(order_time AS DATE) AS day FROM order_lines),
f AS (SELECT customer_id, MIN(day) AS first_day FROM l GROUP BY customer_id),
d AS (SELECT order_id, bool_or(cancellation IS NULL OR trim(cancellation) = '' OR lower(trim(cancellation)) = 'null') AS delivered
      FROM deliveries GROUP BY order_id)
SELECT day, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS units, COUNT(DISTINCT customer_id) AS customers,
  COUNT(DISTINCT customer_id) FILTER (WHERE day = first_day) AS new_customers,
  COUNT(DISTINCT order_id) FILTER (WHERE NOT delivered) AS cancelled_orders,
  CAST(COALESCE(SUM(price) FILTER (WHERE delivered), 0) AS DECIMAL(18,2)) AS revenue
FROM l JOIN f USING (customer_id) LEFT JOIN d USING (order_id) LEFT JOIN dish_prices USING (dish_id) GROUP BY day
"""


def run_daily_trading_refresh(spark: SparkSession, root: str, state: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The table from the files under ``root``; with ``state``, a folder that outlives the run, it goes on where the last run stopped."""
    out = state or job_folder(spark, "daily_trading_refresh", fresh=True)
    return refresh_daily_trading(spark, root, load(spark, root, "dish_prices"), out, files_per_batch)
