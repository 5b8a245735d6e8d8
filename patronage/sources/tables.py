"""Declared schemas of the input tables and a typed Parquet loader.

A table ``name`` lives at ``{root}/{name}.parquet``, a single file or a folder of
part files.  Reading with the declared schema skips schema inference and fails
fast when a file's column types drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from patronage.settings import TASK_SIZES, apply_unset, split_row_groups, split_shuffles, stored_bytes

SCHEMAS: dict[str, T.StructType] = {
    # Loyalty: one purchases row is one unit bought.
    "purchases": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("product_id", T.IntegerType()),
    ]),
    "menu": T.StructType([
        T.StructField("product_id", T.IntegerType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.IntegerType()),
    ]),
    "members": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("join_date", T.DateType()),
    ]),
    # Delivery: one order_lines row is one unit ordered; lists and measures are raw text.
    "order_lines": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("dish_id", T.IntegerType()),
        T.StructField("exclusions", T.StringType()),
        T.StructField("extras", T.StringType()),
        T.StructField("order_time", T.TimestampNTZType()),
    ]),
    "deliveries": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("courier_id", T.LongType()),
        T.StructField("pickup_time", T.StringType()),
        T.StructField("distance", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("cancellation", T.StringType()),
    ]),
    "couriers": T.StructType([
        T.StructField("courier_id", T.LongType()),
        T.StructField("registration_date", T.DateType()),
    ]),
    "dish_names": T.StructType([
        T.StructField("dish_id", T.IntegerType()),
        T.StructField("dish_name", T.StringType()),
    ]),
    "dish_recipes": T.StructType([
        T.StructField("dish_id", T.IntegerType()),
        T.StructField("toppings", T.StringType()),
    ]),
    "dish_prices": T.StructType([
        T.StructField("dish_id", T.IntegerType()),
        T.StructField("price", T.DecimalType(5, 2)),
    ]),
    "toppings": T.StructType([
        T.StructField("topping_id", T.IntegerType()),
        T.StructField("topping_name", T.StringType()),
    ]),
    # Subscriptions: one row per plan change; a plan lasts until the customer's next row.
    "subscriptions": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("plan_id", T.IntegerType()),
        T.StructField("start_date", T.DateType()),
    ]),
    "plans": T.StructType([
        T.StructField("plan_id", T.IntegerType()),
        T.StructField("plan_name", T.StringType()),
        T.StructField("price", T.DecimalType(5, 2)),
    ]),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    Tasks get the sizes of ``TASK_SIZES``, and shuffles a number of partitions
    that grows with the table, unless the session names its own.  Very large
    row groups are split over several tasks.
    """
    apply_unset(spark, TASK_SIZES)
    path = table_path(root, name)
    table = spark.read.schema(SCHEMAS[name]).parquet(path)
    split_shuffles(spark, stored_bytes(spark, path))
    return split_row_groups(table, path)


def load_many(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [load(spark, root, n) for n in names]
