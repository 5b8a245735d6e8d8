"""Cleaning stage for raw delivery data.

Order lines carry exclusions and extras as raw comma-separated text; deliveries
carry measures as text with units and several spellings of "missing".  The
stage turns both into typed tables once, and every delivery analysis reads
the typed form.  All steps are projections (plus one de-duplication of
deliveries), so they pipeline into the scan with no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions import text
from patronage.sources.tables import load_many


def clean_order_lines(order_lines: DataFrame) -> DataFrame:
    """Exclusions and extras as ``array<int>``; one row per input row, repeats kept."""
    return order_lines.select(
        "order_id",
        "customer_id",
        "dish_id",
        text.id_list("exclusions").alias("exclusions"),
        text.id_list("extras").alias("extras"),
        "order_time",
    )


def clean_deliveries(deliveries: DataFrame) -> DataFrame:
    """Missing markers to NULL and units stripped, keeping the measures as text; repeats kept."""
    return deliveries.select(
        "order_id",
        "courier_id",
        text.trimmed_or_null("pickup_time").alias("pickup_time"),
        text.distance_text("distance").alias("distance"),
        text.duration_text("duration").alias("duration"),
        text.blank_to_null("cancellation").alias("cancellation"),
    )


def type_deliveries(cleaned: DataFrame) -> DataFrame:
    """Typed measures from ``clean_deliveries`` output: no conversion raises, bad text becomes NULL."""
    return cleaned.select(
        "order_id",
        "courier_id",
        text.pickup_timestamp("pickup_time").alias("pickup_time"),
        text.distance_km("distance").alias("distance"),
        text.duration_minutes("duration").alias("duration"),
        "cancellation",
    )


def staged_deliveries(deliveries: DataFrame) -> DataFrame:
    """The staged deliveries table: one row per order, cleaned and typed, with a ``delivered`` flag.

    An order is delivered exactly when its cancellation is blank.  Repeated
    raw rows of an order are copies, so any of them will do: keeping one by
    ``order_id`` alone lets a job read only the columns it needs, and leaves
    the rows partitioned for the joins on ``order_id`` that follow.
    """
    typed = type_deliveries(clean_deliveries(deliveries))
    return typed.withColumn("delivered", F.col("cancellation").isNull()).dropDuplicates(["order_id"])


# DuckDB statements of the same rules, shared by the delivery oracles.
STAGED_LINES_CTE = """
staged_lines AS (
  SELECT order_id, customer_id, dish_id,
    CAST(list_transform(list_filter(list_transform(string_split(coalesce(exclusions, ''), ','), lambda t: trim(t)),
                                    lambda t: regexp_matches(t, '^[0-9]+$')), lambda t: TRY_CAST(t AS INTEGER))
         AS INTEGER[]) AS exclusions,
    CAST(list_transform(list_filter(list_transform(string_split(coalesce(extras, ''), ','), lambda t: trim(t)),
                                    lambda t: regexp_matches(t, '^[0-9]+$')), lambda t: TRY_CAST(t AS INTEGER))
         AS INTEGER[]) AS extras,
    order_time
  FROM order_lines)
"""

STAGED_DELIVERIES_CTE = """
dd AS (SELECT DISTINCT * FROM deliveries),
staged_deliveries AS (
  SELECT order_id, courier_id,
    CASE WHEN regexp_matches(trim(pickup_time), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
         THEN TRY_CAST(trim(pickup_time) AS TIMESTAMP) END AS pickup_time,
    CASE WHEN regexp_matches(trim(distance), '^([0-9]+(\\.[0-9]+)?) ?(km)?$', 'i')
         THEN CAST(regexp_extract(trim(distance), '^([0-9]+(\\.[0-9]+)?) ?(km)?$', 1, 'i') AS DOUBLE) END AS distance,
    CASE WHEN regexp_matches(trim(duration), '^([0-9]+) ?(mins|minutes|minute)?$', 'i')
         THEN TRY_CAST(regexp_extract(trim(duration), '^([0-9]+) ?(mins|minutes|minute)?$', 1, 'i') AS INTEGER)
         END AS duration,
    CASE WHEN cancellation IS NULL OR trim(cancellation) = '' OR lower(trim(cancellation)) = 'null'
         THEN NULL ELSE cancellation END AS cancellation,
    CASE WHEN regexp_matches(trim(distance), '^([0-9]+(\\.[0-9]+)?) ?(km)?$', 'i')
         THEN CAST(regexp_extract(trim(distance), '^([0-9]+(\\.[0-9]+)?) ?(km)?$', 1, 'i') AS DECIMAL(28,10))
         END AS distance_exact
  FROM dd),
delivered AS (SELECT * FROM staged_deliveries WHERE cancellation IS NULL)
"""

CLEAN_ORDER_LINES_SQL = "WITH " + STAGED_LINES_CTE + "SELECT * FROM staged_lines"

CLEAN_DELIVERIES_SQL = """
SELECT order_id, courier_id,
  CASE WHEN pickup_time IS NULL OR trim(pickup_time) = '' OR lower(trim(pickup_time)) = 'null'
       THEN NULL ELSE trim(pickup_time) END AS pickup_time,
  CASE WHEN regexp_matches(trim(distance), '^([0-9]+(\\.[0-9]+)?) ?(km)?$', 'i')
       THEN regexp_extract(trim(distance), '^([0-9]+(\\.[0-9]+)?) ?(km)?$', 1, 'i') END AS distance,
  CASE WHEN regexp_matches(trim(duration), '^([0-9]+) ?(mins|minutes|minute)?$', 'i')
       THEN regexp_extract(trim(duration), '^([0-9]+) ?(mins|minutes|minute)?$', 1, 'i') END AS duration,
  CASE WHEN cancellation IS NULL OR trim(cancellation) = '' OR lower(trim(cancellation)) = 'null'
       THEN NULL ELSE cancellation END AS cancellation
FROM deliveries
"""

TYPE_DELIVERIES_SQL = """
WITH c AS (""" + CLEAN_DELIVERIES_SQL + """)
SELECT order_id, courier_id,
  CASE WHEN regexp_matches(trim(pickup_time), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
       THEN TRY_CAST(trim(pickup_time) AS TIMESTAMP) END AS pickup_time,
  TRY_CAST(distance AS DOUBLE) AS distance, TRY_CAST(duration AS INTEGER) AS duration, cancellation
FROM c
"""

STAGED_DELIVERIES_SQL = (
    "WITH " + STAGED_DELIVERIES_CTE
    + "SELECT order_id, courier_id, pickup_time, distance, duration, cancellation, cancellation IS NULL AS delivered"
    + " FROM staged_deliveries"
)


def run_clean_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return clean_order_lines(*load_many(spark, root, "order_lines"))


def run_clean_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return clean_deliveries(*load_many(spark, root, "deliveries"))


def run_type_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return type_deliveries(clean_deliveries(*load_many(spark, root, "deliveries")))
