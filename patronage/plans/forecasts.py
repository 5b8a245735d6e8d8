"""Forecasts fitted with Spark MLlib: units ordered in each hour, and what each customer will spend."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.sources.tables import load_many

HOUR = dt.timedelta(hours=1)
#: Days after which an hour of the past counts half as much in the demand forecast.
HALF_LIFE = 180


def _hours(first: Column | dt.datetime, end: Column | dt.datetime) -> Column:
    """Every full hour from ``first`` to before ``end``, one row each."""
    ntz = lambda at: at if isinstance(at, Column) else F.lit(at.isoformat(" ")).cast("timestamp_ntz")
    return F.explode(F.sequence(ntz(first), ntz(end) - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))).alias("hour_start")


def hourly_demand_forecast(order_lines: DataFrame, first: dt.datetime = dt.datetime(2022, 12, 1), hours: int = 744) -> DataFrame:
    """Expected lines in each of the ``hours`` that follow ``first``, learnt from the lines before it.

    Lines are counted per hour, hours without any are filled in, and a Poisson
    model learns how demand depends on the hour of day and the weekday; recent
    weeks count more.  The model sees a row for each hour of history, however many
    lines there are.  Without history every hour is expected to stay empty.
    """
    spark = order_lines.sparkSession
    start = F.lit(first.isoformat(" ")).cast("timestamp_ntz")
    hour = F.window("order_time", "1 hour").start.alias("hour_start")
    counts = order_lines.where(F.col("order_time") < start).groupBy(hour).agg(F.count("*").alias("units"))
    oldest = counts.agg(F.min("hour_start")).first()[0]
    ahead = spark.range(1).select(_hours(first, first + hours * HOUR))
    if oldest is None:
        return ahead.withColumn("predicted_units", F.lit(0.0))

    def features(rows: DataFrame) -> DataFrame:
        return rows.withColumns({"hour": F.hour("hour_start"), "weekday": F.weekday("hour_start")})

    past = spark.range(1).select(_hours(oldest.replace(hour=0), first)).join(counts, "hour_start", "left")
    age = F.datediff(F.lit(first.date()), F.to_date("hour_start"))
    known = past.select("hour_start", F.coalesce("units", F.lit(0)).cast("double").alias("units"), F.pow(F.lit(0.5), age / HALF_LIFE).alias("weight"))
    model = Pipeline(stages=[
        OneHotEncoder(inputCols=["hour", "weekday"], outputCols=["hour_code", "weekday_code"], handleInvalid="keep"),
        VectorAssembler(inputCols=["hour_code", "weekday_code"], outputCol="features"),
        GeneralizedLinearRegression(family="poisson", link="log", labelCol="units", weightCol="weight", regParam=1e-4, predictionCol="predicted_units"),
    ]).fit(features(known))
    return model.transform(features(ahead)).select("hour_start", "predicted_units")


#: What a customer's spend in the next half-year is predicted from: spend in the last quarters, newest first, and visits.
SPEND_FEATURES = [*(f"spent_{k}" for k in range(4)), "visits", "days_known"]


def spend_features(purchases: DataFrame, menu: DataFrame, until: dt.date) -> DataFrame:
    """Spend by quarter over the year up to ``until``, visit days in it and days since the first purchase, per customer."""
    age = F.datediff(F.lit(until), F.col("order_date"))
    days = purchases.where(F.col("order_date") <= F.lit(until)).groupBy("customer_id", "order_date", "product_id").agg(F.count("*").alias("units"))
    rows = days.join(menu.select("product_id", "price"), "product_id", "left").withColumn("spent", F.coalesce(F.col("units") * F.col("price"), F.lit(0)))
    quarter = F.floor(age / 91)
    return rows.groupBy("customer_id").agg(
        *(F.sum(F.when(quarter == k, F.col("spent")).otherwise(0)).cast("double").alias(f"spent_{k}") for k in range(4)),
        F.count_distinct(F.when(quarter < 4, F.col("order_date"))).cast("double").alias("visits"),
        F.least(F.max(age), F.lit(364)).cast("double").alias("days_known"),
    )


def customer_spend_forecast(purchases: DataFrame, menu: DataFrame, until: dt.date = dt.date(2022, 6, 30), days: int = 184) -> DataFrame:
    """Expected spend of each customer in the ``days`` after ``until``, from purchases up to that day.

    The model learns from the same features ``days`` earlier and what customers then
    spent up to ``until``, with a loss that a few very large accounts can't sway.
    Customers without any history at that time learn nothing but are predicted too.
    If nobody has, each customer is expected to spend what they did in the last two quarters.
    """
    before = until - dt.timedelta(days=days)
    now = spend_features(purchases, menu, until)
    spans = purchases.where((F.col("order_date") > F.lit(before)) & (F.col("order_date") <= F.lit(until)))
    spent = spans.join(menu.select("product_id", "price"), "product_id").groupBy("customer_id").agg(F.sum("price").cast("double").alias("label"))
    known = spend_features(purchases, menu, before).join(spent, "customer_id", "left").fillna(0.0, ["label"])
    if known.isEmpty():
        return now.select("customer_id", (F.col("spent_0") + F.col("spent_1")).alias("predicted_spend"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=SPEND_FEATURES, outputCol="features"),
        LinearRegression(loss="huber", epsilon=1.35, maxIter=50, regParam=0.0),
    ]).fit(known)
    return model.transform(now).select("customer_id", F.greatest("prediction", F.lit(0.0)).alias("predicted_spend"))


def run_hourly_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return hourly_demand_forecast(*load_many(spark, root, "order_lines"))


def run_customer_spend_forecast(spark: SparkSession, root: str) -> DataFrame:
    return customer_spend_forecast(*load_many(spark, root, "purchases", "menu"))
