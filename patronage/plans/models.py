"""Two predictive jobs trained and scored with Spark MLlib.

Both build per-entity features with ordinary aggregates (one shuffle on the
entity key), train on a deterministic half of the entities (even ids) and
score every entity.  MLlib fits these models with distributed tree
aggregates, so neither the training rows nor the scores pass through the
driver; only the fitted coefficients do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.history import CHANGE_ORDER, distinct_changes
from patronage.plans.cleaning import staged_deliveries
from patronage.sources.tables import load_many


def _is_even(c: str):
    return F.pmod(F.col(c), F.lit(2)) == 0


# Churn propensity.

CHURN_FEATURES = ["current_price", "current_is_trial", "current_is_monthly", "current_is_annual", "days_on_plan"]


def churn_features(
    subscriptions: DataFrame, plans: DataFrame, cutoff: dt.date = dt.date(2020, 12, 31), churn: str = "churn"
) -> DataFrame:
    """One row per customer whose last change on or before ``cutoff`` is not churn, with plan features.

    Only changes on or before ``cutoff`` are read.  The current plan is the
    last change by (start_date, plan_id), found by one aggregate per
    customer; the features are its price, its kind (trial, monthly, annual)
    and how many days it has been held.  Churn risk depends mostly on the
    kind of plan and how long into its billing cycle the customer is, which
    these capture; longer histories added noise rather than signal.
    """
    names = plans.select("plan_id", "plan_name", F.col("price").cast("double").alias("plan_price"))
    rows = distinct_changes(subscriptions.where(F.col("start_date") <= F.lit(cutoff))).join(names, "plan_id", "left")
    per = rows.groupBy("customer_id").agg(F.max(F.struct(*CHANGE_ORDER, "plan_name", "plan_price")).alias("cur"))
    cur_name = F.coalesce(F.col("cur.plan_name"), F.lit(""))
    return per.where(cur_name != churn).select(
        "customer_id",
        F.coalesce(F.col("cur.plan_price"), F.lit(0.0)).alias("current_price"),
        (cur_name == "trial").cast("double").alias("current_is_trial"),
        cur_name.contains("monthly").cast("double").alias("current_is_monthly"),
        cur_name.contains("annual").cast("double").alias("current_is_annual"),
        F.datediff(F.lit(cutoff), F.col("cur.start_date")).cast("double").alias("days_on_plan"),
    )


def churn_labels(
    subscriptions: DataFrame,
    plans: DataFrame,
    cutoff: dt.date = dt.date(2020, 12, 31),
    horizon_days: int = 90,
    churn: str = "churn",
) -> DataFrame:
    """Customers with a churn change in the ``horizon_days`` after ``cutoff`` (label 1.0)."""
    end = cutoff + dt.timedelta(days=horizon_days)
    window = (F.col("start_date") > F.lit(cutoff)) & (F.col("start_date") <= F.lit(end))
    churn_ids = plans.where(F.col("plan_name") == churn).select("plan_id")
    return (
        subscriptions.where(window).join(churn_ids, "plan_id", "left_semi")
        .select("customer_id").distinct().withColumn("label", F.lit(1.0))
    )


def churn_propensity_model(
    subscriptions: DataFrame,
    plans: DataFrame,
    cutoff: dt.date = dt.date(2020, 12, 31),
    horizon_days: int = 90,
    seed: int = 7,
) -> DataFrame:
    """Each eligible customer's probability of churning within ``horizon_days`` after ``cutoff``.

    A small gradient-boosted tree classifier (20 shallow trees, at least 20
    customers per leaf, so it does not chase noise in small histories) is
    trained on customers with even ids and scores every eligible customer.
    Features never look past ``cutoff``; the label is read only from the
    following window.
    """
    features = churn_features(subscriptions, plans, cutoff)
    labelled = features.join(churn_labels(subscriptions, plans, cutoff, horizon_days), "customer_id", "left").fillna(
        0.0, ["label"]
    )
    assemble = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features")
    model = Pipeline(stages=[
        assemble,
        GBTClassifier(
            labelCol="label", featuresCol="features", maxIter=20, maxDepth=3, minInstancesPerNode=20, seed=seed
        ),
    ]).fit(labelled.where(_is_even("customer_id")))
    scored = model.transform(features)
    return scored.select("customer_id", vector_to_array("probability")[1].alias("churn_probability"))


def run_churn_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    subs, plans = load_many(spark, root, "subscriptions", "plans")
    return churn_propensity_model(subs, plans)


# Delivery duration.

DURATION_FEATURES = ["distance", "line_count", "order_hour", "order_weekday", "has_lines"]


def duration_features(deliveries: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Delivered orders with a parsed distance, with order size and order time features.

    Order size and time come from one aggregate of the lines per order;
    an order without lines gets zero lines and ``has_lines`` = 0.
    """
    staged = staged_deliveries(deliveries).where(F.col("delivered") & F.col("distance").isNotNull())
    sizes = order_lines.groupBy("order_id").agg(F.count("*").alias("lines"), F.min("order_time").alias("order_time"))
    rows = staged.join(sizes, "order_id", "left")
    return rows.select(
        "order_id",
        "duration",
        F.col("distance").alias("distance"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("double").alias("line_count"),
        F.coalesce(F.hour("order_time"), F.lit(0)).cast("double").alias("order_hour"),
        F.coalesce(F.dayofweek("order_time"), F.lit(0)).cast("double").alias("order_weekday"),
        F.col("lines").isNotNull().cast("double").alias("has_lines"),
    )


def delivery_duration_model(deliveries: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Predicted delivery minutes of every delivered order with a parsed distance.

    A linear model of duration on distance, order size and order time is fit
    on orders with even ids and a parsed duration (normal equations: one
    distributed pass over the training rows), then scores every order.
    Duration is never a feature.
    """
    features = duration_features(deliveries, order_lines)
    train = features.where(_is_even("order_id") & F.col("duration").isNotNull()).withColumn(
        "label", F.col("duration").cast("double")
    )
    model = Pipeline(stages=[
        VectorAssembler(inputCols=DURATION_FEATURES, outputCol="features"),
        LinearRegression(labelCol="label", featuresCol="features", solver="normal", regParam=0.0),
    ]).fit(train)
    return model.transform(features).select("order_id", F.col("prediction").alias("predicted_minutes"))


def run_delivery_duration_model(spark: SparkSession, root: str) -> DataFrame:
    deliveries, lines = load_many(spark, root, "deliveries", "order_lines")
    return delivery_duration_model(deliveries, lines)
