"""Plan-change histories: distinct changes, the change that follows, validity intervals.

A customer's changes are ordered by ``start_date`` then ``plan_id``; a change's
*next* is the following one.  Exact repeated rows are one change.  After
that de-duplication a customer has at most one row per plan per day, so a
window partitioned by customer is bounded by the calendar, not by how many
rows a test account or a bot emits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHANGE_ORDER = ["start_date", "plan_id"]


def distinct_changes(subscriptions: DataFrame) -> DataFrame:
    """Exact repeated rows once."""
    return subscriptions.select("customer_id", "plan_id", "start_date").distinct()


def with_next(subscriptions: DataFrame) -> DataFrame:
    """Distinct changes with ``next_plan_id`` and ``next_start_date`` (NULL for a customer's last change)."""
    w = Window.partitionBy("customer_id").orderBy(*CHANGE_ORDER)
    return distinct_changes(subscriptions).select(
        "customer_id",
        "plan_id",
        "start_date",
        F.lead("plan_id").over(w).alias("next_plan_id"),
        F.lead("start_date").over(w).alias("next_start_date"),
    )


def plan_ids(plans: DataFrame, *names: str) -> DataFrame:
    """The ids of plans chosen by exact name, as a one-column frame for a semi join."""
    return plans.where(F.col("plan_name").isin(*names)).select("plan_id")


def latest_change(changes: DataFrame) -> DataFrame:
    """Each customer's last change by (start_date, plan_id), as an aggregate: no window, map-side combine."""
    last = F.max(F.struct(*CHANGE_ORDER)).alias("last")
    return changes.groupBy("customer_id").agg(last).select(
        "customer_id", F.col("last.plan_id").alias("plan_id"), F.col("last.start_date").alias("start_date")
    )
