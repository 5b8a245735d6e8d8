"""Laws that tie jobs to each other, checked on the small and odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from patronage.plans import delivery, loyalty, subscriptions
from patronage.plans.cleaning import clean_order_lines, staged_deliveries
from patronage.sources.tables import load, load_many


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request) -> str:
    return os.path.join(data_root(), request.param)


def _one(df):
    return df.first()[0]


def _total(df, col: str):
    return df.agg(F.sum(col)).first()[0] or 0


def test_units_by_hour_and_weekday_sum_to_units_ordered(spark, root):
    lines = clean_order_lines(load(spark, root, "order_lines"))
    units = _one(delivery.units_ordered(lines))
    assert _total(delivery.units_by_hour(lines), "units") == units
    assert _total(delivery.units_by_weekday(lines), "units") == units
    assert _total(delivery.units_by_weekday_hour(lines), "units") == units


def test_customisation_counts_sum_to_delivered_units(spark, root):
    lines = clean_order_lines(load(spark, root, "order_lines"))
    deliveries = staged_deliveries(load(spark, root, "deliveries"))
    dishes = load(spark, root, "dish_names")
    known = lines.join(dishes.select("dish_id"), "dish_id", "left_semi")
    split = delivery.customisation_by_customer(known, deliveries)
    by_dish = delivery.delivered_units_by_dish(lines, deliveries, dishes)
    assert _total(split, "unchanged") + _total(split, "changed") == _total(by_dish, "units")


def test_membership_flags_cover_every_priced_purchase(spark, root):
    purchases, menu, members = load_many(spark, root, "purchases", "menu", "members")
    flagged = loyalty.purchases_with_membership(purchases, menu, members)
    assert flagged.count() == loyalty.priced(purchases, menu).count()


def test_points_ledger_ends_at_loyalty_points(spark, root):
    purchases, menu = load_many(spark, root, "purchases", "menu")
    ledger = loyalty.points_ledger_monthly(purchases, menu)
    last = ledger.groupBy("customer_id").agg(F.max_by("running_points", "month").alias("points"))
    assert sorted(last.collect()) == sorted(loyalty.loyalty_points(purchases, menu).collect())


def test_plan_mix_sums_to_customers_seen_by_the_date(spark, root):
    subs, plans = load_many(spark, root, "subscriptions", "plans")
    seen = subs.where(F.col("start_date") <= F.lit("2020-12-31").cast("date")).select("customer_id").distinct().count()
    assert _total(subscriptions.plan_mix_as_of(subs, plans), "customers") == seen


def test_upgrade_histogram_counts_every_pair(spark, root):
    subs, plans = load_many(spark, root, "subscriptions", "plans")
    named = subscriptions.named_changes(subs, plans)
    trials = named.where(F.col("plan_name") == "trial").groupBy("customer_id").count().withColumnRenamed("count", "o")
    annual = named.where(F.col("plan_name") == "pro annual").groupBy("customer_id").count().withColumnRenamed("count", "t")
    pairs = _total(trials.join(annual, "customer_id").select((F.col("o") * F.col("t")).alias("p")), "p")
    assert _total(subscriptions.days_to_upgrade_histogram(subs, plans), "customers") == pairs


def test_plan_paths_cover_every_subscriber(spark, root):
    subs, plans = load_many(spark, root, "subscriptions", "plans")
    assert _total(subscriptions.customer_lifetime_plan_paths(subs, plans), "customers") == _one(
        subscriptions.subscriber_count(subs)
    )


def test_trial_outcomes_add_up(spark, root):
    subs, plans = load_many(spark, root, "subscriptions", "plans")
    rows = subscriptions.trial_cohort_outcomes(subs, plans)
    named = subscriptions.named_changes(subs, plans).where(F.col("plan_name") == "trial")
    trial_to_trial = named.where(F.col("next_plan_name") == "trial").count()
    totals = rows.agg(*[F.sum(c).alias(c) for c in ("trials", "to_paid", "to_churn", "open")]).first()
    assert totals["to_paid"] + totals["to_churn"] + totals["open"] + trial_to_trial == totals["trials"]
