"""Approximate aggregates, the steady state and the two models, checked against exact or brute-force answers."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from conftest import data_root
from patronage.plans import cleaning, delivery, loyalty, models, subscriptions
from patronage.sources.tables import load, load_many


@pytest.fixture(scope="module")
def mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_approx_subscriber_count_within_two_percent(spark, folder):
    root = os.path.join(data_root(), folder)
    exact = subscriptions.run_subscriber_count(spark, root).first()[0]
    approx = subscriptions.run_approx_subscriber_count(spark, root).first()[0]
    assert abs(approx - exact) <= 0.02 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_visit_days_within_five_percent(spark, folder):
    root = os.path.join(data_root(), folder)
    exact = loyalty.run_visit_days(spark, root)
    approx = loyalty.run_approx_customer_visit_days(spark, root).withColumnRenamed("visit_days", "approx")
    both = exact.join(approx, "customer_id", "full_outer")
    assert both.where(F.col("approx").isNull() | F.col("visit_days").isNull()).count() == 0
    assert both.where(F.abs(F.col("approx") - F.col("visit_days")) > 0.05 * F.col("visit_days")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_duration_quantiles_are_observed_values_near_their_rank(spark, folder):
    root = os.path.join(data_root(), folder)
    staged = cleaning.staged_deliveries(load(spark, root, "deliveries"))
    durations = sorted(r[0] for r in staged.where("delivered AND duration IS NOT NULL").select("duration").collect())
    n = len(durations)
    got = delivery.run_approx_delivery_duration_quantiles(spark, root).first()
    for q, value in zip((0.5, 0.9, 0.99), got):
        assert value in durations
        lo, hi = durations.index(value) + 1, n - durations[::-1].index(value)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_top_extras_against_exact_counts(spark, folder):
    root = os.path.join(data_root(), folder)
    lines = cleaning.clean_order_lines(load(spark, root, "order_lines"))
    names = {r.topping_id: r.topping_name for r in load(spark, root, "toppings").collect()}
    exact: dict[str, int] = {}
    total = 0
    for row in lines.select("extras").collect():
        for i in row.extras:
            total += 1
            if i in names:
                exact[names[i]] = exact.get(names[i], 0) + 1
    got = {r.topping_name: r.times for r in delivery.run_approx_top_extras(spark, root).collect()}
    assert len(got) == min(10, len(exact))
    margin = 0.001 * total
    for name, times in got.items():
        assert abs(times - exact[name]) <= margin
    if len(exact) > 10:
        tenth = sorted(exact.values(), reverse=True)[9]
        assert all(name in got for name, c in exact.items() if c > tenth + margin)


def test_steady_state_matches_the_leading_eigenvector(spark, sf_small):
    subs, plans = load_many(spark, sf_small, "subscriptions", "plans")
    got = {r.plan_id: r.share for r in subscriptions.plan_transition_steady_state(subs, plans).collect()}
    ids = sorted(r.plan_id for r in plans.collect())
    rows = sorted(set((r.customer_id, r.start_date, r.plan_id) for r in subs.collect()))
    counts = np.zeros((len(ids), len(ids)))
    for (c1, _, p1), (c2, _, p2) in zip(rows, rows[1:]):
        if c1 == c2:
            counts[ids.index(p1), ids.index(p2)] += 1
    p = np.eye(len(ids))
    moving = counts.sum(axis=1) > 0
    p[moving] = counts[moving] / counts[moving].sum(axis=1, keepdims=True)
    x = np.full(len(ids), 1.0 / len(ids))
    for _ in range(100_000):
        x = x @ p
    assert set(got) == set(ids)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, plan in enumerate(ids):
        assert got[plan] == pytest.approx(x[k], abs=1e-6)


def test_churn_model_ranks_held_out_customers(spark, mid):
    subs, plans = load_many(spark, mid, "subscriptions", "plans")
    scores = models.churn_propensity_model(subs, plans)
    eligible = models.churn_features(subs, plans)
    assert scores.count() == eligible.count() == scores.select("customer_id").distinct().count()
    assert scores.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    held = scores.join(models.churn_labels(subs, plans), "customer_id", "left").fillna(0.0, ["label"])
    held = held.where(F.pmod("customer_id", F.lit(2)) == 1)
    assert held.where("label = 1").count() >= 100
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label").evaluate(held)
    assert auc >= 0.62


def test_churn_features_ignore_changes_after_the_cutoff(spark, sf_small):
    subs, plans = load_many(spark, sf_small, "subscriptions", "plans")
    before = subs.where(F.col("start_date") <= F.lit("2020-12-31").cast("date"))
    a = sorted(models.churn_features(subs, plans).collect())
    b = sorted(models.churn_features(before, plans).collect())
    assert a == b


def test_duration_model_beats_the_mean(spark, mid):
    deliveries, lines = load_many(spark, mid, "deliveries", "order_lines")
    pred = models.delivery_duration_model(deliveries, lines)
    feats = models.duration_features(deliveries, lines)
    assert pred.count() == feats.count() == pred.select("order_id").distinct().count()
    rows = pred.join(feats, "order_id").where(F.col("duration").isNotNull())
    mean = rows.where(F.pmod("order_id", F.lit(2)) == 0).agg(F.avg("duration")).first()[0]
    test = rows.where(F.pmod("order_id", F.lit(2)) == 1)
    mae, base = test.agg(
        F.avg(F.abs(F.col("predicted_minutes") - F.col("duration"))), F.avg(F.abs(F.lit(mean) - F.col("duration")))
    ).first()
    assert mae <= 0.6 * base
