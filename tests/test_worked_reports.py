"""Reports and published tables worked out by hand on tiny tables (all rows are made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from patronage.plans import delivery, loyalty, reports, subscriptions
from patronage.plans.cleaning import staged_deliveries
from patronage.sources.tables import SCHEMAS
from test_golden import history, kitchen, shop  # fixtures

D, T = dt.date, dt.datetime


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def dishes(spark):
    """Names, recipes and toppings; topping 4 has no name."""
    names = spark.createDataFrame([(1, "feast"), (2, "garden")], SCHEMAS["dish_names"])
    recipes = spark.createDataFrame([(1, "2, 3, 1"), (2, "2")], SCHEMAS["dish_recipes"])
    toppings = spark.createDataFrame([(1, "bacon"), (2, "onion"), (3, "cheese"), (5, "olives")], SCHEMAS["toppings"])
    return names, recipes, toppings


def test_lines_are_described_with_known_toppings_in_list_order(kitchen, dishes):
    names, _, toppings = dishes
    found = delivery.order_line_descriptions(kitchen[0], names, toppings)
    assert _rows(found.select("order_id", "customer_id", "description")) == sorted([
        (10, 1, "feast"), (10, 1, "feast - Exclude onion, cheese"), (10, 1, "garden - Extra bacon, bacon"),
        (11, 1, "garden"), (12, 2, "feast - Extra olives"),
    ], key=str)


def test_toppings_used_in_delivered_units_only(kitchen, dishes):
    names, recipes, toppings = dishes
    assert _rows(delivery.topping_usage_delivered(*kitchen, recipes, toppings)) == [(1, "bacon", 4), (2, "onion", 3), (3, "cheese", 1)]


def test_most_excluded_toppings_keep_ties(kitchen, dishes):
    assert {row.topping_name for row in delivery.top_exclusions(kitchen[0], dishes[2]).collect()} == {"onion", "cheese"}


def test_dishes_by_demand_customer_and_pair(kitchen, dishes):
    lines, deliveries = kitchen
    half = Decimal("50.0")
    assert _rows(delivery.dish_demand_report(lines, deliveries, dishes[0])) == [("feast", 3, 2, 1, half), ("garden", 2, 2, 1, half)]
    assert _rows(delivery.customer_dish_counts(lines, dishes[0])) == [(1, "feast", 2), (1, "garden", 2), (2, "feast", 1)]
    assert _rows(delivery.dish_pair_cooccurrence(lines, dishes[0])) == [(1, 2, 1)]


def test_orders_of_a_customer(kitchen):
    assert _rows(delivery.customer_order_summary(*kitchen)) == [
        (1, 2, 4, 2, T(2021, 1, 4, 18), T(2021, 1, 5, 12, 30)), (2, 1, 1, 0, T(2021, 1, 6, 9), T(2021, 1, 6, 9)),
    ]


def test_couriers_show_even_if_unregistered_or_never_assigned(spark, kitchen):
    lines, deliveries = kitchen
    couriers = spark.createDataFrame([(100, D(2021, 1, 1)), (300, D(2021, 2, 1))], SCHEMAS["couriers"])
    assert _rows(delivery.courier_scorecard(deliveries, lines, couriers)) == [
        (100, D(2021, 1, 1), 2, 2, 100, 12, 25.0, 30.0), (200, None, 1, 0, 0, None, None, None),
        (300, D(2021, 2, 1), 0, 0, 0, None, None, None),
    ]


def test_a_mean_speed_halfway_between_two_hundredths_goes_up(spark, kitchen):
    """1.00 and 1.01 km an hour make 1.005, which no binary number states exactly."""
    sent = [(k, 100, "2021-01-04 18:10:00", distance, "60", None) for k, distance in ((10, "1.00km"), (11, "1.01km"))]
    couriers = spark.createDataFrame([], SCHEMAS["couriers"])
    found = delivery.courier_scorecard(staged_deliveries(spark.createDataFrame(sent, SCHEMAS["deliveries"])), kitchen[0], couriers)
    assert [(row.avg_speed, row.total_distance) for row in found.collect()] == [(1.01, 2.01)]


def test_delivery_headline(kitchen):
    assert _rows(reports.delivery_report(*kitchen)) == [(5, 3, 2, 1, 3, 0, 10)]


def test_joining_lag_and_visit_gaps(spark, shop):
    purchases, _, members = shop
    assert _rows(loyalty.member_join_lag(purchases, members)) == [
        ("A", D(2021, 1, 1), D(2021, 1, 7), 6), ("B", D(2021, 1, 2), D(2021, 1, 5), 3),
    ]
    once = spark.createDataFrame([("D", D(2021, 1, 1), 1)] * 2, SCHEMAS["purchases"])
    assert _rows(loyalty.visit_gap_stats(purchases.union(once))) == [("A", 3, 4.5, 6), ("B", 2, 3.0, 3), ("C", 2, 1.0, 1), ("D", 1, None, None)]


def test_cohorts_count_calendar_months(spark):
    days = [("A", D(2021, 1, 5)), ("A", D(2021, 1, 20)), ("A", D(2022, 1, 1)), ("B", D(2021, 1, 31)), ("B", D(2021, 2, 1)),
            ("C", D(2021, 12, 31)), ("C", D(2022, 1, 1))]
    purchases = spark.createDataFrame([(*row, 1) for row in days], SCHEMAS["purchases"])
    january, december = D(2021, 1, 1), D(2021, 12, 1)
    assert sorted(map(tuple, loyalty.purchase_retention_cohorts(purchases).collect())) == [
        (january, 0, 2, 2, 1.0), (january, 1, 2, 1, 0.5), (january, 12, 2, 1, 0.5), (december, 0, 1, 1, 1.0), (december, 1, 1, 1, 1.0),
    ]


def test_published_loyalty_tables_are_replaced_by_a_rerun(spark, shop, tmp_path):
    for _ in range(2):
        reports.build_loyalty_report(*shop, str(tmp_path))
        reports.write_member_purchase_table(*shop, str(tmp_path))
    assert _rows(spark.read.parquet(f"{tmp_path}/loyalty_report")) == [
        ("A", 67, 3, 790, "Y", D(2021, 1, 7), 3, 40), ("B", 25, 2, 250, "Y", D(2021, 1, 5), 1, 15), ("C", 24, 2, 480, "N", None, None, None),
    ]
    table = spark.read.parquet(f"{tmp_path}/member_purchases").select("customer_id", "order_date", "product_name", "price", "member", "ranking")
    early, third = D(2021, 1, 1), D(2021, 1, 3)
    assert _rows(table) == sorted([
        ("A", early, "broth", 10, "N", None), ("A", early, "noodles", 15, "N", None), ("A", early, "noodles", 15, "N", None),
        ("A", D(2021, 1, 7), "smoked broth", 12, "Y", 1), ("A", D(2021, 1, 10), "noodles", 15, "Y", 2),
        ("B", D(2021, 1, 2), "noodles", 15, "N", None), ("B", D(2021, 1, 5), "broth", 10, "Y", 1),
        ("C", third, "smoked broth", 12, "N", None), ("C", third, "smoked broth", 12, "N", None),
    ], key=str)


def test_plan_starts_tenures_and_trial_outcomes(history):
    assert _rows(subscriptions.plan_starts_since(*history)) == [(0, "trial", 1), (3, "pro annual", 1)]
    assert _rows(subscriptions.plan_tenure_stats(*history)) == [
        (0, "trial", 6, pytest.approx(64 / 6), 30), (1, "basic monthly", 1, 53.0, 53), (2, "pro monthly", 1, 24.0, 24),
    ]
    paid, churned, still = (1, 1, 0, 0), (1, 0, 1, 0), (1, 0, 0, 1)
    assert _rows(subscriptions.trial_cohort_outcomes(*history)) == sorted([
        (D(2020, 1, 1), *paid), (D(2020, 2, 1), *churned), (D(2020, 5, 1), *paid), (D(2020, 7, 1), *churned), (D(2020, 8, 1), *still),
        (D(2020, 12, 1), *paid), (D(2021, 1, 1), *paid),
    ], key=str)


def test_every_return_after_churn_counts(spark, history):
    subs, plans = history
    more = [(2, 1, D(2020, 3, 1)), (2, 4, D(2020, 4, 1)), (2, 1, D(2020, 5, 1)), (6, 3, D(2020, 8, 1))]
    subs = subs.union(spark.createDataFrame(more, SCHEMAS["subscriptions"]))
    assert _rows(subscriptions.reactivation_after_churn(subs, plans)) == [("basic monthly", 1, 2), ("pro annual", 1, 1)]


def test_plan_mix_at_month_ends(history):
    found = subscriptions.monthly_plan_mix(*history, first=D(2020, 1, 31), last=D(2020, 3, 31))
    one = (1, Decimal("14.3"))
    assert sorted(map(tuple, found.collect())) == [
        (D(2020, 1, 31), 1, "basic monthly", *one), (D(2020, 2, 29), 1, "basic monthly", *one), (D(2020, 2, 29), 4, "churn", *one),
        (D(2020, 3, 31), 3, "pro annual", *one), (D(2020, 3, 31), 4, "churn", *one),
    ]


def test_published_subscription_tables(spark, history, tmp_path):
    reports.build_subscription_report(*history, str(tmp_path))
    one, two = Decimal("14.3"), Decimal("28.6")
    assert _rows(spark.read.parquet(f"{tmp_path}/subscription_report")) == [
        (0, "trial", 7, 1, 1, one), (1, "basic monthly", 2, 0, 1, one), (2, "pro monthly", 2, 0, 1, one), (3, "pro annual", 2, 1, 1, one),
        (4, "churn", 2, 0, 2, two),
    ]
    reports.write_plan_intervals(*history, str(tmp_path))
    intervals = spark.read.parquet(f"{tmp_path}/plan_intervals").where("customer_id IN (4, 7)")
    assert _rows(intervals) == [
        (4, 0, "trial", D(2021, 1, 3), D(2021, 2, 2), 3), (4, 3, "pro annual", D(2021, 2, 2), None, None),
        (7, 0, "trial", D(2020, 8, 1), None, None),
    ]
