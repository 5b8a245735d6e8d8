"""Hand-computed results on tiny tables built here (all rows are made up for the test).

These pin the meaning of each job independently of the DuckDB statements,
and exercise both settings of each optional argument.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from patronage.plans import delivery, loyalty, subscriptions
from patronage.plans.cleaning import clean_order_lines, staged_deliveries
from patronage.sources.tables import SCHEMAS

D = dt.date


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def shop(spark):
    menu = spark.createDataFrame([(1, "broth", 10), (2, "noodles", 15), (3, "smoked broth", 12)], SCHEMAS["menu"])
    purchases = spark.createDataFrame(
        [
            ("A", D(2021, 1, 1), 1), ("A", D(2021, 1, 1), 2), ("A", D(2021, 1, 1), 2), ("A", D(2021, 1, 7), 3),
            ("A", D(2021, 1, 10), 2), ("B", D(2021, 1, 2), 2), ("B", D(2021, 1, 2), 9), ("B", D(2021, 1, 5), 1),
            ("C", D(2021, 1, 3), 3), ("C", D(2021, 1, 3), 3), ("C", D(2021, 1, 4), None),
        ],
        SCHEMAS["purchases"],
    )
    members = spark.createDataFrame([("A", D(2021, 1, 7)), ("A", D(2021, 1, 7)), ("B", D(2021, 1, 5))], SCHEMAS["members"])
    return purchases, menu, members


def test_spend_counts_repeats_and_skips_unpriced(shop):
    purchases, menu, _ = shop
    assert _rows(loyalty.customer_spend(purchases, menu)) == [("A", 67), ("B", 25), ("C", 24)]


def test_visit_days_count_any_purchase(shop):
    purchases, _, _ = shop
    assert _rows(loyalty.visit_days(purchases)) == [("A", 3), ("B", 2), ("C", 2)]


def test_first_purchases_with_and_without_repeats(shop):
    purchases, menu, _ = shop
    day_a, day_b, day_c = D(2021, 1, 1), D(2021, 1, 2), D(2021, 1, 3)
    assert _rows(loyalty.first_purchases(purchases, menu)) == [
        ("A", day_a, "broth"), ("A", day_a, "noodles"), ("A", day_a, "noodles"),
        ("B", day_b, "noodles"), ("C", day_c, "smoked broth"), ("C", day_c, "smoked broth"),
    ]
    assert _rows(loyalty.first_purchases(purchases, menu, distinct=True)) == [
        ("A", day_a, "broth"), ("A", day_a, "noodles"), ("B", day_b, "noodles"), ("C", day_c, "smoked broth"),
    ]


def test_membership_boundaries(shop):
    purchases, menu, members = shop
    first = _rows(loyalty.first_purchase_as_member(purchases, menu, members))
    assert first == [("A", D(2021, 1, 7), "smoked broth"), ("B", D(2021, 1, 5), "broth")]
    last = _rows(loyalty.last_purchase_before_joining(purchases, menu, members))
    assert last == [
        ("A", D(2021, 1, 1), "broth"), ("A", D(2021, 1, 1), "noodles"), ("A", D(2021, 1, 1), "noodles"),
        ("B", D(2021, 1, 2), "noodles"),
    ]
    assert _rows(loyalty.spend_before_joining(purchases, menu, members)) == [("A", 3, 40), ("B", 1, 15)]


def test_points_double_for_the_bonus_product(shop):
    purchases, menu, _ = shop
    assert _rows(loyalty.loyalty_points(purchases, menu)) == [("A", 790), ("B", 250), ("C", 480)]


def test_member_flags_and_ranks(shop):
    purchases, menu, members = shop
    flags = [(r.customer_id, r.order_date, r.member) for r in loyalty.purchases_with_membership(purchases, menu, members).collect()]
    assert sorted(flags).count(("A", D(2021, 1, 1), "N")) == 3
    assert ("A", D(2021, 1, 7), "Y") in flags and ("B", D(2021, 1, 5), "Y") in flags
    assert all(m == "N" for c, _, m in flags if c == "C")
    ranks = {(r.customer_id, r.order_date, r.ranking) for r in loyalty.member_purchase_ranks(purchases, menu, members).collect()}
    assert ("A", D(2021, 1, 7), 1) in ranks and ("A", D(2021, 1, 10), 2) in ranks
    assert ("A", D(2021, 1, 1), None) in ranks and ("B", D(2021, 1, 5), 1) in ranks


def test_member_spend_per_visit_day_before_and_after_joining(shop):
    purchases, menu, members = shop
    rows = _rows(loyalty.member_spend_uplift(purchases, menu, members))
    assert rows == [("A", 1, 40.0, 2, 13.5), ("B", 1, 15.0, 1, 10.0)]


@pytest.fixture(scope="module")
def history(spark):
    plans = spark.createDataFrame(
        [(0, "trial", Decimal("0")), (1, "basic monthly", Decimal("9.90")), (2, "pro monthly", Decimal("19.90")),
         (3, "pro annual", Decimal("199")), (4, "churn", None)],
        SCHEMAS["plans"],
    )
    subs = spark.createDataFrame(
        [
            (1, 0, D(2020, 1, 1)), (1, 1, D(2020, 1, 8)), (1, 3, D(2020, 3, 1)),
            (2, 0, D(2020, 2, 1)), (2, 4, D(2020, 2, 8)),
            (3, 0, D(2020, 12, 25)), (3, 2, D(2020, 12, 31)),
            (4, 0, D(2021, 1, 3)), (4, 0, D(2021, 1, 3)), (4, 3, D(2021, 2, 2)),
            (5, 0, D(2020, 5, 1)), (5, 2, D(2020, 5, 8)), (5, 1, D(2020, 6, 1)),
            (6, 0, D(2020, 7, 1)), (6, 4, D(2020, 7, 8)),
            (7, 0, D(2020, 8, 1)),
        ],
        SCHEMAS["subscriptions"],
    )
    return subs, plans


def test_trial_starts_by_month_or_month_number(history):
    subs, plans = history
    by_month = _rows(subscriptions.plan_starts_by_month(subs, plans))
    assert by_month == [(D(2020, m, 1), 1) for m in (1, 2, 5, 7, 8, 12)] + [(D(2021, 1, 1), 1)]
    merged = _rows(subscriptions.plan_starts_by_month(subs, plans, merge_years=True))
    assert merged == [(1, 2), (2, 1), (5, 1), (7, 1), (8, 1), (12, 1)]


def test_churn_after_trial_rounds_or_truncates(history):
    subs, plans = history
    assert _rows(subscriptions.churn_after_trial(subs, plans)) == [(2, 29)]
    assert _rows(subscriptions.churn_after_trial(subs, plans, truncate=True)) == [(2, 28)]
    assert _rows(subscriptions.churn_rate(subs, plans)) == [(2, Decimal("28.6"))]


def test_plan_mix_with_and_without_the_cutoff_day(history):
    subs, plans = history
    on = [(r.plan_id, r.customers, r.pct) for r in subscriptions.plan_mix_as_of(subs, plans).collect()]
    assert on == [(0, 1, Decimal("14.3")), (1, 1, Decimal("14.3")), (2, 1, Decimal("14.3")), (3, 1, Decimal("14.3")),
                  (4, 2, Decimal("28.6"))]
    before = [(r.plan_id, r.customers) for r in subscriptions.plan_mix_as_of(subs, plans, include_day=False).collect()]
    assert before == [(0, 2), (1, 1), (3, 1), (4, 2)]


def test_upgrade_gaps_and_buckets(history):
    subs, plans = history
    assert _rows(subscriptions.days_to_upgrade(subs, plans)) == [(45,)]
    closed = [tuple(r) for r in subscriptions.days_to_upgrade_histogram(subs, plans).collect()]
    assert closed == [("0-30 days", 1), ("31-60 days", 1)]
    open_ = [tuple(r) for r in subscriptions.days_to_upgrade_histogram(subs, plans, right_closed=False).collect()]
    assert open_ == [("31-60 days", 1), ("61-90 days", 1)]


def test_switchers_adopters_and_next_plans(history):
    subs, plans = history
    assert _rows(subscriptions.plan_switchers(subs, plans)) == [(1,)]
    assert _rows(subscriptions.plan_adopters(subs, plans)) == [(1,)]
    nxt = _rows(subscriptions.next_plan_breakdown(subs, plans))
    assert nxt == [("basic monthly", 1, Decimal("14.3")), ("churn", 2, Decimal("28.6")),
                   ("pro annual", 1, Decimal("14.3")), ("pro monthly", 2, Decimal("28.6"))]


@pytest.fixture(scope="module")
def kitchen(spark):
    lines = spark.createDataFrame(
        [
            (10, 1, 1, "null", "", dt.datetime(2021, 1, 4, 18, 0)),
            (10, 1, 1, "2, 3", None, dt.datetime(2021, 1, 4, 18, 0)),
            (10, 1, 2, " ", "1,1", dt.datetime(2021, 1, 4, 18, 0)),
            (11, 1, 2, None, "null", dt.datetime(2021, 1, 5, 12, 30)),
            (12, 2, 1, "4", "5", dt.datetime(2021, 1, 6, 9, 0)),
        ],
        SCHEMAS["order_lines"],
    )
    deliveries = spark.createDataFrame(
        [
            (10, 100, "2021-01-04 18:10:59", "10km", "30 minutes", "null"),
            (10, 100, "2021-01-04 18:10:59", "10km", "30 minutes", "null"),
            (11, 100, "2021-01-05 12:45:00", "20 km", "40mins", " "),
            (12, 200, "null", "null", "null", "Customer Cancellation"),
        ],
        SCHEMAS["deliveries"],
    )
    return clean_order_lines(lines), staged_deliveries(deliveries)


def test_weekday_names_with_and_without_shift(kitchen):
    lines, _ = kitchen
    assert _rows(delivery.units_by_weekday(lines)) == [("Monday", 3), ("Tuesday", 1), ("Wednesday", 1)]
    assert _rows(delivery.units_by_weekday(lines, shift_days=2)) == [("Friday", 1), ("Thursday", 1), ("Wednesday", 3)]


def test_distance_weighted_by_lines_or_per_order(kitchen):
    lines, deliveries = kitchen
    weighted = {r[0]: float(r[1]) for r in delivery.distance_by_customer(lines, deliveries).collect()}
    per_order = {r[0]: float(r[1]) for r in delivery.distance_by_customer(lines, deliveries, per_order=True).collect()}
    assert weighted == {1: 12.5}
    assert per_order == {1: 15.0}


def test_delivered_units_and_customisation(kitchen):
    lines, deliveries = kitchen
    assert _rows(delivery.customisation_by_customer(lines, deliveries)) == [(1, 2, 2)]
    assert _rows(delivery.fully_customised_units(lines, deliveries)) == [(0,)]
    assert _rows(delivery.deliveries_per_courier(deliveries)) == [(100, 2), (200, 0)]
    assert _rows(delivery.largest_delivered_order(lines, deliveries)) == [(3,)]
    assert _rows(delivery.units_ordered(lines)) == [(5,)]
    assert _rows(delivery.orders_placed(lines)) == [(3,)]


def test_payments_follow_billing_periods(history):
    subs, plans = history
    pays = subscriptions.subscription_payments(subs, plans, until=D(2021, 12, 31))
    one = sorted((r.payment_date, r.amount) for r in pays.where("customer_id = 1").collect())
    assert one == [(D(2020, 1, 8), Decimal("9.90")), (D(2020, 2, 8), Decimal("9.90")),
                   (D(2020, 3, 1), Decimal("199.00")), (D(2021, 3, 1), Decimal("199.00"))]
    three = sorted(r.payment_date for r in pays.where("customer_id = 3").collect())
    assert three[:4] == [D(2020, 12, 31), D(2021, 1, 31), D(2021, 2, 28), D(2021, 3, 31)]
    assert len(three) == 13 and three[-1] == D(2021, 12, 31)
    assert pays.where("customer_id IN (2, 6, 7)").count() == 0
    months = {r.month: r for r in subscriptions.monthly_subscription_revenue(subs, plans, until=D(2021, 12, 31)).collect()}
    assert months[D(2021, 3, 1)].payments == 3
    # March 2021: customer 1's second annual charge, customer 3's pro monthly, customer 5's basic monthly.
    assert months[D(2021, 3, 1)].revenue == Decimal("228.80")


def test_courier_load_by_pickup_hour(kitchen):
    _, deliveries = kitchen
    assert _rows(delivery.courier_hourly_load(deliveries)) == [(100, 12, 1), (100, 18, 1)]


def test_payments_go_on_to_the_latest_change(spark):
    """Closed plans are billed to their end and open ones up to the newest row, whatever the year."""
    subs = spark.createDataFrame([(1, 1, D(2022, 1, 5)), (1, 4, D(2022, 4, 5)), (2, 1, D(2022, 3, 20)), (3, 4, D(2022, 5, 20))],
                                 "customer_id long, plan_id int, start_date date")
    plans = spark.createDataFrame([(1, "basic monthly", Decimal("9.90")), (4, "churn", None)], "plan_id int, plan_name string, price decimal(5,2)")
    paid = subscriptions.subscription_payments(subs, plans).orderBy("customer_id", "payment_date")
    assert [(r.customer_id, r.payment_date) for r in paid.collect()] == [
        (1, D(2022, 1, 5)), (1, D(2022, 2, 5)), (1, D(2022, 3, 5)), (2, D(2022, 3, 20)), (2, D(2022, 4, 20)), (2, D(2022, 5, 20))
    ]


def test_welcome_points_double_for_a_week_from_joining(spark, shop):
    purchases, menu, members = shop
    assert _rows(loyalty.welcome_points(purchases, menu, members)) == [("A", 940), ("B", 350)]
    edges = [("A", D(2021, 1, 13), 1), ("A", D(2021, 1, 14), 1), ("A", D(2021, 2, 1), 1), ("A", D(2022, 1, 3), 1)]
    edges = spark.createDataFrame(edges, SCHEMAS["purchases"])
    assert _rows(loyalty.welcome_points(edges, menu, members)) == [("A", 400)]
    assert _rows(loyalty.welcome_points(edges, menu, members, year=2021)) == [("A", 300)]


def test_favourites_keep_ties_and_the_top_product_its_buyers(shop):
    purchases, menu, _ = shop
    assert _rows(loyalty.favourite_products(purchases, menu)) == [
        ("A", 2, "noodles (3 times)"), ("B", 1, "broth (1 times)"), ("B", 2, "noodles (1 times)"), ("C", 3, "smoked broth (2 times)"),
    ]
    assert _rows(loyalty.top_product_buyers(purchases, menu)) == [("A", 2, "noodles", 3), ("B", 2, "noodles", 1)]


def test_waits_speeds_and_success_count_an_order_once(kitchen):
    lines, deliveries = kitchen
    assert _rows(delivery.pickup_wait_by_courier(lines, deliveries)) == [(100, 12)]
    assert _rows(delivery.prep_time_by_order_size(lines, deliveries)) == [(1, 15), (3, 10)]
    assert _rows(delivery.delivery_speeds(deliveries)) == [(100, 10, 10.0, 30, 0.5, 20.0), (100, 11, 20.0, 40, 0.67, 30.0)]
    assert _rows(delivery.delivery_duration_range(deliveries)) == [(10,)]
    assert _rows(delivery.courier_success_rate(deliveries)) == [(100, 2, 2, 100), (200, 1, 0, 0)]


def test_recipes_name_toppings_in_order_and_skip_unknown_ids(spark):
    names = spark.createDataFrame([(1, "feast"), (2, "garden")], SCHEMAS["dish_names"])
    recipes = spark.createDataFrame([(1, "3, 1, 9"), (2, "2")], SCHEMAS["dish_recipes"])
    toppings = spark.createDataFrame([(1, "bacon"), (2, "onion"), (3, "cheese")], SCHEMAS["toppings"])
    assert _rows(delivery.recipe_toppings(names, recipes, toppings)) == [(1, "feast", "cheese, bacon"), (2, "garden", "onion")]
