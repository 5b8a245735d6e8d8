"""Delivered orders, revenue shares, recipe changes and couriers on the road, worked out by hand on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from patronage.plans import orders
from patronage.plans.cleaning import clean_order_lines, staged_deliveries
from patronage.sources.tables import SCHEMAS

NOON = dt.datetime(2021, 5, 3, 12, 0, 30)


@pytest.fixture(scope="module")
def kitchen(spark):
    make = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    lines = make("order_lines", [
        (1, 10, 1, "5", "6, 6", NOON), (1, 10, 1, "null", "5", NOON), (1, 9, 2, None, "7", NOON - dt.timedelta(minutes=1)),
        (2, 20, 3, "5,6", None, NOON), (3, 30, 1, None, None, NOON), (4, 40, 2, None, None, NOON), (5, 50, None, None, None, NOON),
    ])
    deliveries = make("deliveries", [
        (1, 100, "2021-05-03 12:10:00", "10 km", "7 mins", None), (1, 100, "2021-05-03 12:10:00", "10 km", "7 mins", None),
        (2, 100, "2021-05-03 12:12:00", "n/a", "0", "null"), (3, 100, "null", None, None, "rain"), (5, 200, None, "3km", None, " "),
    ])
    names = make("dish_names", [(1, "Soup"), (2, "Soup"), (3, "Stew"), (4, "Pie")])
    prices = make("dish_prices", [(1, Decimal("10.50")), (2, Decimal("8.00"))])
    return lines, deliveries, names, prices


def test_delivered_orders(spark, kitchen, tmp_path):
    lines, deliveries, _, prices = kitchen
    for _ in range(2):  # a rerun replaces the table
        found = orders.build_delivered_orders(lines, deliveries, prices, str(tmp_path))
    pickup = dt.datetime(2021, 5, 3, 12, 10)
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 9, 100, NOON - dt.timedelta(minutes=1), pickup, 11, 10.0, 7, 85.71, 3, 3, Decimal("29.00")),
        (2, 20, 100, NOON, pickup + dt.timedelta(minutes=2), 12, None, 0, None, 1, 0, Decimal("0.00")),
        (5, 50, 200, NOON, None, None, 3.0, None, None, 1, 0, Decimal("0.00")),
    ]


def test_revenue_shares(kitchen):
    lines, deliveries, names, prices = kitchen
    found = orders.dish_revenue_share(lines, staged_deliveries(deliveries), names, prices)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("Soup", 3, Decimal("75.0"), Decimal("29.00"), Decimal("100.0")), ("Stew", 1, Decimal("25.0"), Decimal("0.00"), Decimal("0.0")),
    ]
    free = orders.dish_revenue_share(lines, staged_deliveries(deliveries), names, prices.limit(0)).collect()
    assert {(r.dish_name, r.revenue_pct) for r in free} == {("Soup", None), ("Stew", None)}


def test_recipe_changes(spark, kitchen):
    lines, _, names, _ = kitchen
    recipes = spark.createDataFrame([(1, "5, 8,5"), (2, "5"), (4, "5,99")], SCHEMAS["dish_recipes"])
    toppings = spark.createDataFrame([(5, "Leek"), (6, "Egg"), (7, "Salt"), (8, "Oil")], SCHEMAS["toppings"])
    found = orders.recipe_change_report(clean_order_lines(lines), names, recipes, toppings)
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "Soup", 5, "Leek", True, 3, 1, Decimal("33.3")), (1, "Soup", 6, "Egg", False, 3, 1, Decimal("33.3")),
        (1, "Soup", 8, "Oil", True, 3, 0, Decimal("0.0")), (2, "Soup", 5, "Leek", True, 2, 0, Decimal("0.0")),
        (2, "Soup", 7, "Salt", False, 2, 1, Decimal("50.0")), (4, "Pie", 5, "Leek", True, 0, 0, None),
    ]


def test_couriers_out(spark):
    """Courier 1 has two overlapping orders until 13:10, courier 2 leaves the moment that one of them ends."""
    rows = [(1, 1, "12:30:00", "40"), (2, 1, "12:40:00", "10"), (3, 2, "12:50:00", "10"), (4, 3, "12:00:00", "0"), (5, 3, None, "9")]
    deliveries = spark.createDataFrame(
        [(o, c, t and f"2021-05-03 {t}", None, d, None) for o, c, t, d in rows], SCHEMAS["deliveries"]
    )
    found = orders.couriers_out_by_hour(staged_deliveries(deliveries)).collect()
    hour = dt.datetime(2021, 5, 3, 12)
    assert sorted(tuple(r) for r in found) == [(hour, 2, 2, 2400), (hour + dt.timedelta(hours=1), 1, 1, 600)]
