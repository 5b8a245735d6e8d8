"""Forecasts against plain rules on held-out months, and on tables without history."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from patronage.plans import forecasts
from patronage.sources.tables import SCHEMAS, load_many


@pytest.fixture(scope="module")
def mid():
    return os.path.join(data_root(), "sf0.01")


def test_demand_is_forecast_about_as_well_as_by_hourly_means(spark, mid):
    (lines,) = load_many(spark, mid, "order_lines")
    month = dt.datetime(2022, 12, 1)
    found = {r.hour_start: r.predicted_units for r in forecasts.hourly_demand_forecast(lines).collect()}
    assert sorted(found) == [month + dt.timedelta(hours=k) for k in range(744)] and min(found.values()) >= 0
    rows = [r.order_time for r in lines.select("order_time").collect()]
    days = (month.date() - min(rows).date()).days
    real, means = dict.fromkeys(found, 0), [0.0] * 24
    for at in rows:
        if at >= month:
            real[at.replace(minute=0, second=0)] += 1
        else:
            means[at.hour] += 1 / days
    error = sum(abs(found[h] - real[h]) for h in real)
    assert error <= 1.1 * sum(abs(means[h.hour] - real[h]) for h in real)


def test_lines_of_the_month_itself_change_nothing(spark, mid):
    (lines,) = load_many(spark, mid, "order_lines")
    known = lines.where(F.col("order_time") < F.lit("2022-12-01").cast("timestamp_ntz"))
    assert forecasts.hourly_demand_forecast(known).count() == 744
    gap = forecasts.hourly_demand_forecast(known).alias("a").join(forecasts.hourly_demand_forecast(lines).alias("b"), "hour_start")
    assert gap.agg(F.max(F.abs(F.col("a.predicted_units") - F.col("b.predicted_units")))).first()[0] < 1e-6


def test_spend_is_forecast_better_than_by_the_last_half_year(spark, mid):
    purchases, menu = load_many(spark, mid, "purchases", "menu")
    found = {r.customer_id: r.predicted_spend for r in forecasts.customer_spend_forecast(purchases, menu).collect()}
    spent, real = dict.fromkeys(found, 0), dict.fromkeys(found, 0)
    for customer, day, price in purchases.join(menu, "product_id").select("customer_id", "order_date", "price").collect():
        if customer in found and day > dt.date(2021, 12, 31):
            (spent if day <= dt.date(2022, 6, 30) else real)[customer] += price
    assert len(found) >= 1000 and min(found.values()) >= 0
    error = sum(abs(found[c] - real[c]) for c in found)
    assert error <= 0.9 * sum(abs(spent[c] - real[c]) for c in found)


def test_tables_without_history(spark):
    empty = spark.createDataFrame([], SCHEMAS["order_lines"])
    assert forecasts.hourly_demand_forecast(empty).agg(F.count("*"), F.max("predicted_units")).first() == (744, 0.0)
    menu = spark.createDataFrame([(1, "broth", 10)], SCHEMAS["menu"])
    bought = spark.createDataFrame([("A", dt.date(2022, 6, 1), 1), ("A", dt.date(2022, 7, 1), 1)], SCHEMAS["purchases"])
    assert [tuple(r) for r in forecasts.customer_spend_forecast(bought, menu).collect()] == [("A", 10.0)]
    assert forecasts.customer_spend_forecast(bought.limit(0), menu).count() == 0
