"""Survival and revenue changes, worked out by hand on made-up histories."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from patronage.plans import retention
from patronage.sources.tables import SCHEMAS, load

START = dt.date(2021, 1, 10)
PLANS = [(0, "trial", 0), (1, "basic monthly", "7.50"), (2, "pro monthly", "15.00"), (3, "pro annual", "150.10"), (4, "churn", None)]


def tables(spark, rows):
    changes = spark.createDataFrame([(c, p, START + dt.timedelta(days=d)) for c, p, d in rows], SCHEMAS["subscriptions"])
    return changes, spark.createDataFrame([(k, n, None if x is None else Decimal(x)) for k, n, x in PLANS], SCHEMAS["plans"])


def test_survival_counts_those_who_have_not_left(spark):
    rows = [
        (1, 0, 0), (1, 1, 7), (1, 4, 17), (1, 4, 17), (1, 2, 30), (1, 4, 40),  # left after 10 days; later returns don't matter
        (2, 1, 0), (2, 2, 5), (2, 4, 20), (3, 1, 50), (4, 4, 0), (4, 1, 1),  # left after 20; here for 10 and 59 days
        (5, 1, 60), (5, 4, 60),  # churn on the day itself comes after the plan in order
        (6, 2, 0), (6, 4, 30), (7, 0, 0), (7, 4, 7),  # the only one on pro monthly leaves; a trial alone is no paid plan
    ]
    found = sorted(tuple(r) for r in retention.subscriber_survival(*tables(spark, rows)).collect())
    assert [r[:5] for r in found] == [
        (1, "basic monthly", 0, 5, 1), (1, "basic monthly", 10, 4, 1), (1, "basic monthly", 20, 2, 1), (2, "pro monthly", 30, 1, 1),
    ]
    assert [r[5] for r in found] == pytest.approx([0.8, 0.6, 0.3, 0.0])


def test_revenue_changes_by_cause(spark):
    rows = [
        (1, 0, 0), (1, 1, 7), (1, 2, 40), (1, 1, 80), (1, 4, 110), (1, 3, 200),  # started, up, down, lost, returned
        (2, 1, 0), (2, 4, 5), (2, 2, 60),  # the plan of a few days in January never counts, so March is a start
        (3, 9, 0),  # an unknown plan is worth nothing
    ]
    found = {r.month.month: tuple(map(float, tuple(r)[1:])) for r in retention.recurring_revenue_changes(*tables(spark, rows)).collect()}
    assert found == {
        1: (7.5, 0, 0, 0, 0, 7.5), 2: (0, 0, 7.5, 0, 0, 15), 3: (15, 0, 0, -7.5, 0, 22.5), 4: (0, 0, 0, 0, -7.5, 15),
        5: (0, 0, 0, 0, 0, 15), 6: (0, 0, 0, 0, 0, 15), 7: (0, 12.51, 0, 0, 0, 27.51),
    }


def test_closing_is_the_last_closing_and_all_changes(spark, odd):
    rows = sorted(retention.recurring_revenue_changes(load(spark, odd, "subscriptions"), load(spark, odd, "plans")).collect())
    closing = Decimal(0)
    for row in rows:
        assert row.closing == closing + sum(tuple(row)[1:6])
        closing = row.closing
