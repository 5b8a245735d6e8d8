"""Every job that has a DuckDB statement of its result must match it exactly.

Each job module pairs ``run_<name>`` (read the tables under a folder, run the
job) with ``<NAME>_SQL`` (the same result stated in DuckDB SQL over views named
like the tables).  Both the small tables and the odd tables (nulls, repeated
rows, repeated keys) are checked: same columns, same types, same rows.
"""

from __future__ import annotations

import pytest

from oracle import assert_same
from patronage.plans import audits, cleaning, delivery, loyalty, offers, orders, reports, retention, subscriptions
from patronage.streaming import jobs as streams
from patronage.streaming import trading

MODULES = [loyalty, offers, cleaning, delivery, orders, subscriptions, retention, reports, audits, streams, trading]


def _pairs():
    out = []
    for module in MODULES:
        for attr in sorted(dir(module)):
            if not attr.endswith("_SQL"):
                continue
            name = attr[: -len("_SQL")].lower()
            run = getattr(module, f"run_{name}", None)
            if run is not None:
                out.append(pytest.param(run, getattr(module, attr), id=f"{module.__name__.rsplit('.', 1)[-1]}.{name}"))
    return out


PAIRS = _pairs()


def test_every_runner_is_paired():
    assert len(PAIRS) >= 70


@pytest.mark.parametrize("run, sql", PAIRS)
def test_small_tables(spark, sf_small, run, sql):
    assert_same(run(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("run, sql", PAIRS)
def test_odd_tables(spark, odd, run, sql):
    assert_same(run(spark, odd), odd, sql)


ORDERED = [
    pytest.param(delivery.run_delivery_speeds, delivery.DELIVERY_SPEEDS_SQL, id="delivery_speeds"),
    pytest.param(subscriptions.run_plan_starts_since, subscriptions.PLAN_STARTS_SINCE_SQL, id="plan_starts_since"),
    pytest.param(subscriptions.run_plan_mix_as_of, subscriptions.PLAN_MIX_AS_OF_SQL, id="plan_mix_as_of"),
    pytest.param(
        subscriptions.run_days_to_upgrade_histogram, subscriptions.DAYS_TO_UPGRADE_HISTOGRAM_SQL, id="upgrade_histogram"
    ),
    pytest.param(reports.run_subscription_report_build, reports.SUBSCRIPTION_REPORT_BUILD_SQL, id="subscription_report"),
]


@pytest.mark.parametrize("run, sql", ORDERED)
def test_sorted_results_keep_their_order(spark, sf_small, odd, run, sql):
    for root in (sf_small, odd):
        assert_same(run(spark, root), root, sql, check_order=True)


CLOCK_JOBS = [p for p in PAIRS if any(word in p.id for word in (
    "hour", "weekday", "pickup_wait", "prep_time", "speeds", "signups", "starts_by_month", "order_summary",
    "staging", "type_deliveries", "welcome", "ledger", "delivered_orders", "stream_status", "daily_trading",
))]


@pytest.mark.parametrize("run, sql", CLOCK_JOBS)
def test_results_do_not_depend_on_the_session_time_zone(spark, odd, run, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(run(spark, odd), odd, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
