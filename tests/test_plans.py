"""Physical plans: no Cartesian products, no row-at-a-time Python, no unpartitioned windows, pushed filters."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from patronage.plans import delivery, subscriptions
from test_oracles import PAIRS

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _unpartitioned_windows(plan: str) -> int:
    """Windows fed by a single-partition exchange: an empty partition list pulls every row into one task."""
    lines = plan.splitlines()
    return sum(
        1 for i, line in enumerate(lines)
        if "Window [" in line and any("Exchange SinglePartition" in below for below in lines[i + 1:i + 3])
    )


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("run, sql", PAIRS)
def test_plans_stay_in_the_jvm_and_partitioned(spark, sf_small, run, sql):
    plan = _plan(run(spark, sf_small))
    for operator in FORBIDDEN:
        assert operator not in plan
    assert _unpartitioned_windows(plan) == 0


def test_the_window_check_sees_an_unpartitioned_window(spark):
    rows = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert _unpartitioned_windows(_plan(rows)) == 1


def test_year_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(subscriptions.run_plan_adopters(spark, sf_small))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("start_date" in p for p in pushed)


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(subscriptions.run_subscriber_count(spark, sf_small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(s == "customer_id:bigint" for s in schemas)


def _hash_exchanges(plan: str) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan.split("Initial Plan")[0])


def test_deliveries_are_shuffled_once_with_the_columns_needed(spark, sf_small):
    plan = _plan(delivery.run_prep_time_by_order_size(spark, sf_small))
    assert sum("courier_id" in keys or "distance" in keys for keys in _hash_exchanges(plan)) == 0
    read = [set(re.findall(r"(\w+):", schema)) for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan)]
    assert not any({"distance", "duration"} & columns for columns in read)


def test_describing_order_lines_shuffles_none_of_them(spark, sf_small):
    plan = _plan(delivery.run_order_line_descriptions(spark, sf_small))
    assert not any("exclusions" in keys or "extras" in keys or "order_id" in keys for keys in _hash_exchanges(plan))


@pytest.mark.parametrize("run", [delivery.run_top_extras, delivery.run_top_exclusions, delivery.run_topping_usage_delivered])
def test_toppings_are_counted_by_id_not_by_list(spark, sf_small, run):
    assert not any("extras" in keys or "exclusions" in keys for keys in _hash_exchanges(_plan(run(spark, sf_small))))
