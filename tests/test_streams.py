"""Streams and upserts: exactly-once batches, restarts, and agreement with the batch jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from patronage.plans import loyalty
from patronage.sources.tables import SCHEMAS, load
from patronage.streaming import batches, jobs

def _changes(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["subscriptions"])


def test_an_interrupted_batch_is_overwritten_and_counts_once(spark, tmp_path):
    """A batch that was written, but not yet marked as done, is written again after a restart."""
    source, out = tmp_path / "in", str(tmp_path / "out")
    prices = spark.createDataFrame([(1, "broth", 10)], SCHEMAS["menu"])
    bought = spark.createDataFrame([("A", None, 1), ("A", None, 1), ("B", None, 1)], SCHEMAS["purchases"])
    bought.write.parquet(str(source / "purchases.parquet"))
    batches.write_batch(spark.createDataFrame([("A", 999)], "customer_id string, total_spent bigint"), f"{out}/spend/rows", 0)
    for _ in range(2):
        found = jobs.stream_customer_spend(spark, str(source), prices, out)
        assert sorted(tuple(r) for r in found.collect()) == [("A", 20), ("B", 10)]


def test_nothing_has_arrived_yet(spark, tmp_path):
    (tmp_path / "subscriptions.parquet").mkdir()
    plans = spark.createDataFrame([(0, "trial", None)], SCHEMAS["plans"])
    out = str(tmp_path / "out")
    assert jobs.upsert_current_plans(spark, str(tmp_path), plans, out).collect() == []
    day = dt.date(2021, 3, 1)
    for rows in ([(1, 0, day), (2, 0, day)], [(1, 4, day), (2, 3, day - dt.timedelta(days=1))]):
        _changes(spark, rows).write.mode("append").parquet(str(tmp_path / "subscriptions.parquet"))
        found = jobs.upsert_current_plans(spark, str(tmp_path), plans, out)
    assert sorted((r.customer_id, r.plan_id, r.plan_since) for r in found.collect()) == [(1, 4, day), (2, 0, day)]


def test_an_order_is_right_whichever_side_comes_first(spark, tmp_path):
    """Made-up orders: 1 has its delivery first, 2 its lines, 3 is cancelled, 4 has no delivery, 5 no lines."""
    noon = dt.datetime(2021, 5, 1, 12)
    lines = lambda rows: spark.createDataFrame([(o, c, 7, None, None, t) for o, c, t in rows], SCHEMAS["order_lines"])
    sent = lambda rows: spark.createDataFrame([(o, c, None, None, None, x) for o, c, x in rows], SCHEMAS["deliveries"])
    steps = [
        (lines([(2, 20, noon)]), sent([(1, 100, "null"), (5, 100, None)])),
        (lines([(1, 11, noon), (1, 10, noon), (3, 30, noon)]), sent([(1, 100, "null"), (2, 200, " ")])),
        (lines([(2, 20, noon), (4, 40, noon), (1, 10, noon - dt.timedelta(hours=1))]), sent([(3, 300, "no courier")])),
    ]
    seen = []
    for some_lines, some_deliveries in steps:
        some_lines.write.mode("append").parquet(str(tmp_path / "order_lines.parquet"))
        some_deliveries.write.mode("append").parquet(str(tmp_path / "deliveries.parquet"))
        found = jobs.run_orders_stream_status(spark, str(tmp_path), str(tmp_path / "state"), 1)
        seen.append(sorted((tuple(r) for r in found.collect()), key=str))
    assert seen[0] == [(2, 20, noon, 1, None, "unassigned")]
    assert seen[1] == [(1, 10, noon, 2, 100, "delivered"), (2, 20, noon, 1, 200, "delivered"), (3, 30, noon, 1, None, "unassigned")]
    assert seen[2] == [
        (1, 10, noon - dt.timedelta(hours=1), 3, 100, "delivered"), (2, 20, noon, 2, 200, "delivered"),
        (3, 30, noon, 1, 300, "cancelled"), (4, 40, noon, 1, None, "unassigned"),
    ]


@pytest.fixture(scope="module")
def arriving(spark, odd):
    """The odd tables rewritten as folders of several files, so streams see several micro-batches."""
    root = tempfile.mkdtemp(prefix="arriving-")
    for name in ("purchases", "order_lines", "deliveries", "subscriptions"):
        load(spark, odd, name).repartition(4).write.parquet(os.path.join(root, f"{name}.parquet"))
    for name in ("menu", "members", "couriers", "dish_names", "dish_recipes", "dish_prices", "toppings", "plans"):
        load(spark, odd, name).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_spend_stream_survives_a_restart(spark, arriving):
    out = tempfile.mkdtemp(prefix="spend-")
    menu = load(spark, arriving, "menu")
    first = jobs.stream_customer_spend(spark, arriving, menu, out, max_files_per_trigger=1)
    exact = loyalty.customer_spend(load(spark, arriving, "purchases"), menu)
    assert sorted(first.collect()) == sorted(exact.collect())
    again = jobs.stream_customer_spend(spark, arriving, menu, out, max_files_per_trigger=1)
    assert sorted(again.collect()) == sorted(exact.collect())


def test_streams_in_several_batches_end_where_the_batch_jobs_do(spark, arriving):
    def fresh():
        return tempfile.mkdtemp(prefix="stream-")

    assert_same(jobs.stream_hourly_units(spark, arriving, fresh(), 1), arriving, jobs.ORDER_LINES_STREAM_HOURLY_UNITS_SQL)
    assert_same(jobs.stream_courier_success(spark, arriving, fresh(), 1), arriving,
                jobs.DELIVERIES_STREAM_COURIER_SUCCESS_SQL)
    plans = load(spark, arriving, "plans")
    current, churns = jobs.stream_current_plan(spark, arriving, plans, fresh(), 1)
    assert_same(current, arriving, jobs.SUBSCRIPTIONS_STREAM_CURRENT_PLAN_SQL)
    churn_ids = [r.plan_id for r in plans.where(F.col("plan_name") == "churn").collect()]
    expected = load(spark, arriving, "subscriptions").where(F.col("plan_id").isin(churn_ids)).distinct().count()
    assert churns.count() == expected
    assert_same(jobs.upsert_current_plans(spark, arriving, plans, fresh(), 1), arriving, jobs.CURRENT_PLAN_UPSERT_SQL)
    assert_same(jobs.upsert_staged_deliveries(spark, arriving, fresh(), 1), arriving, jobs.DELIVERIES_UPSERT_SQL)


def test_hourly_units_count_lines_however_late_they_arrive(spark, odd):
    """Lines arrive in order-time order, a file per week; late lines within 20 days all count."""
    root = tempfile.mkdtemp(prefix="weekly-")
    lines = load(spark, odd, "order_lines").withColumn("week", F.date_trunc("week", "order_time"))
    lines.repartition("week").sortWithinPartitions("order_time").drop("week").write.parquet(
        os.path.join(root, "order_lines.parquet")
    )
    for name in ("purchases", "menu", "members", "deliveries", "couriers", "dish_names", "dish_recipes", "dish_prices", "toppings",
                 "subscriptions", "plans"):
        load(spark, odd, name).write.parquet(os.path.join(root, f"{name}.parquet"))
    out = tempfile.mkdtemp(prefix="hourly-")
    got = jobs.stream_hourly_units(spark, root, out, max_files_per_trigger=1)
    assert_same(got, root, jobs.ORDER_LINES_STREAM_HOURLY_UNITS_SQL)


@pytest.mark.parametrize("name, expected", [
    ("purchases_stream_spend", jobs.PURCHASES_STREAM_SPEND_SQL),
    ("order_lines_stream_hourly_units", jobs.ORDER_LINES_STREAM_HOURLY_UNITS_SQL),
    ("deliveries_stream_courier_success", jobs.DELIVERIES_STREAM_COURIER_SUCCESS_SQL),
    ("subscriptions_stream_current_plan", jobs.SUBSCRIPTIONS_STREAM_CURRENT_PLAN_SQL),
    ("current_plan_upsert", jobs.CURRENT_PLAN_UPSERT_SQL),
    ("deliveries_upsert", jobs.DELIVERIES_UPSERT_SQL),
    ("orders_stream_status", jobs.ORDERS_STREAM_STATUS_SQL),
])
def test_a_job_stopped_between_batches_goes_on_with_its_state(spark, arriving, monkeypatch, name, expected):
    state, run = tempfile.mkdtemp(prefix="state-"), getattr(jobs, f"run_{name}")
    written, write = [], batches.write_batch

    def stop_at_the_third(rows, folder, batch_id):
        if batch_id == 2:
            raise RuntimeError("stopped for the test")
        written.append(batch_id)
        write(rows, folder, batch_id)

    monkeypatch.setattr(batches, "write_batch", stop_at_the_third)
    with pytest.raises(Exception, match="stopped for the test"):
        run(spark, arriving, state, 1)
    assert written == [0, 1]

    def go_on(rows, folder, batch_id):
        written.append(batch_id)
        write(rows, folder, batch_id)

    monkeypatch.setattr(batches, "write_batch", go_on)
    assert_same(run(spark, arriving, state, 1), arriving, expected)
    assert written[:-1] == list(range(len(written) - 1)) and written[-1] == -1
