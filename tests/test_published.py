"""Tables that load, staging and audit jobs publish beside their result; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile

from patronage.plans import reports
from patronage.sources.tables import SCHEMAS

DAY = dt.date(2021, 1, 1)
EVENING = dt.datetime(2021, 1, 4, 18, 0)


def _published(spark, folder, name):
    return sorted((tuple(r) for r in spark.read.parquet(f"{folder}/{name}").collect()), key=str)


def test_loads_keep_rejected_purchases_and_each_member_once(spark):
    out = tempfile.mkdtemp(prefix="load-")
    menu = spark.createDataFrame([(1, "broth", 10)], SCHEMAS["menu"])
    members = spark.createDataFrame([("A", DAY), ("A", DAY), ("B", DAY)], SCHEMAS["members"])
    rows = [("A", DAY, 1), ("A", DAY, 1), ("A", DAY, 7), ("B", None, 1), (None, DAY, 7), ("B", DAY, None)]
    kept = reports.load_and_validate_loyalty(spark.createDataFrame(rows, SCHEMAS["purchases"]), menu, members, out)
    assert [tuple(r) for r in kept.collect()] == [("A", DAY, 1, "broth", 10)] * 2
    assert _published(spark, out, "members") == [("A", DAY), ("B", DAY)]
    assert _published(spark, out, "rejected_purchases") == sorted([
        ("A", DAY, 7, "unknown product"), ("B", None, 1, "null field"), (None, DAY, 7, "null field"), ("B", DAY, None, "null field"),
    ], key=str)
    # A second run replaces every table.
    reports.load_and_validate_loyalty(spark.createDataFrame(rows[:1], SCHEMAS["purchases"]), menu, members.limit(1), out)
    assert _published(spark, out, "rejected_purchases") == []
    assert _published(spark, out, "members") == [("A", DAY)]


def _kitchen(spark):
    lines = [(10, 1, 1, "2, 3", None, EVENING), (10, 1, 1, "2, 3", None, EVENING), (11, 1, 2, "null", "1,x", EVENING)]
    deliveries = [
        (10, 100, "2021-01-04 18:10:59", "10km", "30 minutes", "null"), (10, 100, "2021-01-04 18:10:59", "10km", "30 minutes", "null"),
        (11, 100, "soon", "far", "null", None),
    ]
    return spark.createDataFrame(lines, SCHEMAS["order_lines"]), spark.createDataFrame(deliveries, SCHEMAS["deliveries"])


def test_staging_keeps_every_line_and_each_delivery_once(spark):
    out = tempfile.mkdtemp(prefix="staging-")
    for _ in range(2):
        reports.build_delivery_staging(*_kitchen(spark), out)
    lines = spark.read.parquet(f"{out}/staged_order_lines").collect()
    assert sorted((r.order_id, r.exclusions) for r in lines) == [(10, [2, 3]), (10, [2, 3]), (11, [])]
    deliveries = spark.read.parquet(f"{out}/staged_deliveries").collect()
    assert sorted((r.order_id, r.distance, r.duration) for r in deliveries) == [(10, 10.0, 30), (11, None, None)]


def test_audits_count_values_and_keep_the_invalid_ones(spark):
    out = tempfile.mkdtemp(prefix="audit-")
    for _ in range(2):
        counts = reports.write_delivery_audit(*_kitchen(spark), out)
    assert sorted(tuple(r) for r in counts.collect()) == [
        ("deliveries.distance", "invalid", 1), ("deliveries.distance", "valid", 1), ("deliveries.duration", "missing", 1),
        ("deliveries.duration", "valid", 1), ("deliveries.pickup_time", "invalid", 1), ("deliveries.pickup_time", "valid", 1),
        ("order_lines.exclusions", "missing", 1), ("order_lines.exclusions", "valid", 2), ("order_lines.extras", "invalid", 1),
        ("order_lines.extras", "missing", 2),
    ]
    assert _published(spark, out, "quarantine") == [
        ("deliveries.distance", 11, "far"), ("deliveries.pickup_time", 11, "soon"), ("order_lines.extras", 11, "1,x"),
    ]
