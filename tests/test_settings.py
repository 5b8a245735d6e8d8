"""Cluster settings: shuffle sizing and never overriding what the session already names."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from patronage import settings
from patronage.settings import FIRST_PARTITIONS, MAX_SHUFFLE_PARTITIONS, TASK_SIZES, apply_unset, cluster_settings, input_size, split_shuffles
from patronage.sources.streams import read_stream
from patronage.sources.tables import SCHEMAS, load


def test_shuffle_partitions_follow_the_input_within_bounds():
    small = cluster_settings(10 * 2**20, 16)
    assert small["spark.sql.shuffle.partitions"] == "32"
    mid = cluster_settings(4 * 2**40, 800)
    assert mid["spark.sql.shuffle.partitions"] == str(min(4 * 2**40 // (4 * 8 * 2**20), MAX_SHUFFLE_PARTITIONS))
    assert cluster_settings(2**40, 800)["spark.sql.shuffle.partitions"] == str(2**40 // (4 * 8 * 2**20))
    huge = cluster_settings(100 * 2**40, 8000)
    assert huge["spark.sql.shuffle.partitions"] == str(MAX_SHUFFLE_PARTITIONS)
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_apply_unset_keeps_session_values(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    applied = apply_unset(spark, {"spark.sql.shuffle.partitions": "999"})
    assert "spark.sql.shuffle.partitions" not in applied
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_input_size_is_that_of_the_files(spark, sf_small):
    files = [os.path.join(folder, name) for folder, _, names in os.walk(sf_small) for name in names if name.endswith(".parquet")]
    assert input_size(spark, sf_small) == sum(map(os.path.getsize, files))


def test_reading_a_table_bounds_what_a_task_holds(spark, sf_small):
    for read in (load, read_stream):
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", "12345678")
        read(session, sf_small, "purchases")
        assert session.conf.get("spark.sql.files.maxPartitionBytes") == "12345678"
        name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        assert session.conf.get(name) == TASK_SIZES[name]


def test_a_large_table_gets_more_reduce_tasks_not_larger_ones(spark, tmp_path, monkeypatch):
    spark.range(20_000).selectExpr("id AS customer_id", "0 AS plan_id", "DATE'2020-01-01' AS start_date").write.parquet(f"{tmp_path}/subscriptions.parquet")
    monkeypatch.setattr(settings, "TABLE_BYTES_A_PARTITION", 1000)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    groups = load(session, str(tmp_path), "subscriptions").groupBy("customer_id").count()
    tasks = groups.select(F.spark_partition_id().alias("task")).groupBy("task").count().collect()
    assert len(tasks) > 20 and max(row["count"] for row in tasks) < 2000


def test_rows_of_a_large_row_group_are_combined_in_several_tasks(spark, tmp_path, monkeypatch):
    rows = spark.range(0, 20_000, 1, 1).selectExpr("id AS customer_id", "CAST(id % 5 AS int) AS plan_id", "DATE'2020-01-01' AS start_date")
    rows.write.parquet(f"{tmp_path}/subscriptions.parquet")
    monkeypatch.setattr(settings, "SMALL_FILE_BYTES", 1000)
    assert settings.largest_row_group(spark, f"{tmp_path}/subscriptions.parquet") == 20_000
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    assert load(session, str(tmp_path), "subscriptions").select(F.spark_partition_id()).distinct().count() == 1
    monkeypatch.setattr(settings, "ROW_GROUP_ROWS", 10_000)
    table = load(session, str(tmp_path), "subscriptions")
    assert table.schema == SCHEMAS["subscriptions"] and sorted(table.collect()) == sorted(rows.collect())
    tasks = table.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(tasks) > 3 and max(row["count"] for row in tasks) < 10_000


def test_shuffles_keep_a_number_that_the_session_names(spark):
    session = spark.newSession()
    split_shuffles(session, 0)
    assert session.conf.get(FIRST_PARTITIONS, None) is None
    for gigabytes, partitions in ((4, "2048"), (8, "4096"), (1, "4096")):
        split_shuffles(session, gigabytes << 30)
        assert session.conf.get(FIRST_PARTITIONS) == partitions
    session.conf.set(FIRST_PARTITIONS, "50")
    split_shuffles(session, 8 << 30)
    assert session.conf.get(FIRST_PARTITIONS) == "50"
