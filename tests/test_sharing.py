"""The shareable sample: who is drawn, under which code, and what can't be seen; the secrets are made up for the test."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

from pyspark.sql import functions as F

from patronage.plans import audits, sharing
from patronage.sources.tables import SCHEMAS, load


def test_codes_are_keyed_hashes(spark):
    key = hashlib.sha256(b"made-up secret").digest()
    names = ["K00000000042", "", "Käthe"]
    found = spark.createDataFrame([(n,) for n in names], "name string").select("name", sharing.keyed_hash(F.col("name"), "made-up secret")).collect()
    assert {n: code for n, code in found} == {n: hmac.new(key, n.encode(), "sha256").hexdigest() for n in names}


def test_one_customer_in_ten_is_drawn_with_all_rows(spark, tmp_path):
    day = dt.date(2021, 1, 1)
    rows = [(f"K{k}", day, 1) for k in range(5000) for _ in range(1 + k % 3)]
    menu = spark.createDataFrame([(1, "broth", 10)], SCHEMAS["menu"])
    members = spark.createDataFrame([("K1", day)], SCHEMAS["members"])
    purchases = spark.createDataFrame(rows, SCHEMAS["purchases"])
    draws = []
    for secret in ("first", "first", "second"):
        sample = sharing.publish_purchase_sample(purchases.orderBy(F.rand()), menu, members, secret, str(tmp_path))
        assert sample.columns == ["customer_code", "order_date", "product_name", "price", "member"]
        draws.append({r.customer_code: r["count"] for r in sample.groupBy("customer_code").count().collect()})
    assert draws[0] == draws[1] and not set(draws[0]) & set(draws[2])
    own = {r.code: r.id for r in purchases.select(F.col("customer_id").alias("id"), sharing.keyed_hash(F.col("customer_id"), "first").alias("code")).distinct().collect()}
    assert all(count == 1 + int(own[code][1:]) % 3 for code, count in draws[0].items())
    assert all(abs(len(draw) - 500) <= 1.5 * 5000**0.5 + 1 for draw in draws)


def test_unknown_ids_are_listed_with_their_links(spark, odd, tmp_path):
    tables = {name: load(spark, odd, name) for name in SCHEMAS if name != "members"}
    audit = {(r.source, r.target): r for r in audits.write_link_audit(tables, str(tmp_path)).collect()}
    listed = spark.read.parquet(str(tmp_path / "unknown_ids")).groupBy("source", "target").agg(F.sum("occurrences").alias("n"), F.count("*").alias("ids"))
    assert {(r.source, r.target): (r.n, r.ids) for r in listed.collect()} == {k: (r.unknown, r.unknown_distinct) for k, r in audit.items() if r.unknown}
    assert len(audit) == 11 and audit["purchases.product_id", "menu"].unknown > 0
