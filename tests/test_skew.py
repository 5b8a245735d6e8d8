"""Results stay exact when one key holds a third of a table's rows, and whatever the row order.

The odd tables are copied with one customer's purchases and order lines, one
courier's deliveries and one customer's plan changes repeated until that key
holds about a third of its table.  Repeats are exact copies, as the tables
allow.  Every job with a DuckDB statement must still match it.  The same
jobs must also return the same rows when the tables' rows are shuffled
across several files.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from patronage.sources.tables import SCHEMAS, load
from test_oracles import PAIRS

HOT_KEYS = {"purchases": "customer_id", "order_lines": "customer_id", "deliveries": "courier_id",
            "subscriptions": "customer_id"}


def _with_hot_key(df, key: str):
    """Repeat the rows of ``df``'s most frequent ``key`` so that it holds about a third of the rows."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count()
    hot = counts.orderBy(F.desc("count"), key).first()
    total = df.count()
    copies = max(1, (total // 2) // max(hot["count"], 1))
    extra = df.where(F.col(key) == hot[key]).select("*", F.explode(F.array_repeat(F.lit(1), copies)).alias("_c"))
    return df.unionByName(extra.drop("_c"))


@pytest.fixture(scope="module")
def skewed(spark, odd):
    root = tempfile.mkdtemp(prefix="skewed-")
    for name in SCHEMAS:
        df = load(spark, odd, name)
        if name in HOT_KEYS:
            df = _with_hot_key(df, HOT_KEYS[name])
        df.write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_one_key_holds_a_third(spark, skewed):
    rows = load(spark, skewed, "purchases")
    top = rows.groupBy("customer_id").count().agg(F.max("count")).first()[0]
    assert top * 3 >= rows.count()


@pytest.mark.parametrize("run, sql", PAIRS)
def test_skewed_tables(spark, skewed, run, sql):
    assert_same(run(spark, skewed), skewed, sql)


@pytest.fixture(scope="module")
def reshuffled(spark, odd):
    """The odd tables with rows in a random order over several files."""
    root = tempfile.mkdtemp(prefix="reshuffled-")
    for name in SCHEMAS:
        load(spark, odd, name).orderBy(F.rand(17)).repartition(5).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("run, sql", PAIRS)
def test_results_do_not_depend_on_row_order(spark, odd, reshuffled, run, sql):
    def rows(root):
        return sorted(tuple(str(v) for v in r) for r in run(spark, root).collect())

    assert rows(reshuffled) == rows(odd)
