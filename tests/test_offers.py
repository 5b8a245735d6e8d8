"""Customer scores and product suggestions on rows made up for the test, and against the plain rule on held-out months."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from patronage.operators.ranking import score_cuts
from patronage.plans import offers
from patronage.sources.tables import SCHEMAS, load_many

DAY = dt.date(2022, 1, 1)


@pytest.mark.parametrize("kind", ["spread", "crowded", "equal", "few"])
def test_scores_rise_where_a_fifth_more_are_worse(spark, kind):
    draw = random.Random(6)
    values = {
        "spread": [draw.randrange(-10**6, 10**9) for _ in range(500)],
        "crowded": [draw.choice([0, 0, 0, 1, 2, 10**12]) for _ in range(500)],  # one value far from all others
        "equal": [7] * 20, "few": [3, 1],
    }[kind]
    frame = spark.createDataFrame([("m", v) for v in values], "measure string, value bigint")
    found = score_cuts(frame, "measure", "value", 5).collect()
    cuts = found[0].cuts if found else []
    for value in set(values):
        assert 1 + sum(cut <= value for cut in cuts) == 1 + 5 * sum(v < value for v in values) // len(values)


def test_customer_scores(spark):
    menu = spark.createDataFrame([(1, "broth", 10)], SCHEMAS["menu"])
    rows = [(f"C{k}", DAY + dt.timedelta(days=k), 1) for k in range(5) for _ in range(k + 1)] + [("C0", DAY + dt.timedelta(days=1), None), ("X", DAY, 9)]
    found = {r.customer_id: tuple(r)[1:] for r in offers.loyalty_customer_scores(spark.createDataFrame(rows, SCHEMAS["purchases"]), menu).collect()}
    assert found == {
        "C0": (3, 2, 10, 1, 5, 1), "C1": (3, 1, 20, 1, 1, 2), "C2": (2, 1, 30, 3, 1, 3), "C3": (1, 1, 40, 4, 1, 4),
        "C4": (0, 1, 50, 5, 1, 5), "X": (4, 1, 0, 1, 1, 1),
    }


def test_suggestions_follow_what_is_bought_together(spark, tmp_path):
    """Made-up shop: tea goes with cake and coffee with toast, soup sells best, and someone has everything."""
    menu = spark.createDataFrame([(k, name, 1) for k, name in enumerate(["tea", "cake", "coffee", "toast", "soup"])], SCHEMAS["menu"])
    baskets = [(0, 1)] * 400 + [(2, 3)] * 400 + [(4,)] * 450 + [(0,), (2,), (0, 1, 2, 3, 4), (None, 77)]
    rows = [(f"C{k}", DAY, product) for k, basket in enumerate(baskets) for product in basket]
    rows += [("C1250", dt.date(2022, 7, 1), 1), ("late", dt.date(2022, 7, 1), 1)]
    found = offers.product_suggestions(spark.createDataFrame(rows, SCHEMAS["purchases"]), menu, str(tmp_path))
    lists = {r.customer_id: [name for _, name in sorted(r.names)] for r in found.groupBy("customer_id").agg(
        F.collect_list(F.struct("rank", "product_name")).alias("names")).collect()}
    assert lists["C1250"][0] == "cake" and lists["C1251"][0] == "toast"
    assert lists["C1253"][0] == "soup" and len(lists["C1253"]) == 5
    assert "C1252" not in lists and "late" not in lists and len(lists["C0"]) == 3


def test_suggestions_reach_the_plain_rule_on_held_out_months(spark, tmp_path):
    purchases, menu = load_many(spark, os.path.join(data_root(), "sf0.01"), "purchases", "menu")
    found = offers.product_suggestions(purchases, menu, str(tmp_path)).collect()
    rows = purchases.join(menu, "product_id").select("customer_id", "product_id", F.col("order_date") > F.lit("2022-06-30")).collect()
    before, after, units = {}, {}, {}
    for customer, product, later in rows:
        (after if later else before).setdefault(customer, set()).add(product)
        units[product] = units.get(product, 0) + (not later)
    popular = sorted(units, key=lambda p: -units[p])
    own, ranks = {}, {}
    for r in found:
        own.setdefault(r.customer_id, set()).add(r.product_id)
        ranks.setdefault(r.customer_id, []).append(r["rank"])
    assert all(sorted(r) == list(range(1, len(r) + 1)) for r in ranks.values())
    assert all(not own[c] & before.get(c, set()) and len(own[c]) == min(5, 48 - len(before.get(c, ()))) for c in own)
    active = [c for c in after if c in own]
    plain = np.mean([bool(after[c] & set([p for p in popular if p not in before.get(c, ())][:5])) for c in active])
    assert len(active) >= 1000 and np.mean([bool(after[c] & own[c]) for c in active]) >= 0.9 * plain
