"""Daily trading figures: late rows, repeats and restarts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from oracle import assert_same
from patronage.sources.tables import SCHEMAS, load
from patronage.streaming import batches, trading

FIRST, SECOND, THIRD = (dt.date(2021, 5, day) for day in (1, 2, 3))


def _add(spark, folder, lines=(), deliveries=()):
    """One more file of each table: made-up lines (order, customer, dish, day) and deliveries (order, cancellation)."""
    noon = dt.time(12)
    rows = [(order, customer, dish, None, None, dt.datetime.combine(day, noon)) for order, customer, dish, day in lines]
    spark.createDataFrame(rows, SCHEMAS["order_lines"]).coalesce(1).write.mode("append").parquet(f"{folder}/order_lines.parquet")
    rows = [(order, 1, None, None, None, cancellation) for order, cancellation in deliveries]
    spark.createDataFrame(rows, SCHEMAS["deliveries"]).coalesce(1).write.mode("append").parquet(f"{folder}/deliveries.parquet")


def _prices(spark):
    return spark.createDataFrame([(1, Decimal("8.00")), (2, Decimal("10.50"))], SCHEMAS["dish_prices"])


def _table(found):
    return {row.day: tuple(row)[1:] for row in found.collect()}


def _changed_days(spark, folder, batch):
    return {row.day for row in spark.read.parquet(f"{folder}/days/batch={batch}").collect()}


def test_late_rows_correct_the_days_that_they_affect_and_no_others(spark, tmp_path):
    """Columns: orders, units, customers, new customers, cancelled orders, revenue."""
    source, out = str(tmp_path / "in"), str(tmp_path / "out")

    def refreshed():
        return _table(trading.refresh_daily_trading(spark, source, _prices(spark), out))

    _add(spark, source, [(1, 10, 1, SECOND), (1, 10, 1, SECOND), (2, 20, 2, THIRD)], [(1, None), (3, "null")])
    assert refreshed() == {SECOND: (1, 2, 1, 1, 0, Decimal("16.00")), THIRD: (1, 1, 1, 1, 0, Decimal("0.00"))}

    # A delivery comes after its lines, and lines after their delivery; customer 10 turns out to have bought before.
    _add(spark, source, [(3, 10, 2, FIRST), (3, 10, 99, FIRST)], [(1, None), (1, None)])
    assert refreshed() == {
        FIRST: (1, 2, 1, 1, 0, Decimal("10.50")), SECOND: (1, 2, 1, 0, 0, Decimal("16.00")), THIRD: (1, 1, 1, 1, 0, Decimal("0.00")),
    }
    assert _changed_days(spark, out, 1) == {FIRST, SECOND}

    # One more line of a known order and customer, and a cancellation.
    _add(spark, source, [(1, 10, 2, SECOND)], [(2, "closed")])
    last = refreshed()
    assert last == {
        FIRST: (1, 2, 1, 1, 0, Decimal("10.50")), SECOND: (1, 3, 1, 0, 0, Decimal("26.50")), THIRD: (1, 1, 1, 1, 1, Decimal("0.00")),
    }
    assert _changed_days(spark, out, 2) == {SECOND, THIRD}
    assert refreshed() == last


def test_merging_a_batch_again_changes_nothing(spark, tmp_path):
    kinds = "order_id bigint, customer_id bigint, dish_id int, day date, delivered boolean"
    parts = [
        spark.createDataFrame([(1, 10, 1, SECOND, None), (1, None, None, None, True)], kinds),
        spark.createDataFrame([(1, 10, 1, SECOND, None), (2, 10, 2, FIRST, None), (2, None, None, None, False)], kinds),
    ]
    seen = []
    for number in (0, 0, 1, 1):
        trading.merge_batch(parts[number], _prices(spark), str(tmp_path), number)
        seen.append(sorted(map(tuple, spark.read.parquet(f"{tmp_path}/days").collect())))
    assert seen[0] == seen[1] and seen[2] == seen[3] and seen[1] != seen[2]


def test_nothing_has_arrived_yet(spark, tmp_path):
    for name in ("order_lines", "deliveries"):
        (tmp_path / f"{name}.parquet").mkdir()
    assert trading.refresh_daily_trading(spark, str(tmp_path), _prices(spark), str(tmp_path / "out")).collect() == []


def test_a_refresh_stopped_within_a_batch_goes_on_without_loss(spark, odd, tmp_path, monkeypatch):
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    tables = ("purchases", "menu", "members", "couriers", "dish_names", "dish_recipes", "dish_prices", "toppings", "subscriptions", "plans")
    for name in tables:
        load(spark, odd, name).write.parquet(f"{source}/{name}.parquet")
    for name in ("order_lines", "deliveries"):
        load(spark, odd, name).repartition(3).write.parquet(f"{source}/{name}.parquet")
    write = batches.write_batch

    def stop_before_the_days_of_the_second(rows, folder, batch_id):
        if batch_id == 1 and folder.endswith("days"):
            raise RuntimeError("stopped for the test")
        write(rows, folder, batch_id)

    with monkeypatch.context() as patched:
        patched.setattr(batches, "write_batch", stop_before_the_days_of_the_second)
        with pytest.raises(Exception, match="stopped for the test"):
            trading.run_daily_trading_refresh(spark, source, state, 1)
    assert_same(trading.run_daily_trading_refresh(spark, source, state, 1), source, trading.DAILY_TRADING_REFRESH_SQL)
