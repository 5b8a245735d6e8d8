"""Best rows per group with ties kept, written so that hot groups stay cheap.

A window partitioned by customer puts all of one customer's rows in one
task.  When one customer holds a large share of the facts, that task holds
them all.  These steps avoid it: they aggregate first, which Spark does
map-side before the shuffle, to one row per group (or per group and day),
and then join the small result back to the facts on the group *and* the
day.  Each join key then holds one customer's rows for one day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rows_on_extreme(rows: DataFrame, group: list[str], order_col: str, which: str = "min") -> DataFrame:
    """Every row whose ``order_col`` equals its group's minimum (or maximum); ties and repeats kept."""
    agg = F.min(order_col) if which == "min" else F.max(order_col)
    extreme = rows.groupBy(*group).agg(agg.alias(order_col))
    return rows.join(extreme, [*group, order_col], "left_semi")


def keep_top(counts: DataFrame, count_col: str) -> DataFrame:
    """Rows whose ``count_col`` equals the overall maximum, ties kept.

    The maximum is an uncorrelated scalar subquery over the aggregated rows,
    so no single-partition window is needed.
    """
    top = counts.select(F.max(count_col)).scalar()
    return counts.where(F.col(count_col) == top)


def rank_by_earlier_units(units: DataFrame, group: list[str], order_col: str, count_col: str = "units") -> DataFrame:
    """SQL ``RANK()`` from pre-counted cells: 1 + the number of the group's rows with an earlier ``order_col``.

    ``units`` holds one row per group and ``order_col`` value with its row
    count.  The running sum over cells equals ``RANK()`` over the raw rows,
    but the window sorts cells, not rows: at most one per day per customer.
    """
    w = Window.partitionBy(*group).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum(count_col).over(w), F.lit(0))
    return units.select(*group, order_col, (earlier + 1).cast("int").alias("ranking"))


def label_count(name: Column | str, count: Column | str) -> Column:
    """'name (n times)'."""
    name = F.col(name) if isinstance(name, str) else name
    count = F.col(count) if isinstance(count, str) else count
    return F.concat_ws("", name, F.lit(" ("), count.cast("string"), F.lit(" times)"))


def score_cuts(values: DataFrame, group: str, value: str, scores: int) -> DataFrame:
    """The values from which each higher score starts, for whole numbers in which more is better.

    With ``n`` rows in a group, of which ``w`` have a smaller value, a row's score
    is ``1 + scores * w div n``.  Returns ``group`` and ``cuts``: the score is one
    more than the number of cuts that are not above the value.

    Rows are counted per value, and values are summed in ranges about as wide as
    there are ranges.  Both windows then hold about the square root of the values'
    span at most, however many rows there are and however they crowd.
    """
    counts = values.groupBy(group, value).agg(F.count("*").alias("rows"))
    span = counts.groupBy(group).agg(F.min(value).alias("low"), F.max(value).alias("high"), F.sum("rows").alias("all_rows"))
    width = F.ceil(F.sqrt(F.col("high") - F.col("low") + 1))
    placed = counts.join(F.broadcast(span), group).withColumn("range", F.floor((F.col(value) - F.col("low")) / width))
    before = Window.unboundedPreceding, -1
    ranges = placed.groupBy(group, "range").agg(F.sum("rows").alias("in_range")).select(
        group, "range", F.coalesce(F.sum("in_range").over(Window.partitionBy(group).orderBy("range").rowsBetween(*before)), F.lit(0)).alias("lower")
    )
    inside = F.coalesce(F.sum("rows").over(Window.partitionBy(group, "range").orderBy(value).rowsBetween(*before)), F.lit(0))
    ranked = placed.withColumn("inside", inside).join(ranges, [group, "range"])
    reached = F.floor((F.col("lower") + F.col("inside")) * scores / F.col("all_rows"))
    firsts = ranked.groupBy(group, reached.alias("reached")).agg(F.min(value).alias("from"))
    steps = F.sequence(F.lit(1), F.col("reached"))
    each = firsts.where("reached > 0").select(group, F.explode(steps).alias("step"), "from").groupBy(group, "step").agg(F.min("from").alias("from"))
    return each.groupBy(group).agg(F.sort_array(F.collect_list("from")).alias("cuts"))
