"""Delivered orders as one published table, and reports on revenue, recipes and couriers on the road.

``lines`` and ``deliveries`` are the staged tables of
:mod:`~patronage.plans.cleaning`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions.calendar import minute_boundaries
from patronage.functions.numeric import rounded_ratio
from patronage.functions.text import id_list
from patronage.plans.cleaning import STAGED_DELIVERIES_CTE, STAGED_LINES_CTE, clean_order_lines, staged_deliveries
from patronage.plans.delivery import delivered_lines, speed_of
from patronage.sources.store import job_folder, publish
from patronage.sources.tables import load_many

MONEY = "decimal(18,2)"


def _share(part: Column, whole: Column) -> Column:
    """Percentage of exact amounts with up to two decimals, rounded half away from zero to one; NULL of nothing."""
    return rounded_ratio(part * 100, whole, 1, scale=2).cast("decimal(4,1)")


def delivered_orders(lines: DataFrame, deliveries: DataFrame, dish_prices: DataFrame) -> DataFrame:
    """One row per delivered order with lines: who, when, how far, how fast, how many units and their revenue.

    Lines look their price up where they are read and are then shuffled once, to
    their order.  Exclusions and extras don't change a price, and units without one
    add nothing.
    """
    orders = lines.join(dish_prices.select("dish_id", "price"), "dish_id", "left").groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("order_time").alias("order_time"), F.count("*").alias("units"),
        F.count("price").alias("priced_units"), F.coalesce(F.sum("price"), F.lit(0)).cast(MONEY).alias("revenue"),
    )
    return orders.join(deliveries.where("delivered"), "order_id").select(
        "order_id", "customer_id", "courier_id", "order_time", "pickup_time",
        minute_boundaries("order_time", "pickup_time").alias("wait_minutes"), "distance", "duration", speed_of().alias("speed"),
        "units", "priced_units", "revenue",
    )


def build_delivered_orders(order_lines: DataFrame, deliveries: DataFrame, dish_prices: DataFrame, out_dir: str) -> DataFrame:
    """Publish the delivered orders, in place of an earlier table."""
    return publish(delivered_orders(order_lines, staged_deliveries(deliveries), dish_prices), f"{out_dir}/delivered_orders")


DELIVERED_ORDERS_BUILD_SQL = "WITH " + STAGED_DELIVERIES_CTE + """,
o AS (SELECT order_id, MIN(customer_id) AS customer_id, MIN(order_time) AS order_time, COUNT(*) AS units, COUNT(p.price) AS priced_units,
             CAST(coalesce(SUM(p.price), 0) AS DECIMAL(18,2)) AS revenue
      FROM order_lines l LEFT JOIN dish_prices p USING (dish_id) GROUP BY order_id)
SELECT o.order_id, o.customer_id, d.courier_id, o.order_time, d.pickup_time,
  CAST(date_diff('minute', date_trunc('minute', o.order_time), date_trunc('minute', d.pickup_time)) AS BIGINT) AS wait_minutes,
  d.distance, d.duration,
  CAST(CASE WHEN d.duration > 0 THEN CAST(
    (CAST(d.distance_exact * 10000000000 AS HUGEINT) * 12000 + CAST(d.duration AS HUGEINT) * 10000000000)
    // (CAST(d.duration AS HUGEINT) * 20000000000) AS DECIMAL(28,0)) / 100 END AS DOUBLE) AS speed,
  o.units, o.priced_units, o.revenue
FROM o JOIN delivered d USING (order_id)
"""


def dish_revenue_share(lines: DataFrame, deliveries: DataFrame, dish_names: DataFrame, dish_prices: DataFrame) -> DataFrame:
    """Delivered units and revenue per dish name, with each name's share of both.

    Each unit earns the price of its own dish id, so ids that share a name may
    have prices of their own.  The totals are sums over one row per dish.
    """
    by_id = delivered_lines(lines, deliveries).groupBy("dish_id").agg(F.count("*").alias("sold"))
    rows = by_id.join(dish_names.select("dish_id", "dish_name"), "dish_id").join(dish_prices.select("dish_id", "price"), "dish_id", "left")
    dishes = rows.groupBy("dish_name").agg(
        F.sum("sold").alias("units"), F.coalesce(F.sum(F.col("price") * F.col("sold")), F.lit(0)).cast(MONEY).alias("revenue")
    )
    return dishes.select(
        "dish_name", "units", _share(F.col("units"), dishes.select(F.sum("units")).scalar()).alias("units_pct"),
        "revenue", _share(F.col("revenue"), dishes.select(F.sum("revenue")).scalar()).alias("revenue_pct"),
    )


DISH_REVENUE_SHARE_SQL = "WITH " + STAGED_DELIVERIES_CTE + """,
r AS (SELECT n.dish_name, COUNT(*) AS units, CAST(coalesce(SUM(p.price), 0) AS DECIMAL(18,2)) AS revenue
      FROM order_lines l JOIN dish_names n USING (dish_id) LEFT JOIN dish_prices p ON p.dish_id = l.dish_id
      WHERE l.order_id IN (SELECT order_id FROM delivered) GROUP BY n.dish_name),
t AS (SELECT CAST(SUM(units) AS HUGEINT) AS u, CAST(SUM(revenue) * 100 AS HUGEINT) AS r FROM r)
SELECT dish_name, units, CAST(((2000 * CAST(units AS HUGEINT) + t.u) // (2 * t.u)) / 10 AS DECIMAL(4,1)) AS units_pct, revenue,
  CAST(CASE WHEN t.r > 0 THEN ((2000 * CAST(revenue * 100 AS HUGEINT) + t.r) // (2 * t.r)) / 10 END AS DECIMAL(4,1)) AS revenue_pct
FROM r, t
"""


def recipe_change_report(lines: DataFrame, dish_names: DataFrame, dish_recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """How often each dish's standard toppings are left out and other toppings added.

    One pass over the lines counts them per dish, topping and kind of change; a
    line without changes still counts among its dish's units.  Standard toppings
    show even if never left out, others only if someone added them.
    """
    def changes(name: str, kind: str) -> Column:
        return F.transform(F.array_distinct(name), lambda topping: F.struct(topping.alias("topping_id"), F.lit(kind).alias("kind")))

    line = F.array(F.struct(F.lit(None).cast("int").alias("topping_id"), F.lit("unit").alias("kind")))
    seen = F.concat(line, changes("exclusions", "left out"), changes("extras", "added"))
    counts = lines.select("dish_id", F.inline(seen)).groupBy("dish_id", "topping_id", "kind").agg(F.count("*").alias("times"))

    def counted(kind: str, name: str) -> DataFrame:
        return counts.where(F.col("kind") == kind).select("dish_id", "topping_id", F.col("times").alias(name))

    recipes = dish_recipes.select("dish_id", F.array_distinct(id_list("toppings")).alias("recipe"))
    dishes = dish_names.select("dish_id", "dish_name").join(recipes, "dish_id")
    standard = dishes.select("dish_id", F.explode("recipe").alias("topping_id"), F.lit(True).alias("standard"))
    pairs = standard.join(counted("added", "added"), ["dish_id", "topping_id"], "full").join(counted("left out", "left_out"), ["dish_id", "topping_id"], "left")
    standard = F.coalesce("standard", F.lit(False))
    zero = F.lit(0).cast("bigint")
    report = pairs.join(dishes.drop("recipe"), "dish_id").join(toppings.select("topping_id", "topping_name"), "topping_id").join(
        counted("unit", "units").drop("topping_id"), "dish_id", "left"
    ).select(
        "dish_id", "dish_name", "topping_id", "topping_name", standard.alias("standard"), F.coalesce("units", zero).alias("units"),
        F.coalesce(F.when(standard, F.col("left_out")).otherwise(F.col("added")), zero).alias("changed"),
    )
    return report.withColumn("changed_pct", _share(F.col("changed"), F.col("units")))


RECIPE_CHANGE_REPORT_SQL = "WITH " + STAGED_LINES_CTE + """,
r AS (SELECT dish_id, list_transform(string_split(toppings, ','), lambda t: TRY_CAST(trim(t) AS INTEGER)) AS recipe FROM dish_recipes),
u AS (SELECT n.dish_id, n.dish_name, t.topping_id, t.topping_name, list_contains(r.recipe, t.topping_id) AS standard,
             COUNT(l.order_id) AS units, COUNT(*) FILTER (WHERE list_contains(l.exclusions, t.topping_id)) AS left_out,
             COUNT(*) FILTER (WHERE list_contains(l.extras, t.topping_id)) AS added
      FROM dish_names n JOIN r USING (dish_id) CROSS JOIN toppings t LEFT JOIN staged_lines l ON l.dish_id = n.dish_id
      GROUP BY ALL),
c AS (SELECT *, CASE WHEN standard THEN left_out ELSE added END AS changed FROM u)
SELECT dish_id, dish_name, topping_id, topping_name, standard, units, changed,
  CAST(CASE WHEN units > 0 THEN ((2000 * changed + units) // (2 * units)) / 10 END AS DECIMAL(4,1)) AS changed_pct
FROM c WHERE standard OR changed > 0
"""


def _clock_seconds(name: str) -> Column:
    """Seconds since 1970 on the clock that wrote the time, whatever the session's time zone."""
    at = F.col(name)
    return F.unix_date(F.to_date(at)).cast("bigint") * 86400 + F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)


def couriers_out_by_hour(deliveries: DataFrame) -> DataFrame:
    """For each hour, the most orders and couriers under way at one moment, and the couriers' time on the road.

    Trips are cut at full hours and counted per second in which any begins or ends,
    so an hour's running sums go over 3,600 rows at most.  A courier's trips within
    an hour may overlap; each adds only the time after all earlier ones have ended.
    """
    trips = deliveries.where("delivered AND pickup_time IS NOT NULL AND duration > 0").select(
        "courier_id", _clock_seconds("pickup_time").alias("start"), (F.col("duration").cast("bigint") * 60).alias("length")
    )
    until = F.col("start") + F.col("length")
    hours = F.sequence(F.floor(F.col("start") / 3600), F.floor((until - 1) / 3600))
    pieces = trips.select("courier_id", "start", until.alias("until"), F.explode(hours).alias("hour")).select(
        "courier_id", "hour", F.greatest(F.col("start") - F.col("hour") * 3600, F.lit(0)).alias("from"),
        F.least(F.col("until") - F.col("hour") * 3600, F.lit(3600)).alias("to"),
    )
    by_start = pieces.groupBy("courier_id", "hour", "from").agg(F.max("to").alias("to"))
    earlier = Window.partitionBy("courier_id", "hour").orderBy("from").rowsBetween(Window.unboundedPreceding, -1)
    out = by_start.withColumn("from", F.greatest("from", F.max("to").over(earlier))).where(F.col("to") > F.col("from"))

    def steps(rows: DataFrame, orders: int, couriers: int) -> DataFrame:
        """What changes in each second: counts go up where a row begins and down where it ends."""
        change = lambda at, sign: F.struct(
            F.col(at).alias("second"), F.lit(sign * orders).alias("orders"), F.lit(sign * couriers).alias("couriers"),
            (F.lit(-sign * couriers) * F.col(at)).alias("time"),
        )
        return rows.select("hour", F.inline(F.array(change("from", 1), change("to", -1))))

    changes = steps(pieces, 1, 0).unionByName(steps(out, 0, 1)).groupBy("hour", "second").agg(
        *(F.sum(name).alias(name) for name in ("orders", "couriers", "time"))
    )
    so_far = Window.partitionBy("hour").orderBy("second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = changes.select("hour", "time", F.sum("orders").over(so_far).alias("orders"), F.sum("couriers").over(so_far).alias("couriers"))
    start = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.make_dt_interval(hours=F.col("hour").cast("int"))
    return running.groupBy("hour").agg(
        F.max("orders").alias("peak_orders"), F.max("couriers").alias("peak_couriers"), F.sum("time").alias("courier_seconds")
    ).select(start.alias("hour_start"), "peak_orders", "peak_couriers", "courier_seconds")


COURIERS_OUT_BY_HOUR_SQL = "WITH " + STAGED_DELIVERIES_CTE + """,
t AS (SELECT order_id, courier_id, pickup_time AS a, pickup_time + duration * INTERVAL 1 MINUTE AS b
      FROM delivered WHERE pickup_time IS NOT NULL AND duration > 0),
p AS (SELECT order_id, courier_id, h, greatest(a, h) AS a, least(b, h + INTERVAL 1 HOUR) AS b
      FROM (SELECT *, unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 SECOND, INTERVAL 1 HOUR)) AS h FROM t)),
k AS (SELECT x.h, x.a, COUNT(DISTINCT y.order_id) AS orders, COUNT(DISTINCT y.courier_id) AS couriers
      FROM (SELECT DISTINCT h, a FROM p) x JOIN p y ON y.h = x.h AND y.a <= x.a AND y.b > x.a GROUP BY 1, 2),
s AS (SELECT h, COUNT(*) AS seconds FROM (SELECT DISTINCT h, courier_id, unnest(generate_series(a, b - INTERVAL 1 SECOND, INTERVAL 1 SECOND))
                                          FROM p) GROUP BY h)
SELECT k.h AS hour_start, MAX(k.orders) AS peak_orders, MAX(k.couriers) AS peak_couriers, any_value(s.seconds) AS courier_seconds
FROM k JOIN s USING (h) GROUP BY k.h
"""


def run_delivered_orders_build(spark: SparkSession, root: str) -> DataFrame:
    tables = load_many(spark, root, "order_lines", "deliveries", "dish_prices")
    return build_delivered_orders(*tables, job_folder(spark, "delivered_orders_build", source=root))


def run_dish_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    lines, deliveries, names, prices = load_many(spark, root, "order_lines", "deliveries", "dish_names", "dish_prices")
    return dish_revenue_share(lines, staged_deliveries(deliveries), names, prices)


def run_recipe_change_report(spark: SparkSession, root: str) -> DataFrame:
    lines, *lookups = load_many(spark, root, "order_lines", "dish_names", "dish_recipes", "toppings")
    return recipe_change_report(clean_order_lines(lines), *lookups)


def run_couriers_out_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return couriers_out_by_hour(staged_deliveries(*load_many(spark, root, "deliveries")))
