"""Delivery analyses over staged order lines and staged deliveries.

``lines`` is :func:`~patronage.plans.cleaning.clean_order_lines` output: one
row per unit ordered, lists as ``array<int>``.  ``deliveries`` is
:func:`~patronage.plans.cleaning.staged_deliveries` output: one row per
order, typed, with ``delivered``.  A line whose order has no deliveries row is
not delivered.

Joins between lines and deliveries are on ``order_id``; an order has at most
thirty lines, so no key is hot.  Per-customer and per-dish results come from
aggregates that Spark combines map-side before the shuffle, so the catering
account that holds a tenth of all lines costs one partial sum per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.calendar import minute_boundaries, week_of_year, weekday_name
from patronage.functions.text import id_list
from patronage.functions.numeric import integer_mean, percent, rounded_ratio, truncated_percent
from patronage.operators.ranking import keep_top
from patronage.plans.cleaning import STAGED_DELIVERIES_CTE, STAGED_LINES_CTE, clean_order_lines, staged_deliveries
from patronage.sources.tables import load, load_many


def delivered_orders(deliveries: DataFrame) -> DataFrame:
    """Order ids with a blank cancellation."""
    return deliveries.where("delivered").select("order_id")


def delivered_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Lines of delivered orders (a semi join: a line appears once whatever the deliveries side holds)."""
    return lines.join(delivered_orders(deliveries), "order_id", "left_semi")


def named_lists(lists: DataFrame, toppings: DataFrame) -> DataFrame:
    """For each distinct id list in ``lists.ids``: the names of its known ids, in list order.

    Meant for lists as few as there are recipes.  Lists with no known id are absent.
    """
    ids = lists.select("ids").distinct()
    at = ids.select("ids", F.posexplode("ids").alias("pos", "topping_id"))
    named = at.join(toppings, "topping_id", "inner")
    ordered = F.array_sort(F.collect_list(F.struct("pos", "topping_name")))
    return named.groupBy("ids").agg(ordered.alias("s")).select("ids", F.transform("s", lambda x: x["topping_name"]).alias("names"))


def _changed():
    return (F.size("exclusions") > 0) | (F.size("extras") > 0)


def units_ordered(lines: DataFrame) -> DataFrame:
    """All lines, cancelled or undelivered included."""
    return lines.agg(F.count("*").alias("units"))


def orders_placed(lines: DataFrame) -> DataFrame:
    """Distinct order ids."""
    return lines.agg(F.count_distinct("order_id").alias("orders"))


def deliveries_per_courier(deliveries: DataFrame) -> DataFrame:
    """Delivered orders per courier; 0 for couriers with only cancellations.

    Staged deliveries hold one row per order, so plain counts are order
    counts and the aggregate combines map-side in one shuffle.
    """
    return deliveries.groupBy("courier_id").agg(F.count_if(F.col("delivered")).alias("delivered"))


def delivered_units_by_dish(lines: DataFrame, deliveries: DataFrame, dish_names: DataFrame) -> DataFrame:
    """Delivered lines per dish name; ids sharing a name add together."""
    rows = delivered_lines(lines, deliveries).join(dish_names, "dish_id", "inner")
    return rows.groupBy("dish_name").agg(F.count("*").alias("units"))


def customer_dish_counts(lines: DataFrame, dish_names: DataFrame) -> DataFrame:
    """Lines per customer and dish name, any delivery status."""
    rows = lines.join(dish_names, "dish_id", "inner")
    return rows.groupBy("customer_id", "dish_name").agg(F.count("*").alias("units"))


def largest_delivered_order(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Most lines in one delivered order; NULL if none is delivered."""
    per_order = lines.groupBy("order_id").agg(F.count("*").alias("units"))
    rows = per_order.join(delivered_orders(deliveries), "order_id", "left_semi")
    return rows.agg(F.max("units").alias("max_units"))


def customisation_by_customer(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered lines per customer with no change, and with at least one change."""
    rows = delivered_lines(lines, deliveries)
    return rows.groupBy("customer_id").agg(
        F.count_if(~_changed()).alias("unchanged"), F.count_if(_changed()).alias("changed")
    )


def fully_customised_units(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered lines with both exclusions and extras."""
    both = (F.size("exclusions") > 0) & (F.size("extras") > 0)
    return delivered_lines(lines, deliveries).agg(F.count_if(both).alias("units"))


def units_by_hour(lines: DataFrame) -> DataFrame:
    """Lines per hour of day; empty hours are absent."""
    return lines.groupBy(F.hour("order_time").cast("int").alias("order_hour")).agg(F.count("*").alias("units"))


def units_by_weekday(lines: DataFrame, shift_days: int = 0) -> DataFrame:
    """Lines per full weekday name of the order day shifted by ``shift_days``."""
    day = weekday_name("order_time", shift_days)
    return lines.groupBy(day.alias("weekday")).agg(F.count("*").alias("units"))


def units_by_weekday_hour(lines: DataFrame) -> DataFrame:
    """Lines per weekday name and hour of day."""
    return lines.groupBy(
        weekday_name("order_time").alias("weekday"), F.hour("order_time").cast("int").alias("order_hour")
    ).agg(F.count("*").alias("units"))


def courier_signups_by_week(couriers: DataFrame, first_weekday: int | str = 5) -> DataFrame:
    """Registrations per week of year (week 1 holds 1 January; weeks start on ``first_weekday``).

    Years merge: week 3 of every year is one row.  NULL dates are left out.
    """
    week = week_of_year("registration_date", first_weekday)
    rows = couriers.where(F.col("registration_date").isNotNull())
    return rows.groupBy(week.alias("signup_week")).agg(F.count("*").alias("couriers"))


def _order_stats(lines: DataFrame) -> DataFrame:
    """One row per order: its line count and order time (all lines of an order share it)."""
    return lines.groupBy("order_id").agg(F.count("*").alias("units"), F.min("order_time").alias("order_time"))


def _waits(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered orders with a pickup time: courier, line count and minutes from order to pickup."""
    picked = deliveries.where(F.col("delivered") & F.col("pickup_time").isNotNull()).select(
        "order_id", "courier_id", "pickup_time"
    )
    rows = picked.join(_order_stats(lines), "order_id", "inner")
    return rows.select("order_id", "courier_id", "units", minute_boundaries("order_time", "pickup_time").alias("wait"))


def pickup_wait_by_courier(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Integer mean of order-to-pickup minutes per courier, once per delivered order."""
    w = _waits(lines, deliveries)
    return w.groupBy("courier_id").agg(integer_mean(F.sum("wait"), F.count("*")).alias("avg_minutes"))


def prep_time_by_order_size(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Integer mean of order-to-pickup minutes by the number of lines in the order."""
    w = _waits(lines, deliveries)
    return w.groupBy("units").agg(integer_mean(F.sum("wait"), F.count("*")).alias("avg_minutes"))


def _exact_distance():
    # Doubles cast to decimal through their shortest text, so '4.5' and '12.0' stay exact.
    return F.col("distance").cast("decimal(28,10)")


def distance_by_customer(lines: DataFrame, deliveries: DataFrame, per_order: bool = False) -> DataFrame:
    """Mean delivered distance per customer to 2 places, weighted by lines (or once per order).

    The mean is exact: decimal sum over count, rounded half away from zero.
    """
    dist = deliveries.where(F.col("delivered") & F.col("distance").isNotNull()).select(
        "order_id", _exact_distance().alias("km")
    )
    who = lines.select("customer_id", "order_id")
    if per_order:
        who = who.distinct()
    rows = who.join(dist, "order_id", "inner")
    agg = rows.groupBy("customer_id").agg(F.sum("km").alias("total"), F.count("*").alias("n"))
    return agg.select("customer_id", rounded_ratio("total", "n", 2, scale=10).cast("double").alias("avg_distance"))


def delivery_duration_range(deliveries: DataFrame) -> DataFrame:
    """Longest minus shortest delivered duration in minutes; NULL if none."""
    rows = deliveries.where(F.col("delivered") & F.col("duration").isNotNull())
    return rows.agg((F.max("duration") - F.min("duration")).cast("int").alias("range_minutes"))


def speed_of():
    """km/h from the distance as written, rounded half away from zero to 2 places; NULL for zero minutes."""
    km60 = _exact_distance() * F.lit(60)
    return F.when(F.col("duration") != 0, rounded_ratio(km60, "duration", 2, scale=10).cast("double"))


def delivery_speeds(deliveries: DataFrame) -> DataFrame:
    """Speed of each delivered order with distance and duration, sorted by courier then order."""
    rows = deliveries.where(F.col("delivered") & F.col("distance").isNotNull() & F.col("duration").isNotNull())
    hours = rounded_ratio("duration", F.lit(60), 2).cast("double")
    return rows.select(
        "courier_id", "order_id", "distance", "duration", hours.alias("hours"), speed_of().alias("speed")
    ).orderBy("courier_id", "order_id")


def courier_success_rate(deliveries: DataFrame) -> DataFrame:
    """Assigned and delivered orders per courier, with the truncated whole success percentage."""
    stats = deliveries.groupBy("courier_id").agg(
        F.count("*").alias("assigned"), F.count_if(F.col("delivered")).alias("delivered")
    )
    return stats.withColumn("success_pct", truncated_percent("delivered", "assigned"))


def recipe_toppings(dish_names: DataFrame, dish_recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Each dish's standard topping names joined with ', ', in recipe order; unknown ids skipped."""
    recipes = dish_recipes.select("dish_id", id_list("toppings").alias("ids"))
    rows = dish_names.join(recipes, "dish_id", "inner").join(named_lists(recipes, toppings), "ids", "inner")
    return rows.select("dish_id", "dish_name", F.array_join("names", ", ").alias("topping_names"))


def _id_counts(lines: DataFrame, list_col: str) -> DataFrame:
    """Occurrences of each id in one list column over all lines; a task sends one row per topping at most."""
    return lines.select(F.explode(list_col).alias("topping_id")).groupBy("topping_id").agg(F.count("*").alias("times"))


def _top_toppings(lines: DataFrame, toppings: DataFrame, list_col: str) -> DataFrame:
    top = keep_top(_id_counts(lines, list_col), "times")
    return top.join(toppings, "topping_id", "inner").select("topping_name", "times")


def top_extras(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """Most frequent extra topping over all lines, ties kept; ranked by id before the name lookup."""
    return _top_toppings(lines, toppings, "extras")


def top_exclusions(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """Most frequent excluded topping over all lines, ties kept."""
    return _top_toppings(lines, toppings, "exclusions")


def approx_top_extras(lines: DataFrame, toppings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent extras with their counts.

    Topping ids come from a small lookup, so the per-id counts are exact and
    cheap: each task sums its own lines before the shuffle.  Ties at the cut
    go to the lower name.
    """
    counts = _id_counts(lines, "extras").join(toppings, "topping_id", "inner")
    return counts.orderBy(F.desc("times"), "topping_name").limit(k).select("topping_name", "times")


def _listed(label: str, names):
    """' - Label a, b' when there are names, else ''."""
    return F.when(F.size(names) > 0, F.concat(F.lit(label), F.array_join(names, ", "))).otherwise("")


def order_line_descriptions(lines: DataFrame, dish_names: DataFrame, toppings: DataFrame) -> DataFrame:
    """'Dish - Exclude a, b - Extra c' for every line with a known dish; names in list order.

    The toppings on offer become one map, in which each line looks its own
    ids up, so the lines are never shuffled.  Unknown ids are left out.
    """
    offered = toppings.where("topping_id IS NOT NULL").dropDuplicates(["topping_id"])
    by_id = offered.select(F.map_from_entries(F.collect_list(F.struct("topping_id", "topping_name")))).scalar()

    def names(ids: str):
        return F.filter(F.transform(ids, lambda i: F.try_element_at("by_id", i)), lambda name: name.isNotNull())

    rows = lines.join(dish_names, "dish_id", "inner").withColumn("by_id", by_id)
    description = F.concat("dish_name", _listed(" - Exclude ", names("exclusions")), _listed(" - Extra ", names("extras")))
    return rows.select("order_id", "customer_id", "order_time", description.alias("description"))


def topping_usage_delivered(
    lines: DataFrame, deliveries: DataFrame, dish_recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Uses of each topping in delivered lines: recipe toppings not excluded, plus every extra.

    Each task counts its own lines' toppings, so it sends one row per topping
    at most.
    """
    recipes = dish_recipes.select("dish_id", F.array_distinct(id_list("toppings")).alias("recipe"))
    rows = delivered_lines(lines, deliveries).join(recipes, "dish_id", "inner")
    used = F.concat(F.array_except("recipe", "exclusions"), F.col("extras"))
    counts = rows.select(F.explode(used).alias("topping_id")).groupBy("topping_id").agg(F.count("*").alias("times_used"))
    return counts.join(toppings, "topping_id", "inner").select("topping_id", "topping_name", "times_used")


def dish_demand_report(lines: DataFrame, deliveries: DataFrame, dish_names: DataFrame) -> DataFrame:
    """Per dish name: lines ordered, delivered, delivered with changes, and that share to 1 place."""
    flags = deliveries.where("delivered").select("order_id", F.lit(True).alias("is_delivered"))
    rows = lines.join(dish_names, "dish_id", "inner").join(flags, "order_id", "left")
    delivered = F.col("is_delivered").isNotNull()
    stats = rows.groupBy("dish_name").agg(
        F.count("*").alias("ordered"),
        F.count_if(delivered).alias("delivered"),
        F.count_if(delivered & _changed()).alias("customised"),
    )
    return stats.withColumn("customised_pct", percent("customised", "delivered", 1))


def dish_pair_cooccurrence(lines: DataFrame, dish_names: DataFrame) -> DataFrame:
    """Orders containing each unordered pair of different known dishes.

    Each order's distinct dish ids are collected into a set, which is
    merged map-side and holds at most one entry per known dish however many
    lines the order has; the pairs are generated inside that row, so there
    is no self-join of lines and the pairs per order are bounded by the dish
    catalogue, not by the order's size.
    """
    known = lines.join(dish_names.select("dish_id"), "dish_id", "left_semi")
    sets = known.groupBy("order_id").agg(F.array_sort(F.collect_set("dish_id")).alias("d"))
    n = F.size("d")
    pairs = F.flatten(
        F.transform(
            "d",
            lambda x, i: F.transform(
                F.slice("d", i + 2, F.greatest(n - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("dish_a"), y.alias("dish_b")),
            ),
        )
    )
    rows = sets.where(n > 1).select(F.explode(pairs).alias("p")).select("p.dish_a", "p.dish_b")
    return rows.groupBy("dish_a", "dish_b").agg(F.count("*").alias("orders"))


def courier_hourly_load(deliveries: DataFrame) -> DataFrame:
    """Delivered orders per courier and hour of day of pickup, for shift planning; no pickup time, no row."""
    rows = deliveries.where(F.col("delivered") & F.col("pickup_time").isNotNull())
    return rows.groupBy("courier_id", F.hour("pickup_time").alias("pickup_hour")).agg(F.count("*").alias("delivered"))


def customer_order_summary(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per customer: orders, lines, delivered orders, first and last order time."""
    per_order = lines.groupBy("customer_id", "order_id").agg(
        F.count("*").alias("units"), F.min("order_time").alias("first"), F.max("order_time").alias("last")
    )
    flags = deliveries.where("delivered").select("order_id", F.lit(True).alias("is_delivered"))
    rows = per_order.join(flags, "order_id", "left")
    return rows.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.count_if(F.col("is_delivered").isNotNull()).alias("delivered_orders"),
        F.min("first").alias("first_order_time"),
        F.max("last").alias("last_order_time"),
    )


def courier_scorecard(deliveries: DataFrame, lines: DataFrame, couriers: DataFrame) -> DataFrame:
    """One row per courier known to ``couriers`` or ``deliveries``: volume, success, wait, speed, distance."""
    delivered = F.col("delivered")
    with_speed = delivered & F.col("distance").isNotNull() & F.col("duration").isNotNull() & (F.col("duration") != 0)
    speed = (_exact_distance() * F.lit(60)) / F.col("duration").cast("decimal(10,0)")
    stats = deliveries.groupBy("courier_id").agg(
        F.count("*").alias("assigned"),
        F.count_if(delivered).alias("delivered"),
        F.avg(F.when(with_speed, speed)).alias("mean_speed"),
        F.sum(F.when(delivered, _exact_distance())).alias("km"),
    )
    waits = pickup_wait_by_courier(lines, deliveries).withColumnRenamed("avg_minutes", "avg_wait_minutes")
    rows = couriers.select("courier_id", "registration_date").join(stats, "courier_id", "full").join(
        waits, "courier_id", "left"
    )
    assigned, done = F.coalesce("assigned", F.lit(0)), F.coalesce("delivered", F.lit(0))
    return rows.select(
        "courier_id",
        "registration_date",
        assigned.cast("bigint").alias("assigned"),
        done.cast("bigint").alias("delivered"),
        F.coalesce(truncated_percent(done, assigned), F.lit(0)).cast("bigint").alias("success_pct"),
        F.col("avg_wait_minutes").cast("bigint").alias("avg_wait_minutes"),
        # The quotients are cut far behind the point; the first rounding takes that error away.
        F.round(F.round("mean_speed", 12), 2).cast("double").alias("avg_speed"),
        F.col("km").cast("double").alias("total_distance"),
    )


def approx_delivery_duration_quantiles(deliveries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of delivered durations; each value is an observed duration.

    ``percentile_approx`` keeps a mergeable quantile summary per task, with
    rank error at most n / ``accuracy``.
    """
    rows = deliveries.where(F.col("delivered") & F.col("duration").isNotNull())
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy).alias("q")
    return rows.agg(q).select(
        F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")
    )


# DuckDB statements of the same results.

_W = "WITH " + STAGED_LINES_CTE + "," + STAGED_DELIVERIES_CTE

UNITS_ORDERED_SQL = "SELECT COUNT(*) AS units FROM order_lines"
ORDERS_PLACED_SQL = "SELECT COUNT(DISTINCT order_id) AS orders FROM order_lines"

DELIVERIES_PER_COURIER_SQL = _W + """
SELECT courier_id, COUNT(DISTINCT CASE WHEN cancellation IS NULL THEN order_id END) AS delivered
FROM staged_deliveries GROUP BY courier_id
"""

DELIVERED_UNITS_BY_DISH_SQL = _W + """
SELECT n.dish_name, COUNT(*) AS units FROM staged_lines l JOIN dish_names n USING (dish_id)
WHERE l.order_id IN (SELECT order_id FROM delivered) GROUP BY n.dish_name
"""

CUSTOMER_DISH_COUNTS_SQL = """
SELECT l.customer_id, n.dish_name, COUNT(*) AS units FROM order_lines l JOIN dish_names n USING (dish_id)
GROUP BY 1, 2
"""

LARGEST_DELIVERED_ORDER_SQL = _W + """
SELECT MAX(u) AS max_units FROM (SELECT order_id, COUNT(*) AS u FROM staged_lines
  WHERE order_id IN (SELECT order_id FROM delivered) GROUP BY order_id)
"""

CUSTOMISATION_BY_CUSTOMER_SQL = _W + """
SELECT customer_id,
  COUNT(*) FILTER (WHERE len(exclusions) = 0 AND len(extras) = 0) AS unchanged,
  COUNT(*) FILTER (WHERE len(exclusions) > 0 OR len(extras) > 0) AS changed
FROM staged_lines WHERE order_id IN (SELECT order_id FROM delivered) GROUP BY customer_id
"""

FULLY_CUSTOMISED_UNITS_SQL = _W + """
SELECT COUNT(*) FILTER (WHERE len(exclusions) > 0 AND len(extras) > 0) AS units
FROM staged_lines WHERE order_id IN (SELECT order_id FROM delivered)
"""

UNITS_BY_HOUR_SQL = "SELECT CAST(hour(order_time) AS INTEGER) AS order_hour, COUNT(*) AS units FROM order_lines GROUP BY 1"
UNITS_BY_WEEKDAY_SQL = "SELECT dayname(order_time) AS weekday, COUNT(*) AS units FROM order_lines GROUP BY 1"
UNITS_BY_WEEKDAY_HOUR_SQL = """
SELECT dayname(order_time) AS weekday, CAST(hour(order_time) AS INTEGER) AS order_hour, COUNT(*) AS units
FROM order_lines GROUP BY 1, 2
"""

COURIER_SIGNUPS_BY_WEEK_SQL = """
SELECT CAST((dayofyear(registration_date) - 1 + (isodow(date_trunc('year', registration_date)) - 5 + 7) % 7) // 7 + 1
            AS INTEGER) AS signup_week,
       COUNT(*) AS couriers
FROM couriers WHERE registration_date IS NOT NULL GROUP BY 1
"""

_WAITS = _W + """,
o AS (SELECT order_id, COUNT(*) AS units, MIN(order_time) AS order_time FROM staged_lines GROUP BY order_id),
w AS (SELECT d.order_id, d.courier_id, o.units, date_diff('minute', o.order_time, d.pickup_time) AS wait
      FROM delivered d JOIN o USING (order_id) WHERE d.pickup_time IS NOT NULL)
"""

PICKUP_WAIT_BY_COURIER_SQL = _WAITS + """
SELECT courier_id, CAST(SUM(wait) // COUNT(*) AS BIGINT) AS avg_minutes FROM w GROUP BY courier_id
"""

PREP_TIME_BY_ORDER_SIZE_SQL = _WAITS + """
SELECT units, CAST(SUM(wait) // COUNT(*) AS BIGINT) AS avg_minutes FROM w GROUP BY units
"""

DISTANCE_BY_CUSTOMER_SQL = _W + """,
r AS (SELECT l.customer_id, CAST(d.distance_exact * 10000000000 AS HUGEINT) AS km
      FROM staged_lines l JOIN delivered d USING (order_id) WHERE d.distance_exact IS NOT NULL)
SELECT customer_id,
  CAST((2 * SUM(km) * 100 + COUNT(*) * 10000000000) // (2 * COUNT(*) * 10000000000) AS DOUBLE) / 100 AS avg_distance
FROM r GROUP BY customer_id
"""

DELIVERY_DURATION_RANGE_SQL = _W + """
SELECT CAST(MAX(duration) - MIN(duration) AS INTEGER) AS range_minutes FROM delivered WHERE duration IS NOT NULL
"""

DELIVERY_SPEEDS_SQL = _W + """
SELECT courier_id, order_id, distance, duration, ROUND(duration / 60.0, 2) AS hours,
  CASE WHEN duration <> 0 THEN
    CAST((2 * CAST(distance_exact * 10000000000 AS HUGEINT) * 60 * 100 + CAST(duration AS HUGEINT) * 10000000000)
         // (2 * CAST(duration AS HUGEINT) * 10000000000) AS DOUBLE) / 100 END AS speed
FROM delivered WHERE distance IS NOT NULL AND duration IS NOT NULL ORDER BY courier_id, order_id
"""

COURIER_SUCCESS_RATE_SQL = _W + """
SELECT courier_id, COUNT(DISTINCT order_id) AS assigned,
  COUNT(DISTINCT CASE WHEN cancellation IS NULL THEN order_id END) AS delivered,
  CAST(100 * COUNT(DISTINCT CASE WHEN cancellation IS NULL THEN order_id END) // COUNT(DISTINCT order_id) AS BIGINT)
    AS success_pct
FROM staged_deliveries GROUP BY courier_id
"""

RECIPE_TOPPINGS_SQL = """
WITH r AS (SELECT dish_id, unnest(list_transform(list_filter(list_transform(string_split(toppings, ','), lambda t: trim(t)),
             lambda t: regexp_matches(t, '^[0-9]+$')), lambda t: TRY_CAST(t AS INTEGER))) AS topping_id,
             generate_subscripts(list_filter(list_transform(string_split(toppings, ','), lambda t: trim(t)),
             lambda t: regexp_matches(t, '^[0-9]+$')), 1) AS pos
           FROM dish_recipes)
SELECT n.dish_id, n.dish_name, string_agg(t.topping_name, ', ' ORDER BY r.pos) AS topping_names
FROM dish_names n JOIN r USING (dish_id) JOIN toppings t ON t.topping_id = r.topping_id
GROUP BY n.dish_id, n.dish_name
"""

_TOP = """,
c AS (SELECT x AS topping_id, COUNT(*) AS times FROM (SELECT unnest({col}) AS x FROM staged_lines) GROUP BY x)
SELECT t.topping_name, c.times FROM c JOIN toppings t USING (topping_id) WHERE c.times = (SELECT MAX(times) FROM c)
"""
TOP_EXTRAS_SQL = "WITH " + STAGED_LINES_CTE + _TOP.format(col="extras")
TOP_EXCLUSIONS_SQL = "WITH " + STAGED_LINES_CTE + _TOP.format(col="exclusions")

ORDER_LINE_DESCRIPTIONS_SQL = "WITH " + STAGED_LINES_CTE + """,
tm AS (SELECT map(list(topping_id), list(topping_name)) AS m FROM toppings),
x AS (SELECT l.order_id, l.customer_id, l.order_time, n.dish_name,
        list_transform(list_filter(l.exclusions, lambda i: tm.m[i] IS NOT NULL), lambda i: tm.m[i]) AS ex,
        list_transform(list_filter(l.extras, lambda i: tm.m[i] IS NOT NULL), lambda i: tm.m[i]) AS ext
      FROM staged_lines l JOIN dish_names n USING (dish_id), tm)
SELECT order_id, customer_id, order_time,
  dish_name || CASE WHEN len(ex) > 0 THEN ' - Exclude ' || array_to_string(ex, ', ') ELSE '' END
            || CASE WHEN len(ext) > 0 THEN ' - Extra ' || array_to_string(ext, ', ') ELSE '' END AS description
FROM x
"""

TOPPING_USAGE_DELIVERED_SQL = _W + """,
r AS (SELECT dish_id, list_distinct(list_transform(list_filter(list_transform(string_split(toppings, ','), lambda t: trim(t)),
        lambda t: regexp_matches(t, '^[0-9]+$')), lambda t: TRY_CAST(t AS INTEGER))) AS recipe FROM dish_recipes),
u AS (SELECT unnest(list_concat(list_filter(r.recipe, lambda x: NOT list_contains(l.exclusions, x)), l.extras)) AS topping_id
      FROM staged_lines l JOIN r USING (dish_id) WHERE l.order_id IN (SELECT order_id FROM delivered))
SELECT topping_id, t.topping_name, COUNT(*) AS times_used FROM u JOIN toppings t USING (topping_id)
GROUP BY topping_id, t.topping_name
"""

DISH_DEMAND_REPORT_SQL = _W + """,
r AS (SELECT n.dish_name, l.order_id IN (SELECT order_id FROM delivered) AS dlv,
             len(l.exclusions) > 0 OR len(l.extras) > 0 AS chg
      FROM staged_lines l JOIN dish_names n USING (dish_id)),
s AS (SELECT dish_name, COUNT(*) AS ordered, COUNT(*) FILTER (WHERE dlv) AS delivered,
             COUNT(*) FILTER (WHERE dlv AND chg) AS customised FROM r GROUP BY dish_name)
SELECT dish_name, ordered, delivered, customised,
  CASE WHEN delivered > 0 THEN
    CAST(CAST((2 * customised * 1000 + delivered) // (2 * delivered) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(4,1)) END
    AS customised_pct
FROM s
"""

DISH_PAIR_COOCCURRENCE_SQL = """
WITH k AS (SELECT DISTINCT l.order_id, l.dish_id FROM order_lines l JOIN dish_names n USING (dish_id))
SELECT a.dish_id AS dish_a, b.dish_id AS dish_b, COUNT(*) AS orders
FROM k a JOIN k b ON a.order_id = b.order_id AND a.dish_id < b.dish_id GROUP BY 1, 2
"""

COURIER_HOURLY_LOAD_SQL = _W + """
SELECT courier_id, CAST(hour(pickup_time) AS INTEGER) AS pickup_hour, COUNT(*) AS delivered
FROM staged_deliveries WHERE cancellation IS NULL AND pickup_time IS NOT NULL GROUP BY 1, 2
"""

CUSTOMER_ORDER_SUMMARY_SQL = _W + """
SELECT customer_id, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS units,
  COUNT(DISTINCT CASE WHEN order_id IN (SELECT order_id FROM delivered) THEN order_id END) AS delivered_orders,
  MIN(order_time) AS first_order_time, MAX(order_time) AS last_order_time
FROM staged_lines GROUP BY customer_id
"""

COURIER_SCORECARD_SQL = _WAITS + """,
s AS (SELECT courier_id, COUNT(DISTINCT order_id) AS assigned,
        COUNT(DISTINCT CASE WHEN cancellation IS NULL THEN order_id END) AS delivered,
        AVG(CASE WHEN cancellation IS NULL AND distance IS NOT NULL AND duration IS NOT NULL AND duration <> 0
                 THEN distance_exact * 60 / duration END) AS mean_speed,
        SUM(CASE WHEN cancellation IS NULL THEN distance_exact END) AS km
      FROM staged_deliveries GROUP BY courier_id),
wt AS (SELECT courier_id, CAST(SUM(wait) // COUNT(*) AS BIGINT) AS avg_wait_minutes FROM w GROUP BY courier_id),
ids AS (SELECT courier_id FROM couriers UNION SELECT courier_id FROM staged_deliveries)
SELECT ids.courier_id, c.registration_date, CAST(coalesce(s.assigned, 0) AS BIGINT) AS assigned,
  CAST(coalesce(s.delivered, 0) AS BIGINT) AS delivered,
  CAST(coalesce(100 * s.delivered // s.assigned, 0) AS BIGINT) AS success_pct,
  wt.avg_wait_minutes, ROUND(s.mean_speed, 2) AS avg_speed, CAST(s.km AS DOUBLE) AS total_distance
FROM ids LEFT JOIN couriers c USING (courier_id) LEFT JOIN s USING (courier_id) LEFT JOIN wt USING (courier_id)
"""


def _lines_and_deliveries(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    order_lines, deliveries = load_many(spark, root, "order_lines", "deliveries")
    return clean_order_lines(order_lines), staged_deliveries(deliveries)


def run_units_ordered(spark: SparkSession, root: str) -> DataFrame:
    return units_ordered(clean_order_lines(load(spark, root, "order_lines")))


def run_orders_placed(spark: SparkSession, root: str) -> DataFrame:
    return orders_placed(load(spark, root, "order_lines"))


def run_deliveries_per_courier(spark: SparkSession, root: str) -> DataFrame:
    return deliveries_per_courier(staged_deliveries(load(spark, root, "deliveries")))


def run_delivered_units_by_dish(spark: SparkSession, root: str) -> DataFrame:
    return delivered_units_by_dish(*_lines_and_deliveries(spark, root), load(spark, root, "dish_names"))


def run_customer_dish_counts(spark: SparkSession, root: str) -> DataFrame:
    return customer_dish_counts(load(spark, root, "order_lines"), load(spark, root, "dish_names"))


def run_largest_delivered_order(spark: SparkSession, root: str) -> DataFrame:
    return largest_delivered_order(*_lines_and_deliveries(spark, root))


def run_customisation_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return customisation_by_customer(*_lines_and_deliveries(spark, root))


def run_fully_customised_units(spark: SparkSession, root: str) -> DataFrame:
    return fully_customised_units(*_lines_and_deliveries(spark, root))


def run_units_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return units_by_hour(load(spark, root, "order_lines"))


def run_units_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return units_by_weekday(load(spark, root, "order_lines"))


def run_units_by_weekday_hour(spark: SparkSession, root: str) -> DataFrame:
    return units_by_weekday_hour(load(spark, root, "order_lines"))


def run_courier_signups_by_week(spark: SparkSession, root: str) -> DataFrame:
    return courier_signups_by_week(load(spark, root, "couriers"))


def run_pickup_wait_by_courier(spark: SparkSession, root: str) -> DataFrame:
    return pickup_wait_by_courier(*_lines_and_deliveries(spark, root))


def run_prep_time_by_order_size(spark: SparkSession, root: str) -> DataFrame:
    return prep_time_by_order_size(*_lines_and_deliveries(spark, root))


def run_distance_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return distance_by_customer(*_lines_and_deliveries(spark, root))


def run_delivery_duration_range(spark: SparkSession, root: str) -> DataFrame:
    return delivery_duration_range(staged_deliveries(load(spark, root, "deliveries")))


def run_delivery_speeds(spark: SparkSession, root: str) -> DataFrame:
    return delivery_speeds(staged_deliveries(load(spark, root, "deliveries")))


def run_courier_success_rate(spark: SparkSession, root: str) -> DataFrame:
    return courier_success_rate(staged_deliveries(load(spark, root, "deliveries")))


def run_recipe_toppings(spark: SparkSession, root: str) -> DataFrame:
    return recipe_toppings(*load_many(spark, root, "dish_names", "dish_recipes", "toppings"))


def run_top_extras(spark: SparkSession, root: str) -> DataFrame:
    return top_extras(clean_order_lines(load(spark, root, "order_lines")), load(spark, root, "toppings"))


def run_top_exclusions(spark: SparkSession, root: str) -> DataFrame:
    return top_exclusions(clean_order_lines(load(spark, root, "order_lines")), load(spark, root, "toppings"))


def run_approx_top_extras(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_extras(clean_order_lines(load(spark, root, "order_lines")), load(spark, root, "toppings"))


def run_order_line_descriptions(spark: SparkSession, root: str) -> DataFrame:
    lines = clean_order_lines(load(spark, root, "order_lines"))
    return order_line_descriptions(lines, *load_many(spark, root, "dish_names", "toppings"))


def run_topping_usage_delivered(spark: SparkSession, root: str) -> DataFrame:
    return topping_usage_delivered(*_lines_and_deliveries(spark, root), *load_many(spark, root, "dish_recipes", "toppings"))


def run_dish_demand_report(spark: SparkSession, root: str) -> DataFrame:
    return dish_demand_report(*_lines_and_deliveries(spark, root), load(spark, root, "dish_names"))


def run_dish_pair_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return dish_pair_cooccurrence(load(spark, root, "order_lines"), load(spark, root, "dish_names"))


def run_courier_hourly_load(spark: SparkSession, root: str) -> DataFrame:
    return courier_hourly_load(staged_deliveries(load(spark, root, "deliveries")))


def run_customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    return customer_order_summary(*_lines_and_deliveries(spark, root))


def run_courier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    lines, deliveries = _lines_and_deliveries(spark, root)
    return courier_scorecard(deliveries, lines, load(spark, root, "couriers"))


def run_approx_delivery_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_delivery_duration_quantiles(staged_deliveries(load(spark, root, "deliveries")))
