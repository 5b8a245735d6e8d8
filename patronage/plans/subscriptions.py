"""Subscription lifecycle analyses over plan-change histories.

``subscriptions`` has one row per plan change; a plan lasts until the
customer's next change, ordered by ``start_date`` then ``plan_id``.  Exact
repeated rows are one change.  Plans are chosen by name; churn is a plan.
Percentages divide by all distinct customers ever seen, whatever the date
filter, and round half away from zero.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.calendar import month_start
from patronage.functions.numeric import integer_mean, percent
from patronage.operators.history import CHANGE_ORDER, distinct_changes, latest_change, plan_ids, with_next
from patronage.sources.tables import load_many

# Paid plans, by name, for trial outcomes.
PAID_PLANS = ("basic monthly", "pro monthly", "pro annual")


def _day_number(c: str):
    return F.datediff(F.col(c), F.lit(dt.date(1970, 1, 1))).cast("bigint")


def _all_customers(subscriptions: DataFrame):
    """Distinct customers ever, as a scalar subquery."""
    return subscriptions.select(F.count_distinct("customer_id")).scalar()


def named_changes(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Distinct changes with the names of their plan and of the next change's plan."""
    names = plans.select("plan_id", "plan_name")
    after = names.select(F.col("plan_id").alias("next_plan_id"), F.col("plan_name").alias("next_plan_name"))
    return with_next(subscriptions).join(names, "plan_id", "left").join(after, "next_plan_id", "left")


def subscriber_count(subscriptions: DataFrame) -> DataFrame:
    """Distinct customers ever subscribed."""
    return subscriptions.agg(F.count_distinct("customer_id").alias("customers"))


def approx_subscriber_count(subscriptions: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct customers from a mergeable DataSketches HLL sketch.

    Each task sketches its rows and only the sketches are shuffled.  With
    ``lg_config_k`` = 16 the relative standard error is about 0.4%; register
    maxima do not depend on merge order, so the estimate is the same on every
    run.  Spark's ``approx_count_distinct`` at that precision was about 30
    times slower here.
    """
    sketch = F.hll_sketch_agg("customer_id", lg_config_k)
    return subscriptions.agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("customers"))


def plan_starts_by_month(
    subscriptions: DataFrame, plans: DataFrame, plan: str = "trial", merge_years: bool = False
) -> DataFrame:
    """Starts of one plan per calendar month (first day of the month), or per month number if ``merge_years``."""
    rows = distinct_changes(subscriptions).join(plan_ids(plans, plan), "plan_id", "left_semi")
    month = F.month("start_date").cast("int") if merge_years else month_start("start_date")
    return rows.groupBy(month.alias("month")).agg(F.count("*").alias("starts"))


def plan_starts_since(subscriptions: DataFrame, plans: DataFrame, since: dt.date = dt.date(2021, 1, 1)) -> DataFrame:
    """Plan changes on or after ``since`` per plan, sorted by plan id."""
    rows = distinct_changes(subscriptions).where(F.col("start_date") >= F.lit(since))
    counts = rows.groupBy("plan_id").agg(F.count("*").alias("starts"))
    return counts.join(plans, "plan_id", "inner").select("plan_id", "plan_name", "starts").orderBy("plan_id")


def churn_rate(subscriptions: DataFrame, plans: DataFrame, churn: str = "churn") -> DataFrame:
    """Churn rows (a customer churning twice counts twice) and their share of all customers, to 1 place."""
    rows = distinct_changes(subscriptions).join(plans.select("plan_id", "plan_name"), "plan_id", "left")
    stats = rows.agg(
        F.count_if(F.col("plan_name") == churn).alias("churned"), F.count_distinct("customer_id").alias("n")
    )
    return stats.select("churned", percent("churned", "n", 1).alias("churn_pct"))


def churn_after_trial(
    subscriptions: DataFrame, plans: DataFrame, trial: str = "trial", churn: str = "churn", truncate: bool = False
) -> DataFrame:
    """Trial rows whose next change is churn, and their share of all customers as a whole percentage."""
    rows = named_changes(subscriptions, plans)
    hit = (F.col("plan_name") == trial) & (F.col("next_plan_name") == churn)
    stats = rows.agg(F.count_if(hit).alias("churned"), F.count_distinct("customer_id").alias("n"))
    if truncate:
        pct = F.call_function("div", F.col("churned") * 100, F.col("n"))
    else:
        pct = percent("churned", "n", 0)
    return stats.select("churned", pct.cast("bigint").alias("churn_pct"))


def next_plan_breakdown(subscriptions: DataFrame, plans: DataFrame, after: str = "trial") -> DataFrame:
    """Plans that follow a trial (trials with no next change left out), with share of all customers."""
    rows = named_changes(subscriptions, plans).where(
        (F.col("plan_name") == after) & F.col("next_plan_id").isNotNull()
    )
    counts = rows.groupBy(F.col("next_plan_name").alias("next_plan")).agg(F.count("*").alias("customers"))
    return counts.withColumn("pct", percent("customers", _all_customers(subscriptions), 1))


def current_plans(subscriptions: DataFrame, as_of: dt.date, include_day: bool = True) -> DataFrame:
    """Each customer's last change on or before ``as_of`` (strictly before unless ``include_day``)."""
    cut = F.col("start_date") <= F.lit(as_of) if include_day else F.col("start_date") < F.lit(as_of)
    return latest_change(subscriptions.where(cut))


def plan_mix_as_of(
    subscriptions: DataFrame, plans: DataFrame, as_of: dt.date = dt.date(2020, 12, 31), include_day: bool = True
) -> DataFrame:
    """Customers per current plan on ``as_of``, churn included, with share of all customers; sorted by plan."""
    counts = current_plans(subscriptions, as_of, include_day).groupBy("plan_id").agg(F.count("*").alias("customers"))
    rows = counts.join(plans, "plan_id", "inner")
    pct = percent("customers", _all_customers(subscriptions), 1)
    return rows.select("plan_id", "plan_name", "customers", pct.alias("pct")).orderBy("plan_id")


def plan_adopters(subscriptions: DataFrame, plans: DataFrame, year: int = 2020, plan: str = "pro annual") -> DataFrame:
    """Distinct customers starting ``plan`` in ``year``, whatever came before.

    The year is a half-open date range, which Parquet can prune, unlike ``year(d) = y``.
    """
    in_year = (F.col("start_date") >= F.lit(dt.date(year, 1, 1))) & (F.col("start_date") < F.lit(dt.date(year + 1, 1, 1)))
    rows = subscriptions.where(in_year).join(plan_ids(plans, plan), "plan_id", "left_semi")
    return rows.agg(F.count_distinct("customer_id").alias("customers"))


def _milestone_cells(subscriptions: DataFrame, plans: DataFrame, name: str, prefix: str) -> DataFrame:
    """Distinct change days of one plan per customer, with how many distinct changes fall on each."""
    rows = distinct_changes(subscriptions).join(plan_ids(plans, name), "plan_id", "left_semi")
    return rows.groupBy("customer_id", F.col("start_date").alias(f"{prefix}_date")).agg(F.count("*").alias(f"{prefix}_n"))


def days_to_upgrade(
    subscriptions: DataFrame, plans: DataFrame, origin: str = "trial", target: str = "pro annual"
) -> DataFrame:
    """Integer mean of the gaps over every (origin row, target row) pair of a customer, in either order.

    The pairs are never listed: per customer, the gaps over all pairs sum to
    ``n_origin * sum(target days) - n_target * sum(origin days)`` and number
    ``n_origin * n_target``, so one aggregate per customer suffices.
    """
    rows = distinct_changes(subscriptions).join(plans.select("plan_id", "plan_name"), "plan_id", "inner")
    is_o, is_t = F.col("plan_name") == origin, F.col("plan_name") == target
    day = _day_number("start_date")
    per = rows.where(is_o | is_t).groupBy("customer_id").agg(
        F.count_if(is_o).alias("no"),
        F.sum(F.when(is_o, day)).alias("so"),
        F.count_if(is_t).alias("nt"),
        F.sum(F.when(is_t, day)).alias("st"),
    )
    pair = per.where((F.col("no") > 0) & (F.col("nt") > 0))
    total = pair.agg(
        F.sum(F.col("no") * F.col("st") - F.col("nt") * F.col("so")).alias("gaps"),
        F.sum(F.col("no") * F.col("nt")).alias("pairs"),
    )
    return total.select(integer_mean("gaps", "pairs").alias("avg_days"))


def days_to_upgrade_histogram(
    subscriptions: DataFrame,
    plans: DataFrame,
    origin: str = "trial",
    target: str = "pro annual",
    width: int = 30,
    right_closed: bool = True,
) -> DataFrame:
    """The origin-to-target gaps of every pair in ``width``-day buckets, sorted by bucket.

    With ``right_closed`` bucket k holds gaps (k*width, (k+1)*width], the
    first also 0 and below, labelled '0-30 days', '31-60 days', ...  Without
    it bucket k holds [k*width, (k+1)*width) under the labels '1-30 days',
    '31-60 days', ...  Pairs are formed between per-day cells, each weighted
    by its count, so a customer contributes at most (days with origin) x
    (days with target) rows however many repeated rows they have.
    """
    o = _milestone_cells(subscriptions, plans, origin, "o")
    t = _milestone_cells(subscriptions, plans, target, "t")
    pairs = o.join(t, "customer_id", "inner")
    gap = F.datediff("t_date", "o_date")
    k = F.call_function("div", F.greatest(gap - 1, F.lit(0)), F.lit(width)) if right_closed else F.call_function("div", gap, F.lit(width))
    counted = pairs.groupBy(k.alias("k")).agg(F.sum(F.col("o_n") * F.col("t_n")).cast("bigint").alias("customers"))
    low = F.col("k") * width + 1
    high = (F.col("k") + 1) * width
    if right_closed:
        label = F.when(F.col("k") == 0, F.lit(f"0-{width} days")).otherwise(
            F.concat_ws("", low.cast("string"), F.lit("-"), high.cast("string"), F.lit(" days"))
        )
    else:
        label = F.concat_ws("", low.cast("string"), F.lit("-"), high.cast("string"), F.lit(" days"))
    return counted.orderBy("k").select(label.alias("bucket"), "customers")


def plan_switchers(
    subscriptions: DataFrame,
    plans: DataFrame,
    year: int = 2020,
    origin: str = "pro monthly",
    target: str = "basic monthly",
) -> DataFrame:
    """Distinct customers whose ``origin`` change is followed directly by ``target`` starting in ``year``."""
    rows = named_changes(subscriptions, plans)
    in_year = (F.col("next_start_date") >= F.lit(dt.date(year, 1, 1))) & (
        F.col("next_start_date") < F.lit(dt.date(year + 1, 1, 1))
    )
    hit = rows.where((F.col("plan_name") == origin) & (F.col("next_plan_name") == target) & in_year)
    return hit.agg(F.count_distinct("customer_id").alias("customers"))


def plan_intervals(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Validity intervals: each distinct change with its end (the next start) and the plan that followed."""
    rows = with_next(subscriptions).join(plans.select("plan_id", "plan_name"), "plan_id", "left")
    return rows.select(
        "customer_id",
        "plan_id",
        "plan_name",
        "start_date",
        F.col("next_start_date").alias("end_date"),
        "next_plan_id",
    )


def monthly_plan_mix(
    subscriptions: DataFrame,
    plans: DataFrame,
    first: dt.date = dt.date(2020, 1, 31),
    last: dt.date = dt.date(2021, 12, 31),
) -> DataFrame:
    """The plan mix at every month end from ``first`` to ``last`` (change days counted in).

    Each interval [start, end) is expanded to the month ends it contains,
    clipped to the report range, so a customer yields at most one row per
    month end in total, however many changes they made.
    """
    iv = plan_intervals(subscriptions, plans)
    lo = F.greatest(month_start("start_date"), F.lit(first.replace(day=1)))
    end_day = F.coalesce(F.date_sub("end_date", 1), F.lit(last))
    hi = F.least(month_start(end_day), F.lit(last.replace(day=1)))
    months = F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))
    ends = iv.where(lo <= hi).select("plan_id", "start_date", "end_date", F.explode(months).alias("m"))
    ends = ends.withColumn("as_of", F.last_day("m"))
    open_on = (
        (F.col("as_of") >= F.col("start_date"))
        & (F.col("end_date").isNull() | (F.col("as_of") < F.col("end_date")))
        & F.col("as_of").between(F.lit(first), F.lit(last))
    )
    counted = ends.where(open_on).groupBy("as_of", "plan_id").agg(F.count("*").alias("customers"))
    out = counted.join(plans.select("plan_id", "plan_name"), "plan_id", "inner")
    pct = percent("customers", _all_customers(subscriptions), 1)
    return out.select("as_of", "plan_id", "plan_name", "customers", pct.alias("pct"))


def plan_tenure_stats(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Closed intervals per plan with mean and longest tenure in days (same-day changes are 0)."""
    iv = plan_intervals(subscriptions, plans).where(F.col("end_date").isNotNull())
    tenure = F.datediff("end_date", "start_date")
    return iv.groupBy("plan_id", "plan_name").agg(
        F.count("*").alias("intervals"),
        F.avg(tenure).cast("double").alias("mean_days"),
        F.max(tenure).cast("int").alias("max_days"),
    )


def reactivation_after_churn(subscriptions: DataFrame, plans: DataFrame, churn: str = "churn") -> DataFrame:
    """Returns after churn per plan returned to: distinct customers and number of returns."""
    rows = named_changes(subscriptions, plans).where(
        (F.col("plan_name") == churn) & F.col("next_plan_id").isNotNull()
    )
    return rows.groupBy(F.col("next_plan_name").alias("return_plan")).agg(
        F.count_distinct("customer_id").alias("customers"), F.count("*").alias("returns")
    )


def trial_cohort_outcomes(
    subscriptions: DataFrame,
    plans: DataFrame,
    trial: str = "trial",
    paid: Sequence[str] = PAID_PLANS,
    churn: str = "churn",
) -> DataFrame:
    """Per trial start month: trials, and how many moved to a paid plan, churned, or have no next change."""
    rows = named_changes(subscriptions, plans).where(F.col("plan_name") == trial)
    nxt = F.col("next_plan_name")
    return rows.groupBy(month_start("start_date").alias("trial_month")).agg(
        F.count("*").alias("trials"),
        F.count_if(nxt.isin(*paid)).alias("to_paid"),
        F.count_if(nxt == churn).alias("to_churn"),
        F.count_if(F.col("next_plan_id").isNull()).alias("open"),
    )


# Paid plans whose name holds this word bill once every twelve months; other paid plans bill monthly.
ANNUAL_WORD = "annual"


def subscription_payments(subscriptions: DataFrame, plans: DataFrame, until: dt.date | None = None) -> DataFrame:
    """One row per charge: customer, plan, payment date and amount.

    A paid plan charges its price on its start day and again every billing
    period (12 months for annual plans, else one month) while it lasts:
    strictly before the customer's next change.  A plan still held is billed
    up to the latest change in the table.  A date given as ``until`` ends all
    billing on that day.  Period dates keep the start's day of month, clamped to
    short months.  Plans with no price or price 0 charge nothing.  Each
    interval expands to its own billing dates, so a customer contributes at
    most one row per month of history.
    """
    prices = plans.select("plan_id", "price")
    iv = plan_intervals(subscriptions, plans).join(prices, "plan_id", "inner").where(F.col("price") > 0)
    step = F.when(F.col("plan_name").contains(ANNUAL_WORD), F.lit(12)).otherwise(F.lit(1))
    newest = subscriptions.select(F.max("start_date")).scalar() if until is None else F.lit(until)
    last = F.coalesce(F.date_sub("end_date", 1), newest)
    last = last if until is None else F.least(last, newest)
    periods = (F.floor(F.months_between(last, "start_date") / step) + 1).cast("int")
    bounded = iv.select("customer_id", "plan_id", "plan_name", "price", "start_date", step.alias("step"),
                        last.alias("last"), periods.alias("periods")).where(F.col("last") >= F.col("start_date"))
    charges = bounded.select(
        "customer_id", "plan_id", "plan_name", "price", "start_date", "step", "last",
        F.explode(F.sequence(F.lit(0), F.col("periods"))).alias("k"),
    )
    dated = charges.select(
        "customer_id", "plan_id", "plan_name", "last",
        F.add_months("start_date", F.col("k") * F.col("step")).alias("payment_date"),
        F.col("price").alias("amount"),
    )
    return dated.where(F.col("payment_date") <= F.col("last")).drop("last")


def monthly_subscription_revenue(subscriptions: DataFrame, plans: DataFrame, until: dt.date | None = None) -> DataFrame:
    """Charges, paying customers and revenue per calendar month (first day of the month)."""
    pays = subscription_payments(subscriptions, plans, until)
    return pays.groupBy(month_start("payment_date").alias("month")).agg(
        F.count("*").alias("payments"),
        F.count_distinct("customer_id").alias("paying_customers"),
        F.sum("amount").cast("decimal(18,2)").alias("revenue"),
    )


def customer_lifetime_plan_paths(subscriptions: DataFrame, plans: DataFrame, separator: str = " > ") -> DataFrame:
    """How many customers followed each full sequence of plan names.

    A customer's distinct changes are collected in (start_date, plan_id)
    order; after de-duplication that is at most one entry per plan per day.
    """
    rows = distinct_changes(subscriptions).join(plans.select("plan_id", "plan_name"), "plan_id", "left")
    steps = F.array_sort(F.collect_list(F.struct(*CHANGE_ORDER, "plan_name")))
    per = rows.groupBy("customer_id").agg(steps.alias("s"))
    path = F.array_join(F.transform("s", lambda x: x["plan_name"]), separator)
    return per.groupBy(path.alias("path")).agg(F.count("*").alias("customers"))


STEADY_STATE_TOLERANCE = 1e-12


def plan_transition_steady_state(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Long-run share of customers per plan implied by observed plan-to-plan transitions.

    Transition counts are aggregated in Spark to at most one row per pair of
    plans; that small matrix, with the list of plans, forms a single group
    whose stationary distribution is found by power iteration from equal
    shares.  A plan with no observed next change stays in itself.  The
    pandas step is nested so that it ships to executors by value.
    """

    def _stationary(pdf: pd.DataFrame) -> pd.DataFrame:
        """Power iteration on one plan-by-plan count matrix (rows: kind, i, j, n)."""
        ids = sorted(int(i) for i in pdf.loc[pdf["kind"] == "plan", "i"])
        index = {p: k for k, p in enumerate(ids)}
        counts = np.zeros((len(ids), len(ids)))
        for i, j, n in pdf.loc[pdf["kind"] == "edge", ["i", "j", "n"]].itertuples(index=False):
            if int(i) in index and int(j) in index:
                counts[index[int(i)], index[int(j)]] += n
        totals = counts.sum(axis=1)
        p = np.eye(len(ids))
        moving = totals > 0
        p[moving] = counts[moving] / totals[moving, None]
        x = np.full(len(ids), 1.0 / len(ids)) if ids else np.zeros(0)
        for _ in range(1_000_000):
            nxt = x @ p
            if np.max(np.abs(nxt - x), initial=0.0) <= tolerance:
                x = nxt
                break
            x = nxt
        else:
            raise ValueError("the plan shares do not settle: customers keep moving in a cycle")
        return pd.DataFrame({"plan_id": np.array(ids, dtype="int32"), "share": x.astype("float64")})

    tolerance = STEADY_STATE_TOLERANCE
    edges = (
        with_next(subscriptions)
        .where(F.col("next_plan_id").isNotNull())
        .groupBy(F.col("plan_id").alias("i"), F.col("next_plan_id").alias("j"))
        .agg(F.count("*").cast("double").alias("n"))
        .select(F.lit("edge").alias("kind"), "i", "j", "n")
    )
    nodes = plans.select(
        F.lit("plan").alias("kind"), F.col("plan_id").alias("i"), F.lit(None).cast("int").alias("j"), F.lit(0.0).alias("n")
    )
    matrix = edges.unionByName(nodes)
    shares = matrix.groupBy(F.lit(0).alias("g")).applyInPandas(
        lambda key, pdf: _stationary(pdf), schema="plan_id int, share double"
    )
    return shares.join(plans.select("plan_id", "plan_name"), "plan_id", "inner").select("plan_id", "plan_name", "share")


# DuckDB statements of the same results.

_NEXT = """
WITH d AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions),
n AS (SELECT d.*, LEAD(plan_id) OVER w AS next_plan_id, LEAD(start_date) OVER w AS next_start_date
      FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id)),
nn AS (SELECT n.*, p.plan_name, q.plan_name AS next_plan_name FROM n
       LEFT JOIN plans p ON p.plan_id = n.plan_id LEFT JOIN plans q ON q.plan_id = n.next_plan_id),
tot AS (SELECT COUNT(DISTINCT customer_id) AS c FROM subscriptions)
"""


def _pct_sql(part: str, whole: str, places: int) -> str:
    unit = 10**places
    q = f"((2 * CAST({part} AS HUGEINT) * 100 * {unit} + {whole}) // (2 * {whole}))"
    if places == 0:
        return f"CAST({q} AS BIGINT)"
    return f"CAST(CAST({q} AS DECIMAL(18,0)) * {1 / unit} AS DECIMAL(4,{places}))"


SUBSCRIBER_COUNT_SQL = "SELECT COUNT(DISTINCT customer_id) AS customers FROM subscriptions"

PLAN_STARTS_BY_MONTH_SQL = _NEXT + """
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month, COUNT(*) AS starts FROM nn
WHERE plan_name = 'trial' GROUP BY 1
"""

PLAN_STARTS_SINCE_SQL = _NEXT + """
SELECT d.plan_id, p.plan_name, COUNT(*) AS starts FROM d JOIN plans p USING (plan_id)
WHERE d.start_date >= DATE '2021-01-01' GROUP BY 1, 2 ORDER BY 1
"""

CHURN_RATE_SQL = _NEXT + f"""
SELECT COUNT(*) FILTER (WHERE plan_name = 'churn') AS churned,
  {_pct_sql("COUNT(*) FILTER (WHERE plan_name = 'churn')", "(SELECT c FROM tot)", 1)} AS churn_pct
FROM nn
"""

CHURN_AFTER_TRIAL_SQL = _NEXT + f"""
SELECT COUNT(*) FILTER (WHERE plan_name = 'trial' AND next_plan_name = 'churn') AS churned,
  {_pct_sql("COUNT(*) FILTER (WHERE plan_name = 'trial' AND next_plan_name = 'churn')", "(SELECT c FROM tot)", 0)}
    AS churn_pct
FROM nn
"""

NEXT_PLAN_BREAKDOWN_SQL = _NEXT + f"""
SELECT next_plan_name AS next_plan, COUNT(*) AS customers,
  {_pct_sql("COUNT(*)", "(SELECT c FROM tot)", 1)} AS pct
FROM nn WHERE plan_name = 'trial' AND next_plan_id IS NOT NULL GROUP BY 1
"""

PLAN_MIX_AS_OF_SQL = _NEXT + f""",
cur AS (SELECT customer_id, arg_max(plan_id, (start_date, plan_id)) AS plan_id FROM d
        WHERE start_date <= DATE '2020-12-31' GROUP BY customer_id)
SELECT cur.plan_id, p.plan_name, COUNT(*) AS customers, {_pct_sql("COUNT(*)", "(SELECT c FROM tot)", 1)} AS pct
FROM cur JOIN plans p USING (plan_id) GROUP BY 1, 2 ORDER BY 1
"""

PLAN_ADOPTERS_SQL = """
SELECT COUNT(DISTINCT s.customer_id) AS customers FROM subscriptions s JOIN plans p USING (plan_id)
WHERE p.plan_name = 'pro annual' AND s.start_date >= DATE '2020-01-01' AND s.start_date < DATE '2021-01-01'
"""

_PAIRS = _NEXT + """,
o AS (SELECT customer_id, start_date FROM nn WHERE plan_name = 'trial'),
t AS (SELECT customer_id, start_date FROM nn WHERE plan_name = 'pro annual'),
g AS (SELECT t.start_date - o.start_date AS gap FROM o JOIN t USING (customer_id))
"""

DAYS_TO_UPGRADE_SQL = _PAIRS + "SELECT CAST(SUM(gap) // COUNT(*) AS BIGINT) AS avg_days FROM g"

DAYS_TO_UPGRADE_HISTOGRAM_SQL = _PAIRS + """,
b AS (SELECT greatest(gap - 1, 0) // 30 AS k, COUNT(*) AS customers FROM g GROUP BY 1)
SELECT CASE WHEN k = 0 THEN '0-30 days' ELSE CAST(k * 30 + 1 AS VARCHAR) || '-' || CAST(k * 30 + 30 AS VARCHAR) || ' days'
       END AS bucket, customers
FROM b ORDER BY k
"""

PLAN_SWITCHERS_SQL = _NEXT + """
SELECT COUNT(DISTINCT customer_id) AS customers FROM nn
WHERE plan_name = 'pro monthly' AND next_plan_name = 'basic monthly'
  AND next_start_date >= DATE '2020-01-01' AND next_start_date < DATE '2021-01-01'
"""

MONTHLY_PLAN_MIX_SQL = _NEXT + f""",
me AS (SELECT CAST(last_day(m) AS DATE) AS as_of FROM range(DATE '2020-01-01', DATE '2022-01-01', INTERVAL 1 MONTH) r(m)),
cur AS (SELECT me.as_of, arg_max(d.plan_id, (d.start_date, d.plan_id)) AS plan_id
        FROM me JOIN d ON d.start_date <= me.as_of GROUP BY me.as_of, d.customer_id)
SELECT cur.as_of, cur.plan_id, p.plan_name, COUNT(*) AS customers, {_pct_sql("COUNT(*)", "(SELECT c FROM tot)", 1)} AS pct
FROM cur JOIN plans p USING (plan_id) GROUP BY 1, 2, 3
"""

PLAN_TENURE_STATS_SQL = _NEXT + """
SELECT plan_id, plan_name, COUNT(*) AS intervals, CAST(AVG(next_start_date - start_date) AS DOUBLE) AS mean_days,
  CAST(MAX(next_start_date - start_date) AS INTEGER) AS max_days
FROM nn WHERE next_start_date IS NOT NULL GROUP BY 1, 2
"""

REACTIVATION_AFTER_CHURN_SQL = _NEXT + """
SELECT next_plan_name AS return_plan, COUNT(DISTINCT customer_id) AS customers, COUNT(*) AS returns
FROM nn WHERE plan_name = 'churn' AND next_plan_id IS NOT NULL GROUP BY 1
"""

TRIAL_COHORT_OUTCOMES_SQL = _NEXT + """
SELECT CAST(date_trunc('month', start_date) AS DATE) AS trial_month, COUNT(*) AS trials,
  COUNT(*) FILTER (WHERE next_plan_name IN ('basic monthly', 'pro monthly', 'pro annual')) AS to_paid,
  COUNT(*) FILTER (WHERE next_plan_name = 'churn') AS to_churn,
  COUNT(*) FILTER (WHERE next_plan_id IS NULL) AS open
FROM nn WHERE plan_name = 'trial' GROUP BY 1
"""

_PAYMENTS = _NEXT + """,
iv AS (SELECT nn.customer_id, nn.plan_id, nn.plan_name, nn.start_date, p.price,
         CASE WHEN contains(nn.plan_name, 'annual') THEN 12 ELSE 1 END AS step,
         coalesce(nn.next_start_date - INTERVAL 1 DAY, (SELECT max(start_date) FROM subscriptions))::DATE AS last
       FROM nn JOIN plans p USING (plan_id) WHERE p.price > 0),
pay AS (SELECT customer_id, plan_id, plan_name, price,
          (start_date + to_months(CAST(k * step AS INTEGER)))::DATE AS payment_date, last
        FROM iv, LATERAL (SELECT unnest(generate_series(0, date_diff('month', start_date, last) + 1)) AS k)
        WHERE last >= start_date)
"""

SUBSCRIPTION_PAYMENTS_SQL = _PAYMENTS + """
SELECT customer_id, plan_id, plan_name, payment_date, price AS amount FROM pay WHERE payment_date <= last
"""

MONTHLY_SUBSCRIPTION_REVENUE_SQL = _PAYMENTS + """
SELECT date_trunc('month', payment_date)::DATE AS month, COUNT(*) AS payments,
  COUNT(DISTINCT customer_id) AS paying_customers, CAST(SUM(price) AS DECIMAL(18,2)) AS revenue
FROM pay WHERE payment_date <= last GROUP BY 1
"""

CUSTOMER_LIFETIME_PLAN_PATHS_SQL = _NEXT + """,
pa AS (SELECT customer_id, string_agg(plan_name, ' > ' ORDER BY start_date, plan_id) AS path FROM nn GROUP BY 1)
SELECT path, COUNT(*) AS customers FROM pa GROUP BY 1
"""


def _subs(spark: SparkSession, root: str) -> list[DataFrame]:
    return load_many(spark, root, "subscriptions", "plans")


def run_subscriber_count(spark: SparkSession, root: str) -> DataFrame:
    return subscriber_count(_subs(spark, root)[0])


def run_approx_subscriber_count(spark: SparkSession, root: str) -> DataFrame:
    return approx_subscriber_count(_subs(spark, root)[0])


def run_plan_starts_by_month(spark: SparkSession, root: str) -> DataFrame:
    return plan_starts_by_month(*_subs(spark, root))


def run_plan_starts_since(spark: SparkSession, root: str) -> DataFrame:
    return plan_starts_since(*_subs(spark, root))


def run_churn_rate(spark: SparkSession, root: str) -> DataFrame:
    return churn_rate(*_subs(spark, root))


def run_churn_after_trial(spark: SparkSession, root: str) -> DataFrame:
    return churn_after_trial(*_subs(spark, root))


def run_next_plan_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return next_plan_breakdown(*_subs(spark, root))


def run_plan_mix_as_of(spark: SparkSession, root: str) -> DataFrame:
    return plan_mix_as_of(*_subs(spark, root))


def run_plan_adopters(spark: SparkSession, root: str) -> DataFrame:
    return plan_adopters(*_subs(spark, root))


def run_days_to_upgrade(spark: SparkSession, root: str) -> DataFrame:
    return days_to_upgrade(*_subs(spark, root))


def run_days_to_upgrade_histogram(spark: SparkSession, root: str) -> DataFrame:
    return days_to_upgrade_histogram(*_subs(spark, root))


def run_plan_switchers(spark: SparkSession, root: str) -> DataFrame:
    return plan_switchers(*_subs(spark, root))


def run_monthly_plan_mix(spark: SparkSession, root: str) -> DataFrame:
    return monthly_plan_mix(*_subs(spark, root))


def run_plan_tenure_stats(spark: SparkSession, root: str) -> DataFrame:
    return plan_tenure_stats(*_subs(spark, root))


def run_reactivation_after_churn(spark: SparkSession, root: str) -> DataFrame:
    return reactivation_after_churn(*_subs(spark, root))


def run_trial_cohort_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return trial_cohort_outcomes(*_subs(spark, root))


def run_customer_lifetime_plan_paths(spark: SparkSession, root: str) -> DataFrame:
    return customer_lifetime_plan_paths(*_subs(spark, root))


def run_subscription_payments(spark: SparkSession, root: str) -> DataFrame:
    return subscription_payments(*_subs(spark, root))


def run_monthly_subscription_revenue(spark: SparkSession, root: str) -> DataFrame:
    return monthly_subscription_revenue(*_subs(spark, root))


def run_plan_transition_steady_state(spark: SparkSession, root: str) -> DataFrame:
    return plan_transition_steady_state(*_subs(spark, root))
