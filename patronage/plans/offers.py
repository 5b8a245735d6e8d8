"""Whom to send offers to, and what to offer: customer scores and product suggestions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.ranking import score_cuts
from patronage.sources.store import job_folder, publish
from patronage.sources.tables import load_many

MEASURES = {"recency_days": "recency_score", "visit_days": "visits_score", "total_spent": "spend_score"}


def customer_measures(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Days since the last purchase, days with purchases, and spend of each customer; unpriced products spend nothing."""
    days = purchases.groupBy("customer_id", "order_date", "product_id").agg(F.count("*").alias("units"))
    spent = F.sum(F.col("units") * F.col("price"))
    newest = purchases.select(F.max("order_date")).scalar()
    return days.join(menu.select("product_id", "price"), "product_id", "left").groupBy("customer_id").agg(
        F.datediff(newest, F.max("order_date")).alias("recency_days"),
        F.count_distinct("order_date").alias("visit_days"),
        F.coalesce(spent, F.lit(0)).cast("bigint").alias("total_spent"),
    )


def loyalty_customer_scores(purchases: DataFrame, menu: DataFrame, scores: int = 5) -> DataFrame:
    """Scores from 1 (worst) to ``scores`` for how recently, how often and for how much each customer bought.

    With ``w`` of ``n`` customers strictly worse, a score is ``1 + scores * w div n``,
    so equal customers get equal scores.  Customers are compared with the few
    values at which scores rise, not ranked one by one.
    """
    customers = customer_measures(purchases, menu)
    better = {name: -F.col(name) if name == "recency_days" else F.col(name) for name in MEASURES}
    pairs = F.array(*(F.struct(F.lit(name).alias("measure"), column.cast("bigint").alias("value")) for name, column in better.items()))
    cuts = score_cuts(customers.select(F.inline(pairs)), "measure", "value", scores)
    by_name = cuts.select(F.map_from_entries(F.collect_list(F.struct("measure", "cuts")))).scalar()

    def score(name: str):
        reached = F.filter(F.coalesce(F.col("cuts")[name], F.array().cast("array<bigint>")), lambda cut: cut <= better[name])
        return (F.size(reached) + 1).alias(MEASURES[name])

    return customers.withColumn("cuts", by_name).select("customer_id", *MEASURES, *map(score, MEASURES))


LOYALTY_CUSTOMER_SCORES_SQL = """
WITH c AS (SELECT s.customer_id, CAST((SELECT MAX(order_date) FROM purchases) - MAX(s.order_date) AS INTEGER) AS recency_days,
                  COUNT(DISTINCT s.order_date) AS visit_days, CAST(coalesce(SUM(m.price), 0) AS BIGINT) AS total_spent
           FROM purchases s LEFT JOIN menu m USING (product_id) GROUP BY s.customer_id)
SELECT *,
  CAST(1 + 5 * (RANK() OVER (ORDER BY recency_days DESC) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (RANK() OVER (ORDER BY visit_days) - 1) // COUNT(*) OVER () AS INTEGER) AS visits_score,
  CAST(1 + 5 * (RANK() OVER (ORDER BY total_spent) - 1) // COUNT(*) OVER () AS INTEGER) AS spend_score
FROM c
"""

#: Buyers that two products must share beyond chance before they say much about each other.
DOUBT = 50


def _matrix(places: pd.Series, products: int) -> np.ndarray:
    """A row for each customer, with 1 for what they bought."""
    bought = np.zeros((len(places), products))
    rows = np.repeat(np.arange(len(places)), places.map(len).to_numpy(dtype=np.int64))
    bought[rows, np.concatenate([*places, []]).astype(np.int64)] = 1
    return bought


def bought_together(baskets: DataFrame, products: int) -> tuple[np.ndarray, int]:
    """How many customers bought each pair of products (``baskets.places``, positions in the menu), and how many there are.

    Each task adds up its own matrix, so pairs are never listed for a customer.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, customers = np.zeros((products, products)), 0
        for batch in batches:
            bought = _matrix(batch["places"], products)
            pairs += bought.T @ bought
            customers += len(batch)
        at = np.flatnonzero(pairs)
        yield pd.DataFrame({"at": [*at, products**2], "customers": [*pairs.ravel()[at].astype(np.int64), customers]})

    sums = np.zeros(products**2 + 1)
    counted = baskets.select("places").mapInPandas(count, "at bigint, customers bigint").groupBy("at").agg(F.sum("customers"))
    for at, customers in counted.collect():  # a row for each pair of products on the menu
        sums[at] = customers
    return sums[:-1].reshape(products, products), int(sums[-1])


def product_suggestions(
    purchases: DataFrame, menu: DataFrame, out_dir: str, until: dt.date = dt.date(2022, 6, 30), most: int = 5, most_products: int = 5000
) -> DataFrame:
    """Up to ``most`` products for each customer that they have not bought by ``until``, the likeliest first.

    A product's score is its number of buyers, raised or lowered by each product in
    the customer's basket that is bought together with it more or less often than
    chance would have it.  Popularity decides where baskets say nothing.

    Purchases are shuffled once, into one row for each customer with the places of
    their products in the menu, written to ``out_dir``.  The menu is a catalogue of at
    most ``most_products`` products, so the matrix of its pairs fits in every task.
    """
    spark = purchases.sparkSession
    catalogue = menu.select("product_id").orderBy("product_id").limit(most_products + 1).collect()
    if len(catalogue) > most_products:
        raise ValueError(f"the menu has more than {most_products} products")
    places = spark.createDataFrame([(row.product_id, place) for place, row in enumerate(catalogue)], "product_id int, place int")
    known = purchases.where(F.col("order_date") <= F.lit(until)).join(places, "product_id", "left")
    baskets = publish(known.groupBy("customer_id").agg(F.collect_set("place").alias("places")), f"{out_dir}/baskets")

    pairs, customers = bought_together(baskets, len(catalogue))
    buyers = np.diag(pairs)
    lift = np.log((pairs + DOUBT) / (np.outer(buyers, buyers) / max(customers, 1) + DOUBT))

    def suggest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bought = _matrix(batch["places"], len(buyers))
            score = np.where(bought > 0, -np.inf, np.log(buyers + 0.5) + bought @ lift)
            best = np.argsort(-score, axis=1, kind="stable")[:, :most]
            row, rank = np.nonzero(np.isfinite(np.take_along_axis(score, best, axis=1)))
            yield pd.DataFrame({"customer_id": batch["customer_id"].to_numpy()[row], "rank": rank + 1, "place": best[row, rank]})

    found = baskets.mapInPandas(suggest, "customer_id string, rank int, place int")
    return found.join(places, "place").join(menu.select("product_id", "product_name"), "product_id").select(
        "customer_id", "rank", "product_id", "product_name"
    )


def run_loyalty_customer_scores(spark: SparkSession, root: str) -> DataFrame:
    return loyalty_customer_scores(*load_many(spark, root, "purchases", "menu"))


def run_product_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return product_suggestions(*load_many(spark, root, "purchases", "menu"), job_folder(spark, "product_suggestions", fresh=True))
