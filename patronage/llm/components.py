"""Connected components of a link table, by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for each node of ``links(a, b)``: columns ``node, component``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  The
    table never holds more rows than there are links, every step is a
    combinable minimum and an equi-join (of which adaptive execution splits
    hot keys), and each result is written to shared storage, so lineage stays
    short.  Links that hold a null or join a node with itself are ignored; an
    empty table gives an empty result.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("real"))
        .where("real").drop("real").distinct(),
        "links",
    )
    state = None
    while True:
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b"), F.col("b")).distinct()
            )
        state = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
        larger = both.join(least, both.a == least.hub).where("b > a").select(F.col("b").alias("a"), F.least("hub", "low").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
        joined = larger.join(least, larger.a == least.hub)
        smaller = joined.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("hub", "low"))
        edges = stored(smaller.distinct(), "links")
