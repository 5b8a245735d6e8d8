"""Ids that point to nothing: counted before reports run, since joins would silently drop them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.text import id_list
from patronage.sources.store import job_folder, publish
from patronage.sources.tables import load

#: Columns that hold ids of other tables, and the tables and columns that they should be found in.
LINKS = (
    ("purchases.product_id", "menu.product_id"),
    ("order_lines.order_id", "deliveries.order_id"),
    ("order_lines.dish_id", "dish_names.dish_id"),
    ("order_lines.dish_id", "dish_recipes.dish_id"),
    ("order_lines.dish_id", "dish_prices.dish_id"),
    ("order_lines.exclusions", "toppings.topping_id"),
    ("order_lines.extras", "toppings.topping_id"),
    ("dish_recipes.toppings", "toppings.topping_id"),
    ("deliveries.order_id", "order_lines.order_id"),
    ("deliveries.courier_id", "couriers.courier_id"),
    ("subscriptions.plan_id", "plans.plan_id"),
)
#: Columns with a text that lists ids.
LISTS = ("order_lines.exclusions", "order_lines.extras", "dish_recipes.toppings")


def id_counts(tables: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """``source``, ``id`` and number of ``rows`` for every id in ``columns`` ('table.column'), null ids too.

    A table is read once, however many of its columns are asked for.  Ids in
    lists count each time they stand there.
    """
    def ids(column: str):
        name = column.split(".")[1]
        values = id_list(name) if column in LISTS else F.array(name)
        return F.transform(values, lambda value: F.struct(F.lit(column).alias("source"), value.cast("bigint").alias("id")))

    def counted(table: str) -> DataFrame:
        own = [ids(column) for column in columns if column.startswith(f"{table}.")]
        return tables[table].select(F.inline(F.concat(*own))).groupBy("source", "id").agg(F.count("*").alias("rows"))

    return reduce(DataFrame.unionByName, (counted(table) for table in dict.fromkeys(column.split(".")[0] for column in columns)))


def write_link_audit(tables: dict[str, DataFrame], out_dir: str, links: tuple[tuple[str, str], ...] = LINKS) -> DataFrame:
    """Publish and return the audit: for each link the ids, null ids and unknown ids of its source.

    Every unknown id is published beside it in ``unknown_ids`` with its link and
    number of occurrences.  Ids are counted before they are compared, so a very
    frequent one costs a row.
    """
    spark = next(iter(tables.values())).sparkSession
    wanted = spark.createDataFrame(list(links), "source string, held_in string")
    counts = publish(id_counts(tables, list(dict.fromkeys(column for link in links for column in link))), f"{out_dir}/id_counts")
    held = counts.where("id IS NOT NULL").select(F.col("source").alias("held_in"), "id")
    target = F.substring_index("held_in", ".", 1).alias("target")
    unknown = counts.where("id IS NOT NULL").join(F.broadcast(wanted), "source").join(held, ["held_in", "id"], "left_anti")
    unknown = publish(unknown.select("source", target, "id", F.col("rows").alias("occurrences")), f"{out_dir}/unknown_ids")

    present = F.col("id").isNotNull()
    totals = counts.groupBy("source").agg(F.sum(F.when(present, F.col("rows"))).alias("ids"), F.sum(F.when(~present, F.col("rows"))).alias("missing"))
    lost = unknown.groupBy("source", "target").agg(F.sum("occurrences").alias("unknown"), F.count("*").alias("unknown_distinct"))
    audit = wanted.select("source", target).join(totals, "source", "left").join(lost, ["source", "target"], "left")
    audit = audit.select("source", "target", "ids", "missing", "unknown", "unknown_distinct").fillna(0)
    return publish(audit, f"{out_dir}/link_audit")


def _link_sql(source: str, target: str) -> str:
    table, column = source.split(".")
    other, key = target.split(".")
    ids = f"SELECT CAST({column} AS BIGINT) AS id FROM {table}"
    if source in LISTS:
        ids = f"""SELECT TRY_CAST(trim(x) AS BIGINT) AS id FROM (SELECT unnest(string_split({column}, ',')) AS x FROM {table})
                  WHERE regexp_matches(trim(x), '^[0-9]+$')"""
    return f"""SELECT '{source}' AS source, '{other}' AS target, COUNT(id) AS ids, COUNT(*) - COUNT(id) AS missing,
      COUNT(id) FILTER (WHERE id NOT IN (SELECT {key} FROM {other} WHERE {key} IS NOT NULL)) AS unknown,
      COUNT(DISTINCT id) FILTER (WHERE id NOT IN (SELECT {key} FROM {other} WHERE {key} IS NOT NULL)) AS unknown_distinct FROM ({ids})"""


TABLE_LINK_AUDIT_SQL = "\nUNION ALL\n".join(_link_sql(*link) for link in LINKS)


def run_table_link_audit(spark: SparkSession, root: str) -> DataFrame:
    tables = {name: load(spark, root, name) for name in dict.fromkeys(column.split(".")[0] for link in LINKS for column in link)}
    return write_link_audit(tables, job_folder(spark, "table_link_audit", source=root))
