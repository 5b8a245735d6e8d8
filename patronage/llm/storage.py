"""Intermediate tables in the shared folder of the session.

A job that reads a result more than once writes it there first, so that the
work is done once, a lost executor costs one table read rather than the whole
lineage, and Spark knows the table's true size when it plans the next join.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.sources.store import job_folder
from patronage.sources.tables import table_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder for this run and return it as read back."""
    path = job_folder(df.sparkSession, name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class BucketedTables:
    """Tables dealt into the same buckets by one column, so that joining them by it needs no shuffle.

    Only the session's catalogue can tell Spark about buckets.  The tables are
    entered there under names of their own until the ``with`` block ends; the
    files stay in the shared folder.
    """

    def __init__(self, spark: SparkSession, column: str, buckets: int):
        self.spark, self.column = spark, column
        self.buckets = min(buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))
        self.names: list[str] = []

    def write(self, df: DataFrame, name: str, deal: bool = False) -> DataFrame:
        """Write ``df`` and return it as read back; ``deal`` first sends each bucket's rows to one task."""
        table = f"{name}_{uuid.uuid4().hex}"
        rows = df.repartition(self.buckets, self.column) if deal else df
        rows.write.bucketBy(self.buckets, self.column).option("path", job_folder(self.spark, table)).saveAsTable(table)
        self.names.append(table)
        return self.spark.table(table)

    def __enter__(self) -> BucketedTables:
        return self

    def __exit__(self, *problem: object) -> None:
        for name in self.names:
            self.spark.sql(f"DROP TABLE {name}")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of texts, vectors or labels under ``folder``, with the schema its files have."""
    return spark.read.parquet(table_path(folder, name))


def named(name: str) -> Column:
    """The column of that very name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")
