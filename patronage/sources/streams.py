"""File stream sources for tables whose rows arrive over time."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from patronage.settings import TASK_SIZES, apply_unset
from patronage.sources.tables import SCHEMAS, table_path


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of arriving Parquet files.

    A table may be a folder that files land in, or a single file.  File
    streams watch folders, so a single file is watched through its parent
    folder with a file-name filter.  ``max_files_per_trigger`` bounds the
    size of each micro-batch.
    """
    apply_unset(spark, TASK_SIZES)
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not _is_folder(path):
        parent, file_name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", file_name).parquet(parent)
    return reader.parquet(path)


def _is_folder(path: str) -> bool:
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" in local:
        # Object stores and HDFS: a table written by Spark is a folder of part files.
        return True
    return os.path.isdir(local)
