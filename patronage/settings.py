"""Session settings for running the jobs on a cluster.

The jobs declare their plans and leave strategy to Spark; these settings let
adaptive execution do that well at scale.  :func:`cluster_settings` sizes the
shuffle from the input volume; :func:`apply_unset` sets only what the session
does not already name, so an operator's own configuration always wins.
:func:`split_shuffles` gives large tables more reduce tasks, not larger ones, and
:func:`split_row_groups` does so for files that a scan can't split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Target bytes per shuffle partition after adaptive coalescing, and per scan split.
# Both are compressed: ids and dates take 20 to 100 times as much in a task's hash maps and sorts.
TARGET_PARTITION_BYTES = 8 * 1024 * 1024
SCAN_SPLIT_BYTES = 16 * 1024 * 1024
#: Keep the memory of a task the same however large its tables are: more rows make more tasks.
TASK_SIZES = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
    "spark.sql.files.maxPartitionBytes": str(SCAN_SPLIT_BYTES),
}
# The jobs read a few columns and combine map-side, so a shuffle carries a
# fraction of the input; this is the fraction assumed when sizing it.
SHUFFLE_FRACTION = 4
# Rows of a Parquet row group that one scan task should combine at most. A row group can't be split, and
# combining its rows before a shuffle takes about 200 bytes for each.
ROW_GROUP_ROWS = 1 << 20
# A file smaller than this holds so many rows only if nearly all are alike.
SMALL_FILE_BYTES = 1 << 20
# Parts that rows of larger row groups are dealt to: up to this number Spark writes them without holding rows in memory.
ROW_GROUP_PARTS = 200
# More reduce partitions than this make the map-output bookkeeping the bottleneck.
MAX_SHUFFLE_PARTITIONS = 100_000
# Bytes of a table for each partition that shuffles start with: a quarter of the target, since
# ids take up to three times as much there as in the table's files. Adaptive execution merges small ones.
TABLE_BYTES_A_PARTITION = TARGET_PARTITION_BYTES // 4
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# The number that split_shuffles set, to tell it from one that the session names.
OWN_FIRST_PARTITIONS = "patronage.initialPartitionNum"


def cluster_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Settings for jobs reading about ``input_bytes`` of Parquet on ``total_cores`` executor cores.

    The initial shuffle has enough partitions for the expected shuffle volume
    at the target size, at least two waves of tasks and at most
    ``MAX_SHUFFLE_PARTITIONS``; adaptive execution then merges small
    partitions, splits skewed join partitions, and turns joins with a small
    measured side (menu, plans, toppings) into broadcast joins.
    """
    wanted = -(-input_bytes // (SHUFFLE_FRACTION * TARGET_PARTITION_BYTES))
    partitions = min(max(2 * total_cores, wanted), max(MAX_SHUFFLE_PARTITIONS, 2 * total_cores))
    return TASK_SIZES | {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.localShuffleReader.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.session.timeZone": "UTC",
        # Streams keep a row for each key; on local disk it may outgrow the executors' memory.
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def input_size(spark: SparkSession, folder: str) -> int:
    """Bytes of all Parquet files under ``folder``, from the file listing alone."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    return files.load(folder).agg(F.sum("length")).first()[0] or 0


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of the files at ``path``, in any store that Spark reads; runs no Spark job."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.getContentSummary(place).getLength()


def largest_row_group(spark: SparkSession, path: str) -> int:
    """Rows in the largest row group of the largest Parquet file at ``path``; 0 if all files are small."""
    hadoop, parquet = spark.sparkContext._jvm.org.apache.hadoop, spark.sparkContext._jvm.org.apache.parquet.hadoop
    conf, place = spark.sparkContext._jsc.hadoopConfiguration(), hadoop.fs.Path(path)
    store = place.getFileSystem(conf)
    root, files = store.getFileStatus(place).getPath().toString(), store.listFiles(place, True)
    largest, size = None, SMALL_FILE_BYTES
    while files.hasNext():
        file = files.next()
        hidden = any(part.startswith(("_", ".")) for part in file.getPath().toString()[len(root) :].split("/"))
        if not hidden and file.getLen() > size:
            largest, size = file, file.getLen()
    if largest is None:
        return 0
    reader = parquet.ParquetFileReader.open(parquet.util.HadoopInputFile.fromStatus(largest, conf))
    try:
        return max((group.getRowCount() for group in reader.getFooter().getBlocks()), default=0)
    finally:
        reader.close()


def split_row_groups(table: DataFrame, path: str) -> DataFrame:
    """``table``, read from ``path``, with the rows of very large row groups dealt to several tasks.

    Rows go by their place in the file, so a frequent key is spread like any
    other; adaptive execution then merges small parts and splits large ones.
    """
    if largest_row_group(table.sparkSession, path) <= ROW_GROUP_ROWS:
        return table
    return table.hint("rebalance", ROW_GROUP_PARTS, F.col("_metadata.row_index"))


def split_shuffles(spark: SparkSession, table_bytes: int) -> None:
    """Let shuffles start with enough partitions for a table of ``table_bytes``.

    Adaptive execution merges partitions up to the target size but splits none
    before an aggregate, a window or a sort, so with a fixed number a task's
    hash maps and sorts grow with the table.  The number only rises, from
    ``spark.sql.shuffle.partitions``; one that the session names itself stays.
    """
    named = spark.conf.get(FIRST_PARTITIONS, None)
    wanted = min(table_bytes // TABLE_BYTES_A_PARTITION, MAX_SHUFFLE_PARTITIONS)
    if named == spark.conf.get(OWN_FIRST_PARTITIONS, None) and wanted > int(named or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(FIRST_PARTITIONS, str(wanted))
        spark.conf.set(OWN_FIRST_PARTITIONS, str(wanted))


def apply_unset(spark: SparkSession, settings: dict[str, str]) -> dict[str, str]:
    """Set each runtime SQL setting the session does not name yet; returns the ones applied."""
    named = spark.conf.getAll
    applied = {key: value for key, value in settings.items() if key not in named}
    for key, value in applied.items():
        spark.conf.set(key, value)
    return applied
