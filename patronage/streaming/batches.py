"""Tables that grow by one folder for each micro-batch.

Every batch of a stream is first reduced to what its table needs (a sum, a
latest row) and written to a folder of its own.  Reading takes all folders and
reduces once more, with sums of sums or the latest of the latest, so the result
does not depend on how rows were split into batches.  A stream that stopped
replays its last batch at most, which overwrites that batch's folder: nothing
is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def write_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Write a batch's rows, in place of those that an earlier try may have left."""
    rows.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def follow(stream: DataFrame, folder: str, write: Callable[[DataFrame, int], None]) -> None:
    """Hand every batch that has arrived since the last call to ``write``, with its number; progress is kept under ``folder``."""
    query = stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(write)
    query.trigger(availableNow=True).start().awaitTermination()


def drain(stream: DataFrame, folder: str, reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Reduce and write every batch that has arrived since the last call; returns the rows of all batches so far.

    Progress is kept under ``folder`` too, so a later call goes on from there.
    """
    follow(stream, folder, lambda batch, batch_id: write_batch(reduce(batch), f"{folder}/rows", batch_id))
    spark = stream.sparkSession
    none = reduce(spark.createDataFrame([], stream.schema))
    write_batch(none, f"{folder}/rows", -1)  # so that there is a table before the first row arrives
    return spark.read.schema(none.schema).parquet(f"{folder}/rows").select(none.columns)
