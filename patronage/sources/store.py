"""Where published tables, stream checkpoints and merged tables live.

Everything goes under the shared folder the session names in
``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``), so that a
lost executor or a restarted driver finds it again.  When the session names
none, a local-mode session gets a folder under its SQL warehouse; a cluster
session is refused, since a folder chosen there could be machine-local.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    If none is set, a local-mode session registers one under its warehouse;
    any other session raises, asking for ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor and the driver share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str, fresh: bool = False, source: str | None = None) -> str:
    """Folder for one job's outputs.

    With ``source`` (the folder the inputs came from) the outputs of the same
    job over different inputs go to different folders, so a rerun over one
    input replaces only its own tables.  With ``fresh`` a new run folder is
    made, so a stream or a merge starts from nothing instead of resuming an
    earlier run.
    """
    folder = f"{checkpoint_root(spark)}/patronage/{name}"
    if source is not None:
        folder += "/input-" + hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    if fresh:
        folder += f"/run-{uuid.uuid4().hex[:16]}"
    return folder


def publish(df: DataFrame, path: str, *, sort_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path``, replacing any earlier output, and return the written table.

    Overwrite makes a rerun replace the table instead of appending to it.  The
    returned DataFrame reads the files back, so callers no longer carry the
    lineage that built them.  ``sort_by`` gives a globally sorted table (a
    range shuffle) for small report tables whose order matters.
    """
    out = df.orderBy(*sort_by) if sort_by else df
    out.write.mode("overwrite").parquet(path)
    read = df.sparkSession.read.parquet(path)
    return read.orderBy(*sort_by) if sort_by else read
