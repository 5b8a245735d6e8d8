"""Clusters around centroids, with bounds that spare most distances in later rounds.

When a vector is compared with every centroid, the distances are kept with the
number of the round.  In a later round each can be wrong by no more than that
centroid's whole displacement since then, which the history of centroids gives
exactly: a centroid that wanders back costs nothing, where drifts summed over
the rounds would only grow.  A vector whose own centroid is surely still the
nearest keeps it; any other is compared with all centroids again.

Vectors are written once, in buckets.  Their bounds lie in small tables with the
same buckets, one for each round, so joining the two needs no shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.llm.storage import BucketedTables, read_table, stored
from patronage.llm.vector_blocks import first_points, moved_centres, packed, points_of, square_distances, sum_rows, summed

#: Bytes of vectors in a bucket, about; a task reads one bucket.
BUCKET = 64 << 20
#: Share by which bounds give way, far more than 32-bit floats can be wrong by.
SLACK = 1e-6
#: What is kept for each vector of a block: its centroid, the round of its last full comparison, and the distances found then.
STATE = "block long, cluster binary, seen binary, distances binary"


@dataclass
class State:
    """The bounds of a block's vectors."""

    cluster: np.ndarray
    seen: np.ndarray
    distances: np.ndarray

    @classmethod
    def new(cls, points: int, centres: int) -> State:
        """Nothing known: every vector fails its test in the first round."""
        return cls(np.zeros(points, np.int32), np.zeros(points, np.int32), np.zeros((points, centres), np.float32))

    @classmethod
    def read(cls, cluster: bytes, seen: bytes, distances: bytes) -> State:
        own = np.frombuffer(cluster, np.int32).copy()
        return cls(own, np.frombuffer(seen, np.int32).copy(), np.frombuffer(distances, np.float32).reshape(len(own), -1).copy())

    def assign(self, points: np.ndarray, history: np.ndarray) -> int:
        """Give each vector its nearest centroid in the last round of ``history``; returns how many were compared anew.

        Ties go to the centroid with the smaller number.
        """
        now, rows = len(history) - 1, np.arange(len(points))
        displaced = np.sqrt(((history - history[-1]).astype(np.float64) ** 2).sum(axis=2)) * (1 + SLACK)
        drift = displaced[self.seen]
        own = self.distances[rows, self.cluster] * (1 + SLACK) + drift[rows, self.cluster]
        others = self.distances * (1 - SLACK) - drift
        others[rows, self.cluster] = np.inf
        failed = np.flatnonzero(own >= others.min(axis=1))
        if len(failed):
            squares = square_distances(points[failed], history[-1])
            self.cluster[failed], self.seen[failed], self.distances[failed] = squares.argmin(axis=1), now, np.sqrt(squares)
        return len(failed)


def _states(batches: Iterator[pa.RecordBatch], size: int, centres: int) -> Iterator[tuple[dict, np.ndarray, State]]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k] for name in batch.schema.names}
            points = points_of(row["points"].as_py(), size)
            known = "cluster" in row
            yield row, points, State.read(*(row[c].as_py() for c in ("cluster", "seen", "distances"))) if known else State.new(len(points), centres)


def _next_state(history: np.ndarray):
    _, centres, size = history.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, points, state in _states(batches, size, centres):
            before = state.cluster.copy() if "cluster" in row else np.full(len(points), -1)
            state.assign(points, history)
            moved = np.flatnonzero(state.cluster != before)
            sums = np.zeros((centres, size + 1), np.int64)  # what the sums and counts of the centroids gain and lose
            counted = np.column_stack([points[moved], np.ones(len(moved), np.int64)])
            np.add.at(sums, state.cluster[moved], counted)
            left = before[moved] >= 0
            np.subtract.at(sums, before[moved][left], counted[left])
            arrays = [state.cluster.tobytes(), state.seen.tobytes(), state.distances.tobytes(), sums.tobytes() if len(moved) else None]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["block"].as_py()]), *(pa.array([a], pa.binary()) for a in arrays)], ["block", "cluster", "seen", "distances", "moved"]
            )

    return run


def _moved_sums(shape: tuple[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            for moved in batch.column("moved").to_pylist():
                sums += np.frombuffer(moved, np.int64).reshape(shape)
        yield sum_rows(sums)

    return run


def _assigned(history: np.ndarray):
    _, centres, size = history.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, points, state in _states(batches, size, centres):
            state.assign(points, history)
            distance = ((points - history[-1][state.cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([row["rows"].values, pa.array(state.cluster), pa.array(distance)], ["row", "cluster", "distance"])

    return run


def cluster_vectors(
    vectors: DataFrame, start: Column, size: int = 64, scale: int = 1024, clusters: int = 8, rounds: int = 10
) -> tuple[DataFrame, np.ndarray]:
    """Nearest centroid of each vector of ``vectors(embedding, ...)``, and the centroids.

    Components become ``floor(scale * x)``, and all distances are exact.  The
    first centroids are the vectors that come first by ``start``, an expression
    over ``row`` (all columns but ``embedding``).  Each round gives every vector
    its nearest centroid, ties to the smaller number, then moves the centroids to
    the means, rounded down; one without vectors stays.  The table has ``row``,
    ``cluster`` and ``distance`` (squared) for each usable vector.

    Vectors that are null, have another length than ``size`` or hold null or
    non-finite components are left out.  Repeated rows count as separate
    vectors.  Fewer vectors than ``clusters`` give fewer centroids.
    """
    spark = vectors.sparkSession
    count = vectors.count()
    buckets = max(spark.sparkContext.defaultParallelism, count * size * 4 // BUCKET + 1)
    with BucketedTables(spark, "block", buckets) as tables:
        blocks = packed(vectors, size, scale).withColumn("block", F.monotonically_increasing_id())
        blocks = tables.write(blocks, "vectors", deal=True)
        history = first_points(blocks, size, start, clusters)[None]
        sums = np.zeros((history.shape[1], size + 1), dtype=object)
        known = blocks
        for number in range(rounds if history.shape[1] else 0):
            state = known.drop("rows").mapInArrow(_next_state(history), f"{STATE}, moved binary")
            state = tables.write(state, f"bounds_{number}")
            sums = sums + summed(state.select("moved").where("moved is not null").mapInArrow(_moved_sums(sums.shape), "place long, value long"), sums.shape)
            history = np.concatenate([history, moved_centres(history[-1], sums)[None]])
            known = blocks.join(state.drop("moved"), "block")
        row = blocks.schema["rows"].dataType.elementType
        schema = T.StructType([T.StructField("row", row), T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
        return stored(known.mapInArrow(_assigned(history), schema), "vector-clusters"), history[-1]


def run_vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of ``embeddings`` after ten rounds, with sums of squared distances and digests of the centroids."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    start = F.sha2(F.concat(F.lit("3:"), F.col("row.vec_id").cast("string")), 256)
    found, centres = cluster_vectors(vectors, start)
    digests = [(k, hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest()) for k, centre in enumerate(centres.tolist())]
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(
        F.broadcast(spark.createDataFrame(digests, "cluster int, centroid_sha256 string")), "cluster"
    )
    total = found.agg(F.sum("distance")).first()[0]
    return found.join(F.broadcast(sums), "cluster").select(
        "row.vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256"
    )
