"""Vectors as whole numbers, packed into blocks that numpy works on at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.llm.storage import named

#: Vectors in a block at most.
BLOCK = 512
#: Components lie between minus this and this, so that squared distances fit in 64 bits.
LARGEST = 1 << 27


def _pack(size: int, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                vectors = part.column("vector")
                rows = np.flatnonzero(np.asarray(vectors.value_lengths().fill_null(-1)) == size)
                values = vectors.take(pa.array(rows)).flatten()
                points = values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
                sound = np.isfinite(points).all(axis=1) & ~np.asarray(values.is_null()).reshape(-1, size).any(axis=1)
                rows, points = rows[sound], np.floor(points[sound] * scale)
                if not len(rows):
                    continue
                if np.abs(points).max() > LARGEST:
                    raise ValueError(f"a vector has a component beyond {LARGEST / scale:g}")
                kept = part.column("row").take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), kept), pa.array([points.astype(np.int32).tobytes()])], ["rows", "points"]
                )

    return run


def packed(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """Blocks of ``vectors``: ``rows`` (all columns but ``embedding``) and ``points``, the vectors one after the other.

    Each component is ``floor(scale * x)``, as 32-bit integers.  Rows whose
    ``embedding`` is null, has another length than ``size`` or holds a null or
    non-finite component are left out.  A finite component too large for exact
    distances raises an error.
    """
    row = vectors.drop("embedding")
    columns = vectors.select(F.struct(*map(named, row.columns)).alias("row"), F.col("embedding").cast("array<double>").alias("vector"))
    schema = T.StructType([T.StructField("rows", T.ArrayType(row.schema)), T.StructField("points", T.BinaryType())])
    return columns.mapInArrow(_pack(size, scale), schema)


def points_of(block: bytes, size: int) -> np.ndarray:
    """The vectors of a block, a row for each."""
    return np.frombuffer(block, dtype=np.int32).reshape(-1, size).astype(np.int64)


def first_points(blocks: DataFrame, size: int, order: Column, count: int) -> np.ndarray:
    """The ``count`` vectors that come first by ``order``, an expression over ``row``; ties go by the vectors' bytes."""
    each = blocks.select("points", F.posexplode("rows").alias("place", "row"))
    point = F.call_function("substring", "points", F.col("place") * (4 * size) + 1, F.lit(4 * size))
    first = each.select(order.alias("order"), point.alias("point")).orderBy(F.col("order").asc_nulls_last(), "point").limit(count)
    return points_of(b"".join(bytes(row.point) for row in first.collect()), size)


def square_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distances of each point to each centre, as 64-bit integers."""
    largest = max(np.abs(points).max(initial=0), np.abs(centres).max(initial=0))
    if 4 * points.shape[1] * int(largest) ** 2 < 1 << 53:  # floats hold every step exactly, and multiply faster
        points, centres = points.astype(np.float64), centres.astype(np.float64)
    squares = (points**2).sum(axis=1)[:, None] - 2 * (points @ centres.T) + (centres**2).sum(axis=1)
    return squares.astype(np.int64)


def summed(partial: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """An array of exact sums from rows ``(place, value)``, a row for each task and place; sums may exceed 64 bits."""
    sums = np.zeros(int(np.prod(shape)), dtype=object)
    for place, value in partial.groupBy("place").agg(F.sum(F.col("value").cast("decimal(20,0)"))).collect():
        sums[place] = int(value)
    return sums.reshape(shape)


def sum_rows(sums: np.ndarray) -> pa.RecordBatch:
    """The rows that ``summed`` adds up, from one task's sums."""
    places = np.flatnonzero(sums)
    return pa.RecordBatch.from_arrays([pa.array(places), pa.array(sums.ravel()[places])], ["place", "value"])


def moved_centres(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Means rounded down, exactly; ``sums`` ends with the count of each centre, and those without points stay."""
    moved = centres.copy()
    for at in zip(*np.nonzero(sums[..., -1])):
        moved[at] = [int(total) // int(sums[at][-1]) for total in sums[at][:-1]]
    return moved
