"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Space is cut into coarse cells.  The first time that a part falls into a cell,
every entry's least and greatest distance over the cell's box are worked out,
and entries that some other entry beats everywhere in it are ruled out for
good.  Later parts in the cell are compared with the remaining entries only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.llm.storage import read_table, stored
from patronage.llm.vector_blocks import first_points, moved_centres, packed, points_of, sum_rows, summed
from patronage.llm.word_hashes import mix

#: Cells that a task remembers for each codebook; a new cell takes the place of an older one with the same slot.
SLOTS = 1 << 16


class CellMemo:
    """Nearest entries of one codebook, with what is known of each grid cell kept for later points."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        count, size = entries.shape
        # Cells about as wide as the entries' spread: few enough to recur, narrow enough to rule entries out.
        spread = float(np.sqrt(entries.var(axis=0).mean())) if count else 0.0
        self.width = 1 << round(np.log2(spread + 1))
        self.cells = np.full((SLOTS, size), np.iinfo(np.int64).min)  # no point lies there
        self.possible = np.ones((SLOTS, count), dtype=bool)
        self.odd = np.random.default_rng(5).integers(1, 1 << 63, size, dtype=np.uint64) | np.uint64(1)

    def undominated(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries may be the nearest to some point of it."""
        low = (cells * self.width)[:, None]
        below, above = low - self.entries, self.entries - (low + self.width - 1)
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
        return least <= most.min(axis=1, keepdims=True)

    def candidates(self, points: np.ndarray) -> np.ndarray:
        """For each point, which entries are left to compare."""
        cells = points // self.width
        slots = (mix((mix(cells.view(np.uint64)) * self.odd).sum(axis=1, dtype=np.uint64)) % np.uint64(SLOTS)).astype(np.int64)
        new = np.flatnonzero((self.cells[slots] != cells).any(axis=1))
        new = new[np.unique(slots[new], return_index=True)[1]]
        self.cells[slots[new]], self.possible[slots[new]] = cells[new], self.undominated(cells[new])
        crowded = (self.cells[slots] != cells).any(axis=1)  # another cell took the slot: compare with every entry
        return self.possible[slots] | crowded[:, None]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry and squared distance for each point; ties go to the lower number."""
        possible = self.candidates(points)
        best, number = np.full(len(points), np.iinfo(np.int64).max), np.zeros(len(points), np.int64)
        for k, entry in enumerate(self.entries):
            rows = np.flatnonzero(possible[:, k])
            distance = ((points[rows] - entry) ** 2).sum(axis=1)
            closer = distance < best[rows]
            best[rows[closer]], number[rows[closer]] = distance[closer], k
        return number, best


def _parts(block: bytes, codebooks: np.ndarray) -> np.ndarray:
    """The vectors of a block as (vector, part, component)."""
    parts, _, width = codebooks.shape
    return points_of(block, parts * width).reshape(-1, parts, width)


def _entry_sums(codebooks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memos = [CellMemo(entries) for entries in codebooks]
        parts, entries, width = codebooks.shape
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for block in batch.column("points"):
                points = _parts(block.as_py(), codebooks)
                for part, memo in enumerate(memos):
                    number, _ = memo.nearest(points[:, part])
                    np.add.at(sums[part, :, :width], number, points[:, part])
                    sums[part, :, width] += np.bincount(number, minlength=entries)
        yield sum_rows(sums)

    return run


def _encode(codebooks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memos = [CellMemo(entries) for entries in codebooks]
        for batch in batches:
            for rows, block in zip(batch.column("rows"), batch.column("points")):
                points = _parts(block.as_py(), codebooks)
                numbers, errors = zip(*(memo.nearest(points[:, part]) for part, memo in enumerate(memos)))
                codes = np.column_stack(numbers).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [rows.values, pa.array([code.tobytes() for code in codes]), pa.array(np.sum(errors, axis=0))], ["row", "code", "error"]
                )

    return run


def learn_codebooks(blocks: DataFrame, size: int, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks as (part, entry, component), from packed vectors.

    They start as the parts of the vectors with the smallest ``vec_id``.  Each
    round moves every entry to the mean, rounded down, of the parts nearest to it;
    entries without parts stay.  Fewer vectors than ``entries`` give fewer entries.
    """
    if size % parts or not 0 < entries <= 256:
        raise ValueError(f"can't cut {size} components into {parts} equal parts with {entries} entries each")
    start = first_points(blocks, size, F.col("row.vec_id"), entries)
    codebooks = np.ascontiguousarray(start.reshape(-1, parts, size // parts).transpose(1, 0, 2))
    for _ in range(rounds if len(start) else 0):
        sums = blocks.select("points").mapInArrow(_entry_sums(codebooks), "place long, value long")
        codebooks = moved_centres(codebooks, summed(sums, (*codebooks.shape[:2], codebooks.shape[2] + 1)))
    return codebooks


def encode_vectors(
    vectors: DataFrame, size: int = 64, scale: int = 4096, parts: int = 8, entries: int = 16, rounds: int = 6
) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors(vec_id, embedding, ...)`` and the codebooks that decode them.

    The table has a row for each usable vector: ``row`` (all input columns but
    ``embedding``), ``code`` (a byte for each part) and ``error`` (squared
    distance to the decoded vector, in units of ``1 / scale``).  Vectors that
    are null, have another length than ``size`` or hold null or non-finite
    components are left out.  Repeated rows count as separate vectors.
    """
    blocks = stored(packed(vectors, size, scale), "vector-blocks")
    codebooks = learn_codebooks(blocks, size, parts, entries, rounds)
    row = blocks.schema["rows"].dataType.elementType
    schema = T.StructType([T.StructField("row", row), T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    return blocks.mapInArrow(_encode(codebooks), schema), codebooks


def run_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes and errors of ``embeddings``, with the error summed over each label and a digest of the codebooks."""
    coded, codebooks = encode_vectors(read_table(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    coded = stored(coded.select("row.*", F.lower(F.hex("code")).alias("code"), "error"), "vector-codes")
    sums = stored(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
