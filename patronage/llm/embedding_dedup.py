"""Near-duplicate vectors: sign hashing finds candidates, exact cosines decide.

A vector's code in one hash table is the signs of its products with a few
random hyperplanes.  Vectors with one code meet in blocks of bounded size, at
first as the signs of all tables, packed into a few dozen bytes: how many agree
tells the angle, and most chance meetings end there.  Only the others are
compared in full, by a matrix product in double precision; a pair that meets in
several tables counts in the first.  Equal vectors are one node with a multiplicity,
and no pair is ever listed: a block returns a count for each vector and a
spanning forest of its links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.arrow_groups import binary_rows, whole_groups
from patronage.llm.components import connected_components
from patronage.llm.forests import link_matrix
from patronage.llm.storage import read_table, stored
from patronage.llm.word_hashes import mix

#: Vectors that one task compares with as many others, and about how many should share a code.
BLOCK, CROWD = 2000, 500
#: Chance that a pair right at the threshold shares no code, and that too few of its signs agree.
MISS, FEW_SIGNS = 1e-7, 1e-9


def table_layout(vectors: int, threshold: float) -> tuple[int, int]:
    """Bits of a code and number of tables: codes grow with the data, and tables make up for it."""
    bits = min(30, max(1, math.ceil(math.log2(max(vectors, 2) / CROWD))))
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(MISS) / math.log(1 - same))


def least_agreement(signs: int, threshold: float) -> int:
    """How many of two vectors' signs must agree before their cosine may reach the threshold.

    At the threshold itself, fewer agree with a chance of one in a billion.
    """
    same = 1 - math.acos(threshold) / math.pi
    below = 0.0
    for agree in range(signs + 1):
        below += math.exp(math.lgamma(signs + 1) - math.lgamma(agree + 1) - math.lgamma(signs - agree + 1)
                          + agree * math.log(same) + (signs - agree) * math.log(1 - same))
        if below > FEW_SIGNS:
            return agree
    return signs


@lru_cache(maxsize=16)
def _planes(size: int, bits: int, tables: int) -> np.ndarray:
    return np.random.default_rng(size).standard_normal((size, tables * bits))


def _codes(bits: int, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.zeros(batch.num_rows, dtype=np.int64)
            known = np.zeros(batch.num_rows, dtype=bool)
            raw: list[bytes | None] = [None] * batch.num_rows
            codes: list[bytes | None] = [None] * batch.num_rows
            packed: list[bytes | None] = [None] * batch.num_rows
            column = batch.column("vector")
            sizes = np.asarray(column.value_lengths().fill_null(0))
            gaps = np.concatenate([[0], np.cumsum(np.asarray(column.flatten().is_null(), dtype=np.int64))])
            ends = np.cumsum(sizes)
            sound = (sizes > 0) & (gaps[ends] == gaps[ends - sizes])
            values = column.flatten().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes[sound]):
                rows = np.flatnonzero(sound & (sizes == size))
                block = values[(ends[rows] - size)[:, None] + np.arange(size)].astype(np.float64)
                fine = np.isfinite(block).all(axis=1) & block.any(axis=1)
                rows, block = rows[fine], block[fine]
                signs = (block / np.abs(block).max(axis=1, keepdims=True)) @ _planes(int(size), bits, tables) > 0
                code = signs.reshape(len(rows), tables, bits) @ (1 << np.arange(bits))
                spread = np.random.default_rng(7).integers(1, 1 << 63, size, dtype=np.uint64) | np.uint64(1)
                keys[rows] = mix((mix(block.view(np.uint64)) * spread).sum(axis=1, dtype=np.uint64) + np.uint64(size)).view(np.int64)
                known[rows] = True
                for row, vector, own, bits_of in zip(rows.tolist(), block, code.astype(np.int32), np.packbits(signs, axis=1)):
                    raw[row], codes[row], packed[row] = vector.tobytes(), own.tobytes(), bits_of.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(keys, mask=~known), pa.array(raw, pa.binary()), pa.array(codes, pa.binary()), pa.array(packed, pa.binary()), pa.array(sizes, pa.int32())],
                ["vec_id", "vec_key", "vector", "codes", "signs", "size"],
            )

    return run


def _rows_by_code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            codes = binary_rows(batch.column("codes"), "i4")
            tables = codes.shape[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column("vec_key").to_numpy(), tables)), pa.array(np.repeat(batch.column("size").to_numpy(), tables)),
                 pa.array(np.tile(np.arange(tables, dtype=np.int32), len(codes))), pa.array(codes.ravel())],
                ["vec_key", "size", "number", "code"],
            )


#: What tells blocks apart, and a vector's place in one.
BLOCK_KEY, PLACE = ["size", "number", "code", "low", "high"], "vec_key long, size int, number int, code int, low long, high long, side boolean"


def _likely_rows(signs: int, least: int):
    """The rows of each block that agree with another one in at least so many signs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in whole_groups(batches, BLOCK_KEY, rows=BLOCK):
            side = table.column("side").to_numpy()
            inner = table.column("low").to_numpy() == table.column("high").to_numpy()
            own = np.unpackbits(binary_rows(table.column("signs"), "u1"), axis=1, count=signs).astype(np.float32) * 2 - 1
            likely = np.zeros(len(own), dtype=bool)
            for first, last in zip(*(np.searchsorted(groups, np.unique(groups), side=s) for s in ("left", "right"))):
                near = own[first:last] @ own[first:last].T >= 2 * least - signs  # those that agree less those that don't
                np.fill_diagonal(near, False)
                if not inner[first]:
                    near &= side[first:last, None] != side[None, first:last]
                likely[first:last] = near.any(axis=1)
            yield from table.drop(["signs"]).filter(pa.array(likely)).to_batches()

    return run


def _block_links(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in whole_groups(batches, BLOCK_KEY, rows=BLOCK):
            keys, copies = table.column("vec_key").to_numpy(), table.column("copies").to_numpy()
            side, number = table.column("side").to_numpy(), table.column("number").to_numpy()
            inner = table.column("low").to_numpy() == table.column("high").to_numpy()
            codes = binary_rows(table.column("codes"), "i4")
            raw = table.column("vector")
            counts = np.zeros(len(keys), dtype=np.int64)
            links: list[tuple[int, int]] = []
            for first, last in zip(*(np.searchsorted(groups, np.unique(groups), side=s) for s in ("left", "right"))):
                if last - first < 2:
                    continue
                vectors = binary_rows(raw.slice(first, last - first), "f8")
                vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                close = vectors @ vectors.T >= threshold
                np.fill_diagonal(close, False)
                if not inner[first]:
                    close &= side[first:last, None] != side[None, first:last]
                rows = np.flatnonzero(close.any(axis=1))
                close = close[np.ix_(rows, rows)]
                rows += first
                links += [(rows[a], rows[b]) for a, b in link_matrix(close)]
                for earlier in range(number[first]):
                    close &= codes[rows, earlier][:, None] != codes[rows, earlier][None, :]
                counts[rows] += close @ copies[rows]
            at = np.array(links, dtype=np.int64).reshape(-1, 2)
            counted = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([keys[at[:, 0]], keys[counted]])),
                 pa.array(np.concatenate([keys[at[:, 1]], keys[counted]])),
                 pa.array(np.concatenate([np.zeros(len(at), np.int64), counts[counted]]))],
                ["a", "b", "links"],
            )

    return run


def similar_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Direct links and groups of ``vectors(vec_id, embedding)`` with a cosine of ``threshold`` or more.

    Returns a row for each input row: ``vec_id``, ``n_links`` (other rows
    linked directly), ``component_id`` (smallest ``vec_id`` reachable, itself
    included) and ``kept`` (``vec_id`` equals it).  A vector that is null,
    empty or zero, or holds a null or non-finite component, links with
    nothing, and neither do vectors of different lengths.  Repeated rows count
    as separate vectors.  Rows without a ``vec_id`` take part and get the
    smallest known id of their group.  Other columns are ignored.
    """
    bits, tables = table_layout(vectors.count(), threshold)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    schema = "vec_id long, vec_key long, vector binary, codes binary, signs binary, size int"
    coded = stored(rows.mapInArrow(_codes(bits, tables), schema), "coded-vectors")
    ids = coded.select("vec_id", "vec_key")
    nodes = coded.where("vec_key is not null").groupBy("vec_key").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id"), *(F.first(c).alias(c) for c in ("vector", "codes", "signs", "size"))
    )
    nodes = stored(nodes, "vectors")
    by_code = nodes.select("vec_key", "codes", "size").mapInArrow(_rows_by_code, "vec_key long, size int, number int, code int")
    code = ["size", "number", "code"]
    crowds = by_code.groupBy(*code).agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where(F.count("*") > 1)
    own = F.pmod(F.xxhash64("vec_key"), "blocks")
    placed = by_code.join(crowds, code).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = placed.select("vec_key", *code, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), (F.col("own") > F.col("other")).alias("side"))
    met = placed.join(nodes.select("vec_key", "signs"), "vec_key").repartition(*BLOCK_KEY).sortWithinPartitions(*BLOCK_KEY)
    met = met.select(*(field.split()[0] for field in PLACE.split(", ")), "signs")
    likely = stored(met.mapInArrow(_likely_rows(bits * tables, least_agreement(bits * tables, threshold)), PLACE), "likely-rows")
    found = likely.join(nodes.select("vec_key", "copies", "vector", "codes"), "vec_key").repartition(*BLOCK_KEY).sortWithinPartitions(*BLOCK_KEY)
    found = stored(found.mapInArrow(_block_links(threshold), "a long, b long, links long"), "vector-links")
    counts = found.where("links > 0").groupBy(F.col("a").alias("vec_key")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("links = 0").select("a", "b")).withColumnRenamed("node", "vec_key")
    known = nodes.select("vec_key", "copies", "first_id").join(groups, "vec_key", "left").join(counts, "vec_key", "left")
    known = stored(known.withColumn("component", F.coalesce("component", "vec_key")), "vector-groups")
    lowest = known.groupBy("component").agg(F.min("first_id").alias("lowest"))
    known = known.join(lowest, "component").select("vec_key", "lowest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    component = F.when(F.col("vec_key").isNull(), F.col("vec_id")).otherwise(F.col("lowest"))
    return (
        ids.join(known, "vec_key", "left").select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
    )


def run_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``embeddings`` with a cosine of 0.95 or more."""
    return similar_vectors(read_table(spark, folder, "embeddings"), 0.95)
