"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

1. Every text becomes a set of word shingles and a sketch.  Each of the
   sketch's buckets draws the smallest hash of the set under a hash function
   of its own and keeps only its leading-zero count and the ten bits after.
2. Texts with equal sets are one node from here on.  Nodes that agree on a
   band of registers and whose registers give a Jaccard estimate (corrected
   for registers that agree by accident) near the threshold form clusters.
3. Inside each cluster the full sets are compared, and only pairs at or above
   the threshold count as links.  Links give the final groups.

A crowded bucket or cluster is split into blocks and every pair of blocks
becomes a task of bounded size, so nothing is capped and no group is gathered
in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.arrow_groups import binary_rows, ragged, text_slices, whole_groups
from patronage.llm.components import connected_components
from patronage.llm.forests import link_matrix, link_neighbours
from patronage.llm.storage import read_table, stored
from patronage.llm.word_hashes import Words, mix, words_of

BANDS, BAND_ROWS = 20, 4
BUCKETS = BANDS * BAND_ROWS
MANTISSA_BITS = 10
#: An estimate may fall short of the true similarity by this many standard errors and still be verified.
SLACK = 4.5
#: Rows of a band's bucket that one task compares with as many others, and the shingles of a cluster's block.
BUCKET_BLOCK, CLUSTER_BLOCK = 1000, 1_500_000

_MULTIPLIERS = np.random.default_rng(9_85).integers(1, 1 << 63, BUCKETS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SKETCH = "doc_id long, text_key long, n_shingles long, set_key long, registers binary, bands array<long>"


def shingle_sets(words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, one after the other, and the bounds of each text's.

    A text with fewer than ``width`` words has its whole word sequence as its
    only shingle; a text without words has none.
    """
    counts = words.counts
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    first = np.repeat(words.bounds[:-1] - bounds[:-1], sizes) + np.arange(bounds[-1])
    length = np.repeat(np.minimum(counts, width), sizes)
    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    total = length.astype(np.uint64)
    for k in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(k < length, padded[first + k], np.uint64(0))
    total = mix(total)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        total[a:b].sort()
    new = np.ones(len(total), dtype=bool)
    new[1:] = total[1:] != total[:-1]
    new[bounds[:-1][sizes > 0]] = True
    return total[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def registers_of(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Leading-zero count and mantissa of each bucket's minimum, in 16 bits; a row for each non-empty set."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    out = np.zeros((len(starts), BUCKETS), dtype=np.uint16)
    if not len(starts):
        return out
    for k, by in enumerate(_MULTIPLIERS):
        least = np.minimum.reduceat(shingles * by, starts)
        zeros = 64 - np.frexp(least.astype(np.float64))[1]
        shifted = least << np.minimum(zeros + 1, 63).astype(np.uint64)
        out[:, k] = np.clip(zeros, 0, 63) << MANTISSA_BITS | (shifted >> np.uint64(64 - MANTISSA_BITS)).astype(np.int64)
    return out


def estimate(left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Jaccard similarity from registers, less what agrees by accident.

    The minima of two unrelated sets of n and m elements fall into one cell of
    relative width w with a chance of w * n * m / (n + m)**2.
    """
    agree = (left == right).mean(axis=1)
    chance = 0.72 / (1 << MANTISSA_BITS) * left_size * right_size / (left_size + right_size).astype(np.float64) ** 2
    return (agree - chance) / (1 - chance)


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            shingles, bounds = shingle_sets(words_of(part.column("text")), width)
            sizes = np.diff(bounds)
            full = sizes > 0
            keys = np.zeros(len(sizes), dtype=np.uint64)
            if full.any():
                keys[full] = np.add.reduceat(mix(shingles + np.uint64(1)), bounds[:-1][full])
            found = registers_of(shingles, bounds)
            band = found.view(np.uint64).reshape(len(found), BANDS) * np.uint64(0x9E3779B97F4A7C15)
            band = mix(band + np.arange(1, BANDS + 1, dtype=np.uint64)).view(np.int64)
            place = pa.array(np.cumsum(full) - 1, mask=~full)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"), part.column("text_key"), pa.array(sizes, pa.int64()),
                    pa.array(mix(keys).view(np.int64), mask=~full),
                    pa.array([row.tobytes() for row in found], pa.binary()).take(place),
                    pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * BANDS, band.ravel()).take(place),
                ],
                ["doc_id", "text_key", "n_shingles", "set_key", "registers", "bands"],
            )

    return run


def _edges(pairs: list[tuple[int, int]], keys: np.ndarray) -> pa.RecordBatch:
    at = np.array(pairs, dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(keys[at[:, 0]]), pa.array(keys[at[:, 1]])], ["a", "b"])


def _likely_links(threshold: float):
    least = threshold - SLACK * (threshold * (1 - threshold) / BUCKETS) ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in whole_groups(batches, ["band", "low", "high"]):
            registers, sizes = binary_rows(table.column("registers"), "u2"), table.column("n_shingles").to_numpy()
            inner = table.column("low").to_numpy() == table.column("high").to_numpy()
            side = table.column("side").to_numpy()

            def similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                out = inner[a] | (side[a] != side[b])
                a, b = a[out], b[out]
                out[out] = estimate(registers[a], registers[b], sizes[a], sizes[b]) >= least
                return out

            yield _edges(link_neighbours(groups, similar), table.column("set_key").to_numpy())

    return run


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sorted distinct arrays, as one matrix product over shared elements."""
    elements, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = counts > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    row, column = row[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(sets), len(sets)), dtype=np.float32)
    step = max(64, min(4096, 8_000_000 // len(sets)))
    for first in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(column, [first, first + step])
        block = np.zeros((len(sets), min(step, int(shared.sum()) - first)), dtype=np.float32)
        block[row[a:b], column[a:b] - first] = 1
        out += block @ block.T
    return out


def _true_links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in whole_groups(batches, ["cluster", "low", "high"], rows=2000):
            keys, sets = table.column("set_key").to_numpy(), ragged(table.column("shingles"), "u8")
            links: list[tuple[int, int]] = []
            for first, last in zip(*(np.searchsorted(groups, np.unique(groups), side=s) for s in ("left", "right"))):
                block = sets[first:last]
                common = overlaps(block).astype(np.float64)
                sizes = np.array([len(s) for s in block])
                linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
                links += [(first + a, first + b) for a, b in link_matrix(linked)]
            yield _edges(links, keys)

    return run


def _member_bits(keys: DataFrame) -> np.ndarray:
    """A table of bits with one set for each ``text_key``, by the key's last digits; 8 MB at most.

    It spares the shuffle of texts that are in no cluster.  When keys outgrow
    it, more texts pass for nothing, and the join that follows drops them.
    """
    size = 1 << min(26, max(15, (64 * keys.count()).bit_length()))
    place = F.pmod("text_key", F.lit(size))
    parts = keys.groupBy(F.floor(place / 32768).alias("part")).agg(F.bitmap_construct_agg(place % 32768).alias("bits"))
    bits = np.zeros((size // 32768, 4096), dtype=np.uint8)
    for part, data in parts.collect():
        bits[part] = np.frombuffer(data, np.uint8)
    return bits.ravel()


def _shingle_lists(width: int, members: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            place = part.column("text_key").to_numpy() & (8 * len(members) - 1)
            part = part.filter(pa.array((members[place >> 3] >> (place & 7) & 1).astype(bool)))
            shingles, bounds = shingle_sets(words_of(part.column("text")), width)
            lists = [shingles[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array(lists, pa.binary())], ["doc_id", "text_key", "shingles"]
            )

    return run


def _in_blocks(rows: DataFrame, blocks: str) -> DataFrame:
    """Send each row to every pair of blocks that holds its own; ``side`` tells on which side of the pair it is."""
    own = F.pmod(F.xxhash64("set_key"), F.col(blocks))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    return (
        rows.withColumn("own", own).withColumn("other", other)
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other"), "side": F.col("own") > F.col("other")})
        .drop("own", "other", blocks)
    )


def _grouped(docs: DataFrame, percent: int, width: int) -> DataFrame:
    """Each row's id, text key, set size, set and group; set and group are null without words."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn(
        "text_key", F.xxhash64("text")
    )
    sketches = stored(rows.mapInArrow(_sketches(width), SKETCH), "sketches")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("first")
    nodes = sketches.where("set_key is not null").groupBy("set_key").agg(
        first, *(F.first(c).alias(c) for c in ("n_shingles", "registers", "bands"))
    )
    nodes = stored(nodes.select("set_key", "first.doc_id", "first.text_key", "n_shingles", "registers", "bands"), "sets")
    banded = nodes.select("set_key", F.explode("bands").alias("band"))
    crowded = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    crowded = stored(crowded.select("band", F.ceil(F.col("n") / BUCKET_BLOCK).alias("blocks")), "bands")
    likely = (
        _in_blocks(banded.join(crowded, "band"), "blocks").join(nodes.select("set_key", "n_shingles", "registers"), "set_key")
        .select("band", "low", "high", "side", "set_key", "n_shingles", "registers")
        .repartition("band", "low", "high").sortWithinPartitions("band", "low", "high", "set_key")
        .mapInArrow(_likely_links(percent / 100), "a long, b long")
    )
    clusters = connected_components(likely).withColumnsRenamed({"node": "set_key", "component": "cluster"})
    clusters = stored(clusters.join(nodes.drop("registers", "bands"), "set_key"), "clusters")
    sized = clusters.groupBy("cluster").agg(F.ceil(F.sum(F.col("n_shingles") + 700) / CLUSTER_BLOCK).alias("blocks"))
    placed = _in_blocks(clusters.drop("n_shingles").join(sized, "cluster"), "blocks").withColumnsRenamed({"doc_id": "id", "text_key": "key"})
    lists = rows.mapInArrow(_shingle_lists(width, _member_bits(clusters.select("text_key"))), "doc_id long, text_key long, shingles binary")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    links = (
        lists.join(placed, same).select("cluster", "low", "high", "set_key", "shingles")
        .repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high")
        .mapInArrow(_true_links(percent), "a long, b long")
    )
    groups = nodes.select("set_key").join(connected_components(links).withColumnRenamed("node", "set_key"), "set_key", "left")
    groups = groups.withColumn("component", F.coalesce("component", "set_key"))
    return sketches.select("doc_id", "text_key", "n_shingles", "set_key").join(groups, "set_key", "left")


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Groups of texts whose shingle sets overlap by ``percent`` of their union or more.

    Returns a row for each row of ``docs(doc_id, text)``: ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest ``doc_id`` reachable by links,
    itself included) and ``kept`` (``doc_id`` equals it).  A null, empty or
    blank text links with nothing.  Repeated rows come back repeated, with one
    result.  Rows that share a ``doc_id`` but not a text are grouped by their
    own texts.  A null ``doc_id`` takes part and gets the smallest known id of
    its group, null if there is none, and is never ``kept``.  Other columns
    are ignored.

    A pair at the threshold of 80 percent shares no band with a chance of
    about 3 in 100,000; at 85 percent of less than 1 in a million.
    """
    rows = stored(_grouped(docs, percent, width), "groups")
    lowest = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    component = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        rows.join(lowest, "component", "left").select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
    )


def keep_one_of_each_group(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``docs`` without near duplicates: one row of each group stays, with all its columns.

    The row with the smallest ``doc_id`` stays (a null one only if the group
    has no other), and of exact repeats of it, one.  Rows without words are no
    one's duplicates; of those, too, only exact repeats of id and text go.
    """
    rows = stored(_grouped(docs, percent, width), "groups")
    best = F.min(F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")))
    chosen = rows.where("component is not null").groupBy("component").agg(best.alias("best")).select("best._id", "best._key")
    blank = rows.where("component is null").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    whole = docs.select(F.struct("*").alias("doc"))  # one column, so that its own may have any names
    same = F.col("doc.doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64(F.col("doc.text").cast("string")) == F.col("_key"))
    return whole.join(chosen.union(blank), same).dropDuplicates(["_id", "_key"]).select("doc.*")


def run_near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` at 85 percent shared five-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), percent=85)
