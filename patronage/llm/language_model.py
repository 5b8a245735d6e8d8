"""Language-model scores of documents, beside those of word frequencies.

Texts become subword ids.  An attention model predicts each next id: first its
group, of ids with like neighbours, then the id itself.  The model learns from every
token of every training document: tasks train on their own windows from common
weights, and Spark averages the results between rounds.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.arrow_groups import text_slices
from patronage.llm.attention_model import WINDOW, Attention, windows
from patronage.llm.bpe import tokenizer
from patronage.llm.storage import read_table, stored
from patronage.llm.word_hashes import mix, words_of

#: Most frequent ids, counted as neighbours of all others; most ids in a group.
NEIGHBOURS, LARGEST = 64, 2048
#: Weights that tasks hand over in one row.
SLICE = 8192
#: Rounds that all windows are dealt to.
ROUNDS = 4
#: Windows a task trains on in a round: the smaller number up to ``SPREAD`` tasks; beyond, up to the
#: larger, since each task hands over all weights that it changed.
TASK_WINDOWS, SPREAD = (8192, 65536), 16
#: Windows in a training step, and its rate. Steps of 64 windows at a third of the rate cost twice as much and learn no better.
STEP, RATE = 256, 0.03
#: Words with at least this share of all tokens are kept in memory: there can be no more than its inverse of them.
FREQUENT = 1 / (1 << 19)


def held_out() -> Column:
    """A seventh of the ids by checksum, never trained on; nor is a row without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(True))


def _ids(path: str):
    """Subword ids between a start and an end mark (0; ids move up by one), as 16-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, mark = tokenizer(path), b"\0\0"
        for part in text_slices(batches, "text"):
            coded = [np.frombuffer(tokens.encode(text or ""), "<u4") + 1 for text in part.column("text").to_pylist()]
            ids = pa.array([mark + one.astype("<u2").tobytes() + mark for one in coded], pa.binary())
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", "text_key", "held_out")), ids], ["doc_id", "text_key", "held_out", "ids"])

    return run


def _sequences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    rows = batch.column("ids").to_pylist()
    return np.frombuffer(b"".join(rows), "<u2"), np.concatenate([[0], np.cumsum([len(row) // 2 for row in rows])]).astype(np.int64)


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << 16, dtype=np.int64)
    for part in text_slices(batches, "ids"):
        ids, bounds = _sequences(part)
        total += np.bincount(ids, minlength=1 << 16)
        total[0] -= len(bounds) - 1  # start marks are given, not predicted
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])


def _nearest(vectors: np.ndarray, weights: np.ndarray, groups: int) -> np.ndarray:
    """Weighted k-means that starts from the first rows; the group of each row."""
    if len(vectors) <= groups:
        return np.arange(len(vectors))
    centres = vectors[:groups].copy()
    for _ in range(12):
        best = (vectors @ centres.T - 0.5 * (centres**2).sum(axis=1)).argmax(axis=1)
        order = np.argsort(best, kind="stable")
        found, first = np.unique(best[order], return_index=True)
        sums = np.add.reduceat(vectors[order] * weights[order, None], first, axis=0)
        centres[found] = sums / np.add.reduceat(weights[order], first)[:, None]
    return best


def id_groups(counts: np.ndarray, neighbours: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of each id when ids lie in groups, probability of the id at each place, and bounds of the groups.

    Ids are grouped by k-means over ``neighbours`` (how often each frequent id
    stands before and after each id), which tells languages and parts of words
    apart; about as many groups as ids in a group make the choice of an id
    cheapest.  Ids that never occur come last.  Every count gets one more, so
    that unseen ids have a probability too.
    """
    order = np.argsort(-counts, kind="stable")
    seen = order[counts[order] > 0]
    usual = neighbours.sum(axis=0) / max(1, neighbours.sum())
    near = neighbours[seen]
    near = np.sqrt((near + 20 * usual) / (near.sum(axis=1, keepdims=True) + 20)).astype(np.float32)
    group = _nearest(near, counts[seen].astype(np.float32), 1 + int(len(seen) ** 0.5))
    group = np.append(group, np.full(len(counts) - len(seen), group.max(initial=-1) + 1))
    sizes = np.bincount(group)
    bounds = [start + np.arange(0, size, LARGEST) for start, size in zip(np.cumsum(sizes) - sizes, sizes)]
    ids = order[np.argsort(group, kind="stable")]
    place = np.empty(len(ids), dtype=np.uint16)
    place[ids] = np.arange(len(ids))
    return place, (counts[ids] + 1) / (counts.sum() + len(counts)), np.append(np.concatenate(bounds), len(ids))


def _dealt_windows(turn: int):
    """The windows of each sequence that are dealt to one of the rounds; they don't overlap, so no token is worked on twice.

    A window's ids come before a mask of those to predict.  ``deal`` comes from
    the row's hash and the window's number, which spreads the windows of a long
    text, and those of equal texts, over rounds and tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "ids"):
            ids, bounds = _sequences(part)
            sequence, places, scored = windows(bounds, overlap=0)
            count = np.bincount(sequence, minlength=len(bounds) - 1)
            number = np.arange(len(sequence)) - np.repeat(np.cumsum(count) - count, count)
            deal = mix(part.column("key").to_numpy().view(np.uint64)[sequence] + number.astype(np.uint64))
            chosen = np.flatnonzero(deal % np.uint64(ROUNDS) == turn)
            rows = np.hstack([ids[places[chosen]].view(np.uint8), np.packbits(scored[chosen], axis=1)])
            ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
            packed = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows.tobytes())])
            yield pa.RecordBatch.from_arrays([pa.array(deal[chosen].view(np.int64)), packed], ["deal", "window"])

    return run


def _windows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(b"".join(batch.column("window").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
    size = 2 * (WINDOW + 1)
    return np.ascontiguousarray(both[:, :size]).view("<u2"), np.unpackbits(both[:, size:], axis=1).astype(bool)


def _count_neighbours(frequent: np.ndarray):
    """How often each id has each frequent id before it (first half of ``side``) and after it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 2 * len(frequent)
        number, total = np.full(1 << 16, -1), np.zeros((1 << 16) * size, dtype=np.int64)
        number[frequent] = np.arange(len(frequent))
        for part in text_slices(batches, "ids", 1 << 19):  # the arrays below take about 40 times as much
            ids, bounds = _sequences(part)
            inner = np.ones(len(ids), bool)
            inner[bounds[1:] - 1] = False  # the last id of a text has none after it
            left, right = ids[:-1][inner[:-1]].astype(np.int64), ids[1:][inner[:-1]].astype(np.int64)
            before, after = number[left], number[right]
            pairs = np.concatenate([(right * size + before)[before >= 0], (left * size + len(frequent) + after)[after >= 0]])
            pairs, counts = np.unique(pairs, return_counts=True)
            total[pairs] += counts
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    return run


def _train(model: Attention, place_of: np.ndarray):
    """Slices of the weights that a task's windows have changed (others are NaN), and the number of its windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        own = model
        for batch in batches:
            if batch.num_rows:
                ids, scored = _windows(batch)
                places = place_of[ids]
                own, seen = own.fit(places[:, :-1], places[:, 1:], scored, RATE, STEP), seen + batch.num_rows
        if seen:
            weights = own.flat()
            weights[weights == model.flat()] = np.nan
            for number, start in enumerate(range(0, len(weights), SLICE)):
                if not np.isnan(part := weights[start : start + SLICE]).all():
                    yield pa.RecordBatch.from_pydict({"slice": [number], "n": [seen], "weights": [part.tobytes()]})

    return run


def _mean_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of each weight over the windows of the tasks that changed it; NaN where none did."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, n, part in zip(*(batch.column(c).to_pylist() for c in ("slice", "n", "weights"))):
            weights = np.frombuffer(part, np.float32).astype(np.float64)
            known = ~np.isnan(weights)
            total = sums.setdefault(number, np.zeros((2, len(weights))))
            total[0, known] += n * weights[known]
            total[1, known] += n
    for number, (total, n) in sums.items():
        mean = np.divide(total, n, out=np.full(len(n), np.nan), where=n > 0)
        yield pa.RecordBatch.from_pydict({"slice": [number], "weights": [mean.astype(np.float32).tobytes()]})


def training_tasks(windows_a_round: int) -> int:
    """Tasks that share a round's windows."""
    few, many = TASK_WINDOWS
    return max(1, min(windows_a_round // few, SPREAD), windows_a_round // many)


def train(coded: DataFrame) -> tuple[Attention, np.ndarray]:
    """The model and each id's place in it, from all rows not held out.

    A weight becomes the mean over the tasks that changed it, so an id that
    few tasks meet learns as much as others.
    """
    known = coded.where("not held_out")
    counts = np.zeros(1 << 16, dtype=np.int64)
    for row in known.select("ids").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n  # at most one row for each id there is
    frequent = np.argsort(-counts, kind="stable")[:NEIGHBOURS]
    pairs = known.select("ids").mapInArrow(_count_neighbours(frequent), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    neighbours = np.zeros((1 << 16) * 2 * NEIGHBOURS, dtype=np.float32)  # its size bounds what is fetched
    neighbours[pairs.column("pair").to_numpy()] = pairs.column("n").to_numpy()
    place_of, prior, bounds = id_groups(counts, neighbours.reshape(1 << 16, -1))
    model = Attention.new(prior, bounds)
    unseen = place_of[counts == 0]
    model.weights["embed"][unseen], model.weights["head"][:, unseen] = 0, 0  # nothing is known of them but that they are rare
    keyed = known.select(F.xxhash64("doc_id", "text_key").alias("key"), "ids")
    most = counts.sum() // WINDOW + counts[0]  # windows there can be: full ones, and the last of each text
    tasks = training_tasks(int(most) // ROUNDS)
    for number in range(ROUNDS):
        dealt = keyed.mapInArrow(_dealt_windows(number), "deal long, window binary").repartition(tasks, "deal")
        parts = dealt.mapInArrow(_train(model, place_of), "slice long, n long, weights binary")
        weights = model.flat()
        for row in parts.repartition("slice").mapInArrow(_mean_weights, "slice long, weights binary").collect():  # at most one row for each slice
            own, mean = weights[row.slice * SLICE :][:SLICE], np.frombuffer(row.weights, np.float32)
            np.copyto(own, mean, where=~np.isnan(mean))
        model = model.with_flat(weights)
    return model, place_of


def _score(model: Attention, place_of: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "ids"):
            ids, bounds = _sequences(part)
            ids = place_of[ids]
            sequence, places, scored = windows(bounds)
            total = np.zeros(part.num_rows)
            for start in range(0, len(sequence), 512):
                block = slice(start, start + 512)
                own, mask = ids[places[block]], scored[block]
                found = model.log_probability(own[:, :-1], own[:, 1:], mask)
                total += np.bincount(np.repeat(sequence[block], mask.sum(axis=1)), found, minlength=len(total))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", "text_key", "held_out")), pa.array(total / np.log(10))], ["doc_id", "text_key", "held_out", "score"])

    return run


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text", 8 << 20):
        words, counts = np.unique(words_of(part.column("text")).hashes, return_counts=True)
        words, counts = np.append(words.view(np.int64), END_WORD), np.append(counts, part.num_rows)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], ["word", "n"])


#: Stands for the end of a text among word hashes.
END_WORD = 0


def _known_words(words: np.ndarray, counts: np.ndarray):
    """Sums over the frequent words of each text (a row without ``word``), and its other words with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = words_of(part.column("text"))
            hashes, row = found.hashes.view(np.int64), found.text_of_word()
            at = np.minimum(np.searchsorted(words, hashes), max(len(words) - 1, 0))
            frequent = words[at] == hashes if len(words) else np.zeros(len(hashes), bool)
            number = np.bincount(row[frequent], minlength=part.num_rows)
            total = np.bincount(row[frequent], np.log10(counts[at[frequent]] + 1.0), minlength=part.num_rows)
            order = np.lexsort((hashes[~frequent], row[~frequent]))
            row, rare = row[~frequent][order], hashes[~frequent][order]
            new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (rare[1:] != rare[:-1])])) if len(row) else np.zeros(0, np.int64)
            times = np.diff(np.append(new, len(row)))
            take = pa.array(np.concatenate([np.arange(part.num_rows), row[new]]))
            none = np.zeros(len(new))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(take), part.column("text_key").take(take),
                 pa.array(np.concatenate([np.zeros(part.num_rows, np.int64), rare[new]]), mask=np.arange(len(take)) < part.num_rows),
                 pa.array(np.concatenate([found.counts, times])), pa.array(np.concatenate([number, none]).astype(np.int64)), pa.array(np.concatenate([total, none]))],
                ["doc_id", "text_key", "word", "n", "known", "total"],
            )

    return run


def word_scores(rows: DataFrame) -> DataFrame:
    """Add-one word frequencies' log10 probability of each distinct (``doc_id``, ``text_key``).

    The end of a text counts as a word.  Counts come from all rows not held
    out; frequent words are few by definition and looked up in memory, all
    others joined.
    """
    counts = rows.where("not held_out").select("text").mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("count"))
    counts = stored(counts, "word-counts")
    tokens, distinct = (value or 0 for value in counts.agg(F.sum("count"), F.count("*")).first())
    frequent = counts.where(F.col("count") >= max(1, tokens * FREQUENT)).orderBy("word").toArrow()
    words, times = (frequent.column(c).to_numpy() for c in ("word", "count"))
    end = counts.where(F.col("word") == END_WORD).agg(F.sum("count")).first()[0] or 0
    parts = rows.select("doc_id", "text_key", "text").mapInArrow(
        _known_words(words, times), "doc_id long, text_key long, word long, n long, known long, total double"
    )
    seen = F.coalesce("count", F.lit(0))
    sums = parts.join(counts, "word", "left").groupBy("doc_id", "text_key").agg(
        F.count(F.when(F.col("word").isNull(), 1)).alias("copies"),
        F.sum(F.when(F.col("word").isNull(), F.col("n"))).alias("n"),
        F.sum(F.when(F.col("word").isNull(), F.col("known")).when(seen > 0, F.col("n")).otherwise(0)).alias("known"),
        F.sum(F.when(F.col("word").isNull(), F.col("total")).otherwise(F.col("n") * F.log10(seen + 1))).alias("total"),
    )
    size = F.col("n") / F.col("copies") + 1
    base = F.col("total") / F.col("copies") + F.log10(F.lit(end + 1.0)) - size * F.log10(F.lit(tokens + distinct + 1.0))
    return sums.select(
        "doc_id", "text_key", size.cast("long").alias("n_tokens"), (F.col("known") / F.col("copies") + int(end > 0)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
    )


def score_documents(docs: DataFrame, path: str) -> DataFrame:
    """Log10 probability of every text of ``docs(doc_id, text)`` by word frequencies and by the model.

    ``path`` names the tokenizer file for subword ids.  Returns a row for each
    input row: ``doc_id``, ``held_out``, ``n_tokens`` (words and the end),
    ``n_known`` (of them, seen in training), ``train_tokens``, ``base_score``
    and ``score``.  A null or blank text has an end only.  Without training
    rows both scores are those of even chances.  Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.withColumns({"text_key": F.xxhash64("text"), "held_out": held_out()})
    coded = stored(rows.mapInArrow(_ids(path), "doc_id long, text_key long, held_out boolean, ids binary"), "subword-ids")
    scored = coded.mapInArrow(_score(*train(coded)), "doc_id long, text_key long, held_out boolean, score double")
    base = word_scores(rows).withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    joined = scored.join(base, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
    return joined.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def run_text_scores(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Scores of ``documents`` by word frequencies and by the attention model."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return score_documents(read_table(spark, folder, "documents"), path)
