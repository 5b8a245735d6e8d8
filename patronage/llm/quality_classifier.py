"""Text quality by a regularised quadratic discriminant over document statistics.

Spark sums the statistics' first and second moments for both classes over all
labelled training rows; each class gets a normal density whose covariance is
shrunk towards its diagonal.  A text's score is the probability of the good
class, from the difference of the two log densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.arrow_groups import text_slices
from patronage.llm.near_dedup import shingle_sets
from patronage.llm.storage import read_table, stored
from patronage.llm.word_hashes import text_bytes, words_of

STATISTICS = ("words", "word_length", "symbols", "bars", "exclamations", "capitals", "doubled_words", "repeated_triples", "line_words")
CUTOFF = 0.3


def document_statistics(texts: pa.Array) -> np.ndarray:
    """A row of transformed statistics for each text; null counts as empty.

    Rates are taken per word (capitals per byte), with a few words added so
    that short texts stay near the middle, and put on a logarithmic scale.
    """
    data, offsets = text_bytes(texts)

    def count(characters: bytes) -> np.ndarray:
        table = np.zeros(256, dtype=np.uint8)
        table[list(characters)] = 1
        return np.diff(np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])[offsets])

    words = words_of(texts)
    n = words.counts
    double = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    double[1:-1] = words.hashes[1:] == words.hashes[:-1] if len(words.hashes) else 0
    double[words.bounds] = 0
    double = np.diff(np.concatenate([[0], np.cumsum(double)])[words.bounds])
    length = np.diff(np.concatenate([[0], np.cumsum(words.ends - words.starts)])[words.bounds])
    triples = np.diff(shingle_sets(words, 3)[1])
    repeated = np.maximum(n - 2, np.minimum(n, 1)) - triples
    some = n + 5.0
    columns = [
        np.log1p(n), np.log((length + 25.0) / some),
        *(np.log(0.02 + count(of) / some) for of in (b"#*$%&<>", b"|", b"!")),
        np.log(0.02 + count(bytes(range(65, 91))) / (length + 25.0)),
        np.log(0.02 + double / some), np.log(0.02 + repeated / some), np.log(some / (count(b"\n") + 1)),
    ]
    return np.column_stack(columns)


@dataclass
class Discriminant:
    """Two normal densities by mean and inverse Cholesky factor, and the classes' log odds."""

    means: np.ndarray
    whiten: np.ndarray
    log_scale: np.ndarray
    log_odds: float

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float = 0.1) -> Discriminant:
        """From each class's row count, sums and sums of products; a class without rows is never preferred."""
        size = sums.shape[1]
        seen = np.maximum(counts, 1)
        means = sums / seen[:, None]
        whiten, scale = np.zeros((2, size, size)), np.zeros(2)
        for k in range(2):
            spread = products[k] / seen[k] - np.outer(means[k], means[k])
            spread = (1 - shrinkage) * spread + shrinkage * np.diag(np.diag(spread)) + 0.01 * np.eye(size)
            factor = np.linalg.cholesky(spread)
            whiten[k], scale[k] = np.linalg.inv(factor), np.log(np.diag(factor)).sum()
        if not counts.all():
            whiten[:], scale[:] = 0, 0
        return cls(means, whiten, scale, float(np.log((counts[1] + 1) / (counts[0] + 1))))

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        density = [-0.5 * (((statistics - m) @ w.T) ** 2).sum(axis=1) - s for m, w, s in zip(self.means, self.whiten, self.log_scale)]
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0] + self.log_odds, -500, 500)))


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        values = document_statistics(part.column("text"))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), *(pa.array(values[:, k]) for k in range(len(STATISTICS)))], ["doc_id", *STATISTICS]
        )


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each text, written to shared storage."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return stored(rows.mapInArrow(_statistics, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS)), "statistics")


def held_out(doc_id: str = "doc_id"):
    """Rows kept for tests: a fifth of the ids by checksum; a row without an id is never trained on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def train(statistics: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit on every row outside the held-out fifth that ``labels(doc_id, quality)`` marks 0 or 1."""
    marks = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").distinct()
    size = len(STATISTICS)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = statistics.where(~held_out()).join(marks, "doc_id").groupBy("quality").agg(
        F.count("*"), *(F.sum(c) for c in STATISTICS), *(F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])) for i, j in pairs)
    )
    counts, first, second = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for label, n, *rest in sums.collect():  # one row for each class
        counts[label], first[label] = n, rest[:size]
        for (i, j), value in zip(pairs, rest[size:]):
            second[label, i, j] = second[label, j, i] = value
    return Discriminant.fit(counts, first, second)


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every row of ``docs(doc_id, text)``, learnt from ``labels``.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and
    ``predicted`` (1 if the score is 0.3 or more).  Null and empty texts are
    scored as texts without words; repeated rows get one score each; without
    labels of both classes, every text gets the share of class 1.
    """
    statistics = with_statistics(docs)
    model = train(statistics, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([batch.column(c).to_numpy() for c in STATISTICS])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(values))], ["doc_id", "score"])

    scored = statistics.mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= CUTOFF).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``docs`` that score 0.3 or more, with all their columns."""
    model = train(with_statistics(docs), labels)
    numbered = docs.toDF(*(f"c{k}" for k in range(len(docs.columns))))  # mapInArrow takes no names with dots
    text = f"c{docs.columns.index('text')}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            yield part.filter(pa.array(model.score(document_statistics(part.column(text))) >= CUTOFF))

    return numbered.mapInArrow(run, numbered.schema).toDF(*docs.columns)


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of ``documents``, learnt from ``labels``."""
    return classify(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
