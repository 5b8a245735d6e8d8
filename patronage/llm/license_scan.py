"""Licence scan by a positional index of rare words.

The index lists where each licence word stands in each notice.  A text's
rarest licence words (by how few texts of the corpus hold them) are looked up;
where several agree on about where a notice would begin, its words must stand
there in order, but for a few missing or added ones, with its key phrases.  Common words are never looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.arrow_groups import text_slices
from patronage.llm.license_texts import NAMES, NOTICES, Notice
from patronage.llm.storage import read_table
from patronage.llm.word_hashes import words_of

#: ASCII characters that end a word: all but digits and letters.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
#: Share of a notice's words that must stand in order, and of its looked-up words that must agree on its start.
IN_PLACE, AGREE = 0.8, 0.5
#: Words by which missing and added ones may shift the rest of a notice: this share of its length, and so many at least.
SHIFT, LEAST_SHIFT = 0.2, 3
#: Rarest words of each notice that are always looked up, however common in the corpus.
ALWAYS = 3


class NoticeIndex:
    """Postings (notice, position) of licence words, and which of the words are rare enough to look up."""

    def __init__(self, notices: tuple[Notice, ...] = NOTICES, names: dict[str, str] = NAMES):
        self.notices = notices
        self.words = [self._hashes(notice.text) for notice in notices]
        self.shifts = np.array([max(LEAST_SHIFT, int(SHIFT * len(words))) for words in self.words])
        self.places = [{word: sum(1 << k for k in np.flatnonzero(words == word).tolist()) for word in words.tolist()} for words in self.words]
        self.phrases = [[self._hashes(phrase) for phrase in notice.phrases] for notice in notices]
        self.names = [(label, self._hashes(phrase)) for phrase, label in names.items()]
        self.vocabulary = np.unique(np.concatenate(self.words))
        self.texts = np.zeros(len(self.vocabulary), dtype=np.int64)

    @staticmethod
    def _hashes(text: str) -> np.ndarray:
        return words_of(pa.array([text]), SEPARATORS).hashes

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word in the vocabulary, -1 for others."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, -1)

    @cached_property
    def rare(self) -> np.ndarray:
        """Which words are looked up: the rarer half, and the rarest few of each notice."""
        rare = self.texts <= np.median(self.texts)
        for words in self.words:
            own = np.unique(self.numbers(words))
            rare[own[np.argsort(self.texts[own], kind="stable")[:ALWAYS]]] = True
        return rare

    @cached_property
    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each vocabulary word, the bounds of its postings; then notice and position of each."""
        places = [(number, notice, k) for notice, words in enumerate(self.words) for k, number in enumerate(self.numbers(words).tolist()) if self.rare[number]]
        number, notice, position = np.array(sorted(places)).T
        return np.searchsorted(number, np.arange(len(self.vocabulary) + 1)), notice, position

    def starts(self, numbers: np.ndarray, text: np.ndarray, position: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, notice, first word) wherever enough rare words of a text agree on a notice's start, give or take its shift."""
        bounds, notice, place = self.postings
        looked = np.flatnonzero((numbers >= 0) & self.rare[numbers])
        first, count = bounds[numbers[looked]], np.diff(bounds)[numbers[looked]]
        at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        votes = np.column_stack([np.repeat(text[looked], count), notice[at], np.repeat(position[looked], count) - place[at]])
        found, agreed = np.unique(votes, axis=0, return_counts=True)
        if not len(found):
            return iter(())
        low, shift = found[:, 2].min(), self.shifts[found[:, 1]]
        span = found[:, 2].max() - low + 2 * self.shifts.max() + 1  # keeps texts and notices apart
        line, sums = (found[:, 0] * len(self.notices) + found[:, 1]) * span + found[:, 2] - low, np.append(0, np.cumsum(agreed))
        agreed = sums[np.searchsorted(line, line + shift, side="right")] - sums[np.searchsorted(line, line - shift)]
        needed = np.maximum(1, np.ceil(AGREE * np.bincount(notice, minlength=len(self.notices))))
        return map(tuple, found[agreed >= needed[found[:, 1]]].tolist())

    def match(self, words: np.ndarray, notice: int, start: int) -> float:
        """Share of the notice's words that stand in order from about word ``start`` on; 0 if it isn't there."""
        size, shift = len(self.words[notice]), int(self.shifts[notice])
        region = words[max(start - shift, 0) : max(start + size + shift, 0)]
        if not all(len(runs(region, phrase)) for phrase in self.phrases[notice]):
            return 0.0
        # Longest common subsequence with a bit for each word of the notice: those in order become 0.
        places, every = self.places[notice], (1 << size) - 1
        left = every
        for word in region.tolist():
            here = left & places.get(word, 0)
            left = ((left + here) | (left - here)) & every
        share = 1 - left.bit_count() / size
        return share if share >= IN_PLACE else 0.0


def runs(words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the words of ``phrase`` stand one after the other."""
    if len(words) < len(phrase):
        return np.zeros(0, dtype=np.int64)
    at = np.flatnonzero(words[: len(words) - len(phrase) + 1] == phrase[0])
    for k in range(1, len(phrase)):
        at = at[words[at + k] == phrase[k]]
    return at


def _texts_with(index: NoticeIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(index.vocabulary), dtype=np.int64)
        for part in text_slices(batches, "text"):
            words = words_of(part.column("text"), SEPARATORS)
            number = index.numbers(words.hashes)
            seen = np.unique(words.text_of_word()[number >= 0] * len(total) + number[number >= 0])
            total += np.bincount(seen % len(total), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "texts"])

    return run


def _scan(index: NoticeIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = words_of(part.column("text"), SEPARATORS)
            text, bounds = words.text_of_word(), words.bounds
            position = np.arange(len(text)) - bounds[text]
            rows = [{"doc_id": doc, "n_words": n, "n_named": 0, "names": set(), "labels": set(), "score": 0.0, "first_word": None, "last_word": None}
                    for doc, n in zip(part.column("doc_id").to_pylist(), words.counts.tolist())]
            for label, phrase in index.names:
                at = runs(words.hashes, phrase)
                for place in at[text[at] == text[at + len(phrase) - 1]].tolist():
                    row, here = rows[text[place]], int(position[place])
                    row["n_named"] += 1
                    row["names"].add(label)
                    row["score"] = 1.0
                    row["first_word"] = here if row["first_word"] is None else min(here, row["first_word"])
                    row["last_word"] = here if row["last_word"] is None else max(here, row["last_word"])
            for doc, notice, start in index.starts(index.numbers(words.hashes), text, position):
                share = index.match(words.hashes[bounds[doc] : bounds[doc + 1]], notice, start)
                if share:
                    rows[doc]["labels"].add(index.notices[notice].label)
                    rows[doc]["score"] = max(rows[doc]["score"], share)
            for row in rows:
                row["labels"] = sorted(row["labels"] | row["names"])
                row["names"] = sorted(row["names"])
            yield pa.RecordBatch.from_pylist(rows, schema=_RESULT)

    return run


_RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_named", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("names", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64()),
])


def scan_licences(docs: DataFrame, index: NoticeIndex | None = None) -> DataFrame:
    """Licences named or quoted in each text of ``docs(doc_id, text)``, a row for each input row.

    Returns ``n_words``; ``n_named``, ``first_word`` and ``last_word`` (how often
    a licence is named, and the first word of the first and last time);
    ``names`` and ``labels`` (sorted lists: licences named, and those with the
    notices found); ``score`` (1 if a licence is named, else the share of the
    best notice's words in order).  A null or empty text has no words, no
    labels and a score of 0.  Other columns are ignored.
    """
    index = index or NoticeIndex()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = rows.mapInArrow(_texts_with(index), "word long, texts long").groupBy("word").agg(F.sum("texts").alias("texts"))
    for word, texts in counts.collect():  # one row for each licence word
        index.texts[word] = texts
    schema = "doc_id long, n_words long, n_named long, first_word long, last_word long, names array<string>, labels array<string>, score double"
    return rows.mapInArrow(_scan(index), schema)


def run_licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences in ``documents``, with labels joined by commas."""
    found = scan_licences(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_words", F.col("n_named").alias("n_base"), "first_word", "last_word",
        F.array_join("names", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )
