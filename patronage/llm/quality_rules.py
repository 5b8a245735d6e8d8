"""Quality rules: a threshold table compiled into one Spark expression.

Every count and ratio of a text comes from built-in functions inside a single
projection; there is no shuffle and no user function.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.storage import read_table

SPACE = r"[\x20\x09-\x0D]+"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it was on with as be at by this have from or an are not but "
    "der die das und ist von zu den mit sich des auf für im dem nicht ein eine als auch "
    "le la les de des et un une du en est que pour dans qui au sur par plus pas "
    "el los las del y por con se una su para es al lo como más o pero"
)


@dataclass(frozen=True)
class Rule:
    """A text passes if the ratio of two of its counts lies between ``least`` and ``most``."""

    name: str
    part: str
    whole: str
    least: float = 0.0
    most: float = float("inf")


#: Counts a rule may name: n_words, word_chars, n_symbols, n_exclamations, n_stop_words, n_lines, n_dup_lines, n_repeat_words.
RULES = (
    Rule("word_length", "word_chars", "n_words", 2, 25),
    Rule("symbols", "n_symbols", "n_words", most=0.2),
    Rule("exclamations", "n_exclamations", "n_words", most=0.5),
    Rule("stop_words", "n_stop_words", "n_words", least=0.02),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, wherever the expression ends up in a plan."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found twice or more in the array ``words``.

    Windows are compared by 64-bit hash; two different windows of one text
    share a hash with a chance far below one in a billion.
    """
    heads = F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a["h"] == b["h"], F.lit(False))

    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - x, F.lit(3))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def repeats(windows: Column) -> Column:
        again = F.filter(windows, lambda x, k: same(x, F.get(windows, k - 1)) | same(x, F.get(windows, k + 1)))
        return let(F.sort_array(F.transform(again, lambda x: x["i"])), covered)

    hashed = F.transform(heads, lambda x, k: F.struct(F.xxhash64(x, F.get(words, k + 1), F.get(words, k + 2)).alias("h"), k.alias("i")))
    return let(F.sort_array(hashed), repeats)


def text_counts(text: Column, stop_words: str = STOP_WORDS) -> Column:
    """Struct of the counts that rules use; a null text counts as empty."""
    stops = stop_words.split()

    def matches(value: Column, pattern: str) -> Column:
        return F.length(F.regexp_replace(value, pattern, "")).cast("long")

    def counts(value: Column, words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            matches(value, SPACE).alias("word_chars"),
            matches(value, "[^#*$%&|<>]+").alias("n_symbols"),
            matches(value, "[^!]+").alias("n_exclamations"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(stops))).cast("long").alias("n_stop_words"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
        )

    def split(value: Column) -> Column:
        lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        words = F.array_remove(F.split(value, SPACE), "")
        return let(words, lambda w: let(lines, lambda found: counts(value, w, found)))

    return let(F.coalesce(text.cast("string"), F.lit("")), split)


def judged(counts: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Struct of ``base_failed`` (too short, or mostly repeated), ``failed`` (names of broken rules) and ``kept``."""
    base = (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])
    broken = []
    for rule in rules:
        ratio = counts[rule.part] / F.greatest(counts[rule.whole], F.lit(1))
        outside = [ratio < rule.least] if rule.least > 0 else []
        outside += [ratio > rule.most] if rule.most < float("inf") else []
        broken += [F.when(test, F.lit(rule.name)) for test in outside]
    return let(
        F.array_distinct(F.array_compact(F.array(*broken))) if broken else F.array().cast("array<string>"),
        lambda names: F.struct(base.alias("base_failed"), names.alias("failed"), (~base & (F.size(names) == 0)).alias("kept")),
    )


def judge_texts(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id``, the counts of each text and the rules' verdict, a row for each row of ``docs(doc_id, text)``.

    A null or blank text has no words and fails.  Other columns are ignored.
    """
    both = let(text_counts(F.col("text")), lambda c: F.struct(c.alias("counts"), judged(c, rules).alias("verdict")))
    return docs.select("doc_id", both.alias("found")).select("doc_id", "found.counts.*", "found.verdict.*")


def keep_passing(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Rows of ``docs`` whose text passes every rule, with all their columns."""
    return docs.where(let(text_counts(F.col("text")), lambda c: judged(c, rules)["kept"]))


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for each text of ``documents``."""
    order = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judge_texts(read_table(spark, folder, "documents")).select(*order, "n_exclamations", "n_stop_words", "n_lines", "failed")
