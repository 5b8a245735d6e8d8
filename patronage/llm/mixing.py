"""Mixing sources by temperature, as blocks of shuffled passes over each source.

A source's weight is its share of all words raised to an exponent, normalised.
At exponent 1 the mix is the corpus as it is; towards 0 all sources weigh the
same.  The exponent is found by bisection: the smallest that keeps every
source within a number of repetitions, or the one that reaches an entropy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.llm.storage import read_table, stored

#: Exponents tried at once in a round of the search, and its rounds.
TRIES, ROUNDS = 64, 4
#: Cells of a source's shuffled order whose word counts place the end of its last, partial pass.
CELLS = 4096
SPACE = r"[\x20\x09-\x0D]+"


def _search(shares: DataFrame, enough: Column) -> float:
    """The smallest exponent in [0, 1] for which ``enough`` (an aggregate over sources) holds; 1 if none does.

    Each round tries evenly spaced exponents in one job and goes on between
    the last that fails and the first that holds.
    """
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        step = (high - low) / TRIES
        tried = shares.select("*", F.explode(F.array(*(F.lit(low + k * step) for k in range(TRIES + 1)))).alias("exponent"))
        first = tried.groupBy("exponent").agg(enough.alias("enough")).where("enough").agg(F.min("exponent")).first()[0]
        if first is None:
            return high
        if first == low:
            return low
        low, high = max(low, first - step), first
    return high


def source_weights(words: DataFrame, most_passes: float | None = 2.0, entropy: float | None = None) -> DataFrame:
    """Weight and number of passes for each source of ``words(source, words)``.

    With ``most_passes``, the mix is as even as it can be while every document
    appears at least once and none more than that often.  With ``entropy`` (0 to 1, as a share
    of an even mix's entropy) the exponent is the largest that reaches it.
    Returns ``source`` (null is a source too), ``words``, ``share``,
    ``weight`` and ``passes``.  Sources without words get one pass.
    """
    sums = stored(words.groupBy("source").agg(F.sum("words").alias("words")), "source-words")
    total = sums.agg(F.sum("words"), F.max("words"), F.count(F.when(F.col("words") > 0, 1))).first()
    whole, largest, count = total[0] or 1, total[1] or 1, total[2]
    shares = sums.withColumn("share", F.col("words") / F.lit(float(whole)))
    real = shares.where("words > 0").withColumn("size", F.col("words") / F.lit(float(largest)))
    if entropy is None:
        exponent = _search(real, F.max(F.pow("size", F.col("exponent") - 1)) <= most_passes)
    else:
        weight = F.pow("share", "exponent")
        reached = F.log(F.sum(weight)) - F.sum(weight * F.log(weight)) / F.sum(weight)
        exponent = _search(real, reached < entropy * F.log(F.lit(float(count))) - 1e-9)
    power = F.when(F.col("words") > 0, F.pow("share", F.lit(exponent))).otherwise(0.0)
    norm = shares.agg(F.sum(power)).first()[0] or 1.0
    passes = F.when(F.col("words") > 0, F.pow(F.col("words") / F.lit(float(largest)), F.lit(exponent - 1))).otherwise(1.0)
    return shares.select("source", "words", "share", (power / norm).alias("weight"), passes.alias("passes"))


def mixed(
    docs: DataFrame, most_passes: float | None = 2.0, entropy: float | None = None, block_words: int = 10_000_000, seed: int = 0
) -> DataFrame:
    """``docs`` repeated to their sources' weights, with ``mix_pass``, ``mix_block`` and ``mix_order``.

    Each pass shuffles a source by a hash of the row and the pass number; the
    last pass stops where the source's word budget ends.  All passes of a
    source together are cut evenly into as many blocks as the whole mix has,
    so every block of about ``block_words`` words holds the sources at their
    weights.  Blocks read in turn, each by ``mix_order``, give the training
    order.  Texts are not shuffled: the plan is a small table with a row for
    each source.

    Every row of ``docs(doc_id, text, source)`` appears in the first pass of
    its source.  Equal rows move together; null ids, texts and sources are
    kept, and null is a source of its own.  Columns of the input that carry
    the three names are replaced.
    """
    docs = docs.drop("mix_pass", "mix_block", "mix_order")
    return mixed_rows(docs, most_passes, entropy, block_words, seed).select("doc.*", "mix_pass", "mix_block", "mix_order")


def mixed_rows(
    docs: DataFrame, most_passes: float | None = 2.0, entropy: float | None = None, block_words: int = 10_000_000, seed: int = 0
) -> DataFrame:
    """As ``mixed``, with the whole input row in one column ``doc``, so that its columns may have any names."""
    key = F.xxhash64("doc_id", "text", F.lit(seed))
    words = F.size(F.array_remove(F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), SPACE), "")).cast("long")
    sized = stored(docs.select("source", key.alias("key"), words.alias("words")), "source-sizes")
    weights = source_weights(sized.select("source", "words"), most_passes, entropy)
    whole = F.floor("passes").cast("int")
    weights = stored(weights.select(F.col("source").alias("_source"), "words", whole.alias("_full"), F.col("passes") - whole, "passes")
                     .toDF("_source", "all_words", "_full", "rest", "passes"), "source-weights")
    blocks = max(1, round((weights.agg(F.sum(F.col("all_words") * F.col("passes"))).first()[0] or 0) / block_words))

    # The last pass ends in the cell of its order where the running sum of words reaches the budget.
    same = F.col("source").eqNullSafe(F.col("_source"))
    cell = F.floor(_place("key", "_full") * CELLS)
    cells = sized.join(weights, same).groupBy("_source", "_full", cell.alias("cell")).agg(
        F.sum("words").alias("words"), F.first(F.col("rest") * F.col("all_words")).alias("budget")
    ).where("words > 0")  # a cell of blank texts ends no pass
    until = F.sum("words").over(Window.partitionBy("_source").orderBy("cell"))
    part = (F.col("budget") - F.col("until") + F.col("words")) / F.col("words")
    ends = cells.withColumn("until", until).where("until > budget").groupBy("_source", "_full").agg(
        F.min((F.col("cell") + part) / CELLS).alias("_end")
    )
    plan = weights.select(F.col("_source").alias("_s"), F.col("_full").alias("_f")).join(
        ends, F.col("_s").eqNullSafe(F.col("_source")), "left"
    )
    plan = stored(plan.select(F.col("_s").alias("_source"), F.col("_f").alias("_full"), F.coalesce("_end", F.lit(0.0)).alias("_end")), "mix-plan")
    copies = docs.select(F.struct("*").alias("doc"), key.alias("_key")).join(plan, F.col("doc.source").eqNullSafe(F.col("_source")))
    copies = copies.withColumn("mix_pass", F.explode(F.sequence(F.lit(0), F.col("_full"))))
    copies = copies.withColumn("_place", _place("_key", "mix_pass")).where("mix_pass < _full or _place < _end")
    along = (F.col("mix_pass") + F.col("_place")) / (F.col("_full") + F.col("_end"))
    order = F.xxhash64("_key", "mix_pass", F.lit("order"))
    return copies.select("doc", "mix_pass", F.floor(along * blocks).alias("mix_block"), order.alias("mix_order"))


def _place(key: str, number: str) -> Column:
    """Position of a row in the shuffled order of a pass, from 0 to 1."""
    return F.pmod(F.xxhash64(key, number), F.lit(1 << 52)) / F.lit(float(1 << 52))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The training order of ``documents``, each document at most twice."""
    docs = read_table(spark, folder, "documents")
    return mixed(docs).select("doc_id", "source", "mix_pass", "mix_block", "mix_order")
