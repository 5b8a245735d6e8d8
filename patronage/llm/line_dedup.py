"""Dropping lines that many documents share, by streaming hashes in sorted order.

Lines travel as hashes, never as text.  They are dealt out by ranges of hash
and document and sorted by document and position within each hash, so the
first line of each document in the stream counts that document, and a very
common line is spread over many tasks.  What comes back for a document is a
bitmap of the lines to keep, of which only words with a dropped line are held.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.llm.quality_rules import let
from patronage.llm.storage import read_table, stored

#: Characters stripped at both ends of a line before lines are compared.
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A line with more than one in so many of all lines is hot; there are fewer hot lines than this.
HOT = 1000
#: What tells documents apart, and lines.
DOCUMENT, LINE = ["doc_id", "text_key"], ["line_key", "line_check"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1)


def _text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text.cast("string"), F.lit("")))


def hashed_lines(docs: DataFrame) -> DataFrame:
    """A row for each line that isn't blank: its document, position and hashes (96 bits in all)."""
    text = F.col("text")
    lines = docs.select("doc_id", _text_key(text).alias("text_key"), F.posexplode(_lines(text)).alias("position", "line"))
    stripped = lines.withColumn("line", F.trim("line", F.lit(BLANKS))).where("line != ''")
    # Only A-Z count as upper case. In a line of ASCII characters alone, that is what lower() does, and it is faster.
    ascii_only = F.octet_length("line") == F.char_length("line")
    key = stripped.withColumn("line", F.when(ascii_only, F.lower("line")).otherwise(F.translate("line", UPPER, LOWER)))
    return key.select(*DOCUMENT, "position", F.xxhash64("line").alias("line_key"), F.hash("line").alias("line_check"))


def common_lines(lines: DataFrame, least_documents: int) -> DataFrame:
    """Lines found in ``least_documents`` documents or more, with the number of their rows and their first place."""
    sorted_lines = lines.repartitionByRange(*LINE, *DOCUMENT)
    in_document = F.row_number().over(Window.partitionBy(*LINE, *DOCUMENT).orderBy("position"))
    counted = sorted_lines.withColumn("first_in_document", in_document == 1).groupBy(*LINE).agg(
        F.count_if("first_in_document").alias("documents"),
        F.count("*").alias("rows"),
        F.min(F.struct(*DOCUMENT, "position")).alias("first"),
    )
    return counted.where(F.col("documents") >= least_documents)


def keep_bitmaps(docs: DataFrame, least_documents: int = 10, keep_first: bool = False) -> DataFrame:
    """Which lines stay, for each document of ``docs(doc_id, text)`` that loses any.

    A line found in ``least_documents`` documents or more goes everywhere; with
    ``keep_first`` its first occurrence stays (null ids first, then the smallest, then
    position), so ``least_documents=1`` drops every repetition.  Returns
    ``doc_id``, ``text_key`` (a hash of the text), ``n_dropped`` and ``keep``:
    for each run of 64 lines with a dropped one, its number and a bit for each
    line, 1 if the line stays.
    """
    lines = stored(hashed_lines(docs), "lines")
    common = stored(common_lines(lines, least_documents), "common-lines")
    hot = F.col("rows") * HOT > lines.count()
    few = F.broadcast(common.where(hot))  # fewer than HOT rows, whatever the data
    found = lines.join(few, LINE).unionByName(
        lines.join(few.select(*LINE), LINE, "left_anti").join(common.where(~hot), LINE)
    )
    if keep_first:
        found = found.where(F.struct(*DOCUMENT, "position") != F.col("first"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("position") % 64)
    words = found.groupBy(*DOCUMENT, F.floor(F.col("position") / 64).cast("int").alias("word")).agg(F.bit_or(bit).alias("dropped"))
    keep = F.struct("word", F.bitwise_not("dropped").alias("bits"))
    return words.groupBy(*DOCUMENT).agg(
        F.sum(F.bit_count("dropped")).alias("n_dropped"), F.sort_array(F.collect_list(keep)).alias("keep")
    )


def kept_text(text: Column, keep: Column) -> Column:
    """``text`` without the lines that the bitmap ``keep`` leaves out."""
    bits = F.sequence(F.lit(0), F.lit(63))
    dropped = F.flatten(F.transform(keep, lambda word: F.transform(
        F.filter(bits, lambda bit: F.bit_get(word["bits"], bit) == 0), lambda bit: word["word"] * 64 + bit
    )))

    def joined(lines: Column, gaps: Column) -> Column:
        """The runs of lines between dropped ones; ``gaps`` ends with the number of lines."""
        start = lambda k: F.coalesce(F.get(gaps, k - 1) + 1, F.lit(0))
        runs = F.transform(gaps, lambda gap, k: F.slice(lines, start(k) + 1, gap - start(k)))
        return F.array_join(F.flatten(runs), "\n")

    return let(_lines(text), lambda lines: let(F.array_append(dropped, F.size(lines)), lambda gaps: joined(lines, gaps)))


def without_common_lines(docs: DataFrame, least_documents: int = 10, keep_first: bool = False) -> DataFrame:
    """``docs`` with shared lines dropped from ``text``: columns ``doc``, ``text``, ``n_lines`` and ``n_dropped``.

    ``doc`` holds the whole input row, so its columns may have any names.
    Lines are equal if they are so without spaces at both ends and with A-Z in
    lower case; blank ones always stay.  A null text counts as one empty line.
    Rows that agree in id and text are one document and lose the same lines;
    null ids are ids like others.
    """
    keep = keep_bitmaps(docs.select("doc_id", "text"), least_documents, keep_first)
    rows = docs.select(F.struct("*").alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(keep.doc_id) & (_text_key(F.col("doc.text")) == keep.text_key)
    text = F.coalesce(F.col("doc.text").cast("string"), F.lit(""))
    return rows.join(keep, same, "left").select(
        "doc",
        F.when(keep.keep.isNull(), text).otherwise(kept_text(text, keep.keep)).alias("text"),
        F.size(_lines(text)).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` without lines that ten or more of them share, as counts and a digest of what stays."""
    found = without_common_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
