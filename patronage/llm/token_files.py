"""Token ids in compact binary files, and back.

Ids are numbered by how often they occur, so that frequent ones take one byte
and others two or more.  A file is a series of blocks; each block keeps, apart
from the data bytes, one control byte for every four ids with the length of
each.  Reading looks the lengths of a whole block up in a table and gathers
all its ids at once.

Block layout, all little-endian: number of documents and of ids (two 64-bit
numbers); document ids (64-bit) and whether each is known (a byte each); ids
in each document (64-bit); control bytes; data bytes.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from patronage.llm.arrow_groups import text_slices
from patronage.llm.bpe import byte_letters
from patronage.llm.storage import read_table, stored
from patronage.sources.store import job_folder

END_ID = 0
#: Ids in a block, and bytes after which a new file begins.
BLOCK_IDS, FILE_BYTES = 1 << 20, 256 << 20

#: How the byte-level pre-tokenizer splits a text.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteEncoder:
    """Ids of texts by a tokenizer file of the tokenizers library, merged by tiktoken.

    Both give the same ids where an id's number is the rank of its merge, which
    is checked; tiktoken needs a sixth of the time.
    """

    def __init__(self, path: str):
        own = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            merges = json.load(file)["model"]["merges"]
        vocabulary = own.get_vocab(with_added_tokens=False)
        special = {token.content: number for number, token in own.get_added_tokens_decoder().items()}
        pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in merges)
        if any(vocabulary[a + b] != 256 + rank for rank, (a, b) in enumerate(pairs)):
            raise ValueError(f"{path} does not number its ids by merge")
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        ranks = {bytes(map(byte_of.__getitem__, token)): number for token, number in vocabulary.items() if token not in special}
        self.merger = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit numbers; special tokens that a text spells out count as such."""
        return self.merger.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> ByteEncoder:
    """One encoder for each file and worker process."""
    return ByteEncoder(path)


def pack(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes (two bits for each number: its bytes less one) and data bytes."""
    numbers = numbers.astype("<u4")
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    four = np.zeros(-(-len(numbers) // 4) * 4, dtype=np.uint8)
    four[: len(numbers)] = extra
    four = four.reshape(-1, 4)
    control = four[:, 0] | four[:, 1] << 2 | four[:, 2] << 4 | four[:, 3] << 6
    return control, numbers.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]


#: Bytes of each of the four numbers that a control byte describes, and the bits that such a number keeps.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + np.uint8(1)
KEPT_BITS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], dtype="<u4")


def unpack(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` numbers that ``pack`` wrote."""
    lengths = LENGTHS[control].ravel()[:count]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    window = np.lib.stride_tricks.sliding_window_view(padded, 4)
    return np.ascontiguousarray(window[starts]).view("<u4").ravel() & KEPT_BITS[lengths]


def _encode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, end = encoder(path), END_ID.to_bytes(4, "little")
        for part in text_slices(batches, "text"):
            ids = [own.encode(text or "") + end for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("place"), part.column("doc_id"), pa.array(ids, pa.binary())], ["place", "doc_id", "ids"])

    return run


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1, dtype=np.int64)
    for batch in batches:
        for ids in batch.column("ids"):
            counts = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"))
            if len(counts) > len(total):
                total = np.concatenate([total, np.zeros(len(counts) - len(total), np.int64)])
            total[: len(counts)] += counts
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])


def _write(folder: str, rank_of: np.ndarray):
    """Write consecutive documents to files of their own; a row for each finished file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        stream, name, first, following, total = None, "", 0, -1, 0
        docs: list[tuple[int | None, bytes]] = []

        def flush() -> None:
            nonlocal total
            if docs:
                ids = np.frombuffer(b"".join(ids for _, ids in docs), "<u4")
                known = np.array([doc is not None for doc, _ in docs], np.uint8)
                sizes = np.array([len(ids) // 4 for _, ids in docs], "<i8")
                control, data = pack(rank_of[ids])
                for part in (np.array([len(docs), len(ids), len(data)], "<i8"), np.array([doc or 0 for doc, _ in docs], "<i8"), known, sizes, control, data):
                    stream.write(part.tobytes())
                total += len(ids)
                docs.clear()

        def finish() -> pa.RecordBatch:
            flush()
            stream.close()
            return pa.RecordBatch.from_pylist([{"first": first, "name": name, "n_ids": total}])

        held = 0
        for batch in batches:
            for place, doc, ids in zip(*(batch.column(c).to_pylist() for c in ("place", "doc_id", "ids"))):
                if stream and (place != following or stream.tell() > FILE_BYTES):
                    yield finish()
                    stream = None
                if not stream:
                    name, first, total, held = f"{uuid.uuid4().hex}.ids", place, 0, 0
                    stream = files.open_output_stream(f"{root}/{name}")
                docs.append((doc, ids))
                held, following = held + len(ids) // 4, place + 1
                if held >= BLOCK_IDS:
                    flush()
                    held = 0
        if stream:
            yield finish()

    return run


def read_file(folder: str, name: str, id_of: np.ndarray) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Document ids, number of token ids in each document and all token ids, block by block."""
    files, root = FileSystem.from_uri(folder)
    with files.open_input_stream(f"{root}/{name}") as stream:
        while head := stream.read(24):
            n_docs, n_ids, n_data = np.frombuffer(head, "<i8").tolist()
            docs = np.frombuffer(stream.read(8 * n_docs), "<i8").tolist()
            known = stream.read(n_docs)
            sizes = np.frombuffer(stream.read(8 * n_docs), "<i8")
            control = np.frombuffer(stream.read(-(-n_ids // 4)), np.uint8)
            ids = id_of[unpack(control, np.frombuffer(stream.read(n_data), np.uint8), n_ids)]
            yield [doc if k else None for doc, k in zip(docs, known)], sizes, ids


def _read(folder: str, id_of: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column("name").to_pylist(), batch.column("start").to_pylist()):
                for docs, sizes, ids in read_file(folder, name, id_of):
                    ends = np.cumsum(sizes)
                    data = memoryview(ids.astype("<u4").tobytes())
                    sums = [zlib.crc32(data[4 * (end - size) : 4 * end]) for end, size in zip(ends.tolist(), sizes.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(docs, pa.int64()), pa.array(start + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )
                    start += len(ids)

    return run


def write_token_files(docs: DataFrame, path: str, folder: str) -> tuple[DataFrame, np.ndarray]:
    """Encode ``docs(doc_id, text)`` with the tokenizer file ``path`` into files under ``folder``.

    Documents follow each other by ``doc_id`` (null first; rows that share one
    by a hash of their text), each closed by id 0; a null text has that id
    only.  Returns the table of files (``first``, ``name``, ``n_ids``, ``start``:
    ids in all files before) and the id of each rank.  A file counts once
    the table names it: what a lost or repeated task leaves behind is ignored.
    ``folder`` is a URI that every executor reaches through pyarrow.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    tie = F.xxhash64("text")
    ordered = rows.repartitionByRange(F.col("doc_id"), tie).sortWithinPartitions(F.col("doc_id"), tie)
    placed = ordered.withColumn("place", F.monotonically_increasing_id())
    coded = stored(placed.mapInArrow(_encode(path), "place long, doc_id long, ids binary"), "token-ids")
    counts = coded.select("ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    id_of = np.array([row.id for row in counts.orderBy(F.desc("n"), "id").collect()] or [END_ID], dtype=np.int64)  # at most the vocabulary
    rank_of = np.zeros(id_of.max() + 1, dtype=np.int64)
    rank_of[id_of] = np.arange(len(id_of))
    files = stored(coded.mapInArrow(_write(folder, rank_of), "first long, name string, n_ids long"), "token-files")
    before = F.sum("n_ids").over(Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1))
    return files.withColumn("start", F.coalesce(before, F.lit(0))), id_of


def read_token_files(files: DataFrame, id_of: np.ndarray, folder: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document in the files."""
    return files.repartition(max(1, files.count()), "name").mapInArrow(_read(folder, id_of), "doc_id long, start long, n_tokens long, ids_crc32 long")


def run_token_file_round_trip(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Write the token files of ``documents`` and describe what reading them gives."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out = job_folder(spark, "token-files", fresh=True)
    files, id_of = write_token_files(read_table(spark, folder, "documents"), path, out)
    return read_token_files(files, id_of, out)
