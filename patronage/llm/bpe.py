"""Byte-pair encoding as a streaming transducer, and incremental decoding.

The merge list alone tells how far a merge decision can depend on text to its
right.  A word longer than that is encoded in windows: tokens that end that far
before the end of what has been read can no longer change and are emitted, so
memory stays constant however long the word is.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import sys
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache

import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.arrow_groups import text_slices
from patronage.llm.storage import read_table

#: Symbols read at a time beyond the lookahead, and words whose tokens a worker remembers.
WINDOW, REMEMBERED = 512, 150_000
_NONE = 1 << 60


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in set(printable))
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class MergeList:
    """Ranked merges of token ids and the lookahead that suffices for them."""

    def __init__(self, merges: Iterable[tuple[int, int, int]], lengths: dict[int, int]):
        """``merges``: (left id, right id, merged id) by rank; ``lengths``: symbols of each single-symbol id (others follow)."""
        self.merges = list(merges)
        #: For each left id, the rank of its merge with each right id.
        self.ranks: dict[int, dict[int, int]] = {}
        for rank, (left, right, _) in enumerate(self.merges):
            self.ranks.setdefault(left, {})[right] = rank
        self.made = [merged for _, _, merged in self.merges]
        self.lengths = dict(lengths)
        for left, right, merged in self.merges:
            self.lengths.setdefault(merged, self.lengths[left] + self.lengths[right])

    @cached_property
    def lookahead(self) -> int:
        """Symbols after a boundary that can decide whether it is merged away.

        Merge (a, b) happens at a boundary if nothing disturbed a and b as they
        formed.  A first disturbance is an earlier merge at one of three
        boundaries, with a token that a or b has at that edge on its way; how
        far those earlier merges look is known, since ranks are taken in order.
        """
        parts = {}
        for left, right, merged in self.merges:
            parts.setdefault(merged, (left, right))
        need: dict[int, int] = {}
        from_left: dict[int, int] = {}
        from_right: dict[int, int] = {}

        def edge(token: int, side: int) -> list[int]:
            tokens = [token]
            while token in parts:
                token = parts[token][side]
                tokens.append(token)
            return tokens

        for left, right, _ in self.merges:
            size, starts = self.lengths[right], edge(right, 0)
            reach = size + max(from_left.get(token, 0) for token in edge(right, 1))
            reach = max(reach, *(from_right.get(token, 0) - self.lengths[left] for token in edge(left, 0)))
            reach = max(reach, *(need.get(a << 24 | b, 0) for a in edge(left, 1) for b in starts))
            need[left << 24 | right] = reach
            from_left[left] = max(from_left.get(left, 0), reach)
            from_right[right] = max(from_right.get(right, 0), reach)
        return max(need.values(), default=0)

    def merge(self, ids: list[int]) -> list[int]:
        """All merges in a finished run of symbols: lowest rank first, leftmost first."""
        follow, none = self.ranks.get, {}
        ids = list(ids)
        ranks = [follow(a, none).get(b, _NONE) for a, b in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) != _NONE:
            at = ranks.index(rank)
            made = ids[at] = self.made[rank]
            del ids[at + 1], ranks[at]
            if at:
                ranks[at - 1] = follow(ids[at - 1], none).get(made, _NONE)
            if at < len(ranks):
                ranks[at] = follow(made, none).get(ids[at + 1], _NONE)
        return ids

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """Tokens of an endless run of symbols, each as soon as nothing that follows can change it."""
        held: list[int] = []
        for symbol in symbols:
            held.append(symbol)
            if len(held) < self.lookahead + WINDOW:
                continue
            done = 0
            for token in self.merge(held):
                if done + self.lengths[token] > len(held) - self.lookahead:
                    break
                done += self.lengths[token]
                yield token
            del held[:done]
        yield from self.merge(held)


def remember(table: dict[str, bytes], key: str, value: bytes) -> bytes:
    """Keep ``value`` for the next time ``key`` comes; a full table starts anew, long keys are not kept."""
    if len(key) <= 64:
        if len(table) >= REMEMBERED:
            table.clear()
        table[key] = value
    return value


class Tokenizer:
    """Encoder and decoder from a tokenizer file with a byte-level BPE model with word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        model = described["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        if model["type"] != "BPE" or not self.suffix or described["decoder"] is not None:
            raise ValueError(f"{path} is not a BPE tokenizer with word ends and without a decoder")
        vocabulary = model["vocab"]
        letters = byte_letters()
        self.inner = [vocabulary[letters[b]] for b in range(256)]
        self.last = [vocabulary[letters[b] + self.suffix] for b in range(256)]
        pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"])
        self.merges = MergeList(
            ((vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs), dict.fromkeys([*self.inner, *self.last], 1)
        )
        special = {token["content"]: token["id"] for token in described["added_tokens"]}
        self.special = special
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.word_pattern = regex.compile(next(
            step["pattern"]["Regex"] for step in described["pre_tokenizer"]["pretokenizers"] if step["type"] == "Split"
        ))
        self.texts = {number: token for token, number in [*vocabulary.items(), *special.items()]}
        self.library = tokenizers.Tokenizer.from_file(path)
        self.library.no_padding()
        self.library.no_truncation()
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def encode_word(self, word: str) -> bytes:
        """Ids of one word of the split pattern."""
        found = self.words.get(word)
        if found is None:
            data = word.encode("utf-8")
            if len(data) <= WINDOW:
                ids = self.merges.merge([*[self.inner[b] for b in data[:-1]], self.last[data[-1]]])
            else:
                ids = self.merges.stream(self.last[b] if k == len(data) - 1 else self.inner[b] for k, b in enumerate(data))
            found = remember(self.words, word, array("I", ids).tobytes())
        return found

    def _piece(self, piece: str) -> bytes:
        """Ids of a run of characters without white space."""
        if piece.isascii():
            piece = piece.lower()
            return self.encode_word(piece) if piece.isalpha() else b"".join(map(self.encode_word, self.word_pattern.findall(piece)))
        if not new_characters().isdisjoint(piece):
            return array("I", self.library.encode(piece, add_special_tokens=False).ids).tobytes()
        # Lower case is taken letter by letter, without the special form of sigma at word ends.
        plain = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
        return b"".join(map(self.encode_word, self.word_pattern.findall(plain)))

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit numbers."""
        if self.special_pattern and self.special_pattern.search(text):
            parts = self.special_pattern.split(text)
            return b"".join(
                self.special[part].to_bytes(4, "little") if k % 2 else self._plain(part) for k, part in enumerate(parts)
            )
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        pieces = _PIECES.findall(text) if _SEPARATORS.search(text) else text.split()
        get, out = self.pieces.get, []
        for piece in pieces:
            found = get(piece)
            if found is None:
                found = remember(self.pieces, piece, self._piece(piece))
            out.append(found)
        return b"".join(out)

    def decoder(self) -> TextDecoder:
        return TextDecoder(self.texts)


#: Four control characters that Python takes for white space and Unicode does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_PIECES = regex.compile(r"[^\p{White_Space}]+")


@lru_cache(maxsize=1)
def new_characters() -> frozenset[str]:
    """Characters that not all Unicode tables know: those ``regex`` has and Python hasn't, and accents added since Unicode 3.2.

    Whether they are letters, and in which order accents stand, depends on the
    tables' version, so the few words that hold one are left to the tokenizer library.
    """
    characters, old = list(map(chr, range(sys.maxunicode + 1))), unicodedata.ucd_3_2_0
    unknown = "".join(c for c in characters if unicodedata.category(c) == "Cn")
    return frozenset(regex.findall(r"\P{Cn}", unknown)) | {c for c in characters if unicodedata.combining(c) != old.combining(c)}


class TextDecoder:
    """Turns ids into text piece by piece: tokens in the order given, one space between them.

    The state is whether a token has been put out, and bytes of a character
    still to be completed where tokens are given as bytes.
    """

    def __init__(self, texts: dict[int, str] | dict[int, bytes], between: str = " "):
        self.texts, self.between, self.started = texts, between, False
        self.characters = codecs.getincrementaldecoder("utf-8")("replace") if isinstance(next(iter(texts.values()), ""), bytes) else None

    def feed(self, ids: Iterable[int]) -> str:
        """Text that the next ``ids`` complete."""
        found = list(map(self.texts.__getitem__, ids))
        if self.characters:
            return self.characters.decode(b"".join(found))
        text = self.between.join(found)
        if self.started and found:
            text = self.between + text
        self.started |= bool(found)
        return text

    def finish(self) -> str:
        """What is left when no more ids come: a sign for an incomplete character, if any."""
        return self.characters.decode(b"", final=True) if self.characters else ""


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    """One tokenizer for each file and worker process."""
    return Tokenizer(path)


def _encoded(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokenizer(path)
        for part in text_slices(batches, "text"):
            ids = [tokens.encode(text or "") for text in part.column("text").to_pylist()]
            texts = []
            for one in ids:
                decoder, numbers = tokens.decoder(), array("I", one)
                pieces = [decoder.feed(numbers[k : k + 65536]) for k in range(0, len(numbers), 65536)]
                texts.append("".join([*pieces, decoder.finish()]))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(one) // 4 for one in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(texts, pa.string())],
                ["doc_id", "n_tokens", "ids", "decoded"],
            )

    return run


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Token ids of every text of ``docs(doc_id, text)`` and the text they decode to.

    ``path`` names the tokenizer's file, which every executor can read.
    Returns ``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit
    numbers) and ``decoded``, a row for each input row.  A null text counts as
    empty and has no ids.  Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_encoded(path), "doc_id long, n_tokens long, ids binary, decoded string")


def run_token_digests(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Checksums of the ids and of the decoded text of each of ``documents``."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = encode_documents(read_table(spark, folder, "documents"), path)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
