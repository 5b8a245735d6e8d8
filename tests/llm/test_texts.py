"""Text operators on small made-up rows, odd ones included."""

from __future__ import annotations

import array
import datetime as dt
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patronage.llm import attention_model, bpe, language_model, license_scan, mixing, quality_classifier, quality_rules, token_files, url_filter
from patronage.llm.attention_model import Attention, windows
from patronage.sources.store import job_folder

PROSE = "the cat sat on a mat and it was warm in the sun so that all of us were glad to be there with it "
ODD = [None, "", " \n ", "Don't STOP; it's 42!", "ΣΑΣ ÉCOLE é 日本語 ½", "a<|endoftext|>b  c \n d ", "tab\tand   spaces ", "x" * 3000]


def rows_of(spark, texts):
    """Documents with ids from 0, and a column named like one of the results."""
    return spark.createDataFrame([(k, t, "s", 1) for k, t in enumerate(texts)], "doc_id long, text string, source string, score int")


def library(name: str):
    tokenizers = pytest.importorskip("tokenizers")
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_encoding_and_decoding_match_the_library(spark):
    own = library("word_bpe_49k.json")
    found = bpe.encode_documents(rows_of(spark, ODD), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).collect()
    for row in found:
        ids = own.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids
        assert (list(array.array("I", row.ids)), row.n_tokens) == (ids, len(ids))
        assert row.decoded == own.decode(ids, skip_special_tokens=False)


def test_every_character_is_encoded_as_the_library_does():
    own, tokens = library("word_bpe_49k.json"), bpe.Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    draw = random.Random(3)
    characters = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    texts = [f"a{c}b {c}" for c in characters] + ["".join(draw.choices(characters[:0x3000], k=12)) for _ in range(3000)]
    expected = own.encode_batch(texts, add_special_tokens=False)
    assert [t for t, e in zip(texts, expected) if list(array.array("I", tokens.encode(t))) != e.ids] == []


def test_streamed_tokens_equal_those_of_the_whole_word():
    """Random merge lists: emitting within the lookahead never differs from merging everything at once."""
    draw = random.Random(1)
    for _ in range(60):
        tokens, merges = ["a", "b", "c"], []
        for _ in range(draw.randrange(1, 12)):
            left, right = draw.randrange(len(tokens)), draw.randrange(len(tokens))
            if tokens[left] + tokens[right] not in tokens:
                merges.append((left, right, len(tokens)))
                tokens.append(tokens[left] + tokens[right])
        rules = bpe.MergeList(merges, {0: 1, 1: 1, 2: 1})
        word = [draw.randrange(3) for _ in range(2500)]
        assert list(rules.stream(word)) == rules.merge(word)


def test_bytes_decode_piece_by_piece():
    decoder = bpe.TextDecoder({0: b"\xe2\x82", 1: b"\xac", 2: b"a"})
    assert [decoder.feed([2, 0]), decoder.feed([1]), decoder.feed([0]), decoder.finish()] == ["a", "€", "", "�"]


def test_token_files_round_trip(spark):
    own = library("byte_bpe_50k.json")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = job_folder(spark, "test-token-files", fresh=True)
    files, id_of = token_files.write_token_files(rows_of(spark, ODD), path, "file://" + os.path.abspath(folder.removeprefix("file:")))
    expected = [own.encode(text or "", add_special_tokens=False).ids + [0] for text in ODD]
    read = {}
    for row in files.orderBy("start").collect():
        for docs, sizes, ids in token_files.read_file("file://" + os.path.abspath(folder.removeprefix("file:")), row.name, id_of):
            read |= dict(zip(docs, (part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1]))))
    assert read == dict(enumerate(expected)) and list(read) == sorted(read)


def test_packed_numbers_come_back():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1], dtype="<u4")
    for size in range(len(numbers) + 1):
        assert token_files.unpack(*token_files.pack(numbers[:size]), size).tolist() == numbers[:size].tolist()


def test_rules_count_and_judge(spark):
    repeated = "one two three four\n" * 20
    texts = [PROSE * 3 + "unlike words here at last", repeated, None, PROSE + " ".join(f"### w{k}" for k in range(60)), " ".join(f"{PROSE.split()[k % 20]} u{k}" for k in range(60))]
    found = {r.doc_id: r for r in quality_rules.judge_texts(rows_of(spark, texts)).collect()}
    assert (found[1].n_words, found[1].n_dup_lines, found[1].n_repeat_words, found[1].kept) == (80, 19, 80, False)
    assert (found[2].n_words, found[2].base_failed) == (0, True)
    assert found[3].n_symbols == 180 and found[3].failed == ["symbols"]
    assert found[4].kept and not found[0].kept
    kept = quality_rules.keep_passing(rows_of(spark, texts))
    assert [r.doc_id for r in kept.collect()] == [4] and kept.columns[-1] == "score"


def test_classifier_separates_held_out_texts(spark):
    """Made-up junk of symbols against made-up prose."""
    draw = random.Random(2)
    words = PROSE.split()
    texts = [" ".join(draw.choice(words) + ("" if k % 2 else "***") for _ in range(80)) for k in range(200)] + [None, ""]
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)] + [(None, 1), (3, None)], "doc_id long, quality int")
    found = quality_classifier.classify(rows_of(spark, texts), labels).collect()
    assert len(found) == 202 and all(0 <= r.score <= 1 for r in found)
    assert all(r.predicted == r.doc_id % 2 for r in found if r.held_out and r.doc_id < 200)
    assert quality_classifier.keep_good(rows_of(spark, texts), labels).where("doc_id < 200").count() == 100
    assert quality_classifier.classify(rows_of(spark, texts), labels.limit(0)).where("score != 0.5").count() == 0


def test_licences_are_named_and_quoted(spark):
    quoted = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    texts = ["x Released under the MIT License. Apache  LICENSE", "mit", None, license_scan.NOTICES[0].text, quoted, "so mit"]
    found = {r.doc_id: r for r in license_scan.scan_licences(rows_of(spark, texts)).collect()}
    assert (found[0].n_named, found[0].first_word, found[0].last_word, found[0].names) == (2, 4, 6, ["apache", "mit"])
    assert "mit-notice" in found[0].labels and found[3].labels == ["mit-terms"] and found[3].score == 1
    assert all(found[k].labels == [] and found[k].score == 0 for k in (1, 2, 4, 5))


def test_notices_count_with_a_few_words_missing_or_added(spark):
    isc = license_scan.NOTICES[1].text
    texts = [
        isc.replace("and/or", "and"), PROSE + isc.replace("this software", "this fine new software") + " " + PROSE,
        "Licensed under a Creative Commons Attribution 4.0 International License", "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under the GNU General Public License, version 3", "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        " ".join(reversed(isc.split())), "with or without fee " + PROSE + "permission notice appear in all copies",
    ]
    found = {r.doc_id: r.labels for r in license_scan.scan_licences(rows_of(spark, texts)).collect()}
    assert [found[k] for k in range(8)] == [["isc"], ["isc"], ["cc-by-4.0"], ["cc-by-4.0"], ["gpl", "gpl-3.0"], ["mpl-2.0"], [], []]


def test_versions_of_licences_are_told_apart(spark):
    grant = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = {
        "gpl-2.0": grant.format("program", "General Public License", 2), "gpl-3.0": grant.format("program", "General Public License", 3),
        "lgpl-2.1": grant.format("library", "Lesser General Public License", 2.1), "lgpl-3.0": "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007",
        "gpl-1.0": "GNU GENERAL PUBLIC LICENSE\n\tVersion 1, February 1989\n", "gfdl-1.2": "GNU Free Documentation License\nVersion 1.2, November 2002",
        "mpl-1.1": "MOZILLA PUBLIC LICENSE\nVersion 1.1\n-----", "cc0-1.0": "Creative Commons Legal Code\n\nCC0 1.0 Universal",
    }
    found = license_scan.scan_licences(rows_of(spark, [f"{PROSE}\n{text} {PROSE}" for text in texts.values()])).orderBy("doc_id").collect()
    versions = [[label for label in r.labels if any(c.isdigit() for c in label)] for r in found]
    assert versions == [[label] for label in texts]


@pytest.mark.skipif(not os.path.isdir("/usr/share/common-licenses"), reason="needs the licence texts that some systems install")
def test_installed_licence_texts_get_their_own_label(spark):
    folder = "/usr/share/common-licenses"
    names = sorted(name for name in os.listdir(folder) if not os.path.islink(os.path.join(folder, name)))
    texts = [open(os.path.join(folder, name), encoding="utf-8", errors="replace").read() for name in names]
    found = {names[r.doc_id]: r.labels for r in license_scan.scan_licences(rows_of(spark, texts)).collect()}
    own = {"BSD": "bsd", "Artistic": "artistic-1.0", "GPL-1": "gpl-1.0", "GPL-2": "gpl-2.0", "GPL-3": "gpl-3.0", "LGPL-2": "lgpl-2.0", "LGPL-3": "lgpl-3.0"}
    assert {name: labels for name, labels in found.items() if own.get(name, name.lower()) not in labels} == {}


def test_mix_repeats_small_sources_within_the_limit(spark):
    rows = [(k, PROSE, "large" if k < 600 else "small" if k < 900 else None, 0) for k in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_block int")
    found = mixing.mixed(docs, most_passes=2.0, block_words=5000)
    counts = {r.source: (r.n, r.docs) for r in found.groupBy("source").agg({"*": "count", "doc_id": "approx_count_distinct"}).toDF("source", "n", "docs").collect()}
    assert counts["large"][0] == 600 and 190 <= counts[None][0] <= 201 and 300 < counts["small"][0] < 600
    assert found.select("doc_id").distinct().count() == 1000
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_mix_takes_sources_with_blank_texts_and_any_column_names(spark):
    words = "five words are in it"
    rows = [(k, words, "large") for k in range(200)] + [(k, None if k >= 260 else words, "half blank") for k in range(200, 300)]
    rows += [(k, words, "small") for k in range(300, 310)] + [(k, " ", "blank") for k in range(310, 320)]
    docs = spark.createDataFrame([(*r, 1, 2, 3, 4) for r in rows], "doc_id long, text string, source string, _key int, _source int, _end int, `a.b` int")
    found = mixing.mixed(docs)
    assert found.columns == [*docs.columns, "mix_pass", "mix_block", "mix_order"]
    assert {tuple(r)[3:7] for r in found.collect()} == {(1, 2, 3, 4)}
    counts = {r.source: (r["first"], r["rows"]) for r in found.groupBy("source").agg(F.count_if(F.col("mix_pass") == 0).alias("first"), F.count("*").alias("rows")).collect()}
    assert {source: first for source, (first, _) in counts.items()} == {"large": 200, "half blank": 100, "small": 10, "blank": 10}
    assert counts["large"][1] == 200 and counts["blank"][1] == 10 and counts["small"][1] > 10


@pytest.mark.parametrize("entropy", [0.5, 0.8, 0.95])
def test_weights_reach_the_entropy_asked_for(spark, entropy):
    sizes = {"a": 1000, "b": 100, "c": 10, None: 1}
    found = mixing.source_weights(spark.createDataFrame(list(sizes.items()), "source string, words long"), entropy=entropy).collect()
    weights = np.array([r.weight for r in found])
    assert weights.sum() == pytest.approx(1)
    natural = np.array(list(sizes.values())) / sum(sizes.values())
    share = lambda w: -(w * np.log(w)).sum() / np.log(len(w))
    assert share(weights) == pytest.approx(max(entropy, share(natural)), abs=1e-3)


def test_captures_are_judged_by_the_list_of_their_day(spark):
    day = dt.date
    changes = [("Bad.example", True, day(2021, 1, 5)), ("bad.example", False, day(2021, 2, 1)), ("a.bad.example", True, day(2021, 1, 9)), (None, True, day(2021, 1, 1))]
    captures = [
        ("http://www.bad.example/x", day(2021, 1, 4), None), ("http://www.bad.example/x", day(2021, 1, 5), "bad.example"),
        ("https://u@A.bad.example:8080?q", day(2021, 1, 31), "a.bad.example"), ("http://bad.example.", day(2021, 2, 1), None),
        ("http://notbad.example", day(2021, 1, 6), None), (None, day(2021, 1, 6), None), ("http://bad.example", None, None), ("http://bad.example", None, None),
    ]
    found = url_filter.judge_captures(
        spark.createDataFrame([(k, *c) for k, c in enumerate(captures)], "k int, url string, fetched_at date, expected string"),
        spark.createDataFrame(changes, "domain string, listed boolean, changed_on date"),
    ).collect()
    assert len(found) == len(captures) and all(r.blocked_by == r.expected and r.blocked == (r.expected is not None) for r in found)


def test_every_next_token_is_scored_once():
    sizes = [2, 3, 33, 34, 60, 200]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    _, places, scored = windows(bounds)
    assert sorted(places[:, 1:][scored].tolist()) == [p for a, b in zip(bounds, bounds[1:]) for p in range(a + 1, b)]


def test_every_token_of_a_text_is_trained_on_once_and_counted_as_a_neighbour():
    texts = [np.concatenate([[0], np.arange(1, size), [0]]).astype("<u2") for size in (1, 2, 30, 500, 3000)]
    batch = pa.RecordBatch.from_pydict({"key": pa.array(range(len(texts)), pa.int64()), "ids": [ids.tobytes() for ids in texts]})
    learnt = np.zeros(1 << 16, dtype=np.int64)
    for turn in range(language_model.ROUNDS):
        for dealt in language_model._dealt_windows(turn)([batch]):
            ids, scored = language_model._windows(dealt)
            learnt += np.bincount(ids[:, 1:][scored], minlength=1 << 16)
    assert learnt.tolist() == np.bincount(np.concatenate([ids[1:] for ids in texts]), minlength=1 << 16).tolist()
    (pairs,) = language_model._count_neighbours(np.array([0, 7]))([batch])
    # Ids 1, 29, 499 and 2999 stand beside a mark, 6 and 8 beside a 7; each id has four columns.
    found = {(pair // 4, pair % 4): n for pair, n in zip(pairs.column("pair").to_pylist(), pairs.column("n").to_pylist())}
    assert found == {(0, 0): 1, (0, 2): 1, (1, 0): 4, (1, 2): 1, (29, 2): 1, (499, 2): 1, (2999, 2): 1, (8, 1): 3, (6, 3): 3}


def test_counting_ids_and_neighbours_takes_little_memory():
    """Made-up ids: one batch with 4,000 texts of 1,000 ids."""
    ids = np.tile(np.append(np.arange(999), 0).astype("<u2"), 4000)
    batch = pa.RecordBatch.from_pydict({"ids": [part.tobytes() for part in ids.reshape(4000, 1000)]})
    tables = (1 << 16) * 2 * 8 * 8  # the counts of eight frequent ids beside all others
    tracemalloc.start()
    (counts,), (pairs,) = language_model._count_ids([batch]), language_model._count_neighbours(np.arange(8))([batch])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts.num_rows == 999 and set(pairs.column("n").to_pylist()) == {4000}
    assert peak < tables + (40 << 20)


def test_training_works_on_no_token_twice_and_hands_over_few_weights():
    text = np.concatenate([[0], np.arange(1, 32 * 40), [0]]).astype("<u2")
    batch = pa.RecordBatch.from_pydict({"key": [5], "ids": [text.tobytes()]})
    dealt = [part for turn in range(language_model.ROUNDS) for part in language_model._dealt_windows(turn)([batch])]
    assert sum(part.num_rows for part in dealt) == 40
    assert [language_model.training_tasks(n) for n in (0, 9000, 100_000, 1_000_000, 10_000_000)] == [1, 1, 12, 16, 152]


def test_rare_ids_with_like_neighbours_are_told_apart():
    """Made-up ids: 2000 is followed by 2002 and 2001 by 2003, all four between the same marks."""
    draw = np.random.default_rng(4)
    counts = np.full(1 << 16, 0)
    counts[:3000] = np.arange(9000, 6000, -1)
    place, prior, bounds = language_model.id_groups(counts, np.ones((1 << 16, 4), np.float32))
    assert len(np.unique(place)) == len(place) and prior.sum() == pytest.approx(1)
    assert bounds[-1] == len(place) and 0 < np.diff(bounds).min() and np.diff(bounds).max() <= language_model.LARGEST
    which = draw.integers(0, 2, (4000, 11))
    ids = place[np.stack([np.zeros_like(which), 2000 + which, 2002 + which], axis=2).reshape(4000, 33)]
    model = Attention.new(prior, bounds).fit(ids[:, :-1], ids[:, 1:], np.ones((4000, 32), bool))
    after = np.arange(32) % 3 == 1
    right = model.log_probability(ids[:50, :-1], ids[:50, 1:], np.tile(after, (50, 1)))
    assert np.exp(right).mean() > 0.9


def test_weights_are_means_over_the_tasks_that_changed_them():
    parts = [np.array(part, np.float32).tobytes() for part in ([1, np.nan, np.nan], [4, 5, np.nan])]
    (found,) = language_model._mean_weights([pa.RecordBatch.from_pydict({"slice": [3, 3], "n": [2, 1], "weights": parts})])
    assert np.frombuffer(found.column("weights")[0].as_py(), np.float32) == pytest.approx([2, 5, np.nan], nan_ok=True)


def test_probabilities_of_all_classes_sum_to_one():
    draw = np.random.default_rng(1)
    model = Attention.new(np.full(9, 1 / 9), np.array([0, 2, 2, 6, 9]))
    inputs, scored = draw.integers(0, 9, (4, 32)), np.ones((4, 32), bool)
    found = [np.exp(model.log_probability(inputs, np.full((4, 32), k), scored)) for k in range(9)]
    assert np.sum(found, axis=0) == pytest.approx(np.ones(128), abs=1e-5)
    later = inputs.copy()
    later[:, 20:] = 0  # what follows a token never changes its probability
    same = model.log_probability(later, inputs, scored).reshape(4, 32)[:, :20]
    assert same == pytest.approx(model.log_probability(inputs, inputs, scored).reshape(4, 32)[:, :20], abs=1e-5)


def test_powers_follow_the_exponential_function():
    values = np.linspace(-50, 50, 10_001, dtype=np.float32)
    found = attention_model.powers(values.copy())
    assert (np.diff(found) >= 0).all() and np.abs(found / np.exp(values) - 1).max() < 0.04
    assert (attention_model.powers(np.array([-1e9, 1e9], np.float32)) > 0).all()


def test_gradient_matches_finite_differences(monkeypatch):
    monkeypatch.setattr(attention_model, "powers", np.exp)
    draw = np.random.default_rng(0)
    model = Attention.new(np.full(6, 1 / 6), np.array([0, 2, 6]))
    inputs, targets = draw.integers(0, 6, (3, 32)), draw.integers(0, 6, (3, 32))
    scored = draw.random((3, 32)) < 0.7
    slopes = np.concatenate([v.ravel() for v in (model.gradient(inputs, targets, scored)[n] for n in attention_model.SHAPES)])
    flat = model.flat().astype(np.float64)
    for at in draw.integers(0, len(flat), 40):
        step = np.zeros(len(flat))
        step[at] = 0.02
        up, down = (-model.with_flat(flat + s).log_probability(inputs, targets, scored).mean() for s in (step, -step))
        assert (up - down) / 0.04 == pytest.approx(slopes[at], abs=2e-3)


def test_scores_of_texts(spark):
    texts = [PROSE + str(k % 7) for k in range(60)] + [None, ""]
    found = language_model.score_documents(rows_of(spark, texts), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).collect()
    assert len(found) == 62 and all(r.score < 0 and r.base_score < 0 for r in found)
    assert {r.n_tokens for r in found if r.doc_id >= 60} == {1}
    train = sum(r.n_tokens for r in found if not r.held_out)
    assert {r.train_tokens for r in found} == {train}


def test_word_frequencies_match_a_plain_count(spark):
    draw = random.Random(9)
    words = ["The", "the", "cat", "ÉTÉ", "été", "x\u00a0y", *(f"w{k}" for k in range(300))]
    texts = [" \t".join(draw.choices(words, k=draw.randrange(40))) for _ in range(150)] + [None, "", " \n"]
    found = language_model.word_scores(rows_of(spark, texts).select(
        "doc_id", "text", F.xxhash64("text").alias("text_key"), language_model.held_out().alias("held_out")
    )).collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = [[*filter(None, re.split("[\x20\x09-\x0d]+", (t or "").translate(lower))), None] for t in texts]
    counts = Counter(t for k, own in enumerate(tokens) if zlib.crc32(str(k).encode()) % 7 != 2 for t in own)
    size = counts.total()
    assert len(found) == len(texts)
    for row in found:
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), size)
        assert row.base_score == pytest.approx(sum(np.log10((counts[t] + 1) / (size + len(counts) + 1)) for t in own))


def test_token_files_encode_as_the_library_does():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own, encoder = library("byte_bpe_50k.json"), token_files.ByteEncoder(path)
    draw = np.random.default_rng(3)
    # Made-up texts of letters, marks and spaces that are cut in unlike ways.
    parts = list("abcXYZ019'!?,.-") + ["'s", "'ll", " ", "  ", "\n", "\t ", "\x0b", "\x1c", "\x1f", "\x85", "\xa0", "é", "ß", "Ω", "漢", "٣", "²", "🙂", "e\u0301", " the", " of"]
    texts = ["", " ", "a<|endoftext|>b", "x" * 50_000, " " * 50_000, *("".join(draw.choice(parts, draw.integers(1, 60))) for _ in range(2000))]
    texts += [f"a{chr(c)}b {chr(c)}1 " for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    expected = own.encode_batch(texts, add_special_tokens=False)
    assert [t for t, e in zip(texts, expected) if encoder.encode(t) != np.array(e.ids, "<u4").tobytes()] == []


def test_files_read_back_tell_where_each_document_starts(spark, tmp_path):
    own = library("byte_bpe_50k.json")
    rows_of(spark, ODD * 3).repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    found = token_files.run_token_file_round_trip(spark, str(tmp_path)).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(found, ODD * 3, strict=True):
        ids = [*own.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
