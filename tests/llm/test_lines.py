"""Shared lines against a plain count over all lines, on rows made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from patronage.llm import line_dedup

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(docs: list[tuple], least: int, keep_first: bool) -> list[tuple]:
    """Each row's id, text without shared lines, number of lines and number dropped."""
    places = defaultdict(set)
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    for doc_id, text in docs:
        for k, line in enumerate((text or "").split("\n")):
            places[key(line)].add(((doc_id is not None, doc_id or 0), text or "", k))
    common = {k for k, at in places.items() if k and len({p[:2] for p in at}) >= least}
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        own = lambda k: ((doc_id is not None, doc_id or 0), text or "", k)
        kept = [x for k, x in enumerate(lines) if key(x) not in common or (keep_first and own(k) == min(places[key(x)]))]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def made_up_documents() -> list[tuple]:
    draw = random.Random(11)
    pool = ["Share this page", "  share THIS page\t", "ÉTÉ", "été", "Été", "", "  ", "menu", "a|b", "\x0bfooter\r", "footer"]
    docs = [(k, "\n".join(draw.choice([*pool, f"own {k} {j}"]) for j in range(draw.choice([1, 3, 70, 200])))) for k in range(40)]
    repeated = [docs[3], docs[3], docs[5]]
    return [*docs, *repeated, (100, None), (101, ""), (102, "\n"), (103, "menu"), (104, "x\n" * 300 + "menu"), (None, "menu\nnone"), (None, "unlike\nother")]


@pytest.mark.parametrize("least, keep_first, hot", [(10, False, 1000), (3, False, 2), (1, True, 1000), (12, True, 5)])
def test_shared_lines_go_and_others_stay(spark, monkeypatch, least, keep_first, hot):
    monkeypatch.setattr(line_dedup, "HOT", hot)
    docs = made_up_documents()
    rows = [(i, t, "kept as it is", 1) for i, t in docs]
    frame = spark.createDataFrame(rows, "doc_id long, text string, `a.b` string, word int")
    found = line_dedup.without_common_lines(frame, least, keep_first).collect()
    assert sorted([(r.doc.doc_id, r.text, r.n_lines, r.n_dropped) for r in found], key=str) == expected(docs, least, keep_first)
    assert {(r.doc["a.b"], r.doc.word) for r in found} == {("kept as it is", 1)}


def test_no_documents(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.without_common_lines(frame).count() == 0


def test_a_very_common_line_is_spread_over_tasks(spark):
    """Every document holds one line; no task may get them all."""
    frame = spark.range(20_000).selectExpr("id as doc_id", "'the same\\n' || id as text")
    lines = line_dedup.hashed_lines(frame)
    dealt = lines.repartitionByRange(8, *line_dedup.LINE, *line_dedup.DOCUMENT)
    sizes = dealt.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert max(sizes) < 2 * sum(sizes) / len(sizes)
