"""The corpus pipeline from end to end on small tables made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

COMMON = "the of and to in is that for it was on with as be at by this have from or".split()


def test_stages_drop_what_they_should_and_keep_all_columns(spark, tmp_path):
    draw = random.Random(8)

    def prose(start: str) -> str:
        return start + " " + " ".join(draw.choice([*COMMON, f"word{draw.randrange(4000)}"]) for _ in range(150))

    good = [prose(f"Good text {k}.") for k in range(60)]
    bad = ["$$$ click !!! " * 3 + "win %% " * draw.randrange(60, 90) for _ in range(40)]
    texts = [*good, *bad, good[0], good[1] + " end", None, ""]
    rows = [(k, t, "en", "small" if k % 5 == 0 else "large", len(t or ""), 1, 2, 3, 4) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, _id int, _key int, _source int, `a.b` int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(k, int(k < 60), 0) for k in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    found = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, found, str(tmp_path))
        assert found.columns == docs.columns
    assert {tuple(r)[5:] for r in found.collect()} == {(1, 2, 3, 4)}
    coded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in coded} == set(range(60)) and all(r.n_tokens > 150 for r in coded)
