"""Vector clusters and codes against plain loops over all distances, on vectors made up for the test."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.llm import vector_blocks, vector_clusters, vector_codes
from patronage.llm.storage import BucketedTables

ODD = [None, [], [0.5] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [None] + [0.0] * 15]


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    squares = ((points[:, None] - centres) ** 2).sum(axis=2)
    return squares.argmin(axis=1), squares.min(axis=1)


def settled(points: np.ndarray, centres: np.ndarray, rounds: int) -> np.ndarray:
    for _ in range(rounds):
        own, _ = nearest(points, centres)
        centres = np.array([points[own == k].sum(axis=0) // (own == k).sum() if (own == k).any() else c for k, c in enumerate(centres)])
    return centres


def made_up_vectors(count: int = 700, size: int = 16) -> np.ndarray:
    """Loose groups, some exact repeats, and vectors halfway between two others."""
    draw = np.random.default_rng(2)
    vectors = draw.standard_normal((6, size))[draw.integers(0, 6, count)] + 0.4 * draw.standard_normal((count, size))
    vectors[50:80] = vectors[20]
    vectors[90] = (vectors[0] + vectors[1]) / 2
    return vectors.astype(np.float32).astype(np.float64)


def table(spark, vectors: np.ndarray):
    rows = [(k, v.tolist(), f"extra {k}", k % 3 or None) for k, v in enumerate(vectors)]
    rows += [(10_000 + k, v, "odd", 1) for k, v in enumerate(ODD)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string, `a.b` int").repartition(5)


@pytest.mark.parametrize("scale, clusters", [(1024, 8), (1 << 22, 3), (1024, 1)])
def test_clusters_match_plain_rounds(spark, monkeypatch, scale, clusters):
    monkeypatch.setattr(vector_blocks, "BLOCK", 50)
    vectors = made_up_vectors()
    found, centres = vector_clusters.cluster_vectors(table(spark, vectors), F.col("row.vec_id"), 16, scale, clusters, rounds=6)
    points = np.floor(vectors * scale).astype(np.int64)
    expected = settled(points, points[:clusters], 6)
    assert (centres == expected).all()
    own, distance = nearest(points, expected)
    assert {r.row.vec_id: (r.row["a.b"], r.row.cluster, r.cluster, r.distance) for r in found.collect()} == {
        k: (k % 3 or None, f"extra {k}", own[k], distance[k]) for k in range(len(vectors))
    }


def test_bounds_spare_comparisons_and_change_nothing():
    points = np.floor(1024 * made_up_vectors(3000)).astype(np.int64)
    history, state, compared = points[None, :8], vector_clusters.State.new(len(points), 8), []
    for _ in range(12):
        compared.append(state.assign(points, history))
        assert (state.cluster == nearest(points, history[-1])[0]).all()
        history = np.concatenate([history, settled(points, history[-1], 1)[None]])
    assert compared[0] == len(points) and max(compared[4:]) < len(points) / 3


def test_centroid_that_returns_costs_no_comparison():
    """Only the displacement since the last comparison counts, not the way there and back."""
    points = np.array([[0, 0], [1, 0], [100, 0]])
    home, away = np.array([[0, 0], [100, 0]]), np.array([[0, 45], [100, 45]])
    state = vector_clusters.State.new(3, 2)
    assert state.assign(points, home[None]) == 3
    assert state.assign(points, np.stack([home, away, home])) == 0


def test_bucketed_tables_join_without_a_shuffle(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with BucketedTables(spark, "block", 4) as tables:
            left = tables.write(spark.range(100).withColumnRenamed("id", "block"), "left_side", deal=True)
            right = tables.write(left.withColumn("twice", F.col("block") * 2), "right_side")
            joined = left.join(right, "block")
            assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
            assert joined.count() == 100
        assert not [t for t in spark.catalog.listTables() if "_side" in t.name]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


@pytest.mark.parametrize("parts, entries, slots", [(4, 16, 1 << 16), (2, 40, 8), (16, 3, 64)])
def test_codes_match_plain_rounds(spark, monkeypatch, parts, entries, slots):
    monkeypatch.setattr(vector_codes, "SLOTS", slots)
    vectors = made_up_vectors()
    coded, codebooks = vector_codes.encode_vectors(table(spark, vectors), 16, 4096, parts, entries, rounds=4)
    points = np.floor(vectors * 4096).astype(np.int64).reshape(len(vectors), parts, -1)
    expected = np.array([settled(points[:, p], points[:entries, p], 4) for p in range(parts)])
    assert (codebooks == expected).all()
    numbers, errors = zip(*(nearest(points[:, p], expected[p]) for p in range(parts)))
    found = {r.row.vec_id: (r.row["a.b"], list(r.code), r.error) for r in coded.collect()}
    assert found == {k: (k % 3 or None, [n[k] for n in numbers], sum(e[k] for e in errors)) for k in range(len(vectors))}


def test_cells_rule_entries_out():
    entries = np.array([[0, 0], [1000, 0], [0, 1000], [1000, 1000]])
    memo = vector_codes.CellMemo(entries)
    draw = np.random.default_rng(4).integers(-3000, 4000, (5000, 2))
    assert memo.candidates(draw).mean() < 0.7
    assert (memo.nearest(draw)[0] == nearest(draw, entries)[0]).all()


def test_no_usable_vectors_and_few(spark):
    none = spark.createDataFrame([(1, None), (2, [1.0])], "vec_id long, embedding array<double>")
    assert vector_codes.encode_vectors(none)[0].count() == 0
    assert vector_clusters.cluster_vectors(none, F.col("row.vec_id"))[0].count() == 0
    few = spark.createDataFrame([(None, [1.0] * 64), (2, [2.0] * 64), (2, [2.0] * 64)], "vec_id long, embedding array<double>")
    assert vector_clusters.cluster_vectors(few, F.col("row.vec_id"))[0].agg(F.sum("distance")).first()[0] == 0
    assert [r.error for r in vector_codes.encode_vectors(few)[0].collect()] == [0, 0, 0]


def test_component_too_large_for_exact_distances_is_refused(spark):
    far = spark.createDataFrame([(1, [1e9] * 64)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="component beyond"):
        vector_codes.encode_vectors(far)


def test_listed_results_carry_their_digests(spark, tmp_path):
    vectors = made_up_vectors(100, 64)
    rows = [(k, v.tolist(), k % 2 or None) for k, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = vector_clusters.run_vector_clusters(spark, str(tmp_path)).collect()
    points = np.floor(vectors * 1024).astype(np.int64)
    first = sorted(range(100), key=lambda k: hashlib.sha256(f"3:{k}".encode()).hexdigest())[:8]
    centres = settled(points, points[first], 10)
    own, distance = nearest(points, centres)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    assert {r.vec_id: tuple(r)[1:] for r in found} == {
        k: (own[k], distance[k], distance[own == own[k]].sum(), distance.sum(), digests[own[k]]) for k in range(100)
    }
    coded = vector_codes.run_vector_codes(spark, str(tmp_path)).collect()
    errors = {k: sum(r.error for r in coded if r.vec_id % 2 == k) for k in (0, 1)}
    assert len(coded) == 100 and all(r.label_error == errors[r.vec_id % 2] and len(r.code) == 16 for r in coded)
