"""Near-duplicate documents and vectors against brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from patronage.llm import embedding_dedup, near_dedup
from patronage.llm.components import connected_components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(ids: list, linked) -> dict:
    lowest = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if lowest[b] < lowest[a] and linked(a, b):
                    lowest[a], changed = lowest[b], True
    return lowest


def made_up_texts() -> dict[int, str | None]:
    """Made-up documents: copies with a few words changed, dropped or added, short texts and blanks."""
    draw = random.Random(5)
    texts: dict[int, str | None] = {900: None, 901: "", 902: " \n\t", 903: "One two", 904: "one  TWO", 905: "one two three"}
    for group in range(12):
        words = [f"w{draw.randrange(3000)}" for _ in range(draw.choice([6, 12, 60, 300]))]
        for copy in range(6):
            own = list(words)
            for _ in range(copy):
                own[draw.randrange(len(own))] = f"x{draw.randrange(10**6)}"
            texts[group * 10 + copy] = " ".join(own if copy % 2 else [*own, "end"])
    return texts


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_match_all_pairs(spark, percent):
    texts = made_up_texts()
    sets = {i: shingles(t) for i, t in texts.items()}

    def linked(a: int, b: int) -> bool:
        both = len(sets[a] & sets[b])
        return both > 0 and 100 * both >= percent * len(sets[a] | sets[b])

    expected = smallest_reachable(sorted(texts), linked)
    rows = near_dedup.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), percent).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in rows} == {
        i: (expected[i], len(sets[i]), expected[i] == i) for i in texts
    }


def test_crowded_buckets_and_clusters_are_split(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BUCKET_BLOCK", 4)
    monkeypatch.setattr(near_dedup, "CLUSTER_BLOCK", 5000)
    base = [f"w{k}" for k in range(200)]
    texts = [(k, " ".join([*base, f"only{k}"])) for k in range(40)]
    rows = near_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.component_id for r in rows} == {0} and sum(r.kept for r in rows) == 1


def test_one_row_of_each_group_stays_with_all_columns(spark):
    long = " ".join(f"w{k}" for k in range(100))
    rows = [(3, long, "a"), (1, long + " more", "b"), (1, long + " more", "b"), (None, long, "c"), (7, None, "d"), (8, "", "e"), (None, "alone here", "f")]
    docs = spark.createDataFrame([(*r, 1, 2, 3, 4) for r in rows], "doc_id long, text string, set_key string, _id int, _key int, _text int, `a.b` int")
    kept = near_dedup.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.set_key for r in kept.collect()) == ["b", "d", "e", "f"]
    assert near_dedup.keep_one_of_each_group(docs.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(1, 41), 1) | dict.fromkeys(range(100, 130), 100)


def test_pairs_right_at_the_threshold_are_found_among_many_vectors(spark):
    """Made-up vectors: 4,000 pairs with a cosine of 0.9501, and 4,000 vectors without a partner."""
    draw = np.random.default_rng(12)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    first = unit(draw.standard_normal((4000, 64)))
    other = draw.standard_normal((4000, 64))
    other = unit(other - (other * first).sum(axis=1, keepdims=True) * first)
    vectors = np.concatenate([first, 0.9501 * first + np.sqrt(1 - 0.9501**2) * other, draw.standard_normal((4000, 64))])
    bits, tables = embedding_dedup.table_layout(len(vectors), 0.95)
    assert bits >= 5 and embedding_dedup.least_agreement(bits * tables, 0.95) > 0.6 * bits * tables
    frame = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.similar_vectors(frame).collect()}
    assert found == {k: (int(k < 8000), k - 4000 if 4000 <= k < 8000 else k) for k in range(12_000)}


@pytest.mark.parametrize("block", [3, 2000])
def test_vector_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((8, 16))
    vectors = [(centres[k % 8] + draw.standard_normal(16) * (0.05 + 0.3 * (k % 3 == 0))).tolist() for k in range(80)]
    vectors += [vectors[4], vectors[4], [2 * x for x in vectors[4]]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = [(k, v, "extra") for k, v in enumerate([*vectors, *odd])]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    lowest = smallest_reachable(list(range(len(vectors))), lambda a, b: close[a, b])
    expected = {k: (int(close[k].sum()), lowest[k]) for k in lowest} | {k: (0, k) for k in range(len(vectors), len(rows))}
    found = embedding_dedup.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, vec_key string"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == expected
