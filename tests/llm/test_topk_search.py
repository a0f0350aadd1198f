"""Exact search against brute force, ties and odd vectors included."""

import random

import pytest

from reelscope.llm import topk_search


@pytest.mark.parametrize("page", [8, 1_024])
def test_equals_brute_force(spark, monkeypatch, page):
    monkeypatch.setattr(topk_search, "PAGE_VECTORS", page)
    monkeypatch.setattr(topk_search, "PAGES_IN_TASK", 6)
    monkeypatch.setattr(topk_search, "ROUTING_VECTORS", 5)
    monkeypatch.setattr(topk_search, "QUERIES_IN_TASK", 20)
    rng = random.Random(1)
    rows = [(i, [float(rng.randrange(-3, 4)) for _ in range(6)]) for i in range(300)]
    rows += [(400, rows[3][1]), (401, [90.0] * 6), (402, [0.0] * 6)]
    odd = [(500, None), (501, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (502, [float("nan")] * 6), (503, [float("inf")] * 6), (504, [1.0]), (None, [1.0] * 6)]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows + odd + rows[:3]], "vec_id bigint, embedding array<double>, id int")
    usable = topk_search.usable_vectors(df, "vec_id", "embedding")
    got = {}
    for r in topk_search.top_k(usable, usable.where("id % 5 = 0"), 7).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["id"], r["score"]))
    assert set(got) == {i for i, _ in rows if i % 5 == 0}
    for q, vector in rows:
        if q % 5 == 0:
            scored = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, v in rows if i != q)[:7]
            assert sorted(got[q]) == [(n, i, -s) for n, (s, i) in enumerate(scored, 1)]


def test_few_or_no_candidates(spark):
    two = spark.createDataFrame([(1, [1.0]), (2, [2.0])], "id bigint, vector array<double>")
    assert sorted(tuple(r) for r in topk_search.top_k(two, two, 20).collect()) == [(1, 1, 2, 2.0), (2, 1, 1, 2.0)]
    assert topk_search.top_k(two.limit(0), two, 5).count() == 0
