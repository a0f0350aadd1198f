"""Connected components against a plain union-find on random and extreme graphs."""

import random

import pytest

from reelscope.operators.graph import bipartite_components, connected_components


def expected(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


RANDOM = random.Random(5)
GRAPHS = {
    "path": [(i, i + 1) for i in range(300)],
    "shuffled path": [(a * 7919 % 1009, (a + 1) * 7919 % 1009) for a in range(200)],
    "hub": [(500, i) for i in range(300)],
    "sparse": [(RANDOM.randrange(400), RANDOM.randrange(400)) for _ in range(220)],
    "self loop": [(3, 3), (1, 2)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_components_equal_union_find(spark, name):
    df = spark.createDataFrame(GRAPHS[name], "a bigint, b bigint")
    got = {r["node"]: r["component"] for r in connected_components(df, "a", "b").collect()}
    assert got == expected(GRAPHS[name])


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint"), "a", "b").count() == 0


def test_bipartite_keeps_isolated_nodes(spark):
    df = spark.createDataFrame([("b", "x"), ("a", "x"), ("c", None)], "term string, link string")
    got = {r["term"]: r["component"] for r in bipartite_components(df, "term", "link").collect()}
    assert got == {"a": "a", "b": "a", "c": "c"}
