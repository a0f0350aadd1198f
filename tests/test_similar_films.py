"""The most similar films against a comparison of all pairs."""

import math
import random
from collections import Counter

import pytest

from compare import as_multiset, duck
from reelscope.operators.similar_films import film_vectors, similar_films
from reelscope.plans import text


def expected(vectors, k):
    length = {t: math.sqrt(sum(n * n for n in v.values())) for t, v in vectors.items()}
    for a, v in vectors.items():
        scores = [(-round(sum(n * w.get(t, 0) for t, n in v.items()) / length[a] / length[b], 12), b) for b, w in vectors.items() if b != a]
        for rank, (score, b) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1):
            yield a, rank, b, round(-score, 9)


@pytest.mark.parametrize("common,group_films", [(4, 1000), (16, 12), (1, 7)])
def test_equals_all_pairs(spark, common, group_films):
    rng = random.Random(common)
    word = lambda: f"t{int(rng.paretovariate(0.7)) % 300}"
    vectors = {f"film {i}": Counter(word() for _ in range(rng.choice((1, 5, 40)))) for i in range(50)}
    vectors |= {"copy": vectors["film 1"], "alone": Counter(["nowhere else"]), "double": Counter({t: 2 * n for t, n in vectors["film 1"].items()})}
    rows = [(title, token, n) for title, v in vectors.items() for token, n in v.items()]
    counts = spark.createDataFrame(rows, "movie_title string, token string, tf bigint")
    got = [(r[0], r[1], r[2], round(round(r[3], 12), 9)) for r in similar_films(spark, counts, 5, common, group_films).collect()]
    assert sorted(got) == sorted(expected(vectors, 5))


@pytest.mark.parametrize("folder", ["small_tables", "odd_tables"])
def test_job_equals_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = as_multiset(text.similar_films_by_tokens(spark, tables).collect())
    assert got == as_multiset(duck(tables).execute(text.SIMILAR_FILMS_BY_TOKENS_SQL).fetchall())


def test_tokens_of_a_single_film_are_not_compared(spark):
    rows = [("a", "both", 3), ("a", "only a", 4), ("b", "both", 1), ("b", "common", 1), ("a", "common", 1), ("c", "common", 2)]
    vectors = film_vectors(spark.createDataFrame(rows, "movie_title string, token string, tf bigint"), common_tokens=1).collect()
    assert {r.movie_title: (r.squares, r.token_counts) for r in vectors} == {"a": (26.0, [3.0]), "b": (2.0, [1.0]), "c": (4.0, [])}
