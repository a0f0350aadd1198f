"""Approximate, sampled and similarity jobs against exact brute-force answers on built rows.

All rows here are generated for the test.
"""

import itertools
import random

from pyspark.sql import functions as F

from reelscope.operators import graph, ratings, sampling, titles, tokens


def _texts(spark, rows):
    return spark.createDataFrame(rows, "comment_id long, movie_title string, review_contents string")


def test_distinct_tokens_and_heavy_hitters(spark):
    rnd = random.Random(3)
    vocab = [f"w{i}" for i in range(3000)]
    rows = [(i, "T" if i % 3 else "U", " ".join(rnd.choice(vocab[: 200 + (i % 7) * 300]) for _ in range(30)))
            for i in range(2000)]
    texts = _texts(spark, rows)
    toks = F.split(F.col("review_contents"), " ")
    est = {r.movie_title: r.distinct_tokens for r in tokens.distinct_tokens_estimate(texts, toks).collect()}
    for title in ("T", "U"):
        exact = len({w for i, t, s in rows if t == title for w in s.split()})
        assert abs(est[title] - exact) <= 0.05 * exact
    hh = {r.token: r.est_count for r in tokens.heavy_hitters(texts, toks, 0.001).collect()}
    counts = {}
    for _, _, s in rows:
        for w in s.split():
            counts[w] = counts.get(w, 0) + 1
    n = sum(counts.values())
    assert {w for w, c in counts.items() if c >= 0.001 * n} <= set(hh)
    assert all(counts[w] >= 0.0005 * n and abs(hh[w] - counts[w]) <= 0.0005 * n for w in hh)


def test_token_pairs_split_each_text_once(spark):
    splits = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def split(text):
        splits.add(1)
        return text.split()

    texts = _texts(spark, [(i, "T", "b a" if i % 2 else "a c a") for i in range(60)] + [(99, "T", "")])
    got = {(r.a, r.b): (r.n_ab, r.pmi) for r in tokens.pair_pmi(texts, split("review_contents")).collect()}
    assert got == {("a", "b"): (30, 0.0), ("a", "c"): (30, 0.0)}
    assert splits.value == 61


def test_median_rating_rank(spark):
    rnd = random.Random(5)
    vals = [float(rnd.randint(0, 10)) for _ in range(5001)]
    df = spark.createDataFrame([("T", str(v)) for v in vals], "movie_title string, review_rating string")
    r = ratings.median_rating(df).first()
    s = sorted(vals)
    lo, hi = s.index(r.median_rating) + 1, len(s) - s[::-1].index(r.median_rating)
    target = -(-len(s) // 2)
    assert lo - max(1, 0.01 * len(s)) <= target <= hi + max(1, 0.01 * len(s))


def test_per_group_sample_is_exact_in_size_and_repeatable(spark):
    # One hot title with most rows, several small ones (one smaller than k).
    rows = [(i, "hot" if i < 5000 else f"t{i % 5}", "x") for i in range(5600)] + [(9001, "tiny", "y")]
    df = _texts(spark, rows)
    a = sampling.per_group_sample(df, "movie_title", "comment_id", k=100, seed=1, salt_buckets=8)
    b = sampling.per_group_sample(df.repartition(5), "movie_title", "comment_id", k=100, seed=1, salt_buckets=8)
    sizes = {r.movie_title: r["count"] for r in a.groupBy("movie_title").count().collect()}
    assert sizes == {"hot": 100, "t0": 100, "t1": 100, "t2": 100, "t3": 100, "t4": 100, "tiny": 1}
    assert sorted(r.comment_id for r in a.collect()) == sorted(r.comment_id for r in b.collect())
    c = sampling.per_group_sample(df, "movie_title", "comment_id", k=100, seed=2, salt_buckets=8)
    assert sorted(r.comment_id for r in a.collect()) != sorted(r.comment_id for r in c.collect())


def test_fuzzy_candidates_match_brute_force(spark):
    review = ["달무리 정거장", "달무리정거장", "Summer Stone", "Sumer Stone!", "완전히 다른 제목"]
    catalog = ["달무리 정거장", "Summer Stone", "Summer Stones", "여름날의 다리", "Stone"]

    def lev(a, b):
        d = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            prev, d[0] = d[0], i
            for j, cb in enumerate(b, 1):
                prev, d[j] = d[j], min(d[j] + 1, d[j - 1] + 1, prev + (ca != cb))
        return d[-1]

    u = spark.createDataFrame([(t,) for t in review], "movie_title string")
    c = spark.createDataFrame([(t,) for t in catalog], "title string")
    got = {(r.movie_title, r.catalog_title): r.distance for r in titles.fuzzy_candidates(u, c, 2).collect()}
    expected = {(a, b): lev(a, b) for a in review for b in catalog if lev(a, b) <= 2}
    assert got == expected


def test_title_variants_are_not_broadcast(spark, tmp_path):
    # Stored titles look small enough for a broadcast, but each has dozens of variants.
    spark.createDataFrame([("Summer Stone", "Summer Stones")], "movie_title string, title string").write.parquet(f"{tmp_path}/titles")
    stored = spark.read.parquet(f"{tmp_path}/titles")
    u, c = stored.select("movie_title"), stored.select("title")
    found = titles.fuzzy_candidates(u, c, 2)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [("Summer Stone", "Summer Stones", 1)]


def test_components_match_union_find(spark):
    edges = [("a", "L1"), ("b", "L1"), ("b", "L2"), ("c", "L2"), ("d", "L3"), ("e", None), ("f", "L4"), ("g", "L4")]
    df = spark.createDataFrame(edges, "search_term string, link string")
    got = {r.search_term: r.component for r in graph.bipartite_components(df, "search_term", "link").collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e", "f": "f", "g": "f"}
