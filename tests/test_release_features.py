"""Release metrics on hand-built reviews: window edges, nulls, repeated and missing titles."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelscope.operators import release as rel
from reelscope.plans.inputs import crawl_time_literal, review_facts
from reelscope.functions.parsing import parse_release_date

CRAWL = dt.datetime(2023, 11, 25, 16, 0, 0)

# Catalog listings and reviews below are made up for the test.
CATALOG = [("A", "20231101"), ("B", "20231120"), ("C", "20231001"), ("D", None),
           ("E", "20231101"), ("E", "20231110")]

REVIEWS = [
    ("A", "10", "2023-10-31 23:59:00", "긍정적"),
    ("A", "8", "2023-11-01 00:00:00", "중립적"),
    ("A", "6", "2023-11-08 00:00:00", "부정적"),
    ("A", "4", "2023-11-08 00:01:00", "부정적"),
    ("A", "2", "2023-11-15 00:00:00", "부정적"),
    ("A", "0", "2023-11-15 00:01:00", "긍정적"),
    ("B", "9", "3시간전", "긍정적"),
    ("B", "평점 없음", "20시간전", None),
    ("D", "7", "2023-11-10 12:00:00", "긍정적"),
    ("E", "10", "2023-10-30 12:00:00", "긍정적"),
    ("E", "4", "2023-11-05 12:00:00", "부정적"),
    ("X", "5", "2023-11-10 12:00:00", "부정적"),
    (None, "1", "2023-11-10 12:00:00", "긍정적"),
]

EXPECTED = {
    "A": (-1 / 6, 1.0, 0.0, -0.4, 5.0, 10.0, 8.0, 6.0),
    "B": (0.5, None, 0.5, 0.5, 9.0, None, 9.0, 9.0),
    "C": (None,) * 8,
    "D": (1.0, None, None, None, 7.0, None, None, None),
    "E": (0.0, 1 / 3, 0.0, 0.0, 7.0, 8.0, 7.0, 7.0),
    "X": (-1.0, None, None, None, 5.0, None, None, None),
}

METRICS = [f"{m}_{w}" for m in ("positive_ratio", "rating")
           for w in ("total", "before_release", "one_week_after_release", "two_week_after_release")]


@pytest.fixture
def inputs(spark):
    cat = spark.createDataFrame(CATALOG, "title string, release_date string").select(
        F.lit("c").alias("movie_code"), "title", F.lit(None).cast("string").alias("title_en"),
        parse_release_date(F.col("release_date")).alias("release_date"),
        F.lit(None).cast("int").alias("production_year"), F.lit(None).cast("string").alias("nation"),
        F.lit(None).cast("string").alias("genre"), F.lit(None).cast("string").alias("grade"),
        F.lit(None).cast("int").alias("runtime_min"), F.lit(None).cast("timestamp_ntz").alias("updated_at"))
    raw = spark.createDataFrame(
        REVIEWS, "movie_title string, review_rating string, review_timestamp string, sentiment string")
    return review_facts(raw, crawl_time_literal(CRAWL)), cat


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-12)


def test_golden_metrics(inputs):
    facts, cat = inputs
    rows = rel.release_features(facts, cat).collect()
    assert sorted(r.title for r in rows) == ["A", "B", "C", "D", "E", "E", "X"]
    for r in rows:
        got = tuple(r[m] for m in METRICS)
        assert all(_close(a, b) for a, b in zip(got, EXPECTED[r.title])), (r.title, got)


def test_partitioning_does_not_change_result(inputs):
    facts, cat = inputs
    a = sorted(map(repr, rel.release_features(facts, cat).collect()))
    b = sorted(map(repr, rel.release_features(facts.repartition(7), cat.repartition(3)).collect()))
    assert a == b


def test_horizon_means_and_counts(inputs):
    facts, cat = inputs
    hm = {(r.title, r.horizon_days): r for r in rel.horizon_means(facts, cat, [7, 14]).collect()}
    assert hm[("A", 7)].rating_mean == 8.0 and hm[("A", 7)].n_reviews == 3.0
    # E has two dated listings; pairs are pooled and divided by the listing count.
    assert hm[("E", 7)].n_reviews == 2.0 and hm[("E", 7)].score_mean == 0.0
    assert hm[("C", 14)].rating_mean is None and hm[("C", 14)].n_reviews == 0.0
    assert ("D", 7) not in hm
    counts = {r.title: r for r in rel.window_review_counts(facts, cat).collect()}
    assert (counts["A"].n_total, counts["A"].n_before, counts["A"].n_one_week, counts["A"].n_two_week) == (6, 1, 3, 5)
    assert counts["B"].n_rated == 1 and counts["C"].n_total == 0
