"""Matching crawled review titles to catalog titles.

Titles are compared exactly, after normalisation (NFKC, white space
stripped and collapsed, case kept), or by a small edit distance.  Matching
works on the distinct titles, which are few compared with the reviews.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from reelscope.functions.parsing import parse_release_date
from reelscope.functions.text import collapse_ws


@pandas_udf(T.StringType())
def _nfkc(s: pd.Series) -> pd.Series:
    return s.map(lambda x: None if x is None else unicodedata.normalize("NFKC", x))


def normalize_title(c: Column) -> Column:
    """NFKC normal form, stripped, inner white-space runs collapsed to one space."""
    return collapse_ws(_nfkc(c))


def normalized_distinct(review_titles: DataFrame) -> DataFrame:
    """``movie_title, norm`` per distinct title.

    The normal form is taken from an aggregate, so that no filter on it moves
    before the grouping, where it would be worked out for every review.
    """
    each = review_titles.groupBy("movie_title").agg(F.min("movie_title").alias("title"))
    return each.select("movie_title", normalize_title(F.col("title")).alias("norm"))


def normalized_matches(review_titles: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(movie_title, movie_code, exact)`` pairs whose normalised titles are equal."""
    r = normalized_distinct(review_titles)
    c = (catalog.where(F.col("title").isNotNull()).select("title", "movie_code").distinct()
         .withColumn("norm", normalize_title(F.col("title"))))
    j = r.join(c, "norm")
    return j.groupBy("movie_title", "movie_code").agg(F.max(F.col("movie_title") == F.col("title")).alias("exact"))


def film_of_title(review_titles: DataFrame, films: DataFrame) -> DataFrame:
    """``movie_title, n_films, movie_code, release_day``: the film a title stands for after normalisation.

    ``films`` has one row per film.  A title that several films share is not
    guessed: its code and day are null.
    """
    norm = films.where(F.col("title").isNotNull()).select(
        normalize_title(F.col("title")).alias("norm"), "movie_code", parse_release_date(F.col("release_date")).alias("release_day"))
    alone = F.col("n_films") == 1
    counted = norm.groupBy("norm").agg(F.count(F.lit(1)).alias("n_films"), F.min("movie_code").alias("code"), F.min("release_day").alias("day"))
    return normalized_distinct(review_titles.where(F.col("movie_title").isNotNull())).join(
        counted, "norm").select("movie_title", "n_films", F.when(alone, F.col("code")).alias("movie_code"), F.when(alone, F.col("day")).alias("release_day"))


def unmatched_titles(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Review titles equal to no catalog title, with row and comment counts."""
    counts = reviews.groupBy("movie_title").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("comment_id").alias("n_comments"))
    titles = catalog.where(F.col("title").isNotNull()).select(F.col("title").alias("movie_title")).distinct()
    unmatched = counts.join(titles, "movie_title", "left_anti")
    norms = titles.select(normalize_title(F.col("movie_title")).alias("norm")).distinct()
    flagged = unmatched.withColumn("norm", normalize_title(F.col("movie_title"))).join(
        norms.withColumn("normalized_match", F.lit(True)), "norm", "left")
    return flagged.select("movie_title", F.col("n_rows").cast("bigint"), F.col("n_comments").cast("bigint"),
                          F.coalesce(F.col("normalized_match"), F.lit(False)).alias("normalized_match"))


def deletion_variants(s: Column, max_deletions: int) -> Column:
    """All strings obtained from ``s`` by deleting up to ``max_deletions`` characters."""
    variants = F.array(s)
    level = F.array(s)
    for _ in range(max_deletions):
        level = F.array_distinct(F.flatten(F.transform(level, lambda v: F.transform(
            F.sequence(F.lit(0), F.greatest(F.length(v) - 1, F.lit(0))),
            lambda i: F.concat(F.substring(v, 1, i), F.substring(v, i + 2, F.length(v)))))))
        variants = F.array_union(variants, level)
    return variants


def fuzzy_candidates(unmatched: DataFrame, catalog_titles: DataFrame, max_distance: int = 2) -> DataFrame:
    """Catalog titles within ``max_distance`` edits of each unmatched title.

    Candidate pairs come from an equi-join on shared deletion variants: two
    strings within k edits always share a string reachable from each by at
    most k deletions, so the join finds every such pair without comparing
    all pairs.  Each candidate is then verified with the exact distance.

    A title has dozens of variants, which Spark's size estimate leaves out of
    account, so the join is asked to shuffle them instead of gathering one
    side on the driver for a broadcast.
    """
    u = unmatched.select("movie_title", normalize_title(F.col("movie_title")).alias("u_norm"))
    c = catalog_titles.select(F.col("title").alias("catalog_title"), normalize_title(F.col("title")).alias("c_norm"))
    uv = u.select("*", F.explode(deletion_variants(F.col("u_norm"), max_distance)).alias("variant"))
    cv = c.select("*", F.explode(deletion_variants(F.col("c_norm"), max_distance)).alias("variant"))
    d = F.levenshtein(F.col("u_norm"), F.col("c_norm"))
    pairs = uv.hint("merge").join(cv, "variant").select("movie_title", "catalog_title", d.cast("int").alias("distance"))
    return pairs.where(F.col("distance") <= max_distance).distinct()
