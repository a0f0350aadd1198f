"""What reviewers talk about: aspects of a film, recognised by the beginnings of words."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Aspects and the words for them: "acting, actor", "story", "music", "picture".  Korean endings follow the word.
ASPECT_TERMS = {
    "acting": ("연기", "배우"),
    "story": ("스토리",),
    "music": ("음악", "ost"),
    "visuals": ("영상",),
}


def mentioned_aspects(tokens: Column, terms: Mapping[str, Sequence[str]]) -> Column:
    """Aspects with a term that one of the lower-cased tokens begins with.

    Tokens are looked up by their beginnings, one length at a time, so the work
    grows with the number of term lengths and not with the number of terms.
    """
    lengths = sorted({len(t) for words in terms.values() for t in words})
    starts = F.array_distinct(F.flatten(F.transform(tokens, lambda t: F.array(*[F.substring(t, 1, n) for n in lengths]))))
    found = [F.when(F.arrays_overlap(starts, F.array(*[F.lit(t.lower()) for t in words])), F.lit(aspect)) for aspect, words in terms.items()]
    return F.array_compact(F.array(*found))


def aspect_scores(reviews: DataFrame, tokens: Column, terms: Mapping[str, Sequence[str]] = ASPECT_TERMS) -> DataFrame:
    """Per film and aspect: reviews that mention it, their share, mean score and mean rating.

    ``reviews`` has ``movie_title, score, rating``.  Each review also counts once
    without an aspect, which gives the film's total in the same aggregation.
    """
    every = F.lit(None).cast("string")
    rows = reviews.select("movie_title", "score", "rating", F.explode(F.array_append(mentioned_aspects(tokens, terms), every)).alias("aspect"))
    sums = rows.groupBy("movie_title", "aspect").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("score").alias("score_mean"), F.avg("rating").alias("rating_mean"))
    total = F.max(F.when(F.col("aspect").isNull(), F.col("n_reviews"))).over(Window.partitionBy("movie_title"))
    return sums.withColumn("total", total).where(F.col("aspect").isNotNull()).select(
        "movie_title", "aspect", "n_reviews", (F.col("n_reviews") / F.col("total")).alias("share"), "score_mean", "rating_mean")
