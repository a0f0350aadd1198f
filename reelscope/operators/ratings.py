"""Rating and label statistics per film and over the whole review table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.parsing import NEGATIVE, NO_TEXT, POSITIVE, parse_rating, parse_review_time
from reelscope.functions.text import is_blank, strip_ws


def rating_bucket(rating: Column) -> Column:
    """Rating rounded half up to an integer; -1 for missing or outside 0-10."""
    r = F.floor(rating + 0.5)
    return F.when(rating.isNotNull() & (r >= 0) & (r <= 10), r).otherwise(F.lit(-1)).cast("int")


def _ranked(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based rank (a top-k, then a tiny window)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_rated(facts: DataFrame, min_rated: int = 30, k: int = 20) -> DataFrame:
    per = (facts.where(F.col("title").isNotNull()).groupBy("title")
           .agg(F.count("rating").alias("n_rated"), F.avg("rating").alias("rating_mean"))
           .where(F.col("n_rated") >= min_rated))
    r = _ranked(per, k, F.desc("rating_mean"), F.desc("n_rated"), F.asc("title"))
    return r.select("rank", F.col("title").alias("movie_title"), "rating_mean", F.col("n_rated").cast("bigint"))


def sentiment_shift(metrics: DataFrame, k: int = 20) -> DataFrame:
    before, after = "positive_ratio_before_release", "positive_ratio_two_week_after_release"
    m = (metrics.where(F.col("title").isNotNull() & F.col(before).isNotNull() & F.col(after).isNotNull())
         .select("title", (F.col(after) - F.col(before)).alias("shift"), F.col(before).alias("before"),
                 F.col(after).alias("two_week")).distinct())
    r = _ranked(m, k, F.desc(F.abs(F.col("shift"))), F.asc("title"))
    return r.select("rank", "title", "shift", "before", "two_week")


def hype_gap(metrics: DataFrame) -> DataFrame:
    g = metrics.where(F.col("title").isNotNull()).select(
        "title",
        (F.col("rating_one_week_after_release") - F.col("rating_before_release")).alias("rating_gap"),
        (F.col("positive_ratio_one_week_after_release") - F.col("positive_ratio_before_release")).alias("score_gap"),
    ).distinct()
    return g.where(F.col("rating_gap").isNotNull() | F.col("score_gap").isNotNull())


def genre_nation_cube(facts: DataFrame, current_catalog: DataFrame) -> DataFrame:
    """Review counts and means by genre and country, with subtotals and the grand total.

    Reviews are summed per title first; each title's sums then count once
    per distinct (genre, nation) among its current listings.
    """
    per_title = facts.where(F.col("title").isNotNull()).groupBy("title").agg(
        F.count(F.lit(1)).alias("n"), F.count("rating").alias("n_rated"),
        F.sum("rating").alias("rating_sum"), F.sum("score").alias("score_sum"))
    groups = current_catalog.where(F.col("title").isNotNull()).select("title", "genre", "nation").distinct()
    j = per_title.join(groups, "title")
    c = j.cube("genre", "nation").agg(
        F.grouping("genre").alias("gg"), F.grouping("nation").alias("gn"),
        F.sum("n").alias("n"), F.sum("n_rated").alias("n_rated"),
        F.sum("rating_sum").alias("rating_sum"), F.sum("score_sum").alias("score_sum"))
    return c.select(
        "genre", "nation", (F.col("gg") == 1).alias("genre_total"), (F.col("gn") == 1).alias("nation_total"),
        F.col("n").cast("bigint").alias("n_reviews"),
        F.when(F.col("n_rated") > 0, F.col("rating_sum") / F.col("n_rated")).cast("double").alias("rating_mean"),
        F.when(F.col("n") > 0, F.col("score_sum") / F.col("n")).cast("double").alias("score_mean"))


def label_shares(labelled: DataFrame) -> DataFrame:
    s = F.col("sentiment")
    g = labelled.where(F.col("movie_title").isNotNull()).groupBy("movie_title").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(s == POSITIVE, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(s == NEGATIVE, 1).otherwise(0)).alias("neg"))
    n = F.col("n")
    return g.select("movie_title", n.cast("bigint").alias("n_reviews"),
                    (F.col("pos") / n).alias("share_positive"), (F.col("neg") / n).alias("share_negative"),
                    ((n - F.col("pos") - F.col("neg")) / n).alias("share_neutral"),
                    ((F.col("pos") - F.col("neg")) / n).alias("score_mean"))


def rating_label_crosstab(labelled: DataFrame) -> DataFrame:
    b = rating_bucket(parse_rating(F.col("review_rating")))
    return labelled.groupBy(b.alias("bucket"), F.col("sentiment").alias("label")).agg(
        F.count(F.lit(1)).alias("n"))


def rating_score_correlation(facts: DataFrame, min_rows: int = 3) -> DataFrame:
    g = facts.where(F.col("title").isNotNull() & F.col("rating").isNotNull()).groupBy("title").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("rating", F.col("score").cast("double")).alias("cov"),
        F.var_pop("rating").alias("vr"), F.var_pop(F.col("score").cast("double")).alias("vs"))
    # Pearson r from population moments; undefined (NULL) when either side is constant.
    r = F.when((F.col("vr") > 0) & (F.col("vs") > 0), F.col("cov") / F.sqrt(F.col("vr") * F.col("vs")))
    return g.where(F.col("n") >= min_rows).select(F.col("title").alias("movie_title"),
                                                  F.col("n").cast("bigint"), r.cast("double").alias("r"))


def rating_histogram(reviews: DataFrame) -> DataFrame:
    b = rating_bucket(parse_rating(F.col("review_rating")))
    return reviews.groupBy("movie_title", b.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))


def median_rating(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median rating per title (rank error at most n / accuracy)."""
    r = reviews.select("movie_title", parse_rating(F.col("review_rating")).alias("rating")).where(
        F.col("rating").isNotNull())
    return r.groupBy("movie_title").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"))


def placeholder_counts(reviews: DataFrame) -> DataFrame:
    t = strip_ws(F.col("review_timestamp"))

    def count_if(c: Column) -> Column:
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    return reviews.groupBy("movie_title").agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_if(is_blank(F.col("review_contents")) | (F.col("review_contents") == NO_TEXT)).alias("no_text"),
        count_if(parse_rating(F.col("review_rating")).isNull()).alias("no_rating"),
        count_if(parse_review_time(F.col("review_timestamp"), F.col("crawled_at")).isNull()).alias("no_time"),
        count_if(F.coalesce(t.rlike("^[0-9]+분전$"), F.lit(False))).alias("relative_minutes"),
    )


def text_lengths(reviews: DataFrame, long_chars: int = 200) -> DataFrame:
    s = strip_ws(F.col("review_contents"))
    texts = reviews.where(F.col("review_contents").isNotNull() & (s != NO_TEXT)).select(
        "movie_title", F.length(s).alias("len"))
    return texts.groupBy("movie_title").agg(
        F.count(F.lit(1)).alias("n"), F.avg("len").alias("mean_length"), F.max("len").cast("int").alias("max_length"),
        F.avg(F.when(F.col("len") > long_chars, 1.0).otherwise(0.0)).alias("long_share"))


def script_mix(reviews: DataFrame) -> DataFrame:
    """Shares of Hangul, Latin and other characters (white space excluded) per title."""
    text = F.col("review_contents")
    total = F.length(F.regexp_replace(text, r"(?U)\s", ""))
    hangul = F.length(F.regexp_replace(text, r"[^가-힣ㄱ-ㆎ]", ""))
    latin = F.length(F.regexp_replace(text, r"[^A-Za-zÀ-ɏ]", ""))
    per = reviews.where(text.isNotNull()).select("movie_title", total.alias("t"), hangul.alias("h"), latin.alias("l"))
    g = per.groupBy("movie_title").agg(
        F.sum("t").alias("t"), F.sum("h").alias("h"), F.sum("l").alias("l"),
        F.sum(F.when((F.col("h") > 0) & (F.col("l") > 0), 1).otherwise(0)).cast("bigint").alias("mixed_reviews"))
    t = F.col("t")
    return g.select("movie_title",
                    F.when(t > 0, F.col("h") / t).alias("hangul_share"),
                    F.when(t > 0, F.col("l") / t).alias("latin_share"),
                    F.when(t > 0, (t - F.col("h") - F.col("l")) / t).alias("other_share"),
                    "mixed_reviews")
