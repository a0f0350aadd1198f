"""Typed inputs shared by the jobs: parsed reviews and catalog listings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.parsing import label_score, parse_rating, parse_release_date, parse_review_time
from reelscope.functions.text import strip_ws
from reelscope.sources.tables import read_table

# The older labelled export was crawled at this instant; its relative
# times ("N시간전") count back from it.
LABELLED_CRAWL_TIME = dt.datetime(2023, 11, 25, 16, 0, 0)


def crawl_time_literal(when: dt.datetime):
    """A ``TIMESTAMP_NTZ`` literal built from text, so the session time zone plays no part."""
    return F.lit(when.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def catalog_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows with ``release_date`` parsed to DATE; other columns pass through."""
    cat = read_table(spark, tables_dir, "film_catalog")
    return cat.withColumn("release_date", parse_release_date(F.col("release_date")))


def labelled_review_facts(spark: SparkSession, tables_dir: str,
                          crawl_time: dt.datetime = LABELLED_CRAWL_TIME) -> DataFrame:
    """``title, review_time, rating, score`` of the labelled export (every row)."""
    lr = read_table(spark, tables_dir, "labelled_reviews")
    return review_facts(lr, crawl_time_literal(crawl_time))


def review_facts(reviews: DataFrame, crawled_at, sentiment_col: str = "sentiment") -> DataFrame:
    """Parse raw review rows into ``title, review_time, rating, score``.

    The raw fields are stripped once in their own projection, so the parsing
    expressions read a column instead of repeating the stripping.
    """
    stripped = reviews.select(
        F.col("movie_title").alias("title"),
        strip_ws(F.col("review_timestamp")).alias("__time_text"),
        strip_ws(F.col("review_rating")).alias("__rating_text"),
        crawled_at.alias("__crawled_at"),
        label_score(F.col(sentiment_col)).alias("score"),
    )
    return stripped.select(
        "title",
        parse_review_time(F.col("__time_text"), F.col("__crawled_at"), stripped=True).alias("review_time"),
        parse_rating(F.col("__rating_text"), stripped=True).alias("rating"),
        "score",
    )
