"""Declared schemas of the review-analytics tables and their readers.

Every job reads its inputs with these schemas, so a file whose physical
types drift is caught at the scan instead of silently re-typing a column.
Raw scraped fields (ratings, displayed times, release-date text) stay
strings; parsing them is the job of :mod:`reelscope.functions.parsing`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FILM_CATALOG = T.StructType([
    T.StructField("movie_code", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("title_en", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("production_year", T.IntegerType()),
    T.StructField("nation", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("grade", T.StringType()),
    T.StructField("runtime_min", T.IntegerType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

MOVIE_REVIEWS = T.StructType([
    T.StructField("comment_id", T.LongType()),
    T.StructField("link", T.StringType()),
    T.StructField("movie_title", T.StringType()),
    T.StructField("review_contents", T.StringType()),
    T.StructField("review_rating", T.StringType()),
    T.StructField("review_timestamp", T.StringType()),
    T.StructField("crawled_at", T.TimestampNTZType()),
])

LABELLED_REVIEWS = T.StructType([
    T.StructField("movie_title", T.StringType()),
    T.StructField("review_contents", T.StringType()),
    T.StructField("review_rating", T.StringType()),
    T.StructField("review_timestamp", T.StringType()),
    T.StructField("sentiment", T.StringType()),
])

REVIEW_LABELS = T.StructType([
    T.StructField("comment_id", T.LongType()),
    T.StructField("annotator", T.StringType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("labelled_at", T.TimestampNTZType()),
])

PAGE_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

CATALOG_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

SENTIMENT_LEXICON = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("valence", T.DoubleType()),
    T.StructField("role", T.StringType()),
])

SCHEMAS = {
    "film_catalog": FILM_CATALOG,
    "movie_reviews": MOVIE_REVIEWS,
    "labelled_reviews": LABELLED_REVIEWS,
    "review_labels": REVIEW_LABELS,
    "page_snapshots": PAGE_SNAPSHOTS,
    "catalog_files": CATALOG_FILES,
    "sentiment_lexicon": SENTIMENT_LEXICON,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
