"""Jobs over the review crawl: parsing, tokens, lexicon labels, current table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.parsing import (
    parse_rating, parse_release_date, parse_review_time, rating_sql, release_date_sql, review_time_sql, strip_sql,
)
from reelscope.functions import text
from reelscope.functions.text import tokenize, tokens_sql
from reelscope.operators import catalog, crawls, release as rel, sentiment, titles
from reelscope.plans.inputs import catalog_listings, review_facts
from reelscope.session import fresh_dir
from reelscope.sources.csv_io import write_csv
from reelscope.sources.tables import read_table
from reelscope.streaming import review_table


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_reviews")


def parse_review_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled row's displayed time as a timestamp (relative times count back from the crawl)."""
    r = _reviews(spark, tables_dir)
    return r.select("comment_id", "crawled_at", "review_timestamp",
                    parse_review_time(F.col("review_timestamp"), F.col("crawled_at")).alias("review_time"))


def parse_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled row's rating text as a number (null unless a finite decimal)."""
    r = _reviews(spark, tables_dir)
    return r.select("comment_id", "review_rating", parse_rating(F.col("review_rating")).alias("rating"))


def parse_release_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog row's release-date text as a date, strictly ``yyyyMMdd``."""
    c = read_table(spark, tables_dir, "film_catalog")
    return c.select("movie_code", "release_date", parse_release_date(F.col("release_date")).alias("release_day"))


def tokenize_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled row's text split into script-boundary tokens, case kept."""
    r = _reviews(spark, tables_dir)
    return r.select("comment_id", "crawled_at", tokenize(F.col("review_contents")).alias("tokens"))


def label_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled row with its lexicon compound score and three-way label."""
    r = _reviews(spark, tables_dir)
    lex = read_table(spark, tables_dir, "sentiment_lexicon")
    return sentiment.score_texts(r, "review_contents", lex)


def write_labelled_reviews(spark: SparkSession, tables_dir: str, out_dir: str, mode: str = "errorifexists") -> str:
    label_reviews(spark, tables_dir).write.mode(mode).parquet(out_dir)
    return out_dir


def reviews_to_release_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release features computed from lexicon labels of the raw crawl (each row's own crawl time)."""
    labelled = label_reviews(spark, tables_dir)
    facts = review_facts(labelled, F.col("crawled_at"))
    out = rel.release_features(facts, catalog_listings(spark, tables_dir))
    return out.orderBy(F.asc_nulls_last("title"))


def write_reviews_to_release_features(spark: SparkSession, tables_dir: str, out_dir: str, mode: str = "errorifexists") -> str:
    """Write the labelled reviews (Parquet) and then the features (CSV) below ``out_dir``."""
    labelled_path = f"{out_dir}/labelled_reviews"
    write_labelled_reviews(spark, tables_dir, labelled_path, mode)
    labelled = spark.read.parquet(labelled_path)
    facts = review_facts(labelled, F.col("crawled_at"))
    feats = rel.release_features(facts, catalog_listings(spark, tables_dir)).orderBy(F.asc_nulls_last("title"))
    return write_csv(feats, f"{out_dir}/release_features", mode=mode)


def merge_review_crawls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current review table: one row per comment, the latest crawl winning."""
    return crawls.latest_per_comment(_reviews(spark, tables_dir))


def write_merge_review_crawls(spark: SparkSession, tables_dir: str, current_dir: str | None, out_dir: str, mode: str = "errorifexists") -> str:
    """Upsert the crawl into the review table at ``current_dir`` (if any), writing the result to ``out_dir``."""
    current = spark.read.parquet(current_dir) if current_dir else None
    crawls.upsert_comments(current, _reviews(spark, tables_dir)).write.mode(mode).parquet(out_dir)
    return out_dir


def consolidate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per comment over all crawls and all stored review pages."""
    return write_consolidate_reviews(spark, tables_dir, fresh_dir(spark, "review-table"))


def write_consolidate_reviews(spark: SparkSession, tables_dir: str, table_dir: str) -> DataFrame:
    """Bring the consolidated review table at ``table_dir`` up to date; later calls only read new files."""
    review_table.update_review_table(spark, tables_dir, table_dir)
    return review_table.read_review_table(spark, table_dir)


def review_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current comment with its parsed time and rating, sentiment, matched film and days from release."""
    return _review_facts(spark, tables_dir, fresh_dir(spark, "review-table"))


def write_review_fact_table(spark: SparkSession, tables_dir: str, table_dir: str, out_dir: str, mode: str = "errorifexists") -> str:
    """Bring the consolidated review table up to date and write the fact table made from it."""
    _review_facts(spark, tables_dir, table_dir).write.mode(mode).parquet(out_dir)
    return out_dir


def _review_facts(spark: SparkSession, tables_dir: str, table_dir: str) -> DataFrame:
    current = write_consolidate_reviews(spark, tables_dir, table_dir)
    scored = sentiment.score_texts(current, "review_contents", read_table(spark, tables_dir, "sentiment_lexicon"))
    films = catalog.current_listings(read_table(spark, tables_dir, "film_catalog"))
    # Titles are looked up from the stored rows, which hold all current ones, so comments are merged only once.
    known = review_table.stored_rows(spark, table_dir).select("movie_title")
    matched = scored.join(titles.film_of_title(known, films), "movie_title", "left")
    time = parse_review_time(F.col("review_timestamp"), F.col("crawled_at"))
    return matched.withColumn("review_time", time).select(
        "comment_id", "movie_title", F.coalesce("n_films", F.lit(0)).cast("bigint").alias("n_films"), "movie_code", "release_day",
        "review_time", F.datediff(F.to_date("review_time"), "release_day").alias("days_from_release"),
        parse_rating(F.col("review_rating")).alias("rating"), "compound", "sentiment")


def join_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled row's text as space-separated tokens, the form that sentiment scorers read."""
    r = _reviews(spark, tables_dir)
    return r.select("comment_id", "crawled_at", text.join_tokens(tokenize(F.col("review_contents"))).alias("processed_text"))


def review_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments whose text changed between crawls."""
    return crawls.text_versions(_reviews(spark, tables_dir))


def quarantine_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled row with its quality problems; clean rows have none."""
    q = crawls.quarantine_reasons(_reviews(spark, tables_dir))
    return q.select("comment_id", "crawled_at", "reasons", "clean")


def write_quarantine(spark: SparkSession, tables_dir: str, clean_dir: str, quarantine_dir: str, mode: str = "errorifexists") -> None:
    """Write clean rows to the review table and the rest, with reasons, to a quarantine table."""
    q = crawls.quarantine_reasons(_reviews(spark, tables_dir))
    q.where("clean").drop("reasons", "clean").write.mode(mode).parquet(clean_dir)
    q.where("NOT clean").drop("clean").write.mode(mode).parquet(quarantine_dir)


# DuckDB statements restating the jobs above over the raw tables.
PARSE_REVIEW_TIMES_SQL = (
    "SELECT comment_id, crawled_at, review_timestamp, "
    f"{review_time_sql('review_timestamp', 'crawled_at')} AS review_time FROM movie_reviews"
)

PARSE_RATINGS_SQL = f"SELECT comment_id, review_rating, {rating_sql('review_rating')} AS rating FROM movie_reviews"

PARSE_RELEASE_DATES_SQL = (
    f"SELECT movie_code, release_date, {release_date_sql('release_date')} AS release_day FROM film_catalog"
)

TOKENIZE_REVIEWS_SQL = f"SELECT comment_id, crawled_at, {tokens_sql('review_contents')} AS tokens FROM movie_reviews"

JOIN_TOKENS_SQL = (
    f"SELECT comment_id, crawled_at, array_to_string({tokens_sql('review_contents')}, ' ') AS processed_text FROM movie_reviews"
)

_LATEST_ORDER = ("crawled_at DESC, review_contents DESC NULLS LAST, review_rating DESC NULLS LAST, "
                 "review_timestamp DESC NULLS LAST, link DESC, movie_title DESC")

MERGE_REVIEW_CRAWLS_SQL = f"""
SELECT comment_id, link, movie_title, review_contents, review_rating, review_timestamp, crawled_at
FROM (SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY {_LATEST_ORDER}) AS rn FROM movie_reviews)
WHERE rn = 1
"""

REVIEW_EDITS_SQL = """
WITH v AS (
  SELECT comment_id, count(DISTINCT review_contents) AS n_versions FROM movie_reviews
  GROUP BY comment_id HAVING count(DISTINCT review_contents) >= 2
), f AS (
  SELECT comment_id, review_contents AS first_text FROM (
    SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY crawled_at ASC, review_contents DESC NULLS LAST) rn
    FROM movie_reviews) WHERE rn = 1
), l AS (
  SELECT comment_id, review_contents AS last_text FROM (
    SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY crawled_at DESC, review_contents DESC NULLS LAST) rn
    FROM movie_reviews) WHERE rn = 1
)
SELECT v.comment_id, f.first_text, l.last_text, v.n_versions
FROM v JOIN f USING (comment_id) JOIN l USING (comment_id)
"""

_RATING = rating_sql("review_rating")
_TIME = review_time_sql("review_timestamp", "crawled_at")
QUARANTINE_REVIEWS_SQL = f"""
SELECT comment_id, crawled_at, reasons, len(reasons) = 0 AS clean FROM (
  SELECT comment_id, crawled_at, list_filter([
    CASE WHEN {_RATING} IS NULL OR {_RATING} < 0 OR {_RATING} > 10 THEN 'bad_rating' END,
    CASE WHEN {_TIME} IS NULL THEN 'bad_time' END,
    CASE WHEN {_TIME} > crawled_at THEN 'future_time' END,
    CASE WHEN review_contents IS NULL OR {strip_sql('review_contents')} = ''
              OR review_contents = '리뷰 내용 없음' THEN 'no_text' END,
    CASE WHEN movie_title = '영화 제목 없음' THEN 'no_title' END], lambda x: x IS NOT NULL) AS reasons
  FROM movie_reviews)
"""
