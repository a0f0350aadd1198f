"""Per-film release features: the flagship job and its relatives.

``release_features`` answers: for each catalog film, what were the mean
sentiment score and the mean rating of its reviews overall, before release,
and up to one and two weeks after release?
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.parsing import rating_sql, release_date_sql, review_time_sql
from reelscope.operators import release as rel
from reelscope.plans.inputs import LABELLED_CRAWL_TIME, catalog_listings, labelled_review_facts
from reelscope.sources.csv_io import write_csv


def release_features(spark: SparkSession, tables_dir: str, crawl_time=LABELLED_CRAWL_TIME) -> DataFrame:
    """Catalog listings plus eight means from the labelled export, ordered by title."""
    reviews = labelled_review_facts(spark, tables_dir, crawl_time)
    out = rel.release_features(reviews, catalog_listings(spark, tables_dir))
    return out.orderBy(F.asc_nulls_last("title"))


def write_release_features(spark: SparkSession, tables_dir: str, out_dir: str, mode: str = "errorifexists") -> str:
    """Write the release features as UTF-8 CSV with a header, replacing earlier output."""
    return write_csv(release_features(spark, tables_dir), out_dir, mode=mode)


def release_features_by_listing_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release metrics per title and release date, so that revised dates and namesakes are not pooled."""
    return rel.features_by_date(labelled_review_facts(spark, tables_dir), catalog_listings(spark, tables_dir))


def release_horizon_means(spark: SparkSession, tables_dir: str, horizons=(3, 7, 14, 21)) -> DataFrame:
    """Mean rating, mean score and qualifying reviews per dated film and horizon."""
    reviews = labelled_review_facts(spark, tables_dir)
    return rel.horizon_means(reviews, catalog_listings(spark, tables_dir), horizons)


def release_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review counts per film overall, rated, before release and up to one and two weeks."""
    reviews = labelled_review_facts(spark, tables_dir)
    return rel.window_review_counts(reviews, catalog_listings(spark, tables_dir))


_RELEASE_FEATURES_TEMPLATE = r"""
WITH r AS (
  SELECT movie_title AS title,
         {review_time} AS t,
         {rating} AS rating,
         CASE WHEN sentiment = '긍정적' THEN 1 WHEN sentiment = '부정적' THEN -1 ELSE 0 END AS score
  FROM labelled_reviews WHERE movie_title IS NOT NULL
), c AS (
  SELECT movie_code, title, title_en, {release_date} AS release_date, production_year,
         nation, genre, grade, runtime_min, updated_at
  FROM film_catalog
), j AS (
  SELECT r.*, c.release_date AS rd FROM r JOIN c ON r.title = c.title
), tot AS (SELECT title, avg(score) AS s, avg(rating) AS rt FROM r GROUP BY title
), bef AS (SELECT title, avg(score) AS s, avg(rating) AS rt FROM j WHERE t < rd GROUP BY title
), w1 AS (SELECT title, avg(score) AS s, avg(rating) AS rt FROM j WHERE t <= rd + INTERVAL 7 DAY GROUP BY title
), w2 AS (SELECT title, avg(score) AS s, avg(rating) AS rt FROM j WHERE t <= rd + INTERVAL 14 DAY GROUP BY title
), m AS (
  SELECT tot.title, tot.s AS s_tot, bef.s AS s_bef, w1.s AS s_w1, w2.s AS s_w2,
         tot.rt AS r_tot, bef.rt AS r_bef, w1.rt AS r_w1, w2.rt AS r_w2
  FROM tot LEFT JOIN bef USING (title) LEFT JOIN w1 USING (title) LEFT JOIN w2 USING (title)
)
SELECT c.movie_code, coalesce(c.title, m.title) AS title, c.title_en, c.release_date,
       c.production_year, c.nation, c.genre, c.grade, c.runtime_min, c.updated_at,
       m.s_tot AS positive_ratio_total, m.s_bef AS positive_ratio_before_release,
       m.s_w1 AS positive_ratio_one_week_after_release, m.s_w2 AS positive_ratio_two_week_after_release,
       m.r_tot AS rating_total, m.r_bef AS rating_before_release,
       m.r_w1 AS rating_one_week_after_release, m.r_w2 AS rating_two_week_after_release
FROM c FULL OUTER JOIN m ON c.title = m.title
"""

LABELLED_CRAWL_TIME_SQL = "TIMESTAMP '2023-11-25 16:00:00'"

# DuckDB statement of the release features over the raw tables, written as
# eight separate filtered group-bys so that it checks the fused Spark plan.
RELEASE_FEATURES_SQL = _RELEASE_FEATURES_TEMPLATE.format(
    review_time=review_time_sql("review_timestamp", LABELLED_CRAWL_TIME_SQL),
    rating=rating_sql("review_rating"),
    release_date=release_date_sql("release_date"),
)

RELEASE_FEATURES_BY_LISTING_DATE_SQL = f"""
WITH r AS (SELECT movie_title AS title, {review_time_sql("review_timestamp", LABELLED_CRAWL_TIME_SQL)} AS t,
                  {rating_sql("review_rating")} AS rating,
                  CASE WHEN sentiment = '긍정적' THEN 1 WHEN sentiment = '부정적' THEN -1 ELSE 0 END AS score
           FROM labelled_reviews WHERE movie_title IS NOT NULL),
d AS (SELECT DISTINCT title, {release_date_sql("release_date")} AS rd FROM film_catalog WHERE title IS NOT NULL)
SELECT coalesce(d.title, r.title) AS title, rd AS release_date, avg(score) AS positive_ratio_total,
       avg(score) FILTER (t < rd) AS positive_ratio_before_release,
       avg(score) FILTER (t <= rd + INTERVAL 7 DAY) AS positive_ratio_one_week_after_release,
       avg(score) FILTER (t <= rd + INTERVAL 14 DAY) AS positive_ratio_two_week_after_release,
       avg(rating) AS rating_total, avg(rating) FILTER (t < rd) AS rating_before_release,
       avg(rating) FILTER (t <= rd + INTERVAL 7 DAY) AS rating_one_week_after_release,
       avg(rating) FILTER (t <= rd + INTERVAL 14 DAY) AS rating_two_week_after_release
FROM d FULL JOIN r ON d.title = r.title GROUP BY 1, 2
"""
