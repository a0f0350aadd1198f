"""Film analytics over the labelled export and the current review table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.parsing import WS_CLASS_SQL as _WS_CLASS
from reelscope.functions.parsing import (
    label_score, parse_rating, rating_sql, release_date_sql, review_time_sql, score_sql, strip_sql,
)
from reelscope.functions.text import alnum_tokens
from reelscope.operators import aspects, catalog as cat_ops, crawls, ratings, release as rel, sentiment, timeline
from reelscope.plans.catalog import CATALOG_CURRENT_SQL
from reelscope.plans.features import LABELLED_CRAWL_TIME_SQL, RELEASE_FEATURES_SQL
from reelscope.plans.inputs import catalog_listings, labelled_review_facts, review_facts
from reelscope.plans.reviews import MERGE_REVIEW_CRAWLS_SQL
from reelscope.sources.tables import read_table


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled_review_facts(spark, tables_dir).where(F.col("title").isNotNull())


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawls.latest_per_comment(read_table(spark, tables_dir, "movie_reviews"))


def _current_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_facts(_current(spark, tables_dir).withColumn("sentiment", F.lit(None).cast("string")),
                        F.col("crawled_at"))


def _title_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rel.title_release_metrics(_facts(spark, tables_dir), catalog_listings(spark, tables_dir))


def top_rated_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 films by mean rating among films with at least 30 rated reviews."""
    return ratings.top_rated(_facts(spark, tables_dir))


def sentiment_shift_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 films whose mean sentiment moved most from before release to two weeks after."""
    return ratings.sentiment_shift(_title_metrics(spark, tables_dir))


def hype_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film, first-week minus pre-release rating and sentiment."""
    return ratings.hype_gap(_title_metrics(spark, tables_dir))


def genre_nation_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review counts and means by genre and country with subtotals and grand total."""
    current = cat_ops.current_listings(read_table(spark, tables_dir, "film_catalog"))
    return ratings.genre_nation_cube(_facts(spark, tables_dir), current)


def daily_review_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily review count, mean rating and mean sentiment score per film."""
    return timeline.daily_volume(_facts(spark, tables_dir))


def rolling_7day_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day review count and mean sentiment per film and day."""
    return timeline.trailing_days(_facts(spark, tables_dir), 7)


def weeks_since_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review count, mean rating and mean sentiment per film by week relative to release."""
    return timeline.weeks_since_release(_facts(spark, tables_dir), catalog_listings(spark, tables_dir))


def sentiment_week_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sentiment per film in columns for weeks -2 to +4 around release."""
    return timeline.week_pivot(weeks_since_release(spark, tables_dir))


def review_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How soon reviews arrive relative to each film's release."""
    return timeline.lag_stats(_facts(spark, tables_dir), catalog_listings(spark, tables_dir))


def label_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of positive, negative and neutral labels per film, beside the mean score."""
    return ratings.label_shares(read_table(spark, tables_dir, "labelled_reviews"))


def rating_sentiment_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating buckets against sentiment labels over all labelled reviews."""
    return ratings.rating_label_crosstab(read_table(spark, tables_dir, "labelled_reviews"))


def rating_sentiment_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film, Pearson correlation between rating and sentiment score."""
    return ratings.rating_score_correlation(_facts(spark, tables_dir))


def review_burst_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a film got far more low ratings than usual."""
    return timeline.rating_bursts(_current_facts(spark, tables_dir))


def rating_attack_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release ratings of films under suspected rating attacks, with and without the attacked hours."""
    return timeline.burst_impact(_current_facts(spark, tables_dir), catalog_listings(spark, tables_dir))


def aspect_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What reviewers praise or criticise in each film: acting, story, music or visuals."""
    scored = sentiment.score_texts(_current(spark, tables_dir), "review_contents", read_table(spark, tables_dir, "sentiment_lexicon"))
    rows = scored.select("movie_title", "review_contents", label_score(F.col("sentiment")).alias("score"),
                         parse_rating(F.col("review_rating")).alias("rating"))
    return aspects.aspect_scores(rows, alnum_tokens(F.col("review_contents")))


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of ratings 0-10 (and -1 for missing or out of range) per film."""
    return ratings.rating_histogram(_current(spark, tables_dir))


def approx_median_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median rating per film over the current review table."""
    return ratings.median_rating(_current(spark, tables_dir))


def placeholder_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film, how many crawled rows lack text, rating or time."""
    return ratings.placeholder_counts(read_table(spark, tables_dir, "movie_reviews"))


def review_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of current review texts per film, in characters."""
    return ratings.text_lengths(_current(spark, tables_dir))


def script_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film, how much current review text is Hangul, Latin or other characters."""
    return ratings.script_mix(_current(spark, tables_dir))


# DuckDB statements restating the jobs above over the raw tables.
_LF = (f"SELECT movie_title, {review_time_sql('review_timestamp', LABELLED_CRAWL_TIME_SQL)} AS t, "
       f"{rating_sql('review_rating')} AS rating, {score_sql('sentiment')} AS score, sentiment "
       "FROM labelled_reviews WHERE movie_title IS NOT NULL")
_CUR = (f"SELECT *, {review_time_sql('review_timestamp', 'crawled_at')} AS t, {rating_sql('review_rating')} AS rating "
        f"FROM ({MERGE_REVIEW_CRAWLS_SQL})")
_DATES = (f"SELECT title, {release_date_sql('release_date')} AS rd FROM film_catalog "
          f"WHERE title IS NOT NULL AND {release_date_sql('release_date')} IS NOT NULL")
_SINGLE = f"SELECT title, min(rd) AS rd FROM ({_DATES}) GROUP BY title HAVING count(DISTINCT rd) = 1"
_BUCKET = "(CASE WHEN rating IS NOT NULL AND floor(rating + 0.5) BETWEEN 0 AND 10 THEN CAST(floor(rating + 0.5) AS INT) ELSE -1 END)"

TOP_RATED_FILMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rating_mean DESC, n_rated DESC, movie_title) AS INT) AS rank,
       movie_title, rating_mean, n_rated FROM (
  SELECT movie_title, avg(rating) AS rating_mean, count(rating) AS n_rated FROM ({_LF})
  GROUP BY movie_title HAVING count(rating) >= 30)
ORDER BY rank LIMIT 20
"""

SENTIMENT_SHIFT_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY abs(shift) DESC, title) AS INT) AS rank, title, shift, before, two_week FROM (
  SELECT DISTINCT title, positive_ratio_two_week_after_release - positive_ratio_before_release AS shift,
         positive_ratio_before_release AS before, positive_ratio_two_week_after_release AS two_week
  FROM ({RELEASE_FEATURES_SQL})
  WHERE title IS NOT NULL AND positive_ratio_before_release IS NOT NULL
    AND positive_ratio_two_week_after_release IS NOT NULL)
ORDER BY rank LIMIT 20
"""

HYPE_GAP_SQL = f"""
SELECT * FROM (
  SELECT DISTINCT title, rating_one_week_after_release - rating_before_release AS rating_gap,
         positive_ratio_one_week_after_release - positive_ratio_before_release AS score_gap
  FROM ({RELEASE_FEATURES_SQL}) WHERE title IS NOT NULL)
WHERE rating_gap IS NOT NULL OR score_gap IS NOT NULL
"""

GENRE_NATION_ROLLUP_SQL = f"""
WITH cur AS ({CATALOG_CURRENT_SQL}),
g AS (SELECT DISTINCT title, genre, nation FROM cur WHERE title IS NOT NULL),
j AS (SELECT l.*, g.genre, g.nation FROM ({_LF}) l JOIN g ON l.movie_title = g.title)
SELECT genre, nation, GROUPING(genre) = 1 AS genre_total, GROUPING(nation) = 1 AS nation_total,
       count(*) AS n_reviews, avg(rating) AS rating_mean, avg(score) AS score_mean
FROM j GROUP BY CUBE (genre, nation)
"""

DAILY_REVIEW_VOLUME_SQL = f"""
SELECT movie_title, CAST(t AS DATE) AS day, count(*) AS n_reviews, avg(rating) AS rating_mean,
       avg(score) AS score_mean
FROM ({_LF}) WHERE t IS NOT NULL GROUP BY movie_title, CAST(t AS DATE)
"""

ROLLING_7DAY_SENTIMENT_SQL = f"""
WITH d AS (SELECT movie_title, CAST(t AS DATE) AS day, count(*) AS n, sum(score) AS s
           FROM ({_LF}) WHERE t IS NOT NULL GROUP BY 1, 2),
span AS (SELECT movie_title, min(day) AS a, max(day) AS b FROM d GROUP BY 1),
cal AS (SELECT movie_title, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT c.movie_title, c.day, coalesce(sum(d.n), 0) AS n_7d, sum(d.s) / sum(d.n) AS score_7d
FROM cal c LEFT JOIN d ON d.movie_title = c.movie_title AND d.day BETWEEN c.day - 6 AND c.day
GROUP BY c.movie_title, c.day
"""

WEEKS_SINCE_RELEASE_SQL = f"""
SELECT l.movie_title, CAST(floor(date_diff('day', s.rd, CAST(l.t AS DATE)) / 7.0) AS INT) AS week,
       count(*) AS n_reviews, avg(rating) AS rating_mean, avg(score) AS score_mean
FROM ({_LF}) l JOIN ({_SINGLE}) s ON l.movie_title = s.title WHERE l.t IS NOT NULL GROUP BY 1, 2
"""

SENTIMENT_WEEK_PIVOT_SQL = f"""
SELECT movie_title,
       max(CASE WHEN week = -2 THEN score_mean END) AS w_m2, max(CASE WHEN week = -1 THEN score_mean END) AS w_m1,
       max(CASE WHEN week = 0 THEN score_mean END) AS w_0, max(CASE WHEN week = 1 THEN score_mean END) AS w_1,
       max(CASE WHEN week = 2 THEN score_mean END) AS w_2, max(CASE WHEN week = 3 THEN score_mean END) AS w_3,
       max(CASE WHEN week = 4 THEN score_mean END) AS w_4
FROM ({WEEKS_SINCE_RELEASE_SQL}) GROUP BY movie_title
"""

REVIEW_LAG_STATS_SQL = f"""
WITH g AS (SELECT l.movie_title, epoch(l.t - CAST(s.rd AS TIMESTAMP)) / 3600.0 AS lag
           FROM ({_LF}) l JOIN ({_SINGLE}) s ON l.movie_title = s.title WHERE l.t IS NOT NULL)
SELECT movie_title, min(lag) AS first_lag, quantile_disc(lag, 0.5) AS median_lag,
       avg(CASE WHEN lag < 0 THEN 1.0 ELSE 0.0 END) AS share_pre_release, count(*) AS n_reviews
FROM g GROUP BY movie_title
"""

LABEL_SHARES_SQL = """
SELECT movie_title, count(*) AS n_reviews,
       avg(CASE WHEN sentiment = '긍정적' THEN 1.0 ELSE 0.0 END) AS share_positive,
       avg(CASE WHEN sentiment = '부정적' THEN 1.0 ELSE 0.0 END) AS share_negative,
       avg(CASE WHEN sentiment = '긍정적' OR sentiment = '부정적' THEN 0.0 ELSE 1.0 END) AS share_neutral,
       avg(CASE WHEN sentiment = '긍정적' THEN 1.0 WHEN sentiment = '부정적' THEN -1.0 ELSE 0.0 END) AS score_mean
FROM labelled_reviews WHERE movie_title IS NOT NULL GROUP BY movie_title
"""

RATING_SENTIMENT_CROSSTAB_SQL = f"""
SELECT {_BUCKET} AS bucket, sentiment AS label, count(*) AS n
FROM (SELECT *, {rating_sql('review_rating')} AS rating FROM labelled_reviews) GROUP BY 1, 2
"""

RATING_SENTIMENT_CORRELATION_SQL = f"""
SELECT movie_title, count(*) AS n,
       CASE WHEN var_pop(rating) > 0 AND var_pop(score) > 0
            THEN covar_pop(rating, score) / sqrt(var_pop(rating) * var_pop(score)) END AS r
FROM ({_LF}) WHERE rating IS NOT NULL GROUP BY movie_title HAVING count(*) >= 3
"""

REVIEW_BURST_DETECTION_SQL = f"""
WITH h AS (SELECT movie_title, date_trunc('hour', t) AS hour, count(*) AS n,
                  sum(CASE WHEN rating <= 2 THEN 1 ELSE 0 END) AS n_low
           FROM ({_CUR}) WHERE t IS NOT NULL AND rating IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, avg(n_low) OVER (PARTITION BY movie_title) AS mean_low,
             stddev_pop(n_low) OVER (PARTITION BY movie_title) AS sd_low FROM h)
SELECT movie_title, hour, n, n_low, mean_low, sd_low FROM s WHERE n_low >= 5 AND n_low > mean_low + 3 * sd_low
"""

RATING_ATTACK_IMPACT_SQL = f"""
WITH b AS ({REVIEW_BURST_DETECTION_SQL}),
r AS (SELECT c.movie_title, t, rating, b.hour IS NOT NULL AS gone FROM ({_CUR}) c
      LEFT JOIN b ON b.movie_title = c.movie_title AND b.hour = date_trunc('hour', t)
      WHERE c.movie_title IN (SELECT movie_title FROM b)),
a AS (SELECT movie_title, count(*) FILTER (gone) AS n_removed, avg(rating) AS total, avg(rating) FILTER (NOT gone) AS total_w
      FROM r GROUP BY 1),
p AS (SELECT movie_title,
        avg(rating) FILTER (t < rd) AS x0, avg(rating) FILTER (t <= rd + INTERVAL 7 DAY) AS x7,
        avg(rating) FILTER (t <= rd + INTERVAL 14 DAY) AS x14, avg(rating) FILTER (t < rd AND NOT gone) AS y0,
        avg(rating) FILTER (t <= rd + INTERVAL 7 DAY AND NOT gone) AS y7,
        avg(rating) FILTER (t <= rd + INTERVAL 14 DAY AND NOT gone) AS y14
      FROM r JOIN ({_DATES}) ON title = movie_title GROUP BY 1)
SELECT movie_title, n_removed, total AS rating_total, x0 AS rating_before_release, x7 AS rating_one_week_after_release,
       x14 AS rating_two_week_after_release, total_w AS rating_total_without, y0 AS rating_before_release_without,
       y7 AS rating_one_week_after_release_without, y14 AS rating_two_week_after_release_without
FROM a LEFT JOIN p USING (movie_title)
"""

RATING_DISTRIBUTION_SQL = f"SELECT movie_title, {_BUCKET} AS bucket, count(*) AS n FROM ({_CUR}) GROUP BY 1, 2"

PLACEHOLDER_STATS_SQL = f"""
SELECT movie_title, count(*) AS n_rows,
  sum(CASE WHEN review_contents IS NULL OR {strip_sql('review_contents')} = '' OR review_contents = '리뷰 내용 없음'
      THEN 1 ELSE 0 END) AS no_text,
  sum(CASE WHEN {rating_sql('review_rating')} IS NULL THEN 1 ELSE 0 END) AS no_rating,
  sum(CASE WHEN {review_time_sql('review_timestamp', 'crawled_at')} IS NULL THEN 1 ELSE 0 END) AS no_time,
  sum(CASE WHEN regexp_full_match({strip_sql('review_timestamp')}, '[0-9]+분전') THEN 1 ELSE 0 END) AS relative_minutes
FROM movie_reviews GROUP BY movie_title
"""

REVIEW_LENGTH_STATS_SQL = f"""
SELECT movie_title, count(*) AS n, avg(len) AS mean_length, CAST(max(len) AS INT) AS max_length,
       avg(CASE WHEN len > 200 THEN 1.0 ELSE 0.0 END) AS long_share
FROM (SELECT movie_title, length({strip_sql('review_contents')}) AS len FROM ({_CUR})
      WHERE review_contents IS NOT NULL AND {strip_sql('review_contents')} <> '리뷰 내용 없음')
GROUP BY movie_title
"""

SCRIPT_MIX_SQL = f"""
WITH c AS (
  SELECT movie_title,
         length(regexp_replace(review_contents, '{_WS_CLASS}', '', 'g')) AS t,
         length(regexp_replace(review_contents, '[^가-힣ㄱ-ㆎ]', '', 'g')) AS h,
         length(regexp_replace(review_contents, '[^A-Za-zÀ-ɏ]', '', 'g')) AS l
  FROM ({_CUR}) WHERE review_contents IS NOT NULL)
SELECT movie_title,
       CASE WHEN sum(t) > 0 THEN sum(h) / sum(t) END AS hangul_share,
       CASE WHEN sum(t) > 0 THEN sum(l) / sum(t) END AS latin_share,
       CASE WHEN sum(t) > 0 THEN (sum(t) - sum(h) - sum(l)) / sum(t) END AS other_share,
       sum(CASE WHEN h > 0 AND l > 0 THEN 1 ELSE 0 END) AS mixed_reviews
FROM c GROUP BY movie_title
"""
