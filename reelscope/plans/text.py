"""Text analytics over the current review table (one row per comment)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.parsing import parse_review_time, release_date_sql, review_time_sql
from reelscope.functions.text import alnum_tokens, tokenize, tokens_sql, word_tokens
from reelscope.operators import crawls, sampling, similar_films, timeline, tokens
from reelscope.plans.inputs import catalog_listings
from reelscope.plans.reviews import MERGE_REVIEW_CRAWLS_SQL
from reelscope.sources.tables import read_table


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawls.latest_per_comment(read_table(spark, tables_dir, "movie_reviews"))


def _words():
    return word_tokens(F.col("review_contents"))


def _every_token():
    """All tokens, punctuation included, lower-cased."""
    return F.transform(tokenize(F.coalesce("review_contents", F.lit(""))), lambda t: F.lower(t))


def _alnum():
    return alnum_tokens(F.col("review_contents"))


def token_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus-wide token counts and the number of reviews using each token."""
    return tokens.token_frequencies(_current(spark, tables_dir), _words())


def top_tokens_per_film(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent tokens of each film's reviews."""
    return tokens.top_tokens(_current(spark, tables_dir), _words(), 10)


def tfidf_keywords_per_film(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most distinctive tokens of each film by tf-idf over films."""
    return tokens.tfidf_keywords(_current(spark, tables_dir), _words(), 10)


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of adjacent token pairs within reviews."""
    return tokens.bigrams(_current(spark, tables_dir), _words())


def approx_distinct_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct tokens in each film's reviews (HyperLogLog++)."""
    return tokens.distinct_tokens_estimate(_current(spark, tables_dir), _every_token())


def heavy_hitter_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens making up at least 0.1% of all token occurrences."""
    return tokens.heavy_hitters(_current(spark, tables_dir), _every_token())


def lexicon_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film, share of reviews with a lexicon word and mean hits per review."""
    lex = read_table(spark, tables_dir, "sentiment_lexicon")
    return tokens.lexicon_coverage(_current(spark, tables_dir), _alnum(), lex)


def unknown_frequent_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent tokens missing from the lexicon."""
    lex = read_table(spark, tables_dir, "sentiment_lexicon")
    return tokens.unknown_tokens(_current(spark, tables_dir), _alnum(), lex)


def similar_films_by_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five films whose reviews use the most similar words, for each film."""
    return similar_films.similar_films(spark, tokens.title_token_counts(_current(spark, tables_dir), _alnum()))


def release_shift_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that reviewers use more, or less, after a film's release than before it."""
    current = _current(spark, tables_dir)
    timed = current.withColumn("review_time", parse_review_time(F.col("review_timestamp"), F.col("crawled_at")))
    return tokens.release_shift(timed, _alnum(), timeline.single_release_dates(catalog_listings(spark, tables_dir)))


def token_pair_pmi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token pairs co-occurring in reviews more than chance, by pointwise mutual information."""
    return tokens.pair_pmi(_current(spark, tables_dir), _alnum())


def stratified_review_sample(spark: SparkSession, tables_dir: str, k: int = 100, seed: int = 7) -> DataFrame:
    """A seeded uniform sample of up to ``k`` current reviews per film."""
    return sampling.per_group_sample(_current(spark, tables_dir), "movie_title", "comment_id", k, seed)


# DuckDB statements restating the exact jobs above over the raw tables.
_LOWER_TOKENS = f"list_transform({tokens_sql('review_contents')}, lambda t: lower(t))"
_WORDS = f"list_filter({_LOWER_TOKENS}, lambda t: NOT regexp_full_match(t, '[\\p{{P}}\\p{{S}}]+'))"
_ALNUM = f"list_filter({_LOWER_TOKENS}, lambda t: regexp_matches(t, '[\\p{{L}}\\p{{N}}]'))"
_OCC = f"SELECT comment_id, movie_title, unnest({_WORDS}) AS token FROM ({MERGE_REVIEW_CRAWLS_SQL})"
_ALNUM_OCC = f"SELECT comment_id, movie_title, unnest({_ALNUM}) AS token FROM ({MERGE_REVIEW_CRAWLS_SQL})"

TOKEN_FREQUENCIES_SQL = f"SELECT token, count(*) AS n, count(DISTINCT comment_id) AS n_reviews FROM ({_OCC}) GROUP BY token"

TOP_TOKENS_PER_FILM_SQL = f"""
SELECT movie_title, rank, token, n FROM (
  SELECT movie_title, token, count(*) AS n,
         CAST(row_number() OVER (PARTITION BY movie_title ORDER BY count(*) DESC, token) AS INT) AS rank
  FROM ({_OCC}) GROUP BY movie_title, token) WHERE rank <= 10
"""

TFIDF_KEYWORDS_PER_FILM_SQL = f"""
WITH tf AS (SELECT movie_title, token, count(*) AS tf FROM ({_OCC}) GROUP BY 1, 2),
df AS (SELECT token, count(*) AS df FROM tf GROUP BY 1),
nf AS (SELECT count(DISTINCT movie_title) AS n FROM ({MERGE_REVIEW_CRAWLS_SQL})),
s AS (SELECT tf.movie_title, tf.token, tf.tf * ln(nf.n / df.df) AS score FROM tf JOIN df USING (token), nf)
SELECT movie_title, rank, token, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY movie_title ORDER BY score DESC, token) AS INT) AS rank
  FROM s WHERE score > 0) WHERE rank <= 10
"""

BIGRAM_COUNTS_SQL = f"""
WITH t AS (SELECT {_WORDS} AS w FROM ({MERGE_REVIEW_CRAWLS_SQL})),
p AS (SELECT w[i] AS first, w[i + 1] AS second FROM t, range(1, len(w)) r(i) WHERE len(w) >= 2)
SELECT first, second, count(*) AS n FROM p GROUP BY 1, 2
"""

LEXICON_COVERAGE_SQL = f"""
WITH lex AS (SELECT DISTINCT lower(token) AS token FROM sentiment_lexicon WHERE role = 'word'),
r AS (SELECT comment_id, movie_title, {_ALNUM} AS t FROM ({MERGE_REVIEW_CRAWLS_SQL})),
h AS (SELECT r.comment_id, r.movie_title,
             (SELECT count(*) FROM (SELECT unnest(r.t) AS x) u WHERE u.x IN (SELECT token FROM lex)) AS hits FROM r)
SELECT movie_title, count(*) AS n_reviews, avg(CASE WHEN hits > 0 THEN 1.0 ELSE 0.0 END) AS covered_share,
       avg(hits) AS hits_mean FROM h GROUP BY movie_title
"""

UNKNOWN_FREQUENT_TOKENS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, token) AS INT) AS rank, token, n, n_reviews FROM (
  SELECT token, count(*) AS n, count(DISTINCT comment_id) AS n_reviews FROM ({_ALNUM_OCC})
  WHERE token NOT IN (SELECT lower(token) FROM sentiment_lexicon) GROUP BY token)
ORDER BY rank LIMIT 100
"""

TOKEN_PAIR_PMI_SQL = f"""
WITH s AS (SELECT DISTINCT comment_id, token FROM ({_ALNUM_OCC})),
r AS (SELECT count(DISTINCT comment_id) AS total FROM s),
nt AS (SELECT token, count(*) AS n FROM s GROUP BY token),
p AS (SELECT x.token AS a, y.token AS b, count(*) AS n_ab FROM s x JOIN s y
      ON x.comment_id = y.comment_id AND x.token < y.token GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT p.a, p.b, p.n_ab, ln(p.n_ab * r.total / (na.n * nb.n)) AS pmi
FROM p JOIN nt na ON na.token = p.a JOIN nt nb ON nb.token = p.b, r
"""

SIMILAR_FILMS_BY_TOKENS_SQL = f"""
WITH c AS (SELECT movie_title, token, count(*) AS n FROM ({_ALNUM_OCC}) GROUP BY 1, 2),
l AS (SELECT movie_title, sqrt(sum(n * n)) AS len FROM c GROUP BY 1),
p AS (SELECT a.movie_title, b.movie_title AS other_title, sum(a.n * b.n) AS dot
      FROM c a JOIN c b ON a.token = b.token AND a.movie_title <> b.movie_title GROUP BY 1, 2),
s AS (SELECT p.movie_title, other_title, CAST(dot / (x.len * y.len) AS DOUBLE) AS cosine
      FROM p JOIN l x ON x.movie_title = p.movie_title JOIN l y ON y.movie_title = other_title)
SELECT movie_title, rank, other_title, cosine FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY movie_title ORDER BY round(cosine, 12) DESC, other_title) AS INT) AS rank FROM s)
WHERE rank <= 5
"""

RELEASE_SHIFT_TOKENS_SQL = f"""
WITH d AS (SELECT title, min({release_date_sql('release_date')}) AS day FROM film_catalog WHERE title IS NOT NULL
           GROUP BY title HAVING count(DISTINCT {release_date_sql('release_date')}) = 1),
r AS (SELECT comment_id, t < day AS before, {_ALNUM} AS w FROM (
        SELECT *, {review_time_sql('review_timestamp', 'crawled_at')} AS t FROM ({MERGE_REVIEW_CRAWLS_SQL}))
      JOIN d ON title = movie_title WHERE t IS NOT NULL),
s AS (SELECT count(*) FILTER (before) AS b, count(*) FILTER (NOT before) AS a FROM r),
n AS (SELECT token, count(*) FILTER (before) AS n_before, count(*) FILTER (NOT before) AS n_after
      FROM (SELECT before, unnest(list_distinct(w)) AS token FROM r) GROUP BY token)
SELECT token, n_before, n_after, n_before / nullif(b, 0) AS share_before, n_after / nullif(a, 0) AS share_after,
       (n_after / nullif(a, 0) - n_before / nullif(b, 0)) / nullif(sqrt((n_before + n_after) / (a + b)
         * (1 - (n_before + n_after) / (a + b)) * (1 / nullif(a, 0) + 1 / nullif(b, 0))), 0) AS z
FROM n, s
"""
