"""Jobs over the release catalog, uploaded catalog files and title matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.functions.parsing import release_date_sql, strip_sql
from reelscope.operators import catalog, titles
from reelscope.plans.features import release_features
from reelscope.session import fresh_dir
from reelscope.sources import catalog_files
from reelscope.sources.csv_io import read_csv, write_csv
from reelscope.sources.tables import read_table


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "film_catalog")


def catalog_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current listing per film code."""
    return catalog.current_listings(_catalog(spark, tables_dir))


def write_catalog_current(spark: SparkSession, tables_dir: str, current_dir: str | None, out_dir: str, mode: str = "errorifexists") -> str:
    """Upsert the catalog's listings into the current table at ``current_dir`` (if any), writing ``out_dir``."""
    current = spark.read.parquet(current_dir) if current_dir else None
    catalog.upsert_current(current, _catalog(spark, tables_dir)).write.mode(mode).parquet(out_dir)
    return out_dir


def release_date_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity history of each film's release date across catalog revisions."""
    return catalog.release_date_history(_catalog(spark, tables_dir))


def write_release_date_history(spark: SparkSession, tables_dir: str, out_dir: str, mode: str = "errorifexists") -> str:
    release_date_history(spark, tables_dir).write.mode(mode).parquet(out_dir)
    return out_dir


def catalog_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing with its problems (missing title, bad or missing date, repeats, revisions)."""
    return catalog.listing_issues(_catalog(spark, tables_dir)).select("movie_code", "updated_at", "issues")


def write_catalog_quarantine(spark: SparkSession, tables_dir: str, out_dir: str, mode: str = "errorifexists") -> str:
    """Write the flagged listings, with their issues, to a quarantine table."""
    flagged = catalog.listing_issues(_catalog(spark, tables_dir)).where(F.size("issues") > 0)
    flagged.write.mode(mode).parquet(out_dir)
    return out_dir


def duplicate_catalog_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles shared by several distinct films."""
    return catalog.shared_titles(_catalog(spark, tables_dir))


def unmatched_review_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawled review titles equal to no catalog title, with counts and a normalised-match flag."""
    return titles.unmatched_titles(read_table(spark, tables_dir, "movie_reviews"), _catalog(spark, tables_dir))


def normalized_title_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawled titles matched to catalog codes after Unicode and white-space normalisation."""
    return titles.normalized_matches(read_table(spark, tables_dir, "movie_reviews"), _catalog(spark, tables_dir))


def fuzzy_title_candidates(spark: SparkSession, tables_dir: str, max_distance: int = 2) -> DataFrame:
    """Catalog titles within a small edit distance of review titles that match nothing."""
    reviews = read_table(spark, tables_dir, "movie_reviews")
    cat = _catalog(spark, tables_dir)
    review_titles = reviews.select("movie_title").distinct()
    matched = titles.normalized_matches(review_titles, cat).select("movie_title").distinct()
    unmatched = review_titles.join(matched, "movie_title", "left_anti")
    catalog_titles = cat.where(F.col("title").isNotNull()).select("title").distinct()
    return titles.fuzzy_candidates(unmatched, catalog_titles, max_distance)


def detect_catalog_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoding of every uploaded catalog file, from its bytes."""
    return catalog_files.file_encodings(read_table(spark, tables_dir, "catalog_files"))


def load_catalog_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every uploaded catalog file, decoded and mapped by header into one typed catalog."""
    catalog_files.enable_code_pages(spark)
    rows, _ = catalog_files.parse_catalog_files(read_table(spark, tables_dir, "catalog_files"))
    return rows


def write_catalog_files(spark: SparkSession, tables_dir: str, out_dir: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write the encodings, the unioned title catalog and the rejected files below ``out_dir``."""
    catalog_files.enable_code_pages(spark)
    files = read_table(spark, tables_dir, "catalog_files")
    paths = {n: f"{out_dir}/{n}" for n in ("encodings", "title_catalog", "rejected_files")}
    catalog_files.file_encodings(files).write.mode(mode).parquet(paths["encodings"])
    rows, rejected = catalog_files.parse_catalog_files(files)
    rows.write.mode(mode).parquet(paths["title_catalog"])
    rejected.write.mode(mode).parquet(paths["rejected_files"])
    return paths


RELEASE_FEATURES_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in (
        ("movie_code", T.StringType()), ("title", T.StringType()), ("title_en", T.StringType()),
        ("release_date", T.DateType()), ("production_year", T.IntegerType()), ("nation", T.StringType()),
        ("genre", T.StringType()), ("grade", T.StringType()), ("runtime_min", T.IntegerType()),
        ("updated_at", T.TimestampNTZType()))]
    + [T.StructField(f"{m}_{w}", T.DoubleType()) for m in ("positive_ratio", "rating")
       for w in ("total", "before_release", "one_week_after_release", "two_week_after_release")]
)


def csv_export_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release features written as CSV to a fresh folder and read back with the declared schema."""
    path = write_csv(release_features(spark, tables_dir), fresh_dir(spark, "release-features-csv"))
    return read_csv(spark, path, RELEASE_FEATURES_SCHEMA)


_CURRENT_ORDER = ("updated_at DESC, release_date DESC NULLS LAST, title DESC NULLS LAST, title_en DESC NULLS LAST, "
                  "production_year DESC NULLS LAST, nation DESC NULLS LAST, genre DESC NULLS LAST, "
                  "grade DESC NULLS LAST, runtime_min DESC NULLS LAST")

CATALOG_CURRENT_SQL = f"""
SELECT movie_code, title, title_en, release_date, production_year, nation, genre, grade, runtime_min, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY movie_code ORDER BY {_CURRENT_ORDER}) AS rn FROM film_catalog)
WHERE rn = 1
"""

RELEASE_DATE_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT movie_code, updated_at, release_date FROM film_catalog),
k AS (
  SELECT *, lag(release_date) OVER (PARTITION BY movie_code ORDER BY updated_at, release_date NULLS FIRST) AS prev,
         row_number() OVER (PARTITION BY movie_code ORDER BY updated_at, release_date NULLS FIRST) AS rn
  FROM v)
SELECT movie_code, release_date, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY movie_code ORDER BY updated_at, release_date NULLS FIRST) AS valid_to,
       lead(updated_at) OVER (PARTITION BY movie_code ORDER BY updated_at, release_date NULLS FIRST) IS NULL AS current
FROM k WHERE rn = 1 OR release_date IS DISTINCT FROM prev
"""

CATALOG_VALIDATION_SQL = f"""
SELECT movie_code, updated_at, list_filter([
  CASE WHEN release_date IS NOT NULL AND {release_date_sql('release_date')} IS NULL THEN 'bad_release_date' END,
  CASE WHEN release_date IS NULL THEN 'no_release_date' END,
  CASE WHEN title IS NULL OR {strip_sql('title')} = '' THEN 'no_title' END,
  CASE WHEN count(*) OVER (PARTITION BY movie_code, title, title_en, release_date, production_year, nation,
                                        genre, grade, runtime_min, updated_at) > 1 THEN 'repeated' END,
  CASE WHEN min(updated_at) OVER (PARTITION BY movie_code) <> max(updated_at) OVER (PARTITION BY movie_code)
       THEN 'revised' END], lambda x: x IS NOT NULL) AS issues
FROM film_catalog
"""

DUPLICATE_CATALOG_TITLES_SQL = f"""
SELECT title, count(DISTINCT movie_code) AS n_films, list_sort(list(DISTINCT movie_code)) AS codes,
       coalesce(list_sort(list(DISTINCT {release_date_sql('release_date')})
                          FILTER (WHERE {release_date_sql('release_date')} IS NOT NULL)), []::DATE[]) AS release_dates
FROM film_catalog WHERE title IS NOT NULL GROUP BY title HAVING count(DISTINCT movie_code) >= 2
"""
