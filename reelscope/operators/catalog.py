"""Catalog maintenance: current listing per film, release-date history, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.parsing import parse_release_date
from reelscope.functions.text import is_blank

CATALOG_COLUMNS = ("movie_code", "title", "title_en", "release_date", "production_year",
                   "nation", "genre", "grade", "runtime_min", "updated_at")


def current_listings(listings: DataFrame) -> DataFrame:
    """One row per ``movie_code``: the latest listing.

    Ties on ``updated_at`` go to the greatest ``release_date`` text (null
    lowest); the other columns only order otherwise-equal rows so that the
    pick is deterministic.  Verbatim repeats collapse.
    """
    rest = [c for c in CATALOG_COLUMNS if c not in ("movie_code", "updated_at", "release_date")]
    order = F.struct(
        F.col("updated_at"), F.col("release_date").isNotNull(), F.col("release_date"),
        *[x for c in rest for x in (F.col(c).isNotNull(), F.col(c))],
    )
    best = listings.groupBy("movie_code").agg(
        F.max(F.struct(order.alias("o"), F.struct(*CATALOG_COLUMNS).alias("r"))).alias("w"))
    return best.select("w.r.*")


def upsert_current(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of listings into a current table by ``movie_code``.

    The rule is a maximum per key, so applying a batch twice, or batches in
    any order, gives the same table.
    """
    rows = batch.select(*CATALOG_COLUMNS)
    if current is not None:
        rows = current.select(*CATALOG_COLUMNS).unionByName(rows)
    return current_listings(rows)


def release_date_history(listings: DataFrame) -> DataFrame:
    """Validity intervals of each film's release-date text across revisions."""
    versions = listings.select("movie_code", "updated_at", "release_date").distinct()
    w = Window.partitionBy("movie_code").orderBy("updated_at", F.col("release_date").asc_nulls_first())
    prev = F.lag("release_date").over(w)
    first = F.row_number().over(w) == 1
    kept = versions.withColumn("keep", first | ~F.col("release_date").eqNullSafe(prev)).where("keep")
    w2 = Window.partitionBy("movie_code").orderBy("updated_at", F.col("release_date").asc_nulls_first())
    return kept.select(
        "movie_code", "release_date",
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w2).alias("valid_to"),
    ).withColumn("current", F.col("valid_to").isNull())


def listing_issues(listings: DataFrame) -> DataFrame:
    """Every listing with the sorted list of its problems."""
    same_row = Window.partitionBy(*CATALOG_COLUMNS)
    same_code = Window.partitionBy("movie_code")
    parsed = parse_release_date(F.col("release_date"))
    checks = [
        ("bad_release_date", F.col("release_date").isNotNull() & parsed.isNull()),
        ("no_release_date", F.col("release_date").isNull()),
        ("no_title", is_blank(F.col("title"))),
        ("repeated", F.count(F.lit(1)).over(same_row) > 1),
        ("revised", F.min("updated_at").over(same_code) != F.max("updated_at").over(same_code)),
    ]
    issues = F.filter(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]), lambda x: x.isNotNull())
    return listings.withColumn("issues", issues)


def shared_titles(listings: DataFrame) -> DataFrame:
    """Titles held by several distinct films, with their codes and parsed dates."""
    return (
        listings.where(F.col("title").isNotNull())
        .groupBy("title").agg(
            F.count_distinct("movie_code").alias("n_films"),
            F.array_sort(F.collect_set("movie_code")).alias("codes"),
            F.array_sort(F.collect_set(parse_release_date(F.col("release_date")))).alias("release_dates"),
        )
        .where(F.col("n_films") >= 2)
        .select("title", F.col("n_films").cast("bigint"), "codes", "release_dates")
    )
