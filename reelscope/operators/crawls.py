"""Review-crawl maintenance: one current row per comment, edits, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.parsing import NO_TEXT, NO_TITLE, parse_rating, parse_review_time
from reelscope.functions.text import default_if_absent, is_blank
from reelscope.operators import extract
from reelscope.sources.snapshots import is_usable

REVIEW_COLUMNS = ("comment_id", "link", "movie_title", "review_contents",
                  "review_rating", "review_timestamp", "crawled_at")


def latest_per_comment(reviews: DataFrame) -> DataFrame:
    """One row per ``comment_id``: the latest crawl wins.

    Ties on ``crawled_at`` go to the greatest ``review_contents`` in
    code-point order (null lowest); the remaining columns only break ties
    between otherwise equal rows, so the result never depends on input
    order, batch split or repeated batches.  Partial aggregation collapses
    repeats on the map side before the shuffle.  The compared struct holds
    every column once, so each text is shuffled once.
    """
    order = F.struct(
        F.col("crawled_at"),
        F.col("review_contents").isNotNull().alias("has_contents"), F.col("review_contents"),
        F.col("review_rating").isNotNull().alias("has_rating"), F.col("review_rating"),
        F.col("review_timestamp").isNotNull().alias("has_timestamp"), F.col("review_timestamp"),
        F.col("link"), F.col("movie_title"),
    )
    best = reviews.groupBy("comment_id").agg(F.max(order).alias("latest"))
    return best.select("comment_id", "latest.*").select(*REVIEW_COLUMNS)


def page_comments(snapshots: DataFrame) -> DataFrame:
    """The comments of all usable review pages as crawl rows.

    The fetch time is the crawl time, and the page's heading the film title.
    Items that are no comments (no field, or an id other than ``c<number>``) are left out.
    """
    pages = snapshots.where((F.col("kind") == "reviews") & is_usable(F.col("status"), F.col("html")))
    titled = pages.withColumn("movie_title", default_if_absent(extract.page_title(extract.without_noise(F.col("html"))), NO_TITLE))
    items = extract.review_items(titled, carry=("movie_title",))
    number = F.regexp_extract("item_id", r"^c([0-9]+)$", 1)
    kept = items.withColumn("comment_id", F.when(number != "", number.try_cast("bigint"))).where(
        F.col("comment_id").isNotNull() & F.coalesce("review_contents", "review_rating", "review_timestamp").isNotNull())
    return kept.withColumn("crawled_at", F.col("fetched_at")).select(*REVIEW_COLUMNS)


def upsert_comments(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a crawl batch into a current review table by ``comment_id``.

    The rule is a maximum per comment, so applying a batch twice, or
    batches in any order, gives the same table.
    """
    rows = batch.select(*REVIEW_COLUMNS)
    if current is not None:
        rows = current.select(*REVIEW_COLUMNS).unionByName(rows)
    return latest_per_comment(rows)


def is_missing_text(contents) -> F.Column:
    return is_blank(contents) | (contents == NO_TEXT)


def quarantine_reasons(reviews: DataFrame) -> DataFrame:
    """Per crawled row: the sorted list of quality problems and a ``clean`` flag."""
    t = parse_review_time(F.col("review_timestamp"), F.col("crawled_at"))
    r = parse_rating(F.col("review_rating"))
    checks = [
        ("bad_rating", r.isNull() | (r < 0) | (r > 10)),
        ("bad_time", t.isNull()),
        ("future_time", t.isNotNull() & (t > F.col("crawled_at"))),
        ("no_text", is_missing_text(F.col("review_contents"))),
        ("no_title", F.coalesce(F.col("movie_title") == NO_TITLE, F.lit(False))),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]), lambda x: x.isNotNull())
    return reviews.withColumn("reasons", reasons).withColumn("clean", F.size("reasons") == 0)


def _micros(ts) -> F.Column:
    """Microseconds since 1970-01-01 of a ``TIMESTAMP_NTZ`` (no time zone involved)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def text_versions(reviews: DataFrame) -> DataFrame:
    """Comments whose text differs between crawls: first and last text and version count.

    ``first_text`` is the text of the earliest crawl and ``last_text`` that of
    the latest; ties on the crawl time go to the greatest text (null lowest).
    """
    c = F.col("review_contents")
    t = _micros(F.col("crawled_at"))
    agg = reviews.groupBy("comment_id").agg(
        F.max_by(c, F.struct(-t, c.isNotNull(), c)).alias("first_text"),
        F.max_by(c, F.struct(t, c.isNotNull(), c)).alias("last_text"),
        F.count_distinct(c).alias("n_versions"),
    )
    return agg.where(F.col("n_versions") >= 2).select(
        "comment_id", "first_text", "last_text", F.col("n_versions").cast("bigint"))
