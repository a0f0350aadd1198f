"""Release-anchored rating and sentiment means per film.

For each film the means are taken over all its reviews, over reviews before
its release (``time < release midnight``) and over reviews up to a horizon
after release (``time <= release + h days``, with no lower bound, so the
horizon means are cumulative and include pre-release reviews).

A title may be listed several times in the catalog.  Reviews are then paired
with every listing that has a release date; a bounded mean pools all
(review, listing) pairs that meet each listing's own window, and every
listing of the title receives the same values.

Plan shape: reviews are scanned once and reduced, with map-side partial
aggregation, to at most two rows per (title, calendar day): one for reviews
posted exactly at midnight and one for the rest.  Because release dates are
midnights, every window condition can be decided on that day grain, so all
later joins run on (titles x days) rows instead of review rows.  A hot title
therefore never concentrates review rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_HORIZONS = (7, 14)
_HORIZON_NAMES = {7: "one_week", 14: "two_week", 21: "three_week", 28: "four_week"}

# The listing columns the release features carry, in output order.
CATALOG_COLUMNS = (
    "movie_code", "title", "title_en", "release_date", "production_year",
    "nation", "genre", "grade", "runtime_min", "updated_at",
)


def horizon_name(days: int) -> str:
    return _HORIZON_NAMES.get(days, f"{days}_day")


def metric_name(measure: str, window: str) -> str:
    """Output column of a measure over a window: ``total``, ``before`` or a horizon."""
    if window == "total":
        return f"{measure}_total"
    if window == "before":
        return f"{measure}_before_release"
    return f"{measure}_{window}_after_release"


def daily_review_sums(reviews: DataFrame) -> DataFrame:
    """Reduce ``(title, review_time, rating, score)`` rows to day grain.

    Output: ``title, day, at_midnight, n, n_rated, rating_sum, score_sum``;
    reviews without a time form the ``day = NULL`` group (they still count
    in the totals).  Null titles are dropped.
    """
    day = F.to_date("review_time")
    return (
        reviews.where(F.col("title").isNotNull())
        .select(
            "title",
            day.alias("day"),
            (F.col("review_time") == day.cast("timestamp_ntz")).alias("at_midnight"),
            "rating",
            "score",
        )
        .groupBy("title", "day", "at_midnight")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("rating").alias("n_rated"),
            F.sum("rating").alias("rating_sum"),
            F.sum(F.col("score").cast("bigint")).alias("score_sum"),
        )
    )


def listing_dates(catalog: DataFrame) -> DataFrame:
    """``title, release_day, n_listings``: parsed release dates with multiplicity."""
    return (
        catalog.where(F.col("title").isNotNull() & F.col("release_date").isNotNull())
        .groupBy("title", F.col("release_date").alias("release_day"))
        .agg(F.count(F.lit(1)).alias("n_listings"))
    )


def before_release(day: Column, release_day: Column) -> Column:
    """A review on ``day`` lies strictly before the release midnight."""
    return day < release_day


def within_horizon(day: Column, at_midnight: Column, release_day: Column, days) -> Column:
    """A review on ``day`` lies at or before ``release midnight + days``."""
    edge = F.date_add(release_day, days)
    return (day < edge) | ((day == edge) & at_midnight)


def _mean(total: Column, count: Column) -> Column:
    return F.when(count > 0, total / count).cast("double")


def title_release_metrics(reviews: DataFrame, catalog: DataFrame,
                          horizons: Sequence[int] = DEFAULT_HORIZONS) -> DataFrame:
    """One row per reviewed title: overall, pre-release and horizon means."""
    return metrics_from_daily(daily_review_sums(reviews), catalog, horizons)


def dated_listings(catalog: DataFrame) -> DataFrame:
    """``title, dates``: each title's distinct release dates with their listing counts."""
    return listing_dates(catalog).groupBy("title").agg(
        F.collect_list(F.struct("release_day", "n_listings")).alias("dates"))


def _pairs(cond) -> Column:
    """Number of a day row's listings whose window the row meets (``cond`` on one date entry)."""
    return F.aggregate(F.coalesce(F.col("dates"), F.array()), F.lit(0).cast("bigint"),
                       lambda acc, d: acc + F.when(cond(d), d["n_listings"]).otherwise(0))


def metrics_from_daily(daily: DataFrame, catalog: DataFrame,
                       horizons: Sequence[int] = DEFAULT_HORIZONS) -> DataFrame:
    """Release metrics per title from day-grain sums (see :func:`daily_review_sums`).

    Each day row is joined once to its title's few release dates and told
    how many (review, listing) pairs it forms per window; one aggregation
    then yields the totals and all windowed sums, so the review input is
    read once.
    """
    day, mid = F.col("day"), F.col("at_midnight")
    windows = [("before", lambda d: before_release(day, d["release_day"]))]
    windows += [(horizon_name(h), (lambda h: lambda d: within_horizon(day, mid, d["release_day"], h))(h))
                for h in horizons]
    j = daily.join(dated_listings(catalog), "title", "left")
    j = j.select("title", "n", "n_rated", "rating_sum", "score_sum",
                 *[_pairs(cond).alias(f"m_{name}") for name, cond in windows])
    aggs = [F.sum("n").alias("total_n"), F.sum("n_rated").alias("total_n_rated"),
            F.sum("rating_sum").alias("total_rating_sum"), F.sum("score_sum").alias("total_score_sum")]
    for name, _ in windows:
        m = F.col(f"m_{name}")
        aggs += [F.sum(m * F.col("n")).alias(f"{name}_n"), F.sum(m * F.col("n_rated")).alias(f"{name}_n_rated"),
                 F.sum(m * F.col("rating_sum")).alias(f"{name}_rating_sum"),
                 F.sum(m * F.col("score_sum")).alias(f"{name}_score_sum")]
    sums = j.groupBy("title").agg(*aggs)
    names = ["total"] + [name for name, _ in windows]
    score_cols = [_mean(F.col(f"{n}_score_sum"), F.col(f"{n}_n")).alias(metric_name("positive_ratio", n))
                  for n in names]
    rating_cols = [_mean(F.col(f"{n}_rating_sum"), F.col(f"{n}_n_rated")).alias(metric_name("rating", n))
                   for n in names]
    return sums.select("title", *score_cols, *rating_cols)


def release_features(reviews: DataFrame, catalog: DataFrame,
                     horizons: Sequence[int] = DEFAULT_HORIZONS) -> DataFrame:
    """Catalog listings with their release metrics, plus reviewed titles not listed.

    ``reviews``: ``title, review_time, rating, score`` (parsed).
    ``catalog``: listing rows with ``title`` and ``release_date`` as DATE.
    Every listing keeps its own row (repeats included).  A reviewed title
    absent from the catalog gets one row with null catalog columns.
    """
    return features_from_metrics(title_release_metrics(reviews, catalog, horizons), catalog)


def features_from_metrics(metrics: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach per-title metrics to every listing; add unlisted reviewed titles."""
    metric_cols = [c for c in metrics.columns if c != "title"]
    c = catalog.alias("c")
    m = metrics.alias("m")
    out = c.join(m, F.col("c.title") == F.col("m.title"), "full")
    cols = [
        F.coalesce(F.col("c.title"), F.col("m.title")).alias("title") if name == "title" else F.col(f"c.{name}")
        for name in CATALOG_COLUMNS
    ]
    return out.select(*cols, *[F.col(f"m.{name}") for name in metric_cols])


def features_by_date(reviews: DataFrame, catalog: DataFrame, horizons: Sequence[int] = DEFAULT_HORIZONS) -> DataFrame:
    """Release metrics per title and release date, each date with its own windows.

    Listings without a parsed date, and reviewed titles that are not listed, have a
    null date and only totals.  Repeated listings count once.
    """
    dates = catalog.where(F.col("title").isNotNull()).select("title", F.col("release_date").alias("release_day")).distinct()
    daily = dates.join(daily_review_sums(reviews), "title", "full")
    day, mid, rel = F.col("day"), F.col("at_midnight"), F.col("release_day")
    windows = {"total": F.lit(True), "before": before_release(day, rel)}
    windows |= {horizon_name(h): within_horizon(day, mid, rel, h) for h in horizons}

    def mean(total: str, count: str, inside: Column) -> Column:
        return _mean(F.sum(F.when(inside, F.col(total))), F.sum(F.when(inside, F.col(count))))

    measures = (("positive_ratio", "score_sum", "n"), ("rating", "rating_sum", "n_rated"))
    return daily.groupBy("title", "release_day").agg(*[
        mean(total, count, inside).alias(metric_name(measure, name)) for measure, total, count in measures for name, inside in windows.items()
    ]).withColumnRenamed("release_day", "release_date")


def horizon_means(reviews: DataFrame, catalog: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Per dated catalog title and horizon: means and average qualifying count.

    ``n_reviews`` is the number of qualifying (review, listing) pairs divided
    by the title's number of dated listings, i.e. the qualifying reviews per
    listing.
    """
    dates = listing_dates(catalog)
    per_title = dates.groupBy("title").agg(F.sum("n_listings").alias("dated_listings"))
    grid = per_title.select("title", "dated_listings",
                            F.explode(F.array(*[F.lit(int(h)) for h in horizons])).alias("horizon_days"))
    daily = daily_review_sums(reviews).where(F.col("day").isNotNull())
    paired = daily.join(dates, "title").select(
        "*", F.explode(F.array(*[F.lit(int(h)) for h in horizons])).alias("horizon_days"))
    cond = within_horizon(F.col("day"), F.col("at_midnight"), F.col("release_day"), F.col("horizon_days"))
    sums = paired.where(cond).groupBy("title", "horizon_days").agg(
        F.sum(F.col("n_listings") * F.col("n")).alias("pairs"),
        F.sum(F.col("n_listings") * F.col("n_rated")).alias("rated_pairs"),
        F.sum(F.col("n_listings") * F.col("rating_sum")).alias("rating_sum"),
        F.sum(F.col("n_listings") * F.col("score_sum")).alias("score_sum"),
    )
    out = grid.join(sums, ["title", "horizon_days"], "left")
    return out.select(
        "title",
        F.col("horizon_days").cast("int").alias("horizon_days"),
        _mean(F.col("rating_sum"), F.col("rated_pairs")).alias("rating_mean"),
        _mean(F.col("score_sum"), F.col("pairs")).alias("score_mean"),
        (F.coalesce(F.col("pairs"), F.lit(0)) / F.col("dated_listings")).cast("double").alias("n_reviews"),
    )


def window_review_counts(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per title of the release features: reviews overall, rated, and per window.

    A review counts in a window when it meets that window for at least one
    of the title's dated listings, which is the window of the latest date.
    """
    daily = daily_review_sums(reviews)
    latest = listing_dates(catalog).groupBy("title").agg(F.max("release_day").alias("release_day"))
    j = daily.join(latest, "title", "left")
    day, mid, rel = F.col("day"), F.col("at_midnight"), F.col("release_day")
    dated = day.isNotNull() & rel.isNotNull()

    def count_if(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(dated & cond, F.col("n"))), F.lit(0)).cast("bigint")

    counts = j.groupBy("title").agg(
        F.sum("n").cast("bigint").alias("n_total"),
        count_if(before_release(day, rel)).alias("n_before"),
        count_if(within_horizon(day, mid, rel, 7)).alias("n_one_week"),
        count_if(within_horizon(day, mid, rel, 14)).alias("n_two_week"),
        F.sum("n_rated").cast("bigint").alias("n_rated"),
    )
    titles = catalog.select("title").distinct()
    out = titles.join(counts, titles["title"].eqNullSafe(counts["title"]), "full")
    zero = F.lit(0).cast("bigint")
    return out.select(
        F.coalesce(titles["title"], counts["title"]).alias("title"),
        *[F.coalesce(counts[c], zero).alias(c) for c in ("n_total", "n_before", "n_one_week", "n_two_week", "n_rated")],
    )
