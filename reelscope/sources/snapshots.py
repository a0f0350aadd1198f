"""Stored page fetches: the latest usable snapshot per page, and failed pages.

A fetch is usable when it has HTML and an HTTP status below 400.  Pages are
keyed by ``(kind, key)``; the latest snapshot is the one with the greatest
``fetched_at``, then the greatest ``snapshot_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SNAPSHOT_COLUMNS = ("snapshot_id", "kind", "key", "status", "html", "fetched_at")


def is_usable(status: Column, html: Column) -> Column:
    return F.coalesce((status < 400) & html.isNotNull(), F.lit(False))


def latest_usable(snapshots: DataFrame, kinds: Sequence[str] | None = None) -> DataFrame:
    """One row per ``(kind, key)`` with a usable fetch: its latest usable snapshot.

    A single aggregation keeps, per task and key, only the winning snapshot
    before the shuffle, so repeated fetches of hot pages are dropped on the
    map side and only one page body per key crosses the network.
    """
    s = snapshots
    if kinds is not None:
        s = s.where(F.col("kind").isin(list(kinds)))
    s = s.where(is_usable(F.col("status"), F.col("html")))
    best = s.groupBy("kind", "key").agg(
        F.max_by(F.struct(*SNAPSHOT_COLUMNS), F.struct("fetched_at", "snapshot_id")).alias("w"))
    return best.select(*[F.col(f"w.{c}").alias(c) for c in SNAPSHOT_COLUMNS])


def failed_pages(snapshots: DataFrame) -> DataFrame:
    """Pages whose latest fetch failed: last status and time, attempts, earlier success."""
    usable = is_usable(F.col("status"), F.col("html"))
    per_key = snapshots.select("kind", "key", "status", "fetched_at", "snapshot_id", usable.alias("ok")).groupBy(
        "kind", "key").agg(
        F.max_by(F.struct("status", "fetched_at", "ok"), F.struct("fetched_at", "snapshot_id")).alias("last"),
        F.count(F.lit(1)).alias("attempts"),
        F.max("ok").alias("ever_succeeded"),
    )
    return per_key.where(~F.col("last.ok")).select(
        "kind", "key",
        F.col("last.status").alias("last_status"),
        F.col("last.fetched_at").alias("last_fetched_at"),
        F.col("attempts").cast("bigint"),
        F.col("ever_succeeded"),
    )
