"""The consolidated review table: crawls and stored review pages merged in increments.

Both sources are read as streams with checkpoints in the table's folder, so a run
only reads files that arrived since the last one.  Every micro-batch is reduced to
one row per comment and appended to its source's log.  Once enough batches have
gathered, log and table are merged into a new stored table, which names the
batches that it covers; readers take the newest one and the batches after it.

The latest row per comment is a maximum, so neither the order of the batches
nor a batch that is written twice changes the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators.crawls import latest_per_comment, page_comments
from reelscope.sources.tables import MOVIE_REVIEWS
from reelscope.streaming.common import (
    batch_keyed_writer, committed_attempts, finished_attempt, folder_names, read_batches, read_table_stream, run_to_completion,
)

SOURCES = {"movie_reviews": lambda crawl: crawl, "page_snapshots": page_comments}
MERGE_AFTER = 20


def _log(table_dir: str, source: str) -> str:
    return f"{table_dir}/log/{source}"


def _newest_merge(spark: SparkSession, table_dir: str) -> tuple[str | None, list[int]]:
    """The newest stored table, and the last batch of each source that it covers."""
    found = [([int(n) for n in name.removeprefix("covers=").split("_")], finished_attempt(spark, f"{table_dir}/merged/{name}"))
             for name in folder_names(spark, f"{table_dir}/merged")]
    covers, path = max((f for f in found if f[1]), key=lambda f: sum(f[0]), default=([-1] * len(SOURCES), None))
    return path, covers


def stored_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every row that the current one of its comment is chosen from."""
    path, covers = _newest_merge(spark, table_dir)
    rows = spark.read.schema(MOVIE_REVIEWS).parquet(path) if path else spark.createDataFrame([], MOVIE_REVIEWS)
    for source, last in zip(SOURCES, covers):
        rows = rows.unionByName(read_batches(spark, _log(table_dir, source), MOVIE_REVIEWS, after=last).drop("batch_id"))
    return rows


def read_review_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """One current row per comment."""
    return latest_per_comment(stored_rows(spark, table_dir))


def update_review_table(spark: SparkSession, tables_dir: str, table_dir: str, merge_after: int = MERGE_AFTER,
                        max_files_per_trigger: int | None = None) -> None:
    """Add everything that arrived in ``tables_dir`` since the last call to the table at ``table_dir``."""
    for source, comments in SOURCES.items():
        rows = comments(read_table_stream(spark, tables_dir, source, max_files_per_trigger))
        run_to_completion(rows.writeStream.option("checkpointLocation", f"{table_dir}/checkpoints/{source}")
                          .foreachBatch(batch_keyed_writer(_log(table_dir, source), lambda batch, _: latest_per_comment(batch))))
    _, covers = _newest_merge(spark, table_dir)
    batches = [committed_attempts(spark, _log(table_dir, source), after=last) for source, last in zip(SOURCES, covers)]
    if sum(map(len, batches)) >= merge_after:
        newest = [max([last, *new]) for last, new in zip(covers, batches)]
        read_review_table(spark, table_dir).write.parquet(f"{table_dir}/merged/covers={'_'.join(map(str, newest))}/attempt={uuid.uuid4().hex}")
