"""Removal of lines that earlier documents already hold, over levelled runs of line hashes.

Lines are compared by key: ASCII white space stripped at both ends, A-Z
lower-cased.  A key stands for its line by a 128-bit hash.  Documents arrive in
batches of ascending ``doc_id``.  A batch is merge-anti-joined with the stored
runs, which leaves the keys that no earlier document holds; these become a run
of their own, sorted by hash.  After ``FAN_IN`` runs of one level have gathered,
they are compacted into one of the next, so a batch meets few runs however
many came before it.

A line stays where its key is new *and* the document is the first of its batch
to hold it.  That is decided by a join on key and document together, so a line
that a third of all documents share is spread over all tasks.

Defined results for odd input: null text is one empty line; documents without an
id come after all others; rows that share an id count as one document, so they
never take lines from each other; columns besides ``doc_id`` and ``text`` are
not read; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.columns import lower_a_to_z, stored
from reelscope.session import fresh_dir

MIN_KEY_CHARS = 10
BATCHES = 4
FAN_IN = 3
HASH = ["high", "low"]
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    return lower_a_to_z(F.btrim(line, F.lit(_WHITE_SPACE)))


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, text_key, line, high, low`` for every line whose key is long enough."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(text_lines(F.col("text"))).alias("line", "content"))
    keyed = lines.withColumn("key", line_key(F.col("content"))).where(F.char_length("key") >= min_chars)
    return keyed.select("doc_id", "text_key", "line", F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"))


class LineRuns:
    """Sorted runs of line hashes in the shared folder, by level."""

    def __init__(self, spark: SparkSession, fan_in: int = FAN_IN):
        self.folder = fresh_dir(spark, "line-runs")
        self.fan_in = fan_in
        self.levels: list[list[DataFrame]] = []
        self.written = 0

    def _store(self, run: DataFrame) -> DataFrame:
        self.written += 1
        return stored(run.sortWithinPartitions(*HASH), f"{self.folder}/run-{self.written}")

    def add(self, lines: DataFrame) -> DataFrame:
        """Add the new hashes of a batch as a run; returns them with the ``first_id`` that holds each."""
        fresh = lines.groupBy(*HASH).agg(F.min("doc_id").alias("first_id"))
        for run in (run for level in self.levels for run in level):
            fresh = fresh.join(run.select(*HASH).hint("merge"), HASH, "left_anti")
        fresh = self._store(fresh)
        level, run = 0, fresh.select(*HASH)
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fan_in:
                return fresh
            run = self._store(reduce(DataFrame.union, self.levels[level]).repartition(*HASH))
            self.levels[level] = []
            level += 1


def batch_of(docs: DataFrame, batches: int) -> Column:
    """Batch number of a ``doc_id``: equal shares of the documents, in ascending order."""
    shares = [i / batches for i in range(1, batches)]
    bounds = docs.agg(F.percentile_approx("doc_id", shares)).first()[0] if shares else None
    number = reduce(Column.__add__, [(F.col("doc_id") > b).cast("int") for b in bounds or []], F.lit(0))
    return F.coalesce(number, F.lit(batches - 1))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, min_chars: int = MIN_KEY_CHARS, batches: int = BATCHES,
                        fan_in: int = FAN_IN) -> DataFrame:
    """``doc_id, kept, n_lines, n_dropped`` per document; ``kept`` is the text without lines of earlier documents."""
    folder = fresh_dir(spark, "lines")
    docs = docs.select("doc_id", "text")
    lines = stored(line_hashes(docs, min_chars).withColumn("batch", batch_of(docs, batches)), f"{folder}/hashes", "batch")
    runs = LineRuns(spark, fan_in)
    repeats = []
    for number in range(batches):
        batch = lines.where(F.col("batch") == number)
        fresh = runs.add(batch).withColumnsRenamed({h: f"_{h}" for h in HASH})
        own = (F.col("high") == F.col("_high")) & (F.col("low") == F.col("_low")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
        repeats.append(batch.join(fresh, own, "left_anti").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "line"))
    dropped = reduce(DataFrame.union, repeats).groupBy("_id", "_key").agg(F.collect_set("line").alias("dropped"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    found = docs.join(dropped, same, "left").select("doc_id", "text", "dropped", text_lines(F.col("text")).alias("lines"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept = F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")
    return found.select(
        "doc_id", F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept).alias("kept"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"))
