"""Mixing sources to target weights by proportionate-fair (Pfair) scheduling.

Each source's documents form blocks.  With target weight ``w``, block ``j``
(from 0) is released at slot ``floor(j / w)`` and due by slot
``ceil((j + 1) / w)``; each slot goes to the released block with the earliest
deadline.  As the weights add up to one, every deadline is met, so after any
number of slots a source has had its target share to within less than one
block.

The schedule is computed in periods, each in a task of its own.  A period
starts ahead of its first slot, with every source's blocks so far taken from
the cumulative targets, and leaves out the slots before its own.  Once the
rarest source has had its turn, the earliest-deadline rule serves the same
blocks whatever it started from, so all periods belong to one schedule and no
rounding adds up.  Weights are kept as exact fractions.  A period is at least as
long as the rarest source takes for one block.  The work grows with the number
of slots up to the last document's.

A source that runs out leaves its later slots empty, and the others keep their
proportions to each other.  No document is dropped or repeated.

Defined results for odd input: a null source is a source of its own; repeated
rows are documents of their own; sources without a target weight are refused;
an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelscope.llm.columns import named, stored, whole_row
from reelscope.session import fresh_dir

PERIOD = 10_000
BLOCK_DOCUMENTS = 16
ROWS_PER_SPLIT = 20_000
_ROWS_AT_ONCE = 50_000


def exact_shares(weights: list[float]) -> list[int]:
    """Whole numbers in exactly the proportions of the weights."""
    if any(w <= 0 for w in weights):
        raise ValueError("target weights must be positive")
    exact = [Fraction(w) for w in weights]
    unit = math.lcm(*(x.denominator for x in exact))
    return [int(x * unit) for x in exact]


def turn_length(shares: list[int]) -> int:
    """Slots within which every source is due at least once."""
    return -(-sum(shares) // min(shares))


def pfair_slots(shares: list[int], start: int, end: int) -> Iterator[tuple[int, int, int]]:
    """``(slot, source, block)`` for the slots from ``start`` to before ``end``; sources are places in ``shares``."""
    total = sum(shares)
    first = max(0, start - turn_length(shares))
    releases: dict[int, list[tuple[int, int, int]]] = {}

    def release(source: int, block: int, earliest: int) -> None:
        slot = max(earliest, block * total // shares[source])
        deadline = -(-(block + 1) * total // shares[source])
        releases.setdefault(slot, []).append((deadline, source, block))

    reached = 0
    for source, share in enumerate(shares):
        served = (reached + share) * first // total - reached * first // total
        reached += share
        release(source, served, first)
    ready: list[tuple[int, int, int]] = []
    for slot in range(first, end):
        for block in releases.pop(slot, []):
            heapq.heappush(ready, block)
        _, source, number = heapq.heappop(ready)
        release(source, number + 1, slot + 1)
        if slot >= start:
            yield slot, source, number


def schedule_blocks(spark: SparkSession, weights: dict[str | None, float], blocks: dict[str | None, int],
                    period: int = PERIOD) -> DataFrame:
    """``(of, turn, slot)``: the slot of each of the ``blocks[source]`` blocks of every source."""
    names = list(weights)
    shares = exact_shares(list(weights.values()))
    counts = [blocks.get(s, 0) for s in names]
    end = max((-(-n * sum(shares) // share) for n, share in zip(counts, shares)), default=0)
    length = max(period, turn_length(shares)) if shares else period

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start in (n * length for batch in batches for n in batch.column(0).to_pylist()):
            served = (x for x in pfair_slots(shares, start, min(start + length, end)) if x[2] < counts[x[1]])
            for rows in batched(served, _ROWS_AT_ONCE):
                slots, sources, turns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([names[i] for i in sources], pa.string()), pa.array(turns, pa.int64()),
                     pa.array(slots, pa.int64())], names=["of", "turn", "slot"])

    return spark.range(-(-end // length)).mapInArrow(work, "of string, turn bigint, slot bigint")


def number_rows(docs: DataFrame, rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """``(row, source, number)``: each document as a struct, numbered 0, 1, 2... within its source.

    The order is random but the same in every run.  Rows are numbered inside
    hash splits of bounded size, and each split starts where the ones before it
    end, so a source of any size spreads over many tasks.
    """
    splits = max(1, -(-docs.count() // rows_per_split))
    order = F.xxhash64(*[named(c) for c, kind in docs.dtypes if "map<" not in kind])
    keyed = docs.select(whole_row(docs).alias("row"), "source", order.alias("order")).withColumn(
        "split", F.pmod("order", F.lit(splits)))
    sizes = keyed.groupBy("source", "split").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("source").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col("source").alias("of"), F.col("split").alias("part"),
                          F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("source", "split").orderBy("order")
    numbered = keyed.withColumn("place", F.row_number().over(inside) - 1)
    return numbered.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("split") == F.col("part"))).select(
        "row", "source", (F.col("place") + F.col("start")).alias("number"))


def tempered_weights(docs: DataFrame, power: float = 0.7) -> dict[str | None, float]:
    """Target weights that lift small sources: document counts to a power below one."""
    return {r[0]: float(r[1]) ** power for r in docs.groupBy("source").count().collect()}


def place_documents(docs: DataFrame, weights: dict[str | None, float],
                    block_documents: int = BLOCK_DOCUMENTS, period: int = PERIOD) -> DataFrame:
    """``(row, block, slot)``: each document as a struct, its block within its source, and the block's slot."""
    spark = docs.sparkSession
    blocks = {r[0]: -(-r[1] // block_documents) for r in docs.groupBy("source").count().collect()}
    if blocks.keys() - weights.keys():
        raise ValueError("a source has no target weight")
    # Stored, so that the join is planned by the schedule's true size.
    places = stored(schedule_blocks(spark, weights, blocks, period), f"{fresh_dir(spark, 'mix')}/slots")
    numbered = number_rows(docs).withColumn("block", F.floor(F.col("number") / block_documents))
    return numbered.join(places, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("turn"))).select(
        "row", "block", "slot")


def schedule_documents(docs: DataFrame, weights: dict[str | None, float], block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """``docs`` with ``block`` and ``slot`` (in place of columns of that name); sorting by ``slot`` gives the mix."""
    own = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("block", "slot")]
    return place_documents(docs, weights, block_documents).select(*own, "block", "slot")


def mix_sources(docs: DataFrame, weights: dict[str | None, float], block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """``docs`` in mixed order, with their own columns only."""
    return place_documents(docs, weights, block_documents).orderBy("slot", "row.doc_id").select("row.*")
