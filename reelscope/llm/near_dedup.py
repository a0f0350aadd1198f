"""Near-duplicate documents by HyperMinHash sketches and exact verification.

Documents are sets of word shingles.  A sketch keeps, for each of many hash
functions, the least hash of the set in compressed form: the number of leading
zeros and the ten bits after them.  Registers are banded; documents that agree
on all registers of a band become candidates, and the number of bands follows
from the similarity asked for, so that a pair at the threshold is missed with
probability below one in a million.

Candidates are compared in two steps.  The share of equal registers, corrected
for the chance that different minima compress alike, rules out pairs far below
the threshold; the others are confirmed on their full sets.

Work stays bounded when very many documents are alike.  Documents with equal
sets count as one.  Candidates of a band bucket are gathered around the
bucket's least member, and a large gathering is dealt out in cells of two
blocks each; every pair still meets in some cell.  A cell returns links enough
to connect what belongs together, never all pairs.

Defined results for odd input: null texts and texts without words have an
empty set and are linked with nothing; a text of fewer words than a shingle is
one shingle; rows repeated with the same id and text are in one group; null
ids come last when a group picks its least id.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.columns import stored, whole_row
from reelscope.llm.hashing import mix, word_shingles
from reelscope.operators.graph import connected_components
from reelscope.session import fresh_dir

BAND_REGISTERS = 5
MISSED = 1e-6
BLOCK_DOCUMENTS = 256
MANTISSA_BITS = 10
_COLUMNS_AT_ONCE = 4096


def band_count(threshold: float, registers: int = BAND_REGISTERS, missed: float = MISSED) -> int:
    """Bands needed so that a pair at the threshold shares one with probability ``1 - missed``."""
    return math.ceil(math.log(missed) / math.log(1 - threshold**registers))


def sketch(shingles: np.ndarray, registers: int) -> np.ndarray:
    """Compressed minima (leading zeros and mantissa in 16 bits) of a non-empty shingle set."""
    seeds = mix(np.arange(1, registers + 1, dtype=np.uint64))
    factor, offset = (seeds >> np.uint64(32)).astype(np.uint32) | np.uint32(1), seeds.astype(np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.empty(registers, dtype=np.uint32)
    for i in range(registers):
        least[i] = (values * factor[i] + offset[i]).min()
    # frexp gives the bit length; shifting the leading one out leaves the mantissa.
    bits = np.frexp(least.astype(np.float64))[1].astype(np.int64)
    mantissa = (least.astype(np.int64) << MANTISSA_BITS >> np.maximum(bits - 1, 0)) & ((1 << MANTISSA_BITS) - 1)
    return ((32 - bits) << MANTISSA_BITS | mantissa).astype(np.uint16)


def estimated_similarity(sketches: np.ndarray) -> np.ndarray:
    """Pairwise Jaccard estimates of sketch rows, corrected for registers that agree by chance."""
    equal = np.zeros((len(sketches), len(sketches)), dtype=np.float32)
    for register in sketches.T:
        equal += register[:, None] == register[None, :]
    chance = 0.7 / (1 << MANTISSA_BITS)
    return (equal / sketches.shape[1] - chance) / (1 - chance)


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all pairs of sets."""
    size = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    row = np.repeat(np.arange(len(sets)), size)
    column = np.unique(np.concatenate(sets), return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(column.max()) + 1, _COLUMNS_AT_ONCE):
        here = (column >= start) & (column < start + _COLUMNS_AT_ONCE)
        present = np.zeros((len(sets), _COLUMNS_AT_ONCE), dtype=np.float32)
        present[row[here], column[here] - start] = 1
        common += present @ present.T
    return common.astype(np.int64)


def linking_pairs(texts: list[str], sketches: np.ndarray, width: int, percent: int) -> list[tuple[int, int]]:
    """Pairs of similar texts that connect all texts which similar pairs connect (a spanning forest)."""
    slack = 6 * math.sqrt(0.25 / sketches.shape[1])
    close = np.triu(estimated_similarity(sketches) >= percent / 100 - slack, 1)
    used = np.flatnonzero(close.any(axis=0) | close.any(axis=1))
    if not len(used):
        return []
    sets = [word_shingles(texts[i], width) for i in used]
    size = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    common = common_shingles(sets)
    similar = np.triu(100 * common >= percent * (size[:, None] + size[None, :] - common), 1)
    root = np.arange(len(used))
    links = []
    for a, b in np.argwhere(similar):
        if root[a] != root[b]:
            links.append((int(used[a]), int(used[b])))
            root[root == root[b]] = root[a]
    return links


def sketch_documents(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, set_key, registers, bands`` per document; the last three null for empty sets."""
    bands = band_count(percent / 100)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, registers, band_keys = [], [], [], []
            for text in batch.column("text").to_pylist():
                shingles = word_shingles(text, width)
                sizes.append(len(shingles))
                if not len(shingles):
                    keys.append(None), registers.append(None), band_keys.append(None)
                    continue
                own = sketch(shingles, bands * BAND_REGISTERS)
                rows = own.reshape(bands, BAND_REGISTERS).astype(np.uint64)
                hashed = np.arange(bands, dtype=np.uint64)
                for column in rows.T:
                    hashed = mix(hashed * np.uint64(65_599) + column)
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                registers.append(own.tobytes())
                band_keys.append(hashed.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
                 pa.array(keys, pa.binary()), pa.array(registers, pa.binary()), pa.array(band_keys, pa.list_(pa.int64()))],
                names=["doc_id", "text_key", "n_shingles", "set_key", "registers", "bands"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        work, f"doc_id {id_type}, text_key bigint, n_shingles bigint, set_key binary, registers binary, bands array<bigint>")


def candidate_cells(sketches: DataFrame) -> DataFrame:
    """``(leader, low, high, set_key)``: which sets to compare with each other, in cells of two blocks at most."""
    sets = sketches.where("set_key is not null").groupBy("set_key").agg(F.any_value("bands").alias("bands"))
    placed = sets.select("set_key", F.explode("bands").alias("band"))
    leaders = placed.groupBy("band").agg(F.min("set_key").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    gathered = placed.join(leaders.drop("n"), "band").select("leader", "set_key").distinct()
    sizes = gathered.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS).alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = gathered.join(sizes, "leader", "left").withColumn("own", F.pmod(F.xxhash64("set_key"), blocks))
    return dealt.select("leader", "set_key", "own", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("other")).select(
        "leader", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "set_key")


def verified_links(cells: DataFrame, width: int, percent: int) -> DataFrame:
    """``(a, b)`` links between set keys, from rows ``(leader, low, high, set_key, registers, text)``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        for _, cell in groupby(rows, key=lambda row: row[:3]):
            members = list({row[3]: row for row in cell}.values())
            if len(members) < 2:
                continue
            registers = np.frombuffer(b"".join(row[4] for row in members), dtype=np.uint16).reshape(len(members), -1)
            links = linking_pairs([row[5] for row in members], registers, width, percent)
            if links:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([members[a][3] for a, _ in links], pa.binary()),
                     pa.array([members[b][3] for _, b in links], pa.binary())], names=["a", "b"])

    cell = ["leader", "low", "high"]
    dealt = cells.select(*cell, "set_key", "registers", "text").repartition(*cell).sortWithinPartitions(*cell)
    return dealt.mapInArrow(work, "a binary, b binary")


def connect_documents(spark: SparkSession, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``(doc_id, text_key, n_shingles, component)`` for every document; ``component`` is null for empty sets."""
    folder = fresh_dir(spark, "near-duplicates")
    sketches = stored(sketch_documents(docs, width, percent), f"{folder}/sketches")
    cells = stored(candidate_cells(sketches), f"{folder}/cells")
    # One document speaks for all with its set; only the texts of candidates are fetched.
    speakers = (sketches.join(cells.select("set_key").distinct(), "set_key", "left_semi").groupBy("set_key")
                .agg(F.min(F.struct("doc_id", "text_key", "registers")).alias("s")).select("set_key", "s.*"))
    texts = (docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_key"), "text")
             .join(speakers, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_key") == F.col("text_key")))
             .select("set_key", "registers", "text"))
    links = stored(verified_links(cells.join(texts, "set_key"), width, percent), f"{folder}/links")
    groups = connected_components(links, "a", "b")
    return sketches.select("doc_id", "text_key", "n_shingles", "set_key").join(
        groups.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component", "set_key").alias("component"))


def group_near_duplicates(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, text_key, n_shingles, component_id)`` for every document.

    ``component_id`` is the least ``doc_id`` that links of at least ``percent``
    per cent similarity reach, directly or through other documents.
    """
    named = connect_documents(spark, docs, width, percent)
    least = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "component", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the least id.

    Among documents that share that id, or have none, the least text key decides.
    """
    named = connect_documents(spark, docs, width, percent)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    least = named.where("component is not null").groupBy("component").agg(F.min(place).alias("least")).select("least.*")
    stay = least.select("doc_id", "text_key").union(named.where("component is null").select("doc_id", "text_key")).toDF(
        "keep_id", "keep_key")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), whole_row(docs).alias("row"))
    kept = rows.join(stay, F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("text_key") == F.col("keep_key")), "left_semi")
    return kept.dropDuplicates(["doc_id", "text_key"]).select("row.*")
