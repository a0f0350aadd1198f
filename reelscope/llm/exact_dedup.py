"""Exact deduplication over an extendible-hash index.

Texts are equal when their bytes agree after lower-casing A-Z.  The index has
one entry per different text: a 64-bit hash key, the digest, the document that
stays and the size of its group.  Entries come from grouping on the key *and*
the text itself, so texts that collide on a key are compared byte by byte and
stay separate entries of its chain.  Grouping combines on the map side: a
text that a third of all rows share reaches the shuffle once per map task.

The index lives in buckets named by the leading bits of the key.  A bucket
that holds more than ``capacity`` entries splits on its next bit, which
doubles the directory where needed and leaves other buckets alone.  Each
bucket is a folder of Parquet files, so a later batch only reads the key
ranges that its own texts fall into.

Defined results for odd input: null text equals empty text; of equal texts the
row with the greatest ``doc_id`` stays (null ids lowest); rows repeated with
the same id and text count each, and one of them stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.columns import lower_a_to_z, sha256_hex, stored, whole_row
from reelscope.session import fresh_dir

BUCKET_CAPACITY = 1_000_000
KEY_BITS = 64


def _normalised(docs: DataFrame) -> DataFrame:
    norm = lower_a_to_z(F.coalesce(F.col("text"), F.lit("")))
    return docs.select("doc_id", norm.alias("norm")).withColumn("key", F.xxhash64("norm"))


def text_entries(docs: DataFrame) -> DataFrame:
    """One entry per different text: ``key, text_sha256, keep_id, group_size``."""
    return (_normalised(docs).groupBy("key", "norm")
            .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
            .select("key", sha256_hex(F.col("norm")).alias("text_sha256"), "keep_id", "group_size"))


def key_prefix(key: Column, bits: int) -> Column:
    """The leading ``bits`` of a key as text of 0 and 1."""
    return F.substring(F.lpad(F.conv(F.hex(key), 16, 2), KEY_BITS, "0"), 1, bits)


def bucket_directory(entries: DataFrame, capacity: int = BUCKET_CAPACITY) -> list[str]:
    """Bucket names (bit prefixes of the key) such that none holds more than ``capacity`` entries.

    Each pass doubles the directory for the buckets that are still overfull.
    The result has about ``entries / capacity`` names.
    """
    done: list[str] = []
    split = [""]
    while split:
        depth = len(split[0])
        sizes = entries.groupBy(key_prefix(F.col("key"), depth).alias("bucket")).count()
        overfull = {r[0] for r in sizes.where(F.col("count") > capacity).collect()} if depth < KEY_BITS else set()
        done += [b for b in split if b not in overfull]
        split = [b + bit for b in split if b in overfull for bit in "01"]
    return sorted(done)


def write_index(entries: DataFrame, path: str, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """Store entries as one folder per bucket below ``path`` (which must be new) and read them back.

    Owner tasks take ranges of keys, so a bucket is written by few tasks and a
    large one by several.
    """
    buckets = bucket_directory(entries, capacity)
    depth = max(map(len, buckets))
    cells = [(b + (f"{i:0{depth - len(b)}b}" if len(b) < depth else ""), f"b{b}")
             for b in buckets for i in range(1 << (depth - len(b)))]
    directory = entries.sparkSession.createDataFrame(cells, "cell string, bucket string")
    placed = entries.withColumn("cell", key_prefix(F.col("key"), depth)).join(directory, "cell").drop("cell")
    return stored(placed.repartitionByRange("key").sortWithinPartitions("bucket", "key"), path, "bucket")


def group_documents(docs: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per document: which document of its group stays, and whether it is this one."""
    ids = (_normalised(docs).select("doc_id", "key", sha256_hex(F.col("norm")).alias("text_sha256"))
           .groupBy("doc_id", "key", "text_sha256").agg(F.count(F.lit(1)).cast("int").alias("copies")))
    joined = ids.join(entries, ["key", "text_sha256"])
    return joined.select("doc_id", "keep_id", "group_size", "text_sha256",
                         F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256")


def index_documents(spark: SparkSession, docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """Build the index of ``docs`` in the shared folder and return its stored entries."""
    folder = fresh_dir(spark, "text-index")
    entries = stored(text_entries(docs), f"{folder}/entries")
    return write_index(entries, f"{folder}/buckets", capacity).drop("bucket")


def find_exact_duplicates(spark: SparkSession, docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """One row per document: the document of its group that stays, the group's size and the digest."""
    return group_documents(docs, index_documents(spark, docs, capacity))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    stay = index_documents(spark, docs, capacity).select("keep_id", F.col("text_sha256").alias("keep_sha"))
    norm = lower_a_to_z(F.coalesce(F.col("text"), F.lit("")))
    rows = docs.select("doc_id", sha256_hex(norm).alias("sha"), whole_row(docs).alias("row"))
    kept = rows.join(stay, F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("sha") == F.col("keep_sha")), "left_semi")
    return kept.dropDuplicates(["doc_id", "sha"]).select("row.*")
