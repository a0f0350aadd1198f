"""The corpus pipeline: from raw documents to tokenised, mixed training data.

Every stage is a function ``(spark, docs, tables_dir) -> DataFrame``.  ``run``
writes each stage's result as Parquet to the shared folder and reads it back as
the next one's input, so a stopped run loses at most one stage.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm import bpe, exact_dedup, mixing, near_dedup, toxicity
from reelscope.llm.columns import read_corpus_table
from reelscope.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects; it learns from the labelled ones."""
    labels = read_corpus_table(spark, tables_dir, "labels")
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity_model(docs, labels, F.lit(True)))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(spark, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return near_dedup.drop_near_duplicates(spark, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the documents in an order that serves every source at its target rate."""
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace each text by its packed token ids and their number, and add each row's ``place``.

    ``docs`` must come straight from stored files.  Spark reads files in an
    order of its own; sorting by ``place`` gives the order they were written in.
    """
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    file = F.col("_metadata.file_name")
    part = F.regexp_extract(file, r"^part-(\d+)", 1).try_cast("bigint")
    place = F.struct(part.alias("part"), file.alias("file"), F.col("_metadata.row_index").alias("row"))
    encoded = bpe.encode_texts(docs.withColumn("place", place), ranks)
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result is in mixed order."""
    folder = fresh_dir(spark, "corpus")
    docs = read_corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs.orderBy("place")
