"""Runnable corpus jobs ``(spark, tables_dir) -> DataFrame`` over the corpus tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm import (
    bpe, exact_dedup, line_dedup, mixing, near_dedup, quality, repeats, topk_search, toxicity, url_filter,
)
from reelscope.llm.columns import read_corpus_table, sha256_hex
from reelscope.llm.url_filter import ALLOW, BLOCK, UrlRule

URL_RULES = [UrlRule(BLOCK, "net/"), UrlRule(ALLOW, "example.net/en/"),
             UrlRule(BLOCK, "example.com/de/"), UrlRule(ALLOW, "org/fr/")]


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document of its equal-text group that stays."""
    return exact_dedup.find_exact_duplicates(spark, read_corpus_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that repeat anywhere."""
    cleaned = repeats.remove_repeats(spark, read_corpus_table(spark, tables_dir, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return cleaned.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest-scoring other vectors for every twentieth vector, on whole-number components."""
    usable = topk_search.usable_vectors(read_corpus_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    vectors = usable.select("id", topk_search.quantised(F.col("vector")).alias("vector"))
    found = topk_search.top_k(vectors, vectors.where("id % 20 = 0"), 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("bigint").alias("score"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the least document id that links of 85 % similarity (three-word shingles) reach."""
    groups = near_dedup.group_near_duplicates(spark, read_corpus_table(spark, tables_dir, "documents"), 3, 85)
    return groups.select("doc_id", "n_shingles", "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def token_digests(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    ranks = Path(rank_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).read_bytes()
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.decode_tokens(bpe.encode_texts(docs, ranks), ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by rules, and by host trust where no rule fits."""
    return url_filter.filter_urls(read_corpus_table(spark, tables_dir, "pages"), URL_RULES)


def _id_remainder(n: int):
    return F.crc32(F.col("doc_id").cast("string")) % n


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out from training."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    held_out = F.coalesce(_id_remainder(5) == 0, F.lit(True))
    model = quality.fit_quality_model(docs, read_corpus_table(spark, tables_dir, "labels"), ~held_out)
    return quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from training."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    held_out = F.coalesce(_id_remainder(4) == 2, F.lit(True))
    model = toxicity.fit_toxicity_model(docs, read_corpus_table(spark, tables_dir, "labels"), ~held_out)
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mix that lifts small sources."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "source", "n_chars")
    return mixing.schedule_documents(docs, mixing.tempered_weights(docs)).select("doc_id", "source", "block", "slot")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without lines of ten characters or more that earlier documents hold."""
    cleaned = line_dedup.drop_repeated_lines(spark, read_corpus_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", sha256_hex(F.col("kept")).alias("kept_sha256"))
