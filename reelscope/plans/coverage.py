"""Cross-source reports: how well catalog, crawl and stored pages cover each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators import catalog as cat_ops, crawls, links
from reelscope.plans.pages import candidate_links, detail_facts
from reelscope.sources import snapshots
from reelscope.sources.tables import read_table


def crawl_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current catalog film: crawled comments, last crawl, and whether its pages exist."""
    current = cat_ops.current_listings(read_table(spark, tables_dir, "film_catalog")).select("movie_code", "title")
    reviews = crawls.latest_per_comment(read_table(spark, tables_dir, "movie_reviews"))
    per_title = reviews.groupBy(F.col("movie_title").alias("title")).agg(
        F.count(F.lit(1)).alias("n_comments"), F.max("crawled_at").alias("last_crawled_at"))
    pages = read_table(spark, tables_dir, "page_snapshots")
    usable = pages.where(snapshots.is_usable(F.col("status"), F.col("html"))).select("kind", "key").distinct()
    searched = usable.where(F.col("kind") == "search").select(F.col("key").alias("title"),
                                                              F.lit(True).alias("has_search_page"))
    review_keys = usable.where(F.col("kind") == "reviews").select(F.col("key").alias("link"))
    paged = candidate_links(spark, tables_dir).join(review_keys, "link", "left_semi").select(
        "title", F.lit(True).alias("has_review_page"))
    out = current.join(per_title, "title", "left").join(searched, "title", "left").join(paged, "title", "left")
    return out.select(
        "movie_code", "title", F.coalesce(F.col("n_comments"), F.lit(0)).cast("bigint").alias("n_comments"),
        "last_crawled_at",
        F.coalesce(F.col("has_search_page"), F.lit(False)).alias("has_search_page"),
        F.coalesce(F.col("has_review_page"), F.lit(False)).alias("has_review_page"))


def catalog_country_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films whose catalog country set differs from the country set on their detail page."""
    current = cat_ops.current_listings(read_table(spark, tables_dir, "film_catalog")).select(
        "movie_code", "title", F.col("nation").alias("catalog_nation"))
    cand = candidate_links(spark, tables_dir)
    facts = detail_facts(spark, tables_dir).select("link", F.col("country").alias("page_country"))
    j = current.join(cand, "title").join(facts, "link")
    j = j.where(F.col("catalog_nation").isNotNull() & F.col("page_country").isNotNull())
    differ = links.country_set(F.col("catalog_nation")) != links.country_set(F.col("page_country"))
    return j.where(differ).select("movie_code", "link", "catalog_nation", "page_country").distinct()
