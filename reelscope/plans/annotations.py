"""Jobs over human sentiment annotations and their comparison with lexicon labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators import annotations, crawls, sentiment
from reelscope.session import checkpoint_root
from reelscope.sources.tables import read_table


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_labels")


def majority_human_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One agreed human label per annotated comment (NULL on a tie)."""
    return annotations.majority_labels(_labels(spark, tables_dir))


def annotator_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise agreement and Cohen's kappa between annotators on shared comments."""
    return annotations.pairwise_agreement(_labels(spark, tables_dir))


def lexicon_vs_human_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion matrix of lexicon labels of current comments against human majority labels."""
    lex = read_table(spark, tables_dir, "sentiment_lexicon")
    current = crawls.latest_per_comment(read_table(spark, tables_dir, "movie_reviews"))
    scored = sentiment.score_texts(current.select("comment_id", "review_contents"), "review_contents", lex)
    human = majority_human_label(spark, tables_dir).where(F.col("label").isNotNull())
    pairs = scored.join(human, "comment_id").select(F.col("label").alias("human"),
                                                    F.col("sentiment").alias("lexicon"))
    out = annotations.label_confusion(pairs, "human", "lexicon", with_share=True)
    return out.select("human", "lexicon", F.col("n").cast("bigint"), "share")


def legacy_vs_lexicon_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older export's labels against lexicon labels of the same texts."""
    lex = read_table(spark, tables_dir, "sentiment_lexicon")
    lr = read_table(spark, tables_dir, "labelled_reviews").select(
        F.col("sentiment").alias("legacy"), "review_contents")
    scored = sentiment.score_texts(lr, "review_contents", lex, label_col="lexicon_label")
    out = annotations.label_confusion(scored, "legacy", "lexicon_label")
    return out.select("legacy", "lexicon_label", F.col("n").cast("bigint"))


def _true_labels(truth: DataFrame) -> DataFrame:
    """The likeliest label of each comment (ties: greatest), and the probability of every label."""
    names = zip(annotations.LABELS, ("p_positive", "p_negative", "p_neutral"))
    best = F.array_max(F.transform(F.map_entries("truth"), lambda e: F.struct(e["value"], e["key"].alias("label"))))["label"]
    return truth.select("comment_id", best.alias("label"), *[
        F.coalesce(F.try_element_at("truth", F.lit(label)), F.lit(0.0)).alias(name) for label, name in names])


def annotator_truth_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each comment's inferred true label and class probabilities."""
    checkpoint_root(spark)
    truth, _ = annotations.estimate_annotators(_labels(spark, tables_dir))
    return _true_labels(truth)


def annotator_confusion_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each annotator gives each label to comments of each true label."""
    checkpoint_root(spark)
    _, confusion = annotations.estimate_annotators(_labels(spark, tables_dir))
    return confusion


def write_annotator_truth(spark: SparkSession, tables_dir: str, out_dir: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write the inferred truths and every annotator's confusion matrix, both from one estimation."""
    checkpoint_root(spark)
    truth, confusion = annotations.estimate_annotators(_labels(spark, tables_dir))
    paths = {"truth": f"{out_dir}/truth", "confusion": f"{out_dir}/confusion"}
    _true_labels(truth).write.mode(mode).parquet(paths["truth"])
    confusion.write.mode(mode).parquet(paths["confusion"])
    return paths


_VOTES = """
SELECT comment_id, annotator, arg_max(sentiment, (labelled_at, sentiment)) AS label
FROM review_labels GROUP BY comment_id, annotator
"""

MAJORITY_HUMAN_LABEL_SQL = f"""
WITH v AS ({_VOTES}),
c AS (SELECT comment_id, label, count(*) AS n FROM v GROUP BY 1, 2),
t AS (SELECT comment_id, max(n) AS top, sum(n) AS n_annotators FROM c GROUP BY 1)
SELECT t.comment_id,
       CASE WHEN (SELECT count(*) FROM c WHERE c.comment_id = t.comment_id AND c.n = t.top) = 1
            THEN (SELECT c.label FROM c WHERE c.comment_id = t.comment_id AND c.n = t.top LIMIT 1) END AS label,
       t.n_annotators, t.top AS n_votes
FROM t
"""

ANNOTATOR_AGREEMENT_SQL = f"""
WITH v AS ({_VOTES}),
p AS (SELECT x.annotator AS a, y.annotator AS b, x.label AS la, y.label AS lb
      FROM v x JOIN v y ON x.comment_id = y.comment_id AND x.annotator < y.annotator),
g AS (SELECT a, b, count(*) AS n, avg(CASE WHEN la = lb THEN 1.0 ELSE 0.0 END) AS agreement,
             avg(CASE WHEN la = '긍정적' THEN 1.0 ELSE 0.0 END) * avg(CASE WHEN lb = '긍정적' THEN 1.0 ELSE 0.0 END)
           + avg(CASE WHEN la = '부정적' THEN 1.0 ELSE 0.0 END) * avg(CASE WHEN lb = '부정적' THEN 1.0 ELSE 0.0 END)
           + avg(CASE WHEN la = '중립적' THEN 1.0 ELSE 0.0 END) * avg(CASE WHEN lb = '중립적' THEN 1.0 ELSE 0.0 END) AS pe
      FROM p GROUP BY a, b HAVING count(*) >= 10)
SELECT a, b, n AS n_shared, agreement, CASE WHEN pe <> 1 THEN (agreement - pe) / (1 - pe) END AS kappa FROM g
"""
