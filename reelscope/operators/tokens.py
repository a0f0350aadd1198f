"""Token statistics over review texts.

Texts are tokenised inside each row (JVM-side regular expressions); token
occurrences are then counted with grouped aggregations, which combine
partial counts on the map side, so hot titles and hot tokens never gather
their raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.operators.sentiment import with_lexicon_entries
from reelscope.session import fresh_dir


def occurrences(texts: DataFrame, tokens: Column) -> DataFrame:
    """``comment_id, movie_title, token`` per token occurrence."""
    return texts.select("comment_id", "movie_title", F.explode(tokens).alias("token"))


def token_frequencies(texts: DataFrame, tokens: Column) -> DataFrame:
    """``token, n, n_reviews``: occurrences, and comments that hold the token; ``texts`` has one row per comment.

    In a comment's sorted tokens the first of equal ones stands for the
    comment, so one shuffle by token gives both counts.
    """
    in_order = texts.select(F.sort_array(tokens).alias("t"))
    marked = F.transform("t", lambda token, i: F.struct(
        token.alias("token"), ((i == 0) | (token != F.get("t", i - 1))).alias("first")))
    return in_order.select(F.explode(marked).alias("o")).groupBy("o.token").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("o.first").alias("n_reviews"))


def top_per_title(scored: DataFrame, k: int, value: str, out_col: str) -> DataFrame:
    """Rank tokens per title by ``value`` descending, then token ascending; keep ranks 1..k."""
    w = Window.partitionBy("movie_title").orderBy(F.desc(value), F.asc("token"))
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("movie_title", "rank", "token", F.col(value).alias(out_col))


def title_token_counts(texts: DataFrame, tokens: Column) -> DataFrame:
    return occurrences(texts, tokens).groupBy("movie_title", "token").agg(F.count(F.lit(1)).alias("tf"))


def top_tokens(texts: DataFrame, tokens: Column, k: int = 10) -> DataFrame:
    tf = title_token_counts(texts, tokens)
    out = top_per_title(tf, k, "tf", "n")
    return out.withColumn("n", F.col("n").cast("bigint"))


def tfidf_keywords(texts: DataFrame, tokens: Column, k: int = 10) -> DataFrame:
    """Per title, the ``k`` tokens with the highest tf x ln(N / df); zero scores are skipped."""
    n_films = texts.select("movie_title").distinct().agg(F.count(F.lit(1)).cast("double")).scalar()
    tf = title_token_counts(texts, tokens)
    df = tf.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    scored = tf.join(df, "token").withColumn("score", (F.col("tf") * F.log(n_films / F.col("df"))).cast("double"))
    return top_per_title(scored.where(F.col("score") > 0), k, "score", "score")


def bigrams(texts: DataFrame, tokens: Column) -> DataFrame:
    with_tok = texts.select(tokens.alias("t"))
    pairs = F.filter(
        F.transform(F.col("t"), lambda x, i: F.struct(x.alias("first"), F.get(F.col("t"), i + 1).alias("second"))),
        lambda p: p["second"].isNotNull())
    return (with_tok.select(F.explode(pairs).alias("p")).groupBy("p.first", "p.second")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n")).select("first", "second", "n"))


def distinct_tokens_estimate(texts: DataFrame, tokens: Column, rsd: float = 0.01) -> DataFrame:
    occ = texts.select("movie_title", F.explode_outer(tokens).alias("token"))
    return occ.groupBy("movie_title").agg(F.approx_count_distinct("token", rsd).cast("bigint").alias("distinct_tokens"))


def heavy_hitters(texts: DataFrame, tokens: Column, share: float = 0.001) -> DataFrame:
    """Tokens making up at least ``share`` of all occurrences, with their counts (exact here)."""
    counts = occurrences(texts, tokens).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(share) * counts.agg(F.sum("n")).scalar()).select("token", F.col("n").cast("bigint").alias("est_count"))


def lexicon_coverage(texts: DataFrame, tokens: Column, lexicon: DataFrame) -> DataFrame:
    matched = with_lexicon_entries(texts.select("movie_title", tokens.alias("words")), "words", lexicon.where(F.col("role") == "word"))
    per = matched.select("movie_title", F.size(F.array_compact("__ent")).alias("hits"))
    return per.groupBy("movie_title").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_reviews"),
        F.avg(F.when(F.col("hits") > 0, 1.0).otherwise(0.0)).alias("covered_share"),
        F.avg(F.col("hits").cast("double")).alias("hits_mean"))


def unknown_tokens(texts: DataFrame, tokens: Column, lexicon: DataFrame, k: int = 100) -> DataFrame:
    freq = token_frequencies(texts, tokens)
    known = lexicon.select(F.lower("token").alias("token")).distinct()
    unknown = freq.join(known, "token", "left_anti")
    top = unknown.orderBy(F.desc("n"), F.asc("token")).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("token"))).cast("int")).select(
        "rank", "token", "n", "n_reviews")


def pair_pmi(texts: DataFrame, tokens: Column, min_reviews: int = 20) -> DataFrame:
    """Pointwise mutual information of token pairs co-occurring in at least ``min_reviews`` reviews.

    A pair can only reach the threshold when both tokens do, so review token
    sets are first cut to tokens present in at least ``min_reviews`` reviews;
    pairs are then generated per review from that cut set.

    The token sets are stored once, since they are read three times.  Pairs
    are counted as pairs of token numbers, which group faster than texts.
    """
    spark = texts.sparkSession
    folder = fresh_dir(spark, "token-pairs")
    texts.select("comment_id", F.array_distinct(tokens).alias("s")).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets").where(F.size("s") > 0)
    occ = sets.select("comment_id", F.explode("s").alias("token"))
    df = occ.groupBy("token").agg(F.count(F.lit(1)).alias("n_t")).where(F.col("n_t") >= min_reviews)
    df.withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{folder}/frequent")
    frequent = spark.read.parquet(f"{folder}/frequent")
    kept = occ.join(frequent.select("token", "id"), "token").groupBy("comment_id").agg(
        F.array_sort(F.collect_list("id")).alias("s")).where(F.size("s") >= 2)
    pairs = kept.select("s", F.posexplode("s").alias("i", "x")).select(
        "x", F.explode(F.slice("s", F.col("i") + 2, F.size("s"))).alias("y"))
    counts = pairs.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n_ab")).where(F.col("n_ab") >= min_reviews)
    nx = frequent.select(F.col("id").alias("x"), F.col("token").alias("token_x"), F.col("n_t").alias("n_x"))
    ny = frequent.select(F.col("id").alias("y"), F.col("token").alias("token_y"), F.col("n_t").alias("n_y"))
    pmi = F.log(F.col("n_ab") * F.lit(float(sets.count())) / (F.col("n_x") * F.col("n_y")))
    return counts.join(nx, "x").join(ny, "y").select(
        F.least("token_x", "token_y").alias("a"), F.greatest("token_x", "token_y").alias("b"),
        F.col("n_ab").cast("bigint"), pmi.cast("double").alias("pmi"))


def release_shift(texts: DataFrame, tokens: Column, release_days: DataFrame) -> DataFrame:
    """How much more (``z`` above 0) or less each token is used after a film's release than before.

    ``texts`` has ``movie_title, review_time``; ``release_days`` one day per title.
    ``z`` is the two-sample test of proportions over reviews that hold the token.
    Each review also counts once without a token, so the sizes of both samples
    come from the same aggregation as the token counts.
    """
    dated = texts.where(F.col("review_time").isNotNull()).join(release_days.withColumnRenamed("title", "movie_title"), "movie_title")
    before = F.col("review_time") < F.col("release_day").cast("timestamp_ntz")
    held = F.array_append(F.array_distinct(tokens), F.lit(None).cast("string"))
    counts = dated.select(before.alias("before"), F.explode(held).alias("token")).groupBy("token").agg(
        F.count_if("before").alias("n_before"), F.count_if(~F.col("before")).alias("n_after"))
    total = counts.where(F.col("token").isNull())
    sized = counts.where(F.col("token").isNotNull()).select(
        "*", total.select("n_before").scalar().cast("double").alias("b"), total.select("n_after").scalar().cast("double").alias("a"))
    a, b, p = F.col("a"), F.col("b"), F.col("p")
    shares = sized.withColumn("p", (F.col("n_before") + F.col("n_after")) / (a + b)).select(
        "*", F.try_divide("n_before", b).alias("share_before"), F.try_divide("n_after", a).alias("share_after"))
    spread = F.sqrt(p * (1 - p) * (F.try_divide(F.lit(1.0), a) + F.try_divide(F.lit(1.0), b)))
    return shares.select("token", "n_before", "n_after", "share_before", "share_after",
                         F.try_divide(F.col("share_after") - F.col("share_before"), spread).alias("z"))
