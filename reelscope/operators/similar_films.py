"""Most similar films by the cosine of their review token counts.

Every film is one row: its counts of the ``COMMON_TOKENS`` most widespread tokens as a
dense vector, and other tokens as sparse entries.  A token that only one film
has counts in the film's length but is never compared.  Films are dealt into
groups, and each task compares two groups.  Every film is copied to every group,
so there are at most ``GROUPS`` of them until groups reach ``GROUP_FILMS``.

A task first takes the product over the common tokens and adds the product of the
lengths of the two remainders, which is an upper bound of the full product.
Only films whose bound reaches a film's fifth-best similarity so far are compared
in full, over an inverted index of the less common tokens.  The first pass
stays inside the groups, so every film brings a good fifth-best value to the
second pass over all other groups.  Results are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.session import fresh_dir

COMMON_TOKENS = 256
GROUPS = 8
GROUP_FILMS = 20_000
# Fewer films than this are not worth another group.
SMALL_GROUP = 1000
# Films whose products with a whole group are held at once.
BLOCK_FILMS = 256
# Similarities that agree to this many digits count as equal when films are ranked.
TIE_DIGITS = 12
_MATCHES = "movie_title string, other_title string, cosine double"


def film_vectors(counts: DataFrame, common_tokens: int = COMMON_TOKENS) -> DataFrame:
    """One row per film from ``movie_title, token, tf``: common and other token counts, and their squared lengths."""
    spread = counts.groupBy("token").agg(F.count(F.lit(1)).alias("films"))
    widespread = spread.orderBy(F.desc("films"), "token").limit(common_tokens)
    slots = widespread.select("token", (F.row_number().over(Window.orderBy(F.desc("films"), "token")) - 1).alias("slot"))
    shared = spread.where(F.col("films") > 1).select("token", F.lit(True).alias("shared"))
    placed = counts.join(F.broadcast(slots), "token", "left").join(shared, "token", "left")  # ``slots``: at most ``common_tokens`` rows
    common, count = F.col("slot").isNotNull(), F.col("tf").cast("double")
    other = ~common & F.col("shared").isNotNull()
    lists = placed.groupBy("movie_title").agg(
        F.collect_list(F.when(common, F.struct("slot", count.alias("n")))).alias("common"),
        F.collect_list(F.when(other, F.struct(F.xxhash64("token").alias("token"), count.alias("n")))).alias("others"),
        F.sum(count * count).alias("squares"))
    return lists.select("movie_title", "squares", F.col("common.slot").alias("slots"), F.col("common.n").alias("slot_counts"),
                        F.col("others.token").alias("tokens"), F.col("others.n").alias("token_counts"))


class FilmGroup:
    """Vectors of a group of films as arrays, read from an Arrow table."""

    def __init__(self, films: pa.Table, common_tokens: int):
        self.titles = np.array(films.column("movie_title").to_pylist(), dtype=object)
        slot_film, slot = self._entries(films, "slots")
        _, slot_count = self._entries(films, "slot_counts")
        self.common = np.zeros((len(self.titles), common_tokens))
        self.common[slot_film, slot] = slot_count
        self.film, self.token = self._entries(films, "tokens")
        _, self.count = self._entries(films, "token_counts")
        self.rest = np.sqrt(np.bincount(self.film, self.count ** 2, len(self.titles)))
        self.squares = films.column("squares").to_numpy()

    @staticmethod
    def _entries(films: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
        column = films.column(name).combine_chunks()
        return np.repeat(np.arange(len(column)), column.value_lengths().to_numpy()), column.flatten().to_numpy(zero_copy_only=False)


def best_matches(queries: FilmGroup, films: FilmGroup, least: np.ndarray, k: int) -> list[tuple[str, str, float]]:
    """Each query's ``k`` most similar other films of the group whose cosine is above 0 and reaches ``least``."""
    index = np.argsort(films.token, kind="stable")
    tokens, film, count = films.token[index], films.film[index], films.count[index]
    first = np.searchsorted(queries.film, np.arange(len(queries.titles) + 1))
    out = []
    for row, title in enumerate(queries.titles):
        at = row % BLOCK_FILMS
        if at == 0:
            block = slice(row, row + BLOCK_FILMS)
            common = queries.common[block] @ films.common.T
            lengths = np.sqrt(queries.squares[block, None] * films.squares[None, :])
            reachable = (common + queries.rest[block, None] * films.rest[None, :]) / lengths >= least[block, None] - 1e-9
        wanted = np.flatnonzero(reachable[at])
        wanted = wanted[films.titles[wanted] != title]
        if not len(wanted):
            continue
        own = slice(first[row], first[row + 1])
        low, high = (np.searchsorted(tokens, queries.token[own], side) for side in ("left", "right"))
        width = high - low
        postings = np.repeat(low - np.cumsum(width) + width, width) + np.arange(width.sum())
        other = np.bincount(film[postings], np.repeat(queries.count[own], width) * count[postings], len(films.titles))
        cosine = (common[at, wanted] + other[wanted]) / lengths[at, wanted]
        rounded = np.round(cosine, TIE_DIGITS)
        if len(wanted) > k:  # only films that tie with the k-th best, or are better, need sorting by title
            near = rounded >= np.partition(rounded, -k)[-k]
            wanted, cosine, rounded = wanted[near], cosine[near], rounded[near]
        ranked = sorted(zip(-rounded, films.titles[wanted], cosine))
        out += [(title, name, float(c)) for key, name, c in ranked[:k] if key < 0]
    return out


def _ranked(matches: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("movie_title").orderBy(F.desc(F.round("cosine", TIE_DIGITS)), "other_title")
    return matches.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)


def similar_films(spark: SparkSession, counts: DataFrame, k: int = 5, common_tokens: int = COMMON_TOKENS,
                  group_films: int = GROUP_FILMS) -> DataFrame:
    """``movie_title, rank, other_title, cosine``: the ``k`` most similar films of each, ties by title."""
    folder = fresh_dir(spark, "similar-films")
    counts.write.parquet(f"{folder}/counts")
    film_vectors(spark.read.parquet(f"{folder}/counts"), common_tokens).write.parquet(f"{folder}/vectors")
    films = spark.read.parquet(f"{folder}/vectors").count()
    groups = max(-(-films // group_films), min(GROUPS, -(-films // SMALL_GROUP)), 1)

    def grouped() -> DataFrame:
        """The stored vectors with their group; each side of a comparison reads its own."""
        return spark.read.parquet(f"{folder}/vectors").withColumn("home", F.pmod(F.xxhash64("movie_title"), F.lit(groups)))

    def compare(queries: pa.Table, films: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and films.num_rows:
            least = queries.column("least").to_numpy()
            found = best_matches(FilmGroup(queries, common_tokens), FilmGroup(films, common_tokens), least, k)
        return pa.table({name: pa.array([f[i] for f in found], kind) for i, (name, kind) in enumerate(
            (("movie_title", pa.string()), ("other_title", pa.string()), ("cosine", pa.float64())))})

    def search(queries: DataFrame, films: DataFrame) -> DataFrame:
        return queries.groupBy("from", "to").cogroup(films.groupBy("from", "to")).applyInArrow(compare, _MATCHES)

    home = {"from": F.col("home"), "to": F.col("home")}
    search(grouped().withColumns(home | {"least": F.lit(0.0)}), grouped().withColumns(home)).write.parquet(f"{folder}/own-group")
    found = spark.read.schema(_MATCHES).parquet(f"{folder}/own-group")
    if groups > 1:
        full = found.groupBy("movie_title").agg(F.when(F.count(F.lit(1)) == k, F.min("cosine")).alias("least"))
        every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(groups - 1).cast("bigint")))
        away = F.col("from") != F.col("to")
        queries = grouped().join(full, "movie_title", "left").withColumn("least", F.coalesce("least", F.lit(0.0)))
        found = found.unionByName(search(queries.withColumn("from", F.col("home")).withColumn("to", every).where(away),
                                         grouped().withColumn("to", F.col("home")).withColumn("from", every).where(away)))
    return _ranked(found, k).select("movie_title", "rank", "other_title", "cosine")
