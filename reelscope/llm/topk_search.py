"""Exact top-k search by inner product, best first over an M-tree of vectors.

Inner products become distances by one more coordinate that brings every
vector to the same length; the nearest vectors are then those of the highest
score.  The tree has a node per routing vector, and below it pages of bounded
size.  A page stores its covering radius and every vector's distance to the
routing vector.

A query visits pages in the order of their least possible distance and stops
when that exceeds its k-th best.  Inside a page the triangle inequality on the
stored distances rules out vectors before their scores are computed.  Bounds
leave room for rounding; scores are exact as long as they stay below 2**53.

Groups of pages meet blocks of queries in separate tasks, each of bounded
size, and the best of each query are merged at the end.

Defined results for odd input: vectors that are null, or hold null or
non-finite components, take no part, nor do those of another length than most;
null ids take no part; of rows that share an id, the one with the greatest
vector counts; fewer than ``k`` candidates are all returned; ties go to the
smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ROUTING_VECTORS = 64
PAGE_VECTORS = 1_024
PAGES_IN_TASK = 32
QUERIES_IN_TASK = 4_096
_SLACK = 1e-6


def quantised(vector: Column, scale: int = 64) -> Column:
    """Components as whole numbers, ``floor(scale * x)``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def usable_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(id, vector)`` of rows with finite vectors of the commonest length, one per id."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vectors = rows.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).alias("vector")).where(
        "id is not null and size(vector) > 0").where(F.forall("vector", finite))
    length = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return vectors.where(F.size("vector") == (length[0][0] if length else 0)).groupBy("id").agg(F.max("vector").alias("vector"))


class Ruler:
    """Distances in the space where every candidate has length ``reach``."""

    def __init__(self, reach: float):
        self.reach = reach

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.reach**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, rest])

    @staticmethod
    def between(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1)[None, :] - 2 * (a @ b.T), 0))


def build_pages(vectors: DataFrame, reach: float, routing: np.ndarray) -> DataFrame:
    """Pages ``(node, part, center, radius, ids, vectors, to_center)`` of at most about ``PAGE_VECTORS`` vectors."""
    ruler = Ruler(reach)
    lifted = ruler.lift(routing)

    @F.pandas_udf("node int, to_center double")
    def nearest(rows: pd.Series) -> pd.DataFrame:
        distance = ruler.between(ruler.lift(np.stack(rows)), lifted)
        node = distance.argmin(axis=1)
        return pd.DataFrame({"node": node, "to_center": distance[np.arange(len(node)), node]})

    def pack(page: pd.DataFrame) -> pd.DataFrame:
        node = int(page["node"].iloc[0])
        return pd.DataFrame({
            "node": [node], "part": [int(page["part"].iloc[0])], "radius": [page["to_center"].max()],
            "ids": [page["id"].to_numpy("int64").tobytes()], "vectors": [np.stack(page["vector"]).astype("float64").tobytes()],
            "to_center": [page["to_center"].to_numpy("float64").tobytes()]})

    placed = vectors.withColumn("at", nearest("vector")).select("id", "vector", "at.*")
    sizes = placed.groupBy("node").agg(F.ceil(F.count(F.lit(1)) / PAGE_VECTORS).alias("parts"))
    dealt = placed.join(F.broadcast(sizes), "node").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    return dealt.groupBy("node", "part").applyInPandas(
        pack, "node int, part int, radius double, ids binary, vectors binary, to_center binary")


def search_pages(pages: pd.DataFrame, queries: np.ndarray, query_ids: np.ndarray, routing: np.ndarray,
                 reach: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Best ``k`` scores and ids per query over the pages, best page first; empty places have id -1."""
    ruler, dim = Ruler(reach), queries.shape[1]
    to_center = ruler.between(np.column_stack([queries, np.zeros(len(queries))]), ruler.lift(routing)[pages["node"]])
    least = np.maximum(to_center - pages["radius"].to_numpy() - _SLACK * reach, 0)
    visits = np.argsort(least, axis=1)
    ids = [np.frombuffer(x, "int64") for x in pages["ids"]]
    vectors = [np.frombuffer(x, "float64").reshape(-1, dim) for x in pages["vectors"]]
    stored = [np.frombuffer(x, "float64") for x in pages["to_center"]]
    length = (queries**2).sum(axis=1)
    best = np.full((len(queries), k), -np.inf)
    best_ids = np.full((len(queries), k), -1, dtype=np.int64)
    for turn in range(len(pages)):
        # The distance at which a vector scores as much as the k-th best so far.
        within = np.sqrt(np.maximum(length + reach**2 - 2 * best[:, -1], 0)) + _SLACK * reach
        page_of = visits[:, turn]
        going = np.flatnonzero(least[np.arange(len(queries)), page_of] <= within)
        if not len(going):
            break
        for page in np.unique(page_of[going]):
            who = going[page_of[going] == page]
            gap = np.abs(to_center[who, page][:, None] - stored[page][None, :])
            near = (gap <= within[who][:, None]).any(axis=0)
            found = queries[who] @ vectors[page][near].T
            names = np.broadcast_to(ids[page][near], found.shape)
            found = np.where(names == query_ids[who][:, None], -np.inf, found)
            scores, names = np.hstack([best[who], found]), np.hstack([best_ids[who], names])
            order = np.lexsort((names, -scores), axis=1)[:, :k]
            best[who], best_ids[who] = np.take_along_axis(scores, order, 1), np.take_along_axis(names, order, 1)
    best_ids[best == -np.inf] = -1
    return best, best_ids


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` rows of ``vectors`` with the highest inner product per query.

    Both tables hold ``(id, vector)``; a query never finds its own id.
    """
    spark = vectors.sparkSession
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(ROUTING_VECTORS).collect()
    if not sample:
        return spark.createDataFrame([], "query_id bigint, rank int, id bigint, score double")
    routing = np.array([r["vector"] for r in sample], dtype="float64")
    reach = vectors.agg(F.sqrt(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))).first()[0] or 1.0
    n_vectors, n_queries = vectors.count(), queries.count()
    groups = -(-(n_vectors // PAGE_VECTORS + len(routing)) // PAGES_IN_TASK)
    blocks = max(1, -(-n_queries // QUERIES_IN_TASK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    pages = build_pages(vectors, reach, routing).withColumn("group", F.pmod(F.hash("node", "part"), F.lit(groups))).withColumn(
        "block", every(blocks))
    asked = queries.withColumn("block", F.pmod(F.hash("id"), F.lit(blocks))).withColumn("group", every(groups))

    def search(own: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(asking):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        ids = asking["id"].to_numpy("int64")
        best, names = search_pages(own, np.stack(asking["vector"]).astype("float64"), ids, routing, reach, k)
        found = pd.DataFrame({"query_id": np.repeat(ids, k), "id": names.ravel(), "score": best.ravel()})
        return found[np.isfinite(found["score"])]

    found = pages.groupBy("group", "block").cogroup(asked.groupBy("group", "block")).applyInPandas(
        search, "query_id bigint, id bigint, score double")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")
