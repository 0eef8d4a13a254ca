"""Exact top-k search by inner product, as matrix products of tiles.

Candidates stay where they are. Queries visit them in blocks of bounded size: a block and a tile
of candidates are one matrix product, of which only the best k candidates per query are kept.
The lists that the tasks send for a query are merged in a tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.llm.staging import read_table, staged
from tidyfeed.workspace import new_run_dir

QUERIES_AT_ONCE = 8192
QUERY_TILE = 1024
CANDIDATE_TILE = 4096
#: A first look at one row in so many gives each query a score that its best rows must reach.
SCOUTED = 16
MERGED_AT_ONCE = 16
#: Below this bound every sum of products is exact in double precision.
EXACT_IN_DOUBLE = 2.0**53
#: What stands for no candidate; -1 times the score still fits.
NO_ID, LOWEST = np.iinfo(np.int64).max, np.iinfo(np.int64).min + 1


def quantized(vectors: DataFrame, vec_id: str, embedding: str, scale: int, keep: Sequence[str] = ()) -> DataFrame:
    """id, whole-number components floor(scale * x) and the columns ``keep``; unusable vectors are left out.

    Unusable is a null id, a null or empty vector, or one with a null or non-finite component.
    """
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vec_id).isNotNull() & (F.size(embedding) > 0) & finite).select(
        F.col(vec_id).alias("id"),
        F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"),
        *keep,
    )


def product(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers: in floating point where that is exact, else as integers."""
    if not queries.size or not candidates.size:
        return np.zeros((len(queries), len(candidates)), np.int64)
    bound = float(np.abs(queries).max()) * float(np.abs(candidates).max()) * queries.shape[1]
    if bound < EXACT_IN_DOUBLE:
        return (queries.astype(np.float64) @ candidates.T.astype(np.float64)).astype(np.int64)
    return queries @ candidates.T


def best_in_tile(scores: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each query's k highest scores; among equal scores the first columns win.

    ``own`` marks pairs that do not count.
    """
    scores = np.where(own, LOWEST, scores)
    kth = np.partition(scores, -k, axis=1)[:, -k, None] if scores.shape[1] > k else np.full((len(scores), 1), LOWEST)
    above, equal = scores > kth, (scores == kth) & ~own
    room = k - above.sum(axis=1, keepdims=True)
    return np.nonzero((above & ~own) | (equal & (np.cumsum(equal, axis=1) <= room)))


def best_lists(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each row the k highest scores with their ids, ties to the smaller id."""
    order = np.lexsort((ids, -scores), axis=-1)[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


class QueryTile:
    """Queries of one length, each with its best list so far and the score that counts at least."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, low: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.low, self.k = ids, vectors, low, k
        self.found = np.full((len(ids), k), NO_ID), np.full((len(ids), k), LOWEST)

    def visit(self, candidate_ids: np.ndarray, candidates: np.ndarray) -> None:
        """Merge in the best of a tile of candidates, which ascend by id."""
        scores = product(self.vectors, candidates)
        rows, columns = best_in_tile(scores, self.ids[:, None] == candidate_ids[None, :], self.k)
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        new = np.full_like(self.found[0], NO_ID), np.full_like(self.found[1], LOWEST)
        new[0][rows, place], new[1][rows, place] = candidate_ids[columns], scores[rows, columns]
        self.found = best_lists(*(np.concatenate(both, axis=1) for both in zip(self.found, new, strict=True)), self.k)

    def result(self) -> pd.DataFrame:
        row, column = np.nonzero((self.found[1] > LOWEST) & (self.found[1] >= self.low[:, None]))
        return pd.DataFrame({"query_id": self.ids[row], "vec_id": self.found[0][row, column], "score": self.found[1][row, column]})


def search_rows(batches: Iterator[pd.DataFrame], queries: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """Each query's best k among the candidates of one task."""
    tiles = {
        size: [
            QueryTile(part["id"].to_numpy(), np.stack(part["v"]), part["low"].to_numpy(), k)
            for start in range(0, len(group), QUERY_TILE)
            for part in [group.iloc[start : start + QUERY_TILE]]
        ]
        for size, group in queries.groupby(queries["v"].map(len))
    }
    for batch in batches:
        for size, group in batch.sort_values("id").groupby(batch["v"].map(len)):
            for start in range(0, len(group) if size in tiles else 0, CANDIDATE_TILE):
                part = group.iloc[start : start + CANDIDATE_TILE]
                ids, vectors = part["id"].to_numpy(), np.stack(part["v"])
                for tile in tiles[size]:
                    tile.visit(ids, vectors)
    for tile in (t for same_length in tiles.values() for t in same_length):
        yield tile.result()


def best_of_all(candidates: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    """The tasks' lists merged in a tree: query_id and best, at most k of below (the score times -1) and vec_id."""
    shared = candidates.sparkSession.sparkContext.broadcast(queries)
    found = candidates.mapInPandas(lambda batches: search_rows(batches, shared.value, k), "query_id long, vec_id long, score long")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id"))), 1, k)
    lists = found.groupBy("query_id", F.spark_partition_id().alias("task")).agg(best.alias("best"))
    tasks = candidates.rdd.getNumPartitions()
    while tasks > 1:
        tasks = math.ceil(tasks / MERGED_AT_ONCE)
        merged = F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k)
        lists = lists.groupBy("query_id", F.floor(F.col("task") / MERGED_AT_ONCE).alias("task")).agg(merged.alias("best"))
    return lists.select("query_id", "best")


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """For each row that ``is_query`` marks, its ``k`` best others: query_id, rank, vec_id, score.

    Components are first turned into floor(scale * x); scores are exact integers, and ties
    go to the smaller id. A row is never its own answer. Vectors that are null or empty or hold
    null or non-finite components take no part, nor do rows without an id; vectors of different
    length are not compared. Repeated rows of a query are searched once, and repeated
    candidates count once. Other columns are not read. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    parts = max(spark.sparkContext.defaultParallelism * 2, vectors.count() // 500_000 + 1)
    marked = vectors.withColumn("is_query", F.coalesce(is_query, F.lit(False)))
    usable = quantized(marked, vec_id, embedding, scale, keep=["is_query"]).repartition(parts, "id")
    rows = staged(usable.groupBy("id").agg(F.min("v").alias("v"), F.max("is_query").alias("is_query")), "vectors")
    queries, candidates = rows.where("is_query").drop("is_query"), rows.drop("is_query")
    blocks = math.ceil(queries.count() / QUERIES_AT_ONCE)
    path, columns = new_run_dir(spark, "nearest_vectors"), "query_id long, rank int, vec_id long, score long"
    spark.createDataFrame([], columns).write.parquet(path)
    for block in range(blocks):
        # About QUERIES_AT_ONCE rows by hash, so what the driver holds does not grow with the table.
        some = queries.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)) == block).toPandas().assign(low=LOWEST)
        if not len(some):
            continue
        scouts = best_of_all(candidates.where(F.pmod(F.xxhash64("id"), F.lit(SCOUTED)) == 0), some, k).where(F.size("best") == k)
        reached = scouts.select("query_id", (-F.get("best", F.lit(k - 1)).below).alias("score")).toPandas()
        some["low"] = some["id"].map(reached.set_index("query_id")["score"]).fillna(LOWEST).astype("int64")
        ranked = best_of_all(candidates, some, k).select("query_id", F.posexplode("best").alias("at", "hit"))
        ranked.select(
            "query_id", (F.col("at") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.below")).alias("score")
        ).write.mode("append").parquet(path)
    return spark.read.schema(columns).parquet(path)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
