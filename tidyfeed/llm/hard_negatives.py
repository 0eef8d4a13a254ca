"""Hard negatives for contrastive training: rows of another label that score close below a positive.

Candidates stay where they are, sorted by length, and are searched in buckets of similar
length. A bucket holds a sorted list of values per coordinate. A score that must be reached
bounds the angle between an anchor and a candidate, and with it the range of values that a
candidate can have in each of the anchor's largest coordinates. Only rows in all of these
ranges are scored. Anchors visit all candidates in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyfeed.llm.staging import staged
from tidyfeed.llm.vector_search import product
from tidyfeed.workspace import new_run_dir

ANCHORS_AT_ONCE = 4096
#: So many of an anchor's largest coordinates bound its candidates.
FOCUS = 4
#: A first look at one row in so many gives each search a score that its best rows must reach.
SCOUTED = 16
#: Anchors whose ranges hold a larger share of a bucket are scored against the bucket as a whole.
FEW = 0.1
LOWEST, HIGHEST = np.iinfo(np.int64).min // 256, np.iinfo(np.int64).max // 256

FOUND = "search long, vec_id long, score long"


@dataclass
class Searches:
    """What is looked for: per search an anchor's row, same or other label, and inclusive score bounds."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    anchor: np.ndarray
    same_label: bool
    low: np.ndarray
    high: np.ndarray

    def __post_init__(self) -> None:
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.directions = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]
        self.focus = np.argsort(-np.abs(self.directions), axis=1, kind="stable")[:, :FOCUS]


def usable(vectors: DataFrame, is_anchor: Column, scale: int, names: tuple[str, str, str]) -> DataFrame:
    """id, label, whole-number vector and anchor flag of the rows that take part, sorted by length.

    Of rows that repeat an id, one counts. Rows are spread by id over many tasks.
    """
    vec_id, embedding, label = (F.col(n) for n in names)
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(vec_id.isNotNull() & label.isNotNull() & (F.size(embedding) > 0) & finite).select(
        vec_id.cast("long").alias("id"),
        F.struct(
            label.cast("long").alias("label"),
            F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"),
            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        ).alias("row"),
    )
    parts = max(vectors.sparkSession.sparkContext.defaultParallelism * 2, vectors.count() // 500_000 + 1)
    once = rows.repartition(parts, "id").groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
    length = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return staged(once.sortWithinPartitions(length), "vectors_by_length")


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` columns; what a shorter one lacks is 0."""
    result = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(result, vectors, strict=True):
        row[: len(vector)] = vector[:width]
    return result


class Bucket:
    """Candidates of similar length with a sorted list of values per coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        lengths = np.linalg.norm(self.vectors, axis=1)
        self.longest = lengths.max()
        directions = self.vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(directions, axis=0)
        self.values = np.take_along_axis(directions, self.order, axis=0)

    def ranges(self, searches: Searches, anchor: int, low: int) -> list[tuple[int, int, int]] | None:
        """Per focus coordinate the part of its sorted list that can reach ``low``; None if nothing can."""
        if low <= 0:
            return []
        cosine = low / max(searches.lengths[anchor] * self.longest, 1e-300)
        if cosine > 1 + 1e-9:
            return None
        reach = math.acos(min(cosine, 1.0)) + 1e-6
        parts = []
        for column in searches.focus[anchor]:
            angle = math.acos(max(-1.0, min(1.0, searches.directions[anchor, column])))
            least, most = math.cos(min(math.pi, angle + reach)), math.cos(max(0.0, angle - reach))
            begin = np.searchsorted(self.values[:, column], least - 1e-9)
            end = np.searchsorted(self.values[:, column], most + 1e-9, side="right")
            parts.append((column, begin, end))
        return parts

    def candidates(self, searches: Searches, low: np.ndarray) -> Iterator[tuple[int, np.ndarray | slice, np.ndarray]]:
        """Per anchor the rows in all of its ranges, ascending by id, and their exact scores."""
        together = []
        for anchor in np.flatnonzero(low < HIGHEST):
            parts = self.ranges(searches, anchor, int(low[anchor]))
            if parts is None:
                continue
            if min((end - begin for _, begin, end in parts), default=len(self.ids)) > FEW * len(self.ids):
                together.append(anchor)
                continue
            hits = np.zeros(len(self.ids), np.int8)
            for column, begin, end in parts:
                hits[self.order[begin:end, column]] += 1
            rows = np.flatnonzero(hits == len(parts))
            yield anchor, rows, product(searches.vectors[anchor : anchor + 1], self.vectors[rows])[0]
        for start in range(0, len(together), 256):
            anchors = together[start : start + 256]
            for anchor, scores in zip(anchors, product(searches.vectors[anchors], self.vectors), strict=True):
                yield anchor, slice(None), scores


def first_by_score(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, ties to the smaller id."""
    if len(ids) > k:
        near = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[near], scores[near]
    best = np.lexsort((ids, -scores))[:k]
    return ids[best], scores[best]


def search_buckets(batches: Iterator[pd.DataFrame], searches: Searches, k: int) -> Iterator[pd.DataFrame]:
    """Each search's first k rows among those of one task."""
    of_anchor = np.split(np.argsort(searches.anchor, kind="stable"), np.cumsum(np.bincount(searches.anchor, minlength=len(searches.ids)))[:-1])
    low = searches.low.copy()
    found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        if not len(batch):
            continue
        bucket = Bucket(batch["id"].to_numpy(), batch["label"].to_numpy(), matrix(batch["v"], searches.vectors.shape[1]))
        least = np.full(len(searches.ids), HIGHEST)
        np.minimum.at(least, searches.anchor, low)
        for anchor, rows, scores in bucket.candidates(searches, least):
            ids = bucket.ids[rows]
            right = ((bucket.labels[rows] == searches.labels[anchor]) == searches.same_label) & (ids != searches.ids[anchor])
            for search in of_anchor[anchor]:
                fits = np.flatnonzero(right & (scores >= low[search]) & (scores <= searches.high[search]))
                if not len(fits):
                    continue
                new = ids[fits], scores[fits]
                if search in found:
                    new = tuple(np.concatenate(both) for both in zip(found[search], new, strict=True))
                found[search] = first_by_score(*new, k)
                if len(found[search][0]) == k:
                    low[search] = max(low[search], found[search][1][-1])
    for search, (ids, scores) in found.items():
        yield pd.DataFrame({"search": search, "vec_id": ids, "score": scores})


def first_rows(candidates: DataFrame, searches: Searches, k: int) -> DataFrame:
    """Each search's first k candidates as search, rank, vec_id, score.

    A scout's k-th best score is one that the k best of all rows reach, so the tasks of the
    full search send only few rows more than are wanted.
    """
    context = candidates.sparkSession.sparkContext
    best = Window.partitionBy("search").orderBy(F.desc("score"), "vec_id")

    def search(rows: DataFrame) -> DataFrame:
        shared = context.broadcast(searches)
        found = rows.select("id", "label", "v").mapInPandas(lambda batches: search_buckets(batches, shared.value, k), FOUND)
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    scouts = search(candidates.where(F.pmod(F.xxhash64("id"), F.lit(SCOUTED)) == 0)).where(F.col("rank") == k).toPandas()
    searches.low[scouts["search"]] = np.maximum(searches.low[scouts["search"]], scouts["score"])
    return search(candidates)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
    names: tuple[str, str, str] = ("vec_id", "embedding", "label"),
) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    An anchor's ``positives`` are the rows of its label that score highest. A positive's negatives
    are the ``negatives`` highest-scoring rows of other labels that score no more than it does,
    but at least ``least_percent`` of it. Scores are inner products of the components
    floor(``scale`` * x), exact as integers; ties go to the smaller id, and no row is its own
    partner. Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows with a null id, label or vector, an empty vector or a null or non-finite component take
    no part. Of rows that repeat an id one counts. A vector shorter than another counts as ending
    in zeros. Other columns are not read. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, is_anchor, scale, names)
    anchors = rows.where("is_anchor")
    blocks = math.ceil(anchors.count() / ANCHORS_AT_ONCE)
    path = new_run_dir(spark, "hard_negatives")
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], columns).write.parquet(path)
    for block in range(blocks):
        # About ANCHORS_AT_ONCE rows by hash, so what the driver holds does not grow with the table.
        some = anchors.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)) == block).orderBy("id").toPandas()
        if not len(some):
            continue
        shown = some["id"].to_numpy(), some["label"].to_numpy(), matrix(some["v"], some["v"].map(len).max())
        each = np.arange(len(some))
        wanted = Searches(*shown, each, True, np.full(len(some), LOWEST), np.full(len(some), HIGHEST))
        near = first_rows(rows, wanted, positives).toPandas()
        score = near["score"].to_numpy()
        least = -(-least_percent * score // 100)
        below = Searches(*shown, near["search"].to_numpy(), False, least, score)
        pairs = pd.DataFrame({"search": near.index, "anchor_id": shown[0][near["search"]], "positive_id": near["vec_id"], "positive_score": score})
        if not len(pairs):
            continue
        found = first_rows(rows, below, negatives).join(F.broadcast(spark.createDataFrame(pairs)), "search")
        found.select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(path)
    return spark.read.schema(columns).parquet(path)
