"""Balanced label propagation: documents with equal texts gather in one shard, and shards stay even.

Documents start on shards dealt by hash. In each round every group of copies that is still apart
asks for the shard that holds most of its documents, among those with room for all of them. A
shard admits whole groups up to its quota, large ones first, and the others ask elsewhere in the
next round. Documents without copies are free to go anywhere, so they fill the shards up to one size.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidyfeed.llm.staging import read_table, small_side, staged

ROWS_PER_BUCKET = 50_000
log = logging.getLogger(__name__)
#: So many groups of a size may move to the shard they wish for.
ADMITTED = pa.schema([("copies", pa.int64()), ("wish", pa.int32()), ("groups", pa.int64())])


def share(seed: int) -> Column:
    """An even draw from [0, 1) that belongs to a document and a seed."""
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)


def by_shard(values: dict[int, float], shard: Column) -> Column:
    """The value of each row's shard; there are only as many values as shards."""
    return F.element_at(F.create_map(*(F.lit(x) for item in sorted(values.items()) for x in item)), shard)


def even_sizes(total: int, shards: int) -> dict[int, int]:
    return {s: total // shards + (s < total % shards) for s in range(shards)}


def admitted(asked: dict[tuple[int, int], int], room: dict[int, int]) -> list[dict[str, int]]:
    """How many of the groups in ``asked``, counted by copies and wished shard, are let in; ``room`` shrinks with them."""
    result = []
    for copies, wish in sorted(asked, reverse=True):
        groups = min(asked[copies, wish], room[wish] // copies)
        if groups:
            room[wish] -= groups * copies
            result.append({"copies": copies, "wish": wish, "groups": groups})
    return result


def numbered(rows: DataFrame, total: int, within: Sequence[str], first: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``rows`` with each row's place among those with equal ``within``, counted from 0 and ordered by ``first``.

    Rows are numbered inside buckets of bounded size, and each bucket starts where the ones
    before it end, so no task sorts all rows of a kind.
    """
    bucketed = rows.withColumn("bucket", F.pmod(F.xxhash64(order[0]), F.lit(16 + total // ROWS_PER_BUCKET)))
    keys = [*within, *first, "bucket"]
    before = Window.partitionBy(*within).orderBy(*first, "bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = bucketed.groupBy(keys).count().withColumn("start", F.coalesce(F.sum("count").over(before), F.lit(0)))
    row = F.row_number().over(Window.partitionBy(keys).orderBy(*order))
    return (
        bucketed.withColumn("row", row)
        .join(small_side(starts.drop("count")), keys)
        .withColumn("place", F.col("start") + F.col("row") - 1)
        .drop("bucket", "row", "start")
    )


def propagated(groups: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """``groups`` (link, part, copies, votes) with home, the shard that took them whole, null if none can.

    A shard that refuses a group has less room than the group needs, so no group asks a shard
    twice and there are at most as many rounds as shards. The driver sees one number per size of
    group and shard; n documents have no more than the root of 2 n sizes.
    """
    room, groups = dict(sizes), groups.withColumn("home", F.lit(None).cast("int"))
    for turn in range(1, len(sizes) + 1):
        open_shards = [
            F.when(F.col("copies") <= free, F.struct(F.coalesce(F.col("votes")[s], F.lit(0)), F.xxhash64("link", F.lit(s)), F.lit(s).alias("shard")))
            for s, free in room.items()
        ]
        waiting = groups.where("home is null").withColumn("wish", F.array_max(F.array_compact(F.array(*open_shards))).shard)
        waiting = waiting.where("wish is not null").select("link", "part", "copies", "wish")
        asked = {(r.copies, r.wish): r["count"] for r in waiting.groupBy("copies", "wish").count().collect()}
        if not asked:
            break
        apart = sum(copies * n for (copies, _), n in asked.items())
        plan = groups.sparkSession.createDataFrame(pa.Table.from_pylist(admitted(asked, room), schema=ADMITTED))
        placed = numbered(waiting, sum(asked.values()), ["copies", "wish"], [], ["link", "part"]).join(F.broadcast(plan), ["copies", "wish"])
        moved = placed.where("place < groups").select("link", "part", "wish")
        groups = staged(
            groups.join(small_side(staged(moved, "shards")), ["link", "part"], "left").withColumn("home", F.coalesce("home", "wish")).drop("wish"), "shards"
        )
        log.info("round %d: %d linked documents asked for a shard; free places left: %s", turn, apart, room)
    return groups


def gathered(linked: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """``linked`` (doc_id, link, copies, shard, ...) with whole groups in a shard, and free, 1 for groups that no shard could take whole.

    A group larger than a shard is dealt into as few parts as fit, and each part is a group.
    """
    most = max(sizes.values())
    parts = F.when(F.col("copies") > most, F.floor(F.col("copies") / max(most, 1)) + 1).otherwise(1)
    linked = linked.withColumn("part", F.floor(share(1) * parts)).drop("copies")
    votes = linked.groupBy("link", "part", "shard").count()
    groups = votes.groupBy("link", "part").agg(
        F.sum("count").alias("copies"), F.map_from_entries(F.collect_list(F.struct("shard", "count"))).alias("votes")
    )
    homes = propagated(staged(groups, "shards"), sizes).select(
        "link", "part", F.coalesce("home", F.pmod(F.xxhash64("link"), F.lit(len(sizes))).cast("int")).alias("shard"),
        F.col("home").isNull().cast("int").alias("free"),
    )
    return linked.drop("shard").join(small_side(homes), ["link", "part"]).drop("part")


def evened(placed: DataFrame, counts: dict[int, int], shards: int) -> DataFrame:
    """``placed`` with shard and slot such that shard sizes differ by one row at most.

    The last rows of overfull shards, those free to go anywhere, go to the free slots.
    """
    quota = even_sizes(sum(counts.values()), shards)
    order: Callable[[dict[int, int]], dict[int, int]] = lambda sizes: dict(
        zip(range(shards), accumulate((sizes[s] for s in range(shards)), initial=0), strict=False)
    )
    over = order({s: max(0, counts[s] - quota[s]) for s in range(shards)})
    free = {s: max(0, quota[s] - counts[s]) for s in range(shards)}
    surplus = F.col("place") - by_shard(quota, F.col("shard")) + by_shard(over, F.col("shard"))
    target, slot = F.col("shard"), F.col("place")
    stays = F.col("place") < by_shard(quota, F.col("shard"))
    for s, start in order(free).items():
        here = ~stays & (surplus >= start) & (surplus < start + free[s])
        target = F.when(here, F.lit(s)).otherwise(target)
        slot = F.when(here, surplus - start + counts[s]).otherwise(slot)
    return placed.select("doc_id", "size", "text_crc32", target.alias("shard"), slot.cast("long").alias("slot"))


def balanced_shards(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Each row of ``documents`` (doc_id, text) with its size, text_crc32, shard and slot.

    Size is the text's UTF-8 bytes plus one. Shards hold equally many rows, or one more; slots
    count from 0 without gaps. Equal texts, null counting as empty, share a shard unless they are
    more than fit into one. Repeated rows each get a slot, and long texts are read whole. Other
    columns are not read. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = staged(
        documents.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text, F.octet_length(text)).alias("link"),
            F.floor(share(0) * shards).cast("int").alias("shard"),
        ),
        "shards",
    )
    total = rows.count()
    copies = small_side(staged(rows.groupBy("link").agg(F.count("*").alias("copies")).where("copies > 1"), "shards"))
    linked = gathered(rows.join(copies, "link"), even_sizes(total, shards))
    alone = rows.join(copies, "link", "left_anti").withColumn("free", F.lit(2))
    placed = staged(linked.unionByName(alone), "shards")
    counts = {s: 0 for s in range(shards)} | {r.shard: r["count"] for r in placed.groupBy("shard").count().collect()}
    return evened(numbered(placed, total, ["shard"], ["free"], ["doc_id", "size", "text_crc32"]), counts, shards)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents over eight shards of equally many rows, copies of a text together."""
    placed = balanced_shards(read_table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
