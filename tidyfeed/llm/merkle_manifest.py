"""A Merkle tree over a dataset's records, with a proof for every record.

The records of a tree (one per source, say) lie in order in blocks of 256. A block hashes its
own part of the tree. The blocks then exchange roots as in a butterfly network: in each
round, 16 blocks that hold the same place in neighbouring subtrees swap their subtrees'
roots, and each of them computes the common ancestor for itself. After the last round every
block knows the siblings on its whole way to the root, so nothing is sent down again. The
roots of the trees are the records of one more tree, made in the same way.

Digests are lower-case hex text. Up to 16 consecutive nodes give the next one: the SHA-256 of
their digests in a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyfeed.llm.staging import small_side, staged

FANOUT = 16
BLOCK = FANOUT * FANOUT
LEVEL = "struct<at:int,siblings:array<string>>"


def record_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a record: each value's UTF-8 length, a colon and the value, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def joined_digest(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def level(run: Column, at: Column) -> Column:
    """One step of a proof: the place in the run, and the other digests of the run in order."""
    others = F.filter(run, lambda _, i: i != at)
    return F.struct(at.cast("int").alias("at"), others.alias("siblings")).cast(LEVEL)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` gives with the siblings of ``proof``."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: joined_digest(
            F.concat(F.slice(step.siblings, 1, step.at), F.array(node), F.slice(step.siblings, step.at + 1, FANOUT))
        ),
    )


def positioned(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, key, leaf, kept) with each one's position in its tree and the tree's size.

    Rows are sorted by range, so a tree of any size is spread over many tasks. Row numbers grow by
    one within a task; what lies before a task's part of a tree is added from the tasks' counts.
    """
    slim = staged(leaves, "leaves")
    order = ["tree", "key", "leaf"]
    parts = max(slim.sparkSession.sparkContext.defaultParallelism, slim.count() // 1_000_000 + 1)
    ranged = slim.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    row = F.monotonically_increasing_id()
    numbered = staged(ranged.select("*", F.shiftright(row, 33).alias("part"), row.alias("row")), "sorted_leaves")
    pieces = numbered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = pieces.select(
        F.col("tree").alias("of"), F.col("part").alias("in"), (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(tree).alias("size"),
    )
    found = numbered.join(small_side(starts), F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
    return found.select("tree", "key", "leaf", "kept", (F.col("row") + F.col("shift")).alias("position"), "size")


def tree_blocks(leaves: DataFrame) -> DataFrame:
    """One row per block: tree, size, block, members in order, runs, root and path.

    ``runs`` are the digests one level above the members, ``root`` is that of the whole tree, and
    ``path`` holds the siblings above the block. Blocks have 256 members, the last of a tree fewer.
    """
    member = F.struct("position", "key", "leaf", "kept")
    grouped = (
        positioned(leaves)
        .groupBy("tree", "size", F.floor(F.col("position") / BLOCK).alias("block"))
        .agg(F.array_sort(F.collect_list(member)).alias("members"))
    )
    digests = F.col("members.leaf")
    starts = F.sequence(F.lit(0), F.size(digests) - 1, F.lit(FANOUT))
    runs = F.transform(starts, lambda i: joined_digest(F.slice(digests, i + 1, FANOUT)))
    with_runs = grouped.withColumn("runs", F.when(F.col("size") > 1, runs).otherwise(digests))
    top = F.when(F.col("size") > FANOUT, joined_digest(F.col("runs"))).otherwise(F.col("runs")[0])
    whole = staged(with_runs.withColumn("root", top), "manifest_blocks")

    nodes = whole.select("tree", "size", "block", "root", F.array().cast(f"array<{LEVEL}>").alias("path"))
    most = whole.agg(F.max("size")).first()[0] or 0
    step = 1
    while step * BLOCK < most:
        nodes = exchanged(nodes, step)
        step *= FANOUT
    nodes = nodes.select(F.col("tree").alias("of"), F.col("block").alias("in"), "root", "path")
    same = F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in"))
    return whole.drop("root").join(nodes, same).drop("of", "in")


def exchanged(nodes: DataFrame, step: int) -> DataFrame:
    """One round: ``root`` becomes that of 16 * ``step`` blocks, and ``path`` grows by one level.

    Blocks with the same place in 16 neighbouring subtrees meet. The last subtree of a tree may
    lack places; its blocks then also answer for the missing ones.
    """
    blocks = F.ceil(F.col("size") / BLOCK)
    subtree, place = F.floor(F.col("block") / step), F.col("block") % step
    last = subtree == F.floor((blocks - 1) / step)
    held = blocks - subtree * step
    stands_in = last & (held < step) & (subtree % FANOUT > 0)
    places = F.when(stands_in, F.sequence(place, F.lit(step - 1).cast("long"), held)).otherwise(F.array(place))
    offers = nodes.select(
        "*", (subtree % FANOUT).alias("at"), F.floor(subtree / FANOUT).alias("above"), place.alias("own"), F.explode(places).alias("place")
    )
    run = Window.partitionBy("tree", "above", "place").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    met = offers.withColumn("run", F.collect_list("root").over(run)).where("place = own")
    grows = blocks > step
    return met.select(
        "tree", "size", "block",
        F.when(grows, joined_digest(F.col("run"))).otherwise(F.col("root")).alias("root"),
        F.when(grows, F.array_append("path", level(F.col("run"), F.col("at")))).otherwise(F.col("path")).alias("path"),
    )


def manifest(records: DataFrame, tree: Column, key: Column, leaf: Column, keep: Sequence[str] = ()) -> DataFrame:
    """The manifest of ``records`` in blocks: one tree per value of ``tree``, and one over their roots.

    Columns: tree, size, block, members (position, key, leaf, and ``keep`` as ``kept``), runs,
    subroot, root and path, the siblings above the block. Texts are hashed where they are read;
    only digests, keys and kept columns are moved.

    Members of a tree ascend by ``key``, nulls first, and by digest where keys are equal, so
    repeated rows are members of their own. A null ``tree`` is a tree, the first one. An empty
    table has no blocks. ``records`` may have columns of any name.
    """
    kept = F.struct(*keep) if keep else F.struct(F.lit(None).cast("string").alias("nothing"))
    leaves = records.select(tree.alias("tree"), key.alias("key"), leaf.alias("leaf"), kept.alias("kept"))
    blocks = tree_blocks(leaves).withColumnRenamed("root", "subroot")
    roots = blocks.where("block = 0").select(
        F.lit(0).alias("tree"), F.col("tree").alias("key"), F.col("subroot").alias("leaf"), F.struct("size").alias("kept")
    )
    above = members(tree_blocks(roots)).select(F.col("key").alias("of"), F.col("proof").alias("above"), "root")
    joined = blocks.join(small_side(above, 10_000), F.col("tree").eqNullSafe(F.col("of")))
    return joined.withColumn("path", F.concat("path", "above")).drop("of", "above")


def members(blocks: DataFrame) -> DataFrame:
    """One row per member of ``blocks``: their columns, key, leaf, kept, and the ``proof`` from leaf to root."""
    digests = F.col("members.leaf")
    none = F.array().cast(f"array<{LEVEL}>")

    def inside(member: Column, i: Column) -> Column:
        run = F.floor(i / FANOUT).cast("int")
        first = F.when(F.col("size") > 1, F.array(level(F.slice(digests, run * FANOUT + 1, FANOUT), i % FANOUT)))
        second = F.when(F.col("size") > FANOUT, F.array(level(F.col("runs"), run)))
        return F.struct(member.alias("member"), F.concat(F.coalesce(first, none), F.coalesce(second, none)).alias("inside"))

    others = [c for c in blocks.columns if c not in ("members", "runs", "path")]
    spread = blocks.select(*others, "path", F.explode(F.transform("members", inside)).alias("m"))
    return spread.select(
        *others, "m.member.key", "m.member.leaf", "m.member.kept", F.concat("m.inside", "path").alias("proof")
    )


def verified_documents(documents: DataFrame, arrived: str) -> DataFrame:
    """Whether each document's text that ``arrived`` holds is the one in the manifest of ``documents``.

    Returns per document doc_id, its leaf, the subroot of its source, the root, proof_sha256 (the
    siblings' digests in a row, hashed), folded_root (what the arrived text gives with those
    siblings) and verified. Null values are part of a record like any other.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    claims = documents.select(
        "doc_id", "source", record_digest([*fields, F.col("text")]).alias("leaf"),
        record_digest([*fields, F.col(arrived)]).alias("claimed"),
    )
    proven = members(manifest(claims, F.col("source"), F.col("doc_id"), F.col("leaf"), keep=["claimed"]))
    siblings = F.flatten(F.transform("proof", lambda step: step.siblings))
    return proven.select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root",
        joined_digest(siblings).alias("proof_sha256"),
        folded(F.col("kept.claimed"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
