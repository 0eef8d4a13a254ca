"""Exact n-gram Jaccard join of whole documents, by adaptive prefixes with several matches.

All shingles have one global order, rare ones first. Two sets that are similar enough share
at least l shingles in their l-prefixes, so a document may lengthen its prefix and ask for
more matches in return; it takes the l whose estimated candidates cost least. Only documents
that can have a partner at all get that far: whose first shingles are not all their own.

Documents with equal sets are one node. Links are looked for against a leader in each list
of documents that share a shingle, and what is linked is merged; only pairs that are still
apart then are compared one by one. So a large group of copies is never paired off in full,
and no link that joins two groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.llm.components import connected
from tidyfeed.llm.shingles import mixed, shingle_sets
from tidyfeed.llm.staging import read_table, small_side, staged

MOST_MATCHES = 4
LEADER_ROUNDS = 2
LEADERS = 3
#: Sets without a partner are taken out this many times; each time, shingles lose holders.
PEELINGS = 2
#: A verification costs about as much as reading this many entries of a shingle's list.
VERIFY_COST = 20
OTHER = {"node": "other", "n": "other_n", "own": "other_own", "component": "other_component"}


def fingerprint(shingles: np.ndarray) -> int:
    """A signed 64-bit fingerprint of a set."""
    return int(mixed(shingles.sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def low_hashes(percent: int) -> int:
    """Signed hashes below this bound are enough to tell whose shingles are all their own, with a tenth of all to spare."""
    return int(((100 - percent) / 100 + 0.1) * 2**64) - 2**63


def signed(shingles: np.ndarray) -> np.ndarray:
    """The same hashes as signed numbers in the same order."""
    return (shingles ^ np.uint64(1 << 63)).view(np.int64)


def lists(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int64), *rows])))


def with_sets(documents: DataFrame, width: int, below: int | None) -> DataFrame:
    """doc_id, node (the fingerprint of the set, null if empty), n_shingles and the sorted shingles.

    ``below`` keeps the shingles under a bound only; None keeps all.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1000):
                batch = whole.slice(start, 1000)
                sets = list(shingle_sets(batch.column(1), width))
                kept = [signed(s) for s in sets]
                if below is not None:
                    kept = [s[: np.searchsorted(s, below)] for s in kept]
                nodes = pa.array([fingerprint(s) if len(s) else None for s in sets], pa.int64())
                counts = pa.array([len(s) for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0), nodes, counts, lists(kept)], ["doc_id", "node", "n", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(rows, "doc_id long, node long, n long, shingles array<long>")


def needed(n: Column, percent: int) -> Column:
    """How many shingles a set of ``n`` shares with any partner at least."""
    return F.ceil(n * percent / 100)


def with_possible_partner(sets: DataFrame, percent: int) -> DataFrame:
    """Nodes that are not ruled out by shingles that no other set holds.

    A set with more shingles of its own than it may differ in has no partner. Counting the
    low hashes is enough to tell for nearly all documents.
    """
    held = sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
    own = held.agg(F.min("node").alias("node"), F.max("node").alias("other")).where("node = other")
    alone = own.groupBy("node").agg(F.count("*").alias("own"))
    nodes = sets.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"))
    may_differ = F.col("n") - needed(F.col("n"), percent)
    return nodes.join(alone, "node", "left").where(F.coalesce("own", F.lit(0)) <= may_differ).select("doc_id", "node")


def with_own_counts(sets: DataFrame, percent: int) -> DataFrame:
    """``sets`` with own, how many shingles no other set holds; sets with too many for any partner are left out."""
    held = sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
    alone = held.agg(F.min("node").alias("node"), F.count("*").alias("holders")).where("holders = 1")
    own = alone.groupBy("node").agg(F.count("*").alias("own"))
    counted = sets.select("node", "n", "shingles").join(own, "node", "left").withColumn("own", F.coalesce("own", F.lit(0)))
    return counted.where(F.col("own") <= F.col("n") - needed(F.col("n"), percent))


def required(total: Column, percent: int) -> Column:
    """How many shingles two sets with ``total`` shingles together must share to link."""
    return F.ceil(total * percent / (100 + percent))


def prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """A row per node and shared shingle of its prefix: shingle, node, n, own, at (its place in the order) and matches (its l).

    A node's own shingles come first and match nothing, so only the places after them are listed.
    """
    n, need = F.col("n"), needed(F.col("n"), percent)
    entries = sets.select("node", "n", F.explode("shingles").alias("shingle"))
    holders = entries.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    ordered = entries.join(holders, "shingle").groupBy("node", "n").agg(F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("entries"))
    possible = ordered.withColumn("own", n - F.size("entries")).where(F.col("own") <= n - need)

    def first(places: Column) -> Column:
        return F.slice("entries", 1, F.greatest(places - F.col("own"), F.lit(0)).cast("int"))

    def cost(matches: int) -> Column:
        alike = first(n - required(2 * n, percent) + matches)
        others = F.aggregate(alike, F.lit(0).cast("long"), lambda total, e: total + e.holders - 1)
        return F.when(need >= matches, others * (1 + VERIFY_COST / matches)).otherwise(float("inf"))

    costs = F.array(*(F.struct(cost(m).alias("cost"), F.lit(m).alias("matches")) for m in range(1, MOST_MATCHES + 1)))
    chosen = staged(possible.withColumn("matches", F.array_min(costs).matches), "prefixes")
    held = chosen.select("node", "n", "own", "matches", F.posexplode(first(n - need + F.col("matches"))).alias("place", "entry"))
    return held.select("entry.shingle", "node", "n", "own", (F.col("own") + F.col("place") + 1).alias("at"), "matches")


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, compared in full."""
    sides = [sets.select(F.col("node").alias(side), F.col("shingles").alias(f"{side}_set")) for side in ("a", "b")]
    common = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - common
    return pairs.join(sides[0], "a").join(sides[1], "b").where(common * 100 >= union * percent).select("a", "b")


def may_link(percent: int) -> Column:
    """Whether two sets could be similar enough, by their sizes and the shingles that only they hold."""
    common = F.least(F.col("n") - F.col("own"), F.col("other_n") - F.col("other_own"))
    return common * 100 >= (F.col("n") + F.col("other_n") - common) * percent


def open_lists(entries: DataFrame, components: DataFrame | None) -> DataFrame:
    """``entries`` with their components, without shingles whose holders are all in one; ``major`` is the largest."""
    if components is not None:
        joined = entries.join(components, "node", "left")
        entries = joined.withColumn("component", F.coalesce("component", "node"))
    else:
        entries = entries.withColumn("component", F.col("node"))
    per_component = entries.groupBy("shingle", "component").agg(F.count("*").alias("held"))
    spread = per_component.groupBy("shingle").agg(F.max_by("component", F.struct("held", "component")).alias("major"), F.count("*").alias("parts"))
    return staged(entries.join(spread.where("parts > 1").drop("parts"), "shingle"), "open-lists")


def leader_pairs(entries: DataFrame, percent: int, number: int) -> DataFrame:
    """Each node with leaders of the lists it is in, the ones it shares most lists with.

    In the first round, the node with the fewest shingles of its own leads a list: the text that
    others were copied from. Other leaders are drawn by hash.
    """
    lead = F.struct("node", "n", "own", "component")
    ranks = [F.struct("own", "node")] * (number == 0) + [F.xxhash64("node", F.lit(LEADERS * number + i)) for i in range(LEADERS)]
    leaders = entries.groupBy("shingle").agg(F.array_distinct(F.array(*(F.min_by(lead, r) for r in ranks))).alias("leaders"))
    named = leaders.select("shingle", F.explode("leaders").alias("lead")).select(
        "shingle", *(F.col(f"lead.{name}").alias(other) for name, other in OTHER.items())
    )
    apart = F.col("component") != F.col("other_component")
    shared = entries.join(named, "shingle").where(may_link(percent) & apart).groupBy("node", "other").count()
    best = F.slice(F.sort_array(F.collect_list(F.struct("count", "other")), asc=False), 1, LEADERS)
    return shared.groupBy(F.col("node").alias("a")).agg(best.alias("best")).select("a", F.explode("best.other").alias("b"))


def remaining_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """All pairs of different components that share enough shingles of their prefixes.

    The sizes of a pair tell how many shingles it must share, and so how long both prefixes are.
    """
    minor = entries.where("component != major")
    other = entries.select(
        "shingle",
        *(F.col(name).alias(other) for name, other in OTHER.items()),
        F.col("at").alias("other_at"),
        F.col("matches").alias("other_matches"),
        (F.col("component") == F.col("major")).alias("in_major"),
    )
    apart = (F.col("component") != F.col("other_component")) & (F.col("in_major") | (F.col("node") < F.col("other")))
    spare = F.least("matches", "other_matches") - required(F.col("n") + F.col("other_n"), percent)
    in_both = (F.col("at") <= F.col("n") + spare) & (F.col("other_at") <= F.col("other_n") + spare)
    pairs = minor.drop("major").join(other, "shingle").where(apart & may_link(percent) & in_both)
    enough = F.count("*") >= F.min(F.least("matches", "other_matches"))
    a, b = F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")
    return pairs.groupBy(a, b).agg(enough.alias("enough")).where("enough").select("a", "b")


def linked_nodes(sets: DataFrame, percent: int) -> DataFrame:
    """node and component of all nodes of ``sets`` that are linked with another."""
    entries = staged(prefixes(sets, percent), "prefixes")
    links, components = None, None
    for number in range(LEADER_ROUNDS + 1):
        still_open = open_lists(entries, components)
        find = remaining_pairs(still_open, percent) if number == LEADER_ROUNDS else leader_pairs(still_open, percent, number)
        new = staged(verified(staged(find, "pairs"), sets, percent), "links")
        links = new if links is None else links.unionByName(new)
        components = connected(links)
    return components


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id for each row of ``documents`` (doc_id, text).

    Documents link when their sets of ``width``-word shingles have a Jaccard similarity of
    ``percent`` hundredths or more; component_id is the smallest doc_id that links lead to. A text
    with fewer words is one shingle. Null texts and texts without words have no shingle and no
    link. Repeated rows are in one component; an empty table gives no rows.
    """
    nodes = staged(with_sets(documents, width, low_hashes(percent)), "nodes")
    partners = small_side(staged(with_possible_partner(nodes.where("n > 0"), percent), "partners"))
    texts = documents.select("doc_id", "text").join(partners.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = staged(with_sets(texts, width, None).where("n > 0").drop("doc_id").dropDuplicates(["node"]), "sets")
    for _ in range(PEELINGS):
        sets = staged(with_own_counts(sets, percent), "sets")
    components = linked_nodes(sets, percent)
    placed = nodes.drop("shingles").join(small_side(components), "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = staged(placed, "nodes")
    groups = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows"))
    named = placed.join(small_side(groups.where("rows > 1").drop("rows")), "component", "left")
    return named.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id"))


def without_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, the one with the smallest doc_id.

    Texts without words all stay, and so do different texts that share a doc_id or have none.
    """
    ids = documents.groupBy("doc_id").count()
    if not ids.where("count > 1 or doc_id is null").isEmpty():
        return without_near_duplicate_rows(documents, width, percent)
    groups = near_duplicate_groups(documents, width, percent)
    dropped = staged(groups.where("doc_id != component_id").select("doc_id"), "dropped")
    return documents.join(small_side(dropped), "doc_id", "left_anti").select(*documents.columns)


def without_near_duplicate_rows(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The same for a table whose doc_ids do not tell its rows apart: rows are numbered, and the numbers stand for them."""
    packed = F.struct(*documents.columns).alias("document")
    rows = staged(documents.select(F.monotonically_increasing_id().alias("doc_id"), "text", packed), "rows")
    groups = staged(near_duplicate_groups(rows, width, percent), "groups")
    own = rows.select("doc_id", F.col("document.doc_id").alias("own"))
    rank = F.struct(F.isnull("own"), "own", "doc_id")
    first = groups.join(own, "doc_id").groupBy("component_id").agg(F.min_by("doc_id", rank).alias("first"), F.count("*").alias("rows"))
    repeated = small_side(staged(first.where("rows > 1").drop("rows"), "groups"))
    dropped = staged(groups.join(repeated, "component_id").where("doc_id != first").select("doc_id"), "dropped")
    return rows.join(small_side(dropped), "doc_id", "left_anti").select("document.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents grouped by three-word shingles at a similarity of 0.9."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), width=3, percent=90)
