from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tidyfeed.llm.sharding import balanced_shards, propagated


def test_shards_are_even_without_gaps_and_copies_stay_together(as_documents):
    texts = [f"copied {i % 12}" for i in range(60)] + [f"single {i}" for i in range(140)] + [None, "", "x" * 100_000]
    clashing = {name: F.lit("mine") for name in ("size", "link", "shard", "free", "copies")}
    found = balanced_shards(as_documents(texts).withColumns(clashing), shards=8).collect()
    slots, shards_of = defaultdict(list), defaultdict(set)
    for row in found:
        text = texts[row.doc_id] or ""
        assert (row["size"], row.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        slots[row.shard].append(row.slot)
        shards_of[text].add(row.shard)
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) and len(s) in (25, 26) for s in slots.values())
    assert all(len(s) == 1 for s in shards_of.values())


def test_a_group_larger_than_a_shard_is_split_and_sizes_stay_even(as_documents):
    found = balanced_shards(as_documents(["hot"] * 50 + [f"t{i}" for i in range(30)]), shards=8).collect()
    assert set(Counter(r.shard for r in found).values()) == {10}


def test_few_repeated_and_no_rows(as_documents):
    rows = balanced_shards(as_documents([(1, "a"), (1, "a"), (None, "b")]), shards=8).collect()
    assert len(rows) == 3 and max(Counter(r.shard for r in rows).values()) == 1
    assert balanced_shards(as_documents(["x"]).limit(0)).count() == 0


def test_small_groups_stay_whole_beside_one_larger_than_a_shard(as_documents):
    texts = ["hot"] * 400 + [f"copied {i % 200}" for i in range(600)] + [f"single {i}" for i in range(200)]
    shards_of, sizes = defaultdict(set), Counter()
    for row in balanced_shards(as_documents(texts), shards=8).collect():
        shards_of[texts[row.doc_id]].add(row.shard)
        sizes[row.shard] += 1
    assert set(sizes.values()) == {150}
    assert [text for text, shards in shards_of.items() if len(shards) > 1] == ["hot"]


def test_refused_groups_go_to_another_shard_with_room(spark):
    """All want shard 0 first; only one way leaves every group whole."""
    sizes = [7, 7, 7, 3, 3, 2]
    rows = [(i, 0, copies, {0: copies}) for i, copies in enumerate(sizes)]
    groups = spark.createDataFrame(rows, "link long, part int, copies long, votes map<int, long>")
    taken = Counter()
    for row in propagated(groups, {0: 10, 1: 10, 2: 10}).collect():
        taken[row.home] += row.copies
    assert sum(taken.values()) == sum(sizes) and set(taken) == {0, 1, 2} and max(taken.values()) <= 10


def test_groups_stay_where_most_of_their_documents_are(spark):
    groups = spark.createDataFrame([(i, 0, 5, {i % 4: 3, (i + 1) % 4: 2}) for i in range(40)], "link long, part int, copies long, votes map<int, long>")
    homes = propagated(groups, {s: 60 for s in range(4)}).collect()
    assert all(row.home == row.link % 4 for row in homes)
