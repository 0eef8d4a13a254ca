from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tidyfeed.llm.merkle_manifest import folded, manifest, members, record_digest, verified_documents

DOCUMENTS = "doc_id long, source string, lang string, n_chars int, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climbed(nodes):
    """Root of a list of digests, and each one's siblings on the way, by plain loops."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for own, place in zip(siblings, at, strict=True):
            run = place // 16 * 16
            own += [n for i, n in enumerate(nodes[run : run + 16], run) if i != place]
        at = [place // 16 for place in at]
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], siblings


def expected(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        trees.setdefault(row[1], []).append((row[0], leaf_of(*row)))
    tops = {source: climbed([leaf for _, leaf in leaves]) for source, leaves in trees.items()}
    root, above = climbed([top for top, _ in tops.values()])
    return {
        (i, leaf, tops[source][0], root, digest(*own, *upper))
        for (source, leaves), upper in zip(trees.items(), above, strict=True)
        for (i, leaf), own in zip(leaves, tops[source][1], strict=True)
    }


def test_manifest_equals_plain_loops(spark):
    """Trees of 1 to 9,000 records: one with a ragged last subtree of blocks, more than 16 of them in all."""
    sizes = {"hot": 9000, None: 4097, "é": 257, "one": 1, "run": 16, "more": 17} | {f"s{i}": i + 1 for i in range(14)}
    rows, next_id = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            rows.append((next_id * 7919 % 100003, source, None if next_id % 5 == 0 else "en", next_id, None if next_id % 11 == 0 else f"text {next_id} ü"))
            next_id += 1
    documents = spark.createDataFrame(rows, DOCUMENTS).repartition(5)
    arrived = documents.withColumn("arrived", F.when(F.col("n_chars") % 3 == 0, F.upper("text")).otherwise(F.col("text")))
    found = verified_documents(arrived, "arrived").collect()
    assert {tuple(r)[:5] for r in found} == expected(rows) and len(found) == len(rows)
    changed = {r[0] for r in rows if r[3] % 3 == 0 and r[4] is not None}
    assert {r.doc_id for r in found if not r.verified} == changed


def test_single_repeated_and_no_records(spark):
    documents = spark.createDataFrame([(1, "a", "en", 1, "x")], DOCUMENTS)
    row = verified_documents(documents, "text").first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == digest("")
    twice = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "k long, kept string")
    blocks = manifest(twice, F.lit(None).cast("string"), F.col("k"), record_digest([F.col("k"), F.col("kept")]), keep=["kept"])
    rows = members(blocks).withColumn("up", folded(F.col("leaf"), F.col("proof"))).collect()
    assert [r.kept.kept for r in sorted(rows, key=lambda r: r.key or 0)] == ["b", "a", "a"]
    assert all(r.up == r.root for r in rows)
    assert verified_documents(documents.limit(0), "text").count() == 0
