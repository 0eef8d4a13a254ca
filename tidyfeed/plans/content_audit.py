"""An audit of a validate-first run's stored outputs by their content.

Counting rows does not show that one was lost and another stored twice. Here every row counts:
the outputs' checksums are compared with those of the rows that the run must give. A checksum is a
sum over rows, so it doesn't depend on their order and needs no exchange of rows. Only where
checksums differ are rows compared one by one.

What a run must give is worked out once and kept as a manifest: a short fingerprint per row. Any
number of audits of the same feed can use it.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.functions.patterns import DATASET_VERSION
from tidyfeed.operators.annotate import annotate_validate_first, training_columns
from tidyfeed.plans.jobs import ACCEPTED_SCHEMA, REJECTED_VALIDATE_FIRST_SCHEMA
from tidyfeed.sources.sinks import write_parquet
from tidyfeed.sources.tables import RAW_REVIEW_COLUMNS
from tidyfeed.workspace import new_run_dir

#: Rows are checked in so many parts by seq. Only parts that differ are compared row by row.
PARTS = 1024
MANIFEST_SCHEMA = "output string, seq long, fingerprint binary"


class AlteredOutputError(RuntimeError):
    """A stored output does not hold what the run must have written."""


def fingerprint(columns: Mapping[str, Column]) -> Column:
    """SHA-256 over ``columns`` by name; a null differs from every value and equals another null."""
    return F.unhex(F.sha2(F.to_json(F.struct(*[columns[name].alias(name) for name in sorted(columns)])), 256))


def fingerprints(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """output, seq and fingerprint of every row of both outputs."""
    return reduce(DataFrame.unionByName, [
        frame.select(F.lit(name).alias("output"), "seq", fingerprint({c: F.col(c) for c in frame.columns}).alias("fingerprint"))
        for name, frame in (("accepted", accepted), ("rejected", rejected))
    ])


def checksums(rows: DataFrame) -> dict[tuple[str, int], tuple]:
    """Per output and part its rows and the sum of their fingerprints' first 60 bits."""
    number = F.conv(F.substring(F.hex("fingerprint"), 1, 15), 16, 10).cast("decimal(20,0)")
    parts = rows.groupBy("output", F.pmod("seq", F.lit(PARTS)).alias("part")).agg(F.count("*").alias("rows"), F.sum(number).alias("sum"))
    return {(r.output, r.part): (r.rows, r.sum) for r in parts.collect()}


def expected_rows(feed: DataFrame, version: str = DATASET_VERSION) -> DataFrame:
    """output, seq and fingerprint of every row that a validate-first run over ``feed`` must store."""
    accepted = fingerprint(training_columns(version))
    rejected = fingerprint({c: F.col(c) for c in (*RAW_REVIEW_COLUMNS, "reject_reasons")})
    kept = F.col("accepted")
    return annotate_validate_first(feed).select(
        F.when(kept, "accepted").otherwise("rejected").alias("output"), "seq", F.when(kept, accepted).otherwise(rejected).alias("fingerprint")
    )


def make_manifest(feed: DataFrame, version: str = DATASET_VERSION) -> DataFrame:
    """``expected_rows`` of ``feed``, worked out once and stored in a fresh folder."""
    path = new_run_dir(feed.sparkSession, "audit_manifest")
    write_parquet(expected_rows(feed, version), path)
    return feed.sparkSession.read.schema(MANIFEST_SCHEMA).parquet(path)


def audit_contents(
    feed: DataFrame, accepted: DataFrame, rejected: DataFrame, version: str = DATASET_VERSION, manifest: DataFrame | None = None
) -> DataFrame:
    """One row per seq and output that isn't stored exactly once and unaltered.

    Columns: seq, output, problem and copies, how often the row is stored. Problems: ``missing``,
    ``repeated``, ``altered``, and ``unexpected`` for a row that doesn't belong into the output.
    ``manifest`` is that of ``feed`` and ``version``, if there is one already (see ``make_manifest``).
    """
    due, stored = make_manifest(feed, version) if manifest is None else manifest, fingerprints(accepted, rejected)
    ours, theirs = checksums(due), checksums(stored)
    parts = sorted({part for output, part in ours.keys() | theirs.keys() if ours.get((output, part)) != theirs.get((output, part))})
    # At most PARTS numbers; none if the outputs are whole.
    due, stored = [f.where(F.pmod("seq", F.lit(PARTS)).isin(parts)) for f in (due, stored)]
    both = due.withColumn("is_due", F.lit(1)).unionByName(stored.withColumn("is_due", F.lit(0)))
    print_due = F.max(F.when(F.col("is_due") == 1, F.col("fingerprint")))
    found = both.groupBy("seq", "output").agg(
        F.sum("is_due").alias("due"), F.sum(1 - F.col("is_due")).alias("copies"), print_due.alias("print_due"),
        F.min(F.when(F.col("is_due") == 0, F.col("fingerprint"))).alias("print_stored"),
    )
    problem = (
        F.when(F.col("due") == 0, "unexpected").when(F.col("copies") == 0, "missing")
        .when(F.col("copies") > 1, "repeated").when(F.col("print_due") != F.col("print_stored"), "altered")
    )
    return found.select("seq", "output", problem.alias("problem"), "copies").where("problem is not null")


def read_outputs(spark: SparkSession, accepted: str, rejected: str) -> tuple[DataFrame, DataFrame]:
    """The Parquet outputs of a validate-first run."""
    return spark.read.schema(ACCEPTED_SCHEMA).parquet(accepted), spark.read.schema(REJECTED_VALIDATE_FIRST_SCHEMA).parquet(rejected)


def require_whole_outputs(
    feed: DataFrame, accepted: DataFrame, rejected: DataFrame, version: str = DATASET_VERSION, manifest: DataFrame | None = None
) -> None:
    """Raise ``AlteredOutputError`` naming the first rows that ``audit_contents`` finds."""
    found = audit_contents(feed, accepted, rejected, version, manifest).orderBy("seq").limit(5).collect()
    if found:
        raise AlteredOutputError("; ".join(f"seq {r.seq} {r.problem} in {r.output}" for r in found))
