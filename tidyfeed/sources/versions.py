"""Dataset versions whose tables are published together.

A version is a label and a set of tables. The tables are written to a folder of their own first;
one small row appended to the list of publications then makes all of them visible at once. A run
that stops before that row leaves every earlier version as it was.

A version may build on another one. Its tables with a column seq then hold only the rows that the
other version lacks, and its table ``withdrawn`` the seq of each of the other's rows that is gone or
stored anew. Tables without seq are always whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidyfeed.sources.sinks import read_output, write_parquet

PUBLISHED_SCHEMA = "label string, run string, published_at timestamp, base string, dataset_version string"


def publish(
    spark: SparkSession, root: str, label: str, tables: Mapping[str, DataFrame],
    base: str | None = None, dataset_version: str | None = None,
) -> None:
    """Write ``tables`` in order and publish them as the version ``label``, in place of an earlier one.

    base: label of the published version that this one builds on; ``tables`` then hold changes. A
    later publication under that label does not alter this version.
    dataset_version: what the column of that name reads as on every row of the version.
    """
    base_run = None if base is None else latest_publications(spark, root)[base].run
    run = uuid.uuid4().hex
    for name, table in tables.items():
        write_parquet(table, f"{root}/tables/{run}/{name}")
    entry = spark.range(1, numPartitions=1).select(
        F.lit(label).alias("label"), F.lit(run).alias("run"), F.current_timestamp().alias("published_at"),
        F.lit(base_run).cast("string").alias("base"), F.lit(dataset_version).cast("string").alias("dataset_version"),
    )
    entry.write.mode("append").parquet(f"{root}/published")


def empty_superseded(spark: SparkSession, root: str) -> None:
    """Leave no rows in the tables of publications that a later one under the same label replaced.

    An erased row must not survive in an earlier copy. The tables stay, without rows. Those that a
    current version builds on keep their rows.
    """
    runs = spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{root}/published").select("run").distinct().collect()
    current = {folder for folders in lineages(spark, root).values() for folder in folders}
    for folder in sorted({f"{root}/tables/{r.run}" for r in runs} - current):
        for table in table_names(spark, folder):
            held = spark.read.parquet(f"{folder}/{table}")
            if not held.isEmpty():
                write_parquet(spark.createDataFrame([], held.schema), f"{folder}/{table}")


def table_names(spark: SparkSession, folder: str) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return [f.getPath().getName() for f in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)]


def latest_publications(spark: SparkSession, root: str) -> dict[str, Row]:
    """Per published label, in order, its current publication: run, base and dataset_version."""
    entries = read_output(spark, f"{root}/published", PUBLISHED_SCHEMA)
    if entries is None:
        return {}
    latest = entries.groupBy("label").agg(F.max(F.struct("published_at", "run", "base", "dataset_version")).alias("it"))
    return {r.label: r.it for r in latest.orderBy("label").collect()}


def lineages(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """Each published label and the folders that its rows come from, the one it starts from first."""
    current = latest_publications(spark, root)
    if not current:
        return {}
    bases = {r.run: r.base for r in spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{root}/published").collect()}
    found = {}
    for label, entry in current.items():
        runs = [entry.run]
        while bases[runs[-1]] is not None:
            runs.append(bases[runs[-1]])
        found[label] = [f"{root}/tables/{run}" for run in reversed(runs)]
    return found


def read_tables(spark: SparkSession, folders: list[str], table: str, schema: StructType | str) -> DataFrame:
    """The rows that ``table`` has in each of ``folders``, with ``at``, the folder's place in the list."""
    parts = [spark.read.schema(schema).parquet(f"{f}/{table}").withColumn("at", F.lit(i)) for i, f in enumerate(folders)]
    return reduce(DataFrame.unionByName, parts)


def read_version(
    spark: SparkSession, root: str, table: str, schema: StructType | str, label: str | None = None,
    pick: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """A table of the version ``label``, or of the current version: the one with the greatest label.

    pick: takes the wanted rows from all stored ones, before those that are gone are left out. It keeps
    every column.
    """
    versions = lineages(spark, root)
    label = label or max(versions, default=None)
    if label not in versions:
        raise LookupError(f"no version {label!r} is published under {root}")
    folders = versions[label]
    whole = spark.read.schema(schema).parquet(f"{folders[-1]}/{table}")
    if len(folders) == 1 or "seq" not in whole.columns:
        return pick(whole)
    withdrawn = read_tables(spark, folders[1:], "withdrawn", "seq long").groupBy("seq").agg(F.max(F.col("at") + 1).alias("last"))
    rows, gone = pick(read_tables(spark, folders, table, schema)).alias("rows"), withdrawn.alias("gone")
    kept = rows.join(gone, (F.col("rows.seq") == F.col("gone.seq")) & (F.col("at") < F.col("last")), "left_anti").drop("at")
    stamp = latest_publications(spark, root)[label].dataset_version
    return kept.withColumn("dataset_version", F.lit(stamp)) if stamp and "dataset_version" in kept.columns else kept
