"""Writers and readers of curated outputs.

Every writer replaces its target wholly (``overwrite``), so rerunning a job
after a stop leaves exactly one run's outputs. Paths are always the caller's.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_jsonl(frame: DataFrame, path: str) -> None:
    """JSON Lines part files; null fields are written out as ``null``."""
    frame.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def write_json_object(frame: DataFrame, path: str) -> None:
    """A one-row frame as a single JSON object in a single part file."""
    frame.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def write_parquet(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    max_records_per_file: int | None = None,
) -> None:
    """Parquet, optionally one folder per value of ``partition_by``."""
    writer = frame.write.mode("overwrite")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_output(frame: DataFrame, path: str, fmt: str) -> None:
    if fmt == "json":
        write_jsonl(frame, path)
    elif fmt == "parquet":
        write_parquet(frame, path)
    elif fmt == "text":
        frame.write.mode("overwrite").text(path)
    else:
        raise ValueError(f"unknown output format {fmt!r}")


def write_line_files(lines: DataFrame, folder: str) -> None:
    """Lay ``lines`` out below ``folder`` as they land: one UTF-8 file per ``file_name``, in order of line_no.

    Every line ends with a line feed. Spark names its own part files, so each is moved to its place
    after it is written. A file is written by one task.
    """
    spark = lines.sparkSession
    parts = f"{folder.rstrip('/')}/.parts-{uuid.uuid4().hex}"
    ordered = lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
    ordered.select("file_name", "line").write.partitionBy("file_name").text(parts)
    path = spark._jvm.org.apache.hadoop.fs.Path
    system = path(parts).getFileSystem(spark._jsc.hadoopConfiguration())
    for holder in system.listStatus(path(parts)):
        name = holder.getPath().getName()
        if not name.startswith("file_name="):
            continue
        target = path(f"{folder.rstrip('/')}/{unquote(name.removeprefix('file_name='))}")
        (part,) = [f.getPath() for f in system.listStatus(holder.getPath()) if f.getPath().getName().startswith("part-")]
        system.mkdirs(target.getParent())
        if not system.rename(part, target):
            raise FileExistsError(f"{target} is there already")
    system.delete(path(parts), True)


def read_output(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame | None:
    """The output at ``path`` read with its declared schema, or None when absent.

    An output folder that exists but holds no rows is present and gives an
    empty frame.
    """
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
