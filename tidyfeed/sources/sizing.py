"""Well-sized files: the many small files of a landing day merged into few, large days split.

The merged dataset lies beside the small files, which stay as they are. A day is written whole, in
place of what an earlier run left of it, so a stop loses and doubles nothing. Days that are merged
already keep their files.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.sources.sinks import read_output

#: How often a day is written anew, with the sizes just measured, until its files fit.
ATTEMPTS = 4


def file_sizes(dataset: DataFrame) -> DataFrame:
    """Per dt of a Parquet dataset: rows, files, bytes and largest_bytes."""
    per_file = dataset.groupBy("dt", F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.first("_metadata.file_size").alias("size")
    )
    return per_file.groupBy("dt").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"), F.max("size").alias("largest_bytes")
    )


def fits(rows: int, files: int, size: int, largest: int, target: int) -> bool:
    """No file is over twice the target, except one with a single row, and there are few files for the bytes."""
    return (largest <= 2 * target or files == rows) and files <= 1 + 2 * size / target


def merge_days(spark: SparkSession, small_files: str, merged: str, target_bytes: int, order: str = "seq") -> DataFrame:
    """Merge each dt of the dataset ``small_files`` into files of about ``target_bytes`` below ``merged``.

    Rows keep their columns and are sorted by ``order`` across a day's files. The first estimate of a
    day's size is that of its small files, whose overhead makes it too large; what was written is
    measured and corrects it. Returns ``file_sizes`` of the merged dataset.
    """
    source = spark.read.parquet(small_files)
    before = {r.dt: r for r in file_sizes(source).collect()}

    def after() -> dict:
        written = read_output(spark, merged, source.schema)
        return {} if written is None else {r.dt: r for r in file_sizes(written).collect()}

    sizes = {dt: day.bytes for dt, day in before.items()}
    for _ in range(ATTEMPTS):
        done = after()
        sizes |= {dt: day.bytes for dt, day in done.items() if day.rows == before[dt].rows}
        todo = [
            dt for dt, day in before.items()
            if dt not in done or done[dt].rows != day.rows
            or not fits(day.rows, done[dt].files, done[dt].bytes, done[dt].largest_bytes, target_bytes)
        ]
        if not todo:
            break
        for dt in todo:
            files = min(before[dt].rows, math.ceil(sizes[dt] / target_bytes))
            day = source.where(F.col("dt") == F.lit(dt)).repartitionByRange(files, order).sortWithinPartitions(order)
            day.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(merged)
    return file_sizes(spark.read.schema(source.schema).parquet(merged))
