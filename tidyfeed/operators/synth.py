"""Seeded synthetic reviews and deliberate defects, as Spark jobs.

Every random draw is ``pmod(xxhash64(seed, i, field), k)``: it depends only on
the seed, the row number and the field, never on partitioning or task order,
so one seed gives the same table on any cluster layout and at any size.

The text pool is a table of any size. Each pool entry gets a dense index
without a single-task window: the pool is range-sorted, each partition's rows
are numbered locally, and a partition's offset is the row count of the
partitions before it (one tiny aggregate of one row per partition). The
indexed pool is checkpointed to the shared checkpoint folder, so every later
use sees the same numbering even if a task is retried on another executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyfeed.functions.patterns import KNOWN_SOURCES
from tidyfeed.workspace import checkpoint_root

# Ratings drawn by the generator: 1 to 5, or missing.
RATING_POOL = (1, 2, 3, 4, 5, None)

# The generator's review times: base date plus 0-7 days and 0-23 hours.
BASE_DATE = "2026-05-01"
MAX_DAY_OFFSET = 7
HOURS_PER_DAY = 24

# The broken record the defect injector appends.
BAD_RECORD = {"id": "bad_record", "source": "mobile_app", "text": None, "created_at": "not-a-date", "rating": 99}


def draw(seed: int, i: Column, field: str, k: Column | int) -> Column:
    """Uniform integer in [0, k) for row ``i`` and ``field``."""
    kk = k if isinstance(k, Column) else F.lit(k)
    return F.pmod(F.xxhash64(F.lit(seed), i, F.lit(field)), kk.cast("long")).cast("long")


def indexed_pool(values: DataFrame, column: str) -> DataFrame:
    """Distinct non-null ``column`` values with a dense 0-based index ``idx`` in sort order."""
    distinct = values.select(column).filter(F.col(column).isNotNull()).distinct()
    ordered = distinct.orderBy(column).select(column, F.spark_partition_id().alias("_part"))
    local = ordered.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(column)) - 1
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    joined = local.join(F.broadcast(offsets), "_part")
    return joined.select(column, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local")).cast("long").alias("idx"))


def synthesize_reviews(spark: SparkSession, text_pool: DataFrame, n: int = 200, seed: int = 0) -> DataFrame:
    """``n`` reviews: id, source, text, created_at, rating, drawn uniformly and independently.

    ``text_pool`` supplies the texts (its ``text`` column, distinct non-null
    values). An empty pool gives null texts.
    """
    checkpoint_root(spark)
    pool = indexed_pool(text_pool, "text").checkpoint()
    k = pool.count()
    i = F.col("i")
    rows = spark.range(1, n + 1).select(F.col("id").alias("i"))
    sources = F.array(*[F.lit(s) for s in KNOWN_SOURCES])
    ratings = F.array(*[F.lit(r).cast("int") for r in RATING_POOL])
    day = draw(seed, i, "day", MAX_DAY_OFFSET + 1).cast("int")
    hour = draw(seed, i, "hour", HOURS_PER_DAY).cast("int")
    created = F.concat(
        F.date_format(F.date_add(F.lit(BASE_DATE).cast("date"), day), "yyyy-MM-dd"),
        F.lit("T"), F.lpad(hour.cast("string"), 2, "0"), F.lit(":00:00Z"),
    )
    drawn = rows.select(
        i,
        F.format_string("r%04d", i).alias("id"),
        F.element_at(sources, (draw(seed, i, "source", len(KNOWN_SOURCES)) + 1).cast("int")).alias("source"),
        (draw(seed, i, "text", k) if k > 0 else F.lit(None).cast("long")).alias("_text_idx"),
        created.alias("created_at"),
        F.element_at(ratings, (draw(seed, i, "rating", len(RATING_POOL)) + 1).cast("int")).alias("rating"),
    )
    with_text = drawn.join(pool, drawn["_text_idx"] == pool["idx"], "left")
    return with_text.select("id", "source", "text", "created_at", "rating")


def inject_defects(feed: DataFrame, order: str = "seq") -> DataFrame:
    """``feed`` plus a copy of its first row, a copy of its sixth row and one broken record.

    The new rows get the next ``order`` values after the highest one and the
    highest ``landed_at``. With fewer than six rows the second copy is left
    out. Only the first six rows (a bounded top-n) and one aggregate row are
    brought together; the feed itself passes through unchanged.
    """
    payload = [c for c in feed.columns if c not in (order, "landed_at")]
    first_six = feed.orderBy(order).limit(6).select(F.struct(*[F.col(c) for c in feed.columns]).alias("r"))
    maxima = feed.agg(F.max(order).alias("_max_order"), F.max("landed_at").alias("_max_landed"))
    null_row = F.lit(None).cast(first_six.schema["r"].dataType)
    small = first_six.select("r", F.lit(None).cast("long").alias("_max_order"), F.lit(None).cast("timestamp").alias("_max_landed")).unionByName(
        maxima.select(null_row.alias("r"), F.col("_max_order").cast("long"), "_max_landed")
    )
    summary = small.agg(
        F.min_by("r", F.col(f"r.{order}")).alias("first"),
        F.max_by("r", F.col(f"r.{order}")).alias("sixth"),
        F.count("r").alias("n"),
        F.max("_max_order").alias("top"),
        F.max("_max_landed").alias("landed"),
    )

    def row(offset: int, values: dict[str, Column]) -> Column:
        fields = [
            (F.col("top") + offset).cast("long").alias(order) if c == order
            else F.col("landed").alias("landed_at") if c == "landed_at"
            else values[c].alias(c)
            for c in feed.columns
        ]
        return F.struct(*fields)

    types = {f.name: f.dataType for f in feed.schema.fields}
    copy_first = row(1, {c: F.col(f"first.{c}") for c in payload})
    copy_sixth = F.when(F.col("n") >= 6, row(2, {c: F.col(f"sixth.{c}") for c in payload}))
    broken = row(
        F.when(F.col("n") >= 6, F.lit(3)).otherwise(F.lit(2)),
        {c: F.lit(BAD_RECORD.get(c)).cast(types[c]) for c in payload},
    )
    added = summary.filter(F.col("n") > 0).select(F.explode(F.array_compact(F.array(copy_first, copy_sixth, broken))).alias("r"))
    return feed.unionByName(added.select("r.*"))
