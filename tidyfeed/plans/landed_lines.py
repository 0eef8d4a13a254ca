"""Queries and jobs over landed JSON Lines (the ``review_lines`` table).

File order is ``file_name``, then ``line_no``; ``line_id`` is unique and is
reported where the typed feed reports ``seq``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidyfeed.functions.patterns import DATASET_VERSION
from tidyfeed.operators.annotate import (
    accepted_rows,
    dedup_first_accepted,
    dedup_first_survivors,
    dedup_first_verdicts,
    first_valid,
    first_valid_rows,
    judged,
    validate_first_rules,
)
from tidyfeed.operators.keyed import first_per_key
from tidyfeed.operators.metrics import funnel_metrics
from tidyfeed.plans.jobs import ACCEPTED_SCHEMA, RunOutputs, export_curated, run_dedup_first
from tidyfeed.sources.jsonl import (
    REVIEW_FIELDS,
    decode_lines,
    is_blank,
    permissive_rows,
    quarantine,
    typed_objects,
)
from tidyfeed.sources.sinks import write_parquet
from tidyfeed.sources.tables import read_lines
from tidyfeed.workspace import new_run_dir

FILE_ORDER = ("file_name", "line_no", "line_id")

# Field states of the strict reading and the report column counting each.
STATE_COLUMNS = (("typed", "typed"), ("null", "nulls"), ("missing", "missing"), ("mistyped", "mistyped"))


class MalformedLineError(ValueError):
    """A landed line is not a JSON object, so a strict run must not proceed."""


def decoded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_lines(read_lines(spark, data_dir))


def jsonl_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are not exactly one JSON object: blank, not_object or invalid_json."""
    return quarantine(decoded_lines(spark, data_dir))


def jsonl_ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object lines as typed reviews, with mistyped fields and extra keys listed."""
    return typed_objects(decoded_lines(spark, data_dir))


def jsonl_to_parquet_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank lines under the fixed five-field schema, malformed ones as null rows."""
    return permissive_rows(decoded_lines(spark, data_dir))


def jsonl_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review field, object lines where it is typed, null, missing or mistyped."""
    objects = decoded_lines(spark, data_dir).filter(F.col("decoded.kind") == "object")
    states = F.col("decoded.field_states")
    aggs = []
    for i, _ in enumerate(REVIEW_FIELDS):
        for state in ("typed", "null", "missing", "mistyped"):
            aggs.append(F.count_if(states.getItem(i) == state).alias(f"{state}_{i}"))
    counts = objects.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(field).alias("field"),
                *[F.col(f"{s}_{i}").alias(name) for s, name in STATE_COLUMNS],
            )
            for i, field in enumerate(REVIEW_FIELDS)
        ]
    )
    return counts.select(F.inline(rows))


def jsonl_unknown_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys outside the review schema and the number of object lines carrying each."""
    objects = typed_objects(decoded_lines(spark, data_dir), keep=())
    keys = objects.select(F.explode("extra_keys").alias("key_name"))
    return keys.groupBy("key_name").agg(F.count(F.lit(1)).alias("lines"))


def _first_positions(lines: DataFrame) -> DataFrame:
    """Per non-blank line text: copies and the earliest (file_name, line_no, line_id).

    The first position is a ``min`` of a struct, which Spark combines inside
    each task before the shuffle, so a line retried very often costs one
    partial row per task.
    """
    return (
        lines.filter(~is_blank("line"))
        .groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(F.struct(*[F.col(c) for c in FILE_ORDER])).alias("first"),
        )
    )


def jsonl_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank line texts on two or more lines, with their earliest position."""
    firsts = _first_positions(read_lines(spark, data_dir, spread_rows=False))
    return firsts.filter(F.col("rows") >= 2).select(
        "line",
        F.col("rows").alias("copies"),
        F.col("first.file_name").alias("first_file"),
        F.col("first.line_no").alias("first_line_no"),
    )


def jsonl_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, objects, blank, quarantined, repeats and line-number range.

    A repeat is a non-blank line whose exact text already occurs earlier in
    file order anywhere.
    """
    lines = read_lines(spark, data_dir)
    position = F.struct(*[F.col(c) for c in FILE_ORDER])
    firsts = first_per_key(lines, "line", F.when(~is_blank("line"), position)).where("first is not null")
    looked_up = decode_lines(lines).join(firsts, "line", "left")
    kind = F.col("decoded.kind")
    repeat = F.coalesce(position > F.col("first"), F.lit(False))
    return looked_up.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kind == "object").alias("objects"),
        F.count_if(kind == "blank").alias("blank"),
        F.count_if(kind != "object").alias("quarantined"),
        F.count_if(repeat).alias("repeats"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )


def require_objects(decoded: DataFrame) -> None:
    """Raise naming the first line in file order that is not one JSON object.

    Only the single first offender is brought to the driver.
    """
    bad = (
        quarantine(decoded)
        .orderBy(*FILE_ORDER)
        .select("file_name", "line_no", "reason")
        .limit(1)
        .collect()
    )
    if bad:
        b = bad[0]
        raise MalformedLineError(f"{b['file_name']} line {b['line_no']} is not one JSON object ({b['reason']})")


def curate_validate_first_jsonl(spark: SparkSession, data_dir: str, version: str = DATASET_VERSION) -> DataFrame:
    """Accepted rows of validate-first curation run straight from the landed lines.

    The strict run comes first. If a line is not one JSON object, it fails without output; the
    run is then repeated over the lines that are, as after a repaired upload.
    """
    lines = read_lines(spark, data_dir)
    out_dir = new_run_dir(spark, "curated_lines")
    try:
        outputs = run_validate_first_lines(lines, out_dir, version)
    except MalformedLineError:
        outputs = run_validate_first_lines(object_lines(lines), out_dir, version)
    schema = StructType([StructField("line_id", LongType()), *ACCEPTED_SCHEMA.fields[1:]])
    return spark.read.schema(schema).json(outputs.accepted)


def object_lines(lines: DataFrame) -> DataFrame:
    """The ``lines`` that are one JSON object each."""
    return decode_lines(lines).filter(F.col("decoded.kind") == "object").drop("decoded")


def dedup_first_landed_verdicts(spark: SparkSession, data_dir: str, version: str = DATASET_VERSION) -> DataFrame:
    """Dedup-first survivors of the permissive reading, first in file order per text."""
    rows = permissive_rows(decoded_lines(spark, data_dir), keep=FILE_ORDER)
    survivors = dedup_first_survivors(rows, order=FILE_ORDER)
    return dedup_first_verdicts(survivors, version)


def curate_dedup_first_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted survivors of dedup-first curation read straight from landed lines."""
    return dedup_first_accepted(dedup_first_landed_verdicts(spark, data_dir), seq="line_id")


# DuckDB statement stating what ``jsonl_repeated_lines`` returns, over a view
# named ``review_lines``; blank means empty or only white space.
JSONL_REPEATED_LINES_SQL = """
SELECT line, count(*)::BIGINT AS copies,
       min({'f': file_name, 'n': line_no}).f AS first_file,
       min({'f': file_name, 'n': line_no}).n::INTEGER AS first_line_no
FROM review_lines
WHERE NOT regexp_full_match(line, '[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]*')
GROUP BY line HAVING count(*) >= 2
"""


def rejected_records(annotated: DataFrame) -> DataFrame:
    """Rejected lines as JSON text: the landed object with every key it had, plus reject_reasons.

    The landed line is kept verbatim up to its closing brace, so unknown keys,
    their order and their spelling survive; ``reject_reasons`` is appended as
    the last key.
    """
    body = F.regexp_replace(F.trim(F.col("line")), r"\}\s*$", "")
    separator = F.when(F.regexp_replace(body, r"\s", "").endswith("{"), F.lit("")).otherwise(F.lit(","))
    record = F.concat(body, separator, F.lit('"reject_reasons":'), F.to_json(F.col("reject_reasons")), F.lit("}"))
    return annotated.filter(~F.col("accepted")).select(record.alias("value"))


def curate_landed_lines_job(
    spark: SparkSession, data_dir: str, out_dir: str, version: str = DATASET_VERSION
) -> RunOutputs:
    """Validate-first curation of the landed lines under ``data_dir`` into ``out_dir``."""
    return run_validate_first_lines(read_lines(spark, data_dir), out_dir, version)


def run_validate_first_lines(lines: DataFrame, out_dir: str, version: str = DATASET_VERSION) -> RunOutputs:
    """Validate-first curation of ``lines`` into ``out_dir``, failing before any write on a bad line.

    Writes accepted rows as JSON Lines with nulls kept, rejected records as
    JSON Lines (see ``rejected_records``), the eight counters as one JSON
    object and the leak report, each replacing the previous run's output.
    """
    outputs = RunOutputs.under(out_dir)
    decoded = decode_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        require_objects(decoded)
        ruled = validate_first_rules(
            decoded.select(*FILE_ORDER, "line", *[F.col("decoded").getField(f).alias(f) for f in REVIEW_FIELDS])
        )
        annotated = judged(ruled, first_valid(ruled, FILE_ORDER), FILE_ORDER)
        export_curated(
            accepted_rows(first_valid_rows(ruled, FILE_ORDER), version, seq="line_id"), rejected_records(annotated),
            funnel_metrics(annotated), outputs, "json", rejected_fmt="text",
        )
    finally:
        decoded.unpersist()
    return outputs


def curate_dedup_first_lines_job(
    spark: SparkSession, data_dir: str, out_dir: str, version: str = DATASET_VERSION
) -> RunOutputs:
    """Dedup-first curation of the landed lines under ``data_dir`` into ``out_dir``."""
    return run_dedup_first_lines(read_lines(spark, data_dir), out_dir, version)


def run_dedup_first_lines(lines: DataFrame, out_dir: str, version: str = DATASET_VERSION) -> RunOutputs:
    """Dedup-first curation of ``lines`` read under the fixed schema, written as Parquet."""
    rows = permissive_rows(decode_lines(lines), keep=FILE_ORDER)
    return run_dedup_first(rows, out_dir, version, order=FILE_ORDER, seq="line_id")


def ingest_lines(lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write ``lines`` as typed reviews and, apart from them, what is not one JSON object.

    Both Parquet folders come from one decoding and replace those of an earlier run; every
    line is in exactly one of them. Returns their paths.
    """
    root = out_dir.rstrip("/")
    reviews, apart = f"{root}/reviews", f"{root}/quarantine"
    decoded = decode_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_parquet(typed_objects(decoded), reviews)
        write_parquet(quarantine(decoded), apart)
    finally:
        decoded.unpersist()
    return reviews, apart


def convert_lines(lines: DataFrame, path: str) -> None:
    """Write the non-blank ``lines`` as Parquet under the fixed five-field schema, replacing earlier output."""
    write_parquet(permissive_rows(decode_lines(lines)), path)


def quarantine_by_landing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines per landing date (the ``dt=`` folder of the file) and reason.

    A broken partner upload shows as a jump on one day; the date comes from
    the landing path, so the report needs no parsing of the lines' contents
    beyond the quarantine decision.
    """
    landed = quarantine(decoded_lines(spark, data_dir)).select(
        F.regexp_extract("file_name", r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).alias("_dt"), "reason"
    )
    day = F.when(F.col("_dt") != "", F.col("_dt").cast("date")).alias("landing_day")
    return landed.groupBy(day, "reason").agg(F.count(F.lit(1)).alias("lines"))
