"""Queries of the dedup-first profile over the typed review feed.

Dedup-first keeps one row per normalized text (the lowest ``seq``) before any
rule runs, then validates the survivors with SQL three-valued logic. A
survivor whose combined verdict is null (a null rating or text with no other
failed rule) is neither accepted nor rejected; ``undecided_dedup_first``
makes those rows visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.functions.patterns import DATASET_VERSION
from tidyfeed.operators.annotate import (
    dedup_first_accepted,
    dedup_first_side,
    dedup_first_survivors,
    dedup_first_verdicts,
)
from tidyfeed.operators.metrics import score_stats
from tidyfeed.sources.tables import read_feed


def survivor_verdicts(spark: SparkSession, data_dir: str, version: str = DATASET_VERSION) -> DataFrame:
    """Every dedup-first survivor of the feed with its flags, score and status."""
    return dedup_first_verdicts(dedup_first_survivors(read_feed(spark, data_dir)), version)


def curate_dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted survivors: their verdict is true."""
    return dedup_first_accepted(survivor_verdicts(spark, data_dir))


def rejected_dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survivors whose verdict is false, with raw fields and every flag."""
    return dedup_first_side(survivor_verdicts(spark, data_dir), "rejected")


def undecided_dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survivors whose verdict is null, with raw fields and every flag."""
    return dedup_first_side(survivor_verdicts(spark, data_dir), "undecided")


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survivor count and mean, minimum and maximum score over all survivors."""
    return score_stats(survivor_verdicts(spark, data_dir))


def score_summary_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score summary per raw channel value of the survivors."""
    return score_stats(survivor_verdicts(spark, data_dir), by=["source"], count_name="survivors")


def dedup_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dedup-first normalized text: the surviving seq and the group's size."""
    survivors = dedup_first_survivors(read_feed(spark, data_dir), payload=())
    return survivors.select("text_normalized", "seq", "copies")


# DuckDB statements stating what the dedup-first queries return, over a view
# named ``review_feed``. DuckDB's regular expressions treat word characters,
# word boundaries and digits as ASCII, which is exactly this profile's dialect.
_DEDUP_FIRST_VERDICTS_SQL = r"""
WITH keyed AS (
  SELECT *, regexp_replace(
           regexp_replace(trim(lower(text), ' '), '\b[\w.-]+@[\w.-]+\.\w+\b', '[EMAIL]', 'g'),
           '\b\d{3}[-.]?\d{3}[-.]?\d{4}\b', '[PHONE]', 'g') AS t
  FROM review_feed
), firsts AS (
  SELECT arg_min({'seq': seq, 'id': id, 'source': source, 'text': text, 'created_at': created_at,
                  'rating': rating}, seq) AS r, t, count(*) AS copies
  FROM keyed GROUP BY t
), survivors AS (
  SELECT r.seq AS seq, r.id AS id, r.source AS source, r.text AS text, r.created_at AS created_at,
         r.rating AS rating, t AS text_normalized, length(t)::INTEGER AS text_length, copies
  FROM firsts
), flagged AS (
  SELECT *,
         regexp_matches(text, '\b[\w.-]+@[\w.-]+\.\w+\b') OR regexp_matches(text, '\b\d{3}[-.]?\d{3}[-.]?\d{4}\b') AS had_pii,
         rating BETWEEN 1 AND 5 AS valid_rating,
         text_length BETWEEN 10 AND 500 AS valid_length,
         regexp_matches(text_normalized, '\b(?:the|was|and|but|service|food|great|worst)\b') AS probably_english
  FROM survivors
)
SELECT *,
       greatest(0.0::DOUBLE, 1.0::DOUBLE
         - CASE WHEN text_length < 20 THEN 0.3::DOUBLE ELSE 0.0::DOUBLE END
         - CASE WHEN had_pii THEN 0.2::DOUBLE ELSE 0.0::DOUBLE END
         - CASE WHEN rating IS NULL THEN 0.2::DOUBLE ELSE 0.0::DOUBLE END
         - CASE WHEN contains(text_normalized, 'asdf') THEN 0.5::DOUBLE ELSE 0.0::DOUBLE END) AS quality_score,
       '2026_05_10' AS dataset_version,
       valid_rating AND valid_length AND probably_english AS ok
FROM flagged
"""

CURATE_DEDUP_FIRST_SQL = f"""
WITH v AS ({_DEDUP_FIRST_VERDICTS_SQL})
SELECT seq, id, source, text_normalized AS text, rating, text_length, quality_score, dataset_version
FROM v WHERE ok
"""

_SIDE_COLUMNS = """seq, id, source, text, created_at, rating, text_normalized, text_length, had_pii,
       valid_rating, valid_length, probably_english, quality_score, dataset_version"""

REJECTED_DEDUP_FIRST_SQL = f"""
WITH v AS ({_DEDUP_FIRST_VERDICTS_SQL})
SELECT {_SIDE_COLUMNS} FROM v WHERE NOT ok
"""

UNDECIDED_DEDUP_FIRST_SQL = f"""
WITH v AS ({_DEDUP_FIRST_VERDICTS_SQL})
SELECT {_SIDE_COLUMNS} FROM v WHERE ok IS NULL
"""

SCORE_SUMMARY_SQL = f"""
WITH v AS ({_DEDUP_FIRST_VERDICTS_SQL})
SELECT count(*)::BIGINT AS post_dedup_count, avg(quality_score) AS avg_quality_score,
       min(quality_score) AS min_quality_score, max(quality_score) AS max_quality_score
FROM v
"""

SCORE_SUMMARY_BY_SOURCE_SQL = f"""
WITH v AS ({_DEDUP_FIRST_VERDICTS_SQL})
SELECT source, count(*)::BIGINT AS survivors, avg(quality_score) AS avg_quality_score,
       min(quality_score) AS min_quality_score, max(quality_score) AS max_quality_score
FROM v GROUP BY source
"""

DEDUP_SURVIVORS_SQL = f"""
WITH v AS ({_DEDUP_FIRST_VERDICTS_SQL})
SELECT text_normalized, seq, copies::BIGINT AS copies FROM v
"""
