"""Queries over human language labels and the learned language identifier."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.functions.patterns import ASCII, DATASET_VERSION
from tidyfeed.functions.rules import english_by_boundary
from tidyfeed.functions.text import normalize_dedup_first
from tidyfeed.operators import labels as L
from tidyfeed.operators.annotate import accepted_rows, first_valid_rows, passes_rules, validate_first_rules
from tidyfeed.operators.language_model import (
    HOLDOUT_MODULUS,
    load_model,
    save_model,
    tag_languages,
    train_language_model,
)
from tidyfeed.sources.tables import read_feed, read_labels
from tidyfeed.workspace import new_run_dir


def gold_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """One agreed tag per labelled review: majority of normalized tags, null on a tie."""
    return L.gold_language(read_labels(spark, data_dir))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled reviews with two or more distinct normalized tags, for relabelling."""
    return L.label_conflicts(read_labels(spark, data_dir))


def language_rules_vs_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision and recall of both English rules against gold tags."""
    gold = L.gold_language(read_labels(spark, data_dir)).filter(F.col("lang").isNotNull())
    feed = read_feed(spark, data_dir).join(gold.select("seq", "lang"), "seq")
    ruled = validate_first_rules(feed).select(
        "lang",
        F.col("english").alias("by_token"),
        english_by_boundary(normalize_dedup_first(F.col("text")), ASCII).alias("by_boundary"),
    )
    actual = F.col("lang") == "en"
    by_token = L.confusion_counts(ruled, "by_token", F.col("by_token"), actual)
    by_boundary = L.confusion_counts(ruled, "by_boundary", F.col("by_boundary"), actual)
    return by_token.unionByName(by_boundary)


def trained_language_model(spark: SparkSession, data_dir: str, model_dir: str | None = None):
    """Train the identifier on the labelled feed and store it for later runs.

    With ``model_dir`` naming a stored model, that model is loaded instead of
    training a new one. Returns (model, path where it is stored).
    """
    stored = load_model(model_dir) if model_dir is not None else None
    if stored is not None:
        return stored, model_dir
    path = model_dir or new_run_dir(spark, "language_model")
    gold = L.gold_language(read_labels(spark, data_dir))
    model = train_language_model(read_feed(spark, data_dir, spread_rows=False), gold)
    save_model(model, path)
    return model, path


def train_language_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """seq and the learned language tag of every review."""
    model, _ = trained_language_model(spark, data_dir, model_dir)
    return tag_languages(model, read_feed(spark, data_dir).select("seq", "text")).select("seq", "lang")


def curate_with_learned_language(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, version: str = DATASET_VERSION
) -> DataFrame:
    """Validate-first accepted rows where the learned tag 'en' replaces the keyword rule."""
    model, _ = trained_language_model(spark, data_dir, model_dir)
    # No tag makes up for a wrong rating or length, so only rows that pass these rules are tagged.
    passing = validate_first_rules(read_feed(spark, data_dir), language_ok=F.lit(True)).where(passes_rules())
    tagged = tag_languages(model, passing, out="learned_lang")
    return accepted_rows(first_valid_rows(tagged.withColumn("english", F.col("learned_lang") == "en")), version)


BOTH_ROUNDS = ("lang_labels", "lang_labels_extra")


def fully_trained_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame]:
    """An identifier learned from both labelling rounds except for the held-out rows, and all gold tags."""
    gold = L.gold_language(read_labels(spark, data_dir, BOTH_ROUNDS)).filter(F.col("lang").isNotNull())
    return train_language_model(read_feed(spark, data_dir, spread_rows=False), gold), gold.select("seq", "lang")


def language_identifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, how many held-out labelled reviews the identifier tags right, and how many as English."""
    model, gold = fully_trained_model(spark, data_dir)
    held_out = gold.filter(F.pmod(F.col("seq"), F.lit(HOLDOUT_MODULUS)) == 0)
    rows = read_feed(spark, data_dir).select("seq", "text").join(held_out, "seq")
    tagged = tag_languages(model, rows, out="tag")
    right = F.count_if(F.col("tag") == F.col("lang"))
    return tagged.groupBy("lang").agg(
        F.count(F.lit(1)).alias("labelled"),
        right.alias("correct"),
        (right / F.count(F.lit(1))).alias("recall"),
        F.count_if(F.col("tag") == "en").alias("taken_for_english"),
    )


def accepted_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows per raw channel value and learned language, to see what the keyword rule lets through."""
    model, _ = fully_trained_model(spark, data_dir)
    ruled = validate_first_rules(read_feed(spark, data_dir))
    tagged = tag_languages(model, accepted_rows(first_valid_rows(ruled)).select("source", "text"))
    return tagged.groupBy("source", "lang").agg(F.count(F.lit(1)).alias("rows"))


# DuckDB statements stating what the label queries return, over a view named
# ``lang_labels``. A tag is lowercased, stripped of white space and cut at '-'.
_NORMALIZED_LABELS_SQL = """
SELECT seq, annotator,
       split_part(regexp_replace(lower(lang),
         '^[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+|[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$',
         '', 'g'), '-', 1) AS tag
FROM lang_labels WHERE lang IS NOT NULL
"""

GOLD_LANGUAGE_SQL = f"""
WITH t AS ({_NORMALIZED_LABELS_SQL}),
votes AS (SELECT seq, tag, count(*) AS n FROM t GROUP BY seq, tag),
ranked AS (SELECT *, max(n) OVER (PARTITION BY seq) AS top FROM votes)
SELECT seq, sum(n)::BIGINT AS labels,
       CASE WHEN count(*) FILTER (WHERE n = top) = 1 THEN max(tag) FILTER (WHERE n = top) END AS lang,
       count(*) = 1 AS agreed
FROM ranked GROUP BY seq
"""

LABEL_CONFLICTS_SQL = f"""
WITH t AS ({_NORMALIZED_LABELS_SQL})
SELECT seq, list_sort(list(DISTINCT tag)) AS tags, list_sort(list(DISTINCT annotator)) AS annotators
FROM t GROUP BY seq HAVING count(DISTINCT tag) >= 2
"""
