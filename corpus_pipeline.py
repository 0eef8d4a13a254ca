"""From raw documents to token ids for training: the corpus pipeline.

Each stage works on all documents that the one before it kept. Its result is written as
Parquet to the shared folder and read again, so a lost executor never costs earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.llm.near_duplicates import without_near_duplicates
from tidyfeed.llm.pseudonyms import pseudonym_key, with_pseudonyms
from tidyfeed.llm.sentence_pieces import encode_and_decode
from tidyfeed.llm.source_mix import CORPUS_WEIGHTS, corpus_levels, mixed_sources
from tidyfeed.llm.staging import read_table, staged
from tidyfeed.llm.toxicity import trained_toxicity, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_toxic(docs, trained_toxicity(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with pseudonyms; n_chars follows the new text."""
    hidden = with_pseudonyms(docs, pseudonym_key(spark))
    if "n_chars" not in docs.columns:
        return hidden
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents nearer to the target weights; a corpus that has them loses nothing."""
    return mixed_sources(docs, corpus_levels(), CORPUS_WEIGHTS, share=None, epoch=None)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return encode_and_decode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("source_mix", mix_sources),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the table documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
