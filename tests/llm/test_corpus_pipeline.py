from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import STAGES
from tidyfeed.llm.staging import staged


def test_stages_keep_the_columns_and_work_on_what_is_left(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").withColumns({"score": F.lit("mine"), "node": F.lit(1)})
    columns, counts = docs.columns, [docs.count()]
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, mid_dir), name)
        assert docs.columns == columns
        counts.append(docs.count())
    before, toxic, copies, hidden, mixed = counts
    assert before > toxic > copies == hidden > mixed > 0
    assert docs.where("text rlike '@mail'").isEmpty() and docs.where("n_chars != length(text)").isEmpty()


def test_stages_take_tables_without_rows(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, small_dir), name)
    assert docs.count() == 0


def test_a_whole_run_ends_in_texts_and_their_pieces(spark, odd_dir):
    found = corpus_pipeline.run(spark, odd_dir)
    assert found.where("size(piece_ids) != n_pieces").isEmpty()
    assert found.where("coalesce(text, '') != '' and n_pieces = 0").isEmpty()
    assert found.count() > 0
