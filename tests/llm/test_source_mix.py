from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tidyfeed.llm.source_mix import mixed_sources


def levels():
    return {"lang": F.col("lang"), "source": F.col("source")}


def corpus(spark, stock):
    """Documents of 25 tokens: ``stock`` gives the number for each language and source."""
    rows = [(lang, source, n) for (lang, source), n in stock.items()]
    frame = spark.createDataFrame(rows, "lang string, source string, n int").withColumn("at", F.explode(F.sequence(F.lit(1), "n")))
    return frame.select(F.xxhash64("lang", "source", "at").alias("doc_id"), F.lit("x" * 100).alias("text"), "lang", "source")


def taken(mix):
    return Counter((r.lang, r.source) for r in mix.collect())


def test_a_short_source_is_made_up_by_its_siblings_first(spark):
    documents = corpus(spark, {("en", "a"): 20, ("en", "b"): 400, ("de", "a"): 400, ("de", "b"): 400})
    # 610 documents in all: 305 a language. English a gives all its 20, so English b gives the rest.
    found = taken(mixed_sources(documents, levels(), {}, share=0.5))
    assert found == {("en", "a"): 20, ("en", "b"): 285, ("de", "a"): 152, ("de", "b"): 152}


def test_what_a_language_lacks_goes_to_the_others(spark):
    documents = corpus(spark, {("en", "a"): 10, ("en", "b"): 10, ("de", "a"): 500, (None, "a"): 80})
    found = taken(mixed_sources(documents, levels(), {"lang": {"en": 8.0}}, share=0.2))
    assert found == {("en", "a"): 10, ("en", "b"): 10, ("de", "a"): 50, (None, "a"): 50}


def test_epochs_repeat_a_source_and_nothing_else(spark):
    documents = corpus(spark, {("en", "a"): 100, ("de", "a"): 300})
    mix = mixed_sources(documents, levels(), {"lang": {"en": 5.0, "de": 3.0}}, max_epochs=3)
    assert taken(mix) == {("en", "a"): 250, ("de", "a"): 150}
    assert mix.groupBy("doc_id", "epoch").count().where("count > 1").isEmpty()
    assert Counter(r.epoch for r in mix.where("lang = 'en'").collect()) == {0: 100, 1: 100, 2: 50}


def test_a_mix_gives_up_only_what_is_above_the_target_weights(spark):
    weights = {"lang": {"en": 3.0}}
    balanced = {("en", "a"): 150, ("en", "b"): 150, ("de", "a"): 100}
    assert taken(mixed_sources(corpus(spark, balanced), levels(), weights, share=None)) == balanced
    uneven = corpus(spark, balanced | {("de", "a"): 300})
    # 600 documents in all: of the German ones, 150 are above their quarter.
    assert taken(mixed_sources(uneven, levels(), weights, share=None)) == balanced | {("de", "a"): 150}


def test_the_same_seed_gives_the_same_documents(spark):
    documents = corpus(spark, {("en", "a"): 300})
    first, again, other = (
        {r.doc_id for r in mixed_sources(documents.repartition(parts), levels(), {}, share=0.4, seed=seed).collect()}
        for parts, seed in ((1, 1), (5, 1), (1, 2))
    )
    assert first == again != other and len(first) == 120


def test_odd_rows(spark, as_documents):
    documents = as_documents([(1, None), (2, ""), (3, "words " * 9_000), (3, "words " * 9_000), (None, "one more")])
    clashing = documents.withColumns({"epoch": F.lit("mine"), "leaf": F.lit(1), "last": F.lit(2), "tokens": F.lit(3)})
    whole = mixed_sources(clashing, levels(), {}, epoch=None)
    assert whole.columns == clashing.columns and whole.count() == 5
    assert {r.epoch for r in whole.collect()} == {"mine"}
    assert mixed_sources(documents.limit(0), levels(), {}).count() == 0
