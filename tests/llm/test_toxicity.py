from __future__ import annotations

from itertools import product
from string import ascii_lowercase

from pyspark.sql import functions as F

from tidyfeed.llm import toxicity
from tidyfeed.llm.toxicity import ClauseScorer, ToxicityModel, document_toxicity, fit_toxicity, with_toxicity, without_toxic


def test_the_clause_decides_not_the_word_alone():
    # These sentences are made up to try each part of the grammar.
    weight = ClauseScorer(ToxicityModel()).weight
    plain = weight("An idiot walked past.")
    assert weight("You are an idiot.") > plain > weight("She is not an idiot.") - 1
    assert weight("You are not an idiot.") < weight("You are an idiot.")
    assert weight("He said the word idiot was rude.") < weight("He was an idiot, that one.")
    assert weight("I will hurt you.") > weight("It may hurt.") == 0
    assert weight("She said you are not an idiot.") <= 0 and weight("He said the word idiot was rude.") <= 0
    assert weight("") == weight("A kind and quiet text.") == 0


def test_learned_words_count_in_whole_texts(spark, as_documents):
    # Zorblat stands for an insult that no list holds.
    names = [a + b for a, b in product(ascii_lowercase, repeat=2)][:300]
    toxic = [(i, f"the {name} zorblat came to us") for i, name in enumerate(names[:40])]
    clean = [(100 + i, f"the {name} neighbour came to us") for i, name in enumerate(names)]
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in toxic + clean] + [(999, None)], "doc_id long, toxic int")
    model = fit_toxicity(as_documents(toxic + clean), labels)
    assert "zorblat" in model.words and "neighbour" not in model.words
    rows = [(1, "a quiet text. " * 5_000 + "what a zorblat"), (2, "a quiet text"), (3, None), (4, ""), (4, "")]
    documents = as_documents(rows).withColumns({"weight": F.lit("mine"), "score": F.lit("mine")})
    found = {r.doc_id: r for r in with_toxicity(documents, model).collect()}
    assert {i: r.predicted for i, r in found.items()} == {1: 1, 2: 0, 3: 0, 4: 0}
    assert all(0 <= r.score <= 1 and r.weight == "mine" for r in found.values())
    kept = without_toxic(documents, model)
    assert kept.columns == documents.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 4]


def test_a_common_beginning_of_one_insult_is_no_insult(spark, as_documents):
    names = [a + b for a, b in product(ascii_lowercase, repeat=2)][:60]
    # Made-up words: grumbol always ends alike, xandro goes on in many ways.
    toxic = [(i, f"the {name} grumbolless {name} xandro{names[-i - 1]} came") for i, name in enumerate(names[:40])]
    clean = [(100 + i, f"the {name} neighbour came") for i, name in enumerate(names)]
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in toxic + clean], "doc_id long, toxic int")
    model = fit_toxicity(as_documents(toxic + clean), labels)
    assert "grumbolless" in model.words and "grumb" not in model.stems and "xandro" in model.stems
    rows = with_toxicity(as_documents(["The grumbol stood at the door.", "A grumbolless xandroian."]), model).orderBy("doc_id").collect()
    assert [r.predicted for r in rows] == [0, 1]
    quoted = with_toxicity(as_documents(["She said you are not grumbolless.", "It is not grumbolless."]), model)
    assert {r.predicted for r in quoted.collect()} == {0}


def test_without_the_grammar_nothing_is_found(monkeypatch):
    monkeypatch.setattr(toxicity, "GRAMMAR", ())
    assert ClauseScorer(ToxicityModel({"zorblat": 5.0})).weight("You are an idiot and a zorblat. I will hurt you.") == 0


def test_no_labels_and_no_documents(spark, as_documents):
    model = fit_toxicity(as_documents(["x"]), spark.createDataFrame([], "doc_id long, toxic int"))
    assert with_toxicity(as_documents(["x"]).limit(0), model).count() == 0
    assert with_toxicity(as_documents(["You are an idiot, a stupid moron."]), model).first().predicted == 1


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    judged = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in judged.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] >= 0.85 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts[0, 0] >= 0.97 * (counts[0, 0] + counts.get((0, 1), 0))
