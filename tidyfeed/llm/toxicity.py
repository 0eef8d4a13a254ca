"""Toxicity of whole texts by a weighted finite-state grammar over clauses.

Small transducers read the words of a clause as classes: insults, threats, targets, negations
and words of reported speech. Their composition weighs a match by its clause: an insult aimed
at someone counts more, a negated or quoted one less. The words that count as insults, beside
a short general list, and the scale of the score are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.llm.staging import read_table, small_side, staged

INSULT, THREAT, TARGET, NEGATION, REPORT, WORD = range(6)
#: Words of each class in English, German, French and Spanish.
WORDS = {
    INSULT: "idiot idiots moron morons stupid dumb loser losers scum trash worthless pathetic disgusting clown bastard "
    "imbecile dummkopf idioten trottel imbécile crétin connard idiota imbécil estúpido estúpida",
    THREAT: "kill hurt destroy beat stab shoot töten umbringen tuer frapper matar golpear",
    TARGET: "you your yourself he she they him her them du dich ihr euch tu toi vous tú ti usted ustedes",
    NEGATION: "not no never isn't aren't wasn't don't nicht kein keine nie pas jamais nunca",
    REPORT: "said says wrote quoted quote called reported claimed sagte schrieb disait écrit dijo escribió",
}
INSULT_WEIGHT, THREAT_WEIGHT = 2.0, 3.0
LETTERS = r"[^\W\d_]+(?:'[^\W\d_]+)?"
STEM_LENGTHS = (4, 5, 6, 7)
MAX_TRAINING_ROWS = 20_000
#: A term must stand in so many more toxic documents than usual that chance gives one such term in 10,000.
LEAST_EVIDENCE = math.log(10_000)
MIN_CONTEXTS = 3
#: A word beginning is a term only if so many different words go on from it; else it may begin harmless words too.
MIN_ENDINGS = 3

#: From a state and a word's class: the next state, an added weight, and the share of the word's own weight that counts.
Machine = Callable[[int, int], tuple[int, float, float]]


def every(kind: int) -> Machine:
    """Counts the own weight of every word of class ``kind``."""
    return lambda _, word: (0, 0.0, 1.0 if word == kind else 0.0)


def near(opening: int, closing: int, reach: int, weight: float, share: float = 0.0) -> Machine:
    """Acts on a word of class ``closing`` at most ``reach`` words after one of class ``opening``."""

    def step(state: int, word: int) -> tuple[int, float, float]:
        found = (weight, share) if word == closing and state else (0.0, 0.0)
        return (reach if word == opening else max(0, state - 1)), *found

    return step


#: The transducers of the grammar; each has a counter as its state. A negated or reported insult loses its own weight.
GRAMMAR: tuple[Machine, ...] = (
    every(INSULT),
    near(TARGET, INSULT, 5, 1.0),
    near(INSULT, TARGET, 3, 0.5),
    near(THREAT, TARGET, 3, THREAT_WEIGHT),
    near(NEGATION, INSULT, 3, -1.5, share=-1.0),
    near(NEGATION, THREAT, 3, -THREAT_WEIGHT),
    near(REPORT, INSULT, 12, -1.0, share=-1.0),
)


def composed(machines: tuple[Machine, ...]) -> list[list[tuple[int, float, float]]]:
    """The machines run side by side as one table: state and class give the next state, a weight and a share."""
    start = (0,) * len(machines)
    numbers, table, waiting = {start: 0}, [], [start]
    while waiting:
        state = waiting.pop(0)
        row = []
        for word in range(WORD + 1):
            steps = [m(s, word) for m, s in zip(machines, state, strict=True)]
            after = tuple(s for s, _, _ in steps)
            if after not in numbers:
                numbers[after] = len(numbers)
                waiting.append(after)
            row.append((numbers[after], sum(w for _, w, _ in steps), max(0.0, sum(share for *_, share in steps))))
        table.append(row)
    return table


@dataclass
class ToxicityModel:
    """Learned insults (whole words and word beginnings) and the scale of the score."""

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    slope: float = 1.0
    offset: float = -1.5

    def probability(self, weight: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * weight + self.offset, -30, 30)))


class ClauseScorer:
    def __init__(self, model: ToxicityModel):
        self.model = model
        self.classes = {word: kind for kind, words in WORDS.items() for word in words.split()}
        self.table = composed(GRAMMAR)
        self.triggers = ahocorasick.Automaton()
        for term in {*model.words, *model.stems, *(w for w, k in self.classes.items() if k in (INSULT, THREAT))}:
            self.triggers.add_word(term, len(term))
        self.triggers.make_automaton()
        self.find_words = re.compile(LETTERS).findall

    def insult(self, word: str) -> float:
        """The weight of a word as an insult, 0 if it is none."""
        if word in self.model.words:
            return self.model.words[word]
        learned = max((self.model.stems.get(word[:n], 0.0) for n in STEM_LENGTHS if len(word) >= n), default=0.0)
        return learned or (INSULT_WEIGHT if self.classes.get(word) == INSULT else 0.0)

    def clause(self, text: str) -> float:
        state, total = 0, 0.0
        for word in self.find_words(text):
            weight = self.insult(word)
            kind = INSULT if weight else self.classes.get(word, WORD)
            state, found, share = self.table[state][kind]
            total += weight * share + found
        return total

    def weight(self, text: str) -> float:
        """The heaviest clause of a text, 0 if none matches; only clauses that hold a trigger are read."""
        text = text.lower()
        best, done = 0.0, 0
        for end, size in self.triggers.iter(text):
            start = end - size + 1
            if start < done or (start and text[start - 1].isalpha()):
                continue
            left = max(text.rfind(mark, done, start) for mark in ".!?;\n") + 1
            done = min((at for mark in ".!?;\n" if (at := text.find(mark, start)) >= 0), default=len(text))
            best = max(best, self.clause(text[left:done]))
        return best


def clause_weight(spark: SparkSession, model: ToxicityModel) -> Column:
    """The weight of the heaviest clause of the column text; null and empty texts have 0."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def weight(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = ClauseScorer(shared.value)
        for batch in batches:
            yield batch.fillna("").map(scorer.weight).astype("float64")

    return weight("text")


def learned_terms(labelled: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    """Words and word beginnings that mark toxic documents, with their weights.

    A term needs more toxic documents than chance explains, and almost no others. It also needs three different words
    before it in toxic documents, so a passage that was copied into many documents proves nothing.
    A beginning also needs three different words that go on from it.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))
    read = labelled.select("toxic", words.alias("words"))

    def terms(word: Column) -> Column:
        stems = (F.when(F.length(word) > n, F.concat(F.substring(word, 1, n), F.lit("*"))) for n in STEM_LENGTHS)
        return F.array_compact(F.array(word, *stems))

    usual = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    if not 0 < usual < 1:
        return {}, {}
    toxic = F.sum("toxic").cast("long")
    holders = F.col("toxic") + F.col("clean")
    evidence = F.col("toxic") * F.log(F.col("toxic") / holders / usual) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / holders / (1 - usual))
    ).otherwise(0.0)
    in_documents = (
        read.select("toxic", F.explode(F.array_distinct(F.flatten(F.transform(F.array_distinct("words"), terms)))).alias("term"))
        .groupBy("term")
        .agg(toxic.alias("toxic"), (F.count("*") - toxic).alias("clean"))
        .where("toxic > 0 and toxic >= 20 * clean")
        .where(evidence >= LEAST_EVIDENCE)
    )
    places = F.transform("words", lambda w, i: F.struct(w.alias("word"), F.when(i > 0, F.get("words", i - 1)).otherwise("").alias("before")))
    contexts = (
        read.where("toxic = 1")
        .select(F.explode(F.array_distinct(places)).alias("place"))
        .select("place.before", "place.word", F.explode(terms(F.col("place.word"))).alias("term"))
        .join(small_side(staged(in_documents, "terms")), "term")
        .groupBy("term", "toxic", "clean")
        .agg(F.count_distinct("before").alias("contexts"), F.count_distinct("word").alias("endings"))
        .where(f"contexts >= {MIN_CONTEXTS} and (endings >= {MIN_ENDINGS} or not endswith(term, '*'))")
        .collect()  # terms of at most MAX_TRAINING_ROWS documents
    )
    weights = {r.term: 1 + math.log(1 + min(r.toxic, r.contexts)) / (1 + r.clean) for r in contexts}
    return (
        {t: w for t, w in weights.items() if not t.endswith("*")},
        {t[:-1]: w for t, w in weights.items() if t.endswith("*")},
    )


def fitted_scale(weights: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through counts per clause weight, by Newton steps."""
    x = np.stack([weights, np.ones_like(weights)], axis=1)
    beta = np.array([1.0, -1.5])
    prior, strength = beta.copy(), np.array([1.0, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (toxic - (toxic + clean) * p) - strength * (beta - prior)
        curvature = (x * ((toxic + clean) * p * (1 - p))[:, None]).T @ x + np.diag(strength)
        beta = beta + np.clip(np.linalg.solve(curvature, gradient), -1, 1)
    return float(max(beta[0], 0.1)), float(beta[1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """A model from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic).

    About ``max_rows`` labelled rows are used, drawn by hash. Null labels and texts are left out;
    without labelled rows the model knows the general word list only.
    """
    labels = labels.where("toxic is not null").select("doc_id", "toxic")
    part = min(1.0, max_rows / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(part * (1 << 20)))
    texts = documents.where("text is not null").select("doc_id", "text")
    labelled = staged(texts.join(small_side(drawn), "doc_id").select("text", "toxic"), "labelled").repartition(
        documents.sparkSession.sparkContext.defaultParallelism * 2
    )
    model = ToxicityModel(*learned_terms(labelled))
    weighed = labelled.select("toxic", clause_weight(labelled.sparkSession, model).alias("weight"))
    grouped = weighed.groupBy(F.round("weight", 1).alias("weight"))
    counts = grouped.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).toPandas()
    if len(counts):
        model.slope, model.offset = fitted_scale(*(counts[c].to_numpy(float) for c in ("weight", "toxic", "clean")))
    return model


def toxicity_score(spark: SparkSession, model: ToxicityModel) -> Column:
    """How likely the column text is toxic, from 0 to 1; a null text is scored as an empty one."""
    return 1 / (1 + F.exp(-(clause_weight(spark, model) * model.slope + model.offset)))


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with score, from 0 to 1, and predicted, 1 from a score of 0.5; columns of these names are replaced.

    A null text is scored as an empty one, and an empty table stays empty.
    """
    scored = documents.withColumn("score", toxicity_score(documents.sparkSession, model))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``documents`` whose score is below 0.5, with their own columns."""
    return documents.where(toxicity_score(documents.sparkSession, model) < 0.5)


def held_out() -> Column:
    """Every fifth document by checksum: kept out of training, to measure the model on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def trained_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """A model from the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether it was held out of training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", held_out().alias("held_out"))
    return with_toxicity(documents, trained_toxicity(spark, data_dir)).select("doc_id", "held_out", "score", "predicted")
