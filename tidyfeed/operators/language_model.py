"""A learned language identifier, trained on human labels with Spark ML.

The keyword rule for English misses reviews without one of eight words and
says nothing about other languages. This model learns from labelled reviews
instead. Features are hashed counts of character trigrams and of words of the
lowercased, white-space-collapsed text; the classifier is multinomial naive
Bayes, which trains in one distributed pass (per-class feature sums, merged
across tasks) and predicts with one dot product per class.

Texts that are null, empty or white space only are tagged ``und`` without
consulting the model.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyfeed.functions.text import collapse_whitespace

# Tags the identifier can give.
LANGUAGES = ("en", "es", "fr", "de", "pt", "und")
UNDETERMINED = "und"

# Hashed feature space sizes.
TRIGRAM_FEATURES = 1 << 16
WORD_FEATURES = 1 << 16

# Labelled rows whose seq is divisible by this are held out of training.
HOLDOUT_MODULUS = 5

_TEXT = "_lm_text"


def model_text(text: Column | str) -> Column:
    """Lowercased text with white-space runs as single spaces, padded with one space each side."""
    t = F.col(text) if isinstance(text, str) else text
    return F.concat(F.lit(" "), F.trim(collapse_whitespace(F.lower(F.coalesce(t, F.lit(""))))), F.lit(" "))


def is_blank_text(text: Column | str) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.trim(collapse_whitespace(t)) == "", F.lit(True))


def build_pipeline(smoothing: float = 0.1) -> Pipeline:
    """Unfitted pipeline from ``_lm_text`` and ``label_tag`` to ``predicted_tag``."""
    chars = RegexTokenizer(inputCol=_TEXT, outputCol="_lm_chars", pattern=".", gaps=False, toLowercase=False)
    trigrams = NGram(n=3, inputCol="_lm_chars", outputCol="_lm_trigrams")
    words = RegexTokenizer(inputCol=_TEXT, outputCol="_lm_words", pattern=" ", gaps=True, toLowercase=False)
    tri_tf = HashingTF(inputCol="_lm_trigrams", outputCol="_lm_tri_tf", numFeatures=TRIGRAM_FEATURES)
    word_tf = HashingTF(inputCol="_lm_words", outputCol="_lm_word_tf", numFeatures=WORD_FEATURES)
    features = VectorAssembler(inputCols=["_lm_tri_tf", "_lm_word_tf"], outputCol="_lm_features")
    indexer = StringIndexer(inputCol="label_tag", outputCol="_lm_label", stringOrderType="alphabetAsc")
    bayes = NaiveBayes(
        featuresCol="_lm_features", labelCol="_lm_label", predictionCol="_lm_prediction",
        rawPredictionCol="_lm_raw", probabilityCol="_lm_probability",
        modelType="multinomial", smoothing=smoothing,
    )
    return Pipeline(stages=[chars, trigrams, words, tri_tf, word_tf, features, indexer, bayes])


def training_rows(feed: DataFrame, gold: DataFrame) -> DataFrame:
    """Labelled feed rows with an agreed known tag, excluding the held-out rows."""
    labelled = gold.filter(F.col("lang").isin(*LANGUAGES)).select("seq", F.col("lang").alias("label_tag"))
    rows = feed.select("seq", "text").join(labelled, "seq")
    return rows.filter(F.pmod(F.col("seq"), F.lit(HOLDOUT_MODULUS)) != 0)


def train_language_model(feed: DataFrame, gold: DataFrame) -> PipelineModel:
    """Fit the identifier on the non-held-out labelled rows."""
    train = training_rows(feed, gold).select("label_tag", model_text("text").alias(_TEXT))
    return build_pipeline().fit(train)


def tag_languages(model: PipelineModel, rows: DataFrame, out: str = "lang") -> DataFrame:
    """Add ``out``, the predicted tag, to every row; blank texts get ``und``."""
    labels = model.stages[-2].labelsArray[0]
    prepared = rows.withColumn(_TEXT, model_text("text"))
    predicted = model.transform(prepared)
    to_tag = IndexToString(inputCol="_lm_prediction", outputCol="_lm_tag", labels=labels)
    tagged = to_tag.transform(predicted)
    lang = F.when(is_blank_text("text"), F.lit(UNDETERMINED)).otherwise(F.col("_lm_tag"))
    return tagged.select(*rows.columns, lang.alias(out))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel | None:
    """The model stored at ``path``, or None when nothing is stored there."""
    try:
        return PipelineModel.load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
