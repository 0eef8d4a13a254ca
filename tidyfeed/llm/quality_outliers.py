"""Quality rules by robust multivariate outliers.

Every document has a vector of text statistics. For each language and source, the mean and
covariance of the most central three quarters of the documents are estimated by the steps of
the minimum covariance determinant method, so junk has no say in what is normal. The estimate
of a group leans on that of its language, and this on that of all documents, the more the fewer
rows it has. A document too far from its group, by Mahalanobis distance, is rejected.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.llm.staging import read_table, small_side, staged

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS, MOST_REPEATED_PERCENT = 10, 20
CORE = 0.75
#: The covariance of the central three quarters of a normal distribution in four dimensions, times this, is that of all.
CORE_SCALE = 1.49
STEPS = 3
#: The distance squared that one normal document in 100,000 exceeds in four dimensions.
CUTOFF = 28.5
#: What is known of a wider group counts as much as so many rows of the group itself.
PRIOR_ROWS = 30
#: The variance of the lengths of words in one text.
WORD_VARIANCE = 9.0
#: What one chance event adds to a count: a symbol, a repeated line, or a run of words and its repetition.
EVENT = {"symbols": 1, "dup_lines": 1, "repeats": 2 * WINDOW}
#: Deviations below these are never outlying: characters a word, and shares of words or lines.
LEAST_DEVIATION = {"word_length": 0.25, "symbols": 0.05, "dup_lines": 0.1, "repeats": 0.05}
VECTOR = tuple(LEAST_DEVIATION)
#: The group of all documents; the others are hashes.
ALL = 0
PAIRS = tuple(combinations_with_replacement(range(len(VECTOR)), 2))


def repeated_words(documents: DataFrame) -> DataFrame:
    """``documents`` (words, ...) with n_repeat_words, the words inside windows that the text holds twice or more."""

    def window(word: Column, at: Column) -> Column:
        return F.xxhash64(word, *(F.get("words", at + step) for step in range(1, WINDOW)))

    count = F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))
    hashed = documents.withColumn("windows", F.slice(F.transform("words", window), F.lit(1), count))
    placed = F.array_sort(F.transform("windows", lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))
    hashed = hashed.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))

    def twice(item: Column, at: Column) -> Column:
        before = F.when(at > 0, F.get("placed", at - 1).hash == item.hash).otherwise(False)
        return before | F.coalesce(F.get("placed", at + 1).hash == item.hash, F.lit(False))

    starts = F.array_sort(F.transform(F.filter("placed", twice), lambda item: item.at))
    none = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words"))
    covered = F.aggregate(
        starts,
        none,
        lambda seen, at: F.struct(at.alias("last"), (seen.words + F.least(F.lit(WINDOW), at - seen.last)).alias("words")),
    )
    return hashed.withColumn("n_repeat_words", F.coalesce(covered.words, F.lit(0)).cast("long")).drop("windows", "placed")


def text_statistics(documents: DataFrame) -> DataFrame:
    """doc_id, lang, source, the counts of each whole text, its number of lines and base_failed; null texts have no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    read = documents.select(
        "doc_id",
        "lang",
        "source",
        F.array_remove(F.split(text, SPACES), "").alias("words"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    counted = repeated_words(read).select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.size("lines").alias("n_lines"),
    )
    repetitive = F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT
    return counted.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repetitive)


def vector() -> list[Column]:
    """The statistics that are compared: characters a word, and shares of words or lines."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return [F.col("word_chars") / words, F.col("n_symbols") / words, F.col("n_dup_lines") / lines, F.col("n_repeat_words") / words]


def sampling_variance(i: int) -> Column:
    """How far chance alone moves a statistic in a usual text of the row's length; one event more proves nothing."""
    name = VECTOR[i]
    size = F.greatest("n_lines" if name == "dup_lines" else "n_words", F.lit(1))
    if name == "word_length":
        return WORD_VARIANCE / size
    return EVENT[name] / size * (F.col(f"m_{i}") + EVENT[name] / size)


def with_triangle(groups: DataFrame) -> DataFrame:
    """``groups`` with the triangular root of their covariances c_i_j, as columns l_i_j."""
    for j, i in PAIRS:
        rest = F.col(f"c_{j}_{i}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
        groups = groups.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    return groups


def distance() -> Column:
    """The squared Mahalanobis distance of a row from its group's mean, where each deviation may be larger by its sampling error."""
    solved: list[Column] = []
    for i, name in enumerate(VECTOR):
        variance = sum((F.col(f"l_{i}_{j}") * F.col(f"l_{i}_{j}") for j in range(i + 1)), F.lit(0.0))
        deviation = (F.col(name) - F.col(f"m_{i}")) * F.sqrt(variance / (variance + sampling_variance(i)))
        rest = deviation - sum((F.col(f"l_{i}_{j}") * z for j, z in enumerate(solved)), F.lit(0.0))
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return sum((z * z for z in solved), F.lit(0.0))


def estimates(rows: DataFrame) -> DataFrame:
    """Mean m_i and triangular root l_i_j of the covariance of each group's core.

    The first core lies around the medians; each step takes the rows nearest to the last core.
    """
    quartiles = [F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(name) for name in VECTOR]
    spread = rows.groupBy("group").agg(*quartiles)
    start = {f"m_{i}": F.get(name, F.lit(1)) for i, name in enumerate(VECTOR)}
    for j, i in PAIRS:
        deviation = (F.get(VECTOR[i], F.lit(2)) - F.get(VECTOR[i], F.lit(0))) / 1.35
        start[f"l_{i}_{j}"] = F.greatest(deviation, F.lit(LEAST_DEVIATION[VECTOR[i]])) if i == j else F.lit(0.0)
    groups = staged(spread.select("group", *(value.alias(name) for name, value in start.items())), "outliers")
    for _ in range(STEPS):
        near = rows.join(small_side(groups), "group").select("group", *VECTOR, distance().alias("distance"))
        edges = staged(near.groupBy("group").agg(F.percentile_approx("distance", CORE, 1000).alias("edge")), "outliers")
        core = near.join(small_side(edges), "group").where("distance <= edge")
        means = [F.avg(name).alias(f"m_{i}") for i, name in enumerate(VECTOR)]
        spreads = [
            (F.covar_pop(VECTOR[j], VECTOR[i]) * CORE_SCALE + (LEAST_DEVIATION[VECTOR[i]] ** 2 if i == j else 0.0)).alias(f"c_{j}_{i}")
            for j, i in PAIRS
        ]
        groups = staged(with_triangle(core.groupBy("group").agg(F.count("*").alias("rows"), *means, *spreads)), "outliers")
    return groups


def leaning(groups: DataFrame, wider: DataFrame) -> DataFrame:
    """``groups`` (group, within, rows, m_i, c_i_j) mixed with their wider groups' estimates, by rows."""
    names = [f"m_{i}" for i in range(len(VECTOR))] + [f"c_{j}_{i}" for j, i in PAIRS]
    known = wider.select(F.col("group").alias("within"), *(F.col(n).alias(f"w_{n}") for n in names))
    own = F.col("rows") / (F.col("rows") + PRIOR_ROWS)

    def mixed(name: str) -> Column:
        return own * F.col(name) + (1 - own) * F.col(f"w_{name}")

    def apart(i: int) -> Column:
        return F.col(f"m_{i}") - F.col(f"w_m_{i}")

    means = [mixed(f"m_{i}").alias(f"m_{i}") for i in range(len(VECTOR))]
    spreads = [(mixed(f"c_{j}_{i}") + own * (1 - own) * apart(i) * apart(j)).alias(f"c_{j}_{i}") for j, i in PAIRS]
    return groups.join(small_side(known), "within").select("group", *means, *spreads)


def group_estimates(rows: DataFrame) -> DataFrame:
    """Mean and triangular root of every group of ``rows`` (own, language and the vector)."""
    levels = F.explode(F.array("own", "language", F.lit(ALL))).alias("group")
    found = estimates(rows.select(levels, "n_words", "n_lines", *VECTOR)).select(
        "group", "rows", *(f"m_{i}" for i in range(len(VECTOR))), *(f"c_{j}_{i}" for j, i in PAIRS)
    )
    everything = found.where(F.col("group") == ALL)
    nested = staged(rows.select("own", "language").distinct(), "outliers")
    languages = nested.select(F.col("language").alias("group"), F.lit(ALL).alias("within")).distinct()
    languages = leaning(found.join(languages, "group"), everything)
    own = nested.select(F.col("own").alias("group"), F.col("language").alias("within"))
    return staged(with_triangle(leaning(found.join(own, "group"), languages)), "outliers")


def judged_documents(documents: DataFrame) -> DataFrame:
    """The counts of each row of ``documents`` (doc_id, text, lang, source), base_failed and kept.

    base_failed are texts of fewer than ten words or with more than a fifth of them in repeated
    runs of five; others are kept unless they are outliers of their language and source. A null
    language or source counts as one of its own, and repeated rows are judged alike. Null texts
    have no words, and long texts are read whole. An empty table gives no rows.
    """
    read = staged(text_statistics(documents), "outliers")
    lang, source = (F.coalesce(c, F.lit("(none)")) for c in ("lang", "source"))
    groups = {"own": F.xxhash64(F.lit(1), lang, source), "language": F.xxhash64(F.lit(2), lang)}
    rows = read.withColumns(dict(zip(VECTOR, vector(), strict=True)) | groups)
    estimated = group_estimates(rows.where("n_words > 0")).withColumnRenamed("group", "own")
    judged = rows.join(small_side(estimated), "own", "left")
    kept = ~F.col("base_failed") & F.coalesce(distance() <= CUTOFF, F.lit(True))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", kept.alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is fit for training."""
    return judged_documents(read_table(spark, data_dir, "documents"))
