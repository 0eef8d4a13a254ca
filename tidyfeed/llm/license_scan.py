"""Licence notices in documents, found by a positional index of rare words.

The notices known here are few; documents are many. So the notices are indexed: each word
has its postings, the notices and positions that hold it. A document looks up only the
licence words that are rarest in the corpus. Each place of such a word says where a notice
would have to begin, and where most looked-up words agree, the notice is compared word by
word and its key phrases are verified.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.llm.staging import read_table


@dataclass(frozen=True)
class Notice:
    """Words that stand for a licence; ``key_phrases`` must stand in them unchanged."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Phrases that each name a licence by themselves.
PHRASES = (
    Notice("cc-by", "cc by", ("cc by",)),
    Notice("gpl", "general public license", ("general public license",)),
    Notice("reserved", "all rights reserved", ("all rights reserved",)),
)

# Opening words of common licence notices; a document may hold them slightly changed.
NOTICES = (
    Notice("agpl", "licensed under the GNU Affero General Public License", ("affero general public license",)),
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license",)),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        ("redistribution and use", "source and binary forms"),
    ),
    Notice("cc-by", "licensed under a Creative Commons Attribution 4.0 International License", ("creative commons attribution",)),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by nc",)),
    Notice("cc-by-nd", "Licensed under CC BY-ND 4.0", ("cc by nd",)),
    Notice("cc-by-sa", "Licensed under CC BY-SA 4.0", ("cc by sa",)),
    Notice("cc0", "released into the public domain under CC0 1.0", ("cc0",)),
    Notice("gpl", "licensed under the GNU General Public License, version 3", ("gnu general public license",)),
    Notice("lgpl", "licensed under the GNU Lesser General Public License", ("lesser general public license",)),
    Notice("mit", "Released under the MIT License", ("mit license",)),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        ("permission is hereby granted", "free of charge"),
    ),
    Notice("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license",)),
)

#: So many of a notice's rarest words are looked up in a document.
LOOKED_UP = 3
#: A notice is found where at least this share of its words stands in place.
LEAST_COVER = 0.5
#: Longer texts are split into words in pieces of about so many bytes.
PIECE = 1 << 20

MATCH = "array<struct<label:string,phrase:boolean,first_word:long,n_words:int,cover:double>>"

# ASCII letters and digits, and every byte of a character beyond ASCII.
WORD = re.compile(rb"[a-z0-9\x80-\xff]+")


def word_pieces(text: str) -> Iterator[list[bytes]]:
    """The words of a text in order, A-Z as a-z; a long text comes in several lists."""
    data = text.encode("utf-8", "replace").lower()
    start = 0
    while start < len(data):
        end = start + PIECE
        while end < len(data) and WORD.match(data, end):
            end = WORD.match(data, end).end()
        yield WORD.findall(data, start, end)
        start = end


def split(text: str) -> tuple[bytes, ...]:
    return tuple(word for piece in word_pieces(text) for word in piece)


class NoticeIndex:
    """Postings of the notices' words, and the rarity of each word in the corpus."""

    def __init__(self, phrases: tuple[Notice, ...], notices: tuple[Notice, ...]) -> None:
        self.notices = [(n.label, n in phrases, split(n.text), [split(k) for k in n.key_phrases]) for n in (*phrases, *notices)]
        self.postings: dict[bytes, dict[int, list[int]]] = defaultdict(dict)
        for number, (_, _, words, _) in enumerate(self.notices):
            for position, word in enumerate(words):
                self.postings[word].setdefault(number, []).append(position)
        self.idf = dict.fromkeys(self.postings, 0.0)

    def weigh(self, holders: dict[bytes, int], documents: int) -> None:
        self.idf = {w: math.log((1 + documents) / (1 + holders.get(w, 0))) for w in self.postings}

    def scan(self, text: str) -> tuple[int, list[tuple[str, bool, int, int, float]]]:
        """How many words the text has, and every place of a notice in it."""
        n_words, at, places = 0, {}, defaultdict(list)
        for words in word_pieces(text):
            for i, word in enumerate(words, n_words):
                if word in self.postings:
                    at[i] = word
                    places[word].append(i)
            n_words += len(words)
        found = []
        for number, (label, phrase, words, keys) in enumerate(self.notices):
            if not all(word in places for key in keys for word in key):
                continue
            rarest = sorted({w for w in words if w in places}, key=lambda w: (-self.idf[w], w))[:LOOKED_UP]
            starts = Counter(i - p for w in rarest for p in self.postings[w][number] for i in places[w])
            for start in sorted(s for s, votes in starts.items() if 2 * votes > len(rarest)):
                window = [at.get(start + p) for p in range(len(words))]
                cover = sum(a == b for a, b in zip(window, words, strict=True)) / len(words)
                if cover >= LEAST_COVER and all(stands_in(key, window) for key in keys):
                    found.append((label, phrase, max(start, 0), len(words), cover))
        return n_words, found


def stands_in(phrase: tuple[bytes, ...], words: list[bytes | None]) -> bool:
    return any(tuple(words[i : i + len(phrase)]) == phrase for i in range(len(words) - len(phrase) + 1))


def holders_of(texts: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """In how many texts each word of ``vocabulary`` stands. Only these words' sums reach the driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update({w for piece in word_pieces(text) for w in vocabulary.intersection(piece)})
        yield pd.DataFrame({"word": list(held), "texts": list(held.values())})

    counted = texts.where("text is not null").select("text").mapInPandas(count, "word binary, texts long")
    return {bytes(r.word): r.texts for r in counted.groupBy("word").agg(F.sum("texts").alias("texts")).collect()}


def with_licenses(
    documents: DataFrame, text: str = "text", phrases: tuple[Notice, ...] = PHRASES, notices: tuple[Notice, ...] = NOTICES
) -> DataFrame:
    """``documents`` with n_words and licenses, one entry for every place of a notice.

    An entry has the notice's label, whether it is a phrase that names the licence by itself,
    its first word (from 0), its length in words and the share of them that stands in place.
    Words are runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased.

    Null and empty texts have no words and no entries. Long texts are scanned whole. Repeated
    rows each get their result, and an empty table gives none. Other columns stay; columns of
    these two names are replaced.
    """
    index = NoticeIndex(phrases, notices)
    index.weigh(holders_of(documents.select(F.col(text).alias("text")), frozenset(index.postings)), documents.count())
    shared = documents.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf(f"n_words long, licenses {MATCH}")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([shared.value.scan(t or "") for t in batch], columns=["n_words", "licenses"])

    # Counted as nondeterministic, so that Spark doesn't scan once for each column taken from the result.
    scanned = documents.withColumn("licenses", scan.asNondeterministic()(F.coalesce(F.col(text), F.lit(""))))
    return scanned.withColumns({"n_words": F.col("licenses.n_words"), "licenses": F.col("licenses.licenses")})


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the licences it names, and where the naming phrases stand."""
    found = with_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    phrases = F.filter("licenses", lambda m: m.phrase)
    starts = F.transform(phrases, lambda m: m.first_word)

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m.label))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda m: m.cover)), F.lit(0.0)).alias("score"),
    )
