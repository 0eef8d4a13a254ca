from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tidyfeed.llm.quality_outliers import judged_documents


def counts(text):
    """The text's statistics in plain Python."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + step for i, w in enumerate(windows) if often[w] > 1 for step in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_statistics_equal_plain_python(as_documents):
    draw = random.Random(5)
    texts = [" ".join(draw.choices("abcdefg", k=draw.randint(1, 60))) for _ in range(60)]
    texts += ["\n".join(draw.choices(["a b", " a b", "", "\t", "c #|*"], k=12)) for _ in range(20)]
    texts += [None, "", "  \n", "é 🙂 日本 語 x\x0by\x0cz", "a " * 12, "long " * 20_000, " lead and trail ", "a b c d e a b c d e f g"]
    for row in judged_documents(as_documents(texts)).collect():
        assert tuple(row)[1:7] == counts(texts[row.doc_id])
        assert row.base_failed is False or row.kept is False


def test_outliers_of_a_group_go_and_its_usual_texts_stay(as_documents):
    draw = random.Random(6)

    def prose(size, ending=""):
        return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 10))) + ending for _ in range(size))

    usual = [(i, prose(draw.choice([12, 80, 300, 2_000]))) for i in range(300)]
    junk = [(1_000 + i, prose(100, "$$$")) for i in range(60)]
    found = judged_documents(as_documents(usual + junk)).collect()
    assert {r.doc_id for r in found if r.kept} == {i for i, _ in usual}


def test_short_junk_goes_and_short_texts_with_a_few_symbols_stay(as_documents):
    draw = random.Random(7)

    def prose(size, every=0):
        words = ("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 10))) for _ in range(size))
        return " ".join(word + "#" * (every > 0 and i % every == 0) for i, word in enumerate(words))

    usual = [(i, prose(draw.choice([12, 20, 80, 300]))) for i in range(300)]
    bold = [(400 + i, f"**{prose(1)}** {prose(size)}") for i, size in enumerate([14, 20, 40, 80])]
    junk = [(1_000 + size, prose(size, every=2)) for size in range(20, 81, 5)]
    found = judged_documents(as_documents(usual + bold + junk)).collect()
    assert {r.doc_id for r in found if r.kept} == {i for i, _ in usual + bold}


def test_a_small_language_is_judged_by_its_own_texts(as_documents):
    """Its words are far longer than those of the large language, and junk is junk in both."""
    draw = random.Random(8)

    def prose(size, shortest, longest, ending=""):
        return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(shortest, longest))) + ending for _ in range(size))

    large = as_documents([(i, prose(120, 2, 10)) for i in range(600)], lang="aa").withColumns({"group": F.lit("x"), "rows": F.lit(1)})
    for size in (60, 99, 100, 101):
        own = [(1_000 + i, prose(120, 12, 24)) for i in range(size)]
        junk = [(5_000 + i, prose(120, 12, 24, "$$$")) for i in range(4)]
        small = as_documents(own + junk, lang="bb")
        found = judged_documents(large.unionByName(small, allowMissingColumns=True)).where("doc_id >= 1000").collect()
        assert {r.doc_id for r in found if r.kept} == {i for i, _ in own}


def test_missing_groups_and_no_rows(as_documents):
    documents = as_documents(["one two three four five six seven eight nine ten eleven"] * 3, lang=None, source=None)
    assert [r.kept for r in judged_documents(documents).collect()] == [True] * 3
    assert judged_documents(documents.limit(0)).count() == 0
