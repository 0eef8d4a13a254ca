from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tidyfeed.llm.near_duplicates import near_duplicate_groups, without_near_duplicates


def by_brute_force(texts, width, percent):
    """Smallest linked id and set size of every text, from all pairs."""
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[at : at + width]) for at in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and common * 100 >= len(sets[a] | sets[b]) * percent and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def varied_texts(seed):
    """Originals, copies with a few words changed, chains of changes, and odd texts."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(25):
        words = draw.choices(vocabulary, k=draw.randint(1, 150))
        for _ in range(draw.choice([1, 1, 2, 6])):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(draw.randint(0, 3)):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
    texts += [None, "", " \n", "One", "one", "a b", "A  B", "a\x0bb", "a b", "same " * 3_000, "same " * 50]
    draw.shuffle(texts)
    return list(enumerate(texts))


def test_groups_equal_those_of_all_pairs(as_documents):
    for seed, width, percent in ((1, 3, 90), (2, 5, 80)):
        texts = varied_texts(seed)
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(as_documents(texts), width, percent).collect()}
        assert found == by_brute_force(texts, width, percent)


def test_one_row_of_each_group_stays_with_its_own_columns(as_documents):
    words = " ".join(f"w{i}" for i in range(200))
    texts = [(7, words), (3, words + " more"), (3, words + " more"), (9, "another text of a few words"), (10, None), (11, None)]
    documents = as_documents(texts).withColumns({"node": F.lit("mine"), "component_id": F.lit(1)})
    kept = without_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 9, 10, 11]


def test_different_texts_without_an_id_of_their_own_stay(as_documents):
    words = [" ".join(f"{name}{i}" for i in range(50)) for name in "abcd"]
    texts = [(None, words[0]), (None, words[1]), (None, words[1]), (5, words[2]), (5, words[3]), (6, words[3]), (4, words[0])]
    kept = [(r.doc_id, r.text) for r in without_near_duplicates(as_documents(texts)).collect()]
    assert sorted(kept, key=lambda row: row[1]) == [(4, words[0]), (None, words[1]), (5, words[2]), (5, words[3])]


def test_empty_tables_have_no_groups(as_documents):
    assert near_duplicate_groups(as_documents(["x"]).limit(0)).count() == 0
