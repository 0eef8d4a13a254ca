from __future__ import annotations

import random
import re

from tidyfeed.llm import license_scan
from tidyfeed.llm.license_scan import document_licenses, with_licenses

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def phrase_places(text):
    """Number of words and every place of a naming phrase, by comparing at each word."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    phrases = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}
    return len(words), sorted((i, label) for label, p in phrases.items() for i in range(len(words)) if words[i : i + len(p)] == p)


def test_phrases_equal_a_scan_word_by_word(spark, as_documents, monkeypatch):
    monkeypatch.setattr(license_scan, "PIECE", 64)
    draw = random.Random(5)
    words = ["all", "rights", "reserved", "All", "CC", "BY", "cc-by", "by", "general", "public", "license", "the", "é", "x_y", "\n", "K"]
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 80))) for _ in range(300)] + [None, "", " ", "all rights reserved " * 3000]
    found = with_licenses(as_documents(texts)).collect()
    assert len(found) == len(texts)
    for row in found:
        assert (row.n_words, sorted((m.first_word, m.label) for m in row.licenses if m.phrase)) == phrase_places(row.text)


def test_notices_are_found_when_changed_a_little(spark, as_documents):
    texts = [
        "Released under the MIT License.",
        "Some words first.\nLicensed under the Apache Licence, Version 2.0",
        "This file is licensed under the Apache License, version 1.1",
        "Licensed under CC BY-NC 4.0.",
        "Permission is hereby granted, free of charge, to every person obtaining a copy of our software",
        "Copies are free of charge. A licence is granted to any person with permission of the museum.",
        "The Apache helicopter landed. Version 2.0 of the plan was released to the public.",
    ]
    found = with_licenses(as_documents(texts)).orderBy("doc_id").collect()
    labels = [sorted({m.label for m in r.licenses}) for r in found]
    assert labels == [["mit"], [], ["apache-2.0"], ["cc-by", "cc-by-nc"], ["mit"], [], []]


def test_columns_of_the_report(spark, as_documents, tmp_path):
    rows = as_documents(["All rights reserved. CC BY. All rights reserved.", None])
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    report = {r.doc_id: tuple(r)[1:] for r in document_licenses(spark, str(tmp_path)).collect()}
    assert report == {0: (8, 3, 0, 5, "cc-by,reserved", "cc-by,reserved", 1.0), 1: (0, 0, None, None, "", "", 0.0)}
    assert with_licenses(rows.limit(0)).count() == 0
