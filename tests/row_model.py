"""Row-at-a-time models of the curation rules, written from their definitions.

They run in plain Python over a handful of rows and serve as the brute-force
answer the Spark jobs are compared with. Python's ``re`` gives the Unicode
meaning of ``\\w``, ``\\d`` and ``\\b`` that the validate-first rules specify,
and its ``re.ASCII`` flag the ASCII meaning of the dedup-first rules.
"""

from __future__ import annotations

import re

EMAIL = r"\b[\w.-]+@[\w.-]+\.\w+\b"
PHONE = r"\b\d{3}[-.]?\d{3}[-.]?\d{4}\b"
WORDS = ("the", "was", "and", "but", "service", "food", "great", "worst")

U_EMAIL, U_PHONE = re.compile(EMAIL), re.compile(PHONE)
A_EMAIL, A_PHONE = re.compile(EMAIL, re.ASCII), re.compile(PHONE, re.ASCII)
A_WORD = re.compile(r"\b(?:" + "|".join(WORDS) + r")\b", re.ASCII)


def validate_first(rows):
    """rows: dicts with seq, text, normalized (the text after normalization) and rating; returns {seq: annotation dict}, in seq order."""
    accepted_texts = set()
    out = {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        raw = r["text"]
        t = r["normalized"]
        had_pii = bool(raw) and bool(U_EMAIL.search(raw) or U_PHONE.search(raw))
        valid_rating = r["rating"] in (1, 2, 3, 4, 5)
        valid_length = 10 <= len(t) <= 500
        english = any(tok in WORDS for tok in t.split(" "))
        duplicate = t in accepted_texts
        reasons = [
            name for name, failed in (
                ("duplicate", duplicate), ("invalid_rating", not valid_rating),
                ("invalid_length", not valid_length), ("non_english", not english),
            ) if failed
        ]
        accepted = not reasons
        if accepted:
            accepted_texts.add(t)
        out[r["seq"]] = dict(
            text_normalized=t, text_length=len(t), had_pii=had_pii, valid_rating=valid_rating,
            valid_length=valid_length, english=english, duplicate=duplicate, reject_reasons=reasons,
            accepted=accepted,
        )
    return out


def normalize_dedup_first(text):
    if text is None:
        return None
    t = text.strip(" ").lower()
    t = A_EMAIL.sub("[EMAIL]", t)
    return A_PHONE.sub("[PHONE]", t)


def _and3(*values):
    if any(v is False for v in values):
        return False
    if any(v is None for v in values):
        return None
    return True


def dedup_first(rows):
    """First row per dedup-first text (null text one group), with status per survivor."""
    firsts = {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        key = normalize_dedup_first(r["text"])
        firsts.setdefault(key, r)
    out = {}
    for key, r in firsts.items():
        raw, rating = r["text"], r["rating"]
        length = None if key is None else len(key)
        had_pii = None if raw is None else bool(A_EMAIL.search(raw) or A_PHONE.search(raw))
        valid_rating = None if rating is None else rating in (1, 2, 3, 4, 5)
        valid_length = None if length is None else 10 <= length <= 500
        english = None if key is None else bool(A_WORD.search(key))
        ok = _and3(valid_rating, valid_length, english)
        status = {True: "accepted", False: "rejected", None: "undecided"}[ok]
        out[r["seq"]] = dict(
            text_normalized=key, text_length=length, had_pii=had_pii, valid_rating=valid_rating,
            valid_length=valid_length, probably_english=english, status=status,
        )
    return out
