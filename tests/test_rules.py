"""Rule and text functions on small rows built here, including the odd cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import row_model as M
from tidyfeed.functions.patterns import UNICODE
from tidyfeed.functions.rules import contains_pii, english_by_token, quality_score, valid_length, valid_rating
from tidyfeed.functions.text import normalize_dedup_first, normalize_validate_first, redact

TEXTS = [
    None,
    "",
    "   ",
    "Great food, email me at John.Doe@Example.com",
    "Call 555-123-4567 now",
    "5550101234 and 555.010.1234 but (555) 010-1234",
    "5550101234@x.io",
    "josé@x.io was great",
    "\tthe soup was cold\n",
    "the  soup   was cold",
    "Slow service. Table 4",
    "the asdf a@b.io",
    "asdfasdfasdf",
    "café with no-break spaces and the food",
    "emoji \U0001F600 the food",
    "a." * 400 + "@",
    "١٢٣-٤٥٦-٧٨٩٠ arabic digits",
    "\x1cthe\x1dfood\x1e",
]


#: TEXTS after validate-first normalization, worked out by hand.
NORMALIZED = [
    "",
    "",
    "",
    "great food, email me at [EMAIL]",
    "call [PHONE] now",
    "[PHONE] and [PHONE] but (555) 010-1234",
    "[EMAIL]",
    "[EMAIL] was great",
    "the soup was cold",
    "the soup was cold",
    "slow service. table 4",
    "the asdf [EMAIL]",
    "asdfasdfasdf",
    "café with no-break spaces and the food",
    "emoji \U0001F600 the food",
    "a." * 400 + "@",
    "[PHONE] arabic digits",
    "the food",
]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, text string")


def test_validate_first_normalization(texts):
    got = dict(texts.select("i", normalize_validate_first(F.col("text")).alias("n")).collect())
    assert [got[i] for i in range(len(TEXTS))] == NORMALIZED


def test_dedup_first_normalization(texts):
    got = dict(texts.select("i", normalize_dedup_first(F.col("text")).alias("n")).collect())
    for i, t in enumerate(TEXTS):
        assert got[i] == M.normalize_dedup_first(t), (i, t)


def test_pii_flag(texts):
    got = dict(texts.select("i", contains_pii(F.col("text"), UNICODE).alias("p")).collect())
    for i, t in enumerate(TEXTS):
        want = None if t is None else bool(M.U_EMAIL.search(t) or M.U_PHONE.search(t))
        assert got[i] == want, (i, t)


def test_redaction_keeps_case_and_spacing(spark):
    df = spark.createDataFrame([("Mail  Me@X.io\tnow",)], "text string")
    assert df.select(redact(F.col("text")).alias("r")).first().r == "Mail  [EMAIL]\tnow"


def test_rating_and_length_bounds(spark):
    df = spark.createDataFrame([(r, n) for r, n in [(5, 9), (99, 10), (None, 500), (1, 501), (0, 19)]], "r int, n int")
    got = df.select(valid_rating("r").alias("vr"), valid_length("n").alias("vl")).collect()
    assert [g.vr for g in got] == [True, False, None, True, False]
    assert [g.vl for g in got] == [False, True, True, False, True]


def test_english_by_token(spark):
    df = spark.createDataFrame([("the food was great",), ("slow service. table 4",), ("",)], "t string")
    assert [r.e for r in df.select(english_by_token("t").alias("e")).collect()] == [True, False, False]


def test_score_order_and_floor(spark):
    cases = [("asdfgh", 6, False, 5), ("the asdf [email]", 16, True, None), ("x" * 20, 20, False, 3), ("y" * 19, 19, False, 3)]
    df = spark.createDataFrame(cases, "t string, n int, p boolean, r int")
    got = [r.s for r in df.select(quality_score("t", "n", "p", "r").alias("s")).collect()]
    assert got == pytest.approx([0.2, 0.0, 1.0, 0.7])
