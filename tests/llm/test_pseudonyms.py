from __future__ import annotations

import re
from datetime import date

from pyspark.sql import functions as F

from tidyfeed.llm.pseudonyms import checksum, permuted, sides, with_pseudonyms


def replaced(as_documents, texts, key="test key"):
    return [r.text for r in sorted(with_pseudonyms(as_documents(texts), key).collect(), key=lambda r: r.doc_id)]


def luhn(number):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10


def test_values_keep_their_format_and_stay_linked(as_documents):
    # These numbers and addresses are made up.
    values = ["4111111111111111", "4111-1111-1111-1111", "+1 (217) 555-7713", "123-45-6789", "93.144.223.50", "2023-02-28", "28.02.2023", "02/28/2023"]
    found = replaced(as_documents, [f"a {v}, b {v}." for v in values])
    for value, text in zip(values, found, strict=True):
        first, second = re.fullmatch(r"a (.+), b (.+)\.", text).groups()
        assert first == second != value
        if "." not in value or value.count(".") == 2:
            assert re.sub(r"\d", "9", first) == re.sub(r"\d", "9", value)
    assert luhn(found[0].split()[1].rstrip(",")) == 0
    assert re.sub(r"\D", "", found[0]) == re.sub(r"\D", "", found[1])
    assert found[2].startswith("a +1 (")
    assert all(int(part) < 256 for part in re.search(r"a ([\d.]+),", found[4])[1].split("."))
    day = date.fromisoformat(found[5][2:12])
    assert f"{day:%d.%m.%Y}" in found[6] and f"{day:%m/%d/%Y}" in found[7]


def test_what_is_not_valid_stays(as_documents):
    texts = [None, "", "4111111111111112", "2023-02-30", "300.1.2.3", "666-12-3456", "order 1234567890", "0000000000000000", "no digits"]
    assert replaced(as_documents, texts) == texts


def test_mail_addresses_follow_the_key(as_documents):
    text = ["write to rené.x@mail2.example.com or RENÉ.x@mail2.example.com now" + " word" * 20_000]
    one, other = replaced(as_documents, text), replaced(as_documents, text, "another key")
    first, second = re.findall(r"u[0-9a-f]{16}@example\.com", one[0])
    assert first == second and first not in other[0] and "mail2" not in one[0]


def test_the_permutation_is_one_to_one(spark):
    values = spark.range(99 * 101).select(sides(F.floor(F.col("id") / 101), F.col("id") % 101, 99, 101).alias("v"))
    new = values.select(permuted(F.col("v"), F.lit("test"), "key").alias("n"))
    assert new.distinct().count() == 99 * 101
    assert new.where("n.left between 0 and 98 and n.right between 0 and 100").count() == 99 * 101


def test_checksum_of_long_and_short_numbers(spark):
    numbers = ["0", "18", "4111111111111111", "79927398713", "1234567890123456789"]
    frame = spark.createDataFrame([(n,) for n in numbers], "n string")
    assert [r[0] % 10 for r in frame.select(checksum(F.col("n"))).collect()] == [luhn(n) for n in numbers]


def test_no_python_runs_on_the_executors(as_documents):
    plan = with_pseudonyms(as_documents(["x"]), "key")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_phones_of_other_countries_and_dates_with_the_day_first(as_documents):
    # These numbers are made up.
    phones = ["+49 30 1234567", "+49 (0)30 1234567", "+49301234567", "0049 30 1234567", "+33 1 23 45 67 89", "+34 612 345 678", "+44 20 7946 0958", "+351 21 123 4567"]
    found = replaced(as_documents, [f"Tel. {v}, 2020" for v in [*phones, "25/12/2020", "2020-12-25"]])
    for value, text in zip([*phones, "25/12/2020"], found, strict=False):
        new = re.fullmatch(r"Tel\. (.+), 2020", text)[1]
        assert new != value and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", value)
    own = [re.sub(r"\D", "", text[5:-6]) for text in found]
    assert [n.startswith(c) for n, c in zip(own, ["49", "490", "49", "0049", "33", "34", "44", "351"], strict=False)] == [True] * 8
    assert len({n[-9:] for n in own[:4]}) == 1
    day = date.fromisoformat(found[-1][5:15])
    assert f"{day:%d/%m/%Y}" in found[-2]


def test_numbers_near_a_phone_and_signed_numbers_stay(as_documents):
    # These numbers are made up.
    found = replaced(as_documents, ["+33 1 23 45 67 89 2020", "+1 (217) 555-7713 12 times", "at +48.8566140, +2.3522219", "+34 500 000 people", "+12 345 678"])
    assert found[0].endswith(" 2020") and found[1].endswith(" 12 times")
    assert found[2:] == ["at +48.8566140, +2.3522219", "+34 500 000 people", "+12 345 678"]
