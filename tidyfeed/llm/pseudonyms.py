"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, social security numbers, network addresses and dates are checked
and then permuted within their own format by a keyed Feistel network. A pseudonym is therefore
as valid as the value it hides, and equal values get equal pseudonyms in all documents. E-mail
addresses have no fixed format to permute; they become addresses made from a keyed hash.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.llm.staging import read_table

KEY_SETTING = "spark.tidyfeed.pseudonym.key"
ROUNDS = 8
#: Country codes of phone numbers; those that are not listed have three digits.
COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
#: A digit of a phone number and what may stand before it.
NEXT_DIGIT = r"(?:[ \u00a0\u202f./()-]{0,3}\d)"
#: A phone number with its country code, in any grouping. Where all numbers of a country have one length, a number
#: that follows is not taken for a part of it. Up to seven digits after a point alone are a decimal fraction.
ABROAD = (
    r"(?<![\d+])(?:\+|00(?=[1-9]\d{0,2}[ (/-]))(?!\d{1,3}\.\d{1,7}(?![ ./-]?\d))"
    rf"(?:[17]{NEXT_DIGIT}{{10}}|3[34](?: ?\(0\))?{NEXT_DIGIT}{{9}}|(?![17]|3[34]){COUNTRY}(?: ?\(0\))?{NEXT_DIGIT}{{7,12}})(?!\d)"
)
#: What may be a value, by kind; the first that matches decides.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "date": r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![\d/-])",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\d-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\d-])",
    "phone": ABROAD + r"|(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
}
ANY_VALUE = "|".join(PATTERNS.values())
#: Dates from 1700 to 2099 are 400 years of the calendar: 146,097 days, or 189 times 773.
FIRST_DAY, DATE_SIDES = "1700-01-01", (189, 773)
SLASHED, MONTH_FIRST, DAY_FIRST = r"^(\d\d)/(\d\d)/(\d{4})$", "$3-$1-$2", "$3-$2-$1"
#: Social security numbers have areas 001 to 899 without 666, groups 01 to 99 and serials 0001 to 9999.
SOCIAL_SIDES = (898 * 99, 9999)


def number(text: Column, start: int | Column, length: int | Column) -> Column:
    return F.substring(text, start, length).cast("long")


def checksum(digits: Column) -> Column:
    """The Luhn sum of a number, 0 modulo 10 if it is valid."""

    def share(place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, place: total + share(place))


def iso_date(value: Column) -> Column:
    """A date in one of the three layouts, null if there is no such day.

    Slashed dates have the month first, or the day if there is no such day otherwise.
    """
    turned = F.regexp_replace(value, r"^(\d\d)\.(\d\d)\.(\d{4})$", "$3-$2-$1")
    return F.coalesce(*(F.regexp_replace(turned, SLASHED, order).try_cast("date") for order in (MONTH_FIRST, DAY_FIRST)))


def kept_digits(value: Column, digits: Column) -> Column:
    """How many digits of a phone number are its country code, with the zeros before and after it."""
    abroad = value.startswith("+") | (value.startswith("00") & (F.length(digits) > 10))
    code = F.length(F.regexp_extract(digits, f"^(?:00)?{COUNTRY}", 0)) + value.contains("(0)").cast("int")
    return F.when(abroad, code).otherwise(F.length(digits) - 10)


def sides(left: Column, right: Column, left_size: Column | int, right_size: Column | int) -> Column:
    """A number below left_size * right_size as the two sides of a Feistel network."""
    sizes = [size if isinstance(size, Column) else F.lit(size) for size in (left_size, right_size)]
    columns = zip((left, right, *sizes), ("left", "right", "left_size", "right_size"), strict=True)
    return F.struct(*(c.cast("long").alias(name) for c, name in columns))


def parsed(found: Column) -> Column:
    """The two sides of a valid value (kind, value, digits); null if it is not valid."""
    value, digits, kind = found.value, found.digits, found.kind
    day = F.datediff(iso_date(value), F.lit(FIRST_DAY).cast("date"))
    date = F.when((day >= 0) & (day < DATE_SIDES[0] * DATE_SIDES[1]), sides(F.floor(day / DATE_SIDES[1]), day % DATE_SIDES[1], *DATE_SIDES))
    octets = F.transform(F.split(value, r"\."), lambda part: part.cast("long"))
    halves = (F.get(octets, F.lit(i)) * 256 + F.get(octets, F.lit(i + 1)) for i in (0, 2))
    address = F.when(F.array_max(octets) < 256, sides(*halves, 1 << 16, 1 << 16))
    area, group, serial = number(digits, 1, 3), number(digits, 4, 2), number(digits, 6, 4)
    index = (area - 1 - (area > 666).cast("int")) * 99 + group - 1
    real = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    social = F.when(real, sides(index, serial - 1, *SOCIAL_SIDES))
    # A card keeps its first digit, and its last one is the checksum.
    inner = F.length(digits) - 2
    half = F.floor(inner / 2).cast("int")
    card = sides(number(digits, F.lit(2), half), number(digits, half + 2, inner - half), F.pow(F.lit(10), half), F.pow(F.lit(10), inner - half))
    card = F.when((checksum(digits) % 10 == 0) & (digits.cast("decimal(20,0)") > 0), card)
    country = kept_digits(value, digits)
    own = F.length(digits) - country
    left = F.floor(own / 2).cast("int")
    phone = sides(number(digits, country + 1, left), number(digits, country + left + 1, own - left), F.pow(F.lit(10), left), F.pow(F.lit(10), own - left))
    return (
        F.when(kind == "date", date)
        .when(kind == "address", address)
        .when(kind == "social", social)
        .when(kind == "card", card)
        .when(kind == "phone", phone)
    )


def keyed(key: str, *parts: Column) -> Column:
    """A hexadecimal hash of ``parts`` that nobody can compute without the key."""
    return F.sha2(F.concat_ws(":", F.lit(key), F.sha2(F.concat_ws(":", F.lit(key), *(p.cast("string") for p in parts)), 256)), 256)


def permuted(value: Column, kind: Column, key: str) -> Column:
    """The sides after the rounds of the network; every round can be undone, so no two values meet."""

    def turn(state: Column, step: Column) -> Column:
        even = step % 2 == 0
        other = F.when(even, state.right).otherwise(state.left)
        noise = F.conv(F.substring(keyed(key, kind, value.left_size, step, other), 1, 14), 16, 10).cast("long")
        return F.struct(
            F.when(even, (state.left + noise) % value.left_size).otherwise(state.left).alias("left"),
            F.when(even, state.right).otherwise((state.right + noise) % value.right_size).alias("right"),
        )

    start = F.struct(value.left.alias("left"), value.right.alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def padded(value: Column, width: int | Column) -> Column:
    """``value`` with leading zeros."""
    return F.lpad(value.cast("string"), width, "0")


def laid_out(value: Column, digits: Column) -> Column:
    """``digits`` in the places where ``value`` has its own."""

    def character(place: Column) -> Column:
        own = F.substring(value, place, F.lit(1))
        nth = F.length(F.regexp_replace(F.substring(value, F.lit(1), place), r"\D", ""))
        return F.when(own.rlike(r"\d"), F.substring(digits, nth, F.lit(1))).otherwise(own)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), character), "")


def written(found: Column, sizes: Column, new: Column) -> Column:
    """The permuted sides in the layout of the value that was found."""
    value, digits, kind = found.value, found.digits, found.kind
    day = F.date_add(F.lit(FIRST_DAY).cast("date"), (new.left * DATE_SIDES[1] + new.right).cast("int"))
    date = F.when(value.contains("-"), day.cast("string")).when(value.contains("."), F.date_format(day, "dd.MM.yyyy"))
    month_first = F.regexp_replace(value, SLASHED, MONTH_FIRST).try_cast("date").isNotNull()
    octets = (F.floor(new.left / 256), new.left % 256, F.floor(new.right / 256), new.right % 256)
    area = F.floor(new.left / 99) + 1
    social = F.concat(padded(area + (area > 665).cast("int"), 3), padded(new.left % 99 + 1, 2), padded(new.right + 1, 4))
    half = F.length(sizes.left_size.cast("string")) - 1
    body = F.concat(F.substring(digits, 1, 1), padded(new.left, half), padded(new.right, F.length(digits) - 2 - half))
    card = F.concat(body, ((10 - checksum(F.concat(body, F.lit("0"))) % 10) % 10).cast("string"))
    country = kept_digits(value, digits)
    phone = F.concat(F.substring(digits, F.lit(1), country), padded(new.left, half), padded(new.right, F.length(digits) - country - half))
    new_digits = F.when(kind == "social", social).when(kind == "card", card).otherwise(phone)
    return (
        F.when(kind == "date", date.when(month_first, F.date_format(day, "MM/dd/yyyy")).otherwise(F.date_format(day, "dd/MM/yyyy")))
        .when(kind == "address", F.concat_ws(".", *(o.cast("string") for o in octets)))
        .otherwise(laid_out(value, new_digits))
    )


def pseudonym(found: Column, key: str) -> Column:
    """What replaces one found value; a value that is not valid stays."""
    email = F.concat(F.lit("u"), F.substring(keyed(key, F.lower(found.value)), 1, 16), F.lit("@example.com"))
    # Arrays of one item name a step's result, so that it is computed once.
    steps = F.transform(F.array(parsed(found)), lambda p: F.struct(p.alias("sizes"), permuted(p, found.kind, key).alias("new")))
    number = F.get(F.transform(steps, lambda s: F.when(s.sizes.isNotNull(), written(found, s.sizes, s.new))), F.lit(0))
    return F.when(found.kind == "email", email).otherwise(F.coalesce(number, found.value))


def with_pseudonyms(documents: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``documents`` with pseudonyms for the personal data in ``text``.

    Numbers that fail their check (a card's checksum, a day that does not exist) stay as they are,
    as do null and empty texts and all other columns. Repeated rows stay repeated, long texts are
    read whole, and an empty table stays empty. Phone numbers
    are found in any grouping after a country code; without one, only as three, three and four digits.
    """

    def classified(value: Column) -> Column:
        kinds = F.coalesce(*(F.when(value.rlike(f"^(?:{pattern})$"), F.lit(kind)) for kind, pattern in PATTERNS.items()))
        return F.struct(value.alias("value"), F.regexp_replace(value, r"\D", "").alias("digits"), kinds.alias("kind"))

    whole = F.col(text)
    found = F.transform(F.regexp_extract_all(whole, F.lit(ANY_VALUE), F.lit(0)), classified)
    new = F.transform(found, lambda value: pseudonym(value, key))
    between = F.split(whole, ANY_VALUE, -1)
    replaced = F.array_join(F.zip_with(between, new, lambda before, value: F.concat(before, F.coalesce(value, F.lit("")))), "")
    return documents.withColumn(text, F.when(whole.rlike("[0-9@]"), replaced).otherwise(whole))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key of this session's pseudonyms.

    Set ``KEY_SETTING`` to a key of your own to get the same pseudonyms in every session. Without
    one a random key is drawn, so values are linked within the session only, and nobody can undo them.
    """
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(KEY_SETTING, key)
    return key


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with pseudonyms for personal data."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_pseudonyms(documents, pseudonym_key(spark))
