"""An index from e-mail addresses and phone numbers to the reviews that hold them.

People write to have their data found or erased. The index answers which reviews, and which
stored outputs, hold a given contact, without reading the feed again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.functions.patterns import UNICODE
from tidyfeed.operators.annotate import annotate_validate_first
from tidyfeed.sources.tables import read_feed
from tidyfeed.workspace import new_run_dir

EMAIL, PHONE = "email", "phone"
#: The stored index has so many folders; a lookup reads those of its contacts.
BUCKETS = 64
INDEX_SCHEMA = "kind string, contact string, seq long, id string, kept_raw boolean, bucket int"


def contacts_in(text: Column) -> Column:
    """The distinct contacts in ``text`` as kind and contact; null for a null text.

    An address is lower-cased, and a phone number loses its separators, so that different
    spellings of a contact are one.
    """
    found = F.when(text.contains("@"), F.regexp_extract_all(text, F.lit(UNICODE.email), 0)).otherwise(F.array().cast("array<string>"))
    emails = F.transform(found, lambda m: F.struct(F.lit(EMAIL).alias("kind"), F.lower(m).alias("contact")))
    phones = F.transform(
        F.regexp_extract_all(text, F.lit(UNICODE.phone), 0),
        lambda m: F.struct(F.lit(PHONE).alias("kind"), F.translate(m, "-.", "").alias("contact")),
    )
    return F.array_distinct(F.concat(emails, phones))


def bucket_of(contact: Column) -> Column:
    return F.pmod(F.xxhash64(contact), F.lit(BUCKETS)).cast("int")


def index_contacts(feed: DataFrame) -> DataFrame:
    """One row per contact and row of ``feed`` that holds it: kind, contact, seq, id, kept_raw.

    ``kept_raw`` tells that validate-first curation rejects the row: the rejected output stores
    texts as received, so the contact stands there too.
    """
    rows = annotate_validate_first(feed).where("had_pii")
    return rows.select(F.inline(contacts_in(F.col("text"))), "seq", "id", (~F.col("accepted")).alias("kept_raw"))


def write_contact_index(index: DataFrame, path: str) -> None:
    """Store ``index`` in folders by hashed contact, each sorted by contact, replacing an earlier one."""
    placed = index.withColumn("bucket", bucket_of(F.col("contact"))).hint("rebalance", "bucket")
    placed.sortWithinPartitions("bucket", "contact").write.mode("overwrite").partitionBy("bucket").parquet(path)


def read_contact_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def find_contacts(spark: SparkSession, path: str, contacts: Sequence[str]) -> DataFrame:
    """The index rows of ``contacts``, written as in the index. Reads only the folders that can hold them."""
    buckets = [bucket_of(F.lit(c)) for c in contacts]
    index = read_contact_index(spark, path)
    return index.where(F.col("bucket").isin(*buckets) & F.col("contact").isin(*contacts)).drop("bucket")


def contact_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the contact index of the feed in a fresh folder and read it back."""
    path = new_run_dir(spark, "contact_index")
    write_contact_index(index_contacts(read_feed(spark, data_dir)), path)
    return read_contact_index(spark, path).drop("bucket")
