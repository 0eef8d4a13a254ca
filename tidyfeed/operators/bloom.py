"""A stored Bloom filter of texts: a few bits per text tell which ones cannot have occurred before.

The filter is a table of bitmaps, one per block. All bits of a text lie in one block, so looking
it up is an equality join of one row with one bitmap. Filters of several days or inputs with the
same number of blocks are merged by OR, and adding a text again changes nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The size of the bitmaps that Spark's bitmap aggregates build.
BLOCK_BITS = 32_768
#: With these, about one unseen text in a thousand is taken for a seen one.
BITS_PER_TEXT, BITS_SET = 16, 8
FILTER_SCHEMA = "block long, bits binary"


def blocks_for(texts: int) -> int:
    """How many blocks a filter of ``texts`` distinct texts needs. More texts raise more false alarms."""
    return max(1, math.ceil(texts * BITS_PER_TEXT / BLOCK_BITS))


def _block(text: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(blocks)).cast("long")


def _places(text: Column) -> Column:
    return F.array(*[F.pmod(F.xxhash64(text, F.lit(i)), F.lit(BLOCK_BITS)) for i in range(BITS_SET)])


def build_filter(texts: DataFrame, text: str, blocks: int) -> DataFrame:
    """The filter of ``texts``: block and bits. Each task combines its own bitmaps before the shuffle."""
    placed = texts.select(_block(F.col(text), blocks).alias("block"), F.explode(_places(F.col(text))).alias("place"))
    return placed.groupBy("block").agg(F.bitmap_construct_agg("place").alias("bits"))


def merge_filters(filters: DataFrame) -> DataFrame:
    """One filter that holds the texts of all ``filters``, which have the same number of blocks."""
    return filters.groupBy("block").agg(F.bitmap_or_agg("bits").alias("bits"))


def with_maybe_seen(texts: DataFrame, text: str, seen: DataFrame, blocks: int) -> DataFrame:
    """``texts`` with maybe_seen, which is true for every text in the filter ``seen`` and for few others."""

    def is_set(place: Column) -> Column:
        byte = F.substring(F.col("_seen.bits"), (F.floor(place / 8) + 1).cast("int"), F.lit(1))
        return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (place % 8).cast("int")) == 1

    found = F.coalesce(F.forall(_places(F.col(f"_texts.{text}")), is_set), F.lit(False))
    same_block = _block(F.col(f"_texts.{text}"), blocks) == F.col("_seen.block")
    return texts.alias("_texts").join(seen.alias("_seen"), same_block, "left").select("_texts.*", found.alias("maybe_seen"))
