"""Token counts of whole texts under a byte-level BPE vocabulary.

Texts are cut into pre-tokens. The pre-tokens that a batch brings anew lie end to end in
one array of symbols; every pass looks up the rank of each neighbouring pair, applies the
lowest-ranked pair of every pre-token at all its places at once, and drops the pre-tokens
that have no pair left. What survives is the token count.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.llm.staging import read_table, slices_by_size, tokenizer_path

PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: What a vocabulary file must say about splitting for PRE_TOKEN to hold.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
TEXT_CHARS_AT_ONCE = 2_000_000
REMEMBERED_WORDS = 1_000_000
NO_RANK = np.iinfo(np.int64).max
#: After so many merges in a row, the few words that are still open are finished rank by rank.
SHARED_PASSES = 64


def byte_symbols() -> list[str]:
    """The printable character by which a byte-level vocabulary writes each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class MergeTable:
    """Merges of a tokenizer file as arrays that are searched by pair."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        if (spec.get("pre_tokenizer") or {}) | BYTE_LEVEL != spec.get("pre_tokenizer") or spec.get("normalizer"):
            raise ValueError("only byte-level vocabularies with the usual splitting pattern can be counted")
        vocab = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left, right, merged = (
            np.array([vocab[x] for x in column], dtype=np.int64)
            for column in ([a for a, _ in merges], [b for _, b in merges], [a + b for a, b in merges])
        )
        self.size = max(vocab.values()) + 1
        keys = left * self.size + right
        order = np.argsort(keys)
        self.keys, self.ranks, self.merged = keys[order], order, merged
        self.byte_ids = np.array([vocab[s] for s in byte_symbols()], dtype=np.int64)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_RANK)

    def counts(self, words: list[bytes]) -> np.ndarray:
        """The number of tokens of each non-empty word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        result, passes = lengths.copy(), 0
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        open_words = np.arange(len(words))
        while len(open_words):
            if passes == SHARED_PASSES:
                result[open_words] = self.counts_by_rank(symbols, lengths)
                break
            passes += 1
            starts = np.cumsum(lengths) - lengths
            rank = np.full(len(symbols), NO_RANK)
            rank[:-1] = self.rank(symbols[:-1], symbols[1:])
            rank[starts + lengths - 1] = NO_RANK
            lowest = np.minimum.reduceat(rank, starts)
            merging = lowest < NO_RANK
            here = np.flatnonzero((rank == np.repeat(lowest, lengths)) & (rank < NO_RANK))
            here = here[every_second(np.diff(here, prepend=-2) != 1)]
            symbols[here] = self.merged[rank[here]]
            keep = np.repeat(merging, lengths)
            keep[here + 1] = False
            lost = np.bincount(np.searchsorted(starts, here, side="right") - 1, minlength=len(starts))
            lengths = lengths - lost
            result[open_words] = lengths
            symbols, lengths, open_words = symbols[keep], lengths[merging], open_words[merging]
        return result


    def counts_by_rank(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The number of tokens of words with many merges left, which lie end to end in ``symbols``.

        Places wait in lists by the rank of their pair. Each rank is applied at all its places at
        once, and only the pairs beside a merge are ranked again, so long words cost no more passes
        over their whole length. A merge can only lead to pairs of higher rank.
        """
        size = len(symbols)
        starts = np.cumsum(lengths) - lengths
        # The extra item at the end stands for "no neighbour".
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        after[starts + lengths - 1], before[starts] = size, size
        symbols, alive = np.append(symbols, 0), np.ones(size, np.int64)
        rank = np.full(size + 1, NO_RANK)
        waiting: dict[int, np.ndarray] = {}
        ranks: list[int] = []

        def place(at: np.ndarray) -> None:
            found = self.rank(symbols[at], symbols[after[at]])
            rank[at] = np.where(after[at] < size, found, NO_RANK)
            order = at[np.argsort(rank[at], kind="stable")]
            order = order[rank[order] < NO_RANK]
            edges = np.flatnonzero(np.diff(rank[order], prepend=-1))
            for part in np.split(order, edges[1:]) if len(order) else []:
                own = int(rank[part[0]])
                if own in waiting:
                    part = np.concatenate((waiting[own], part))
                else:
                    heapq.heappush(ranks, own)
                waiting[own] = part

        place(np.arange(size))
        while ranks:
            lowest = heapq.heappop(ranks)
            here = np.unique(waiting.pop(lowest))
            here = here[rank[here] == lowest]
            if not len(here):
                continue
            here = here[every_second(before[here] != np.concatenate(([-1], here[:-1])))]
            gone = after[here]
            symbols[here], alive[gone], rank[gone] = self.merged[lowest], 0, NO_RANK
            after[here] = after[gone]
            before[after[here]] = here
            beside = np.concatenate((here, before[here]))
            place(np.unique(beside[beside < size]))
        return np.add.reduceat(alive, starts)


def every_second(first: np.ndarray) -> np.ndarray:
    """Marks every second place of each run, beginning with the one that ``first`` marks.

    In a word such as "aaa" the places of a pair overlap: every second one from the left merges.
    """
    at = np.arange(len(first))
    return (at - np.maximum.accumulate(np.where(first, at, 0))) % 2 == 0


def text_token_counts(texts: pd.Series, table: MergeTable, known: dict[str, int]) -> list[int]:
    """Token counts of ``texts``; ``known`` keeps the counts of pre-tokens seen before."""
    find = regex.compile(PRE_TOKEN).findall
    special = regex.compile("|".join(map(regex.escape, table.special))) if table.special else None
    counts: list[int] = []
    for part in slices_by_size([len(t) for t in texts], TEXT_CHARS_AT_ONCE):
        words, extra = [], []
        for text in texts[part]:
            pieces = special.split(text) if special else [text]
            words.append([w for p in pieces for w in find(p)] if len(pieces) > 1 else find(text))
            extra.append(len(pieces) - 1)
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        new = [w for w in set().union(*words) if w not in known]
        if new:
            known.update(zip(new, table.counts([w.encode() for w in new]).tolist(), strict=True))
        counts += [sum(map(known.__getitem__, w)) + e for w, e in zip(words, extra, strict=True)]
    return counts


def with_token_counts(texts: DataFrame, tokenizer_file: str, text: str = "text", limit: int = 512) -> DataFrame:
    """``texts`` with n_bytes, n_tokens and over_limit (more than ``limit`` tokens).

    A null text counts as empty: no bytes, no tokens. A special token's own string inside a
    text is one token. Every other column stays; columns of these three names are replaced.
    """
    spark = texts.sparkSession
    table = spark.sparkContext.broadcast(MergeTable(Path(tokenizer_file).read_text(encoding="utf-8")))

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, int] = {}
        for batch in batches:
            yield pd.Series(text_token_counts(batch, table.value, known), dtype="int64")

    whole = F.coalesce(F.col(text), F.lit(""))
    return texts.withColumns({"n_bytes": F.octet_length(whole).cast("long"), "n_tokens": n_tokens(whole)}).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document its bytes, its tokens, and whether a context of 512 tokens is too short for it."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_token_counts(documents, tokenizer_path("byte_bpe_50k.json", tokenizer_dir)).drop("text")
