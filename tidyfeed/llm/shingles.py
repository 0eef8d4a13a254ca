"""Sets of word shingles as sorted 64-bit hashes, computed for many texts at once.

The bytes of a batch lie in one array. Sums of the bytes times the powers of an odd base,
all modulo 2**64, give the hash of every word, and words are combined into shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tidyfeed.llm.staging import slices_by_size

BYTES_AT_ONCE = 250_000
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """A permutation of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def powers(base: np.uint64, size: int) -> np.ndarray:
    result = np.full(size, base, np.uint64)
    result[0] = 1
    return np.multiply.accumulate(result)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word in order, and how many words each text has.

    Texts lie in ``data`` between ``offsets``. Words are separated by space, tab, newline,
    vertical tab, form feed and carriage return; A-Z count as a-z.
    """
    size = len(data)
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    inside = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | np.concatenate(([True], ~inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | np.concatenate((~inside[1:], [True])))) + 1
    lower = data.astype(np.uint64) + np.where((data >= 65) & (data <= 90), np.uint64(33), np.uint64(1))
    room = max(size, BYTES_AT_ONCE)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(lower * powers(BASE, room)[:size], out=sums[1:])
    words = mixed((sums[ends] - sums[starts]) * powers(INVERSE, room)[starts])
    return words, np.diff(np.searchsorted(starts, offsets))


def shingle_hashes(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and how many each text has; a shorter text is one run."""
    ends = np.repeat(np.cumsum(counts), counts)
    at = np.arange(len(words))
    first = at == ends - np.repeat(counts, counts)
    starts = np.flatnonzero((at + width <= ends) | (first & (ends - at < width)))
    ends = ends[starts]
    padded = np.concatenate((words, np.zeros(width, np.uint64)))
    result = np.zeros(len(starts), np.uint64)
    for step in range(width):
        result = mixed(result * BASE + np.where(starts + step < ends, padded[starts + step], np.uint64(step)))
    return result, np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))


def shingle_sets(texts: pa.StringArray, width: int) -> Iterator[np.ndarray]:
    """Each text's set of shingles as sorted hashes; null and empty texts have none."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    for part in slices_by_size(np.diff(offsets).tolist(), BYTES_AT_ONCE):
        edges = offsets[part.start : part.stop + 1]
        words, counts = word_hashes(data[edges[0] : edges[-1]], edges - edges[0])
        hashes, counts = shingle_hashes(words, counts, width)
        for own in np.split(hashes, np.cumsum(counts)[:-1]):
            own.sort()
            yield own[np.concatenate(([True], own[1:] != own[:-1]))] if len(own) else own
