"""Words and word shingles of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of bytes other than space and the controls 9 to 13. Texts are
taken in slices of bounded size (one text at least), so that memory follows the
slice and not the partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text taken at once; working memory is about 60 times that.
SLICE_BYTES = 1_000_000
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
RANDOM = np.random.default_rng(20240607)
#: A random number for each byte, upper-case letters as lower-case ones.
BYTE_CODES = RANDOM.integers(1, 2**64, 256, dtype=np.uint64)
BYTE_CODES[65:91] = BYTE_CODES[97:123]
STEP, SHINGLE_STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
powers = np.ones(1, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def step_powers(n: int) -> np.ndarray:
    """The first n powers of an odd constant, one for each place in a word."""
    global powers
    if len(powers) < n:
        powers = np.cumprod(np.append(np.uint64(1), np.full(2 * n, STEP)), dtype=np.uint64)
    return powers


def slices(batch: pa.RecordBatch, column: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch whose texts have at most so many bytes, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, at = np.cumsum(sizes, dtype=np.int64), 0
    while at < batch.num_rows:
        base = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, base + most, side="right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins and ends; nulls are empty."""
    texts = pc.fill_null(texts, "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    bounds = np.append(0, np.cumsum(sizes, dtype=np.int64))
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    first = np.frombuffer(texts.buffers()[1], kind, 1, texts.offset * np.dtype(kind).itemsize)[0]
    data = texts.buffers()[2]
    if not bounds[-1]:
        return np.zeros(0, np.uint8), bounds
    return np.frombuffer(data, np.uint8, int(bounds[-1]), int(first)), bounds


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, A-Z as a-z, and how many words each text has."""
    inside = ~SPACE[data]
    fresh = inside.copy()
    fresh[1:] &= ~inside[:-1]
    opening = bounds[:-1][bounds[:-1] < bounds[1:]]
    fresh[opening] = inside[opening]
    starts = np.flatnonzero(fresh)
    counts = np.diff(np.searchsorted(starts, bounds))
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    kept = data[inside]
    places = np.flatnonzero(fresh[inside])
    lengths = np.diff(np.append(places, len(kept)))
    within = np.arange(len(kept)) - np.repeat(places, lengths)
    codes = BYTE_CODES[kept] * step_powers(int(lengths.max()))[within]
    return mixed(np.add.reduceat(codes, places)), counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray,
                   size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of `size` words within a text, and how many each text has.

    A text with fewer words, but at least one, gives all of them as one shingle.
    """
    total, ends = len(words), np.cumsum(counts)
    of = np.repeat(np.arange(len(counts)), counts)
    left = ends[of] - np.arange(total)  # words from here to the end of the text
    codes = np.zeros(total, np.uint64)
    for k in range(size):
        codes *= SHINGLE_STEP
        codes[: max(0, total - k)] += np.where(left[: max(0, total - k)] > k, words[k:],
                                               np.uint64(0))
    whole = np.zeros(total, bool)
    short = (counts > 0) & (counts < size)
    whole[(ends - counts)[short]] = True
    return mixed(codes)[(left >= size) | whole], np.where(short, 1, np.maximum(0, counts - size + 1))
