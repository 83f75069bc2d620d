"""Finds stretches where a text repeats the same words over and over, and collapses them.

Generated text sometimes gets stuck: "and so on and so on and so on ...". A run is such a
stretch of words with a smallest period q, at least four periods and six words long, that
can't be made longer on either side.

A catcher watches over each completed block of a power of two words. Every word appended
later ends a stretch as long as the block; if that equals the block, at a distance no longer
than it, the text holds a square (the same words twice in a row) with that distance as its
period. All words of a slice of texts are appended together, so for each block size one
comparison of arrays advances every catcher. Squares of one run are merged by following it
word by word to both ends, which also makes sure that nothing rests on hashes alone.
The work grows with n log n for n words, however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.llm.text_arrays import SPACE, mixed, slices, text_bytes
from tessella.session import ship_package

LEAST_WORDS, LEAST_PERIODS = 6, 4
#: An odd factor that makes a block's hash depend on the order of its halves.
HALF_FACTOR = np.uint64(0x9E3779B97F4A7C15)
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def word_places(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word begins and ends in the bytes, and how many words each text has."""
    inside = ~SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    opening = bounds[:-1][bounds[:-1] < bounds[1:]]  # words don't go on from text to text
    first[opening] = inside[opening]
    last[opening[1:] - 1] = inside[opening[1:] - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.diff(np.searchsorted(starts, bounds))


def word_ids(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for each word, the same for the same bytes."""
    offsets = np.append(0, np.cumsum(ends - starts))
    kept = data[~SPACE[data]]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                  [None, pa.py_buffer(offsets), pa.py_buffer(kept)])
    return words.dictionary_encode().indices.to_numpy().astype(np.int64)


def agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of two arrays are the same."""
    at, step, end = 0, 64, min(len(a), len(b))
    while at < end:
        upto = min(end, at + step)
        differ = np.flatnonzero(a[at:upto] != b[at:upto])
        if len(differ):
            return at + int(differ[0])
        at, step = upto, min(2 * step, 1 << 16)
    return end


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """The runs of a sequence of word numbers, as rows of start, length and period.

    longest: no run has more words than that.
    """
    found: list[tuple[int, int, int]] = []
    reach = np.zeros(len(words) + 1, np.int64)  # the furthest end of a run that has begun
    hashes, half = mixed(words.astype(np.uint64) + np.uint64(1)), 1
    # Periods from `half` up to twice that, watched by blocks of 2 * half words.
    while LEAST_PERIODS * half <= longest:
        hashes = hashes[:-half] * HALF_FACTOR + hashes[half:]
        watched = np.repeat(hashes[::half], half)[: max(0, len(hashes) - half)]
        copies = np.flatnonzero(watched == hashes[half:]) + half
        blocks = (copies // half - 1) * half
        periods = copies - blocks
        # Inside a run of a smaller period, these are only multiples of that period.
        new = reach[blocks] < copies + 2 * half
        blocks, periods = blocks[new], periods[new]
        order = np.lexsort((blocks, periods))
        period, end = 0, 0
        for b, p in zip(blocks[order].tolist(), periods[order].tolist(), strict=True):
            if p == period and b + p < end:
                continue  # the stretch that was followed last
            start = b - agreeing(words[:b][::-1], words[: b + p][::-1])
            period, end = p, b + p + agreeing(words[b + p:], words[b:])
            if end - start >= max(LEAST_WORDS, LEAST_PERIODS * p):
                found.append((start, end - start, p))
                reach[start] = max(reach[start], end)
        np.maximum.accumulate(reach, out=reach)
        half *= 2
    return np.array(sorted(found, key=lambda run: (run[0], run[2])), np.int64).reshape(-1, 3)


def collapse(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray,
             counts: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The texts made of their kept words, with a space between two words."""
    owner = np.repeat(np.arange(len(counts)), counts)[kept]
    begin, end = starts[kept], ends[kept]
    leads = np.append(True, owner[1:] != owner[:-1])[: len(owner)]
    marks = np.zeros(len(data) + 1, np.int8)
    marks[begin] = 1
    marks[end] -= 1  # a text may begin where the one before it ends
    take = np.cumsum(marks[:-1], dtype=np.int8).astype(bool)
    spaces = begin[~leads] - 1  # the byte before a word is white space, unless it's the first
    take[spaces] = True
    out = data.copy()
    out[spaces] = 32
    offsets = np.append(0, np.cumsum(take, dtype=np.int64))[bounds]
    return pa.Array.from_buffers(pa.large_string(), len(counts),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(out[take])])


def runs_of_texts(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Each text's runs, by start and period, and the text without their repetitions."""
    data, bounds = text_bytes(texts)
    starts, ends, counts = word_places(data, bounds)
    first = np.append(0, np.cumsum(counts))
    # All texts in one sequence, each followed by a mark of its own that no run can cross.
    sequence = np.empty(len(starts) + len(counts), np.int64)
    sequence[np.arange(len(starts)) + np.repeat(np.arange(len(counts)), counts)] = word_ids(
        data, starts, ends)
    marks = first[1:] + np.arange(len(counts))
    sequence[marks] = -1 - np.arange(len(counts))
    runs = find_runs(sequence, int(counts.max(initial=0)))
    text = np.searchsorted(marks, runs[:, 0])
    begin = runs[:, 0] - text  # among all words, without the marks
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, begin + runs[:, 2], 1)
    np.add.at(change, begin + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    fields = [begin - first[text], runs[:, 1], runs[:, 2]]
    listed = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(text, np.arange(len(counts) + 1)), pa.int32()),
        pa.StructArray.from_arrays([pa.array(f) for f in fields], fields=list(RUNS.value_type)))
    return listed, collapse(data, bounds, starts, ends, counts, kept)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Returns doc_id, `runs` and `collapsed` for each row of docs, repeated ones too.

    `runs` lists start (a word's number, from 0), length and period in words. `collapsed` is
    the text's words, joined by one space, without those that a run repeats: of each run its
    first period stays. Words are separated by space, tab and line breaks; upper and lower
    case differ. A null text counts as empty and gives no runs and an empty text. Other
    columns of docs are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                runs, collapsed = runs_of_texts(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), runs, collapsed.cast(pa.string())],
                    ["doc_id", "runs", "collapsed"])

    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, "
             "collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of docs: number of runs, the one with the most periods, and digests.

    The strongest run has the greatest length / period; of equal ones the first, then that
    with the smaller period. Its columns are null where a text has no run. `runs_sha256`
    covers the lines `start,length,period`, `collapsed_sha256` the collapsed text.
    """
    runs = F.col("runs")
    strongest = F.array_min(F.transform(runs, lambda r: F.struct(
        (-r["length"] / r["period"]).alias("order"), r["start"].alias("start"),
        r["period"].alias("period"), r["length"].alias("length"))))
    listing = F.array_join(F.transform(runs, lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return collapse_runs(docs).withColumn("top", strongest).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"),
        "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(listing, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
