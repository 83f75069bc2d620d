"""Scores texts by how likely their words are after one another in the whole corpus.

A pair of words seen often enough scores its share among the pairs that begin alike; any
other scores the second word's share of all words, times a fixed discount ("stupid backoff").

The texts are dealt into slices by hash. Each slice lists its different n-grams once, with how
often they occur there, and sends them to tables of counts that are partitioned by hash. The
tables answer with the count of each n-gram in the whole corpus; the answers are joined to the
texts of the slice and the scores summed for each document. However common an n-gram is, a slice
sends it once, so none makes a partition large.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm.text_arrays import mixed, slices, text_bytes, word_hashes
from tessella.session import ship_package

#: What a word's own share counts for where its pair is rare, and how often a pair must occur.
DISCOUNT, LEAST_COUNT = 0.4, 2
#: Bytes of text in a slice; there are as many tables of counts as slices, and at least so many.
SLICE_TEXT, LEAST_SLICES = 8_000_000, 64
#: What tells the hash of a pair from those of its first and of its second word.
PAIR, FIRST, SECOND = np.uint64(0xA24BAED4963EE407), np.uint64(1), np.uint64(2)


def packed(numbers: np.ndarray) -> bytes:
    """The lowest bytes of all 64-bit numbers, then the next: small numbers compress well."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that `packed` was given."""
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def slice_ngrams(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of some texts by their hashes.

    Returns the different ones, sorted; how often each occurs; in three rows, the place among
    them of each word's pair, of the word before it and of itself; and each text's words. The
    first n-gram is the empty one, which occurs once for each word. A text begins after word 0.
    """
    found = [word_hashes(*text_bytes(part.column("text")))
             for batch in texts.to_batches() for part in slices(batch)]
    words = np.concatenate([np.zeros(0, np.uint64), *(w for w, _ in found)])
    n_words = np.concatenate([np.zeros(0, np.int64), *(n for _, n in found)])
    before = np.append(np.uint64(0), words)[:-1]
    before[(np.cumsum(n_words) - n_words)[n_words > 0]] = 0
    ngrams, places, counts = np.unique(
        np.concatenate([mixed(before * PAIR + words), mixed(before + FIRST), mixed(words ^ SECOND)]),
        return_inverse=True, return_counts=True)
    return (np.append(np.uint64(0), ngrams), np.append(len(words), counts),
            places.reshape(3, -1) + 1, n_words)


def score_texts(docs: DataFrame) -> DataFrame:
    """doc_id, n_words and log_score, the mean natural logarithm of its words' scores.

    The counts are those of docs itself; A-Z count as a-z. One row for each doc_id; rows that
    repeat one are scored together. Without words (or text) n_words is 0 and log_score null.
    Other columns of docs are left out.
    """
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(LEAST_SLICES, size // SLICE_TEXT)
    texts = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).alias("slice"),
                        "doc_id", "text")

    def send(table: pa.Table) -> pa.Table:
        ngrams, counts, _, _ = slice_ngrams(table)
        to = (ngrams >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)
        ends = np.searchsorted(to, np.arange(n + 1, dtype=np.uint64))
        rows = [(int(k), table.column("slice")[0].as_py(),
                 packed(np.diff(ngrams[a:b], prepend=np.uint64(0))), packed(counts[a:b]))
                for k, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
        return pa.table([pa.array(c) for c in zip(*rows, strict=True)],
                        ["counter", "slice", "ngrams", "counts"])

    def count(table: pa.Table) -> pa.Table:
        each = [np.cumsum(unpacked(x), dtype=np.uint64) for x in table.column("ngrams").to_pylist()]
        here = np.concatenate([unpacked(x) for x in table.column("counts").to_pylist()])
        ngrams, places = np.unique(np.concatenate(each), return_inverse=True)
        totals = np.bincount(places, here, len(ngrams))[places]
        answers = np.split(totals, np.cumsum([len(x) for x in each])[:-1])
        return pa.table({"slice": table.column("slice"), "counter": table.column("counter"),
                         "totals": pa.array([packed(x) for x in answers], pa.binary())})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        _, _, places, n_words = slice_ngrams(table)
        totals = np.concatenate([unpacked(x) for x in answers.sort_by("counter").column(
            "totals").to_pylist()]).astype(float)
        pair, first, second = totals[places]
        scores = np.log(np.where(pair >= LEAST_COUNT, pair / first, DISCOUNT * second / totals[0]))
        of = np.repeat(np.arange(len(n_words)), n_words)
        return pa.table({"doc_id": table.column("doc_id"), "n_words": n_words,
                         "total": np.bincount(of, scores, len(n_words)).astype(float)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    answers = texts.groupBy("slice").applyInArrow(
        send, "counter bigint, slice bigint, ngrams binary, counts binary").groupBy(
        "counter").applyInArrow(count, "slice bigint, counter bigint, totals binary")
    return texts.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(
        score, f"doc_id {kind}, n_words bigint, total double").groupBy("doc_id").agg(
        F.sum("n_words").alias("n_words"),
        F.try_divide(F.sum("total"), F.sum("n_words")).alias("log_score"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely the words of each document are, by the pair counts of all documents."""
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
