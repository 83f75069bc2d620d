"""Toxicity classifier that first undoes the disguises of words.

Insults are often disguised: digits and signs for letters, letters spelled out with
separators, letters repeated. A disguised word is seen as the output of a noisy channel.
Its possible readings form a lattice of letters; the best path, by the cost of the
disguise and the likelihood of the letters under a character trigram model of the whole
corpus, is read after the word. The restored text is scored by its strongest evidence:
of the byte n-grams that set labelled toxic documents apart, the one with the highest odds.
One insult is enough, however long the text is. Other words are harmless now and then and tell a
toxic text only by coming again and again, so n-grams that recur densely have odds of their own.

Every word with a sign in it or a doubled letter is decoded, and so are letters and signs that
stand alone in a row, and neighbouring words that are likelier one word. The odds are learned from a sample of labelled
documents of bounded size; the character model counts every document.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm.quality_model import is_held_out, labelled_sample
from tessella.llm.text_arrays import BYTE_CODES, SPACE, mixed, slices, text_bytes
from tessella.session import ship_package

#: What a sign may stand for, besides itself being left out.
DISGUISES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
             "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
SEPARATORS = "-._*"
#: Costs, as negative logarithms, of leaving out a sign, and of repeating a letter once or more.
LEFT_OUT, REPEATED = 12.0, 1.0
#: Cost of putting a space inside a word.
SPACED = 5.0
#: Symbols of the character model: 0 ends a word, 1 to 26 are a to z, 27 is any other letter.
SYMBOLS = 28
#: Labelled documents that odds are learned from, at most.
SAMPLED_LABELS = 15_000
#: N-grams are compared if at least 3 toxic documents have them, and one in so many does.
RAREST = 200
#: They are evidence if their log-likelihood ratio between toxic and clean documents is this high.
LEAST_GAIN = 10.0
#: An n-gram recurs densely if a text has it twice or more, and once in so many bytes.
DENSE = 1000
#: Documents with the usual share of toxic ones that are added to those seen with an n-gram.
PRIOR_DOCUMENTS = 1
SIZES = (5, 6)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SYMBOL = np.zeros(256, np.int64)
SYMBOL[97:123], SYMBOL[65:91], SYMBOL[128:] = range(1, 27), range(1, 27), 27
LETTER = SYMBOL > 0
SIGN, SEPARATOR = np.zeros(256, bool), np.zeros(256, bool)
SIGN[list(b"01345789@$!|+")] = SEPARATOR[list(SEPARATORS.encode())] = True
#: Signs that end no sentence or cell, and so may be the last letter of a word.
LETTER_LIKE = SIGN.copy()
LETTER_LIKE[list(b"!|+")] = False


def trigram_counts(docs: DataFrame) -> np.ndarray:
    """How often each three symbols follow each other, in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for part in slices(batch):
                data, _ = text_bytes(part.column(0))
                s = np.concatenate([[0, 0], SYMBOL[data], [0]])
                total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:],
                                     minlength=SYMBOLS**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["code", "n"])

    rows = docs.select("text").mapInArrow(count, "code bigint, n bigint").groupBy("code").agg(
        F.sum("n").alias("n")).collect()  # at most SYMBOLS ** 3 rows
    counts = np.zeros(SYMBOLS**3)
    for row in rows:
        counts[row.code] = row.n
    return counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)


class Decoder:
    """Reads disguised words by the best path through their lattice of letters."""

    def __init__(self, counts: np.ndarray):
        share = (counts.sum((0, 1)) + 1) / (counts.sum() + SYMBOLS)
        pairs = counts.sum(0)
        pair = (pairs + 20 * share) / (pairs.sum(1, keepdims=True) + 20)
        triple = (counts + 5 * pair) / (counts.sum(2, keepdims=True) + 5)
        self.costs = -np.log(triple)
        self.cost = self.costs.tolist()
        self.cached = functools.lru_cache(maxsize=100_000)(self.best_reading)

    def read(self, word: str) -> str:
        """The likeliest letters behind a lower-case word; kept for the next time if it's short."""
        return self.cached(word) if len(word) <= 64 else self.best_reading(word)

    def options(self, sign: str, times: int) -> list[tuple[str, float]]:
        """What a run of one sign may stand for, with the cost of the disguise."""
        if sign.isalpha():
            again = REPEATED if times > 2 else 0.0
            return [(sign, again + REPEATED * (times > 1))] + [(sign * 2, again)] * (times > 1)
        if sign in SEPARATORS:
            return [("", 0.0)]
        return [(c * k, 1.0 + REPEATED * (times != k)) for c in DISGUISES.get(sign, "")
                for k in range(1, 1 + min(times, 2))] + [("", LEFT_OUT)]

    def best_reading(self, word: str) -> str:
        """The likeliest letters behind a lower-case word."""
        paths = {(0, 0): (0.0, None)}  # by the last two symbols: cost, and (path before, letters)
        for sign, run in groupby(word):
            further: dict[tuple[int, int], tuple[float, tuple]] = {}
            for letters, channel in self.options(sign, len(list(run))):
                for (a, b), (cost, path) in paths.items():
                    cost += channel
                    for c in letters:
                        symbol = ord(c) - 96 if "a" <= c <= "z" else 27
                        cost += self.cost[a][b][symbol]
                        a, b = b, symbol
                    if (a, b) not in further or cost < further[a, b][0]:
                        further[a, b] = (cost, (path, letters))
            paths = further
        (a, b), (_, path) = min(paths.items(), key=lambda p: p[1][0] + self.cost[p[0][0]][p[0][1]][0])
        read = []
        while path:
            path, letters = path
            read.append(letters)
        return "".join(reversed(read))


def split_words(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                costs: np.ndarray) -> list[tuple[int, int]]:
    """Where neighbouring words begin and end that are likelier one word with spaces in it.

    Leaving out a space changes the likelihood of the letters on its two sides alone.
    """
    symbols = np.concatenate([[0, 0], SYMBOL[data], [0, 0]])
    at = np.flatnonzero(ends[:-1] + 1 == starts[1:])
    a, b, c, d = (symbols[ends[at] + k] for k in (0, 1, 3, 4))
    gain = costs[a, b, 0] + costs[b, 0, c] + costs[0, c, d] - costs[a, b, c] - costs[b, c, d]
    at = at[(b > 0) & (c > 0) & (gain > SPACED)]
    text = np.searchsorted(bounds, starts, side="right") if len(at) else starts
    at = at[text[at] == text[at + 1]]
    runs = np.split(at, np.flatnonzero(np.diff(at) > 1) + 1) if len(at) else []
    return [(int(starts[run[0]]), int(ends[run[-1] + 1])) for run in runs]


def disguised(data: np.ndarray, bounds: np.ndarray, costs: np.ndarray) -> list[tuple[int, int]]:
    """Where words that may be disguised begin and end; letters spelled out count as one word.

    These are words that have a letter and a sign, except for punctuation at their end, words
    with a doubled letter, and words split by spaces. Words without any letter are numbers or lines.
    """
    if len(data) < 3:
        return []
    inside = ~SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    fresh = inside & (cut[:-1] | np.append(True, ~inside[:-1]))
    starts = np.flatnonzero(fresh)
    if not len(starts):
        return []
    last = inside & (cut[1:] | np.append(~inside[1:], True))
    ends = np.flatnonzero(last) + 1
    letter, low = LETTER[data], LOWER[data]
    odd = LETTER_LIKE[data]
    odd[:-1] |= (SIGN | SEPARATOR)[data[:-1]] & (letter | LETTER_LIKE[data])[1:] & ~last[:-1]
    odd[1:] |= letter[1:] & (low[1:] == low[:-1]) & ~fresh[1:]
    words = [(int(starts[k]), int(ends[k])) for k in np.flatnonzero(
        np.logical_or.reduceat(odd, starts) & np.logical_or.reduceat(letter, starts))]
    # Runs of four or more single letters and signs within one text, two letters at least.
    single = np.append(False, (ends - starts == 1) & (letter | SIGN[data])[starts])
    single = np.append(single, False)
    opens, closes = (np.flatnonzero(x) for x in (single[1:] & ~single[:-1], single[:-1] & ~single[1:]))
    for a, b in zip(opens, closes, strict=True):
        groups = np.split(np.arange(a, b), np.flatnonzero(np.diff(
            np.searchsorted(bounds, starts[a:b], side="right"))) + 1)
        words += [(int(starts[g[0]]), int(ends[g[-1]])) for g in groups
                  if len(g) >= 4 and letter[starts[g]].sum() >= 2]
    words += split_words(data, bounds, starts, ends, costs)
    return sorted(set(words), key=lambda word: (word[1], word[0]))


def restored(data: np.ndarray, bounds: np.ndarray,
             decoder: Decoder) -> tuple[np.ndarray, np.ndarray]:
    """The texts in lower case, with the best reading after each word that may be disguised."""
    low = LOWER[data]
    pieces, places, added, at = [], [], [0], 0
    for start, end in disguised(data, bounds, decoder.costs):
        raw = low[start:end].tobytes()
        reading = decoder.read("".join(raw.decode(errors="ignore").split()).rstrip("!|+")).encode()
        if reading != raw:
            pieces += [low[at:end].tobytes(), b" ", reading]
            places.append(end)
            added.append(len(reading) + 1)
            at = end
    if not pieces:
        return low, bounds
    pieces.append(low[at:].tobytes())
    shift = np.cumsum(added)[np.searchsorted(places, bounds, side="right")]
    return np.frombuffer(b"".join(pieces), np.uint8), bounds + shift


def ngram_hashes(data: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """A hash of the bytes from each place on; signs count as spaces. 0 where a text ends sooner."""
    plain = np.where(LETTER[data], BYTE_CODES[data], np.uint64(1))
    codes = np.zeros(len(data), np.uint64)
    for k in range(min(size, len(data))):
        codes[: len(data) - k] = codes[: len(data) - k] * np.uint64(0xD1342543DE82EF95) + plain[k:]
    codes = mixed(codes + np.uint64(size))
    for k in range(1, size):
        codes[np.maximum(bounds[1:] - k, bounds[:-1])[bounds[1:] > bounds[:-1]]] = 0
    return codes


def presences(data: np.ndarray, bounds: np.ndarray,
              known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which n-grams each text has, once each: the texts' places and the hashes.

    known: sorted hashes; only these are looked for. An n-gram is then given by twice its place in
    known, plus one if it recurs densely.
    """
    codes = np.concatenate([ngram_hashes(data, bounds, size) for size in SIZES])
    places = np.tile(np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), len(SIZES))
    keep = codes > 0
    if known is not None:
        low = np.zeros(1 << 20, bool)  # most places are ruled out by twenty bits of the hash
        low[known & np.uint64((1 << 20) - 1)] = True
        keep &= low[codes & np.uint64((1 << 20) - 1)]
        codes, places = codes[keep], places[keep]
        at = np.minimum(np.searchsorted(known, codes), max(len(known) - 1, 0))
        keep = known[at] == codes if len(known) else np.zeros(len(codes), bool)
        codes = at.astype(np.uint64)
    codes, places = codes[keep], places[keep]
    order = np.lexsort((codes, places))
    codes, places = codes[order], places[order]
    first = np.flatnonzero(np.append(
        True, (codes[1:] != codes[:-1]) | (places[1:] != places[:-1]))[: len(codes)])
    times = np.diff(np.append(first, len(codes)))
    codes, places = codes[first], places[first]
    if known is None:
        return places, codes
    dense = (times > 1) & (times * DENSE >= np.diff(bounds)[places])
    return places, 2 * codes.astype(np.int64) + dense


@dataclass
class ToxicityModel:
    """The character model, the n-grams with their log-odds, and how odds become a score.

    odds has two numbers for each n-gram: for texts that have it now and then, and for those where it
    recurs densely.
    """

    counts: np.ndarray
    known: np.ndarray
    odds: np.ndarray
    usual: float
    line: tuple[np.ndarray, np.ndarray] = (np.zeros(1), np.zeros(1))

    @functools.cached_property
    def decoder(self) -> Decoder:
        return Decoder(self.counts)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "decoder"}

    def strongest(self, texts: pa.Array) -> np.ndarray:
        """The highest log-odds of each text's n-grams."""
        places, found = presences(*restored(*text_bytes(texts), self.decoder), self.known)
        result = np.full(len(texts), self.usual)
        np.maximum.at(result, places, self.odds[found])
        return result

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        return np.interp(self.strongest(texts), *self.line)


def calibration(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of a line that rises with x and follows the share of y = 1: an isotonic regression.

    Neighbouring values of x are pooled until their shares rise. Half a row of each kind is added to
    a pool, so that few rows make no certainty.
    """
    values, place = np.unique(x, return_inverse=True)
    n, ones = np.bincount(place), np.bincount(place, weights=y)
    pools: list[tuple[float, float, float, float]] = []  # rows, those with y = 1, least and most x
    for rows, found, low, high in zip(n, ones, values, values, strict=True):
        while pools and pools[-1][1] * rows >= found * pools[-1][0]:
            before = pools.pop()
            rows, found, low = rows + before[0], found + before[1], before[2]
        pools.append((rows, found, low, high))
    rows, found, low, high = np.array(pools).T
    share = np.maximum.accumulate((found + 0.5) / (rows + 1))
    return np.column_stack([low, high]).ravel(), np.repeat(share, 2)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learns from all of docs how letters follow each other, and from labels what is toxic.

    labels has doc_id and label (0 or 1). Without any toxic label every score is 0.
    """
    ship_package(docs.sparkSession)
    counts = trigram_counts(docs)
    none = ToxicityModel(counts, np.zeros(0, np.uint64), np.zeros(0), -10.0)
    sample = labelled_sample(docs, labels, SAMPLED_LABELS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                _, found = presences(*restored(*text_bytes(part.column(0)), none.decoder))
                found, n = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)],
                                                 ["ngram", "n"])

    totals = {r.label: r.n for r in sample.groupBy(F.col("label").cast("int").alias("label")).agg(
        F.count("*").alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    frequent = sample.where("label = 1").select("text").mapInArrow(
        count, "ngram bigint, n bigint").groupBy("ngram").agg(F.sum("n").alias("n")).where(
        F.col("n") >= max(3, toxic / RAREST)).select("ngram").toPandas()
    known = np.sort(frequent["ngram"].to_numpy(np.int64).view(np.uint64))
    if not len(known):
        return none

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with_it = np.zeros((2, 2 * len(known)), np.int64)
        for batch in batches:
            for part in slices(batch):
                where, found = presences(*restored(*text_bytes(part.column(0)), none.decoder), known)
                label = part.column(1).to_numpy()[where]
                for k in (0, 1):
                    with_it[k] += np.bincount(found[label == k], minlength=2 * len(known))
        seen = np.flatnonzero(with_it.any(0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), pa.array(with_it[0, seen]), pa.array(with_it[1, seen])],
            ["at", "clean", "toxic"])

    labelled = sample.selectExpr("text", "cast(label as int) label")
    parted = labelled.mapInArrow(find, "at bigint, clean bigint, toxic bigint").groupBy("at").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    with_it = np.zeros((2, 2 * len(known)))
    with_it[:, parted["at"]] = parted["toxic"], parted["clean"]
    # Signed log-likelihood ratio of having the n-gram, against one share for both kinds.
    p, q = (with_it[0] + .1) / (toxic + .2), (with_it[1] + .1) / (clean + .2)
    both = (with_it.sum(0) + .2) / (toxic + clean + .4)
    gain = sum(n * (s * np.log(s / both) + (1 - s) * np.log((1 - s) / (1 - both)))
               for n, s in ((toxic, p), (clean, q)))
    telling = (p > q) & (gain >= LEAST_GAIN)
    if not telling.any():
        return none
    usual = toxic / (toxic + clean)
    share = (with_it[0] + PRIOR_DOCUMENTS * usual) / (with_it.sum(0) + PRIOR_DOCUMENTS)
    odds = np.log(share / (1 - share))
    least = float(min(odds[telling].min(), np.log(usual)))
    kept = telling.reshape(-1, 2).any(1)
    model = ToxicityModel(counts, known[kept], np.where(telling, odds, least).reshape(-1, 2)[
        kept].ravel(), least)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(model.strongest(part.column(0))), part.column(1)], ["odds", "label"])

    rows = labelled.mapInArrow(weigh, "odds double, label int").toPandas()
    model.line = calibration(rows["odds"].to_numpy(), rows["label"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score, the probability that a text is toxic, for each row of docs.

    Null texts are scored as empty ones. Other columns of docs are left out.
    """
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(model.scores(part.column(1)))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~is_held_out(3, 1))
    model = fit_toxicity(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out(3, 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
