"""Token counts by merging whole batches of words at once, in rank order.

The words of a batch lie one after the other in flat numpy arrays. In each step
every unfinished word applies its own lowest-ranked pair, at all places where it
occurs, and the arrays are compacted; a word is finished when no pair of it is in
the merge table. What is left of a word is its number of tokens. Distinct words
are merged once and their counts remembered, in a cache of bounded size.

A very long word would be looked through again in each of its many steps. Its pairs are kept
by rank instead: a step takes the places of one rank and looks only at the pairs beside them.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tessella.llm.byte_pairs import CACHED_LENGTH, byte_symbols, read_tokenizer
from tessella.session import ship_package

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
SEPARATORS = re.compile("[\x1c-\x1f]")
#: Counts remembered before the cache starts anew.
CACHED_RUNS = 500_000
#: Symbols merged together at most, unless one word alone is longer.
MERGED_SYMBOLS = 1_000_000
NO_RANK = np.int64(1) << 40
#: From this many symbols on, a word's pairs are kept by rank.
LONG_WORD = 500


def apply_lowest(ids: np.ndarray, word: np.ndarray, pairs: np.ndarray, made: np.ndarray,
                 rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One step for all words: the symbols and words that go on, and the words that are done.

    ids and word: each symbol and its word, in order. pairs, made, rank: the merge
    table, sorted by pair (left << 32 | right).
    """
    joined = (ids[:-1] << 32) | ids[1:]
    at = np.minimum(np.searchsorted(pairs, joined), len(pairs) - 1)
    ranks = np.where((pairs[at] == joined) & (word[:-1] == word[1:]), rank[at], NO_RANK)
    ranks = np.append(ranks, NO_RANK)
    starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
    lengths = np.diff(np.append(starts, len(ids)))
    lowest = np.minimum.reduceat(ranks, starts)
    going = np.repeat(lowest < NO_RANK, lengths)
    hit = going & (ranks == np.repeat(lowest, lengths))
    # The pairs of a run like "aaaa" overlap: from the left, every other one is merged.
    places = np.arange(len(ids))
    run_start = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), places, 0))
    hit &= (places - run_start) % 2 == 0
    ids = np.where(hit, made[np.append(at, 0)], ids)
    keep = going & ~np.append(False, hit[:-1])
    return ids[keep], word[keep], starts[lowest == NO_RANK]


class PairsByRank:
    """The places in a word at which pairs of each rank begin, lowest rank first."""

    def __init__(self):
        self.places: dict[int, list[np.ndarray]] = {}
        self.order: list[int] = []

    def add(self, ranks: np.ndarray, places: np.ndarray) -> None:
        by_rank = np.argsort(ranks, kind="stable")
        ranks, places = ranks[by_rank], places[by_rank]
        cuts = np.flatnonzero(np.diff(ranks, prepend=-1))
        for start, end in zip(cuts.tolist(), [*cuts[1:].tolist(), len(ranks)], strict=True):
            if (rank := int(ranks[start])) == NO_RANK:
                return
            if rank not in self.places:
                heapq.heappush(self.order, rank)
            self.places.setdefault(rank, []).append(places[start:end])

    def take(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self.order)
        return rank, np.unique(np.concatenate(self.places.pop(rank)))


class TokenCounter:
    """Counts the tokens of texts for a vocabulary of lower-cased words with end marks."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocabulary, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        symbols = byte_symbols()
        self.inner = np.array([vocabulary[s] for s in symbols], dtype=np.int64)
        self.final = np.array([vocabulary[s + end] for s in symbols], dtype=np.int64)
        rows = []
        for place, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            rows.append((vocabulary[left] << 32 | vocabulary[right],
                         vocabulary[left + right], place))
        self.pairs, self.made, self.rank = np.array(sorted(rows), dtype=np.int64).T.copy()
        self.special = [t["content"] for t in spec["added_tokens"]]
        longest_first = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.cut = regex.compile("|".join(longest_first))
        self.known: dict[str, int] = {}

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each pair, NO_RANK if it isn't merged, and what it becomes."""
        joined = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, joined), len(self.pairs) - 1)
        return np.where(self.pairs[at] == joined, self.rank[at], NO_RANK), self.made[at]

    def merged_length(self, word: str) -> int:
        """How many tokens one long word gives."""
        flat = np.frombuffer(word.encode(), np.uint8)
        ids, n = np.append(self.inner[flat], 0), len(flat)
        ids[n - 1] = self.final[flat[-1]]
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        rank_at, left = np.full(n + 1, NO_RANK), n
        rank_at[:n - 1], _ = self.ranks_of(ids[:n - 1], ids[1:n])
        waiting = PairsByRank()
        waiting.add(rank_at[:n], np.arange(n))
        while waiting.order:
            rank, at = waiting.take()
            at = at[rank_at[at] == rank]
            if not len(at):
                continue
            # The pairs of a run like "aaaa" overlap: from the left, every other one is merged.
            place = np.arange(len(at))
            alone = np.append(True, after[at[:-1]] != at[1:])
            at = at[(place - np.maximum.accumulate(np.where(alone, place, 0))) % 2 == 0]
            gone = after[at]
            ids[at] = self.ranks_of(ids[at[:1]], ids[gone[:1]])[1]
            after[at] = after[gone]
            before[after[at]] = at
            rank_at[gone], left = NO_RANK, left - len(at)
            beside = np.concatenate([before[at], at])
            beside = beside[beside >= 0]
            following = after[beside]
            ranks, _ = self.ranks_of(ids[beside], ids[np.minimum(following, n)])
            rank_at[beside] = np.where(following < n, ranks, NO_RANK)
            waiting.add(rank_at[beside], beside)
        return left

    def merged_lengths(self, words: list[str]) -> np.ndarray:
        """How many tokens each word gives; words may not be empty."""
        raw = [w.encode() for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        flat = np.frombuffer(b"".join(raw), np.uint8)
        ids, ends = self.inner[flat], np.cumsum(sizes) - 1
        ids[ends] = self.final[flat[ends]]
        word = np.repeat(np.arange(len(raw)), sizes)
        counts = np.zeros(len(raw), np.int64)
        while len(ids):
            before = word
            ids, word, done = apply_lowest(ids, word, self.pairs, self.made, self.rank)
            sizes = np.bincount(before, minlength=len(raw))
            counts[before[done]] = sizes[before[done]]
        return counts

    def learn(self, words: set[str]) -> dict[str, int]:
        """The counts of new words, merged in groups of bounded size."""
        found, group, size = {}, [], 0
        for w in words:
            if len(w) >= LONG_WORD:
                found[w] = self.merged_length(w)
                continue
            group.append(w)
            size += len(w)
            if size >= MERGED_SYMBOLS:
                found.update(zip(group, self.merged_lengths(group).tolist(), strict=True))
                group, size = [], 0
        if group:
            found.update(zip(group, self.merged_lengths(group).tolist(), strict=True))
        return found

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text; a special token in a text counts as one."""
        extra, runs = [], []
        for text in texts:
            parts = self.cut.split(text) if any(s in text for s in self.special) else [text]
            extra.append(len(parts) - 1)
            runs.append([run for part in parts for run in stretches(normal_form(part))])
        if len(self.known) > CACHED_RUNS:
            self.known = {}
        new = set().union(*runs) - self.known.keys()
        # White space always ends a word; a run between may hold several, such as "end" and ".".
        words = {run: WORDS.findall(run) for run in new}
        lengths = self.learn(set().union(*words.values()))
        counts = {run: sum(lengths[w] for w in own) for run, own in words.items()}
        self.known.update((r, n) for r, n in counts.items() if len(r) <= CACHED_LENGTH)
        known = self.known if len(self.known.keys() & new) == len(new) else self.known | counts
        return [n + sum(map(known.__getitem__, own)) for n, own in zip(extra, runs, strict=True)]


def normal_form(text: str) -> str:
    """NFC and lower case, character by character (so a final sigma stays a plain one)."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def stretches(text: str) -> list[str]:
    """Stretches without white space; `str.split` also cuts at four controls that aren't any."""
    return WORDS.findall(text) if SEPARATORS.search(text) else text.split()


@functools.lru_cache(maxsize=2)
def counter(tokenizer_json: str) -> TokenCounter:
    """One counter, with its cache, for all tasks of a Python worker."""
    return TokenCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Returns doc_id, n_bytes (UTF-8) and n_tokens for each row of docs, repeated ones too.

    A null text counts as empty: no bytes, no tokens. Other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(tokenizer_json)
        for batch in batches:
            for part in (batch.slice(at, 500) for at in range(0, batch.num_rows, 500)):
                texts = [t or "" for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()),
                     pa.array(own.count(texts), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it outgrows a context of 2048 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return count_tokens(docs, read_tokenizer("word_bpe_49k.json")).selectExpr(
        "*", "n_tokens > 2048 over_limit")
