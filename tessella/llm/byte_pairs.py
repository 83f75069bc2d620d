"""Byte-level BPE: encode with a queue of merge ranks over linked symbols, decode by joining.

A text is cut into pieces (words with their leading space, numbers, runs of
punctuation or white space). The symbols of a piece form a doubly linked list;
a priority queue holds its adjacent pairs by merge rank. Taking the lowest rank
merges two symbols in place and queues the two new pairs; entries whose symbols
have changed since they were queued are stale and skipped. Pieces repeat, so
their ids are remembered, in a cache of bounded size.

The vocabulary is a ``tokenizer.json`` file of the ``tokenizers`` library. It is
read where the query is planned and travels with the tasks, so executors need
no copy of the file.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tessella.session import ship_package

PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pieces remembered in each of two generations of the cache.
CACHED_PIECES = 300_000
#: Pieces longer than this many characters are unlikely to come back and aren't remembered.
CACHED_LENGTH = 64


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1),
             *range(ord("®"), ord("ÿ") + 1)}
    moved = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(moved)) for b in range(256)]


class PieceCache:
    """A dict of bounded size: two generations, the older dropped when the newer is full."""

    def __init__(self, limit: int = CACHED_PIECES):
        self.limit, self.new, self.old = limit, {}, {}

    def get(self, key):
        found = self.new.get(key)
        if found is None and (found := self.old.get(key)) is not None:
            self.put(key, found)
        return found

    def put(self, key, value) -> None:
        if len(self.new) >= self.limit:
            self.old, self.new = self.new, {}
        self.new[key] = value


class BytePairCoder:
    """Encodes texts to ids and back, as the vocabulary file's own library does."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocabulary = spec["model"]["vocab"]
        symbols = byte_symbols()
        to_byte = {s: b for b, s in enumerate(symbols)}
        self.first = [vocabulary[s] for s in symbols]
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocabulary[left], vocabulary[right]] = (rank, vocabulary[left + right])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: bytes(to_byte[c] for c in s) for s, i in vocabulary.items()}
        self.strings |= {i: s.encode() for s, i in self.special.items()}
        longest_first = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.cut = regex.compile(f"({'|'.join(longest_first)})") if longest_first else None
        self.cache = PieceCache()

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece."""
        ids = [self.first[b] for b in piece]
        n, merges = len(ids), self.merges
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [(found[0], at, ids[at], ids[at + 1], found[1]) for at in range(n - 1)
                 if (found := merges.get((ids[at], ids[at + 1])))]
        heapq.heapify(queue)
        while queue:
            _, at, left, right, merged = heapq.heappop(queue)
            gone = after[at]
            if ids[at] != left or gone >= n or ids[gone] != right:
                continue  # stale: one of the two symbols has been merged since
            ids[at], ids[gone] = merged, -1
            after[at] = following = after[gone]
            if following < n:
                before[following] = at
                if found := merges.get((merged, ids[following])):
                    heapq.heappush(queue, (found[0], at, merged, ids[following], found[1]))
            if (previous := before[at]) >= 0 and (found := merges.get((ids[previous], merged))):
                heapq.heappush(queue, (found[0], previous, ids[previous], merged, found[1]))
        return [i for i in ids if i >= 0]

    def piece_ids(self, piece: str) -> bytes:
        """The ids of one piece, four little-endian bytes each."""
        if (found := self.cache.get(piece)) is None:
            found = array("I", self.merge(piece.encode())).tobytes()
            if len(piece) <= CACHED_LENGTH:
                self.cache.put(piece, found)
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, as unsigned little-endian 32-bit integers."""
        if self.cut is None or not any(s in text for s in self.special):
            return self.encode_plain(text)
        return b"".join(self.special[part].to_bytes(4, "little") if part in self.special
                        else self.encode_plain(part) for part in self.cut.split(text))

    def encode_plain(self, text: str) -> bytes:
        recent, slow = self.cache.new, self.piece_ids
        return b"".join([recent.get(p) or slow(p) for p in PIECES.findall(text)])

    def decode(self, ids: bytes) -> str:
        """The text of ids as `encode` returns them; bytes that aren't UTF-8 become U+FFFD."""
        strings = self.strings
        return b"".join([strings[i] for i in memoryview(ids).cast("I")]).decode(errors="replace")


@functools.lru_cache(maxsize=2)
def coder(tokenizer_json: str) -> BytePairCoder:
    """One coder, with its cache, for all tasks of a Python worker."""
    return BytePairCoder(tokenizer_json)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The content of a vocabulary file; the folder defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode_decode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode every text and decode its ids again.

    Returns doc_id, ids (binary, unsigned little-endian 32-bit) and decoded for
    each row of docs, repeated rows included. A null text counts as empty and
    gives no ids. Other columns of docs are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(tokenizer_json)
        for batch in batches:
            for part in (batch.slice(at, 500) for at in range(0, batch.num_rows, 500)):
                ids = [own.encode(t or "") for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()),
                     pa.array(map(own.decode, ids), pa.string())], ["doc_id", "ids", "decoded"])

    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, ids binary, decoded string")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return encode_decode(docs, read_tokenizer("byte_bpe_50k.json")).selectExpr(
        "doc_id", "cast(length(ids) div 4 as bigint) n_tokens", "sha2(ids, 256) ids_sha256",
        "sha2(cast(decoded as binary), 256) decoded_sha256")
