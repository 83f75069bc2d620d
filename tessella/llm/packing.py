"""Packs documents into token sequences, neighbours along a space-filling curve together.

The words of a document are hashed to a vector and projected to a few dimensions;
the place of that point on a Hilbert curve is the document's key, so documents with
similar words get keys close to each other. Documents are cut into ranges of the
key, sorted inside each, and their tokens laid end to end into sequences. Only the
last sequence of a range is filled up with padding.

Range bounds come from the keys of a sample of rows; they decide how even the ranges
are, not what is packed. Below the curve key lies a hash of the document id, so that
any number of equal documents is spread over ranges too.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tessella.llm.byte_pairs import PIECES, byte_symbols, read_tokenizer
from tessella.llm.text_arrays import slices, text_bytes, word_hashes
from tessella.session import ship_package

#: Dimensions of the projection and bits of the curve in each; with the id's hash 63 bits.
DIMENSIONS, BITS = 4, 10
SPREAD_BITS = 63 - DIMENSIONS * BITS
#: Rows whose keys set the bounds, and bytes of text that a range has at most and at least.
SAMPLED_ROWS = 20_000
RANGE_BYTES, LEAST_RANGE_BYTES = 32_000_000, 1_000_000


def hilbert_places(points: np.ndarray, bits: int) -> np.ndarray:
    """The place on a Hilbert curve of each row of whole numbers below 2**bits."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    # From the coarsest cells to the finest, turn each cell's axes the way the curve enters it.
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        low = bit - 1
        for axis in range(n):
            far = (x[axis] & bit) != 0
            swapped = np.where(far, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(far, low, swapped)
            x[axis] ^= swapped
    for axis in range(1, n):
        x[axis] ^= x[axis - 1]
    turned = np.zeros_like(x[0])
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        turned ^= np.where(x[-1] & bit, bit - 1, 0)
    x ^= turned
    place = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in range(n):
            place = place << 1 | (x[axis] >> b & 1)
    return place


def curve_keys(texts: pa.Array) -> np.ndarray:
    """The curve key of each text; empty and null texts share one key."""
    data, bounds = text_bytes(texts)
    words, counts = word_hashes(data, bounds)
    sums = np.zeros((len(counts), DIMENSIONS))
    some = counts > 0
    if some.any():
        # Sixteen bits of a word's hash are its weight in each dimension, from -1 to 1.
        weights = words.view(np.uint16).reshape(-1, 4)[:, :DIMENSIONS] / 32767.5 - 1
        sums[some] = np.add.reduceat(weights, (np.cumsum(counts) - counts)[some])
    means = sums / np.maximum(counts, 1)[:, None]
    cells = (1 / (1 + np.exp(-16 * means)) * (1 << BITS)).astype(np.int64)
    return hilbert_places(np.minimum(cells, (1 << BITS) - 1), BITS)


class TextEncoder:
    """Ids of texts by a vocabulary file; special tokens in a text keep their own id."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        to_byte = {s: b for b, s in enumerate(byte_symbols())}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(to_byte[c] for c in s): i for s, i in spec["model"]["vocab"].items()
                 if s not in special}
        self.library = tiktoken.Encoding("file", pat_str=PIECES.pattern, mergeable_ranks=ranks,
                                         special_tokens=special)
        #: Ids are moved between tasks in the smaller of two sizes that holds them all.
        self.id_type = "<u2" if max(*ranks.values(), *special.values()) < 1 << 16 else "<u4"

    def encode(self, text: str, end_id: int) -> bytes:
        """The ids of a text and end_id, as id_type."""
        ids = self.library.encode_to_numpy(text, allowed_special="all")
        return np.append(ids, np.uint32(end_id)).astype(self.id_type).tobytes()


@functools.lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker."""
    return TextEncoder(tokenizer_json)


def range_bounds(docs: DataFrame) -> list[int]:
    """Curve keys that cut docs into ranges of similar size; their number follows the text."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                key = curve_keys(part.column("text")) << SPREAD_BITS
                yield pa.RecordBatch.from_arrays([pa.array(key), part.column("spread")],
                                                 ["key", "spread"])

    rows, size = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    wanted = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = max(1, (size or 0) // RANGE_BYTES, min(wanted, (size or 0) // LEAST_RANGE_BYTES))
    if n == 1:
        return []
    some = docs.sample(min(1.0, SAMPLED_ROWS / rows), seed=1)
    shares = [k / n for k in range(1, n)]
    found = some.select("text", spread_of("doc_id").alias("spread")).mapInArrow(
        keys, "key bigint, spread bigint").agg(
        F.percentile_approx(F.col("key") + F.col("spread"), shares, 10_000)).first()[0]
    return sorted(set(found or []))


def spread_of(column: str):
    return F.xxhash64(column).bitwiseAND((1 << SPREAD_BITS) - 1)


def pack(docs: DataFrame, tokenizer_json: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Packs the tokens of all docs, each followed by end_id, into sequences of `length`.

    Returns a row for each piece of a document: doc_id, start (its tokens before the
    piece), length, ids (binary, unsigned little-endian 32-bit), doc_tokens,
    sequence_id and offset (in the sequence, without gaps from 0). A null text counts
    as empty and gives end_id alone. Repeated rows are packed once each. Other columns
    of docs are left out; an empty table gives no pieces.
    """
    ship_package(docs.sparkSession)
    bounds = np.array(range_bounds(docs), np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_json)
        for batch in batches:
            for part in slices(batch):
                key = curve_keys(part.column("text")) << SPREAD_BITS
                key += part.column("spread").to_numpy()
                ids = [own.encode(t or "", end_id) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.searchsorted(bounds, key, side="right").astype(np.int32)),
                     pa.array(key), part.column("doc_id"), pa.array(ids, pa.binary())],
                    ["part", "key", "doc_id", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type = encoder(tokenizer_json).id_type
        here, at = -1, 0  # the range and how many of its tokens have been laid down
        for batch in batches:
            for few in (batch.slice(k, 200) for k in range(0, batch.num_rows, 200)):
                rows = []
                for part, doc, raw in zip(*(few.column(c).to_pylist()
                                            for c in ("part", "doc_id", "ids")), strict=True):
                    if part != here:
                        here, at = part, 0
                    ids, start = np.frombuffer(raw, id_type).astype("<u4"), 0
                    while start < len(ids):
                        n = min(len(ids) - start, length - at % length)
                        rows.append((doc, start, n, ids[start:start + n].tobytes(), len(ids),
                                     part << 40 | at // length, at % length))
                        start, at = start + n, at + n
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                    names)

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    types = [to_arrow_type(docs.schema["doc_id"].dataType), pa.int64(), pa.int64(), pa.binary(),
             pa.int64(), pa.int64(), pa.int64()]
    laid = docs.select("doc_id", "text", spread_of("doc_id").alias("spread")).mapInArrow(
        encode, f"part int, key bigint, doc_id {kind}, ids binary")
    return laid.repartitionById(len(bounds) + 1, "part").sortWithinPartitions(
        "part", "key", "doc_id").mapInArrow(
        cut, f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, "
             "sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens, with its checksum."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack(docs, read_tokenizer("byte_bpe_50k.json")).selectExpr(
        "doc_id", "start", "length", "crc32(ids) ids_crc32", "doc_tokens", "sequence_id", "offset")
