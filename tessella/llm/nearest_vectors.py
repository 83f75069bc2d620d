"""Nearest neighbours by cosine from one-bit codes of randomly rotated vectors.

A vector is scaled to length 1 and turned by a random rotation; the code keeps one bit,
the sign, of each dimension. One scalar per vector, the product of the vector and its own
code, corrects what a query's product with the code says about the true cosine, and bounds
the error of that estimate. Every indexed vector is estimated for every query, a block of
vectors and a block of queries at a time. The same task compares exactly what the bounds leave
in the running, so only a few of each block's vectors are sent on for a query.

Equal vectors share one code, and as many of the smallest ids as an answer can need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessella.session import checkpoint_root, ship_package

#: Vectors in a block of codes and in a block of queries; a task holds one of each.
CODE_BLOCK, QUERY_BLOCK = 4096, 512
#: Standard deviations of the estimate's error that its bounds allow for.
CERTAINTY = 2.0
#: Pairs compared exactly at once.
PAIRS = 1 << 16


def rotation(size: int) -> np.ndarray:
    """The same random rotation for every task."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def usable(vector: Column) -> Column:
    """Whether a cosine is defined: no missing or non-finite components, and not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs rows of (id, vector, is_query) into blocks of vectors with codes, and of queries."""
    names = ["size", "kind", "ids", "units", "codes", "factors"]
    for batch in batches:
        sizes = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
        ids = batch.column(0).to_numpy()
        wanted = batch.column(2).to_numpy(zero_copy_only=False)
        for size in map(int, np.unique(sizes)):
            own = np.flatnonzero(sizes == size)
            x = batch.column(1).take(pa.array(own)).flatten().to_numpy().astype(float)
            x = x.reshape(-1, size)
            x /= np.abs(x).max(1, keepdims=True)  # so that squares neither vanish nor overflow
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            turned = x.astype(np.float32) @ rotation(size)
            factors = (np.abs(turned).sum(1) / np.sqrt(size)).astype(np.float32)
            rows = [(size, "codes", ids[own[k]].tobytes(), x[k].tobytes(),
                     np.packbits(turned[k] > 0, axis=1).tobytes(), factors[k].tobytes())
                    for k in (slice(at, at + CODE_BLOCK) for at in range(0, len(own), CODE_BLOCK))]
            asked, q = ids[own[wanted[own]]], x[wanted[own]]
            rows += [(size, "queries", asked[k:k + QUERY_BLOCK].tobytes(),
                      q[k:k + QUERY_BLOCK].tobytes(), b"", b"") for k in range(0, len(q), QUERY_BLOCK)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)


def best_in_block(queries: np.ndarray, units: np.ndarray, codes: np.ndarray, factors: np.ndarray,
                  k: int, certainty: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest vectors of a block for each query: places of both, and the exact cosines.

    queries and units have length 1 and are as given; codes are those of the turned units.
    """
    size, k = units.shape[1], min(k, len(units))
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    near = queries.astype(np.float32) @ rotation(size) @ signs.T / (np.sqrt(size) * factors)
    first = np.argpartition(near, len(units) - k, axis=1)[:, len(units) - k:]
    # What the best estimates turn out to be, at the least, must be within a vector's bounds.
    known = np.einsum("qd,qkd->qk", queries, units[first]).min(1)
    error = certainty * np.sqrt(np.maximum(0, 1 / factors**2 - 1) / max(1, size - 1))
    running = near + error >= known[:, None] if np.isfinite(certainty) else np.ones_like(near, bool)
    np.put_along_axis(running, first, True, axis=1)
    q, v = np.nonzero(running)
    exact = np.concatenate([np.einsum("pd,pd->p", queries[q[at:at + PAIRS]], units[v[at:at + PAIRS]])
                            for at in range(0, len(q), PAIRS)])
    order = np.lexsort((v, -exact, q))
    place = np.arange(len(q)) - np.searchsorted(q, q)  # q is sorted, and stays so
    chosen = order[place < k]
    return q[chosen], v[chosen], exact[chosen]


def candidates(k: int, certainty: float):
    """For pairs of a query block and a code block: the k nearest of the block for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(at, 1).to_pylist()[0] for at in range(batch.num_rows)):
                ids, size = np.frombuffer(row["ids"], np.int64), row["size"]
                asked = np.frombuffer(row["query_ids"], np.int64)
                q, v, score = best_in_block(
                    np.frombuffer(row["queries"]).reshape(-1, size),
                    np.frombuffer(row["units"]).reshape(-1, size),
                    np.frombuffer(row["codes"], np.uint8).reshape(len(ids), -1),
                    np.frombuffer(row["factors"], np.float32), k, certainty)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asked[q]), pa.array(ids[v]), pa.array(score)], ["query_key", "key", "score"])
    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 5,
            certainty: float = CERTAINTY) -> DataFrame:
    """The k nearest other vectors of each query by cosine, from vectors (vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score (the exact cosine), ties going to the
    smaller vec_id; all others if there are fewer than k. Vectors that are null or zero, or
    hold null or non-finite components, take no part; nor do vectors of other lengths than
    the query's. Repeated rows count once; of different vectors under one id the smallest
    counts. ``certainty`` is how many standard deviations an estimate may be off before a near
    vector is missed; with math.inf all are compared exactly and none is.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    clean = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).groupBy(
        "vec_id").agg(F.min("embedding").alias("embedding"))
    ranked = clean.select("vec_id", "embedding", is_query.alias("asked")).withColumn(
        "place", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id")))
    # One more than k ids, as a query isn't its own neighbour; the smallest stands for the vector.
    shared = ranked.where(F.col("place") <= k + 1).groupBy("embedding").agg(
        F.min("vec_id").alias("key"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
    asked = clean.where(is_query).groupBy("embedding").agg(F.lit(True).alias("asked"))
    index = shared.join(asked, "embedding", "left").select(
        "key", "embedding", F.coalesce("asked", F.lit(False)).alias("asked"), "ids").checkpoint()
    packed = index.select("key", "embedding", "asked").mapInArrow(
        blocks, "size bigint, kind string, ids binary, units binary, codes binary, factors binary"
    ).checkpoint()
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    codes = packed.where("kind = 'codes'").withColumn(
        "part", F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int"))
    queries = packed.where("kind = 'queries'").select(
        "size", F.col("ids").alias("query_ids"), F.col("units").alias("queries"),
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))
    found = codes.join(queries, ["part", "size"]).select(
        "size", "ids", "units", "codes", "factors", "query_ids", "queries").mapInArrow(
        candidates(k + 1, certainty), "query_key bigint, key bigint, score double")
    by_key = Window.partitionBy("query_key")
    least = found.withColumn("at", F.row_number().over(by_key.orderBy(F.desc("score"), "key"))).where(
        F.col("at") <= k + 1)
    exact = least.join(index.select("key", "ids"), "key").select(
        "query_key", F.explode("ids").alias("vec_id"), "score")
    best_first = [F.desc("score"), "vec_id"]
    top = exact.withColumn("at", F.row_number().over(by_key.orderBy(*best_first))).where(
        F.col("at") <= k + 1)
    queries = clean.where(is_query).join(index.select("embedding", "key"), "embedding").select(
        F.col("vec_id").alias("query_id"), F.col("key").alias("query_key"))
    return queries.join(top, "query_key").where("vec_id != query_id").withColumn(
        "rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*best_first))).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, F.col("vec_id") % 50 == 0)
