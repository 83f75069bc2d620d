"""How well a cache of recently used tiles would serve a sequence of gets, for every size at once.

A cache that drops what was used longest ago holds the tiles asked for last. So a get finds its
tile exactly if the cache has room for all different tiles asked for since that tile's last get,
and the tile itself. That number, the get's reuse distance, answers all sizes together.

With the gets numbered from 1 and ``prev`` the number of a tile's last get, the distance is the
number of earlier gets whose own ``prev`` is smaller, less ``prev``, plus one. No task walks through
the whole sequence to count them: gets are dealt into chunks by number, and once more by ``prev``.
Pairs within a chunk are counted there, all others by a table of how many gets two chunks share.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessella.operators.ordering import exclusive_running, with_positions
from tessella.session import ship_package

#: Gets in a chunk; a task holds one at a time.
CHUNK = 1 << 20


def earlier_and_smaller(values: np.ndarray) -> np.ndarray:
    """For each element, how many of those before it are smaller.

    Blocks of 1, 2, 4 ... elements are taken in pairs; each time, elements of the right block
    count the smaller ones of the left.
    """
    place, found, width = np.arange(len(values)), np.zeros(len(values), np.int64), 1
    while width < len(values):
        pair, left = place // (2 * width), place // width % 2 == 0
        order = np.lexsort((left, values, pair))  # of equal ones the right comes first
        smaller = np.cumsum(left[order]) - pair[order] * width
        right = ~left[order]
        found[order[right]] += smaller[right]
        width *= 2
    return found


def _count(by: str, value: str, out: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """For each row of a chunk, how many rows are smaller in both columns."""
    def count(chunk: pd.DataFrame) -> pd.DataFrame:
        chunk = chunk.sort_values(by)
        return pd.DataFrame({"at": chunk["at"], out: earlier_and_smaller(chunk[value].to_numpy())})
    return count


def reuse_distances(gets: DataFrame, key: list[str], order: list[str], chunk: int = CHUNK) -> DataFrame:
    """A row for each get: ``distance``, its reuse distance, or null if it's the first of its tile.

    ``order`` must be unique. However often a tile is asked for, no task gets more than a chunk.
    """
    ship_package(gets.sparkSession)
    numbered = with_positions(gets.select(*key, *order).orderBy(*order), "at").select(*key, "at")
    linked = exclusive_running(numbered.withColumn("own", F.col("at")), "own", ["at"], groups=key, out="last")
    # First gets have a prev below all others; each has its own, so that chunks stay small.
    dealt = linked.select("at", "last", F.coalesce("last", -F.col("at")).alias("prev")).withColumns({
        "a": F.floor(F.col("at") / chunk), "b": F.floor(F.col("prev") / chunk)}).checkpoint()
    near = dealt.groupBy("a").applyInPandas(_count("at", "prev", "near"), "at long, near long")
    far = dealt.groupBy("b").applyInPandas(_count("prev", "a", "far"), "at long, far long")
    ends = dealt.agg(F.max("a"), F.min("b"), F.max("b")).first()
    shared = dealt.groupBy("a", "b").agg(F.count("*").alias("n"))
    before = lambda part, by: Window.partitionBy(part).orderBy(by).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = gets.sparkSession.range((ends[0] or 0) + 1).select(
        F.col("id").alias("a"), F.explode(F.sequence(F.lit(ends[1] or 0), F.lit(ends[2] or 0))).alias("b")
    ).join(shared, ["a", "b"], "left").withColumn("n", F.sum("n").over(before("a", "b"))).withColumn(
        "n", F.coalesce(F.sum("n").over(before("b", "a")), F.lit(0)))
    return dealt.join(near, "at").join(far, "at").join(whole, ["a", "b"]).select(F.when(
        F.col("last").isNotNull(), F.col("near") + F.col("far") + F.col("n") - F.col("prev") + 1
    ).alias("distance"))


def cache_sizes(distances: DataFrame) -> DataFrame:
    """Hits of a cache for 1, 2, 4 ... tiles, up to the first size that holds all that are asked for."""
    doubled = lambda n: F.when(n > 1, F.length(F.bin(n - 1))).otherwise(0)  # 2^this holds n tiles
    counted = distances.groupBy(doubled(F.col("distance")).alias("size"), F.col("distance").isNull().alias(
        "first")).agg(F.count("*").alias("n")).groupBy().agg(
        F.sum("n").alias("gets"), F.sum(F.when(F.col("first"), F.col("n"))).alias("tiles"),
        F.collect_list(F.when(~F.col("first"), F.struct("size", "n"))).alias("hits")).where("gets > 0")
    hits = F.aggregate("hits", F.lit(0).cast("long"), lambda s, h: s + F.when(
        h["size"] <= F.col("size"), h["n"]).otherwise(0))
    return counted.withColumn("size", F.explode(F.sequence(F.lit(0), doubled(F.col("tiles"))))).select(
        F.expr("shiftleft(1L, size)").alias("capacity"), "gets", hits.alias("cache_hits")).withColumn(
        "hit_rate", F.col("cache_hits") / F.col("gets"))
