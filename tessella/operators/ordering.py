"""Order-dependent operators that stay distributed.

Running aggregates over a global order (a prefix maximum over arrival numbers,
or over time within a hot key) would normally need one window partition, that
is, one task. Here they are computed as a two-level scan: the rows are
range-partitioned into chunks, each chunk computes its local running value,
the per-chunk totals (one row per chunk and group) are combined into exclusive
prefixes, and those are joined back. Every level is spread over the cluster,
and a single hot group is split across chunks instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessella.session import checkpoint_root

_COMBINE = {"max": (F.max, F.greatest), "min": (F.min, F.least)}


def exclusive_running(df: DataFrame, value: str, order: Sequence[str],
                      groups: Sequence[str] = (), how: str = "max",
                      out: str = "running", chunks: int | None = None) -> DataFrame:
    """Add ``out``: the max (or min) of ``value`` over earlier rows of the same group.

    Rows are ordered by ``order`` (ties are not allowed to see each other, so
    ``order`` should be unique within a group). The first row of a group gets
    null. ``chunks`` sets how many ranges the data is cut into; by default
    ``spark.sql.shuffle.partitions``.
    """
    agg, combine = _COMBINE[how]
    spark = df.sparkSession
    checkpoint_root(spark)
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(groups) + list(order)
    staged = (df.repartitionByRange(n, *keys)
              .withColumn("_chunk", F.spark_partition_id())
              .checkpoint(eager=True))
    g = list(groups)
    # Per (group, chunk) totals; exclusive prefix across the group's chunks.
    totals = staged.groupBy(*g, "_chunk").agg(agg(value).alias("_total"))
    across = Window.partitionBy(*g).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1) if g else Window.orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = totals.select(*g, "_chunk", agg("_total").over(across).alias("_carried"))
    within = Window.partitionBy(*g, "_chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    local = staged.withColumn("_local", agg(value).over(within))
    joined = local.join(carried, [*g, "_chunk"], "left")
    both: Column = combine(F.col("_local"), F.col("_carried"))
    return joined.withColumn(out, both).drop("_chunk", "_local", "_carried")


def with_positions(sorted_df: DataFrame, out: str = "position") -> DataFrame:
    """Number the rows of an already ordered DataFrame 1, 2, ... in that order.

    The frame is checkpointed so partition contents are fixed; each partition
    counts its rows, a running sum over the (one row per partition) count table
    gives offsets, and ``offset + index within partition`` is the position. No
    step gathers the rows in one task.
    """
    checkpoint_root(sorted_df.sparkSession)
    fixed = sorted_df.checkpoint(eager=True)
    ided = fixed.withColumn("_id", F.monotonically_increasing_id())
    ided = (ided.withColumn("_part", F.shiftright("_id", 33))
            .withColumn("_idx", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))))
    counts = ided.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_offset"))
    # One row per partition of the frame: bounded by its partition count.
    return (ided.join(offsets, "_part")
            .withColumn(out, F.col("_offset") + F.col("_idx") + 1)
            .drop("_id", "_part", "_idx", "_offset"))
