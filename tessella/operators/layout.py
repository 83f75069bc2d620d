"""Physical layouts of a tile archive: sorted, key-ranged and clustered Parquet stores.

Keys order by ``image_id`` (UTF-8 bytes, Spark's default string order) and
then ``zkey``. A ranged layout cuts that order into contiguous ranges chosen
from a sample of the keys (``repartitionByRange``), sorts each range, and
writes it as its own file, so files carry disjoint key min/max statistics and
a point or range lookup reads few files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessella.operators.ordering import with_positions

KEY = ["image_id", "zkey"]
LAYOUTS = ("none", "sorted", "range")
#: Catalyst gives unknown sizes as about the largest long.
UNKNOWN_SIZE = 1 << 62
#: Bytes of payload in a key range where no number of ranges is given, and of a row beside them.
RANGE_BYTES, ROW_BYTES = 128 << 20, 64


def range_partition(tiles: DataFrame, n: int | None = None, keys: DataFrame | None = None,
                    target_bytes: int = RANGE_BYTES, least: int = 1) -> DataFrame:
    """At most ``n`` contiguous key ranges with about as many bytes each, each sorted by key.

    Without ``n`` there are as many as give ranges of about ``target_bytes``, but ``least``.
    Give ``keys``, a frame with the tiles' keys and n_bytes, where the tiles are costly to make
    twice. Many small ranges of the keys are weighed, and neighbours are put together.
    """
    if keys is None:
        size = F.length("payload") if "payload" in tiles.columns else F.lit(0)
        keys = tiles.select(*KEY, size.alias("n_bytes"))
    parts = 16 * max(4, n or ranges_for(tiles))
    per = keys.repartitionByRange(parts, *KEY).groupBy(F.spark_partition_id().alias("part")).agg(
        F.max(F.struct(*KEY)).alias("high"), F.sum(F.coalesce("n_bytes", F.lit(0)) + ROW_BYTES).alias("size"))
    weighed = sorted(per.collect(), key=lambda r: r.part)  # at most ``parts`` rows
    total, before, ids = sum(r.size for r in weighed), 0, []
    n = n or max(least, -(-total // target_bytes))
    for r in weighed:
        ids.append((2 * before + r.size) * n // (2 * total))
        before += r.size
    highest = [r.high for r, own, following in zip(weighed, ids, ids[1:]) if own != following]
    if not highest:
        return tiles.repartition(1).sortWithinPartitions(*KEY)
    kinds = [(c, tiles.schema[c].dataType) for c in KEY]
    bounds = F.array(*[F.struct(*[F.lit(h[c]).cast(kind).alias(c) for c, kind in kinds]) for h in highest])
    below = F.filter(bounds, lambda b: b < F.struct(*KEY))
    return tiles.repartitionById(len(highest) + 1, F.size(below)).sortWithinPartitions(*KEY)


def sampled_range_bounds(tiles: DataFrame, n: int) -> DataFrame:
    """At most ``n`` contiguous key ranges chosen from a sample of the keys, with their
    smallest and largest key and row count, numbered in key order.

    Only the key columns are range-partitioned; payloads never move.
    """
    keys = tiles.select(*KEY)
    ranged = keys.repartitionByRange(n, *KEY).withColumn("_part", F.spark_partition_id())
    per = (ranged.groupBy("_part")
           .agg(F.min(F.struct(*KEY)).alias("lo"), F.max(F.struct(*KEY)).alias("hi"),
                F.count(F.lit(1)).alias("rows")))
    # One row per range: at most n rows.
    return per.select(
        (F.row_number().over(Window.orderBy("lo")) - 1).cast("int").alias("range_id"),
        F.col("lo.image_id").alias("low_image_id"), F.col("lo.zkey").alias("low_zkey"),
        F.col("hi.image_id").alias("high_image_id"), F.col("hi.zkey").alias("high_zkey"),
        "rows")


def sort_tiles(tiles: DataFrame) -> DataFrame:
    """A global ascending key order (range exchange plus a sort inside each range)."""
    return tiles.orderBy(*KEY)


def apply_layout(tiles: DataFrame, layout: str, n: int) -> DataFrame:
    """'none' keeps listing order, 'sorted' sorts globally, 'range' cuts ``n`` sorted ranges."""
    if layout == "none":
        return tiles
    if layout == "sorted":
        return sort_tiles(tiles)
    if layout == "range":
        return range_partition(tiles, n)
    raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")


def ranges_for(df: DataFrame, target_bytes: int = RANGE_BYTES) -> int:
    """How many key ranges give files of about ``target_bytes``, from Catalyst's size estimate.

    Where Catalyst can't tell the size, it's as many as Spark's shuffles have partitions.
    """
    est = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    size = est if isinstance(est, int) else int(est.toString())
    if size >= UNKNOWN_SIZE:
        return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, -(-size // target_bytes))


def write_ranges(tiles: DataFrame, path: str, n: int | None = None, mode: str = "errorifexists",
                 target_bytes: int = RANGE_BYTES, keys: DataFrame | None = None) -> str:
    """Write ``tiles`` as a key-clustered Parquet store: one sorted file per key range.

    ``n`` defaults to the tiles' size over ``target_bytes``. Ranges never split a key, so all
    rows of a key live in one file. ``keys`` is as in :func:`range_partition`.
    """
    range_partition(tiles, n, keys, target_bytes).write.mode(mode).parquet(path)
    return path


def read_with_files(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet store with each row's file name and its index inside the file."""
    return (spark.read.parquet(path)
            .select("*", F.col("_metadata.file_name").alias("file_name"),
                    F.col("_metadata.row_index").alias("row_index")))


def file_ranges(stored: DataFrame) -> DataFrame:
    """Per file: row count and smallest and largest key, numbered in key order."""
    lo = F.min(F.struct(*KEY))
    hi = F.max(F.struct(*KEY))
    per_file = stored.groupBy("file_name").agg(lo.alias("lo"), hi.alias("hi"),
                                               F.count(F.lit(1)).alias("rows"))
    return per_file


def range_ids(stored: DataFrame) -> DataFrame:
    """``stored`` (from :func:`read_with_files`) with ``range_id``: its file's rank in key order.

    The rank is computed on the per-file table and joined back; that table has
    one row per written file, so its size is bounded by the ranges written.
    """
    ranked = file_ranges(stored).select(
        "file_name", (F.row_number().over(Window.orderBy("lo")) - 1).cast("int").alias("range_id"))
    return stored.join(ranked, "file_name")


def write_sorted_copy(tiles: DataFrame, path: str) -> str:
    """Write a globally sorted copy: each file's keys follow the previous file's."""
    sort_tiles(tiles).write.parquet(path)
    return path


def positions_in_copy(stored: DataFrame) -> DataFrame:
    """Number the rows of a written sorted copy in file-name order, then row order."""
    per_file = stored.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("file_name",
                              F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per written file: bounded by the number of output partitions.
    return (stored.join(offsets, "file_name")
            .withColumn("position", F.col("_offset") + F.col("row_index") + 1)
            .drop("_offset"))


def ordered_with_positions(tiles: DataFrame) -> DataFrame:
    """All records in ascending key order, numbered 1, 2, ... without gathering them."""
    return with_positions(sort_tiles(tiles))
