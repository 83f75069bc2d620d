"""Read-side operators over a tile archive DataFrame.

An archive is a bag of ``(image_id, zkey, payload)`` rows plus optional
geometry columns (tile_row, tile_col, grid_rows, grid_cols, width, height,
channels, format). Keys may repeat. Payload checksums and lengths are computed
before any shuffle so only fixed-size descriptors, never payload bytes, cross
the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessella.functions.keys import (content_id, md5_hex, n_bytes, z_col, z_code, z_order,
                                     z_row)

KEY = ["image_id", "zkey"]
OPTIONAL = ["tile_row", "tile_col", "grid_rows", "grid_cols", "width", "height",
            "channels", "format"]


def describe(tiles: DataFrame, *keep: str) -> DataFrame:
    """Kept columns plus ``n_bytes`` and ``payload_md5`` of each payload."""
    return tiles.select(*keep, n_bytes().alias("n_bytes"), md5_hex().alias("payload_md5"))


def count_tiles(tiles: DataFrame) -> DataFrame:
    """One row: the number of records, repeats included."""
    return tiles.agg(F.count(F.lit(1)).alias("n"))


def count_by_key(tiles: DataFrame) -> DataFrame:
    """Records and distinct payloads per key."""
    return (tiles.select(*KEY, content_id().alias("cid"))
            .groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("cid").alias("n_payloads")))


def lookup(tiles: DataFrame, zkey: int) -> DataFrame:
    """Every record stored under ``zkey`` in any image; the filter reaches the Parquet scan."""
    return describe(tiles.where(F.col("zkey") == F.lit(zkey).cast("long")), *KEY)


def manifest(tiles: DataFrame) -> DataFrame:
    """Key, format, length and checksum of every record."""
    return describe(tiles, "image_id", "zkey", "format")


def payloads(tiles: DataFrame) -> DataFrame:
    """Payload descriptors alone, keys dropped, repeats kept."""
    return describe(tiles)


def image_summary(tiles: DataFrame) -> DataFrame:
    """Per image: records, distinct keys, bytes, key span and the sorted distinct formats."""
    return (tiles.select("image_id", "zkey", "format", n_bytes().alias("n_bytes"))
            .groupBy("image_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("zkey").alias("keys"),
                 F.sum("n_bytes").cast("long").alias("total_bytes"),
                 F.min("zkey").alias("min_zkey"),
                 F.max("zkey").alias("max_zkey"),
                 F.sort_array(F.collect_set("format")).alias("formats")))


def format_summary(tiles: DataFrame, formats: DataFrame) -> DataFrame:
    """Records and bytes per format, with the format table's extension and lossiness."""
    per_format = (tiles.select("format", n_bytes().alias("n_bytes"))
                  .groupBy("format")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.sum("n_bytes").cast("long").alias("total_bytes")))
    known = formats.select(F.col("format").alias("known_format"), "extension", "lossy")
    return (per_format.join(known, per_format["format"] == known["known_format"], "left")
            .select("format", F.col("known_format").isNotNull().alias("known"),
                    "extension", "lossy", "rows", "total_bytes"))


def top_images_by_bytes(tiles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` images with the most payload bytes, ranked; ties go to the smaller id."""
    per_image = (tiles.select("image_id", n_bytes().alias("n_bytes"))
                 .groupBy("image_id")
                 .agg(F.sum("n_bytes").cast("long").alias("total_bytes"),
                      F.count(F.lit(1)).alias("rows")))
    top = per_image.orderBy(F.desc("total_bytes"), F.asc("image_id")).limit(k)
    order = Window.orderBy(F.desc("total_bytes"), F.asc("image_id"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"),
                      "image_id", "total_bytes", "rows")


def duplicate_keys(tiles: DataFrame) -> DataFrame:
    """Keys with more than one record, their distinct payloads, and whether all rows are legacy."""
    legacy_row = F.lit(True)
    for c in OPTIONAL:
        legacy_row = legacy_row & F.col(c).isNull()
    return (tiles.select(*KEY, content_id().alias("cid"), legacy_row.alias("legacy_row"))
            .groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("cid").alias("n_payloads"),
                 F.bool_and("legacy_row").alias("legacy"))
            .where(F.col("n_rows") > 1))


def content_duplicates(tiles: DataFrame) -> DataFrame:
    """Payloads held by two or more distinct keys: candidates for content addressing."""
    # The checksum and length are functions of the bytes, so grouping by all
    # three gives the same groups as the bytes alone, as a hash aggregate.
    return (tiles.select(*KEY, content_id().alias("cid"), md5_hex().alias("payload_md5"),
                         n_bytes().alias("n_bytes"))
            .groupBy("cid", "payload_md5", "n_bytes")
            .agg(F.count_distinct(F.struct(*KEY)).alias("n_keys"),
                 F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_keys") >= 2)
            .drop("cid"))


def decode_keys(tiles: DataFrame) -> DataFrame:
    """Grid row and column of each distinct non-negative key."""
    return (tiles.where(F.col("zkey") >= 0).select(*KEY).distinct()
            .select(*KEY, z_row("zkey").alias("tile_row"), z_col("zkey").alias("tile_col")))


def z_order_keys(tiles: DataFrame) -> DataFrame:
    """The Z-order key of every distinct non-null (tile_row, tile_col) pair."""
    return (tiles.where(F.col("tile_row").isNotNull() & F.col("tile_col").isNotNull())
            .select("tile_row", "tile_col").distinct()
            .select("tile_row", "tile_col", z_order("tile_row", "tile_col").alias("zkey")))


def region(tiles: DataFrame, rows: tuple[int, int], cols: tuple[int, int]) -> DataFrame:
    """Records whose key decodes to a cell inside the inclusive rectangle.

    Z-order keys are monotone in both coordinates, so every such key lies in
    ``[z(r0, c0), z(r1, c1)]``; that range filter is pushed to the scan before
    the exact decoded test.
    """
    (r0, r1), (c0, c1) = rows, cols
    lo = F.lit(z_code(r0, c0))
    hi = F.lit(z_code(r1, c1))
    found = tiles.where((F.col("zkey") >= lo) & (F.col("zkey") <= hi))
    decoded = found.select(*KEY, z_row("zkey").alias("tile_row"),
                           z_col("zkey").alias("tile_col"),
                           n_bytes().alias("n_bytes"), md5_hex().alias("payload_md5"))
    return decoded.where(F.col("tile_row").between(r0, r1) & F.col("tile_col").between(c0, c1))


def grid_coverage(tiles: DataFrame) -> DataFrame:
    """Per gridded image: expected cells, distinct cells present, and how many are missing."""
    gridded = tiles.where(F.col("grid_rows").isNotNull() & F.col("grid_cols").isNotNull())
    in_grid = (F.col("tile_row").between(0, F.col("grid_rows") - 1)
               & F.col("tile_col").between(0, F.col("grid_cols") - 1))
    cell = F.when(in_grid, F.struct("tile_row", "tile_col"))
    agg = (gridded.groupBy("image_id")
           .agg(F.min("grid_rows").alias("gr0"), F.max("grid_rows").alias("gr1"),
                F.min("grid_cols").alias("gc0"), F.max("grid_cols").alias("gc1"),
                F.count_distinct(cell).alias("present")))
    ok = (F.col("gr0") == F.col("gr1")) & (F.col("gc0") == F.col("gc1"))
    expected = F.col("gr0").cast("long") * F.col("gc0").cast("long")
    return agg.select(
        "image_id",
        F.when(ok, "ok").otherwise("inconsistent").alias("status"),
        F.when(ok, F.col("gr0")).alias("grid_rows"),
        F.when(ok, F.col("gc0")).alias("grid_cols"),
        F.when(ok, expected).alias("expected"),
        F.when(ok, F.col("present")).alias("present"),
        F.when(ok, expected - F.col("present")).alias("missing"))


def approx_distinct_keys(tiles: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct keys per image by a theta sketch of at most 2^lg_k hashed keys.

    Images with fewer keys than that are counted exactly; for others the standard
    error is about 0.8% at the default. Sketches merge map-side, one per image.
    """
    return tiles.groupBy("image_id").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("zkey", lg_k)).cast("double")
        .alias("approx_keys"))


def approx_size_quantiles(tiles: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact row count and approximate p50/p90/p99 payload length per format."""
    q = F.percentile_approx(n_bytes(), [0.5, 0.9, 0.99], accuracy)
    return (tiles.groupBy("format")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("format", "rows",
                    F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"),
                    F.col("q")[2].cast("int").alias("p99")))


def union_tile_sets(tiles: DataFrame, log: DataFrame) -> DataFrame:
    """Bag union of the archive and the put log, matched by column name."""
    a = tiles.withColumn("source", F.lit("tiles"))
    b = log.withColumn("source", F.lit("tile_log"))
    both = a.unionByName(b, allowMissingColumns=True)
    return describe(both, "source", "image_id", "zkey", "format")
