"""Repairing finished splits: tiles are compared with the images they were cut from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.functions import codecs
from tessella.functions.keys import content_id, md5_hex
from tessella.operators.payloads import with_decoded
from tessella.operators.reassembly import tile_pixels
from tessella.operators.tiling import image_meta, split

SPLIT = ["image_id", "grid_rows", "grid_cols"]


def check_splits(tiles: DataFrame, images: DataFrame) -> DataFrame:
    """Every split, a grid of an image, with 'ok' or the reason why it can't be repaired."""
    meta = image_meta(images).select("image_id", F.col("width").alias("w"), F.col("height").alias("h"))
    gr, gc = F.col("grid_rows"), F.col("grid_cols")
    return tiles.select(*SPLIT).distinct().join(meta, "image_id", "left").select(
        *SPLIT, F.when(F.col("w").isNull(), "no_source").when(F.col("w") <= 0, "undecodable_source")
        .when((gr < 1) | (gc < 1), "bad_grid").when((gr > F.col("h")) | (gc > F.col("w")), "grid_too_fine")
        .otherwise("ok").alias("status"))


def stored_cells(tiles: DataFrame) -> DataFrame:
    """One row per stored key of a split: its payload, and what its rows decode to if they agree.

    ``content`` is the digest of the pixels, and null where any row is damaged or differs.
    """
    decoded = F.col("_decoded")
    raw = F.regexp_replace("format", r"\+lzf$", "") == "raw"
    found = with_decoded(tiles).select(
        *SPLIT, "zkey", "payload", "format",
        F.when(raw, F.struct(F.lit(None).cast("int").alias("w"), F.lit(None).cast("int").alias("h"),
                             content_id("_inner").alias("pixels")))
        .otherwise(F.struct(decoded["width"].alias("w"), decoded["height"].alias("h"),
                            content_id(decoded["pixels"]).alias("pixels")))
        .alias("shown"))
    whole = F.bool_and(F.col("shown.pixels").isNotNull()) & F.min("shown.pixels").eqNullSafe(
        F.max("shown.pixels"))
    sizes = F.struct(*[f(f"shown.{c}").alias(f"{name}_{c}") for c in ("w", "h")
                       for name, f in (("least", F.min), ("most", F.max))])
    return found.groupBy(*SPLIT, "zkey").agg(
        F.when(whole, F.min("shown.pixels")).alias("content"), sizes.alias("sizes"),
        F.first(F.struct("payload", "format")).alias("stored"))


def repair_splits(tiles: DataFrame, images: DataFrame, out: str) -> DataFrame:
    """Writes an archive with one sound tile for each cell of each split; returns its tiles.

    ``tiles`` are those of finished splits. A cell is 'intact' if all rows stored for it show just
    its pixels of the source image; its payload is kept as it is. Others are 'damaged' or
    'missing' and are cut anew, as raw pixels. Under ``out``: archive (with each cell's status),
    damaged (the rows that were replaced) and unrepairable (splits, with the reason).
    """
    spark = tiles.sparkSession
    codecs.ensure_codecs(spark)
    checked = check_splits(tiles, images)
    checked.where("status != 'ok'").withColumnRenamed("status", "reason").write.parquet(
        f"{out}/unrepairable")
    cells = split(checked.where("status = 'ok'").select(*SPLIT), images)
    both = cells.join(stored_cells(tiles), [*SPLIT, "zkey"], "left")
    intact = F.col("content") == content_id("pixels")
    for side, own in (("w", "tile_width"), ("h", "tile_height")):  # raw payloads have no size
        for end in ("least", "most"):
            intact &= F.coalesce(F.col(f"sizes.{end}_{side}") == F.col(own), F.lit(True))
    status = F.when(F.col("stored").isNull(), "missing").when(intact, "intact").otherwise("damaged")
    kept = F.col("status") == "intact"
    both.withColumn("status", status).select(
        "image_id", "zkey", F.when(kept, F.col("stored.payload")).otherwise(F.col("pixels")).alias("payload"),
        "tile_row", "tile_col", "grid_rows", "grid_cols", F.col("tile_width").alias("width"),
        F.col("tile_height").alias("height"), "channels",
        F.when(kept, F.col("stored.format")).otherwise("raw").alias("format"), "status",
    ).write.parquet(f"{out}/archive")
    repaired = spark.read.parquet(f"{out}/archive")
    replaced = repaired.where("status = 'damaged'").select(*SPLIT, "zkey")
    tiles.join(replaced, [*SPLIT, "zkey"], "left_semi").write.parquet(f"{out}/damaged")
    return repaired


def describe_repair(repaired: DataFrame) -> DataFrame:
    """Every cell's status and the checksum of its pixels in the repaired archive."""
    return tile_pixels(repaired).select(*SPLIT, "zkey", "status", md5_hex("pixels").alias("pixels_md5"))
