"""Cutting source images into grids of tiles.

A grid of ``rows x cols`` over a ``W x H`` image has tiles ``W div cols``
wide and ``H div rows`` high; cell ``(r, c)`` covers pixel columns
``[c*tw, (c+1)*tw)`` and rows ``[r*th, (r+1)*th)``, and the right and bottom
remainders belong to no cell. The cell's key is its Z-order code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.functions import codecs
from tessella.functions.keys import md5_hex, normalise_format, z_order

IMAGE_META = ["image_id", "origin", "width", "height", "channels", "mode"]
SUPPORTED_FORMATS = ("jpg", "png", "raw")


def image_meta(images: DataFrame) -> DataFrame:
    """One metadata row per image id (repeated rows are copies); no pixel bytes."""
    return images.select(*IMAGE_META).distinct()


def check_images(images: DataFrame) -> DataFrame:
    """Sort images into 'ok', 'undecodable' and 'bad_layout', one row per image id."""
    w, h, ch = F.col("width"), F.col("height"), F.col("channels")
    expected = w.cast("long") * h.cast("long") * ch.cast("long")
    status = (F.when((w <= 0) | (h <= 0), "undecodable")
              .when(~ch.isin(1, 3, 4) | (F.length("pixels") != expected), "bad_layout")
              .otherwise("ok"))
    # Checksums are taken before removing the repeated rows, so pixels never shuffle.
    return images.select("image_id", "origin", status.alias("status"), "width", "height",
                         "channels", F.when(status == "ok", md5_hex("pixels"))
                         .alias("pixels_md5")).distinct()


def check_requests(requests: DataFrame, images: DataFrame) -> DataFrame:
    """Every split request with its normalised format and the first problem found, or 'ok'."""
    meta = image_meta(images).select("image_id", "width", "height", "channels")
    r = requests.join(meta, "image_id", "left")
    fmt = normalise_format("tile_format")
    gr, gc = F.col("grid_rows"), F.col("grid_cols")
    status = (F.when(F.col("width").isNull(), "unknown_image")
              .when(F.col("width") <= 0, "undecodable_image")
              .when(gr.isNull() | gc.isNull() | (gr < 1) | (gc < 1), "bad_grid")
              .when((gr > F.col("height")) | (gc > F.col("width")), "grid_too_fine")
              .when(~fmt.isin(*SUPPORTED_FORMATS), "bad_format")
              .otherwise("ok"))
    return r.select("request_id", "image_id", status.alias("status"), fmt.alias("format"),
                    "grid_rows", "grid_cols", "out_prefix", "requested_at",
                    "width", "height", "channels")


def grid_ok(checked: DataFrame) -> DataFrame:
    """Requests whose image and grid are usable, whatever their format."""
    return checked.where(F.col("status").isin("ok", "bad_format"))


def crop_report(checked: DataFrame) -> DataFrame:
    """Tile size and the pixels each usable request drops at the right and bottom."""
    w, h = F.col("width"), F.col("height")
    dc = w % F.col("grid_cols")
    dr = h % F.col("grid_rows")
    return grid_ok(checked).select(
        "request_id", "image_id",
        (w / F.col("grid_cols")).cast("int").alias("tile_width"),
        (h / F.col("grid_rows")).cast("int").alias("tile_height"),
        dc.alias("dropped_cols"), dr.alias("dropped_rows"),
        (dc.cast("long") * h + dr.cast("long") * w - dc.cast("long") * dr).alias("dropped_pixels"))


def grid_cells(checked: DataFrame) -> DataFrame:
    """The pixel rectangle of every cell of every usable request."""
    req = grid_ok(checked).select(
        "request_id", "image_id", "grid_rows", "grid_cols",
        F.floor(F.col("width") / F.col("grid_cols")).cast("int").alias("tile_width"),
        F.floor(F.col("height") / F.col("grid_rows")).cast("int").alias("tile_height"))
    cells = (req.withColumn("tile_row", F.explode(F.sequence(F.lit(0), F.col("grid_rows") - 1)))
             .withColumn("tile_col", F.explode(F.sequence(F.lit(0), F.col("grid_cols") - 1))))
    return cells.select(
        "request_id", "image_id", "tile_row", "tile_col",
        z_order("tile_row", "tile_col").alias("zkey"),
        (F.col("tile_col") * F.col("tile_width")).alias("x0"),
        (F.col("tile_row") * F.col("tile_height")).alias("y0"),
        "tile_width", "tile_height")


def split(requests: DataFrame, images: DataFrame) -> DataFrame:
    """Raw tiles of each request: one row per cell with its pixels in the source's channel order.

    ``requests`` needs request_id, image_id, grid_rows and grid_cols (and may
    carry more columns, which are kept). The cut runs in the executors' JVMs;
    each image is copied once into its tiles.
    """
    # Only requested images move; after the semi-join they are partitioned by
    # image_id, so dropping the repeated copies adds no second pixel shuffle.
    pixels = (images.where(F.col("width") > 0)
              .select("image_id", "width", "height", "channels", "pixels")
              .join(requests.select("image_id").distinct(), "image_id", "left_semi")
              .dropDuplicates(["image_id"]))
    wanted = requests.drop("width", "height", "channels")
    joined = wanted.join(pixels, "image_id")
    cut = codecs.split_raster("pixels", "width", "height", "channels", "grid_rows", "grid_cols")
    tiles = joined.select(*wanted.columns, "width", "height", "channels",
                          F.inline(cut))
    tw = F.floor(F.col("width") / F.col("grid_cols")).cast("int")
    th = F.floor(F.col("height") / F.col("grid_rows")).cast("int")
    return (tiles.withColumn("zkey", z_order("tile_row", "tile_col"))
            .withColumn("tile_width", tw).withColumn("tile_height", th))


def encode(tiles: DataFrame, fmt_col: str = "format") -> DataFrame:
    """Encode raw tile pixels as their format: png, jpg (alpha dropped) or raw (unchanged)."""
    f = F.col(fmt_col)
    args = ("pixels", "tile_width", "tile_height", "channels")
    payload = (F.when(f == "png", codecs.png_encode(*args))
               .when(f == "jpg", codecs.jpeg_encode(*args))
               .otherwise(F.col("pixels")))
    channels = F.when((f == "jpg") & (F.col("channels") == 4), 3).otherwise(F.col("channels"))
    return tiles.withColumn("payload", payload).withColumn("tile_channels", channels)
