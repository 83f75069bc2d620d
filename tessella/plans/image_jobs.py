"""Jobs over source images and split requests: checks, grids and cutting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions import codecs
from tessella.functions.keys import content_id, md5_hex, n_bytes, safe_folder_name
from tessella.operators import layout, tiling
from tessella.operators.delivery import write_files
from tessella.operators.repair import describe_repair, repair_splits
from tessella.session import read_table, work_dir


def _images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "images")


def _checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tiling.check_requests(read_table(spark, tables_dir, "split_requests"),
                                 _images(spark, tables_dir))


def read_images_checked_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded images sorted into 'ok', 'undecodable' and 'bad_layout'; bad ones quarantined."""
    out = work_dir(spark, "images_checked")
    tiling.check_images(_images(spark, tables_dir)).write.parquet(out + "/report")
    checked = spark.read.parquet(out + "/report")
    (checked.where(F.col("status") != "ok")
     .select("image_id", "origin", F.col("status").alias("reason"))
     .write.parquet(out + "/quarantine"))
    return checked.select("image_id", "status", "width", "height", "channels", "pixels_md5")


def validate_split_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every split request with its status and normalised format; bad ones quarantined."""
    out = work_dir(spark, "split_requests_checked")
    (_checked(spark, tables_dir).select("request_id", "image_id", "status", "format")
     .write.parquet(out + "/report"))
    checked = spark.read.parquet(out + "/report")
    checked.where(F.col("status") != "ok").write.parquet(out + "/quarantine")
    return checked


def crop_remainder_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tile size and dropped edge pixels of each usable request."""
    return tiling.crop_report(_checked(spark, tables_dir))


def tile_grid_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pixel rectangle and key of every cell of every usable request."""
    return tiling.grid_cells(_checked(spark, tables_dir))


def split_images_raw_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw pixels of every cell of every usable request, described."""
    codecs.ensure_codecs(spark)
    ok = tiling.grid_ok(_checked(spark, tables_dir)).select(
        "request_id", "image_id", "grid_rows", "grid_cols")
    tiles = tiling.split(ok, _images(spark, tables_dir))
    return tiles.select("request_id", "image_id", "zkey", "tile_row", "tile_col",
                        F.col("tile_width").alias("width"), F.col("tile_height").alias("height"),
                        "channels", n_bytes("pixels").alias("n_bytes"),
                        md5_hex("pixels").alias("pixels_md5"))


def duplicate_source_images_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of decodable images with identical pixels under different ids."""
    images = (_images(spark, tables_dir).where(F.col("width") > 0)
              .select("image_id", "width", "height", "channels",
                      content_id("pixels").alias("cid"), md5_hex("pixels").alias("pixels_md5"))
              .distinct())
    return (images.groupBy("cid", "width", "height", "channels")
            .agg(F.first("pixels_md5").alias("pixels_md5"),
                 F.count_distinct("image_id").alias("n_images"),
                 F.sort_array(F.collect_set("image_id")).alias("image_ids"))
            .where(F.col("n_images") >= 2)
            .select("pixels_md5", "width", "height", "channels", "n_images", "image_ids"))


def split_store_and_probe(images: DataFrame, store: str) -> DataFrame:
    """Cut decodable images of at least 4x4 pixels into 4x4 grids, store the raw tiles
    clustered by key under ``store``, and read tile 10 of each image back."""
    spark = images.sparkSession
    codecs.ensure_codecs(spark)
    usable = (images.where((F.col("width") >= 4) & (F.col("height") >= 4))
              .select("image_id").distinct()
              .withColumn("grid_rows", F.lit(4)).withColumn("grid_cols", F.lit(4)))
    tiles = tiling.split(usable, images).select(
        "image_id", "zkey", "tile_row", "tile_col", F.col("pixels").alias("payload"))
    sizes = images.groupBy("image_id").agg(F.max(F.length("pixels") / 16).cast("long").alias("n_bytes"))
    cells = usable.join(sizes, "image_id").select(
        "image_id", F.expr("explode(sequence(0L, 15L)) zkey"), "n_bytes")
    layout.write_ranges(tiles, store, keys=cells)
    back = spark.read.parquet(store).where(F.col("zkey") == 10)
    return back.select("image_id", n_bytes().alias("n_bytes"), md5_hex().alias("tile_md5"))


def split_store_and_probe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: 4x4 split of every image, clustered store, probe of key 10."""
    store = work_dir(spark, "split_store_probe") + "/tiles"
    return split_store_and_probe(_images(spark, tables_dir), store)


def split_images_to_archive(requests: DataFrame, images: DataFrame, root: str, n: int = 5
                            ) -> DataFrame:
    """Cut, key and encode the tiles of every valid request and store them as an archive in
    ``n`` sorted key ranges under ``root``/archive; invalid requests go to ``root``/rejected.
    Returns the stored tiles' descriptors, read back."""
    spark = requests.sparkSession
    codecs.ensure_codecs(spark)
    checked = tiling.check_requests(requests, images).persist()
    (checked.where(F.col("status") != "ok")
     .select("request_id", "image_id", F.col("status").alias("reason"))
     .write.parquet(f"{root}/rejected"))
    ok = checked.where(F.col("status") == "ok").select(
        "request_id", "image_id", "grid_rows", "grid_cols", "format")
    cut = tiling.split(ok, images)
    encoded = tiling.encode(cut).select(
        "request_id", "image_id", "zkey", "tile_row", "tile_col",
        F.col("tile_width").alias("width"), F.col("tile_height").alias("height"),
        F.col("tile_channels").alias("channels"), "format", "payload")
    # Ranges are chosen from the grids alone, so each image is cut and each tile encoded once.
    cells = tiling.grid_cells(checked.where(F.col("status") == "ok")).withColumn(
        "n_bytes", F.col("tile_width") * F.col("tile_height"))
    layout.write_ranges(encoded, f"{root}/archive", n, keys=cells)
    checked.unpersist()
    return spark.read.parquet(f"{root}/archive")


def split_images_to_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded tiles of every valid split request, stored as a range-clustered archive."""
    root = work_dir(spark, "split_to_archive")
    stored = split_images_to_archive(read_table(spark, tables_dir, "split_requests"),
                                     _images(spark, tables_dir), root)
    return stored.drop("payload")


def split_images_to_tile_files(requests: DataFrame, images: DataFrame, work: str,
                               root: str | None = None) -> DataFrame:
    """Write each tile of the latest valid request per (image, out_prefix) as a PNG file.

    ``path`` is ``out_prefix + image_id + '/' + zkey + '_img.png'``, and that's where the file
    is. Give ``root`` to write to another place: the file is then at ``root``/<path>, with the
    scheme of the path as a folder. Skipped requests are written to ``work``/skipped.
    """
    spark = requests.sparkSession
    codecs.ensure_codecs(spark)
    checked = tiling.check_requests(requests, images)
    usable = checked.where(F.col("status").isin("ok", "bad_format")
                           & F.col("out_prefix").isNotNull())
    latest = (usable.groupBy("image_id", "out_prefix")
              .agg(F.max_by("request_id", F.struct("requested_at", "request_id"))
                   .alias("request_id")))
    chosen = latest.join(checked.select("request_id", "grid_rows", "grid_cols"), "request_id")
    reason = (F.when(F.col("status").isin("ok", "bad_format") & F.col("out_prefix").isNull(),
                     "no_out_prefix")
              .when(F.col("status").isin("ok", "bad_format"), "superseded")
              .otherwise(F.col("status")))
    (checked.join(chosen.select("request_id"), "request_id", "left_anti")
     .select("request_id", "image_id", reason.alias("reason")).write.parquet(f"{work}/skipped"))
    cut = tiling.split(chosen, images)
    path = F.concat(F.col("out_prefix"), F.col("image_id"), F.lit("/"), F.col("zkey").cast("string"),
                    F.lit("_img.png"))
    # Under another root, '.' and '..' are encoded, so that no path can lead out of it.
    place = F.regexp_replace(F.regexp_replace("path", "^([A-Za-z][A-Za-z0-9+.-]*):/*", "$1/"),
                             r"(?<=^|/)(\.\.?)(?=/|$)", "%2E$1") if root else F.col("path")
    files = cut.select(
        "request_id", path.alias("path"), "image_id", "zkey", "tile_row", "tile_col",
        F.col("tile_width").alias("width"), F.col("tile_height").alias("height"), "channels",
        codecs.png_encode("pixels", "tile_width", "tile_height", "channels").alias("data")
    ).withColumn("rel_path", place)
    # One action writes every file; its per-file report is kept as a table.
    keep = [c for c in files.columns if c not in ("data", "rel_path")]
    write_files(files, root, keep=keep).write.parquet(f"{work}/written")
    # Decode the files as they are now, each by the task that has its row.
    at = F.concat(F.lit(f"{root.rstrip('/')}/" if root else ""), "rel_path")
    return spark.read.parquet(f"{work}/written").withColumn(
        "d", codecs.image_decode(codecs.read_file(at))).select(
        *keep, md5_hex("d.pixels").alias("pixels_md5"))


def split_images_to_tile_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One PNG file per tile of the latest valid request per image and output folder.

    Files are written beneath a work folder, as requests may name places that aren't there.
    """
    work = work_dir(spark, "split_to_files")
    return split_images_to_tile_files(read_table(spark, tables_dir, "split_requests"),
                                      _images(spark, tables_dir), work, f"{work}/files")


def repair_split_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell of finished splits, compared with its source image and repaired."""
    repaired = repair_splits(read_table(spark, tables_dir, "split_tiles"), _images(spark, tables_dir),
                             work_dir(spark, "repair_splits"))
    return describe_repair(repaired)


# Expected-result SQL (DuckDB, tables as views by name): what each job returns.

IMAGE_CHECKS_SQL = r"""
SELECT image_id, status, width, height, channels,
       CASE WHEN status = 'ok' THEN md5(pixels) END AS pixels_md5
FROM (SELECT *, CASE WHEN width <= 0 OR height <= 0 THEN 'undecodable'
                     WHEN channels NOT IN (1, 3, 4)
                       OR octet_length(pixels) <> width::BIGINT * height * channels
                     THEN 'bad_layout' ELSE 'ok' END AS status FROM (SELECT DISTINCT ON (image_id) * FROM images))
"""

REQUEST_CHECKS_SQL = r"""
SELECT request_id, image_id, status, format FROM (SELECT r.*, i.width, i.height, i.channels, i.pixels, CASE WHEN tile_format IS NULL THEN 'jpg' WHEN lower(trim(tile_format, ' ' || chr(9) || chr(13) || chr(10))) = 'jpeg' THEN 'jpg' ELSE lower(trim(tile_format, ' ' || chr(9) || chr(13) || chr(10))) END AS format,
   CASE WHEN i.image_id IS NULL THEN 'unknown_image'
        WHEN i.width <= 0 THEN 'undecodable_image'
        WHEN r.grid_rows IS NULL OR r.grid_cols IS NULL OR r.grid_rows < 1 OR r.grid_cols < 1
          THEN 'bad_grid'
        WHEN r.grid_rows > i.height OR r.grid_cols > i.width THEN 'grid_too_fine'
        WHEN CASE WHEN tile_format IS NULL THEN 'jpg' WHEN lower(trim(tile_format, ' ' || chr(9) || chr(13) || chr(10))) = 'jpeg' THEN 'jpg' ELSE lower(trim(tile_format, ' ' || chr(9) || chr(13) || chr(10))) END NOT IN ('jpg', 'png', 'raw') THEN 'bad_format'
        ELSE 'ok' END AS status
   FROM split_requests r LEFT JOIN (SELECT DISTINCT ON (image_id) * FROM images) i USING (image_id))
"""

CROP_REPORT_SQL = r"""
SELECT request_id, image_id, width // grid_cols AS tile_width, height // grid_rows AS tile_height,
  width % grid_cols AS dropped_cols, height % grid_rows AS dropped_rows,
  (width % grid_cols)::BIGINT * height + (height % grid_rows)::BIGINT * width
    - (width % grid_cols)::BIGINT * (height % grid_rows) AS dropped_pixels
FROM (SELECT * FROM (SELECT r.*, i.width, i.height, i.channels, i.pixels, CASE WHEN tile_format IS NULL THEN 'jpg' WHEN lower(trim(tile_format, ' ' || chr(9) || chr(13) || chr(10))) = 'jpeg' THEN 'jpg' ELSE lower(trim(tile_format, ' ' || chr(9) || chr(13) || chr(10))) END AS format,
   CASE WHEN i.image_id IS NULL THEN 'unknown_image'
        WHEN i.width <= 0 THEN 'undecodable_image'
        WHEN r.grid_rows IS NULL OR r.grid_cols IS NULL OR r.grid_rows < 1 OR r.grid_cols < 1
          THEN 'bad_grid'
        WHEN r.grid_rows > i.height OR r.grid_cols > i.width THEN 'grid_too_fine'
        WHEN CASE WHEN tile_format IS NULL THEN 'jpg' WHEN lower(trim(tile_format, ' ' || chr(9) || chr(13) || chr(10))) = 'jpeg' THEN 'jpg' ELSE lower(trim(tile_format, ' ' || chr(9) || chr(13) || chr(10))) END NOT IN ('jpg', 'png', 'raw') THEN 'bad_format'
        ELSE 'ok' END AS status
   FROM split_requests r LEFT JOIN (SELECT DISTINCT ON (image_id) * FROM images) i USING (image_id)) WHERE status IN ('ok', 'bad_format'))
"""

GRID_CELLS_SQL = r"""
SELECT request_id, image_id, tile_row, tile_col, list_sum([(((tile_row::BIGINT >> i) & 1) << (2 * i + 1)) | (((tile_col::BIGINT >> i) & 1) << (2 * i)) for i in range(31)])::BIGINT AS zkey,
  tile_col * tile_width AS x0, tile_row * tile_height AS y0, tile_width, tile_height
FROM (SELECT u.*, r.tile_row::INT AS tile_row, c.tile_col::INT AS tile_col,
     (u.width // u.grid_cols)::INT AS tile_width, (u.height // u.grid_rows)::INT AS tile_height
   FROM (SELECT * FROM (SELECT r.*, i.width, i.height, i.channels, i.pixels, CASE WHEN tile_format IS NULL THEN 'jpg' WHEN lower(trim(tile_format, ' ' || chr(9) || chr(13) || chr(10))) = 'jpeg' THEN 'jpg' ELSE lower(trim(tile_format, ' ' || chr(9) || chr(13) || chr(10))) END AS format,
   CASE WHEN i.image_id IS NULL THEN 'unknown_image'
        WHEN i.width <= 0 THEN 'undecodable_image'
        WHEN r.grid_rows IS NULL OR r.grid_cols IS NULL OR r.grid_rows < 1 OR r.grid_cols < 1
          THEN 'bad_grid'
        WHEN r.grid_rows > i.height OR r.grid_cols > i.width THEN 'grid_too_fine'
        WHEN CASE WHEN tile_format IS NULL THEN 'jpg' WHEN lower(trim(tile_format, ' ' || chr(9) || chr(13) || chr(10))) = 'jpeg' THEN 'jpg' ELSE lower(trim(tile_format, ' ' || chr(9) || chr(13) || chr(10))) END NOT IN ('jpg', 'png', 'raw') THEN 'bad_format'
        ELSE 'ok' END AS status
   FROM split_requests r LEFT JOIN (SELECT DISTINCT ON (image_id) * FROM images) i USING (image_id)) WHERE status IN ('ok', 'bad_format')) u, range(u.grid_rows) r(tile_row), range(u.grid_cols) c(tile_col))
"""

RAW_TILES_SQL = r"""
SELECT request_id, image_id, list_sum([(((tile_row::BIGINT >> i) & 1) << (2 * i + 1)) | (((tile_col::BIGINT >> i) & 1) << (2 * i)) for i in range(31)])::BIGINT AS zkey, tile_row, tile_col, tile_width AS width,
  tile_height AS height, channels, tile_width * tile_height * channels AS n_bytes,
  md5(unhex((SELECT string_agg(substr(hex(pixels),
      2 * (((tile_row * tile_height + j)::BIGINT * width + tile_col * tile_width) * channels) + 1,
      2 * tile_width * channels), '' ORDER BY j)
   FROM range(tile_height) t(j)))) AS pixels_md5
FROM (SELECT u.*, r.tile_row::INT AS tile_row, c.tile_col::INT AS tile_col,
     (u.width // u.grid_cols)::INT AS tile_width, (u.height // u.grid_rows)::INT AS tile_height
   FROM (SELECT * FROM (SELECT r.*, i.width, i.height, i.channels, i.pixels, CASE WHEN tile_format IS NULL THEN 'jpg' WHEN lower(trim(tile_format, ' ' || chr(9) || chr(13) || chr(10))) = 'jpeg' THEN 'jpg' ELSE lower(trim(tile_format, ' ' || chr(9) || chr(13) || chr(10))) END AS format,
   CASE WHEN i.image_id IS NULL THEN 'unknown_image'
        WHEN i.width <= 0 THEN 'undecodable_image'
        WHEN r.grid_rows IS NULL OR r.grid_cols IS NULL OR r.grid_rows < 1 OR r.grid_cols < 1
          THEN 'bad_grid'
        WHEN r.grid_rows > i.height OR r.grid_cols > i.width THEN 'grid_too_fine'
        WHEN CASE WHEN tile_format IS NULL THEN 'jpg' WHEN lower(trim(tile_format, ' ' || chr(9) || chr(13) || chr(10))) = 'jpeg' THEN 'jpg' ELSE lower(trim(tile_format, ' ' || chr(9) || chr(13) || chr(10))) END NOT IN ('jpg', 'png', 'raw') THEN 'bad_format'
        ELSE 'ok' END AS status
   FROM split_requests r LEFT JOIN (SELECT DISTINCT ON (image_id) * FROM images) i USING (image_id)) WHERE status IN ('ok', 'bad_format')) u, range(u.grid_rows) r(tile_row), range(u.grid_cols) c(tile_col))
"""

PROBED_TILES_SQL = r"""
SELECT image_id, (width // 4) * (height // 4) * channels AS n_bytes,
  md5(unhex((SELECT string_agg(substr(hex(pixels),
      2 * (((3 * (height // 4) + j)::BIGINT * width) * channels) + 1,
      2 * (width // 4) * channels), '' ORDER BY j) FROM range(height // 4) t(j)))) AS tile_md5
FROM (SELECT DISTINCT ON (image_id) * FROM images) WHERE width >= 4 AND height >= 4
"""

ARCHIVED_SPLITS_SQL = r"""
SELECT request_id, image_id, list_sum([(((tile_row::BIGINT >> i) & 1) << (2 * i + 1)) | (((tile_col::BIGINT >> i) & 1) << (2 * i)) for i in range(31)])::BIGINT AS zkey, tile_row, tile_col, tile_width AS width,
  tile_height AS height, CASE WHEN format = 'jpg' AND channels = 4 THEN 3 ELSE channels END
    AS channels, format
FROM (SELECT u.*, r.tile_row::INT AS tile_row, c.tile_col::INT AS tile_col,
     (u.width // u.grid_cols)::INT AS tile_width, (u.height // u.grid_rows)::INT AS tile_height
   FROM (SELECT * FROM (SELECT r.*, i.width, i.height, i.channels, i.pixels, CASE WHEN tile_format IS NULL THEN 'jpg' WHEN lower(trim(tile_format, ' ' || chr(9) || chr(13) || chr(10))) = 'jpeg' THEN 'jpg' ELSE lower(trim(tile_format, ' ' || chr(9) || chr(13) || chr(10))) END AS format,
   CASE WHEN i.image_id IS NULL THEN 'unknown_image'
        WHEN i.width <= 0 THEN 'undecodable_image'
        WHEN r.grid_rows IS NULL OR r.grid_cols IS NULL OR r.grid_rows < 1 OR r.grid_cols < 1
          THEN 'bad_grid'
        WHEN r.grid_rows > i.height OR r.grid_cols > i.width THEN 'grid_too_fine'
        WHEN CASE WHEN tile_format IS NULL THEN 'jpg' WHEN lower(trim(tile_format, ' ' || chr(9) || chr(13) || chr(10))) = 'jpeg' THEN 'jpg' ELSE lower(trim(tile_format, ' ' || chr(9) || chr(13) || chr(10))) END NOT IN ('jpg', 'png', 'raw') THEN 'bad_format'
        ELSE 'ok' END AS status
   FROM split_requests r LEFT JOIN (SELECT DISTINCT ON (image_id) * FROM images) i USING (image_id)) WHERE status IN ('ok', 'bad_format')) u, range(u.grid_rows) r(tile_row), range(u.grid_cols) c(tile_col)) WHERE status = 'ok'
"""

SPLIT_FILES_SQL = r"""
WITH chosen AS (
  SELECT arg_max(request_id, (requested_at, request_id)) AS request_id
  FROM (SELECT * FROM (SELECT r.*, i.width, i.height, i.channels, i.pixels, CASE WHEN tile_format IS NULL THEN 'jpg' WHEN lower(trim(tile_format, ' ' || chr(9) || chr(13) || chr(10))) = 'jpeg' THEN 'jpg' ELSE lower(trim(tile_format, ' ' || chr(9) || chr(13) || chr(10))) END AS format,
   CASE WHEN i.image_id IS NULL THEN 'unknown_image'
        WHEN i.width <= 0 THEN 'undecodable_image'
        WHEN r.grid_rows IS NULL OR r.grid_cols IS NULL OR r.grid_rows < 1 OR r.grid_cols < 1
          THEN 'bad_grid'
        WHEN r.grid_rows > i.height OR r.grid_cols > i.width THEN 'grid_too_fine'
        WHEN CASE WHEN tile_format IS NULL THEN 'jpg' WHEN lower(trim(tile_format, ' ' || chr(9) || chr(13) || chr(10))) = 'jpeg' THEN 'jpg' ELSE lower(trim(tile_format, ' ' || chr(9) || chr(13) || chr(10))) END NOT IN ('jpg', 'png', 'raw') THEN 'bad_format'
        ELSE 'ok' END AS status
   FROM split_requests r LEFT JOIN (SELECT DISTINCT ON (image_id) * FROM images) i USING (image_id)) WHERE status IN ('ok', 'bad_format')) WHERE out_prefix IS NOT NULL GROUP BY image_id, out_prefix)
SELECT request_id, out_prefix || image_id || '/' || list_sum([(((tile_row::BIGINT >> i) & 1) << (2 * i + 1)) | (((tile_col::BIGINT >> i) & 1) << (2 * i)) for i in range(31)])::BIGINT || '_img.png' AS path, image_id,
  list_sum([(((tile_row::BIGINT >> i) & 1) << (2 * i + 1)) | (((tile_col::BIGINT >> i) & 1) << (2 * i)) for i in range(31)])::BIGINT AS zkey, tile_row, tile_col, tile_width AS width, tile_height AS height, channels,
  md5(unhex((SELECT string_agg(substr(hex(pixels),
      2 * (((tile_row * tile_height + j)::BIGINT * width + tile_col * tile_width) * channels) + 1,
      2 * tile_width * channels), '' ORDER BY j)
   FROM range(tile_height) t(j)))) AS pixels_md5
FROM (SELECT u.*, r.tile_row::INT AS tile_row, c.tile_col::INT AS tile_col,
     (u.width // u.grid_cols)::INT AS tile_width, (u.height // u.grid_rows)::INT AS tile_height
   FROM (SELECT * FROM (SELECT r.*, i.width, i.height, i.channels, i.pixels, CASE WHEN tile_format IS NULL THEN 'jpg' WHEN lower(trim(tile_format, ' ' || chr(9) || chr(13) || chr(10))) = 'jpeg' THEN 'jpg' ELSE lower(trim(tile_format, ' ' || chr(9) || chr(13) || chr(10))) END AS format,
   CASE WHEN i.image_id IS NULL THEN 'unknown_image'
        WHEN i.width <= 0 THEN 'undecodable_image'
        WHEN r.grid_rows IS NULL OR r.grid_cols IS NULL OR r.grid_rows < 1 OR r.grid_cols < 1
          THEN 'bad_grid'
        WHEN r.grid_rows > i.height OR r.grid_cols > i.width THEN 'grid_too_fine'
        WHEN CASE WHEN tile_format IS NULL THEN 'jpg' WHEN lower(trim(tile_format, ' ' || chr(9) || chr(13) || chr(10))) = 'jpeg' THEN 'jpg' ELSE lower(trim(tile_format, ' ' || chr(9) || chr(13) || chr(10))) END NOT IN ('jpg', 'png', 'raw') THEN 'bad_format'
        ELSE 'ok' END AS status
   FROM split_requests r LEFT JOIN (SELECT DISTINCT ON (image_id) * FROM images) i USING (image_id)) WHERE status IN ('ok', 'bad_format')) u, range(u.grid_rows) r(tile_row), range(u.grid_cols) c(tile_col)) WHERE request_id IN (SELECT request_id FROM chosen)
"""

DUPLICATE_IMAGES_SQL = r"""
SELECT md5(pixels) AS pixels_md5, width, height, channels, count(DISTINCT image_id) AS n_images,
       list_sort(list_distinct(list(image_id))) AS image_ids
FROM (SELECT DISTINCT ON (image_id) * FROM images WHERE width > 0)
GROUP BY pixels, width, height, channels HAVING count(DISTINCT image_id) >= 2
"""
