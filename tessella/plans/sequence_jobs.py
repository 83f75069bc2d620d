"""Jobs that fill key/bytes sequence archives: from tile folders, split requests and LZF exchanges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions import codecs
from tessella.functions.keys import md5_hex, n_bytes
from tessella.operators import tiling
from tessella.session import full_uri, read_table, work_dir
from tessella.sources import sequence, tile_folders

EXCHANGE_ROOT = "file:/srv/exchange/"
#: Part files of archives that are sorted rather than cut into a given number of ranges.
SORTED_BYTES, SORTED_PARTS = 512 << 20, 200


def archive_folder(spark: SparkSession, folder: str, out: str, ranged: bool = True, n: int = 5
                   ) -> DataFrame:
    """Stores the PNG files of every tile set in ``folder`` as a sequence archive per set.

    With ``ranged`` each archive has ``n`` key ranges at most. Otherwise it's sorted by key, in
    one file or, from half a gigabyte on, in several that follow each other. Bytes are kept as
    they are; each file is read once, by the task that writes it, so no bytes are shuffled.
    Folders are listed once, so archives and skipped files make up one state of ``folder``.
    Returns the files that aren't stored, with their reason; it's kept in ``out``/_skipped/files.
    """
    root = full_uri(spark, folder)
    listing = work_dir(spark, "folder_listing") + "/files"
    # Folders are listed by a task each; rebalanced, their files make up tables of a useful size.
    tile_folders.sorted_out(tile_folders.list_sets(spark, root), root, ".png").hint(
        "rebalance").write.parquet(listing)
    files = spark.read.parquet(listing)
    stored = files.where("status = 'stored'").select(
        "image_id", "zkey", "path", F.col("length").alias("n_bytes"))
    sequence.write_archives(stored, out, n if ranged else SORTED_PARTS,
                            None if ranged else SORTED_BYTES, keys=stored,
                            payload=codecs.read_file("path").alias("payload"))
    files.where("status != 'stored'").select("path", "image_id", F.col("status").alias("reason")
                                             ).write.parquet(f"{out}/_skipped/files")
    return spark.read.parquet(f"{out}/_skipped/files")


def describe_parts(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the archives under ``root``, described, with its part file's number."""
    return sequence.read_archives(spark, root, parts=True).select(
        "image_id", "zkey", n_bytes().cast("long").alias("n_bytes"),
        md5_hex().alias("payload_md5"), F.col("part").alias("range_id"))


def archive_splits(requests: DataFrame, images: DataFrame, root: str, n: int = 5) -> DataFrame:
    """Cuts each valid request's image, and stores its tiles as JPEG: an archive per request.

    Archives lie in ``root``/archives, named by request_id, in ``n`` key ranges at most. Invalid
    requests go to ``root``/rejected with their reason. Ranges are chosen from the grids alone,
    so every image is cut and every tile encoded once. Returns the records as read back, decoded.
    """
    spark = requests.sparkSession
    codecs.ensure_codecs(spark)
    checked = tiling.check_requests(requests, images)
    valid = F.col("status").isin("ok", "bad_format")
    checked.where(~valid).select("request_id", "image_id", F.col("status").alias("reason")
                                 ).write.parquet(f"{root}/rejected")
    named = F.col("request_id").cast("string").alias("image_id")
    keys = tiling.grid_cells(checked).select(
        named, "zkey", (F.col("tile_width") * F.col("tile_height")).alias("n_bytes"))
    tiles = tiling.split(checked.where(valid).select(
        "request_id", "image_id", "grid_rows", "grid_cols"), images)
    encoded = tiles.select(named, "zkey", codecs.jpeg_encode(
        "pixels", "tile_width", "tile_height", "channels").alias("payload"))
    sequence.write_archives(encoded, f"{root}/archives", n, keys=keys)
    back = sequence.read_archives(spark, f"{root}/archives", parts=True).withColumn(
        "d", codecs.image_decode("payload"))
    ids = checked.where(valid).select("request_id", F.col("image_id").alias("source"))
    return back.withColumn("request_id", F.col("image_id").cast("long")).join(ids, "request_id").select(
        "request_id", F.col("source").alias("image_id"), "zkey", "d.width", "d.height", "d.channels",
        codecs.mean_luma("d.pixels", "d.channels").alias("mean_luma"), F.col("part").alias("range_id"))


def archive_splits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid split request's tiles as JPEG in a sequence archive of its own, read back."""
    return archive_splits(read_table(spark, tables_dir, "split_requests"),
                          read_table(spark, tables_dir, "images"), work_dir(spark, "archive_splits"))


def restore_exchange(listing: DataFrame, root: str, out: str, n: int = 5) -> DataFrame:
    """Unwraps LZF tile files and archives their images: a sequence archive per exchange folder.

    One row per file with its status: 'bad_name', 'out_of_range', 'corrupt' (no whole LZF stream),
    'undecodable' (no whole image) or 'stored'. Files that aren't stored are set aside with their
    bytes in ``out``/quarantine. Every file is unwrapped and decoded once.
    """
    spark = listing.sparkSession
    codecs.ensure_codecs(spark)
    files = tile_folders.keyed(listing, root, ".lzf").withColumn(
        "raw", codecs.lzf_decompress("content")).withColumn("d", codecs.image_decode("raw"))
    named = F.col("status") == "stored"
    status = F.when(~named, F.col("status")).when(F.col("raw").isNull(), "corrupt").when(
        F.col("d").isNull(), "undecodable").otherwise("stored")
    files.withColumn("status", status).select(
        "path", "image_id", "status", F.when(F.col("status") == "stored", F.col("zkey")).alias("zkey"),
        F.when(F.col("status") == "stored", F.col("raw")).otherwise(F.col("content")).alias("payload"),
        "d.width", "d.height").write.parquet(f"{out}/files")
    done = spark.read.parquet(f"{out}/files")
    stored = F.col("status") == "stored"
    sequence.write_archives(done.where(stored), f"{out}/archives", n)
    done.where(~stored).select("path", "image_id", F.col("status").alias("reason"), "payload"
                               ).write.parquet(f"{out}/quarantine")
    only = lambda c: F.when(stored, c)
    return done.select(
        "path", "image_id", "status", "zkey", only(n_bytes().cast("long")).alias("n_bytes"),
        only(md5_hex()).alias("payload_md5"), only(F.col("width")).alias("width"),
        only(F.col("height")).alias("height"))


def restore_exchange_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every LZF-wrapped tile file of the exchange folders: archived, or set aside with a reason."""
    return restore_exchange(read_table(spark, tables_dir, "lzf_files"), EXCHANGE_ROOT,
                            work_dir(spark, "restore_exchange"))
