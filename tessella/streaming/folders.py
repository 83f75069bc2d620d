"""Incremental ingest of tile folders as files arrive.

The listing is read as a stream (Spark's ``binaryFile`` source over a real
root, or a Parquet listing table). Every micro-batch is keyed like a batch
ingest; accepted files are appended to the archive and rejected ones to a
quarantine, each batch under its own folder. A file listed again is recognised by
its path there and never stored twice, and the checkpoint makes a restart resume
exactly where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.keys import md5_hex, n_bytes
from tessella.sources import tile_folders
from tessella.streaming.puts import _batch_path, _read_batches, _run, stream_table, unseen

ARCHIVE_SCHEMA = ("path string, image_id string, zkey bigint, n_bytes bigint, "
                  "payload_md5 string, payload binary")


def ingest_stream(listing: DataFrame, root: str, out: str, checkpoint: str,
                  suffix: str = ".png", until_done: bool = True):
    """Append accepted tile files of the ``listing`` stream to ``out``/archive, once each."""
    def write(batch: DataFrame, batch_id: int) -> None:
        keyed = unseen(tile_folders.keyed(batch, root, suffix), batch_id, "path", f"{out}/archive",
                       f"{out}/rejected").persist()
        (keyed.where(F.col("status") == "stored")
         .select("path", "image_id", "zkey", n_bytes("content").cast("long").alias("n_bytes"),
                 md5_hex("content").alias("payload_md5"), F.col("content").alias("payload"))
         .write.mode("overwrite").parquet(_batch_path(f"{out}/archive", batch_id)))
        (keyed.where(F.col("status") != "stored")
         .select("path", "image_id", F.col("status").alias("reason"))
         .write.mode("overwrite").parquet(_batch_path(f"{out}/rejected", batch_id)))
        keyed.unpersist()

    return _run(listing.writeStream.foreachBatch(write), checkpoint, until_done)


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """The archive written by :func:`ingest_stream`."""
    return _read_batches(spark, f"{out}/archive", ARCHIVE_SCHEMA)


def incremental_folder_ingest_job(spark: SparkSession, tables_dir: str,
                                  root: str = "file:/srv/tilesets/", out: str | None = None
                                  ) -> DataFrame:
    """Stream the tile-file listing into the archive; one row per stored file."""
    from tessella.session import work_dir

    out = out or work_dir(spark, "incremental_ingest")
    ingest_stream(stream_table(spark, tables_dir, "tile_files"), root, out, f"{out}/checkpoint")
    return read_ingested(spark, out).select("path", "image_id", "zkey", "n_bytes",
                                            "payload_md5")


# Expected-result SQL (DuckDB, tables as views by name): what each job returns.

INGESTED_FILES_SQL = r"""
SELECT path, image_id, ktext::BIGINT AS zkey, octet_length(content)::BIGINT AS n_bytes,
  md5(content) AS payload_md5
FROM (SELECT *, regexp_extract(name, '^([+-]?[0-9]+)_', 1) AS ktext,
     CASE WHEN regexp_extract(name, '^([+-]?[0-9]+)_', 1) = '' THEN 'bad_name'
          WHEN length(ltrim(ltrim(ltrim(regexp_extract(name, '^([+-]?[0-9]+)_', 1), '+'), '-'),
                      '0')) > 18
            OR regexp_extract(name, '^([+-]?[0-9]+)_', 1)::HUGEINT
               NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range'
          ELSE 'stored' END AS status
   FROM (SELECT *, regexp_extract(path, '^file:/srv/tilesets/([^/]+)/[^/]+$', 1) AS image_id,
     regexp_extract(path, '([^/]*)$', 1) AS name
   FROM tile_files
   WHERE regexp_full_match(path, 'file:/srv/tilesets/[^/]+/[^/]+') AND length > 0
     AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
     AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.'))) WHERE ends_with(name, '.png') AND status = 'stored'
"""
