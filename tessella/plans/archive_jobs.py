"""Jobs over the tile archive (the ``tiles`` table): reports, lookups and layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.operators import archive, layout
from tessella.operators.delivery import no_action, visit
from tessella.session import read_table, work_dir


def _tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tiles")


def count_tiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of archive records, repeats included."""
    return archive.count_tiles(_tiles(spark, tables_dir))


def count_tiles_by_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and distinct payloads under each key."""
    return archive.count_by_key(_tiles(spark, tables_dir))


def lookup_tile_job(spark: SparkSession, tables_dir: str, zkey: int = 10) -> DataFrame:
    """Every payload stored under ``zkey``, in every image."""
    return archive.lookup(_tiles(spark, tables_dir), zkey)


def tile_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, format, length and checksum of every record."""
    return archive.manifest(_tiles(spark, tables_dir))


def tile_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length and checksum of every payload, keys dropped."""
    return archive.payloads(_tiles(spark, tables_dir))


def image_tile_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per image: records, distinct keys, bytes, key span and formats."""
    return archive.image_summary(_tiles(spark, tables_dir))


def format_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and bytes per payload format, joined with the format table."""
    return archive.format_summary(_tiles(spark, tables_dir),
                                  read_table(spark, tables_dir, "tile_formats"))


def top_images_by_bytes_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` images taking the most archive bytes."""
    return archive.top_images_by_bytes(_tiles(spark, tables_dir), k)


def duplicate_key_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys holding several records, and whether their payloads differ."""
    return archive.duplicate_keys(_tiles(spark, tables_dir))


def content_duplicate_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads stored under two or more keys."""
    return archive.content_duplicates(_tiles(spark, tables_dir))


def decode_tile_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid row and column of every distinct non-negative key."""
    return archive.decode_keys(_tiles(spark, tables_dir))


def z_order_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-order key of every distinct stored (tile_row, tile_col)."""
    return archive.z_order_keys(_tiles(spark, tables_dir))


def region_tile_query_job(spark: SparkSession, tables_dir: str, rows=(2, 5), cols=(1, 6)
                          ) -> DataFrame:
    """Records whose key decodes into the given rectangle of grid cells."""
    return archive.region(_tiles(spark, tables_dir), rows, cols)


def grid_coverage_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing grid cells per gridded image."""
    return archive.grid_coverage(_tiles(spark, tables_dir))


def approx_distinct_tile_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct keys per image."""
    return archive.approx_distinct_keys(_tiles(spark, tables_dir))


def approx_payload_size_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate payload length quantiles per format."""
    return archive.approx_size_quantiles(_tiles(spark, tables_dir))


def approx_range_bounds_job(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """``n`` sampled key ranges of roughly equal size, with their bounds and row counts.

    Only the key columns are range-partitioned; payloads never move.
    """
    return layout.sampled_range_bounds(_tiles(spark, tables_dir), n)


def union_tile_sets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive and the put log as one bag of tiles."""
    return archive.union_tile_sets(_tiles(spark, tables_dir),
                                   read_table(spark, tables_dir, "tile_log"))


def range_layout_tiles_job(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Write the archive as ``n`` sorted key ranges, one file each; rows with their range."""
    out = work_dir(spark, "range_layout") + "/store"
    layout.write_ranges(_tiles(spark, tables_dir), out, n)
    stored = layout.range_ids(layout.read_with_files(spark, out))
    return stored.select("image_id", "zkey", F.length("payload").alias("n_bytes"),
                         F.md5("payload").alias("payload_md5"), "range_id")


def write_clustered_tile_store_job(spark: SparkSession, tables_dir: str, n: int | None = None
                                   ) -> DataFrame:
    """Write the archive as a key-clustered Parquet store and read it back."""
    out = work_dir(spark, "clustered_store") + "/store"
    layout.write_ranges(_tiles(spark, tables_dir), out, n)
    return archive.describe(spark.read.parquet(out), "image_id", "zkey", "format")


def sort_tiles_by_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a globally sorted copy and number its rows in stored order."""
    out = work_dir(spark, "sorted_copy") + "/store"
    layout.write_sorted_copy(_tiles(spark, tables_dir), out)
    stored = layout.positions_in_copy(layout.read_with_files(spark, out))
    return stored.select("position", "image_id", "zkey", F.length("payload").alias("n_bytes"),
                         F.md5("payload").alias("payload_md5"))


def fetch_tiles_in_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records in key order with their arrival position (see :func:`fetch_tiles`)."""
    described = archive.describe(_tiles(spark, tables_dir), "image_id", "zkey")
    return layout.ordered_with_positions(described).select(
        "position", "image_id", "zkey", "n_bytes", "payload_md5")


def fetch_tiles(tiles: DataFrame):
    """Iterate all records in ascending key order on the driver, one partition at a time."""
    return layout.sort_tiles(tiles).toLocalIterator(prefetchPartitions=False)


def visit_all_tiles_job(spark: SparkSession, tables_dir: str, fn=no_action) -> DataFrame:
    """Run ``fn`` on every record on the executors; rows and bytes visited."""
    return visit(_tiles(spark, tables_dir), fn)


# Expected-result SQL (DuckDB, tables as views by name): what each job returns.

TILE_COUNT_SQL = r"""
SELECT count(*) AS n FROM tiles
"""

RECORDS_PER_KEY_SQL = r"""
SELECT image_id, zkey, count(*) AS n, count(DISTINCT payload) AS n_payloads
FROM tiles GROUP BY image_id, zkey
"""

KEY_10_RECORDS_SQL = r"""
SELECT image_id, zkey, octet_length(payload) AS n_bytes, md5(payload) AS payload_md5 FROM tiles WHERE zkey = 10
"""

TILE_MANIFEST_SQL = r"""
SELECT image_id, zkey, format, octet_length(payload) AS n_bytes, md5(payload) AS payload_md5 FROM tiles
"""

PAYLOAD_DESCRIPTORS_SQL = r"""
SELECT octet_length(payload) AS n_bytes, md5(payload) AS payload_md5 FROM tiles
"""

IMAGE_SUMMARY_SQL = r"""
SELECT image_id, count(*) AS rows, count(DISTINCT zkey) AS keys,
       sum(octet_length(payload)) AS total_bytes, min(zkey) AS min_zkey, max(zkey) AS max_zkey,
       coalesce(list_sort(list_distinct(list(format) FILTER (WHERE format IS NOT NULL))), [])
         AS formats
FROM tiles GROUP BY image_id
"""

FORMAT_SUMMARY_SQL = r"""
SELECT t.format, f.format IS NOT NULL AS known, f.extension, f.lossy, t.rows, t.total_bytes
FROM (SELECT format, count(*) AS rows, sum(octet_length(payload)) AS total_bytes
      FROM tiles GROUP BY format) t
LEFT JOIN tile_formats f ON t.format = f.format
"""

TOP_IMAGES_SQL = r"""
SELECT rank, image_id, total_bytes, rows FROM (
  SELECT row_number() OVER (ORDER BY total_bytes DESC, image_id) AS rank, *
  FROM (SELECT image_id, sum(octet_length(payload)) AS total_bytes, count(*) AS rows
        FROM tiles GROUP BY image_id))
WHERE rank <= 10
"""

REPEATED_KEYS_SQL = r"""
SELECT image_id, zkey, count(*) AS n_rows, count(DISTINCT payload) AS n_payloads,
       bool_and(tile_row IS NULL AND tile_col IS NULL AND grid_rows IS NULL
                AND grid_cols IS NULL AND width IS NULL AND height IS NULL
                AND channels IS NULL AND format IS NULL) AS legacy
FROM tiles GROUP BY image_id, zkey HAVING count(*) > 1
"""

SHARED_PAYLOADS_SQL = r"""
SELECT md5(payload) AS payload_md5, octet_length(payload) AS n_bytes,
       count(DISTINCT (image_id, zkey)) AS n_keys, count(*) AS n_rows
FROM tiles GROUP BY payload HAVING count(DISTINCT (image_id, zkey)) >= 2
"""

DECODED_KEYS_SQL = r"""
SELECT DISTINCT image_id, zkey, list_sum([((zkey >> (2 * i + 1)) & 1) << i for i in range(31)])::BIGINT AS tile_row, list_sum([((zkey >> (2 * i)) & 1) << i for i in range(32)])::BIGINT AS tile_col
FROM tiles WHERE zkey >= 0
"""

CELL_KEYS_SQL = r"""
SELECT DISTINCT tile_row, tile_col, list_sum([(((tile_row::BIGINT >> i) & 1) << (2 * i + 1)) | (((tile_col::BIGINT >> i) & 1) << (2 * i)) for i in range(31)])::BIGINT AS zkey
FROM tiles WHERE tile_row IS NOT NULL AND tile_col IS NOT NULL
"""

REGION_TILES_SQL = r"""
SELECT image_id, zkey, tile_row, tile_col, n_bytes, payload_md5 FROM (
  SELECT image_id, zkey, list_sum([((zkey >> (2 * i + 1)) & 1) << i for i in range(31)])::BIGINT AS tile_row, list_sum([((zkey >> (2 * i)) & 1) << i for i in range(32)])::BIGINT AS tile_col, octet_length(payload) AS n_bytes, md5(payload) AS payload_md5
  FROM tiles WHERE zkey >= 0)
WHERE tile_row BETWEEN 2 AND 5 AND tile_col BETWEEN 1 AND 6
"""

GRID_COVERAGE_SQL = r"""
SELECT image_id,
  CASE WHEN ok THEN 'ok' ELSE 'inconsistent' END AS status,
  CASE WHEN ok THEN gr END AS grid_rows, CASE WHEN ok THEN gc END AS grid_cols,
  CASE WHEN ok THEN gr::BIGINT * gc END AS expected,
  CASE WHEN ok THEN present END AS present,
  CASE WHEN ok THEN gr::BIGINT * gc - present END AS missing
FROM (
  SELECT image_id, min(grid_rows) AS gr, min(grid_cols) AS gc,
         min(grid_rows) = max(grid_rows) AND min(grid_cols) = max(grid_cols) AS ok,
         count(DISTINCT CASE WHEN tile_row BETWEEN 0 AND grid_rows - 1
                              AND tile_col BETWEEN 0 AND grid_cols - 1
                             THEN (tile_row, tile_col) END) AS present
  FROM tiles WHERE grid_rows IS NOT NULL AND grid_cols IS NOT NULL GROUP BY image_id)
"""

TILE_BAG_SQL = r"""
SELECT 'tiles' AS source, image_id, zkey, format, octet_length(payload) AS n_bytes, md5(payload) AS payload_md5 FROM tiles
UNION ALL
SELECT 'tile_log' AS source, image_id, zkey, format, octet_length(payload) AS n_bytes, md5(payload) AS payload_md5 FROM tile_log
"""

STORED_TILES_SQL = r"""
SELECT image_id, zkey, format, octet_length(payload) AS n_bytes, md5(payload) AS payload_md5 FROM tiles
"""

VISIT_TOTALS_SQL = r"""
SELECT count(*) AS n_rows, coalesce(sum(octet_length(payload)), 0) AS total_bytes FROM tiles
"""
