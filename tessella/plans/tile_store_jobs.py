"""Jobs over the lasting tile store: stream puts in, answer gets, push what it lacks, find regions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.keys import md5_hex, n_bytes, valid_store_key, z_col, z_ranges, z_row
from tessella.operators.layout import KEY, range_partition
from tessella.operators.putlog import parse_requests
from tessella.session import read_table, work_dir
from tessella.sources.tile_store import TileStore

log = logging.getLogger(__name__)


def stream_puts(puts: DataFrame, store: TileStore, checkpoint: str, writer: str = "puts") -> None:
    """Stores a stream of puts up to its present end; resumes where an earlier run stopped.

    The store itself knows which arrival numbers and batches it holds, so the stream keeps no
    state that would grow with the log.
    """
    def write(batch: DataFrame, number: int) -> None:
        store.put(batch, writer, number)

    query = (puts.writeStream.foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def answer_gets(requests: DataFrame, store: TileStore) -> DataFrame:
    """Each request with what the store holds first under its key: 'hit', 'miss' or 'bad_request'.

    First is the put with the smallest seq; tiles pushed from the archive came before any put of
    their key. Payloads are read for requested keys only, once for each key.
    """
    asked = parse_requests(requests)
    keys = asked.where(~F.col("bad")).select(*KEY).distinct()
    found = store.read().join(keys, KEY).groupBy(*KEY).agg(F.min(F.struct(
        F.col("seq").isNotNull(), "seq", n_bytes().alias("n_bytes"),
        md5_hex().alias("payload_md5"))).alias("first"))
    answers = asked.where(~F.col("bad")).join(found, KEY, "left").unionByName(
        asked.where("bad"), allowMissingColumns=True)
    return answers.select(
        "request_id", "image_id", "zkey",
        F.when(F.col("bad"), "bad_request").when(F.col("first").isNull(), "miss").otherwise("hit")
        .alias("status"), "first.seq", "first.n_bytes", "first.payload_md5")


def serve_and_compact(requests: DataFrame, store: TileStore, files: int | None = None) -> DataFrame:
    """The answers to all requests before and after the store is compacted, side by side."""
    root = work_dir(requests.sparkSession, "tile_store_answers")
    answer_gets(requests, store).write.parquet(f"{root}/before")
    store.compact(files)
    after = answer_gets(requests, store).select(
        "request_id", F.col("seq").alias("compacted_seq"),
        F.col("payload_md5").alias("compacted_md5"))
    return requests.sparkSession.read.parquet(f"{root}/before").join(after, "request_id")


def push_missing(tiles: DataFrame, store: TileStore) -> DataFrame:
    """Adds the archived tiles whose keys the store lacks; returns them as the store holds them.

    All are added in one commit: after a failed run the store is as before, and a second run
    adds nothing. Tiles with a key that the store can't take are left out and reported.
    """
    fits = F.coalesce(valid_store_key(), F.lit(False))
    if refused := tiles.where(~fits).count():
        log.warning("%d tiles have a key outside of 0 to 2147483647 and stay in the archive", refused)
    lacking = tiles.where(fits).select(*KEY, "payload", "format").join(
        store.read().select(*KEY).distinct(), KEY, "left_anti")
    return store.read_files([store.append(lacking)]).select(
        *KEY, n_bytes().alias("n_bytes"), md5_hex().alias("payload_md5"))


def write_clustered(tiles: DataFrame, store: TileStore, files: int | None = None) -> None:
    """Adds tiles in key ranges, a sorted file each: two at least, if there are two keys."""
    store.append(range_partition(tiles, files and max(2, files), least=2))
    index = store.index()
    if index.count() == 1 and (only := index.where("low < high").first()):
        # Nearly all rows share a key, so that sampling found no bound: cut after the first key.
        first = (F.col("image_id") == only.low.image_id) & (F.col("zkey") == only.low.zkey)
        store.rewrite(lambda t: t.repartition(64, first).sortWithinPartitions(*KEY))


def region(store: TileStore, image_id: str, rows: tuple[int, int], cols: tuple[int, int]) -> DataFrame:
    """An image's stored tiles in a rectangle of grid cells (bounds included), described.

    The rectangle is covered by a few ranges of keys. Only files whose index meets one of them
    are opened. files_read and files_total count those and all files; they are also logged, as
    a region without tiles has no row to carry them.
    """
    spans = z_ranges(rows, cols)
    key = lambda z: F.struct(F.lit(image_id).alias("image_id"), F.lit(z).cast("long").alias("zkey"))
    meets, inside = F.lit(False), F.lit(False)
    for low, high in spans:
        meets |= (F.col("low") <= key(high)) & (F.col("high") >= key(low))
        inside |= F.col("zkey").between(low, high)
    index = store.index()
    paths, total = [r.path for r in index.where(meets).select("path").collect()], index.count()
    found = store.read_files(paths).where((F.col("image_id") == image_id) & inside)
    opened = len(found.inputFiles())
    log.info("region of %s: %d of %d files read", image_id, opened, total)
    return found.select(
        *KEY, z_row("zkey").alias("tile_row"), z_col("zkey").alias("tile_col"),
        n_bytes().alias("n_bytes"), md5_hex().alias("payload_md5"),
        F.lit(opened).cast("long").alias("files_read"), F.lit(total).cast("long").alias("files_total")
    ).where(F.col("tile_row").between(*rows) & F.col("tile_col").between(*cols))


def region_lookup_job(spark: SparkSession, tables_dir: str, image_id: str = "scn-basemap-mosaic-v3",
                      rows: tuple[int, int] = (0, 7), cols: tuple[int, int] = (8, 71)) -> DataFrame:
    """Tiles of one image inside a rectangle of cells, from as few files of the store as possible."""
    store = TileStore(spark, work_dir(spark, "region_lookup"))
    write_clustered(read_table(spark, tables_dir, "tiles"), store)
    return region(store, image_id, rows, cols)


def push_missing_tiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived tiles that the store of all puts lacked, as it holds them after they were pushed."""
    store = TileStore(spark, work_dir(spark, "push_missing"))
    store.put(read_table(spark, tables_dir, "tile_log"), "puts", 0)
    return push_missing(read_table(spark, tables_dir, "tiles"), store)


# Expected-result SQL (DuckDB, tables as views by name): what each job returns.

PUSHED_TILES_SQL = r"""
SELECT image_id, zkey, octet_length(payload) AS n_bytes, md5(payload) AS payload_md5
FROM tiles t WHERE zkey BETWEEN 0 AND 2147483647 AND NOT EXISTS (
  SELECT 1 FROM tile_log p WHERE p.image_id = t.image_id AND p.zkey = t.zkey)
"""

#: Without files_read and files_total, which depend on how the store is cut into files.
REGION_SQL = r"""
SELECT * FROM (
  SELECT image_id, zkey,
    list_sum([((zkey >> (2 * i + 1)) & 1) << i for i in range(31)])::BIGINT AS tile_row,
    list_sum([((zkey >> (2 * i)) & 1) << i for i in range(32)])::BIGINT AS tile_col,
    octet_length(payload) AS n_bytes, md5(payload) AS payload_md5
  FROM tiles WHERE image_id = 'scn-basemap-mosaic-v3' AND zkey >= 0)
WHERE tile_row BETWEEN 0 AND 7 AND tile_col BETWEEN 8 AND 71
"""
