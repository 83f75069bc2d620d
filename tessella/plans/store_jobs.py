"""Jobs over the tile store's put log (``tile_log``) and get requests (``get_requests``)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.keys import md5_hex, n_bytes, valid_store_key
from tessella.operators import archive, caching, layout, putlog
from tessella.session import read_table, work_dir
from tessella.sources.stores import VersionedTable

DEFAULT_CUTOFF = datetime(2026, 7, 1, tzinfo=timezone.utc)
ANSWER_COLUMNS = ["request_id", "image_id", "zkey", "status", "seq", "n_bytes", "payload_md5"]


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tile_log")


def answer_get_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each get request answered from the whole store: hit, miss or bad_request."""
    answers = putlog.answer_gets(read_table(spark, tables_dir, "get_requests"),
                                 _log(spark, tables_dir))
    return answers.select(*ANSWER_COLUMNS)


def get_hit_rate_by_client_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits, misses and malformed gets per client and UTC day."""
    answers = putlog.answer_gets(read_table(spark, tables_dir, "get_requests"),
                                 _log(spark, tables_dir))
    return putlog.hit_rate_by_client(answers)


def batch_lookup_tiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive record under each validly requested key."""
    return putlog.batch_lookup(read_table(spark, tables_dir, "get_requests"),
                               read_table(spark, tables_dir, "tiles"))


def latest_tile_per_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last stored payload of every key, kept distributed."""
    latest = putlog.latest_per_key(putlog.valid_puts(_log(spark, tables_dir)))
    return latest.select("image_id", "zkey", "seq", "format", "n_bytes", "payload_md5", "puts")


def store_state_as_of_job(spark: SparkSession, tables_dir: str, cutoff=DEFAULT_CUTOFF
                          ) -> DataFrame:
    """What gets would return using only puts sent before ``cutoff``."""
    return putlog.state_as_of(_log(spark, tables_dir), cutoff)


def dedupe_put_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the log without replays and describe it, one row per seq."""
    out = work_dir(spark, "dedupe_put_log") + "/log"
    putlog.dedupe_log(_log(spark, tables_dir)).write.parquet(out)
    back = spark.read.parquet(out)
    return back.select("seq", "image_id", "zkey", "put_at", "format", "client",
                       n_bytes().alias("n_bytes"), md5_hex().alias("payload_md5"), "copies")


def client_put_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender: puts, replays, late puts and invalid keys."""
    return putlog.client_summary(_log(spark, tables_dir))


def puts_for_unknown_images_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images that receive puts but have no archive records."""
    return putlog.unknown_image_puts(_log(spark, tables_dir), read_table(spark, tables_dir, "tiles"))


def tile_store_growth_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily puts, bytes and first-time keys."""
    return putlog.growth_by_day(_log(spark, tables_dir))


def size_tile_cache_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which share of gets a cache of 1, 2, 4 ... archived tiles would answer."""
    asked = putlog.parse_requests(read_table(spark, tables_dir, "get_requests")).where(~F.col("bad"))
    held = read_table(spark, tables_dir, "tiles").select("image_id", "zkey").distinct()
    gets = asked.join(held, ["image_id", "zkey"], "left_semi")
    return caching.cache_sizes(caching.reuse_distances(
        gets, ["image_id", "zkey"], ["requested_at", "request_id"]))


# ----------------------------------------------------------------- rewrites

def merge_puts(archive_rows: DataFrame, log: DataFrame) -> DataFrame:
    """The archive after upserting the log: each put key holds its latest put, others unchanged.

    ``archive_rows`` has image_id, zkey, origin, seq, format and payload (a
    plain archive enters with origin 'archive' and a null seq). Every key with
    a valid put ends with one row from the put with the largest seq
    (origin 'put'); other rows stay, repeats included. Merging the result
    again with the same log gives the same rows.
    """
    puts = log.where(valid_store_key()).select("seq", "image_id", "zkey", "format", "payload")
    latest = (puts.groupBy("image_id", "zkey")
              .agg(F.max_by(F.struct("seq", "format", "payload"), "seq").alias("p"))
              .select("image_id", "zkey", F.lit("put").alias("origin"), "p.seq", "p.format",
                      "p.payload"))
    untouched = (archive_rows.join(latest.select("image_id", "zkey"), ["image_id", "zkey"],
                                   "left_anti")
                 .select("image_id", "zkey", "origin", "seq", "format", "payload"))
    return untouched.unionByName(latest)


def merge_into_table(spark: SparkSession, table_path: str, log: DataFrame) -> DataFrame:
    """Upsert ``log`` into the versioned archive at ``table_path``, atomically; the new version."""
    table = VersionedTable(spark, table_path)
    merged = merge_puts(table.read(), log)
    table.commit(layout.range_partition(merged, layout.ranges_for(merged)))
    return table.read()


def merge_puts_into_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the archive into a versioned table, upsert the put log into it, and describe it."""
    path = work_dir(spark, "merge_puts") + "/archive"
    table = VersionedTable(spark, path)
    tiles = read_table(spark, tables_dir, "tiles")
    table.commit(tiles.select("image_id", "zkey", F.lit("archive").alias("origin"),
                              F.lit(None).cast("long").alias("seq"), "format", "payload"))
    merged = merge_into_table(spark, path, _log(spark, tables_dir))
    return archive.describe(merged, "image_id", "zkey", "origin", "seq", "format")


def compact_store(spark: SparkSession, table_path: str, n: int | None = None) -> DataFrame:
    """Rewrite a versioned tile store into ``n`` key-range files sorted by key, atomically."""
    table = VersionedTable(spark, table_path)
    current = table.read()
    table.commit(layout.range_partition(current, n or layout.ranges_for(current)))
    return table.read()


# Expected-result SQL (DuckDB, tables as views by name): what each job returns.

GET_ANSWERS_SQL = r"""
SELECT r.request_id, r.image_id, r.zkey,
  CASE WHEN r.image_id IS NULL OR r.zkey IS NULL THEN 'bad_request'
       WHEN s.seq IS NOT NULL THEN 'hit' ELSE 'miss' END AS status,
  s.seq, s.n_bytes, s.payload_md5
FROM (SELECT *, CASE WHEN regexp_full_match(trim(key_text, ' ' || chr(9) || chr(13) || chr(10)), '\+?[0-9]+')
        AND length(ltrim(ltrim(trim(key_text, ' ' || chr(9) || chr(13) || chr(10)), '+'), '0')) <= 10
        AND ltrim(trim(key_text, ' ' || chr(9) || chr(13) || chr(10)), '+')::HUGEINT <= 2147483647
      THEN ltrim(trim(key_text, ' ' || chr(9) || chr(13) || chr(10)), '+')::BIGINT END AS zkey
   FROM get_requests) r LEFT JOIN (SELECT image_id, zkey, min(seq) AS seq,
          arg_min(octet_length(payload), seq) AS n_bytes, arg_min(md5(payload), seq) AS payload_md5
   FROM (SELECT DISTINCT ON (seq) * FROM tile_log
   WHERE image_id IS NOT NULL AND zkey BETWEEN 0 AND 2147483647) GROUP BY image_id, zkey) s ON r.image_id = s.image_id AND r.zkey = s.zkey
"""

HIT_RATES_SQL = r"""
SELECT client, day, count(*) AS requests, count(*) FILTER (WHERE status = 'hit') AS hits,
  count(*) FILTER (WHERE status = 'miss') AS misses,
  count(*) FILTER (WHERE status = 'bad_request') AS bad_requests,
  CASE WHEN count(*) FILTER (WHERE status <> 'bad_request') > 0 THEN
    (count(*) FILTER (WHERE status = 'hit'))::DOUBLE
      / count(*) FILTER (WHERE status <> 'bad_request') END AS hit_rate
FROM (SELECT r.client, CAST(r.requested_at AS DATE) AS day,
        CASE WHEN r.image_id IS NULL OR r.zkey IS NULL THEN 'bad_request'
             WHEN s.seq IS NOT NULL THEN 'hit' ELSE 'miss' END AS status
      FROM (SELECT *, CASE WHEN regexp_full_match(trim(key_text, ' ' || chr(9) || chr(13) || chr(10)), '\+?[0-9]+')
        AND length(ltrim(ltrim(trim(key_text, ' ' || chr(9) || chr(13) || chr(10)), '+'), '0')) <= 10
        AND ltrim(trim(key_text, ' ' || chr(9) || chr(13) || chr(10)), '+')::HUGEINT <= 2147483647
      THEN ltrim(trim(key_text, ' ' || chr(9) || chr(13) || chr(10)), '+')::BIGINT END AS zkey
   FROM get_requests) r LEFT JOIN (SELECT image_id, zkey, min(seq) AS seq,
          arg_min(octet_length(payload), seq) AS n_bytes, arg_min(md5(payload), seq) AS payload_md5
   FROM (SELECT DISTINCT ON (seq) * FROM tile_log
   WHERE image_id IS NOT NULL AND zkey BETWEEN 0 AND 2147483647) GROUP BY image_id, zkey) s ON r.image_id = s.image_id AND r.zkey = s.zkey)
GROUP BY client, day
"""

REQUESTED_RECORDS_SQL = r"""
SELECT r.request_id, r.image_id, r.zkey, octet_length(t.payload) AS n_bytes,
       md5(t.payload) AS payload_md5
FROM (SELECT *, CASE WHEN regexp_full_match(trim(key_text, ' ' || chr(9) || chr(13) || chr(10)), '\+?[0-9]+')
        AND length(ltrim(ltrim(trim(key_text, ' ' || chr(9) || chr(13) || chr(10)), '+'), '0')) <= 10
        AND ltrim(trim(key_text, ' ' || chr(9) || chr(13) || chr(10)), '+')::HUGEINT <= 2147483647
      THEN ltrim(trim(key_text, ' ' || chr(9) || chr(13) || chr(10)), '+')::BIGINT END AS zkey
   FROM get_requests) r JOIN tiles t ON r.image_id = t.image_id AND r.zkey = t.zkey
WHERE r.zkey IS NOT NULL
"""

LATEST_PUTS_SQL = r"""
SELECT image_id, zkey, max(seq) AS seq, arg_max({'f': format}, seq).f AS format,
       arg_max(octet_length(payload), seq) AS n_bytes, arg_max(md5(payload), seq) AS payload_md5,
       count(*) AS puts
FROM (SELECT DISTINCT ON (seq) * FROM tile_log
   WHERE image_id IS NOT NULL AND zkey BETWEEN 0 AND 2147483647) GROUP BY image_id, zkey
"""

STATE_AS_OF_SQL = r"""
SELECT image_id, zkey, min(seq) AS seq, arg_min(octet_length(payload), seq) AS n_bytes,
       arg_min(md5(payload), seq) AS payload_md5, count(*) AS puts
FROM (SELECT DISTINCT ON (seq) * FROM tile_log
   WHERE image_id IS NOT NULL AND zkey BETWEEN 0 AND 2147483647) WHERE put_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
GROUP BY image_id, zkey
"""

DEDUPED_LOG_SQL = r"""
SELECT seq, any_value(image_id) AS image_id, any_value(zkey) AS zkey,
       any_value(put_at) AS put_at, any_value(format) AS format, any_value(client) AS client,
       any_value(octet_length(payload)) AS n_bytes, any_value(md5(payload)) AS payload_md5,
       count(*) AS copies
FROM tile_log GROUP BY seq
"""

CLIENT_SUMMARY_SQL = r"""
WITH d AS (SELECT DISTINCT ON (seq) * FROM tile_log),
r AS (SELECT *, max(put_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS prev_max FROM d),
c AS (SELECT client, count(*) AS distinct_puts,
        count(*) FILTER (WHERE zkey IS NULL OR zkey NOT BETWEEN 0 AND 2147483647
                         OR image_id IS NULL) AS invalid_keys,
        sum(octet_length(payload)) AS bytes,
        count(*) FILTER (WHERE put_at < prev_max) AS late
      FROM r GROUP BY client),
a AS (SELECT client, count(*) AS rows FROM tile_log GROUP BY client)
SELECT a.client, a.rows, c.distinct_puts, a.rows - c.distinct_puts AS replays, c.invalid_keys,
       c.bytes, c.late
FROM a JOIN c USING (client)
"""

UNKNOWN_IMAGE_PUTS_SQL = r"""
SELECT image_id, count(*) AS puts, count(DISTINCT zkey) AS keys, min(seq) AS first_seq,
       max(seq) AS last_seq
FROM (SELECT DISTINCT ON (seq) * FROM tile_log
   WHERE image_id IS NOT NULL AND zkey BETWEEN 0 AND 2147483647) p WHERE NOT EXISTS (SELECT 1 FROM tiles t WHERE t.image_id = p.image_id)
GROUP BY image_id
"""

DAILY_GROWTH_SQL = r"""
WITH p AS (SELECT *, CAST(put_at AS DATE) AS day FROM (SELECT DISTINCT ON (seq) * FROM tile_log
   WHERE image_id IS NOT NULL AND zkey BETWEEN 0 AND 2147483647)),
f AS (SELECT arg_min(day, seq) AS day FROM p GROUP BY image_id, zkey)
SELECT d.day, d.puts, d.bytes, coalesce(n.new_keys, 0) AS new_keys
FROM (SELECT day, count(*) AS puts, sum(octet_length(payload)) AS bytes FROM p GROUP BY day) d
LEFT JOIN (SELECT day, count(*) AS new_keys FROM f GROUP BY day) n USING (day)
"""

MERGED_ARCHIVE_SQL = r"""
WITH latest AS (SELECT image_id, zkey, max(seq) AS seq, arg_max({'f': format}, seq).f AS format,
                  arg_max(payload, seq) AS payload FROM (SELECT DISTINCT ON (seq) * FROM tile_log
   WHERE image_id IS NOT NULL AND zkey BETWEEN 0 AND 2147483647) GROUP BY image_id, zkey)
SELECT image_id, zkey, 'archive' AS origin, NULL::BIGINT AS seq, format, octet_length(payload) AS n_bytes, md5(payload) AS payload_md5
FROM tiles t WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.image_id = t.image_id
                                AND l.zkey = t.zkey)
UNION ALL
SELECT image_id, zkey, 'put' AS origin, seq, format, octet_length(payload) AS n_bytes, md5(payload) AS payload_md5 FROM latest
"""
