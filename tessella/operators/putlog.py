"""Operators over the tile store's put log and get requests.

The put log records every put the store received, in arrival order ``seq``.
After a sender restart, stretches of puts are delivered again with the same
``seq`` and identical values; these replays count once. A put is storable
when its image_id is set and its zkey lies in 0..2147483647. Gets return the
first payload stored under a key (smallest ``seq``); upserts keep the latest
(largest ``seq``). Payload digests are computed before deduplication, so the
shuffles move fixed-size descriptors only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.functions.keys import (md5_hex, n_bytes, parse_request_key, utc_day,
                                     valid_store_key)
from tessella.operators.ordering import exclusive_running

KEY = ["image_id", "zkey"]


def described(log: DataFrame) -> DataFrame:
    """Put log rows with payload length and checksum instead of payload bytes."""
    return log.select("seq", "put_at", "image_id", "zkey", "format", "client",
                      n_bytes().alias("n_bytes"), md5_hex().alias("payload_md5"))


def distinct_puts(log: DataFrame) -> DataFrame:
    """One described row per ``seq``.

    Replays of a seq are identical rows, so a plain ``distinct`` over the
    descriptors keeps one per seq; it runs as a hash aggregate with map-side
    deduplication, and only fixed-size descriptors are shuffled.
    """
    return described(log).distinct()


def valid_puts(log: DataFrame) -> DataFrame:
    """Storable puts, one per ``seq``."""
    return distinct_puts(log.where(valid_store_key()))


def dedupe_log(log: DataFrame) -> DataFrame:
    """The log with replays removed: one full row per ``seq`` and how many copies it had.

    Replays are identical rows, so grouping by the whole row gives one group
    per seq; copies collapse map-side before the shuffle.
    """
    return log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("copies"))


def first_per_key(puts: DataFrame) -> DataFrame:
    """What a get answers: per key, the put with the smallest seq, and how many puts there are."""
    chosen = F.min_by(F.struct("seq", "format", "n_bytes", "payload_md5"), "seq")
    return (puts.groupBy(*KEY)
            .agg(chosen.alias("c"), F.count(F.lit(1)).alias("puts"))
            .select(*KEY, "c.seq", "c.format", "c.n_bytes", "c.payload_md5", "puts"))


def latest_per_key(puts: DataFrame) -> DataFrame:
    """What an upsert keeps: per key, the put with the largest seq, and how many puts there are."""
    chosen = F.max_by(F.struct("seq", "format", "n_bytes", "payload_md5"), "seq")
    return (puts.groupBy(*KEY)
            .agg(chosen.alias("c"), F.count(F.lit(1)).alias("puts"))
            .select(*KEY, "c.seq", "c.format", "c.n_bytes", "c.payload_md5", "puts"))


def state_as_of(log: DataFrame, cutoff) -> DataFrame:
    """What gets would return using only puts sent strictly before ``cutoff``."""
    before = valid_puts(log).where(F.col("put_at") < F.lit(cutoff).cast("timestamp"))
    return first_per_key(before).select(*KEY, "seq", "n_bytes", "payload_md5", "puts")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Requests with the parsed key (null when bad) and a ``bad`` flag."""
    z = parse_request_key("key_text")
    return requests.select("*", z.alias("zkey")).withColumn(
        "bad", F.col("image_id").isNull() | F.col("zkey").isNull())


def answer_gets(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Answer each request from the whole store: hit, miss or bad_request."""
    store = first_per_key(valid_puts(log)).drop("puts", "format")
    req = parse_requests(requests)
    good = req.where(~F.col("bad"))
    answered = good.join(store, KEY, "left")
    hit = F.col("seq").isNotNull()
    ok = answered.select(
        "request_id", "image_id", "zkey",
        F.when(hit, "hit").otherwise("miss").alias("status"),
        "seq", "n_bytes", "payload_md5", "client", "requested_at")
    bad = req.where(F.col("bad")).select(
        "request_id", "image_id", "zkey",
        F.lit("bad_request").alias("status"), F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("int").alias("n_bytes"), F.lit(None).cast("string").alias("payload_md5"),
        "client", "requested_at")
    return ok.unionByName(bad)


def hit_rate_by_client(answers: DataFrame) -> DataFrame:
    """Requests, hits, misses and malformed requests per client and UTC day."""
    s = F.col("status")
    agg = (answers.groupBy("client", utc_day("requested_at").alias("day"))
           .agg(F.count(F.lit(1)).alias("requests"),
                F.count(F.when(s == "hit", 1)).alias("hits"),
                F.count(F.when(s == "miss", 1)).alias("misses"),
                F.count(F.when(s == "bad_request", 1)).alias("bad_requests")))
    seen = F.col("hits") + F.col("misses")
    return agg.withColumn("hit_rate", F.when(seen > 0, F.col("hits") / seen))


def batch_lookup(requests: DataFrame, tiles: DataFrame) -> DataFrame:
    """Every archived record under each validly requested key, one row per (request, record)."""
    req = parse_requests(requests).where(~F.col("bad")).select("request_id", *KEY)
    found = tiles.select(*KEY, n_bytes().alias("n_bytes"), md5_hex().alias("payload_md5"))
    return req.join(found, KEY).select("request_id", *KEY, "n_bytes", "payload_md5")


def client_summary(log: DataFrame) -> DataFrame:
    """Per sender: rows, distinct puts, replays, invalid keys, bytes and late puts.

    A put is late when its put_at is earlier than the largest put_at of any
    row with a smaller seq; that running maximum is computed with a
    distributed two-level scan over seq order.
    """
    rows = log.groupBy("client").agg(F.count(F.lit(1)).alias("rows"))
    puts = log.select("seq", "put_at", "client", "image_id", "zkey",
                      n_bytes().alias("n_bytes")).distinct()
    ranked = exclusive_running(puts, "put_at", ["seq"], how="max", out="prev_max")
    per_client = (ranked.groupBy("client")
                  .agg(F.count(F.lit(1)).alias("distinct_puts"),
                       F.count(F.when(~valid_store_key(), 1)).alias("invalid_keys"),
                       F.sum("n_bytes").cast("long").alias("bytes"),
                       F.count(F.when(F.col("put_at") < F.col("prev_max"), 1)).alias("late")))
    return (rows.join(per_client, "client")
            .select("client", "rows", "distinct_puts",
                    (F.col("rows") - F.col("distinct_puts")).alias("replays"),
                    "invalid_keys", "bytes", "late"))


def unknown_image_puts(log: DataFrame, tiles: DataFrame) -> DataFrame:
    """Images that receive valid puts but have no record in the archive.

    Puts are summarised per image first (map-side partial aggregates), so the
    anti-join compares one row per image and a hot image is no hot partition.
    """
    known = tiles.select("image_id").distinct()
    per_image = (valid_puts(log).groupBy("image_id")
                 .agg(F.count(F.lit(1)).alias("puts"), F.count_distinct("zkey").alias("keys"),
                      F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")))
    return per_image.join(known, "image_id", "left_anti")


def growth_by_day(log: DataFrame) -> DataFrame:
    """Per UTC day: valid puts, bytes, and keys whose first put falls on that day."""
    puts = valid_puts(log).withColumn("day", utc_day("put_at"))
    daily = puts.groupBy("day").agg(F.count(F.lit(1)).alias("puts"),
                                    F.sum("n_bytes").cast("long").alias("bytes"))
    first_day = (puts.groupBy(*KEY).agg(F.min_by("day", "seq").alias("day"))
                 .groupBy("day").agg(F.count(F.lit(1)).alias("new_keys")))
    return (daily.join(first_day, "day", "left")
            .select("day", "puts", "bytes",
                    F.coalesce("new_keys", F.lit(0)).cast("long").alias("new_keys")))
