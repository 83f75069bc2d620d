"""Put-log rules: all payloads on lookup, the first on get, the latest on upsert,
replays counted once, and the distributed running maximum against brute force."""

from __future__ import annotations

import datetime
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessella.operators import archive, putlog
from tessella.operators.ordering import exclusive_running, with_positions

LOG = ("seq long, put_at timestamp, image_id string, zkey long, payload binary, format string, "
       "client string")
T0 = datetime.datetime(2026, 3, 1)


def put_log(spark):
    # A put log made up for this test.
    rows = [(1, T0, "img", 10, b"AA", "raw", "a"), (2, T0, "img", 18, b"BB", "raw", "a"),
            (3, T0, "img", 10, b"CC", "raw", "b"),
            # A replay of seq 2 and puts with invalid keys.
            (2, T0, "img", 18, b"BB", "raw", "a"), (4, T0, None, 10, b"DD", "raw", "b"),
            (5, T0, "img", -1, b"EE", None, "b"), (6, T0, "img", 2**31, b"FF", None, "b"),
            (7, T0, "img", None, b"", None, "b")]
    return spark.createDataFrame(rows, LOG)


def test_lookup_returns_every_payload(spark):
    log = put_log(spark)
    got = sorted(r["payload_md5"] for r in archive.lookup(log, 10).collect())
    assert len(got) == 3


def test_get_returns_first_and_upsert_latest(spark):
    puts = putlog.valid_puts(put_log(spark))
    first = {(r["image_id"], r["zkey"]): (r["seq"], r["puts"])
             for r in putlog.first_per_key(puts).collect()}
    latest = {(r["image_id"], r["zkey"]): (r["seq"], r["puts"])
              for r in putlog.latest_per_key(puts).collect()}
    assert first == {("img", 10): (1, 2), ("img", 18): (2, 1)}
    assert latest == {("img", 10): (3, 2), ("img", 18): (2, 1)}


def test_answers_hit_miss_and_bad(spark):
    reqs = spark.createDataFrame(
        [(1, T0, "img", "0010", "c"), (2, T0, "img", "99", "c"), (3, T0, "IMG", "10", "c"),
         (4, T0, None, "10", "c"), (5, T0, "img", "ten", "c")],
        "request_id long, requested_at timestamp, image_id string, key_text string, client string")
    got = {r["request_id"]: (r["status"], r["zkey"], r["seq"])
           for r in putlog.answer_gets(reqs, put_log(spark)).collect()}
    # A request with no image is bad but still reports the key it asked for.
    assert got == {1: ("hit", 10, 1), 2: ("miss", 99, None), 3: ("miss", 10, None),
                   4: ("bad_request", 10, None), 5: ("bad_request", None, None)}


def test_dedupe_counts_copies(spark):
    got = {r["seq"]: r["copies"] for r in putlog.dedupe_log(put_log(spark)).collect()}
    assert got[2] == 2 and got[1] == 1 and len(got) == 7


def test_exclusive_running_max_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = [(s, rnd.choice(["k1", "k2", "k3"]) if s % 5 else "hot", rnd.randint(0, 1000))
            for s in range(1, 400)]
    df = spark.createDataFrame(rows, "seq long, g string, v long")
    for groups in ([], ["g"]):
        for how in ("max", "min"):
            got = {r["seq"]: r["running"] for r in
                   exclusive_running(df, "v", ["seq"], groups=groups, how=how, chunks=7).collect()}
            for s, g, _ in rows:
                prior = [v for s2, g2, v in rows if s2 < s and (not groups or g2 == g)]
                want = (max(prior) if how == "max" else min(prior)) if prior else None
                assert got[s] == want


def test_client_summary_counts_late_puts(spark):
    t = [T0 + datetime.timedelta(hours=h) for h in range(5)]
    # Puts made up for this test: seq 3 arrives after seq 2 but was sent earlier.
    rows = [(1, t[2], "i", 1, b"a", None, "x"), (2, t[4], "i", 2, b"b", None, "y"),
            (3, t[3], "i", 3, b"c", None, "x"), (3, t[3], "i", 3, b"c", None, "x"),
            (4, t[0], None, 4, b"dd", None, "y")]
    got = {r["client"]: r.asDict() for r in
           putlog.client_summary(spark.createDataFrame(rows, LOG)).collect()}
    assert got["x"] == {"client": "x", "rows": 3, "distinct_puts": 2, "replays": 1,
                        "invalid_keys": 0, "bytes": 2, "late": 1}
    assert got["y"]["late"] == 1 and got["y"]["invalid_keys"] == 1 and got["y"]["bytes"] == 3


def test_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 1000, 1, 9).select((F.col("id") * 7 % 1000).alias("k")).orderBy("k")
    got = sorted((r["position"], r["k"]) for r in with_positions(df).collect())
    assert [p for p, _ in got] == list(range(1, 1001))
    assert [k for _, k in got] == list(range(1000))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]),
                          st.integers(-50, 50)), min_size=1, max_size=120),
       st.integers(1, 9))
def test_running_scan_property(spark, rows, chunks):
    """Any data, any chunk count: the two-level scan equals the per-group brute force."""
    data = [(i, g, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, g string, v long")
    got = {r["seq"]: r["running"] for r in
           exclusive_running(df, "v", ["seq"], groups=["g"], how="min", chunks=chunks).collect()}
    for s, g, _ in data:
        prior = [v for s2, g2, v in data if s2 < s and g2 == g]
        assert got[s] == (min(prior) if prior else None)
