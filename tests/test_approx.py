"""Sketch-based reports stay within their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessella.plans import archive_jobs
from tessella.session import read_table


def test_distinct_keys_within_five_percent_and_exact_when_small(spark, tables):
    tiles = read_table(spark, tables, "tiles")
    exact = {r["image_id"]: r["n"] for r in
             tiles.groupBy("image_id").agg(F.count_distinct("zkey").alias("n")).collect()}
    got = {r["image_id"]: r["approx_keys"] for r in
           archive_jobs.approx_distinct_tile_keys_job(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for image, n in exact.items():
        if n <= 100:
            assert got[image] == n
        else:
            assert abs(got[image] - n) <= 0.05 * n


def test_size_quantiles_within_rank_error(spark, tables):
    tiles = read_table(spark, tables, "tiles").select("format", F.length("payload").alias("n"))
    sizes = {}
    for r in tiles.collect():
        sizes.setdefault(r["format"], []).append(r["n"])
    for r in archive_jobs.approx_payload_size_quantiles_job(spark, tables).collect():
        s = sorted(sizes[r["format"]])
        assert r["rows"] == len(s)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in s
            lo = sum(1 for x in s if x < v)
            hi = sum(1 for x in s if x <= v)
            target = q * len(s)
            assert lo - 0.01 * len(s) - 1 <= target <= hi + 0.01 * len(s) + 1


def test_range_bounds_cover_everything(spark, tables):
    tiles = read_table(spark, tables, "tiles")
    n = tiles.count()
    got = sorted(archive_jobs.approx_range_bounds_job(spark, tables, 5).collect(),
                 key=lambda r: r["range_id"])
    assert sum(r["rows"] for r in got) == n
    assert [r["range_id"] for r in got] == list(range(len(got)))
    for a, b in zip(got, got[1:]):
        assert (a["high_image_id"].encode(), a["high_zkey"]) < (b["low_image_id"].encode(),
                                                                 b["low_zkey"])
    for r in got:
        assert 0.5 * n / 5 <= r["rows"] <= 1.5 * n / 5
