"""Layouts: key ranges are contiguous and disjoint, files are sorted, positions follow key order."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from tessella.operators import layout
from tessella.plans import archive_jobs
from tessella.session import read_table


def _key(r):
    return (r["image_id"].encode("utf-8"), r["zkey"])


def test_range_layout_laws(spark, tables):
    got = archive_jobs.range_layout_tiles_job(spark, tables, 5).collect()
    tiles = read_table(spark, tables, "tiles").count()
    assert len(got) == tiles
    ranges = {}
    for r in got:
        ranges.setdefault(r["range_id"], []).append(_key(r))
    assert len(ranges) <= 5
    spans = sorted((min(v), max(v)) for v in ranges.values())
    for (lo1, hi1), (lo2, hi2) in zip(spans, spans[1:]):
        assert hi1 < lo2
    by_key = {}
    for r in got:
        by_key.setdefault(_key(r), set()).add(r["range_id"])
    assert all(len(v) == 1 for v in by_key.values())


def test_clustered_store_files_are_sorted_and_disjoint(spark, tables, scratch):
    out = os.path.join(scratch, "store")
    layout.write_ranges(read_table(spark, tables, "tiles"), out, 6)
    spans = []
    for f in sorted(os.listdir(out)):
        if not f.endswith(".parquet"):
            continue
        t = pq.read_table(os.path.join(out, f), columns=["image_id", "zkey"]).to_pylist()
        keys = [(r["image_id"].encode(), r["zkey"]) for r in t]
        assert keys == sorted(keys)
        if keys:
            spans.append((keys[0], keys[-1]))
    spans.sort()
    for (lo1, hi1), (lo2, hi2) in zip(spans, spans[1:]):
        assert hi1 < lo2


def test_ranges_hold_about_as_many_bytes(spark):
    """Few rows with most of the bytes: ranges of equal row counts would be far from equal."""
    tiles = spark.range(4000).selectExpr(
        "concat('i', id % 100 + 100) image_id", "id zkey",
        "cast(repeat('x', if(id % 100 < 20, 2000, 20)) as binary) payload")
    for frame, n in ((tiles, 5), (tiles.where("image_id = 'i100'"), 2)):
        ranges = layout.range_partition(frame, n).selectExpr(
            "spark_partition_id() part", "length(payload) size").groupBy("part").sum("size").collect()
        sizes = [r[1] for r in ranges]
        assert len(sizes) == n and max(sizes) < 1.5 * sum(sizes) / n


def test_point_lookup_is_pushed_to_the_scan(spark, tables):
    plan = archive_jobs.lookup_tile_job(spark, tables, 10)._jdf.queryExecution().executedPlan()
    assert "PushedFilters: [IsNotNull(zkey), EqualTo(zkey,10)]" in plan.toString()


def test_sorted_copy_positions(spark, tables):
    got = sorted(archive_jobs.sort_tiles_by_key_job(spark, tables).collect(),
                 key=lambda r: r["position"])
    assert [r["position"] for r in got] == list(range(1, len(got) + 1))
    keys = [_key(r) for r in got]
    assert keys == sorted(keys)


def test_fetch_in_order_holds_one_partition_at_a_time(spark, tables):
    tiles = read_table(spark, tables, "tiles")
    it = archive_jobs.fetch_tiles(tiles.select("image_id", "zkey"))
    keys = [_key(r) for r in it]
    assert keys == sorted(keys) and len(keys) == tiles.count()
    ranked = archive_jobs.fetch_tiles_in_order_job(spark, tables).orderBy("position").collect()
    assert [_key(r) for r in ranked] == keys


def test_region_query_pushes_key_range_to_scan(spark, tables):
    plan = archive_jobs.region_tile_query_job(spark, tables)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "GreaterThanOrEqual(zkey,9)" in plan and "LessThanOrEqual(zkey,54)" in plan


def test_command_line_runner_writes_results(spark, tables, scratch):
    from tessella.__main__ import main

    out = os.path.join(scratch, "top")
    main(["plans.archive_jobs.top_images_by_bytes_job", tables, "--out", out])
    got = spark.read.parquet(out).orderBy("rank").collect()
    want = archive_jobs.top_images_by_bytes_job(spark, tables).orderBy("rank").collect()
    assert got == want and len(got) == 10
