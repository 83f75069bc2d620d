"""Cache sizes from reuse distances against caches that are really run."""

from __future__ import annotations

import random
from collections import OrderedDict

import numpy as np
import pytest

from tessella.operators import caching
from tessella.plans import store_jobs
from tessella.session import read_table


def run_caches(keys: list) -> list[tuple[int, int, int]]:
    """Size, gets and hits of caches that drop the key whose last get is longest ago."""
    out, size = [], 1
    while keys:
        cache, hits = OrderedDict(), 0
        for key in keys:
            hits += key in cache
            cache[key] = True
            cache.move_to_end(key)
            if len(cache) > size:
                cache.popitem(last=False)
        out.append((size, len(keys), hits))
        if size >= len(set(keys)):
            break
        size *= 2
    return out


def test_earlier_and_smaller():
    rng = np.random.default_rng(4)
    for n in (0, 1, 2, 3, 17, 64, 100):
        values = rng.integers(0, 12, n)
        assert caching.earlier_and_smaller(values).tolist() == [
            int((values[:i] < v).sum()) for i, v in enumerate(values)]


@pytest.mark.parametrize("chunk", [7, 64, caching.CHUNK])
def test_made_up_gets(spark, chunk):
    """A third of all gets ask for one tile."""
    rng = random.Random(chunk)
    keys = [0 if rng.random() < 0.33 else int(rng.paretovariate(0.5)) % 50 for _ in range(300)]
    gets = spark.createDataFrame(list(enumerate(keys)), "n long, tile long").repartition(5)
    rows = caching.cache_sizes(caching.reuse_distances(gets, ["tile"], ["n"], chunk)).collect()
    assert sorted((r.capacity, r.gets, r.cache_hits) for r in rows) == run_caches(keys)
    assert all(r.hit_rate == r.cache_hits / r.gets for r in rows)
    assert caching.cache_sizes(caching.reuse_distances(gets.limit(0), ["tile"], ["n"])).collect() == []


def test_given_requests(spark, data_root):
    tables = f"{data_root}/sf0.1"
    held = {(t.image_id, t.zkey) for t in read_table(spark, tables, "tiles").select("image_id", "zkey").collect()}
    asked = []
    for r in read_table(spark, tables, "get_requests").collect():
        text = (r.key_text or "").strip(" \t\r\n").removeprefix("+")
        if text.isascii() and text.isdigit() and (r.image_id, int(text)) in held:
            asked.append((r.requested_at, r.request_id, (r.image_id, int(text))))
    rows = store_jobs.size_tile_cache_job(spark, tables).collect()
    assert sorted((r.capacity, r.gets, r.cache_hits) for r in rows) == run_caches(
        [key for *_, key in sorted(asked)])
