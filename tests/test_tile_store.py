"""The lasting tile store: commits, repeated and interrupted writes, gets, regions and pushes."""

from __future__ import annotations

import random

import pytest

from tessella.functions.keys import z_code, z_ranges
from tessella.plans import tile_store_jobs as jobs
from tessella.sources.tile_store import Conflict, TileStore
from tests.helpers import duck, rows_of, sql_rows

PUTS = "seq long, image_id string, zkey long, format string, put_at timestamp, payload binary, client string"


def puts(spark, rows):
    """Made-up puts of (seq, image_id, zkey, payload)."""
    return spark.createDataFrame([(s, i, z, "raw", None, p, "c") for s, i, z, p in rows], PUTS)


def stored(store):
    return sorted((r.seq, r.image_id, r.zkey, bytes(r.payload)) for r in store.read().collect())


def test_each_put_is_stored_once(spark, scratch):
    store = TileStore(spark, scratch)
    assert stored(store) == [] and store.latest().number == 0
    first = [(1, "a", 5, b"x"), (1, "a", 5, b"x"), (2, "a", 5, b"y"), (3, None, 5, b""), (4, "a", -1, b"")]
    store.put(puts(spark, first), "w", 0)
    store.put(puts(spark, first), "w", 0)                          # the same batch again
    store.put(puts(spark, [first[0], (9, "b", 0, b"z"), first[3]]), "w", 1)  # earlier puts delivered again
    store.put(puts(spark, []), "w", 2)
    expected = [(1, "a", 5, b"x"), (2, "a", 5, b"y"), (9, "b", 0, b"z")]
    assert stored(store) == expected
    assert sorted((r.seq, r.reason) for r in store.rejected().collect()) == [
        (3, "missing_image"), (4, "key_out_of_range")]
    before = store.index().count()
    store.compact(1)
    assert stored(store) == expected and store.index().count() == 1 <= before
    store.put(puts(spark, [(2, "a", 5, b"y"), (10, "a", 6, b"w")]), "w", 3)  # known after compaction too
    assert stored(store) == [*expected, (10, "a", 6, b"w")]


def test_writers_that_meet(spark, scratch):
    """Another writer commits between reading and publishing; a second compaction gives up."""
    store, other = TileStore(spark, scratch), TileStore(spark, scratch)
    store.append(puts(spark, [(1, "a", 0, b"1")]))
    publish, once = store.publish, iter([1])

    def late(commit):
        if next(once, None):
            other.append(puts(spark, [(2, "a", 1, b"2")]))
        return publish(commit)

    store.publish = late
    store.append(puts(spark, [(3, "a", 2, b"3")]))
    assert [r[0] for r in stored(store)] == [1, 2, 3]
    once = iter([1])
    store.compact(1)                                # the put of `other` stays beside the new files
    assert [r[0] for r in stored(store)] == [1, 2, 2, 3]

    def compacted_first(commit):
        store.publish = publish
        other.compact(1)
        return publish(commit)

    store.publish = compacted_first
    with pytest.raises(Conflict):
        store.compact(1)
    assert [r[0] for r in stored(store)] == [1, 2, 2, 3]


def test_gets_answer_the_first_put_or_what_was_pushed_before(spark, scratch):
    store = TileStore(spark, scratch)
    store.put(puts(spark, [(5, "a", 1, b"late"), (4, "a", 1, b"first")]), "w", 0)
    archive = spark.createDataFrame(
        [("a", 1, b"held", "raw", 0.5), ("a", 2, b"new", "raw", 0.5), ("a", 2, b"new", "raw", 0.5),
         ("A", 1, b"other case", None, 0.5), ("a", -4, b"no key", "raw", 0.5)],
        "image_id string, zkey long, payload binary, format string, seq double")
    pushed = sorted((r.image_id, r.zkey, r.n_bytes) for r in jobs.push_missing(archive, store).collect())
    assert pushed == [("A", 1, 10), ("a", 2, 3), ("a", 2, 3)]
    assert jobs.push_missing(archive, store).collect() == []
    store.put(puts(spark, [(6, "a", 2, b"after the push")]), "w", 1)
    requests = spark.createDataFrame(
        [(1, "a", "01"), (2, "a", " 2\n"), (3, "a", "7"), (4, None, "1"), (5, "a", "x")],
        "request_id long, image_id string, key_text string")
    got = {r.request_id: (r.status, r.seq, r.n_bytes, r.compacted_seq)
           for r in jobs.serve_and_compact(requests, store, 2).collect()}
    assert got == {1: ("hit", 4, 5, 4), 2: ("hit", None, 3, None), 3: ("miss", None, None, None),
                   4: ("bad_request", None, None, None), 5: ("bad_request", None, None, None)}


def test_ranges_cover_a_rectangle():
    rng = random.Random(3)
    for _ in range(200):
        r0, c0 = rng.randrange(40), rng.randrange(40)
        r1, c1 = r0 + rng.randrange(30), c0 + rng.randrange(30)
        spans = z_ranges((r0, r1), (c0, c1))
        inside = {z_code(r, c) for r in range(r0, r1 + 1) for c in range(c0, c1 + 1)}
        covered = {z for low, high in spans for z in range(low, high + 1)}
        assert inside <= covered and min(covered) == min(inside) and max(covered) == max(inside)
        assert len(spans) <= 64 and all(a[1] + 1 < b[0] for a, b in zip(spans, spans[1:]))
    assert z_ranges((0, 7), (8, 15)) == [(64, 127)]


def test_region_opens_only_files_that_can_hold_it(spark, scratch):
    cells = [(f"i{k}", z_code(r, c), b"p") for k in range(3) for r in range(16) for c in range(16)]
    store = TileStore(spark, scratch)
    jobs.write_clustered(spark.createDataFrame(cells, "image_id string, zkey long, payload binary"),
                         store, 24)
    rows, cols = (4, 7), (8, 11)
    got = jobs.region(store, "i1", rows, cols).collect()
    assert sorted((r.tile_row, r.tile_col) for r in got) == [(r, c) for r in range(4, 8) for c in range(8, 12)]
    low, high = ("i1", z_code(4, 8)), ("i1", z_code(7, 11))
    meeting = [r for r in store.index().collect() if tuple(r.low) <= high and tuple(r.high) >= low]
    assert 1 <= got[0].files_read <= len(meeting) < got[0].files_total == store.index().count()
    assert jobs.region(store, "nothing", rows, cols).collect() == []


def test_a_store_of_two_keys_has_two_files(spark, scratch):
    tiles = [("a", 1, b"x")] + [("a", 2, b"y")] * 300
    store = TileStore(spark, scratch)
    jobs.write_clustered(spark.createDataFrame(tiles, "image_id string, zkey long, payload binary"), store)
    assert store.index().count() == 2 and store.read().count() == 301


def test_region_lookup_equals_sql(spark, tables):
    got = jobs.region_lookup_job(spark, tables)
    names, expected = sql_rows(duck(tables), jobs.REGION_SQL)
    assert rows_of(got.drop("files_read", "files_total")) == expected
    assert got.columns == [*names, "files_read", "files_total"]
