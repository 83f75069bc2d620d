"""Images written band by band, and splits repaired from their sources, against plain versions."""

from __future__ import annotations

import hashlib
import io
import os
from collections import defaultdict

import numpy as np
import pytest

from tessella.functions import codecs
from tessella.functions.keys import file_stem, safe_folder_name
from tessella.functions.png_stream import read_png, write_png
from tessella.operators import repair
from tessella.session import read_table

from .independent_codecs import lzf_decompress, png_decode


@pytest.mark.parametrize("channels", [1, 3, 4])
def test_png_round_trip_and_other_decoders(spark, channels):
    codecs.ensure_codecs(spark)
    rng = np.random.default_rng(channels)
    image = (rng.integers(0, 256, (90, 37, channels)) // [[[7]]] * 7).astype(np.uint8)
    file = io.BytesIO()
    write_png(file, 37, 90, channels, [image[:1], image[1:50], image[50:50], image[50:]])
    data = file.getvalue()
    *size, bands = read_png(io.BytesIO(data))
    assert size == [37, 90, channels] and np.array_equal(np.concatenate(list(bands)), image)
    row = spark.createDataFrame([(data,)], "data binary").select(codecs.image_decode("data").alias("d")).first().d
    assert tuple(row) == (37, 90, channels, image.tobytes()) == png_decode(data)
    for broken in (data[:-20], data[:60] + b"?" + data[61:]):
        with pytest.raises(Exception):
            list(read_png(io.BytesIO(broken))[3])
    with pytest.raises(ValueError):
        write_png(io.BytesIO(), 37, 91, channels, [image])


def test_memory_follows_the_band():
    """An image of 400 MB, written and read in bands of 1 MB."""
    import tracemalloc

    class Digest(io.RawIOBase):
        def write(self, data):
            parts.append(bytes(data))
            return len(data)

    parts: list[bytes] = []
    band = np.zeros((250, 1000, 4), np.uint8)
    tracemalloc.start()
    write_png(Digest(), 1000, 100_000, 4, (band for _ in range(400)))
    rows = sum(len(b) for b in read_png(io.BytesIO(b"".join(parts)))[3])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 100_000 and peak < 20_000_000


def test_both_forms_of_names_agree(spark):
    names = ["a-b_c.9", "ü b", "..", ".", "a/b%20", "", "日本"]
    got = spark.createDataFrame([(n,) for n in names], "n string").select("n", safe_folder_name("n").alias("s"))
    assert {r.n: r.s for r in got.collect()} == {n: file_stem(n) for n in names}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repaired_splits_equal_their_sources(spark, data_root, folder, scratch):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip("this set of tables isn't there")
    tiles, images = read_table(spark, tables, "split_tiles"), read_table(spark, tables, "images")
    sources = {i.image_id: i for i in images.collect() if i.width > 0}
    stored = defaultdict(lambda: defaultdict(list))
    for t in tiles.collect():
        payload = lzf_decompress(bytes(t.payload)) if t.format.endswith("+lzf") else bytes(t.payload)
        if payload is not None and t.format.startswith("png"):
            image = png_decode(payload)
            payload = image and (image[:2], image[3])
        stored[t.image_id, t.grid_rows, t.grid_cols][t.zkey].append(payload)
    expected = set()
    for (image_id, gr, gc), keys in stored.items():
        i = sources.get(image_id)
        if i is None or not (1 <= gr <= i.height and 1 <= gc <= i.width):
            continue
        px = np.frombuffer(i.pixels, np.uint8).reshape(i.height, i.width, i.channels)
        w, h = i.width // gc, i.height // gr
        for r, c in np.ndindex(gr, gc):
            z = sum(((r >> k) & 1) << (2 * k + 1) | ((c >> k) & 1) << (2 * k) for k in range(31))
            cell = px[r * h:(r + 1) * h, c * w:(c + 1) * w].tobytes()
            same = all(p == cell or p == ((w, h), cell) for p in keys[z]) if z in keys else None
            status = "missing" if same is None else "intact" if same else "damaged"
            expected.add((image_id, gr, gc, z, status, hashlib.md5(cell).hexdigest()))
    out = os.path.join(scratch, "repair")
    repaired = repair.repair_splits(tiles, images, out)
    assert {tuple(r) for r in repair.describe_repair(repaired).collect()} == expected
    assert repaired.count() == len(expected)
    damaged = {e[:4] for e in expected if e[4] == "damaged"}
    aside = spark.read.parquet(f"{out}/damaged").collect()
    assert {(t.image_id, t.grid_rows, t.grid_cols, t.zkey) for t in aside} == damaged
    left_out = spark.read.parquet(f"{out}/unrepairable").collect()
    assert {tuple(s[:3]) for s in left_out} == stored.keys() - {e[:3] for e in expected}
