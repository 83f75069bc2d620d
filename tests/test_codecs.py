"""PNG, JPEG and LZF functions: exact round trips, magic bytes and corrupt input."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from tessella.functions import codecs


@pytest.fixture(scope="module")
def cspark(spark):
    codecs.ensure_codecs(spark)
    return spark


def raster(w, h, ch, seed=1):
    rnd = random.Random(seed)
    # Smooth gradients with a little noise: a typical image tile.
    return bytes(((x * 7 + y * 5 + k * 40 + rnd.randint(0, 3)) % 256)
                 for y in range(h) for x in range(w) for k in range(ch))


@pytest.mark.parametrize("ch", [1, 3, 4])
def test_png_round_trip_is_exact(cspark, ch):
    px = raster(13, 9, ch)
    df = cspark.createDataFrame([(px, 13, 9, ch)], "p binary, w int, h int, c int")
    png = df.select(codecs.png_encode("p", "w", "h", "c").alias("png"))
    d = png.select(F.hex(F.substring("png", 1, 8)).alias("magic"),
                   codecs.image_decode("png").alias("d")).first()
    assert d["magic"] == "89504E470D0A1A0A"
    assert (d["d"]["width"], d["d"]["height"], d["d"]["channels"]) == (13, 9, ch)
    assert bytes(d["d"]["pixels"]) == px


def test_png_solid_colours(cspark):
    bgr = bytes([30, 20, 10]) * 64
    gray = bytes([100]) * 64
    bgra = bytes([30, 20, 10, 40]) * 64
    df = cspark.createDataFrame([(bgr, 3), (gray, 1), (bgra, 4)], "p binary, c int")
    out = df.select("c", codecs.image_decode(
        codecs.png_encode("p", F.lit(8), F.lit(8), "c")).alias("d"),
        codecs.image_decode(codecs.jpeg_encode("p", F.lit(8), F.lit(8), "c")).alias("j")
    ).collect()
    got = {r["c"]: bytes(r["d"]["pixels"]) for r in out}
    assert got[3][:3] == bytes([0x1E, 0x14, 0x0A])
    assert set(got[1]) == {0x64}
    assert got[4][:4] == bytes([0x1E, 0x14, 0x0A, 0x28])
    jpeg = {r["c"]: r["j"]["channels"] for r in out}
    assert jpeg == {3: 3, 1: 1, 4: 3}


@pytest.mark.parametrize("ch,out_ch", [(1, 1), (3, 3), (4, 3)])
def test_jpeg_encode_drops_alpha(cspark, ch, out_ch):
    px = raster(16, 16, ch)
    df = cspark.createDataFrame([(px, ch)], "p binary, c int")
    j = df.select("p", "c", codecs.jpeg_encode("p", F.lit(16), F.lit(16), "c").alias("j"))
    r = j.select(F.hex(F.substring("j", 1, 3)).alias("magic"),
                 codecs.image_decode("j").alias("d"), "p", "c").select(
        "magic", "d", codecs.pixel_mean_abs_error("d.pixels", "d.channels", "p", "c").alias("e")
    ).first()
    assert r["magic"] == "FFD8FF"
    assert r["d"]["channels"] == out_ch
    assert r["e"] <= 12


def test_not_an_image(cspark):
    df = cspark.createDataFrame([(b"junk",), (b"",), (None,)], "b binary")
    assert all(r[0] is None for r in df.select(codecs.image_decode("b")).collect())
    assert all(r[0] is None for r in df.select(codecs.to_jpeg("b")).collect())


def test_lzf_stored_chunk_vector(cspark):
    df = cspark.createDataFrame([(b"junk",)], "b binary")
    z = df.select(F.hex(codecs.lzf_compress("b"))).first()[0]
    assert z == "5A560000046A756E6B"


def test_lzf_round_trips(cspark):
    rnd = random.Random(7)
    blobs = [b"", b"a" * 200_000, bytes(rnd.getrandbits(8) for _ in range(200_000)),
             b"tile" * 1000, os.urandom(70_000)]
    df = cspark.createDataFrame([(b,) for b in blobs], "b binary")
    out = df.select("b", codecs.lzf_decompress(codecs.lzf_compress("b")).alias("r"),
                    codecs.lzf_compress("b").alias("z")).collect()
    for row in out:
        assert bytes(row["r"]) == bytes(row["b"])
        if row["b"]:
            assert bytes(row["z"])[:2] == b"ZV"
        else:
            assert bytes(row["z"]) == b""


def test_lzf_corrupt_streams(cspark):
    good = cspark.createDataFrame([(b"tile" * 5000,)], "b binary").select(
        codecs.lzf_compress("b")).first()[0]
    good = bytes(good)
    # Deliberately broken streams, made up for this test.
    broken = [good[:-1], good[:10], b"ZV", b"XV\x00\x00\x01a", b"ZV\x02\x00\x01a",
              good + b"Z", b"ZV\x00\x00\x09junk", b"junk"]
    df = cspark.createDataFrame([(b,) for b in broken], "b binary")
    assert all(r[0] is None for r in df.select(codecs.lzf_decompress("b")).collect())


def test_split_raster_matches_numpy_slices(cspark):
    import numpy as np

    w, h, ch, rows, cols = 10, 7, 3, 2, 3
    px = raster(w, h, ch, seed=3)
    df = cspark.createDataFrame([(px,)], "p binary")
    tiles = df.select(F.inline(codecs.split_raster("p", F.lit(w), F.lit(h), F.lit(ch),
                                                   F.lit(rows), F.lit(cols)))).collect()
    arr = np.frombuffer(px, dtype=np.uint8).reshape(h, w, ch)
    tw, th = w // cols, h // rows
    assert len(tiles) == rows * cols
    for t in tiles:
        r, c = t["tile_row"], t["tile_col"]
        want = arr[r * th:(r + 1) * th, c * tw:(c + 1) * tw].tobytes()
        assert hashlib.md5(bytes(t["pixels"])).hexdigest() == hashlib.md5(want).hexdigest()
