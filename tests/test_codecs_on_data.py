"""The JVM codecs agree with independent pure-Python decoders on the archive's real payloads."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tessella.functions import codecs
from tessella.session import read_table

from .independent_codecs import lzf_decompress, png_decode


def test_png_decode_matches_python_decoder(spark, tables):
    codecs.ensure_codecs(spark)
    files = read_table(spark, tables, "tile_files").select("path", "content")
    tiles = read_table(spark, tables, "tiles").where(F.col("format") == "png").select(
        F.concat(F.col("image_id"), F.lit("/"), F.col("zkey").cast("string")).alias("path"),
        F.col("payload").alias("content"))
    rows = files.unionByName(tiles).select(
        "path", "content", codecs.image_decode("content").alias("d")).collect()
    checked = 0
    for r in rows:
        ref = png_decode(bytes(r["content"]))
        if ref is None:
            continue
        w, h, ch, px = ref
        assert r["d"] is not None, r["path"]
        assert (r["d"]["width"], r["d"]["height"], r["d"]["channels"]) == (w, h, ch)
        assert bytes(r["d"]["pixels"]) == px
        checked += 1
    assert checked > 100
