"""Reading real folders: tile-folder scans and decoded source images."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessella.functions import codecs
from tessella.sources.images import read_images


def _write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_read_images_decodes_files(spark, scratch):
    codecs.ensure_codecs(spark)
    px = bytes((x * 3 + y * 11 + k * 50) % 256 for y in range(6) for x in range(5)
               for k in range(3))
    png = spark.createDataFrame([(px,)], "p binary").select(
        codecs.png_encode("p", F.lit(5), F.lit(6), F.lit(3))).first()[0]
    _write(os.path.join(scratch, "imgs", "a.png"), bytes(png))
    # Bytes that are not an image, made up for this test.
    _write(os.path.join(scratch, "imgs", "broken.png"), b"not an image")
    got = {r["image_id"]: r for r in read_images(spark, os.path.join(scratch, "imgs")).collect()}
    a = got["a"]
    assert (a["width"], a["height"], a["channels"]) == (5, 6, 3)
    assert bytes(a["pixels"]) == px
    assert got["broken"]["width"] == -1 and got["broken"]["channels"] == -1
