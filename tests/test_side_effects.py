"""What jobs leave behind: rewritten tables, written files and stored payloads."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from tessella.functions import codecs
from tessella.operators import layout
from tessella.session import checkpoint_root, read_table, work_dir
from .independent_codecs import lzf_decompress


def test_clustered_lookup_reads_one_file(spark, tables, scratch):
    out = os.path.join(scratch, "store")
    layout.write_ranges(read_table(spark, tables, "tiles"), out, 8)
    stored = spark.read.parquet(out)
    keys = stored.select("image_id", "zkey").distinct().limit(20).collect()
    for k in keys:
        hit = stored.where((F.col("image_id") == k["image_id"]) & (F.col("zkey") == k["zkey"]))
        assert hit.select(F.input_file_name()).distinct().count() == 1


def test_work_folders_lie_side_by_side(spark):
    """Each is as deep as the first, however many jobs a session runs."""
    assert len({work_dir(spark, "job").count("/") for _ in range(5)}) == 1
    assert len({checkpoint_root(spark) for _ in range(5)}) == 1
