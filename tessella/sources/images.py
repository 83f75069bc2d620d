"""Source images from files, through Spark's ``image`` data source.

Spark decodes each file on the executors into BGR(A) or gray pixels, which is
the stored order of the ``images`` table; files that cannot be decoded keep a
row with width, height, channels and mode -1 and empty pixels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_images(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Decode every image file under ``path`` into rows of the ``images`` table.

    ``image_id`` is the file name without its extension; ``origin`` is the full
    path; ``loaded_at`` is the time of the read.
    """
    raw = (spark.read.format("image")
           .option("dropInvalid", "false")
           .option("recursiveFileLookup", "true" if recursive else "false")
           .load(path))
    img = F.col("image")
    name = F.regexp_extract(img["origin"], r"([^/]*)\z", 1)
    return raw.select(
        F.regexp_replace(name, r"\.[^.]*\z", "").alias("image_id"),
        img["origin"].alias("origin"),
        img["width"].alias("width"),
        img["height"].alias("height"),
        img["nChannels"].alias("channels"),
        img["mode"].alias("mode"),
        img["data"].alias("pixels"),
        F.current_timestamp().alias("loaded_at"))
