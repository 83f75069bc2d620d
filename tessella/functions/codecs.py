"""Image and LZF codecs as JVM SQL functions.

The per-value work (PNG and JPEG through the JDK's ImageIO, LZF through the
``compress-lzf`` library that ships with Spark) runs inside the executors'
JVMs as Java UDFs, so payloads never cross into Python. The Java source sits
next to this module; :func:`build_jar` compiles it. On a cluster, build the
jar once and pass it with ``--jars`` (or set ``tessella.codecs.jar``);
otherwise :func:`ensure_codecs` compiles it on the driver on first use and adds
it to the session, which ships it to every executor.
"""

from __future__ import annotations

import os
import shutil
import subprocess
import tempfile
import threading

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_JAVA_SOURCE = os.path.join(os.path.dirname(__file__), "java", "TileCodecs.java")
_PREFIX = "tessella.codecs.TileCodecs$"
_lock = threading.Lock()

DECODED = T.StructType([
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("pixels", T.BinaryType()),
])
JPEG_RESULT = T.StructType([
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("payload", T.BinaryType()),
])

BOUNDED_JPEG = T.StructType([
    T.StructField("payload", T.BinaryType()),
    T.StructField("mean_abs_error", T.DoubleType()),
    T.StructField("quality", T.DoubleType()),
])

SPLIT_RESULT = T.ArrayType(T.StructType([
    T.StructField("tile_row", T.IntegerType()),
    T.StructField("tile_col", T.IntegerType()),
    T.StructField("pixels", T.BinaryType()),
]))

LISTED_FILES = T.ArrayType(T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()),
]))

# SQL name -> (Java class, return type)
FUNCTIONS = {
    "tessella_png_encode": ("PngEncode", T.BinaryType()),
    "tessella_jpeg_encode": ("JpegEncode", T.BinaryType()),
    "tessella_jpeg_encode_bounded": ("JpegEncodeBounded", BOUNDED_JPEG),
    "tessella_image_decode": ("Decode", DECODED),
    "tessella_to_jpeg": ("ToJpeg", JPEG_RESULT),
    "tessella_pixel_mae": ("PixelMeanAbsError", T.DoubleType()),
    "tessella_lzf_compress": ("LzfCompress", T.BinaryType()),
    "tessella_lzf_decompress": ("LzfDecompress", T.BinaryType()),
    "tessella_split_raster": ("SplitRaster", SPLIT_RESULT),
    "tessella_halve_quad": ("HalveQuad", T.BinaryType()),
    "tessella_mean_luma": ("MeanLuma", T.DoubleType()),
    "tessella_list_folder": ("ListFolder", LISTED_FILES),
    "tessella_read_file": ("ReadFile", T.BinaryType()),
}

ARCHIVE_OUTPUT_FORMAT = _PREFIX + "ArchiveOutputFormat"


def _spark_jars() -> str:
    import pyspark

    home = os.environ.get("SPARK_HOME") or os.path.dirname(pyspark.__file__)
    return os.path.join(home, "jars", "*")


def build_jar(out_dir: str) -> str:
    """Compile the codec classes into ``out_dir/tessella-codecs.jar``."""
    javac = shutil.which("javac")
    jar_tool = shutil.which("jar")
    if not javac or not jar_tool:
        raise RuntimeError("tessella codecs need a JDK (javac and jar) to build")
    classes = os.path.join(out_dir, "classes")
    os.makedirs(classes, exist_ok=True)
    done = subprocess.run(
        [javac, "-nowarn", "-cp", _spark_jars(), "-d", classes, _JAVA_SOURCE],
        capture_output=True, text=True,
    )
    if done.returncode != 0:
        raise RuntimeError(f"compiling the codec classes failed:\n{done.stderr}")
    jar_path = os.path.join(out_dir, "tessella-codecs.jar")
    subprocess.run([jar_tool, "cf", jar_path, "-C", classes, "."], check=True,
                   capture_output=True)
    return jar_path


def _class_visible(spark: SparkSession) -> bool:
    jvm = spark.sparkContext._jvm
    try:
        loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
        jvm.java.lang.Class.forName(_PREFIX + "Decode", False, loader)
        return True
    except Exception:
        return False


def ensure_codecs(spark: SparkSession) -> None:
    """Make the codec SQL functions available in this session (idempotent)."""
    with _lock:
        if getattr(spark, "_tessella_codecs", False):
            return
        if not _class_visible(spark):
            jar = spark.conf.get("tessella.codecs.jar", None)
            if not jar:
                jar = build_jar(tempfile.mkdtemp(prefix="tessella-codecs-"))
                spark.conf.set("tessella.codecs.jar", jar)
            spark.sql(f"ADD JAR '{jar}'")
        for name, (cls, rtype) in FUNCTIONS.items():
            spark.udf.registerJavaFunction(name, _PREFIX + cls, rtype)
        # Hadoop resolves output formats through its configuration's class
        # loader; point it at the loader that sees the codec jar.
        jvm = spark.sparkContext._jvm
        loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
        found = jvm.java.lang.Class.forName(_PREFIX + "Decode", False, loader)
        spark.sparkContext._jsc.hadoopConfiguration().setClassLoader(found.getClassLoader())
        spark._tessella_codecs = True


def archive_helpers(spark: SparkSession):
    """The JVM class with the SequenceFile archive readers and writers."""
    ensure_codecs(spark)
    return spark.sparkContext._jvm.tessella.codecs.TileCodecs


def _call(name: str, *cols) -> Column:
    return F.call_function(name, *cols)


def png_encode(pixels, width, height, channels) -> Column:
    """Lossless PNG of stored-order pixels (gray, BGR or BGRA); null if the geometry is wrong."""
    return _call("tessella_png_encode", pixels, width, height, channels)


def jpeg_encode(pixels, width, height, channels) -> Column:
    """JPEG at ImageIO's default quality; alpha is dropped, gray stays gray."""
    return _call("tessella_jpeg_encode", pixels, width, height, channels)


def jpeg_encode_bounded(pixels, width, height, channels, max_error: float) -> Column:
    """JPEG at default settings, re-encoded at higher quality only where the decoded tile's
    mean absolute error would exceed ``max_error``: struct(payload, mean_abs_error, quality)."""
    return _call("tessella_jpeg_encode_bounded", pixels, width, height, channels,
                 F.lit(float(max_error)))


def image_decode(data) -> Column:
    """Decode PNG/JPEG/BMP/GIF bytes to struct(width, height, channels, pixels); null if not an image."""
    return _call("tessella_image_decode", data)


def to_jpeg(data) -> Column:
    """Decode any image, drop alpha and re-encode as JPEG: struct(width, height, channels, payload)."""
    return _call("tessella_to_jpeg", data)


def pixel_mean_abs_error(a, a_channels, b, b_channels) -> Column:
    """Mean absolute difference over colour samples of two equal-sized rasters (alpha ignored)."""
    return _call("tessella_pixel_mae", a, a_channels, b, b_channels)


def lzf_compress(data) -> Column:
    """Wrap bytes in an LZF stream ('ZV' chunks); empty input gives an empty stream."""
    return _call("tessella_lzf_compress", data)


def lzf_decompress(data) -> Column:
    """Unwrap an LZF stream; null when it is not a well-formed, complete chunk sequence."""
    return _call("tessella_lzf_decompress", data)


def split_raster(pixels, width, height, channels, grid_rows, grid_cols) -> Column:
    """Cut stored-order pixels into a grid: array of struct(tile_row, tile_col, pixels)."""
    return _call("tessella_split_raster", pixels, width, height, channels, grid_rows, grid_cols)


def halve_quad(top_left, top_right, bottom_left, bottom_right, width, height, channels) -> Column:
    """Pixels of one tile that shows four neighbours at half size; null ones count as zeros."""
    return _call("tessella_halve_quad", top_left, top_right, bottom_left, bottom_right, width,
                 height, channels)


def mean_luma(pixels, channels) -> Column:
    """Mean brightness of stored-order pixels; alpha doesn't count."""
    return _call("tessella_mean_luma", pixels, channels)


def list_folder(uri) -> Column:
    """All files in a folder and its subfolders: array of struct(path, length)."""
    return _call("tessella_list_folder", uri)


def read_file(uri) -> Column:
    """The bytes of a whole file on any file system that Spark reaches."""
    return _call("tessella_read_file", uri)
