"""Session helpers: table loading, shared work folders and shipping the package.

Jobs that write intermediate or final data put it under the folder named by
``spark.checkpoint.dir`` (the cluster's shared storage). When that setting is
absent and Spark runs in local mode, a private folder is created and set as the
checkpoint directory, which is what tests need; on a cluster the setting is
required.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_lock = threading.Lock()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``tables_dir``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tessella-checkpoints-")
    if not sc.getCheckpointDir():  # Spark adds a folder of its own each time this is set
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared root."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/tessella-work/{job}/{uuid.uuid4().hex}"
    fs, p = _hadoop_path(spark, path)
    fs.mkdirs(p)
    return path


def _hadoop_path(spark: SparkSession, uri: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(uri)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def full_uri(spark: SparkSession, uri: str) -> str:
    """``uri`` with its scheme and as an absolute path, the way listings spell it."""
    fs, p = _hadoop_path(spark, uri)
    return fs.makeQualified(p).toString()


def is_dir(spark: SparkSession, uri: str) -> bool:
    """Whether ``uri`` is an existing folder, on any file system Spark can reach."""
    fs, p = _hadoop_path(spark, uri)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, uri: str) -> list[str]:
    """Names of the entries of folder ``uri`` (empty when it does not exist)."""
    fs, p = _hadoop_path(spark, uri)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def ship_package(spark: SparkSession) -> None:
    """Make ``tessella`` importable by Python workers (for pandas UDFs and writers)."""
    sc = spark.sparkContext
    with _lock:
        if getattr(sc, "_tessella_shipped", False):
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        out = tempfile.mkdtemp(prefix="tessella-pyfiles-")
        archive = os.path.join(out, "tessella.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, dirs, files in os.walk(pkg_dir):
                dirs[:] = [d for d in dirs if d != "__pycache__"]
                for f in files:
                    if f.endswith(".py") or f.endswith(".java") or f.endswith(".sql"):
                        full = os.path.join(folder, f)
                        rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                        zf.write(full, rel)
        sc.addPyFile(archive)
        sc._tessella_shipped = True

