"""tessella: a Spark-native engine for tiled image archives.

Images are cut into grids, each tile is keyed by the Z-order (Morton) code of
its cell, and tiles are stored, clustered by key, in Parquet or Hadoop
SequenceFiles. Every operation is a DataFrame transformation that runs on the
executors; see the README for the module map.
"""

__version__ = "0.1.0"
