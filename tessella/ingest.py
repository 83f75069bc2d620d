"""Archive folders of PNG tile files from the command line.

    python -m tessella.ingest /data/tilesets /data/archives Y 5

stores every folder <set> under /data/tilesets as /data/archives/<set>, a sequence file of
32-bit keys and untouched file bytes. With Y (or y) it is cut into key ranges, as many as the
last argument says; without, it is sorted by key. The key of a file is the number before the
first '_' of its name. Files that can't be stored are listed, with the reason, in
/data/archives/_skipped/files.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tessella.plans.sequence_jobs import archive_folder


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessella.ingest",
                                     description=__doc__.split("\n")[0])
    parser.add_argument("folder", help="folder that holds a folder of tile files for each image")
    parser.add_argument("out", help="new folder for the archives")
    parser.add_argument("ranged", nargs="?", default="N", choices=["Y", "y", "N", "n"],
                        help="Y: cut each archive into key ranges; N: sort it by key")
    parser.add_argument("ranges", nargs="?", type=int, default=5, help="most key ranges per archive")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("tessella ingest").getOrCreate()
    skipped = archive_folder(spark, args.folder, args.out, args.ranged in "Yy", args.ranges)
    for reason, count in sorted(skipped.groupBy("reason").count().collect()):
        print(f"skipped {count} files: {reason}")


if __name__ == "__main__":
    main()
