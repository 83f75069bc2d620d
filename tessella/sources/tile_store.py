"""The tile store: one lasting table that takes puts, answers gets and is compacted in place.

Tiles lie in Parquet folders that are written once and never changed. A commit file lists the
folders that make up the store, so readers see all of a change or nothing of it. A new commit
is written under a hidden name and renamed, which fails if another writer was faster; that
writer's commit is then read and the change is tried on top of it. Each commit also names the
last batch of every writer: a batch that is sent again after a stop is known and stored once.

Every folder has an index with the keys and arrival numbers that each file spans. A lookup
opens only files that can hold what it asks for.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.keys import valid_store_key
from tessella.operators.layout import KEY, range_partition
from tessella.session import list_names

TILES = ("seq bigint, image_id string, zkey bigint, format string, put_at timestamp, "
         "payload binary")
REJECTED = "seq bigint, image_id string, zkey bigint, reason string"
INDEX = ("path string, rows bigint, low struct<image_id:string,zkey:bigint>, "
         "high struct<image_id:string,zkey:bigint>, low_seq bigint, high_seq bigint")


class Conflict(Exception):
    """A change can't be made any more, since another writer replaced what it's based on."""


@dataclass(frozen=True)
class Commit:
    """What the store consists of: folders of tiles and of rejected puts, and writers' last batches."""

    number: int = 0
    tiles: tuple[str, ...] = ()
    rejected: tuple[str, ...] = ()
    batches: dict[str, int] = field(default_factory=dict)


class TileStore:
    """A tile store in the folder ``path``, which any file system that Spark reaches can hold."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # ------------------------------------------------------------- commits

    def _commit_path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/commits/{name}")

    def latest(self) -> Commit:
        """The newest commit; an empty one for a new store."""
        names = [n for n in list_names(self.spark, f"{self.path}/commits") if n[:1].isdigit()]
        if not names:
            return Commit()
        where = self._commit_path(max(names))
        stream = where.getFileSystem(self._conf).open(where)
        try:
            text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        stored = json.loads(text)
        return Commit(stored["number"], tuple(stored["tiles"]), tuple(stored["rejected"]),
                      stored["batches"])

    def publish(self, commit: Commit) -> bool:
        """Makes a commit the newest one; False if another writer has taken its number."""
        final = self._commit_path(f"{commit.number:012d}.json")
        draft = self._commit_path(f".{uuid.uuid4().hex}")
        out = draft.getFileSystem(self._conf).create(draft, False)
        try:
            out.write(bytearray(json.dumps(vars(commit)).encode()))
        finally:
            out.close()
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            draft.getFileSystem(self._conf).getUri(), self._conf)
        never_replace = self.spark.sparkContext._gateway.new_array(
            getattr(self._jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:
            context.rename(draft, final, never_replace)
            return True
        except Exception as error:  # py4j wraps what Java raised
            if "FileAlreadyExistsException" not in str(error):
                raise
            return False

    def _change(self, change) -> Commit:
        """Publishes change(newest commit), again if others commit meanwhile; None changes nothing."""
        while True:
            newest = self.latest()
            changed = change(newest)
            if changed is None:
                return newest
            changed = replace(changed, number=newest.number + 1)
            if self.publish(changed):
                return changed

    # --------------------------------------------------------------- reading

    def _read(self, folders: Iterable[str], schema: str) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self) -> DataFrame:
        """All stored tiles."""
        return self._read(self.latest().tiles, TILES)

    def rejected(self) -> DataFrame:
        """Puts that couldn't be stored, with the reason."""
        return self._read(self.latest().rejected, REJECTED)

    def index(self) -> DataFrame:
        """A row for each file: its path in the store, rows, and smallest and largest key and arrival number."""
        return self._read([f"index/{t}" for t in self.latest().tiles], INDEX)

    def read_files(self, paths: list[str]) -> DataFrame:
        """The tiles of some of the store's files or folders."""
        return self._read(paths, TILES)

    # --------------------------------------------------------------- writing

    def _write_tiles(self, tiles: DataFrame) -> str:
        """Writes a new folder and its index; the store is unchanged until it's committed."""
        folder = f"tiles/{uuid.uuid4().hex}"
        tiles.select(*[c.split()[0] for c in TILES.split(", ")]).write.parquet(
            f"{self.path}/{folder}")
        written = self.spark.read.schema(TILES).parquet(f"{self.path}/{folder}")
        # Only key columns are read; one row for each file.
        written.groupBy(F.concat(F.lit(f"{folder}/"), "_metadata.file_name").alias("path")).agg(
            F.count("*").alias("rows"), F.min(F.struct(*KEY)).alias("low"),
            F.max(F.struct(*KEY)).alias("high"), F.min("seq").alias("low_seq"),
            F.max("seq").alias("high_seq")).coalesce(1).write.parquet(f"{self.path}/index/{folder}")
        return folder

    def append(self, tiles: DataFrame) -> str:
        """Adds tiles, all at once, and returns their folder; a missing seq, format or put_at is null."""
        absent = {c.split()[0]: F.lit(None).cast(c.split()[1]) for c in TILES.split(", ")
                  if c.split()[0] not in tiles.columns}
        new = self._write_tiles(tiles.withColumns(absent) if absent else tiles)
        self._change(lambda now: replace(now, tiles=(*now.tiles, new)))
        return new

    def put(self, puts: DataFrame, writer: str, batch: int) -> Commit:
        """Stores each valid put once: one row for each seq, however often it's delivered.

        Copies within the batch are dropped, and so are puts whose seq the store or its
        rejected puts hold. Those are looked up by the span of arrival numbers, so a batch of
        new puts opens no stored file, and nothing about earlier ones is kept in memory. A batch
        that ``writer`` has committed before changes nothing.
        """
        done = lambda commit: commit.batches.get(writer, -1) >= batch
        now = self.latest()
        if done(now):
            return now
        span = puts.agg(F.min("seq").alias("low"), F.max("seq").alias("high")).first()
        if span.low is None:
            return self._change(lambda c: None if done(c) else replace(
                c, batches=c.batches | {writer: batch}))
        within = F.col("seq").between(span.low, span.high)
        files = [r.path for r in self.index().where(
            (F.col("low_seq") <= span.high) & (F.col("high_seq") >= span.low)).select("path").collect()]
        known = self.read_files(files).where(within).select("seq")
        valid = F.coalesce(valid_store_key(), F.lit(False))
        new = self._write_tiles(puts.where(valid).dropDuplicates(["seq"]).join(
            known, "seq", "left_anti"))
        refused = f"rejected/{uuid.uuid4().hex}"
        (puts.where(~valid).select("seq", "image_id", "zkey", F.when(
            F.col("image_id").isNull(), "missing_image").when(
            F.col("zkey").isNull(), "missing_key").otherwise("key_out_of_range").alias("reason"))
         .distinct().join(self.rejected().where(within).select("seq"), "seq", "left_anti")
         .write.parquet(f"{self.path}/{refused}"))
        return self._change(lambda c: None if done(c) else replace(
            c, tiles=(*c.tiles, new), rejected=(*c.rejected, refused),
            batches=c.batches | {writer: batch}))

    def compact(self, files: int | None = None) -> Commit:
        """Rewrites the stored tiles as ``files`` key ranges, each a sorted file; rows stay the same."""
        return self.rewrite(lambda tiles: range_partition(tiles, files))

    def rewrite(self, arrange: Callable[[DataFrame], DataFrame]) -> Commit:
        """Stores arrange(tiles) in place of the tiles; arrange must keep all rows.

        Puts may go on meanwhile: what they add stays beside the new files. Old folders are left
        where they are, for readers that have opened them.
        """
        old = self.latest().tiles
        new = self._write_tiles(arrange(self._read(old, TILES)))

        def swap(now: Commit) -> Commit:
            if not set(old) <= set(now.tiles):
                raise Conflict("the tiles were rewritten by someone else")
            return replace(now, tiles=(new, *(t for t in now.tiles if t not in old)))

        return self._change(swap)
