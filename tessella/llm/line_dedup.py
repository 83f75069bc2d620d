"""Drops lines that many documents share, such as menus, footers and notices.

Long lines are exploded and hashed in a normal form, distinct documents are counted for each
hash, and lines over the threshold go from all documents but the last that holds them. Only
hashes are counted and joined; texts meet just the short lists of what they lose, and are put
together again from their other lines. A line that a third of all documents hold never
gathers in one task: it's counted by line and document first, and the commonest thousand lines
are broadcast to where the documents are. Any other line is in less than a thousandth of what
is joined.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.session import checkpoint_root

BLANKS = " \t\n\x0b\x0c\r"
LEAST_LETTERS, LEAST_DOCUMENTS = 40, 5
#: Lines that are broadcast: 24 bytes each.
COMMONEST = 1000


def line_key(line: Column) -> Column:
    """A line without white space at its ends, A-Z as a-z."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def line_hashes(lines: Column, least_letters: int) -> Column:
    """For each line the digest of its key; null for lines that are too short to count."""
    return F.transform(F.transform(lines, line_key), lambda key: F.when(
        F.length(key) >= least_letters, F.unhex(F.md5(key))))


def drop_shared_lines(docs: DataFrame, least_letters: int = LEAST_LETTERS,
                      least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Returns doc_id, `text` without shared lines, n_lines (before) and n_dropped.

    A line is shared if its key has at least `least_letters` characters and occurs in at
    least `least_documents` documents; it stays only in the one with the largest doc_id, as
    often as it occurs there. One row for each row of docs. Rows with the same doc_id count as
    one document. Rows without one aren't counted and keep all their lines. A null or empty
    text is one empty line. Other columns of docs are left out.
    """
    text = F.coalesce("text", F.lit(""))
    own = docs.select("doc_id", F.explode(F.array_compact(F.array_distinct(
        line_hashes(F.split(text, "\n"), least_letters)))).alias("line")).where("doc_id is not null")
    checkpoint_root(docs.sparkSession)
    shared = own.groupBy("line").agg(F.count_distinct("doc_id").alias("documents"),
                                     F.max("doc_id").alias("keeper")).where(
        F.col("documents") >= least_documents).checkpoint()
    commonest = shared.orderBy(F.desc("documents"), "line").limit(COMMONEST).select(
        "line", F.col("keeper").alias("known"))
    # Where the keeper is known already, the key meets nothing and is spread by document.
    judged = own.join(F.broadcast(commonest), "line", "left").withColumn("key", F.when(
        F.col("known").isNull(), F.col("line")).otherwise(F.concat(
            "line", F.col("doc_id").cast("string").cast("binary"))))
    lost = judged.join(shared.select(F.col("line").alias("key"), "keeper"), "key", "left").where(
        F.col("doc_id") < F.coalesce("known", "keeper")).groupBy("doc_id").agg(
        F.collect_set("line").alias("lost"))
    lines = F.split("text", "\n")
    stays = F.transform(F.arrays_zip(lines.alias("line"), line_hashes(
        lines, least_letters).alias("hash")), lambda x: F.when(
            ~F.coalesce(F.array_contains(F.col("lost"), x["hash"]), F.lit(False)), x["line"]))
    kept = F.when(F.col("lost").isNull(), lines).otherwise(F.array_compact(stays))
    return docs.select("doc_id", text.alias("text")).join(lost, "doc_id", "left").select(
        "doc_id", F.size(lines).alias("n_lines"), kept.alias("kept")).select(
        "doc_id", F.array_join("kept", "\n").alias("text"), F.col("n_lines").cast("long"),
        (F.col("n_lines") - F.size("kept")).cast("long").alias("n_dropped"))


def documents_without_shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of every document, how many went, and a digest of what is left."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                          F.sha2("text", 256).alias("kept_sha256"))


#: The same result in DuckDB's SQL, over a view `documents`.
SHARED_LINES_SQL = r"""
WITH split AS (
  SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
line AS (
  SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM line),
shared AS (
  SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
  GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
judged AS (
  SELECT k.*, coalesce(k.doc_id < s.keeper, false) AS lost
  FROM keyed k LEFT JOIN shared s ON k.key = s.key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (lost) AS n_dropped,
  sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT lost), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
