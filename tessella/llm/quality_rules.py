"""Rule-based quality filter that keeps a ledger: every rule is evaluated once per document.

The ledger holds what was measured and one failure bit per rule. A policy is a set
of rules, written as a bit mask; applying one, or asking what a policy would drop
without one of its rules, needs only bitwise work on the ledger and no text.
All of it is built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
#: Each rule's failure condition on the measurements; its place here is its bit.
RULES = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_phrases": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "symbols": lambda m: 100 * m["n_symbols"] > 25 * m["n_words"],
    "repeated_lines": lambda m: 100 * m["n_dup_lines"] > 60 * m["n_lines"],
    "word_length": lambda m: (m["word_chars"] < 2 * m["n_words"])
                             | (m["word_chars"] > 20 * m["n_words"]),
    "shouting": lambda m: 100 * m["n_upper"] > 50 * m["word_chars"],
}
#: Versioned policies: the rules that each applies.
POLICIES = {
    "base": ["few_words", "repeated_phrases"],
    "v1": list(RULES),
}


def mask_of(rules: list[str]) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def let(value: Column, use) -> Column:
    """use(value), with value computed once however often it's used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of three that occurs twice or more."""

    def count(sorted_runs: Column) -> Column:
        same = lambda run, at: run["hash"] == F.get(sorted_runs, at)["hash"]
        starts = F.transform(F.filter(
            sorted_runs, lambda run, at: F.coalesce(same(run, at - 1), F.lit(False))
            | F.coalesce(same(run, at + 1), F.lit(False))), lambda run: run["at"])
        return let(starts, lambda s: F.size(F.array_union(
            F.array_union(s, F.transform(s, lambda x: x + 1)), F.transform(s, lambda x: x + 2))))

    def runs(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
                           lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))

    def sort_if_repeated(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(F.sort_array(F.transform(hashes, lambda h, i: F.struct(
                h.alias("hash"), i.alias("at")))), count))

    return let(runs(words), sort_if_repeated)


def measure(text: Column) -> Column:
    """A struct of everything the rules look at."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]"))
    without = lambda letters: F.length(text) - F.length(F.translate(text, letters, ""))
    return let(F.array_remove(F.split(text, r"[ \x09-\x0D]+"), ""), lambda words: let(
        lines, lambda own: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            without(SYMBOLS).cast("long").alias("n_symbols"),
            without("ABCDEFGHIJKLMNOPQRSTUVWXYZ").cast("long").alias("n_upper"),
            F.size(own).cast("long").alias("n_lines"),
            (F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"))))


def failures(measured: Column) -> Column:
    """A mask with a bit for each rule that failed."""
    bits = [F.when(rule(measured), 1 << k).otherwise(0) for k, rule in enumerate(RULES.values())]
    return sum(bits, F.lit(0)).cast("long")


def passes(failed: Column, policy: str) -> Column:
    """Whether a policy keeps what failed so."""
    return failed.bitwiseAND(mask_of(POLICIES[policy])) == 0


def rule_ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements and `failed`, a mask with a bit for each rule that failed.

    One row for each row of docs. A null text counts as empty: it has no words and
    fails the rule about few words. Other columns of docs are left out.
    """
    return docs.select("doc_id", measure(F.coalesce("text", F.lit(""))).alias("m")).select(
        "doc_id", "m.*", failures(F.col("m")).alias("failed"))


def keep_passing(docs: DataFrame, policy: str) -> DataFrame:
    """The rows of docs, with all their columns, that a policy keeps."""
    measured = measure(F.coalesce(docs["text"], F.lit("")))
    return docs.where(let(measured, lambda m: passes(failures(m), policy)))


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: how many documents fail it, and how many fail nothing else.

    The latter would be kept if the rule were left out. Documents are first counted by
    their failures, so only one row for each combination is looked at.
    """
    counts = ledger.groupBy(F.col("failed").bitwiseAND(mask_of(POLICIES[policy])).alias("failed")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask_of([r])).alias("bit"))
                                for r in POLICIES[policy]]))
    return counts.select("failed", "n", rules.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0))
        .alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0))
        .alias("n_failed_alone"))


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ledger of every document, and whether the base rules and the current policy keep it."""
    ledger = rule_ledger(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return ledger.select("*", (~passes(F.col("failed"), "base")).alias("base_failed"),
                         passes(F.col("failed"), "v1").alias("kept"))
