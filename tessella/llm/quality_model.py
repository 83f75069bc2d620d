"""Quality classifier: an additive model with pairwise interactions over text statistics.

Each statistic of a text is put into a bin, and a lookup table holds what each bin adds
to the score; a few more tables hold what pairs of statistics add together. The tables
are learned by boosting: features take turns, and each turn adds a shallow tree over one
feature's bins (then over one pair's) to its table. So a score is a sum of table entries
and can be read off per feature.

The tables are fitted on a sample of labelled documents of bounded size; every document
is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tessella.llm.text_arrays import shingle_hashes, slices, text_bytes, word_hashes
from tessella.session import ship_package

#: Labelled documents that the tables are fitted on, at most.
SAMPLED_LABELS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, RATE, DEPTH = 150, 0.15, 2
CLASSES = ["lower", "upper", "digit", "space", "line", "symbol", "stop", "shout", "mark", "wide"]
FEATURES = ["log_words", "word_bytes", "upper", "digit", "line", "symbol", "stop", "shout", "mark",
            "wide", "distinct_words", "distinct_triples", "doubled_words"]


def byte_classes() -> np.ndarray:
    """The place in CLASSES of each byte."""
    kind = np.full(256, CLASSES.index("mark"))
    for name, letters in (("lower", range(97, 123)), ("upper", range(65, 91)),
                          ("digit", range(48, 58)), ("space", range(33)), ("line", b"\n"),
                          ("symbol", b"#*$%&|<>"), ("stop", b".,;:"), ("shout", b"!?"),
                          ("wide", range(128, 256))):
        kind[list(letters)] = CLASSES.index(name)
    return kind


BYTE_CLASS = byte_classes()


def distinct(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many different values each text has; values lie text after text."""
    of = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    keys = np.sort(of << np.uint64(40) | values >> np.uint64(24))
    first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    return np.bincount((keys[first] >> np.uint64(40)).astype(int), minlength=len(counts))


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of FEATURES for each text; those of an empty or null text are all 0."""
    data, bounds = text_bytes(texts)
    n, sizes = len(bounds) - 1, np.diff(bounds)
    of = np.repeat(np.arange(n) * len(CLASSES), sizes)
    each = np.bincount(of + BYTE_CLASS[data], minlength=n * len(CLASSES)).reshape(n, -1)
    number = dict(zip(CLASSES, each.T, strict=True))
    words, counts = word_hashes(data, bounds)
    triples, triple_counts = shingle_hashes(words, counts, 3)
    of_word = np.repeat(np.arange(n), counts)
    doubled = np.bincount(of_word[1:][(words[1:] == words[:-1]) & (of_word[1:] == of_word[:-1])],
                          minlength=n)
    some, letters = np.maximum(counts, 1), number["lower"] + number["upper"] + number["wide"]
    shares = [number[c] / some for c in ("digit", "line", "symbol", "stop", "shout", "mark")]
    return np.column_stack([
        np.log1p(counts), (sizes - number["space"] - number["line"]) / some,
        number["upper"] / np.maximum(letters, 1), *shares, number["wide"] / np.maximum(letters, 1),
        distinct(words, counts) / some,
        distinct(triples, triple_counts) / np.maximum(triple_counts, 1), doubled / some])


def tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """A tree of axis-parallel cuts through a histogram of one or more axes: its leaves' values."""
    g, w = gradient.sum(), weight.sum()
    best, cut = 1e-6, None
    for axis in range(gradient.ndim if depth else 0):
        others = tuple(a for a in range(gradient.ndim) if a != axis)
        left, heavy = gradient.sum(others).cumsum()[:-1], weight.sum(others).cumsum()[:-1]
        gain = left**2 / (heavy + 1) + (g - left) ** 2 / (w - heavy + 1) - g**2 / (w + 1)
        gain[(heavy < 1) | (w - heavy < 1)] = 0
        if len(gain) and gain.max() > best:
            best, cut = gain.max(), (axis, int(gain.argmax()) + 1)
    if cut is None:
        return np.full(gradient.shape, g / (w + 1))
    parts = zip(np.split(gradient, [cut[1]], cut[0]), np.split(weight, [cut[1]], cut[0]),
                strict=True)
    return np.concatenate([tree(*part, depth - 1) for part in parts], cut[0])


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; a table belongs to one feature or to a pair."""

    start: float
    edges: list[np.ndarray]
    pair_edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    def bins(self, x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, c, side="right")
                                for e, c in zip(edges, x.T, strict=True)])

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        fine, coarse = self.bins(x, self.edges), self.bins(x, self.pair_edges)
        total = np.full(len(x), self.start)
        for features, table in self.tables.items():
            own = fine if len(features) == 1 else coarse
            total += table[tuple(own[:, f] for f in features)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Learns the tables; with labels of one kind, or none, every score is (nearly) constant."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    cuts = lambda n: [np.unique(np.quantile(c, np.linspace(0, 1, n + 1)[1:-1])) if len(c)
                      else np.zeros(0) for c in x.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), cuts(BINS), cuts(PAIR_BINS), {})
    if len(y) == 0 or y.min() == y.max():
        return model
    fine, coarse = model.bins(x, model.edges), model.bins(x, model.pair_edges)
    total = np.full(len(y), model.start)

    def histograms(features: tuple[int, ...]) -> tuple[np.ndarray, tuple, np.ndarray, np.ndarray]:
        own, edges = (fine, model.edges) if len(features) == 1 else (coarse, model.pair_edges)
        shape = tuple(len(edges[f]) + 1 for f in features)
        cell = np.ravel_multi_index(tuple(own[:, f] for f in features), shape)
        p = 1 / (1 + np.exp(-total))
        sums = [np.bincount(cell, v, int(np.prod(shape))).reshape(shape) for v in (y - p, p * (1 - p))]
        return cell, shape, *sums

    def boost(groups: list[tuple[int, ...]]) -> None:
        nonlocal total
        for _ in range(ROUNDS):
            for features in groups:
                cell, shape, gradient, weight = histograms(features)
                step = RATE * tree(gradient, weight, DEPTH)
                model.tables[features] = model.tables.get(features, np.zeros(shape)) + step
                total = total + step.ravel()[cell]

    boost([(f,) for f in range(x.shape[1])])
    gains = {}
    for pair in combinations(range(x.shape[1]), 2):
        _, _, gradient, weight = histograms(pair)
        gains[pair] = (gradient * tree(gradient, weight, DEPTH)).sum()
    boost(sorted(gains, key=gains.get, reverse=True)[:PAIRS])
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = SAMPLED_LABELS) -> DataFrame:
    """text and label of at most so many documents of labels (doc_id, label), chosen by hash.

    Null labels and documents with different labels are left out.
    """
    chosen = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("other")).where("label = other").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(most).select("doc_id", "label")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def fit_quality(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Learns from labels (doc_id, label 0 or 1) of docs; only statistics reach the driver."""
    ship_package(docs.sparkSession)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                x = text_features(part.column("text"))
                yield pa.RecordBatch.from_arrays([*map(pa.array, x.T), part.column("label")],
                                                 [*FEATURES, "label"])

    kinds = ", ".join(f"{f} double" for f in FEATURES)
    rows = labelled_sample(docs, labels).withColumn("label", F.col("label").cast("double")) \
        .mapInArrow(features, f"{kinds}, label double").toPandas().sort_values([*FEATURES, "label"])
    return fit(rows[FEATURES].to_numpy(), rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel, column: str = "score") -> DataFrame:
    """docs with a further column, the probability of good quality; it replaces one of that name.

    Null texts are scored as empty ones. All other columns and rows stay as they are.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop(column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(model.scores(text_features(part.column("text"))))],
                    [*part.schema.names, column])

    return docs.mapInArrow(score, StructType([*docs.schema, StructField(column, DoubleType())]))


def is_held_out(parts: int, remainder: int):
    """Whether a document's labels are kept back for testing, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == remainder, F.lit(False))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~is_held_out(5, 0))
    model = fit_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return score_quality(docs, model).select(
        "doc_id", is_held_out(5, 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
