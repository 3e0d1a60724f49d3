"""Quality classifier: boosted trees over statistics of each document.

Texts are read once, into a narrow table of numbers that say how a text is
written, not what about. Spark ML grows histogram-based trees on the labelled
rows of that table. To score all rows, the trees are laid out as arrays in which
every node's children have fixed places, so that NumPy takes a whole batch down
all trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.llm.toxicity import is_held_out
from hybridrec.llm.words import count_between, mix, row_slices, split_words, window_hashes
from hybridrec.session import materialize, new_work_dir
from hybridrec.sources.tables import table_path

TREES, DEPTH = 20, 5
SEED = 2024
#: Texts that score at least this much are good ones.
GOOD_FROM = 0.7
#: Words in the windows whose repeats are counted.
WINDOW_WORDS = 3

_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123))
#: Kinds of bytes whose share of the text is a statistic.
BYTE_KINDS = {
    "upper": bytes(range(65, 91)), "letters": _LETTERS, "digits": b"0123456789", "stops": b".,;:", "calls": b"!?",
    "symbols": b"#*$%&|<>", "other_marks": b"\"'()+-/=@[\\]^_`{}~", "gaps": b" \t\n\v\f\r", "breaks": b"\n",
}
STATISTICS = ["words", "word_bytes", *BYTE_KINDS, "distinct_words", "distinct_windows", "echoes"]
_KINDS = [np.isin(np.arange(256), list(members)) for members in BYTE_KINDS.values()]


def _distinct(keys: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """Number of different keys in every group."""
    _, first = np.unique(mix(keys + group.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    return np.bincount(group[first], minlength=groups)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of :data:`STATISTICS` per text; texts without words have 0 throughout."""
    words = split_words(texts)
    n, size = words.counts, np.diff(words.text_bounds)
    doc = np.repeat(np.arange(len(n)), n)
    hashes = words.hashes(lower=True)
    at, windows = window_hashes(hashes, words.bounds, WINDOW_WORDS)
    echoes = np.flatnonzero((hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1]))
    counts = [(np.log1p(n), 1), (np.bincount(doc, words.ends - words.starts, len(n)), n),
              *((count_between(np.flatnonzero(kind[words.data]), words.text_bounds), size) for kind in _KINDS),
              (_distinct(hashes, doc, len(n)), n), (_distinct(windows, doc[at], len(n)), n - WINDOW_WORDS + 1),
              (np.bincount(doc[echoes], minlength=len(n)), n)]
    return np.where(n > 0, [part / np.maximum(whole, 1) for part, whole in counts], 0.0).T


def measure_texts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics``, an array in the order of :data:`STATISTICS`, of every whole text."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch):
                found = text_statistics(rows["text"])
                bounds = np.arange(0, found.size + 1, len(STATISTICS), dtype=np.int32)
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.ListArray.from_arrays(pa.array(bounds), pa.array(found.ravel()))], ["doc_id", "statistics"])

    return documents.select("doc_id", "text").mapInArrow(measure, "doc_id long, statistics array<double>")


@dataclass(frozen=True)
class TreeArrays:
    """Boosted trees, one row each; the children of node ``i`` are ``2i + 1`` and ``2i + 2``.

    Inner nodes ask whether a feature is at most the threshold. All leaves lie on
    the lowest level: a shallower one is repeated below its place. ``values``
    holds the weighted leaves of the lowest level only.
    """

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        trees, inner = self.features.shape
        node, tree = np.zeros((len(rows), trees), np.int64), np.arange(trees)
        for _ in range((inner + 1).bit_length() - 1):
            asked = np.take_along_axis(rows, self.features[tree, node], 1)
            node = 2 * node + 1 + (asked > self.thresholds[tree, node])
        margin = self.values[tree, node - inner].sum(1)
        return 1 / (1 + np.exp(-2 * margin))


def constant(probability: float) -> TreeArrays:
    """A model that gives every row the same probability."""
    return TreeArrays(np.zeros((1, 0), np.int64), np.zeros((1, 0)), np.full((1, 1), np.log(probability / (1 - probability)) / 2))


def flatten(model: GBTClassificationModel) -> TreeArrays:
    """Lay out a fitted model's trees as arrays; its nodes are few, whatever it was fitted to."""
    spark = SparkSession.active()
    path = new_work_dir(spark, "quality-trees")
    model.save(path)
    nodes = {(row["treeID"], row["id"]): row for row in spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()}
    weights, depth = model.treeWeights, max(tree.depth for tree in model.trees)
    inner = 2**depth - 1
    features, thresholds = np.zeros((len(weights), inner), np.int64), np.zeros((len(weights), inner))
    values = np.zeros((len(weights), inner + 1))
    places = [(tree, 0, 0) for tree in range(len(weights))]
    while places:
        tree, node, place = places.pop()
        row = nodes[tree, node]
        if place >= inner:
            values[tree, place - inner] = weights[tree] * row["prediction"]
            continue
        left, right = row["leftChild"], row["rightChild"]
        if left < 0:  # a leaf above the lowest level
            left = right = node
        else:
            features[tree, place], thresholds[tree, place] = row["split"]["featureIndex"], row["split"]["leftCategoriesOrThreshold"][0]
        places += [(tree, left, 2 * place + 1), (tree, right, 2 * place + 2)]
    return TreeArrays(features, thresholds, values)


def fit_quality(measured: DataFrame, labels: DataFrame, trees: int = TREES, depth: int = DEPTH) -> TreeArrays:
    """Learn from all rows of :func:`measure_texts` whose ``doc_id`` has a label.

    ``labels`` has ``doc_id`` and ``quality``, 0 or 1. Null labels and ids are
    left out, and a document labelled both ways counts as bad. Without examples
    of both kinds every text gets the share of good ones, drawn towards one half
    as by one more example of each kind.
    """
    chosen = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min(F.col("quality").cast("double")).alias("label"))
    examples = materialize(measured.join(chosen, "doc_id").select(array_to_vector("statistics").alias("features"), "label"), "labelled")
    size = examples.agg(F.coalesce(F.sum("label"), F.lit(0.0)).alias("good"), F.count("*").alias("all")).first()
    if not 0 < size["good"] < size["all"]:
        return constant((size["good"] + 1) / (size["all"] + 2))
    return flatten(GBTClassifier(maxIter=trees, maxDepth=depth, seed=SEED).fit(examples))


def score_quality(measured: DataFrame, model: TreeArrays) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is good, for every row of :func:`measure_texts`."""
    shared = measured.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["statistics"].flatten().to_numpy().reshape(len(batch), len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(shared.value.probability(rows))], ["doc_id", "score"])

    return measured.select("doc_id", "statistics").mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out quarter.

    Returns ``doc_id, held_out, score, predicted``. Null, empty and blank texts
    are scored as texts without words, repeated rows each.
    """
    documents, labels = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "labels"))
    measured = materialize(measure_texts(documents), "text-statistics")
    return score_quality(measured, fit_quality(measured, labels.where(~is_held_out()))).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
