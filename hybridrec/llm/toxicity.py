"""Toxic passages: maximum-scoring segments over word log-odds.

Labelled documents tell how much likelier a document with a given word is to
be toxic. A Dirichlet prior shrinks a word's evidence to that of its stem (its
first characters), and a stem's to the base rate, so that unseen forms of a
known stem count while rare words prove little. A linear scan then finds every
passage whose summed log-odds can't be raised by growing or shrinking it.
Extreme-value statistics say how often a clean text of the same length has
such a passage by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.llm.words import Words, count_between, row_slices, span_hashes, split_words
from hybridrec.sources.tables import table_path

#: Labelled documents to learn from, at most, chosen by a hash of their id.
MAX_LABELLED = 20_000
#: Words and stems in the model, at most: those with the strongest evidence.
MAX_TERMS = 100_000
STEM_CHARS = 4
#: Pseudo-documents of the priors: the base rate's for a stem, the stem's for a word.
STEM_PRIOR = WORD_PRIOR = 5.0
#: Log-odds that every word loses, so that sums fall outside toxic passages.
DRIFT = 0.5
TOXIC_FROM = 0.3

_STEM_MARK = np.uint64(0x5851F42D4C957F2D)
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("log_odds", pa.float64())]))


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of words and marked stems, and the log-odds of each."""

    terms: np.ndarray
    log_odds: np.ndarray

    def of(self, terms: np.ndarray) -> np.ndarray:
        """Log-odds of the given terms; NaN where unknown."""
        if not len(self.terms):
            return np.full(len(terms), np.nan)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, self.log_odds[at], np.nan)

    def word_scores(self, words: Words) -> np.ndarray:
        """Each word's log-odds, or else its stem's, or else none, less the drift."""
        own, stem = (self.of(terms) for terms in hash_terms(words))
        return np.nan_to_num(np.where(np.isnan(own), stem, own)) - DRIFT


def hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of their stems, A-Z folded; a stem never equals a word."""
    stems = span_hashes(words.data, words.starts, words.prefix_ends(STEM_CHARS), lower=True)
    return words.hashes(lower=True), stems ^ _STEM_MARK


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word (and its stem) and per stem: the toxic and the clean documents that hold it."""
    for batch in batches:
        for rows in row_slices(batch):
            words = split_words(rows["text"])
            toxic = rows["toxic"].to_numpy(zero_copy_only=False).astype(np.int64)
            doc = np.repeat(np.arange(len(rows)), words.counts)
            word, stem = hash_terms(words)
            for term in (word, stem):
                order = np.lexsort((doc, term))
                term, of, parent = term[order], doc[order], stem[order]
                once = np.append(True, (term[1:] != term[:-1]) | (of[1:] != of[:-1]))[: len(term)]
                term, of, parent = term[once], of[once], parent[once]
                first = np.flatnonzero(np.append(True, term[1:] != term[:-1])[: len(term)])
                hits = np.add.reduceat(toxic[of], first) if len(first) else first
                docs = np.diff(np.append(first, len(term)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (term[first].view(np.int64), parent[first].view(np.int64), hits, docs - hits)],
                    ["term", "stem", "toxic", "clean"])


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn log-odds from the documents that have a label.

    ``labels`` has ``doc_id`` and ``toxic``, 0 or 1. Null labels are left out,
    and a document labelled both ways counts as toxic. At most
    ``max_labelled`` labels are used, which also bounds what is broadcast. If
    they don't hold both classes, nothing is learned and every text scores 0.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id")
              .agg(F.max(F.col("toxic").cast("long")).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    size = chosen.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"), F.count("*").alias("all")).first()
    if not 0 < size["toxic"] < size["all"]:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0))
    base = size["toxic"] / size["all"]

    def log_odds(rate: Column) -> Column:
        return F.log(rate / (1 - rate)) - float(np.log(base / (1 - base)))

    def shrunk(prior: float, rate: Column) -> Column:
        return (F.col("toxic") + prior * rate) / (F.col("toxic") + F.col("clean") + prior)

    counts = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
              .mapInArrow(count_terms, "term long, stem long, toxic long, clean long")
              .groupBy("term", "stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    stems = counts.where("term = stem").select("stem", shrunk(STEM_PRIOR, F.lit(base)).alias("stem_rate"))
    terms = counts.join(stems, "stem").select(
        "term", log_odds(F.when(F.col("term") == F.col("stem"), F.col("stem_rate")).otherwise(shrunk(WORD_PRIOR, F.col("stem_rate")))).alias("log_odds"),
        F.when(F.col("term") == F.col("stem"), 0.0).otherwise(log_odds(F.col("stem_rate"))).alias("otherwise"))
    # a term whose absence from the model changes no score by half a unit isn't needed
    told = F.abs(F.greatest("log_odds", F.lit(0.0)) - F.greatest("otherwise", F.lit(0.0)))
    rows = terms.where(told > 0.5).orderBy(told.desc(), "term").limit(MAX_TERMS).select("term", "log_odds").toPandas()
    keys = rows["term"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return ToxicityModel(keys[order], rows["log_odds"].to_numpy(float)[order])


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, last + 1, sum)`` of a sequence, in linear time.

    Segments don't overlap. Each is kept with the running sum before it; a new
    positive score joins earlier segments when that raises their sum.
    """
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    found: list[tuple[int, int, float, float, int]] = []  # first, end, sum before, sum after, nearest earlier one that began lower
    for at in np.flatnonzero(scores > 0).tolist():
        first, before, after = at, float(sums[at]), float(sums[at + 1])
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= after:
                break
            first, _, before, _, earlier = found[lower]
            del found[lower:]
            lower = earlier
        found.append((first, at + 1, before, after, lower))
    return [(first, end, after - before) for first, end, before, after, _ in found]


def chance_score(n_words: int, sums: list[float]) -> float:
    """How sure it is, from 0 to 1, that passages with these sums aren't chance finds.

    Exponentials of log-odds average at most 1 over clean text, so a clean
    text of ``n`` words has ``n * exp(-sum)`` passages as high, at most. These
    expectations multiply over passages that are each significant, and the
    chance of seeing none is the extreme-value law ``exp(-expected)``.
    """
    if not sums:
        return 0.0
    length = np.log(n_words)
    evidence = sum(s - length for s in sums if s > length) or max(sums) - length
    return float(np.exp(-np.exp(min(-evidence, 50.0))))


def score_texts(texts: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, list[list[dict]]]:
    """Score and significant passages of every text."""
    words = split_words(texts)
    scores = model.word_scores(words)
    hits = count_between(np.flatnonzero(scores > 0), words.bounds)
    totals, passages = np.zeros(len(texts)), [[] for _ in range(len(texts))]
    for row in np.flatnonzero(hits).tolist():
        first, last = words.bounds[row : row + 2].tolist()
        segments = maximal_segments(scores[first:last])
        totals[row] = chance_score(last - first, [s for *_, s in segments])
        from_, to = words.text_bounds[row : row + 2]
        leads = None
        for begin, end, total in segments:
            if total > np.log(last - first):
                leads = np.flatnonzero((words.data[from_:to] & 0xC0) != 0x80) if leads is None else leads
                span = np.searchsorted(leads, [words.starts[first + begin] - from_, words.ends[first + end - 1] - from_]).tolist()
                passages[row].append({"start": span[0], "end": span[1], "log_odds": total})
    return totals, passages


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text.

    Returns ``doc_id``, ``score`` and ``passages``: the significant ones as
    ``(start, end, log_odds)`` with character positions, end exclusive. Texts
    that are null, empty or without words score 0. Repeated rows are scored
    each, and other columns are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch):
                totals, passages = score_texts(rows["text"], shared.value)
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(totals), pa.array(passages, _SPANS)], ["doc_id", "score", "passages"])

    return documents.select("doc_id", "text").mapInArrow(
        score, "doc_id long, score double, passages array<struct<start:long,end:long,log_odds:double>>")


def keep_clean(documents: DataFrame, model: ToxicityModel, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The rows whose text scores below ``toxic_from``, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch):
                yield rows.filter(pa.array(score_texts(rows["text"], shared.value)[0] < toxic_from))

    return documents.mapInArrow(keep, documents.schema)


def is_held_out(doc_id: str = "doc_id", folds: int = 4) -> Column:
    """Whether a document is kept for evaluation: one of ``folds`` parts, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 2, F.lit(False))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out quarter.

    Returns ``doc_id, held_out, score, predicted, passages``.
    """
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(~is_held_out())
    return score_toxicity(documents, fit_toxicity(documents, labels)).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "passages")
