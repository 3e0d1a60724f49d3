"""Importance resampling: draw the documents that look most like a target set of texts.

Word n-grams are hashed into buckets. How much likelier a bucket is in the
target than in the corpus gives its gain, and a document's gains add up to its
log-importance. Gumbel noise from a hash of the id turns the top of that ranking
into a weighted sample without replacement that is the same on every run.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.llm.words import row_slices, text_bytes
from hybridrec.session import materialize
from hybridrec.sources.tables import table_path

BUCKETS = 10_000
#: Words in the longest n-gram.
ORDER = 1
#: Documents with fewer words are never drawn.
MIN_WORDS = 20
#: Percentage of the other documents to draw.
SHARE = 10
SEED = 2024

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space; other bytes of UTF-8 stay.
_TABLE = bytes(c if c >= 0x80 or chr(c).isalnum() else 32 for c in range(256)).lower()


def hash_ngrams(text: bytes, order: int = ORDER) -> tuple[int, list[int]]:
    """Number of words in a text, and the CRC-32 of every run of up to ``order`` words joined by single spaces."""
    words = text.translate(_TABLE).split()
    runs = list(map(crc32, words))
    found = runs
    for length in range(2, order + 1):
        runs = [crc32(word, crc32(b" ", seed)) for seed, word in zip(runs, words[length - 1 :], strict=False)]
        found = found + runs
    return len(words), found


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in batches:
        for rows in row_slices(batch):
            data, bounds = text_bytes(rows["text"])
            yield rows, [data[first:last].tobytes() for first, last in zip(bounds[:-1], bounds[1:], strict=True)]


def bucket_counts(texts: DataFrame, order: int = ORDER, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all ``texts`` fall into each bucket; at most one row per bucket and task is shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, slice_texts in _texts(batches):
            seen = Counter()
            for text in slice_texts:
                seen.update(hash_ngrams(text, order)[1])
            np.add.at(total, np.fromiter(seen.keys(), np.int64, len(seen)) % buckets, np.fromiter(seen.values(), np.int64, len(seen)))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "found"])

    counts = np.zeros(buckets, np.int64)
    for bucket, found in texts.select("text").mapInArrow(count, "bucket long, found long").groupBy("bucket").agg(F.sum("found")).collect():
        counts[bucket] = found
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio between each bucket's smoothed share in the target and in the corpus, rounded down."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weigh_documents(documents: DataFrame, gains: np.ndarray, order: int = ORDER) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` (n-grams, repeats counted) and ``weight`` (their summed gains) of every text."""
    shared = documents.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in _texts(batches):
            found = np.zeros((3, len(texts)), np.int64)
            for i, text in enumerate(texts):
                n_words, hashes = hash_ngrams(text, order)
                found[:, i] = n_words, len(hashes), shared.value[np.array(hashes, np.int64) % len(shared.value)].sum()
            yield pa.RecordBatch.from_arrays([rows["doc_id"], *map(pa.array, found)], ["doc_id", "n_words", "n_features", "weight"])

    return documents.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def draw_documents(weighed: DataFrame, share: int = SHARE, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Rank the best ``share`` percent of documents with enough words by weight plus noise.

    Adds ``score`` and ``rank``, from 1 and null for what isn't drawn, to the
    rows of :func:`weigh_documents`. Ties go to the smaller ``doc_id``. A null
    id has noise of its own and comes last among ties. Rows are ranked by their
    place in one distributed sort: only the sizes of its parts pass through the
    driver.
    """
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    ordered = materialize(weighed.withColumn("score", F.col("weight") + noise).withColumn("enough", F.col("n_words") >= min_words)
                          .orderBy(F.desc("enough"), F.desc("score"), F.asc_nulls_last("doc_id"))
                          .withColumn("place", F.monotonically_increasing_id()), "ordered")
    # ids of a sorted table hold the part in the upper bits and the row within it in the lower 33
    part = F.shiftrightunsigned("place", 33)
    sizes = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("rows"), F.count_if("enough").alias("enough")).orderBy("part").collect()
    before = accumulate((size["rows"] for size in sizes), initial=0)
    offsets = ordered.sparkSession.createDataFrame([(size["part"], first) for size, first in zip(sizes, before, strict=False)], "part long, first long")
    drawn = share * sum(size["enough"] for size in sizes) // 100
    place = F.col("first") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return (ordered.withColumn("part", part).join(F.broadcast(offsets), "part")
            .select(*weighed.columns, "score", F.when(place <= drawn, place).alias("rank")))


def resample(documents: DataFrame, target: DataFrame, order: int = ORDER, buckets: int = BUCKETS, share: int = SHARE,
             min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Weigh every document by its likeness to the texts of ``target`` and draw a share of them.

    Both tables have a column ``text``, ``documents`` also ``doc_id``; other
    columns are left out. Words are runs of ASCII letters and digits and all
    other non-ASCII characters, with A-Z in lower case. Null and empty texts
    have no n-grams, weigh 0 and are never drawn. Repeated rows each take part.
    Returns ``doc_id, n_words, n_features, weight, score, rank``.
    """
    gains = bucket_gains(bucket_counts(documents, order, buckets), bucket_counts(target, order, buckets))
    # stored, as a distributed sort reads its input twice
    return draw_documents(materialize(weigh_documents(documents, gains, order), "weighed"), share, min_words, seed)


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the texts of ``benchmark`` and its rank among the tenth drawn for it."""
    documents, target = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark"))
    return resample(documents, target).select("doc_id", "n_features", "weight", "score", "rank")
