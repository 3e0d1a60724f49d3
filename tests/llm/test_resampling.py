"""Importance resampling against a plain version on small made-up texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from hybridrec.llm.resampling import hash_ngrams, resample, resampled_documents
from tests.llm.texts import corpus, documents, lower

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def features(text, order):
    words = WORD.findall(lower(text))
    return [zlib.crc32(" ".join(words[i : i + n]).encode()) for n in range(1, order + 1) for i in range(len(words) - n + 1)]


def expected(rows, target, order, buckets, share, min_words):
    """Per id: features, weight, score and rank, by the definition."""
    of = {row[0]: [x % buckets for x in features(row[1], order)] for row in rows}
    corpus_counts, target_counts = Counter(), Counter()
    for found in of.values():
        corpus_counts.update(found)
    for text in target:
        target_counts.update(x % buckets for x in features(text, order))
    s, t = corpus_counts.total(), target_counts.total()
    gain = {b: math.floor(1000 * math.log((target_counts[b] + 1) * (s + buckets) / ((corpus_counts[b] + 1) * (t + buckets)))) for b in range(buckets)}
    result = {}
    for doc_id, found in of.items():
        draw = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        result[doc_id] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))), None]
    enough = [row[0] for row in rows if len(WORD.findall(lower(row[1]))) >= min_words]
    ranked = sorted(enough, key=lambda doc_id: (-result[doc_id][2], doc_id))
    for rank, doc_id in enumerate(ranked[: share * len(ranked) // 100], 1):
        result[doc_id][3] = rank
    return {doc_id: tuple(row) for doc_id, row in result.items()}


@pytest.mark.parametrize(("order", "buckets", "share", "min_words"), [(1, 10_000, 10, 20), (3, 64, 50, 1)])
def test_draws_equal_the_definition(spark, order, buckets, share, min_words):
    rows, target = corpus(n=200), [row[1] for row in corpus(seed=9, n=5)]
    found = resample(documents(spark, rows), documents(spark, [row for row in corpus(seed=9, n=5)]), order, buckets, share, min_words)
    assert {row["doc_id"]: (row["n_features"], row["weight"], row["score"], row["rank"]) for row in found.collect()} == \
        expected(rows, target, order, buckets, share, min_words)


def test_ngrams_skip_everything_but_letters_and_digits():
    text = "The\x00 CAT's naïve—dash 字 x_1\x7f<Y>\n"
    assert hash_ngrams(text.encode(), 3) == (len(WORD.findall(lower(text))), features(text, 3))


def test_repeated_rows_rows_without_id_and_empty_tables(spark):
    rows = [(7, "a b c", None, None, None, None, None)] * 4 + [(None, "a b c", None, None, None, None, None)] * 2
    found = resample(documents(spark, rows), documents(spark, []), share=50, min_words=1).collect()
    assert len(found) == 6 and sorted(row["rank"] for row in found if row["rank"]) == [1, 2, 3]
    assert resample(documents(spark, []), documents(spark, rows)).count() == 0


def test_stored_corpus(spark, tmp_path):
    rows, target = corpus(n=300), corpus(seed=4, n=9)
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    documents(spark, target).write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {row["doc_id"]: tuple(row)[1:] for row in resampled_documents(spark, str(tmp_path)).collect()}
    assert found == expected(rows, [row[1] for row in target], 1, 10_000, 10, 20)
