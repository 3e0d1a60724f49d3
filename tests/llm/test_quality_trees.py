"""Quality classifier: tree arrays equal Spark's own predictions, and made-up junk is told from prose."""

import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from hybridrec.llm.quality_trees import STATISTICS, document_quality, fit_quality, flatten, measure_texts, score_quality, text_statistics
from tests.llm.texts import corpus, documents

VOCABULARY = [f"{a}{b}" for a in ("ber", "lon", "sta", "e", "ti") for b in ("re", "an", "", "on", "mas", "u")]


def labelled_texts(n, seed):
    """Prose-like texts (1), and texts with marks behind every word, in capitals or with one word over and over (0)."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [rng.choice(VOCABULARY) for _ in range(rng.randint(5, 300))]
        kind = rng.choice(["good", "good", "marks", "capitals", "echo"])
        text = {"good": lambda: " ".join(words) + ".", "marks": lambda: " ".join(w + rng.choice(["###", "$$$"]) for w in words),
                "capitals": lambda: "!! ".join(words).upper(), "echo": lambda: " ".join([words[0]] * len(words))}[kind]()
        rows.append((i, text, "en", "s", 0, "clash", int(kind == "good")))
    return rows


def test_arrays_predict_what_spark_predicts(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 12, (600, 4)) / 4
    y = ((x[:, 0] > 1) ^ (x[:, 2] > 2) | (rng.random(600) < 0.1)).astype(float)
    rows = spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y, strict=True)], "x array<double>, label double").withColumn("features", array_to_vector("x"))
    model = GBTClassifier(maxIter=6, maxDepth=4, seed=3).fit(rows)
    expected = model.transform(rows).select("x", vector_to_array("probability")[1].alias("p")).collect()
    found = flatten(model).probability(np.array([row["x"] for row in expected]))
    assert np.allclose(found, [row["p"] for row in expected], atol=1e-12)


def test_statistics_of_small_texts():
    found = [dict(zip(STATISTICS, row, strict=True)) for row in text_statistics(pa.array(["The the cat\nTHE the cat!", None, " \n", "é"]))]
    first = {"words": np.log1p(6), "word_bytes": 19 / 6, "upper": 4 / 24, "breaks": 1 / 24, "calls": 1 / 24, "gaps": 5 / 24,
             "distinct_words": 3 / 6, "distinct_windows": 4 / 4, "echoes": 2 / 6}
    assert {name: pytest.approx(value) for name, value in first.items()} == {name: found[0][name] for name in first}
    assert set(found[1].values()) == set(found[2].values()) == {0.0}
    assert found[3]["word_bytes"] == 2


def test_held_out_documents_are_told_apart(spark, tmp_path):
    rows = labelled_texts(800, 1)
    documents(spark, rows + [(900, None, None, None, None, None, None), (None, "", None, None, None, None, None)]).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(row[0], row[6] if crc32(str(row[0]).encode()) % 4 != 2 else 1 - row[6], 0) for row in rows]
    # labels of the held-out quarter are turned round here: learning from them would show
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    found = document_quality(spark, str(tmp_path)).collect()
    assert len(found) == 802 and all(0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7) for row in found)
    held_out = [row for row in found if row["held_out"] and row["doc_id"] < 800]
    assert {row["doc_id"] for row in held_out} == {row[0] for row in rows if crc32(str(row[0]).encode()) % 4 == 2}
    assert np.mean([row["predicted"] == rows[row["doc_id"]][6] for row in held_out]) > 0.95


def test_labels_of_one_kind_or_none(spark):
    measured = measure_texts(documents(spark, corpus()))
    good = measured.select("doc_id", F.lit(1).alias("quality")).limit(8)
    assert all(row["score"] == pytest.approx(0.9) for row in score_quality(measured, fit_quality(measured, good)).collect())
    none = fit_quality(measured, good.where("false"))
    assert {row["score"] for row in score_quality(measured, none).collect()} == {0.5}
    assert score_quality(measure_texts(documents(spark, [])), none).count() == 0
