"""Turn raw documents into packed training sequences.

Each stage takes what the one before it kept: toxic documents go, then those of
low quality, then all but one of each group of near copies. Passages that still
repeat are cut, and what is left is packed into sequences.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.llm import line_quality, near_copies, packing, repeats, toxicity
from hybridrec.session import materialize, store_result
from hybridrec.sources.tables import table_path


def _with_text(documents: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``documents``, from rows whose text was changed, with the new length."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(documents.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic, by a model of the labels that the corpus has."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return toxicity.keep_clean(docs, toxicity.fit_toxicity(docs, labels))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their boilerplate lines."""
    return _with_text(docs, line_quality.clean_documents(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, that with the least id, of every group of near copies, and all rows without words.

    ``docs`` is a stored table. Rows are told apart by their places in its files, as ids may be missing, repeated or shared by
    different texts.
    """
    row = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    groups = store_result(spark, "row-groups", lambda: near_copies.group_near_copies(docs.select(row.alias("doc_id"), "text"))
                          .select(F.col("doc_id").alias("row"), "n_shingles", "component_id"))
    ids = docs.select(row.alias("row"), "doc_id")
    first = (groups.where("n_shingles > 0").join(ids, "row").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")).select("first.row"))
    kept = groups.where("n_shingles = 0").select("row").union(first)
    rows = docs.select(row.alias("row"), F.struct(*(docs[c] for c in docs.columns)).alias("document"))
    return rows.join(kept, "row", "left_semi").select("document.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with nothing left go."""
    return _with_text(docs, repeats.remove_repeats(docs).where("n_words > n_removed"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every document lies in the training sequences."""
    return packing.pack_documents(materialize(packing.measure(docs), "measured-documents"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each result is stored, so that a lost executor doesn't undo earlier stages, and a stage's own tables go with it.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = store_result(spark, "corpus", partial(stage, spark, docs, sf_dir))
    return docs
