"""Save and restore the factor model as a Spark ML ``ALSModel`` directory.

The stored model is two tables, ``user_factors`` and ``item_factors``
(``id bigint, features array<float>``).  Publishing writes them in the
layout that ``ALSModel.load`` reads: ``metadata/`` (one JSON line with the
rank and parameters), ``userFactors/`` and ``itemFactors/`` (Parquet,
``id int``).  ALS models hold 32-bit ids; an id outside that range fails
the job with a message naming it rather than being changed.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.functions.ids import fits_int32


#: Rank written for a model without any factors.
DEFAULT_RANK = 10


def _model_ids(factors: DataFrame, kind: str) -> DataFrame:
    checked = F.when(fits_int32(F.col("id")), F.col("id").cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{kind} id "), F.col("id").cast("string"),
                               F.lit(" does not fit the model's 32-bit ids"))))
    return factors.select(checked.alias("id"), F.col("features").cast("array<float>").alias("features"))


def model_metadata(spark: SparkSession, rank: int, user_col: str = "user_id", item_col: str = "item_id") -> str:
    """The metadata line of an ALS model directory."""
    return json.dumps({
        "class": "org.apache.spark.ml.recommendation.ALSModel",
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
        "uid": f"ALS_{uuid.uuid4().hex[:12]}",
        "paramMap": {"userCol": user_col, "itemCol": item_col, "coldStartStrategy": "drop"},
        "defaultParamMap": {"blockSize": 4096, "predictionCol": "prediction", "coldStartStrategy": "nan",
                            "userCol": "user", "itemCol": "item"},
        "rank": rank,
    })


def publish_model(user_factors: DataFrame, item_factors: DataFrame, path: str) -> None:
    """Write the factor tables as a loadable ALS model at ``path``; its rank is the factors' length.

    Refuses to replace an existing model: the metadata write fails on an
    existing folder, before any factor is written.
    """
    spark = user_factors.sparkSession
    row = user_factors.select(F.size("features").alias("rank")).first() or item_factors.select(F.size("features").alias("rank")).first()
    rank = row["rank"] if row else DEFAULT_RANK
    (spark.createDataFrame([(model_metadata(spark, rank),)], "value string")
     .coalesce(1).write.text(f"{path}/metadata"))
    _model_ids(user_factors, "user").write.parquet(f"{path}/userFactors")
    _model_ids(item_factors, "item").write.parquet(f"{path}/itemFactors")


def load_model(path: str) -> ALSModel:
    """Restore a published (or Spark-saved) ALS model."""
    return ALSModel.load(path)


def model_factors(model: ALSModel) -> DataFrame:
    """``kind, id, features`` of a model: 'user' rows then 'item' rows, ids as 64-bit."""
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").cast("bigint").alias("id"), "features")
    items = model.itemFactors.select(F.lit("item").alias("kind"), F.col("id").cast("bigint").alias("id"), "features")
    return users.unionByName(items)
