"""Answer recommendation requests as they arrive on a stream.

At each start the job builds its serving state once, as tables in a new
folder under ``<output>/state``: every user's cohort, the light users' seeds
(both partitioned by user bucket) and each catalog item's nearest neighbour.
Each micro-batch reads only the state buckets of its own requested users.
A (request, user) pair is answered once: the pair is deduplicated in the
state store, so an id repeated within a request, even across micro-batches,
gets one answer.  Answers are stored per batch under ``<output>/answers``
and are not revised later.
"""

from __future__ import annotations

import uuid

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hybridrec.operators import hybrid
from hybridrec.operators.activity import DEFAULT_THRESHOLD
from hybridrec.operators.requests import parse_requests
from hybridrec.operators.similarity import similar_items
from hybridrec.session import materialize, work_scope
from hybridrec.sources.stored_lists import user_bucket
from hybridrec.sources.tables import write_table
from hybridrec.streaming.runner import start, write_batch


def build_state(ratings: DataFrame, movies: DataFrame, state_dir: str, n: int, threshold: int) -> None:
    """Write the serving state (user cohorts and light users' seeds) under ``state_dir``."""
    activity, seeds = hybrid.serving_state(ratings, movies, n, threshold)
    for name, df in (("activity", activity), ("seeds", seeds)):
        dealt = df.withColumn("user_bucket", user_bucket(F.col("user_id"))).hint("rebalance", "user_bucket")
        write_table(dealt, f"{state_dir}/{name}", partition_by=["user_bucket"])


def start_request_answers(request_stream: DataFrame, ratings: DataFrame, movies: DataFrame, model: ALSModel,
                          output: str, checkpoint: str, n: int = 5, threshold: int = DEFAULT_THRESHOLD,
                          trigger: dict | None = None, neighbors: DataFrame | None = None) -> StreamingQuery:
    spark = request_stream.sparkSession
    if neighbors is None:
        neighbors = materialize(similar_items(movies, k=1), "neighbors")
    state_dir = f"{output}/state/{uuid.uuid4().hex}"
    build_state(ratings, movies, state_dir, n, threshold)
    activity = spark.read.parquet(f"{state_dir}/activity")
    seeds = spark.read.parquet(f"{state_dir}/seeds")

    pairs = (parse_requests(request_stream).where(F.col("user_id").isNotNull())
             .select("request_id", "user_id").dropDuplicates(["request_id", "user_id"]))

    def answer(batch: DataFrame, batch_id: int) -> None:
        # Read only the state buckets of this batch's users (at most one per bucket: a bounded set).
        buckets = [r.b for r in batch.select(user_bucket(F.col("user_id")).alias("b")).distinct().collect()]
        users = activity.where(F.col("user_bucket").isin(buckets)).drop("user_bucket")
        their_seeds = seeds.where(F.col("user_bucket").isin(buckets)).drop("user_bucket")
        known = batch.join(users.select("user_id"), "user_id", "left_semi")
        with work_scope(spark):
            write_batch(hybrid.answer_requests(known, users, their_seeds, movies, model, n, neighbors),
                        f"{output}/answers", batch_id)

    return start(pairs.writeStream.foreachBatch(answer), checkpoint, trigger)


def answers(spark: SparkSession, output: str) -> DataFrame:
    """Every answer written so far."""
    return spark.read.parquet(f"{output}/answers").select("request_id", *hybrid.REC_COLUMNS)
