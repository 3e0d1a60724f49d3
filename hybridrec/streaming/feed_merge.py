"""Restartable upsert of the rating feed into the ratings snapshot.

Each micro-batch is reduced to its per-pair deciding event and stored under
``<output>/events/batch_id=<n>``; invalid events go to
``<output>/quarantine/batch_id=<n>``.  Because the per-pair decision is a
``max``, combining the batch tables in any order, with replays or
redelivered copies, gives the same merged ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hybridrec.operators import feed
from hybridrec.streaming.runner import batch_path, start, write_batch

EVENTS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("rating", T.DoubleType()),
])


def _process(output: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        invalid = feed.feed_problems(batch).where(F.col("reason") != "arrived_before_event")
        write_batch(invalid, f"{output}/quarantine", batch_id)
        write_batch(feed.latest_events(batch), f"{output}/events", batch_id)
    return process


def start_feed_merge(feed_stream: DataFrame, output: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Start the merge job; read the result with :func:`merged_ratings`."""
    spark = feed_stream.sparkSession
    empty = spark.createDataFrame([], EVENTS_SCHEMA)
    empty.write.mode("ignore").parquet(batch_path(f"{output}/events", -1))
    return start(feed_stream.writeStream.foreachBatch(_process(output)), checkpoint, trigger)


def merged_ratings(spark: SparkSession, snapshot: DataFrame, output: str) -> DataFrame:
    """The snapshot with every event processed so far applied: ``user_id, item_id, rating, ts``."""
    events = spark.read.schema(EVENTS_SCHEMA).parquet(f"{output}/events")
    return feed.apply_events(snapshot, feed.combine_latest(events))
