"""Per-user activity on the rating feed, kept by a streaming aggregation.

Copies are dropped by event id in the state store, then per-user counts and
first/last event times are kept as aggregation state.  Each micro-batch
emits the users it changed (update mode) to ``<output>/updates``; the
current result is each user's row from the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hybridrec.streaming.runner import start, write_batch

COLUMNS = ["user_id", "events", "rate_events", "remove_events", "first_event", "last_event"]


def activity_aggregates(events: DataFrame) -> DataFrame:
    """Per-user counts and first / last event time of (deduplicated) feed events."""
    return events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("action") == "rate", 1)).alias("rate_events"),
        F.count(F.when(F.col("action") == "remove", 1)).alias("remove_events"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"))


def start_user_activity(feed_stream: DataFrame, output: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    aggregated = activity_aggregates(feed_stream.dropDuplicates(["event_id"]))

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{output}/updates", batch_id)

    return start(aggregated.writeStream.outputMode("update").foreachBatch(emit), checkpoint, trigger)


def user_activity_result(spark: SparkSession, output: str) -> DataFrame:
    """Each user's latest emitted row."""
    updates = spark.read.parquet(f"{output}/updates")
    latest = Window.partitionBy("user_id").orderBy(F.col("batch_id").desc())
    return (updates.withColumn("pos", F.row_number().over(latest)).where(F.col("pos") == 1)
            .select(*COLUMNS))
