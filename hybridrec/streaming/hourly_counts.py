"""Hourly rating counts per item from the feed, with a lateness allowance on arrival.

An event counts in the UTC hour of its ``event_time`` when its action is
'rate' and it arrived no later than ``lateness`` after the hour ended; later
events are dropped.  That rule looks at one event only, so the counts do not
depend on how the stream is cut into micro-batches.

Each micro-batch (copies already dropped by event id in the state store)
stores its additive partial counts under ``<output>/partials`` and its
latest arrival time under ``<output>/progress``.  A window is final once the
stream has seen an arrival past the window's end plus the allowance, and a
further ``disorder`` for rows delivered out of arrival order: no later event
could still count for it.  Each batch emits the windows that
became final with it, once, under ``<output>/final``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hybridrec.functions.ratings import is_half_step
from hybridrec.streaming.runner import start, write_batch

KEY = ["item_id", "window_start"]
# Declared, as a stream may start with batches that store no row to infer a schema from.
PARTIALS = ("item_id long, window_start timestamp, rate_events long, rating_sum double, rated long, "
            "batch_id long, window_day date")
PROGRESS = "arrived timestamp, batch_id long"
FINAL = "item_id long, window_start timestamp, rate_events long, mean_rating double, batch_id long"
COLUMNS = ["item_id", "window_start", "rate_events", "mean_rating"]


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts`` (independent of the session time zone)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def window_close(start_col: Column, lateness_seconds: int) -> Column:
    return F.timestamp_seconds(F.unix_seconds(start_col) + F.lit(3600 + lateness_seconds))


def countable_events(events: DataFrame, lateness_seconds: int = 7200) -> DataFrame:
    """'rate' events that arrived in time for their hour, with ``window_start``."""
    with_window = events.withColumn("window_start", hour_start(F.col("event_time")))
    return with_window.where((F.col("action") == "rate")
                             & (F.col("arrival_time") <= window_close(F.col("window_start"), lateness_seconds)))


def partial_counts(countable: DataFrame) -> DataFrame:
    """Additive per-window partials: events, sum and count of on-scale ratings."""
    on_scale = is_half_step(F.col("rating"))
    return countable.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("rate_events"),
        F.sum(F.when(on_scale, F.col("rating"))).alias("rating_sum"),
        F.count(F.when(on_scale, 1)).alias("rated"))


def finish(partials: DataFrame) -> DataFrame:
    """Sum partials per window: ``item_id, window_start, rate_events, mean_rating``."""
    totals = partials.groupBy(*KEY).agg(F.sum("rate_events").alias("rate_events"),
                                        F.sum("rating_sum").alias("rating_sum"), F.sum("rated").alias("rated"))
    return totals.select(*KEY, F.col("rate_events").cast("bigint").alias("rate_events"),
                         (F.col("rating_sum") / F.when(F.col("rated") > 0, F.col("rated"))).alias("mean_rating"))


def hourly_item_counts(events: DataFrame, lateness_seconds: int = 7200) -> DataFrame:
    """Batch form: the final counts of a whole (deduplicated) feed."""
    return finish(partial_counts(countable_events(events, lateness_seconds)))


def _process(output: str, lateness_seconds: int, disorder_seconds: int):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        partials = partial_counts(countable_events(batch, lateness_seconds)).withColumn(
            "window_day", F.to_date(F.col("window_start")))
        partials.write.mode("overwrite").partitionBy("window_day").parquet(f"{output}/partials/batch_id={batch_id}")
        write_batch(batch.agg(F.max("arrival_time").alias("arrived")), f"{output}/progress", batch_id)

        progress = spark.read.schema(PROGRESS).parquet(f"{output}/progress")
        surely = F.max("arrived") - F.expr(f"interval {disorder_seconds} seconds")
        before = progress.where(F.col("batch_id") < batch_id).agg(surely).scalar()
        now = progress.where(F.col("batch_id") <= batch_id).agg(surely).scalar()
        closes = window_close(F.col("window_start"), lateness_seconds)
        earliest = F.date_sub(F.to_date(F.timestamp_seconds(F.unix_seconds(before) - F.lit(3600 + lateness_seconds))), 1)
        logged = (spark.read.schema(PARTIALS).parquet(f"{output}/partials")
                  .where((F.col("batch_id") <= batch_id)
                         & (F.col("window_day") <= F.to_date(now))
                         & (F.col("window_day") >= F.coalesce(earliest, F.lit("0001-01-01").cast("date")))))
        closing = logged.where((closes < now) & (F.coalesce(closes >= before, F.lit(True))))
        write_batch(finish(closing), f"{output}/final", batch_id)
    return process


def start_hourly_item_counts(feed_stream: DataFrame, output: str, checkpoint: str, lateness_seconds: int = 7200,
                             trigger: dict | None = None, disorder_seconds: int = 3600) -> StreamingQuery:
    """Start the job; final windows accumulate under ``<output>/final``.

    ``disorder_seconds`` is how far arrival times may step back in the stream.
    A window that a row from further back still counts for is right in
    :func:`current_counts`, but was emitted without that row.
    """
    deduped = feed_stream.dropDuplicates(["event_id"])
    return start(deduped.writeStream.foreachBatch(_process(output, lateness_seconds, disorder_seconds)), checkpoint, trigger)


def emitted_windows(spark: SparkSession, output: str) -> DataFrame:
    """Windows emitted as final so far."""
    return spark.read.schema(FINAL).parquet(f"{output}/final").select(*COLUMNS)


def current_counts(spark: SparkSession, output: str) -> DataFrame:
    """Every window with a counted event so far, final or not (the partials summed)."""
    return finish(spark.read.schema(PARTIALS).parquet(f"{output}/partials"))
