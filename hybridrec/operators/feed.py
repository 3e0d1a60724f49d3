"""The live rating feed: validity, per-pair latest state, and the merge into the snapshot.

A feed event is valid when its action is 'remove', or 'rate' with a rating
on the half-step scale.  For each (user, item) pair the valid event with the
latest ``event_time`` (ties to the larger ``event_id``) decides: 'rate' sets
the rating and sets ``ts`` to the event time in whole epoch seconds, 'remove'
deletes the pair.  Pairs without valid events keep their latest snapshot row.

The per-pair decision is a ``max`` over a struct, which is associative and
idempotent: redelivered copies, arrival order and how events are split into
micro-batches cannot change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hybridrec.functions.ratings import cohort, is_half_step
from hybridrec.session import materialize

PAIR = ["user_id", "item_id"]


def is_valid_event(action: str = "action", rating: str = "rating"):
    """True for 'remove', and for 'rate' with a rating on the half-step scale."""
    return (F.col(action) == "remove") | ((F.col(action) == "rate") & is_half_step(F.col(rating)))


def feed_problems(feed: DataFrame) -> DataFrame:
    """Events the merge ignores or whose times are suspect, one row per event and reason.

    Reasons: missing_rating, off_scale, unknown_action, and independently
    arrived_before_event.  Copies of an event count once.
    """
    rate = F.col("action") == "rate"
    validity = (F.when(rate & F.col("rating").isNull(), F.lit("missing_rating"))
                .when(rate & ~is_half_step(F.col("rating")), F.lit("off_scale"))
                .when(~F.coalesce(F.col("action").isin("rate", "remove"), F.lit(False)), F.lit("unknown_action")))
    timing = F.when(F.col("arrival_time") < F.col("event_time"), F.lit("arrived_before_event"))
    # copies have the same problems, so only events with one have to be told apart
    events = feed.withColumn("reasons", F.array_compact(F.array(validity, timing))).where(F.size("reasons") > 0).dropDuplicates(["event_id"])
    return events.select("event_id", F.explode("reasons").alias("reason"), "user_id", "item_id", "action",
                         "rating", "event_time", "arrival_time", "source")


def latest_events(feed: DataFrame) -> DataFrame:
    """Per pair, the deciding valid event: ``user_id, item_id, event_time, event_id, action, rating``."""
    valid = feed.where(is_valid_event())
    latest = valid.groupBy(*PAIR).agg(F.max(F.struct("event_time", "event_id", "action", "rating")).alias("e"))
    return latest.select(*PAIR, "e.event_time", "e.event_id", "e.action", "e.rating")


def combine_latest(*parts: DataFrame) -> DataFrame:
    """Merge several per-pair latest-event tables (for example one per micro-batch) into one."""
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    latest = union.groupBy(*PAIR).agg(F.max(F.struct("event_time", "event_id", "action", "rating")).alias("e"))
    return latest.select(*PAIR, "e.event_time", "e.event_id", "e.action", "e.rating")


def apply_events(snapshot: DataFrame, events: DataFrame, track: bool = False) -> DataFrame:
    """The merged ratings: one row per pair that exists after applying the deciding events.

    ``events`` is a per-pair latest-event table (see :func:`latest_events`). With ``track``,
    removed pairs have a row too, and more columns say what became of each pair: store this
    table, and :func:`merged_rows` and :func:`touched_rows` tell both states from it.
    """
    decided = events.select(*PAIR, F.lit(True).alias("decided"), F.floor(F.unix_micros("event_time") / F.lit(1_000_000)).cast("bigint").alias("ts"),
                            "rating", (F.col("action") == "remove").alias("removed"))
    rows = snapshot.select(*PAIR, F.lit(False).alias("decided"), "ts", "rating", F.lit(False).alias("removed")).unionByName(decided)
    # A deciding event comes before any snapshot row, and of these the latest counts, ties going to the larger rating.
    last = F.max(F.struct("decided", "ts", "rating", "removed")).alias("last")
    if not track:
        return rows.groupBy(*PAIR).agg(last).where(~F.col("last.removed")).select(*PAIR, "last.rating", "last.ts")
    earlier = ~F.col("decided")
    pairs = rows.groupBy(*PAIR).agg(last, F.count(F.when(earlier, True)).alias("rows_before"), F.max(F.when(earlier, F.col("rating"))).alias("rating_before"),
                                    F.max(F.when(earlier, F.col("ts"))).alias("ts_before"))
    touched = F.col("last.decided") | (F.col("rows_before") > 1)
    return pairs.select(*PAIR, "last.rating", "last.ts", "last.removed", touched.alias("touched"), "rows_before",
                        *(F.when(touched, F.col(c)).alias(c) for c in ("rating_before", "ts_before")))


def merged_rows(tracked: DataFrame) -> DataFrame:
    """The merged ratings in a tracked merge (:func:`apply_events`)."""
    return tracked.where(~F.col("removed")).select(*PAIR, "rating", "ts")


def touched_rows(tracked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ratings before and after a tracked merge, without the rows that it left alone.

    Those are in both tables, so the same users differ as in the whole tables. A pair
    that had several rows has one at most now. It differs whatever they were, so one of
    its earlier rows stands for it.
    """
    touched = materialize(tracked.where("touched").drop("touched"), "touched-pairs")
    before = touched.where("rows_before > 0").select(*PAIR, F.col("rating_before").alias("rating"), F.col("ts_before").alias("ts"))
    return before, merged_rows(touched.where("rows_before <= 1"))


def merge_feed(snapshot: DataFrame, feed: DataFrame, track: bool = False) -> DataFrame:
    """Upsert the whole feed into the snapshot (batch form of the streaming merge). ``track`` is that of :func:`apply_events`."""
    return apply_events(snapshot, latest_events(feed), track)


def cohort_transitions(before: DataFrame, after: DataFrame, threshold: int = 200) -> DataFrame:
    """Users whose cohort differs between two ratings tables:
    ``user_id, count_before, count_after, cohort_before, cohort_after``."""
    b = before.groupBy("user_id").agg(F.count(F.lit(1)).alias("count_before"))
    a = after.groupBy("user_id").agg(F.count(F.lit(1)).alias("count_after"))
    joined = b.join(a, "user_id", "full_outer").select(
        "user_id", F.coalesce("count_before", F.lit(0)).alias("count_before"),
        F.coalesce("count_after", F.lit(0)).alias("count_after"))
    labelled = joined.select("*", cohort(F.col("count_before"), threshold).alias("cohort_before"),
                             cohort(F.col("count_after"), threshold).alias("cohort_after"))
    return labelled.where(F.col("cohort_before") != F.col("cohort_after"))


def lag_profile(feed: DataFrame, percents: tuple[str, ...] = ("50", "90", "95", "99", "99.9", "100")) -> DataFrame:
    """Exact percentiles of the delay from event to arrival: ``source, percent, lag_seconds, events``.

    A row gives the least lag that at least ``percent`` of the source's events
    don't exceed; there's no interpolation. Copies of an event count once, and
    lags can be negative.

    A source can hold most of the feed, so its lags are never sorted as a whole.
    Counts by whole second tell in which second each percentile falls, and only
    that second's lags (a million different ones at most) are then ordered.
    """
    micros = F.unix_micros("arrival_time") - F.unix_micros("event_time")
    lags = materialize(feed.select("event_id", F.struct("source").alias("of"), micros.alias("lag")).distinct()
                       .groupBy("of", "lag").agg(F.count("*").alias("n"))
                       .withColumn("second", F.floor(F.col("lag") / 1_000_000)), "lags")
    upto, whole = Window.partitionBy("of").orderBy("second"), Window.partitionBy("of")
    wanted = F.array(*(F.lit(p).cast("decimal(6,3)") for p in percents))
    seconds = (lags.groupBy("of", "second").agg(F.sum("n").alias("n"))
               .select("of", "second", F.sum("n").over(upto).alias("through"), (F.sum("n").over(upto) - F.col("n")).alias("before"),
                       F.sum("n").over(whole).alias("events"))
               .withColumn("percent", F.explode(wanted)).withColumn("needed", F.ceil(F.col("percent") * F.col("events") / 100))
               .where((F.col("before") < F.col("needed")) & (F.col("needed") <= F.col("through"))))
    within = Window.partitionBy("of", "percent").orderBy("lag")
    return (seconds.drop("through").join(lags, ["of", "second"])
            .withColumn("reached", F.col("before") + F.sum("n").over(within)).where(F.col("reached") >= F.col("needed"))
            .groupBy("of", "percent", "events").agg(F.min("lag").alias("lag"))
            .select("of.source", F.col("percent").cast("double").alias("percent"), (F.col("lag") / 1_000_000).alias("lag_seconds"), "events"))
