"""Feed, upload and request-stream jobs.

The streaming jobs here run their stream over what is available (an
available-now trigger) and return the result as it stands afterwards; the
same ``start_*`` functions keep running with a processing-time trigger.
Checkpoints and outputs live in fresh folders under the work root unless
given, so a rerun with the same folders resumes where it stopped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.operators import activity, feed, hybrid
from hybridrec.plans.content_jobs import nearest_items
from hybridrec.plans.model_jobs import open_served, save_final_model, save_for_serving, stored_model
from hybridrec.session import materialize, new_work_dir
from hybridrec.sources import stored_lists
from hybridrec.sources.tables import read_table, stream_table, write_table
from hybridrec.streaming import feed_activity, feed_dedupe, feed_merge, hourly_counts, request_answers
from hybridrec.streaming import uploads as upload_stream
from hybridrec.streaming.runner import run_until_idle


def _folders(spark: SparkSession, name: str, output: str | None, checkpoint: str | None) -> tuple[str, str]:
    output = output or new_work_dir(spark, name)
    return output, checkpoint or f"{output}/_checkpoint"


def dedupe_rating_feed(spark: SparkSession, tables_dir: str, output: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Exactly-once copy of the rating feed: every event id once."""
    output, checkpoint = _folders(spark, "feed-unique", output, checkpoint)
    run_until_idle(feed_dedupe.start_feed_dedupe(stream_table(spark, tables_dir, "rating_feed"),
                                                 f"{output}/events", checkpoint))
    return spark.read.parquet(f"{output}/events")


def merge_rating_feed(spark: SparkSession, tables_dir: str, output: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Upsert the feed into the ratings snapshot; writes and returns the merged ratings table.

    Each run writes its merged table to a new folder ``<output>/merged_ratings-<id>``,
    so resuming with the same folders never touches an earlier result.
    """
    output, checkpoint = _folders(spark, "feed-merge", output, checkpoint)
    run_until_idle(feed_merge.start_feed_merge(stream_table(spark, tables_dir, "rating_feed"), output, checkpoint))
    merged = feed_merge.merged_ratings(spark, read_table(spark, tables_dir, "ratings"), output)
    target = f"{output}/merged_ratings-{uuid.uuid4().hex}"
    write_table(merged, target)
    return spark.read.parquet(target)


def invalid_feed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed events the merge ignores or whose times are suspect, with a reason each."""
    return feed.feed_problems(read_table(spark, tables_dir, "rating_feed"))


def cohort_transitions(spark: SparkSession, tables_dir: str,
                       threshold: int = activity.DEFAULT_THRESHOLD) -> DataFrame:
    """Users whose cohort changes when the feed is merged into the snapshot."""
    ratings = read_table(spark, tables_dir, "ratings")
    merged = feed.merge_feed(ratings, read_table(spark, tables_dir, "rating_feed"))
    return feed.cohort_transitions(ratings, merged, threshold)


def refresh_changed_recommendations(spark: SparkSession, tables_dir: str, stored_path: str | None = None,
                                    output: str | None = None, n: int = 10,
                                    threshold: int = activity.DEFAULT_THRESHOLD) -> DataFrame:
    """After merging the feed, recompute stored lists only for users whose ratings changed.

    Returns the changed users' new rows.  When ``stored_path`` names stored
    lists, those users' rows are replaced there (and users left without
    ratings removed); only the buckets that hold such users are written. With
    ``output`` given, all lists are written there instead.
    """
    ratings = read_table(spark, tables_dir, "ratings")
    movies = read_table(spark, tables_dir, "movies")
    merged_dir = new_work_dir(spark, "merged-ratings")
    write_table(feed.merge_feed(ratings, read_table(spark, tables_dir, "rating_feed"), track=True), merged_dir)
    tracked = spark.read.parquet(merged_dir)
    changed = materialize(hybrid.changed_users(*feed.touched_rows(tracked)), "changed-users")
    merged = feed.merged_rows(tracked)
    fresh = hybrid.refresh_recommendations(merged, changed, movies, stored_model(spark, tables_dir), n, threshold, nearest_items(spark, movies))
    fresh_dir = new_work_dir(spark, "refreshed-lists")
    write_table(fresh, fresh_dir)
    fresh = spark.read.parquet(fresh_dir)
    if stored_path is not None:
        replace_stored_lists(spark, stored_path, fresh, changed, output)
    return fresh


def replace_stored_lists(spark: SparkSession, stored_path: str, fresh: DataFrame, changed: DataFrame, output: str | None = None) -> None:
    """Put the ``changed`` users' ``fresh`` lists in place of their stored ones.

    Only buckets with a changed user are read and written, at most as many as
    there are buckets. With ``output`` given, all lists are written there.
    """
    stored, buckets = stored_lists.read_stored_lists(spark, stored_path), None
    if output is None:
        bucket = stored_lists.user_bucket(F.col("user_id")).alias("bucket")
        buckets = [row.bucket for row in changed.select(bucket).distinct().collect()]
        if not buckets:
            return
        stored = stored.where(F.col("user_bucket").isin(buckets))
    stored_lists.write_stored_lists(hybrid.replace_user_lists(stored, fresh, changed), output or stored_path, buckets)


def rebuild_recommendations(spark: SparkSession, tables_dir: str, output: str | None = None, n: int = 10,
                            threshold: int = activity.DEFAULT_THRESHOLD) -> DataFrame:
    """Bring ratings, model and stored lists up to date with the live feed.

    Merges the feed into the ratings, trains the collaborative model on the
    result and stores ``n`` recommendations for every user by that model.
    Each run keeps its merged ratings and model in a folder of its own under
    ``<output>/runs``; its lists become the newest ones at ``<output>/lists``,
    which lookups read from then on. Returns them.
    """
    output = output or new_work_dir(spark, "rebuilt")
    run = f"{output}/runs/{uuid.uuid4().hex}"
    merged = merge_rating_feed(spark, tables_dir, f"{run}/feed")
    save_final_model(merged, f"{run}/factors", threshold)
    save_for_serving(spark, f"{run}/factors", f"{run}/model")
    movies = read_table(spark, tables_dir, "movies")
    lists = hybrid.precompute_recommendations(merged, movies, open_served(spark, f"{run}/model"), n, threshold, nearest_items(spark, movies))
    stored_lists.write_stored_lists(lists, f"{output}/lists")
    return stored_lists.read_stored_lists(spark, f"{output}/lists").select(*hybrid.REC_COLUMNS)


def stream_user_activity(spark: SparkSession, tables_dir: str, output: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Per-user feed activity kept by a streaming aggregation, as it stands after the run."""
    output, checkpoint = _folders(spark, "feed-activity", output, checkpoint)
    run_until_idle(feed_activity.start_user_activity(stream_table(spark, tables_dir, "rating_feed"),
                                                     output, checkpoint))
    return feed_activity.user_activity_result(spark, output)


def stream_hourly_item_counts(spark: SparkSession, tables_dir: str, output: str | None = None,
                              checkpoint: str | None = None, lateness_seconds: int = 7200) -> DataFrame:
    """Hourly rate counts and mean rating per item with a two-hour lateness allowance.

    Returns every window with a counted event: the windows the stream has
    emitted as final plus those still open when the input ran out.
    """
    output, checkpoint = _folders(spark, "hourly-counts", output, checkpoint)
    run_until_idle(hourly_counts.start_hourly_item_counts(stream_table(spark, tables_dir, "rating_feed"),
                                                          output, checkpoint, lateness_seconds))
    return hourly_counts.current_counts(spark, output)


def stream_request_answers(spark: SparkSession, tables_dir: str, output: str | None = None,
                           checkpoint: str | None = None, n: int = 5,
                           threshold: int = activity.DEFAULT_THRESHOLD) -> DataFrame:
    """Answer requests as they arrive; returns every answer written."""
    output, checkpoint = _folders(spark, "request-stream", output, checkpoint)
    movies = read_table(spark, tables_dir, "movies")
    query = request_answers.start_request_answers(
        stream_table(spark, tables_dir, "rec_requests"), read_table(spark, tables_dir, "ratings"), movies,
        stored_model(spark, tables_dir), output, checkpoint, n, threshold, neighbors=nearest_items(spark, movies))
    run_until_idle(query)
    return request_answers.answers(spark, output)


def ingest_rating_uploads(spark: SparkSession, tables_dir: str, output: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Parse uploaded rating lines; accepted lines become ratings, the rest are quarantined."""
    output, checkpoint = _folders(spark, "uploads", output, checkpoint)
    run_until_idle(upload_stream.start_upload_ingest(stream_table(spark, tables_dir, "rating_uploads"),
                                                     output, checkpoint))
    return upload_stream.accepted_lines(spark, output)


# Expected results as DuckDB SQL, for the tests.

UNIQUE_FEED_EVENTS_SQL = "SELECT DISTINCT * FROM rating_feed"

_ON_SCALE = "rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"

MERGED_RATINGS_SQL = """
WITH base AS (SELECT user_id, item_id, rating, ts FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                                     ORDER BY ts DESC NULLS LAST, rating DESC NULLS LAST) AS rn FROM ratings)
      WHERE rn = 1),
     ev AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY event_time DESC, event_id DESC) AS rn
        FROM (SELECT DISTINCT * FROM rating_feed)
        WHERE action = 'remove' OR (action = 'rate' AND """ + _ON_SCALE + """)) WHERE rn = 1)
SELECT coalesce(b.user_id, e.user_id) AS user_id, coalesce(b.item_id, e.item_id) AS item_id,
       CASE WHEN e.action IS NOT NULL THEN e.rating ELSE b.rating END AS rating,
       CASE WHEN e.action IS NOT NULL THEN CAST(floor(epoch_us(e.event_time) / 1000000) AS BIGINT) ELSE b.ts END AS ts
FROM base b FULL OUTER JOIN ev e ON b.user_id = e.user_id AND b.item_id = e.item_id
WHERE e.action IS NULL OR e.action = 'rate'
"""

FEED_PROBLEMS_SQL = """
WITH e AS (SELECT DISTINCT * FROM rating_feed),
     r AS (
  SELECT *, CASE WHEN action = 'rate' AND rating IS NULL THEN 'missing_rating'
                 WHEN action = 'rate' AND NOT coalesce(""" + _ON_SCALE + """, false) THEN 'off_scale'
                 WHEN action NOT IN ('rate', 'remove') THEN 'unknown_action' END AS reason FROM e
  UNION ALL
  SELECT *, 'arrived_before_event' FROM e WHERE arrival_time < event_time)
SELECT event_id, reason, user_id, item_id, action, rating, event_time, arrival_time, source
FROM r WHERE reason IS NOT NULL
"""

COHORT_CHANGES_SQL = """
WITH m AS (""" + MERGED_RATINGS_SQL + """),
     b AS (SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id),
     a AS (SELECT user_id, count(*) AS n FROM m GROUP BY user_id),
     j AS (SELECT coalesce(b.user_id, a.user_id) AS user_id, coalesce(b.n, 0) AS count_before,
                  coalesce(a.n, 0) AS count_after FROM b FULL OUTER JOIN a ON a.user_id = b.user_id)
SELECT user_id, count_before, count_after,
       CASE WHEN count_before > 200 THEN 'heavy' ELSE 'light' END AS cohort_before,
       CASE WHEN count_after > 200 THEN 'heavy' ELSE 'light' END AS cohort_after
FROM j WHERE (count_before > 200) <> (count_after > 200)
"""

FEED_USER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS events, count(*) FILTER (WHERE action = 'rate') AS rate_events,
       count(*) FILTER (WHERE action = 'remove') AS remove_events,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM (SELECT DISTINCT * FROM rating_feed) GROUP BY user_id
"""

HOURLY_ITEM_COUNTS_SQL = """
WITH e AS (SELECT *, time_bucket(INTERVAL 1 HOUR, event_time) AS window_start
           FROM (SELECT DISTINCT * FROM rating_feed) WHERE action = 'rate')
SELECT item_id, window_start, count(*) AS rate_events, avg(rating) FILTER (WHERE """ + _ON_SCALE + """) AS mean_rating
FROM e WHERE arrival_time <= window_start + INTERVAL 3 HOUR
GROUP BY item_id, window_start
"""

ACCEPTED_UPLOAD_LINES_SQL = """
WITH l AS (SELECT DISTINCT ON (file_name, line_no) * FROM rating_uploads),
     t AS (SELECT file_name, line_no,
             regexp_replace(user_id, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') AS u,
             regexp_replace(item_id, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') AS i,
             regexp_replace(rating, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') AS r,
             regexp_replace(ts, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') AS s FROM l),
     p AS (SELECT file_name, line_no,
             CASE WHEN regexp_full_match(u, '[0-9]+(\\.0+)?') THEN TRY_CAST(regexp_extract(u, '^([0-9]+)', 1) AS BIGINT) END AS user_id,
             CASE WHEN regexp_full_match(i, '[0-9]+(\\.0+)?') THEN TRY_CAST(regexp_extract(i, '^([0-9]+)', 1) AS BIGINT) END AS item_id,
             CASE WHEN regexp_full_match(r, '[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(r AS DOUBLE) END AS rating,
             s,
             CASE WHEN s = '' THEN NULL
                  WHEN regexp_full_match(s, '[0-9]+') THEN TRY_CAST(s AS BIGINT)
                  WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                    THEN epoch(TRY_STRPTIME(s || ' +0000', '%Y-%m-%d %H:%M:%S %z'))::BIGINT END AS ts
           FROM t)
SELECT file_name, line_no, user_id, item_id, rating, ts FROM p
WHERE user_id IS NOT NULL AND item_id IS NOT NULL
  AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
  AND (s = '' OR ts IS NOT NULL)
"""
