"""Streaming jobs: same result however the input is cut into micro-batches, and
a restart from the checkpoint neither loses nor repeats anything."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from hybridrec.operators import feed, hybrid, uploads
from hybridrec.plans.model_jobs import stored_model
from hybridrec.sources.tables import read_table, stream_table
from hybridrec.streaming import feed_activity, feed_dedupe, feed_merge, hourly_counts, request_answers
from hybridrec.streaming import uploads as upload_stream
from hybridrec.streaming.runner import run_until_idle
from tests.compare import tables_dir

PARTS = 4


def _split(table: str, src: str, dst: str, parts: int = PARTS) -> list[str]:
    """Cut one table into ``parts`` files in row order, written to a staging folder."""
    t = pq.read_table(os.path.join(src, f"{table}.parquet"))
    step = -(-t.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(dst, f"{table}_{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        files.append(path)
    return files


@pytest.fixture(scope="module")
def staged():
    """Small tables with the stream tables cut into files; an empty live folder to feed them into."""
    src = tables_dir("sf0.001")
    stage = tempfile.mkdtemp(prefix="stream-stage-")
    files = {t: _split(t, src, stage) for t in ["rating_feed", "rec_requests", "rating_uploads"]}
    return src, files


def _run_in_two_steps(spark, staged, table, start_job):
    """Feed the first half of the files, run; feed the rest, run again from the same checkpoint."""
    src, files = staged
    live = tempfile.mkdtemp(prefix="stream-live-")
    out = tempfile.mkdtemp(prefix="stream-out-") + "/out"
    checkpoint = out + "_checkpoint"
    for step in (files[table][:PARTS // 2], files[table][PARTS // 2:], []):
        for f in step:
            shutil.copy(f, live)
        stream = stream_table(spark, live, table, max_files_per_trigger=1)
        run_until_idle(start_job(stream, out, checkpoint))
    return out


def test_dedupe_keeps_every_event_once(spark, staged):
    src, _ = staged
    out = _run_in_two_steps(spark, staged, "rating_feed",
                            lambda s, o, c: feed_dedupe.start_feed_dedupe(s, o, c))
    got = spark.read.parquet(out)
    want = read_table(spark, src, "rating_feed").distinct()
    assert got.count() == want.count() == got.select("event_id").distinct().count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_merge_equals_batch_merge(spark, staged):
    src, _ = staged
    out = _run_in_two_steps(spark, staged, "rating_feed",
                            lambda s, o, c: feed_merge.start_feed_merge(s, o, c))
    snapshot = read_table(spark, src, "ratings")
    got = feed_merge.merged_ratings(spark, snapshot, out)
    want = feed.merge_feed(snapshot, read_table(spark, src, "rating_feed"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    off_scale = "action = 'rate' and (rating * 2 <> floor(rating * 2) or rating < 0.5 or rating > 5)"
    rejected = read_table(spark, src, "rating_feed").where(off_scale).select("event_id").distinct()
    quarantined = spark.read.parquet(out + "/quarantine").where("reason = 'off_scale'").select("event_id").distinct()
    assert quarantined.exceptAll(rejected).isEmpty() and rejected.exceptAll(quarantined).isEmpty()


def test_user_activity_equals_batch_aggregate(spark, staged):
    src, _ = staged
    out = _run_in_two_steps(spark, staged, "rating_feed",
                            lambda s, o, c: feed_activity.start_user_activity(s, o, c))
    got = feed_activity.user_activity_result(spark, out)
    want = feed_activity.activity_aggregates(read_table(spark, src, "rating_feed").distinct())
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*feed_activity.COLUMNS)).count() == 0


def test_hourly_counts_final_windows_emitted_once(spark, staged):
    src, _ = staged
    out = _run_in_two_steps(spark, staged, "rating_feed",
                            lambda s, o, c: hourly_counts.start_hourly_item_counts(s, o, c))
    want = hourly_counts.hourly_item_counts(read_table(spark, src, "rating_feed").dropDuplicates(["event_id"]))
    got = hourly_counts.current_counts(spark, out)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    final = hourly_counts.emitted_windows(spark, out)
    assert final.count() == final.select("item_id", "window_start").distinct().count() > 0
    assert final.exceptAll(want).count() == 0


def test_request_stream_equals_batch_answers(spark, staged):
    src, _ = staged
    model = stored_model(spark, src)
    ratings, movies = read_table(spark, src, "ratings"), read_table(spark, src, "movies")
    out = _run_in_two_steps(spark, staged, "rec_requests",
                            lambda s, o, c: request_answers.start_request_answers(s, ratings, movies, model, o, c))
    got = request_answers.answers(spark, out)
    want = hybrid.recommend_on_request(read_table(spark, src, "rec_requests"), ratings, movies, model)
    key = ["request_id", "user_id", "algo", "rank"]
    assert got.count() == want.count() == got.select(*key).distinct().count()
    scores = ["request_id", "user_id", "algo", "rank", "rating"]
    assert got.select(*scores).exceptAll(want.select(*scores)).count() == 0


def test_upload_ingest_counts_reloaded_files_once(spark, staged):
    src, files = staged
    # Load the first file a second time under the same name and line numbers.
    dup_dir = tempfile.mkdtemp(prefix="stream-dup-")
    dup = os.path.join(dup_dir, "rating_uploads_999.parquet")
    shutil.copy(files["rating_uploads"][0], dup)
    files["rating_uploads"].append(dup)
    try:
        out = _run_in_two_steps(spark, staged, "rating_uploads",
                                lambda s, o, c: upload_stream.start_upload_ingest(s, o, c))
    finally:
        files["rating_uploads"].remove(dup)
    got = upload_stream.accepted_lines(spark, out)
    want, _ = uploads.split_uploads(read_table(spark, src, "rating_uploads"))
    assert got.count() == want.count() == got.select("file_name", "line_no").distinct().count()
    assert got.exceptAll(want).count() == 0
    reasons = {r.reason for r in spark.read.parquet(out + "/quarantine").select("reason").distinct().collect()}
    assert reasons <= {"user_id", "item_id", "rating", "ts"}


def test_hourly_counts_start_with_a_batch_without_ratings(spark):
    rows = spark.sql("select 1L event_id, 1L user_id, 1L item_id, 'remove' action, cast(null as double) rating, "
                     "timestamp'2026-12-01 10:00:00' event_time, timestamp'2026-12-01 10:00:01' arrival_time, 'web' source")
    folder = tempfile.mkdtemp(prefix="stream-first-")
    rows.write.parquet(folder + "/in")
    stream = spark.readStream.schema(rows.schema).parquet(folder + "/in")
    hourly_counts.start_hourly_item_counts(stream, folder + "/out", folder + "/checkpoint").awaitTermination()
    assert hourly_counts.current_counts(spark, folder + "/out").isEmpty()
    assert hourly_counts.emitted_windows(spark, folder + "/out").isEmpty()
