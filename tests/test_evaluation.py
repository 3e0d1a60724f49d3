"""Reports and popular items on hand-made rows, and the full rebuild."""

import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from hybridrec.operators import evaluation, feed, popularity
from hybridrec.plans import model_jobs, serving_jobs, stream_jobs
from hybridrec.sources import stored_lists
from hybridrec.sources.tables import current_version, write_version
from tests import fixtures
from tests.compare import tables_dir


def test_a_new_version_replaces_the_older_one_for_readers_only(spark):
    folder = tempfile.mkdtemp(prefix="versions-") + "/table"
    first = write_version(spark.range(3), folder)
    second = write_version(spark.range(5), folder)
    assert current_version(spark, folder) == second
    assert spark.read.parquet(first).count() == 3 and spark.read.parquet(second).count() == 5


def test_popular_items_count_raters_once_and_break_ties_by_id(spark):
    rows = [(1, 4, 5.0), (1, 4, 1.0), (1, 4, 2.0), (1, 2, 3.0), (2, 2, 3.0), (3, 5, 9.0), (3, 99, 4.0), (4, 99, 4.0), (5, 99, 4.0)]
    ratings = spark.createDataFrame([(*r, None) for r in rows], fixtures.RATINGS_SCHEMA)
    popular = popularity.popular_items(ratings, fixtures.items(spark), 3)
    lists = popularity.popular_lists(spark.createDataFrame([(1, 70), (2, 70)], "request_id long, user_id long"), popular)
    assert sorted((r.request_id, r.rank, r.item_id, r.raters) for r in lists.collect()) == [
        (q, *place) for q in (1, 2) for place in ((1, 2, 2), (2, 4, 1), (3, 1, 0))]


def test_lags_are_exact_percentiles_of_distinct_events(spark):
    start = datetime.datetime(2026, 12, 1)
    lags = [-2.5, 0.0, 0.25, 0.75, 0.75, 3.0, 3.000001, 10.0, 11.0, 86_400.5]
    rows = [(i, "web", start, start + datetime.timedelta(seconds=s)) for i, s in enumerate(lags)]
    rows += rows[-1:] * 5 + [(50, None, start, start)]
    events = spark.createDataFrame(rows, "event_id long, source string, event_time timestamp, arrival_time timestamp")
    got = {(r.source, r.percent): (r.lag_seconds, r.events) for r in feed.lag_profile(events, ("10", "50", "60.1", "99.9")).collect()}
    assert got == {("web", 10.0): (-2.5, 10), ("web", 50.0): (0.75, 10), ("web", 60.1): (3.000001, 10), ("web", 99.9): (86_400.5, 10)} | {
        (None, p): (0.0, 1) for p in (10.0, 50.0, 60.1, 99.9)}


def test_drift_counts_events_that_the_model_cannot_score(spark):
    late, next_day = datetime.datetime(2026, 12, 1, 23, 59, 59), datetime.datetime(2026, 12, 2)
    # made-up events: one repeated, one off the scale, one removal, one of an unknown user
    rows = [(1, 1, 1, "rate", 5.0, late), (1, 1, 1, "rate", 5.0, late), (2, 1, 2, "rate", 3.0, late), (3, 404, 1, "rate", 3.0, next_day),
            (4, 1, 1, "rate", 9.0, late), (5, 1, 1, "remove", None, late)]
    events = spark.createDataFrame(rows, "event_id long, user_id long, item_id long, action string, rating double, event_time timestamp")
    factors = [fixtures.factors(spark, f) for f in (fixtures.USER_FACTORS, fixtures.ITEM_FACTORS)]
    got = [tuple(r) for r in evaluation.model_drift(events, *factors).orderBy("day").collect()]
    # scores are 5.5 and 4.0
    assert got == [(late.date(), 2, 2, pytest.approx(((0.25 + 1) / 2) ** 0.5)), (next_day.date(), 1, 0, None)]


def test_dropping_whatever_ranks_first_can_return_the_seed(spark):
    # items 1 to 3 are alike: for 2 and 3 item 1 ranks first, and the next one is 2
    ratings = spark.createDataFrame([(7, 1, 5.0, 0), (7, 2, 4.0, 0), (7, 3, 3.0, 0)], fixtures.RATINGS_SCHEMA)
    got = evaluation.compare_neighbour_rules(ratings, fixtures.items(spark)).first()
    assert (got.recommendations, got.changed, got.seeds_returned) == (3, 2, 1)


def test_rebuild_serves_the_merged_ratings_by_the_new_model(spark):
    src, out = tables_dir("sf0.001"), tempfile.mkdtemp(prefix="rebuilt-")
    lists = stream_jobs.rebuild_recommendations(spark, src, out)
    assert lists.exceptAll(stored_lists.read_stored_lists(spark, f"{out}/lists").select(lists.columns)).isEmpty()
    merged = stream_jobs.merge_rating_feed(spark, src)
    heavy = merged.groupBy("user_id").agg(F.count("*").alias("n"), F.count("rating").alias("rated")).where("n > 200 and rated > 0")
    served = lists.where("algo = 'ALS'").select("user_id").distinct()
    assert heavy.count() > 0 and heavy.join(served, "user_id", "left_anti").isEmpty()
    assert served.join(heavy, "user_id", "left_anti").isEmpty()
    assert lists.join(merged, "user_id", "left_anti").isEmpty()


def test_requests_are_answered_by_a_model_saved_once(spark):
    src, path = tables_dir("sf0.001"), tempfile.mkdtemp(prefix="served-") + "/model"
    model_jobs.save_for_serving(spark, src, path)
    keys = ["request_id", "user_id", "algo", "rank", "rating"]
    saved, direct = (serving_jobs.recommend_on_request(spark, src, model_path=p).select(keys) for p in (path, None))
    assert saved.exceptAll(direct).isEmpty() and saved.count() == direct.count() > 0
