import datetime

from hybridrec.operators import feed, hybrid, uploads
from tests import fixtures

FEED_SCHEMA = ("event_id long, user_id long, item_id long, action string, rating double, "
               "event_time timestamp, arrival_time timestamp, source string")


def _t(minute, second=0):
    return datetime.datetime(2026, 12, 1, 10, minute, second)


def _feed(spark, rows):
    return spark.createDataFrame([(e, u, i, a, r, et, at, "web") for e, u, i, a, r, et, at in rows], FEED_SCHEMA)


def test_latest_valid_event_decides_and_remove_deletes(spark):
    snapshot = spark.createDataFrame([(1, 10, 3.0, 100), (1, 10, 4.0, 50), (1, 11, 2.0, 100), (2, 10, 5.0, 1),
                                      (3, 30, None, None)], fixtures.RATINGS_SCHEMA)
    events = _feed(spark, [
        (1, 1, 10, "rate", 4.5, _t(1), _t(2)),
        (2, 1, 10, "rate", 1.0, _t(1), _t(3)),        # same event time, larger id wins
        (2, 1, 10, "rate", 1.0, _t(1), _t(3)),        # redelivered copy
        (3, 1, 11, "remove", None, _t(5), _t(5)),
        (4, 1, 11, "rate", 5.0, _t(4), _t(9)),        # older than the remove, arrives later
        (5, 2, 10, "rate", 7.0, _t(6), _t(6)),        # off scale: ignored
        (6, 2, 10, "rate", None, _t(7), _t(7)),       # missing rating: ignored
        (7, 2, 10, "like", 3.0, _t(8), _t(8)),        # unknown action: ignored
        (8, 4, 40, "rate", 3.5, _t(9, 30), _t(9, 31)),  # a new pair
        (9, 4, 41, "remove", None, _t(9), _t(9)),      # removing a pair that never existed
    ])
    got = {(r.user_id, r.item_id): (r.rating, r.ts) for r in feed.merge_feed(snapshot, events).collect()}
    ts = int(_t(1).replace(tzinfo=datetime.timezone.utc).timestamp())
    assert got == {(1, 10): (1.0, ts), (2, 10): (5.0, 1), (3, 30): (None, None),
                   (4, 40): (3.5, int(_t(9, 30).replace(tzinfo=datetime.timezone.utc).timestamp()))}


def test_feed_problems_one_row_per_event_and_reason(spark):
    events = _feed(spark, [
        (1, 1, 1, "rate", None, _t(1), _t(1)),
        (1, 1, 1, "rate", None, _t(1), _t(1)),
        (2, 1, 1, "rate", 4.25, _t(2), _t(1)),
        (3, 1, 1, "remove", None, _t(3), _t(2)),
        (4, 1, 1, "skip", 3.0, _t(4), _t(4)),
        (5, 1, 1, "rate", 3.0, _t(5), _t(5)),
    ])
    got = sorted((r.event_id, r.reason) for r in feed.feed_problems(events).collect())
    assert got == [(1, "missing_rating"), (2, "arrived_before_event"), (2, "off_scale"),
                   (3, "arrived_before_event"), (4, "unknown_action")]


def test_merging_and_checking_the_feed_sort_no_more_than_they_need(spark):
    snapshot = spark.createDataFrame([(1, 10, 3.0, 5), (1, 10, 4.0, 5), (1, 10, 5.0, None)], fixtures.RATINGS_SCHEMA)
    events = _feed(spark, [(1, 2, 20, "rate", 2.0, _t(1), _t(1))])
    merged = feed.merge_feed(snapshot, events)
    assert sorted((r.user_id, r.item_id, r.rating) for r in merged.collect()) == [(1, 10, 4.0), (2, 20, 2.0)]
    assert "Join" not in merged._jdf.queryExecution().executedPlan().toString()
    # events without a problem are left out before copies are looked for
    plan = feed.feed_problems(events)._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" in plan[plan.index("Aggregate"):]


def test_cohort_transitions_count_rows_on_both_sides(spark):
    before = spark.createDataFrame([(1, i, 3.0, 0) for i in range(3)] + [(2, 1, 3.0, 0)], fixtures.RATINGS_SCHEMA)
    after = spark.createDataFrame([(1, 0, 3.0, 0)] + [(2, i, 3.0, 0) for i in range(3)] + [(3, 1, 1.0, 0)] * 3,
                                  fixtures.RATINGS_SCHEMA)
    got = sorted(tuple(r) for r in feed.cohort_transitions(before, after, threshold=2).collect())
    assert got == [(1, 3, 1, "heavy", "light"), (2, 1, 3, "light", "heavy"), (3, 0, 3, "light", "heavy")]


def test_upload_lines_first_failing_field_and_reloads(spark):
    # Made-up upload lines covering each way a field can fail.
    lines = [("a.csv", 2, "17.0", " 0042 ", "4", ""),
             ("a.csv", 3, "x", "1", "9", "junk"),
             ("a.csv", 4, "1", "2.5", "9", "junk"),
             ("a.csv", 5, "1", "2", "4,5", "junk"),
             ("a.csv", 6, "1", "2", "4.5", "yesterday"),
             ("a.csv", 7, "１２", "2", "4.5", "1700000000"),
             ("a.csv", 8, "3", "4", "NaN", ""),
             ("a.csv", 9, "3", "4", "3.5", "2026-11-13 15:49:49"),
             ("a.csv", 9, "3", "4", "3.5", "2026-11-13 15:49:49")]
    df = spark.createDataFrame(lines, "file_name string, line_no int, user_id string, item_id string, "
                                      "rating string, ts string")
    accepted, quarantine = uploads.split_uploads(df)
    acc = sorted(tuple(r) for r in accepted.collect())
    assert acc == [("a.csv", 2, 17, 42, 4.0, None), ("a.csv", 9, 3, 4, 3.5, 1794584989)]
    reasons = {r.line_no: r.reason for r in quarantine.collect()}
    assert reasons == {3: "user_id", 4: "item_id", 5: "rating", 6: "ts", 7: "user_id", 8: "rating"}


def test_hourly_counts_lateness_boundary(spark):
    from hybridrec.streaming.hourly_counts import hourly_item_counts
    h = datetime.datetime(2026, 12, 1, 10, 0, 0)
    two_hours_after_end = h + datetime.timedelta(hours=3)
    events = _feed(spark, [
        (1, 1, 5, "rate", 4.0, h + datetime.timedelta(minutes=5), h + datetime.timedelta(minutes=6)),
        (2, 2, 5, "rate", 2.0, h + datetime.timedelta(minutes=59), two_hours_after_end),
        (3, 3, 5, "rate", 5.0, h + datetime.timedelta(minutes=30),
         two_hours_after_end + datetime.timedelta(seconds=1)),                     # too late
        (4, 4, 5, "rate", 7.5, h + datetime.timedelta(minutes=1), h + datetime.timedelta(minutes=2)),  # off scale
        (5, 5, 5, "remove", None, h + datetime.timedelta(minutes=3), h + datetime.timedelta(minutes=3)),
        (6, 6, 5, "rate", 3.0, h + datetime.timedelta(hours=1), h + datetime.timedelta(hours=1, seconds=1)),
    ])
    got = {(r.item_id, r.window_start): (r.rate_events, r.mean_rating)
           for r in hourly_item_counts(events).collect()}
    assert got == {(5, h): (3, 3.0), (5, h + datetime.timedelta(hours=1)): (1, 3.0)}


def test_changed_users_are_found_without_joining_the_tables(spark):
    before = [(1, 1, 3.0, 5), (1, 1, 3.0, 5), (2, 1, None, None), (3, 1, 4.0, 5), (4, 1, 4.0, 5), (6, 1, 1.0, 1), (6, 2, 2.0, 1)]
    after = [(1, 1, 3.0, 5), (2, 1, None, None), (3, 1, 4.0, None), (5, 1, 4.0, 5), (6, 2, 2.0, 1), (6, 1, 1.0, 1)]
    changed = hybrid.changed_users(*(spark.createDataFrame(rows, fixtures.RATINGS_SCHEMA) for rows in (before, after)))
    assert sorted(r.user_id for r in changed.collect()) == [1, 3, 4, 5]
    assert "Join" not in changed._jdf.queryExecution().executedPlan().toString()


def test_a_tracked_merge_tells_both_states_from_one_reading(spark):
    ts = int(_t(1).replace(tzinfo=datetime.timezone.utc).timestamp())
    snapshot = spark.createDataFrame([
        (1, 1, 3.0, 5), (1, 2, None, None),                   # left alone
        (2, 1, 3.0, 5), (2, 1, 3.0, 5),                       # a repeated row goes
        (3, 1, 2.0, ts),                                      # rated again, the same way
        (4, 1, 2.0, ts), (4, 1, 1.0, 1),                      # the same, but an older row goes
        (5, 1, 2.0, None),                                    # given a time
        (6, 1, 2.0, 5), (6, 2, 2.0, 5),                       # one item removed
        (7, 1, 2.0, 5),                                       # the only item removed
        (8, None, 1.0, 5), (8, None, 2.0, None),              # repeats without an item
        (9, 1, None, 7), (9, 2, None, None)], fixtures.RATINGS_SCHEMA)
    events = _feed(spark, [(u, u, i, a, r, _t(1), _t(2)) for u, i, a, r in [
        (3, 1, "rate", 2.0), (4, 1, "rate", 2.0), (5, 1, "rate", 2.0), (6, 1, "remove", 4.0), (7, 1, "remove", None),
        (9, 3, "remove", None), (10, 1, "rate", 5.0), (11, 1, "remove", None), (1, 1, "rate", 7.0)]])
    merged, tracked = feed.merge_feed(snapshot, events), feed.merge_feed(snapshot, events, track=True)
    assert feed.merged_rows(tracked).exceptAll(merged).count() == merged.exceptAll(feed.merged_rows(tracked)).count() == 0
    changed = [sorted(r.user_id for r in hybrid.changed_users(*tables).collect())
               for tables in ((snapshot, merged), feed.touched_rows(tracked))]
    assert changed == [[2, 4, 5, 6, 7, 8, 10]] * 2
    nothing = feed.merge_feed(snapshot.limit(0), events.limit(0), track=True)
    assert hybrid.changed_users(*feed.touched_rows(nothing)).count() == 0
