
from hybridrec.operators.activity import activity_quantiles, label_cohorts, split_by_activity, user_activity
from hybridrec.operators import skew
from hybridrec.operators.quality import latest_ratings
from hybridrec.operators.quality import item_popularity_by_cohort
from hybridrec.operators.skew import salted_join
from tests import fixtures


def test_strict_threshold_and_unsorted_rows(spark):
    light, heavy = split_by_activity(fixtures.ratings(spark), threshold=3)
    assert sorted({r.user_id for r in heavy.collect()}) == [1, 5]
    assert heavy.count() == 8 and light.count() == 9
    act = {r.user_id: (r.ratings, r.cohort) for r in user_activity(fixtures.ratings(spark), 3).collect()}
    assert act[2] == (3, "light") and act[1] == (4, "heavy")


def test_counts_include_repeats_and_null_ratings(spark):
    rows = [(1, 1, None, None), (1, 1, None, None), (1, 2, 3.0, 5), (2, 1, 4.0, 1)]
    df = spark.createDataFrame(rows, fixtures.RATINGS_SCHEMA)
    labelled = label_cohorts(df, threshold=2).collect()
    assert len(labelled) == 4
    assert {(r.user_id, r.cohort) for r in labelled} == {(1, "heavy"), (2, "light")}


def test_empty_input_gives_empty_output(spark):
    empty = spark.createDataFrame([], fixtures.RATINGS_SCHEMA)
    light, heavy = split_by_activity(empty)
    assert light.count() == 0 and heavy.count() == 0


def test_salted_join_equals_plain_join(spark):
    # One hot key holding most rows, exact copies included, plus ordinary keys.
    fact = spark.createDataFrame([(7, i % 3) for i in range(300)] + [(k, 0) for k in range(20)] + [(99, 1)],
                                 "k long, v long")
    dim = spark.createDataFrame([(k, f"d{k}") for k in range(20)] + [(7, "hot")], "k long, d string")
    hot = spark.createDataFrame([(7,), (3,)], "k long")
    for how in ["inner", "left", "left_semi", "left_anti"]:
        want = sorted(map(tuple, fact.join(dim, "k", how).collect()))
        got = sorted(map(tuple, salted_join(fact, dim, "k", how, hot=hot, salts=8).collect()))
        assert got == want, how
        auto = sorted(map(tuple, salted_join(fact, dim, "k", how).collect()))
        assert auto == want, how
        # Per-key sub-keys from counts: the hot key's 300 rows over ceil(300 / 7) = 43 sub-keys.
        fine = sorted(map(tuple, salted_join(fact, dim, "k", how, rows_per_salt=7).collect()))
        assert fine == want, how


def test_latest_rating_prefers_later_ts_then_larger_rating(spark):
    rows = [(1, 1, 2.0, 10), (1, 1, 5.0, None), (1, 1, 3.0, 10), (1, 1, None, 10),
            (2, 2, None, None), (3, 3, 1.0, None), (3, 3, None, None)]
    got = {(r.user_id, r.item_id): (r.rating, r.ts)
           for r in latest_ratings(spark.createDataFrame(rows, fixtures.RATINGS_SCHEMA)).collect()}
    assert got == {(1, 1): (3.0, 10), (2, 2): (None, None), (3, 3): (1.0, None)}


def test_quantiles_within_rank_error(spark):
    rows = [(u, i, 1.0, 0) for u in range(1, 201) for i in range(u % 37 + 1)]
    df = spark.createDataFrame(rows, fixtures.RATINGS_SCHEMA)
    counts = sorted(r.ratings for r in user_activity(df).collect())

    def q(x):
        if x > 1:
            return counts[-1]
        need = x * len(counts)
        return next(c for i, c in enumerate(counts, 1) if i >= need)

    for r in activity_quantiles(df).collect():
        assert q(r.p - 0.01) <= r.value <= q(r.p + 0.01)
        assert r.users == 200


def test_item_popularity_keeps_cohorts_apart(spark):
    rows = [(1, 7, 4.0)] * 3 + [(2, 7, 2.0), (3, 7, None), (3, 8, 9.0)]
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    got = {(r.item_id, r.cohort): (r.ratings, r.mean_rating) for r in item_popularity_by_cohort(ratings, threshold=2).collect()}
    assert got == {(7, "heavy"): (3, 4.0), (7, "light"): (2, 2.0), (8, "light"): (1, None)}


def test_titles_that_end_in_any_white_space_are_reported(spark):
    from hybridrec.operators.quality import validate_catalog
    movies = spark.createDataFrame([(1, "A\u00a0", "War"), (2, "\u2003B", "War"), (3, "C D", "War"), (4, "E\n", "War")], "item_id long, title string, genres string")
    assert {(r.item_id, r.problem) for r in validate_catalog(movies).collect()} == {(i, "title_whitespace") for i in (1, 2, 4)}


def test_cohorts_are_labelled_without_sorting_the_ratings(spark, monkeypatch):
    ratings = fixtures.ratings(spark)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        labelled = label_cohorts(ratings, threshold=3)
        plan = labelled._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
        want = sorted(map(str, labelled.collect()))
        monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)  # as with too many heavy users to broadcast
        assert sorted(map(str, label_cohorts(ratings, threshold=3).collect())) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
