from pyspark.sql import functions as F

from hybridrec.operators import content, skew
from hybridrec.operators.activity import cohort_rows
from hybridrec.operators.content import recommend_content, top_rated_per_user, user_genre_profile
from hybridrec.operators.skew import ROWS_PER_TASK, deal_by
from tests import fixtures


def _lists(df):
    out = {}
    for r in df.orderBy("user_id", "rank").collect():
        out.setdefault(r.user_id, []).append(r.item_id)
    return out


def test_one_neighbour_per_seed_for_light_users(spark):
    light = cohort_rows(fixtures.ratings(spark), "light", threshold=3)
    got = _lists(recommend_content(light, fixtures.items(spark), n=2))
    # Ties go to the lower id, rated items and repeats stay, a seed outside the catalog is ignored.
    assert got == {2: [1, 6], 3: [4, 2], 4: [1], 7: [4, 4]}


def test_rating_is_null_and_titles_come_from_the_catalog(spark):
    light = cohort_rows(fixtures.ratings(spark), "light", threshold=3)
    rows = recommend_content(light, fixtures.items(spark), n=2).collect()
    assert all(r.rating is None for r in rows)
    assert {r.title for r in rows if r.item_id == 1} == {"Alpha (1990)"}


def test_seeds_skip_unknown_items_and_count_repeats(spark):
    rows = fixtures.RATINGS + [(7, 5, 3.0)]
    ratings = spark.createDataFrame([(u, i, r, 0) for u, i, r in rows], fixtures.RATINGS_SCHEMA)
    got = {(r.user_id, r.rank): r.item_id for r in top_rated_per_user(ratings, fixtures.items(spark), 5).collect()}
    assert 6 not in {u for u, _ in got}
    assert [got[(7, k)] for k in (1, 2, 3)] == [5, 5, 6]


def test_genre_profile_best_rated_first(spark):
    light = cohort_rows(fixtures.ratings(spark), "light", threshold=3)
    got = {r.user_id: (r.profile, r.items_used) for r in user_genre_profile(light, fixtures.items(spark)).collect()}
    assert got[2] == ("Action|Sci-Fi|Drama|Action|Drama", 3)
    assert 6 not in got


def test_genre_profile_deals_out_rows_without_their_genres(spark, monkeypatch):
    # repeats, null ratings, an item without genres, one not in the catalog and a null item
    light = spark.createDataFrame([(1, 4, None, 1), (1, 1, 3.0, 1), (1, 1, 3.0, 1), (1, 5, 4.0, None), (2, 8, 5.0, 1), (2, 99, 5.0, 1),
                                   (3, None, 2.0, 1), (3, 9, 2.0, 1), (3, 4, 2.0, 1)], fixtures.RATINGS_SCHEMA)
    items = fixtures.items(spark).unionByName(spark.createDataFrame([(9, "Hotel", "")], fixtures.ITEMS_SCHEMA))
    dealt = []
    monkeypatch.setattr(content, "deal_by", lambda df, key, rows: dealt.append(df.columns) or deal_by(df, key, rows))
    want = {1: ("Drama|Film-Noir|Action|Sci-Fi|Action|Sci-Fi|Drama", 4), 3: ("Drama|", 2)}
    assert {r.user_id: (r.profile, r.items_used) for r in user_genre_profile(light, items).collect()} == want
    assert dealt == [["user_id", "item_id", "rating"]]
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)  # as with a catalog too large to broadcast
    assert {r.user_id: (r.profile, r.items_used) for r in user_genre_profile(light, items).collect()} == want


def test_more_rows_are_dealt_to_more_tasks(spark):
    rows = spark.createDataFrame([(k % 7, k) for k in range(100)], "user_id long, item_id long")
    dealt = deal_by(rows, "user_id", 50 * ROWS_PER_TASK)
    assert dealt.rdd.getNumPartitions() == 50
    places = dealt.select("user_id", F.spark_partition_id().alias("at")).distinct()
    assert dealt.count() == 100 and places.count() == 7
