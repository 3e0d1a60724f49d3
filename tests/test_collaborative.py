import random
import tempfile

import pytest
from pyspark.sql import functions as F

from hybridrec.operators.collaborative import block_count, IdIndex, fit_als, recommend_top, rmse, score_pairs
from hybridrec.plans import model_jobs
from hybridrec.sources.model_store import load_model, model_factors, publish_model
from tests import fixtures


@pytest.fixture(scope="module")
def fixed_model(spark):
    path = tempfile.mkdtemp(prefix="model-test-") + "/model"
    publish_model(fixtures.factors(spark, fixtures.USER_FACTORS), fixtures.factors(spark, fixtures.ITEM_FACTORS),
                  path)
    return path


def test_top_n_is_unclipped_dot_product_order(spark, fixed_model):
    got = [(r.user_id, r.rank, r.item_id, r.score)
           for r in recommend_top(load_model(fixed_model), 2).orderBy("user_id", "rank").collect()]
    assert got == [(1, 1, 1, 5.5), (1, 2, 2, 4.0), (5, 1, 4, 5.0), (5, 2, 1, 2.25)]


def test_subset_skips_unknown_and_out_of_range_users(spark, fixed_model):
    users = spark.createDataFrame([(5,), (42,), (8589934594,)], "user_id long")
    got = {r.user_id for r in recommend_top(load_model(fixed_model), 2, users).collect()}
    assert got == {5}


def test_scoring_keeps_known_pairs_and_rmse(spark):
    scored = score_pairs(fixtures.ratings(spark), fixtures.factors(spark, fixtures.USER_FACTORS),
                         fixtures.factors(spark, fixtures.ITEM_FACTORS))
    assert scored.count() == 5
    r = rmse(scored).first()
    assert r.scored == 5 and round(r.rmse, 6) == 0.782624


def test_rmse_of_nothing_is_null(spark):
    empty = spark.createDataFrame([], "rating double, prediction double")
    r = rmse(empty).first()
    assert r.scored == 0 and r.rmse is None


def test_publish_round_trip_and_refuses_overwrite(spark, fixed_model):
    got = sorted((r.kind, r.id, tuple(r.features)) for r in model_factors(load_model(fixed_model)).collect())
    want = sorted([("user", i, tuple(f)) for i, f in fixtures.USER_FACTORS]
                  + [("item", i, tuple(f)) for i, f in fixtures.ITEM_FACTORS])
    assert got == want
    with pytest.raises(Exception):
        publish_model(fixtures.factors(spark, fixtures.USER_FACTORS),
                      fixtures.factors(spark, fixtures.ITEM_FACTORS), fixed_model)


def test_publish_fails_naming_an_id_beyond_32_bits(spark):
    path = tempfile.mkdtemp(prefix="model-test-") + "/model"
    users = fixtures.factors(spark, [(8589934594, [1.0, 2.0])])
    with pytest.raises(Exception, match="8589934594"):
        publish_model(users, fixtures.factors(spark, fixtures.ITEM_FACTORS), path)


def test_id_index_round_trips_large_and_negative_ids(spark):
    ids = [1, 2, 2 ** 31 - 1, 2 ** 31, 8589934594, -5, 2 ** 62]
    df = spark.createDataFrame([(i,) for i in ids], "user_id long")
    index = IdIndex.build(df, "user_id")
    encoded = index.encode(df).collect()
    codes = [r.user_id for r in encoded]
    assert len(set(codes)) == len(ids) and all(-(2 ** 31) <= c < 2 ** 31 for c in codes)
    factors = index.encode(df).select(F.col("user_id").alias("id"), F.array(F.lit(1.0)).alias("features"))
    assert sorted(r.id for r in index.decode(factors).collect()) == sorted(ids)


def _planted(spark, users=120, items=60, share=0.4, seed=11):
    """Seeded non-negative rank-3 ratings on a hashed share of all pairs."""
    rng = random.Random(seed)
    u = [[rng.random() for _ in range(3)] for _ in range(users)]
    v = [[rng.random() for _ in range(3)] for _ in range(items)]
    rows = []
    for a in range(users):
        for b in range(items):
            if (a * 7919 + b * 104729) % 100 < share * 100:
                score = sum(x * y for x, y in zip(u[a], v[b]))
                rows.append((a + 1, b + 1, round(min(5.0, 0.5 + 1.6 * score) * 2) / 2, 0))
    # One user id beyond 32 bits with a handful of ratings.
    rows += [(8589934594, b + 1, 3.0, 0) for b in range(10)]
    return spark.createDataFrame(rows, fixtures.RATINGS_SCHEMA)


def test_fit_beats_the_mean_and_is_reproducible(spark):
    ratings = _planted(spark)
    fitted = fit_als(ratings, rank=3, max_iter=10, reg_param=0.05)
    facs = fitted.factors()
    assert facs.where(F.size("features") != 3).count() == 0
    assert facs.where("kind = 'user' and id = 8589934594").count() == 1
    scored = score_pairs(ratings, fitted.user_factors, fitted.item_factors)
    model_rmse = rmse(scored).first().rmse
    mean = ratings.agg(F.avg("rating")).first()[0]
    base = ratings.select(F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2))).first()[0]
    assert model_rmse < 0.6 * base
    again = fit_als(ratings, rank=3, max_iter=10, reg_param=0.05).factors()
    assert sorted(map(tuple, facs.collect())) == sorted(map(tuple, again.collect()))


def test_fit_job_without_heavy_users_gives_empty_factors(spark):
    import os

    from hybridrec.plans.model_jobs import fit_als_model
    src = tempfile.mkdtemp(prefix="tables-")
    # Made-up ratings in which every user is light.
    fixtures.ratings(spark).write.parquet(os.path.join(src, "ratings.parquet"))
    assert fit_als_model(spark, src).count() == 0


def test_predict_ratings_with_a_loaded_model(spark, fixed_model):
    from hybridrec.operators.collaborative import predict_ratings
    pairs = spark.createDataFrame([(1, 1), (5, 4), (1, 3), (8589934594, 1)], "user_id long, item_id long")
    got = sorted((r.user_id, r.item_id, r.prediction) for r in predict_ratings(load_model(fixed_model), pairs).collect())
    assert got == [(1, 1, 5.5), (5, 4, 5.0)]


def test_normalize_ids_accepts_whole_numbers_and_rejects_fractions(spark):
    from hybridrec.functions.ids import normalize_ids
    df = spark.createDataFrame([(1.0, "17.0"), (2.0, "x"), (None, " 3 ")], "u double, i string")
    assert [tuple(r) for r in normalize_ids(df, ["u", "i"]).collect()] == [(1, 17), (2, None), (None, 3)]
    bad = spark.createDataFrame([(1.5, "1")], "u double, i string")
    with pytest.raises(Exception, match="not an integer id"):
        normalize_ids(bad, ["u"]).collect()


def test_training_job_can_refit_the_winning_grid_point(spark):
    import os

    from hybridrec.plans.model_jobs import train_heavy_model
    from hybridrec.sources.tables import current_version
    src = tempfile.mkdtemp(prefix="tables-")
    # Made-up planted ratings; the threshold is lowered so that every user counts as heavy.
    _planted(spark, users=40, items=30).write.parquet(os.path.join(src, "ratings.parquet"))
    out = tempfile.mkdtemp(prefix="trained-") + "/model"
    grid = {"rank": [2], "reg_param": [0.05, 0.5], "max_iter": [3], "nonnegative": True}
    report = train_heavy_model(spark, src, out, grid=grid, folds=2, threshold=5, final_params="best")
    assert report.where("is_best").count() == 1
    first = current_version(spark, out)
    factors = spark.read.parquet(os.path.join(first, "user_factors.parquet"))
    assert factors.where("size(features) != 2").count() == 0 and factors.count() > 0
    assert spark.read.parquet(os.path.join(first, "holdout_metrics")).first().scored > 0
    # a second run replaces the first one's report for readers
    train_heavy_model(spark, src, out, grid=grid | {"reg_param": [0.1]}, folds=2, threshold=5)
    second = current_version(spark, out)
    assert second != first and spark.read.parquet(f"{second}/tuning_report").count() == 1


def test_trained_model_serves_ids_beyond_32_bits_at_any_rank(spark):
    folder = tempfile.mkdtemp(prefix="served-test-")
    big = 8589934592
    for kind, ids in (("user", [1, big]), ("item", [5, big + 7, 9])):
        rows = [(i, [float(n + 1), 1.0, 0.5]) for n, i in enumerate(ids)]
        spark.createDataFrame(rows, "id long, features array<float>").write.parquet(f"{folder}/{kind}_factors.parquet")
    model = model_jobs.stored_model(spark, folder)
    got = {(r.user_id, r.rank): (r.item_id, r.score) for r in recommend_top(model, 2).collect()}
    assert got == {(1, 1): (9, 4.25), (1, 2): (big + 7, 3.25), (big, 1): (9, 7.25), (big, 2): (big + 7, 5.25)}
    some = spark.createDataFrame([(big,), (404,), (big + 1,)], "user_id long")
    assert {r.user_id for r in recommend_top(model, 1, some).collect()} == {big}


def test_fits_get_more_blocks_as_the_input_grows():
    assert [block_count(n) for n in (0, 10**6, 10**8, 10**10)] == [10, 10, 100, 1000]
