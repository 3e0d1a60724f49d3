"""What earlier jobs stored is found again, replaced in part, and read sparingly."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hybridrec.operators import hybrid, similarity
from hybridrec.plans import content_jobs, model_jobs, serving_jobs, stream_jobs
from hybridrec.schemas import REC_REQUESTS
from hybridrec.session import materialize, new_work_dir, path_exists, work_scope
from hybridrec.sources import kept, stored_lists
from tests.compare import tables_dir


def test_a_stamp_tells_rows_apart_in_any_order(spark):
    rows = spark.createDataFrame([(1, [0.5]), (2, None), (2, None)], "id long, features array<float>")
    assert kept.stamp(rows) == kept.stamp(rows.orderBy(F.desc("id")).repartition(3))
    assert len({kept.stamp(x) for x in (rows, rows.distinct(), rows.where("id = 1"), rows.where("false"))}) == 4


def test_work_folders_go_with_their_scope(spark):
    outer = new_work_dir(spark, "kept")
    with pytest.raises(RuntimeError), work_scope(spark):
        with work_scope(spark):
            inner = materialize(spark.range(3)).inputFiles()[0]
        assert not path_exists(spark, inner)
        own = materialize(spark.range(5))
        own.write.parquet(outer)
        raise RuntimeError
    assert not path_exists(spark, own.inputFiles()[0]) and spark.read.parquet(outer).count() == 5


def test_a_second_request_searches_and_publishes_nothing(spark, monkeypatch):
    first = serving_jobs.recommend_on_request(spark, tables_dir("sf0.001"))

    def never(*args, **kwargs):
        raise AssertionError("done before")

    monkeypatch.setattr(similarity, "search_signatures", never)
    monkeypatch.setattr(model_jobs, "save_for_serving", never)
    second = serving_jobs.recommend_on_request(spark, tables_dir("sf0.001"))
    assert first.where("algo = 'CB'").exceptAll(second).isEmpty() and first.count() == second.count()
    assert content_jobs.recommend_content(spark, tables_dir("sf0.001")).count() > 0


def _lists(spark, users):
    return spark.range(users).select(F.col("id").alias("user_id"), F.explode(F.sequence(F.lit(1), F.lit(10))).alias("rank")).select(
        "user_id", F.lit("CB").alias("algo"), "rank", F.xxhash64("user_id", "rank").alias("item_id"), F.rand(1).alias("rating"),
        F.sha2(F.concat("user_id", "rank"), 256).alias("title"), F.lit("x").alias("genres"))


def test_one_changed_user_rewrites_one_bucket(spark, tmp_path):
    path = str(tmp_path / "lists")
    stored_lists.write_stored_lists(_lists(spark, 500), path)
    before = stored_lists.read_stored_lists(spark, path)
    fresh = _lists(spark, 500).where("user_id = 7 and rank = 1").withColumn("genres", F.lit("new"))
    changed = spark.createDataFrame([(7,)], "user_id long")
    stream_jobs.replace_stored_lists(spark, path, fresh, changed)
    newest = max(os.listdir(f"{path}/lists"))
    assert len(glob.glob(f"{path}/lists/{newest}/algo=*/user_bucket=*")) == 1
    after = stored_lists.read_stored_lists(spark, path)
    assert [row.genres for row in after.where("user_id = 7").collect()] == ["new"]
    assert after.where("user_id <> 7").exceptAll(before).isEmpty() and after.count() == before.count() - 9
    # a user whose ratings are all gone leaves an empty place
    stream_jobs.replace_stored_lists(spark, path, fresh.where("false"), changed)
    assert stored_lists.read_stored_lists(spark, path).where("user_id = 7").isEmpty()
    stream_jobs.replace_stored_lists(spark, path, fresh.where("false"), changed.where("false"))
    assert stored_lists.read_stored_lists(spark, path).count() == before.count() - 10


def test_a_lookup_reads_few_row_groups_of_its_bucket(spark, tmp_path):
    path = str(tmp_path / "lists")
    stored_lists.write_stored_lists(_lists(spark, 200_000), path, row_group_bytes=1 << 14)
    now = spark.sql("select timestamp '2026-01-01'").first()[0]
    request = spark.createDataFrame([(1, 1, "4242", now)], REC_REQUESTS)
    found = hybrid.lookup_recommendations(stored_lists.read_stored_lists(spark, path), request)
    assert sorted(row["rank"] for row in found.collect()) == [1, 2, 3, 4, 5]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(user_id,4242)" in plan and "LessThanOrEqual(user_id,4242)" in plan
    bucket = spark.range(1).select(stored_lists.user_bucket(F.lit(4242).cast("long"))).first()[0]
    ranges = []
    for file in glob.glob(f"{path}/lists/*/*/user_bucket={bucket}/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        ranges += [meta.row_group(i).column(0).statistics for i in range(meta.num_row_groups)]
    holding = sum(stats.min <= 4242 <= stats.max for stats in ranges)
    assert 1 <= holding <= 2 and len(ranges) >= 10
