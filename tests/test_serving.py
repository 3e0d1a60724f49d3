import csv
import glob
import tempfile

from pyspark.sql import functions as F

from hybridrec.operators import feed, hybrid
from hybridrec.plans import serving_jobs, stream_jobs
from hybridrec.plans.model_jobs import stored_model
from hybridrec.sources import csv_files, stored_lists
from hybridrec.sources.tables import read_table
from tests import fixtures
from tests.compare import tables_dir


def csv_lines(folder):
    """Lines of an export's part files, in the order of their names."""
    return [line for path in sorted(glob.glob(folder + "/part-*.csv")) for line in open(path, encoding="utf-8", newline="").read().splitlines()]


def test_large_csv_export_has_one_header_over_its_parts(spark):
    recs = spark.range(5000).select(F.col("id").alias("user_id"), F.when(F.col("id") % 2 == 0, "ALS").otherwise("CB").alias("algo"), F.lit(1).alias("rank"),
                                    F.col("id").alias("item_id"), F.lit(1.5).alias("rating"), F.lit("T").alias("title"), F.lit("War").alias("genres"))
    out = tempfile.mkdtemp(prefix="csv-test-") + "/out"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        csv_files.write_recommendations_csv(recs, out)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(out + "/part-*.csv")) > 1
    lines = csv_lines(out)
    assert lines[0] == "user_id,item_id,rating,title,genres,algo" and lines.count(lines[0]) == 1
    algos = [line.rsplit(",", 1)[1] for line in lines[1:]]
    assert len(algos) == 5000 and algos == sorted(algos)


ANSWER_KEY = ["request_id", "user_id", "algo", "rank"]


def test_csv_export_quotes_orders_and_leaves_null_scores_empty(spark):
    rows = [(1, "CB", 1, 4, None, 'Délta "4" (1993)', "Drama"),
            (1, "ALS", 1, 2, 5.5, "Beta, The (1991)", "Action|Sci-Fi"),
            (2, "ALS", 2, 1, 4.25, " spaced ", None)]
    recs = spark.createDataFrame(rows, "user_id long, algo string, rank int, item_id long, rating double, "
                                       "title string, genres string")
    out = tempfile.mkdtemp(prefix="csv-test-") + "/out"
    csv_files.write_recommendations_csv(recs.repartition(3), out)
    lines = csv_lines(out)
    assert lines[0] == "user_id,item_id,rating,title,genres,algo"
    assert lines[1] == '1,2,5.5,"Beta, The (1991)",Action|Sci-Fi,ALS'
    assert lines[2] == "2,1,4.25, spaced ,,ALS"
    assert lines[3] == '1,4,,"Délta ""4"" (1993)",Drama,CB'
    back = list(csv.reader(lines))
    assert back[3][3] == 'Délta "4" (1993)'


def test_ratings_csv_accepts_integral_decimal_ids(spark):
    path = tempfile.mkdtemp(prefix="csv-in-") + "/ratings.csv"
    with open(path, "w") as fh:
        fh.write("userId,movieId,rating,timestamp\n1.0,17,4.0,964982703\n2,17.5,3.0,964982703\n")
    rows = csv_files.read_ratings_csv(spark, path).collect()
    assert (rows[0].user_id, rows[0].item_id) == (1, 17) and rows[1].item_id is None


def test_lookup_from_stored_lists_equals_live_answers(spark):
    src = tables_dir("sf0.001")
    stored = tempfile.mkdtemp(prefix="stored-") + "/lists"
    serving_jobs.precompute_recommendations(spark, src, stored)
    looked = serving_jobs.lookup_recommendations(spark, src, stored_path=stored)
    live = serving_jobs.recommend_on_request(spark, src)
    cb = F.col("algo") == "CB"
    assert looked.where(cb).exceptAll(live.where(cb)).count() == 0
    assert live.where(cb).exceptAll(looked.where(cb)).count() == 0
    scores = ANSWER_KEY + ["rating"]
    als_live = live.where(~cb).select(*scores)
    assert als_live.exceptAll(looked.where(~cb).select(*scores)).count() == 0
    assert looked.groupBy(*ANSWER_KEY[:3]).count().where("count > 5").count() == 0


def test_lookup_scan_is_pruned_by_user_bucket(spark):
    src = tables_dir("sf0.001")
    stored = tempfile.mkdtemp(prefix="stored-") + "/lists"
    serving_jobs.precompute_recommendations(spark, src, stored)
    plan = hybrid.lookup_recommendations(stored_lists.read_stored_lists(spark, stored),
                                         read_table(spark, src, "rec_requests"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    filters = [part.split("]")[0] for part in text.split("PartitionFilters: [")[1:]]
    assert any("user_bucket" in f and ("INSET" in f or " IN (" in f) for f in filters)


def test_refresh_then_replace_equals_full_recompute(spark):
    src = tables_dir("sf0.001")
    stored = tempfile.mkdtemp(prefix="stored-") + "/lists"
    serving_jobs.precompute_recommendations(spark, src, stored)
    out = tempfile.mkdtemp(prefix="stored-") + "/refreshed"
    fresh = stream_jobs.refresh_changed_recommendations(spark, src, stored_path=stored, output=out)
    assert fresh.count() > 0
    merged = feed.merge_feed(read_table(spark, src, "ratings"), read_table(spark, src, "rating_feed"))
    full = hybrid.precompute_recommendations(merged, read_table(spark, src, "movies"), stored_model(spark, src))
    updated = stored_lists.read_stored_lists(spark, out).select(*hybrid.REC_COLUMNS)
    cb = F.col("algo") == "CB"
    assert updated.where(cb).exceptAll(full.where(cb)).count() == 0
    assert full.where(cb).exceptAll(updated.where(cb)).count() == 0
    scores = ["user_id", "algo", "rank", "rating"]
    assert updated.where(~cb).select(*scores).exceptAll(full.where(~cb).select(*scores)).count() == 0
    assert full.where(~cb).select(*scores).exceptAll(updated.where(~cb).select(*scores)).count() == 0


def test_unknown_users_and_empty_branches(spark):
    # Made-up request rows: only light users, an unknown id and a malformed id.
    src_ratings = fixtures.ratings(spark)
    reqs = spark.createDataFrame([(1, 1, "2"), (1, 2, " 3.0 "), (1, 3, "404"), (2, 1, "x7"), (2, 2, "2")],
                                 "request_id long, position int, user_ref string").withColumn(
        "requested_at", F.current_timestamp())
    import tempfile as tf
    from hybridrec.sources.model_store import load_model, publish_model
    path = tf.mkdtemp(prefix="model-") + "/m"
    publish_model(fixtures.factors(spark, fixtures.USER_FACTORS), fixtures.factors(spark, fixtures.ITEM_FACTORS),
                  path)
    got = hybrid.recommend_on_request(reqs, src_ratings, fixtures.items(spark), load_model(path), n=2,
                                      threshold=3).collect()
    assert {(r.request_id, r.user_id) for r in got} == {(1, 2), (1, 3), (2, 2)}
    assert {r.algo for r in got} == {"CB"}


def test_request_answers_export_one_csv_with_one_header(spark):
    src = tables_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="answers-") + "/job"
    answers = serving_jobs.recommend_on_request(spark, src, output=out)
    [path] = glob.glob(out + "/csv/part-*.csv")
    rows = list(csv.reader(open(path, encoding="utf-8", newline="")))
    assert rows[0] == ["request_id", "user_id", "item_id", "rating", "title", "genres", "algo"]
    assert len(rows) == answers.count() + 1
    algos = [r[-1] for r in rows[1:]]
    assert algos == sorted(algos)
    assert all(r[3] == "" for r in rows[1:] if r[-1] == "CB")
