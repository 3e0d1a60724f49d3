"""Jobs that start from CSV exports of the ratings and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.operators import activity, hybrid
from hybridrec.plans.content_jobs import nearest_items
from hybridrec.plans.model_jobs import open_served, save_final_model, save_for_serving
from hybridrec.plans.serving_jobs import store_answers
from hybridrec.session import new_work_dir, work_scope
from hybridrec.sources import csv_files
from hybridrec.sources.tables import read_table, table_path, write_table


def import_csv(spark: SparkSession, ratings_csv: str, catalog_csv: str, tables_dir: str) -> None:
    """Store CSV exports as the tables ``ratings`` and ``movies`` in the new folder ``tables_dir``, where all jobs read them.

    Ratings without a readable user or item id are left out.
    """
    ratings = csv_files.read_ratings_csv(spark, ratings_csv).where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    write_table(ratings, table_path(tables_dir, "ratings"))
    write_table(csv_files.read_items_csv(spark, catalog_csv), table_path(tables_dir, "movies"))


def recommend_from_csv(spark: SparkSession, ratings_csv: str, catalog_csv: str, requests: DataFrame, output: str | None = None,
                       n: int = 5, threshold: int = activity.DEFAULT_THRESHOLD) -> DataFrame:
    """The whole recommender from CSV files: load them, train on heavy users, answer ``requests``.

    Stores everything in the new folder ``output``: the imported ``tables``, the new
    model's ``factors``, the ``model`` for serving, and the answers as ``table``
    and ``csv``. Returns the answers.
    """
    output = output or new_work_dir(spark, "from-csv")
    import_csv(spark, ratings_csv, catalog_csv, f"{output}/tables")
    ratings, movies = (read_table(spark, f"{output}/tables", name) for name in ("ratings", "movies"))
    with work_scope(spark):
        save_final_model(ratings, f"{output}/factors", threshold)
        save_for_serving(spark, f"{output}/factors", f"{output}/model")
        return store_answers(hybrid.recommend_on_request(requests, ratings, movies, open_served(spark, f"{output}/model"), n, threshold,
                                                         nearest_items(spark, movies)), output)
