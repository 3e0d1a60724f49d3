"""Jobs of the collaborative side: training, tuning, scoring and the stored model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.operators import activity, collaborative, splits, tuning
from hybridrec.plans.ratings_jobs import heavy_training_rows
from hybridrec.session import materialize, new_work_dir, work_scope
from hybridrec.sources import model_store
from hybridrec.sources.kept import keep, stamp
from hybridrec.sources.tables import announce_version, new_version, read_table, table_path, write_table


def save_for_serving(spark: SparkSession, model_dir: str, path: str) -> None:
    """Publish the factor tables in ``model_dir`` at ``path`` once, for :func:`open_served` to load many times.

    ``model_dir`` is a folder of tables or the output of a training job. Any
    ids and rank will do: stand-ins for ids beyond 32 bits are stored along.
    """
    factors = []
    for kind in ("user", "item"):
        table = read_table(spark, model_dir, f"{kind}_factors").withColumnRenamed("id", f"{kind}_id")
        index = collaborative.IdIndex.build(table, f"{kind}_id")
        write_table(index.mapping, f"{path}/{kind}_ids")
        factors.append(index.encode(table).withColumnRenamed(f"{kind}_id", "id"))
    model_store.publish_model(*factors, path)


def open_served(spark: SparkSession, path: str) -> collaborative.ServedModel:
    """Load a model stored by :func:`save_for_serving`; nothing is copied."""
    indexes = [collaborative.IdIndex(f"{kind}_id", spark.read.schema("id long, model_id int").parquet(f"{path}/{kind}_ids"))
               for kind in ("user", "item")]
    return collaborative.ServedModel(model_store.load_model(path), *indexes)


def stored_model(spark: SparkSession, model_dir: str) -> collaborative.ServedModel:
    """The factor tables in ``model_dir``, ready for scoring. They are published once, however many jobs ask."""
    state = stamp(*(read_table(spark, model_dir, f"{kind}_factors") for kind in ("user", "item")))
    return open_served(spark, keep(spark, "model", state, lambda path: save_for_serving(spark, model_dir, path)))


def publish_model(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Publish the stored factors as a loadable model, restore it and return the factors it holds."""
    path = path or new_work_dir(spark, "published-model")
    model_store.publish_model(read_table(spark, tables_dir, "user_factors"),
                              read_table(spark, tables_dir, "item_factors"), path)
    return model_store.model_factors(model_store.load_model(path))


def heavy_rows(ratings: DataFrame, threshold: int = activity.DEFAULT_THRESHOLD) -> DataFrame:
    """The heavy cohort's rows with a rating, repeats kept."""
    return activity.cohort_rows(ratings, "heavy", threshold).where(F.col("rating").isNotNull())


def save_factor_tables(fitted: collaborative.FittedFactors, output: str) -> None:
    """Store a fitted model as ``user_factors`` and ``item_factors`` tables (64-bit ids),
    the layout the scoring jobs read."""
    write_table(fitted.user_factors, table_path(output, "user_factors"))
    write_table(fitted.item_factors, table_path(output, "item_factors"))


def fit_als_model(spark: SparkSession, tables_dir: str, output: str | None = None,
                  threshold: int = activity.DEFAULT_THRESHOLD, seed: int = collaborative.DEFAULT_SEED,
                  blocks: int | None = None) -> DataFrame:
    """Fit the final model on the whole heavy cohort (rank 10, 20 iterations, reg_param 0.1,
    unconstrained) and save it in a new folder, where the scoring jobs load it.  Returns
    ``kind, id, features``; a cohort without rated rows gives empty factor tables."""
    output = output or new_work_dir(spark, "fitted-model")
    save_final_model(read_table(spark, tables_dir, "ratings"), output, threshold, seed, blocks)
    users = read_table(spark, output, "user_factors").select(F.lit("user").alias("kind"), "id", "features")
    items = read_table(spark, output, "item_factors").select(F.lit("item").alias("kind"), "id", "features")
    return users.unionByName(items)


def save_final_model(ratings: DataFrame, output: str, threshold: int = activity.DEFAULT_THRESHOLD,
                     seed: int = collaborative.DEFAULT_SEED, blocks: int | None = None) -> None:
    """Fit the final model on the heavy users in ``ratings`` and store its factor tables in ``output``."""
    rows = materialize(heavy_rows(ratings, threshold).select("user_id", "item_id", "rating"))
    p = collaborative.FINAL_PARAMS
    if rows.isEmpty():
        empty = ratings.sparkSession.createDataFrame([], "id bigint, features array<float>")
        fitted = collaborative.FittedFactors(None, empty, empty)
    else:
        fitted = collaborative.fit_als(rows, p["rank"], p["max_iter"], p["reg_param"], p["nonnegative"], seed,
                                       blocks)
    save_factor_tables(fitted, output)


def score_rated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ratings row whose user and item the stored model knows, with the model's prediction."""
    return collaborative.score_pairs(read_table(spark, tables_dir, "ratings"),
                                     read_table(spark, tables_dir, "user_factors"),
                                     read_table(spark, tables_dir, "item_factors"))


def stored_model_holdout_rmse(spark: SparkSession, tables_dir: str,
                              threshold: int = activity.DEFAULT_THRESHOLD) -> DataFrame:
    """RMSE of the stored model on the heavy cohort's held-out rows: ``scored, rmse``."""
    test = splits.holdout_split(heavy_rows(read_table(spark, tables_dir, "ratings"), threshold))
    test = test.where(F.col("split") == "test").drop("split")
    scored = collaborative.score_pairs(test, read_table(spark, tables_dir, "user_factors"),
                                       read_table(spark, tables_dir, "item_factors"))
    return collaborative.rmse(scored)


def recommend_als_all(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` items by stored-model score for every user the model knows."""
    return collaborative.recommend_top(stored_model(spark, tables_dir), n)


def model_coverage(spark: SparkSession, tables_dir: str,
                   threshold: int = activity.DEFAULT_THRESHOLD) -> DataFrame:
    """Users and items with a gap between the stored model, the ratings and the catalog:
    ``kind, id, status``."""
    ratings = read_table(spark, tables_dir, "ratings")
    movies = read_table(spark, tables_dir, "movies").select(F.col("item_id").alias("id"))
    uf = read_table(spark, tables_dir, "user_factors").select("id")
    itf = read_table(spark, tables_dir, "item_factors").select("id")
    act = activity.user_activity(ratings, threshold)
    heavy = act.where(F.col("cohort") == "heavy").select(F.col("user_id").alias("id"))
    rated = act.select(F.col("user_id").alias("id"))

    def gap(df: DataFrame, kind: str, status: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), "id", F.lit(status).alias("status"))

    return (gap(heavy.join(uf, "id", "left_anti"), "user", "heavy_without_factors")
            .unionByName(gap(uf.join(rated, "id", "left_anti"), "user", "factors_without_ratings"))
            .unionByName(gap(movies.join(itf, "id", "left_anti"), "item", "cold_item"))
            .unionByName(gap(itf.join(movies, "id", "left_anti"), "item", "factors_not_in_catalog")))


def tune_als(spark: SparkSession, tables_dir: str, grid: dict | None = None, folds: int = 5,
             threshold: int = activity.DEFAULT_THRESHOLD, parallelism: int = tuning.PARALLEL_FITS, blocks: int | None = None) -> DataFrame:
    """Mean cross-validated RMSE per grid point on the heavy cohort's training rows."""
    train = heavy_training_rows(read_table(spark, tables_dir, "ratings"), threshold)
    return tuning.tune_als(train, grid, folds, parallelism=parallelism, blocks=blocks).report


def train_heavy_model(spark: SparkSession, tables_dir: str, output: str | None = None, grid: dict | None = None,
                      folds: int = 5, threshold: int = activity.DEFAULT_THRESHOLD,
                      parallelism: int = tuning.PARALLEL_FITS, blocks: int | None = None,
                      final_params: str | None = None) -> DataFrame:
    """Train on heavy users: hold out 20%, cross-validate the grid, score the best point on the
    held-out rows, fit the final model on the whole cohort and save it.

    Each run writes a new version into ``output``, which replaces older ones for
    readers (``sources.tables.current_version``) once it is complete: ``tuning_report``,
    ``holdout_metrics`` (``scored, rmse`` of the best grid point) and the final model as
    ``user_factors.parquet`` / ``item_factors.parquet``.  The final model uses
    the fixed parameters (rank 10, 20 iterations, reg_param 0.1, unconstrained)
    unless ``final_params='best'``, which refits the winning grid point.
    Returns the report.
    """
    if final_params not in (None, "best"):
        raise ValueError(f"final_params must be None or 'best', not {final_params!r}")
    output = output or new_work_dir(spark, "trained-model")
    version, path = new_version(output)
    with work_scope(spark):
        _train_heavy_model(read_table(spark, tables_dir, "ratings"), path, grid, folds, threshold, parallelism, blocks, final_params)
    announce_version(spark, output, version)
    return spark.read.parquet(f"{path}/tuning_report")


def _train_heavy_model(ratings: DataFrame, output: str, grid: dict | None, folds: int, threshold: int, parallelism: int,
                       blocks: int | None, final_params: str | None) -> None:
    cohort = materialize(heavy_rows(ratings, threshold).select("user_id", "item_id", "rating", "ts"))
    labelled = splits.holdout_split(cohort)
    train = labelled.where(F.col("split") == "train").drop("split")
    test = labelled.where(F.col("split") == "test").drop("split")

    result = tuning.tune_als(train, grid, folds, parallelism=parallelism, blocks=blocks)
    write_table(result.report, f"{output}/tuning_report")

    best = result.cv_model.bestModel
    predictions = best.transform(result.encode(test.select("user_id", "item_id", "rating")))
    write_table(collaborative.rmse(predictions), f"{output}/holdout_metrics")

    p = dict(collaborative.FINAL_PARAMS)
    if final_params == "best":
        best_row = next(r for r in result.report.collect() if r.is_best)
        p = {"rank": best_row.rank, "max_iter": best_row.max_iter, "reg_param": best_row.reg_param,
             "nonnegative": {**tuning.DEFAULT_GRID, **(grid or {})}["nonnegative"]}
    fitted = collaborative.fit_als(cohort, p["rank"], p["max_iter"], p["reg_param"], p["nonnegative"],
                                   blocks=blocks)
    save_factor_tables(fitted, output)


# Expected results as DuckDB SQL, for the tests.  Scores are exact: factors are multiples of 1/64.

RATED_PAIR_SCORES_SQL = """
SELECT r.user_id, r.item_id, r.rating,
       list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) AS prediction
FROM ratings r JOIN user_factors u ON u.id = r.user_id JOIN item_factors i ON i.id = r.item_id
"""

HEAVY_HOLDOUT_RMSE_SQL = """
WITH heavy AS (SELECT user_id FROM ratings GROUP BY user_id HAVING count(*) > 200),
     t AS (SELECT * FROM ratings WHERE user_id IN (SELECT user_id FROM heavy) AND rating IS NOT NULL
             AND ('0x' || substr(md5('2020:' || user_id || ':' || item_id), 1, 8))::BIGINT % 10000 >= 8000),
     s AS (SELECT t.rating, list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) AS prediction
           FROM t JOIN user_factors u ON u.id = t.user_id JOIN item_factors i ON i.id = t.item_id)
SELECT count(*) AS scored, sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse FROM s
"""

# Ties in score make the exact ids at a rank open; compare scores per rank.
MODEL_TOP_TEN_SQL = """
WITH s AS (SELECT u.id AS user_id, i.id AS item_id, list_dot_product(u.features, i.features) AS score
           FROM user_factors u CROSS JOIN item_factors i)
SELECT user_id, rank, item_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM s)
WHERE rank <= 10
"""

MODEL_GAPS_SQL = """
WITH act AS (SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id)
SELECT 'user' AS kind, user_id AS id, 'heavy_without_factors' AS status FROM act
  WHERE n > 200 AND user_id NOT IN (SELECT id FROM user_factors)
UNION ALL SELECT 'user', id, 'factors_without_ratings' FROM user_factors WHERE id NOT IN (SELECT user_id FROM act)
UNION ALL SELECT 'item', item_id, 'cold_item' FROM movies WHERE item_id NOT IN (SELECT id FROM item_factors)
UNION ALL SELECT 'item', id, 'factors_not_in_catalog' FROM item_factors WHERE id NOT IN (SELECT item_id FROM movies)
"""

PUBLISHED_FACTORS_SQL = """
SELECT 'user' AS kind, id, features FROM user_factors
UNION ALL SELECT 'item' AS kind, id, features FROM item_factors
"""
