"""Collaborative filtering with alternating least squares (Spark ML).

Scores are dot products of user and item factor vectors.  Fitting uses
Spark ML's ALS (explicit feedback; the penalty scaled by each user's and
item's number of ratings).  ALS keeps 32-bit ids, so ids outside that range
(or negative) are given stand-in negative ids for training and mapped back
afterwards: every user and item keeps its own 64-bit id in the output.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hybridrec.functions.ids import fits_int32
from hybridrec.operators.factor_search import best_items
from hybridrec.operators.skew import salted_join
from hybridrec.session import work_root

# Parameters of the final model: rank 10, 20 iterations, reg_param 0.1, unconstrained.
FINAL_PARAMS = {"rank": 10, "max_iter": 20, "reg_param": 0.1, "nonnegative": False}
DEFAULT_SEED = 2020
ID_BUCKETS = 1024
LEAST_BLOCKS = 10


def dot(a: Column, b: Column) -> Column:
    """Dot product of two float arrays, accumulated in double."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, v: acc + v)


@dataclass
class IdIndex:
    """Stand-in 32-bit ids for one id column.

    Ids in ``[0, 2^31)`` keep their value.  Others get distinct negative
    stand-ins: ``-1 - (rank_in_bucket * ID_BUCKETS + bucket)``, where a hash
    spreads them over buckets and ``rank_in_bucket`` orders them by id, so
    the mapping is dense, collision-free and independent of partitioning.
    """

    column: str
    mapping: DataFrame  # original id (bigint) -> model id (int)

    @classmethod
    def build(cls, df: DataFrame, column: str) -> "IdIndex":
        outside = df.select(F.col(column).alias("id")).where(~(F.col("id") >= 0) | ~fits_int32(F.col("id"))).distinct()
        bucket = F.pmod(F.xxhash64("id"), F.lit(ID_BUCKETS))
        ranked = (outside.withColumn("bucket", bucket)
                  .withColumn("pos", F.row_number().over(Window.partitionBy("bucket").orderBy("id")) - 1))
        mapping = ranked.select("id", (F.lit(-1) - (F.col("pos") * ID_BUCKETS + F.col("bucket"))).cast("int")
                                .alias("model_id"))
        return cls(column, mapping)

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace ``column`` by its 32-bit model id; rows whose id has none are dropped."""
        c = self.column
        joined = df.join(self.mapping.withColumnRenamed("id", c), c, "left")
        plain = F.when((F.col(c) >= 0) & fits_int32(F.col(c)), F.col(c)).cast("int")
        return joined.withColumn(c, F.coalesce(F.col("model_id"), plain)).where(F.col(c).isNotNull()).drop("model_id")

    def decode(self, factors: DataFrame) -> DataFrame:
        """``id int`` factors back to ``id bigint`` original ids."""
        back = self.mapping.select(F.col("model_id").alias("mid"), F.col("id").alias("orig"))
        joined = factors.join(back, factors["id"] == back["mid"], "left")
        return joined.select(F.coalesce(F.col("orig"), F.col("id").cast("bigint")).alias("id"), "features")

    def restore(self, df: DataFrame) -> DataFrame:
        """Put original ids back in place of ``column``'s model ids; the inverse of :meth:`encode`."""
        c = self.column
        back = self.mapping.select(F.col("model_id").cast("bigint").alias(c), F.col("id").alias("original"))
        return df.join(back, c, "left").withColumn(c, F.coalesce("original", c)).select(df.columns)


@dataclass
class ServedModel:
    """A factor model whose users and items keep their 64-bit ids: ``model`` holds the stand-ins."""

    model: ALSModel
    users: IdIndex
    items: IdIndex


def block_count(rows: int) -> int:
    """User and item blocks for a fit on so many ratings, which are also the most tasks of an iteration.

    Every user block exchanges factors with every item block, so the count
    grows with the root of the input: 100 for 10^8 ratings, 1,000 for 10^10.
    The same input always gets the same count, and with it the same factors.
    """
    return max(LEAST_BLOCKS, math.ceil(math.sqrt(rows / 10_000)))


def als_estimator(rank: int, max_iter: int, reg_param: float, nonnegative: bool, seed: int = DEFAULT_SEED,
                  blocks: int = LEAST_BLOCKS, user_col: str = "user_id", item_col: str = "item_id",
                  rating_col: str = "rating") -> ALS:
    """An explicit-feedback ALS estimator; cold-start pairs are dropped when scoring.

    The seed and the block counts are fixed, so the same input gives the same factors.
    """
    return ALS(rank=rank, maxIter=max_iter, regParam=reg_param, nonnegative=nonnegative,
               implicitPrefs=False, coldStartStrategy="drop", seed=seed,
               numUserBlocks=blocks, numItemBlocks=blocks, checkpointInterval=10,
               userCol=user_col, itemCol=item_col, ratingCol=rating_col)


def training_rows(ratings: DataFrame) -> DataFrame:
    """Rows ALS can learn from: non-null ratings, repeats kept."""
    return ratings.where(F.col("rating").isNotNull()).select("user_id", "item_id", "rating")


@dataclass
class FittedFactors:
    """A fitted model plus its factors under the original 64-bit ids."""

    model: ALSModel
    user_factors: DataFrame
    item_factors: DataFrame

    def factors(self) -> DataFrame:
        """``kind, id, features``."""
        return (self.user_factors.select(F.lit("user").alias("kind"), "id", "features")
                .unionByName(self.item_factors.select(F.lit("item").alias("kind"), "id", "features")))


def fit_als(ratings: DataFrame, rank: int = 10, max_iter: int = 20, reg_param: float = 0.1,
            nonnegative: bool = False, seed: int = DEFAULT_SEED, blocks: int | None = None) -> FittedFactors:
    """Fit ALS on ``user_id, item_id, rating`` rows (null ratings are dropped).

    ``blocks`` sets ALS's user and item block counts: the parallelism of each
    iteration, by default that of :func:`block_count`.  The factor lineage is
    checkpointed to the shared work folder every ten iterations.
    """
    work_root(ratings.sparkSession)
    rows = training_rows(ratings)
    users, items = IdIndex.build(rows, "user_id"), IdIndex.build(rows, "item_id")
    encoded = items.encode(users.encode(rows)).withColumn("rating", F.col("rating").cast("float"))
    model = als_estimator(rank, max_iter, reg_param, nonnegative, seed, blocks or block_count(rows.count())).fit(encoded)
    return FittedFactors(model, users.decode(model.userFactors), items.decode(model.itemFactors))


def score_pairs(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Ratings rows whose user and item both have factors, plus ``prediction`` (dot product).

    Other rows are dropped; null ratings stay.  The user join salts the
    busiest users; the item side is catalog-sized and left to the planner.
    """
    users = user_factors.select(F.col("id").alias("user_id"), F.col("features").alias("uf"))
    items = item_factors.select(F.col("id").alias("item_id"), F.col("features").alias("itf"))
    with_users = salted_join(ratings, users, "user_id")
    return (with_users.join(items, "item_id")
            .select("user_id", "item_id", "rating", dot(F.col("uf"), F.col("itf")).alias("prediction")))


def rmse(scored: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row ``scored, rmse``: rmse is null when nothing was scored."""
    err = F.col(label) - F.col(prediction)
    return scored.agg(F.count(F.lit(1)).alias("scored"),
                      F.sqrt(F.avg(err * err)).alias("rmse"))


def recommend_top(model: ALSModel | ServedModel, n: int, users: DataFrame | None = None) -> DataFrame:
    """Top ``n`` items by score per user: ``user_id, rank, item_id, score``.

    Exact, with few pairs scored (:func:`factor_search.best_items`), so no
    user's full score list is ever materialized. Equal scores go by item id.
    ``users`` (``user_id``) limits it to those users; ids the model cannot
    hold are skipped.
    """
    if isinstance(model, ServedModel):
        wanted = None if users is None else model.users.encode(users.select("user_id"))
        return model.items.restore(model.users.restore(recommend_top(model.model, n, wanted)))
    chosen = model.userFactors
    if users is not None:
        chosen = chosen.join(users.where(fits_int32(F.col("user_id"))).select(F.col("user_id").cast("int").alias("id")), "id", "left_semi")
    return best_items(chosen, model.itemFactors, n)


def predict_ratings(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Score ``user_id, item_id`` pairs with a loaded model: adds ``prediction`` (double).

    Pairs whose user or item the model does not hold are dropped, including
    ids outside its 32-bit range; ids stay 64-bit in the result.
    """
    fits = fits_int32(F.col("user_id")) & fits_int32(F.col("item_id"))
    holdable = pairs.where(fits).withColumn("__user", F.col("user_id").cast("int")).withColumn(
        "__item", F.col("item_id").cast("int"))
    scored = (model.copy({model.userCol: "__user", model.itemCol: "__item", model.predictionCol: "prediction",
                          model.coldStartStrategy: "drop"})
              .transform(holdable))
    return scored.drop("__user", "__item").withColumn("prediction", F.col("prediction").cast("double"))
