"""How good the recommendations are: hits on held-out ratings, agreement of the two branches, error on new ratings.

A collaborative list is given by its cutoff, the score of its last item. Whether
an item is in a user's list then takes one dot product, and every item that
ties with the last one counts as listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hybridrec.functions.ratings import is_half_step
from hybridrec.operators.activity import DEFAULT_THRESHOLD, user_activity
from hybridrec.operators.collaborative import ServedModel, dot, recommend_top
from hybridrec.operators.content import best_rated, in_catalog, recommend_for_seeds
from hybridrec.operators.hybrid import light_seeds
from hybridrec.operators.similarity import nearest_by_rule
from hybridrec.operators.skew import salted_join
from hybridrec.operators.splits import holdout_split
from hybridrec.session import materialize

# Scores closer than this share of the cutoff are equal: the model scores in single precision.
TIE = 1e-6


def with_scores(rows: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """``rows`` (``user_id, item_id, ...``) plus the model's ``prediction``, null where it lacks the user or the item."""
    users = user_factors.select(F.col("id").alias("user_id"), F.col("features").alias("__user"))
    items = item_factors.select(F.col("id").alias("item_id"), F.col("features").alias("__item"))
    return (salted_join(rows, users, "user_id", "left").join(items, "item_id", "left")
            .select(*rows.columns, dot(F.col("__user"), F.col("__item")).alias("prediction")))


def _is_listed(cutoff: str = "cutoff"):
    return F.coalesce(F.col("prediction") >= F.col(cutoff) - TIE * F.abs(F.col(cutoff)), F.lit(False))


def evaluate_ranking(ratings: DataFrame, movies: DataFrame, model: ServedModel, user_factors: DataFrame,
                     item_factors: DataFrame, n: int = 10, threshold: int = DEFAULT_THRESHOLD, neighbors: DataFrame | None = None) -> DataFrame:
    """How many held-out items are among the users' ``n`` recommendations, per branch.

    Returns ``algo, users, relevant, hits, hit_users, recall``. Heavy users are
    judged by their model list, light users by the content list that their
    training rows alone give. Users without a list or without a held-out
    catalog item take no part.
    """
    labelled = holdout_split(ratings)
    activity = materialize(user_activity(ratings, threshold))
    held_out = labelled.where((F.col("split") == "test") & F.col("rating").isNotNull())
    relevant = materialize(in_catalog(held_out, movies).select("user_id", "item_id").distinct()
                           .join(activity.select("user_id", "cohort"), "user_id"))
    heavy, light = (relevant.where(F.col("cohort") == cohort).select("user_id", "item_id") for cohort in ("heavy", "light"))

    cutoffs = recommend_top(model, n, heavy.select("user_id").distinct()).groupBy("user_id").agg(F.min("score").alias("cutoff"))
    by_model = (with_scores(heavy.join(cutoffs, "user_id"), user_factors, item_factors)
                .select(F.lit("ALS").alias("algo"), "user_id", _is_listed().alias("hit")))

    seeds = light_seeds(labelled.where(F.col("split") == "train").drop("split"), activity, movies, n)
    listed = recommend_for_seeds(seeds, movies, neighbors).select("user_id", "item_id").distinct()
    by_content = (light.join(listed.select("user_id").distinct(), "user_id", "left_semi")
                  .join(listed.withColumn("hit", F.lit(True)), ["user_id", "item_id"], "left")
                  .select(F.lit("CB").alias("algo"), "user_id", F.coalesce("hit", F.lit(False)).alias("hit")))
    per_user = by_model.unionByName(by_content).groupBy("algo", "user_id").agg(
        F.count("*").alias("relevant"), F.count_if("hit").alias("hits"))
    return (per_user.groupBy("algo").agg(F.count("*").alias("users"), F.sum("relevant").alias("relevant"), F.sum("hits").alias("hits"),
                                         F.count_if(F.col("hits") > 0).alias("hit_users"))
            .withColumn("recall", F.col("hits") / F.col("relevant")))


def recommendation_overlap(ratings: DataFrame, movies: DataFrame, model: ServedModel, user_factors: DataFrame,
                           item_factors: DataFrame, lengths: tuple[int, ...] = (5, 10), neighbors: DataFrame | None = None) -> DataFrame:
    """Share of users whose model list and content list have an item in common: ``n, users, overlapping, share``.

    One row per list length. Compared are all users that the model knows and
    that have rated a catalog item, whatever their cohort.
    """
    known = user_factors.select(F.col("id").alias("user_id"))
    seeds = materialize(best_rated(in_catalog(salted_join(ratings, known, "user_id", "left_semi"), movies), max(lengths))
                        .select("user_id", "rank", "item_id"))
    users = seeds.select("user_id").distinct()
    every = F.explode(F.array(*map(F.lit, lengths))).alias("n")
    cutoffs = (recommend_top(model, max(lengths), users).select("user_id", "rank", "score", every).where(F.col("rank") <= F.col("n"))
               .groupBy("user_id", "n").agg(F.min("score").alias("cutoff")))
    content = with_scores(recommend_for_seeds(seeds, movies, neighbors).select("user_id", "item_id", "rank"), user_factors, item_factors)
    shared = (content.join(cutoffs, "user_id").where((F.col("rank") <= F.col("n")) & _is_listed())
              .select("n", "user_id").distinct().groupBy("n").agg(F.count("*").alias("overlapping")))
    return (users.agg(F.count("*").alias("users")).select(every, "users").join(shared, "n", "left").fillna(0, ["overlapping"])
            .select("n", "users", "overlapping", F.try_divide("overlapping", "users").alias("share")))


def compare_neighbour_rules(ratings: DataFrame, movies: DataFrame, n: int = 5, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """What light users' content lists would be if whatever ranks first were taken for the seed.

    Returns ``user_id, recommendations, changed, seeds_returned``: the length
    of the user's list, the ranks at which the other rule gives another item,
    and those at which it gives the seed back.
    """
    seeds = light_seeds(ratings, materialize(user_activity(ratings, threshold)), movies, n)
    lists = seeds.join(nearest_by_rule(movies, seeds), "item_id")
    return lists.groupBy("user_id").agg(F.count("*").alias("recommendations"),
                                        F.count_if(F.col("other_id") != F.col("first_dropped_id")).alias("changed"),
                                        F.count_if(F.col("first_dropped_id") == F.col("item_id")).alias("seeds_returned"))


def model_drift(feed: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """The model's error on newly arriving ratings per UTC day of the event: ``day, events, scored, rmse``.

    Copies of an event count once, and so do only ratings on the half-step
    scale. ``scored`` events are those whose user and item the model knows.
    """
    rated = (feed.where((F.col("action") == "rate") & is_half_step(F.col("rating"))).dropDuplicates(["event_id"])
             .select("event_id", "user_id", "item_id", "rating",
                     F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86_400).cast("int")).alias("day")))
    error = F.col("rating") - F.col("prediction")
    return with_scores(rated, user_factors, item_factors).groupBy("day").agg(
        F.count("*").alias("events"), F.count("prediction").alias("scored"), F.sqrt(F.avg(error * error)).alias("rmse"))
