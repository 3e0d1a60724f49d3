"""Hybrid serving: the factor model for heavy users, content similarity for light users.

Routing is by cohort.  Either branch may be empty; unknown users, heavy
users missing from the model and light users without a catalog seed get no
rows.  Collaborative lists are cut to the top ``n`` items of the whole model
first and only then lose items absent from the catalog, without renumbering.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hybridrec import schemas
from hybridrec.operators.activity import DEFAULT_THRESHOLD, label_cohorts, user_activity
from hybridrec.operators.collaborative import recommend_top
from hybridrec.operators.content import best_rated, in_catalog, recommend_for_seeds
from hybridrec.operators.requests import parse_requests
from hybridrec.operators.skew import deal_by
from hybridrec.session import materialize
from hybridrec.sources.stored_lists import user_bucket

REC_COLUMNS = [f.name for f in schemas.RECOMMENDATIONS.fields]


def als_lists(model: ALSModel, users: DataFrame, movies: DataFrame, n: int) -> DataFrame:
    """Collaborative rows for ``users`` (``user_id``): top ``n`` by score, then catalog items only."""
    top = recommend_top(model, n, users)
    return (top.join(movies.select("item_id", "title", "genres"), "item_id")
            .select("user_id", F.lit("ALS").alias("algo"), "rank", "item_id",
                    F.col("score").cast("double").alias("rating"), "title", "genres"))


def light_seeds(ratings: DataFrame, activity: DataFrame, movies: DataFrame, n: int) -> DataFrame:
    """``user_id, rank, item_id``: the ``n`` best-rated catalog items of every light user, stored.

    ``activity`` has the ``ratings`` and ``cohort`` of all these users; ``ratings`` may hold only some of their rows.
    """
    light = label_cohorts(ratings, activity=activity).where(F.col("cohort") == "light").drop("cohort")
    rows = activity.where(F.col("cohort") == "light").agg(F.coalesce(F.sum("ratings"), F.lit(0))).first()[0]
    dealt = deal_by(in_catalog(light, movies).select("user_id", "item_id", "rating"), "user_id", rows)
    return materialize(best_rated(dealt, n).select("user_id", "rank", "item_id"))


def serving_state(ratings: DataFrame, movies: DataFrame, n: int,
                  threshold: int = DEFAULT_THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """``(activity, seeds)``: every user's row count and cohort, and the light users'
    ``n`` best-rated catalog items (``user_id, rank, item_id``).

    Both are keyed by user and much smaller than the ratings, so a serving
    job builds them once (written to the work folder) and answers many
    requests from them.
    """
    activity = materialize(user_activity(ratings, threshold))
    return activity, light_seeds(ratings, activity, movies, n)


def lists_from_state(activity: DataFrame, seeds: DataFrame, movies: DataFrame, model: ALSModel, n: int,
                     users: DataFrame | None = None, neighbors: DataFrame | None = None) -> DataFrame:
    """Lists (``REC_COLUMNS``) for ``users`` (every user in ``activity`` when None)."""
    if users is not None:
        wanted = users.select("user_id").distinct()
        activity = activity.join(wanted, "user_id", "left_semi")
        seeds = seeds.join(wanted, "user_id", "left_semi")
    heavy = activity.where(F.col("cohort") == "heavy").select("user_id")
    content_rows = (recommend_for_seeds(seeds, movies, neighbors)
                    .select("user_id", F.lit("CB").alias("algo"), "rank", "item_id", "rating", "title", "genres"))
    return als_lists(model, heavy, movies, n).unionByName(content_rows)


def recommend_users(ratings: DataFrame, movies: DataFrame, model: ALSModel, n: int,
                    threshold: int = DEFAULT_THRESHOLD, users: DataFrame | None = None,
                    neighbors: DataFrame | None = None) -> DataFrame:
    """Lists for ``users`` (all users in ``ratings`` when None): ``REC_COLUMNS``.

    With ``users`` given, only those users' ratings rows enter the plan (a
    semi-join the planner can broadcast or turn into a runtime filter), so
    the cost follows the request, not the table.
    """
    rows = ratings if users is None else ratings.join(users.select("user_id").distinct(), "user_id", "left_semi")
    activity, seeds = serving_state(rows, movies, n, threshold)
    return lists_from_state(activity, seeds, movies, model, n, neighbors=neighbors)


def answer_requests(resolved: DataFrame, activity: DataFrame, seeds: DataFrame, movies: DataFrame,
                    model: ALSModel, n: int, neighbors: DataFrame | None = None) -> DataFrame:
    """Answers for resolved ``request_id, user_id`` rows from a serving state."""
    lists = lists_from_state(activity, seeds, movies, model, n, users=resolved, neighbors=neighbors)
    return (resolved.select("request_id", "user_id").distinct().join(lists, "user_id")
            .select("request_id", *REC_COLUMNS))


def recommend_on_request(requests: DataFrame, ratings: DataFrame, movies: DataFrame, model: ALSModel,
                         n: int = 5, threshold: int = DEFAULT_THRESHOLD, neighbors: DataFrame | None = None) -> DataFrame:
    """Answer each request: ``request_id, user_id, algo, rank, item_id, rating, title, genres``.

    Each request is answered on its own: a user listed in two requests gets
    rows under both.
    """
    parsed = parse_requests(requests).where(F.col("user_id").isNotNull())
    rows = ratings.join(parsed.select("user_id").distinct(), "user_id", "left_semi")
    activity, seeds = serving_state(rows, movies, n, threshold)
    # A requested id is known when it has ratings rows, i.e. a row in the activity table.
    resolved = parsed.join(activity.select("user_id"), "user_id", "left_semi").select("request_id", "user_id")
    return answer_requests(resolved, activity, seeds, movies, model, n, neighbors)


def precompute_recommendations(ratings: DataFrame, movies: DataFrame, model: ALSModel, n: int = 10,
                               threshold: int = DEFAULT_THRESHOLD, neighbors: DataFrame | None = None) -> DataFrame:
    """Lists of depth ``n`` for every user in ``ratings``, for storage and later lookup."""
    return recommend_users(ratings, movies, model, n, threshold, neighbors=neighbors)


def lookup_recommendations(stored: DataFrame, requests: DataFrame, n: int = 5) -> DataFrame:
    """Answer requests from stored lists alone: per request, user and algo, the ``n`` lowest ranks.

    ``stored`` is the stored-lists table (with ``user_bucket``).  The lowest and
    highest requested id of each storage bucket, a bounded set, become filters:
    folders holding no requested user are never read, nor are row groups
    without an id in these ranges.
    """
    wanted = (parse_requests(requests).where(F.col("user_id").isNotNull())
              .select("request_id", "user_id").distinct()
              .withColumn("user_bucket", user_bucket(F.col("user_id"))))
    ranges = wanted.groupBy("user_bucket").agg(F.min("user_id").alias("low"), F.max("user_id").alias("high")).collect()
    near = F.lit(False)
    for r in ranges:
        near = near | ((F.col("user_bucket") == r.user_bucket) & F.col("user_id").between(r.low, r.high))
    order = Window.partitionBy("request_id", "user_id", "algo").orderBy("rank")
    hits = stored.where(F.col("user_bucket").isin([r.user_bucket for r in ranges]) & near).join(wanted, ["user_bucket", "user_id"])
    return (hits.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= n)
            .select("request_id", *REC_COLUMNS))


def changed_users(before: DataFrame, after: DataFrame) -> DataFrame:
    """Users whose multiset of ``(item_id, rating, ts)`` rows differs between two ratings tables.

    Rows of one table count up and those of the other down, so what is in both
    leaves zero. That takes one hash aggregate, without sorting or joining the tables.
    """
    keys = ["user_id", "item_id", "rating", "ts"]
    both = before.select(*keys, F.lit(-1).alias("n")).unionByName(after.select(*keys, F.lit(1).alias("n")))
    return both.groupBy(*keys).agg(F.sum("n").alias("n")).where(F.col("n") != 0).select("user_id").distinct()


def refresh_recommendations(merged: DataFrame, changed: DataFrame, movies: DataFrame, model: ALSModel,
                            n: int = 10, threshold: int = DEFAULT_THRESHOLD, neighbors: DataFrame | None = None) -> DataFrame:
    """New stored rows for the changed users, as a full recompute on ``merged`` would give them."""
    return recommend_users(merged, movies, model, n, threshold, changed, neighbors)


def replace_user_lists(stored: DataFrame, fresh: DataFrame, changed: DataFrame) -> DataFrame:
    """Stored lists with the changed users' rows replaced by ``fresh`` (users left without
    ratings simply lose their rows)."""
    kept = stored.join(changed.select("user_id"), "user_id", "left_anti").select(*REC_COLUMNS)
    return kept.unionByName(fresh.select(*REC_COLUMNS)).withColumn("user_bucket", user_bucket(F.col("user_id")))
