"""User activity and the light / heavy cohort split.

A user is *heavy* when they have strictly more ratings rows than the
threshold (repeats and rows with a null rating or time counted) and *light*
otherwise.  Heavy users are served by the factor model, light users by
content similarity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hybridrec.functions.ratings import cohort
from hybridrec.operators.skew import hot_keys, lookup_join
from hybridrec.session import materialize

DEFAULT_THRESHOLD = 200


def user_activity(ratings: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """One row per user: ``user_id, ratings, cohort``.

    A hash aggregate with map-side partial counts, so a user owning a large
    share of the rows costs no more than any other.
    """
    counts = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("ratings"))
    return counts.withColumn("cohort", cohort(F.col("ratings"), threshold))


def label_cohorts(ratings: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                  activity: DataFrame | None = None) -> DataFrame:
    """Every ratings row, unchanged, plus its user's ``cohort``.

    ``activity``, if given, covers all of these users. Only the heavy users are
    looked up: they are at most the rows divided by the threshold, and few
    enough to broadcast unless there are hundreds of millions of rows.
    """
    if activity is None:
        activity = user_activity(ratings, threshold)
    heavy = materialize(activity.where(F.col("cohort") == "heavy").select("user_id", "ratings", "cohort"), "heavy-users")
    labelled = lookup_join(ratings.where(F.col("user_id").isNotNull()), heavy.drop("ratings"), "user_id", "left",
                           hot=hot_keys(heavy, "user_id", count_col="ratings"))
    return labelled.withColumn("cohort", F.coalesce("cohort", F.lit("light")))


def cohort_rows(ratings: DataFrame, which: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """The ratings rows of one cohort ('light' or 'heavy'), columns unchanged."""
    return label_cohorts(ratings, threshold).where(F.col("cohort") == which).drop("cohort")


def split_by_activity(ratings: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """``(light, heavy)`` ratings rows."""
    labelled = label_cohorts(ratings, threshold)
    light = labelled.where(F.col("cohort") == "light").drop("cohort")
    heavy = labelled.where(F.col("cohort") == "heavy").drop("cohort")
    return light, heavy


def activity_quantiles(ratings: DataFrame, probabilities=(0.5, 0.75, 0.9, 0.95, 0.99),
                       accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of rows per user: ``p, value, users``.

    ``percentile_approx`` keeps a bounded sketch per partition and merges
    them, so the cost does not grow with the number of users; relative rank
    error is about ``1 / accuracy``.  ``users`` is the exact user count.
    """
    counts = user_activity(ratings).select("ratings")
    probs = list(probabilities)
    summary = counts.agg(
        F.percentile_approx("ratings", probs, accuracy).alias("values"),
        F.count(F.lit(1)).alias("users"),
    )
    return (summary
            .select(F.posexplode("values").alias("i", "value"), "users")
            .select(F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"),
                    F.col("value").cast("bigint").alias("value"),
                    F.col("users").cast("bigint").alias("users")))
