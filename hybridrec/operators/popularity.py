"""Popular items, for users about whom nothing else is known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hybridrec.functions.ratings import is_half_step


def popular_items(ratings: DataFrame, movies: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` catalog items with the most raters: ``item_id, raters, title, genres``.

    A rater is a distinct user with a rating on the half-step scale, so that an
    account that rates an item again and again counts once. Ties go to the
    lower id, and items that nobody rated have 0.
    """
    raters = (ratings.where(is_half_step(F.col("rating"))).select("item_id", "user_id").distinct()
              .groupBy("item_id").agg(F.count("*").alias("raters")))
    return (movies.join(raters, "item_id", "left").fillna(0, ["raters"])
            .orderBy(F.desc("raters"), "item_id").limit(n).select("item_id", "raters", "title", "genres"))


def popular_lists(users: DataFrame, popular: DataFrame) -> DataFrame:
    """Give every row of ``users`` the few items in ``popular``, ranked: adds ``rank, item_id, raters, title, genres``."""
    order = F.struct((-F.col("raters")).alias("place"), "item_id", "raters", "title", "genres")
    items = popular.agg(F.sort_array(F.collect_list(order))).scalar()
    return (users.select("*", F.posexplode(items).alias("at", "item"))
            .select(*users.columns, (F.col("at") + 1).cast("int").alias("rank"), "item.item_id", "item.raters", "item.title", "item.genres"))
