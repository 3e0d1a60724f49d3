"""Content-based recommendation for light users.

A user's *seeds* are their best-rated catalog items: rows ordered by rating
descending (nulls last), then item id.  Each seed contributes its single most
similar other catalog item.  Already-rated items and repeats are kept, as
the recommendation is a per-seed lookup, not a re-ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hybridrec.operators.activity import DEFAULT_THRESHOLD, cohort_rows
from hybridrec.operators.similarity import similar_items
from hybridrec.operators.skew import can_broadcast, deal_by, lookup_join
from hybridrec.session import materialize


def in_catalog(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings rows whose item is in the catalog (a semi-join; columns unchanged)."""
    return lookup_join(ratings, movies.select("item_id"), "item_id", "left_semi")


def best_rated(ratings: DataFrame, n: int) -> DataFrame:
    """Each user's first ``n`` rows by rating (desc, nulls last) then item id: adds ``rank``.

    Spark plans the ``row_number`` filter as a partial group limit before
    the shuffle, so each task forwards at most ``n`` rows per user.
    """
    order = Window.partitionBy("user_id").orderBy(F.col("rating").desc_nulls_last(), F.col("item_id").asc())
    return ratings.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def top_rated_per_user(ratings: DataFrame, movies: DataFrame, n: int = 5) -> DataFrame:
    """``user_id, rank, item_id, rating``: each user's ``n`` best-rated catalog items."""
    return best_rated(in_catalog(ratings, movies), n).select("user_id", "rank", "item_id", "rating")


def recommend_for_seeds(seeds: DataFrame, movies: DataFrame, neighbors: DataFrame | None = None) -> DataFrame:
    """Turn ranked seeds (``user_id, rank, item_id``) into content rows.

    Each seed is replaced by its rank-1 neighbour (seed excluded, zero-score
    padding, ties to the lower id), with the neighbour's title and genres.
    Returns ``user_id, rank, item_id, rating (null), title, genres``.
    """
    if neighbors is None:
        neighbors = similar_items(movies, k=1, seeds=seeds.select("item_id"))
    nearest = neighbors.where(F.col("rank") == 1).select("item_id", "neighbor_id")
    # Catalog columns go to the catalog-sized neighbour table, so that users' seeds are joined once.
    described = nearest.join(movies.select(F.col("item_id").alias("neighbor_id"), "title", "genres"), "neighbor_id")
    return (seeds.select("user_id", "rank", "item_id").join(described, "item_id")
            .select("user_id", F.col("rank").cast("int").alias("rank"), F.col("neighbor_id").alias("item_id"),
                    F.lit(None).cast("double").alias("rating"), "title", "genres"))


def recommend_content(light_ratings: DataFrame, movies: DataFrame, n: int = 5,
                      neighbors: DataFrame | None = None, self_match: str = "exclude") -> DataFrame:
    """Content-based list of the given (light) users' ratings rows: one row per seed.

    ``light_ratings`` holds only the users to serve; at most ``n`` seeds each.
    ``self_match`` is that of :func:`similar_items`, where ``neighbors`` aren't given.
    """
    seeds = materialize(best_rated(in_catalog(light_ratings, movies), n).select("user_id", "rank", "item_id"))
    if neighbors is None:
        neighbors = similar_items(movies, k=1, self_match=self_match, seeds=seeds.select("item_id"))
    return recommend_for_seeds(seeds, movies, neighbors)


def recommend_content_for_light_users(ratings: DataFrame, movies: DataFrame, n: int = 5, threshold: int = DEFAULT_THRESHOLD,
                                      neighbors: DataFrame | None = None) -> DataFrame:
    """Content-based lists for every light user in ``ratings``."""
    return recommend_content(cohort_rows(ratings, "light", threshold), movies, n, neighbors)


def user_genre_profile(light_ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``user_id, profile, items_used``: genres of the user's catalog items, best rated first, joined by '|'.

    Only rows whose item has non-null genres are used; repeats are kept and
    empty genres stay as empty pieces.  A light user has a bounded number of
    rows, so collecting them per user is bounded too.
    """
    genres = movies.where(F.col("genres").isNotNull()).select("item_id", "genres")
    light, count = light_ratings.select("user_id", "item_id", "rating"), light_ratings.count()
    if can_broadcast(genres):
        # Each task can look up its rows' genres, which are longer than the rest of a row and needn't be shuffled then.
        described = lookup_join(deal_by(light, "user_id", count), genres, "item_id")
    else:
        described = deal_by(lookup_join(light, genres, "item_id"), "user_id", count)
    rows = described.select("user_id", F.struct(F.col("rating").isNull().alias("no_rating"), (-F.col("rating")).alias("neg"),
                                                "item_id", "genres").alias("entry"))
    grouped = rows.groupBy("user_id").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    return grouped.select(
        "user_id",
        F.array_join(F.transform("entries", lambda e: e["genres"]), "|").alias("profile"),
        F.size("entries").cast("bigint").alias("items_used"))


def enrich_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings rows with the catalog's ``title`` and ``genres`` (null for unknown items)."""
    return ratings.join(movies.select("item_id", "title", "genres"), "item_id", "left").select(
        "user_id", "item_id", "rating", "ts", "title", "genres")
