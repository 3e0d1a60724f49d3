"""Data-quality steps: valid ratings, latest rating per pair, catalog checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hybridrec.functions.ratings import is_half_step
from hybridrec.operators.activity import DEFAULT_THRESHOLD, label_cohorts

# The genre labels a catalog row may use, and the marker for none.
KNOWN_GENRES = [
    "Action", "Adventure", "Animation", "Children", "Comedy", "Crime", "Documentary", "Drama", "Fantasy",
    "Film-Noir", "Horror", "Musical", "Mystery", "Romance", "Sci-Fi", "Thriller", "War", "Western",
    "(no genres listed)",
]


def catalog_ids(movies: DataFrame) -> DataFrame:
    """The catalog's item ids, one column ``item_id``."""
    return movies.select("item_id")


def rating_problems(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings rows plus ``reason``: 'rating' (not on the half-step scale), then
    'unknown_item' (item not in the catalog), or null for a valid row."""
    known = catalog_ids(movies).withColumn("__known", F.lit(True))
    checked = ratings.join(known, "item_id", "left")
    reason = (F.when(~is_half_step(F.col("rating")), F.lit("rating"))
              .when(F.col("__known").isNull(), F.lit("unknown_item")))
    return checked.select(*ratings.columns, reason.alias("reason"))


def clean_ratings(ratings: DataFrame, movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)``: each distinct valid row once, and invalid rows with a reason.

    Exact repeats collapse in a hash aggregate with map-side combining, so a
    heavily repeated row is reduced before the shuffle.
    """
    checked = rating_problems(ratings, movies)
    valid = checked.where(F.col("reason").isNull()).select(*ratings.columns).distinct()
    quarantine = checked.where(F.col("reason").isNotNull())
    return valid, quarantine


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user, item): the row with the largest ``ts`` (null oldest),
    ties to the larger rating (null smallest).  Values are not validated."""
    latest = ratings.groupBy("user_id", "item_id").agg(F.max(F.struct("ts", "rating")).alias("m"))
    return latest.select("user_id", "item_id", F.col("m.rating").alias("rating"), F.col("m.ts").alias("ts"))


def validate_catalog(movies: DataFrame) -> DataFrame:
    """One row per catalog row and problem found: ``item_id, problem``.

    Problems: null_title, title_whitespace, null_genres, empty_genres,
    unknown_genre (a '|' piece that is not exactly a known label; an empty
    piece counts) and repeated_genre.  The catalog itself is not changed.
    """
    pieces = F.split(F.col("genres"), "\\|", -1)
    known = F.array(*[F.lit(g) for g in KNOWN_GENRES])
    checks = [
        ("null_title", F.col("title").isNull()),
        ("title_whitespace", F.col("title").rlike("(?U)^\\s|\\s$")),
        ("null_genres", F.col("genres").isNull()),
        ("empty_genres", F.col("genres") == ""),
        ("unknown_genre", F.exists(pieces, lambda p: ~F.array_contains(known, p))),
        ("repeated_genre", F.size(pieces) > F.size(F.array_distinct(pieces))),
    ]
    found = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return (movies
            .select("item_id", F.explode(F.array_compact(found)).alias("problem")))


def repeated_titles(movies: DataFrame) -> DataFrame:
    """Titles held by two or more catalog rows, compared exactly: ``title, items, item_ids``."""
    return (movies.where(F.col("title").isNotNull())
            .groupBy("title")
            .agg(F.count(F.lit(1)).alias("items"), F.sort_array(F.collect_list("item_id")).alias("item_ids"))
            .where(F.col("items") >= 2))


def item_rating_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per rated item: ``item_id, ratings, raters, mean_rating, in_catalog``.

    ``ratings`` counts rows (repeats and null ratings included), ``raters``
    distinct users, and ``mean_rating`` averages only ratings on the
    half-step scale (null when there is none).  Both aggregates combine
    partially before the shuffle, so a heavily rated item costs no more
    than any other.  Useful as a popularity fallback and to spot items
    that are rated but missing from the catalog.
    """
    on_scale = is_half_step(F.col("rating"))
    per_user = (ratings.groupBy("item_id", "user_id")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.when(on_scale, F.col("rating"))).alias("s"),
                     F.count(F.when(on_scale, 1)).alias("c")))
    summary = per_user.groupBy("item_id").agg(
        F.sum("n").alias("ratings"), F.count(F.lit(1)).alias("raters"),
        (F.sum("s") / F.when(F.sum("c") > 0, F.sum("c"))).alias("mean_rating"))
    known = catalog_ids(movies).withColumn("in_catalog", F.lit(True))
    return (summary.join(known, "item_id", "left")
            .select("item_id", F.col("ratings").cast("bigint").alias("ratings"),
                    F.col("raters").cast("bigint").alias("raters"), "mean_rating",
                    F.coalesce("in_catalog", F.lit(False)).alias("in_catalog")))


def item_popularity_by_cohort(ratings: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Rows and mean on-scale rating per item and cohort: ``item_id, cohort, ratings, mean_rating``.

    Light users see other items as popular than heavy ones do, which matters
    for what a new user is shown first.
    """
    return label_cohorts(ratings, threshold).groupBy("item_id", "cohort").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg(F.when(is_half_step(F.col("rating")), F.col("rating"))).alias("mean_rating"))
