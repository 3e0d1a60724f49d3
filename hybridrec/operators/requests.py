"""Recommendation requests: parse the typed-in user ids and keep known users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hybridrec.functions.ids import parse_id


def parse_requests(requests: DataFrame) -> DataFrame:
    """Request rows plus ``user_id``: the parsed id, or null when unparseable."""
    return requests.withColumn("user_id", parse_id(F.col("user_ref")))


def rated_users(ratings: DataFrame) -> DataFrame:
    """Distinct users with at least one ratings row (partial aggregation per task)."""
    return ratings.select("user_id").distinct()


def resolve_request_users(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """``request_id, user_id, first_position``: each request's distinct parsed users that have ratings.

    Unknown and unparseable ids vanish; a repeated id keeps its first position.
    """
    parsed = parse_requests(requests).where(F.col("user_id").isNotNull())
    known = parsed.join(rated_users(ratings), "user_id", "left_semi")
    return (known.groupBy("request_id", "user_id")
            .agg(F.min("position").cast("int").alias("first_position")))
