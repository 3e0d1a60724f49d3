"""Parsing of uploaded rating files (one row per data line, every field still text).

Each field is trimmed of ASCII white space first.  Ids are ASCII digits,
optionally '.0...' ('17.0'), leading zeros allowed; ratings are decimals with
a point or none on the half-step scale; ``ts`` is empty (null), epoch
seconds, or 'YYYY-MM-DD HH:MM:SS' in UTC.  A line failing any field is
quarantined with the first failing field, in the order user_id, item_id,
rating, ts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hybridrec.functions.ids import parse_epoch_seconds, parse_id, parse_rating

LINE_KEY = ["file_name", "line_no"]
ACCEPTED_COLUMNS = ["file_name", "line_no", "user_id", "item_id", "rating", "ts"]


def parse_upload_lines(lines: DataFrame) -> DataFrame:
    """Lines with typed fields and ``reason`` (null for an accepted line)."""
    ts_value, ts_valid = parse_epoch_seconds(F.col("ts"))
    typed = lines.select(
        *LINE_KEY,
        F.col("user_id").alias("user_text"), F.col("item_id").alias("item_text"),
        F.col("rating").alias("rating_text"), F.col("ts").alias("ts_text"),
        parse_id(F.col("user_id")).alias("user_id"),
        parse_id(F.col("item_id")).alias("item_id"),
        parse_rating(F.col("rating")).alias("rating"),
        ts_value.alias("ts"), ts_valid.alias("ts_ok"))
    reason = (F.when(F.col("user_id").isNull(), F.lit("user_id"))
              .when(F.col("item_id").isNull(), F.lit("item_id"))
              .when(F.col("rating").isNull(), F.lit("rating"))
              .when(~F.col("ts_ok"), F.lit("ts")))
    return typed.withColumn("reason", reason).drop("ts_ok")


def split_uploads(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, quarantine)`` for distinct lines (a file loaded twice counts once).

    Accepted: ``file_name, line_no, user_id, item_id, rating, ts``.  Quarantine
    keeps the original text fields and the reason.
    """
    parsed = parse_upload_lines(lines.dropDuplicates(LINE_KEY))
    accepted = parsed.where(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)
    quarantine = parsed.where(F.col("reason").isNotNull()).select(
        *LINE_KEY, F.col("user_text").alias("user_id"), F.col("item_text").alias("item_id"),
        F.col("rating_text").alias("rating"), F.col("ts_text").alias("ts"), "reason")
    return accepted, quarantine
