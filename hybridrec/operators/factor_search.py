"""Each user's best items by a factor model: exact, but without scoring every pair.

A score is at most the product of the two vectors' lengths. So every user first
meets the longest items; the ``n``-th best score among these is what any other
item has to reach, and only items long enough for that are scored. Where lengths
tell little, more pairs are scored, always in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hybridrec.session import materialize

#: Users or items in a block, about. A task scores one block of users with one of items.
BLOCK = 8192
# Users scored at a time within a block: some 32 MB of scores.
SLICE = 512
# Lengths and scores are rounded, so items that are too short by less than this share are scored as well.
MARGIN = 1e-6


def _length() -> Column:
    return F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))


def _in_blocks(vectors: DataFrame, rows: int, order: Column, size: int) -> DataFrame:
    """The ``rows`` vectors, stored, plus the number of their ``block`` in the given order, from 0."""
    if rows <= size:
        return materialize(vectors.withColumn("block", F.lit(0)))
    dealt = vectors.repartitionByRange(math.ceil(rows / size), order, F.col("id"))
    return materialize(dealt.withColumn("block", F.spark_partition_id()))


def _best_of_block(n: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def best(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        """Each user's ``n`` best of these items that score ``least`` or more, and those that tie with the last."""
        found = [pd.DataFrame({"user_id": [], "item_id": [], "score": []})]
        if len(users) and len(items):
            ids, vectors = items["id"].to_numpy(), np.stack(items["features"]).astype(np.float64).T
            for start in range(0, len(users), SLICE):
                some = users.iloc[start:start + SLICE]
                scores = (np.stack(some["features"]).astype(np.float64) @ vectors).astype(np.float32)
                least = some["least"].to_numpy(np.float32, copy=True)
                crowded = (scores >= least[:, None]).sum(axis=1) > n
                least[crowded] = np.partition(scores[crowded], -n, axis=1)[:, -n] if crowded.any() else 0
                user, item = np.nonzero(scores >= least[:, None])
                found.append(pd.DataFrame({"user_id": some["id"].to_numpy()[user], "item_id": ids[item], "score": scores[user, item]}))
        return pd.concat(found[1:] or found)
    return best


def _scored(users: DataFrame, items: DataFrame, n: int) -> DataFrame:
    """``user_id, item_id, score`` where blocks meet: those with the same ``user_block`` and ``item_block``."""
    keys = ["user_block", "item_block"]
    # both sides can come from one table of meeting blocks, so each gets key columns of its own
    users, items = (side.select(*(F.col(k).alias(k) for k in keys), "id", "features", *more).groupBy(*keys) for side, more in ((users, ["least"]), (items, [])))
    return users.cogroup(items).applyInPandas(_best_of_block(n), "user_id long, item_id long, score float")


def _ranked(scored: DataFrame, n: int) -> DataFrame:
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select("user_id", "rank", "item_id", "score")


def best_items(users: DataFrame, items: DataFrame, n: int, block: int = BLOCK) -> DataFrame:
    """The ``n`` items with the highest dot product for each user: ``user_id, rank, item_id, score``.

    ``users`` and ``items`` have ``id, features``. Equal scores go by item id.
    """
    users = materialize(users.select(F.col("id").cast("long").alias("id"), "features", _length().alias("length")))
    items = items.select(F.col("id").cast("long").alias("id"), "features", _length().alias("length"))
    user_rows, item_rows = users.count(), items.count()
    items = _in_blocks(items, item_rows, F.desc("length"), block)

    groups = max(1, math.ceil(user_rows / block))
    everyone = users.select("*", F.pmod(F.xxhash64("id"), F.lit(groups)).alias("user_block"), F.lit(0).alias("item_block"),
                            F.lit(float("-inf")).alias("least"))
    longest = items.where("block = 0").select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("user_block"),
                                              F.col("block").alias("item_block"))
    first = _ranked(_scored(everyone, longest, n), n)
    if item_rows <= block:
        return first
    first = materialize(first)

    # what the other items have to reach, and how long they are at least if they do
    bounds = first.groupBy(F.col("user_id").alias("id")).agg(F.when(F.count("*") == n, F.min("score")).alias("least"))
    needs = F.coalesce(F.try_divide(F.greatest("least", F.lit(0.0)), "length") * (1 - MARGIN), F.lit(0.0))
    seekers = users.join(bounds, "id", "left").select("id", "features", F.coalesce("least", F.lit(float("-inf"))).alias("least"), needs.alias("needs"))
    seekers = _in_blocks(seekers, user_rows, F.col("needs"), block).withColumnRenamed("block", "user_block")
    others = items.where("block > 0").withColumnRenamed("block", "item_block")
    # one row for each block of users and each block of items with one that is long enough
    least_needs = seekers.groupBy("user_block").agg(F.min("needs").alias("shortest"))
    lengths = others.groupBy("item_block").agg(F.max("length").alias("longest"))
    meetings = F.broadcast(least_needs.join(F.broadcast(lengths), F.col("longest") >= F.col("shortest")))
    rest = _scored(seekers.join(meetings, "user_block").where("needs <= longest"), others.join(meetings, "item_block").where("length >= shortest"), n)
    return _ranked(first.select("user_id", "item_id", "score").unionByName(rest), n)
