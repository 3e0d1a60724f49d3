"""Joins that stay balanced when one key holds a large share of the rows.

A shared guest account or a blockbuster item can own a third of all ratings.
A plain shuffle join sends all of that key's rows to one task.  Here the most
frequent keys are found with a partial aggregation: every key with more than
``rows_per_salt`` rows.  A table has at most its rows divided by that number of
such keys, a million for 10^12 rows, which is what is broadcast.  Each hot key's rows are spread over ``ceil(rows / rows_per_salt)`` sub-keys,
so no task receives more than about ``rows_per_salt`` rows of one key, and
the matching rows of the other side are replicated once per sub-key.  Every
other key joins as usual.  The replicated rows add up to at most the number
of fact rows divided by ``rows_per_salt``, plus one per hot key.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 1_000_000
SALTS = 32
#: Rows of a narrow table that are broadcast at most, some 100 MB.
BROADCAST_ROWS = 1_000_000
#: Rows that a task sorts at most where rows are dealt out by a key without hot values.
ROWS_PER_TASK = 2_000_000

_SALTS = "__salts"
_SALT = "__salt"


def hot_keys(df: DataFrame, key: str, above: int = ROWS_PER_SALT, count_col: str | None = None) -> DataFrame:
    """All keys with more than ``above`` rows (or a larger ``count_col``): ``key, count``."""
    counts = df.groupBy(key).count() if count_col is None else df.select(key, F.col(count_col).alias("count"))
    return counts.where(F.col("count") > above).select(key, "count")


def salted_join(fact: DataFrame, other: DataFrame, key: str, how: str = "inner",
                hot: DataFrame | None = None, rows_per_salt: int = ROWS_PER_SALT,
                salts: int = SALTS, spread_by: list[str] | None = None) -> DataFrame:
    """``fact.join(other, key, how)`` with the hot keys of ``fact`` split into sub-keys.

    ``how`` may be inner, left, left_semi or left_anti: every fact row meets
    each matching ``other`` row exactly once.  ``hot`` lists distinct keys to
    split, by default all of ``fact`` with more than ``rows_per_salt`` rows; a key with ``count`` rows gets ``ceil(count / rows_per_salt)``
    sub-keys.  Keys listed without a ``count`` get ``salts`` sub-keys.
    ``spread_by`` names columns that tell a key's rows apart, by default all.
    """
    if hot is None:
        hot = hot_keys(fact, key, rows_per_salt)
    if "count" in hot.columns:
        per_key = F.greatest(F.lit(1), F.ceil(F.col("count") / F.lit(rows_per_salt))).cast("long")
    else:
        per_key = F.lit(salts).cast("long")
    marks = F.broadcast(hot.select(key, per_key.alias(_SALTS)))
    # A hash of the row's values, not its position: a retried task may see its rows in another order.
    row_hash = F.xxhash64(*(spread_by or fact.columns))
    fact_salted = (fact.join(marks, key, "left")
                   .withColumn(_SALT, F.coalesce(F.pmod(row_hash, F.col(_SALTS)),
                                                 F.lit(0).cast("long")))
                   .drop(_SALTS))
    spread = F.when(F.col(_SALTS).isNotNull(), F.sequence(F.lit(0).cast("long"), F.col(_SALTS) - 1)).otherwise(
        F.array(F.lit(0).cast("long")))
    other_salted = (other.join(marks, key, "left")
                    .withColumn(_SALT, F.explode(spread))
                    .drop(_SALTS))
    return fact_salted.join(other_salted, [key, _SALT], how).drop(_SALT)


def can_broadcast(table: DataFrame) -> bool:
    """Whether a narrow table that is cheap to count has few enough rows for every executor to hold."""
    return table.count() <= BROADCAST_ROWS


def lookup_join(fact: DataFrame, other: DataFrame, key: str, how: str = "inner", hot: DataFrame | None = None) -> DataFrame:
    """``fact.join(other, key, how)`` for a narrow ``other`` that is cheap to count, such as a stored list of ids.

    Up to ``BROADCAST_ROWS`` rows are broadcast, so ``fact`` is neither shuffled
    nor sorted. More are joined with the hot keys split (:func:`salted_join`).
    """
    if can_broadcast(other):
        return fact.join(F.broadcast(other), key, how)
    return salted_join(fact, other, key, how, hot=hot)


def deal_by(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df``, of about ``rows`` rows, with each key's rows in one partition of ``ROWS_PER_TASK`` rows or so.

    What a task sorts stays the same as the table grows. For keys with few rows each.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK)), key)
