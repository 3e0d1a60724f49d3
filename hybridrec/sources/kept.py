"""Data derived from a table and kept for as long as the table stays the same.

A published model or the catalog's nearest neighbours cost far more to make than
to look up. They are stored under a stamp of their input's rows, which changes
with any of them, so that later jobs find what an earlier one made.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.session import path_exists, work_root


def stamp(*tables: DataFrame) -> str:
    """Short text that tells the tables' rows, in any order, from any others."""
    parts = []
    for table in tables:
        hashes = (F.coalesce(F.sum(F.xxhash64(F.lit(salt), *table.columns).cast("decimal(38,0)")), F.lit(0)) for salt in (1, 2))
        count, *sums = table.agg(F.count(F.lit(1)), *hashes).first()
        parts.append(f"{count:x}-" + "-".join(f"{int(total) % 2**64:016x}" for total in sums))
    return "-".join(parts)


def keep(spark: SparkSession, name: str, stamp: str, build: Callable[[str], None], folder: str | None = None) -> str:
    """Path of what ``build`` made for this stamp, now or in an earlier job.

    ``build`` gets a new path to write to. ``folder`` defaults to one in the
    shared work folder. Two jobs that build at once both succeed, and later
    ones take either result. Nothing is removed: an owner who clears old
    entries only makes the next job build anew.
    """
    entry = f"{(folder or work_root(spark) + '/kept').rstrip('/')}/{name}-{stamp}"
    if path_exists(spark, f"{entry}/made"):
        for row in spark.read.schema("path string").parquet(f"{entry}/made").orderBy("path").collect():
            if path_exists(spark, row["path"]):
                return row["path"]
    path = f"{entry}/{uuid.uuid4().hex}"
    build(path)
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("append").parquet(f"{entry}/made")
    return path
