"""Stored recommendation lists: written once for every user, read per request.

Layout: Parquet partitioned by version, algorithm and ``user_bucket`` (a hash of
the user id), sorted by user and rank within small row groups. A manifest says
which version holds each bucket, so an update writes only the buckets that
changed, and readers see all of it or nothing. A lookup reads the buckets of the
requested users, and in them the row groups that can hold those users.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hybridrec import schemas

USER_BUCKETS = 64
#: Bytes in a row group: what reading one user's lists costs at least.
ROW_GROUP_BYTES = 1 << 20

STORED_SCHEMA = T.StructType(list(schemas.RECOMMENDATIONS.fields) + [
    T.StructField("user_bucket", T.IntegerType()),
])
_MANIFEST = "stamp long, user_bucket int, version long"


def user_bucket(user: Column, buckets: int = USER_BUCKETS) -> Column:
    """Storage bucket of a user id."""
    return F.pmod(F.xxhash64(user), F.lit(buckets)).cast("int")


def _manifest(spark: SparkSession, path: str) -> dict[int, int]:
    """The version that holds each bucket of the newest lists at ``path``."""
    rows = spark.read.schema(_MANIFEST).parquet(f"{path.rstrip('/')}/manifest")
    newest = rows.agg(F.max("stamp")).scalar()
    return {row["user_bucket"]: row["version"] for row in rows.where(F.col("stamp") == newest).collect()}


def write_stored_lists(recs: DataFrame, path: str, buckets: list[int] | None = None, row_group_bytes: int = ROW_GROUP_BYTES) -> int:
    """Write ``user_id, algo, rank, item_id, rating, title, genres`` lists, rank stored with every row.

    They become the newest lists at ``path``, which readers get from then on.
    With ``buckets`` given, ``recs`` holds the lists of all users in these, and
    the others stay as they are. A bucket too large for one task is split over
    several. Returns the new version's number.
    """
    spark, path, stamp = recs.sparkSession, path.rstrip("/"), time.time_ns()
    held = {} if buckets is None else _manifest(spark, path)
    out = recs.select(*[f.name for f in schemas.RECOMMENDATIONS.fields]).withColumn("user_bucket", user_bucket(F.col("user_id")))
    (out.hint("rebalance", "algo", "user_bucket").sortWithinPartitions("algo", "user_bucket", "user_id", "rank")
     .write.option("parquet.block.size", row_group_bytes).parquet(f"{path}/lists/version={stamp}", partitionBy=["algo", "user_bucket"]))
    held |= dict.fromkeys(range(USER_BUCKETS) if buckets is None else buckets, stamp)
    spark.createDataFrame([(stamp, *entry) for entry in held.items()], _MANIFEST).coalesce(1).write.mode("append").parquet(f"{path}/manifest")
    return stamp


def read_stored_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read the newest lists at ``path`` with their declared schema (``user_bucket`` included)."""
    path, held = path.rstrip("/"), _manifest(spark, path)
    versions = sorted(set(held.values()))
    schema = T.StructType([*STORED_SCHEMA.fields, T.StructField("version", T.LongType())])
    rows = spark.read.schema(schema).option("basePath", f"{path}/lists").parquet(*(f"{path}/lists/version={v}" for v in versions))
    if len(versions) > 1:
        places = [F.struct(F.lit(v).cast("long").alias("version"), F.lit(b).cast("int").alias("user_bucket")) for b, v in held.items()]
        rows = rows.where(F.struct("version", "user_bucket").isin(places))
    return rows.select(STORED_SCHEMA.names)
