"""Read the recommender's Parquet tables with declared schemas, and write results without removing any."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from hybridrec import schemas

_VERSIONS = "stamp long"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference, no extra file listing)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a file stream: files that appear later are picked up in order.

    The path is a glob on ``<name>*.parquet`` so that a single file or a
    growing set of files with that prefix can both be followed.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}*.parquet")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table to a new folder; an existing one is an error."""
    df.write.mode("errorifexists").parquet(path, partitionBy=partition_by)


def new_version(folder: str) -> tuple[int, str]:
    """Stamp and path of a version yet to be written into ``folder``."""
    stamp = time.time_ns()
    return stamp, f"{folder.rstrip('/')}/version-{stamp}"


def announce_version(spark: SparkSession, folder: str, stamp: int) -> None:
    """Let readers have a version that is complete (:func:`current_version`)."""
    spark.createDataFrame([(stamp,)], _VERSIONS).coalesce(1).write.mode("append").parquet(f"{folder.rstrip('/')}/versions")


def write_version(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the newest version of the table kept in ``folder``; returns the version's path.

    The new version replaces the older one for readers (:func:`current_version`)
    once it is complete. Older versions stay until their owner removes them, so
    a job that is reading one can finish.
    """
    stamp, path = new_version(folder)
    write_table(df, path, partition_by)
    announce_version(df.sparkSession, folder, stamp)
    return path


def current_version(spark: SparkSession, folder: str) -> str:
    """Path of the newest complete version of what is kept in ``folder``."""
    stamp = spark.read.schema(_VERSIONS).parquet(f"{folder.rstrip('/')}/versions").agg({"stamp": "max"}).first()[0]
    return f"{folder.rstrip('/')}/version-{stamp}"
