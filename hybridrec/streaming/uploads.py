"""Ingest uploaded rating files as they land.

Lines are deduplicated by (file_name, line_no) in the state store, so a file
loaded again adds nothing.  Each micro-batch appends its accepted lines to
``<output>/ratings`` (typed ratings, with their file and line) and its
rejected lines, with the first failing field, to ``<output>/quarantine``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hybridrec.operators.uploads import ACCEPTED_COLUMNS, LINE_KEY, split_uploads
from hybridrec.streaming.runner import start, write_batch


def start_upload_ingest(lines_stream: DataFrame, output: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    unique = lines_stream.dropDuplicates(LINE_KEY)

    def process(batch: DataFrame, batch_id: int) -> None:
        accepted, quarantine = split_uploads(batch)
        write_batch(accepted, f"{output}/ratings", batch_id)
        write_batch(quarantine, f"{output}/quarantine", batch_id)

    return start(unique.writeStream.foreachBatch(process), checkpoint, trigger)


def accepted_lines(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/ratings").select(*ACCEPTED_COLUMNS)
