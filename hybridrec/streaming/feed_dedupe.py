"""Exactly-once copy of the rating feed.

Every event id is kept once, whatever its lateness, validity or arrival
order.  The state store remembers every id seen (no watermark: a copy may
arrive at any time), and the file sink's commit log makes appends
exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hybridrec.streaming.runner import start


def start_feed_dedupe(feed_stream: DataFrame, output: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Append each new event once to the Parquet table at ``output``."""
    unique = feed_stream.dropDuplicates(["event_id"])
    return start(unique.writeStream.format("parquet").outputMode("append"), checkpoint, trigger, path=output)
