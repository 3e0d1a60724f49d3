"""Starting streaming queries and writing micro-batches idempotently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# Process what is available now and stop; pass {"processingTime": "1 minute"}
# or similar to keep a job running.
AVAILABLE_NOW = {"availableNow": True}


def batch_path(base: str, batch_id: int) -> str:
    """Folder of one micro-batch's output inside a batch-partitioned table."""
    return f"{base}/batch_id={batch_id}"


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing a previous attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_path(base, batch_id))


def start(writer, checkpoint: str, trigger: dict | None = None, path: str | None = None,
          query_name: str | None = None) -> StreamingQuery:
    """Start a configured ``DataStreamWriter`` with its checkpoint and trigger."""
    w = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))
    if query_name:
        w = w.queryName(query_name)
    return w.start(path) if path else w.start()


def run_until_idle(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
