"""Restartable Structured Streaming jobs.

Every job keeps its progress in a checkpoint folder.  Jobs that write with
``foreachBatch`` store each micro-batch under ``batch_id=<n>`` and overwrite
that folder when a batch is replayed after a failure, so a restart neither
loses nor repeats output.  Deduplication by event id lives in Spark's state
store, so copies delivered in different micro-batches are still dropped.
"""
