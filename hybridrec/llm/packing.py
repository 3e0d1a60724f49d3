"""Best-fit packing of documents into training sequences, under conflicts.

Documents of one duplicate cluster never share a sequence, so that a model
doesn't read a text next to its copy, and few of one source do. Open sequences (bins) are
kept in order of the room left in them. A document goes to the first bin, from
its own length upwards, whose source and cluster bitmaps leave a place for it:
the tightest compatible one. Blocks of documents are packed independently.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.llm.near_copies import group_near_copies
from hybridrec.llm.words import row_slices, split_words
from hybridrec.session import materialize
from hybridrec.sources.tables import table_path

#: Words that a sequence holds.
CAPACITY = 2048
#: Documents packed together; more fill sequences better but search longer.
BLOCK_DOCUMENTS = 4096
#: Documents of one source in a sequence, at most. One would leave half of each
#: sequence empty where a single source holds a third of the corpus.
PER_SOURCE = 3


def pack(lengths: list[int], sources: list[int], clusters: list[int], capacity: int, per_source: int = PER_SOURCE) -> list[int]:
    """The bin of every item, longest items first, each in the tightest bin without a conflict.

    ``sources`` and ``clusters`` number the groups from 0; -1 conflicts with
    nothing. The source bitmap has ``per_source`` bits for each source, filled
    from the lowest. No item may be longer than ``capacity``.
    """
    room: list[tuple[int, int]] = []  # residual room and number of every open bin, ascending
    by_source: list[int] = []
    by_cluster: list[int] = []
    placed = [0] * len(lengths)
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        first = 1 << sources[item] * per_source if sources[item] >= 0 else 0
        full = first << per_source - 1
        cluster = 1 << clusters[item] if clusters[item] >= 0 else 0
        at = bisect_left(room, (lengths[item], -1))
        while at < len(room) and (by_source[room[at][1]] & full or by_cluster[room[at][1]] & cluster):
            at += 1
        if at < len(room):
            left, bin_ = room.pop(at)
        else:
            left, bin_ = capacity, len(by_source)
            by_source.append(0)
            by_cluster.append(0)
        while by_source[bin_] & first:
            first <<= 1
        by_source[bin_] |= first
        by_cluster[bin_] |= cluster
        if left > lengths[item]:
            insort(room, (left - lengths[item], bin_))
        placed[item] = bin_
    return placed


def _numbers(values: pa.Array) -> list[int]:
    """Number groups that occur more than once, by value; -1 for the rest and for nulls."""
    codes = values.dictionary_encode()
    indices = codes.indices.fill_null(-1).to_numpy(zero_copy_only=False)
    counts = np.bincount(indices[indices >= 0], minlength=len(codes.dictionary))
    new = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)
    return np.where(indices >= 0, new[indices] if len(new) else -1, -1).tolist()


def measure(documents: DataFrame, source: str = "source") -> DataFrame:
    """``doc_id``, ``source``, length in words and duplicate cluster (equal words, letter case aside) of every document."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch):
                words = split_words(rows["text"])
                cluster = words.sequence_hashes(words.hashes(lower=True), words.bounds[:-1], words.bounds[1:])
                yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["source"], pa.array(words.counts.astype(np.int64)), pa.array(cluster.view(np.int64))],
                                                 ["doc_id", "source", "length", "cluster"])

    return documents.select("doc_id", F.col(source).cast("string").alias("source"), "text").mapInArrow(
        count, "doc_id long, source string, length long, cluster long")


def measure_near_copies(documents: DataFrame, row: Column, source: str = "source") -> DataFrame:
    """Like :func:`measure`, but with near copies in one cluster, however they are linked.

    ``row`` is a number that each row has for itself and keeps when the table is read again.
    """
    keyed = documents.select(row.alias("row"), "doc_id", F.col(source).alias("source"), "text")
    lengths = measure(keyed.select(F.col("row").alias("doc_id"), "source", "text")).select(F.col("doc_id").alias("row"), "source", "length")
    groups = group_near_copies(keyed.select(F.col("row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("row"), F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("cluster"))
    return keyed.select("row", "doc_id").join(lengths, "row").join(groups, "row").select("doc_id", "source", "length", "cluster")


def pack_documents(items: DataFrame, capacity: int = CAPACITY, block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """Pack documents into sequences of ``capacity`` words.

    ``items`` has ``doc_id``, ``source``, ``length`` and ``cluster``. Returns
    one row per piece of a document: ``doc_id``, ``piece``, ``start`` and
    ``length`` (its words), ``sequence`` (unique) and ``position`` (where it
    begins in the sequence). A document longer than a sequence fills whole
    ones first, and its last piece is packed like others. Documents without
    words take a place of length 0. A null source or cluster conflicts with
    nothing. Repeated rows are packed each, in different sequences.

    Documents fall into blocks by a hash, not by source or cluster, so that a
    source with much of the corpus spreads over all blocks.
    """
    blocks = max(1, -(-items.count() // block_documents))

    def fill(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks().sort_by([("length", "descending"), ("doc_id", "ascending")])
        block = rows["block"][0].as_py()
        length = rows["length"].to_numpy()
        whole, rest = length // capacity, length % capacity
        last = (rest > 0) | (length == 0)
        tails = np.flatnonzero(last)
        groups = [_numbers(rows[name].combine_chunks()) for name in ("source", "cluster")]
        bins = np.array(pack(rest[tails].tolist(), *([g[i] for i in tails] for g in groups), capacity), np.int64)

        item = np.concatenate((np.repeat(np.arange(len(length)), whole), tails))
        first = np.cumsum(whole) - whole
        piece = np.concatenate((np.arange(whole.sum()) - np.repeat(first, whole), whole[tails]))
        size = np.concatenate((np.full(whole.sum(), capacity), rest[tails]))
        sequence = np.concatenate((np.arange(whole.sum()) + (bins.max() + 1 if len(bins) else 0), bins))
        order = np.argsort(sequence, kind="stable")
        item, piece, size, sequence = item[order], piece[order], size[order], sequence[order]
        before = np.cumsum(size) - size
        position = before - before[np.searchsorted(sequence, sequence)]
        return pa.table({"doc_id": rows["doc_id"].take(pa.array(item)), "piece": piece, "start": piece * capacity, "length": size,
                         "sequence": (np.int64(block) << np.int64(32)) + sequence, "position": position})

    block = F.pmod(F.xxhash64("doc_id", "length", "cluster"), F.lit(blocks)).alias("block")
    return (items.select("doc_id", "source", "length", "cluster", block).groupBy("block")
            .applyInArrow(fill, "doc_id long, piece long, start long, length long, sequence long, position long"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all documents in training sequences, near copies apart; see :func:`pack_documents`."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    row = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    return pack_documents(materialize(measure_near_copies(documents, row), "measured-documents"))
