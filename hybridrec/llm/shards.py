"""Placement of documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size. The shards take turns, each claiming its most preferred free slot, until
the table is full. A key's slot then names its shard in constant time. Shards
get almost equal numbers of slots, and adding or removing a shard moves few
keys besides those that have to move.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.sources.tables import table_path

#: Slots of the table: a prime, far larger than the number of shards.
TABLE_SIZE = 65_537


def _draw(shard: str, purpose: str, below: int) -> int:
    digest = hashlib.blake2b(f"{purpose}\0{shard}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "little") % below


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The index of the shard that holds each slot. ``size`` has to be a prime, so that every shard's steps reach every slot."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("name at least one shard, and none twice")
    if size < len(shards) or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size has to be a prime, at least the number of shards")
    at = [_draw(name, "start", size) for name in shards]
    step = [1 + _draw(name, "step", size - 1) if size > 2 else 1 for name in shards]
    table, free = [-1] * size, size
    while free:
        for shard in range(len(shards)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % size
            table[at[shard]], free = shard, free - 1
            if not free:
                break
    return table


def place(rows: DataFrame, key: Column, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, by the hash of ``key``.

    The broadcast table has ``size`` rows, whatever the input. Rows with equal
    keys share a shard, null keys too. Existing columns of these two names are
    replaced. Choose a key that is unique, or nearly so: a shard can't be
    smaller than its largest key.
    """
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[shard]) for slot, shard in enumerate(fill_table(shards, size))], "slot int, shard string")
    slots = rows.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(size)).cast("int"))
    return slots.join(F.broadcast(table), "slot").select(*[c for c in slots.columns if c != "slot"], "slot", "shard")


def write_shards(placed: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write one folder ``shard=<name>`` per shard, each in ``files_per_shard`` files at most."""
    part = F.pmod(F.xxhash64(*placed.columns), F.lit(files_per_shard))
    placed.repartition("shard", part).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 64) -> DataFrame:
    """The shard of every document, for example to split a corpus among training nodes: doc_id, slot, shard."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id")
    return place(documents, F.col("doc_id"), [f"shard-{i:05d}" for i in range(shards)])
