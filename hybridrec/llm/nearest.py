"""Approximate nearest neighbours by a permutation index.

A bounded set of pivots stands for the space. A vector is represented by the
order in which it sees them, nearest first, and posted in the inverted files of
its nearest few. A query reads the files of its own nearest pivots, ranks what
it finds by the footrule distance between the two orders, and scores the best
share exactly on the original vectors. Orders tell directions only, while a
longer vector has a larger inner product, so the rank takes lengths into account. Each block of rows has its own inverted
files, so that the index is built and searched in parallel. Equal vectors are
one point of the index, which carries as many of their ids as a result can hold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hybridrec.session import materialize
from hybridrec.sources.tables import table_path

#: Distinct vectors that serve as pivots, chosen by a hash of their least id. At most 255.
PIVOTS = 128
#: Inverted files that a vector is posted in, and that a query reads.
NEAREST_PIVOTS = 14
#: Share of what a query finds in a block that is scored exactly, and the least number.
RERANK_SHARE, RERANK_LEAST = 0.1, 500
#: Rows and queries that meet in one task.
BLOCK_ROWS, BLOCK_QUERIES = 8192, 1024


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can be compared.

    Null vectors, those without a component other than zero and those that
    hold a null, infinite or undefined component are left out, as are rows
    without an id and vectors of another length than most.
    """
    x = F.col("vector")
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
                   & F.exists(x, lambda v: v != 0)))
    most = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).select("size")
    return rows.join(F.broadcast(most), F.size("vector") == F.col("size")).drop("size")


def distinct_vectors(vectors: DataFrame, most: int) -> DataFrame:
    """Every distinct ``vector`` once, with the least ``most`` of its ids in ascending order as ``ids``."""
    least = Window.partitionBy("vector").orderBy("vec_id")
    return (vectors.distinct().withColumn("place", F.row_number().over(least)).where(F.col("place") <= most)
            .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))


def pivot_orders(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Place of every pivot in each vector's order, 0 for the nearest; ties keep the pivots' order."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    places = np.empty(order.shape, np.uint8)
    np.put_along_axis(places, order, np.arange(order.shape[1], dtype=np.uint8)[None], axis=1)
    return places


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def search_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, bounds: np.ndarray, pivots: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's best ``k`` ids of a block: the query's position, the id found and the exact inner product.

    Row ``i`` has the ascending ``ids[bounds[i]:bounds[i + 1]]``.
    """
    first, several = ids[bounds[:-1]], np.diff(bounds) > 1
    lengths = np.linalg.norm(rows, axis=1)
    second = ids[bounds[:-1] + several]
    row_places, query_places = pivot_orders(rows, pivots), pivot_orders(queries, pivots)
    files = [np.flatnonzero(row_places[:, pivot] < NEAREST_PIVOTS) for pivot in range(len(pivots))]
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for query in range(len(queries)):
        posted = np.zeros(len(rows), bool)
        for pivot in np.flatnonzero(query_places[query] < NEAREST_PIVOTS):
            posted[files[pivot]] = True
        own = first == query_ids[query]
        posted &= ~own | several
        near = np.flatnonzero(posted)
        if len(near) < k:
            near = np.flatnonzero(~own | several)
        best = max(RERANK_LEAST, k, int(RERANK_SHARE * len(near)))
        if len(near) > best:
            asked, other = query_places[query], row_places[near]
            footrule = (np.maximum(other, asked) - np.minimum(other, asked)).sum(axis=1, dtype=np.uint32)
            # orders without relation are a third of the squared number of pivots apart
            likely = lengths[near] * (1 - footrule / (len(pivots) ** 2 / 3))
            near = near[np.argpartition(-likely, best - 1)[:best]]
        scores = (rows[near] * queries[query]).sum(axis=1)
        top = np.lexsort((np.where(own, second, first)[near], -scores))[:k]
        sizes = np.diff(bounds)[near[top]]
        every = np.repeat(bounds[near[top]] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        others, scores = ids[every], np.repeat(scores[top], sizes)
        best = np.lexsort((others, -scores))
        best = best[others[best] != query_ids[query]][:k]
        found.append((np.full(len(best), query), others[best], scores[best]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def search(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for every query.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored,
    and so are the rows that :func:`usable_vectors` leaves out. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact inner
    product in double precision; ties go to the smaller ``vec_id``. A query
    doesn't find rows with its own id. Where fewer than ``k`` other rows are
    found, all are returned. Rows that share an id count as one, by the best.
    """
    # one id more than asked for, as a query's own may be among them
    rows = materialize(distinct_vectors(usable_vectors(vectors), k + 1), "vectors")
    asked = materialize(usable_vectors(queries), "queries")
    sample = rows.orderBy(F.xxhash64(F.col("ids")[0]), F.col("ids")[0], "vector").limit(PIVOTS).select("vector").toArrow()
    n_rows, n_queries = rows.count(), asked.count()
    row_blocks, query_blocks = max(1, -(-n_rows // BLOCK_ROWS)), max(1, -(-n_queries // BLOCK_QUERIES))
    pivots = _matrix(sample["vector"]) if n_rows else np.empty((0, 0))
    pivots = pivots / np.abs(pivots).max(axis=1, keepdims=True, initial=0)
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return table.select("*", F.pmod(F.xxhash64(*table.columns), F.lit(blocks)).cast("int").alias(own),
                            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def meet(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(queries) or not len(rows):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        query_ids, ids = queries["vec_id"].to_numpy(), rows["ids"].combine_chunks()
        bounds = np.append(0, np.cumsum(ids.value_lengths().to_numpy()))
        query, found, score = search_block(_matrix(queries["vector"]), query_ids, _matrix(rows["vector"]), ids.flatten().to_numpy(), bounds, pivots, k)
        return pa.table({"query_id": query_ids[query], "vec_id": found, "score": score})

    cells = ["row_block", "query_block"]
    found = (dealt(asked, "query_block", query_blocks, "row_block", row_blocks).groupBy(*cells)
             .cogroup(dealt(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy(*cells))
             .applyInArrow(meet, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, tables_dir: str, every: int = 20, k: int = 20) -> DataFrame:
    """Neighbours of every stored vector whose id ``every`` divides, among all stored vectors."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return search(vectors, vectors.where(F.col("vec_id") % every == 0), k)
