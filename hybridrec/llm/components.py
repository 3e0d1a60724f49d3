"""Connected components of a graph kept as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hybridrec.session import materialize


def _to_least(edges: DataFrame) -> DataFrame:
    """Tie every node's neighbours in ``edges`` (node, other) to the least of them and the node itself."""
    least = edges.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    return edges.join(least, "node")


def connect(edges: DataFrame) -> DataFrame:
    """The least node of each node's component.

    ``edges`` has the columns ``a`` and ``b``, integers. Returns ``node`` and
    ``root`` for every node with an edge to another, the roots included. Each
    round ties larger neighbours, then smaller ones, to the least node around;
    the number of rounds grows with the logarithm of a component's size. Edges
    are never gathered by component.
    """
    state = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "edges")
    before = None
    while True:
        both = state.union(state.select("other", "node"))
        larger = _to_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        tied = _to_least(larger)
        state = materialize(tied.where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))
                            .union(tied.select("node", "least")).distinct(), "edges")
        now = state.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return state.select("node", F.col("other").alias("root")).union(state.select("other", "other").distinct())
