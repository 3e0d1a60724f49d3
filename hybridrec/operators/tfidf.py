"""TF-IDF vectors of catalog items over their genre tokens.

    N           = number of catalog rows, items without tokens included
    df(t)       = number of items whose tokens contain t
    idf(t)      = ln((1 + N) / (1 + df(t))) + 1
    weight(i,t) = tf(i,t) * idf(t), scaled so each item's vector has length 1

The vocabulary is fitted on the whole catalog, never on a subset of items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hybridrec.functions.text import tokenize


def genre_tokens(movies: DataFrame, stop_words: tuple[str, ...] | None = None) -> DataFrame:
    """One row per catalog row: ``item_id, tokens``."""
    return movies.select("item_id", tokenize(F.col("genres"), stop_words).alias("tokens"))


def genre_idf(tokens: DataFrame) -> DataFrame:
    """Vocabulary with document frequency and smoothed idf: ``term, df, idf``."""
    n_items = tokens.select(F.count(F.lit(1))).scalar()
    df = (tokens.select("item_id", F.explode(F.array_distinct("tokens")).alias("term"))
          .groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    return df.withColumn("idf", F.log((F.lit(1) + n_items) / (F.lit(1) + F.col("df"))) + F.lit(1.0))


def term_weights(tokens: DataFrame, idf: DataFrame, key: str = "item_id") -> DataFrame:
    """Unit-length TF-IDF weights: ``key, term, weight``; rows without tokens give nothing."""
    tf = (tokens.select(key, F.explode("tokens").alias("term"))
          .groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf")))
    raw = tf.join(idf.select("term", "idf"), "term").withColumn("raw", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return raw.select(key, "term", (F.col("raw") / norm).alias("weight"))


def item_genre_tfidf(movies: DataFrame) -> DataFrame:
    """Unit-length TF-IDF weight of every catalog item per distinct token: ``item_id, term, weight``."""
    tokens = genre_tokens(movies)
    return term_weights(tokens, genre_idf(tokens))
