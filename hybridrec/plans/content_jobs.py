"""Jobs of the content-based side: tokens, TF-IDF, item similarity, light-user lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hybridrec.operators import activity, content, similarity, tfidf
from hybridrec.session import work_scope
from hybridrec.sources.kept import keep, stamp
from hybridrec.sources.tables import read_table, write_table


def nearest_items(spark: SparkSession, movies: DataFrame) -> DataFrame:
    """The nearest other item of every catalog item: ``item_id, rank, neighbor_id, score``.

    The search runs once for each state of the catalog's genres; later jobs read what it found.
    """
    def search(path: str) -> None:
        with work_scope(spark):
            write_table(similarity.similar_items(movies, k=1), path)

    return spark.read.parquet(keep(spark, "nearest-items", stamp(movies.select("item_id", "genres")), search))


def genre_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case word tokens of every catalog item's genres."""
    return tfidf.genre_tokens(read_table(spark, tables_dir, "movies"))


def genre_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre vocabulary with document frequency and smoothed idf."""
    return tfidf.genre_idf(tfidf.genre_tokens(read_table(spark, tables_dir, "movies")))


def item_genre_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-length TF-IDF weights of every catalog item."""
    return tfidf.item_genre_tfidf(read_table(spark, tables_dir, "movies"))


def similar_items(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten most similar other items of every catalog item (exact)."""
    return similarity.similar_items(read_table(spark, tables_dir, "movies"), k)


def similar_items_drop_first(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Neighbours ranked with the seed included, whatever comes first dropped."""
    return similarity.similar_items(read_table(spark, tables_dir, "movies"), k, self_match="drop_first")


def similar_to_title(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """"More like this" for every catalog title, one list per item carrying it."""
    return similarity.similar_to_title(read_table(spark, tables_dir, "movies"), k)


def recommend_content(spark: SparkSession, tables_dir: str, n: int = 5,
                      threshold: int = activity.DEFAULT_THRESHOLD) -> DataFrame:
    """Content-based lists for every light user."""
    movies = read_table(spark, tables_dir, "movies")
    return content.recommend_content_for_light_users(read_table(spark, tables_dir, "ratings"), movies, n, threshold,
                                                     nearest_items(spark, movies))


# Expected results as DuckDB SQL, for the tests.  Among the tokens genre labels can produce, 'no' is
# the only English stop word, so the SQL filters just that one.

GENRE_TOKENS_SQL = """
SELECT item_id,
       list_filter(regexp_extract_all(lower(coalesce(genres, '')), '[\\p{L}\\p{N}_]{2,}'), lambda t: t <> 'no') AS tokens
FROM movies
"""

GENRE_IDF_SQL = """
WITH t AS (""" + GENRE_TOKENS_SQL + """),
     d AS (SELECT DISTINCT item_id, unnest(tokens) AS term FROM t)
SELECT term, count(*) AS df, ln((1 + (SELECT count(*) FROM movies)) / (1 + count(*))) + 1 AS idf
FROM d GROUP BY term
"""

ITEM_GENRE_TFIDF_SQL = """
WITH t AS (""" + GENRE_TOKENS_SQL + """),
     i AS (""" + GENRE_IDF_SQL + """),
     tf AS (SELECT item_id, term, count(*) AS tf FROM (SELECT item_id, unnest(tokens) AS term FROM t) GROUP BY ALL),
     raw AS (SELECT item_id, term, tf * idf AS raw FROM tf JOIN i USING (term))
SELECT item_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY item_id)) AS weight FROM raw
"""

# Brute force over all item pairs: fine for test tables, quadratic in the catalog.
ALL_PAIR_SCORES_SQL = """
WITH w AS (""" + ITEM_GENRE_TFIDF_SQL + """),
     pos AS (SELECT a.item_id AS seed, b.item_id AS other, sum(a.weight * b.weight) AS score
             FROM w a JOIN w b USING (term) GROUP BY ALL)
SELECT s.item_id AS seed, o.item_id AS other, coalesce(pos.score, 0.0) AS score
FROM movies s CROSS JOIN movies o LEFT JOIN pos ON pos.seed = s.item_id AND pos.other = o.item_id
"""

NEAREST_TEN_SQL = """
WITH p AS (""" + ALL_PAIR_SCORES_SQL + """)
SELECT seed AS item_id, rank, other AS neighbor_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY seed ORDER BY round(score, 9) DESC, other) AS rank
  FROM p WHERE other <> seed) WHERE rank <= 10
"""

NEAREST_TEN_AFTER_FIRST_SQL = """
WITH p AS (""" + ALL_PAIR_SCORES_SQL + """)
SELECT seed AS item_id, pos - 1 AS rank, other AS neighbor_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY seed ORDER BY round(score, 9) DESC, other) AS pos
  FROM p) WHERE pos BETWEEN 2 AND 11
"""

NEAREST_TEN_BY_TITLE_SQL = """
WITH n AS (""" + NEAREST_TEN_SQL + """)
SELECT s.title AS query_title, s.item_id AS seed_id, n.rank, o.item_id, o.title, o.genres, n.score
FROM movies s JOIN n ON n.item_id = s.item_id JOIN movies o ON o.item_id = n.neighbor_id
WHERE s.title IS NOT NULL
"""

LIGHT_USER_CONTENT_LISTS_SQL = """
WITH p AS (""" + ALL_PAIR_SCORES_SQL + """),
     nearest AS (SELECT seed, other FROM (
       SELECT *, row_number() OVER (PARTITION BY seed ORDER BY round(score, 9) DESC, other) AS r
       FROM p WHERE other <> seed) WHERE r = 1),
     light AS (SELECT user_id FROM ratings GROUP BY user_id HAVING count(*) <= 200),
     seeds AS (SELECT user_id, item_id, row_number() OVER (
                 PARTITION BY user_id ORDER BY rating DESC NULLS LAST, item_id) AS rank
               FROM ratings WHERE user_id IN (SELECT user_id FROM light)
                 AND item_id IN (SELECT item_id FROM movies))
SELECT s.user_id, s.rank, m.item_id, CAST(NULL AS DOUBLE) AS rating, m.title, m.genres
FROM seeds s JOIN nearest n ON n.seed = s.item_id JOIN movies m ON m.item_id = n.other
WHERE s.rank <= 5
"""


def approx_similar_items(spark: SparkSession, tables_dir: str, k: int = 10, postings: int = 64) -> DataFrame:
    """Approximate ten most similar items per catalog item, with bounded work per seed."""
    return similarity.approx_similar_items(read_table(spark, tables_dir, "movies"), k, postings)
