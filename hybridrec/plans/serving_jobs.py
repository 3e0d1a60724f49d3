"""Serving jobs: answer requests live or from stored lists, precompute and refresh lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.operators import activity, hybrid, popularity, requests
from hybridrec.operators.collaborative import ServedModel
from hybridrec.plans.content_jobs import ITEM_GENRE_TFIDF_SQL, nearest_items
from hybridrec.plans.model_jobs import open_served, stored_model
from hybridrec.session import new_work_dir, work_scope
from hybridrec.sources import csv_files, stored_lists
from hybridrec.sources.tables import read_table, write_table

ANSWER_COLUMNS = ["request_id"] + hybrid.REC_COLUMNS


def _model(spark: SparkSession, tables_dir: str, model_path: str | None) -> ServedModel:
    """The model saved for serving at ``model_path``, or else the tables' own factors, published once."""
    return open_served(spark, model_path) if model_path else stored_model(spark, tables_dir)


def resolve_request_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's parsed user ids that have ratings, with their first position."""
    return requests.resolve_request_users(read_table(spark, tables_dir, "rec_requests"),
                                          read_table(spark, tables_dir, "ratings"))


def recommend_on_request(spark: SparkSession, tables_dir: str, output: str | None = None, n: int = 5,
                         threshold: int = activity.DEFAULT_THRESHOLD,
                         model_path: str | None = None) -> DataFrame:
    """Answer every request: model lists for heavy users, content lists for light users.

    The answers are stored as a table and exported as CSV (``<output>/csv``:
    one header row, collaborative rows before content rows, an empty field
    for a null score).  Returns the stored answers.
    ``model_path`` names a model that ``save_for_serving`` stored, in place of the tables' own factors.
    """
    output = output or new_work_dir(spark, "request-answers")
    movies = read_table(spark, tables_dir, "movies")
    with work_scope(spark):
        return store_answers(hybrid.recommend_on_request(
            read_table(spark, tables_dir, "rec_requests"), read_table(spark, tables_dir, "ratings"), movies,
            _model(spark, tables_dir, model_path), n, threshold, nearest_items(spark, movies)), output)


def store_answers(answers: DataFrame, output: str) -> DataFrame:
    """Store request answers as a table and export them as CSV; returns the stored ones."""
    write_table(answers, f"{output}/table")
    stored = answers.sparkSession.read.parquet(f"{output}/table").select(*ANSWER_COLUMNS)
    csv_files.write_recommendations_csv(stored, f"{output}/csv", extra_keys=["request_id"])
    return stored


def precompute_recommendations(spark: SparkSession, tables_dir: str, output: str | None = None, n: int = 10,
                               threshold: int = activity.DEFAULT_THRESHOLD,
                               model_path: str | None = None) -> DataFrame:
    """Store ``n`` recommendations for every user in ratings, partitioned by algorithm, as the
    newest lists at ``output``.  Returns the stored lists.
    ``model_path`` names a model that ``save_for_serving`` stored, in place of the tables' own factors.
    """
    output = output or new_work_dir(spark, "stored-lists")
    movies = read_table(spark, tables_dir, "movies")
    with work_scope(spark):
        lists = hybrid.precompute_recommendations(read_table(spark, tables_dir, "ratings"), movies, _model(spark, tables_dir, model_path),
                                                  n, threshold, nearest_items(spark, movies))
        stored_lists.write_stored_lists(lists, output)
    return stored_lists.read_stored_lists(spark, output).select(*hybrid.REC_COLUMNS)


def lookup_recommendations(spark: SparkSession, tables_dir: str, stored_path: str | None = None,
                           output: str | None = None, n: int = 5) -> DataFrame:
    """Answer requests from stored lists alone (no model): up to ``n`` rows per user and algorithm.

    ``stored_path`` names lists written by ``precompute_recommendations``;
    when absent they are precomputed first.  Answers are exported as CSV.
    """
    if stored_path is None:
        stored_path = new_work_dir(spark, "stored-lists")
        precompute_recommendations(spark, tables_dir, stored_path)
    output = output or new_work_dir(spark, "lookup-answers")
    answers = hybrid.lookup_recommendations(stored_lists.read_stored_lists(spark, stored_path),
                                            read_table(spark, tables_dir, "rec_requests"), n)
    return store_answers(answers, output)


def unanswered_request_users(spark: SparkSession, tables_dir: str, n: int = 5,
                             threshold: int = activity.DEFAULT_THRESHOLD) -> DataFrame:
    """Request entries that get no recommendation, with the first reason that applies:
    unparseable, unknown_user, no_factors, no_seed, no_catalog_item."""
    reqs = read_table(spark, tables_dir, "rec_requests")
    ratings = read_table(spark, tables_dir, "ratings")
    movies = read_table(spark, tables_dir, "movies")
    answers = hybrid.recommend_on_request(reqs, ratings, movies, stored_model(spark, tables_dir), n, threshold, nearest_items(spark, movies))
    answered = answers.select("request_id", "user_id").distinct()

    entries = requests.parse_requests(reqs)
    wanted = entries.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    rows = ratings.join(wanted, "user_id", "left_semi")
    stats = (activity.user_activity(rows, threshold)
             .join(read_table(spark, tables_dir, "user_factors").select(F.col("id").alias("user_id"))
                   .withColumn("has_factors", F.lit(True)), "user_id", "left"))
    missing = entries.join(answered, ["request_id", "user_id"], "left_anti").join(stats, "user_id", "left")
    reason = (F.when(F.col("user_id").isNull(), F.lit("unparseable"))
              .when(F.col("ratings").isNull(), F.lit("unknown_user"))
              .when((F.col("cohort") == "heavy") & F.col("has_factors").isNull(), F.lit("no_factors"))
              .when(F.col("cohort") == "light", F.lit("no_seed"))
              .otherwise(F.lit("no_catalog_item")))
    return missing.select("request_id", "position", "user_ref", reason.alias("reason"))


def recommend_popular_fallback(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The most popular catalog items for every requested user who gets no recommendation of their own.

    Together with the answers to the requests, every user whose id can be read gets a list.
    """
    unanswered = unanswered_request_users(spark, tables_dir).where(F.col("reason") != "unparseable")
    popular = popularity.popular_items(read_table(spark, tables_dir, "ratings"), read_table(spark, tables_dir, "movies"), n)
    return popularity.popular_lists(requests.parse_requests(unanswered).select("request_id", "user_id").distinct(), popular)


# Expected results as DuckDB SQL, for the tests.  Ties in model scores make the ids at a rank open.

REQUEST_USERS_SQL = """
WITH t AS (SELECT *, regexp_replace(user_ref, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') AS s
           FROM rec_requests)
SELECT request_id, position, user_ref,
       CASE WHEN regexp_full_match(s, '[0-9]+(\\.0+)?')
            THEN TRY_CAST(regexp_extract(s, '^([0-9]+)', 1) AS BIGINT) END AS user_id
FROM t
"""

RESOLVED_REQUEST_USERS_SQL = """
WITH p AS (""" + REQUEST_USERS_SQL + """)
SELECT request_id, user_id, min(position) AS first_position FROM p
WHERE user_id IN (SELECT user_id FROM ratings) GROUP BY request_id, user_id
"""

_USER_LISTS_SQL = """
act AS (SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id),
scores AS (SELECT u.id AS user_id, i.id AS item_id, list_dot_product(u.features, i.features) AS score
           FROM user_factors u CROSS JOIN item_factors i
           WHERE u.id IN (SELECT user_id FROM act WHERE n > 200)),
als AS (SELECT user_id, 'ALS' AS algo, rank, item_id, score::DOUBLE AS rating FROM (
          SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM scores)
        WHERE rank <= {n} AND item_id IN (SELECT item_id FROM movies)),
pairs AS (SELECT a.item_id AS seed, b.item_id AS other, sum(a.weight * b.weight) AS score
          FROM w a JOIN w b USING (term) GROUP BY ALL),
nearest AS (SELECT seed, other FROM (
          SELECT s.item_id AS seed, o.item_id AS other, coalesce(pairs.score, 0.0) AS score,
                 row_number() OVER (PARTITION BY s.item_id ORDER BY round(coalesce(pairs.score, 0.0), 9) DESC,
                                    o.item_id) AS r
          FROM movies s CROSS JOIN movies o LEFT JOIN pairs ON pairs.seed = s.item_id AND pairs.other = o.item_id
          WHERE o.item_id <> s.item_id) WHERE r = 1),
seeds AS (SELECT user_id, item_id, row_number() OVER (
            PARTITION BY user_id ORDER BY rating DESC NULLS LAST, item_id) AS rank
          FROM ratings WHERE user_id IN (SELECT user_id FROM act WHERE n <= 200)
            AND item_id IN (SELECT item_id FROM movies)),
cb AS (SELECT s.user_id, 'CB' AS algo, s.rank, n.other AS item_id, CAST(NULL AS DOUBLE) AS rating
       FROM seeds s JOIN nearest n ON n.seed = s.item_id WHERE s.rank <= {n}),
lists AS (SELECT l.*, m.title, m.genres FROM (SELECT * FROM als UNION ALL SELECT * FROM cb) l
          JOIN movies m USING (item_id))
"""


def _with_weights(tfidf_sql: str) -> str:
    return "w AS (" + tfidf_sql + "),"


def stored_lists_sql(n: int = 10) -> str:
    """DuckDB SQL of every user's lists of depth ``n``."""
    return ("WITH " + _with_weights(ITEM_GENRE_TFIDF_SQL) + _USER_LISTS_SQL.format(n=n)
            + "SELECT user_id, algo, rank, item_id, rating, title, genres FROM lists")


def request_answers_sql(n: int = 5) -> str:
    """DuckDB SQL of the answers to every request."""
    return ("WITH " + _with_weights(ITEM_GENRE_TFIDF_SQL) + _USER_LISTS_SQL.format(n=n)
            + ", r AS (" + RESOLVED_REQUEST_USERS_SQL + ")"
            + " SELECT r.request_id, l.user_id, l.algo, l.rank, l.item_id, l.rating, l.title, l.genres"
            + " FROM r JOIN lists l USING (user_id)")


def stored_lookup_sql(n: int = 5) -> str:
    """DuckDB SQL of answers from stored lists of depth 10: the ``n`` lowest stored ranks."""
    return ("WITH " + _with_weights(ITEM_GENRE_TFIDF_SQL) + _USER_LISTS_SQL.format(n=10)
            + ", q AS (SELECT DISTINCT request_id, user_id FROM (" + REQUEST_USERS_SQL + ") WHERE user_id IS NOT NULL)"
            + " SELECT request_id, user_id, algo, rank, item_id, rating, title, genres FROM ("
            + "   SELECT q.request_id, l.*, row_number() OVER (PARTITION BY q.request_id, l.user_id, l.algo"
            + "     ORDER BY l.rank) AS pos FROM q JOIN lists l USING (user_id)) WHERE pos <= " + str(n))


def unanswered_entries_sql(n: int = 5) -> str:
    """DuckDB SQL of request entries without an answer, with the first reason that applies."""
    return ("WITH p AS (" + REQUEST_USERS_SQL + "),"
            " act AS (SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id),"
            " answered AS (SELECT DISTINCT request_id, user_id FROM (" + request_answers_sql(n) + "))"
            " SELECT p.request_id, p.position, p.user_ref,"
            "   CASE WHEN p.user_id IS NULL THEN 'unparseable'"
            "        WHEN a.n IS NULL THEN 'unknown_user'"
            "        WHEN a.n > 200 AND p.user_id NOT IN (SELECT id FROM user_factors) THEN 'no_factors'"
            "        WHEN a.n <= 200 THEN 'no_seed'"
            "        ELSE 'no_catalog_item' END AS reason"
            " FROM p LEFT JOIN act a ON a.user_id = p.user_id"
            " WHERE NOT EXISTS (SELECT 1 FROM answered x WHERE x.request_id = p.request_id"
            "                   AND x.user_id = p.user_id)")


def popular_fallback_sql(n: int = 5) -> str:
    """DuckDB SQL of the ``n`` items with the most raters for every user without an answer whose id can be read."""
    return ("WITH p AS (" + REQUEST_USERS_SQL + "), missing AS (" + unanswered_entries_sql() + "),"
            " top AS (SELECT m.item_id, count(DISTINCT r.user_id) AS raters, m.title, m.genres,"
            "   row_number() OVER (ORDER BY count(DISTINCT r.user_id) DESC, m.item_id) AS rank"
            "   FROM movies m LEFT JOIN ratings r ON r.item_id = m.item_id"
            "     AND r.rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"
            "   GROUP BY m.item_id, m.title, m.genres)"
            " SELECT q.request_id, q.user_id, top.rank, top.item_id, top.raters, top.title, top.genres"
            " FROM (SELECT DISTINCT p.request_id, p.user_id FROM p JOIN missing USING (request_id, position)"
            "       WHERE p.user_id IS NOT NULL) q CROSS JOIN top WHERE top.rank <= " + str(n))
