"""Reports on the recommender: ranking quality, agreement of its branches, drift of the model, lag of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hybridrec.operators import evaluation, feed
from hybridrec.plans.content_jobs import ALL_PAIR_SCORES_SQL, nearest_items
from hybridrec.plans.model_jobs import stored_model
from hybridrec.plans.ratings_jobs import HOLDOUT_SPLIT_SQL
from hybridrec.sources.tables import read_table


def evaluate_ranking(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Held-out items found among the users' recommendations, per branch."""
    tables = [read_table(spark, tables_dir, name) for name in ("ratings", "movies")]
    factors = (read_table(spark, tables_dir, name) for name in ("user_factors", "item_factors"))
    return evaluation.evaluate_ranking(*tables, stored_model(spark, tables_dir), *factors, n, neighbors=nearest_items(spark, tables[1]))


def recommendation_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of users whose two lists have an item in common, for lists as served and as stored."""
    tables = [read_table(spark, tables_dir, name) for name in ("ratings", "movies")]
    factors = (read_table(spark, tables_dir, name) for name in ("user_factors", "item_factors"))
    return evaluation.recommendation_overlap(*tables, stored_model(spark, tables_dir), *factors, neighbors=nearest_items(spark, tables[1]))


def compare_neighbour_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per light user, how far the content list depends on the rule that leaves out the seed."""
    return evaluation.compare_neighbour_rules(read_table(spark, tables_dir, "ratings"), read_table(spark, tables_dir, "movies"))


def feed_model_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily error and coverage of the stored model on the live feed, to decide when to retrain."""
    return evaluation.model_drift(*(read_table(spark, tables_dir, name) for name in ("rating_feed", "user_factors", "item_factors")))


def feed_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentiles of the delay between event and arrival per source, to choose the lateness allowance."""
    return feed.lag_profile(read_table(spark, tables_dir, "rating_feed"))


# Expected results as DuckDB SQL, for the tests.

_MODEL_SCORES_SQL = """
SELECT u.id AS user_id, i.id AS item_id, list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) AS score,
       rank() OVER (PARTITION BY u.id ORDER BY list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) DESC) AS place
FROM user_factors u CROSS JOIN item_factors i
"""

_NEAREST_SQL = """
SELECT seed, other FROM (
  SELECT *, row_number() OVER (PARTITION BY seed ORDER BY round(score, 9) DESC, other) AS r
  FROM (""" + ALL_PAIR_SCORES_SQL + """) WHERE seed <> other) WHERE r = 1
"""

RANKING_HITS_SQL = """
WITH act AS (SELECT user_id, count(*) > 200 AS heavy FROM ratings GROUP BY user_id),
     s AS (SELECT * FROM (""" + HOLDOUT_SPLIT_SQL + """) JOIN act USING (user_id) WHERE item_id IN (SELECT item_id FROM movies)),
     relevant AS (SELECT DISTINCT user_id, item_id, heavy FROM s WHERE split = 'test' AND rating IS NOT NULL),
     seeds AS (SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC NULLS LAST, item_id) AS rank
               FROM s WHERE split = 'train' AND NOT heavy),
     listed AS (SELECT DISTINCT 'CB' AS algo, user_id, other AS item_id FROM seeds JOIN (""" + _NEAREST_SQL + """) ON seed = item_id
                WHERE rank <= 10
                UNION ALL SELECT 'ALS', user_id, item_id FROM (""" + _MODEL_SCORES_SQL + """) WHERE place <= 10),
     judged AS (SELECT CASE WHEN heavy THEN 'ALS' ELSE 'CB' END AS algo, user_id, item_id FROM relevant),
     per_user AS (SELECT j.algo, j.user_id, count(*) AS relevant, count(l.item_id) AS hits
                  FROM judged j LEFT JOIN listed l ON l.algo = j.algo AND l.user_id = j.user_id AND l.item_id = j.item_id
                  WHERE (j.algo, j.user_id) IN (SELECT (algo, user_id) FROM listed) GROUP BY ALL)
SELECT algo, count(*) AS users, sum(relevant)::BIGINT AS relevant, sum(hits)::BIGINT AS hits,
       count(*) FILTER (WHERE hits > 0) AS hit_users, sum(hits) / sum(relevant) AS recall
FROM per_user GROUP BY algo
"""

BRANCH_OVERLAP_SQL = """
WITH seeds AS (SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC NULLS LAST, item_id) AS rank
               FROM ratings WHERE user_id IN (SELECT id FROM user_factors) AND item_id IN (SELECT item_id FROM movies)),
     content AS (SELECT user_id, rank, other AS item_id FROM seeds JOIN (""" + _NEAREST_SQL + """) ON seed = item_id WHERE rank <= 10),
     shared AS (SELECT user_id, greatest(c.rank, m.place) AS needed FROM content c JOIN (""" + _MODEL_SCORES_SQL + """) m USING (user_id, item_id)),
     lengths AS (SELECT unnest([5, 10])::INTEGER AS n),
     size AS (SELECT count(DISTINCT user_id) AS users FROM seeds)
SELECT n, users, (SELECT count(DISTINCT user_id) FROM shared WHERE needed <= n) AS overlapping,
       (SELECT count(DISTINCT user_id) FROM shared WHERE needed <= n) / nullif(users, 0) AS share
FROM lengths, size
"""

NEIGHBOUR_RULE_CHANGES_SQL = """
WITH act AS (SELECT user_id FROM ratings GROUP BY user_id HAVING count(*) <= 200),
     seeds AS (SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC NULLS LAST, item_id) AS rank
               FROM ratings WHERE user_id IN (SELECT user_id FROM act) AND item_id IN (SELECT item_id FROM movies)),
     ranked AS (SELECT seed, other, row_number() OVER (PARTITION BY seed ORDER BY round(score, 9) DESC, other) AS r
                FROM (""" + ALL_PAIR_SCORES_SQL + """))
SELECT user_id, count(*) AS recommendations, count(*) FILTER (WHERE n.other <> d.other) AS changed,
       count(*) FILTER (WHERE d.other = s.item_id) AS seeds_returned
FROM seeds s JOIN (""" + _NEAREST_SQL + """) n ON n.seed = s.item_id JOIN ranked d ON d.seed = s.item_id AND d.r = 2
WHERE s.rank <= 5 GROUP BY user_id
"""

DAILY_MODEL_ERROR_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, item_id, rating, event_time::DATE AS day FROM rating_feed
           WHERE action = 'rate' AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
     s AS (SELECT e.day, e.rating - list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) AS error
           FROM e LEFT JOIN user_factors u ON u.id = e.user_id LEFT JOIN item_factors i ON i.id = e.item_id)
SELECT day, count(*) AS events, count(error) AS scored, sqrt(avg(error * error)) AS rmse FROM s GROUP BY day
"""

FEED_LAGS_SQL = """
WITH e AS (SELECT DISTINCT event_id, source, epoch_us(arrival_time) - epoch_us(event_time) AS lag FROM rating_feed),
     r AS (SELECT source, lag, row_number() OVER (PARTITION BY source ORDER BY lag) AS place, count(*) OVER (PARTITION BY source) AS events FROM e)
SELECT source, permille / 10 AS percent, min(lag) / 1e6 AS lag_seconds, events
FROM r, (SELECT unnest([500, 900, 950, 990, 999, 1000]) AS permille) WHERE place * 1000 >= permille * events
GROUP BY source, permille, events
"""
