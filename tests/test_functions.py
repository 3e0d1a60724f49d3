import datetime

from pyspark.sql import functions as F
from hybridrec.functions.ids import parse_epoch_seconds, parse_id, parse_rating
from hybridrec.functions.text import tokenize


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_id_accepts_digits_and_integral_decimals(spark):
    got = _one_col(spark, ["17", " 17 ", "0017", "17.0", "17.000", "\t42\n", "9223372036854775807"], parse_id)
    assert got == [17, 17, 17, 17, 17, 42, 9223372036854775807]


def test_parse_id_tries_patterns_only_on_ids_not_written_plainly(spark):
    ids = spark.createDataFrame([("17",), ("+17",), ("-17",), ("017",)], "v string").select(parse_id(F.col("v")).alias("id"))
    assert [r.id for r in ids.collect()] == [17, None, None, 17]
    plan = ids._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.index("try_cast") < plan.index("rlike")


def test_parse_id_rejects_everything_else(spark):
    bad = ["", " ", "17.5", "-3", "+3", "n/a", "NULL", "-", "１７", "1e3", "17.", ".0", "9223372036854775808", None]
    assert _one_col(spark, bad, parse_id) == [None] * len(bad)


def test_parse_rating(spark):
    got = _one_col(spark, ["4", "4.0", " 3.5", "0.5", "5", "4,5", "five", "NaN", "5.5", "0", "4.25", "", "05.0"],
                   parse_rating)
    assert got == [4.0, 4.0, 3.5, 0.5, 5.0, None, None, None, None, None, None, None, 5.0]


def test_parse_epoch_seconds(spark):
    df = spark.createDataFrame([(v,) for v in ["", "1700000000", "2026-11-13 15:49:49", "yesterday",
                                               "2026-13-45 10:00:00", " 12 "]], "v string")
    value, valid = parse_epoch_seconds(F.col("v"))
    got = [tuple(r) for r in df.select(value, valid).collect()]
    utc = int(datetime.datetime(2026, 11, 13, 15, 49, 49, tzinfo=datetime.timezone.utc).timestamp())
    assert got == [(None, True), (1700000000, True), (utc, True), (None, False), (None, False), (12, True)]


def test_tokenize_splits_on_punctuation_and_drops_stop_words(spark):
    got = _one_col(spark, ["Action|Sci-Fi", "(no genres listed)", "DRAMA|drama", None, "", "Film-Noir | War",
                           "café|x"], tokenize)
    assert got == [["action", "sci", "fi"], ["genres", "listed"], ["drama", "drama"], [], [],
                   ["film", "noir", "war"], ["café"]]


def test_line_breaks_and_near_half_steps_are_not_valid(spark):
    rows = spark.createDataFrame([("17\u0085", "4.00000000000001"), ("17\u2028", "4.0\u0085"), (" 17\n", "4.50")], "id string, rating string")
    got = rows.select(parse_id(F.col("id")).alias("id"), parse_rating(F.col("rating")).alias("rating")).collect()
    assert [tuple(r) for r in got] == [(None, None), (None, None), (17, 4.5)]
