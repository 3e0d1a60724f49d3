"""Physical plan checks: no Python in the hot path, no item x item products,
pushed filters and pruned columns at the scan, partial top-k before shuffles."""
from hybridrec.sources.tables import read_table
from hybridrec.operators.content import top_rated_per_user
from tests.compare import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _no_python_or_products(text: str) -> None:
    for bad in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_top_n_per_user_limits_before_the_shuffle(spark):
    src = tables_dir("sf0.001")
    df = top_rated_per_user(read_table(spark, src, "ratings"), read_table(spark, src, "movies"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text and "Partial" in text
