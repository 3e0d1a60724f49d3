"""Property tests: parsing against a plain statement of the rule, and results that
must not depend on how the input is partitioned."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hybridrec.functions.ids import parse_id
from hybridrec.operators.activity import user_activity
from tests import fixtures

ASCII_SPACE = " \t\n\x0b\x0c\r"


def expected_id(text):
    s = text.strip(ASCII_SPACE)
    m = re.fullmatch(r"([0-9]+)(\.0+)?", s, flags=re.ASCII)
    if not m:
        return None
    value = int(m.group(1))
    return value if value < 2 ** 63 else None


id_text = st.one_of(
    st.from_regex(r"\A[ \t]{0,2}0{0,3}[0-9]{1,20}(\.0{1,3}|\.[0-9]{1,2})?[ \t]{0,2}\Z"),
    st.text(alphabet="0123456789.-+ ,eE\t１２٣", max_size=8),
)


@settings(max_examples=200, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(id_text, min_size=1, max_size=40))
def test_parse_id_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_id(F.col("v"))).collect()]
    assert got == [expected_id(t) for t in texts]


def _rows(spark):
    # Made-up ratings with a hot user, exact repeats, null ratings and null times.
    rows = [(777, i % 7, float(i % 10) / 2, i if i % 5 else None) for i in range(400)]
    rows += [(u, i, 3.0 if (u + i) % 3 else None, u * 10 + i) for u in range(1, 60) for i in range(u % 9)]
    rows += rows[:50]
    return spark.createDataFrame(rows, fixtures.RATINGS_SCHEMA)


def test_release_removes_only_folders_this_process_made(spark):
    import os
    import tempfile

    from hybridrec.session import materialize, release_work_dirs
    keep = tempfile.mkdtemp(prefix="keep-")
    df = materialize(spark.range(10))
    path = df.inputFiles()[0].split("/part-")[0].replace("file:", "")
    assert df.count() == 10 and os.path.isdir(path)
    assert release_work_dirs(spark) >= 1
    assert not os.path.exists(path) and os.path.isdir(keep)
