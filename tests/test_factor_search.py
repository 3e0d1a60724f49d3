"""The search for each user's best items against all scores."""

import numpy as np
import pytest

from hybridrec.operators import factor_search


def _vectors(spark, ids, rows):
    return spark.createDataFrame([(int(i), [float(x) for x in row]) for i, row in zip(ids, rows)], "id long, features array<float>")


@pytest.mark.parametrize("spread", [0.0, 0.6])
def test_best_items_equal_brute_force_over_several_blocks(spark, spread):
    rng = np.random.default_rng(5)
    # sixty-fourths, so that scores are exact and many are equal; a zero user and a zero item are among them
    items = np.round(rng.normal(0.5, 0.3, (900, 4)) * np.exp(rng.normal(0, spread, (900, 1))) * 8) / 8
    users = np.round(rng.normal(0.3, 0.5, (130, 4)) * 8) / 8
    users[7], items[11] = 0, 0
    found = factor_search.best_items(_vectors(spark, range(130), users), _vectors(spark, range(1000, 1900), items), 5, block=64).collect()
    scores = users @ items.T
    expected = {(u, rank + 1, 1000 + int(i), scores[u, i]) for u in range(130)
                for rank, i in enumerate(np.lexsort((np.arange(900), -scores[u]))[:5])}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_fewer_items_than_asked_for_and_no_users(spark):
    items = _vectors(spark, [3, 4], [[1.0, 0.0], [0.0, 2.0]])
    users = _vectors(spark, [1], [[1.0, 1.0]])
    assert [tuple(r) for r in factor_search.best_items(users, items, 5).orderBy("rank").collect()] == [(1, 1, 4, 2.0), (1, 2, 3, 1.0)]
    assert factor_search.best_items(users.where("id < 0"), items, 5, block=1).isEmpty()
    assert factor_search.best_items(users, items.where("id < 0"), 5).isEmpty()


def test_short_items_are_not_scored(spark, monkeypatch):
    """The pairs that meet grow with the users, not with users times items, where lengths tell items apart."""
    met = spark.sparkContext.accumulator(0)
    inner = factor_search._best_of_block

    def counting(n):
        best = inner(n)

        def count(users, items):
            met.add(len(users) * len(items))
            return best(users, items)
        return count

    monkeypatch.setattr(factor_search, "_best_of_block", counting)
    items = _vectors(spark, range(2000), [[1 + 5 * (i < 20), 1.0] for i in range(2000)])
    users = _vectors(spark, range(100), [[1.0, 0.5]] * 100)
    assert factor_search.best_items(users, items, 5, block=100).count() == 500
    assert met.value < 100 * 2000 / 5
