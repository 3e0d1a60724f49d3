import math
import random

from pyspark.sql import functions as F

from hybridrec.operators.similarity import approx_similar_items, similar_items, similar_to_title
from hybridrec.operators.tfidf import genre_idf, genre_tokens, item_genre_tfidf
from tests import fixtures


def test_idf_and_unit_weights(spark):
    idf = {r.term: r.idf for r in genre_idf(genre_tokens(fixtures.items(spark))).collect()}
    assert round(idf["action"], 6) == 1.587787 and round(idf["drama"], 6) == 1.81093
    assert round(idf["film"], 6) == 2.504077 and "no" not in idf
    w = {(r.item_id, r.term): r.weight for r in item_genre_tfidf(fixtures.items(spark)).collect()}
    assert round(w[(1, "action")], 6) == 0.526925 and round(w[(5, "drama")], 6) == 0.455297
    assert not any(i == 8 for i, _ in w)


def _nearest(df):
    return {r.item_id: (r.neighbor_id, round(r.score, 6)) for r in df.where("rank = 1").collect()}


def test_nearest_item_with_self_excluded(spark):
    got = _nearest(similar_items(fixtures.items(spark), k=1))
    assert got == {1: (2, 1.0), 2: (1, 1.0), 3: (1, 1.0), 4: (6, 0.751913), 5: (4, 0.455297),
                   6: (4, 0.751913), 7: (1, 0.0), 8: (1, 0.0)}


def test_drop_first_can_return_the_seed(spark):
    got = _nearest(similar_items(fixtures.items(spark), k=1, self_match="drop_first"))
    assert got[2] == (2, 1.0) and got[1] == (2, 1.0) and got[8] == (2, 0.0)


def test_without_padding_only_positive_scores(spark):
    got = _nearest(similar_items(fixtures.items(spark), k=1, pad=False))
    assert 7 not in got and 8 not in got and len(got) == 6


def _brute_force(items, k, drop_first=False):
    """Brute force: all pairs, stable order by rounded score then id."""
    n = len(items)
    toks = {}
    import re
    for i, _, g in items:
        toks[i] = [t for t in re.findall(r"[^\W]{2,}", (g or "").lower()) if t != "no"]
    df = {}
    for ts in toks.values():
        for t in set(ts):
            df[t] = df.get(t, 0) + 1
    vec = {}
    for i, ts in toks.items():
        raw = {}
        for t in ts:
            raw[t] = raw.get(t, 0) + math.log((1 + n) / (1 + df[t])) + 1
        norm = math.sqrt(sum(v * v for v in raw.values())) or 1.0
        vec[i] = {t: v / norm for t, v in raw.items()}
    out = {}
    for i in toks:
        scores = [(j, sum(w * vec[j].get(t, 0.0) for t, w in vec[i].items())) for j in toks if drop_first or j != i]
        scores.sort(key=lambda p: (-round(p[1], 9), p[0]))
        ranked = scores[1:k + 1] if drop_first else scores[:k]
        out[i] = [(j, round(s, 6)) for j, s in ranked]
    return out


def test_random_catalogs_match_brute_force(spark):
    rng = random.Random(7)
    labels = ["Action", "Drama", "Sci-Fi", "Film-Noir", "Comedy", "(no genres listed)", "", None, "drama"]
    items = []
    for i in range(1, 61):
        g = rng.choice(labels)
        if g and rng.random() < 0.6:
            g = "|".join(rng.sample(labels[:5], rng.randint(1, 3)))
        items.append((i * 3, f"T{i % 7}", g))
    movies = spark.createDataFrame(items, fixtures.ITEMS_SCHEMA)
    for drop_first in (False, True):
        want = _brute_force(items, 4, drop_first)
        got = {}
        for r in similar_items(movies, 4, "drop_first" if drop_first else "exclude").collect():
            got.setdefault(r.item_id, []).append((r.rank, r.neighbor_id, round(r.score, 6)))
        got = {i: [(j, s) for _, j, s in sorted(v)] for i, v in got.items()}
        assert got == want


def test_more_like_this_lists_each_item_with_the_title(spark):
    rows = similar_to_title(fixtures.items(spark), k=2).where(F.col("query_title") == "Echo (1994)").collect()
    assert sorted({r.seed_id for r in rows}) == [5, 6]
    assert len(rows) == 4 and all(r.title is not None for r in rows)


def test_more_like_this_for_given_titles_only(spark):
    titles = spark.createDataFrame([("Echo (1994)",), ("echo (1994)",), ("Nowhere",)], "title string")
    rows = similar_to_title(fixtures.items(spark), k=1, titles=titles).collect()
    assert sorted((r.seed_id, r.item_id) for r in rows) == [(5, 4), (6, 4)]


def test_approximate_scores_are_exact_and_recall_is_high(spark):
    rng = random.Random(3)
    labels = ["Action", "Drama", "Sci-Fi", "Film-Noir", "Comedy", "War", "Western", "Crime"]
    items = [(i, f"T{i}", "|".join(rng.sample(labels, rng.randint(1, 4)))) for i in range(1, 121)]
    movies = spark.createDataFrame(items, fixtures.ITEMS_SCHEMA)
    exact = {(r.item_id, r.neighbor_id): r.score for r in similar_items(movies, 120).collect()}
    top = sum(r.score for r in similar_items(movies, 10).collect())
    approx = approx_similar_items(movies, 10).collect()
    for r in approx:
        assert abs(exact[(r.item_id, r.neighbor_id)] - r.score) < 1e-9
    assert sum(r.score for r in approx) >= 0.95 * top
    rows = {}
    for r in approx:
        rows[r.item_id] = rows.get(r.item_id, 0) + 1
    positive = {}
    for (i, j), score in exact.items():
        positive[i] = positive.get(i, 0) + (score > 0)
    assert all(rows.get(i, 0) == 10 for i, p in positive.items() if p >= 10)


def test_more_like_this_passes_on_the_neighbour_rule(spark):
    rows = similar_to_title(fixtures.items(spark), k=1, self_match="drop_first").collect()
    assert (2, 2) in {(r.seed_id, r.item_id) for r in rows}
