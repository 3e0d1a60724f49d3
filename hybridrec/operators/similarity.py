"""k-nearest catalog items by cosine of genre TF-IDF vectors.

Items with the same token multiset (their *signature*) have the same vector,
so neighbours are searched between signatures and then expanded to items.

A signature is one row with its whole vector, so a pair is scored where its two
rows meet. Two passes find each seed's neighbours without pairing all signatures
that share a term:

1. A seed meets some signatures that share two of its three heaviest terms. The
   score ``s`` of the ``k + 1``-th best item among them is what others have to beat.
2. Vectors have unit length, so terms that make up less than ``s`` of the seed's
   own length can't bring a score of ``s`` by themselves (Bayardo, Ma and Srikant,
   2007). The seed's commonest terms are left out as far as that holds, and it
   meets all signatures that share one of the rest, mostly its rarest term only.

The approximate search asks others to beat ``s`` by a margin, and leaves out more.

Candidate signatures expand to their ``k + 1`` lowest member ids; padding
adds the catalog's lowest ids at score 0 (items sharing no term).  Ranks order
by score rounded to nine decimals, descending, then item id ascending, so
equal vectors tie exactly.  Every top-k is a ``row_number`` filter, which
Spark plans as a partial group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hybridrec.operators.skew import hot_keys, salted_join
from hybridrec.operators.tfidf import genre_idf, genre_tokens, term_weights
from hybridrec.session import materialize

SCORE_DECIMALS = 9
# Seeds that read the same term in one task, at most, before they are spread over several.
PAIRS_PER_SALT = 10_000
# Signatures with the same two terms that the first pass looks at, per neighbour asked for.
PROBES = 4

def _ranked(df: DataFrame, partition: str, score: str, item: str, limit: int, rank_col: str = "rank") -> DataFrame:
    order = Window.partitionBy(partition).orderBy(F.round(F.col(score), SCORE_DECIMALS).desc(), F.col(item).asc())
    return df.withColumn(rank_col, F.row_number().over(order)).where(F.col(rank_col) <= limit)


def _signatures(tokens: DataFrame) -> DataFrame:
    """``item_id, signature``: the sorted token list, repeats kept, as one string."""
    return tokens.select("item_id", F.array_join(F.array_sort("tokens"), " ").alias("signature"))


def signature_table(item_sig: DataFrame, idf: DataFrame, depth: int) -> DataFrame:
    """One stored row per signature: ``sig`` (its lowest item id), ``signature``, ``members`` (its
    ``depth`` lowest item ids), ``vector`` (its terms, rarest first, with their unit TF-IDF weights) and
    ``weights`` (the same by term); the last two are null without tokens."""
    members = (_ranked(item_sig.withColumn("zero", F.lit(0.0)), "signature", "zero", "item_id", depth)
               .groupBy("signature").agg(F.array_sort(F.collect_list("item_id")).alias("members")))
    tokens = item_sig.select("signature").distinct().withColumn("tokens", F.filter(F.split("signature", " "), lambda t: t != ""))
    vectors = (term_weights(tokens, idf, key="signature").join(idf.select("term", "df"), "term").groupBy("signature")
               .agg(F.sort_array(F.collect_list(F.struct("df", "term", "weight"))).alias("vector")))
    weights = F.map_from_entries(F.transform("vector", lambda x: F.struct(x.term, x.weight)))
    return materialize(members.join(vectors, "signature", "left")
                       .select(F.col("members")[0].alias("sig"), "signature", "members", "vector", weights.alias("weights")))


def _dealt_out(seeds: DataFrame) -> DataFrame:
    """Seeds spread over all cores. A few megabytes of them make millions of pairs, so their size doesn't tell the work."""
    return seeds.repartition(2 * seeds.sparkSession.sparkContext.defaultParallelism, "sig")


def _score() -> Column:
    """Cosine of the seed's ``vector`` and the target's ``weights``, with terms added up in the seed's order."""
    return F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.weight * F.coalesce(F.try_element_at("weights", x.term), F.lit(0.0)))


def _heavy_pairs() -> Column:
    """All pairs of a vector's three heaviest terms; its only term twice if it has one."""
    heaviest = F.slice(F.sort_array(F.transform("vector", lambda x: F.struct(x.weight, x.term)), asc=False), 1, 3)
    terms = F.transform(heaviest, lambda x: x.term)
    pairs = F.flatten(F.transform(terms, lambda a: F.transform(F.filter(terms, lambda b: a < b), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    return F.when(F.size("vector") == 1, F.array(F.struct(terms[0].alias("a"), terms[0].alias("b")))).otherwise(pairs)


def _nearby(seeds: DataFrame, table: DataFrame, depth: int) -> DataFrame:
    """First pass: ``sig, target, score`` for each seed and some signatures with two of its heaviest terms, itself included."""
    places = table.select(F.col("sig").alias("target"), "weights", F.explode(_heavy_pairs()).alias("pair"))
    order = Window.partitionBy("pair").orderBy(F.xxhash64("target"), "target")
    few = places.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= PROBES * depth).drop("nth")
    met = _dealt_out(seeds).select("sig", "vector", F.explode(_heavy_pairs()).alias("pair")).join(few, "pair")
    return (met.where("sig <> target").select("sig", "target", _score().alias("score")).distinct()
            .unionByName(seeds.select("sig", F.col("sig").alias("target"), F.lit(1.0).alias("score"))))


def _to_beat(near: DataFrame, table: DataFrame, depth: int) -> DataFrame:
    """``sig, least``: the score that ``depth`` items reach among those a seed has met; 0 if it has met fewer."""
    best_first = Window.partitionBy("sig").orderBy(F.desc("score"), "target").rowsBetween(Window.unboundedPreceding, 0)
    sizes = table.select(F.col("sig").alias("target"), F.size("members").alias("items"))
    return (near.join(sizes, "target").withColumn("so_far", F.sum("items").over(best_first)).groupBy("sig")
            .agg(F.coalesce(F.max(F.when(F.col("so_far") >= depth, F.col("score"))), F.lit(0.0)).alias("least")))


def candidate_scores(seeds: DataFrame, table: DataFrame) -> DataFrame:
    """Second pass: ``sig, target, score`` for every signature that can score ``least`` or more with a seed.

    ``seeds`` has ``sig, vector, least``. A pair that meets under several terms
    is kept under the first one only.
    """
    start = F.struct(F.lit(1.0).alias("left"), F.array().cast("array<string>").alias("terms"))
    # a term is read if it and the commoner ones after it make up ``least`` of the vector's length
    reads = F.aggregate("vector", start, lambda state, x: F.struct(
        (state.left - x.weight * x.weight).alias("left"),
        F.when(state.left >= F.col("least") * F.col("least"), F.array_append(state.terms, x.term)).otherwise(state.terms).alias("terms")),
        lambda state: state.terms)
    wanted = (_dealt_out(seeds).select("sig", "vector", reads.alias("reads")).select("*", F.posexplode("reads").alias("nth", "term"))
              .select("sig", "vector", "term", F.slice("reads", F.lit(1), F.col("nth")).alias("earlier")))
    postings = table.select(F.col("sig").alias("target"), "weights", F.explode(F.map_keys("weights")).alias("term"))
    met = salted_join(wanted, postings, "term", hot=hot_keys(wanted, "term", PAIRS_PER_SALT), rows_per_salt=PAIRS_PER_SALT, spread_by=["sig"])
    return met.where(~F.arrays_overlap("earlier", F.map_keys("weights"))).select("sig", "target", _score().alias("score"))


def _pad(lists: DataFrame, item_sig: DataFrame, depth: int, seeds: DataFrame | None = None) -> DataFrame:
    """Add the catalog's ``depth`` lowest ids at score 0 to every signature's list and re-rank."""
    # The catalog's `depth` lowest ids, as one bounded array (a top-k, then a scalar subquery).
    lowest = (item_sig.select("item_id").orderBy("item_id").limit(depth)
              .agg(F.sort_array(F.collect_list("item_id"))).scalar())
    seeds = item_sig.select("signature").distinct() if seeds is None else seeds
    padding = seeds.select("signature", F.explode(lowest).alias("neighbor_id"), F.lit(0.0).alias("score"))
    merged = (lists.select("signature", "neighbor_id", "score").unionByName(padding)
              .groupBy("signature", "neighbor_id").agg(F.max("score").alias("score")))
    return _ranked(merged, "signature", "score", "neighbor_id", depth, "pos").select("signature", "pos", "neighbor_id", "score")


def search_signatures(table: DataFrame, depth: int, secured: float = 1.0, seeds: DataFrame | None = None) -> DataFrame:
    """The ``depth`` best items of every signature with a vector: ``signature, pos, neighbor_id, score``.

    With ``secured`` below 1 every score is at least that share of the exact
    list's at the same place. ``seeds`` (``signature``) limits the search.
    """
    chosen = table if seeds is None else table.join(seeds, "signature", "left_semi")
    chosen = chosen.where("vector is not null").select("sig", "vector")
    near = materialize(_nearby(chosen, table, depth))
    # scores are compared rounded, so those a trifle below the last one are read as well
    least = F.greatest(F.col("least") / secured - 10.0 ** (1 - SCORE_DECIMALS), F.lit(0.0))
    scores = candidate_scores(chosen.join(_to_beat(near, table, depth), "sig").withColumn("least", least), table)
    if secured < 1:
        scores = scores.unionByName(near).groupBy("sig", "target").agg(F.max("score").alias("score"))
    # no signature outside the best ``depth`` can place an item among them
    best = _ranked(scores, "sig", "score", "target", depth)
    items = best.join(table.select(F.col("sig").alias("target"), "members"), "target").select("sig", "score", F.explode("members").alias("neighbor_id"))
    return (_ranked(items, "sig", "score", "neighbor_id", depth, "pos").join(table.select("sig", "signature"), "sig")
            .select("signature", "pos", "neighbor_id", "score"))


def signature_neighbors(movies: DataFrame, depth: int, pad: bool = True, seeds: DataFrame | None = None,
                        secured: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """``(item_signature, lists)``: each item's signature and the best ``depth`` items for those
    of ``seeds`` (``item_id``) or of every item; the whole catalog defines similarity."""
    tokens = genre_tokens(movies)
    item_sig = materialize(_signatures(tokens))
    table = signature_table(item_sig, genre_idf(tokens), depth)
    seed_sigs = None
    if seeds is not None:
        seed_sigs = item_sig.join(seeds.select("item_id"), "item_id", "left_semi").select("signature").distinct()
    lists = search_signatures(table, depth, secured, seed_sigs)
    return item_sig, _pad(lists, item_sig, depth, seed_sigs) if pad else lists


def _per_item(item_sig: DataFrame, lists: DataFrame, k: int, self_match: str) -> DataFrame:
    """Hand each item its signature's list.  One signature can hold much of the catalog, so busy ones are salted."""
    per_item = salted_join(item_sig, lists, "signature")
    if self_match == "exclude":
        kept = per_item.where(F.col("neighbor_id") != F.col("item_id"))
        ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy("pos")))
    else:
        ranked = per_item.withColumn("rank", F.col("pos") - 1)
    return (ranked.where((F.col("rank") >= 1) & (F.col("rank") <= k))
            .select("item_id", F.col("rank").cast("int").alias("rank"), "neighbor_id", "score"))


def similar_items(movies: DataFrame, k: int = 10, self_match: str = "exclude", pad: bool = True,
                  seeds: DataFrame | None = None) -> DataFrame:
    """The ``k`` nearest catalog items of every catalog item: ``item_id, rank, neighbor_id, score``.

    ``self_match='exclude'`` removes the seed by id; ``'drop_first'`` drops
    whatever ranks first with the seed included (which can leave the seed
    in its own list when an equal-scoring item has a lower id).  With
    ``pad=False`` only items sharing a term are returned.  ``seeds``
    (``item_id``) limits the lists to those items; similarity is still
    defined by the whole catalog.
    """
    if self_match not in ("exclude", "drop_first"):
        raise ValueError(f"self_match must be 'exclude' or 'drop_first', not {self_match!r}")
    if seeds is not None:
        seeds = materialize(seeds.select("item_id").distinct())
    item_sig, lists = signature_neighbors(movies, k + 1, pad, seeds)
    if seeds is not None:
        item_sig = item_sig.join(seeds, "item_id", "left_semi")
    return _per_item(item_sig, lists, k, self_match)


def nearest_by_rule(movies: DataFrame, seeds: DataFrame) -> DataFrame:
    """Each seed's nearest item by both rules for the seed itself: ``item_id, other_id, first_dropped_id``.

    ``other_id`` is the nearest item but the seed; ``first_dropped_id`` is the
    second in the ranking with the seed included, and can be the seed. One
    search serves both. ``seeds`` has ``item_id``.
    """
    seeds = materialize(seeds.select("item_id").distinct())
    item_sig, lists = signature_neighbors(movies, 2, True, seeds)
    item_sig = item_sig.join(seeds, "item_id", "left_semi")
    excluded, dropped = (_per_item(item_sig, lists, 1, rule) for rule in ("exclude", "drop_first"))
    return (excluded.select("item_id", F.col("neighbor_id").alias("other_id"))
            .join(dropped.select("item_id", F.col("neighbor_id").alias("first_dropped_id")), "item_id"))


def similar_to_title(movies: DataFrame, k: int = 10, titles: DataFrame | None = None, self_match: str = "exclude") -> DataFrame:
    """"More like this" by title: each item carrying a searched title is its own seed.

    Returns ``query_title, seed_id, rank, item_id, title, genres, score``.
    ``titles`` (a ``title`` column) lists the titles to search; every catalog
    title when None.  Titles match exactly (case, white space, accents);
    unknown titles give no rows and null titles are not searchable.
    ``self_match`` is that of :func:`similar_items`.
    """
    seeds = movies.where(F.col("title").isNotNull())
    if titles is not None:
        seeds = seeds.join(titles.select("title").distinct(), "title", "left_semi")
    seeds = seeds.select(F.col("item_id").alias("seed_id"), F.col("title").alias("query_title"))
    lists = similar_items(movies, k, self_match, seeds=None if titles is None else seeds.select(
        F.col("seed_id").alias("item_id"))).select(
        F.col("item_id").alias("seed_id"), "rank", F.col("neighbor_id").alias("item_id"), "score")
    return (seeds.join(lists, "seed_id")
            .join(movies, "item_id")
            .select("query_title", "seed_id", "rank", "item_id", "title", "genres", "score"))


def approx_similar_items(movies: DataFrame, k: int = 10, secured: float = 0.95) -> DataFrame:
    """Approximate ``k`` nearest items per catalog item, seed excluded, positive scores only.

    Only signatures that could beat the first finds by more than ``secured``
    allows are read. Returned scores are exact, and each is at least that share
    of the exact list's score at the same rank.
    """
    item_sig, lists = signature_neighbors(movies, k + 1, pad=False, secured=secured)
    return _per_item(item_sig, lists, k, "exclude")
