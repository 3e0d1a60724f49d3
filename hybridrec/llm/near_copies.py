"""N-gram Jaccard join: documents whose sets of word shingles overlap almost wholly.

Documents meet in tiles, keyed by hashes that similar sets most likely share.
In a tile, ordered by set size, only sets of compatible size are compared, by
bitmaps into which each set is hashed: bits of one set that the other lacks
bound their overlap from above. Pairs that pass are settled exactly, by
intersecting their sorted shingles.

A group of many copies is never spelled out in pairs. Equal sets count as one.
The members of a tile are first compared with a few leaders only, and afterwards
those that are still apart with all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.llm.components import connect
from hybridrec.llm.words import mix, row_slices, split_words, window_hashes
from hybridrec.session import materialize
from hybridrec.sources.tables import table_path

SHINGLE_WORDS = 5
#: Sets link if their intersection is at least this percentage of their union.
THRESHOLD = 80
#: Tiles that each document is in, and least hashes that make up a tile's key. Two sets at the
#: threshold share no tile with a probability of (1 - 0.8**4)**40, under one in a billion.
TILES, HASHES = 40, 4
#: Documents compared at once; larger tiles are split into blocks.
TILE_DOCUMENTS = 2048


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Every text's sorted distinct shingle hashes, A-Z folded; a shorter text is one shingle, an empty one none."""
    words = split_words(texts)
    hashes = words.hashes(lower=True)
    at, shingles = window_hashes(hashes, words.bounds, SHINGLE_WORDS)
    whole = words.sequence_hashes(hashes, words.bounds[:-1], words.bounds[1:])
    bounds, counts = np.searchsorted(at, words.bounds).tolist(), words.counts.tolist()
    sets = []
    for i, n in enumerate(counts):
        own = np.sort(shingles[bounds[i] : bounds[i + 1]]) if n >= SHINGLE_WORDS else whole[i : i + (n > 0)]
        sets.append(own[np.append(True, own[1:] != own[:-1])[: len(own)]])
    return sets


def bitmap_bytes(sizes: np.ndarray) -> np.ndarray:
    """Bytes of the bitmap for sets of the given sizes: 4 to 8 bits an element, a power of two."""
    return np.maximum(32, 1 << np.ceil(np.log2(np.maximum(sizes, 1) / 2)).astype(np.int64))


def fingerprints(sets: list[np.ndarray]) -> np.ndarray:
    """Two 64-bit hashes of every set, whatever its order."""
    sizes = np.array([len(x) for x in sets], np.int64)
    full, prints = np.flatnonzero(sizes), np.zeros((2, len(sets)), np.uint64)
    if len(full):
        flat, first = np.concatenate(sets), (np.cumsum(sizes) - sizes)[full]
        for i in range(2):
            prints[i, full] = np.add.reduceat(mix(flat + np.uint64(i)), first)
    return prints.view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, fingerprint, tile keys and bitmap of every text's shingle set."""
    factors = mix(np.arange(1, TILES * HASHES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    for batch in batches:
        for rows in row_slices(batch):
            sets = shingle_sets(rows["text"])
            sizes = np.array([len(x) for x in sets])
            flat, full = np.concatenate(sets), np.flatnonzero(sizes)
            first = (np.cumsum(sizes) - sizes)[full]
            keys = np.zeros((len(rows), TILES), np.uint64)
            if len(full):
                high = (flat >> np.uint64(32)).astype(np.uint32)
                for i, factor in enumerate(factors):
                    least = np.minimum.reduceat(high * factor, first).astype(np.uint64)
                    keys[full, i // HASHES] = mix(keys[full, i // HASHES] + least + np.uint64(i))
            width = bitmap_bytes(sizes)
            begin = np.cumsum(width) - width
            bits = np.zeros(int(width.sum()) * 8, np.uint8)
            bits[np.repeat(begin * 8, sizes) + (flat & np.repeat(width * 8 - 1, sizes).astype(np.uint64)).astype(np.int64)] = 1
            packed = np.packbits(bits, bitorder="little")
            tiles = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum((sizes > 0) * TILES)).astype(np.int32)), pa.array(keys[full].ravel().view(np.int64)))
            bitmaps = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(np.append(begin, len(packed)).astype(np.int32)), pa.py_buffer(packed)])
            yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["text_hash"], pa.array(sizes.astype(np.int64)), *map(pa.array, fingerprints(sets)), tiles, bitmaps],
                                             ["doc_id", "text_hash", "n_shingles", "print1", "print2", "tiles", "bitmap"])


def _overlap_bounds(sizes: np.ndarray, bitmaps: pa.Array, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The most elements that sets ``a`` and ``b`` (the larger ones) can share, by their bitmaps."""
    _, offsets, data = bitmaps.buffers()
    words = np.frombuffer(data, np.uint64)
    begin = np.frombuffer(offsets, np.int32)[bitmaps.offset :][: len(bitmaps)].astype(np.int64) // 8
    width = bitmap_bytes(sizes) // 8
    most = np.zeros(len(a), np.int64)
    for size in np.unique(width[a]):
        now = np.flatnonzero(width[a] == size)
        for part in np.array_split(now, 1 + len(now) * int(size) // (1 << 20)):
            column = np.arange(size)
            left, right = (words[begin[x[part]][:, None] + column] for x in (a, b))
            # a bitmap twice as wide folds onto the smaller one's width
            wide = np.flatnonzero(width[b[part]] > size)
            right[wide] |= words[begin[b[part][wide]][:, None] + column + size]
            only = [np.bitwise_count(x & ~y).sum(1, dtype=np.int64) for x, y in ((left, right), (right, left))]
            most[part] = np.minimum(sizes[a[part]] - only[0], sizes[b[part]] - only[1])
    return most


def _pairs_to_settle(rows: pa.Table, low: np.ndarray, high: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs of rows may link, and the bound on similarity of those. ``low`` are the smaller sets."""
    sizes = rows["n_shingles"].to_numpy()
    fit = np.flatnonzero(100 * sizes[low] >= threshold * sizes[high])
    most = _overlap_bounds(sizes, rows["bitmap"].combine_chunks(), low[fit], high[fit])
    union = sizes[low[fit]] + sizes[high[fit]] - most
    near = 100 * most >= threshold * union
    return fit[near], most[near] / union[near]


def _spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each of ``first`` on, as many as ``counts`` says."""
    return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _led_pairs(rows: pa.Table, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that tie the members of each tile to a few leaders. Rows are ordered by tile, then size.

    The first member without a leader becomes one and is compared with all
    members, so the work is leaders times members. Every member that may link
    with another is in a pair; a member that a later leader is nearer to is
    tied to both.
    """
    cell, node = rows["cell"].to_numpy(), rows["node"].to_numpy()
    first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])[: len(cell)])
    counts = np.diff(np.append(first, len(cell)))
    tile = np.repeat(np.arange(len(first)), counts)
    free, leads, best = np.ones(len(cell), bool), np.zeros(len(cell), bool), np.zeros(len(cell))
    found, waiting = [(np.empty(0, np.int64),) * 2], np.lexsort((node, tile))
    while len(waiting := waiting[free[waiting]]):
        now = waiting[np.append(True, tile[waiting[1:]] != tile[waiting[:-1]])]
        leads[now], free[now] = True, False
        leader, member = np.repeat(now, counts[tile[now]]), _spread(first[tile[now]], counts[tile[now]])
        # earlier leaders were compared with this one when they led
        other = ~leads[member]
        leader, member = leader[other], member[other]
        near, weight = _pairs_to_settle(rows, np.minimum(leader, member), np.maximum(leader, member), threshold)
        leader, member = leader[near], member[near]
        order = np.lexsort((node[member], -weight, leader))
        strongest = np.zeros(len(order), bool)
        strongest[order[np.append(True, leader[order[1:]] != leader[order[:-1]])[: len(order)]]] = True
        chosen = strongest | (weight > best[member])
        found.append((leader[chosen], member[chosen]))
        best[member] = np.maximum(best[member], weight)
        free[member] = False
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _pairs_apart(rows: pa.Table, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of an asking and another member of a cell that may link and have different labels. Rows are ordered by cell, then size."""
    cell, node, label, asks = (rows[c].to_numpy() for c in ("cell", "node", "label", "asks"))
    first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])[: len(cell)])
    counts = np.diff(np.append(first, len(cell)))
    tile = np.repeat(np.arange(len(first)), counts)
    asking, found = np.flatnonzero(asks), [(np.empty(0, np.int64),) * 2]
    ends = np.cumsum(counts[tile[asking]])
    for part in np.split(asking, np.flatnonzero(np.diff(ends // (1 << 20))) + 1):
        left, right = np.repeat(part, counts[tile[part]]), _spread(first[tile[part]], counts[tile[part]])
        other = ~asks[right] & (label[left] != label[right])
        left, right = left[other], right[other]
        near, _ = _pairs_to_settle(rows, np.minimum(left, right), np.maximum(left, right), threshold)
        found.append((left[near], right[near]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup rows that are ordered by tile so that no tile is cut."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        tile = batch["cell"].to_numpy()
        if len(tile) and (not rest or tile[-1] != rest[0]["cell"][0].as_py()):
            last = int(np.flatnonzero(tile != tile[-1])[-1]) + 1 if tile[0] != tile[-1] else 0
            if rest or last:
                yield pa.Table.from_batches([*rest, batch.slice(0, last)])
            rest, batch = [], batch.slice(last)
        if len(batch):
            rest.append(batch)
    if rest:
        yield pa.Table.from_batches(rest)


def _tile_members(sets: DataFrame) -> DataFrame:
    """The tiles that several sets share, as (node, tile, members, least)."""
    places = sets.select("node", F.explode("tiles").alias("tile"))
    shared = places.groupBy("tile").agg(F.count("*").alias("members"), F.min("node").alias("least")).where("members > 1")
    return places.join(shared, "tile")


def _blocks(members: Column) -> Column:
    """Blocks that so many members of a tile are dealt to."""
    return F.ceil(members / TILE_DOCUMENTS).cast("int")


def _compare(rows: DataFrame, sets: DataFrame, pairs_of: Callable[[pa.Table, int], tuple[np.ndarray, np.ndarray]], threshold: int) -> DataFrame:
    """The pairs (a, b) of nodes that ``pairs_of`` finds in the cells of ``rows``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in _whole_tiles(batches):
            a, b = (cells["node"].to_numpy()[x] for x in pairs_of(cells, threshold))
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return (rows.join(sets.select("node", "n_shingles", "bitmap"), "node").repartition("cell")
            .sortWithinPartitions("cell", "n_shingles", "node").mapInArrow(compare, "a long, b long").distinct())


def _likely_pairs(members: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Pairs that most likely hold each tile together. Blocks of a large tile have its least node in common, which leads in all of them."""
    blocks = _blocks(F.col("members"))
    own = F.array(F.pmod(F.xxhash64("node"), blocks).cast("int"))
    block = F.explode(F.when(F.col("node") == F.col("least"), F.sequence(F.lit(0), blocks - 1)).otherwise(own))
    rows = members.select("node", "tile", "members", block.alias("block"))
    return _compare(rows.select("node", F.when(_blocks(F.col("members")) == 1, F.col("tile")).otherwise(F.xxhash64("tile", "block")).alias("cell")),
                    sets, _led_pairs, threshold)


def _pairs_between(members: DataFrame, sets: DataFrame, roots: DataFrame, threshold: int) -> DataFrame:
    """All pairs of a tile that may link and are still apart by ``roots``.

    Tiles in one piece are left out. In the others, all members outside the
    largest piece ask all members, in pairs of blocks.
    """
    labelled = members.join(roots, "node", "left").select("node", "tile", F.coalesce("root", "node").alias("label"))
    pieces = labelled.groupBy("tile", "label").agg(F.count("*").alias("n"))
    split = (pieces.groupBy("tile").agg(F.count("*").alias("pieces"), F.sum("n").alias("members"), F.max(F.struct("n", "label")).alias("largest"))
             .where("pieces > 1").select("tile", "members", F.col("members") - F.col("largest.n"), F.col("largest.label")).toDF("tile", "members", "apart", "main"))
    rows = labelled.join(split, "tile")

    def dealt(rows: DataFrame, asks: bool) -> DataFrame:
        own, other = ("apart", "members") if asks else ("members", "apart")
        block = F.pmod(F.xxhash64("node"), _blocks(F.col(own))).cast("int").alias("own")
        rows = rows.select("node", "label", "tile", block, F.explode(F.sequence(F.lit(0), _blocks(F.col(other)) - 1)).alias("other"))
        return rows.select("node", "label", F.xxhash64("tile", *(("own", "other") if asks else ("other", "own"))).alias("cell"), F.lit(asks).alias("asks"))

    return _compare(dealt(rows.where("label <> main"), True).union(dealt(rows, False)), sets, _pairs_apart, threshold)


def _nodes(pairs: DataFrame) -> DataFrame:
    """Every ``node`` that is in a pair."""
    return pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()


def _shingles(documents: DataFrame, sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """The sorted shingles of every set in ``nodes``, read again from one of its documents."""
    wanted = nodes.join(sets.select("node", "first.*"), "node")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # rows that repeat give the same set
        for batch in batches:
            for rows in row_slices(batch):
                new = [i for i, node in enumerate(rows["node"].to_pylist()) if not (node in seen or seen.add(node))]
                rows = rows.take(pa.array(new, pa.int64()))
                if not len(rows):
                    continue
                yield pa.RecordBatch.from_arrays([rows["node"], pa.array([x.tobytes() for x in shingle_sets(rows["text"])], pa.binary())], ["node", "shingles"])

    return documents.join(wanted, ["doc_id", "text_hash"]).select("text", "node").mapInArrow(gather, "node long, shingles binary")


def _settle(pairs: DataFrame, shingles: DataFrame, threshold: int) -> DataFrame:
    """The pairs whose exact similarity reaches the threshold."""
    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = np.zeros(len(batch), bool)
            for i, (x, y) in enumerate(zip(batch["left"], batch["right"], strict=True)):
                x, y = (np.frombuffer(side.as_buffer(), np.uint64) for side in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                links[i] = 100 * common >= threshold * (len(x) + len(y) - common)
            yield batch.select(["a", "b"]).filter(pa.array(links))

    left, right = (shingles.select(F.col("node").alias(node), F.col("shingles").alias(side)) for node, side in (("a", "left"), ("b", "right")))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(intersect, "a long, b long")


def group_near_copies(documents: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Join every document with all whose shingle sets are similar enough, directly or through others.

    Returns ``doc_id``, ``n_shingles`` (distinct shingles) and
    ``component_id``, the least ``doc_id`` reachable by links, itself
    included. Null, empty and blank texts have no shingles and link with
    nothing. Repeated rows link like other copies. A null ``doc_id`` comes
    after all others and stays null where it is alone. Other columns are left
    out.
    """
    if not 80 <= threshold <= 100:
        raise ValueError("tiles are laid out for thresholds from 80 to 100")
    last = F.lit((1 << 63) - 1)
    documents = documents.select(F.coalesce("doc_id", last).alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    signed = materialize(documents.mapInArrow(
        _signatures, "doc_id long, text_hash long, n_shingles long, print1 long, print2 long, tiles array<long>, bitmap binary"), "shingle-signatures")
    key = ["n_shingles", "print1", "print2"]
    sets = materialize(signed.where("n_shingles > 0").groupBy(*key)
                       .agg(F.min(F.struct("doc_id", "text_hash")).alias("first"), F.first("tiles").alias("tiles"), F.first("bitmap").alias("bitmap"))
                       .withColumn("node", F.monotonically_increasing_id()), "shingle-sets")
    members = materialize(_tile_members(sets), "tile-members")
    pairs = materialize(_likely_pairs(members, sets, threshold), "likely-pairs")
    shingles = materialize(_shingles(documents, sets, _nodes(pairs)), "shingles")
    links = materialize(_settle(pairs, shingles, threshold), "links")
    roots = connect(links)
    # what the leaders leave apart is compared in full
    pairs = materialize(_pairs_between(members, sets, roots, threshold), "pairs-apart")
    if not pairs.isEmpty():
        others = materialize(_nodes(pairs).join(shingles, "node", "left_anti"), "nodes-apart")
        if not others.isEmpty():
            shingles = shingles.union(materialize(_shingles(documents, sets, others), "shingles"))
        roots = connect(links.union(materialize(_settle(pairs, shingles, threshold), "links")))

    grouped = sets.select(*key, "first", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = grouped.groupBy("root").agg(F.min("first.doc_id").alias("component_id"))
    components = grouped.join(least, "root").select(*key, "component_id")
    return (signed.select("doc_id", *key).join(components, key, "left")
            .select(F.nullif("doc_id", last).alias("doc_id"), "n_shingles", F.nullif(F.coalesce("component_id", "doc_id"), last).alias("component_id")))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to; see :func:`group_near_copies`."""
    return group_near_copies(spark.read.parquet(table_path(tables_dir, "documents")))
