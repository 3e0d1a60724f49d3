"""Removal of passages that repeat anywhere in the corpus.

A window of consecutive words is removed where the same words also start
earlier. Most windows occur once, so a count-min sketch sorts them out first.
Each partition counts its own part, the merged sketch overestimates every
count, and only windows estimated to repeat are then grouped exactly. No
repeated window is lost, and few others are shuffled.

The sketch counts anchors instead of windows: the runs of a few words that
have the least hash of some window. Equal windows have equal anchors, so a
window is at most as frequent as its anchor, and there are far fewer of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.llm.words import Words, mix, row_slices, split_words, window_hashes
from hybridrec.sources.tables import table_path

WINDOW = 20
ANCHOR = 8
#: Bytes of text for each counter in a row of the sketch. A counter is one bit once merged, and about one in
#: four counts an anchor.
COUNTER_BYTES = 16
#: Counters in a row, at most: 256 MB for two rows, which are broadcast. A corpus of over some 20 GB of text
#: has more anchors than that, and the filter passes more windows on to exact grouping; the result stays the same.
MOST_COUNTERS = 1 << 30
#: Counters in a segment, the unit in which partial sketches are merged.
SEGMENT = 1 << 16
SKETCH_ROWS = 2
#: Anchors that a task gathers before it hands on a partial sketch.
FLUSH_ANCHORS = 2 << 20


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Least or greatest value of every ``width`` consecutive ones."""
    reach = 1
    while reach * 2 <= width:
        values, reach = pick(values[:-reach], values[reach:]), reach * 2
    return pick(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def find_anchors(hashes: np.ndarray, width: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The anchor hash of every window over consecutive words, and those of all places that anchor a window.

    Every place that ties for a window's least hash counts, so that an anchor's
    count is never below that of a window it stands for.
    """
    size = min(ANCHOR, width)
    if len(hashes) < width:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    _, runs = window_hashes(hashes, np.array([0, len(hashes)]), size)
    span = width - size + 1
    least = _sliding(runs, span, np.minimum)
    edge = np.zeros(span - 1, np.uint64)
    reached = _sliding(np.concatenate((edge, least, edge)), span, np.maximum)
    return least, runs[runs == reached]


def _counters(anchors: np.ndarray, counters: int) -> Iterator[np.ndarray]:
    """Where each row of the sketch counts the anchors."""
    for row in range(SKETCH_ROWS):
        yield (mix(anchors + np.uint64(row + 1)) & np.uint64(counters - 1)) + np.uint64(row * counters)


def build_sketch(documents: DataFrame, width: int, counters: int) -> np.ndarray:
    """One bit per counter, set if it counted two anchors or more; see the module's text."""
    segment = min(SEGMENT, counters)

    def partial(anchors: list[np.ndarray]) -> pa.RecordBatch:
        at = np.sort(np.concatenate(list(_counters(np.concatenate(anchors), counters))))
        # two equal entries say "twice or more"; further ones add nothing
        at = at[np.append([True, True], at[2:] != at[:-2])[: len(at)]]
        first = np.flatnonzero(np.append(True, np.diff(at // np.uint64(segment)) > 0)[: len(at)])
        ends = np.append(first[1:], len(at))
        low = (at % np.uint64(segment)).astype("<u2")
        return pa.RecordBatch.from_arrays(
            [pa.array((at[first] // np.uint64(segment)).astype(np.int64)), pa.array([low[a:b].tobytes() for a, b in zip(first, ends, strict=True)], pa.binary())],
            ["segment", "counted"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[np.ndarray] = []
        for batch in batches:
            for rows in row_slices(batch):
                words = split_words(rows["text"])
                gathered.append(find_anchors(words.hashes(), width)[1])
                if sum(map(len, gathered)) >= FLUSH_ANCHORS:
                    yield partial(gathered)
                    gathered = []
        if gathered:
            yield partial(gathered)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counted in zip(batch["segment"].to_pylist(), batch["counted"].to_pylist(), strict=True):
                if at not in once:
                    once[at], twice[at] = np.zeros(segment, bool), np.zeros(segment, bool)
                low = np.frombuffer(counted, "<u2")
                twice[at][low[once[at][low]]] = True
                twice[at][low[1:][low[1:] == low[:-1]]] = True
                once[at][low] = True
        found = [at for at in twice if twice[at].any()]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array([np.packbits(twice[at], bitorder="little").tobytes() for at in found], pa.binary())],
                                         ["segment", "repeated"])

    schema = "segment long, {} binary"
    parts = documents.select("text").mapInArrow(count, schema.format("counted"))
    merged = parts.repartition(64, "segment").mapInArrow(merge, schema.format("repeated"))
    sketch = np.zeros(SKETCH_ROWS * counters // 8, np.uint8)
    for at, bits in merged.collect():
        sketch[at * segment // 8 : (at + 1) * segment // 8] = np.frombuffer(bits, np.uint8)
    return sketch


def maybe_repeated(sketch: np.ndarray, hashes: np.ndarray, width: int) -> np.ndarray:
    """For every window over consecutive words, whether the sketch has seen its anchor twice."""
    anchors, _ = find_anchors(hashes, width)
    new = np.append(True, anchors[1:] != anchors[:-1])[: len(anchors)]  # neighbours mostly share one
    told = np.ones(int(new.sum()), bool)
    for at in _counters(anchors[new], len(sketch) * 8 // SKETCH_ROWS):
        told &= (sketch[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return told[np.cumsum(new) - 1]


def _suspects(words: Words, sketch: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and two independent hashes of every window that the sketch lets through."""
    hashes = words.hashes()
    at, first = window_hashes(hashes, words.bounds, width)
    told = maybe_repeated(sketch, hashes, width)[at]
    at = at[told]
    # the second hash only needs the windows that are left
    _, second = window_hashes(mix(hashes + np.uint64(0xA5A5A5A5)), np.array([0, len(hashes)]), width)
    return at, first[told], (second[at] >> np.uint64(33)).astype(np.int32) if len(second) else np.empty(0, np.int32)


def sketch_size(documents: DataFrame) -> int:
    """Counters for a row of the sketch, a power of two that grows with the corpus."""
    size = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    return min(max(1 << 16, 1 << (size // COUNTER_BYTES).bit_length()), MOST_COUNTERS)


def remove_repeats(documents: DataFrame, width: int = WINDOW, counters: int | None = None) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or sooner in the
    same one. Windows are judged on the input, not on what is left. Returns
    all columns, ``text`` as the kept words joined by single spaces, and
    ``n_words`` and ``n_removed`` (replacing columns of these names). Texts
    shorter than a window stay whole; null texts become empty. Rows that share
    a ``doc_id`` are taken as one document's and keep what is first in it; a
    null ``doc_id`` comes after all others.

    Windows are compared by 95 bits of hash. ``counters`` sets the size of the
    sketch, by default that of :func:`sketch_size`.
    """
    counters = counters or sketch_size(documents)
    if width < 2 or counters & (counters - 1) or counters < 8:
        raise ValueError("width has to be 2 or more, and counters a power of two from 8")
    spark = documents.sparkSession
    documents = documents.drop("n_words", "n_removed")
    shared = spark.sparkContext.broadcast(build_sketch(documents, width, counters))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch):
                words = split_words(rows["text"])
                at, first, second = _suspects(words, shared.value, width)
                ids = rows["doc_id"].take(pa.array(np.searchsorted(words.bounds, at, "right") - 1))
                yield pa.RecordBatch.from_arrays([pa.array(first.view(np.int64)), pa.array(second), ids], ["first", "second", "doc_id"])

    last = F.lit((1 << 63) - 1)
    owners = (documents.select(F.coalesce("doc_id", last).alias("doc_id"), "text").mapInArrow(suspects, "first long, second int, doc_id long")
              .groupBy("first", "second").agg(F.min("doc_id").alias("owner"))
              .groupBy("owner").agg(F.collect_list("first").alias("own_windows")))
    columns = documents.columns
    rows = (documents.select(F.struct("*").alias("document"), F.coalesce("doc_id", last).alias("owner"))
            .join(owners, "owner", "left").select("document", "own_windows"))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([batch["document"].field("text"), batch["document"], batch["own_windows"]], ["text", "document", "own"])
            for rows in row_slices(texts):
                kept, n_words, n_removed = _keep(rows["text"], rows["own"], shared.value, width)
                fields = {name: rows["document"].field(name) for name in columns} | {"text": kept, "n_words": n_words, "n_removed": n_removed}
                yield pa.RecordBatch.from_pydict(fields)

    return rows.mapInArrow(strip, documents.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema)


def _keep(texts: pa.Array, own: pa.Array, sketch: np.ndarray, width: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Texts without repeated windows. ``own`` has, per text, the hashes of windows whose first place is in it."""
    words = split_words(texts)
    at, first, _ = _suspects(words, sketch, width)
    row = np.searchsorted(words.bounds, at, "right") - 1
    # only a window's first place in the text that owns it stays
    key = mix(first + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    owned = own.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    owned = mix(owned + np.repeat(np.arange(len(own)), own.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    unique, place = np.unique(key, return_index=True)
    stays = place[np.isin(unique, owned, assume_unique=True)]
    gone = np.ones(len(at), bool)
    gone[stays] = False

    edges = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(edges, at[gone], 1)
    np.add.at(edges, at[gone] + width, -1)
    kept = np.cumsum(edges[:-1]) == 0
    chosen = np.flatnonzero(kept)
    bounds = np.searchsorted(chosen, words.bounds)
    # every kept word brings one character after it, a space, but for the last of its text
    starts, ends = words.starts[chosen], words.ends[chosen] + 1
    lasts = bounds[1:][np.diff(bounds) > 0] - 1
    ends[lasts] -= 1
    mask = np.zeros(len(words.data) + 1, np.int8)
    mask[starts] += 1
    np.subtract.at(mask, ends, 1)
    data = words.data.copy()
    data[ends[np.isin(np.arange(len(ends)), lasts, invert=True)] - 1] = 32
    data = data[np.cumsum(mask[:-1], dtype=np.int8) > 0]
    sizes = np.concatenate(([0], np.cumsum(ends - starts)))
    text = pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(sizes[bounds].astype(np.int32)), pa.py_buffer(data)])
    return text, pa.array(words.counts.astype(np.int64)), pa.array(words.counts - np.diff(bounds))


def repeat_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without repeated passages: word counts and the SHA-256 digest of the kept text."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return remove_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
