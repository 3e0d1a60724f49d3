"""A class-based bigram language model that scores how expected a text is.

Every word belongs to a class, and a text's probability is that of its classes,
each given the one before, times that of each word within its class. The
exchange algorithm finds the classes: a word moves to the class that makes the
training text likeliest. The most frequent words are moved in turn, each seeing
the moves before it, between counts by Spark of the company they keep. They
make the classes what they are. All others change the counts between classes too
little to need turns: Spark tasks move each by its own company alone. Words that
hardly occur have a class by their ending.

Counts of all words are exact. The most frequent ones are broadcast, up to a
fixed number, and the other words of each text are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.llm.words import fold, mix, row_slices, split_words
from hybridrec.session import materialize
from hybridrec.sources.tables import table_path

#: Words that are moved in turn, at most, and the classes that words are sorted into.
FREQUENT_WORDS, LEARNED_CLASSES = 4096, 64
#: Rarer words aren't moved: their company says too little.
MIN_COUNT = 5
#: Classes of such words, by their last two bytes (a power of two).
ENDINGS = 32
ROUNDS = 3
#: Words whose counts are broadcast, at most.
TABLE_WORDS = 1 << 20
#: Weight of a class's own frequency against what follows a class.
SMOOTHING = 20.0

#: The mark after a text's last word; it has a class of its own.
END = np.uint64(0xFFFFFFFFFFFFFFE0)
END_CLASS = LEARNED_CLASSES
CLASSES = LEARNED_CLASSES + 1 + ENDINGS
_GATHER = 4 << 20


def token_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts on end, each text's closed by the end mark, and where each text begins.

    A word's id is a hash, A-Z folded, with its ending's class in the low bits.
    """
    words = split_words(texts)
    last, before = (fold(words.data[at]).astype(np.uint64) for at in (words.ends - 1, np.maximum(words.ends - 2, words.starts)))
    ending = mix(last * np.uint64(256) + before) % np.uint64(ENDINGS)
    ids = words.hashes(lower=True) & ~np.uint64(ENDINGS - 1) | ending
    return np.insert(ids, words.bounds[1:], END), words.bounds + np.arange(len(words.bounds))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct tokens with their counts, a few million tokens at a time."""
    def counted() -> pa.RecordBatch:
        ids, counts = np.unique(np.concatenate(gathered), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), pa.array(counts.astype(np.int64))], ["id", "n"])

    gathered: list[np.ndarray] = []
    for batch in batches:
        for rows in row_slices(batch):
            gathered.append(token_ids(rows["text"])[0])
            if sum(map(len, gathered)) >= _GATHER:
                yield counted()
                gathered = []
    if gathered:
        yield counted()


def _most_frequent(histogram: list, most: int) -> int:
    """The least count at which no more than ``most`` words are at least as frequent."""
    words = 0
    for n, number in sorted(histogram, reverse=True):
        words += number
        if words > most:
            return n + 1
    return 1


def _company(texts: DataFrame, symbols: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """How often each symbol stands before and after each class: an array (2, symbols, classes).

    ``texts`` has the places of tokens in ``symbols``, which says what stands there.
    """
    size, parts = 2 * len(classes) * CLASSES, 16
    shared = texts.sparkSession.sparkContext.broadcast((symbols, classes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (symbols, classes), total = shared.value, np.zeros(size, np.int64)
        for batch in batches:
            for places in batch["places"]:
                found = symbols[np.frombuffer(places.as_buffer(), np.int32)]
                before, after = found[:-1], found[1:]
                total[: size // 2] += np.bincount(before * CLASSES + classes[after], minlength=size // 2)
                total[size // 2 :] += np.bincount(after * CLASSES + classes[before], minlength=size // 2)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(parts)), pa.array([x.tobytes() for x in np.array_split(total, parts)], pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"], strict=True):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()), pa.array([x.tobytes() for x in totals.values()], pa.binary())], ["part", "counts"])

    schema = "part long, counts binary"
    rows = texts.mapInArrow(count, schema).repartition(parts, "part").mapInArrow(add, schema).collect()
    found = b"".join(row["counts"] for row in sorted(rows, key=lambda row: row["part"]))
    return (np.frombuffer(found, np.int64) if found else np.zeros(size, np.int64)).reshape(2, -1, CLASSES)


def exchange(company: np.ndarray, classes: np.ndarray, movable: np.ndarray) -> np.ndarray:
    """Move each word to the class that raises the likelihood of the training text most.

    ``company`` is what :func:`_company` counts under the present ``classes``.
    Words are moved in turn, and each move changes the class counts that later
    ones see; the company of each word is counted anew only before the next call.
    """
    def weight(n: np.ndarray) -> np.ndarray:
        return n * np.log(np.maximum(n, 1))

    classes, company = classes.copy(), company.astype(float)
    pairs = np.zeros((2, CLASSES, CLASSES))
    for side in range(2):
        np.add.at(pairs[side], classes, company[side])
    sizes = pairs.sum(axis=2)
    for word in movable.tolist():
        own, old = company[:, word], classes[word]
        pairs[:, old] -= own
        sizes[:, old] -= own.sum(axis=1)
        targets = pairs[:, :LEARNED_CLASSES]
        gain = (weight(targets + own[:, None]) - weight(targets)).sum(axis=(0, 2))
        gain -= (weight(sizes[:, :LEARNED_CLASSES] + own.sum(axis=1)[:, None]) - weight(sizes[:, :LEARNED_CLASSES])).sum(axis=0)
        new = int(np.argmax(gain))
        pairs[:, new] += own
        sizes[:, new] += own.sum(axis=1)
        classes[word] = new
    return classes


def likeliest_classes(company: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The learned class in whose place each word's company is likeliest.

    ``company`` has a row per word: how often it stands before each class, then
    after each. ``pairs`` (2, classes, classes) has the same for whole classes.
    """
    share = (pairs.sum(axis=1) + 1) / (pairs.sum(axis=(1, 2))[:, None] + CLASSES)
    chance = np.log((pairs + SMOOTHING * share[:, None]) / (pairs.sum(axis=2)[:, :, None] + SMOOTHING))
    return np.argmax(company @ np.concatenate(chance[:, :LEARNED_CLASSES], axis=1).T, axis=1)


def _move_apart(texts: DataFrame, classes: np.ndarray, movable: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """New ``classes`` after each of the ``movable`` places has moved by its own company.

    The company is counted per word and class before it is shuffled, and each
    word is moved by the task that gets its counts.
    """
    shared = texts.sparkSession.sparkContext.broadcast((classes, movable, pairs))
    cells = 2 * CLASSES

    def summed(gathered: list[np.ndarray]) -> pa.RecordBatch:
        keys, times = np.unique(np.concatenate(gathered), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys // cells), pa.array((keys % cells).astype(np.int32)), pa.array(times.astype(np.int64))],
                                          ["place", "cell", "times"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, movable, _ = shared.value
        gathered: list[np.ndarray] = []
        for batch in batches:
            for places in batch["places"]:
                places = np.frombuffer(places.as_buffer(), np.int32).astype(np.int64)
                around = classes[places]
                first, then = np.flatnonzero(movable[places[:-1]]), np.flatnonzero(movable[places[1:]]) + 1
                gathered += [places[first] * cells + around[first + 1], places[then] * cells + CLASSES + around[then - 1]]
                if sum(map(len, gathered)) >= _GATHER // 2:
                    yield summed(gathered)
                    gathered = []
        if gathered:
            yield summed(gathered)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema([("place", pa.int64()), ("cell", pa.int32()), ("times", pa.int64())]))
        place, cell, times = (table[name].to_numpy() for name in table.schema.names)
        order = np.argsort(place, kind="stable")
        place, cell, times = place[order], cell[order], times[order]
        words, first = np.unique(place, return_index=True)
        ends = np.append(first, len(place))
        for at in range(0, len(words), 4096):
            some = slice(ends[at], ends[min(at + 4096, len(words))])
            company = np.zeros((len(words[at : at + 4096]), cells))
            np.add.at(company, (np.searchsorted(words, place[some]) - at, cell[some]), times[some])
            yield pa.RecordBatch.from_arrays([pa.array(words[at : at + 4096]), pa.array(likeliest_classes(company, shared.value[2]))], ["place", "class"])

    moved = (texts.mapInArrow(count, "place long, cell int, times long").repartition("place")
             .mapInArrow(move, "place long, class long").toArrow())
    classes = classes.copy()
    classes[moved["place"].to_numpy()] = moved["class"].to_numpy()
    return classes


@dataclass(frozen=True)
class ClassModel:
    """What scoring needs besides the table of all counts. Logarithms are to base 10."""

    ids: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    transitions: np.ndarray
    #: Number of tokens by class; for endings, with one more for each distinct word and for the unknown one.
    class_sizes: np.ndarray
    tokens: int
    distinct: int


def fit_classes(documents: DataFrame) -> tuple[ClassModel, DataFrame]:
    """Learn from all texts of ``documents``; returns the model and the counts of all words (``id``, ``n``)."""
    spark = documents.sparkSession
    counts = materialize(documents.select("text").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")), "word-counts")
    histogram = [(n, words) for n, words in counts.groupBy("n").count().collect()]
    tokens, distinct = sum(n * words for n, words in histogram), sum(words for _, words in histogram)
    least = _most_frequent(histogram, FREQUENT_WORDS)
    table = counts.where(F.col("n") >= _most_frequent(histogram, TABLE_WORDS)).toArrow()
    ids, n = table["id"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(ids)
    ids, n = ids[order], n[order]
    frequent = ids[n >= least]

    # symbols: frequent words in the order of their ids, then endings
    by_count = np.argsort(-n[n >= least], kind="stable")
    classes = np.concatenate((np.empty(len(frequent), np.int64), END_CLASS + 1 + np.arange(ENDINGS)))
    classes[by_count] = np.arange(len(frequent)) % LEARNED_CLASSES
    classes[np.flatnonzero(frequent == END)] = END_CLASS
    # a token's place is that in the table or, where it has none, behind the table by its ending
    endings = np.concatenate((ids % np.uint64(ENDINGS), np.arange(ENDINGS, dtype=np.uint64))).astype(np.int64)
    symbols = len(frequent) + endings
    symbols[np.flatnonzero(n >= least)] = np.arange(len(frequent))
    shared = spark.sparkContext.broadcast(ids)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = shared.value
        for batch in batches:
            for rows in row_slices(batch):
                stream = np.append(END, token_ids(rows["text"])[0])
                at = np.searchsorted(ids, stream)
                known = ids[np.minimum(at, len(ids) - 1)] == stream if len(ids) else np.zeros(len(stream), bool)
                found = np.where(known, at, len(ids) + (stream % np.uint64(ENDINGS)).astype(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array([found.astype(np.int32).tobytes()], pa.binary())], ["places"])

    texts = materialize(documents.select("text").mapInArrow(places, "places binary"), "token-places")
    movable = by_count[frequent[by_count] != END]
    for _ in range(ROUNDS):
        classes = exchange(_company(texts, symbols, classes), classes, movable)
    pairs = np.zeros((2, CLASSES, CLASSES))
    for side, company in enumerate(_company(texts, symbols, classes)):
        np.add.at(pairs[side], classes, company)
    apart = np.append((n < least) & (n >= MIN_COUNT), np.zeros(ENDINGS, bool))
    own = _move_apart(texts, classes[symbols], apart, pairs)
    after = _company(texts, own, np.arange(CLASSES))[0].astype(float)

    sizes = after.sum(axis=0)
    share = (sizes + 1) / (sizes.sum() + CLASSES)
    transitions = np.log10((after + SMOOTHING * share) / (after.sum(axis=1, keepdims=True) + SMOOTHING))
    rare = counts.where(F.col("n") < least).groupBy(F.pmod("id", F.lit(ENDINGS)).alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    class_sizes = np.concatenate((sizes[: END_CLASS + 1], np.ones(ENDINGS)))
    for row in rare:
        class_sizes[END_CLASS + 1 + row["ending"]] += row["n"] + row["words"]
    own = own[: len(ids)]
    moved = np.flatnonzero((n < least) & (own < END_CLASS))
    np.subtract.at(class_sizes, END_CLASS + 1 + endings[moved], n[moved] + 1)
    return ClassModel(ids, n, own.astype(np.uint8), transitions, class_sizes, tokens, distinct), counts


def score_texts(documents: DataFrame, model: ClassModel, counts: DataFrame) -> DataFrame:
    """Log10 probability of every whole text.

    Returns ``doc_id``, ``n_tokens`` (words and the end mark), ``n_known``
    (those seen in training), ``base_score`` (by word frequencies alone, one
    added to each) and ``score`` (by the class model). Null texts count as
    empty: just the end mark. Repeated rows are scored each, and other columns
    are left out. A text's perplexity is ``pow(10, -score / n_tokens)``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        base = np.log10((model.counts + 1) / (model.tokens + model.distinct + 1))
        within = np.log10((model.counts + (model.classes > END_CLASS)) / model.class_sizes[model.classes])
        for batch in batches:
            for rows in row_slices(batch):
                tokens, bounds = token_ids(rows["text"])
                at = np.minimum(np.searchsorted(model.ids, tokens), max(len(model.ids) - 1, 0))
                found = model.ids[at] == tokens if len(model.ids) else np.zeros(len(tokens), bool)
                classes = END_CLASS + 1 + (tokens % np.uint64(ENDINGS)).astype(np.int64)
                classes[tokens == END] = END_CLASS
                classes[found] = model.classes[at[found]]
                # every text begins after an end mark, its own predecessor's or an imagined one
                plain, classed = np.zeros(len(tokens)), model.transitions[np.append(END_CLASS, classes[:-1]), classes]
                plain[found] = base[at[found]]
                classed[found] += within[at[found]]
                rest = pa.ListArray.from_arrays(pa.array(np.searchsorted(np.flatnonzero(~found), bounds).astype(np.int32)), pa.array(tokens[~found].view(np.int64)))
                first = bounds[:-1]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(np.diff(bounds)), *(pa.array(np.add.reduceat(x, first)) for x in (found.astype(np.int64), plain, classed)), rest],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score", "rest"])

    scored = materialize(documents.select("doc_id", "text").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double, rest array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "scores")
    sizes = F.array(*(F.lit(float(x)) for x in model.class_sizes[END_CLASS + 1 :]))
    n = F.coalesce("n", F.lit(0)) + 1
    rest = (scored.select("row", F.explode("rest").alias("id")).groupBy("row", "id").agg(F.count("*").alias("times"))
            .join(counts, "id", "left").groupBy("row").agg(
                F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more_known"),
                F.sum(F.col("times") * F.log10(n / float(model.tokens + model.distinct + 1))).alias("more_base"),
                F.sum(F.col("times") * F.log10(n / F.get(sizes, F.pmod("id", F.lit(ENDINGS)).cast("int")))).alias("more_score")))

    def total(name: str, more: str) -> Column:
        return (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)

    return scored.drop("rest").join(rest, "row", "left").select(
        "doc_id", "n_tokens", total("n_known", "more_known"), total("base_score", "more_base"), total("score", "more_score"))


def is_held_out(folds: int = 7) -> Column:
    """Whether a document is kept from training: one of ``folds`` parts, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 2, F.lit(False))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a class model of those that aren't held out."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    model, counts = fit_classes(documents.where(~is_held_out()))
    return score_texts(documents, model, counts).select(
        "doc_id", is_held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
