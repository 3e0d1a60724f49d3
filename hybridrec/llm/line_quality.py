"""Quality rules: text statistics and line frequency across documents.

Lines that many different documents of one host carry are boilerplate, and a
document that is little more than such lines is rejected. A text that was
copied often isn't boilerplate: documents that have hardly a line of their own
are copies, and those of one text count once. Only line hashes are shuffled,
counted before they meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.llm.words import Words, count_between, mix, row_slices, span_hashes, split_words, window_hashes
from hybridrec.session import materialize
from hybridrec.sources.tables import table_path

MIN_WORDS = 50
#: Percentage of words in repeated windows above which a text is junk.
MAX_REPEATED = 50
REPEAT_WORDS = 3
#: A line is boilerplate on a host if more of its documents carry it than both limits allow.
MIN_LINE_DOCUMENTS = 20
MAX_LINE_SHARE = 0.01
#: A document counts by itself if lines that few documents carry hold this share of its words; others are copies.
MIN_OWN = 0.2
#: A document is depleted if fewer of its words than this share are left.
MIN_LEFT = 0.5

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: What is counted in each text.
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_PROFILE = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "words_hash long, lines array<struct<line:long,words:int>>")


def _repeated(keys: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries recur within their group, and which recur after an equal earlier one."""
    order = np.argsort(salted := mix(keys + group.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), kind="stable")
    equal = salted[order[1:]] == salted[order[:-1]]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][equal]] = True
    twice[order[1:][equal]] = twice[order[:-1][equal]] = True
    return twice, later


def find_lines(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Byte spans [start, end) of all lines that hold a word, and each line's range of words.

    A line runs from its text's start or a line break to the next break or the text's end.
    """
    starts = np.unique(np.concatenate((words.text_bounds[:-1], np.flatnonzero(words.data == 10) + 1)))
    starts = starts[starts < len(words.data)]
    ends = np.append(starts[1:], len(words.data))[: len(starts)]
    ends = ends - (words.data[ends - 1] == 10)
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    full = last > first
    return starts[full], ends[full], first[full], last[full]


def profile_texts(texts: pa.Array) -> list[pa.Array]:
    """Five statistics, a hash of all words and the distinct normalized lines of every text."""
    words = split_words(texts)
    data, bounds = words.data, words.bounds
    hashes = words.hashes()
    doc = np.repeat(np.arange(len(texts)), words.counts)

    gap = (data == 32) | ((data - np.uint8(9)) < 5)
    chars = count_between(np.flatnonzero(~gap & ((data & 0xC0) != 0x80)), words.text_bounds)
    symbols = count_between(np.flatnonzero(_SYMBOLS[data]), words.text_bounds)

    at, windows = window_hashes(hashes, bounds, REPEAT_WORDS)
    twice, _ = _repeated(windows, doc[at])
    covered = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WORDS):
        covered[at[twice] + offset] = True
    repeat_words = count_between(np.flatnonzero(covered), bounds)

    starts, ends, first, last = find_lines(words)
    of = doc[first]
    _, copied = _repeated(span_hashes(data, starts, ends), of)
    dup_lines = np.bincount(of[copied], minlength=len(texts))

    folded = words.hashes(lower=True)
    whole = words.sequence_hashes(folded, bounds[:-1], bounds[1:])
    line = words.sequence_hashes(folded, first, last)
    order = np.lexsort((line, of))
    line, of, size = line[order], of[order], (last - first)[order]
    new = np.flatnonzero(np.append(True, (line[1:] != line[:-1]) | (of[1:] != of[:-1]))[: len(line)])
    size = np.add.reduceat(size, new) if len(new) else size
    line, of = line[new], of[new]
    line_bounds = np.searchsorted(of, np.arange(len(texts) + 1))
    lines = pa.ListArray.from_arrays(pa.array(line_bounds.astype(np.int32)), pa.StructArray.from_arrays(
        [pa.array(line.view(np.int64)), pa.array(size.astype(np.int32))], ["line", "words"]))
    numbers = (words.counts, chars, symbols, dup_lines, repeat_words)
    return [*(pa.array(x.astype(np.int64)) for x in numbers), pa.array(whole.view(np.int64)), lines]


def boilerplate_lines(profiles: DataFrame, min_documents: int = MIN_LINE_DOCUMENTS, max_share: float = MAX_LINE_SHARE) -> DataFrame:
    """``row``, ``n_boilerplate`` (words) and ``boilerplate`` (line hashes) of the rows that have boilerplate lines.

    ``profiles`` has ``row, host, n_words, words_hash, lines``. A line is
    boilerplate if more documents of its host carry it than both limits allow.
    Equal texts count as one document. So do near copies: documents that
    consist of common lines (those in more than ``min_documents`` texts) but
    for less than ``MIN_OWN`` of their words, and whose rarest common line is
    the same.
    """
    lines = profiles.select("row", "host", "n_words", "words_hash", F.inline("lines"))
    common = lines.groupBy("host", "line").agg(F.count_distinct("words_hash").alias("texts")).where(F.col("texts") > min_documents)
    shared = lines.join(common, ["host", "line"]).groupBy("row", "host", "n_words", "words_hash").agg(
        F.sum("words").alias("n_common"), F.collect_list(F.struct("texts", "line", "words")).alias("common"))
    own = F.col("n_words") - F.col("n_common") >= MIN_OWN * F.col("n_words")
    shared = materialize(shared.select("row", "host", "common", F.when(own, F.col("words_hash")).otherwise(F.array_min("common").line).alias("document")), "common-lines")

    hosts = (profiles.where("n_words > 0").select("row", "host", "words_hash").join(shared.select("row", "document"), "row", "left")
             .groupBy("host").agg(F.count_distinct(F.coalesce("document", "words_hash")).alias("documents")))
    carried = shared.select("row", "host", "document", F.inline("common"))
    frequent = (carried.groupBy("host", "line").agg(F.count_distinct("document").alias("carriers"))
                .where(F.col("carriers") > min_documents).join(hosts, "host")
                .where(F.col("carriers") > F.col("documents") * max_share).select("host", "line"))
    return (carried.join(frequent, ["host", "line"]).groupBy("row")
            .agg(F.sum("words").alias("n_boilerplate"), F.collect_list("line").alias("boilerplate")))


def _judged(documents: DataFrame, host: str, columns: list[str]) -> DataFrame:
    """Every row's statistics and verdict, with the given input columns in the struct ``document``."""
    kind = F.struct(*(documents[c] for c in columns))
    rows = documents.select(F.coalesce(documents[host].cast("string"), F.lit("")).alias("host"), documents["text"], kind.alias("document"))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch):
                yield pa.RecordBatch.from_arrays([part["host"], part["document"], *profile_texts(part["text"])], ["host", "document", *STATISTICS, "words_hash", "lines"])

    schema = f"host string, document {rows.schema['document'].dataType.simpleString()}, {_PROFILE}"
    profiles = materialize(rows.mapInArrow(profile, schema).withColumn("row", F.monotonically_increasing_id()), "line-profiles")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    left = F.col("n_words") - F.col("n_boilerplate")
    return (profiles.drop("lines").join(boilerplate_lines(profiles), "row", "left").fillna(0, ["n_boilerplate"])
            .withColumn("base_failed", failed).withColumn("kept", ~failed & (left >= MIN_LEFT * F.col("n_words"))))


def judge_quality(documents: DataFrame, host: str = "source") -> DataFrame:
    """Judge every whole text by its own statistics and by how much of it is boilerplate.

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words in three-word windows found twice or more),
    ``base_failed``, ``kept`` and ``n_boilerplate`` (words in boilerplate
    lines). ``base_failed`` means under 50 words, or over half of them in
    repeated windows. Null texts count as empty and fail. Rows without a host
    share one; rows that share an id are judged each by their own text. Other
    columns are left out.
    """
    return _judged(documents, host, ["doc_id"]).select("document.doc_id", *STATISTICS, "base_failed", "kept", "n_boilerplate")


def clean_documents(documents: DataFrame, host: str = "source") -> DataFrame:
    """The documents that :func:`judge_quality` keeps, all columns, their texts without boilerplate lines."""
    columns = documents.columns
    kept = _judged(documents, host, columns).where("kept")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [without_lines(text, lines) if lines else text for text, lines in zip(batch["text"].to_pylist(), batch["boilerplate"].to_pylist(), strict=True)]
            fields = {name: batch["document"].field(name) for name in columns} | {"text": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_pydict(fields)

    return kept.select("document", F.col("document.text"), "boilerplate").mapInArrow(strip, documents.schema)


def without_lines(text: str, lines: list[int]) -> str:
    """A text without the lines whose normalized hashes are given."""
    words = split_words(pa.array([text]))
    starts, ends, first, last = find_lines(words)
    gone = np.isin(words.sequence_hashes(words.hashes(lower=True), first, last).view(np.int64), lines)
    stay = np.ones(len(words.data), bool)
    for start, end in zip(starts[gone].tolist(), ends[gone].tolist(), strict=True):
        stay[start : end + 1] = False
    return words.data[stay].tobytes().decode()


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict on every document; see :func:`judge_quality`."""
    return judge_quality(spark.read.parquet(table_path(tables_dir, "documents")))
