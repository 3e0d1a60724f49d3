"""Fill-in-the-middle examples: a random stretch of a text moves to its end.

Texts are cut between tokens: a word with the white space before it, or the
white space at the very end. To find the cuts, a rolling hash splits each text
into chunks where its content says so, and every chunk is summed up once: where
words end in it and whether its borders lie in white space. Passages that many
documents share give equal chunks, whose summaries come from a cache that
compares contents. Counts of chunks add up to those of a text, which leads to
the chunk that holds a given cut.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.llm.words import mix, row_slices, text_bytes
from hybridrec.sources.tables import table_path

#: Bytes that the rolling hash sees, and the least length of a text's first chunk.
ROLLED = 32
#: A chunk ends where this many leading bits of the hash are zero: every 1,024 bytes on average.
CHUNK_BITS = 10
#: Chunks kept per Python worker, and the longest one that is kept.
CACHED_CHUNKS, CACHED_BYTES = 1 << 13, 1 << 13

_GEAR = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_IS_GAP = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_FOLLOWING = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class MiddleFormat:
    """How examples look: the marks before prefix, suffix and middle, and percentages of rearranged and suffix-first texts.

    No mark may begin with the end of another or of itself, so that they are found again in the example.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    changed: int = 50
    suffix_first: int = 80
    seed: int = 42

    @property
    def marks(self) -> tuple[str, str, str]:
        """The three marks."""
        return self.prefix, self.suffix, self.middle


def chunk_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Where chunks begin and end: at all bounds of texts, and between characters where the bytes before say so."""
    rolled, step = _GEAR[data], 1
    while step < ROLLED:
        rolled[step:] += rolled[:-step] << np.uint32(step)
        step *= 2
    ends = np.flatnonzero(rolled >> np.uint32(32 - CHUNK_BITS) == 0) + 1
    ends = ends[ends < len(data)]
    begin = text_bounds[np.searchsorted(text_bounds, ends, "right") - 1]
    return np.union1d(ends[((data[ends] & 0xC0) != 0x80) & (ends - begin >= ROLLED)], text_bounds)


def _chars(raw: bytes) -> int:
    return len(raw.translate(None, _FOLLOWING))


def summarize(chunk: bytes) -> tuple[list[int], int, bool, bool]:
    """Where words end within a chunk, its characters, and whether it begins and ends with white space."""
    gap = _IS_GAP[np.frombuffer(chunk, np.uint8)]
    return (np.flatnonzero(~gap[:-1] & gap[1:]) + 1).tolist(), _chars(chunk), bool(gap[0]), bool(gap[-1])


_cached_summary = lru_cache(CACHED_CHUNKS)(summarize)


class ChunkedText:
    """A text as a list of summed-up chunks."""

    def __init__(self, raw: bytes, bounds: list[int]):
        self.raw, self.bounds = raw, bounds
        chunks = [raw[first:last] for first, last in pairwise(bounds)]
        self.parts = [(_cached_summary if len(chunk) <= CACHED_BYTES else summarize)(chunk) for chunk in chunks]
        # a token also ends between two chunks if white space follows a word there, and at the end of the text
        ends = [not here[3] and then[2] for here, then in pairwise(self.parts)] + [True]
        self.tokens = list(accumulate(len(part[0]) + end for part, end in zip(self.parts, ends, strict=False)))
        self.chars = [0, *accumulate(part[1] for part in self.parts)]

    def __len__(self) -> int:
        """Number of tokens."""
        return self.tokens[-1] if self.tokens else 0

    def cut(self, tokens: int) -> tuple[int, int]:
        """Bytes and characters that the first ``tokens`` tokens take."""
        if not tokens:
            return 0, 0
        chunk = bisect_left(self.tokens, tokens)
        inner, nth = self.parts[chunk][0], tokens - (self.tokens[chunk - 1] if chunk else 0)
        if nth > len(inner):
            return self.bounds[chunk + 1], self.chars[chunk + 1]
        at = self.bounds[chunk] + inner[nth - 1]
        return at, self.chars[chunk] + _chars(self.raw[self.bounds[chunk] : at])


def _rearrange(doc_id: int | None, text: ChunkedText, form: MiddleFormat) -> tuple[int, str, int | None, int | None, bytes]:
    """Token count, form, characters of prefix and middle, and the example made of one text."""
    draws = hashlib.sha256(f"{form.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, change, order = (int(draws[i : i + 8], 16) for i in range(0, 32, 8))
    n, marks = len(text), [mark.encode() for mark in form.marks]
    if not n or change % 100 >= form.changed or any(mark in text.raw for mark in marks):
        return n, "plain", None, None, text.raw
    (begin, before), (end, until) = (text.cut(k) for k in sorted((first % (n + 1), second % (n + 1))))
    prefix, suffix = marks[0] + text.raw[:begin], marks[1] + text.raw[end:]
    suffix_first = order % 100 < form.suffix_first
    parts = (suffix, prefix) if suffix_first else (prefix, suffix)
    return n, "spm" if suffix_first else "psm", before, until - before, b"".join([*parts, marks[2], text.raw[begin:end]])


def fill_in_middle(documents: DataFrame, form: MiddleFormat | None = None) -> DataFrame:
    """Turn part of the documents into fill-in-the-middle examples, chosen and cut by a hash of their ids.

    Returns ``doc_id``, ``n`` (tokens), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``text``. Form ``psm`` is prefix, suffix, middle and
    ``spm`` is suffix, prefix, middle, each behind its mark; ``plain`` texts are
    unchanged and have no lengths. Texts that are empty or contain a mark stay
    plain. A null text counts as empty, a null id as an id without digits.
    Repeated rows come out alike, and other columns are left out.
    """
    form = form or MiddleFormat()

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch):
                data, bounds = text_bytes(rows["text"])
                chunks = chunk_bounds(data, bounds)
                at = np.searchsorted(chunks, bounds).tolist()
                found = []
                for i, doc_id in enumerate(rows["doc_id"].to_pylist()):
                    inner = (chunks[at[i] : at[i + 1] + 1] - bounds[i]).tolist()
                    found.append(_rearrange(doc_id, ChunkedText(data[bounds[i] : bounds[i + 1]].tobytes(), inner), form))
                columns = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], *(pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True))],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"])

    return documents.select("doc_id", "text").mapInArrow(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string")


def restored_text(text: str = "text", form: str = "form", marks: tuple[str, str, str] = MiddleFormat().marks) -> Column:
    """The original text of an example: its parts, which can't contain a mark, put back in order."""
    parts = F.split(text, "|".join(map(re.escape, marks)))
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    chosen = F.when(F.col(form) == "plain", F.col(text))
    for name, places in order.items():
        chosen = chosen.when(F.col(form) == name, F.concat(*(F.get(parts, F.lit(i)) for i in places)))
    return chosen


def middle_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with SHA-256 digests of the example and of the text restored from it."""
    examples = fill_in_middle(spark.read.parquet(table_path(tables_dir, "documents")))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                           F.sha2("text", 256).alias("output_sha256"), F.sha2(restored_text(), 256).alias("restored_sha256"))
