"""Vectorized words, word hashes and word windows over Arrow text columns.

Texts stay in Arrow's UTF-8 buffers: no Python string is made per word. A word
is a maximal run of characters other than the ASCII white space ``\\x20`` and
``\\x09-\\x0D``. Hashes are 64-bit, depend on the bytes alone and are the same
on every machine. Null texts count as empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; keeps the 64-bit intermediates in the CPU cache.
BLOCK_BYTES = 1 << 17
#: Bytes of text in one slice of rows (a longer text is a slice of its own).
SLICE_BYTES = 4 << 20

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@cache
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@cache
def _byte_values(lower: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(0x1234567))


def _room(n: int) -> int:
    return 1 << max(10, int(n).bit_length())


@dataclass
class Words:
    """Words of consecutive texts: byte spans in ``data`` and, per text, where its words begin."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Number of words per text."""
        return np.diff(self.bounds)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """One 64-bit hash per word; ``lower`` folds A-Z first."""
        return span_hashes(self.data, self.starts, self.ends, lower)

    def sequence_hashes(self, hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash word sequences [first, last) of any length from the words' own hashes."""
        up, down = _powers(_WORD_BASE, _room(len(hashes)))
        sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
        return mix((sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64))

    def prefix_ends(self, chars: int) -> np.ndarray:
        """Where each word's first ``chars`` characters end (the word's end if it is shorter)."""
        leads = np.flatnonzero((self.data & 0xC0) != 0x80)
        leads = np.append(leads, np.full(chars, len(self.data)))
        return np.minimum(leads[np.searchsorted(leads, self.starts) + chars], self.ends)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """One 64-bit hash per byte span; spans are ordered and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    values, first = _byte_values(lower), 0
    while first < len(out):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + BLOCK_BYTES, "right")))
        base = starts[first]
        part = values[data[base : ends[last - 1]]]
        up, down = _powers(_BYTE_BASE, _room(len(part)))
        part *= up[: len(part)]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=sums[1:])
        begin, end = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64)
        first = last
    return mix(out)


def fold(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case."""
    return data + np.uint8(32) * ((data - np.uint8(65)) < 26)


def count_between(at: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of the ascending positions ``at`` lie in each stretch between two bounds."""
    return np.diff(np.searchsorted(at, bounds))


def split_words(texts: pa.Array) -> Words:
    """Find the words of every text of an Arrow string column."""
    data, bounds = text_bytes(texts)
    gap = (data == 32) | ((data - np.uint8(9)) < 5)
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    before = np.empty(len(data), bool)
    before[:1], before[1:] = True, gap[:-1]
    before[inner] = True
    after = np.empty(len(data), bool)
    after[-1:], after[:-1] = True, gap[1:]
    after[inner - 1] = True
    starts = np.flatnonzero(before & ~gap)
    ends = np.flatnonzero(after & ~gap) + 1
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts on end, and the position where each text begins (one more at the end)."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if offsets else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def window_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` words that lies within one text.

    Returns the index of each window's first word and the hashes, in text order.
    """
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    out, inside = np.empty(n, np.uint64), np.ones(len(words), bool)
    for back in range(1, width):
        inside[np.maximum(bounds[1:] - back, bounds[:-1])[np.diff(bounds) > 0]] = False
    step = BLOCK_BYTES // 4
    up, down = _powers(_WORD_BASE, _room(step + width))
    for first in range(0, n, step):
        part = words[first : first + step + width - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[: len(part)], out=sums[1:])
        size = len(part) - width + 1
        out[first : first + size] = (sums[width:] - sums[:size]) * down[:size]
    at = np.flatnonzero(inside[:n])
    return at, mix(out[at])


def row_slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text, so that memory doesn't follow the batch size."""
    _, bounds = text_bytes(batch[column])
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last
