"""Words, lines and word windows of many texts at once, as numpy arrays.

Operators that look at every word of a corpus read Arrow batches, cut them into
blocks of a bounded number of text bytes and work on the UTF-8 bytes of a whole
block with vector operations.  A word is a longest run of characters other than
space, tab, line feed, vertical tab, form feed and carriage return.

Hashes are 64-bit and the same in every process.  Two different word sequences
share a hash with a probability of about 2**-60, which the callers accept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
LONG_RUN = 512

_IS_SEPARATOR = np.zeros(256, dtype=bool)
_IS_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Separators of terms: every ASCII character that is not a letter or a digit.
NOT_ALPHANUMERIC = np.zeros(256, dtype=bool)
NOT_ALPHANUMERIC[:128] = [not chr(c).isalnum() for c in range(128)]

_TO_LOWER = np.arange(256, dtype=np.uint8)
_TO_LOWER[ord("A"):ord("Z") + 1] += 32

_WINDOW_BASE = np.uint64(0x9E6C63D0876A9A35)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(31)
    x *= np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte run ``data[start:end]``.

    Runs are read eight bytes at a time, all runs together; the few longer than
    ``LONG_RUN`` bytes are hashed one by one.
    """
    lengths = ends - starts
    hashes = mix(lengths.astype(np.uint64) + np.uint64(1))
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), "<u8", padded, 0, (1,))
    active, at = np.flatnonzero((lengths > 0) & (lengths <= LONG_RUN)), 0
    while len(active):
        piece = eights[starts[active] + at]
        left = np.minimum(lengths[active] - at, 8).astype(np.uint64)
        piece &= np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * left)
        hashes[active] = mix(hashes[active] * _WINDOW_BASE + piece)
        at += 8
        active = active[lengths[active] > at]
    for k in np.flatnonzero(lengths > LONG_RUN):
        digest = hashlib.blake2b(data[starts[k]:ends[k]].tobytes(), digest_size=8).digest()
        hashes[k] = int.from_bytes(digest, "little")
    return hashes


class TextBlock:
    """Consecutive texts: their bytes, and the words in them.

    ``first_word[d]:first_word[d + 1]`` are the words of text ``d``.  A missing
    text counts as empty.  ``separators`` says which bytes stand between words.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, separators: np.ndarray = _IS_SEPARATOR):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
        self.data = raw[bounds[0]:bounds[-1]]
        if lower:
            self.data = _TO_LOWER[self.data]
        self.bounds = bounds - bounds[0]
        self.n_texts = len(texts)
        separator = separators[self.data]
        edge = np.zeros(len(self.data) + 1, dtype=bool)
        edge[self.bounds] = True
        before = np.ones(len(self.data), dtype=bool)
        before[1:] = separator[:-1]
        after = np.ones(len(self.data), dtype=bool)
        after[:-1] = separator[1:]
        self.starts = np.flatnonzero(~separator & (before | edge[:-1]))
        self.ends = np.flatnonzero(~separator & (after | edge[1:])) + 1
        self.first_word = np.searchsorted(self.starts, self.bounds)
        self.n_words = np.diff(self.first_word)

    def word_hashes(self) -> np.ndarray:
        return run_hashes(self.data, self.starts, self.ends)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_texts), self.n_words)

    def window_starts(self, length: int) -> np.ndarray:
        """Words at which a window of ``length`` words of one text begins."""
        last = np.repeat(self.first_word[1:], self.n_words)
        at = np.arange(len(self.starts))
        return at[at + length <= last]


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position; the last ones wrap and are not used."""
    total, covered, factor = np.zeros_like(words), 0, 1
    power, step, base = words, 1, int(_WINDOW_BASE)
    while covered < length:
        if length & step:
            total = total + np.uint64(factor) * np.roll(power, -covered)
            factor = factor * base % 2**64
            covered += step
        if covered < length:
            power = power + np.uint64(base) * np.roll(power, -step)
            base, step = base * base % 2**64, 2 * step
    return mix(total)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of at most ``max_bytes`` of text, one text at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop
