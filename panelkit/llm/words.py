"""Vectorised word hashing for tasks that work on shingles and word windows.

A word is a run of bytes other than space and the control characters tab to
carriage return.  All words of a block of texts are hashed at once: a random
value per byte is weighted by the powers of an odd base, a running sum is
taken over the block, and a word's hash is the difference between its two
ends, shifted back to power zero and mixed.  No Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_SECOND_BASE = 0xD1342543DE82EF95
_MASK = (1 << 64) - 1

_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES[_IS_SPACE] = 0
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; grown on demand, kept per process."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        steps = np.full(max(size, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if len(known) <= 8 * BLOCK_BYTES:
            _powers[base] = known
    return known


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every bit depends on all others."""
    out = values ^ (values >> np.uint64(31))
    out *= np.uint64(0x7FB5D329728EA185)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x81DADEF4BC2DD44D)
    out ^= out >> np.uint64(33)
    return out


def window_hashes(words: np.ndarray, length: int, base: int = _BASE) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words, none if there are fewer."""
    if len(words) < length:
        return np.empty(0, dtype=np.uint64)
    powers = _power_table(base, len(words) + 1)
    back = _power_table(pow(base, -1, 1 << 64), len(words) + 1)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * powers[:len(words)], out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * back[:len(words) - length + 1])


def second_window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Window hashes independent of ``window_hashes``: both together make 128 bits."""
    return window_hashes(mix(words + np.uint64(length)), length, _SECOND_BASE)


def _hash_block(data: np.ndarray, breaks: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of the words of a block; a text begins at each of ``breaks``."""
    inside = ~_IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    breaks = breaks[breaks < len(data)]
    begins[breaks] = inside[breaks]
    starts = np.flatnonzero(begins)
    ends_here = inside
    ends_here[:-1] &= ~inside[1:] | begins[1:]
    ends = np.flatnonzero(ends_here) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * _power_table(_BASE, len(data) + 1)[:len(data)], out=sums[1:])
    back = _power_table(pow(_BASE, -1, 1 << 64), len(data) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts]), starts, ends


def _cut(data: np.ndarray, start: int, end: int) -> int:
    """The end of the block that begins at ``start``: at a space, so that no word is cut."""
    at = start + BLOCK_BYTES
    while at < end:
        spaces = np.flatnonzero(_IS_SPACE[data[at:at + BLOCK_BYTES]])
        if len(spaces):
            return at + int(spaces[0])
        at += BLOCK_BYTES
    return end


def hashed_words(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each text in turn: its row, and its words' hashes, starts and ends in bytes.

    ``lower`` folds A to Z into a to z first.  A null counts as an empty text.
    Short texts are hashed in common blocks and a long one in several, so the
    memory needed beside the result does not grow with the batch.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw else np.empty(0, dtype=np.uint8)
    values = _LOWER_VALUES if lower else _BYTE_VALUES
    row = 0
    while row < len(texts):
        first = int(offsets[row])
        last = max(row + 1, int(np.searchsorted(offsets, first + BLOCK_BYTES, side="right")) - 1)
        stop = int(offsets[last])
        if last == row + 1 and stop - first > BLOCK_BYTES:
            parts, at = [], first
            while at < stop:
                until = _cut(data, at, stop)
                hashes, starts, ends = _hash_block(data[at:until], np.zeros(1, dtype=np.int64), values)
                parts.append((hashes, starts + (at - first), ends + (at - first)))
                at = until
            yield (row, *(np.concatenate(x) for x in zip(*parts)))
        else:
            hashes, starts, ends = _hash_block(data[first:stop], offsets[row:last] - first, values)
            bounds = np.searchsorted(starts, offsets[row:last + 1] - first)
            for k in range(row, last):
                own = slice(bounds[k - row], bounds[k - row + 1])
                shift = int(offsets[k]) - first
                yield k, hashes[own], starts[own] - shift, ends[own] - shift
        row = last


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """The distinct runs of ``length`` words, sorted; of a shorter text the whole sequence."""
    if not len(words):
        return words
    return np.unique(window_hashes(words, min(length, len(words))))
