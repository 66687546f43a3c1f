"""A static range coder (rANS) for blocks of token ids, vectorised over interleaved lanes.

One frequency table, made from all ids of a corpus, serves every block.  A
block's ids are dealt over SEGMENTS x LANES coder states that advance together.
The states at the start of each segment are stored as checkpoints, so segments
decode side by side or alone, and a checksum covers the decoded ids.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SCALE_BITS = 20
SEGMENTS, LANES = 8, 128
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)
_HEADER = struct.Struct("<IIII")


class FrequencyTable:
    """Frequencies scaled to a sum of 2**SCALE_BITS; an id that occurs gets 1 at least."""

    def __init__(self, counts: np.ndarray):
        counts = np.asarray(counts, dtype=np.float64)
        if len(counts) > 1 << 16:
            raise ValueError("ids above 65535 are not supported")
        total = max(counts.sum(), 1.0)
        scaled = np.where(counts > 0, np.maximum(1, np.floor(counts / total * (1 << SCALE_BITS))), 0).astype(np.int64)
        if not scaled.any():
            scaled[0] = 1
        # The rounding error goes to the most frequent ids, which feel it least.
        error = (1 << SCALE_BITS) - int(scaled.sum())
        for k in np.argsort(-scaled, kind="stable"):
            change = error if error > 0 else max(error, -int(scaled[k]) // 2)
            scaled[k] += change
            error -= change
            if not error:
                break
        self.frequency = scaled.astype(np.uint64)
        self.start = (np.cumsum(scaled) - scaled).astype(np.uint64)
        self.at_slot = np.repeat(np.arange(len(scaled), dtype=np.uint16), scaled)
        self.filler = int(np.argmax(scaled))


def encode_ids(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """One block: header, checkpoints and coded words."""
    steps = -(-len(ids) // (SEGMENTS * LANES))
    padded = np.full(SEGMENTS * steps * LANES, table.filler, dtype=np.int64)
    padded[:len(ids)] = ids
    padded = padded.reshape(SEGMENTS, steps, LANES)
    frequency, start = table.frequency[padded], table.start[padded]
    if len(ids) and not frequency.all():
        raise ValueError("an id is missing from the frequency table")
    states = np.full((SEGMENTS, LANES), _LOW, dtype=np.uint64)
    words = np.empty((SEGMENTS, steps, LANES), dtype=np.uint32)
    written = np.zeros((SEGMENTS, steps, LANES), dtype=bool)
    for step in range(steps - 1, -1, -1):
        f = frequency[:, step]
        full = states >= f << np.uint64(63 - SCALE_BITS)
        words[:, step], written[:, step] = states.astype(np.uint32), full
        states = np.where(full, states >> _WORD, states)
        quotient = states // f
        states = (quotient << _SCALE) + (states - quotient * f) + start[:, step]
    counts = written.sum(axis=(1, 2), dtype=np.uint32)
    return b"".join([_HEADER.pack(len(ids), steps, zlib.crc32(np.asarray(ids, dtype="<u2").tobytes()), int(counts.sum())),
                     counts.astype("<u4").tobytes(), states.astype("<u8").tobytes(), words[written].astype("<u4").tobytes()])


def decode_ids(block: bytes, table: FrequencyTable) -> np.ndarray:
    """The ids of a block; a damaged block raises an error."""
    n, steps, checksum, n_words = _HEADER.unpack_from(block)
    at = _HEADER.size
    counts = np.frombuffer(block, "<u4", SEGMENTS, at).astype(np.int64)
    at += 4 * SEGMENTS
    states = np.frombuffer(block, "<u8", SEGMENTS * LANES, at).reshape(SEGMENTS, LANES).astype(np.uint64)
    at += 8 * SEGMENTS * LANES
    words = np.append(np.frombuffer(block, "<u4", n_words, at), np.uint32(0)).astype(np.uint64)
    next_word = np.cumsum(counts) - counts
    out = np.empty((SEGMENTS, steps, LANES), dtype=np.uint16)
    mask = np.uint64((1 << SCALE_BITS) - 1)
    for step in range(steps):
        slots = states & mask
        ids = table.at_slot[slots]
        out[:, step] = ids
        states = table.frequency[ids] * (states >> _SCALE) + slots - table.start[ids]
        empty = states < _LOW
        taken = np.cumsum(empty, axis=1)
        places = np.minimum(next_word[:, None] + taken - 1, n_words)
        states = np.where(empty, (states << _WORD) | words[places], states)
        next_word = next_word + taken[:, -1]
    ids = out.ravel()[:n]
    if zlib.crc32(ids.astype("<u2").tobytes()) != checksum:
        raise ValueError("a block of token ids is damaged")
    return ids
