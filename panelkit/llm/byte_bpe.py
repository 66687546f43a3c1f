"""Byte-level BPE encoding and decoding with NumPy matrices.

The pieces that the split pattern finds are encoded once per task, not once per
occurrence.  New pieces are sorted by length into buckets and laid out as the
rows of padded matrices of token ids.  In each round every row merges its
leftmost pair of minimum rank; ranks come from one hashed lookup for the whole
matrix, and rows without a mergeable pair leave it.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import ship_package

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int32(np.iinfo(np.int32).max)
#: Matrix cells of one bucket; also the length from which a piece is encoded by itself.
BUCKET_CELLS = 1 << 18
LONG_PIECE = 256
#: Encoded pieces that a task remembers, by their total length in bytes.
CACHE_BYTES = 48 << 20


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary of a rank file (a base64 token and its rank per line), by rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    ranks = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return [ranks[k] for k in range(len(ranks))]


class PairTable:
    """An open-addressing hash table from two neighbouring ids to the rank of their merger."""

    def __init__(self, vocabulary: list[bytes]):
        ids = {token: k for k, token in enumerate(vocabulary)}
        keys, ranks = [], []
        for rank, token in enumerate(vocabulary):
            for cut in range(1, len(token)):
                left, right = ids.get(token[:cut]), ids.get(token[cut:])
                if left is not None and right is not None:
                    keys.append(left << 32 | right)
                    ranks.append(rank)
        self.bits = max(4, (4 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.ranks = np.full(1 << self.bits, NONE, dtype=np.int32)
        keys, ranks = np.array(keys, dtype=np.int64), np.array(ranks, dtype=np.int32)
        slots, self.probes = self._slot(keys), 0
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = ranks[placed]
            keys, ranks = keys[~placed], ranks[~placed]
            slots = (slots[~placed] + 1) & ((1 << self.bits) - 1)
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of pairs, NONE where they don't merge or an id is negative."""
        keys = (left.astype(np.int64) << 32 | right.astype(np.int64)).ravel()
        slots = self._slot(keys)
        out = np.where(self.keys[slots] == keys, self.ranks[slots], NONE)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != -1) & (keys >= 0))
        for _ in range(self.probes):
            if not len(open_):
                break
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.ranks[slots[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        out[keys < 0] = NONE
        return out.reshape(left.shape)


class ByteBpe:
    """Encodes and decodes texts by a ranked vocabulary that holds every single byte."""

    def __init__(self, vocabulary: list[bytes], pattern: str = SPLIT_PATTERN):
        self.vocabulary = vocabulary
        self.pairs = PairTable(vocabulary)
        ids = {token: k for k, token in enumerate(vocabulary)}
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], dtype=np.int32)
        self.whole = ids
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def _encode_bucket(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Pieces of similar length, all in one matrix."""
        lengths = np.array([len(p) for p in pieces])
        ids = np.full((len(pieces), int(lengths.max()) + 1), -1, dtype=np.int32)
        ids[np.arange(ids.shape[1]) < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        out: list = [None] * len(pieces)
        rows = np.arange(len(pieces))
        ranks = self.pairs.lookup(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1)
            here = np.arange(len(rows))
            best = ranks[here, at]
            ended = best == NONE
            if ended.any():
                for k in np.flatnonzero(ended):
                    out[rows[k]] = ids[k, :lengths[k]]
                go = ~ended
                rows, ids, ranks, lengths, at, best = rows[go], ids[go], ranks[go], lengths[go], at[go], best[go]
                here = np.arange(len(rows))
                if not len(rows):
                    break
            # Close the gap that the merged right neighbour leaves.
            columns = np.arange(ids.shape[1] - 1)
            source = columns + (columns > at[:, None])
            ids = np.concatenate([np.take_along_axis(ids, source, axis=1), np.full((len(rows), 1), -1, np.int32)], axis=1)
            ids[here, at] = best
            ranks = np.concatenate([np.take_along_axis(ranks, np.minimum(source, ranks.shape[1] - 1), axis=1)[:, :-1],
                                    np.full((len(rows), 1), NONE, np.int32)], axis=1)
            lengths = lengths - 1
            ranks[here, at] = self.pairs.lookup(best, ids[here, at + 1])
            before = np.flatnonzero(at > 0)
            ranks[before, at[before] - 1] = self.pairs.lookup(ids[before, at[before] - 1], best[before])
            widest = int(lengths.max())
            ids, ranks = ids[:, :widest + 1], ranks[:, :widest]
        return out

    def _encode_long(self, piece: bytes) -> np.ndarray:
        """One long piece: a round merges all separate places of the minimum rank.

        If a merger makes a pair of still lower rank, which the next single
        merger would have to take first, the round merges the leftmost place only.
        """
        ids = self.byte_ids[np.frombuffer(piece, dtype=np.uint8)]
        ranks = self.pairs.lookup(ids[:-1], ids[1:])
        while len(ranks) and (best := ranks.min()) != NONE:
            places = np.flatnonzero(ranks == best)
            run = np.flatnonzero(np.diff(places, prepend=-2) > 1)
            within = np.arange(len(places)) - np.repeat(run, np.diff(run, append=len(places)))
            places = places[within % 2 == 0]
            for chosen in (places, places[:1]):
                keep = np.ones(len(ids), dtype=bool)
                keep[chosen + 1] = False
                merged = ids.copy()
                merged[chosen] = best
                merged = merged[keep]
                # Only pairs beside a merger are new.
                kept_ranks = np.append(ranks, NONE)[keep][:-1] if keep[-1] else ranks[keep[:-1]][:len(merged) - 1]
                spots = chosen - np.arange(len(chosen))
                near = np.unique(np.concatenate([spots - 1, spots]))
                near = near[(near >= 0) & (near < len(merged) - 1)]
                fresh = self.pairs.lookup(merged[near], merged[near + 1])
                kept_ranks = kept_ranks.copy()
                kept_ranks[near] = fresh
                if len(chosen) == 1 or not len(fresh) or fresh.min() > best:
                    break
            ids, ranks = merged, kept_ranks
        return ids

    def _learn(self, texts: set[str]) -> None:
        """Encode pieces that are not known yet."""
        rest = []
        for text in texts:
            piece = text.encode()
            self.known_bytes += len(piece) + 100
            one = self.whole.get(piece)
            if one is not None:
                self.known[text] = one.to_bytes(4, "little")
            elif len(piece) >= LONG_PIECE:
                self.known[text] = self._encode_long(piece).astype("<u4").tobytes()
            else:
                rest.append((len(piece), text, piece))
        rest.sort(key=lambda x: x[0])
        start = 0
        while start < len(rest):
            end = min(len(rest), start + BUCKET_CELLS // (rest[start][0] + 1))
            while rest[end - 1][0] > 1.5 * rest[start][0] + 2:
                end = start + (end - start + 1) // 2
            for (_, text, _), ids in zip(rest[start:end], self._encode_bucket([p for _, _, p in rest[start:end]])):
                self.known[text] = ids.astype("<u4").tobytes()
            start = end

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if self.known_bytes > CACHE_BYTES:
            self.known, self.known_bytes = {}, 0
        pieces = [self.split(text) for text in texts]
        self._learn(set().union(*pieces).difference(self.known))
        return [b"".join(map(self.known.__getitem__, found)) for found in pieces]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that little-endian unsigned 32-bit ids stand for."""
        return b"".join(map(self.vocabulary.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def slices(batch: pa.RecordBatch, column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts in ``column`` have about ``size`` bytes together, one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(column))), 0)
    part = np.cumsum(lengths.to_numpy(zero_copy_only=False)) // size
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(bounds, bounds[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def _in_tasks(vocabulary, pattern: str, column: str, build):
    """An Arrow function that appends what ``build`` makes of a column; tables are built once per task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteBpe(vocabulary.value, pattern)
        for batch in batches:
            for part in slices(batch, column):
                names, made = build(coder, part.column(part.schema.get_field_index(column)))
                yield pa.RecordBatch.from_arrays([*part.columns, *made], [*part.schema.names, *names])

    return run


def _with_types(docs: DataFrame, *more: str) -> str:
    return ", ".join([*(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema), *more])


def encode(docs: DataFrame, rank_file: str, text_col: str = "text", pattern: str = SPLIT_PATTERN,
           ids_col: str = "ids", count_col: str = "n_tokens") -> DataFrame:
    """Adds each text's token ids, as little-endian unsigned 32-bit integers, and their number.

    A null text is encoded as an empty one.  No special tokens are recognised.
    The result equals that of merging the lowest-ranked pair step by step.
    Columns of the same names as the added ones are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(read_ranks(rank_file))
    docs = docs.drop(ids_col, count_col)

    def build(coder: ByteBpe, texts: pa.Array):
        ids = coder.encode_batch([t or "" for t in texts.to_pylist()])
        return [ids_col, count_col], [pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())]

    return docs.mapInArrow(_in_tasks(vocabulary, pattern, text_col, build),
                           _with_types(docs, f"{ids_col} binary", f"{count_col} bigint"))


def decode(encoded: DataFrame, rank_file: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """Adds the bytes that a column of encoded ids stands for; null ids give null."""
    spark = encoded.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(read_ranks(rank_file))
    encoded = encoded.drop(bytes_col)

    def build(vocabulary: list[bytes], column: pa.Array):
        return [bytes_col], [pa.array([None if ids is None else b"".join(map(vocabulary.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                                       for ids in column.to_pylist()], pa.binary())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, made = build(vocabulary.value, batch.column(batch.schema.get_field_index(ids_col)))
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], [*batch.schema.names, *names])

    return encoded.mapInArrow(run, _with_types(encoded, f"{bytes_col} binary"))


def encoding_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per document: its number of tokens, and checksums of its ids and of the bytes decoded from them."""
    coded = decode(encode(docs.select("doc_id", "text"), rank_file).drop("text"), rank_file)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
