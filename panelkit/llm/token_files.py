"""Token ids of a corpus in compressed binary files, in the order of document ids.

A folder holds ``files`` and ``counts``.  Each file covers a range of document
ids and consists of blocks, each ended by a line feed, and a last record, the
footer.  A block holds its documents' ids and lengths and their token ids, coded
by the frequency table that follows from ``counts``.  The footer says where the
blocks are, so tasks read and decode any of them alone.
"""

from __future__ import annotations

import json
import os
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.binary_files import Reader, list_binary, write_binary
from panelkit.llm.range_coder import FrequencyTable, decode_ids, encode_ids
from panelkit.session import materialize, ship_package

BLOCK_IDS = 1 << 18
NO_ID = np.iinfo(np.int64).min
#: Encoded words that a Python worker remembers from one task to the next, about 150 MB.
CACHED_WORDS = 800_000


#: Words of printable ASCII and accented Latin letters, whose classes and lower case are the same everywhere.
LATIN = re.compile("[!-~À-ÖØ-öø-įı-ſ]+")


def _byte_letters() -> list[str]:
    """The character that byte-level vocabularies write for each byte: itself if it is visible, else one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(others)) for b in range(256)]


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file that splits by a pattern within words and then works on bytes.

    Each distinct word is encoded once, and so is each distinct piece of the
    words; texts are put together from them.  Latin words are split here by
    the file's own pattern and others by the library, which is slower.  Words that
    hold the text of a special token go through the library whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        with open(path, encoding="utf-8") as file:
            steps = json.load(file)["pre_tokenizer"]["pretokenizers"]
        self.split = regex.compile(steps[0]["pattern"]["Regex"] + "|\n").findall
        self.letters = _byte_letters()
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, list[int]] = {}

    def _learn(self, words: list[str]) -> None:
        latin, others = [], []
        for word in words:
            if "<" in word and any(s in word for s in self.special):
                self.known[word] = array("H", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
            else:
                (latin if LATIN.fullmatch(word) else others).append(word)
        tokenize = self.tokenizer.model.tokenize
        ids: list[int] = []
        word = iter(latin)
        # A line break, which no word holds, ends each of them.
        for piece in self.split("\n".join(latin).lower() + "\n" if latin else ""):
            if piece == "\n":
                self.known[next(word)] = array("H", ids).tobytes()
                ids = []
                continue
            known = self.pieces.get(piece)
            if known is None:
                shown = piece if piece.isascii() else "".join([self.letters[b] for b in piece.encode()])
                known = self.pieces[piece] = [t.id for t in tokenize(shown)]
            ids += known
        for word in others:
            found = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(word))
            self.known[word] = array("H", [t.id for piece, _ in found for t in tokenize(piece)]).tobytes()

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 16-bit integers."""
        if len(self.known) > CACHED_WORDS:
            self.known, self.pieces = {}, {}
        words = [text.replace("\n", " ").split(" ") for text in texts]
        self._learn(list(set().union(*words).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(path)


def _tokenise(path: str, end_id: int):
    end = end_id.to_bytes(2, "little")

    def pack(ids, documents):
        codec = pa.Codec("zstd", compression_level=1)
        joined = b"".join(documents)
        return pa.RecordBatch.from_arrays([
            pa.array([np.array([NO_ID if k is None else k for k in ids], dtype="<i8").tobytes()]),
            pa.array([np.array([len(d) // 2 for d in documents], dtype="<u4").tobytes()]),
            pa.array([len(joined)], pa.int64()), pa.array([codec.compress(joined, asbytes=True)])],
            ["doc_ids", "lengths", "size", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, ids, documents, size = _encoder(path), [], [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                encoded = coder.encode_batch([t or "" for t in part.column(1).to_pylist()])
                for doc_id, one in zip(part.column(0).to_pylist(), encoded):
                    ids.append(doc_id)
                    documents.append(one + end)
                    size += len(one) // 2 + 1
                    if size >= BLOCK_IDS:
                        yield pack(ids, documents)
                        ids, documents, size = [], [], 0
        if ids:
            yield pack(ids, documents)

    return run


def _unpacked(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    codec = pa.Codec("zstd")
    for size, ids in zip(batch.column("size").to_pylist(), batch.column("ids").to_pylist()):
        yield np.frombuffer(codec.decompress(ids, size, asbytes=True), dtype="<u2")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << 16, dtype=np.int64)
    for batch in batches:
        for ids in _unpacked(batch):
            counts += np.bincount(ids, minlength=1 << 16)
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(counts[found])], ["id", "n"])


def _encode(counts):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, at, footer = FrequencyTable(counts.value), 0, []
        for batch in batches:
            for ids, doc_ids, lengths in zip(_unpacked(batch), batch.column("doc_ids").to_pylist(), batch.column("lengths").to_pylist()):
                block = struct.pack("<I", len(lengths) // 4) + doc_ids + lengths + encode_ids(ids, table)
                footer.append((at, len(block), len(ids)))
                at += len(block) + 1
                yield pa.RecordBatch.from_arrays([pa.array([block])], ["block"])
        if footer:
            yield pa.RecordBatch.from_arrays(
                [pa.array([np.array(footer, dtype="<i8").tobytes() + struct.pack("<I", len(footer))])], ["block"])

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode all texts and write their ids to a new folder in ascending order of document ids.

    Each document gets ``end_id`` after its own ids.  A null text is an empty
    one; rows without an id come first, and rows that repeat an id follow each
    other.  The vocabulary may have up to 65,536 ids.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ordered = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    packed = materialize(ordered.mapInArrow(_tokenise(tokenizer_file, end_id), "doc_ids binary, lengths binary, size bigint, ids binary"))
    counts = packed.select("size", "ids").mapInArrow(_count, "id int, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    counts.write.parquet(os.path.join(folder, "counts"))
    write_binary(packed.mapInArrow(_encode(spark.sparkContext.broadcast(_read_counts(spark, folder))), "block binary"),
                 "block", os.path.join(folder, "files"), b"\n")


def _read_counts(spark: SparkSession, folder: str) -> np.ndarray:
    """The corpus count of each id: one number per vocabulary entry."""
    counts = np.zeros(1 << 16, dtype=np.int64)
    for row in spark.read.parquet(os.path.join(folder, "counts")).collect():
        counts[row["id"]] = row["n"]
    return counts


def _footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, length in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            with Reader(path) as file:
                (blocks,) = struct.unpack("<I", file.read(length - 5, 4))
                footer = np.frombuffer(file.read(length - 5 - 24 * blocks, 24 * blocks), "<i8").reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * blocks), pa.array(footer[:, 0]), pa.array(footer[:, 1]),
                 pa.array(np.cumsum(footer[:, 2]) - footer[:, 2]), pa.array(footer[:, 2])], ["path", "at", "size", "before", "n"])


def _decode(counts):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FrequencyTable(counts.value)
        for batch in batches:
            for path, at, size, before in zip(*(batch.column(k).to_pylist() for k in range(4))):
                with Reader(path) as file:
                    block = file.read(at, size)
                (n,) = struct.unpack_from("<I", block)
                doc_ids = np.frombuffer(block, "<i8", n, 4)
                lengths = np.frombuffer(block, "<u4", n, 4 + 8 * n).astype(np.int64)
                ids = decode_ids(block[4 + 12 * n:], table).astype("<u4")
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(before + ends - lengths), pa.array(lengths),
                    pa.array([ids[end - length:end].tobytes() for end, length in zip(ends, lengths)], pa.binary()),
                ], ["doc_id", "start", "n_tokens", "ids"])

    return run


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document, decoded from a folder of token files.

    ``start`` is the number of ids of all documents before it and ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    blocks = materialize(list_binary(spark, os.path.join(folder, "files")).where("length > 0").mapInArrow(
        _footers, "path string, at bigint, size bigint, before bigint, n bigint"))
    # One row per file: their running total is short work for one task.
    files = blocks.groupBy("path").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy(F.length("path"), "path").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("path", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    placed = blocks.join(F.broadcast(files), "path").select("path", "at", "size", (F.col("before") + F.col("offset")).alias("before"))
    tasks = max(spark.sparkContext.defaultParallelism, blocks.count() // 16)
    return placed.repartition(tasks, "path", "at").mapInArrow(
        _decode(spark.sparkContext.broadcast(_read_counts(spark, folder))), "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_file_digests(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Write all documents to token files and return each one's place and checksum as read back."""
    write_token_files(docs, folder, tokenizer_file, end_id)
    return read_token_files(docs.sparkSession, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
