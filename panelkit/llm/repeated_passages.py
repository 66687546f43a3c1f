"""Passages that repeat across documents, by seed and extend.

Seeds are winnowed anchors: each window of LENGTH words names the smallest hash
among its short word runs, so equal windows name equal anchors wherever they
stand.  Consecutive windows with one anchor form a stretch.  Documents are
joined on anchors; a stretch that an earlier document holds in full is repeated
as a whole, and stretches that share only their anchor are extended to both
sides window by window.  Overlapping windows add up to maximal repeats.

Minima per anchor, stretch and window replace pairs of documents, so a passage
that many documents share costs no more than its number of copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.words import hashed_words, window_hashes
from panelkit.session import materialize, ship_package, write_table

#: Words of a seed. Longer seeds are rarer by chance, shorter ones leave fewer anchors.
SEED = 12


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1:width - 1 + n])


def _stretches(length: int):
    """Per document: its words, the digest of all of them, and its stretches with their anchors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, sizes = [], [], []
            anchors, contents, starts, widths = [], [], [], []
            texts = batch.column(1).cast(pa.large_binary())
            for row, words, _, _ in hashed_words(batch.column(1)):
                counts.append(len(words))
                digests.append(hashlib.sha256(b" ".join((texts[row].as_py() or b"").split())).hexdigest())
                if len(words) < length:
                    sizes.append(0)
                    continue
                lowest = sliding_minimum(window_hashes(words, SEED), length - SEED + 1)
                begins = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
                windows = window_hashes(words, length)
                width = np.diff(begins, append=len(lowest))
                # Windows summed with their places as weights tell contents apart.
                content = np.add.reduceat(windows * (np.arange(len(windows)) - np.repeat(begins, width) + 1).astype(np.uint64), begins)
                sizes.append(len(begins))
                anchors.append(lowest[begins])
                contents.append(content)
                starts.append(begins)
                widths.append(width)
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            joined = lambda parts, kind: np.concatenate(parts).astype(kind, copy=False) if parts else np.empty(0, kind)
            found = pa.StructArray.from_arrays(
                [pa.array(joined(anchors, np.uint64).view(np.int64)), pa.array(joined(contents, np.uint64).view(np.int64)),
                 pa.array(joined(starts, np.int32)), pa.array(joined(widths, np.int32))], ["anchor", "content", "start", "width"])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.string()),
                                              pa.ListArray.from_arrays(offsets, found)], ["id", "n_words", "digest", "stretches"])

    return run


def _windows(length: int):
    """The hashed windows of the given stretches of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for row, words, _, _ in hashed_words(batch.column(1)):
                windows = window_hashes(words, length)
                stretches = batch.column(2)[row].values
                starts, widths = (stretches.field(k).to_numpy() for k in (0, 1))
                at = np.repeat(starts - np.cumsum(widths) + widths, widths) + np.arange(widths.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(stretches.field(2).to_numpy(), widths)), pa.array(windows[at].view(np.int64)),
                     pa.array(np.full(len(at), ids[row])), pa.array(at, pa.int32())], ["anchor", "window", "id", "start"])

    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words in the given spans, joined by single spaces."""
    for batch in batches:
        removed, kept = [], []
        texts = batch.column(1).cast(pa.large_binary())
        for row in range(batch.num_rows):
            words = texts[row].as_py().split()
            spans = batch.column(2)[row].values
            change = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(change, spans.field(0).to_numpy(), 1)
            np.add.at(change, spans.field(1).to_numpy(), -1)
            covered = np.cumsum(change[:-1]) > 0
            removed.append(int(covered.sum()))
            kept.append(b" ".join([words[k] for k in np.flatnonzero(~covered).tolist()]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                         ["id", "n_removed", "kept"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      length: int = 50) -> tuple[DataFrame, DataFrame]:
    """Find runs of ``length`` words or more that a document with a smaller id holds too.

    Returns two tables: ``id, n_words, digest`` of every document, where digest
    is the SHA-256 of its words joined by single spaces, and ``id, start, end``
    of repeated spans, counted in words; spans of a document may overlap.  A
    word is a run of characters other than space and tab to carriage return.
    A repeat inside one document does not count.  Null texts have no words.
    Rows without an id have no repeated spans.  An id must name one text; rows
    that repeat both count as one document.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    described = write_table(texts.mapInArrow(
        _stretches(length), "id bigint, n_words bigint, digest string, "
        "stretches array<struct<anchor: bigint, content: bigint, start: int, width: int>>"), spark, "stretches")
    stretches = described.where("id is not null").select("id", F.inline("stretches"))
    shared = stretches.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("anchor")
    seeded = write_table(stretches.join(shared, "anchor"), spark, "seeded")
    # Minima are stored before they are joined, so Spark can split the join at a very frequent passage.
    first = materialize(seeded.groupBy("anchor", "content").agg(F.min("id").alias("first")))
    varied = first.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    held = seeded.join(first, ["anchor", "content"])
    whole = held.where("first < id").select("id", "start", (F.col("start") + F.col("width") + length - 1).alias("end"))
    # The earliest document of each different stretch stands for the others in the comparison of windows.
    partial = (held.where("first = id").join(varied, "anchor").groupBy("id")
               .agg(F.collect_list(F.struct("start", "width", "anchor")).alias("stretches")))
    windows = write_table(texts.join(partial, "id").select("id", "text", "stretches").mapInArrow(
        _windows(length), "anchor bigint, window bigint, id bigint, start int"), spark, "windows")
    earliest = materialize(windows.groupBy("anchor", "window").agg(F.min("id").alias("low"), F.max("id").alias("high"))
                           .where("low < high").select("anchor", "window", "low"))
    extended = (windows.join(earliest, ["anchor", "window"]).where("low < id")
                .select("id", "start", (F.col("start") + length).alias("end")))
    return described.select("id", "n_words", "digest"), whole.union(extended)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256``: every document after repeated passages are removed.

    All repeats are found on the given texts, not on what is left of them.  See
    ``repeated_passages`` for words, ties and nulls.
    """
    described, spans = repeated_passages(docs, id_col, text_col, length)
    per_document = spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    # An id that several equal rows carry is cleaned once.
    cleaned = (texts.join(per_document, "id").dropDuplicates(["id"]).select("id", "text", "spans")
               .mapInArrow(_remove, "id bigint, n_removed bigint, kept string")
               .select("id", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))
    return described.join(cleaned, "id", "left").select(
        F.col("id").alias("doc_id"), "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("kept_sha256", "digest").alias("kept_sha256"))
