"""Documents as flat token files, the form that many training programs read, and their counts from these files.

A flat file is a bare array of 16-bit ids with a separator after each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.binary_files import write_binary
from panelkit.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from panelkit.llm.token_counts import document_lengths
from panelkit.session import new_table_path, ship_package

SEPARATOR = 50256


def _tokenise(rank_file: str):
    """Token ids of each text, with the first row of the unbroken run of rows that the text lies in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        coder = tiktoken.Encoding("flat", pat_str=SPLIT_PATTERN, special_tokens={},
                                  mergeable_ranks={token: k for k, token in enumerate(read_ranks(rank_file))})
        last = first = None
        for batch in batches:
            texts, sources, rows = (batch.column(k).to_pylist() for k in range(3))
            firsts = []
            for place in zip(sources, rows):
                if last is None or place != (last[0], last[1] + 1):
                    first = place[1]
                firsts.append(first)
                last = place
            ids = [np.array(coder.encode_ordinary(text or ""), dtype="<u2").tobytes() for text in texts]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), batch.column(1), pa.array(firsts, pa.int64()), batch.column(2)],
                                             ["ids", "source", "first", "row"])

    return run


def write_flat(docs: DataFrame, folder: str, rank_file: str) -> None:
    """Write the texts' token ids to flat files; each holds successive rows of one file of the table.

    ``docs`` is a table read from Parquet files; a null text is an empty document."""
    ship_package(docs.sparkSession)
    ids = docs.select("text", *_place()).mapInArrow(_tokenise(rank_file), "ids binary, source bigint, first bigint, row bigint")
    write_binary(ids.sortWithinPartitions("source", "first", "row"), "ids", folder, SEPARATOR.to_bytes(2, "little"), ("source", "first"))


def _place() -> list[Column]:
    """A document's file and row in it: the same in every scan, however Spark cuts the table into tasks."""
    return [F.xxhash64("_metadata.file_path").alias("source"), F.col("_metadata.row_index").alias("row")]


def join_counts(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Each document with the count found at its place; a document without one raises an error."""
    named = lambda name: F.regexp_extract("path", rf"/{name}=(-?\d+)/", 1).cast("bigint")
    counts = counts.select(named("source").alias("source"), (named("first") + F.col("document")).alias("row"), "n_tokens", "ended")
    missing = F.raise_error(F.lit("a document has no count in the flat token files")).cast("bigint")
    return (docs.select("doc_id", *_place()).join(counts, ["source", "row"], "left")
            .select("doc_id", F.coalesce("n_tokens", missing).alias("n_tokens"), "ended"))


def flat_token_counts(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, n_tokens, ended`` of every document, counted in flat files that all documents are written to."""
    folder = new_table_path(docs.sparkSession, "flat-tokens")
    write_flat(docs, folder, rank_file)
    return join_counts(docs, document_lengths(docs.sparkSession, folder, SEPARATOR))
