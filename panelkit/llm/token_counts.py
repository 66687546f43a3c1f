"""Document lengths in flat token files that have no index.

Such a file is a bare array of ids in which a separator id ends each document.
Files are cut into blocks that tasks search on their own, all ids at once.  A
document may begin several blocks before its separator; running totals over
the blocks' small summaries say where, and number the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.binary_files import Reader, list_binary
from panelkit.session import ship_package, write_table


def _scan(separator: int, id_bytes: int):
    kind = np.dtype(f"<u{id_bytes}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, length in zip(*(batch.column(k).to_pylist() for k in range(3))):
                with Reader(path) as file:
                    ids = np.frombuffer(file.read(start, length), dtype=kind)
                ends = np.flatnonzero(ids == separator)
                first = start // id_bytes
                yield pa.RecordBatch.from_arrays([
                    pa.array([path]), pa.array([first], pa.int64()), pa.array([len(ids)], pa.int64()),
                    pa.array([len(ends)], pa.int64()),
                    pa.array([first + int(ends[-1]) if len(ends) else None], pa.int64()),
                    pa.array([np.diff(ends, prepend=-1) - 1], pa.list_(pa.int64())),
                ], ["path", "first", "n_ids", "n_ends", "last_end", "lengths"])

    return run


def document_lengths(spark: SparkSession, folder: str, separator: int, id_bytes: int = 2,
                     block_bytes: int = 16 << 20) -> DataFrame:
    """The number of ids of every document in a folder of flat token files.

    Returns ``path, document`` (from 0 in each file)``, n_tokens`` without the
    separator, and ``ended``: false for ids after a file's last separator, which
    form a document of their own.  Two separators in a row enclose an empty
    document.  ``id_bytes`` is 2 or 4 for little-endian unsigned ids; a file
    that is no whole number of ids raises an error.
    """
    ship_package(spark)
    block_bytes -= block_bytes % id_bytes
    files = list_binary(spark, folder)
    blocks = files.where("length > 0").select(
        "path", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(block_bytes).cast("bigint"))).alias("start"),
        "length").select("path", "start", F.least(F.lit(block_bytes), F.col("length") - F.col("start")).alias("length"))
    tasks = max(spark.sparkContext.defaultParallelism, blocks.count() // 4)
    scanned = write_table(blocks.repartition(tasks, "path", "start").mapInArrow(
        _scan(separator, id_bytes),
        "path string, first bigint, n_ids bigint, n_ends bigint, last_end bigint, lengths array<bigint>"), spark, "token-blocks")
    earlier = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    summaries = scanned.select("path", "first", F.coalesce(F.sum("n_ends").over(earlier), F.lit(0)).alias("documents"),
                               (F.coalesce(F.max("last_end").over(earlier), F.lit(-1)) + 1).alias("begun"))
    ended = (scanned.where("n_ends > 0").select("path", "first", "lengths").join(summaries, ["path", "first"])
             .select("path", "first", "documents", "begun", F.posexplode("lengths").alias("at", "length"))
             .select("path", (F.col("documents") + F.col("at")).alias("document"),
                     (F.col("length") + F.when(F.col("at") == 0, F.col("first") - F.col("begun")).otherwise(0)).alias("n_tokens"),
                     F.lit(True).alias("ended")))
    rest = (scanned.groupBy("path").agg(F.sum("n_ends").alias("document"),
                                        (F.sum("n_ids") - F.coalesce(F.max("last_end"), F.lit(-1)) - 1).alias("n_tokens"))
            .where("n_tokens > 0").select("path", "document", "n_tokens", F.lit(False).alias("ended")))
    return ended.unionByName(rest)
