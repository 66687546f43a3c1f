"""Contiguous shards of near equal size from global prefix sums.

Rows are put in order over all partitions once.  Each partition then reports
its total size and number of rows; running totals of these few figures give
every partition its offset, and a row's shard follows from the bytes before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import materialize, ship_package


def _shards_of(offsets, shards: int, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, total, first_rows = offsets.value
        before, row = starts.get(TaskContext.get().partitionId(), (0, 0))
        for batch in batches:
            sizes = batch.column(batch.schema.get_field_index("__size")).to_numpy()
            ends = before + np.cumsum(sizes)
            # Half of the row's own size decides, so that a cut falls on the nearer side.
            shard = _shard_at(ends - sizes, sizes, total, shards)
            slot = row + np.arange(len(sizes)) - first_rows[shard]
            before, row = int(ends[-1]) if len(ends) else before, row + len(sizes)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(n)) for n in names), pa.array(shard, pa.int32()), pa.array(slot, pa.int64())],
                [*names, "shard", "slot"])

    return run


def _shard_at(before: np.ndarray, sizes: np.ndarray, total: int, shards: int) -> np.ndarray:
    middles = before + sizes // 2
    cuts = np.array([total * k // shards for k in range(1, shards)], dtype=np.int64)
    return np.searchsorted(cuts, middles, side="right").astype(np.int32)


def _first_rows(offsets, shards: int):
    """Per partition and shard: the first global row that the shard has there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, total = offsets.value
        before, row = starts.get(TaskContext.get().partitionId(), (0, 0))
        for batch in batches:
            sizes = batch.column(0).to_numpy()
            ends = before + np.cumsum(sizes)
            found, at = np.unique(_shard_at(ends - sizes, sizes, total, shards), return_index=True)
            before, row, began = int(ends[-1]) if len(ends) else before, row + len(sizes), row
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(at + began, pa.int64())], ["shard", "row"])

    return run


def contiguous_shards(docs: DataFrame, size: str = "octet_length(text) + 1", shards: int = 8,
                      order_by: str = "doc_id") -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (position in the shard, from 0) to every row.

    Shards are consecutive ranges of the rows ordered by ``order_by``.  Each cut
    lies within half a row of an equal share of the summed ``size`` (an SQL
    expression; null counts as 1).  Rows that tie, repeated ones and those with
    a null key included, follow each other in an order that is fixed once.
    Existing columns ``shard`` and ``slot`` are replaced.  An empty table stays
    empty, and with fewer rows than shards some shards have none.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("shard", "slot")
    sized = docs.select("*", F.greatest(F.coalesce(F.expr(size), F.lit(1)), F.lit(0)).cast("bigint").alias("__size"),
                        F.monotonically_increasing_id().alias("__tie"))
    ordered = materialize(sized.repartitionByRange(order_by, "__tie").sortWithinPartitions(order_by, "__tie"))
    # One row per partition, however many rows the table has.
    totals = (ordered.groupBy(F.spark_partition_id().alias("part"))
              .agg(F.sum("__size").alias("bytes"), F.count("*").alias("rows")).orderBy("part").collect())
    starts, total, rows = {}, 0, 0
    for part in totals:
        starts[part["part"]] = (total, rows)
        total, rows = total + part["bytes"], rows + part["rows"]
    found = (ordered.select("__size").mapInArrow(_first_rows(spark.sparkContext.broadcast((starts, total)), shards), "shard int, row bigint")
             .groupBy("shard").agg(F.min("row").alias("row")).collect())
    first_rows = np.zeros(shards, dtype=np.int64)
    for first in found:
        first_rows[first["shard"]] = first["row"]
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return ordered.mapInArrow(_shards_of(spark.sparkContext.broadcast((starts, total, first_rows)), shards, docs.columns),
                              f"{fields}, shard int, slot bigint")


def shard_table(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Where each document goes, without its text: size and checksum, shard and slot."""
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = contiguous_shards(narrow, "size", shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
