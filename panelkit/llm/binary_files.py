"""Binary files in a shared folder: written by Spark's committed writer, read in ranges by tasks."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_binary(rows: DataFrame, column: str, folder: str, terminator: bytes, folder_by: tuple[str, ...] = ()) -> None:
    """One file per partition with the rows' bytes in order, each followed by the terminator.

    Rows that differ in the ``folder_by`` columns go to different files, in
    folders named ``column=value``.  Sort the partitions by these columns first:
    the writer sorts unsorted ones itself, which loses the order of the rows.

    The text writer stores bytes as they are and commits whole tasks, so lost
    executors and repeated attempts leave no partial or doubled files.
    """
    (rows.select(F.col(column).cast("string"), *folder_by).write.partitionBy(*folder_by).option("encoding", "ISO-8859-1")
     .option("lineSep", terminator.decode("ISO-8859-1")).text(folder))


def list_binary(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``length`` in bytes of each file; contents are not read."""
    return spark.read.format("binaryFile").load(folder).select("path", "length")


class Reader:
    """Reads byte ranges from any file system that Arrow opens by its address."""

    def __init__(self, path: str):
        self.system, inner = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
        self.file = self.system.open_input_file(inner)

    def read(self, start: int, length: int) -> bytes:
        return self.file.read_at(length, start)

    def __enter__(self) -> Reader:
        return self

    def __exit__(self, *_) -> None:
        self.file.close()
