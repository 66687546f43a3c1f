"""Shared plumbing for the streaming jobs: sources, run folders and table versions.

Every job reads arriving Parquet files with a declared schema, records its
progress in a checkpoint folder, and writes its table in the shared work
folder.  Jobs that maintain a table per micro-batch write the new state under
``batch_id=N`` (overwriting that folder when a batch is replayed after a
failure), so a replayed batch reproduces the same version and nothing is
counted twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelkit.session import new_table_path


@dataclass(frozen=True)
class StreamPaths:
    table: str
    checkpoint: str


def stream_paths(spark: SparkSession, name: str, table: str | None = None,
                 checkpoint: str | None = None) -> StreamPaths:
    """The table and checkpoint folders; pass both to resume an earlier run."""
    root = new_table_path(spark, name)
    return StreamPaths(table or f"{root}/table", checkpoint or f"{root}/checkpoint")


def read_files(spark: SparkSession, folder: str, table: str, schema: T.StructType,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one table: the part files of ``<table>.parquet`` if that is a
    folder, else the files ``<table>*.parquet`` as they arrive."""
    reader = spark.readStream.schema(schema)
    own = f"{folder}/{table}.parquet"
    fs, own_path = _fs(spark, own)
    if fs.exists(own_path) and fs.getFileStatus(own_path).isDirectory():
        folder = own
    else:
        reader = reader.option("pathGlobFilter", f"{table}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_until_caught_up(writer, available_now: bool = True):
    """Start a stream and wait until every file present at start is processed."""
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    from panelkit.session import path_exists as exists
    return exists(spark, path)


def versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids of the committed versions under ``root`` (folders ``batch_id=N``)."""
    if not path_exists(spark, root):
        return []
    fs, hpath = _fs(spark, root)
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            if path_exists(spark, f"{root}/{name}/_SUCCESS"):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def version_before(spark: SparkSession, root: str, batch_id: int) -> int | None:
    older = [v for v in versions(spark, root) if v < batch_id]
    return older[-1] if older else None


def latest_version(spark: SparkSession, root: str) -> int | None:
    found = versions(spark, root)
    return found[-1] if found else None


def newest_partitions(spark: SparkSession, root: str, before: int | None = None) -> dict[str, str]:
    """The folder with each partition's latest committed content, by partition folder name.

    For tables whose versions hold only the partitions that a batch changed.
    ``before`` leaves out that batch and later ones.
    """
    newest = {}
    for version in versions(spark, root):
        if before is None or version < before:
            fs, hpath = _fs(spark, f"{root}/batch_id={version}")
            for status in fs.listStatus(hpath):
                if status.isDirectory():
                    name = status.getPath().getName()
                    newest[name] = f"{root}/batch_id={version}/{name}"
    return newest
