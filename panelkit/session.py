"""Session-level helpers: the shared work folder, durable materialisation and
size-checked broadcasts.

Jobs that write tables or cut lineage use the folder that the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets a
private temporary folder, so tests and laptops work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL_FALLBACK: dict[int, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a temporary folder is created once per session
    and registered as the checkpoint folder; on a cluster an unset value is an
    error, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="panelkit-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (any Hadoop-supported file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work folder for one written table."""
    return f"{work_dir(spark)}/panelkit-tables/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, spark: SparkSession, name: str, path: str | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back.

    Reading the written files back cuts the lineage, so later stages and
    retried tasks start from durable storage instead of recomputing the plan.
    """
    target = path or new_table_path(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.parquet(target)


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the shared work folder (never a local one)."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, max_rows: int = 200_000, *,
                      materialized: bool = False) -> DataFrame:
    """Materialise a small side, check its size and broadcast it only if it fits.

    Beyond ``max_rows`` the table is returned without a hint, so the join falls
    back to a shuffle join that AQE may still re-plan.  ``materialized`` says
    that ``df`` already reads from a checkpoint, so counting it is cheap.
    """
    small = df if materialized else materialize(df)
    if small.count() <= max_rows:
        return F.broadcast(small)
    return small


#: Rows that one task of a wide table takes, until the most tasks are reached.
ROWS_PER_TASK = 25_000
#: Up to this many, a shuffle writes rows straight to their partitions and holds none of them in memory.
MOST_TASKS = 200


def task_count(df: DataFrame) -> int:
    """How many tasks the wide rows of ``df`` are dealt to, so that each can sort its share in memory."""
    return min(MOST_TASKS, df.count() // ROWS_PER_TASK + 1)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``panelkit`` importable in Python workers (once per session).

    Operators that run pandas code inside tasks refer to helpers of this
    package; the package is zipped and added with ``addPyFile`` so that
    executors on any machine can import it.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="panelkit-py-"), "panelkit.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("panelkit", os.path.relpath(full, root)))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
