"""The panel as a comma-separated export: files with a header each, every cell text."""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.sources.panel import PANEL_COLUMNS, RAW_PANEL_SCHEMA


def _header(spark: SparkSession, file: str) -> tuple[str, ...] | None:
    """The column names of one file, read from its first record; None for an empty file."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(conf).open(path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
    try:
        line = record = reader.readLine()
        # An open quote says that a name goes on in the next line.
        while line is not None and record.count('"') % 2:
            line = reader.readLine()
            record += "\n" + (line or "")
    finally:
        reader.close()
    return None if record is None else tuple(next(csv.reader([record.removeprefix("﻿")]), ()))


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Every record of a CSV export (a file, a folder or a pattern) in the 31-column text schema.

    Cells may be quoted or not and keep all their characters, line breaks
    included.  Columns are found by the header of their own file: files may
    order them differently, unknown ones are ignored, missing ones are null, and
    of repeated ones the first counts.  Short records are filled up with nulls.
    Files with equal headers are read together, and each file by one task, since
    only its start tells whether a line break ends a record.
    """
    to_path = lambda uri: spark.sparkContext._jvm.org.apache.hadoop.fs.Path(spark.sparkContext._jvm.java.net.URI(uri)).toString()
    files = [to_path(uri) for uri in spark.read.text(path).inputFiles()]
    by_header: dict[tuple, list[str]] = defaultdict(list)
    with ThreadPoolExecutor(16) as pool:
        for file, names in zip(files, pool.map(lambda f: _header(spark, f), files)):
            if names:
                by_header[names].append(file)
    parts = []
    for names, same in sorted(by_header.items()):
        cells = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(names))])
        records = spark.read.schema(cells).csv(same, header=True, multiLine=True, quote='"', escape='"', mode="PERMISSIVE")
        parts.append(records.select(*[
            (F.col(f"_{names.index(c)}") if c in names else F.lit(None).cast("string")).alias(c) for c in PANEL_COLUMNS]))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], RAW_PANEL_SCHEMA)
