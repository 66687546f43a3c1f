"""The panel export: its 31-column text schema and its typed form.

``type_panel`` is the single definition of how raw cells become values; every
operator that speaks of the typed panel uses it.  Typing is a projection, so
Catalyst prunes unused columns down to the Parquet scan.  Filters on the key
columns are applied to the raw text before typing, where they reach the scan
as pushed filters: a typed date equals ``d`` exactly when its text reads
``d`` as yyyy-MM-dd, and a typed code equals ``c`` exactly when its text does.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions.cleaning import MISSING_TOKENS, finite, lenient_date, null_missing, parse_number

# Column order of the export.
PANEL_COLUMNS = [
    "iso_code", "continent", "location", "date",
    "total_cases", "new_cases", "total_deaths", "new_deaths",
    "total_cases_per_million", "new_cases_per_million",
    "total_deaths_per_million", "new_deaths_per_million",
    "reproduction_rate", "icu_patients", "hosp_patients",
    "total_tests", "new_tests", "positive_rate", "tests_per_case", "tests_units",
    "total_vaccinations", "people_vaccinated", "people_fully_vaccinated",
    "new_vaccinations", "vaccinations_per_hundred",
    "people_fully_vaccinated_per_hundred",
    "population", "population_density", "gdp_per_capita", "aged_65_older",
    "human_development_index",
]
TEXT_COLUMNS = ("iso_code", "continent", "location", "tests_units")
NUMERIC_COLUMNS = [c for c in PANEL_COLUMNS if c not in TEXT_COLUMNS and c != "date"]

RAW_PANEL_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in PANEL_COLUMNS])
TYPED_PANEL_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType() if c in TEXT_COLUMNS
                   else T.DateType() if c == "date" else T.DoubleType())
     for c in PANEL_COLUMNS])


def type_panel(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Type a raw text panel: tokens become null, dates and numbers parse leniently.

    One output row per input row; nothing is dropped and bad cells never fail.
    ``keep`` names extra columns (such as delivery metadata) passed through first.
    Numbers are parsed as one array: a projection that spells out the parse of every
    column makes very long generated code, which takes about twice the time.
    """
    keep = list(keep)
    numbers = F.transform(F.transform(F.array(*NUMERIC_COLUMNS), parse_number), finite)
    texts = [(lenient_date(c) if c == "date" else null_missing(c)).alias(c) for c in PANEL_COLUMNS if c not in NUMERIC_COLUMNS]
    parsed = raw.select(*keep, *texts, numbers.alias("_numbers"))
    return parsed.select(*keep, *[F.col("_numbers")[NUMERIC_COLUMNS.index(c)].alias(c) if c in NUMERIC_COLUMNS else F.col(c)
                                  for c in PANEL_COLUMNS])


def spread_scan(raw: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer tasks than the session's parallelism.

    An export written as a single row group is read by one task; typing its
    cells is then serial.  Many-file tables keep their natural split.  Rows are
    hash-partitioned on all their cells (cheaper than a round-robin split,
    which sorts every row first to stay deterministic); only exact copies of
    one row share a partition.
    """
    spark = raw.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if raw.rdd.getNumPartitions() < parallelism:
        return raw.repartition(parallelism, F.xxhash64(*raw.columns))
    return raw


def _date_text(d: str | dt.date) -> str:
    if isinstance(d, dt.date):
        return d.isoformat()
    parsed = dt.date.fromisoformat(str(d))
    return parsed.isoformat()


def read_raw_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read the export as stored: every cell text, in the 31-column schema."""
    return spark.read.schema(RAW_PANEL_SCHEMA).parquet(path)


def panel_path(source_dir: str) -> str:
    return f"{source_dir.rstrip('/')}/country_days.parquet"


_TYPED_TABLES: dict[tuple, str] = {}


def _source_signature(spark: SparkSession, path: str) -> tuple:
    """Size, file count and modification time of a source path (file or folder)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    return (summary.getLength(), summary.getFileCount(),
            fs.getFileStatus(hpath).getModificationTime())


def _typing_code_digest() -> str:
    """A digest of the typing rules' source, so changed rules never reuse an old table."""
    import hashlib
    import inspect

    from panelkit.functions import cleaning

    text = inspect.getsource(cleaning) + inspect.getsource(type_panel) + repr(PANEL_COLUMNS)
    return hashlib.sha1(text.encode()).hexdigest()[:12]


def typed_panel_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed panel of ``source_dir``, typed once and stored as Parquet.

    The typed table lives in the shared work folder under a name derived from
    the source path, its size, file count and modification time, and the
    typing rules, so every session (and every job of a cluster) reuses it
    until the export or the rules change.
    It is written by the first reader: the export is typed in parallel (see
    ``spread_scan``) row by row, so that no task holds its share in memory;
    filters on typed columns reach the scan as pushed filters.
    """
    import hashlib

    from panelkit.session import path_exists, work_dir

    path = panel_path(source_dir)
    signature = _source_signature(spark, path)
    key = (id(spark.sparkContext), path, signature)
    if key not in _TYPED_TABLES:
        digest = hashlib.sha1(repr((path, signature, _typing_code_digest())).encode()).hexdigest()[:20]
        target = f"{work_dir(spark)}/panelkit-typed/{digest}"
        if not path_exists(spark, f"{target}/_SUCCESS"):
            type_panel(spread_scan(read_raw_panel(spark, path))).write.mode("overwrite").parquet(target)
        _TYPED_TABLES[key] = target
    return spark.read.schema(TYPED_PANEL_SCHEMA).parquet(_TYPED_TABLES[key])


def read_panel(spark: SparkSession, source_dir: str, *,
               dates: Iterable[str | dt.date] | None = None,
               iso_code: str | None = None) -> DataFrame:
    """The typed panel of ``source_dir``, optionally restricted on its keys.

    ``dates`` keeps rows whose date is one of the given days and ``iso_code``
    rows of one exact code; both restrictions are pushed to the Parquet scan
    of the typed table.
    """
    panel = typed_panel_table(spark, source_dir)
    if dates is not None:
        panel = panel.where(F.col("date").isin([as_date(d) for d in dates]))
    if iso_code is not None:
        panel = panel.where(F.col("iso_code") == F.lit(iso_code))
    return panel


def as_date(d: str | dt.date) -> dt.date:
    """A Python date from ISO text or a date; rejects anything else."""
    if isinstance(d, dt.date):
        return d
    try:
        return dt.date.fromisoformat(str(d))
    except ValueError as exc:
        raise ValueError(f"not a yyyy-MM-dd date: {d!r}") from exc
