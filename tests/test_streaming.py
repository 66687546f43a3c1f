"""Streaming jobs reach the batch result whatever the batch split, across restarts."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelkit.operators import distribution as dist
from panelkit.operators import panel as ops
from panelkit.operators.upsert import UPSERT_COLUMNS, panel_upsert
from panelkit.sources.panel import read_raw_panel, type_panel
from panelkit.sources.tables import read_corrections
from panelkit.streaming import ingest, state
from tests.compare import assert_same


def split_table(source_dir: str, table: str, parts: int, target: str) -> list[str]:
    """Write a table as several files, rows shuffled, so a stream sees several batches."""
    data = pq.read_table(os.path.join(source_dir, f"{table}.parquet"))
    idx = list(range(data.num_rows))
    idx = idx[1::2] + idx[0::2]  # later rows first: some rows arrive late
    data = data.take(idx)
    size = (data.num_rows + parts - 1) // parts
    files = []
    for i in range(parts):
        path = os.path.join(target, f"{table}-{i:02d}.parquet")
        pq.write_table(data.slice(i * size, size), path)
        files.append(path)
    return files


def staged(source_dir, table, parts):
    """A folder to which the split files are released in two steps."""
    stage = tempfile.mkdtemp(prefix="stage-")
    live = tempfile.mkdtemp(prefix="live-")
    files = split_table(source_dir, table, parts, stage)
    return files, live


def release(files, live):
    for f in files:
        os.link(f, os.path.join(live, os.path.basename(f)))


def as_pandas(df):
    return df.toPandas()


@pytest.fixture(scope="module")
def small(sf0001):
    return sf0001


def test_ingest_resumes_without_loss_or_repeats(spark, small):
    files, live = staged(small, "country_days", 4)
    table = tempfile.mkdtemp(prefix="t-") + "/panel"
    ckpt = tempfile.mkdtemp(prefix="c-")
    release(files[:2], live)
    ingest.panel_ingest_stream_job(spark, live, table=table, checkpoint=ckpt, max_files_per_trigger=1)
    release(files[2:], live)
    out = ingest.panel_ingest_stream_job(spark, live, table=table, checkpoint=ckpt, max_files_per_trigger=1)
    expected = type_panel(read_raw_panel(spark, os.path.join(small, "country_days.parquet")))
    assert_same(out, expected.toPandas())


def test_snapshot_stream_equals_batch(spark, small):
    files, live = staged(small, "country_days", 3)
    table = tempfile.mkdtemp(prefix="t-") + "/snap"
    ckpt = tempfile.mkdtemp(prefix="c-")
    release(files[:1], live)
    state.snapshot_stream_job(spark, live, table=table, checkpoint=ckpt, max_files_per_trigger=1)
    release(files[1:], live)
    out = state.snapshot_stream_job(spark, live, table=table, checkpoint=ckpt, max_files_per_trigger=1)
    panel = type_panel(read_raw_panel(spark, os.path.join(small, "country_days.parquet")))
    assert_same(out, ops.latest_snapshot(panel).toPandas())


def test_bands_stream_equals_batch(spark, small):
    files, live = staged(small, "country_days", 3)
    table = tempfile.mkdtemp(prefix="t-") + "/bands"
    ckpt = tempfile.mkdtemp(prefix="c-")
    release(files[:2], live)
    state.quantile_bands_stream_job(spark, live, table=table, checkpoint=ckpt, max_files_per_trigger=1)
    release(files[2:], live)
    out = state.quantile_bands_stream_job(spark, live, table=table, checkpoint=ckpt,
                                          max_files_per_trigger=1)
    panel = type_panel(read_raw_panel(spark, os.path.join(small, "country_days.parquet")))
    assert_same(out, dist.quantile_bands(dist.band_values(panel), 0.9).toPandas(), rel=1e-9)


def test_correction_stream_equals_batch_upsert(spark, small):
    files, live = staged(small, "panel_corrections", 3)
    shutil.copy(os.path.join(small, "country_days.parquet"), live)
    table = tempfile.mkdtemp(prefix="t-") + "/corrected"
    ckpt = tempfile.mkdtemp(prefix="c-")
    release(files[:1], live)
    state.correction_stream_upsert_job(spark, live, table=table, checkpoint=ckpt, max_files_per_trigger=1)
    release(files[1:], live)
    out = state.correction_stream_upsert_job(spark, live, table=table, checkpoint=ckpt,
                                             max_files_per_trigger=1)
    panel = type_panel(read_raw_panel(spark, os.path.join(small, "country_days.parquet")))
    expected = panel_upsert(panel, read_corrections(spark, small)).select(*UPSERT_COLUMNS)
    assert_same(out, expected.toPandas())


def test_correction_stream_survives_a_crash_while_writing(spark, small):
    files, live = staged(small, "panel_corrections", 2)
    shutil.copy(os.path.join(small, "country_days.parquet"), live)
    table = tempfile.mkdtemp(prefix="t-") + "/corrected"
    ckpt = tempfile.mkdtemp(prefix="c-")
    release(files[:1], live)
    first = state.correction_stream_upsert_job(spark, live, table=table, checkpoint=ckpt).toPandas()
    # The next batch stopped halfway: its folder exists, part of a month is missing, nothing is committed.
    part = next(name for name in sorted(os.listdir(f"{table}/batch_id=0")) if name.startswith("month="))
    os.makedirs(f"{table}/batch_id=1/{part}")
    assert_same(state.correction_stream_upsert_job(spark, live, table=table, checkpoint=ckpt), first)
    release(files[1:], live)
    out = state.correction_stream_upsert_job(spark, live, table=table, checkpoint=ckpt)
    panel = type_panel(read_raw_panel(spark, os.path.join(small, "country_days.parquet")))
    assert_same(out, panel_upsert(panel, read_corrections(spark, small)).select(*UPSERT_COLUMNS).toPandas())


def test_activity_stream_equals_batch_counts(spark, small):
    files, live = staged(small, "view_requests", 3)
    table = tempfile.mkdtemp(prefix="t-") + "/activity"
    ckpt = tempfile.mkdtemp(prefix="c-")
    release(files[:2], live)
    state.request_activity_stream_job(spark, live, table=table, checkpoint=ckpt, max_files_per_trigger=1)
    release(files[2:], live)
    out = state.request_activity_stream_job(spark, live, table=table, checkpoint=ckpt,
                                            max_files_per_trigger=1)
    log = spark.read.parquet(os.path.join(small, "view_requests.parquet"))
    expected = (log.select(F.date_trunc("hour", "requested_at").cast("timestamp_ntz").alias("hour"),
                           F.lower(F.regexp_replace("view", r"^\s+|\s+$", "")).alias("view"),
                           "request_id", "session_id")
                .groupBy("hour", "view").agg(F.count_distinct("request_id").alias("requests"),
                                             F.count_distinct("session_id").alias("sessions")))
    assert_same(out, expected.toPandas())


def test_stream_reads_a_table_of_part_files(spark, small):
    folder = tempfile.mkdtemp(prefix="parts-")
    log = spark.read.parquet(os.path.join(small, "view_requests.parquet"))
    log.repartition(3).write.parquet(os.path.join(folder, "view_requests.parquet"))
    from_parts = state.request_activity_stream_job(spark, folder)
    assert_same(from_parts, state.request_activity_stream_job(spark, small).toPandas())
