"""Streaming jobs: any batching, late rows and a restart give the batch result."""

from __future__ import annotations

import datetime
import os
import random
import tempfile

from pressroom.plans.scans import ingest
from pressroom.sources import SiteTables
from pressroom.streaming import scans as s


def _land(spark, rows, folder, start, count, per_file):
    for i in range(start, start + count):
        chunk = rows[i * per_file:(i + 1) * per_file]
        if chunk:
            spark.createDataFrame(chunk, s.SOURCE_FILES).coalesce(1).write.parquet(f"{folder}/tmp-{i}")
            part = [f for f in os.listdir(f"{folder}/tmp-{i}") if f.endswith(".parquet")][0]
            os.rename(f"{folder}/tmp-{i}/{part}", f"{folder}/source_files-{i:04d}.parquet")


def test_streams_survive_restart_and_disorder(spark, base_dir):
    src = SiteTables(spark, base_dir).source_files
    rows = src.collect()
    # Arrival order: by scan time, but every fourth row arrives up to 19 days late.
    rng = random.Random(7)
    delay = {i: (rng.uniform(0, 19) if i % 4 == 0 else 0.0) for i in range(len(rows))}
    order = sorted(range(len(rows)), key=lambda i: rows[i]["scanned_at"] + datetime.timedelta(days=delay[i]))
    rows = [rows[i] for i in order]
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing = f"{root}/landing"
    os.makedirs(landing)
    per_file = max(1, len(rows) // 6 + 1)
    _land(spark, rows, landing, 0, 3, per_file)
    stream = s.scan_stream(spark, landing, max_files_per_trigger=1)
    s.ingest_stream(stream, f"{root}/table", f"{root}/ck_ingest").awaitTermination()
    s.scan_rate_stream(stream, f"{root}/log", f"{root}/ck_rate").awaitTermination()
    # Stop, more scans land, restart from the same checkpoints.
    _land(spark, rows, landing, 3, 4, per_file)
    stream = s.scan_stream(spark, landing, max_files_per_trigger=2)
    s.ingest_stream(stream, f"{root}/table", f"{root}/ck_ingest").awaitTermination()
    s.scan_rate_stream(stream, f"{root}/log", f"{root}/ck_rate").awaitTermination()

    got = s.VersionedTable(spark, f"{root}/table").read().select(*s.STREAM_COLUMNS)
    exp = ingest(src).select(*s.STREAM_COLUMNS)
    assert got.count() == exp.count()
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0

    rate = s.hourly_report(spark.read.parquet(f"{root}/log"))
    batch = s.batch_hourly_report(src)
    assert rate.exceptAll(batch).count() == 0 and batch.exceptAll(rate).count() == 0
