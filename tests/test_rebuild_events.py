"""Rebuild events of a stream that stops and continues, against the plain rule over all scans."""

import datetime as dt
import itertools
import os
import random

from pressroom.sources.tables import SOURCE_FILES
from pressroom.streaming.rebuilds import rebuild_stream
from pressroom.streaming.scans import scan_stream

QUIET = dt.timedelta(hours=24)


def plain_events(rows):
    by_file = {}
    for file_id, path, text, modified, scanned in set(rows):
        by_file.setdefault(file_id, []).append((scanned, modified is not None, modified or scanned, text, path))
    for file_id, scans in by_file.items():
        versions = [next(group) for _, group in itertools.groupby(sorted(scans), key=lambda scan: scan[3:])]
        last = None
        for version, following in itertools.zip_longest(versions, versions[1:]):
            if following is None or following[0] - version[0] >= QUIET:
                if version[3:] != last:
                    yield file_id, version[0] + QUIET, version[4], "changed" if last else "new"
                last = version[3:]


def test_events_do_not_depend_on_batches(spark, tmp_path):
    rng = random.Random(6)
    start, tick = dt.datetime(2026, 7, 1), dt.timedelta(microseconds=1)
    rows = []
    for file_id in range(60):
        at = start
        for _ in range(rng.randrange(1, 9)):
            at += rng.choice([QUIET, QUIET - tick, QUIET / 5, 3 * QUIET, dt.timedelta(0)])
            rows.append((file_id, rng.choice(["a.md", "a.md", "b.md"]), rng.choice("xy"), rng.choice([None, start]), at))
    arriving = rows + rows[:40]
    rng.shuffle(arriving)
    landed, folder = str(tmp_path / "landed"), str(tmp_path / "events")
    for part in range(3):
        scans = [(i, p, os.path.dirname(p), t, len(t), m, s) for i, p, t, m, s in arriving[part::3]]
        spark.createDataFrame(scans, SOURCE_FILES).coalesce(1).write.mode("append").parquet(landed)
        if part != 1:  # the second run finds two new files and reads one at a time
            rebuild_stream(scan_stream(spark, landed, glob=None, max_files_per_trigger=1), folder).awaitTermination()
    latest = max(name for name in os.listdir(f"{folder}/events") if name.startswith("v="))
    found = [tuple(r) for r in spark.read.parquet(f"{folder}/events/{latest}").collect()]
    assert sorted(found) == sorted(plain_events(rows))
