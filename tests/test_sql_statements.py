"""Reports agree with their plain SQL statements, run by DuckDB on the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from pressroom.plans import activity, assets, content, scans

CASES = [
    (assets.duplicate_assets, assets.DUPLICATE_ASSETS_SQL),
    (assets.asset_usage_by_type, assets.ASSET_USAGE_BY_TYPE_SQL),
    (assets.largest_assets_per_folder, assets.LARGEST_ASSETS_PER_FOLDER_SQL),
    (assets.image_audit, assets.IMAGE_AUDIT_SQL),
    (scans.scan_duplicates_report, scans.SCAN_DUPLICATES_REPORT_SQL),
    (scans.size_mismatch_report, scans.SIZE_MISMATCH_REPORT_SQL),
    (content.folder_tree_rollup, content.FOLDER_TREE_ROLLUP_SQL),
    (scans.encoding_report, scans.ENCODING_REPORT_SQL),
    (content.stale_content, content.STALE_CONTENT_SQL),
    (activity.editing_sessions, activity.EDITING_SESSIONS_SQL),
]


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 9) if isinstance(v, float) and not math.isnan(v) else v) for v in row)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, base_dir, job, sql):
    con = duckdb.connect()
    for name in ("asset_files", "source_files"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(base_dir, name + '.parquet')}')")
    expected = con.execute(sql)
    names = [d[0] for d in expected.description]
    want = sorted((tuple(r) for r in expected.fetchall()), key=_key)
    got_df = job(spark, base_dir)
    assert got_df.columns == names
    got = sorted((tuple(r) for r in got_df.collect()), key=_key)
    assert len(got) == len(want)
    assert got == want
