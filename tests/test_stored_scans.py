"""Stored current-files tables after reruns and stops, and the sitemap of a build."""

import datetime as dt
import os

import pytest

from pressroom.operators.versioned import VersionedTable
from pressroom.plans import scans, site

CUTOFF = dt.datetime(2026, 7, 15)


def plain_merge(rows):
    def latest(found, order):
        best = {}
        for row in sorted(found, key=order):
            best[row["file_id"]] = row
        return best

    by_text = lambda r: (r["scanned_at"], r["raw_text"])
    by_change = lambda r: (r["scanned_at"], r["modified_at"] is not None, r["modified_at"] or CUTOFF, r["raw_text"])
    base = latest((r for r in rows if r["scanned_at"] < CUTOFF), by_text)
    update = latest((r for r in rows if r["scanned_at"] >= CUTOFF), by_change)
    for file_id in base.keys() | update.keys():
        old, new = base.get(file_id), update.get(file_id)
        if old and new:
            action = "same" if (old["path"], old["raw_text"]) == (new["path"], new["raw_text"]) else "update"
        else:
            action = "insert" if new else "keep"
        row = new or old
        yield file_id, row["path"], row["raw_text"], row["scanned_at"], action


def test_merge_gives_the_same_table_after_a_rerun_and_a_stop(spark, base_dir, model, monkeypatch):
    wanted = sorted(plain_merge(model["rows"]))
    assert sorted(map(tuple, scans.merge_scan_upsert(spark, base_dir).collect())) == wanted

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as broken:  # stops once the earlier scans are stored
        broken.setattr(scans, "merge_into", stop)
        with pytest.raises(InterruptedError):
            scans.merge_scan_upsert(spark, base_dir)
    assert sorted(map(tuple, scans.merge_scan_upsert(spark, base_dir).collect())) == wanted


def test_ingest_writes_one_table(spark, base_dir):
    first, second = (scans.ingest_source_scan(spark, base_dir) for _ in range(2))
    folders = [{os.path.dirname(os.path.dirname(file)) for file in table.inputFiles()} for table in (first, second)]
    assert folders[0] == folders[1] and len(folders[0]) == 1
    table = VersionedTable(spark, folders[0].pop())
    assert table.latest_version() >= 1
    assert sorted(first.select("file_id", "n_versions").collect()) == sorted(second.select("file_id", "n_versions").collect())


def test_sitemap_lists_the_rendered_pages(spark, base_dir):
    listed = sorted((r.loc, r.file_id) for r in site.sitemap_entries(spark, base_dir).collect())
    pages = [r for r in site.render_site(spark, base_dir).where("kind = 'page'").select("url", "source_id").collect()]
    assert len(listed) == len(pages) == len({loc for loc, _ in listed})
    assert {file_id for _, file_id in listed} == {r.source_id for r in pages}
    assert all(loc.endswith(r.url) for (loc, _), r in zip(sorted(listed, key=lambda e: e[1]), sorted(pages, key=lambda r: r.source_id)))
