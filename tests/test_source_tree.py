"""Repairs, version history, imported posts, the feed and related posts against plain-Python versions."""

import datetime as dt
import os
import random
import re
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from pressroom.plans import posts, source_tree, taxonomy
from pressroom.sources.tables import ARCHIVE_POSTS, SOURCE_FILES, read_table

UTC = dt.timezone.utc


def source_rows(spark, rows):
    """Scan rows (file_id, path, raw_text, scanned_at, modified_at) as a table."""
    return spark.createDataFrame([(i, p, os.path.dirname(p), t, len(t), m, s) for i, p, t, s, m in rows], SOURCE_FILES)


# The faults in these texts are made up for the test.
REPAIRS = {
    "﻿﻿---\ntitle: x\n---\nbody\n": (["bom"], "---\ntitle: x\n---\nbody\n"),
    "---\r\n\ttitle: \"a b  \r\n---\r\n\tbody\r\r\n": (["line_ends", "tab", "quote"], '---\ntitle: "a b"  \n---\n\tbody\n'),
    "---\ndate: 03/04/2020 \ntitle: t\n---\ndate: 03/04/2020\n": (["date"], "---\ndate: 2020-04-03 \ntitle: t\n---\ndate: 03/04/2020\n"),
    '---\ndate: "03/04/2020"\n---\n': (["date"], '---\ndate: "2020-04-03"\n---\n'),
    "---\ndate: 31/02/2020\n---\n": None,
    "---\n\tdate: 03/04/2020\nnever closed\n": None,
    "": None,
    "---\n---\n": None,
}


def test_repairs(spark):
    now = dt.datetime(2026, 7, 1, tzinfo=UTC)
    files = source_rows(spark, [(i, f"docs/{i}.md", text, now, None) for i, text in enumerate(REPAIRS)])
    found = {r.file_id: (r.fixes, r.new_text) for r in source_tree.repairs(files).collect()}
    assert found == {i: wanted for i, wanted in enumerate(REPAIRS.values()) if wanted}
    again = files.join(source_tree.repairs(files).select("file_id", "new_text"), "file_id").withColumn("raw_text", F.col("new_text"))
    assert source_tree.repairs(again).count() == 0


def plain_history(rows):
    by_file = {}
    for file_id, path, text, scanned, modified in set(rows):
        by_file.setdefault(file_id, []).append((scanned, modified is not None, modified or scanned, text, path))
    for file_id, scans in by_file.items():
        versions = []
        for scanned, _, _, text, path in sorted(scans):
            if not versions or versions[-1][:2] != (path, text):
                versions.append((path, text, scanned, set()))
            versions[-1][3].add(scanned)
        for i, (path, text, start, times) in enumerate(versions):
            end = versions[i + 1][2] if i + 1 < len(versions) else None
            yield file_id, i + 1, path, text, start, end, len(times)


def test_history_of_repeated_tied_and_returning_texts(spark):
    rnd = random.Random(3)
    day = dt.datetime(2026, 7, 1)
    rows = []
    for _ in range(400):
        modified = rnd.choice([None, day, day + dt.timedelta(hours=1)])
        file_id = rnd.choice([1, 1, 1, 2, 3, 4])
        rows.append((file_id, rnd.choice(["a.md", "b.md"]), rnd.choice("xyY"), day + dt.timedelta(days=rnd.randrange(60)), modified))
    found = source_tree.version_history(source_rows(spark, rows + rows[:50]))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == sorted(plain_history(rows), key=lambda r: r[:2])


def test_imported_posts_read_back_as_yaml(spark):
    yaml = pytest.importorskip("yaml")
    time = dt.datetime(2024, 2, 29, 23, 59, 58, 120000, tzinfo=UTC)
    odd = 'He said: "a\\b" # no\x85  end\x7f\U0001f600'
    archive = spark.createDataFrame(
        [
            (1, " Slug ", f" {odd} ", "old", "c", ["a"], "me", "published", time, time),
            (1, " Slug ", f" {odd} ", "---\nnew\n", " C: d ", ["b", " a", "a", None, " ", "A"], " me ", " Published ", time, time + dt.timedelta(1)),
            (2, "slug", None, "", None, None, "", None, time, time),
            (3, " ", "t", "b", None, None, None, "draft", time, time),
            (4, "s", "t", "b", None, None, None, "draft", None, time),
        ],
        ARCHIVE_POSTS,
    )
    latest = source_tree.latest_posts(archive)
    files = {r.post_id: r for r in source_tree.posts_as_files(latest).collect()}
    assert {i: r.path for i, r in files.items()} == {1: "_posts/2024-02-29-slug.md", 2: "_posts/2024-02-29-slug-2.md"}
    _, fields, body = re.split(r"^---\n", files[1].raw_text, maxsplit=2, flags=re.M)
    assert yaml.safe_load(fields) == {"title": odd, "date": time, "author": "me", "categories": ["C: d"], "tags": ["b", "a", "A"]}
    assert body == "---\nnew\n"
    assert yaml.safe_load(files[2].raw_text.split("---\n")[1]) == {"date": time, "published": False}
    assert {(r.post_id, r.reason) for r in source_tree.post_problems(latest).collect()} == {(3, "no_slug"), (4, "no_date")}


def test_import_covers_the_archive(spark, base_dir):
    latest = source_tree.latest_posts(read_table(spark, base_dir, "archive_posts"))
    files = source_tree.posts_as_files(latest)
    assert files.count() + source_tree.post_problems(latest).select("post_id").distinct().count() == latest.count()
    assert files.select("path").distinct().count() == files.count()


def test_feed_is_well_formed_and_in_order(spark, tmp_path):
    rows = [
        (1, 'A <b> & "c"\x01', None, "", ["News", "news", "Big"], "2024-03-05", "_posts/2024-03-05-first.one.md"),
        (2, None, " Me ", "//own//path", [], "2024-03-06 01:00:00 +0200", "_posts/x.md"),
        (3, "no date", None, None, [], None, "_posts/y.md"),
    ]
    published = spark.createDataFrame(
        [(*r, "_posts") for r in rows],
        "file_id long, title string, author string, permalink string, categories array<string>, date string, path string, dir string",
    )
    entries = posts.feed_entries(published, "/:categories/:year/:month/:day/:title/", "https://x.org", "Site & co")
    found = {r.file_id: r for r in entries.collect()}
    assert {i: (r["rank"], r.url) for i, r in found.items()} == {
        2: (1, "https://x.org/own/path"),
        1: (2, "https://x.org/news/big/2024/03/05/first.one/"),
    }
    assert "<updated>2024-03-05T23:00:00Z</updated><author><name>Me</name></author></entry>" in found[2].entry
    posts.write_feed(entries, str(tmp_path / "feed"), "https://x.org", "Site & co")
    written = b"".join(p.read_bytes() for p in sorted((tmp_path / "feed").glob("part-*")))
    atom = "{http://www.w3.org/2005/Atom}"
    assert [e.findtext(f"{atom}title") for e in ET.fromstring(written).iter(f"{atom}entry")] == ["", 'A <b> & "c"']


def test_related_posts_by_tags_match_all_pairs(spark):
    rnd = random.Random(5)
    # Every post has the tag "all"; some repeat a tag in another case.
    tags = {i: ["all", *rnd.sample(["a", "b", "c", "D", " d", "e  f", "e f"], rnd.randrange(5))] for i in range(120)}
    published = spark.createDataFrame([(i, "_posts", t) for i, t in tags.items()], "file_id long, dir string, tags array<string>")
    folded = {i: {t.strip().lower() for t in ts} for i, ts in tags.items()}
    wanted = set()
    for i in folded:
        ranked = sorted((-len(folded[i] & folded[j]), j) for j in folded if j != i)[:5]
        wanted |= {(i, j, -n, rank) for rank, (n, j) in enumerate(ranked, 1)}
    assert set(map(tuple, taxonomy.related_by_tags(published).collect())) == wanted
