"""PageRank on a small link graph built here, against a dense power iteration.

The files and links are made up for the test.  Odd cases: a file whose only
link points at its own one-file folder, a file linking to its own larger
folder, a repeated link, a link to a folder with no files and a file with
no links at all.
"""

from __future__ import annotations

import numpy as np

from pressroom.plans import graph

SCHEMA = "file_id bigint, dir string, raw_text string"

FILES = [
    (1, "solo", "see [me](/solo/) only"),
    (2, "docs", "to [guide](/guide) and [guide again](/guide#top) and [own](/docs)"),
    (3, "docs", "to [blog](/blog?x=1)"),
    (4, "guide", "to [docs](/docs/) and [nowhere](/missing)"),
    (5, "guide", "no links here"),
    (6, "blog", "to [solo](/solo) and [docs](/docs)"),
]


def _dense(files, damping=0.85, tol=1e-12):
    ids = [f[0] for f in files]
    pos = {f: i for i, f in enumerate(ids)}
    by_dir = {}
    for fid, d, _ in files:
        by_dir.setdefault(d, []).append(fid)
    out = {fid: set() for fid in ids}
    import re

    for fid, _, text in files:
        for t in re.findall(r"\[[^\]]*\]\(([^)\s]*)", text):
            if t.startswith("/") and not t.startswith("//"):
                folder = re.sub(r"/$", "", re.sub(r"^/", "", re.sub(r"[?#].*$", "", t)))
                out[fid] |= {v for v in by_dir.get(folder, []) if v != fid}
    n = len(ids)
    r = np.full(n, 1.0 / n)
    while True:
        new = np.full(n, (1 - damping) / n)
        dangling = sum(r[pos[u]] for u in ids if not out[u])
        new += damping * dangling / n
        for u in ids:
            for v in out[u]:
                new[pos[v]] += damping * r[pos[u]] / len(out[u])
        if np.max(np.abs(new - r)) <= tol:
            return dict(zip(ids, new))
        r = new


def test_pagerank_matches_dense_iteration(spark):
    current = spark.createDataFrame(FILES, SCHEMA)
    got = {r["file_id"]: r["rank"] for r in graph.ranks(current).collect()}
    want = _dense(FILES)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for fid, rank in want.items():
        assert abs(got[fid] - rank) < 1e-8
