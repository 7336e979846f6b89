"""Each job against a brute-force reading of its rules, over whole tables."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest

from pressroom.plans import assets, authors, content, graph, links, posts, scans, site, taxonomy
from tests import site_model as m


def collect(df, *cols):
    cols = cols or df.columns
    out = []
    for r in df.select(*cols).collect():
        t = []
        for c in cols:
            v = r[c]
            if isinstance(v, list):
                v = tuple(v)
            t.append(v)
        out.append(tuple(t))
    return out


def test_parse_front_matter(spark, base_dir, model):
    got = {r[0]: r for r in collect(content.parse_front_matter(spark, base_dir))}
    assert set(got) == set(model["current"])
    for f, p in model["parsed"].items():
        ok = p["status"] == "ok"
        exp = (
            f,
            model["current"][f]["path"],
            p["status"],
            m.field(p, "title"),
            m.field(p, "layout"),
            m.field(p, "author"),
            m.field(p, "permalink"),
            m.is_draft(p),
            tuple(p["lists"]["tags"]) if ok else (),
            tuple(p["lists"]["categories"]) if ok else (),
            p["body"],
        )
        assert got[f] == exp, f


def test_word_counts(spark, base_dir, model):
    got = set(collect(content.word_counts_reading_time(spark, base_dir)))
    exp = set()
    for f, p in model["parsed"].items():
        n = len(m.words(p["body"]))
        exp.add((f, n, len(p["body"]), m.reading_minutes(n)))
    assert got == exp


def test_tag_counts_and_index(spark, base_dir, model):
    files = collections.defaultdict(set)
    variants = collections.defaultdict(set)
    pairs = set()
    for f, p in model["parsed"].items():
        if not m.is_published(p):
            continue
        for t in p["lists"]["tags"]:
            k = m.fold(t)
            if k:
                files[k].add(f)
                variants[k].add(t.strip())
                pairs.add((k, f, model["current"][f]["path"]))
    assert set(collect(taxonomy.tag_counts(spark, base_dir))) == {(k, len(files[k]), len(variants[k])) for k in files}
    assert set(collect(taxonomy.tag_index(spark, base_dir))) == pairs


def test_category_index(spark, base_dir, model):
    by_cat = collections.defaultdict(list)
    for f, p in model["parsed"].items():
        if m.is_published(p):
            d = m.date_prefix(m.field(p, "date"))
            for c in {m.fold(x) for x in p["lists"]["categories"]} - {""}:
                by_cat[c].append((d, f))
    exp = set()
    for c, items in by_cat.items():
        items.sort(key=lambda x: (x[0] is None, -(x[0].toordinal() if x[0] else 0), x[1]))
        for i, (d, f) in enumerate(items, 1):
            exp.add((c, f, d, i))
    assert set(collect(taxonomy.category_index(spark, base_dir))) == exp


def _posts(model):
    for f, p in model["parsed"].items():
        if m.is_published(p) and model["current"][f]["dir"] == "_posts":
            yield f, p


def test_feed_latest(spark, base_dir, model):
    timed = [(m.post_time(m.field(p, "date")), f, p) for f, p in _posts(model)]
    timed = sorted([x for x in timed if x[0] is not None], key=lambda x: (x[0], x[1]), reverse=True)[:20]
    exp = [(f, m.field(p, "title"), m.field(p, "author"), t, i) for i, (t, f, p) in enumerate(timed, 1)]
    got = sorted(collect(posts.feed_latest(spark, base_dir), "file_id", "title", "author", "post_time", "rank"), key=lambda r: r[4])
    assert got == exp


def test_paginate_home(spark, base_dir, model):
    size = 12
    dated = []
    for f, p in _posts(model):
        d = m.date_prefix(m.field(p, "date")) or m.date_prefix(model["current"][f]["path"].rsplit("/", 1)[-1])
        if d is not None:
            dated.append((d, f))
    dated.sort(reverse=True)
    exp = {(f, i, math.ceil(i / size), (i - 1) % size == 0) for i, (d, f) in enumerate(dated, 1)}
    assert set(collect(posts.paginate_home(spark, base_dir))) == exp


def test_post_archive(spark, base_dir, model):
    groups = collections.defaultdict(list)
    for f, p in _posts(model):
        d = m.date_prefix(m.field(p, "date")) or m.date_prefix(model["current"][f]["path"].rsplit("/", 1)[-1])
        if d is not None:
            groups[(d.year, d.month)].append((d, f))
    exp = {(y, mo, len(v), min(v)[1]) for (y, mo), v in groups.items()}
    assert set(collect(posts.post_archive_monthly(spark, base_dir))) == exp


def test_ingest_versions(spark, base_dir, model):
    distinct = collections.defaultdict(set)
    for r in model["rows"]:
        distinct[r["file_id"]].add(tuple(sorted((k, str(v)) for k, v in r.items())))
    got = {r[0]: r for r in collect(scans.ingest_source_scan(spark, base_dir), "file_id", "raw_text", "scanned_at", "n_versions")}
    assert set(got) == set(model["current"])
    for f, r in model["current"].items():
        assert got[f] == (f, r["raw_text"], r["scanned_at"], len(distinct[f]))


def test_scan_duplicates(spark, base_dir, model):
    by = collections.defaultdict(list)
    for r in model["rows"]:
        by[r["file_id"]].append(r)
    exp = set()
    for f, rs in by.items():
        if len(rs) > 1:
            d = {tuple(sorted((k, str(v)) for k, v in r.items())) for r in rs}
            exp.add((f, len(rs), len(d), len({r["raw_text"] for r in rs})))
    assert set(collect(scans.scan_duplicates_report(spark, base_dir))) == exp


def test_size_and_encoding(spark, base_dir, model):
    exp = set()
    enc = collections.defaultdict(lambda: [0] * 5)
    for f, r in model["current"].items():
        actual = len(r["raw_text"].encode("utf-8"))
        if r["byte_size"] is None or r["byte_size"] != actual:
            exp.add((f, r["byte_size"], actual, None if r["byte_size"] is None else r["byte_size"] - actual))
        e = enc[r["dir"]]
        t = r["raw_text"]
        seg = r["path"].rsplit("/", 1)[-1]
        ext = seg.rsplit(".", 1)[1] if "." in seg else ""
        e[0] += 1
        e[1] += t.startswith("﻿")
        e[2] += "\r\n" in t
        e[3] += any(c.isupper() for c in ext)
        e[4] += any(ord(c) > 127 for c in (t[1:] if t.startswith("﻿") else t))
    assert set(collect(scans.size_mismatch_report(spark, base_dir))) == exp
    assert set(collect(scans.encoding_report(spark, base_dir))) == {(d, *v) for d, v in enc.items()}


def test_heading_outline_and_code_blocks(spark, base_dir, model):
    exp_h = set()
    blocks = collections.defaultdict(lambda: [0, 0, 0])
    for f, p in model["parsed"].items():
        inside, seq, fences = False, 0, 0
        for line in p["body"].split("\n"):
            line = line.rstrip("\r")
            if line.startswith("```"):
                inside = not inside
                fences += 1
                continue
            hm = None if inside else __import__("re").match(r"^(#{1,6}) (.*)$", line)
            if hm:
                seq += 1
                exp_h.add((f, seq, len(hm.group(1)), hm.group(2).strip()))
        b = blocks[model["current"][f]["dir"]]
        b[0] += 1
        b[1] += fences // 2
        b[2] += fences % 2
    assert set(collect(content.heading_outline(spark, base_dir))) == exp_h
    assert set(collect(content.code_block_stats(spark, base_dir))) == {(d, *v) for d, v in blocks.items()}


def test_excerpts(spark, base_dir, model):
    sep = "<!--more-->"
    exp = set()
    for f, p in model["parsed"].items():
        b = p["body"].replace("\r\n", "\n")
        if sep in b:
            e = b.split(sep, 1)[0]
        elif "\n\n" in b:
            e = b.split("\n\n", 1)[0]
        else:
            e = b
        exp.add((f, e.strip(), sep in b))
    assert set(collect(content.excerpts(spark, base_dir))) == exp


def test_search_index(spark, base_dir, model):
    exp = collections.Counter()
    in_title = set()
    for f, p in model["parsed"].items():
        if not m.is_published(p):
            continue
        tw = m.words(m.field(p, "title") or "")
        for w in tw + m.words(p["body"]):
            exp[(w, f)] += 1
        in_title.update((w, f) for w in tw)
    got = set(collect(content.search_index(spark, base_dir)))
    assert got == {(w, f, n, (w, f) in in_title) for (w, f), n in exp.items()}


def test_drafts_and_future(spark, base_dir, model):
    build = dt.datetime(2026, 8, 1)
    exp = set()
    for f, p in model["parsed"].items():
        r = model["current"][f]
        d, pub = m.field(p, "draft"), m.field(p, "published")
        t = m.post_time(m.field(p, "date"))
        for reason, cond in (
            ("draft", d is not None and d.lower() == "true"),
            ("unpublished", pub is not None and pub.lower() == "false"),
            ("future", t is not None and t > build),
            ("drafts_folder", r["dir"].startswith("_drafts")),
        ):
            if cond:
                exp.add((f, r["path"], reason))
    assert set(collect(content.drafts_and_future(spark, base_dir))) == exp


def test_external_hosts_and_broken_links(spark, base_dir, model):
    hosts = collections.defaultdict(lambda: [0, set()])
    broken = collections.Counter()
    names = {a["path"] for a in model["asset_files"]}
    for r in model["current"].values():
        names.add(r["dir"])
        names.add(__import__("re").sub(r"\.[^./]*$", "", r["path"]))
    for f, r in model["current"].items():
        for t in m.links(r["raw_text"]):
            hm = __import__("re").match(r"^https?://([^/?#:]*)", t)
            if hm:
                h = hosts[hm.group(1).lower()]
                h[0] += 1
                h[1].add(f)
            if m.is_internal(t) and m.internal_folder(t) not in names:
                broken[(f, t)] += 1
    assert set(collect(links.external_link_hosts(spark, base_dir))) == {(k, v[0], len(v[1])) for k, v in hosts.items()}
    assert set(collect(links.broken_internal_links(spark, base_dir))) == {(f, t, n) for (f, t), n in broken.items()}


def test_orphans(spark, base_dir, model):
    edges = m.link_graph(model["current"])
    linked = {v for _, v in edges}
    exp = set()
    for f, p in model["parsed"].items():
        r = model["current"][f]
        outside = r["dir"] != "_posts" and not r["dir"].startswith("_posts/")
        if outside and m.is_published(p) and f not in linked:
            exp.add((f, r["path"], r["dir"]))
    assert set(collect(links.orphan_pages(spark, base_dir))) == exp


def test_graph_jobs(spark, base_dir, model):
    cur = model["current"]
    edges = m.link_graph(cur)
    nodes = sorted(cur)
    # Components by union-find.
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    comp = collections.defaultdict(list)
    for n in nodes:
        comp[find(n)].append(n)
    exp_c = {(n, min(ms), len(ms)) for ms in comp.values() for n in ms}
    assert set(collect(graph.link_components(spark, base_dir))) == exp_c
    # Breadth-first depth.
    out = collections.defaultdict(set)
    for u, v in edges:
        out[u].add(v)
    depth = {n: 0 for n in nodes if cur[n]["dir"] == "pages" or cur[n]["dir"].startswith("pages/")}
    frontier = list(depth)
    while frontier:
        nxt = []
        for u in frontier:
            for v in out[u]:
                if v not in depth:
                    depth[v] = depth[u] + 1
                    nxt.append(v)
        frontier = nxt
    assert set(collect(graph.link_depth_from_home(spark, base_dir))) == set(depth.items())
    # PageRank by power iteration.
    n = len(nodes)
    rank = {x: 1 / n for x in nodes}
    while True:
        dangling = sum(rank[x] for x in nodes if not out[x])
        new = {x: (1 - 0.85) / n + 0.85 * dangling / n for x in nodes}
        for u in nodes:
            for v in out[u]:
                new[v] += 0.85 * rank[u] / len(out[u])
        delta = max(abs(new[x] - rank[x]) for x in nodes)
        rank = new
        if delta <= 1e-9:
            break
    got = dict(collect(graph.link_graph_pagerank(spark, base_dir)))
    assert set(got) == set(nodes)
    assert max(abs(got[x] - rank[x]) for x in nodes) < 1e-8
    assert abs(sum(got.values()) - 1) < 1e-9


def test_related_posts(spark, base_dir, model):
    tags = {}
    for f, p in _posts(model):
        ts = {m.fold(t) for t in p["lists"]["tags"]} - {""}
        if ts:
            tags[f] = ts
    exp = set()
    for f, ts in tags.items():
        cands = sorted(((-len(ts & us), g) for g, us in tags.items() if g != f and ts & us))[:5]
        exp.update((f, g, -s, i) for i, (s, g) in enumerate(cands, 1))
    assert set(collect(taxonomy.related_posts_by_tags(spark, base_dir))) == exp


def test_author_pages_and_unknown(spark, base_dir, model):
    handles = collections.defaultdict(list)
    for a in model["authors"]:
        handles[a["handle"].strip().lower()].append(a)
    per = collections.defaultdict(list)
    unknown = collections.defaultdict(set)
    for f, p in model["parsed"].items():
        a = m.field(p, "author")
        if a is not None and m.is_published(p):
            per[a.strip().lower()].append(m.date_prefix(m.field(p, "date")))
        if a is not None and a.strip() and a.strip().lower() not in handles:
            unknown[a].add(f)
    exp = set()
    for h, rows in handles.items():
        first = min(rows, key=lambda r: r["author_id"])
        name = None if first["display_name"] is None else " ".join(first["display_name"].split())
        ds = [d for d in per.get(h, []) if d is not None]
        exp.add((h, first["author_id"], name, len(per.get(h, [])), min(ds) if ds else None, max(ds) if ds else None))
    assert set(collect(authors.author_pages(spark, base_dir))) == exp
    assert set(collect(authors.unknown_authors(spark, base_dir))) == {(a, len(fs)) for a, fs in unknown.items()}


def test_asset_jobs(spark, base_dir, model):
    a = model["asset_files"]
    groups = collections.defaultdict(list)
    for r in a:
        groups[(r["content_hash"], r["byte_size"])].append(r)
    exp = set()
    for rs in groups.values():
        if len(rs) >= 2:
            keeper = min(r["asset_id"] for r in rs)
            for r in rs:
                exp.add((r["content_hash"], r["asset_id"], r["path"], len(rs), keeper, 0 if r["asset_id"] == keeper else r["byte_size"]))
    assert set(collect(assets.duplicate_assets(spark, base_dir))) == exp
    by_folder = collections.defaultdict(list)
    for r in a:
        by_folder[r["path"].rsplit("/", 1)[0] if "/" in r["path"] else ""].append(r)
    exp_l = set()
    for fo, rs in by_folder.items():
        rs = sorted(rs, key=lambda r: (-r["byte_size"], r["asset_id"]))[:3]
        exp_l.update((fo, r["asset_id"], r["byte_size"], i) for i, r in enumerate(rs, 1))
    assert set(collect(assets.largest_assets_per_folder(spark, base_dir))) == exp_l


def test_site_summary(spark, base_dir, model):
    ps = model["parsed"]
    exp = (
        len(model["rows"]),
        len(ps),
        sum(m.is_published(p) for p in ps.values()),
        sum(m.is_published(p) and model["current"][f]["dir"] == "_posts" for f, p in ps.items()),
        sum(p["status"] == "none" for p in ps.values()),
        sum(p["status"] == "unclosed" for p in ps.values()),
        len({r["asset_id"] for r in model["asset_files"]}),
        sum(r["byte_size"] for r in model["asset_files"]),
    )
    assert collect(site.build_summary(spark, base_dir)) == [exp]


def test_near_duplicates(spark, base_dir, model):
    import itertools

    sets = {}
    for f, p in model["parsed"].items():
        w = m.words(p["body"])
        if len(w) >= 5:
            sets[f] = frozenset(" ".join(w[i:i + 5]) for i in range(len(w) - 4))
    exp = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            exp[(a, b)] = j
    from pressroom.plans import similarity

    got = {(a, b): j for a, b, j in collect(similarity.near_duplicate_pages(spark, base_dir))}
    assert all(j >= 0.8 for j in got.values())
    assert all(abs(got[k] - exp[k]) < 1e-12 for k in got)
    identical = {k for k, j in exp.items() if j == 1.0}
    assert identical <= set(got)
    assert len(set(got) & set(exp)) >= 0.95 * len(exp)
