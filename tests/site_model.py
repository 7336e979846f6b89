"""A plain-Python model of the build rules, used as the expected side in tests.

It works row by row on small inputs, written straight from the rules the
jobs document, so the Spark jobs can be compared with an independent,
brute-force reading of the same rules.
"""

from __future__ import annotations

import datetime as dt
import math
import re

import regex

UTC = dt.timezone.utc
WORD = regex.compile(r"[\p{L}\p{N}]+")
LINK = re.compile(r"\[[^\]]*\]\(([^)\s]*)")


def _nulls_first(v):
    return (0, v) if v is None else (1, v)


def current(rows):
    """Latest row per file_id: scanned_at, then modified_at (nulls lose), then raw_text."""
    best = {}
    for r in rows:
        k = (r["scanned_at"], _nulls_first(r["modified_at"]), r["raw_text"])
        f = r["file_id"]
        if f not in best or k > best[f][0]:
            best[f] = (k, r)
    return {f: v[1] for f, v in best.items()}


def _field(line):
    if not line or line[0].isspace() or ":" not in line:
        return None
    name, rest = line.split(":", 1)
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_.-]*", name):
        return None
    if rest and rest[0] not in " \t":
        return None
    value = rest.strip()
    if len(value) >= 2 and value[0] == '"' and value[-1] == '"':
        value = value[1:-1]
    return name, value


def parse(raw):
    text = raw[1:] if raw.startswith("﻿") else raw
    lines = text.split("\n")
    out = {"status": "none", "fields": {}, "lists": {}, "body": text, "fm": []}
    if lines[0].rstrip("\r") != "---":
        return out
    close = next((j for j in range(1, len(lines)) if lines[j].rstrip("\r") == "---"), None)
    if close is None:
        out["status"] = "unclosed"
        return out
    fm = [l.rstrip("\r") for l in lines[1:close]]
    out.update(status="ok", body="\n".join(lines[close + 1:]), fm=fm)
    block = {}
    for i, l in enumerate(fm):
        f = _field(l)
        if f is None:
            continue
        out["fields"][f[0]] = f[1]
        if f[1] == "":
            items = []
            for nxt in fm[i + 1:]:
                m = re.match(r"^[ \t]*-[ \t]+(.*)$", nxt)
                if m and _field(nxt) is None:
                    items.append(m.group(1).strip())
                elif nxt.strip() == "":
                    continue
                else:
                    break
            block[f[0]] = items
    for name in ("tags", "categories", "redirect_from"):
        v = out["fields"].get(name)
        if v is None:
            items = []
        elif v.startswith("[") and v.endswith("]"):
            inner = v[1:-1]
            items = [x.strip() for x in inner.split(",")] if inner.strip() else []
        elif v == "":
            items = block.get(name, [])
        else:
            items = [v] if name != "redirect_from" else []
        out["lists"][name] = items
    return out


def field(p, name):
    return p["fields"].get(name) if p["status"] == "ok" else None


def is_draft(p):
    d, pub = field(p, "draft"), field(p, "published")
    return (d is not None and d.lower() == "true") or (pub is not None and pub.lower() == "false")


def is_published(p):
    return p["status"] == "ok" and not is_draft(p)


def words(text):
    return [w.lower() for w in WORD.findall(text)]


def fold(tag):
    return " ".join(tag.split()).lower()


def date_prefix(v):
    if v is None:
        return None
    m = re.match(r"^(\d{4})-(\d{2})-(\d{2})", v)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def post_time(v):
    if v is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})", v)
    if m:
        g = [int(x) for x in m.groups()[:6]]
        sign = 1 if m.group(7) == "+" else -1
        off = dt.timedelta(hours=int(m.group(8)), minutes=int(m.group(9))) * sign
        return (dt.datetime(*g, tzinfo=UTC) - off).replace(tzinfo=None)
    d = date_prefix(v)
    return None if d is None else dt.datetime(d.year, d.month, d.day)


def links(text):
    return LINK.findall(text)


def internal_folder(t):
    t = re.split(r"[?#]", t, maxsplit=1)[0]
    if t.startswith("/"):
        t = t[1:]
    if t.endswith("/"):
        t = t[:-1]
    return t


def is_internal(t):
    return t.startswith("/") and not t.startswith("//")


def reading_minutes(n):
    return math.ceil(n / 200)


def link_graph(cur):
    """Directed edges u -> v (distinct, no self edges) of the internal link graph."""
    by_dir = {}
    for f, r in cur.items():
        by_dir.setdefault(r["dir"], []).append(f)
    edges = set()
    for u, r in cur.items():
        for t in links(r["raw_text"]):
            if is_internal(t):
                for v in by_dir.get(internal_folder(t), []):
                    if v != u:
                        edges.add((u, v))
    return edges
