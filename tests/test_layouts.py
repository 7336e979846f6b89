"""Nested page templates against a plain recursive version."""

import os
import re

import pyarrow.parquet as pq

from pressroom.plans import config, layouts
from pressroom.sources.tables import LAYOUTS, SITE_SETTINGS

# Made-up templates with parents that are missing, blank, repeated or in a circle.
ODD = [
    (1, "Base", "", "<b>{{ site.title }}{{ content }}{{ site.Title }}</b>"),
    (2, " base ", None, "never a parent {{ content }}"),
    (3, "mid", "BASE\t", "({{ content }}{{ page.title }}{{ site.none }})"),
    (4, "inner", "Mid", "$1 \\1 {{ content }} {{content}} {{ site.paginate  }}"),
    (5, "lost", "nowhere", "{{ content }}é"),
    (6, "ring a", "ring b", "a{{ content }}"),
    (7, "ring b", "ring a", "b{{ content }}"),
    (8, "self", "self", "s{{ content }}"),
    (9, "enters", "ring a", "no place"),
    (10, "Self", "self", "t{{ content }}"),
]
SETTINGS = {"title": ' A & "{{ content }}" ', "Title": None, "paginate ": "1{{ site.title }}"}


def plain_version(rows, settings):
    fold = lambda name: name.strip().lower()
    meant = {}
    for row in sorted(rows, reverse=True, key=lambda r: r[0]):
        meant[fold(row[1])] = row

    def outwards(row, text, chain):
        if not (row[2] or "").strip():
            return chain, None, text
        parent = meant.get(fold(row[2]))
        if parent is None or parent in chain:
            return chain, "cycle" if parent else "unknown_parent", text
        return outwards(parent, text.join(parent[3].split("{{ content }}")), [*chain, parent])

    def setting(match):
        text = (settings.get(match[1]) or "").strip()
        return text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace('"', "&quot;")

    result = {}
    for row in rows:
        chain, problem, text = outwards(row, row[3], [row])
        result[row[0]] = (row[1], [r[1] for r in chain], problem, re.sub(r"\{\{ site\.([^{}]+) \}\}", setting, text))
    return result


def found(frame):
    return {r.layout_id: (r["name"], r.chain, r.problem, r.template) for r in frame.collect()}


def test_odd_layouts(spark, tmp_path):
    spark.createDataFrame(ODD, LAYOUTS).write.parquet(f"{tmp_path}/layouts.parquet")
    rows = [(i, "_config.yml", i, key, value) for i, (key, value) in enumerate(SETTINGS.items())]
    spark.createDataFrame(rows, SITE_SETTINGS).write.parquet(f"{tmp_path}/site_settings.parquet")
    result = found(layouts.layout_templates(spark, str(tmp_path)))
    assert result == plain_version(ODD, SETTINGS)
    assert result[4][1:3] == (["inner", "mid", "Base"], None)
    assert [result[i][2] for i in (5, 6, 8, 9, 10)] == ["unknown_parent", "cycle", "cycle", "cycle", "cycle"]


def test_given_layouts(spark, base_dir, model):
    rows = [tuple(r.values()) for r in pq.read_table(os.path.join(base_dir, "layouts.parquet"), columns=LAYOUTS.names).to_pylist()]
    settings = spark.createDataFrame([tuple(r[c] for c in SITE_SETTINGS.names) for r in model["site_settings"]], SITE_SETTINGS)
    prod = {r["key"]: r["value"] for r in config.resolve(settings, ("prod",)).collect()}
    assert found(layouts.layout_templates(spark, base_dir)) == plain_version(rows, prod)


def test_no_layouts(spark):
    assert layouts.with_pieces(layouts.nested(spark.createDataFrame([], LAYOUTS)), {}).count() == 0
