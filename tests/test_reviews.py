"""Changes behind links, and the interval join they use, against nested loops."""

import datetime as dt
import os
import random

from pressroom.operators.intervals import join_points
from pressroom.plans import reviews
from pressroom.plans.reviews import linked_changes
from pressroom.sources.tables import ASSET_FILES

DAY = dt.timedelta(days=1)


def test_points_meet_the_intervals_that_hold_them(spark):
    rng = random.Random(4)
    moment = lambda: dt.datetime(1970, 1, 1) + rng.choice([1, 1, 40, 9000]) * rng.randrange(-9, 9) * DAY / rng.choice([1, 1, 7])
    intervals = []
    for i in range(300):
        start = moment()
        end = rng.choice([None, start, start + DAY, start + rng.randrange(3000) * DAY])
        intervals.append((i, rng.choice("abc"), start, end))
    far = [dt.datetime(1, 1, 2), dt.datetime(9999, 1, 1)]
    intervals += [(300, "a", far[0], None), (301, "a", far[0], far[1]), (302, None, far[0], None), (303, "a", None, None)]
    points = [(i, rng.choice("abc"), at) for i, at in enumerate([*far, *(moment() for _ in range(300)), *(i[2] for i in intervals[:50])])]
    found = join_points(
        spark.createDataFrame(intervals, "i int, k string, a timestamp, b timestamp"),
        spark.createDataFrame([*points, (-1, None, far[0]), (-2, "a", None)], "p int, k string, t timestamp"),
        ["k"], "a", "b", "t",
    )
    wanted = [(i, p) for i, k, a, b in intervals for p, key, t in points if k == key and a and a <= t and (b is None or t < b)]
    assert sorted((r.i, r.p) for r in found.collect()) == sorted(wanted)


def plain_changes(history, assets):
    rows = {}
    for file_id, version, _, text, start, end in history:
        for link in text.split():
            target = link.removeprefix("[x](").removesuffix(")").split("#")[0].removeprefix("/").removesuffix("/")
            changes = [
                ("content", at, other) for other, n, path, _, at, _ in history
                if n > 1 and other != file_id and target in (os.path.dirname(path), os.path.splitext(path)[0])
            ] + [("asset", at, asset_id) for asset_id, path, at in assets if at and path == target]
            for kind, at, changed in changes:
                if start <= at and (end is None or at < end):
                    rows.setdefault((file_id, version, target, kind, at), set()).add(changed)
    return {key: len(changed) for key, changed in rows.items()}


def test_changes_behind_links(spark):
    rng = random.Random(5)
    start = dt.datetime(2026, 7, 1)
    paths = ["a/x.md", "a/y.md", "b/x.md", "top.md", "b/c/z.html"]
    links = ["[x](/a/)", "[x](/a)", "[x](/a/x#part)", "[x](/b/)", "[x](/top)", "[x](/)", "[x](/img/p.png)", "[x](/a/x.md)", "[x](/A/)"]
    history = []
    for file_id in range(12):
        times = sorted(start + rng.randrange(6) * DAY for _ in range(rng.randrange(1, 6)))
        for n, (at, end) in enumerate(zip(times, [*times[1:], None]), 1):
            history.append((file_id, n, rng.choice(paths), " ".join(rng.choices(links, k=3)), at, end))
    assets = [(1, "img/p.png", start + DAY), (2, "img/p.png", start + DAY), (3, "img/p.png", None), (4, "a", start + 3 * DAY)]
    found = linked_changes(
        spark.createDataFrame(history, "file_id long, version int, path string, raw_text string, valid_from timestamp, valid_to timestamp"),
        spark.createDataFrame([(i, p, None, 1, None, None, "h", at) for i, p, at in [*assets, assets[0]]], ASSET_FILES),
    ).collect()
    assert len(found) > 50
    assert {tuple(r)[:5]: r.n_changed for r in found} == plain_changes(history, assets)
    assert len(found) == len({tuple(r)[:5] for r in found})


def test_only_targets_that_changed_are_compared_in_time(spark, monkeypatch):
    compared = []
    monkeypatch.setattr(reviews, "join_points", lambda intervals, *rest: compared.extend(r.target for r in intervals.collect()) or join_points(intervals, *rest))
    start = dt.datetime(2026, 7, 1)
    history = [(1, 1, "a.md", "[x](/img/p.png) [x](/img/q.png) [x](/never/)", start, None)]
    assets = [(1, "img/p.png", start + DAY), (2, "img/q.png", None)]
    found = linked_changes(
        spark.createDataFrame(history, "file_id long, version int, path string, raw_text string, valid_from timestamp, valid_to timestamp"),
        spark.createDataFrame([(i, path, None, 1, None, None, "h", at) for i, path, at in assets], ASSET_FILES),
    )
    assert [(r.target, r.n_changed) for r in found.collect()] == [("img/p.png", 1)]
    assert compared == ["img/p.png"]
