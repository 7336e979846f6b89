"""Editing sessions against the plain rule, with pauses around the longest allowed one."""

import collections
import datetime as dt
import itertools
import random

import pytest

from pressroom.plans.activity import sessions

SCHEMA = "dir string, file_id long, modified_at timestamp"


def plain_rule(edits, gap):
    by_dir = collections.defaultdict(set)
    for folder, file_id, at in edits:
        if at:
            by_dir[folder].add((at, file_id))
    for folder, found in by_dir.items():
        times = sorted({at for at, _ in found})
        starts = [times[0], *(b for a, b in itertools.pairwise(times) if b - a > gap)]
        for start, following in itertools.zip_longest(starts, starts[1:]):
            inside = [(at, f) for at, f in found if at >= start and (following is None or at < following)]
            yield folder, start, max(inside)[0], len(inside), len({f for _, f in inside})


@pytest.mark.parametrize("gap", [dt.timedelta(hours=24), dt.timedelta(microseconds=3), dt.timedelta(0)])
def test_sessions(spark, gap):
    rng = random.Random(9)
    tick = dt.timedelta(microseconds=1)
    edits, at = [], dt.datetime(1969, 12, 29)  # also times before 1970
    for _ in range(150):
        at += rng.choice([gap - tick if gap else gap, gap, gap, gap + tick, 9 * gap, gap / 3, dt.timedelta(0)])
        edits.append((rng.choice(["a", "A", "a/b", ""]), rng.randrange(4), at))
    edits += edits[:30] + [("a", 1, None), ("none", 1, None)]
    found = [tuple(r) for r in sessions(spark.createDataFrame(edits, SCHEMA).repartition(3), gap).collect()]
    assert sorted(found) == sorted(plain_rule(edits, gap))
