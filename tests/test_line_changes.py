"""Line changes between versions: smallest, and enough to rebuild every version."""

import random

import pytest

from pressroom.operators import line_changes
from pressroom.plans import source_tree


def apply(old, changes):
    lines, result, at = line_changes.lines_of(old), [], 0
    for change in changes:
        assert change["at"] - 1 >= at
        result += lines[at : change["at"] - 1] + change["added"]
        at = change["at"] - 1 + change["removed"]
    return "".join(result + lines[at:])


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        diagonal = 0
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], diagonal + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


@pytest.mark.parametrize("memory", [line_changes.MEMORY, 1])
def test_smallest_changes(monkeypatch, memory):
    monkeypatch.setattr(line_changes.common_lines, "__defaults__", (memory,))
    rng = random.Random(1)
    texts = ["", "\n", "a", "a\n", "a\r\n", "\n\n\na"] + ["".join(rng.choices(["a\n", "b\n", "c\n", "\n", "a", "é\r\n"], k=rng.randint(0, 30))) for _ in range(60)]
    for old in texts:
        for new in rng.sample(texts, 20):
            found = line_changes.changes(old, new)
            before, after = line_changes.lines_of(old), line_changes.lines_of(new)
            kept = longest_common(before, after)
            assert apply(old, found) == new
            assert sum(c["removed"] for c in found) == len(before) - kept
            assert sum(len(c["added"]) for c in found) == len(after) - kept


def test_long_texts_without_common_order():
    rng = random.Random(2)
    old, new = ("".join(f"{rng.randrange(3000)}\n" for _ in range(20_000)) for _ in range(2))
    assert apply(old, line_changes.changes(old, new)) == new


def test_changes_rebuild_every_version(spark, base_dir):
    history = {(r.file_id, r.version): r.raw_text for r in source_tree.file_version_history(spark, base_dir).collect()}
    rows = source_tree.file_change_lines(spark, base_dir).collect()
    assert {(r.file_id, r.version) for r in rows} == {key for key in history if key[1] > 1}
    for r in rows:
        changes = [c.asDict() for c in r.changes]
        assert apply(history[r.file_id, r.version - 1], changes) == history[r.file_id, r.version]
        assert (r.n_removed, r.n_added) == (sum(c["removed"] for c in changes), sum(len(c["added"]) for c in changes))
