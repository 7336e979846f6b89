"""Hard negatives against brute force, and the score bounds against true scores."""

import math
import random

import numpy as np
import pytest

from pressroom.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(rows, is_anchor, n_positives, n_negatives):
    fine = {}
    for i, v, label in rows:
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            fine[i] = max(fine.get(i, (label, v)), (label, v))
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in fine.items()}
    found = set()
    for a, (label, anchor) in whole.items():
        if not is_anchor(a):
            continue
        scores = sorted((-max(-(1 << 63), min((1 << 63) - 1, sum(map(int.__mul__, anchor, v)))), i, other) for i, (other, v) in whole.items() if i != a and len(v) == len(anchor))
        for ps, p, _ in [x for x in scores if x[2] == label][:n_positives]:
            fits = [(-s, i) for s, i, other in scores if other != label and 80 * -ps <= 100 * -s <= 100 * -ps]
            found |= {(a, p, rank, i, -ps, s) for rank, (s, i) in enumerate(fits[:n_negatives], 1)}
    return found


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_matches_brute_force(spark, monkeypatch, scale):
    for name, value in {"VECTOR_BLOCK": 40, "ANCHOR_BLOCK": 6, "WINDOW": 7, "_HELD": 2}.items():
        monkeypatch.setattr(negatives, name, value)
    rng = random.Random(3)
    centres = [[rng.gauss(0, scale) for _ in range(5)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, scale / 9) for x in centres[i % 6]], rng.randrange(3)) for i in range(240)]
    rows += [(i, rows[0][1], i % 2) for i in range(240, 300)]  # copies under both labels
    rows += [(300, None, 1), (301, rows[1][1], None), (302, [None] * 5, 1), (303, [math.nan] * 5, 1), (304, [0.0] * 5, 1), (310, [0.0] * 5, 2)]
    rows += [(320, [1.0, 2.0], 1), (330, [2.0, 2.0], 1), (321, [1.5, 2.0], 2), (340, [], 1), (7, rows[8][1], 2), rows[9], rows[10]]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = negatives.hard_negatives(frame, "vec_id % 10 = 0", positives=3, negatives=4).collect()
    assert len(found) > 100
    assert {(r.anchor_id, r.positive_id, r["rank"], r.negative_id, r.positive_score, r.negative_score) for r in found} == brute_force(rows, lambda i: i % 10 == 0, 3, 4)
    assert len(found) == len({(r.anchor_id, r.positive_id, r["rank"]) for r in found})


def test_bounds_hold_and_leave_windows_out():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(8, 16))
    references = negatives._directions(centres[:4])

    def block(vectors):
        vectors = np.floor(vectors * 256)
        angles = np.arccos(np.clip(negatives._directions(vectors) @ references.T, -1, 1))
        return negatives.Block(np.arange(len(vectors)), np.zeros(len(vectors)), vectors, angles, negatives._norms(vectors))

    anchors = block(centres + rng.normal(size=centres.shape) / 50)
    near = block(np.repeat(centres, 30, axis=0) * rng.uniform(0.1, 9, (240, 1)) + rng.normal(size=(240, 16)) / 50)
    least, most = negatives.score_bounds(anchors, near, 30)
    scores = (anchors.vectors @ near.vectors.T).reshape(8, 8, 30)
    assert (least <= scores.min(axis=2)).all() and (scores.max(axis=2) <= most).all()
    # Other groups can't reach the scores of the anchor's own group.
    own = scores[np.arange(4), np.arange(4)].min(axis=1)
    assert (most[:4] < np.median(scores[np.arange(4), np.arange(4)], axis=1)[:, None]).mean() > 0.5 and (own > 0).all()


def test_empty_table(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), "true").count() == 0
