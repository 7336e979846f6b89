"""Source mixing: exact targets by repeated sharing, and totals close to them."""

import random
import re

from pressroom.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, _key string"


def targets_by_repeated_sharing(sizes, weights, epochs):
    """Share by weight; settle sources above their cap and share the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, settled = sum(sizes.values()), {}
    while True:
        open_weight = sum(w for s, w in weight.items() if s not in settled)
        share = {s: left * w / open_weight for s, w in weight.items() if s not in settled}
        above = [s for s, x in share.items() if x > epochs * sizes[s]]
        if not above:
            return settled | share
        for s in above:
            settled[s] = epochs * sizes[s]
            left -= settled[s]


def test_sources_meet_their_targets(spark):
    rng = random.Random(2)
    names = ["b", "B", "é", None, "tiny", "zz"]
    chosen = rng.choices(names, [500, 30, 40, 60, 2, 20], k=700)
    docs = [(i, None if i % 97 == 0 else " w x\t" * rng.randint(0, 30), s, "x", "y") for i, s in enumerate(chosen)]
    frame = spark.createDataFrame(docs, SCHEMA)
    rows = mixing.mix_sources(frame.repartition(5)).collect()
    size = {d[0]: len(re.findall("[^\x20\x09-\x0d]+", d[1] or "")) for d in docs}
    source = {d[0]: d[2] for d in docs}
    sizes = {s: sum(size[i] for i in size if source[i] == s) for s in names}
    wanted = targets_by_repeated_sharing(sizes, (1, 2, 3), 3)
    assert {r.doc_id: r.size for r in rows} == size
    for s in names:
        own = [r for r in rows if source[r.doc_id] == s]
        assert all(abs(r.target - wanted[s]) < 1e-6 * (1 + wanted[s]) and r.source_size == sizes[s] for r in own)
        assert abs(sum(r.taken for r in own) - wanted[s]) <= max((r.size for r in own), default=0) / 2 + 1e-6
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    assert sorted(rows) == sorted(mixing.mix_sources(frame).collect())

    passes = {r.doc_id: r.passes for r in rows}
    mixed = mixing.mixed_documents(frame)
    assert mixed.schema == frame.schema
    assert sorted(r.doc_id for r in mixed.collect()) == sorted(i for i, n in passes.items() for _ in range(n))


def test_empty_table_and_texts_without_words(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = mixing.mix_sources(spark.createDataFrame([(1, None, "a", "", ""), (2, " ", None, "", "")], SCHEMA)).collect()
    assert {(r.doc_id, r.size, r.target, r.taken) for r in rows} == {(1, 0, 0.0, 0), (2, 0, 0.0, 0)}
