"""Learning jobs on small inputs built here: brute-force and held-out checks.

All bodies, tags and categories below are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from pressroom.functions.text import words
from pressroom.plans import learned

SCHEMA = "file_id bigint, path string, dir string, status string, draft boolean, tags array<string>, categories array<string>, body string"

FILLER = [f"w{i}" for i in range(300)]


def _rows(n, topic_of, tags_of, cats_of, seed=5, posts=False, filler=FILLER):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        fid = 1000 + i
        topic = topic_of(i)
        text = " ".join(rnd.choice(filler) for _ in range(40))
        if topic is not None:
            text += " " + " ".join([f"topic{topic}word"] * 6 + [f"topic{topic}extra"] * 3)
        d = "_posts" if posts else "docs"
        out.append((fid, f"{d}/f{fid}.md", d, "ok", False, tags_of(i, fid), cats_of(i, fid), text))
    return out


def _frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_related_posts_match_brute_force(spark):
    # Fewer distinct words than latent dimensions: the projection keeps every
    # direction, so cosines in the latent space are exact and stable.
    rows = _rows(24, lambda i: i % 3, lambda i, f: [], lambda i, f: [], posts=True, filler=FILLER[:20])
    # Odd rows: an exact copy, an empty body, a draft and a non-post page.
    rows.append((2000, "_posts/copy.md", "_posts", "ok", False, [], [], rows[0][7]))
    rows.append((2001, "_posts/empty.md", "_posts", "ok", False, [], [], ""))
    rows.append((2002, "_posts/draft.md", "_posts", "ok", True, [], [], rows[1][7]))
    rows.append((2003, "docs/page.md", "docs", "ok", False, [], [], rows[1][7]))
    published = _frame(spark, rows).where(~F.col("draft"))
    got = learned.related_posts(published, k=5).collect()

    docs = published.where(F.col("dir") == "_posts").select("file_id", words("body").alias("w")).where(F.size("w") > 0)
    unit = learned.latent_space(docs)
    vecs = {r["file_id"]: np.array(r["v"]) for r in unit.collect()}
    ids = sorted(vecs)
    expected = {}
    for a in ids:
        sims = sorted(((-round(min(float(vecs[a] @ vecs[b]), 1.0), 6), b) for b in ids if b != a))
        expected[a] = [(b, -s) for s, b in sims[:5]]
    by_file = {}
    for r in got:
        by_file.setdefault(r["file_id"], []).append((r["rank"], r["related_file_id"], r["similarity"]))
    assert set(by_file) == set(ids)
    for a, lst in by_file.items():
        lst.sort()
        assert [x[0] for x in lst] == list(range(1, len(lst) + 1))
        assert [x[1] for x in lst] == [b for b, _ in expected[a]]
        assert np.allclose([x[2] for x in lst], [s for _, s in expected[a]], atol=2e-6)
    # The copy is the nearest post of its original.
    assert by_file[1000][0][1:] == (2000, 1.0)


def test_posts_of_rare_words_have_related_posts(spark):
    rows = _rows(300, lambda i: i % 5, lambda i, f: [], lambda i, f: [], posts=True)
    rare = " ".join(f"rare{i}" for i in range(30))
    rows += [(3000 + i, f"_posts/r{i}.md", "_posts", "ok", False, [], [], f"{rare} only{i}") for i in range(2)]
    found = learned.related_posts(_frame(spark, rows)).where("rank = 1").collect()
    nearest = {r["file_id"]: r["related_file_id"] for r in found}
    assert set(nearest) == {r[0] for r in rows}
    assert nearest[3000] == 3001 and nearest[3001] == 3000


def test_sorted_lists_find_most_nearest_vectors(spark):
    rnd = np.random.default_rng(4)
    centres = rnd.standard_normal((60, learned.LSI_DIMENSIONS))
    vectors = centres[np.arange(3000) % 60] + 0.4 * rnd.standard_normal((3000, learned.LSI_DIMENSIONS))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    groups = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "g bigint, v array<double>")
    near = learned.near_pairs(groups).toPandas()
    found = set(zip(near["g1"], near["g2"]))
    similarity = vectors @ vectors.T - 2 * np.eye(3000)
    first = similarity.argmax(axis=1)
    assert np.mean([(i, first[i]) in found for i in range(3000)]) > 0.9


def test_all_ten_neighbours_are_found_among_thousands_of_like_vectors(spark):
    rng = np.random.default_rng(3)
    subjects = rng.standard_normal((2, learned.LSI_DIMENSIONS))
    vectors = np.repeat(subjects, 3000, axis=0) + 0.05 * rng.standard_normal((6000, learned.LSI_DIMENSIONS))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    near = learned.near_pairs(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "g long, v array<double>")).toPandas()
    found = set(zip(near["g1"], near["g2"]))
    # Similarities have six digits; equal ones go by number.
    nearest = np.argsort(-np.round(vectors @ vectors.T - 2 * np.eye(6000), 6), axis=1, kind="stable")[:, :10]
    assert np.mean([(i, j) in found for i in range(6000) for j in nearest[i]]) == 1


def test_a_single_file_gets_a_topic(spark):
    rows = _rows(1, lambda i: 1, lambda i, f: [], lambda i, f: [])
    found = learned.topics(_frame(spark, rows)).collect()
    assert [r["file_id"] for r in found] == [1000] and len(found[0]["topic_terms"]) == learned.TOPIC_TERMS


def test_tag_suggestion_learns_body_words(spark):
    # Topics drawn at random, so training, held-out and scored files all see every topic.
    topic = [random.Random(i).randrange(4) for i in range(160)]

    def tags_of(i, fid):
        return [f"topic{topic[i]}word", "common"] if i % 5 else [f"Topic{topic[i]}Word "]

    rows = _rows(160, lambda i: topic[i], tags_of, lambda i, f: [])
    rows.append((5001, "docs/untagged.md", "docs", "ok", False, [], [], "topic1word alone"))
    rows.append((5003, "docs/blank.md", "docs", "ok", False, ["  "], [], "no tag words"))
    published = _frame(spark, rows)
    got = learned.tag_suggestions(published).collect()
    truth = {(r[0], t.strip().lower()) for r in rows for t in r[5] if t.strip()}
    scored = {f for f, _ in truth if f % 2 == 1}
    assert {r["file_id"] for r in got} == scored
    per_file = {}
    for r in got:
        assert 0.0 <= r["score"] <= 1.0
        per_file.setdefault(r["file_id"], []).append(r["rank"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 3 for v in per_file.values())
    hits = sum((r["file_id"], r["tag"]) in truth for r in got)
    train = [t for f, t in truth if f % 2 == 0]
    top3 = sorted(set(train), key=lambda t: (-train.count(t), t))[:3]
    baseline = sum(1 for f, t in truth if f % 2 == 1 and t in top3)
    assert hits > baseline


def test_tag_suggestion_without_signal_keeps_frequency(spark):
    rnd = random.Random(9)
    tag_names = [f"t{j}" for j in range(8)]
    rows = _rows(200, lambda i: None, lambda i, f: rnd.sample(tag_names[: 2 + i % 7], 2), lambda i, f: [])
    got = learned.tag_suggestions(_frame(spark, rows)).collect()
    truth = {(r[0], t) for r in rows for t in r[5]}
    train = [t for f, t in truth if f % 2 == 0]
    top3 = sorted(set(train), key=lambda t: (-train.count(t), t))[:3]
    hits = sum((r["file_id"], r["tag"]) in truth for r in got)
    baseline = sum(1 for f, t in truth if f % 2 == 1 and t in top3)
    assert hits >= baseline


def test_category_classifier_beats_majority(spark):
    topic = [random.Random(i).randrange(3) for i in range(150)]

    def cats(i, fid):
        return [] if i % 7 == 0 else [f" Cat{topic[i]} ", "other"]

    rows = _rows(150, lambda i: topic[i], lambda i, f: [], cats)
    rows.append((7001, "docs/unclosed.md", "docs", "unclosed", False, [], ["cat1"], "topic1word"))
    got = {r["file_id"]: r for r in learned.category_model(_frame(spark, rows)).collect()}
    assert 7001 not in got
    assert set(got) == {r[0] for r in rows if r[3] == "ok"}
    labels = {r[0]: (r[6][0].strip().lower() if r[6] else None) for r in rows}
    train_labels = {labels[f] for f in got if labels[f] and f % 2 == 0}
    assert all(r["predicted"] in train_labels and 0.0 <= r["probability"] <= 1.0 for r in got.values())
    assert all(r["labelled"] == (labels[f] is not None) for f, r in got.items())
    test = [f for f in got if labels[f] and f % 2 == 1]
    acc = sum(got[f]["predicted"] == labels[f] for f in test) / len(test)
    counts = [labels[f] for f in got if labels[f] and f % 2 == 0]
    majority = max(sorted(set(counts)), key=counts.count)
    assert acc > sum(labels[f] == majority for f in test) / len(test)


def test_topic_clusters_assign_each_file_once(spark):
    rows = _rows(60, lambda i: i % 3, lambda i, f: [], lambda i, f: [])
    rows.append((9001, "docs/empty.md", "docs", "ok", False, [], [], "   "))
    got = learned.topics(_frame(spark, rows), k=3).collect()
    ids = [r["file_id"] for r in got]
    assert sorted(ids) == sorted(r[0] for r in rows if r[0] != 9001)
    assert {r["topic"] for r in got} <= {0, 1, 2}
    # Files written about the same topic land together.
    by_topic = {}
    for r in got:
        by_topic.setdefault(r["topic"], set()).add((r["file_id"] - 1000) % 3)
    assert all(len(v) == 1 for v in by_topic.values())
