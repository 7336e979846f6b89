"""Exact and near copies against brute force, over small tables with odd rows."""

import hashlib
import random

import numpy as np
import xxhash

from pressroom.llm import exact_dedup, simhash
from pressroom.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, group_size int, kept string"


def documents(spark, texts):
    """One document per text, with extra columns named like those of the results."""
    return spark.createDataFrame([(i, t, f"s{i % 3}", i, "x") for i, t in texts], SCHEMA)


def made_up_texts():
    rng = random.Random(5)
    words = [rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(40)]
    texts = [" ".join(rng.choices(words, k=rng.randint(60, 120))) for _ in range(60)]
    texts += [t + " end" for t in texts[:20]] + texts[:30] + [texts[0]] * 50
    return list(enumerate([*texts, "", None, "", " \n", "x", "long " * 50_000]))


def test_copy_groups_match_brute_force(spark):
    texts = made_up_texts()
    rows = exact_dedup.copy_groups(documents(spark, texts).repartition(7), salts=3).collect()
    by_text = {}
    for i, t in texts:
        by_text.setdefault(t or "", []).append(i)
    assert {r.doc_id: tuple(r)[1:] for r in rows} == {
        i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in by_text.items() for i in ids
    }


def test_drop_copies_returns_whole_rows_and_one_of_repeated_rows(spark):
    texts = [(1, "a"), (2, None), (3, ""), (4, "a"), (4, "a"), (5, None)]
    docs = documents(spark, texts)
    kept = exact_dedup.drop_copies(docs)
    assert kept.schema == docs.schema
    assert sorted(map(tuple, kept.collect())) == [(4, "a", "s1", 4, "x"), (5, None, "s2", 5, "x")]


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert exact_dedup.copy_groups(docs).count() == exact_dedup.drop_copies(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def smallest_reachable(nodes, linked):
    names = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            low = min(names[b] for b in nodes if linked(a, b))
            changed |= low < names[a]
            names[a] = min(low, names[a])
    return names


def test_near_duplicates_match_brute_force(spark):
    texts = made_up_texts()
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts}
    assert {i: r.fingerprint for i, r in rows.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    names = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: r.component_id for i, r in rows.items()} == names


def test_trees_lose_no_pair(spark, monkeypatch):
    """Many shards, with pairs at every distance, a dense group, and both extremes."""
    monkeypatch.setattr(simhash, "SHARD_ROWS", 16)
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 700, dtype=np.uint64)
    near = [int(v) ^ sum(1 << int(b) for b in rng.choice(64, d % 6, replace=False)) for d, v in enumerate(base[:400])]
    dense = [int(base[0]) ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(a)]
    values = sorted({*map(int, base), *near, *dense, 0, (1 << 64) - 1})
    signed = [(v - (1 << 64) if v >> 63 else v, i) for i, v in enumerate(values)]
    links = simhash.linked_fingerprints(spark.createDataFrame(signed, "fingerprint long, node long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    v = np.array(values, np.uint64)
    within = np.bitwise_count(v[:, None] ^ v) <= 4
    names = smallest_reachable(range(len(values)), lambda a, b: within[a, b])
    assert {i: found.get(i, i) for i in names} == names


def test_components_of_a_chain_a_star_and_a_pair(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 3), (3, 7), (9, 9)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 500 for i in range(501, 560)} | {7: 3}
