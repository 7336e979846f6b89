"""Circles of links against reachability computed file by file."""

import collections
import random

from pressroom.operators.graph import strong_components
from pressroom.plans import graph
from tests import site_model as m


def reached(edges, node):
    seen, waiting = set(), [node]
    while waiting:
        for other in edges[waiting.pop()]:
            if other not in seen:
                seen.add(other)
                waiting.append(other)
    return seen


def circles(pairs):
    """node -> nodes that it leads to and that lead back."""
    edges = collections.defaultdict(set)
    for u, v in pairs:
        edges[u].add(v)
    reach = {u: reached(edges, u) for u in [*edges]}
    return edges, {u: {v for v in r if u in reach.get(v, ())} for u, r in reach.items() if u in r}


def expected(pairs):
    edges, groups = circles(pairs)
    return {(u, min(g), len(g), sum(v not in g for w in g for v in edges[w])) for u, g in groups.items() if len(g) > 1}


def test_strong_components_of_random_graphs(spark):
    rng = random.Random(7)
    # Several graphs side by side, from sparse to dense, with a chain, a ring and loops.
    pairs = [(100 * g + rng.randrange(14), 100 * g + rng.randrange(14)) for g in range(8) for _ in range(6 + 3 * g)]
    pairs += [(900 + i, 901 + i) for i in range(6)] + [(950 + i, 950 + (i + 1) % 5) for i in range(5)] + pairs[:9]
    found = {(r.node, r.component) for r in strong_components(spark.createDataFrame(pairs, "src long, dst long")).collect()}
    assert found == {(u, min(g)) for u, g in circles(pairs)[1].items() if len(g) > 1}


def test_made_up_files(spark):
    files = [
        (1, "a", "[x](/b/) [x](/b#y)"), (2, "a", ""), (3, "b", "[x](/a?q)"), (4, "b", "[x](/c)"), (5, "c", "[x](/c) ![x](/d)"), (6, "c", "[x](/c/)"),
        (7, "c", ""), (8, "d", "[x](/d)"), (9, "e", "[x](/e) [x](/a)"), (10, "e", "[x](/none)"), (11, "f", "[x](/g)"), (12, "g", "[x](/f)"), (13, "g", "[x](//f)"),
    ]
    current = {i: {"dir": d, "raw_text": t} for i, d, t in files}
    want = expected(m.link_graph(current))
    assert {row[:3] for row in want} == {(1, 1, 2), (3, 1, 2), (5, 5, 2), (6, 5, 2), (11, 11, 2), (12, 11, 2)}
    rows = graph.cycles(spark.createDataFrame(files, "file_id long, dir string, raw_text string")).collect()
    assert sorted(tuple(r) for r in rows) == sorted(want)
    assert graph.cycles(spark.createDataFrame([], "file_id long, dir string, raw_text string")).count() == 0


def test_given_files(spark, base_dir, model):
    want = expected(m.link_graph(model["current"]))
    assert sorted(tuple(r) for r in graph.link_cycles(spark, base_dir).collect()) == sorted(want)
