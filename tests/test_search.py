"""Phrase search against a scan of all titles and bodies."""

import collections

from pressroom.plans import search
from tests import site_model as m


def scan(files):
    """``files``: id -> (title words, body words)."""
    def places(phrase, text):
        return sum(text[i : i + len(phrase)] == phrase for i in range(len(text) - len(phrase) + 1))

    wanted, starts = {tuple(title) for title, _ in files.values() if title}, collections.defaultdict(list)
    for phrase in wanted:
        starts[phrase[0]].append(list(phrase))
    rows = set()
    found = collections.defaultdict(list)
    for file_id, (title, body) in files.items():
        for phrase in [p for word in {*title, *body} for p in starts[word]]:
            n = places(phrase, title), places(phrase, body)
            if any(n):
                found[" ".join(phrase)].append((-n[0], -n[1], file_id))
    for phrase, hits in found.items():
        rows |= {(phrase, f, -t, -b, rank) for rank, (t, b, f) in enumerate(sorted(hits), 1)}
    return rows


def rows(frame):
    found = [(r.phrase, r.file_id, r.n_title, r.n_body, r["rank"]) for r in frame.collect()]
    assert len(found) == len({row[:2] for row in found})
    return set(found)


def test_given_files(spark, base_dir, model):
    files = {f: (m.words(m.field(p, "title") or ""), m.words(p["body"])) for f, p in model["parsed"].items() if m.is_published(p)}
    found = rows(search.phrase_search(spark, base_dir))
    assert found == scan(files)
    assert {f for _, f, n, _, _ in found if n} >= {f for f, (title, _) in files.items() if title}


def test_overlaps_and_borders(spark):
    made_up = {
        1: ("A a", "a-a, A\na."), 2: ("a", "b"), 3: (None, "a a"), 4: ("!?", "élan b a"), 5: ("Élan b", "elan b; élan\n\nB. lan b"), 6: ("b a", ""), 7: ("b", "a b"),
    }
    texts = search.searchable(spark.createDataFrame([(i, *t) for i, t in made_up.items()], "file_id long, title string, body string"))
    expected = scan({i: (m.words(t or ""), m.words(b)) for i, (t, b) in made_up.items()})
    assert rows(search.find_phrases(texts, search.titles(texts))) == expected
    assert ("a a", 1, 1, 3, 1) in expected and ("élan b", 5, 1, 1, 1) in expected


def test_no_files(spark):
    texts = search.searchable(spark.createDataFrame([], "file_id long, title string, body string"))
    assert search.find_phrases(texts, search.titles(texts)).count() == 0


def test_only_whole_phrases_are_joined(spark):
    """Titles that share all pairs of words with many files cost no comparison with these files."""
    names = [f"{a} {b} {c}" for a in "abcdefg" for b in "abcdefg" for c in "abcdefg"]
    texts = search.searchable(spark.createDataFrame([(i, name, "") for i, name in enumerate(names)], "file_id long, title string, body string"))
    found = search.find_phrases(texts, search.titles(texts))
    assert {(r.phrase, r.file_id) for r in found.collect()} == {(name, i) for i, name in enumerate(names)}
    assert search.phrase_hits(texts, search.titles(texts)).count() == len(names)
