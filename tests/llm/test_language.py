"""Language identification: held-out accuracy, evidence beside the text, and rejected texts."""

import random

from pressroom.llm import language

# Small made-up vocabularies; each text draws its words from one of them.
WORDS = {
    "aa": "the cat sat with that thing on this bright morning when they were there".split(),
    "bb": "der hund und die katze schlafen nicht gern auf dem großen alten stuhl".split(),
    "cc": "el gato y la niña comen peces en una mesa pequeña cuando llueve".split(),
}
SCHEMA = "doc_id long, text string, declared string, host string, suffix string, truth string, confidence string"


def texts(rng, n, size):
    for i in range(n):
        truth = rng.choice(list(WORDS))
        yield i, " ".join(rng.choices(WORDS[truth], k=size)), truth


def test_held_out_texts_and_other_evidence(spark):
    rng = random.Random(6)
    labelled = spark.createDataFrame([*texts(rng, 300, 30), (999, None, "aa"), (998, "text", None)], "doc_id long, text string, lang string")
    model = language.fit_trigrams(labelled, "doc_id", "text", "lang", sample=50)
    rows = [(i, t, None, None, None, truth, "x") for i, t, truth in texts(rng, 300, 8)]
    # One host writes in one language only, so an ambiguous text there is most likely in it too.
    rows += [(1000 + i, " ".join(rng.choices(WORDS["bb"], k=20)), "bb", "h.example", "example", "bb", "x") for i in range(80)]
    odd = [(2000, "e n", "bb", "h.example", "example"), (2001, "漢字かな交じり文" * 5, None, None, None), (2002, None, None, None, None), (2003, "123 !!", "zz", "n", None)]
    frame = spark.createDataFrame([*rows, *[(*r, None, "x") for r in odd]], SCHEMA)
    found = {r.doc_id: r for r in language.identify(frame.drop("confidence"), model).collect()}
    assert len(found) == len(rows) + len(odd)
    assert sum(found[r[0]].language == r[5] for r in rows) > 0.97 * len(rows)
    assert all(found[r[0]].accepted for r in rows)
    assert found[2000].language == "bb"
    assert [found[i].accepted for i in (2001, 2002, 2003)] == [False] * 3
    assert language.identify(frame.drop("confidence").limit(0), model).count() == 0


def test_what_surrounds_a_text_decides_whether_it_is_in_a_known_language(spark):
    """The same short, unclear text at a host with a known language and at one with an unknown language."""
    rng = random.Random(8)
    model = language.fit_trigrams(spark.createDataFrame([*texts(rng, 200, 30)], "doc_id long, text string, lang string"), "doc_id", "text", "lang")
    rows = [(i, " ".join(rng.choices(WORDS["aa"], k=20)), "aa", "known.example") for i in range(150)]
    rows += [(1000 + i, "".join(rng.choices("日月火水木金土漢字文語", k=30)), "xx", "foreign.example") for i in range(150)]
    rows += [(1, "th q", "aa", "known.example"), (2, "th q", "xx", "foreign.example")]
    frame = spark.createDataFrame([(*row, "example") for row in rows], "doc_id long, text string, declared string, host string, suffix string")
    found = [(r.doc_id, r.accepted) for r in language.identify(frame, model).collect()]
    assert all(accepted == (i < 1000) for i, accepted in found if i > 2)
    assert (1, True) in found and (2, False) in found


def test_page_evidence(spark):
    html = '<!DOCTYPE html><HTML class=a lang="DE-at"><script>var x="</p>";</script><p>Ein <b>Text</b></p><!-- no --></html>'
    pages = spark.createDataFrame([(1, "https://Www.Site.example:80/x?y", html), (2, None, None)], "page_id long, url string, html string")
    one, two = sorted(language.page_evidence(pages).collect())
    assert (one.text.split(), one.declared, one.host, one.suffix) == (["Ein", "Text"], "de", "www.site.example", "example")
    assert (two.text, two.declared, two.host, two.suffix) == ("", None, None, None)
