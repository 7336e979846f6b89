"""Personal data against a plain statement of its patterns."""

import math
import random
import re

import regex

from pressroom.llm import private_data as pd_

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text):
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if holds(k, m[0])]


def made_up_texts():
    """Random strings over the characters that the patterns care about; all made up for the test."""
    rng = random.Random(4)
    parts = ["a", "B7", "@", ".", "-", "_", "é", "😀", " ", "+", "0", "12", "255", "256", "4111 1111 1111 1111", "+1 (555) 010-0199", "a@b.example", "10.0.0.1", "1.2.3.4.5", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(400)]
    return [*texts, "", None, "1" * 20_000, "a." * 20_000 + "@", "x@" + "a." * 20_000 + "b", "a@b.cc_d@e.ff", "1.2.3.4" * 500]


def test_spans_match_plain_patterns(spark):
    texts = list(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts], "doc_id long, text string, kind string, spans string")
    rows = pd_.private_spans(docs).collect()
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.kind != pd_.TERM] for r in rows}
    assert found == {i: plain_spans(t) for i, t in texts}


def test_revealing_terms_are_masked_near_their_entity(spark):
    """Invented people: one name occurs only beside one address, common words everywhere."""
    texts = [f"number {i}: please write to Quentinella at quen@mail.example about this" for i in range(5)]
    texts += [f"number {i}: please write to anyone at box{i}@mail.example about this" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate([*texts, "nothing here", None])), "doc_id long, text string")
    rows = {r.doc_id: r.text for r in pd_.sanitise(docs).collect()}
    assert rows[3] == "number 3: please write to  at [EMAIL] about this"
    assert rows[30] == "number 25: please write to anyone at [EMAIL] about this"
    assert rows[65] == "nothing here" and rows[66] is None


def test_revealing_terms_are_masked_anywhere_in_the_text(spark):
    """Invented people and case numbers, far from the address and past other addresses."""
    far = "and so on " * 30
    text = "Ng of case 7731: {0}quen@mail.example {0}box{1}@mail.example {0}Ann O'Zorro, Smith-Quill. {1}"
    texts = [text.format(far, i) for i in range(5)]
    texts += [f"and so on, Smith or O to box{i}@mail.example of case {i}" for i in range(5, 300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.text for r in pd_.sanitise(docs).collect()}
    assert rows[3] == f" of case : {far}[EMAIL] {far}[EMAIL] {far} O', Smith-. 3"
    assert rows[30] == "and so on, Smith or O to [EMAIL] of case 30"


def disclosures(texts):
    """Plain version for addresses: (document, term) -> greatest share of an address that the document mentions."""
    words = [{*regex.findall(r"[\p{L}\p{M}\p{N}]+", t.lower())} for t in texts]
    free = [{*regex.findall(r"[\p{L}\p{M}\p{N}]+", re.sub(PLAIN["email"], " ", t).lower())} for t in texts]
    mentioned = [{m[0] for m in re.finditer(PLAIN["email"], t)} for t in texts]
    found = {}
    for entity in set().union(*mentioned):
        own = [i for i, m in enumerate(mentioned) if entity in m]
        for term in set().union(*(free[i] for i in own)):
            both = [i for i in own if term in free[i]]
            t = len({texts[i] for i in both})
            if t > 1:
                n_term = sum(term in w for w in words)
                share = 1 - math.log(n_term / (len(both) * (1 - 1 / t**2))) / math.log((len(texts) + 1) / len(own))
                for i in both:
                    found[i, term] = max(share, found.get((i, term), -9))
    return {key for key, share in found.items() if share >= pd_.GENERALISE}


def test_rare_evidence_is_trusted_less(spark):
    """Invented people: a name beside an address in two texts gives it away; words that are merely rare stay."""
    rng = random.Random(12)
    common = ["".join(rng.choices("aeiounrst", k=5)) for _ in range(300)]
    rare = iter(f"rare{i}x" for i in range(10_000))
    texts = []
    for i in range(120):
        words = rng.choices(common, k=60) + [next(rare), next(rare)]
        rng.shuffle(words)
        name, box = (("Quentinella", "quen"), ("Zorro", "zed"), ("anyone", f"box{i}"))[min(i // 2, 2)]
        texts.append(" ".join([*words, name, "at", f"{box}@mail.example", next(rare)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pd_.private_spans(docs).collect()
    found = {(r.doc_id, texts[r.doc_id][s.start : s.end].lower()) for r in rows for s in r.spans if s.kind == pd_.TERM}
    assert found == disclosures(texts)
    assert {(0, "quentinella"), (1, "quentinella"), (2, "zorro"), (3, "zorro")} <= found
    assert not any("rare" in term or term == "anyone" for _, term in found)


def test_empty_table(spark):
    assert pd_.private_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0
