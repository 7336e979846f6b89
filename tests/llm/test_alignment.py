"""Alignment of two tokenizers against a brute-force version that compares all token pairs."""

import collections
import hashlib
import itertools
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from pressroom.llm import alignment
from pressroom.llm.tables import tokenizer_file

FILES = tokenizer_file(alignment.BYTE_TOKENIZER), tokenizer_file(alignment.PIECE_TOKENIZER)


def odd_texts():
    rng = random.Random(5)
    parts = ["a", "the", "Straße", "12", "'s", "n't", ",", ".", "_", " ", " ", " . ", "  ", "\n", "\t", "\r\n", "é", "😀", "漢字", "▁", "\0", "<|endoftext|>", "</s>", "<0x0A>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 20))) for _ in range(150)]
    return [*texts, *texts[:40], *["the end"] * 30, "", None, " ", "word " * 20_000]


def token_ends(tokens):
    return list(itertools.accumulate(map(len, tokens)))


def brute_force(texts):
    a_tokenizer, b_tokenizer = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a_tokenizer.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    found, counts = [], collections.Counter()
    for text in texts:
        a = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_tokenizer.encode(text) if text else []
        a_bytes = [bytes(byte_of[c] for c in a_tokenizer.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_tokenizer.id_to_piece(i)[3:5], 16)]) if b_tokenizer.is_byte(i) else b_tokenizer.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if text and not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            a, b, a_bytes, b_bytes = [], [], [], []
        b_at = collections.defaultdict(list)
        for i, end in enumerate(token_ends(b_bytes)):
            b_at[end].append(i)
        links = [(i, j) for i, end in enumerate(token_ends(a_bytes)) for j in b_at[end]]
        counts.update((a[i], b[j]) for i, j in links)
        groups, i0, j0 = [], 0, 0
        for i, j in links:
            groups.append(",".join(map(str, a[i0 : i + 1])) + "|" + ",".join(map(str, b[j0 : j + 1])))
            i0, j0 = i + 1, j + 1
        found.append((len(a), len(b), groups, [(a[i], b[j]) for i, j in links]))
    top = collections.defaultdict(int)
    for (_, b), n in counts.items():
        top[b] = max(top[b], n)
    return [
        (n_a, n_b, len(groups), len(links), sum(counts[x] == top[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if n_a else "")
        for n_a, n_b, groups, links in found
    ]


@pytest.fixture(scope="module")
def texts():
    return odd_texts()


def test_matches_brute_force(spark, texts, monkeypatch):
    monkeypatch.setattr(alignment, "LINKS_AT_ONCE", 100)
    # Columns of the input that share names with the measures don't matter.
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, digest string, n_a int")
    rows = alignment.align_tokenizers(docs.repartition(5), *FILES).collect()
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    found = {r.doc_id: tuple(r[n] for n in names) for r in rows}
    assert len(rows) == len(texts)
    assert found == dict(enumerate(brute_force(texts)))


def test_empty_table_and_texts_without_tokens(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokenizers(docs, *FILES).count() == 0
    docs = spark.createDataFrame([(1, ""), (1, None), (2, "▁")], "doc_id long, text string")
    rows = alignment.align_tokenizers(docs, *FILES).collect()
    assert sorted((r.doc_id, r.n_a, r.count_sum, r.groups_sha256) for r in rows) == [(1, 0, 0, ""), (1, 0, 0, ""), (2, 0, 0, "")]
