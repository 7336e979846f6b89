"""Segmentation, token files and language-model scores against brute force and round trips."""

import math
import os
import random
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pressroom.llm import pieces, segmentation, subword_lm, token_files
from pressroom.llm.tables import tokenizer_file

MODEL = tokenizer_file(segmentation.MODEL)
BYTE_BPE = tokenizer_file(token_files.TOKENIZER)


def odd_texts():
    """Random strings over the characters that tokenizers treat differently."""
    rng = random.Random(8)
    parts = ["a", "the", "Straße", "12", "²", "'", "'s", "n't", ",", ".", ")", "!!", "—", "_", " ", " ", " . ", " ,", "  ", "\n", "\n\n", "\t", "\r\n", " ", "́", "😀", "漢字", "▁", "\0", "<|endoftext|>", "</s>", "<0x0A>"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 20))) for _ in range(1500)] + ["", " ", "\n", "word " * 30_000]


def all_paths(ends, node):
    if node == 0:
        yield 0.0, ()
    for e in ends[node]:
        for score, path in all_paths(ends, e.start):
            yield score + e.score, path + e.ids


def test_n_best_segmentations_match_all_paths():
    segmenter = segmentation.Segmenter(pieces.vocabulary(MODEL))
    for text in ["", "the cat", "a\nb", "in on", "漢é", "Theing  a"]:
        every = sorted(((s, p) for s, p in all_paths_of(segmenter.pieces, text)), reverse=True)
        found = [(s, tuple(np.frombuffer(ids, np.uint32).tolist())) for s, ids in segmenter.segment(text, 6)]
        assert np.allclose([s for s, _ in found], [s for s, _ in every[:6]])
        assert len({p for _, p in found}) == len(found) == min(6, len(every))
        assert {p for _, p in found} <= {p for s, p in every if s >= every[len(found) - 1][0] - 1e-9}


def all_paths_of(vocabulary, text):
    """All ways through the whole text's lattice, without cutting it into chunks."""
    ends = vocabulary.edges(f" {text}")
    return all_paths(ends, len(ends) - 1)


def test_decoding_gives_the_text_back(spark):
    texts = [*odd_texts(), None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, segmentations string")
    rows = segmentation.segment_texts(docs, MODEL, n=2)
    found = rows.select("doc_id", segmentation.decode(rows["segmentations"][0]["ids"], MODEL).alias("text")).collect()
    assert {r.doc_id: r.text for r in found} == {i: t or "" for i, t in enumerate(texts)}
    assert segmentation.segment_texts(docs.limit(0), MODEL).count() == 0


def test_all_segmentations_of_documents_are_returned_and_spell_the_text(spark):
    texts, base = ["the cat in the hat", "漢é", "", None, "word " * 50], tempfile.mkdtemp()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{base}/documents.parquet")
    segmenter = segmentation.Segmenter(pieces.vocabulary(MODEL))
    for row in segmentation.document_segmentations(spark, base).collect():
        text = texts[row.doc_id] or ""
        every = [row.ids, *(np.frombuffer(ids, np.uint32).tolist() for ids in row.other_ids)]
        assert row.exact and len(every) == len(row.scores) == len({*map(tuple, every)})
        assert every == [np.frombuffer(ids, np.uint32).tolist() for _, ids in segmenter.segment(text, segmentation.N_BEST)]
        assert {*segmenter.spell([np.array(ids, np.uint32).tobytes() for ids in every])} == {f" {text}".encode()}


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 32])
def test_packed_ids_come_back_from_any_place(bits):
    rng = np.random.default_rng(bits)
    docs = [rng.integers(0, 1 << bits, n, dtype=np.uint32) for n in (0, 1, 40, 0, 333, 5)]
    path = os.path.join(tempfile.mkdtemp(), "ids.bin")
    writer = token_files.TokenFileWriter(open(path, "wb"), 1 << bits, block_ids=32)
    for number, ids in enumerate(docs):
        writer.add(number - 2, ids)
    writer.close()
    assert os.path.getsize(path) < sum(map(len, docs)) * bits / 8 + 400
    with open(path, "rb") as stream:
        file, joined = token_files.TokenFile(stream), np.concatenate(docs)
        for start, end in [(0, 379), (31, 33), (32, 64), (7, 7), (378, 379)]:
            assert file.ids(start, end).tolist() == joined[start:end].tolist()
        read = list(file.documents())
    assert [(d, ids.tolist()) for d, _, ids in read] == [(n - 2, ids.tolist()) for n, ids in enumerate(docs)]


def test_token_files_hold_what_the_tokenizer_gives(spark):
    texts = [*odd_texts(), None]
    docs = spark.createDataFrame([(3 * i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(6)
    folder = f"{tempfile.mkdtemp()}/new"
    files = token_files.write_token_files(docs, folder, BYTE_BPE)
    rows = sorted(token_files.read_token_files(files, folder).collect())
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    tokenizer.encode_special_tokens = True
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes())), repr(text)
        start += len(ids)
    empty = token_files.write_token_files(docs.limit(0), f"{folder}-empty", BYTE_BPE)
    assert token_files.read_token_files(empty, f"{folder}-empty").count() == 0


def test_signs_before_a_full_stop_or_comma_share_its_id():
    encoder, tokenizer = token_files.TextEncoder(BYTE_BPE), Tokenizer.from_file(BYTE_BPE)
    for text in ["a _word_. Next", "a _word_, next", "_.\n_", "a) b. c", "a (b). c"]:
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_scores_match_plain_counts_and_the_sum_over_all_paths(spark):
    texts = ["The cat in\tthe hat", "the hat", None, "", "unseen Wörd 漢", "the in in in", "the cat"] * 2
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int").repartition(3)
    rows = {r.doc_id: r for r in subword_lm.score_texts(docs, MODEL, "doc_id % 7 = 4", block_bytes=20).collect()}
    words = ["".join(c.lower() if c.isascii() else c for c in t or "").split() for t in texts]
    seen = [w for i, own in enumerate(words) if i % 7 != 4 for w in [*own, None]]
    vocabulary = pieces.vocabulary(MODEL)
    trained = pieces.processor(MODEL).encode([w for w in seen if w])
    counts = {i: sum(ids.count(i) for ids in trained) for ids in trained for i in ids}
    logs, end = subword_lm.piece_log_probabilities(vocabulary, counts, seen.count(None))
    assert abs(np.exp(logs).sum() + math.exp(end) - 1) < 1e-9
    for i, own in enumerate(words):
        tokens = [*own, None]
        base = sum(math.log10((seen.count(t) + 0.1) / (len(seen) + 0.1 * (len(set(seen)) + 1))) for t in tokens)
        paths = lambda w: sum(math.exp(sum(logs[j] for j in path)) for path in ways(vocabulary, f" {w}"))
        score = (sum(math.log(paths(w)) for w in own) + end) / math.log(10)
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 7 == 4, len(tokens), sum(t in seen for t in tokens), len(seen))
        assert abs(r.base_score - base) < 1e-9 and abs(r.score - score) < 1e-9
    assert subword_lm.score_texts(docs.limit(0), MODEL, "false").count() == 0


def ways(vocabulary, text):
    """All ways to write a text with pieces, byte pieces included."""
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        heads = [(vocabulary.pieces[text[:end]][1],)] if text[:end] in vocabulary.pieces else []
        heads += [vocabulary.spelled(text[0])[1]] if end == 1 else []
        for head in heads:
            yield from (head + rest for rest in ways(vocabulary, text[end:]))
