"""Language-model scores from a lattice of subwords.

The model writes a text by drawing pieces of an existing vocabulary one after the
other until it draws the end.  A text can be cut into pieces in many ways, and its
probability is the sum over all of them.  A forward pass over the lattice adds them
up in log space.

No piece goes beyond a word, so the probability of a text is the product of its words'.
Each distinct word is scored once.  Piece probabilities start from the vocabulary's own
scores and are re-estimated from the pieces of the training texts.

Texts are compared in lower case (A-Z only), as words with single spaces between them.
Next to this score stands that of a plain word model with add-0.1 smoothing.

How it runs: tasks turn blocks of documents into counts of numbered words.  Only the
distinct words of a block are shuffled, to meet the corpus counts and to be scored.
The answers go back to the block's documents.  No table of words is broadcast; only the
piece probabilities are, which the vocabulary bounds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import exp, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressroom.llm.pieces import PieceVocabulary, processor, vocabulary
from pressroom.llm.segmentation import MODEL
from pressroom.llm.tables import read_table, tokenizer_file
from pressroom.session import stored

SMOOTHING = 0.1
PRIOR_PIECES = 1000.0
BLOCK_BYTES = 8 << 20
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

_BLOCK = (
    "block long, docs array<struct<id: long, held_out: boolean, n_words: long, words: binary, counts: binary>>, "
    "words array<string>, trained array<long>, pieces array<struct<id: int, n: long>>"
)
_SCORES = "id long, held_out boolean, n_words long, n_known long, base double, score double, new_words long"


def word_log_probability(word: str, pieces: PieceVocabulary, logs: np.ndarray | list[float]) -> float:
    """Natural log of the summed probability of all ways to cut `` word`` into pieces."""
    text = f" {word}"
    get, n = pieces.starts.get, len(text)
    terms: list[list[float]] = [[] for _ in range(n + 1)]
    reach = 0.0
    for start in range(n):
        for end in range(start + 1, n + 1):
            piece = get(text[start:end], 0)
            if piece:
                terms[end].append(reach + logs[piece[1]])
            elif piece == 0:
                break
        # Byte pieces can spell any character, also one that has a piece.
        own = terms[start + 1]
        own.append(reach + sum(logs[i] for i in pieces.spelled(text[start])[1]))
        top = max(own)
        reach = top + log(sum([exp(t - top) for t in own]))
    return reach


def piece_log_probabilities(pieces: PieceVocabulary, counts: dict[int, int], n_docs: int) -> tuple[np.ndarray, float]:
    """Natural logs of each piece's probability, and of the end's.

    ``PRIOR_PIECES`` draws from the vocabulary's own scores are added to the counts, so
    every piece keeps some probability.
    """
    prior = np.zeros(pieces.size)
    for score, number in [*pieces.pieces.values(), *pieces.bytes]:
        prior[number] = exp(score)
    seen = np.zeros(pieces.size)
    seen[list(counts)] = list(counts.values())
    weights = seen + PRIOR_PIECES * prior / prior.sum()
    end = (n_docs + 1) / (n_docs + 1 + weights.sum())
    with np.errstate(divide="ignore"):
        return np.log(weights / weights.sum() * (1 - end)), log(end)


def _blocks(docs: DataFrame, model_file: str, block_bytes: int) -> DataFrame:
    """Documents as counts over the distinct words of their block."""

    def finish(number: int, docs: list[dict], words: dict[bytes, int]) -> pa.RecordBatch:
        trained = np.zeros(len(words), np.int64)
        for doc in docs:
            if not doc["held_out"]:
                trained[doc["words"]] += doc["counts"]
            doc["words"], doc["counts"] = doc["words"].tobytes(), doc["counts"].tobytes()
        names = [w.decode() for w in words]
        used = np.flatnonzero(trained)
        cut = processor(model_file).encode([names[i] for i in used], num_threads=1)
        flat = np.fromiter((i for ids in cut for i in ids), np.int64)
        seen = np.bincount(flat, np.repeat(trained[used], [len(ids) for ids in cut]))
        pieces = [{"id": int(i), "n": int(seen[i])} for i in np.flatnonzero(seen)]
        row = {"block": number, "docs": docs, "words": names, "trained": trained, "pieces": pieces}
        return pa.RecordBatch.from_pylist([row], schema)

    binary = pa.struct({"id": pa.int64(), "held_out": pa.bool_(), "n_words": pa.int64(), "words": pa.binary(), "counts": pa.binary()})
    schema = pa.schema({
        "block": pa.int64(), "docs": pa.list_(binary), "words": pa.list_(pa.string()), "trained": pa.list_(pa.int64()),
        "pieces": pa.list_(pa.struct({"id": pa.int32(), "n": pa.int64()})),
    })

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, docs, words, size = TaskContext.get().partitionId() << 32, [], {}, 0
        for batch in batches:
            for doc_id, held_out, text in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2]):
                data = (text.as_py() or "").encode().translate(_LOWER)
                found = Counter(data.split())
                places = np.fromiter((words.setdefault(w, len(words)) for w in found), np.int32, len(found))
                counts = np.fromiter(found.values(), np.int32, len(found))
                docs.append({"id": doc_id, "held_out": held_out, "n_words": int(counts.sum()), "words": places, "counts": counts})
                size += len(data)
                if size > block_bytes:
                    yield finish(number, docs, words)
                    number, docs, words, size = number + 1, [], {}, 0
        if docs:
            yield finish(number, docs, words)

    return docs.mapInArrow(count, _BLOCK)


def score_texts(
    docs: DataFrame, model_file: str, held_out: str, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score every text with models learned from those that aren't held out.

    ``held_out`` is a SQL condition.  A null text counts as empty: the end alone.  Returns
    ``id_col``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (those that occur
    in training), ``train_tokens``, ``base_score`` (word model) and ``score`` (lattice), both as
    log10 of the text's probability.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long"), F.expr(held_out).alias("held_out"), F.col(text_col))
    blocks = stored(_blocks(rows, model_file, block_bytes), "subword-lm")
    all_docs = blocks.select("block", F.inline("docs"))
    n_train, n_words = all_docs.where("not held_out").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    counts = {r["id"]: r["n"] for r in blocks.select(F.inline("pieces")).groupBy("id").agg(F.sum("n").alias("n")).collect()}
    logs, end = piece_log_probabilities(vocabulary(model_file), counts, n_train)
    shared = spark.sparkContext.broadcast(logs.tolist())

    @F.pandas_udf("double")
    def lattice(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for words in batches:
            known = {w: word_log_probability(w, vocabulary(model_file), shared.value) for w in words.unique()}
            yield words.map(known).astype("float64")

    # A word has at most one row for each block, so no word is too common for one task.
    words = blocks.select("block", F.posexplode(F.arrays_zip("words", "trained")).alias("place", "w")).select("block", "place", "w.words", "w.trained")
    of_word = Window.partitionBy("words")
    answers = words.select(
        "block", "place", "words", F.sum("trained").over(of_word).alias("n"), (F.row_number().over(of_word.orderBy("block")) == 1).alias("first")
    ).select("block", "place", "n", (F.col("first") & (F.col("n") > 0)).alias("new"), lattice("words").alias("log"))

    def add_up(docs: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        n, logs = np.zeros(len(words), np.int64), np.zeros(len(words))
        n[words["place"]], logs[words["place"]] = words["n"], words["log"]
        base, rows, new = np.log10(n + SMOOTHING), [], int(words["new"].sum())
        for doc in docs.itertuples(index=False):
            at, times = np.frombuffer(doc.words, np.int32), np.frombuffer(doc.counts, np.int32)
            rows.append((doc.id, doc.held_out, doc.n_words, int(times[n[at] > 0].sum()), float(base[at] @ times), float(logs[at] @ times), new))
            new = 0
        return pd.DataFrame(rows, columns=["id", "held_out", "n_words", "n_known", "base", "score", "new_words"])

    sums = stored(all_docs.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(add_up, _SCORES), "subword-lm")
    distinct = (sums.agg(F.sum("new_words")).first()[0] or 0) + (n_train > 0)
    tokens = n_words + n_train
    base_end = log(n_train + SMOOTHING, 10)
    return sums.select(
        F.col("id").alias(id_col),
        "held_out",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + int(n_train > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + base_end - (F.col("n_words") + 1) * log(tokens + SMOOTHING * (distinct + 1), 10)).alias("base_score"),
        ((F.col("score") + end) / log(10)).alias("score"),
    )


def document_scores(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Scores of all documents; a tenth of them, chosen by id, is held out from training."""
    docs = read_table(spark, base_dir, "documents")
    return score_texts(docs, tokenizer_file(MODEL, tokenizer_dir), "crc32(cast(cast(doc_id as string) as binary)) % 10 = 0")
