"""Which tokens of two tokenizers end together, and how often each pair does so.

Both tokenizers cut the same bytes.  Where a token of each ends, the tokens since the
last such place form a group, and the two last tokens are linked.  How often a pair of
ids is linked in the whole corpus tells how well the two vocabularies match.

Each distinct text is encoded and aligned once.  Its links count as often as the text
occurs, and its measures go to every document that has it.

The table of all linked pairs is small whatever the size of the corpus, so tasks get it
whole: of two tokens that end together the shorter one is the end of the longer one, and
there are no more such pairs than bytes in both vocabularies (a few more where
two ids stand for the same bytes).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressroom.llm.tables import read_table, tokenizer_file
from pressroom.llm.token_files import text_encoder
from pressroom.session import stored

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
SALTS = 16
# A task adds up its links before it hands them on, this many at a time.
LINKS_AT_ONCE = 1 << 22
# A linked pair is one number: the first id times the size of the second vocabulary, plus the second id.
_LINK = np.dtype(np.uint64)

_ALIGNED = "digest binary, n long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary"
_MEASURES = "digest binary, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Aligner:
    """Encodes texts with a byte-level BPE and a SentencePiece tokenizer and aligns the tokens.

    SentencePiece puts a space before a text, so the other tokenizer gets one as well.
    """

    def __init__(self, byte_file: str, piece_file: str):
        self.a = text_encoder(byte_file)
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        a_bytes = [self._byte_token(self.a.tokenizer.id_to_token(i) or "") for i in range(self.a.vocabulary_size)]
        b_bytes = [self._piece_bytes(i) for i in range(self.b.vocab_size())]
        self.bytes = a_bytes, b_bytes
        self.lengths = tuple(np.array([len(token) for token in side], np.int64) for side in self.bytes)
        # Every id as it is written within and at the end of its side of a group.
        self.written = [b"%d%s" % (i, end) for side, ends in zip(self.bytes, ((b",", b"|"), (b",", b";"))) for end in ends for i in range(len(side))]

    def _byte_token(self, token: str) -> bytes:
        byte_of = {chr(char): byte for byte, char in self.a.printable.items()}
        return bytes(map(byte_of.__getitem__, token)) if byte_of.keys() >= {*token} else token.encode()

    def _piece_bytes(self, piece_id: int) -> bytes:
        piece = self.b.id_to_piece(piece_id)
        return bytes([int(piece[3:-1], 16)]) if self.b.is_byte(piece_id) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both tokenizers; none for an empty text or one that the tokens don't spell out."""
        none = np.zeros(0, np.int64)
        pairs = []
        for text, b_ids in zip(texts, self.b.encode(texts, num_threads=1)):
            a_ids = self.a.encode(f" {text}")
            plain = f" {text}".encode()
            spelt = text and all(b"".join(map(side.__getitem__, ids)) == plain for side, ids in zip(self.bytes, (a_ids.tolist(), b_ids)))
            pairs.append((a_ids.astype(np.int64), np.array(b_ids, np.int64)) if spelt else (none, none))
        return [a for a, _ in pairs], [b for _, b in pairs]

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """Of each text: tokens of both sides, groups, digest of the groups, linked pairs as one number each."""
        sides = self.encode(texts)
        # The texts' bytes follow each other, so all are aligned at once.
        ids = [np.concatenate([np.zeros(0, np.int64), *side]) for side in sides]
        ends = [lengths[i].cumsum() for lengths, i in zip(self.lengths, ids)]
        _, *last = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        links = (ids[0][last[0]] * len(self.bytes[1]) + ids[1][last[1]]).astype(_LINK)
        # Where each token is written: after all earlier groups, first those of one side, then of the other.
        order = np.empty(sum(map(len, ids)), np.int64)
        for side, (own, other) in enumerate(((0, 1), (1, 0))):
            at = np.arange(len(ids[own]))
            group = np.searchsorted(last[own], at)
            before = np.concatenate([[0], last[other] + 1])[group + side]
            is_last = np.isin(at, last[own], assume_unique=True)
            first_name = side * 2 * len(self.bytes[0])
            order[at + before] = first_name + ids[own] + is_last * len(self.bytes[own])
        starts = [np.cumsum([0, *map(len, side)]) for side in sides]
        groups = np.searchsorted(last[0], starts[0])
        names = order.tolist()
        for i in range(len(texts)):
            n_a, n_b = len(sides[0][i]), len(sides[1][i])
            written = b"".join(map(self.written.__getitem__, names[starts[0][i] + starts[1][i] : starts[0][i + 1] + starts[1][i + 1]]))
            yield n_a, n_b, int(groups[i + 1] - groups[i]), hashlib.sha256(written[:-1]).hexdigest() if n_a else "", links[groups[i] : groups[i + 1]]


@lru_cache(maxsize=1)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """The aligner of two tokenizer files, read once in each process."""
    return Aligner(byte_file, piece_file)


def _slices(batch: pa.RecordBatch, column: str, size: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes of text each, or a single longer text."""
    start = held = 0
    for at, length in enumerate(pc.binary_length(batch[column]).to_pylist()):
        if held and held + length > size:
            yield batch.slice(start, at - start)
            start, held = at, 0
        held += length
    if len(batch):
        yield batch.slice(start)


def _aligned(texts: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_file, piece_file)
        for batch in batches:
            for part in _slices(batch, "text"):
                rows = list(both.align(part["text"].to_pylist()))
                n_a, n_b, groups, digests, links = map(list, zip(*rows))
                columns = [part["digest"], part["n"], n_a, n_b, groups, [len(x) for x in links], digests, [pa.compress(x.tobytes(), "zstd", asbytes=True) for x in links]]
                types = [pa.binary(), *[pa.int64()] * 5, pa.string(), pa.binary()]
                arrays = [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types)]
                yield pa.RecordBatch.from_arrays(arrays, names=["digest", "n", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    return texts.select("digest", "n", "text").mapInArrow(run, _ALIGNED)


def _all_links(batch: pa.RecordBatch) -> np.ndarray:
    parts = zip(batch["links"].to_pylist(), batch["n_links"].to_pylist())
    return np.frombuffer(b"".join(pa.decompress(data, _LINK.itemsize * n, "zstd", asbytes=True) for data, n in parts), _LINK).astype(np.int64)


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair is linked in the corpus (``pair``, ``n``); tasks add up their own links first."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, weights = [], []

        def total() -> pa.RecordBatch:
            found, place = np.unique(np.concatenate([np.zeros(0, np.int64), *pairs]), return_inverse=True)
            n = np.zeros(len(found), np.int64)
            np.add.at(n, place, np.concatenate([np.zeros(0, np.int64), *weights]))
            return pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["pair", "n"])

        for batch in batches:
            pairs.append(_all_links(batch))
            weights.append(np.repeat(batch["n"].to_numpy(zero_copy_only=False), batch["n_links"].to_numpy(zero_copy_only=False)))
            if sum(map(len, pairs)) > LINKS_AT_ONCE:
                so_far = total()
                pairs, weights = [so_far["pair"].to_numpy()], [so_far["n"].to_numpy()]
        yield total()

    return aligned.select("n", "n_links", "links").mapInArrow(add_up, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _with_counts(aligned: DataFrame, counts: DataFrame, b_size: int) -> DataFrame:
    """Measures of each distinct text, with the corpus counts of its links."""
    of_b = Window.partitionBy(F.col("pair") % b_size)
    table = counts.select("pair", "n", (F.col("n") == F.max("n").over(of_b)).alias("best")).toPandas().sort_values("pair")
    known = aligned.sparkSession.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "n", "best")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = known.value
        for batch in batches:
            place = np.searchsorted(pairs, _all_links(batch))
            ends = np.cumsum([0, *batch["n_links"].to_pylist()])
            sums = [np.concatenate([[0], values[place].astype(np.int64).cumsum()])[ends] for values in (best, n)]
            n_best, count_sum = (pa.array(np.diff(s)) for s in sums)
            columns = [*(batch[c] for c in ("digest", "n_a", "n_b", "n_groups", "n_links")), n_best, count_sum, batch["groups_sha256"]]
            yield pa.RecordBatch.from_arrays(columns, names=["digest", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return aligned.mapInArrow(look_up, _MEASURES)


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers match in each document.

    Returns ``id_col``, the tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best``
    (links whose pair is the commonest of its second id, ties included), ``count_sum``
    (corpus counts over all links) and ``groups_sha256``, the digest of the groups written
    as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that one of the tokenizers changes, have no tokens.
    Every row of ``docs`` gives one row, repeated ones too; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    # Texts meet by their whole content.  The salt spreads a very common one.
    salted = rows.where("text != ''").withColumn("_salt", F.spark_partition_id() % SALTS)
    texts = salted.groupBy("text", "_salt").agg(F.count(F.lit(1)).alias("n")).groupBy("text").agg(F.sum("n").alias("n"))
    aligned = stored(_aligned(texts.withColumn("digest", F.unhex(F.sha2("text", 256))), byte_file, piece_file), "aligned-texts")
    measures = _with_counts(aligned, _pair_counts(aligned), aligner(byte_file, piece_file).b.vocab_size())
    keyed = rows.select("_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.pmod(F.xxhash64("_id"), F.lit(SALTS)).cast("int").alias("_salt"))
    copies = measures.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return keyed.join(copies, ["digest", "_salt"], "left").select(
        F.col("_id").alias(id_col),
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in numbers],
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"),
    )


def document_alignments(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Match the byte-level and the SentencePiece vocabulary over all documents."""
    files = [tokenizer_file(name, tokenizer_dir) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)]
    return align_tokenizers(read_table(spark, base_dir, "documents"), *files)
