"""SentencePiece encoding and decoding with the N best segmentations of each text.

The best path of a text joins the best paths of its chunks.  The other paths of the
N best can only differ from it in the N - 1 chunks whose second-best path loses
least, since changing any other chunk costs at least as much as each of those
changes.  A backward A* search over the joined lattice of these chunks, guided by
forward Viterbi scores, lists them in order.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import nsmallest
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pressroom.llm.memo import Memo
from pressroom.llm.pieces import Edge, PieceVocabulary, n_best, vocabulary
from pressroom.llm.tables import read_table, tokenizer_file

N_BEST = 4
MODEL = "piece_bpe_32k.model"
_REMEMBERED = 400_000
_BATCH_IDS = 1 << 20
_ROWS = 500

_END = Edge(1 << 62, 0.0, ())
SEGMENTATIONS = "array<struct<score: double, ids: array<int>>>"


class Segmenter:
    """Segments texts and remembers the best paths of recent chunks."""

    def __init__(self, pieces: PieceVocabulary):
        self.pieces = pieces
        self.known = Memo(pieces.best, _REMEMBERED)
        self.texts = pa.array(pieces.texts, pa.large_binary())
        self.lattices = Memo(pieces.edges, _REMEMBERED // 40)

    def segment(self, text: str, n: int) -> list[tuple[float, bytes]]:
        """The ``n`` best segmentations: (score, ids as packed unsigned 32-bit integers)."""
        parts = self.pieces.chunks(text)
        scores, losses, ids = zip(*map(self.known.__getitem__, parts))
        total = sum(scores)
        found = [(total, b"".join(ids))]
        if n == 1:
            return found
        places = sorted(i for _, i in nsmallest(n - 1, zip(losses, count())))
        # The lattices of the chosen chunks in a row, and the fixed ids around them.
        joined, borders, between, after = [[]], [0], [], 0
        for place in places:
            at = borders[-1]
            joined += [[Edge(e.start + at, e.score, e.ids) for e in own] for own in self.lattices[parts[place]][1:]]
            borders.append(len(joined) - 1)
            between.append(b"".join(ids[after:place]))
            after = place + 1
        rest, last = total - sum(scores[i] for i in places), b"".join(ids[after:])
        for score, path in n_best(joined, n):
            edges, text = iter([*path, _END]), []
            edge = next(edges)
            for fixed, border in zip(between, borders[1:]):
                own = []
                while edge.start < border:
                    own += edge.ids
                    edge = next(edges)
                text += fixed, array("I", own).tobytes()
            if (whole := b"".join([*text, last])) != found[0][1]:
                found.append((rest + score, whole))
        return found[:n]

    def spell(self, packed: list[bytes]) -> list[bytes]:
        """The texts of packed ids in UTF-8, with the space in front.

        All ids are looked up at once.  The values found follow each other in memory, so
        each text is a part of them.
        """
        spelt = self.texts.take(pa.array(np.frombuffer(b"".join(packed), np.uint32)))
        ends = np.frombuffer(spelt.buffers()[1], np.int64)[np.cumsum([0, *(len(ids) // 4 for ids in packed)])].tolist()
        whole = memoryview(spelt.buffers()[2] or b"")
        return [bytes(whole[start:end]) for start, end in pairwise(ends)]


@lru_cache(maxsize=1)
def segmenter(model_file: str) -> Segmenter:
    """The segmenter of a model file, kept for all tasks of a process."""
    return Segmenter(vocabulary(model_file))


def _lists(sizes: list[int], values: pa.Array) -> pa.ListArray:
    """Cut ``values`` into lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values)


def _id_lists(packed: list[bytes]) -> pa.ListArray:
    return _lists([len(ids) // 4 for ids in packed], pa.array(np.frombuffer(b"".join(packed), np.int32)))


def _column(texts: list[list[tuple[float, bytes]]]) -> pa.Array:
    """The segmentations of several texts as one Arrow column."""
    flat = [s for text in texts for s in text]
    paths = pa.StructArray.from_arrays([pa.array([score for score, _ in flat], pa.float64()), _id_lists([ids for _, ids in flat])], ["score", "ids"])
    return _lists([len(text) for text in texts], paths)


def segment_texts(docs: DataFrame, model_file: str, text_col: str = "text", n: int = N_BEST, name: str = "segmentations") -> DataFrame:
    """Add the ``n`` best segmentations of each text, best first, with their scores.

    A null text counts as empty.  Every text has the space in front that the vocabulary
    adds, so an empty text is that one piece.  Texts with fewer paths get fewer entries.
    An existing column called ``name`` is replaced.
    """

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = segmenter(model_file)
        for batch in batches:
            begin, done, size = 0, [], 0
            for row, text in enumerate(batch[text_col], 1):
                done.append(segments.segment(text.as_py() or "", n))
                size += sum(len(ids) // 4 for _, ids in done[-1])
                if size > _BATCH_IDS or row == len(batch):
                    part = batch.slice(begin, row - begin)
                    yield pa.RecordBatch.from_arrays([*part.columns, _column(done)], [*part.schema.names, name])
                    begin, done, size = row, [], 0

    docs = docs.drop(name)
    return docs.mapInArrow(segment, T.StructType([*docs.schema, T.StructField(name, T.DataType.fromDDL(SEGMENTATIONS))]))


def decode(ids: Column, model_file: str) -> Column:
    """The text that an array of piece ids spells; null for null."""

    @F.pandas_udf("string")
    def spell(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        texts = vocabulary(model_file).texts
        for batch in batches:
            yield pd.Series([None if i is None else b"".join(map(texts.__getitem__, i)).decode()[1:] for i in batch], dtype=object)

    return spell(ids)


_CHECKED = {
    "n_pieces": "long", "ids": "array<int>", "other_ids": "array<binary>", "scores": "array<double>", "decoded_sha256": "string", "exact": "boolean",
}


def encode_and_decode(docs: DataFrame, model_file: str, keep: list[str], text_col: str = "text", n: int = N_BEST) -> DataFrame:
    """Encode each text in ``n`` ways, and decode each to show that nothing is lost.

    Returns the columns ``keep`` of ``docs`` with ``ids`` of the best segmentation and their
    number ``n_pieces``, those of the others in ``other_ids`` (packed as unsigned 32-bit
    integers, little-endian), and the ``scores`` of all, best first.  ``decoded_sha256`` is of
    the text that the best one spells, and ``exact`` tells whether every one spells the
    text itself.  Columns of ``keep`` with one of these names are replaced.
    """
    keep = [c for c in keep if c not in _CHECKED]

    def there_and_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = segmenter(model_file)
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                *kept, texts = batch.slice(at, _ROWS).columns
                texts = [text or "" for text in texts.to_pylist()]
                paths = [segments.segment(text, n) for text in texts]
                spelt = iter(segments.spell([ids for found in paths for _, ids in found]))
                backs = [[next(spelt) for _ in found] for found in paths]
                columns = [
                    pa.array([len(found[0][1]) // 4 for found in paths], pa.int64()),
                    _id_lists([found[0][1] for found in paths]),
                    _lists([len(found) - 1 for found in paths], pa.array([ids for found in paths for _, ids in found[1:]], pa.binary())),
                    _lists([len(found) for found in paths], pa.array([score for found in paths for score, _ in found], pa.float64())),
                    pa.array([hashlib.sha256(found[0][1:]).hexdigest() for found in backs], pa.string()),
                    pa.array([{*found} == {f" {text}".encode()} for found, text in zip(backs, texts)], pa.bool_()),
                ]
                yield pa.RecordBatch.from_arrays([*kept, *columns], [*keep, *_CHECKED])

    added = [T.StructField(name, T.DataType.fromDDL(kind)) for name, kind in _CHECKED.items()]
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(text_col).alias("_text"))
    return rows.mapInArrow(there_and_back, T.StructType([*rows.schema.fields[:-1], *added]))


def document_segmentations(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The best segmentations of every document."""
    return encode_and_decode(read_table(spark, base_dir, "documents"), tokenizer_file(MODEL, tokenizer_dir), ["doc_id"])
