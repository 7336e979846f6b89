"""Token ids of documents in bit-packed files.

Each id takes as many bits as the vocabulary needs, highest bit first.  Ids are
packed in blocks that start at whole bytes, and a file ends with an index:

    blocks of packed ids
    block offsets    unsigned 64-bit, one for each block and one for their end
    document ids     signed 64-bit, ascending
    document ends    unsigned 64-bit, ids of the file up to each document's end
    trailer          bits, ids to a block, number of ids, number of documents
                     (unsigned 64-bit each), then the 8 bytes ``PACKIDS1``

All numbers are little-endian.  A reader can fetch any range of ids by reading only
the blocks that hold it, and unpacks them with numpy.

A task writes the documents of one range of ids.  It writes under a name of its own
and gives the file its final name when it is complete, so a repeated task replaces
its own file by the same bytes.  A table beside the files lists them.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pressroom.llm.memo import Memo
from pressroom.llm.tables import read_table, tokenizer_file
from pressroom.session import run_folder

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
BLOCK_IDS = 1 << 16
_MAGIC = b"PACKIDS1"
_TRAILER = struct.Struct("<QQQQ8s")
_REMEMBERED = 700_000
_CUT = "\0"
# Texts with white space beside white space, rare white space, or the cut sign.
_UNUSUAL = re.compile(r"\s\s|[^\S \n]|[\x00\x1c-\x1f\x85]")
_MIXED_SIGNS = re.compile(r"(?:[_ ]|[^\w\s])[.,]")
_WORD_AND_SIGNS = re.compile(r"( ?[^\W\d_]+)([^\w\s']+)")

FILES = "path string, first_id long, n_docs long, n_ids long"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as ``bits`` bits each, highest bit first, filled up to whole bytes."""
    if bits == 16:
        return ids.astype(">u2").tobytes()
    each = np.unpackbits(ids.astype(">u4").view(np.uint8)).reshape(-1, 32)
    return np.packbits(each[:, 32 - bits :]).tobytes()


def unpack(data: bytes, bits: int, n: int) -> np.ndarray:
    """The first ``n`` ids of packed ``data``."""
    if bits == 16:
        return np.frombuffer(data, ">u2", n).astype(np.uint32)
    each = np.zeros((n, 32), np.uint8)
    each[:, 32 - bits :] = np.unpackbits(np.frombuffer(data, np.uint8), count=n * bits).reshape(n, bits)
    return np.packbits(each).view(">u4").astype(np.uint32)


class TokenFileWriter:
    """Writes one file; holds a block of ids at a time."""

    def __init__(self, stream, vocabulary_size: int, block_ids: int = BLOCK_IDS):
        self.stream, self.block_ids = stream, block_ids
        self.bits = max(1, (vocabulary_size - 1).bit_length())
        self.waiting, self.n_waiting, self.n_ids = [], 0, 0
        self.offsets, self.doc_ids, self.ends = array("Q", [0]), array("q"), array("Q")

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.n_ids += len(ids)
        self.ends.append(self.n_ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= self.block_ids:
            joined = np.concatenate(self.waiting)
            whole = len(joined) // self.block_ids * self.block_ids
            for at in range(0, whole, self.block_ids):
                self._block(joined[at : at + self.block_ids])
            self.waiting, self.n_waiting = [joined[whole:]], len(joined) - whole

    def _block(self, ids: np.ndarray) -> None:
        data = pack(ids, self.bits)
        self.stream.write(data)
        self.offsets.append(self.offsets[-1] + len(data))

    def close(self) -> None:
        if self.n_waiting:
            self._block(np.concatenate(self.waiting))
        for index in (self.offsets, self.doc_ids, self.ends):
            self.stream.write(index.tobytes())
        self.stream.write(_TRAILER.pack(self.bits, self.block_ids, self.n_ids, len(self.doc_ids), _MAGIC))
        self.stream.close()


class TokenFile:
    """Reads ranges of ids from one file."""

    def __init__(self, stream):
        self.stream = stream
        size = stream.size() if callable(getattr(stream, "size", None)) else stream.seek(0, 2)
        self.bits, self.block_ids, self.n_ids, n_docs, magic = _TRAILER.unpack(self._read(size - _TRAILER.size, _TRAILER.size))
        if magic != _MAGIC:
            raise ValueError("not a file of packed token ids")
        blocks = -(-self.n_ids // self.block_ids)
        index = self._read(size - _TRAILER.size - 8 * (blocks + 1 + 2 * n_docs), 8 * (blocks + 1 + 2 * n_docs))
        self.offsets = np.frombuffer(index, "<u8", blocks + 1)
        self.doc_ids = np.frombuffer(index, "<i8", n_docs, 8 * (blocks + 1))
        self.ends = np.frombuffer(index, "<u8", n_docs, 8 * (blocks + 1 + n_docs))

    def _read(self, at: int, size: int) -> bytes:
        self.stream.seek(at)
        return self.stream.read(size)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` (exclusive) of the file."""
        first, last = start // self.block_ids, -(-end // self.block_ids)
        if end <= start:
            return np.zeros(0, np.uint32)
        data = self._read(int(self.offsets[first]), int(self.offsets[last] - self.offsets[first]))
        parts = [
            unpack(data[int(self.offsets[b] - self.offsets[first]) :], self.bits, min(self.block_ids, self.n_ids - b * self.block_ids))
            for b in range(first, last)
        ]
        return np.concatenate(parts)[start - first * self.block_ids : end - first * self.block_ids]

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """(document id, its start in the file, its ids), a few blocks at a time."""
        held, begin, start = np.zeros(0, np.uint32), 0, 0
        for doc_id, end in zip(self.doc_ids.tolist(), self.ends.tolist()):
            if end > begin + len(held):
                upto = min(self.n_ids, -(-end // self.block_ids) * self.block_ids)
                held, begin = np.concatenate([held[start - begin :], self.ids(begin + len(held), upto)]), start
            yield doc_id, start, held[start - begin : end - begin]
            start = end


class TextEncoder:
    """Encodes whole texts for a byte-level BPE tokenizer.

    Such a tokenizer first cuts a text into words, signs and white space, which never
    share an id.  Where single spaces and line ends stand between words, the text can
    be cut there, and the ids of words that come again are reused.  Other texts are
    encoded in one piece.  Strings that look like special tokens are ordinary text.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        self.words = Memo(self._word, _REMEMBERED)
        # Byte-level vocabularies write each byte as a printable character.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.printable = dict(zip(plain, plain)) | {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*plain}))}

    def _word(self, word: str) -> bytes:
        """Packed ids of a word with the space in front of it."""
        if word.removeprefix(" ").isalpha():
            # Letters are one unit to the tokenizer, so its model can have them directly.
            tokens = self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(self.printable))
            return array("I", [t.id for t in tokens]).tobytes()
        if (parts := _WORD_AND_SIGNS.fullmatch(word)) and parts[1].strip().isalpha():
            return self.words[parts[1]] + self.words[parts[2]]
        return self._whole(word)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        if _UNUSUAL.search(text):
            return np.frombuffer(self._whole(text), np.uint32)
        cut = text.replace(" ", f"{_CUT} ").replace("\n", f"{_CUT}\n{_CUT}")
        if not _MIXED_SIGNS.search(text):
            cut = cut.replace(f",{_CUT}", f"{_CUT},{_CUT}").replace(f".{_CUT}", f"{_CUT}.{_CUT}")
        return np.frombuffer(b"".join([self.words[w] for w in cut.split(_CUT) if w]), np.uint32)


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, read once in each process."""
    return TextEncoder(path)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int | None = END_ID, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode all texts and write them to files in ``folder`` in ascending order of ``id_col``.

    A null text counts as empty.  ``end_id`` closes every document.  Rows that share an
    id follow each other in the order of their texts.  ``folder`` must be new, and in a
    store that all executors reach.  Returns the table of the files, which is also kept
    in the folder; an empty table has no files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = text_encoder(tokenizer_file), None
        store, root = fs.FileSystem.from_uri(folder)
        name = f"{root}/ids-{TaskContext.get().partitionId():06d}.bin"
        own = f"{root}/.{uuid.uuid4().hex}"
        closing = np.array([] if end_id is None else [end_id], np.uint32)
        for batch in batches:
            for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
                if writer is None:
                    store.create_dir(root)
                    writer = TokenFileWriter(store.open_output_stream(own), encoder.vocabulary_size)
                writer.add(doc_id, np.concatenate([encoder.encode(text.as_py()), closing]))
        if writer:
            writer.close()
            store.move(own, name)
            row = {"path": [name], "first_id": [writer.doc_ids[0]], "n_docs": [len(writer.doc_ids)], "n_ids": [writer.n_ids]}
            yield pa.RecordBatch.from_pydict(row)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(write, FILES).write.parquet(f"{folder}/files.parquet")
    return docs.sparkSession.read.schema(FILES).parquet(f"{folder}/files.parquet")


def read_token_files(files: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Every document of the files with where it starts in the whole dataset.

    Returns ``id_col``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers).
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, before in zip(batch["path"], batch["before"]):
                with store.open_input_file(path) as stream:
                    rows = [(d, before + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for d, start, ids in TokenFile(stream).documents()]
                yield pd.DataFrame(rows, columns=[id_col, "start", "n_tokens", "ids_crc32"])

    # The window runs over one row per file.
    earlier = Window.orderBy("first_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    schema = f"`{id_col}` long, start long, n_tokens long, ids_crc32 long"
    return placed.repartition(max(1, files.count())).mapInPandas(read, schema)


def document_token_files(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to token files in the session's shared folder, and read them back."""
    folder = run_folder(spark, "token-files")
    files = write_token_files(read_table(spark, base_dir, "documents"), folder, tokenizer_file(TOKENIZER, tokenizer_dir))
    return read_token_files(files, folder)
