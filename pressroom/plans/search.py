"""Site search for whole phrases.

Every run of words in a text that is as long as some phrase gets a hash, which is the key
for the phrase.  So the work grows with the texts and the number of different phrase
lengths, however many phrases and files share their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.functions.text import words
from pressroom.operators.ranking import join_spread, rank_within
from pressroom.session import stored
from pressroom.sources import SiteTables

# Two odd factors, so a run of words has two hashes of 64 bits.
_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
# Bits of the filter that leaves out most runs that are no phrase: 16 MB, whatever the number of phrases.
_FILTER_BITS = 27
_BUCKET_BITS = 15
# Files whose words are hashed at a time.
_FILES = 256


def searchable(published: DataFrame) -> DataFrame:
    """Titles and bodies as lower-cased words, each word between single spaces."""
    plain = lambda text: F.concat(F.lit(" "), F.array_join(words(F.coalesce(text, F.lit(""))), " "), F.lit(" "))
    return published.select("file_id", plain("title").alias("title"), plain("body").alias("body"))


def titles(texts: DataFrame) -> DataFrame:
    """The distinct titles that have words: what visitors are expected to look for."""
    return texts.select(F.trim("title").alias("phrase")).where("phrase != ''").distinct()


def _word_hashes(text: str) -> Column:
    return F.transform(F.array_remove(F.split(text, " +"), ""), lambda word: F.xxhash64(word))


class _Runs:
    """Hashes of all runs of words in a batch of texts (lists of word hashes)."""

    def __init__(self, texts: pa.ListArray):
        self.flat = texts.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        self.sizes = np.diff(texts.offsets.to_numpy())
        self.text = np.repeat(np.arange(len(texts)), self.sizes)
        self.left = np.repeat(np.cumsum(self.sizes), self.sizes) - np.arange(len(self.flat))
        self.sums, self.scales = [], []
        for factor in _FACTORS:
            powers, inverse = (np.full(len(self.flat) + 1, f, np.uint64) for f in (factor, pow(factor, -1, 1 << 64)))
            powers[0] = inverse[0] = 1
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.flat * np.cumprod(powers)[:-1], dtype=np.uint64)]))
            self.scales.append(np.cumprod(inverse))

    def starts(self, length: int) -> np.ndarray:
        return np.flatnonzero(self.left >= length)

    def hashes(self, which: int, at: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return (self.sums[which][at + length] - self.sums[which][at]) * self.scales[which][at]


def _hashed_phrases(phrases: DataFrame) -> DataFrame:
    """``phrase`` with its number of words ``n`` and its hashes ``h1`` and ``h2``."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = _Runs(batch["words"])
            first = np.cumsum(runs.sizes) - runs.sizes
            h1, h2 = (runs.hashes(i, first, runs.sizes).view(np.int64) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([batch["phrase"], pa.array(runs.sizes, pa.int32()), pa.array(h1), pa.array(h2)], names=["phrase", "n", "h1", "h2"])

    return phrases.select("phrase", _word_hashes("phrase").alias("words")).mapInArrow(whole, "phrase string, n int, h1 long, h2 long")


def phrase_hits(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Every ``phrase`` with each ``file_id`` that holds it and the numbers of places ``n_title`` and ``n_body``."""
    hashed = stored(_hashed_phrases(phrases), "search-phrases")
    lengths = sorted(row.n for row in hashed.select("n").distinct().collect())
    bit = F.explode(F.array(*[F.shiftrightunsigned(h, 64 - _FILTER_BITS) for h in ("h1", "h2")]))
    buckets = hashed.select(bit.alias("bit")).groupBy(F.shiftright("bit", _BUCKET_BITS).alias("bucket"))
    bits = np.zeros((1 << (_FILTER_BITS - _BUCKET_BITS), 1 << (_BUCKET_BITS - 3)), np.uint8)
    for row in buckets.agg(F.bitmap_construct_agg(F.col("bit") % (1 << _BUCKET_BITS)).alias("bits")).collect():
        bits[row.bucket] = np.frombuffer(row.bits, np.uint8)
    known = texts.sparkSession.sparkContext.broadcast(bits.ravel())

    def may_be_phrase(hashes: np.ndarray) -> np.ndarray:
        at = hashes >> np.uint64(64 - _FILTER_BITS)
        return known.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1

    def places(texts: pa.ListArray, column: str) -> pd.DataFrame:
        runs, found = _Runs(texts), []
        for length in lengths:
            at = runs.starts(length)
            h1 = runs.hashes(0, at, length)
            kept = may_be_phrase(h1)
            at, h1 = at[kept], h1[kept]
            h2 = runs.hashes(1, at, length)
            kept = may_be_phrase(h2)
            found.append(pd.DataFrame({"file": runs.text[at[kept]], "n": length, "h1": h1[kept].view(np.int64), "h2": h2[kept].view(np.int64), column: 1}))
        return pd.concat(found)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, _FILES) for at in range(0, batch.num_rows, _FILES)):
                if lengths:
                    both = pd.concat([places(part["title"], "n_title"), places(part["body"], "n_body")])
                    counts = both.groupby(["file", "n", "h1", "h2"], as_index=False)[["n_title", "n_body"]].sum()
                    columns = [part["file_id"].take(pa.array(counts["file"], pa.int64())), pa.array(counts["n"], pa.int32())]
                    columns += [pa.array(counts[name], pa.int64()) for name in ("h1", "h2", "n_title", "n_body")]
                    yield pa.RecordBatch.from_arrays(columns, names=["file_id", "n", "h1", "h2", "n_title", "n_body"])

    listed = texts.select("file_id", _word_hashes("title").alias("title"), _word_hashes("body").alias("body"))
    runs = listed.mapInArrow(find, "file_id long, n int, h1 long, h2 long, n_title long, n_body long")
    return join_spread(runs, hashed, ["n", "h1", "h2"]).select("phrase", "file_id", "n_title", "n_body")


def find_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Every file of ``texts`` that holds a phrase in its title or body, best first.

    Returns ``phrase``, ``file_id``, the numbers of places ``n_title`` and ``n_body``,
    overlapping ones included, and ``rank``: by places in the title, then in the body, then
    by id.
    """
    # Stored, since ranking reads its rows twice.
    found = stored(phrase_hits(texts, phrases), "search-results")
    return rank_within(found, ["phrase"], [F.desc("n_title"), F.desc("n_body"), F.col("file_id")])


def phrase_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search all published files for each other's titles."""
    texts = stored(searchable(SiteTables(spark, base_dir).published), "search-texts")
    return find_phrases(texts, titles(texts))
