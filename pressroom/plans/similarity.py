"""Near-duplicate pages by word 5-shingle Jaccard similarity.

1. Each body becomes its set of distinct 5-word shingles (64-bit hashes).
2. Files with the same shingle set are grouped first; every pair inside a group has
   similarity 1 and is always reported.
3. Each distinct set gets a MinHash signature of ``bands x rows`` values;
   sets sharing a band become candidate pairs (the banding gives about 99%
   recall at the 0.8 threshold).
4. Candidates are verified with the exact Jaccard of the two shingle sets,
   so no reported pair is below the threshold.
5. Verified set pairs expand back to their member files.

Sets are far larger than the texts they come from.  So they are neither stored nor
shuffled, but for those of candidates, which are worked out again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.functions.text import words
from pressroom.session import stored
from pressroom.sources import SiteTables

SHINGLE = 5
THRESHOLD = 0.8
BANDS = 12
ROWS = 5
SEED = 29
# Files whose signatures are worked out at a time.
_FILES = 64


@cache
def _odd(n: int) -> np.ndarray:
    return np.random.default_rng(SEED).integers(1 << 63, size=n, dtype=np.uint64) << np.uint64(1) | np.uint64(1)


def shingles(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """The distinct hashes of ``size`` successive words, ascending; ``words`` are hashes of the words."""
    n = len(words) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    mixed = np.zeros(n, np.uint64)
    for at, factor in enumerate(_odd(size)):
        mixed += words[at : at + n] * factor
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed * _odd(1))


def _sets(column: pa.ListArray) -> Iterator[np.ndarray]:
    flat, ends = column.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.cumsum(np.diff(column.offsets.to_numpy()))
    return (shingles(part) for part in np.split(flat, ends[:-1]))


def _hashed_words(files: DataFrame) -> DataFrame:
    return files.select("file_id", F.transform(words("body"), lambda word: F.xxhash64(word)).alias("words"))


def signatures(files: DataFrame, bands: int, rows: int) -> DataFrame:
    """``set_id`` and the hashes of the MinHash ``bands`` for each file with enough words for a shingle."""
    factors = _odd(bands * rows)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, _FILES) for at in range(0, batch.num_rows, _FILES)):
                found = [(file_id, hashes) for file_id, hashes in zip(part["file_id"].to_numpy(), _sets(part["words"])) if len(hashes)]
                if not found:
                    continue
                ids, sets = zip(*found)
                flat, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
                least = np.array([np.minimum.reduceat(flat * factor, starts) for factor in factors]).reshape(bands, rows, -1)
                least = least ^ least >> np.uint64(29)
                buckets = (least * factors[:rows, None]).sum(axis=1, dtype=np.uint64).T
                set_ids = [int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) for s in sets]
                arrays = [pa.array(ids, pa.int64()), pa.array(set_ids, pa.int64()), pa.array(list(buckets.view(np.int64)), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(arrays, names=["file_id", "set_id", "bands"])

    return _hashed_words(files).mapInArrow(sign, "file_id long, set_id long, bands array<long>")


def shingle_sets(files: DataFrame) -> DataFrame:
    """``file_id`` with its ascending array ``arr`` of distinct shingle hashes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, _FILES) for at in range(0, batch.num_rows, _FILES)):
                sets = pa.array([s.view(np.int64) for s in _sets(part["words"])], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part["file_id"], sets], names=["file_id", "arr"])

    return _hashed_words(files).mapInArrow(collect, "file_id long, arr array<long>")


def near_duplicates(parsed: DataFrame, threshold: float = THRESHOLD, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    files = stored(parsed.select("file_id", "body"), "page-bodies")
    signed = stored(signatures(files, bands, rows), "page-signatures")
    members = signed.select("set_id", "file_id")
    # One file stands for all with the same set.
    sets = signed.groupBy("set_id").agg(F.min("file_id").alias("file_id"), F.first("bands").alias("bands"))
    banded = sets.select("set_id", "file_id", F.posexplode("bands").alias("band", "bucket"))
    a, b = (banded.select("band", "bucket", F.col("set_id").alias(f"s{i}"), F.col("file_id").alias(f"r{i}")) for i in (1, 2))
    cand = stored(a.join(b, ["band", "bucket"]).where("s1 < s2").select("s1", "s2", "r1", "r2").distinct(), "page-candidates")
    wanted = cand.select(F.explode(F.array("r1", "r2")).alias("file_id")).distinct()
    arrays = stored(shingle_sets(files.join(wanted, "file_id", "left_semi")), "page-shingles")
    inter = F.size(F.array_intersect("a1", "a2"))
    union = F.size("a1") + F.size("a2") - inter
    verified = (
        cand.join(arrays.select(F.col("file_id").alias("r1"), F.col("arr").alias("a1")), "r1")
        .join(arrays.select(F.col("file_id").alias("r2"), F.col("arr").alias("a2")), "r2")
        .select("s1", "s2", (inter.cast("double") / union.cast("double")).alias("jaccard"))
        .where(F.col("jaccard") >= threshold)
    )
    m1 = members.select(F.col("set_id").alias("s1"), F.col("file_id").alias("f1"))
    m2 = members.select(F.col("set_id").alias("s2"), F.col("file_id").alias("f2"))
    across = verified.join(m1, "s1").join(m2, "s2").select(
        F.least("f1", "f2").alias("file_a"), F.greatest("f1", "f2").alias("file_b"), "jaccard"
    )
    within = (
        m1.join(m2, m1["s1"] == m2["s2"])
        .where(F.col("f1") < F.col("f2"))
        .select(F.col("f1").alias("file_a"), F.col("f2").alias("file_b"), F.lit(1.0).alias("jaccard"))
    )
    return across.unionByName(within)


def near_duplicate_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return near_duplicates(SiteTables(spark, base_dir).parsed)
