"""Exact search for the vectors with the highest inner products.

Scores are whole numbers: each component x becomes floor(1024 * x).  Every query is
scored against every vector, in blocks of both, but almost no score leaves its task.
Each pass over the blocks counts scores in a histogram for each query.  The sum of
the histograms shows which bin holds the query's k-th highest score; the next pass
divides that bin, until bins are one wide and the k-th score is known.  A last pass
returns the vectors that reach it.  Ties at the k-th score go to smaller ids, so a
block returns at most k vectors for a query, however many are equal.

Vectors that are null, or hold null or non-finite components, take no part.  Only
vectors of the same length are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressroom.llm.tables import read_table
from pressroom.session import stored

SCALE = 1024
BIN_BITS = 11
QUERY_BLOCK = 512
VECTOR_BLOCK = 4096
_EXACT = 1 << 53
_LONGS = np.iinfo(np.int64)

_BLOCK = "number long, length int, largest double, ids binary, vectors binary"
_COUNTS = "asked long, query_id long, bin long, n long"
_HITS = "query_id long, vec_id long, score long"


def _blocks(vectors: DataFrame, id_col: str, vector_col: str, rows: int) -> DataFrame:
    """Pack valid vectors of equal length into blocks of up to ``rows``, as floats."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = batch["v"].map(len)
            for length, group in batch.groupby(lengths):
                for at in range(0, len(group), rows):
                    part = group.iloc[at : at + rows]
                    values = np.array(part["v"].tolist(), np.float64).reshape(len(part), length)
                    ids = part["id"].to_numpy(np.int64)
                    largest = float(np.abs(np.floor(values * SCALE)).max(initial=0))
                    yield pd.DataFrame({"number": [int(ids.min())], "length": [length], "largest": [largest], "ids": [ids.tobytes()], "vectors": [values.tobytes()]})

    v = F.col(vector_col)
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows_in = vectors.where(v.isNotNull() & fine).select(F.col(id_col).cast("long").alias("id"), v.cast("array<double>").alias("v"))
    return rows_in.mapInPandas(pack, _BLOCK)


def _whole(values: bytes, length: int) -> np.ndarray:
    return np.floor(np.frombuffer(values).reshape(-1, length) * SCALE)


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, kept within the range of a long."""
    if not queries.shape[1]:
        return np.zeros((len(queries), len(vectors)), np.int64)
    bound = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if bound < _EXACT:
        return (queries @ vectors.T).astype(np.int64)
    exact = np.vectorize(int, otypes=[object])
    return np.clip(exact(queries) @ exact(vectors).T, _LONGS.min, _LONGS.max).astype(np.int64)


def _count(pair, scores: np.ndarray, query_ids: np.ndarray, counted: np.ndarray, shift: int, low: int, k: int) -> pd.DataFrame:
    """Histogram of each query's scores in its range, from the top down.

    Bins below the one that holds the block's own k-th score are left out: the k-th of
    all scores can't be lower.
    """
    bins = 1 << BIN_BITS
    lows, needs = np.full(len(query_ids), low, np.int64), np.full(len(query_ids), k)
    if pair.state is not None:
        state = {s["query_id"]: (s["low"], s["need"]) for s in pair.state}
        lows, needs = (np.array(x, np.int64) for x in zip(*(state.get(q, (low, 0)) for q in query_ids.tolist())))
    # Unsigned, scores below the range lie far above it.
    place = (scores.view(np.uint64) - lows.view(np.uint64)[:, None]) >> np.uint64(shift)
    rows, columns = np.nonzero(counted & (place < bins) & (needs > 0)[:, None])
    counts = np.bincount(rows * bins + place[rows, columns].astype(np.int64), minlength=len(query_ids) * bins).reshape(-1, bins)
    above = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
    rows, found = np.nonzero((counts > 0) & (above < needs[:, None]))
    return pd.DataFrame({"asked": pair.asked, "query_id": query_ids[rows], "bin": found, "n": counts[rows, found]})


def _reach(pair, scores: np.ndarray, query_ids: np.ndarray, counted: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The scores that reach each query's k-th; the first k of them in the order of the result."""
    floor = {s["query_id"]: s["low"] for s in (() if pair.state is None else pair.state)}
    floors = np.array([floor.get(q, _LONGS.min) for q in query_ids.tolist()], np.int64)
    rows, columns = np.nonzero(counted & (scores >= floors[:, None]))
    hits = pd.DataFrame({"query_id": query_ids[rows], "vec_id": ids[columns], "score": scores[rows, columns]})
    return hits.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest scores for each query, or all if there are fewer.

    ``queries`` has the same columns as ``vectors``; a query's own row is no candidate.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.  Scores beyond the
    range of a long count as its end.
    """
    spark = vectors.sparkSession
    blocks = stored(_blocks(vectors, id_col, vector_col, VECTOR_BLOCK), "top-k")
    asked = stored(_blocks(queries, id_col, vector_col, QUERY_BLOCK), "top-k")
    # Every query block goes to each salt, and a vector block has one salt.  So all
    # blocks meet, and tasks stay even however many vectors there are.
    n_blocks, largest, length = blocks.agg(F.count(F.lit(1)), F.max("largest"), F.max("length")).first()
    salts = max(1, min(n_blocks, 4 * spark.sparkContext.defaultParallelism))
    salted = blocks.withColumn("salt", F.pmod(F.xxhash64("number"), F.lit(salts)).cast("int"))
    copies = asked.select(
        F.col("number").alias("asked"), "length", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"),
        F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"),
    )

    def scored(state: DataFrame | None, schema: str, use: Callable) -> DataFrame:
        """Score all pairs of blocks; ``state`` has a row for each query still in question."""
        if state is None:
            known = copies.withColumn("state", F.lit(None).cast("array<struct<query_id: long, low: long, need: long>>"))
        else:
            by_block = state.groupBy("asked").agg(F.collect_list(F.struct("query_id", "low", "need")).alias("state"))
            known = copies.join(by_block, "asked", "left").withColumn("state", F.coalesce("state", F.array().cast(by_block.schema["state"].dataType)))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for pair in batch.itertuples(index=False):
                    query_ids, ids = np.frombuffer(pair.q_ids, np.int64), np.frombuffer(pair.ids, np.int64)
                    scores = _scores(_whole(pair.q_vectors, pair.length), _whole(pair.vectors, pair.length))
                    yield use(pair, scores, query_ids, query_ids[:, None] != ids, ids)

        # Never as a broadcast: the copies of the query blocks are many times larger than the stored blocks.
        return known.join(salted.hint("merge"), ["salt", "length"]).mapInPandas(run, schema)

    bits = min(64, int(2 * (largest or 0) ** 2 * (length or 0) + 2).bit_length())
    low, state = -(1 << (bits - 1)), None
    by_bin = Window.partitionBy("query_id").orderBy(F.desc("bin"))
    for shift in range((bits - 1) // BIN_BITS * BIN_BITS, -1, -BIN_BITS):
        count = lambda pair, scores, query_ids, counted, _, shift=shift: _count(pair, scores, query_ids, counted, shift, low, k)
        counts = scored(state, _COUNTS, count).groupBy("asked", "query_id", "bin").agg(F.sum("n").alias("n"))
        if state is None:
            counts = counts.withColumns({"low": F.lit(low).cast("long"), "need": F.lit(k).cast("long")})
        else:
            counts = counts.join(state.drop("asked"), "query_id")
        above = F.sum("n").over(by_bin) - F.col("n")
        holds = counts.withColumn("above", above).where((F.col("above") < F.col("need")) & (F.col("above") + F.col("n") >= F.col("need")))
        # A query with fewer candidates than k has no such bin; all its scores are returned.
        start = F.col("low").cast("decimal(20,0)") + F.col("bin").cast("decimal(5,0)") * F.lit(1 << shift)
        state = stored(holds.select("asked", "query_id", start.cast("long").alias("low"), (F.col("need") - F.col("above")).alias("need")), "top-k")

    hits = scored(state, _HITS, lambda pair, scores, query_ids, counted, ids: _reach(pair, scores, query_ids, counted, ids, k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best matches among all vectors for every hundredth vector."""
    vectors = read_table(spark, base_dir, "embeddings")
    return top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0))
