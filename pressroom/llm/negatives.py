"""Hard negatives: vectors of another label that score just below an anchor's positives.

Scores are whole numbers: each component x becomes floor(256 * x), and a score is the
inner product.  An anchor's positives are the vectors of its own label with the highest
scores.  Negatives of a positive have other labels and a score within given shares of
the positive's score.

The search is exact, but it leaves out vectors whose score can't matter.  A few rows serve
as reference directions, and every vector keeps its angle to each of them.  By the triangle
inequality, the angle between an anchor and a vector lies between the difference and the sum
of their angles to a reference.  The cosines of these limits times the norms bound the score,
with a margin for rounding.  Vectors are sorted by direction and bounded in windows of
neighbours; a window is scored only for anchors whose range of wanted scores it overlaps.

Rows with a null label, a null vector, or null or non-finite components take no part.  Only
vectors of the same length are compared.  Of rows that share an id, the one with the greatest
label and vector counts.  Scores beyond the range of a long count as its end.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressroom.session import stored

SCALE = 256
REFERENCES = 16
ANCHOR_BLOCK = 512
VECTOR_BLOCK = 4096
# Neighbouring vectors that share their bounds.
WINDOW = 128
# Anchor blocks whose best scores a task holds at once.
_HELD = 32
_LONGS = np.iinfo(np.int64)
_EXACT = 1 << 53
_ANGLE_MARGIN = 1e-6
_SCORE_MARGIN = 1e-9

_PLACED = "id long, label long, length int, near int, angle double, vector binary, angles binary"
_BLOCK = "number long, length int, ids binary, labels binary, vectors binary, angles binary"


class Block(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    angles: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, ids: bytes, labels: bytes, vectors: bytes, angles: bytes) -> Block:
        ids = np.frombuffer(ids, np.int64)
        vectors = np.frombuffer(vectors).reshape(len(ids), -1)
        return cls(ids, np.frombuffer(labels, np.int64), vectors, np.frombuffer(angles).reshape(len(ids), -1), _norms(vectors))


def _norms(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, initial=0)
    scaled = vectors / np.where(largest > 0, largest, 1)[:, None]
    return largest * np.sqrt((scaled**2).sum(axis=1))


def _directions(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, initial=0)
    scaled = vectors / np.where(largest > 0, largest, 1)[:, None]
    norms = np.sqrt((scaled**2).sum(axis=1))
    return scaled / np.where(norms > 0, norms, 1)[:, None]


def _valid(vectors: DataFrame, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    v = F.col(vector_col)
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(label_col).isNotNull() & v.isNotNull() & fine)
    row = F.struct(F.col(label_col).cast("long").alias("label"), v.cast("array<double>").alias("vector"))
    return rows.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.max(row).alias("row")).select("id", "row.*")


def _references(rows: DataFrame, n: int) -> dict[int, np.ndarray]:
    """Directions of ``n`` rows, chosen by a hash of their ids, for each length of vector among them."""
    by_length: dict[int, list] = {}
    for row in rows.orderBy(F.xxhash64("id"), "id").limit(n).collect():
        by_length.setdefault(len(row.vector), []).append(row.vector)
    return {length: _directions(np.floor(np.array(some, np.float64).reshape(len(some), length) * SCALE)) for length, some in by_length.items()}


def _placed(rows: DataFrame, references: dict[int, np.ndarray]) -> DataFrame:
    """Whole-number vectors with their angles to the references and the nearest of these."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, group in batch.groupby(batch["vector"].map(len)):
                vectors = np.floor(np.array(group["vector"].tolist(), np.float64).reshape(len(group), length) * SCALE)
                # Without a reference of this length all are within half a turn of anything.
                to = references.get(length, np.zeros((1, length)))
                angles = np.arccos(np.clip(_directions(vectors) @ to.T, -1, 1))
                yield pd.DataFrame({
                    "id": group["id"], "label": group["label"], "length": length, "near": angles.argmin(axis=1), "angle": angles.min(axis=1),
                    "vector": [v.tobytes() for v in vectors], "angles": [a.tobytes() for a in angles],
                })

    return rows.mapInPandas(place, _PLACED)


def _blocks(placed: DataFrame, size: int) -> DataFrame:
    """Blocks of up to ``size`` vectors that lie near each other."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, group in batch.groupby("length"):
                for at in range(0, len(group), size):
                    part = group.iloc[at : at + size]
                    whole = {"number": part["id"].min(), "length": length, "ids": part["id"].to_numpy(np.int64).tobytes(), "labels": part["label"].to_numpy(np.int64).tobytes()}
                    yield pd.DataFrame([whole | {"vectors": b"".join(part["vector"]), "angles": b"".join(part["angles"])}])

    order = ["length", "near", "angle", "id"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(pack, _BLOCK)


def score_bounds(anchors: Block, block: Block, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor can have with any vector of each window."""
    starts = np.arange(0, len(block.ids), window)
    least, most = np.minimum.reduceat(block.angles, starts), np.maximum.reduceat(block.angles, starts)
    own = anchors.angles[:, None]
    nearest = np.maximum(least - own, own - most).max(axis=2) - _ANGLE_MARGIN
    farthest = np.minimum(own + most, 2 * math.pi - own - least).min(axis=2) + _ANGLE_MARGIN
    short = anchors.norms[:, None] * np.minimum.reduceat(block.norms, starts)
    long = anchors.norms[:, None] * np.maximum.reduceat(block.norms, starts)
    top, bottom = np.cos(np.clip(nearest, 0, math.pi)), np.cos(np.clip(farthest, 0, math.pi))
    margin = 1 + long * _SCORE_MARGIN
    return np.where(bottom < 0, long, short) * bottom - margin, np.where(top > 0, long, short) * top + margin


def _scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    bound = np.abs(anchors).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, anchors.shape[1])
    if bound < _EXACT:
        return (anchors @ vectors.T).astype(np.int64)
    exact = np.vectorize(int, otypes=[object])
    return np.clip(exact(anchors) @ exact(vectors).T, _LONGS.min, _LONGS.max).astype(np.int64)


class Best:
    """The ``k`` highest scores of each anchor and slot, ties to smaller ids."""

    def __init__(self, anchors: int, slots: int, k: int):
        self.k = k
        self.scores = np.full((anchors, slots, k), _LONGS.min)
        self.ids = np.full((anchors, slots, k), _LONGS.max)

    def add(self, slot: int, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        touched = np.unique(rows)
        rows = np.concatenate([np.repeat(touched, self.k), rows])
        scores = np.concatenate([self.scores[touched, slot].ravel(), scores])
        ids = np.concatenate([self.ids[touched, slot].ravel(), ids])
        order = np.lexsort((ids, ~scores, rows))
        rows = rows[order]
        first = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < self.k]
        self.scores[touched, slot] = scores[first].reshape(-1, self.k)
        self.ids[touched, slot] = ids[first].reshape(-1, self.k)


def _search(anchors: Block, block: Block, best: Best, low: np.ndarray, high: np.ndarray, same_label: bool) -> None:
    """Add the block's vectors with scores from ``low`` to ``high`` (anchors x slots) to ``best``."""
    least, most = score_bounds(anchors, block, WINDOW)
    for number, at in enumerate(range(0, len(block.ids), WINDOW)):
        floor = np.maximum(low, best.scores[:, :, -1])
        rows = np.nonzero(((most[:, number, None] >= floor) & (least[:, number, None] <= high)).any(axis=1))[0]
        if not len(rows):
            continue
        part = slice(at, at + WINDOW)
        scores = _scores(anchors.vectors[rows], block.vectors[part])
        counted = ((anchors.labels[rows, None] == block.labels[part]) == same_label) & (anchors.ids[rows, None] != block.ids[part])
        for slot in range(low.shape[1]):
            i, j = np.nonzero(counted & (scores >= floor[rows, slot, None]) & (scores <= high[rows, slot, None]))
            best.add(slot, rows[i], scores[i, j], block.ids[part][j])


def _over_all_blocks(anchors: DataFrame, blocks: DataFrame, limits: Callable, k: int, same_label: bool) -> DataFrame:
    """Search every anchor block in every vector block; each task returns its own best.

    ``limits`` gives the lowest and highest scores wanted of a row of ``anchors``.  Both
    kinds of block are dealt over a grid of tasks, so that no task gets more than its
    share and the blocks are copied as little as possible.
    """
    n_anchors, n_blocks = anchors.count(), blocks.count()
    tasks = 4 * blocks.sparkSession.sparkContext.defaultParallelism
    columns = max(1, min(tasks, n_blocks, math.ceil(math.sqrt(tasks * n_blocks / max(1, n_anchors)))))
    lines = max(1, min(n_anchors, tasks // columns))
    dealt = lambda n: F.pmod(F.xxhash64("number"), F.lit(n)).cast("int")
    copied = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.select("*", dealt(lines).alias("line")).select("*", copied(columns).alias("column")).withColumnsRenamed({c: f"a_{c}" for c in ("number", "ids", "labels", "vectors", "angles")})
    right = blocks.select("*", dealt(columns).alias("column")).select("*", copied(lines).alias("line"))

    def rows(held: tuple[Block, Best]) -> pd.DataFrame:
        block, best = held
        anchor, slot, place = np.nonzero((best.scores > _LONGS.min) | (best.ids < _LONGS.max))
        return pd.DataFrame({"anchor_id": block.ids[anchor], "slot": slot, "id": best.ids[anchor, slot, place], "score": best.scores[anchor, slot, place]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, tuple[Block, Best]] = {}
        for batch in batches:
            for pair in batch.itertuples(index=False):
                asked = Block.of(pair.a_ids, pair.a_labels, pair.a_vectors, pair.a_angles)
                low, high = limits(asked, pair)
                if pair.a_number not in held:
                    if len(held) == _HELD:
                        yield rows(held.pop(next(iter(held))))
                    held[pair.a_number] = asked, Best(len(asked.ids), low.shape[1], k)
                _search(asked, Block.of(pair.ids, pair.labels, pair.vectors, pair.angles), held[pair.a_number][1], low, high, same_label)
        for one in held.values():
            yield rows(one)

    found = left.join(right, ["line", "column", "length"]).mapInPandas(run, "anchor_id long, slot int, id long, score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, lowest: int = 80, highest: int = 100,
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
) -> DataFrame:
    """The best negatives of every anchor and positive.

    Anchors are the rows that meet the condition ``is_anchor``.  Each has up to ``positives``
    positives, and each of these up to ``negatives`` negatives with a score between
    ``lowest`` and ``highest`` per cent of its own.  Ties go to smaller ids.  Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; a positive without negatives gives no row.
    """
    rows = _valid(vectors, id_col, label_col, vector_col)
    wanted = vectors.where(is_anchor).select(F.col(id_col).cast("long").alias("id")).distinct()
    placed = stored(_placed(rows, _references(rows, REFERENCES)), "placed-vectors")
    blocks = stored(_blocks(placed, VECTOR_BLOCK), "vector-blocks")
    anchors = stored(_blocks(placed.join(wanted, "id", "left_semi").select(placed.columns), ANCHOR_BLOCK), "anchor-blocks")

    def any_score(asked: Block, pair) -> tuple[np.ndarray, np.ndarray]:
        return np.full((len(asked.ids), 1), _LONGS.min), np.full((len(asked.ids), 1), _LONGS.max)

    best = _over_all_blocks(anchors, blocks, any_score, positives, same_label=True)
    chosen = stored(best.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    def below_positives(asked: Block, pair) -> tuple[np.ndarray, np.ndarray]:
        low, high = np.full((len(asked.ids), positives), _LONGS.max), np.full((len(asked.ids), positives), _LONGS.min)
        place = {anchor: i for i, anchor in enumerate(asked.ids.tolist())}
        for positive in pair.positives:
            score, at = int(positive["positive_score"]), (place[positive["anchor_id"]], positive["slot"])
            low[at], high[at] = max(_LONGS.min, -(-lowest * score // 100)), min(_LONGS.max, highest * score // 100)
        return low, high

    # Of one anchor block, there are at most ``positives`` rows for each of its anchors.
    owners = anchors.select("number", "ids").mapInPandas(_members, "number long, anchor_id long")
    by_block = chosen.join(owners, "anchor_id").groupBy("number").agg(F.collect_list(F.struct("anchor_id", "slot", "positive_score")).alias("positives"))
    found = _over_all_blocks(anchors.join(by_block, "number"), blocks, below_positives, negatives, same_label=False)
    return found.join(chosen, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for number, ids in zip(batch["number"], batch["ids"]):
            yield pd.DataFrame({"number": number, "anchor_id": np.frombuffer(ids, np.int64)})
