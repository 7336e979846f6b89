"""Near-duplicates by SimHash fingerprints, found with vantage-point trees.

A fingerprint has 64 bits; documents are linked when their fingerprints differ
in few bits.  To find all such pairs without comparing everything, the bits are
cut into ``BLOCKS`` blocks.  Two fingerprints within distance d differ in at most
d // BLOCKS bits of at least one block, and each block has its own vantage-point
tree.  An inner node of a tree holds a vantage point and a radius: fingerprints
inside the radius belong to one branch, the others to the other branch.  By the
triangle inequality, a fingerprint can have neighbours across the radius only if
its own distance to the vantage point is within the block's limit of it, so all
other branches are pruned.  Every fingerprint is sent to the shard it belongs to
and to the shards it overlaps.  Pairs are checked on all 64 bits.

The trees are fitted on a bounded sample (``SAMPLE`` fingerprints), which affects
the balance of the shards only, not the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pressroom.llm.components import connected_components
from pressroom.llm.tables import read_table
from pressroom.session import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
BLOCKS = 3
SHARD_ROWS = 1024
SAMPLE = 32_768
HASH_SEED = 42
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_PIECE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of all word shingles, repeats included; 0 for a text without words.

    A bit is set if it is set in over half of the shingles' 64-bit hashes.  Words are
    separated by ASCII white space, and A-Z are lower-cased.  A text with fewer words
    than a shingle is one shingle.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    n = len(words) - k + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _PIECE):
        part = words[at : at + _PIECE + k - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(k))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.dtype(">u8"))
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_col`` and ``fingerprint`` (the 64 bits as a signed long) of each document."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="uint64").astype("int64")

    return docs.select(F.col(id_col), simhash(F.col(text_col)).alias("fingerprint"))


class VantageTree:
    """A full binary tree over the distances to vantage points within some of the 64 bits."""

    def __init__(self, sample: np.ndarray, mask: int, reach: int, depth: int):
        """``reach``: how many bits of ``mask`` two neighbours may differ in."""
        self.mask, self.reach, self.depth = np.uint64(mask), reach, depth
        self.points = np.zeros((1 << depth) - 1, np.uint64)
        self.radii = np.full(len(self.points), bin(mask).count("1") // 2, np.int64)
        spare = np.random.default_rng(mask % 1000).integers(0, 1 << 63, len(self.points), dtype=np.uint64)
        members = {0: sample}
        for node in range(len(self.points)):
            own = members.pop(node, sample[:0])
            self.points[node] = own[len(own) // 2] if len(own) else spare[node]
            away = self._distance(own, self.points[node])
            if len(own) > 8:
                self.radii[node] = np.sort(away)[(len(own) - 1) // 2]
            members[2 * node + 1], members[2 * node + 2] = own[away <= self.radii[node]], own[away > self.radii[node]]

    def _distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count((a ^ b) & self.mask).astype(np.int64)

    def shards(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows (index into ``prints``, leaf, whether the leaf is the one it belongs to)."""
        row, node = np.arange(len(prints)), np.zeros(len(prints), np.int64)
        home = np.ones(len(prints), bool)
        for _ in range(self.depth):
            past = self._distance(prints[row], self.points[node]) - self.radii[node]
            inside = past <= 0
            # Neighbours lie at most ``reach`` nearer or farther from the vantage point.
            overlaps = np.where(inside, past + self.reach > 0, past - self.reach <= 0)
            down = 2 * node + np.where(inside, 1, 2)
            across = 2 * node[overlaps] + np.where(inside[overlaps], 2, 1)
            row, node = np.concatenate([row, row[overlaps]]), np.concatenate([down, across])
            home = np.concatenate([home, np.zeros(len(across), bool)])
        return row, node - len(self.points), home


def links_in_shard(prints: np.ndarray, home: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links (member, first member) that join what is connected within one shard.

    Searches from every fingerprint at home in the shard and goes on from each one
    found.  A fingerprint that was found is not compared again, so a dense group
    costs about one comparison for each member, and gives one link for each.
    """
    links, found = [], np.zeros(len(prints), bool)
    left, values = np.arange(len(prints)), prints
    for start in np.flatnonzero(home):
        if found[start]:
            continue
        found[start], todo = True, [start]
        while todo:
            near = left[np.bitwise_count(values ^ prints[todo.pop()]) <= max_bits]
            new = near[~found[near]]
            if len(new):
                found[new] = True
                values, left = values[~found[left]], left[~found[left]]
                links += zip(new.tolist(), repeat(int(start)))
                todo += new.tolist()
    return links


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has distinct ``fingerprint`` values and a ``node`` id for each.
    """
    sample = prints.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(SAMPLE).select("fingerprint").toPandas()
    sample = sample["fingerprint"].to_numpy(np.int64).view(np.uint64)
    depth = max(0, int(np.ceil(np.log2(max(1, prints.count()) / SHARD_ROWS))))
    edges = [64 * i // blocks for i in range(blocks + 1)]
    trees = [VantageTree(sample, (1 << hi) - (1 << lo), max_bits // blocks, depth) for lo, hi in zip(edges, edges[1:])]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values, nodes = batch["fingerprint"].to_numpy(np.int64), batch["node"].to_numpy()
            for number, tree in enumerate(trees):
                row, leaf, home = tree.shards(values.view(np.uint64))
                yield pd.DataFrame({"shard": leaf * blocks + number, "fingerprint": values[row], "node": nodes[row], "home": home})

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("node")
        nodes = shard["node"].to_numpy()
        found = links_in_shard(shard["fingerprint"].to_numpy(np.int64).view(np.uint64), shard["home"].to_numpy(), max_bits)
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": nodes[pairs[:, 0]], "b": nodes[pairs[:, 1]]})

    dealt = prints.mapInPandas(deal, "shard long, fingerprint long, node long, home boolean")
    return dealt.groupBy("shard").applyInPandas(link, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents belong to one component if links of at most ``max_bits`` differing bits
    lead from one to the other; its id is the smallest document id in it.  Texts
    without words (also null) have fingerprint zero and are linked like any other.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    # Equal fingerprints are one node, named by their smallest document.
    nodes = stored(prints.groupBy("fingerprint").agg(F.min(id_col).cast("long").alias("node")), "simhash")
    components = connected_components(linked_fingerprints(nodes, max_bits))
    named = nodes.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
