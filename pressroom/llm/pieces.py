"""The piece lattice of a SentencePiece vocabulary.

A text is a path through a lattice whose edges are vocabulary pieces.  Spaces are
written as U+2581, with one in front of the text; characters without a piece are
spelled with the vocabulary's byte pieces.

No piece goes on from another character to a space, none holds a line end, and in
most vocabularies none goes on from a letter to a sign.  Every path therefore passes
the borders of *chunks*, such as words, and work on a chunk can be reused wherever
it occurs.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from heapq import heappop, heappush
from math import log
from typing import NamedTuple

from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_pb2

SPACE = "▁"
_LETTERS, _SIGNS = "A-Za-zÀ-ɏ", r"!-/:-@\[-`{-~"
_SPACED = re.compile(r" *[^ \n]+| +|\n")
_WORDS = re.compile(rf" *[{_LETTERS}]++(?![^ \n{_SIGNS}])| *[^ \n]+| +|\n")
_ZIPF_SHIFT = 2.7


class Edge(NamedTuple):
    """A piece, or the byte pieces of one character, that ends at a node."""

    start: int
    score: float
    ids: tuple[int, ...]


class PieceVocabulary:
    """Pieces with additive scores, read from a SentencePiece model file.

    Unigram models bring log probabilities.  The scores of BPE models are merge ranks;
    they become log probabilities by Zipf's law, which falls with the rank.  Byte pieces
    score like the last rank.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = model_pb2.ModelProto.FromString(file.read())
        if model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces:
            raise ValueError(f"{path}: only vocabularies that leave texts unchanged can be decoded exactly")
        unigram = model.trainer_spec.model_type == model_pb2.TrainerSpec.UNIGRAM
        kinds = model_pb2.ModelProto.SentencePiece
        size = len(model.pieces)
        total = log(sum(1 / (i + _ZIPF_SHIFT) for i in range(size)))
        self.size = size
        self.pieces: dict[str, tuple[float, int]] = {}
        self.bytes: list[tuple[float, int]] = [(0.0, 0)] * 256
        self.texts: list[bytes] = [b""] * size
        for number, piece in enumerate(model.pieces):
            if piece.type == kinds.BYTE:
                value = int(piece.piece[3:5], 16)
                self.bytes[value] = (piece.score if unigram else -log(size + _ZIPF_SHIFT) - total, number)
                self.texts[number] = bytes([value])
            elif piece.type in (kinds.NORMAL, kinds.USER_DEFINED):
                self.pieces[piece.piece.replace(SPACE, " ")] = (piece.score if unigram else -log(number + _ZIPF_SHIFT) - total, number)
                self.texts[number] = piece.piece.replace(SPACE, " ").encode()
        if any("\n" in p or re.search("[^ ] ", p) for p in self.pieces):
            raise ValueError(f"{path}: pieces that cross word borders are not supported")
        self.longest = max(map(len, self.pieces))
        # Also all beginnings of pieces, as None: a search stops where no piece can follow.
        self.starts = {p[:n]: None for p in self.pieces for n in range(1, len(p))} | self.pieces
        self.border = _SPACED if any(re.search(f"[{_LETTERS}][{_SIGNS}]", p) for p in self.pieces) else _WORDS

    def chunks(self, text: str) -> list[str]:
        """The chunks of a text, with the space in front that SentencePiece adds."""
        return self.border.findall(f" {text}")

    def spelled(self, char: str) -> tuple[float, tuple[int, ...]]:
        """Score and ids of a character's byte pieces."""
        used = [self.bytes[b] for b in char.encode()]
        return sum(s for s, _ in used), tuple(i for _, i in used)

    def edges(self, chunk: str) -> list[list[Edge]]:
        """For each node of the chunk's lattice, the edges that end there."""
        ends: list[list[Edge]] = [[]]
        for end in range(1, len(chunk) + 1):
            own = []
            for start in range(max(0, end - self.longest), end):
                if (piece := self.pieces.get(chunk[start:end])) is not None:
                    own.append(Edge(start, piece[0], (piece[1],)))
            if not own or own[-1].start < end - 1:
                own.append(Edge(end - 1, *self.spelled(chunk[end - 1])))
            ends.append(own)
        return ends

    def best(self, chunk: str) -> tuple[float, float, bytes]:
        """Score of the best path, how much the second best loses, and the best path's ids.

        Ids are packed as unsigned 32-bit integers.  Of equal paths, the one whose last
        piece is longest is first, then the one whose next to last is, and so on.
        """
        get, n, low = self.starts.get, len(chunk), float("-inf")
        first, second, back = [low] * (n + 1), [low] * (n + 1), [None] * (n + 1)
        first[0] = 0.0
        for start in range(n):
            base, spare = first[start], second[start]
            for end in range(start + 1, n + 1):
                piece = get(chunk[start:end], 0)
                if end == start + 1 and not piece:
                    score, ids = self.spelled(chunk[start])
                elif piece:
                    score, ids = piece
                elif piece is None:
                    continue
                else:
                    break
                total = base + score
                if total > first[end]:
                    second[end] = max(first[end], spare + score)
                    first[end], back[end] = total, (start, ids)
                elif total > second[end]:
                    second[end] = total
                if piece == 0:
                    break
        path, at = [], len(chunk)
        while at:
            at, ids = back[at]
            path += (ids,) if isinstance(ids, int) else reversed(ids)
        return first[-1], first[-1] - second[-1], array("I", path[::-1]).tobytes()


def n_best(ends: list[list[Edge]], n: int) -> list[tuple[float, list[Edge]]]:
    """The ``n`` best paths of a lattice, or all if it has fewer.

    The forward pass gives every node the score of the best path that leads to it.
    The backward search extends paths from the last node to the first and always takes
    up the one whose own score plus that of its node is highest.  This sum is exactly
    what the path can still reach, so paths are completed in order of their scores.
    Of equal paths, the one whose last edges come first in order is first.
    """
    reach = [0.0]
    for own in ends[1:]:
        reach.append(max(reach[e.start] + e.score for e in own))
    found, todo = [], [(-reach[-1], (), len(ends) - 1, 0.0)]
    while todo and len(found) < n:
        _, path, node, done = heappop(todo)
        if node == 0:
            found.append((done, [*reversed(path)]))
            continue
        for e in ends[node]:
            heappush(todo, (-(done + e.score + reach[e.start]), (*path, e), e.start, done + e.score))
    return found


@lru_cache(maxsize=2)
def vocabulary(path: str) -> PieceVocabulary:
    """The vocabulary of a model file, read once in each process."""
    return PieceVocabulary(path)


@lru_cache(maxsize=2)
def processor(path: str) -> SentencePieceProcessor:
    """The library's own encoder for a model file."""
    return SentencePieceProcessor(model_file=path)
