"""The fewest lines to take out of and put into a text to get another one.

What stays is a longest common subsequence of lines.  It is found bit by bit in parallel: a
whole number holds, for one line of the new text, a bit for each line of the old text, and a
few operations on it add the next line.  Where the numbers for all lines would take too much
memory, the new text is halved at the best place, and both halves are solved by themselves.
"""

from __future__ import annotations

import re
from collections import defaultdict

_LINE = re.compile(r"[^\n]*\n|[^\n]+")
# Bytes that the numbers of one step may take.
MEMORY = 64 << 20


def lines_of(text: str) -> list[str]:
    """Lines with their line ends; a text that ends in one has no further line."""
    return _LINE.findall(text)


def _rows(old: list[str], new: list[str]):
    """For each line of ``new``, a number whose bit i is 0 where old line i adds to the common lines so far."""
    places: dict[str, int] = defaultdict(int)
    for at, line in enumerate(old):
        places[line] |= 1 << at
    row = whole = (1 << len(old)) - 1
    for line in new:
        both = row & places.get(line, 0)
        row = ((row + both) | (row - both)) & whole
        yield row


def _common_before(row: int, n: int) -> list[int]:
    """How many lines the first 0, 1, ..., n old lines have in common with the new ones of ``row``."""
    counts = [0]
    for bit in reversed(f"{row:0{n}b}" if n else ""):
        counts.append(counts[-1] + (bit == "0"))
    return counts


def common_lines(old: list[str], new: list[str], memory: int = MEMORY) -> list[tuple[int, int]]:
    """Pairs of places of a longest common subsequence, ascending."""
    start = 0
    while start < min(len(old), len(new)) and old[start] == new[start]:
        start += 1
    end = 0
    while end < min(len(old), len(new)) - start and old[-1 - end] == new[-1 - end]:
        end += 1
    same = [(i, i) for i in range(start)]
    tail = [(len(old) - i, len(new) - i) for i in range(end, 0, -1)]
    old, new = old[start : len(old) - end], new[start : len(new) - end]
    if len(new) > 1 and len(old) * len(new) > 8 * memory:
        half = len(new) // 2
        for row in _rows(old, new[:half]):
            first = row
        for row in _rows(old[::-1], new[half:][::-1]):
            second = row
        sums = [a + b for a, b in zip(_common_before(first, len(old)), reversed(_common_before(second, len(old))))]
        cut = sums.index(max(sums))
        middle = common_lines(old[:cut], new[:half], memory)
        middle += [(i + cut, j + half) for i, j in common_lines(old[cut:], new[half:], memory)]
    else:
        size = len(old) // 8 + 1
        rows = [row.to_bytes(size, "little") for row in _rows(old, new)]
        adds = lambda i, j: not rows[j][i >> 3] >> (i & 7) & 1
        middle, i, j = [], len(old) - 1, len(new) - 1
        while i >= 0 and j >= 0:
            if not adds(i, j):
                i -= 1
            elif j and adds(i, j - 1):
                j -= 1
            else:
                middle.append((i, j))
                i, j = i - 1, j - 1
        middle.reverse()
    return same + [(i + start, j + start) for i, j in middle] + tail


def changes(old: str, new: str) -> list[dict]:
    """Changes that turn ``old`` into ``new``: ``removed`` lines from line ``at`` (from 1) give way to ``added``."""
    before, after = lines_of(old), lines_of(new)
    found, i, j = [], 0, 0
    for next_i, next_j in [*common_lines(before, after), (len(before), len(after))]:
        if next_i > i or next_j > j:
            found.append({"at": i + 1, "removed": next_i - i, "added": after[j:next_j]})
        i, j = next_i + 1, next_j + 1
    return found
