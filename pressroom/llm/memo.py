"""Remember the answers for words that were asked for lately, within a bound."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """``memo[word]`` is ``make(word)``, kept for the words used lately.

    When ``size`` answers are there, they become the older generation, and the one
    before is forgotten.  So at most twice ``size`` are held.
    """

    def __init__(self, make: Callable[[str], object], size: int):
        self.make, self.limit, self.older = make, size, {}

    def __missing__(self, word: str):
        answer = self.older.get(word)
        if answer is None:
            answer = self.make(word)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[word] = answer
        return answer
