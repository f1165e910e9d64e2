"""Remember what was computed for a word, since a few words make up most of any text."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from itertools import islice

LONGEST = 64  # characters; longer words hardly repeat and are computed each time


class Remembered(dict):
    """Maps words to values; ``learn`` computes those of new words in one call.

    It holds about ``most`` words; beyond that it forgets all but the half it met
    first, which are the frequent ones, so a task's memory does not grow with the
    number of different words.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], most: int = 1_000_000):
        super().__init__()
        self.compute, self.most = compute, most

    def learn(self, words: Collection[str]) -> None:
        new = [w for w in set(words).difference(self) if len(w) <= LONGEST]
        if len(self) + len(new) > self.most:
            kept = dict(islice(self.items(), self.most // 2))
            self.clear()
            self.update(kept)
            new = [w for w in set(words).difference(self) if len(w) <= LONGEST]
        self.update(zip(new, self.compute(new)))

    def __missing__(self, word: str):
        return next(iter(self.compute([word])))
