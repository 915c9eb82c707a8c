"""Memory of words for a worker that reads a long stream of text."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import filterfalse


class RecentWords(dict):
    """What was worked out for the words met lately, in bounded memory.

    Words are kept in two halves. When the younger half is full the older one
    is forgotten, except for the words that come up again. Look words up only
    after ``recall``, and before the next one.
    """

    #: Bytes that an entry takes beside its text and value.
    ENTRY = 200

    def __init__(self, most_bytes: int = 64 << 20):
        super().__init__()
        self._half = most_bytes // 2
        self._held = 0
        self._older: dict = {}

    def recall(self, words: set[str]) -> set[str]:
        """Makes the known ones of ``words`` ready for look-up and returns the others."""
        if self._held > self._half:
            self._older, self._held = dict(self), 0
            self.clear()
        # set operations would walk through the whole memory
        new = set(filterfalse(self.__contains__, words))
        if again := list(filter(self._older.__contains__, new)):
            self.learn(again, list(map(self._older.__getitem__, again)))
            new.difference_update(again)
        return new

    def learn(self, words: Sequence[str], values: Sequence[bytes]) -> None:
        self.update(zip(words, values))
        self._held += sum(map(len, words)) + sum(map(len, values)) + self.ENTRY * len(words)
