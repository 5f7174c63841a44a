"""Words of a text and per-word caches for Python tasks.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  ``bytes.split`` splits on exactly
these six, so words are handled as UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Callable

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words_of(text: str | None) -> list[bytes]:
    """The words of ``text`` in order; none for a null text."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


class WordCache(dict):
    """Remembers ``make(word)``, so that a repeated word costs one dictionary lookup.

    Call ``trim`` between texts to bound a worker's memory: it empties the cache
    once it holds more than ``most`` words, and any other cache that an earlier
    task of the same worker left behind.
    """

    _in_use: "WordCache | None" = None

    def __init__(self, make: Callable, most: int = 400_000):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, word):
        value = self[word] = self.make(word)
        return value

    def trim(self) -> None:
        if WordCache._in_use is not self:
            if WordCache._in_use is not None:
                WordCache._in_use.clear()
            WordCache._in_use = self
        if len(self) > self.most:
            self.clear()
