"""A bounded per-process memory of values already computed for small keys."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """``memo[key]`` computes ``make(key)`` once and remembers it.

    ``trim`` is to be called now and then: when more than ``limit`` keys are held, they
    become the old generation, from which those still asked for are taken over. So at most
    two generations are held over any number of rows. Strings and bytes over 64 long are not
    kept. Forgetting costs time, never results.
    """

    def __init__(self, make: Callable, limit: int = 100_000):
        super().__init__()
        self.make = make
        self.limit = limit
        self.old: dict = {}

    def __missing__(self, key):
        value = self.old[key] if key in self.old else self.make(key)
        if isinstance(key, int) or len(key) <= 64:
            self[key] = value
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.old = dict(self)
            self.clear()
