"""Hashes of the words of a text and of runs of them."""

from __future__ import annotations

import numpy as np
import xxhash

from fleetstream.llm.memo import Memo

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
#: Odd multipliers, one for each place in a run of words.
_PLACES = np.array([xxhash.xxh64_intdigest(str(i)) | 1 for i in range(64)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all their bits are evenly spread."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def word_hasher():
    """A function from a text to the 64-bit hashes of its words.

    Words are what white space separates (space, tab, newline and the like in
    ASCII); A-Z count as a-z. A null text has none.
    """
    known = Memo(xxhash.xxh64_intdigest)

    def hashes(text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8").lower().split()
        out = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        known.trim()
        return out

    return hashes


def run_hashes(words: np.ndarray, places: tuple[int, ...]) -> np.ndarray:
    """For each start, a hash of the words at these places after it."""
    count = len(words) - places[-1]
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for multiplier, place in zip(_PLACES, places):
        total += words[place:place + count] * multiplier
    return mix(total)


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run, none is empty."""
    if 0 < len(words) < size:
        return run_hashes(np.append(words, np.uint64(len(words))), tuple(range(len(words) + 1)))
    return np.unique(run_hashes(words, tuple(range(size))))
