"""Word shingles of whole texts as sets of 64-bit hashes, computed with numpy.

A word is a maximal run of characters other than the ASCII white space
characters (space and U+0009 to U+000D); A-Z are lower-cased, other letters
stay as they are. A text's shingles are its distinct sequences of ``width``
consecutive words; a shorter text has its whole word sequence as its only
shingle, and a text without words has none.
"""

from __future__ import annotations

import numpy as np

_rng = np.random.default_rng(20240607)
#: A random 64-bit value for each byte; upper-case letters share the value of
#: their lower-case form.
_BYTE_VALUE = _rng.integers(1, 2**64, 256, dtype=np.uint64)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash for each word of the text, in order."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    inside = ~_IS_SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    # Polynomial hash of each word: position counts from the word's own start.
    lengths = ends - starts
    letters = data[inside]
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
    return mix(np.add.reduceat(_BYTE_VALUE[letters] * powers[place], first) + lengths.astype(np.uint64))


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct shingle hashes of the text."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    total = np.full(n, np.uint64(width))
    for i in range(width):
        total = total * _BASE + words[i:i + n]
    return np.unique(mix(total))
