"""Sets of word shingles as sorted 64-bit hashes, one numpy array per text."""

from __future__ import annotations

import numpy as np
import xxhash

# Odd 64-bit multipliers of a finaliser that spreads every input bit over the result.
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_WORD_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit hash of unsigned integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, each computed once; emptied when it grows past ``limit`` words."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingle_set(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles of a text.

    A-Z count as a-z; words are runs of anything but ASCII white space. A text
    of fewer words is one shingle; one without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    ids = hashes.of(words)
    width = min(size, len(ids))
    rolled = np.zeros(len(ids) - width + 1, np.uint64)
    for k in range(width):
        rolled = mix(rolled + _WORD_STEP) + ids[k : k + len(rolled)]
    if width < size:
        rolled += np.uint64(width)
    return np.unique(mix(rolled))
