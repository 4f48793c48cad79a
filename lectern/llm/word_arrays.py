"""All words of a batch of texts at once, as arrays: where each lies, and its 64-bit hash."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lectern.llm.shingles import mix

SPACES = b" \t\n\x0b\x0c\r"
# A random-looking number for each byte value.
_CODES = mix(np.arange(1, 257, dtype=np.uint64))
# Small enough for a processor's cache.
_HASHED_BYTES = 1 << 18
GROUP_BYTES = 1 << 20


class Powers:
    """Powers of an odd number modulo 2**64, worked out once per process and as far as needed."""

    def __init__(self, base: int):
        self.base, self.known = base, np.ones(1, np.uint64)

    def __reduce__(self):
        return Powers, (self.base,)

    def first(self, n: int) -> np.ndarray:
        if len(self.known) < n:
            grown = np.full(2 * n, self.base, np.uint64)
            grown[0] = 1
            self.known = np.cumprod(grown, dtype=np.uint64)
        return self.known[:n]


FORTH = Powers(0x9E3779B97F4A7C15)
BACK = Powers(pow(FORTH.base, -1, 1 << 64))


class Stretches:
    """Hashes of any stretch of a row of numbers, from sums of the numbers times powers of an odd base."""

    def __init__(self, values: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * FORTH.first(len(values)), dtype=np.uint64)])
        self.back = BACK.first(len(values) + 1)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def of_width(self, width: int) -> np.ndarray:
        """The hash of ``width`` neighbours from every place that has as many."""
        n = len(self.sums) - width
        return mix((self.sums[width:] - self.sums[:n]) * self.back[:n])


class Words:
    """The words of ``texts`` (an Arrow array of strings) in a row; null texts have none.

    ``starts`` and ``ends`` are byte places in ``data``; ``sizes`` counts the words of each text. Words are
    runs of anything but ASCII white space and ``marks``. ``folded`` counts A-Z as a-z.
    """

    def __init__(self, texts: pa.Array, marks: bytes = b"", folded: bool = False):
        texts = texts.cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        whole = np.frombuffer(texts.buffers()[2] or b"", np.uint8) if len(texts) else np.empty(0, np.uint8)
        self.data = whole[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        table = np.arange(256, dtype=np.uint8)
        if folded:
            table[65:91] += 32
            self.data = table[self.data]
        blank = np.zeros(256, bool)
        blank[list(SPACES + marks)] = True
        apart = np.ones(len(self.data) + 2, bool)
        apart[1:-1] = blank[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[offsets] = True
        inside = ~apart[1:-1]
        self.starts = np.flatnonzero(inside & (apart[:-2] | edge[:-1]))
        self.ends = np.flatnonzero(inside & (apart[2:] | edge[1:])) + 1
        self.sizes = np.diff(np.searchsorted(self.starts, offsets))

    def hashes(self) -> np.ndarray:
        """Equal for equal words."""
        out = np.empty(len(self.starts), np.uint64)
        first = 0
        while first < len(out):
            begin = self.starts[first]
            last = max(int(np.searchsorted(self.ends, begin + _HASHED_BYTES, "right")), first + 1)
            part = Stretches(_CODES[self.data[begin : self.ends[last - 1]]])
            out[first:last] = part.between(self.starts[first:last] - begin, self.ends[first:last] - begin)
            first = last
        return out

    def after(self, marks: bytes) -> np.ndarray:
        """For each word, how many of ``marks`` come before it in ``data``."""
        known = np.zeros(256, bool)
        known[list(marks)] = True
        return np.searchsorted(np.flatnonzero(known[self.data]), self.starts)


def groups(texts: pa.Array, most_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """``texts`` in slices of about ``most_bytes`` (one text at least), each with the place of its first text."""
    sizes = np.cumsum([0, *(s or 0 for s in pa.compute.binary_length(texts).to_pylist())])
    first = 0
    while first < len(texts):
        last = max(int(np.searchsorted(sizes, sizes[first] + most_bytes, "right")) - 1, first + 1)
        yield first, texts[first:last]
        first = last
