"""Counts that describe how a text is written: words, signs, capitals, repeats."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
# In the order of the fields below.
STATS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_distinct_words", "n_stutters", "n_letters", "n_capitals", "n_lines", "n_marks", "n_digits",
)


def repeated_window_words(ids: np.ndarray, width: int = WINDOW_WORDS) -> int:
    """Words that lie in a ``width``-word window found twice or more (``width`` a power of two).

    Windows are numbered by doubling: equal numbers of two halves mean equal windows.
    """
    windows, span = ids, 1
    while span < width:
        if len(windows) <= span:
            return 0
        pairs = windows[:-span] * np.int64(len(ids) + 1) + windows[span:]
        _, windows, times = np.unique(pairs, return_inverse=True, return_counts=True)
        span *= 2
    starts = np.flatnonzero(times[windows] > 1)
    inside = np.zeros(len(ids), bool)
    for k in range(width):
        inside[starts + k] = True
    return int(inside.sum())


def text_stats(text: str) -> tuple[int, ...]:
    """The ``STATS`` of one text. Words are runs of anything but ASCII white space."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    numbers: dict[bytes, int] = {}
    fresh = count()
    ids = np.fromiter((numbers[w] if w in numbers else numbers.setdefault(w, next(fresh)) for w in words), np.int64, len(words))
    lines = [line for line in raw.split(b"\n") if not line.isspace() and line]
    blanks = sum(map(text.count, " \t\n\x0b\x0c\r"))
    code = np.frombuffer(raw, np.uint8)
    kinds = np.bincount(code, minlength=256)
    capitals, small = int(kinds[65:91].sum()), int(kinds[97:123].sum())
    return (
        len(words),
        len(text) - blanks,
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(ids),
        len(numbers),
        int((ids[1:] == ids[:-1]).sum()),
        capitals + small,
        capitals,
        len(lines),
        int(kinds[[33, 44, 46, 58, 59, 63]].sum()),
        int(kinds[48:58].sum()),
    )


def stats_column():
    """Arrow function: text -> struct of its ``STATS``; null counts as empty."""

    @F.arrow_udf("struct<" + ",".join(f"{name}:bigint" for name in STATS) + ">")
    def stats(texts: pa.Array) -> pa.Array:
        rows = np.array([text_stats(t.as_py() or "") for t in texts], np.int64).reshape(-1, len(STATS))
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], names=list(STATS))

    return stats


def shares() -> dict:
    """Spark expressions over the ``STATS`` columns that do not depend on a text's length, by name."""

    def per(part: str, whole: str):
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return {
        "symbols_per_word": per("n_symbols", "n_words"),
        "mean_word_chars": per("word_chars", "n_words"),
        "repeated_line_share": per("n_dup_lines", "n_lines"),
        "repeated_word_share": per("n_repeat_words", "n_words"),
        "distinct_word_share": per("n_distinct_words", "n_words"),
        "stutter_share": per("n_stutters", "n_words"),
        "capital_share": per("n_capitals", "n_letters"),
        "marks_per_word": per("n_marks", "n_words"),
        "digit_share": per("n_digits", "word_chars"),
        "words": F.col("n_words").cast("double"),
    }
