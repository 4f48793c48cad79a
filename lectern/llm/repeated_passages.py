"""Passages that repeat across documents, found by seed and extend, and texts without them.

1. Seeds: each window of ``window`` words names the smallest hash among its ``anchor``-word
   shingles (winnowing). Equal windows name the same one wherever they occur, so a passage can
   repeat only where an anchor does. Anchors found once are dropped here.
2. Join: neighbouring windows that name one anchor travel as a row. Each row meets the earliest row of its
   anchor, so an anchor that n documents share gives n - 1 pairs.
3. Extend: a match grows from the anchor in both directions, window by window, as far as both texts agree.
   Windows that the earliest row lacks may still repeat between later ones; they are looked up one by one.
4. Neighbouring repeated windows overlap and so join into maximal repeats, none shorter than the window.

A word goes if one of these repeats covers it and starts earlier elsewhere, so the first
occurrence of every passage stays. All of this works on 64-bit hashes of words and windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.hash_filter import hash_filter, may_hold
from lectern.llm.shingles import mix
from lectern.llm.word_arrays import Stretches, Words, groups
from lectern.staging import RunTables

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
# Windows of one anchor in a row; longer stretches, which repeat the anchor itself, become several rows.
ROW_WINDOWS = 32


class Windows:
    """Hashes of all word windows of a group of texts, each text on its own.

    ``starts`` are the places where a whole window of one text begins, in the words of all texts in a row; ``text``
    is the number of its text and ``place`` its place there; ``anchor`` and ``window`` are hashes.
    """

    def __init__(self, texts: pa.Array, window: int, anchor: int):
        words = Words(texts)
        sizes = words.sizes
        counts = np.maximum(sizes - window + 1, 0)
        firsts = np.cumsum(sizes) - sizes
        self.text = np.repeat(np.arange(len(texts)), counts)
        self.place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        self.starts = firsts[self.text] + self.place
        if not len(self.starts):
            self.anchor = self.window = self.seeds = np.empty(0, np.uint64)
            return
        stretches = Stretches(words.hashes())
        shingles, span = stretches.of_width(anchor), window - anchor + 1
        lowest = _sliding(np.minimum, shingles, span)
        self.anchor, self.window = lowest[self.starts], stretches.of_width(window)[self.starts]
        # Shingles that some window names: the largest minimum of the windows around one is the shingle itself.
        named = np.zeros(len(shingles) + span - 1, np.uint64)
        named[self.starts + span - 1] = self.anchor
        self.seeds = shingles[_sliding(np.maximum, named, span) == shingles]


def _sliding(pick, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``width`` neighbours."""
    out, span = values, 1
    while 2 * span <= width:
        out, span = pick(out[:-span], out[span:]), 2 * span
    rest = width - span
    return pick(out[: len(out) - rest], out[rest:]) if rest else out


def anchor_counts(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """``key, n``: how often each anchor of ``docs`` (text) occurs, combined within each group of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, group in groups(batch["text"]):
                keys, times = np.unique(Windows(group, window, anchor).seeds, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(times)], names=["key", "n"])

    return docs.select("text").mapInArrow(count, "key bigint, n bigint")


def anchored_rows(docs: DataFrame, repeated: Broadcast, window: int, anchor: int) -> DataFrame:
    """``anchor, doc_id, version, start, windows``: stretches of windows of ``docs`` that name one repeated anchor."""
    kind = pa.schema(
        [("anchor", pa.int64()), ("doc_id", pa.int64()), ("version", pa.int32()), ("start", pa.int32()), ("windows", pa.list_(pa.int64()))]
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = batch["doc_id"].to_numpy(), batch["version"].to_numpy()
            for first, group in groups(batch["text"]):
                w = Windows(group, window, anchor)
                at = np.flatnonzero(may_hold(repeated.value, w.anchor))
                if not len(at):
                    continue
                joined = (np.diff(at) == 1) & (np.diff(w.text[at]) == 0) & (w.anchor[at[1:]] == w.anchor[at[:-1]])
                fresh = np.concatenate([[True], ~joined])
                begin = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
                cuts = np.flatnonzero((np.arange(len(at)) - begin) % ROW_WINDOWS == 0)
                heads = at[cuts]
                text = first + w.text[heads]
                windows = pa.ListArray.from_arrays(np.append(cuts, len(at)).astype(np.int32), w.window[at].view(np.int64))
                columns = [w.anchor[heads].view(np.int64), ids[text], versions[text], w.place[heads].astype(np.int32)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), windows], schema=kind)

    return docs.mapInArrow(rows, "anchor bigint, doc_id bigint, version int, start int, windows array<bigint>")


def extend_column():
    """Arrow function: first place of a row's windows, the windows, those of its anchor's earliest row (null for that row itself).

    Gives the places of windows that the other row has too or that this one had before (``starts``), and the rest
    with their hashes (``open``; none for the earliest row).
    """
    place = pa.struct([("start", pa.int32()), ("window", pa.int64())])

    def flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        row = np.repeat(np.arange(len(lists)), sizes)
        values = lists.flatten().to_numpy()
        return row, values, mix(values.view(np.uint64) + mix(row.astype(np.uint64)))

    def listed(row: np.ndarray, rows: int, values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(np.searchsorted(row, np.arange(rows + 1)).astype(np.int32), values)

    @F.arrow_udf("struct<starts:array<int>,open:array<struct<start:int,window:bigint>>>")
    def extend(start: pa.Array, windows: pa.Array, others: pa.Array) -> pa.Array:
        row, values, keys = flat(windows)
        begins = np.searchsorted(row, row)
        at = (start.to_numpy()[row] + np.arange(len(row)) - begins).astype(np.int32)
        _, first, same = np.unique(keys, return_index=True, return_inverse=True)
        seen = (first[same] != np.arange(len(keys))) | np.isin(keys, flat(others)[2])
        left = ~seen & others.is_valid().to_numpy(zero_copy_only=False)[row]
        pairs = pa.StructArray.from_arrays([pa.array(at[left]), pa.array(values[left])], fields=list(place))
        return pa.StructArray.from_arrays(
            [listed(row[seen], len(start), pa.array(at[seen])), listed(row[left], len(start), pairs)], names=["starts", "open"]
        )

    return extend


def kept_column(window: int):
    """Arrow function: text, starts of its repeated windows -> number of words, words removed, and the kept words."""

    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,kept:string>")
    def kept(texts: pa.Array, removed: pa.Array) -> pa.Array:
        out = []
        for text, starts in zip(texts.cast(pa.binary()), removed):
            words = (text.as_py() or b"").split()
            gone = 0
            if starts.is_valid:
                at = starts.values.flatten().to_numpy()
                edges = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + window, minlength=len(words) + 1)
                stays = np.cumsum(edges[:-1]) == 0
                gone = len(words) - int(stays.sum())
                words = [word for word, stay in zip(words, stays.tolist()) if stay]
            out.append((len(words) + gone, gone, b" ".join(words)))
        columns = list(zip(*out)) or [[], [], []]
        kept_texts = pa.array(columns[2], pa.binary()).cast(pa.string())
        return pa.StructArray.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), kept_texts], names=["n_words", "n_removed", "kept"]
        )

    return kept


def repeated_windows(docs: DataFrame, tables: RunTables, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """``doc_id, version, starts``: windows of ``docs`` (doc_id, version, text) that also start earlier, by lists of their first words."""
    counts = anchor_counts(docs, window, anchor).groupBy("key").agg(F.sum("n").alias("n"))
    repeated = hash_filter(tables.save("anchors", counts.where("n > 1").select("key")))
    rows = anchored_rows(docs, repeated, window, anchor)
    order = F.struct("doc_id", "version", "start")
    earliest = rows.groupBy("anchor").agg(F.min(F.struct("doc_id", "version", "start", "windows")).alias("first"))
    is_first = order == F.struct("first.doc_id", "first.version", "first.start")
    extended = rows.join(earliest, "anchor").select(
        "doc_id", "version", extend_column()("start", "windows", F.when(~is_first, F.col("first.windows"))).alias("match")
    )
    matches = tables.save("matches", extended.select("doc_id", "version", "match.*").where("size(starts) > 0 OR size(open) > 0"))
    # Windows that the earliest row of their anchor lacks.
    left = matches.select("doc_id", "version", F.inline("open")).select("window", order.alias("at"))
    firsts = left.groupBy("window").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = left.join(firsts, "window").where("at != first").select("at.doc_id", "at.version", F.array("at.start").alias("starts"))
    found = matches.where("size(starts) > 0").select("doc_id", "version", "starts").union(later)
    return found.groupBy("doc_id", "version").agg(F.collect_list("starts").alias("starts"))


def without_repeats(
    docs: DataFrame, tables: RunTables, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS
) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` of every row of ``docs``; ``kept`` has the words left, joined by single spaces.

    Words are runs of anything but ASCII white space, compared as they are. A word is removed if it lies in ``window``
    consecutive words that also start earlier: in a row with a smaller id, or before in the same text. Null and empty texts
    have no words. Rows with a null id keep all their words and count for no other row. Of rows that
    share an id, the one whose text has the smaller hash comes first; rows equal in both count as one. Other columns
    are ignored. The result reads tables of this run; keep ``tables`` until it has been used.
    """
    source = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.hash(text_col).alias("version"), F.col(text_col).alias("text"))
    found = repeated_windows(source.where("doc_id IS NOT NULL AND text IS NOT NULL"), tables, window, anchor)
    joined = source.join(found, ["doc_id", "version"], "left")
    return joined.select("doc_id", kept_column(window)("text", "starts").alias("k")).select("doc_id", "k.*")
