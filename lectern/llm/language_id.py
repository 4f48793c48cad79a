"""Language of a text by how few phrases of labelled text it can be built from.

A text is cut into the longest phrases that occur in a language's labelled text
(cross-parsing). Phrases are long where text and language are alike, so the
language that needs fewest wins. A suffix automaton of the labelled text finds the longest
match in one pass over the characters. Texts are cut into segments that all
take each step together, as arrays, one lookup per character.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
TRAINING_CHARS = 30_000
EXCERPT_CHARS = 600
# Characters whose steps are in a table; those of all others are looked up.
CLASSES = 48
SEGMENT = 256


def suffix_automaton(codes: np.ndarray) -> list[dict[int, int]]:
    """The automaton of all substrings of ``codes``: next state by class for each state; state 1 is the start, 0 is not used."""
    moves: list[dict[int, int]] = [{}, {}]
    link, length, last = [0, 0], [0, 0], 1
    for c in codes.tolist():
        new = len(moves)
        moves.append({})
        link.append(1)
        length.append(length[last] + 1)
        at = last
        while at and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at:
            to = moves[at][c]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(moves)
                moves.append(dict(moves[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                while at and moves[at].get(c) == to:
                    moves[at][c] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    return moves


@dataclass
class LanguageModel:
    """Automata of all languages, their states numbered on; each language's start state; the class of every code point.

    Every character of the labelled text has a class of its own, the commonest first; class 0 is all others. Steps by the first
    ``CLASSES`` are in the table ``moves``, the rest in ``rare``: sorted pairs of state and class, and where they lead.
    """

    languages: list[str]
    starts: np.ndarray
    moves: np.ndarray
    rare: np.ndarray
    rare_to: np.ndarray
    classes: np.ndarray

    def step(self, states: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """The state after each of ``classes``, 0 for none."""
        common = classes < CLASSES
        to = self.moves[states * CLASSES + np.where(common, classes, 0)]
        if not common.all() and len(self.rare):
            at = np.flatnonzero(~common)
            pairs = states[at].astype(np.int64) << 32 | classes[at]
            place = np.minimum(np.searchsorted(self.rare, pairs), len(self.rare) - 1)
            to[at] = np.where(self.rare[place] == pairs, self.rare_to[place], 0)
        return to


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)


def build_model(samples: dict[str, str]) -> LanguageModel:
    """A model from labelled text per language."""
    points = {lang: code_points(text) for lang, text in sorted(samples.items())}
    every, times = np.unique(np.concatenate([np.empty(0, np.uint32), *points.values()]), return_counts=True)
    classes = np.zeros(0x110000, np.int32)
    classes[every[np.argsort(-times, kind="stable")]] = np.arange(1, len(every) + 1)
    starts, steps, size = [], [np.empty((0, 3), np.int64)], 1
    for text in points.values():
        automaton = suffix_automaton(classes[text])
        starts.append(size)
        steps.append(np.array([(state + size - 1, c, to + size - 1) for state, row in enumerate(automaton) for c, to in row.items()], np.int64).reshape(-1, 3))
        size += len(automaton) - 1
    state, c, to = np.concatenate(steps).T
    common = c < CLASSES
    moves = np.zeros(size * CLASSES, np.int32)
    moves[state[common] * CLASSES + c[common]] = to[common]
    rare = state[~common] << 32 | c[~common]
    order = np.argsort(rare)
    return LanguageModel(list(points), np.array(starts, np.int32), moves, rare[order], to[~common][order].astype(np.int32), classes)


def labelled_text(docs: DataFrame, chars: int = TRAINING_CHARS, excerpt: int = EXCERPT_CHARS) -> dict[str, str]:
    """At most about ``chars`` characters per language of ``docs`` (text, lang), from many documents.

    Texts are drawn by their hash, so the share to draw goes by a language's
    different texts and not by its copies. Each gives an excerpt from a place
    that its hash picks, or several where a language has few texts.
    """
    known = docs.where("lang IS NOT NULL AND text != ''").select("lang", "text", F.xxhash64("text").alias("hash"))
    wanted = -(-chars // excerpt) * 2
    sizes = known.groupBy("lang").agg(F.count_distinct("hash").alias("texts"))
    place = F.pmod("hash", F.lit(1 << 30)) / (1 << 30)
    drawn = known.join(F.broadcast(sizes), "lang").where(place < F.lit(wanted) / F.col("texts"))
    last = F.greatest(F.length("text") - excerpt, F.lit(0))
    starts = F.transform(F.sequence(F.lit(0), F.ceil(last / excerpt).cast("int")), lambda k: F.least(k * excerpt, last))
    picked = F.array_sort(F.transform(starts, lambda start: F.struct(F.xxhash64("hash", start).alias("draw"), start.alias("start"))))
    each = F.ceil(F.lit(wanted) / F.col("texts")).cast("int")
    excerpts = drawn.select("lang", place.alias("place"), "text", F.posexplode(F.slice(picked, F.lit(1), each)).alias("turn", "at"))
    cut = excerpts.select("lang", "turn", "place", F.substring("text", F.col("at.start") + 1, F.lit(excerpt)).alias("text"))
    out: dict[str, str] = {}
    for row in cut.distinct().orderBy("turn", "place", "text").toLocalIterator():
        if len(out.setdefault(row["lang"], "")) < chars:
            out[row["lang"]] += row["text"] + "\n"
    return out


def phrase_counts(texts: list[str], model: LanguageModel) -> np.ndarray:
    """``[text, language]``: phrases per character. Segments of long texts are parsed on their own."""
    points = [model.classes[code_points(t)] for t in texts]
    segments, owners = [], []
    for k, p in enumerate(points):
        whole = -(-len(p) // SEGMENT)
        segments.append(np.pad(p, (0, whole * SEGMENT - len(p)), constant_values=-1).reshape(whole, SEGMENT))
        owners.append(np.full(whole, k))
    owner = np.concatenate(owners)
    steps = np.ascontiguousarray(np.concatenate(segments).T)
    out = np.empty((len(texts), len(model.languages)))
    for j, start in enumerate(model.starts):
        state = np.full(len(owner), start, np.int32)
        begin = np.full(len(owner), start, np.int32)
        phrases = np.ones(len(owner), np.int64)
        for step in steps:
            over = step < 0
            step = np.where(over, 0, step)
            to = model.step(state, step)
            phrases += (to == 0) & ~over
            # The character that broke the phrase begins the next one.
            again = model.step(begin, step)
            state = np.where(to > 0, to, np.where(again > 0, again, start))
        out[:, j] = np.bincount(owner, phrases, len(texts))
    return out / np.maximum([len(p) for p in points], 1)[:, None]


def language_column(model: Broadcast, batch_chars: int = 4_000_000):
    """Arrow function: text -> struct (lang_pred, score).

    ``und`` with score 0 for null texts and texts without a letter. The score
    is how far the best language is ahead of the next, as a share of the latter.
    """

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def language(texts: pa.Array) -> pa.Array:
        known, letter = model.value, regex.compile(r"\p{L}")
        names = np.array([UNKNOWN] * len(texts), object)
        scores = np.zeros(len(texts))

        def settle(rows: list[int], group: list[str]) -> None:
            found = phrase_counts(group, known)
            order = np.sort(found, axis=1)
            names[rows] = np.array(known.languages, object)[found.argmin(axis=1)]
            scores[rows] = 1 - order[:, 0] / order[:, 1] if len(known.languages) > 1 else 1.0

        rows, group, size = [], [], 0
        for k, text in enumerate(texts):
            text = text.as_py()
            if text and known.languages and letter.search(text):
                rows.append(k)
                group.append(text)
                size += len(text)
                if size > batch_chars:
                    settle(rows, group)
                    rows, group, size = [], [], 0
        if rows:
            settle(rows, group)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], names=["lang_pred", "score"])

    return language
