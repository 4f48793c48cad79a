"""Collocations: phrases of two to five words that occur together far more often than their parts would by chance.

1. A phrase is frequent only if each pair of neighbouring words in it is. Hashes of pairs are counted first, and a bitmap of the
   frequent ones tells where longer phrases are worth counting (see ``hash_filter``); it may let others pass, which costs time only.
2. Each task counts phrases in a trie over word numbers that is only as deep as it has to be: below the first word lies
   a hash table of what follows, and one that grows too large bursts into a table for each next word. When the trie
   holds too much, its largest subtrees leave as sorted runs.
3. Spark deals the runs by the first two words of their phrases and adds them up there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lectern.llm.hash_filter import hash_filter, may_hold
from lectern.llm.shingles import mix
from lectern.llm.word_arrays import Stretches, Words, groups
from lectern.staging import RunTables

# Bytes that end a piece of text; phrases do not reach across.
MARKS = b".,;:!?\n\x0b\x0c\r"
UNKNOWN = "und"
LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
BURST_ENTRIES = 8192
TRIE_ENTRIES = 1_000_000
TRIE_WORDS = 1_000_000
GROUP_BYTES = 4 << 20

RUNS = pa.schema([("lang", pa.string()), ("prefix", pa.string()), ("rest", pa.string()), ("n", pa.int64())])


class Branch(dict):
    """A burst table: next word -> table or branch."""


def combined(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different ``rows`` of word numbers in sorted order, and the sum of ``counts`` of each."""
    if rows.shape[1] == 2:
        keys = rows[:, 0].astype(np.uint64) << np.uint64(32) | rows[:, 1]
        order = np.argsort(keys)
        changes = np.diff(keys[order]) != 0
    else:
        order = np.lexsort(rows.T[::-1])
        changes = (np.diff(rows[order], axis=0) != 0).any(axis=1)
    begins = np.flatnonzero(np.concatenate([[True], changes]))
    return rows[order[begins]], np.add.reduceat(counts[order], begins)


class PhraseTrie:
    """Counts of phrases as language -> first word -> table of what follows. A phrase counts for each of its beginnings too.

    Words are four-byte numbers, so a table's keys are short byte strings.
    """

    def __init__(self, burst: int = BURST_ENTRIES):
        self.burst = burst
        self.roots: dict[str, dict] = {}
        self.numbers: dict[int, int] = {}
        self.words: list[bytes] = [b""]
        self.singles: dict[str, np.ndarray] = {}

    def numbered(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """The number of each word; 0 is none."""
        different, first, at = np.unique(hashes, return_index=True, return_inverse=True)
        out = np.empty(len(different), np.uint32)
        for k, (key, place) in enumerate(zip(different.tolist(), first.tolist())):
            number = self.numbers.get(key)
            if number is None:
                number = self.numbers[key] = len(self.words)
                self.words.append(words.data[words.starts[place] : words.ends[place]].tobytes())
            out[k] = number
        return out[at]

    def add(self, lang: str, numbers: np.ndarray, sizes: np.ndarray) -> None:
        """Count each word, and the phrase of ``sizes[i]`` words (0 for none) that begins at each place i of ``numbers``.

        Equal phrases are counted together and come in sorted order, so each table is found once and stays in reach.
        """
        singles = np.bincount(numbers, minlength=len(self.words))
        before = self.singles.get(lang, singles[:0])
        singles[: len(before)] += before
        self.singles[lang] = singles
        width, places = int(sizes.max(initial=0)), np.flatnonzero(sizes)
        if not len(places):
            return
        padded = np.concatenate([numbers, np.zeros(width, np.uint32)])
        rows = np.column_stack([np.where(sizes[places] > k, padded[places + k], 0) for k in range(width)])
        rows, counts = combined(rows, np.ones(len(rows), np.int64))
        words = 4 * (rows > 0).sum(axis=1)
        raw, firsts = rows.astype(">u4").tobytes(), np.flatnonzero(np.diff(rows[:, 0], prepend=0))
        begins = range(0, len(raw), 4 * width)
        ends, counts, firsts = (np.array(begins) + words).tolist(), counts.tolist(), [*firsts.tolist(), len(rows)]
        root = self.roots.setdefault(lang, {})
        for group, end in zip(firsts, firsts[1:]):
            first = raw[begins[group] : begins[group] + 4]
            table = root.setdefault(first, {})
            if type(table) is Branch:
                for k in range(group, end):
                    self._add_below(table, raw[begins[k] + 4 : ends[k]], counts[k])
                continue
            for k in range(group, end):
                rest = raw[begins[k] + 4 : ends[k]]
                table[rest] = table.get(rest, 0) + counts[k]
            if len(table) > self.burst:
                root[first] = self._burst(table)

    def _add_below(self, branch: Branch, rest: bytes, n: int) -> None:
        word, rest = rest[:4], rest[4:]
        table = branch.setdefault(word, {})
        if type(table) is Branch:
            self._add_below(table, rest, n)
        else:
            table[rest] = table.get(rest, 0) + n
            # Tables of phrases that end here have a single entry.
            if len(table) > self.burst:
                branch[word] = self._burst(table)

    def _burst(self, table: dict) -> Branch:
        branch = Branch()
        for rest, n in table.items():
            branch.setdefault(rest[:4], {})[rest[4:]] = n
        return branch

    def _gather(self, at: bytes, table: dict, keys: list[bytes], counts: list[int]) -> None:
        if type(table) is Branch:
            for word, below in table.items():
                self._gather(at + word, below, keys, counts)
        else:
            keys += [at + rest for rest in table]
            counts += table.values()

    def _size(self, table: dict) -> int:
        return sum(map(self._size, table.values())) if type(table) is Branch else len(table)

    def spilled(self, most: int) -> Iterator[pa.RecordBatch]:
        """Take out the largest subtrees until at most ``most`` entries stay; their phrases come as sorted runs, and with 0 single words too."""
        sizes = [(self._size(table), lang, first) for lang, root in self.roots.items() for first, table in root.items()]
        held = sum(size for size, _, _ in sizes)
        if held > most:
            leaving: dict[str, tuple[list[bytes], list[int]]] = {}
            for size, lang, first in sorted(sizes, reverse=True):
                if held <= most // 2:
                    break
                self._gather(first, self.roots[lang].pop(first), *leaving.setdefault(lang, ([], [])))
                held -= size
            for lang, entries in leaving.items():
                yield from self._runs(lang, *entries)
        if not most:
            for lang, counts in self.singles.items():
                at = np.flatnonzero(counts)
                yield _run(lang, self._texts(at), None, counts[at])
                # The empty phrase counts all words.
                yield _run(lang, pa.array([""]), None, counts.sum(keepdims=True))
            self.singles, self.numbers, self.words = {}, {}, [b""]

    def _texts(self, numbers: np.ndarray) -> pa.Array:
        return pa.array([self.words[n] for n in numbers.tolist()], pa.binary()).cast(pa.string())

    def _runs(self, lang: str, keys: list[bytes], counts: list[int]) -> Iterator[pa.RecordBatch]:
        width = max(map(len, keys)) // 4
        rows, counts = combined(np.array(keys, f"S{4 * width}").view(">u4").reshape(-1, width).astype(np.uint32), np.array(counts, np.int64))
        differs = np.ones(len(rows), bool)
        differs[1:] = rows[1:, 0] != rows[:-1, 0]
        for size in range(2, width + 1):
            # A phrase's count is that of all entries that begin with it, and these are neighbours.
            differs[1:] |= rows[1:, size - 1] != rows[:-1, size - 1]
            begins = np.flatnonzero(differs)
            sums = np.add.reduceat(counts, begins)
            full = rows[begins, size - 1] > 0
            words = [self._texts(rows[begins[full], k]) for k in range(size)]
            rest = pc.binary_join_element_wise(*words[2:], " ") if size > 2 else None
            yield _run(lang, pc.binary_join_element_wise(*words[:2], " "), rest, sums[full])


def _run(lang: str, prefix: pa.Array, rest: pa.Array | None, counts: np.ndarray) -> pa.RecordBatch:
    same = [pa.array([text] * len(prefix), pa.string()) for text in (lang, "")]
    return pa.RecordBatch.from_arrays([same[0], prefix, same[1] if rest is None else rest, pa.array(counts)], schema=RUNS)


def _pair_keys(hashes: np.ndarray, lang: str) -> np.ndarray:
    """A hash of each two neighbouring words of a language."""
    salt = np.frombuffer(lang.encode()[:8].ljust(8, b"\0"), np.uint64)
    return mix(Stretches(hashes).of_width(2) + mix(salt))


def _texts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words, np.ndarray, np.ndarray]]:
    """Groups of texts of one language: their words, the words' hashes, and whether each word's next one is in the same piece."""
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            for _, texts in groups(batch["text"].filter(pc.equal(batch["lang"], lang)), GROUP_BYTES):
                words = Words(texts, MARKS, folded=True)
                if len(words.starts):
                    place = np.repeat(np.arange(len(texts)), words.sizes), words.after(MARKS)
                    follows = np.append(np.logical_and(*(np.diff(of) == 0 for of in place)), False)
                    yield lang, words, words.hashes(), follows


def frequent_pairs(docs: DataFrame, least: int) -> DataFrame:
    """``key``: hashes of all neighbouring words that ``docs`` (lang, text) hold ``least`` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, _, hashes, follows in _texts_by_language(batches):
            keys = np.sort(_pair_keys(hashes, lang)[follows[:-1]])
            begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
            times = np.diff(begins, append=len(keys))
            yield pa.RecordBatch.from_arrays([pa.array(keys[begins].view(np.int64)), pa.array(times)], names=["key", "n"])

    return docs.mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("key")


def phrase_counts(
    docs: DataFrame, tables: RunTables, least: int = LEAST_COUNT, longest: int = LONGEST, entries: int = TRIE_ENTRIES, burst: int = BURST_ENTRIES
) -> DataFrame:
    """``lang, phrase, size, n``: every phrase of up to ``longest`` words that ``docs`` (lang, text) hold ``least`` times or more.

    The empty phrase, of size 0, counts all words of its language.
    """
    linked = hash_filter(tables.save("pairs", frequent_pairs(docs, least)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie(burst)
        for lang, words, hashes, follows in _texts_by_language(batches):
            follows[:-1] &= may_hold(linked.value, _pair_keys(hashes, lang))
            follows = np.concatenate([follows, np.zeros(longest, bool)])
            sizes, on = np.ones(len(hashes), np.int64), np.ones(len(hashes), bool)
            for k in range(longest - 1):
                on &= follows[k : k + len(hashes)]
                sizes += on
            trie.add(lang, trie.numbered(words, hashes), np.where(sizes > 1, sizes, 0))
            yield from trie.spilled(entries if len(trie.words) < TRIE_WORDS else 0)
        yield from trie.spilled(0)

    runs = docs.mapInArrow(count, "lang string, prefix string, rest string, n bigint")
    counted = runs.repartition("lang", "prefix").groupBy("lang", "prefix", "rest").agg(F.sum("n").alias("n"))
    phrase = F.concat_ws(" ", "prefix", F.when(F.col("rest") != "", F.col("rest")))
    size = F.when(F.col("prefix") == "", 0).otherwise(F.size(F.split(phrase, " ")))
    frequent = counted.where((F.col("n") >= least) | (F.col("prefix") == ""))
    return tables.save("phrases", frequent.select("lang", phrase.alias("phrase"), size.alias("size"), "n"))


def score_column() -> Column:
    """``1000 * a * n / (l * r)`` rounded down, in decimals, since the products may pass 64 bits."""
    a, n, left, right = (F.col(c).cast("decimal(19, 0)") for c in ("a", "n", "l", "r"))
    return F.call_function("div", a * n * 1000, left * right)


def collocations(
    docs: DataFrame,
    tables: RunTables,
    least: int = LEAST_COUNT,
    longest: int = LONGEST,
    top: int = TOP,
    cover_percent: int = 100,
    **trie: int,
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language, rank from 1.

    Texts of ``docs`` (lang, text; other columns are ignored) are split into pieces at punctuation and line ends and into words at spaces
    and tabs; A-Z count as a-z. ``a`` is how often a phrase occurs, ``l`` and ``r`` how often its two parts do, ``n`` all words
    of the language, and the score ``1000 * a * n / (l * r)``, rounded down. Of all ways to cut the phrase in two, the
    lowest score counts, then the shortest first part. A phrase inside a longer one that occurs ``cover_percent`` as often
    or more is left out. Ties go to the larger ``a``, then by the phrase's bytes. Null languages count as ``und``, null texts as
    empty, and repeated rows each time. Arithmetic is exact up to 38 digits.
    """
    named = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    counts = phrase_counts(named, tables, least, longest, **trie)
    known = counts.where("size > 0").select("lang", "phrase", "n")
    phrases = counts.where("size > 1").select("lang", "phrase", F.split("phrase", " ").alias("words"), F.col("n").alias("a"))

    def part(begin, size):
        return F.array_join(F.slice("words", begin, size), " ")

    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    cuts = phrases.select("lang", "phrase", "words", "a", cut).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words") - F.col("k")).alias("right")
    )
    lefts = known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    rights = known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    scored = cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).join(counts.where("size = 0").select("lang", "n"), "lang")
    worst = scored.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.first("n").alias("n"), F.min(F.struct(score_column().alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.size("words") - 1),
            lambda size: F.transform(F.sequence(F.lit(1), F.size("words") - size + 1), lambda begin: part(begin, size)),
        )
    )
    longer = phrases.where("size(words) > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    free = worst.join(longer, ["lang", "phrase"], "left").where(F.col("around").isNull() | (100 * F.col("around") < cover_percent * F.col("a")))
    best = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ranked = free.withColumn("rank", best).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
