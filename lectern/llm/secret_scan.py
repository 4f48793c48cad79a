"""Spans of text that look like credentials: fixed patterns, and character models for the rest.

Two first-order Markov models give the probability of a character after
another: one of random strings, learned from the values that the fixed
patterns find, and one of ordinary words and identifiers. A long token whose
likelihood ratio favours the random model is a secret as well. Everything is
built-in Spark expressions; the learned table has a fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in their order within a result: pattern, group that holds the value, and its least length.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = {
    "assign": (ASSIGN, 2, 6),
    # Greedy runs, so a least length in the pattern equals dropping short matches.
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
MODEL_KIND = "random"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
# Character classes of the models: digits, lower and upper case letters, and the rest as one.
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
SIZE = len(ALPHABET) + 1
TRAINING_STRINGS = 20_000
MIN_SCORE_PER_CHAR = 0.5
BLOCK = 1000

SPAN = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


def accumulate(items: Column, field: str, combine: Callable[[Column, Column], Column]) -> Column:
    """An array of structs whose ``field`` is combined with that of every earlier struct, such as into running totals.

    Each step combines with the struct 1, 2, 4, ... places before, so the work grows as n log n for n structs.
    """

    def step(done: Column, back: Column) -> Column:
        def joined(item: Column, at: Column) -> Column:
            return item.withField(field, F.when(at >= back, combine(item[field], F.get(done, at - back)[field])).otherwise(item[field]))

        return F.when(F.size(done) > back, F.transform(done, joined)).otherwise(done)

    return F.aggregate(F.array(*[F.lit(1 << k) for k in range(31)]), items, step)


def matches(text: str, pattern: str, group: int, least: int, kind: str, rank: int) -> Column:
    """Array of spans of ``pattern`` in a text column, leftmost first and not overlapping.

    Positions count code points. They add up the lengths of the matches and of
    the text between them, which splitting by the same pattern gives.
    """
    t = F.col(text)
    whole = F.regexp_extract_all(t, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(t, F.lit(pattern), F.lit(group)) if group else whole
    parts = F.arrays_zip(F.split(t, pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))

    def measured(part: Column) -> Column:
        size = F.coalesce(F.length(part["whole"]), F.lit(0))
        return F.struct(size.alias("size"), (F.length(part["gap"]) + size).alias("end"), part["value"].alias("value"))

    def span(part: Column) -> Column:
        start = part["end"] - part["size"]
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), part["end"].alias("end"), part["value"].alias("value"))

    placed = accumulate(F.transform(parts, measured), "end", lambda here, before: here + before)
    found = F.transform(F.filter(placed, lambda part: F.length(part["value"]) >= least), span)
    return F.when(t.rlike(pattern), found).when(t.isNotNull(), F.array().cast(SPAN)).cast(SPAN)


def base_spans(text: str) -> Column:
    found = [F.coalesce(matches(text, *spec, kind, rank), F.array().cast(SPAN)) for rank, (kind, spec) in enumerate(KINDS.items())]
    return F.concat(*found)


def _steps(value: Column) -> Column:
    """The character pairs of a string as positions in a ``SIZE`` by ``SIZE`` table."""
    def place(at: Column) -> Column:
        found = F.instr(F.lit(ALPHABET), F.substring(value, at, F.lit(1)))
        return F.when(found == 0, SIZE).otherwise(found) - 1

    return F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda i: place(i) * SIZE + place(i + 1))


def learn_log_ratios(samples: DataFrame) -> list[float]:
    """For each character pair, the log of how much likelier random strings hold it than ordinary ones.

    ``samples`` has ``value`` and ``random`` (boolean). Counts start at one half, so pairs
    that neither side has count for little. Without strings of both kinds the
    table is zero and the model finds nothing.
    """
    counted = (
        samples.where(F.length("value") > 1)
        .select("random", F.explode(_steps(F.col("value"))).alias("pair")).groupBy("random", "pair").count().collect()
    )
    counts = {side: [0.5] * (SIZE * SIZE) for side in (True, False)}
    for row in counted:
        counts[row["random"]][row["pair"]] += row["count"]
    if len({row["random"] for row in counted}) < 2:
        return [0.0] * (SIZE * SIZE)
    logs = {}
    for side, table in counts.items():
        rows = [sum(table[a * SIZE : (a + 1) * SIZE]) for a in range(SIZE)]
        logs[side] = [math.log(n / rows[k // SIZE]) for k, n in enumerate(table)]
    return [r - w for r, w in zip(logs[True], logs[False])]


def training_strings(docs: DataFrame, sample: int = TRAINING_STRINGS) -> DataFrame:
    """Labelled strings of a bounded sample of ``docs``: values of the fixed patterns, and words without digits.

    Documents come in the order of a hash of their text, at most ``sample`` of
    either kind; each gives its first found value or its first long word.
    """
    secret = base_spans("text")
    found = docs.where(F.col("text").rlike("|".join([ASSIGN, *(KINDS[k][0] for k in ("access", "hex"))])))
    random = found.select(F.xxhash64("text").alias("h"), F.get(secret, F.lit(0))["value"].alias("value")).where("value IS NOT NULL")
    words = docs.select(F.xxhash64("text").alias("h"), F.regexp_extract("text", r"\b[A-Za-z_]{12,}\b", 0).alias("value")).where("value != ''")
    return (
        random.orderBy("h").limit(sample).select("value", F.lit(True).alias("random"))
        .union(words.orderBy("h").limit(sample).select("value", F.lit(False).alias("random")))
    )


def with_secret_spans(docs: DataFrame, log_ratios: list[float], least: float = MIN_SCORE_PER_CHAR) -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans``, arrays of (start, rank, kind, end, value) in order of start and kind.

    ``spans`` adds to the fixed patterns' spans the tokens that the models call
    random by ``least`` per character pair, unless a fixed pattern's span covers
    them. Null texts have none.
    """
    table = F.lit(log_ratios)
    score = lambda v: F.aggregate(_steps(v), F.lit(0.0), lambda s, k: s + F.element_at(table, k + 1)) / (F.length(v) - 1)
    tokens = F.coalesce(matches("text", TOKEN, 0, 20, MODEL_KIND, len(KINDS)), F.array().cast(SPAN))
    found = docs.withColumn("base_spans", F.array_sort(base_spans("text")))
    # In order of start and kind, with how far the fixed patterns' spans up to each one reach.
    reach = lambda span: span.withField("reach", F.when(span["rank"] < len(KINDS), span["end"]).otherwise(0))
    every = accumulate(F.transform(F.array_sort(F.concat("base_spans", tokens)), reach), "reach", F.greatest)
    kept = F.filter(every, lambda s: (s["rank"] < len(KINDS)) | ((s["reach"] < s["end"]) & (score(s["value"]) >= least)))
    return found.withColumn("spans", F.transform(kept, lambda s: s.dropFields("reach")))


def spans_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_secrets(docs: DataFrame, log_ratios: list[float], mask: str = "[secret]") -> DataFrame:
    """``docs`` with every found span of ``text`` replaced by ``mask``; other columns and clean texts as they are.

    Overlapping spans are replaced together. ``n_chars``, where there is one, follows the new text.
    """
    found = with_secret_spans(docs.select(F.struct(*docs.columns).alias("doc"), "text"), log_ratios)
    text = F.col("text")
    # The text in blocks, since finding a place in a long text takes a pass over all before it.
    found = found.withColumn("blocks", F.when(F.size("spans") > 0, F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))))
    ends = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("reach")))
    found = found.withColumn("ends", accumulate(ends, "reach", F.greatest))

    def cut(start: Column, end: Column) -> Column:
        first, last = (F.floor(at / BLOCK).cast("int") for at in (start, end))
        near = F.array_join(F.slice("blocks", first + 1, F.greatest(last - first + 1, F.lit(0))), "")
        return F.substring(near, start % BLOCK + 1, end - start)

    def piece(span: Column, at: Column) -> Column:
        before = F.coalesce(F.get("ends", at - 1)["reach"], F.lit(0))
        return F.when(span["start"] >= before, F.concat(cut(before, span["start"]), F.lit(mask))).otherwise("")

    rest = cut(F.element_at("ends", -1)["reach"], F.length(text))
    masked = F.when(F.size("spans") > 0, F.array_join(F.concat(F.transform("ends", piece), F.array(rest)), "")).otherwise(text)
    out = found.select("doc", masked.alias("masked"))
    new = {"text": F.col("masked"), "n_chars": F.when(F.col("masked") == F.col("doc.text"), F.col("doc.n_chars")).otherwise(F.length("masked").cast("bigint"))}
    return out.select(*(new[c].alias(c) if c in new else F.col("doc")[c].alias(c) for c in docs.columns))
