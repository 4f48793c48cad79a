"""Groups of near-identical documents by minimum hashes, confirmed on their full shingle sets.

1. Each text becomes its set of word shingles. One hash per shingle deals the
   set into bins, and each bin keeps its minimum (one-permutation hashing). An
   empty bin copies the first filled one in an order of its own, which every
   document shares (optimal densification).
2. Runs of bins form bands; equal bands share a bucket. Texts with the same
   set count as one node, so copies cost nothing from here on.
3. A bucket links its members to one hub, not to each other (a star), so a
   bucket of n members gives n - 1 pairs. Pairs are confirmed on the full
   sets, and confirmed links joined into components. Three bits of each
   bin's minimum make a sketch; pairs whose sketches differ in more bins than a
   pair at the threshold does, by five standard deviations, are not compared. A small set fills few
   bins of its own and copies the rest, so its bins vary as those few do and are given more room.
4. A hub need not resemble members that resemble each other. The members of
   buckets that still hold several components are compared by their rarest
   shingles: sets that overlap by a share t have a common shingle among the
   first ``n - ceil(t * n) + 1`` of each, in any order that all sets share.
   Taking rare shingles first keeps these lists of sets short. A pair is also
   left out if too few shingles follow its first common one. Every other pair
   is confirmed, so none is left undecided. Each listed shingle carries a few of
   those before it: a pair that shares one of them has been found there already.

Two documents at the threshold share no bucket with probability
``(1 - threshold ** rows) ** bands``: 3e-6 at the defaults; the sketch loses
about one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.components import connected_components
from lectern.llm.shingles import WordHashes, mix, shingle_set
from lectern.staging import RunTables

BANDS = 42
ROWS = 6
THRESHOLD_PERCENT = 80
COUNTERS = 1 << 20
SKETCH_BITS = 3
EARLIER_SHINGLES = 8

SIGNATURE = "struct<n:bigint,set_id:binary,bands:array<bigint>,sketch:array<bigint>>"


def donor_ranks(bins: int) -> np.ndarray:
    """``[i, j]``: the place of bin j in the order in which an empty bin i looks for a filled one."""
    order = np.argsort(mix(np.arange(bins * bins, dtype=np.uint64).reshape(bins, bins)), axis=1)
    return np.argsort(order, axis=1).astype(np.int32)


def band_keys(shingles: np.ndarray, bands: int, rows: int, donors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One bucket key per band, and the sketch, of a sorted, non-empty array of shingle hashes.

    ``donors`` are the ``donor_ranks`` of ``bands * rows`` bins.
    """
    bins = bands * rows
    # The array is sorted, so the first shingle of a bin is its minimum.
    filled, first = np.unique(shingles % np.uint64(bins), return_index=True)
    filled = filled.astype(np.int64)
    source = np.empty(bins, np.int64)
    source[filled] = first
    empty = np.setdiff1d(np.arange(bins), filled, assume_unique=True)
    if len(empty):
        source[empty] = first[donors[np.ix_(empty, filled)].argmin(axis=1)]
    minima = shingles[source]
    bits = np.zeros((SKETCH_BITS, -(-bins // 64) * 64), np.uint8)
    drawn = mix(minima + np.arange(bins, dtype=np.uint64))
    for k in range(SKETCH_BITS):
        bits[k, :bins] = drawn >> np.uint64(63 - k) & np.uint64(1)
    minima = minima.reshape(bands, rows)
    keys = np.arange(bands, dtype=np.uint64)
    for r in range(rows):
        keys = mix(keys + minima[:, r])
    return keys.view(np.int64), np.packbits(bits).view(np.int64)


def signature_column(size: int, bands: int, rows: int):
    """Arrow function: text -> number of shingles, identity of the set, bucket keys (none for an empty set)."""

    @F.arrow_udf(SIGNATURE)
    def signature(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes, donors = WordHashes(), donor_ranks(bands * rows)
        types = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        for texts in batches:
            out = []
            for text in texts:
                shingles = shingle_set(text.as_py(), size, hashes)
                if len(shingles):
                    key = xxhash.xxh3_128_digest(shingles.tobytes())
                    out.append((len(shingles), key, *band_keys(shingles, bands, rows, donors)))
                else:
                    out.append((0, None, None, None))
            columns = [pa.array([row[k] for row in out], kind) for k, kind in enumerate(types)]
            yield pa.StructArray.from_arrays(columns, names=["n", "set_id", "bands", "sketch"])

    return signature


def set_column(size: int):
    """Arrow function: text -> its shingle set as sorted hashes."""

    @F.arrow_udf("array<bigint>")
    def shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for texts in batches:
            yield pa.array([shingle_set(t.as_py(), size, hashes).view(np.int64) for t in texts], pa.list_(pa.int64()))

    return shingles


def rarest_column(counts: Broadcast, percent: int):
    """Arrow function: shingle set -> the shingles of which a similar set must have one, rarest first.

    ``counts`` estimates how many sets hold a shingle, by its remainder.
    """

    @F.arrow_udf("array<bigint>")
    def rarest(sets: pa.Array) -> pa.Array:
        known, out = counts.value, []
        for s in sets:
            shingles = s.values.to_numpy()
            order = np.lexsort((shingles, known[shingles.view(np.uint64) % np.uint64(len(known))]))
            out.append(shingles[order[: len(shingles) - -(-percent * len(shingles) // 100) + 1]])
        return pa.array(out, pa.list_(pa.int64()))

    return rarest


def similar_column(percent: int):
    """Arrow function: two shingle sets -> whether they share at least ``percent`` of their union."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right):
            a, b = x.values.to_numpy(), y.values.to_numpy()
            both = np.sort(np.concatenate([a, b]))
            shared = int((both[1:] == both[:-1]).sum())
            out.append(100 * shared >= percent * (len(both) - shared))
        return pa.array(out, pa.bool_())

    return similar


def near_duplicate_groups(
    docs: DataFrame,
    tables: RunTables,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = THRESHOLD_PERCENT,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """``doc_id, n_shingles, component_id, text_key``, one row per row of ``docs``.

    ``component_id`` is the smallest id reachable over links, ``text_key`` a hash of the text. Other columns of
    ``docs`` are ignored. Null, empty and blank texts have no shingles, link
    with nothing and are their own component. Every row is a text of its own:
    repeated ids with different texts are compared like any others, and rows
    with a null id take part without giving a component its id. The result
    reads tables of this run; keep ``tables`` until it has been used.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    signed = tables.save(
        "signatures",
        source.select("doc_id", F.xxhash64("text").alias("text_key"), signature_column(shingle_words, bands, rows)("text").alias("s"))
        .select("doc_id", "text_key", "s.*"),
    )
    nodes = tables.save(
        "nodes",
        signed.where("n > 0")
        .groupBy("set_id")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min(F.struct("text_key", "doc_id")).alias("sample"),
            F.first("n").alias("n"),
            F.first("bands").alias("bands"),
            F.first("sketch").alias("sketch"),
        ),
    )
    in_buckets = nodes.select("set_id", F.explode("bands").alias("bucket"))
    shared = in_buckets.groupBy("bucket").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("other")).where("hub != other")
    members = tables.save(
        "members",
        in_buckets.join(shared.select("bucket", "hub"), "bucket").join(nodes.select("set_id", "n", "sketch"), "set_id"),
    )
    bins = bands * rows
    differ = (1 - percent / 100) * (1 - 0.5**SKETCH_BITS)
    most = bins * (differ + 5 * F.sqrt(differ * (1 - differ) / F.least("n", "hub_n", F.lit(bins))))
    words = -(-bins // 64)
    bits = F.lit(0)
    for word in range(words):
        planes = [F.col("sketch")[k].bitwiseXOR(F.col("hub_sketch")[k]) for k in range(word, SKETCH_BITS * words, words)]
        bits = bits + F.bit_count(reduce(Column.bitwiseOR, planes))
    close = (100 * F.least("n", "hub_n") >= percent * F.greatest("n", "hub_n")) & (bits <= most)

    hubs = members.where("set_id = hub").select("bucket", F.col("n").alias("hub_n"), F.col("sketch").alias("hub_sketch"))
    pairs = tables.save(
        "pairs_0",
        members.join(hubs, "bucket").where(F.col("set_id") != F.col("hub")).where(close)
        .select(F.col("hub").alias("a"), F.col("set_id").alias("b")).distinct(),
    )
    wanted = members.select("set_id").distinct().join(nodes.select("set_id", "sample.*"), "set_id")
    sets = tables.save(
        "sets",
        source.withColumn("text_key", F.xxhash64("text"))
        .join(wanted.withColumnRenamed("doc_id", "id"), ["text_key"])
        .where(F.col("doc_id").eqNullSafe(F.col("id")))
        .select("set_id", "text")
        .dropDuplicates(["set_id"])
        .select("set_id", set_column(shingle_words)("text").alias("shingles")),
    )
    similar = similar_column(percent)

    def confirmed(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("set_a"))
        right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("set_b"))
        return pairs.join(right, "b").join(left, "a").where(similar("set_a", "set_b")).select("a", "b")

    links = tables.save("links_0", confirmed(pairs))
    roots = connected_components(links, tables, "stars")
    placed = members.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "bucket", "set_id", "n", "sketch", F.coalesce("root", "set_id").alias("root")
    )
    split = placed.groupBy("bucket").agg(F.min("root").alias("r"), F.max("root").alias("s")).where("r != s")
    still = tables.save(
        "open",
        placed.join(split, "bucket").select("set_id", "n", "sketch", "root").dropDuplicates(["set_id"]).join(sets, "set_id"),
    )
    remainder = F.pmod(F.col("shingle"), F.lit(COUNTERS))
    held = still.select(F.explode("shingles").alias("shingle")).groupBy(remainder.alias("slot")).count().toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[held["slot"].to_numpy()] = held["count"].to_numpy()
    rarest = rarest_column(docs.sparkSession.sparkContext.broadcast(counts), percent)

    def entry(shingle: Column, place: Column) -> Column:
        first = F.greatest(place - EARLIER_SHINGLES, F.lit(0))
        return F.struct(place.alias("place"), shingle.alias("shingle"), F.slice("rarest", first + 1, place - first).alias("earlier"))

    by_set = still.select("set_id", "n", "sketch", "root", rarest("shingles").alias("rarest"))
    listed = tables.save("rarest", by_set.select("set_id", "n", "sketch", "root", F.inline(F.transform("rarest", entry))))
    others = listed.select("shingle", *(F.col(c).alias(f"hub_{c}") for c in ("set_id", "n", "sketch", "root", "place", "earlier")))
    # Sets whose first common shingle this is share it and at most what follows it in both.
    ahead = F.least(F.col("n") - F.col("place"), F.col("hub_n") - F.col("hub_place"))
    enough = 100 * ahead >= percent * (F.col("n") + F.col("hub_n") - ahead)
    found_before = F.arrays_overlap("earlier", "hub_earlier")
    more = tables.save(
        "pairs_1",
        listed.join(others, "shingle").where("set_id < hub_set_id and root != hub_root").where(close & enough & ~found_before)
        .select(F.col("set_id").alias("a"), F.col("hub_set_id").alias("b")).distinct(),
    )
    roots = connected_components(links.union(confirmed(more)), tables, "all")
    grouped = nodes.select("set_id", "doc_id").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "set_id"))
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    placed = grouped.join(smallest, "root").select("set_id", "component_id")
    return signed.join(placed, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), "text_key"
    )


def keep_one_of_each_group(docs: DataFrame, tables: RunTables, **options) -> DataFrame:
    """The rows of ``docs`` without near copies: the smallest id of each group stays, with its columns as they are.

    Of rows that repeat both an id and its text, one stays. Rows of one group that share its smallest id but differ in text all
    stay, as do texts without words and rows with a null id. ``options`` are those of ``near_duplicate_groups``.
    """
    groups = tables.save("groups", near_duplicate_groups(docs, tables, **options).where("n_shingles > 0 AND doc_id IS NOT NULL"))
    # Columns of documents travel as one, so that none of their names can clash with those below.
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", F.xxhash64("text").alias("text_key"))
    same = ["doc_id", "text_key"]
    copies = tables.save("copies", groups.where("doc_id != component_id").select(*same).distinct())
    left = rows.join(copies, same, "left_anti")
    again = tables.save("again", groups.groupBy(*same).count().where("count > 1").drop("count"))
    if not again.isEmpty():
        left = left.join(again, same, "left_anti").union(left.join(again, same, "left_semi").dropDuplicates(same))
    return left.select("doc.*")
