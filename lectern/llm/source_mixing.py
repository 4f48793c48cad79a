"""Interleaving the documents of several sources so that any stretch follows target weights.

Proportionate-fair scheduling: with weight w, block i (from 0) of a source may
not come before slot ``floor(i / w)`` and must come before slot
``ceil((i + 1) / w)``. Giving each slot to the released block with the earliest
deadline meets all of them, so after any number of slots each source is less than
one block away from its share. Weights are rounded to multiples of ``1 / period``;
the order then repeats every ``period`` slots, so one period is worked out, and
documents are numbered within their source in parallel and join its slots.

The order holds while every source has documents left. After that the slots of
finished sources stay empty and the others keep their order; no document is
dropped or repeated.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lectern.staging import RunTables

PERIOD = 1000
BLOCK_DOCUMENTS = 16
CHUNK_DOCUMENTS = 50_000
SMOOTHING = 0.7


def quotas(sizes: DataFrame, weights: Mapping[str, float] | None, period: int, smoothing: float) -> DataFrame:
    """``source, quota``: slots per period of each source of ``sizes`` (source, documents).

    ``weights`` gives target weights by source; sources that it does not name
    share what their sizes to the power ``smoothing`` give. Every source gets one slot
    at least, and quotas add up to the length of the period: ``period``, or the
    number of sources if that is more.
    """
    wanted = F.pow(F.col("documents").cast("double"), F.lit(smoothing))
    if weights:
        named = F.create_map(*(F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))))
        wanted = F.coalesce(named[F.col("source")], F.lit(0.0))
    every = Window.partitionBy()
    spare = F.greatest(F.lit(period) - F.count("*").over(every), F.lit(0))
    exact = spare * F.col("w") / F.greatest(F.sum("w").over(every), F.lit(1e-300))
    shared = sizes.select("source", wanted.alias("w")).select("source", exact.alias("exact"), spare.alias("spare"))
    # Largest remainders take the slots that rounding down leaves.
    left = F.col("spare") - F.sum(F.floor("exact")).over(every)
    rank = F.row_number().over(Window.orderBy((F.floor("exact") - F.col("exact")), "source"))
    return shared.select("source", (1 + F.floor("exact") + F.when(rank <= left, 1).otherwise(0)).cast("int").alias("quota"))


def period_slots(quota: DataFrame) -> DataFrame:
    """``source, turn, slot, quota, period``: which slot of a period each turn of each source takes.

    Earliest deadline first over one row that holds all sources; its size is
    the number of sources, its work that times the period.
    """
    one = quota.agg(F.array_sort(F.collect_list(F.struct("source", "quota"))).alias("sources"), F.sum("quota").cast("int").alias("period"))
    period = F.col("period")

    def choose(state: Column, slot: Column) -> Column:
        def candidate(quota_of: Column, k: Column) -> Column:
            turn = F.element_at(state["turns"], k + 1)
            released = F.floor(turn * period / quota_of["quota"]) <= slot
            deadline = F.ceil((turn + 1) * period / quota_of["quota"])
            return F.when(released & (turn < quota_of["quota"]), F.struct(deadline.alias("deadline"), k.alias("k"), turn.alias("turn")))

        best = F.array_min(F.filter(F.transform("sources", candidate), lambda c: c.isNotNull()))
        turns = F.transform(state["turns"], lambda t, k: t + F.when(k == best["k"], 1).otherwise(0))
        return F.struct(turns.alias("turns"), F.concat(state["taken"], F.array(F.struct(best["k"].alias("k"), best["turn"].alias("turn")))).alias("taken"))

    begin = F.struct(F.transform("sources", lambda s: F.lit(0)).alias("turns"), F.array().cast("array<struct<k:int,turn:int>>").alias("taken"))
    taken = F.aggregate(F.sequence(F.lit(0), period - 1), begin, choose, lambda state: state["taken"])
    return one.select("sources", "period", F.posexplode(taken).alias("slot", "t")).select(
        F.element_at("sources", F.col("t.k") + 1)["source"].alias("source"),
        F.col("t.turn").alias("turn"), "slot", F.element_at("sources", F.col("t.k") + 1)["quota"].alias("quota"), "period",
    )


def mix_sources(
    docs: DataFrame,
    tables: RunTables,
    weights: Mapping[str, float] | None = None,
    block: int = BLOCK_DOCUMENTS,
    period: int = PERIOD,
    smoothing: float = SMOOTHING,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with ``mix_slot`` (bigint, from 0) and ``mix_place`` (int, within the slot's block).

    Sorting by the two gives the mixed order. Documents come in a random order,
    fixed by ``seed`` and ``doc_id``, within their source; a null ``source`` is a source of its own.
    Columns of these two names are replaced.
    """
    named = docs.drop("mix_slot", "mix_place")
    sizes = tables.save("sizes", named.groupBy("source").agg(F.count("*").alias("documents")))
    total = sizes.agg(F.sum("documents")).first()[0] or 0
    chunks = total // CHUNK_DOCUMENTS + 1
    slots = tables.save("slots", period_slots(quotas(sizes, weights, period, smoothing)))
    # A source is cut into chunks by a hash; documents are numbered within their chunk, after those of earlier chunks.
    # Columns of documents travel as one, so that none of their names can clash with those below.
    # Sources are told apart by a text that is never null: plain equality lets the join below use the shuffle of the numbering.
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    dealt = named.select(
        F.struct(*named.columns).alias("doc"), F.col("source").alias("of"), key.alias("key"), "doc_id", F.xxhash64(F.lit(seed), "doc_id").alias("draw")
    ).withColumn("chunk", F.pmod("draw", F.lit(chunks)))
    per_chunk = dealt.groupBy("key", "chunk").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_chunk.select("key", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("key", "chunk").orderBy("draw", "doc_id"))
    numbered = (
        dealt.withColumn("row", within - 1)
        .join(starts, ["key", "chunk"])
        .select("doc", "of", (F.col("before") + F.col("row")).alias("index"))
        .withColumn("block", F.floor(F.col("index") / block))
    )
    turns = slots.withColumnRenamed("source", "turn_of")
    share = slots.groupBy(F.col("source").alias("share_of")).agg(F.first("quota").alias("turns"))
    placed = numbered.join(F.broadcast(share), F.col("of").eqNullSafe(F.col("share_of"))).join(
        F.broadcast(turns), F.col("of").eqNullSafe(F.col("turn_of")) & (F.pmod("block", "turns") == F.col("turn"))
    )
    slot = F.floor(F.col("block") / F.col("quota")) * F.col("period") + F.col("slot")
    return placed.select("doc.*", slot.cast("bigint").alias("mix_slot"), F.pmod("index", F.lit(block)).cast("int").alias("mix_place"))
