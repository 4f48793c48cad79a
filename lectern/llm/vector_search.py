"""Exact nearest vectors by inner product, reading sorted lists without random access.

Each component is a list of candidates sorted by value; a query reads it from
the end that favours it. What has been read gives every candidate a lower
and an upper bound of its score: a value not yet read lies between the last one
read and the far end of the list. Reading stops when no candidate outside the
best k can still qualify, or at half of the lists, and the scores of those left are
then worked out in full.

Vectors are packed into blocks. Each task pairs a block of queries with a block of
candidates, bounds all their scores at once as matrices, and returns the best k
per query, so the rows that leave a task are few whatever the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lectern.staging import RunTables

SCALE = 256
BLOCK_VECTORS = 2048
READ_DEPTHS = (0.125, 0.5)


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, v``: components as ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are left out.
    """
    x = F.transform("embedding", lambda c: c.cast("double"))
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where("vec_id IS NOT NULL").where(usable).select("vec_id", F.transform(x, lambda c: F.floor(scale * c)).alias("v"))


def packed(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """One row per about ``size`` vectors of one length: column ``name``, an array of (vec_id, v)."""
    blocks = vectors.count() // size + 1
    dealt = vectors.groupBy(F.size("v").alias("length"), F.pmod(F.xxhash64("vec_id", "v"), F.lit(blocks)).alias("block"))
    return dealt.agg(F.collect_list(F.struct("vec_id", "v")).alias(name)).select("length", name)


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """``(query, vector, score)`` index arrays with the ``k`` best of ``vectors`` per query, ties to smaller ids."""
    for_high, for_low = np.maximum(queries, 0).T.astype(float), np.minimum(queries, 0).T.astype(float)
    lists = np.sort(vectors, axis=0)
    own = ids[:, None] == query_ids[None, :]
    open_ = ~own
    for depth in READ_DEPTHS:
        read = int(depth * len(ids))
        if read <= k:
            continue
        top, bottom = lists[-read], lists[read - 1]
        # Read values count as they are; the others lie between the last one read and the list's far end.
        upper = np.maximum(vectors, top) @ for_high + np.minimum(vectors, bottom) @ for_low
        lower = np.where(vectors >= top, vectors, lists[0]) @ for_high + np.where(vectors <= bottom, vectors, lists[-1]) @ for_low
        lower[own] = -np.inf
        least = np.partition(lower, len(ids) - k, axis=0)[len(ids) - k]
        open_ &= upper >= least
        if open_.sum(axis=0).max(initial=0) <= k:
            break
    rows = open_.any(axis=1)
    vectors, ids, open_ = vectors[rows], ids[rows], open_[rows]
    scores = np.where(open_, vectors.astype(float) @ queries.T.astype(float), -np.inf)
    out = []
    for q in range(len(query_ids)):
        column = scores[:, q]
        least = np.partition(column, len(column) - k)[len(column) - k] if len(column) > k else -np.inf
        near = np.flatnonzero((column >= least) & open_[:, q])
        near = near[np.lexsort((ids[near], -column[near]))[:k]]
        out.append((np.full(len(near), q), near))
    at, near = (np.concatenate(c) if c else np.empty(0, int) for c in (zip(*out) if out else ((), ())))
    exact = (vectors[near].astype(np.int64) * queries[at].astype(np.int64)).sum(axis=1)
    return query_ids[at], ids[near], exact


def best_column(k: int):
    """Arrow function: block of queries, block of candidates -> the k best candidates per query."""
    kind = pa.struct([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def unpack(rows) -> tuple[np.ndarray, np.ndarray]:
        ids = rows.values.field("vec_id").to_numpy()
        values = rows.values.field("v").flatten().to_numpy()
        return values.reshape(len(ids), -1), ids

    @F.arrow_udf("array<struct<query_id:bigint,vec_id:bigint,score:bigint>>")
    def best(queries: pa.Array, candidates: pa.Array) -> pa.Array:
        out, ends = [], [0]
        for q, c in zip(queries, candidates):
            query, query_ids = unpack(q)
            found = best_in_block(query, query_ids, *unpack(c), k)
            out.append(pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in found], fields=list(kind)))
            ends.append(ends[-1] + len(out[-1]))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays(out) if out else pa.array([], kind))

    return best


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, tables: RunTables, k: int = 5, scale: int = SCALE, block: int = BLOCK_VECTORS
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query, rank from 1.

    Both inputs have ``vec_id`` and ``embedding``; components are floored to
    integers after scaling, so scores are exact (up to 2**53). Ties go to the
    smaller id. A query is not compared with rows of its own id, nor with vectors of another
    length. Unusable vectors (see ``quantised``) take no part; fewer than ``k``
    candidates are all returned. Repeated query rows count once.
    """
    candidates = tables.save("candidates", packed(quantised(vectors, scale), block, "candidates"))
    asked = tables.save("queries", packed(quantised(queries, scale).dropDuplicates(["vec_id"]), block // 4, "queries"))
    # The stated queries meet all vectors block by block; both tables have one row per block.
    pairs = asked.crossJoin(candidates.withColumnRenamed("length", "l")).where("length = l")
    found = pairs.select(F.explode(best_column(k)("queries", "candidates")).alias("b")).select("b.*")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
