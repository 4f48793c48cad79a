"""Hard negatives: vectors of another label that score nearly as high with an anchor as one of its positives.

The highest inner product becomes a nearest-neighbour search once every candidate gets one more
component, ``sqrt(M**2 - |x|**2)`` with M the largest norm, and the anchor a zero there. Over these vectors
each block of candidates has a cover tree: a node's points lie within its radius of its centre, and radii
shrink from level to level. An anchor's score with any point of a node is then its score
with the centre, give or take its own norm times the radius.

Nodes are opened best first. Those that lie wholly outside the wanted range of scores, or below the best found so far, are
skipped with all they hold; points of leaves are scored exactly, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lectern.llm.vector_search import SCALE, quantised
from lectern.staging import RunTables

POSITIVES = 5
NEGATIVES = 5
LOW_PERCENT, HIGH_PERCENT = 80, 100
BLOCK_VECTORS = 4096
ANCHORS_PER_TASK = 512
LEAF_POINTS = 48
# Radii shrink by this factor from one level to the next.
SHRINK = 0.85

FOUND = "array<struct<query:int,part:int,vec_id:bigint,score:bigint>>"


@dataclass
class Node:
    """Places ``first`` to ``last`` of the tree's order, all within ``radius`` of the point at ``centre``."""

    centre: int
    radius: float
    first: int
    last: int
    children: np.ndarray


class CoverTree:
    """Cover tree over the rows of ``values`` (integers) with a norm component added. ``order`` holds the rows node by node."""

    def __init__(self, values: np.ndarray, leaf: int = LEAF_POINTS):
        x = values.astype(float)
        norms = (x**2).sum(axis=1)
        self.points = np.column_stack([x, np.sqrt(np.maximum(norms.max(initial=0) - norms, 0))])
        self.nodes: list[Node] = []
        self.order = np.arange(len(x))
        if len(x):
            self._grow(0, len(x), 0, self._distances(0, self.order), leaf)
        self.centres = values[[n.centre for n in self.nodes]].astype(float)
        # Room for rounding in bounds, which are worked out in floating point.
        self.radii = np.array([n.radius * (1 + 1e-9) + 1e-6 for n in self.nodes])

    def _distances(self, centre: int, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.points[rows] - self.points[centre]) ** 2).sum(axis=1))

    def _grow(self, first: int, last: int, centre: int, far: np.ndarray, leaf: int) -> int:
        """Add the node of places ``first`` to ``last``, whose rows lie ``far`` from ``centre``; returns its number."""
        number, radius = len(self.nodes), float(far.max())
        self.nodes.append(Node(centre, radius, first, last, np.empty(0, int)))
        if last - first <= leaf or radius == 0:
            return number
        rows = self.order[first:last].copy()
        # Centres of the next level: this one, then the farthest row again and again until all are covered.
        centres, nearest, of = [centre], far.copy(), np.zeros(len(rows), int)
        while nearest.max() > SHRINK * radius:
            centres.append(int(rows[nearest.argmax()]))
            new = self._distances(centres[-1], rows)
            closer = new < nearest
            nearest[closer], of[closer] = new[closer], len(centres) - 1
        turn = np.argsort(of, kind="stable")
        self.order[first:last] = rows[turn]
        ends = np.cumsum(np.bincount(of, minlength=len(centres)))
        children, begin = [], 0
        for k, end in enumerate(ends.tolist()):
            if end > begin:
                children.append(self._grow(first + begin, first + end, centres[k], nearest[turn[begin:end]], leaf))
            begin = end
        self.nodes[number].children = np.array(children)
        return number


class Candidates:
    """A block of candidates and its tree."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray):
        tree = self.tree = CoverTree(values)
        self.ids, self.labels, self.values = ids[tree.order], labels[tree.order], values[tree.order]
        # Products of small integers are exact in floating point too, and faster.
        self.floats, self.peak = self.values.astype(float), float(np.abs(values).max(initial=0)) * values.shape[1]
        self.first, self.last = (np.array([getattr(n, end) for n in tree.nodes], int) for end in ("first", "last"))
        self.inner = np.array([len(n.children) > 0 for n in tree.nodes], bool)

    def _scored(self, leaves: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of all points of ``leaves`` and their exact scores."""
        sizes = self.last[leaves] - self.first[leaves]
        places = np.arange(sizes.sum()) + np.repeat(self.first[leaves] - np.cumsum(sizes) + sizes, sizes)
        if self.peak * np.abs(query).max(initial=0) < 1 << 53:
            return places, (self.floats[places] @ query.astype(float)).astype(np.int64)
        return places, self.values[places] @ query

    def best(self, query: np.ndarray, own: int, label: int, same: bool, low: np.ndarray, high: np.ndarray, k: int) -> list[np.ndarray]:
        """For each range of scores from ``low`` to ``high``, the places of its ``k`` best points of the same or another label, and their scores.

        One descent serves all ranges. It opens the most promising node first, then the next 4, 16 and so on: where bounds say little,
        many are due anyway. Ties go to smaller ids.
        """
        tree, q = self.tree, query.astype(float)
        norm, take, least = float(np.sqrt(q @ q)), 1, low.copy()
        places, scores = np.empty(0, int), np.empty(0, np.int64)
        best = [places] * len(low)
        # Open nodes and the highest score each may hold.
        nodes, upper = np.arange(min(len(tree.nodes), 1)), np.full(1, np.inf)
        while len(nodes):
            nodes, upper = nodes[upper >= least.min()], upper[upper >= least.min()]
            order = np.argsort(-upper)
            chosen, nodes, upper = nodes[order[:take]], nodes[order[take:]], upper[order[take:]]
            take *= 4
            inner = [tree.nodes[n].children for n in chosen.tolist() if self.inner[n]]
            if inner:
                fresh = np.concatenate(inner)
                middle, spread = tree.centres[fresh] @ q, norm * tree.radii[fresh] + 1e-3
                wanted = middle - spread <= high.max()
                nodes, upper = np.concatenate([nodes, fresh[wanted]]), np.concatenate([upper, (middle + spread)[wanted]])
            new, found = self._scored(chosen[~self.inner[chosen]], query)
            fits = (found >= least.min()) & (found <= high.max()) & ((self.labels[new] == label) == same) & (self.ids[new] != own)
            if not fits.any():
                continue
            places, scores = np.concatenate([places, new[fits]]), np.concatenate([scores, found[fits]])
            order = np.lexsort((self.ids[places], -scores))
            places, scores = places[order], scores[order]
            best = [np.flatnonzero((scores >= lo) & (scores <= hi))[:k] for lo, hi in zip(low, high)]
            least = np.array([max(lo, scores[at[-1]]) if len(at) == k else lo for lo, at in zip(low, best)])
            kept = np.unique(np.concatenate(best))
            places, scores, best = places[kept], scores[kept], [np.searchsorted(kept, at) for at in best]
        return [np.stack([places[at], scores[at]]) for at in best]


def _unpacked(rows) -> tuple[np.ndarray, ...]:
    table = rows.values
    ids = table.field("vec_id").to_numpy()
    return ids, table.field("label").to_numpy(), table.field("v").flatten().to_numpy().reshape(len(ids), -1)


def search_column(k: int, same: bool):
    """Arrow function: block of candidates, block of queries -> the ``k`` best candidates of each query and range.

    A query has a vector with id and label, and the ranges of scores it wants (null for no limit).
    """
    names, kinds = ("query", "part", "vec_id", "score"), (pa.int32(), pa.int32(), pa.int64(), pa.int64())

    def answers(candidates: pa.Array, queries: pa.Array, trees: dict[bytes, Candidates]) -> pa.Array:
        out, ends = [np.empty((4, 0), np.int64)], [0]
        for block, asked in zip(candidates, queries):
            rows = _unpacked(block)
            name = rows[0].tobytes()
            if name not in trees:
                trees.clear()
                trees[name] = Candidates(*rows)
            known, ranges = trees[name], asked.values.field("ranges")
            low = ranges.flatten().field("low").fill_null(-(1 << 62)).to_numpy()
            high = ranges.flatten().field("high").fill_null(1 << 62).to_numpy()
            begins = np.cumsum([0, *ranges.value_lengths().to_pylist()])
            for n, (own, label, query) in enumerate(zip(*_unpacked(asked))):
                part = slice(begins[n], begins[n + 1])
                for r, (places, scores) in enumerate(known.best(query, own, label, same, low[part], high[part], k)):
                    out.append(np.stack([np.full(len(places), n), np.full(len(places), r), known.ids[places], scores]))
            ends.append(sum(found.shape[1] for found in out))
        columns = np.concatenate(out, axis=1)
        found = pa.StructArray.from_arrays([pa.array(c).cast(kind) for c, kind in zip(columns, kinds)], names=list(names))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)

    @F.arrow_udf(FOUND)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        # A block meets one block of queries after another; its tree is kept meanwhile.
        trees: dict[bytes, Candidates] = {}
        for candidates, queries in batches:
            yield answers(candidates, queries, trees)

    return search


def _blocks(rows: DataFrame, size: int, name: str, *columns: str) -> DataFrame:
    """``length, <name>``: rows dealt by a hash into blocks of about ``size``, each of one vector length and a task of its own."""
    blocks = rows.count() // size + 1
    dealt = rows.withColumns({"length": F.size("v"), "block": F.pmod(F.xxhash64(*columns), F.lit(blocks))})
    gathered = dealt.repartition(blocks, "length", "block").groupBy("length", "block").agg(F.collect_list(F.struct(*rows.columns)).alias(name))
    return gathered.select("length", name)


def _searched(candidates: DataFrame, queries: DataFrame, tables: RunTables, name: str, k: int, same: bool) -> DataFrame:
    """``anchor_id, positive_id, positive_score, found_id, score, rank``: the ``k`` best of all blocks for each range of each row of ``queries``.

    These have ``vec_id, label, v, ranges``, a range being (low, high, positive_id, positive_score).
    """
    asked = tables.save(name, _blocks(queries, ANCHORS_PER_TASK, "asked", "vec_id"))
    # A stated share of the rows asks all of them, block by block.
    pairs = candidates.crossJoin(asked.withColumnRenamed("length", "l")).where("length = l")
    found = pairs.select("asked", F.explode(search_column(k, same)("candidates", "asked")).alias("f"))
    query = F.get("asked", F.col("f.query"))
    of = F.get(query["ranges"], F.col("f.part"))
    rows = found.select(
        query["vec_id"].alias("anchor_id"), of["positive_id"].alias("positive_id"), of["positive_score"].alias("positive_score"),
        F.col("f.vec_id").alias("found_id"), F.col("f.score").alias("score"),
    )
    best = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id"))
    return rows.withColumn("rank", best).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    tables: RunTables,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    low_percent: int = LOW_PERCENT,
    high_percent: int = HIGH_PERCENT,
    scale: int = SCALE,
    block: int = BLOCK_VECTORS,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``, ranks from 1.

    Both inputs have ``vec_id``, ``label`` and ``embedding``; scores are inner products of components floored after scaling. An anchor's
    positives are its ``positives`` best other rows of the same label; for each of them come the best ``negatives`` rows of another label
    that score from ``low_percent`` to ``high_percent`` of the positive (none if its score is negative). Ties go to smaller ids, and fewer are
    returned where there are fewer. Rows with a null id or label and unusable vectors (see ``quantised``) take no part. Vectors of
    different lengths never meet. Of rows that share an id, the one with the smallest label and vector counts. Other columns are ignored.
    """

    def usable(rows: DataFrame) -> DataFrame:
        known = rows.where("label IS NOT NULL").select(F.struct("vec_id", F.col("label").cast("bigint").alias("label")).alias("vec_id"), "embedding")
        plain = quantised(known, scale).where("vec_id.vec_id IS NOT NULL").select("vec_id.*", "v")
        return plain.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row")).select("vec_id", "row.*")

    candidates = tables.save("candidates", _blocks(tables.save("usable", usable(vectors)), block, "candidates", "vec_id"))
    asked = tables.save("anchors", usable(anchors))
    any_score = F.array(F.struct(*(F.lit(None).cast("bigint").alias(c) for c in ("low", "high", "positive_id", "positive_score"))))
    near = _searched(candidates, asked.withColumn("ranges", any_score), tables, "asked_positives", positives, True)
    near = tables.save("positives", near.select(F.col("anchor_id").alias("vec_id"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")))
    least, most = F.col("positive_score") * low_percent, F.col("positive_score") * high_percent
    # Rounded towards the inside of the range; both sums are multiples of 100.
    low, high = ((least + F.pmod(-least, F.lit(100))) / 100).cast("bigint"), ((most - F.pmod(most, F.lit(100))) / 100).cast("bigint")
    ranges = near.select("vec_id", F.struct(low.alias("low"), high.alias("high"), "positive_id", "positive_score").alias("range"))
    ranges = ranges.where("range.low <= range.high").groupBy("vec_id").agg(F.collect_list("range").alias("ranges"))
    found = _searched(candidates, tables.save("ranges", asked.join(ranges, "vec_id")), tables, "asked_negatives", negatives, False)
    return found.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
