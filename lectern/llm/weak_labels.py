"""Quality scores for documents without hand-made labels.

Several rough labellers vote good or poor on a document, or abstain. They overlap and
disagree; expectation maximisation finds how often each is right, given how they
vote together over all documents, and from that the chance that a document with
given votes is good. These chances train a linear scorer over hashed character
triples, which judges every text by how it reads and also where all labellers abstain.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.text_stats import shares, stats_column

GOOD, POOR, ABSTAIN = 0, 1, 2
TRAINING_DOCUMENTS = 4_000
HASH_SIZE = 2_048


def labellers() -> dict[str, tuple[Column, float, float]]:
    """By name: a measure, the value up to which a text looks good, and the value from which it looks poor.

    Each kind of fault is in the reach of two or more, which is what tells right votes from wrong ones.
    """
    by = shares()
    signs = F.col("n_symbols") + F.col("n_marks")
    return {
        "signs among words": (signs / F.greatest("n_words", F.lit(1)), 0.35, 0.7),
        "signs among characters": (signs / F.greatest("word_chars", F.lit(1)), 0.07, 0.13),
        "symbols or capitals": (F.greatest(by["symbols_per_word"], by["capital_share"]), 0.15, 0.4),
        "passages twice": (by["repeated_word_share"], 0.1, 0.3),
        "words or passages again": (F.greatest(by["stutter_share"], by["repeated_word_share"]), 0.08, 0.2),
        "little variety": (-by["distinct_word_share"], -0.5, -0.25),
        "hardly any words": (-by["words"], -40.0, -15.0),
    }


def votes() -> Column:
    """Array of one vote per labeller, from the columns of ``text_stats``."""
    return F.array(*(F.when(m <= good, GOOD).when(m >= poor, POOR).otherwise(ABSTAIN) for m, good, poor in labellers().values()))


@dataclass
class LabelModel:
    """``prior`` chance of a poor document, and ``chances[labeller, truth, vote]``."""

    prior: float
    chances: np.ndarray

    def good(self, patterns: np.ndarray) -> np.ndarray:
        """The chance that documents with these votes (one row each) are good."""
        each = np.log(self.chances[np.arange(patterns.shape[1]), :, patterns]).sum(axis=1)
        each += np.log([1 - self.prior, self.prior])
        return 1 / (1 + np.exp(np.clip(each[:, POOR] - each[:, GOOD], -50, 50)))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, steps: int = 100) -> LabelModel:
    """Expectation maximisation over distinct vote patterns and how many documents have each.

    It starts from two poor votes being right, so that ``poor`` keeps its meaning.
    """
    poor = np.where((patterns == POOR).sum(axis=1) > 1, 0.9, 0.1)
    model = LabelModel(0.5, np.full((patterns.shape[1], 2, 3), 1 / 3))
    for _ in range(steps):
        truth = np.stack([(1 - poor) * counts, poor * counts])
        chances = np.stack([truth @ (patterns == vote) for vote in (GOOD, POOR, ABSTAIN)], axis=-1).transpose(1, 0, 2) + 1.0
        model = LabelModel(float((truth[1].sum() + 1) / (counts.sum() + 2)), chances / chances.sum(axis=2, keepdims=True))
        new = 1 - model.good(patterns)
        if np.abs(new - poor).max(initial=0) < 1e-6:
            break
        poor = new
    return model


def hashed_triples(text: str) -> np.ndarray:
    """Slots of all byte triples of a text; A-Z, a-z and digits keep their case and value."""
    code = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    if len(code) < 3:
        return np.empty(0, np.int64)
    key = (code[:-2] << 16 | code[1:-1] << 8 | code[2:]) * np.uint32(2654435761)
    return (key >> np.uint32(21)).astype(np.int64) % HASH_SIZE


def triples_column():
    """Arrow function: text -> its hashed triples as a vector of length one (little-endian floats)."""

    @F.arrow_udf("binary")
    def vector(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            counts = np.bincount(hashed_triples(text.as_py() or ""), minlength=HASH_SIZE).astype(np.float32)
            out.append((counts / max(float(np.linalg.norm(counts)), 1.0)).tobytes())
        return pa.array(out, pa.binary())

    return vector


def fit_scorer(vectors: np.ndarray, good: np.ndarray, steps: int = 400, rate: float = 8.0, decay: float = 1e-5) -> np.ndarray:
    """Weights of a logistic model with soft targets; the last one is the constant."""
    x = np.hstack([vectors, np.ones((len(vectors), 1), np.float32)])
    weights = np.zeros(x.shape[1], np.float32)
    # Both kinds weigh the same in sum.
    weight = good / max(good.sum(), 1e-9) + (1 - good) / max((1 - good).sum(), 1e-9)
    speed = np.zeros_like(weights)
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        speed = 0.9 * speed - rate * 0.1 * (x.T @ ((guess - good) * weight).astype(np.float32) + decay * weights)
        weights = weights + speed
    return weights


def score_column(weights: Broadcast):
    """Arrow function: text -> chance of being good by its hashed triples; 0 for null and empty texts."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        known, out = weights.value, []
        for text in texts:
            counts = np.bincount(hashed_triples(text.as_py() or ""), minlength=HASH_SIZE)
            norm = float(np.linalg.norm(counts))
            out.append(1 / (1 + np.exp(-np.clip(counts @ known[:-1] / norm + known[-1], -50, 50))) if norm else 0.0)
        return pa.array(out, pa.float64())

    return score


def score_documents(docs: DataFrame, sample: int = TRAINING_DOCUMENTS, least: float = 0.3) -> DataFrame:
    """``doc_id, votes, label_good, score, kept`` of every row of ``docs`` (doc_id, text).

    ``label_good`` is the labellers' joint verdict and ``score`` the scorer's, both
    chances of a good document; ``kept`` means that their mean is ``least`` or more. Labellers
    learn from all documents, the scorer from about ``sample`` of them, and never more than twice that. Null and empty texts count as
    texts without words. Other columns are ignored.
    """
    spark = docs.sparkSession
    voted = docs.select("doc_id", "text", stats_column()("text").alias("s")).select("doc_id", "text", "s.*").select("doc_id", "text", votes().alias("votes"))
    # At most 3 ** labellers rows.
    table = voted.groupBy("votes").count().toArrow()
    patterns = np.array(table["votes"].to_pylist(), int).reshape(-1, len(labellers()))
    model = fit_label_model(patterns, table["count"].to_numpy())
    good = spark.createDataFrame(
        [(v, float(g)) for v, g in zip(patterns.tolist(), model.good(patterns))], "votes array<int>, label_good double"
    )
    # Drawn by a hash; the limit only matters where very many rows are the same.
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    drawn = docs.where("text != ''").where(place * max(int(table["count"].to_numpy().sum()), 1) < sample).select("text").limit(2 * sample)
    rows = (
        drawn.select("text", stats_column()("text").alias("s")).select("text", "s.*").select("text", votes().alias("votes"))
        .join(F.broadcast(good), "votes").select("label_good", triples_column()("text").alias("vector")).toArrow()
    )
    vectors = np.frombuffer(b"".join(rows["vector"].to_pylist()), np.float32).reshape(-1, HASH_SIZE)
    weights = spark.sparkContext.broadcast(fit_scorer(vectors, rows["label_good"].to_numpy()))
    scored = voted.select("doc_id", "votes", score_column(weights)("text").alias("score")).join(F.broadcast(good), "votes", "left")
    return scored.select("doc_id", "votes", "label_good", "score", ((F.col("label_good") + F.col("score")) / 2 >= least).alias("kept"))
