"""Decision lists that reject poor documents, learned from labelled ones.

Sequential covering: a rule grows from the empty condition by the threshold
that gains most information about poor documents, is pruned on documents held
back from growing, and is kept if it is precise on those too. The documents it
covers are set aside and the next rule is grown, until none is good enough. The
list comes out as readable conditions and as one Spark ``CASE`` expression;
a document that no rule covers is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.text_stats import STATS, shares, stats_column

LABELLED_DOCUMENTS = 20_000
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        column = values[self.feature]
        return column > self.threshold if self.above else column <= self.threshold

    def expression(self) -> Column:
        column = shares()[self.feature]
        return column > self.threshold if self.above else column <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def covered(rule: Rule, values: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    for condition in rule:
        rows = rows & condition.holds(values)
    return rows


def learn_rules(
    values: dict[str, np.ndarray],
    poor: np.ndarray,
    min_precision: float = 0.95,
    min_covered: int = 5,
    max_conditions: int = 3,
    max_rules: int = 20,
    thresholds: int = 64,
) -> list[Rule]:
    """An ordered list of rules for rows where ``poor`` is true.

    Every third row prunes and judges; the others grow. ``min_covered`` counts
    poor rows on either side. Fewer than that give an empty list.
    """
    judge = np.arange(len(poor)) % 3 == 0
    left = np.ones(len(poor), bool)
    options = [
        Condition(name, above, float(cut))
        for name, column in values.items()
        for cut in np.unique(np.quantile(column, np.linspace(0, 1, thresholds + 1)[1:-1])) if len(column)
        for above in (True, False)
    ] if len(poor) else []
    masks = np.array([c.holds(values) for c in options]) if options else np.empty((0, len(poor)), bool)

    def precision(rule: Rule) -> float:
        rows = covered(rule, values, left & judge)
        return (poor[rows].sum() + 1) / (rows.sum() + 2)

    rules: list[Rule] = []
    while len(rules) < max_rules:
        rule: Rule = ()
        rows = left & ~judge
        while len(rule) < max_conditions and (good := (rows & ~poor).sum()) and (bad := (rows & poor).sum()) >= min_covered:
            bads = (masks[:, rows & poor]).sum(axis=1)
            goods = (masks[:, rows & ~poor]).sum(axis=1)
            gain = bads * (np.log2((bads + 1e-9) / (bads + goods + 1e-9)) - np.log2(bad / (bad + good)))
            gain[bads < min_covered] = -np.inf
            best = int(gain.argmax())
            if gain[best] <= 0:
                break
            rule += (options[best],)
            rows = rows & masks[best]
        if not rule:
            break
        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=precision)
        rows = covered(rule, values, left)
        share = (poor[rows].sum()) / max(rows.sum(), 1)
        if min(precision(rule) + 1 / (covered(rule, values, left & judge).sum() + 2), share) < min_precision or poor[rows].sum() < min_covered:
            break
        rules.append(rule)
        left &= ~rows
    return rules


def keep_expression(rules: list[Rule]) -> Column:
    """One ``CASE`` over the ``STATS`` columns: false at the first rule that holds, else true."""
    out = F.when(F.lit(False), F.lit(True))
    for rule in rules:
        test = F.lit(True)
        for condition in rule:
            test = test & condition.expression()
        out = out.when(test, F.lit(False))
    return out.otherwise(F.lit(True))


def base_failed() -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def rules_from_labels(docs: DataFrame, labels: DataFrame, sample: int = LABELLED_DOCUMENTS) -> list[Rule]:
    """Rules from ``labels`` (doc_id, quality: 0 for poor) of ``docs`` (doc_id, text).

    At most ``sample`` labelled documents are used, drawn by a hash of their id.
    An id labelled both ways counts as good, and of rows that share an id one is used.
    """
    drawn = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
        .groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
        .select("doc_id", "quality", stats_column()("text").alias("s")).select("doc_id", "quality", "s.*")
        .where(~base_failed())
        .select("doc_id", "quality", *(column.alias(name) for name, column in shares().items()))
        .toArrow().sort_by("doc_id")
    )
    values = {name: rows[name].to_numpy() for name in shares()}
    return learn_rules(values, rows["quality"].to_numpy() == 0)


def judge_documents(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``doc_id``, the ``STATS``, ``base_failed`` and ``kept`` of every row of ``docs``.

    Null and empty texts have no words and fail. Other columns are ignored.
    """
    judged = docs.select("doc_id", stats_column()("text").alias("s")).select("doc_id", "s.*")
    return judged.select("doc_id", *STATS, base_failed().alias("base_failed"), (~base_failed() & keep_expression(rules)).alias("kept"))


def keep_good_documents(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns as they are."""
    stats = stats_column()("text")
    judged = docs.select(F.struct(*docs.columns).alias("doc"), stats.alias("stats")).select("doc", "stats.*")
    return judged.where(~base_failed() & keep_expression(rules)).select("doc.*")
