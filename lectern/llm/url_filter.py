"""Allow or block verdicts for page addresses: host rules first, boosted trees for the rest.

A rule names a host, with all its subdomains, and the start of a path; the
longest fitting rule decides. Addresses that rules decide are also the labelled
examples from which gradient-boosted trees learn to judge the others by how
the address is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
LABELLED_URLS = 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = (
    "url_length", "host_length", "path_length", "depth", "digit_ratio", "entropy", "parameters", "dots", "hyphens",
    "top_suffix_blocked", "site_suffix_blocked",
)

Rule = tuple[str, str, str]  # verdict, host, path


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` (A-Z in lower case) and ``path`` of ``url``; both empty without a ``://``."""
    has = F.coalesce(F.contains(F.col("url"), F.lit("://")), F.lit(False))
    rest = F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.when(has, host).otherwise(""), "path": F.when(has, path).otherwise("")})


def rule_match(rules: Sequence[Rule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits ``host`` and ``path``, else null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        on_host = (F.col("host") == host) | F.endswith(F.col("host"), F.lit(f".{host}"))
        found = F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))
        out = F.when(on_host & F.startswith(F.col("path"), F.lit(path)), found).otherwise(out)
    return out


def lexical_columns() -> dict[str, Column]:
    """What an address looks like, from ``url``, ``host`` and ``path``."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1)).cast("double")
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    letters = F.filter(F.array_distinct(F.split(url, "")), lambda c: c != "")
    return {
        "url_length": size,
        "host_length": F.length("host").cast("double"),
        "path_length": F.length("path").cast("double"),
        "depth": F.regexp_count(F.col("path"), F.lit("/[^/]")).cast("double"),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / size,
        "entropy": F.aggregate(letters, F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c))),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
        "dots": F.regexp_count(F.col("host"), F.lit("[.]")).cast("double"),
        "hyphens": F.regexp_count(F.col("host"), F.lit("-")).cast("double"),
        "top_suffix": F.regexp_extract("host", r"[^.]*$", 0),
        "site_suffix": F.regexp_extract("host", r"[^.]*[.][^.]*$", 0),
    }


class UrlJudge:
    """Boosted trees over lexical features and the share of blocked addresses per host suffix."""

    def __init__(self, suffixes: DataFrame | None, model: PipelineModel | None, usual: str):
        self.suffixes, self.model, self.usual = suffixes, model, usual

    @staticmethod
    def _featured(pages: DataFrame, suffixes: DataFrame) -> DataFrame:
        """``pages`` with all ``FEATURES``; ``suffixes`` has at most two rows per labelled address."""
        out = pages.withColumns(lexical_columns())
        for kind in ("top_suffix", "site_suffix"):
            known = suffixes.where(F.col("kind") == kind).select(F.col("suffix").alias(kind), F.col("blocked").alias(f"{kind}_blocked"))
            out = out.join(F.broadcast(known), kind, "left").fillna(0.5, [f"{kind}_blocked"])
        return out

    @classmethod
    def fit(cls, pages: DataFrame, sample: int = LABELLED_URLS, trees: int = 10, depth: int = 4) -> UrlJudge:
        """Learn from at most ``sample`` pages whose ``verdict`` is set, in the order of a hash of their address.

        With labels of one kind only, that verdict is given to all; without any, ``allow``.
        """
        labelled = (
            pages.where("verdict IS NOT NULL").select("url", "host", "path", (F.col("verdict") == BLOCK).cast("double").alias("label"))
            .orderBy(F.xxhash64("url"), "url").limit(sample).checkpoint()
        )
        kinds = {row["label"] for row in labelled.select("label").distinct().collect()}
        if len(kinds) < 2:
            return cls(None, None, BLOCK if kinds == {1.0} else ALLOW)
        look = lexical_columns()
        parts = [labelled.select(F.lit(kind).alias("kind"), look[kind].alias("suffix"), "label") for kind in ("top_suffix", "site_suffix")]
        # Two made-up halves keep suffixes seen once or twice near the middle.
        rate = (F.sum("label") + 1) / (F.count("*") + 2)
        suffixes = parts[0].union(parts[1]).groupBy("kind", "suffix").agg(rate.alias("blocked")).checkpoint()
        steps = [
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            GBTClassifier(labelCol="label", featuresCol="features", maxIter=trees, maxDepth=depth, seed=1),
        ]
        return cls(suffixes, Pipeline(stages=steps).fit(cls._featured(labelled, suffixes).select("label", *FEATURES)), ALLOW)

    def judge(self, pages: DataFrame) -> DataFrame:
        """``pages`` (url, host, path and others) with ``judged``: allow or block."""
        if self.model is None:
            return pages.withColumn("judged", F.lit(self.usual))
        scored = self.model.transform(self._featured(pages, self.suffixes))
        return scored.select(*pages.columns, F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW).alias("judged"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], sample: int = LABELLED_URLS) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row of ``pages`` (page_id, url).

    Null addresses and those without ``://`` have an empty host and path, fit no
    rule and are judged like any other. Other columns are ignored.
    """
    found = with_host_and_path(pages.select("page_id", "url")).withColumn("found", rule_match(rules))
    ruled = found.select("page_id", "url", "host", "path", "found.rule", "found.verdict")
    judged = UrlJudge.fit(ruled, sample).judge(ruled)
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", "judged").alias("verdict"))
