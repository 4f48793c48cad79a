"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 32


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    salt_from: Column,
    how: str = "inner",
    buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Join ``big`` to ``small`` (one row per key) with each key spread over ``buckets`` tasks.

    ``big`` rows pick a bucket from a hash of ``salt_from`` (a row identity,
    so retries pick the same bucket); ``small`` is replicated once per
    bucket. A key holding a third of ``big`` is then split ``buckets`` ways.
    """
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(salt_from), F.lit(buckets)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_big.join(salted_small, [*keys, "_salt"], how).drop("_salt")


def article_digest(*cols: str) -> Column:
    """SHA-256 of an unambiguous encoding of string columns (a JSON array).

    Used to compare long texts by value without moving them through a
    shuffle; nulls are encoded distinctly from any string.
    """
    return F.sha2(F.to_json(F.array(*[F.col(c) for c in cols])), 256)
