"""Token counts of texts without their token ids.

A tokenizer splits text into pre-tokens and each pre-token into pieces on its
own. A text's count is therefore the sum, over its distinct pre-tokens, of
how often each occurs times its number of pieces. Pieces are counted once per
distinct pre-token and task, in a table of bounded size; documents' frequencies are
joined to that table where they are made, so nothing is shuffled.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lectern.llm.byte_tokens import SPLIT_PATTERN

KNOWN_PRE_TOKENS = 400_000


def load_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """A byte-level tokenizer's JSON file, read once and sent to every executor.

    Tokenizers that normalise text or split it otherwise are an error: their
    pre-tokens are not those of ``SPLIT_PATTERN``.
    """
    with open(path, encoding="utf-8") as file:
        text = file.read()
    parts = json.loads(text)
    split = parts["pre_tokenizer"] or {}
    if parts["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return spark.sparkContext.broadcast(text)


class PieceCounts(dict):
    """Pieces per pre-token, each counted once; emptied when it grows past ``limit`` entries."""

    def __init__(self, tokenizer: Tokenizer, limit: int):
        super().__init__()
        self.tokenizer, self.limit = tokenizer, limit

    def __missing__(self, pre_token: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        count = self[pre_token] = len(self.tokenizer.encode(pre_token, add_special_tokens=False).ids)
        return count


def token_count_column(tokenizer_json: Broadcast, known: int = KNOWN_PRE_TOKENS):
    """Arrow function: text -> number of tokens, as the tokenizer gives them without begin or end tokens.

    Null counts as empty. The special strings of the tokenizer's file are one
    token each where they occur, which is the library's default.
    """

    @F.arrow_udf("bigint")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        special = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        cut = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        split, counts = regex.compile(SPLIT_PATTERN), PieceCounts(tokenizer, known)
        for texts in batches:
            out = []
            for text in texts:
                parts = cut.split(text.as_py() or "")
                frequencies = Counter(pre_token for part in parts for pre_token in split.findall(part))
                out.append(len(parts) - 1 + sum(n * counts[pre_token] for pre_token, n in frequencies.items()))
            yield pa.array(out, pa.int64())

    return token_count
