"""Byte-level BPE token ids of texts by a local rank file, and the bytes of token ids.

Long texts are encoded in pieces, so that memory follows the piece and not the
text. A piece ends between a letter and a space, where every split pattern of
this family ends a match, so the ids are those of the whole text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Split pattern of the rank files: contractions, then letters, digits or signs with an optional space before, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 100_000


def load_ranks(spark: SparkSession, path: str) -> Broadcast:
    """The rank file (a base64 token and its id per line), read once and sent to every executor."""
    with open(path, "rb") as lines:
        return spark.sparkContext.broadcast(lines.read())


def encoding_of(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in parts of ``size`` characters or more, each cut between a letter and a space."""
    start = 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while cut > 0 and not text[cut - 1].isalpha():
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def encode_column(ranks: Broadcast, pattern: str = SPLIT_PATTERN, piece_chars: int = PIECE_CHARS):
    """Arrow function: text -> token ids. Null counts as empty; special strings are ordinary text."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = encoding_of(ranks.value, pattern)
        for texts in batches:
            out = [np.empty(0, np.int32)]
            for text in texts:
                ids = [encoding.encode_to_numpy(p, disallowed_special=()) for p in pieces(text.as_py() or "", piece_chars)]
                out.append(np.concatenate(ids).astype(np.int32))
            yield pa.ListArray.from_arrays(np.cumsum([len(ids) for ids in out], dtype=np.int32), np.concatenate(out))

    return encode


def decode_column(ranks: Broadcast):
    """Arrow function: token ids -> the bytes they stand for (null for null ids)."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = encoding_of(ranks.value)
        for lists in batches:
            texts = [encoding.decode_bytes(ids.values.to_numpy().tolist()) if ids.is_valid else None for ids in lists]
            yield pa.array(texts, pa.binary())

    return decode
