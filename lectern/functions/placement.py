"""Partition placement of keyed messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def crc32_partition(key: Column, partitions: int) -> Column:
    """CRC-32 (IEEE) of the key's UTF-8 bytes, unsigned, modulo ``partitions``.

    Spark's ``crc32`` returns the unsigned checksum as a long.
    """
    return F.pmod(F.crc32(key.cast("binary")), F.lit(partitions)).cast("int")
