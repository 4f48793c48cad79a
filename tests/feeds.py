"""Small envelope tables built inside tests."""

from __future__ import annotations

import datetime as dt

from lectern import schemas

BASE_TIME = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def envelopes(spark, payloads, partition: int = 0, keys=None, first_offset: int = 100, times=None):
    """One message per payload (bytes, text or None) at consecutive offsets."""
    rows = []
    for i, p in enumerate(payloads):
        value = p.encode("utf-8") if isinstance(p, str) else p
        key = keys[i] if keys is not None else b"k"
        key = key.encode("utf-8") if isinstance(key, str) else key
        ts = times[i] if times is not None else BASE_TIME + dt.timedelta(seconds=i)
        rows.append((key, value, schemas.RAW_TOPIC, partition, first_offset + i, ts, 0))
    return spark.createDataFrame(rows, schemas.ENVELOPE)
