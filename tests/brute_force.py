"""A brute-force, single-process reading of the raw topic dump, for tests.

It follows the documented semantics directly on Python values: strict
UTF-8, the first JSON value of the text, last repeated name winning.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from dataclasses import dataclass, field

import pyarrow.parquet as pq

WS = re.compile(r"[ \t\r\n]*")
DECODER = json.JSONDecoder(object_pairs_hook=dict)
ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(?:Z|\+00:00)?")
UTC = dt.timezone.utc


def first_value(text):
    rest = text[WS.match(text).end():]
    try:
        return True, DECODER.raw_decode(rest)[0]
    except ValueError:
        return False, None


def event_time(obj):
    v = obj.get("timestamp")
    if isinstance(v, str):
        m = ISO.fullmatch(v)
        if not m:
            return None
        y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
        frac = int((m.group(7) or "0").ljust(6, "0"))
        try:
            return dt.datetime(y, mo, d, h, mi, s, frac, tzinfo=UTC)
        except ValueError:
            return None
    if isinstance(v, int) and not isinstance(v, bool):
        try:
            return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=v)
        except OverflowError:
            return None
    return None


@dataclass
class Message:
    partition: int
    offset: int
    key: bytes | None
    value: bytes | None
    timestamp: dt.datetime
    text: str | None = None
    obj: dict | None = None
    event_time: dt.datetime | None = None
    records: list = field(default_factory=list)
    single_quoted: bool = False


def load(root: str) -> dict[tuple[int, int], Message]:
    out = {}
    for r in pq.read_table(f"{root}/article_feed.parquet").to_pylist():
        m = Message(r["partition"], r["offset"], r["key"], r["value"], r["timestamp"])
        out[(m.partition, m.offset)] = m
    for m in out.values():
        if m.value is None:
            continue
        try:
            m.text = m.value.decode("utf-8")
        except UnicodeDecodeError:
            continue
        ok, val = first_value(m.text)
        if ok and isinstance(val, dict):
            m.obj = val
            m.event_time = event_time(val)
        if re.fullmatch(r"[ \t\r\n]*", m.text):
            continue
        if not ok and "'" in m.text and '"' not in m.text:
            # The fixed-schema reader also takes single-quoted JSON.
            ok, val = first_value(m.text.replace("'", '"'))
        if not ok and "'" in m.text:
            m.single_quoted = True
            continue
        if ok and isinstance(val, dict):
            elements = [val]
        elif ok and isinstance(val, list) and all(isinstance(x, (dict, type(None))) for x in val):
            elements = val
        else:
            m.records = [(None, None, None, True)]
            continue
        m.records = [((el or {}).get("id"), (el or {}).get("title"), (el or {}).get("content"), False) for el in elements]
    return out


def text_field(v):
    """A parsed field as the fixed schema gives it, for fields that are strings or null."""
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
