"""Parsing, decoding and auditing of the whole raw topic against a brute-force reading.

The brute-force reading decodes each distinct message with Python's strict UTF-8
codec and reads its first JSON value with the standard library (last
repeated name wins). Python does not read single-quoted JSON, which the
fixed-schema parse accepts, so those few messages are left out of the
parse comparison.
"""

import json
import re

import pyarrow.parquet as pq
import pytest

from lectern.plans import articles, audit

WS = re.compile(r"[ \t\r\n]*")
DECODER = json.JSONDecoder(object_pairs_hook=dict)


def first_value(text):
    rest = text[WS.match(text).end():]
    try:
        return True, DECODER.raw_decode(rest)[0]
    except ValueError:
        return False, None


def field(value):
    if value is None or isinstance(value, str):
        return value
    return ("json", value)


def same(expected, got):
    if isinstance(expected, tuple):
        return got is not None and json.loads(got) == expected[1]
    return expected == got


def brute_force(root):
    messages = {}
    for r in pq.read_table(f"{root}/article_feed.parquet").to_pylist():
        messages[(r["partition"], r["offset"])] = r["value"]
    decoded, parsed, audited, unsure = {}, {}, {}, set()
    for pos, value in messages.items():
        if value is None:
            decoded[pos] = (None, "tombstone")
            continue
        try:
            text = value.decode("utf-8")
        except UnicodeDecodeError:
            decoded[pos] = (None, "bad_utf8")
            continue
        decoded[pos] = (text, None)
        ok, val = first_value(text)
        audited[pos] = val if ok and isinstance(val, dict) else None
        if re.fullmatch(r"[ \t\r\n]*", text):
            continue
        if not ok and "'" in text:
            unsure.add(pos)
            continue
        if ok and isinstance(val, dict):
            elements = [val]
        elif ok and isinstance(val, list) and all(isinstance(x, (dict, type(None))) for x in val):
            elements = val
        else:
            parsed[(*pos, 0)] = (None, None, None, True)
            continue
        for i, el in enumerate(elements):
            el = el or {}
            parsed[(*pos, i)] = (field(el.get("id")), field(el.get("title")), field(el.get("content")), False)
    return decoded, parsed, audited, unsure


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, brute_force(root)


def test_decode_matches_brute_force(spark, case):
    root, (decoded, _, _, _) = case
    got = {(r.partition, r.offset): (r.text, r.error) for r in articles.decode_payloads(spark, root).collect()}
    assert got == decoded


def test_parse_matches_brute_force(spark, case):
    root, (_, parsed, _, unsure) = case
    got = {
        (r.partition, r.offset, r.pos): (r.id, r.title, r.content, r.malformed)
        for r in articles.parse_articles(spark, root).collect()
    }
    got = {k: v for k, v in got.items() if k[:2] not in unsure}
    assert set(got) == set(parsed)
    bad = [k for k in parsed if not all(same(a, b) for a, b in zip(parsed[k], got[k]))]
    assert not bad, bad[:5]


def test_audit_matches_brute_force(spark, case):
    root, (decoded, _, audited, _) = case
    got = {(r.partition, r.offset): r for r in audit.mark_processed_open(spark, root).collect()}
    expected = {k: v for k, v in audited.items() if v is not None}
    assert set(got) == set(expected)
    for k, val in expected.items():
        record = {**{n: v for n, v in val.items() if n != "processed"}, "processed": True}
        assert json.loads(got[k].record) == record
        assert got[k].fields == len(record)
