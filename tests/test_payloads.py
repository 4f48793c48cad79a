"""Edge payloads through the fixed-schema parse and the open-schema audit."""

import json

import pytest

from lectern import configure
from lectern.operators import articles as ops
from lectern.operators import open_records as opn
from lectern.operators.messages import decode_payloads
from tests.feeds import envelopes

# Payloads made up for the test, deliberately broken ones (invalid UTF-8, truncated JSON)
# included: (payload, parsed rows [id, title, content, malformed], audit record or None).
CASES = {
    "complete": ('{"id":"a","title":"t","content":"c"}', [["a", "t", "c", False]], {"id": "a", "title": "t", "content": "c"}),
    "extra_field": ('{"id":"a","timestamp":"2024-01-01T00:00:00"}', [["a", None, None, False]], {"id": "a", "timestamp": "2024-01-01T00:00:00"}),
    "missing_id": ('{"title":"t"}', [[None, "t", None, False]], {"title": "t"}),
    "null_id": ('{"id":null}', [[None, None, None, False]], {"id": None}),
    "empty_id": ('{"id":""}', [["", None, None, False]], {"id": ""}),
    "upper_case": ('{"ID":"a"}', [[None, None, None, False]], {"ID": "a"}),
    "non_strings": ('{"id":7,"title":true,"content":1.50}', [["7", "true", "1.5", False]], {"id": 7, "title": True, "content": 1.5}),
    "nested": ('{"content":{"x": [1, 2]}}', [[None, None, '{"x":[1,2]}', False]], {"content": {"x": [1, 2]}}),
    "flag_present": ('{"id":"a","processed":false}', [["a", None, None, False]], {"id": "a"}),
    "repeated_key": ('{"id":"a","id":"b"}', [["b", None, None, False]], {"id": "b"}),
    "non_ascii": ('{"id":"é😀"}', [["é😀", None, None, False]], {"id": "é😀"}),
    "empty_object": ("{}", [[None, None, None, False]], {}),
    "array": ('[{"id":"a"},{"id":"b"}]', [["a", None, None, False], ["b", None, None, False]], None),
    "empty_array": ("[]", [], None),
    "array_scalar": ('[{"id":"a"},3]', [[None, None, None, True]], None),
    "array_null": ('[{"id":"a"},null]', [["a", None, None, False], [None, None, None, False]], None),
    "nested_array": ('[[{"id":"a"}]]', [[None, None, None, True]], None),
    "not_json": ("not json", [[None, None, None, True]], None),
    "truncated": ('{"id":"a","title":', [[None, None, None, True]], None),
    "bare_scalar": ("42", [[None, None, None, True]], None),
    "json_null": ("null", [[None, None, None, True]], None),
    "single_quotes": ("{'id':'a'}", [["a", None, None, False]], None),
    "two_objects": ('{"id":"a"} {"id":"b"}', [["a", None, None, False]], {"id": "a"}),
    "leading_space": (' \n\t{"id":"a"}', [["a", None, None, False]], {"id": "a"}),
    "no_break_space": (' {"id":"a"}', [[None, None, None, True]], None),
    "only_no_break_space": (" ", [[None, None, None, True]], None),
    "pretty": ('{\n  "id": "a",\n  "title": " t "\n}', [["a", " t ", None, False]], {"id": "a", "title": " t "}),
    "escaped": ('{"id":"\\u00e9\\n"}', [["é\n", None, None, False]], {"id": "é\n"}),
    "byte_order_mark": ('﻿{"id":"a"}', [[None, None, None, True]], None),
    "empty": ("", [], None),
    "blank": (" \n\t\r", [], None),
    "invalid_utf8": (bytes.fromhex("7B226964223A22FF227D"), None, None),
    "overlong": (bytes.fromhex("C0AF"), None, None),
    "surrogate": (bytes.fromhex("EDA080"), None, None),
    "tombstone": (None, None, None),
}

NAMES = sorted(CASES)


@pytest.fixture(scope="module")
def feed(spark):
    configure(spark)
    return envelopes(spark, [CASES[n][0] for n in NAMES])


def offset_of(name):
    return 100 + NAMES.index(name)


@pytest.fixture(scope="module")
def parsed(feed):
    rows = ops.parse_articles(decode_payloads(feed)).collect()
    out = {}
    for r in rows:
        out.setdefault(r.offset, []).append((r.pos, [r.id, r.title, r.content, r.malformed]))
    return {k: [v for _, v in sorted(vs)] for k, vs in out.items()}


@pytest.fixture(scope="module")
def audited(feed):
    opened = opn.with_open_fields(decode_payloads(feed))
    records = {r.offset: r for r in opn.audit_records(opened).collect()}
    rejects = {r.offset: r.error for r in opn.audit_rejects(opened).collect()}
    return records, rejects


@pytest.mark.parametrize("name", NAMES)
def test_fixed_schema_parse(parsed, name):
    expected = CASES[name][1]
    assert parsed.get(offset_of(name), []) == (expected or [])


@pytest.mark.parametrize("name", NAMES)
def test_open_schema_audit(audited, name):
    records, rejects = audited
    payload, _, expected = CASES[name]
    off = offset_of(name)
    if expected is None:
        assert off not in records
        reason = "tombstone" if payload is None else "bad_utf8" if CASES[name][1] is None else "malformed"
        assert rejects[off] == reason
    else:
        assert off not in rejects
        assert json.loads(records[off].processed_json) == {**expected, "processed": True}
        assert records[off].received == payload


def test_each_message_is_audited_or_rejected(audited):
    records, rejects = audited
    assert set(records) | set(rejects) == {offset_of(n) for n in NAMES}
    assert not set(records) & set(rejects)


def test_processed_value_and_key(spark, feed):
    rows = ops.to_messages(ops.mark_processed(ops.parse_articles(decode_payloads(feed)))).collect()
    by_offset = {(r.offset, r.pos): r for r in rows}
    null_id = by_offset[(offset_of("missing_id"), 0)]
    assert null_id.key == "None"
    assert json.loads(null_id.value) == {"id": None, "title": "t", "content": None, "processed": True}
    assert list(json.loads(null_id.value)) == ["id", "title", "content", "processed"]
    assert by_offset[(offset_of("empty_id"), 0)].key == ""
    flagged = json.loads(by_offset[(offset_of("flag_present"), 0)].value)
    assert flagged["processed"] is True


def test_check_required_reports_only(feed):
    rows = ops.check_required(ops.parse_articles(decode_payloads(feed))).collect()
    missing = {(r.offset, r.pos): r.missing for r in rows}
    assert missing[(offset_of("missing_id"), 0)] == ["id", "content"]
    assert (offset_of("complete"), 0) not in missing
    assert missing[(offset_of("empty_id"), 0)] == ["title", "content"]


def test_flagging_twice_is_flagging_once(feed):
    once = ops.mark_processed(ops.parse_articles(decode_payloads(feed)))
    twice = ops.mark_processed(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
