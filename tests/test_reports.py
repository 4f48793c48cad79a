"""Reports over the raw topic against brute-force computations on the same tables."""

import datetime as dt
import math
import zlib
from collections import Counter, defaultdict

import pytest

from lectern.plans import articles, audit, topic_reports, versions
from tests.brute_force import UTC, first_value, load, text_field


def utc(ts):
    return ts.replace(tzinfo=UTC) if ts is not None and ts.tzinfo is None else ts


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, load(root)


def test_event_time_hourly_counts(spark, feed):
    root, msgs = feed
    want = Counter(
        None if m.event_time is None else m.event_time.replace(minute=0, second=0, microsecond=0) for m in msgs.values()
    )
    got = {utc(r.hour): r.messages for r in audit.event_time_hourly_counts(spark, root).collect()}
    assert got == dict(want)


def delays(msgs):
    out = defaultdict(list)
    for m in msgs.values():
        if m.event_time is not None:
            out[m.partition].append((m.timestamp - m.event_time) / dt.timedelta(seconds=1))
    return out


def test_publish_delay_stats(spark, feed):
    root, msgs = feed
    want = {p: (len(d), min(d), max(d), sum(d) / len(d)) for p, d in delays(msgs).items()}
    got = {r.partition: (r.messages, r.min_delay, r.max_delay, r.mean_delay) for r in audit.publish_delay_stats(spark, root).collect()}
    assert set(got) == set(want)
    for p in want:
        assert got[p][0] == want[p][0]
        assert got[p][1:] == pytest.approx(want[p][1:], rel=1e-9, abs=1e-6)


def test_publish_delay_percentiles_within_rank_error(spark, feed):
    root, msgs = feed
    want = delays(msgs)
    for r in audit.publish_delay_percentiles(spark, root).collect():
        d = sorted(want[r.partition])
        n = len(d)
        assert r.messages == n
        for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(d) if x == value]
            assert ranks, (q, value)
            if n <= 100:
                assert target in ranks
            else:
                assert any(abs(k - target) <= 0.01 * n for k in ranks)


def test_late_messages(spark, feed):
    root, msgs = feed
    want = {
        (m.partition, m.offset)
        for m in msgs.values()
        if m.event_time is not None and m.timestamp - m.event_time > dt.timedelta(hours=1)
    }
    got = {(r.partition, r.offset) for r in audit.late_messages(spark, root).collect()}
    assert got == want


def test_out_of_order_messages(spark, feed):
    root, msgs = feed
    groups = defaultdict(list)
    for m in msgs.values():
        if m.key is not None and m.event_time is not None:
            groups[(m.partition, m.key)].append(m)
    want = {}
    for ms in groups.values():
        prior = None
        for m in sorted(ms, key=lambda x: x.offset):
            if prior is not None and m.event_time < prior:
                want[(m.partition, m.offset)] = prior
            prior = m.event_time if prior is None else max(prior, m.event_time)
    got = {(r.partition, r.offset): utc(r.prior_max) for r in audit.out_of_order_messages(spark, root).collect()}
    assert got == want


def test_payloads_are_not_shuffled_for_their_event_time(spark, data_dir):
    plan = audit.out_of_order_messages(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    assert any("first(event_time#" in line for line in lines)
    assert not any("first(value#" in line or ("Filter" in line and "parseJson" in line) for line in lines)


def records(msgs):
    for m in msgs.values():
        for pos, (i, t, c, bad) in enumerate(m.records):
            yield m, pos, text_field(i), text_field(t), text_field(c), bad


def test_top_and_latest_versions(spark, feed):
    root, msgs = feed
    if any(m.single_quoted for m in msgs.values()):
        pytest.skip("single-quoted messages are outside the brute-force reader")
    rows = [r for r in records(msgs) if r[2] is not None]
    counts = Counter(r[2] for r in rows)
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    got_top = [(r.rank, r.id, r.rows) for r in versions.top_article_ids(spark, root).collect()]
    assert sorted(got_top) == [(i + 1, k, n) for i, (k, n) in enumerate(top)]
    last = {}
    for m, pos, i, t, c, _ in rows:
        order = (m.timestamp, m.partition, m.offset, pos)
        if i not in last or order > last[i][0]:
            last[i] = (order, t, c)
    got = {r.id: (r.versions, utc(r.last_time), r.title, r.content) for r in versions.latest_article_versions(spark, root).collect()}
    assert got == {i: (counts[i], o[0], t, c) for i, (o, t, c) in last.items()}


def test_version_history(spark, feed):
    root, msgs = feed
    if any(m.single_quoted for m in msgs.values()):
        pytest.skip("single-quoted messages are outside the brute-force reader")
    by_id = defaultdict(list)
    for m, pos, i, t, c, _ in records(msgs):
        if i is not None:
            by_id[i].append(((m.timestamp, m.partition, m.offset, pos), t, c))
    want = {}
    for i, vs in by_id.items():
        vs.sort(key=lambda v: v[0])
        for n, (order, t, c) in enumerate(vs):
            nxt = vs[n + 1][0][0] if n + 1 < len(vs) else None
            want[(i, n + 1)] = (order[1], order[2], order[3], order[0], nxt, t, c)
    got = {
        (r.id, r.version): (r.partition, r.offset, r.pos, utc(r.valid_from), utc(r.valid_to), r.title, r.content)
        for r in versions.article_version_history(spark, root).collect()
    }
    assert got == want


def test_approx_distinct_ids(spark, feed):
    root, msgs = feed
    per_day = defaultdict(set)
    for m, _, i, *_ in records(msgs):
        if i is not None:
            per_day[m.timestamp.date()].add(i)
    got = {r.day: r.distinct_ids for r in versions.approx_distinct_article_ids(spark, root).collect()}
    assert set(got) == set(per_day)
    for day, ids in per_day.items():
        if len(ids) < 100:
            assert got[day] == len(ids)
        else:
            assert abs(got[day] - len(ids)) <= 0.05 * len(ids)


def test_heavy_keys(spark, feed):
    root, msgs = feed
    counts = Counter(m.key for m in msgs.values() if m.key is not None)
    n = sum(counts.values())
    got = {r.key: r.messages for r in topic_reports.approx_heavy_keys(spark, root).collect()}
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.001 * n


def test_outcome_summary_and_missing_fields(spark, feed):
    root, msgs = feed
    if any(m.single_quoted for m in msgs.values()):
        pytest.skip("single-quoted messages are outside the brute-force reader")
    outcome = Counter()
    rows = Counter()
    for m in msgs.values():
        if m.value is None:
            o = "tombstone"
        elif m.text is None:
            o = "bad_utf8"
        elif not m.text.strip(" \t\r\n"):
            o = "blank"
        elif not m.records and m.text.strip(" \t\r\n").startswith("["):
            o = "empty_array"
        elif m.records and m.records[0][3]:
            o = "malformed"
        elif m.obj is not None or m.text.lstrip(" \t\r\n").startswith("{"):
            o = "object"
        else:
            o = "array"
        outcome[(m.partition, o)] += 1
        rows[(m.partition, o)] += len(m.records)
    got = {(r.partition, r.outcome): (r.messages, r.rows) for r in articles.message_outcome_summary(spark, root).collect()}
    assert got == {k: (outcome[k], rows[k]) for k in outcome}


def test_partition_placement_is_crc32(spark, feed):
    root, _ = feed
    for r in articles.assign_message_partitions(spark, root).collect():
        assert r.target_partition == zlib.crc32(r.key.encode("utf-8")) % 6


def test_key_payload_mismatch(spark, feed):
    root, msgs = feed
    if any(m.single_quoted for m in msgs.values()):
        pytest.skip("single-quoted messages are outside the brute-force reader")
    want = set()
    for m, pos, i, *_ in records(msgs):
        key = "None" if i is None else i
        if m.key is None or m.key != key.encode("utf-8"):
            want.add((m.partition, m.offset, pos))
    got = {(r.partition, r.offset, r.pos) for r in articles.key_payload_mismatch(spark, root).collect()}
    assert got == want


def json_kind(v):
    if isinstance(v, bool):
        return "booleans"
    if isinstance(v, str):
        return "strings"
    if v is None:
        return "nulls"
    if isinstance(v, dict):
        return "objects"
    if isinstance(v, list):
        return "arrays"
    return "numbers"


def test_open_field_profile(spark, feed):
    root, msgs = feed
    want = {}
    for m in msgs.values():
        if m.obj is None:
            continue
        for name, value in m.obj.items():
            row = want.setdefault(name, Counter())
            row["messages"] += 1
            row[json_kind(value)] += 1
            first = row.get("first_seen")
            row["first_seen"] = m.timestamp if first is None else min(first, m.timestamp)
    kinds = ["messages", "strings", "numbers", "booleans", "nulls", "objects", "arrays"]
    got = {r.field: r for r in audit.open_field_profile(spark, root).collect()}
    assert set(got) == set(want)
    for name, row in want.items():
        assert [getattr(got[name], k) for k in kinds] == [row[k] for k in kinds]
        assert utc(got[name].first_seen) == row["first_seen"]


def test_audit_and_rejects_cover_every_message(spark, feed):
    root, msgs = feed
    accepted = {(r.partition, r.offset) for r in audit.audit_articles(spark, root).collect()}
    rejected = {(r.partition, r.offset): r.error for r in audit.audit_rejects(spark, root).collect()}
    assert not accepted & set(rejected)
    assert accepted | set(rejected) == set(msgs)
    assert accepted == {k for k, m in msgs.items() if m.obj is not None}
    for k, err in rejected.items():
        m = msgs[k]
        assert err == ("tombstone" if m.value is None else "bad_utf8" if m.text is None else "malformed")


def test_arrays_malformed_and_required_fields(spark, feed):
    root, msgs = feed
    arrays, malformed, missing, per_partition = {}, set(), {}, defaultdict(Counter)
    for m in msgs.values():
        if m.text is None:
            continue
        stripped = m.text.lstrip(" \t\r\n")
        if m.records and m.records[0][3]:
            malformed.add((m.partition, m.offset))
        if stripped.startswith("["):
            ok, val = first_value(m.text if '"' in m.text or "'" not in m.text else m.text.replace("'", '"'))
            if ok and isinstance(val, list):
                for pos, rec in enumerate(m.records):
                    arrays[(m.partition, m.offset, pos)] = (*map(text_field, rec[:3]), len(val))
        for pos, (i, t, c, bad) in enumerate(m.records):
            names = [n for n, v in zip(("id", "title", "content"), (i, t, c)) if v is None]
            if names:
                missing[(m.partition, m.offset, pos)] = names
            p = per_partition[m.partition]
            p["rows"] += 1
            p["null_id"] += i is None
            p["null_title"] += t is None
            p["null_content"] += c is None
            p["malformed"] += bad
    got_arrays = {
        (r.partition, r.offset, r.pos): (r.id, r.title, r.content, r.elements)
        for r in articles.expand_article_arrays(spark, root).collect()
    }
    assert got_arrays == arrays
    assert {(r.partition, r.offset) for r in articles.malformed_messages(spark, root).collect()} == malformed
    got_missing = {(r.partition, r.offset, r.pos): r.missing for r in articles.check_required_fields(spark, root).collect()}
    assert got_missing == missing
    got_counts = {r.partition: r.asDict() for r in articles.missing_field_counts(spark, root).collect()}
    assert set(got_counts) == set(per_partition)
    for p, c in per_partition.items():
        assert {k: got_counts[p][k] for k in c} == dict(c)


def test_written_topic_reads_back(spark, feed):
    root, _ = feed
    from lectern.plans.processing import process_articles

    written = articles.write_processed_topic(spark, root).collect()
    assert {r.topic for r in written} == {"ARTICLES_PROCESSED"}
    assert len({(r.partition, r.offset) for r in written}) == len(written)
    got = Counter((bytes(r.key).decode(), bytes(r.value).decode()) for r in written)
    want = Counter((r.key, r.value) for r in process_articles(spark, root).collect())
    assert got == want


def test_commit_anomalies(spark, feed):
    import pyarrow.parquet as pq

    from lectern.plans import offsets

    root, msgs = feed
    first, end = {}, {}
    for p, o in msgs:
        first[p] = min(first.get(p, o), o)
        end[p] = max(end.get(p, o), o) + 1
    commits = {
        (r["group_id"], r["partition"], r["offset"], r["committed_at"])
        for r in pq.read_table(f"{root}/group_offsets.parquet").to_pylist()
    }
    by_group = defaultdict(list)
    for c in commits:
        by_group[(c[0], c[1])].append(c)
    want = {}
    for items in by_group.values():
        prior = None
        for g, p, o, t in sorted(items, key=lambda c: (c[3], c[2])):
            issues = []
            if o == -1:
                issues.append("none")
            if p in end and o > end[p]:
                issues.append("beyond_end")
            if p in first and 0 <= o < first[p]:
                issues.append("before_first")
            if o >= 0 and prior is not None and o < prior:
                issues.append("regressed")
            if issues:
                want[(g, p, o, t)] = issues
            if o >= 0:
                prior = o if prior is None else max(prior, o)
    got = {
        (r.group_id, r.partition, r.offset, utc(r.committed_at)): r.issues
        for r in offsets.commit_anomalies(spark, root).collect()
    }
    assert got == want


def test_flag_key_and_encode_follow_the_parse(spark, feed):
    import json

    root, _ = feed
    parsed = {(r.partition, r.offset, r.pos): r for r in articles.parse_articles(spark, root).collect()}
    flagged = {(r.partition, r.offset, r.pos): r for r in articles.mark_processed(spark, root).collect()}
    keys = {(r.partition, r.offset, r.pos): r.key for r in articles.key_by_article_id(spark, root).collect()}
    values = {(r.partition, r.offset, r.pos): bytes(r.value).decode("utf-8") for r in articles.encode_messages(spark, root).collect()}
    assert set(parsed) == set(flagged) == set(keys) == set(values)
    for k, p in parsed.items():
        f = flagged[k]
        assert (f.id, f.title, f.content, f.processed) == (p.id, p.title, p.content, True)
        assert keys[k] == ("None" if p.id is None else p.id)
        value = json.loads(values[k])
        assert list(value) == ["id", "title", "content", "processed"]
        assert value == {"id": p.id, "title": p.title, "content": p.content, "processed": True}
