"""Hot groups: results stay exact when one key holds about a third of all rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

from lectern.operators import outbox as outbox_ops
from lectern.operators import sketches
from lectern.operators.versions import history
from lectern.schemas import OUTBOX

BASE = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def made_up_outbox(n=6000, seed=11):
    """Outbox rows made up for the test: one article re-submitted about a third of the time."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        if rnd.random() < 0.34:
            art = ("article-1", "Hot title", "Hot content")
        else:
            k = rnd.randint(2, 300)
            art = (f"article-{k}", f"title {k % 7}", f"content {k % 5}")
        rows.append((i + 1, *art, BASE + dt.timedelta(seconds=i), None, None))
    return rows


def test_duplicate_submissions_with_a_hot_article(spark):
    rows = made_up_outbox()
    df = spark.createDataFrame(rows, OUTBOX)
    got = {r.outbox_id: r.first_outbox_id for r in outbox_ops.duplicate_submissions(df).collect()}
    first = {}
    want = {}
    for oid, i, t, c, *_ in rows:
        if (i, t, c) in first:
            want[oid] = first[(i, t, c)]
        else:
            first[(i, t, c)] = oid
    assert got == want


def test_heavy_keys_with_a_hot_key(spark):
    rnd = random.Random(5)
    keys = [b"hot" if rnd.random() < 0.34 else f"k{rnd.randint(0, 400)}".encode() for _ in range(20000)]
    df = spark.createDataFrame([(k,) for k in keys], "key binary").repartition(7)
    counts = Counter(keys)
    n = len(keys)
    got = {bytes(r.key): r.messages for r in sketches.heavy_keys(df).collect()}
    assert b"hot" in got
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.001 * n


def test_history_of_a_hot_article(spark):
    rnd = random.Random(8)
    rows = []
    for i in range(5000):
        art = "article-1" if rnd.random() < 0.34 else f"article-{rnd.randint(2, 50)}"
        rows.append((art, BASE + dt.timedelta(minutes=rnd.randint(0, 20000)), rnd.randint(0, 3), i, 0, "t", "c"))
    df = spark.createDataFrame(rows, "id string, timestamp timestamp, partition int, offset long, pos int, title string, content string")
    got = {(r.id, r.version): (r.offset, r.valid_to) for r in history(df, chunk_micros=3_600_000_000).collect()}
    by_id = defaultdict(list)
    for art, ts, p, o, pos, *_ in rows:
        by_id[art].append((ts, p, o, pos))
    want = {}
    for art, vs in by_id.items():
        vs.sort()
        for k, v in enumerate(vs):
            want[(art, k + 1)] = (v[2], vs[k + 1][0] if k + 1 < len(vs) else None)
    norm = {k: (o, t.replace(tzinfo=dt.timezone.utc) if t else None) for k, (o, t) in got.items()}
    assert norm == want
