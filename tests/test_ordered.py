"""Chunked ordered scans against brute force, with chunks small enough to split every group."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from lectern.operators.ordered import number_and_next, offset_chunk, running_max_before, time_chunk
from lectern.operators.topic import offset_gaps

BASE = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def made_up_rows(n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    offsets = rnd.sample(range(5000), n)
    for o in offsets:
        # One hot key holds about a third of the rows.
        key = "hot" if rnd.random() < 0.34 else rnd.choice(["a", "b", "c", None])
        rows.append((rnd.randint(0, 2), o, key, BASE + dt.timedelta(seconds=rnd.randint(0, 100000))))
    return rows


def test_running_max_before(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "partition int, offset long, key string, t timestamp")
    got = running_max_before(df, ["partition", "key"], offset_chunk(F.col("offset"), 64), ["offset"], "t", "prior")
    got = {(r.partition, r.offset): r.prior for r in got.collect()}
    groups = defaultdict(list)
    for p, o, k, t in rows:
        groups[(p, k)].append((o, t))
    want = {}
    for (p, _), items in groups.items():
        best = None
        for o, t in sorted(items):
            want[(p, o)] = best
            best = t if best is None else max(best, t)
    assert {k: (v.replace(tzinfo=dt.timezone.utc) if v else None) for k, v in got.items()} == want


def test_number_and_next(spark):
    rows = made_up_rows(seed=5)
    df = spark.createDataFrame(rows, "partition int, offset long, key string, t timestamp")
    got = number_and_next(
        df.where("key is not null"), ["key"], time_chunk(F.col("t"), 3_600_000_000), ["t", "partition", "offset"], "t", "n", "next_t",
    )
    got = {(r.partition, r.offset): (r.n, r.next_t) for r in got.collect()}
    groups = defaultdict(list)
    for p, o, k, t in rows:
        if k is not None:
            groups[k].append((t, p, o))
    want = {}
    for items in groups.values():
        items.sort()
        for i, (t, p, o) in enumerate(items):
            want[(p, o)] = (i + 1, items[i + 1][0] if i + 1 < len(items) else None)
    norm = {k: (n, t.replace(tzinfo=dt.timezone.utc) if t else None) for k, (n, t) in got.items()}
    assert norm == want


def test_offset_gaps_across_chunks(spark):
    rows = made_up_rows(seed=9)
    df = spark.createDataFrame([(p, o) for p, o, _, _ in rows], "partition int, offset long")
    got = {(r.partition, r.gap_start, r.gap_end, r.size) for r in offset_gaps(df, chunk_size=50).collect()}
    by_p = defaultdict(set)
    for p, o, _, _ in rows:
        by_p[p].add(o)
    want = set()
    for p, offs in by_p.items():
        s = sorted(offs)
        for a, b in zip(s, s[1:]):
            if b - a > 1:
                want.add((p, a + 1, b - 1, b - a - 1))
    assert got == want
