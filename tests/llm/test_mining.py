"""Collocations, hard negatives and repeated passages against brute force; all texts and vectors are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lectern.llm import hard_negatives, phrase_mining, queries, repeated_passages
from lectern.llm.word_arrays import Words
from lectern.staging import RunTables

ODD_TEXTS = [None, "", " \n\t ", "x " * 70, "x " * 21, "a b " * 30, "été 中文 \U0001f600 A.b\x0bc d", "w" * 5000]


def repeated(rows, window):
    """(words, removed, kept text) per id, window by window."""
    seen, out = set(), {}
    for key, text in sorted(rows, key=lambda row: row[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            found = tuple(words[i : i + window])
            if found in seen:
                gone[i : i + window] = [True] * window
            seen.add(found)
        out[key] = len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)
    return out


@pytest.mark.parametrize("window, anchor", [(20, 8), (6, 3)])
def test_repeated_passages_match_a_scan_of_all_windows(spark, window, anchor):
    rnd = random.Random(window)

    def text(n, letters):
        return " ".join(rnd.choice(letters) for _ in range(n))

    passages = [text(rnd.randint(5, 60), "abcdefghijklmnop") for _ in range(12)]
    rows = list(enumerate(ODD_TEXTS))
    for i in range(len(rows), 200):
        parts = [rnd.choice([rnd.choice(passages), text(rnd.randint(1, 15), "abcdefghijklmnop"), text(rnd.randint(1, 40), "ab")]) for _ in range(rnd.randint(1, 9))]
        rows.append((i, "\n".join(parts)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("version", F.lit("clash")).repartition(5)
    with RunTables(spark, "test") as tables:
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeated_passages.without_repeats(docs, tables, window=window, anchor=anchor).collect()}
    want = repeated(rows, window)
    assert got == want and sum(removed for _, removed, _ in want.values()) > 1000


def test_repeated_passages_of_rows_that_share_an_id(spark):
    passage = " ".join(f"w{k}" for k in range(40))
    rows = [(None, passage), (None, passage), (1, passage), (1, passage), (1, "x " + passage), (2, passage)]
    with RunTables(spark, "test") as tables:
        got = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"), tables).collect()
    left = sorted((r.doc_id or 0, r.n_words - r.n_removed) for r in got)
    # Rows without an id stay whole. Of those with id 1 one text comes first, whichever hash is smaller.
    assert left in ([(0, 40), (0, 40), (1, 1), (1, 40), (1, 40), (2, 0)], [(0, 40), (0, 40), (1, 0), (1, 0), (1, 41), (2, 0)])


def collocations(rows, least, top, longest=5):
    counts, total, out = defaultdict(Counter), Counter(), set()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for i in range(len(words)) for n in range(1, longest + 1) if i + n <= len(words))
    for lang, of in counts.items():
        found = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in found.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    around[p[i : i + n]] = max(around[p[i : i + n]], a)
        ranked = []
        for p, a in found.items():
            score, k = min((1000 * a * total[lang] // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
            if around[p] < a:
                ranked.append((-score, -a, " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return out


@pytest.mark.parametrize("trie", [{}, {"entries": 500, "burst": 10}], ids=["roomy", "spilling"])
def test_collocations_match_plain_counts(spark, trie):
    rnd = random.Random(5)
    words = [a + b for a in "bdkmst" for b in "aeiou"]
    phrases = ["New York", "in the end, of all", "ba be bi bo bu", "xé y z", "a?b"]
    texts = [" ".join(rnd.choice(words + phrases) for _ in range(rnd.randint(1, 200))) for _ in range(300)]
    rows = [(rnd.choice(["en", "de", None]), text) for text in texts + ODD_TEXTS * 3]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("n", F.lit("clash"))
    with RunTables(spark, "test") as tables:
        got = [tuple(r) for r in phrase_mining.collocations(docs, tables, least=8, top=150, **trie).collect()]
    assert len(got) == len(set(got)) and set(got) == collocations(rows, 8, 150)


def test_scores_of_large_counts_are_exact(spark):
    a, n, l, r = 9_007_199_254_740_993, 90_071_992_547_409_931, 9_007_199_254_740_995, 9_007_199_254_740_997
    row = spark.createDataFrame([(a, n, l, r)], "a bigint, n bigint, l bigint, r bigint").select(phrase_mining.score_column().alias("score")).first()
    assert row.score == 1000 * a * n // (l * r)


def test_hard_negatives_match_all_scores(spark):
    rnd = np.random.default_rng(3)
    x = rnd.normal(size=(900, 6)).round(1)
    x[200:260] = x[200]
    labels = rnd.integers(0, 3, 900)
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(x, labels))]
    rows += [(1000, None, 1), (1100, [None] * 6, 1), (1200, [float("nan")] * 6, 1), (1300, [1.0, 2.0], 1), (1400, x[0].tolist(), None), (None, x[0].tolist(), 1)]
    vectors = spark.createDataFrame(rows + rows[:50], "vec_id bigint, embedding array<double>, label int").withColumn("v", F.lit("clash"))
    with RunTables(spark, "test") as tables:
        got = hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 100 = 0"), tables, block=128).collect()
    v = np.floor(256 * x).astype(int)
    want = set()
    for a in range(0, 900, 100):
        scores = v @ v[a]
        order = np.lexsort((np.arange(900), -scores))
        for p in [i for i in order if i != a and labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:5]
            want |= {(a, int(p), rank, int(i), int(scores[p]), int(scores[i])) for rank, i in enumerate(near, 1)}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_words_of_a_batch():
    texts = ["zero", "ab  c", None, "", "AB.c\n", "é"]
    for array in (pa.array(texts)[1:], pa.array(texts[1:])):
        words = Words(array, b".", folded=True)
        assert words.sizes.tolist() == [2, 0, 0, 2, 1]
        hashes = words.hashes().tolist()
        assert hashes[:2] == hashes[2:4] and len(set(hashes)) == 3


def test_empty_tables_give_no_rows(spark, data_dir, tmp_path):
    for name in ("documents", "embeddings"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert queries.document_collocations(spark, str(tmp_path)).collect() == []
    assert queries.documents_without_repeats(spark, str(tmp_path)).collect() == []
    assert queries.hard_negatives_of_every_100th(spark.read.parquet(f"{tmp_path}/embeddings.parquet")).collect() == []
