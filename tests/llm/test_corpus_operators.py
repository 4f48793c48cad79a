"""Corpus operators against brute force, round trips and held-out labels; the odd rows are made up for the tests."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lectern.llm import (
    byte_tokens, language_id, near_duplicates, quality_rules, queries, secret_scan, source_mixing, text_stats, token_counts, url_filter,
    vector_search, weak_labels,
)
from lectern.staging import RunTables

VOCABULARY = os.environ.get("TOKENIZER_DIR", "")
ODD_TEXTS = [None, "", " \n\t ", "one", "a<|endoftext|>b", "\u00e9t\u00e9 \u4e2d\u6587 \U0001f600 x\r\n\r\n  y", "word " * 3000, "x" * 5000]


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame(list(zip(ids, texts)), "doc_id bigint, text string")


def sentences(seed, n):
    rnd = random.Random(seed)
    words = [a + b + c for a in "bdkmst" for b in "aeiou" for c in "lnr"]
    return [" ".join(rnd.choice(words) for _ in range(rnd.randint(30, 90))) for _ in range(n)]


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(rows, size):
    """Smallest id reachable per row, by comparing all pairs."""
    sets = [shingles(text, size) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root[find(i)] = find(j)
    low = {}
    for i, (key, _) in enumerate(rows):
        low[find(i)] = min(low.get(find(i), key), key)
    return sorted((key, low[find(i)]) for i, (key, _) in enumerate(rows))


def test_near_duplicates_match_all_pairs(spark):
    rnd, texts = random.Random(7), sentences(1, 40)
    # A chain of edits, where the ends do not resemble each other, and near copies of one text.
    chain = texts[0].split()
    for _ in range(25):
        chain[rnd.randrange(len(chain))] = "changed"
        texts.append(" ".join(chain))
    for _ in range(40):
        words = texts[1].split()
        for _ in range(rnd.randint(0, 3)):
            words[rnd.randrange(len(words))] = f"new{rnd.randint(0, 9)}"
        texts.append(" ".join(words))
    texts += ["a b c d e", "A b C d e f", "a b", "a b", "a  b", *ODD_TEXTS[:4]]
    rows = list(enumerate(texts)) + [(3, texts[4]), (3, texts[4])]
    docs = documents(spark, [t for _, t in rows], [i for i, _ in rows]).withColumns({c: F.lit("clash") for c in ("set_id", "_id", "text_key")})
    with RunTables(spark, "test") as tables:
        got = near_duplicates.near_duplicate_groups(docs, tables, shingle_words=4)
        groups = {(r.component_id, r.doc_id, r.text_key) for r in got.where("n_shingles > 0").collect()}
        assert sorted((r.doc_id, r.component_id) for r in got.collect()) == components(rows, 4)
    with RunTables(spark, "test") as tables:
        kept = near_duplicates.keep_one_of_each_group(docs, tables, shingle_words=4)
        assert kept.columns == docs.columns
        left = [(r.doc_id, r.key) for r in kept.where("text RLIKE '[^ \\\\s]'").select("doc_id", F.xxhash64("text").alias("key")).collect()]
        assert sorted(left) == sorted((i, key) for c, i, key in groups if i == c)


@pytest.mark.skipif(not VOCABULARY, reason="needs TOKENIZER_DIR")
def test_token_counts_and_ids(spark, data_dir):
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    docs = documents(spark, texts)
    path = os.path.join(VOCABULARY, queries.COUNTED_VOCABULARY)
    tokenizer = token_counts.Tokenizer.from_file(path)
    count = token_counts.token_count_column(token_counts.load_tokenizer(spark, path), known=50)
    want = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert {r.doc_id: r.n for r in docs.select("doc_id", count("text").alias("n")).collect()} == want

    ranks = byte_tokens.load_ranks(spark, os.path.join(VOCABULARY, queries.ENCODED_VOCABULARY))
    encoding = byte_tokens.encoding_of(ranks.value)
    encoded = docs.select("doc_id", byte_tokens.encode_column(ranks, piece_chars=40)("text").alias("ids"))
    for row in encoded.select("*", byte_tokens.decode_column(ranks)("ids").alias("back")).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == encoding.encode_ordinary(text)
        assert bytes(row.back) == text.encode()


def test_text_stats():
    rnd = random.Random(3)
    for n in (0, 1, 7, 8, 9, 16, 200):
        words = [rnd.choice("ab") for _ in range(n)]
        windows = [tuple(words[i : i + 8]) for i in range(n - 7)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        assert text_stats.repeated_window_words(np.array([ord(w) for w in words], np.int64)) == len(inside)
    stats = dict(zip(text_stats.STATS, text_stats.text_stats("Ab c#\n \nAb c#\nd\u00e9\n")))
    assert (stats["n_words"], stats["word_chars"], stats["n_symbols"], stats["n_dup_lines"]) == (5, 10, 2, 1)


def test_quality_rules_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    rules = quality_rules.rules_from_labels(docs, labels.where("doc_id % 3 != 0"))
    assert rules and all(str(c) for rule in rules for c in rule)
    judged = quality_rules.judge_documents(docs, rules).join(labels.where("doc_id % 3 = 0"), "doc_id").where("NOT base_failed").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in judged]) > 0.95
    assert quality_rules.keep_good_documents(docs, rules).columns == docs.columns
    assert quality_rules.rules_from_labels(docs, labels.limit(0)) == []


def test_weak_labels_agree_with_hand_labels(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    scored = weak_labels.score_documents(docs).join(spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet"), "doc_id").toPandas()
    assert (scored.kept == (scored.quality == 1)).mean() > 0.95
    assert scored.kept[scored.quality == 1].mean() > 0.97


def test_languages_of_held_out_documents(spark, data_dir):
    found = queries.document_languages(spark, f"{data_dir}/sf0.01").where("held_out")
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang").where("lang IS NOT NULL")
    rows = found.join(truth, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.98
    model = language_id.build_model({"x": "abab abab", "y": "cdcd cdcd"})
    language = language_id.language_column(spark.sparkContext.broadcast(model))
    got = documents(spark, [None, "", "12 ..", "ABAB", "cdc " * 999]).select(language("text")["lang_pred"].alias("p")).collect()
    assert [r.p for r in got] == ["und", "und", "und", "x", "y"]


def test_languages_of_many_scripts_match_plain_parsing(spark):
    # Made-up languages over the letters of five scripts; the last two share all of theirs.
    rnd = random.Random(11)
    letters = {
        "el": range(0x3B1, 0x3C9), "ru": range(0x430, 0x450), "zh": range(0x4E00, 0x5200), "xa": range(0x61, 0x7B), "xb": range(0x61, 0x7B),
    }
    words = {lang: ["".join(chr(rnd.choice(points)) for _ in range(rnd.randint(2, 5))) for _ in range(300)] for lang, points in letters.items()}

    def text(lang, n):
        return " ".join(rnd.choice(words[lang]) for _ in range(n))

    samples = {lang: text(lang, 1500) for lang in letters}
    model = language_id.build_model(samples)
    asked = [(lang, text(lang, 30)) for lang in letters for _ in range(20)]

    def phrases(part, known):
        count, held = 1, ""
        for c in part:
            if held + c in known:
                held += c
            else:
                count, held = count + 1, c if c in known else ""
        return count

    for (lang, part), found in zip(asked, language_id.phrase_counts([t for _, t in asked], model)):
        pieces = [part[i : i + language_id.SEGMENT] for i in range(0, len(part), language_id.SEGMENT)]
        assert (found * len(part)).round().tolist() == [sum(phrases(p, samples[name]) for p in pieces) for name in model.languages]
        assert model.languages[found.argmin()] == lang


def test_short_texts_at_the_threshold_are_linked(spark):
    # Made-up pairs that share exactly four fifths of their one-word shingles.
    rnd, rows = random.Random(2), []
    for k in range(3000):
        n = rnd.choice([1, 2, 3, 6, 10])
        common, own = [f"c{k}w{i}" for i in range(4 * n)], [f"o{k}w{i}" for i in range(n)]
        rows += [(2 * k, " ".join(common)), (2 * k + 1, " ".join(common + own))]
    with RunTables(spark, "test") as tables:
        got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), tables, shingle_words=1).collect()
    lost = [r.doc_id for r in got if r.component_id != r.doc_id // 2 * 2]
    assert lost == []


def test_mixing_shuffles_documents_twice_at_most(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), (F.col("id") % 3).cast("string").alias("source"), F.lit("long text").alias("text"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with RunTables(spark, "test") as tables:
            plan = source_mixing.mix_sources(docs, tables).orderBy("mix_slot")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Below an exchange of documents lies a row that carries them as one column.
    lines = plan.splitlines()
    moved = [i for i, line in enumerate(lines) if "Exchange" in line and "Broadcast" not in line and "doc#" in "".join(lines[i + 1 : i + 2])]
    assert len(moved) <= 2


def test_training_text_of_languages_made_up_of_copies(spark):
    # Made-up languages: each has ten texts under one long header, and 500 copies of each text.
    texts = [(lang, "header " * 100 + f"{lang}{k} " * 1000) for lang in ("xa", "xb", "xc", "xd") for k in range(10)]
    docs = spark.createDataFrame(texts, "lang string, text string").crossJoin(spark.range(500)).drop("id")
    learned = language_id.labelled_text(docs)
    assert sorted(learned) == ["xa", "xb", "xc", "xd"]
    for lang, text in learned.items():
        assert 29_000 < len(text) < 31_000
        assert all(f"{lang}{k} " in text for k in range(10))


@pytest.mark.parametrize("weights", [None, {"big": 0.5, "mid": 0.3, "small": 0.2}])
def test_mixing_keeps_to_weights(spark, weights):
    rows = [(i, "big" if i % 3 == 0 else "mid" if i % 3 == 1 else None if i % 50 == 2 else "small") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string").withColumn("slot", F.lit("clash"))
    with RunTables(spark, "test") as tables:
        mixed = source_mixing.mix_sources(docs, tables, weights, block=4, period=40).toPandas()
        quota = {r.source: r.quota / r.period for r in spark.read.parquet(tables.path("slots")).select("source", "quota", "period").distinct().collect()}
    assert sorted(mixed.doc_id) == list(range(3000)) and not mixed.duplicated(["mix_slot", "mix_place"]).any()
    named = mixed.assign(source=mixed.source.where(mixed.source.notna(), None)).astype({"source": object})
    blocks = named.drop_duplicates("mix_slot").sort_values("mix_slot")
    first_end = named.groupby("source", dropna=False).mix_slot.max().min()
    taken = dict.fromkeys(quota, 0)
    for at, (slot, source) in enumerate(zip(blocks.mix_slot, blocks.source)):
        if slot > first_end:
            break
        taken[source if isinstance(source, str) else None] += 1
        assert slot == at and all(abs(taken[s] - (at + 1) * quota[s]) < 1 for s in quota)


def test_many_secrets_in_one_text_are_masked_in_place(spark):
    # Made-up credentials, also overlapping ones, among words of several bytes a character.
    parts = [f"\u00e9t\u00e9 {i} \U0001f600 token={'0a1b2c3d' * 4} password=pw{i:06d} " for i in range(3000)]
    docs = spark.createDataFrame([("".join(parts),), ("clean",), ("",), (None,)], "text string")
    masked = secret_scan.mask_secrets(docs, [0.0] * secret_scan.SIZE**2)
    expected = "".join(f"\u00e9t\u00e9 {i} \U0001f600 [secret] [secret] " for i in range(3000))
    assert [r.text for r in masked.collect()] == [expected, "clean", "", None]


def test_model_adds_only_tokens_that_no_fixed_pattern_covers(spark):
    # Made-up credentials. Every pair counts for the random side, so each long token is one.
    text = "api_key=AbCdEfGhIjKlMnOpQrStUv " + "0a" * 12 + " QwErTyUiOpAsDfGhJkLz short"
    found = secret_scan.with_secret_spans(spark.createDataFrame([(text,)], "text string"), [1.0] * secret_scan.SIZE**2)
    assert [(s.kind, text[s.start : s.end]) for s in found.first().spans] == [
        ("assign", "api_key=AbCdEfGhIjKlMnOpQrStUv"), ("hex", "0a" * 12), ("random", "QwErTyUiOpAsDfGhJkLz"),
    ]


def test_secret_spans_match_a_plain_scan(spark, data_dir):
    # Made-up credentials.
    texts = ODD_TEXTS + [
        "secret=token:abcdefgh1", 'API_KEY: "abcdef" passwd=abc', "AKIAAKIA" + "Z9" * 8, "\U0001f600 password = " + "0a" * 13 + " " + "f" * 24,
        "key kJ8zQ1xV7pR3wT9yB5nM2cL6 end",
    ]
    docs = documents(spark, texts).union(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text"))
    ratios = secret_scan.learn_log_ratios(secret_scan.training_strings(docs))
    found = secret_scan.with_secret_spans(docs, ratios)
    kinds = [("assign", re.compile(secret_scan.ASSIGN, re.A), 2, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]
    for row in found.select("text", secret_scan.spans_text(F.col("base_spans")).alias("s"), "spans").collect():
        want = sorted((m.start(), k, f"{n}:{m.start()}:{m.end()}") for k, (n, p, g, least) in enumerate(kinds) for m in p.finditer(row.text or "") if len(m[g]) >= least)
        assert row.s == ",".join(w[2] for w in want)
        assert len(row.spans) >= len(want)
    masked = secret_scan.mask_secrets(docs, ratios)
    assert masked.columns == docs.columns
    assert masked.where("text RLIKE '[0-9a-f]{24,}'").count() == 0


def test_url_rules(spark):
    urls = [None, "", "no host", "http://A.example.COM/en/x?y://z/", "https://www.example.com/en/1", "x://net/fr/#a", "x://notnet/fr/", "x://b.net/es"]
    pages = url_filter.with_host_and_path(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"))
    got = [(r.host, r.path, r.rule) for r in pages.select("host", "path", url_filter.rule_match(queries.URL_RULES)["rule"].alias("rule")).collect()]
    assert got == [
        ("", "", None), ("", "", None), ("", "", None), ("a.example.com", "/en/x", "example.com/en/"),
        ("www.example.com", "/en/1", "www.example.com/en/"), ("net", "/fr/", "net/fr/"), ("notnet", "/fr/", None), ("b.net", "/es", None),
    ]


def test_nearest_vectors_match_all_scores(spark):
    rnd = np.random.default_rng(5)
    x = rnd.normal(size=(400, 6)).round(1)
    x[100:160] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [1.0, 2.0]), (None, x[0].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    with RunTables(spark, "test") as tables:
        got = vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0 OR vec_id = 903"), tables, block=64).collect()
    v = np.floor(256 * x).astype(int)
    want = {(q, rank + 1, int(i), int(v[i] @ v[q])) for q in range(0, 400, 50) for rank, i in enumerate([i for i in np.lexsort((np.arange(400), -(v @ v[q]))) if i != q][:5])}
    assert {tuple(r) for r in got} == want
