"""Documents that a store refuses, found one by one."""

import json
import uuid
from contextlib import contextmanager
from types import SimpleNamespace

import pytest

from lectern.plans.articles import append_article_documents
from lectern.sources.refusals import refused
from lectern.streaming import jobs


@pytest.mark.parametrize("bad", [set(), {0}, {6}, {2, 3}, set(range(7))])
def test_refused_documents_are_isolated(bad):
    stored = {}

    def write(documents):
        if any(d["n"] in bad for d in documents):
            raise ValueError("no")
        stored.update((d["n"], d) for d in documents)

    found = list(refused([{"n": n} for n in range(7)], write))
    assert {d["n"] for d, _ in found} == bad and len(found) == len(bad)
    assert set(stored) == set(range(7)) - bad
    assert list(refused([], write)) == []


def test_an_outage_is_no_refusal():
    def write(documents):
        raise ConnectionError("away")

    with pytest.raises(ConnectionError):
        list(refused([{"n": 1}, {"n": 2}], write))


def test_stream_stores_all_but_the_refused_documents(spark, data_dir, tmp_path):
    root, folder = f"{data_dir}/sf0.001", str(tmp_path / "store")
    (tmp_path / "store").mkdir()

    @contextmanager
    def connect():
        # One file of ids per connection; documents without a title are refused.
        ids = []

        def write(documents):
            if any(d["title"] is None for d in documents):
                raise ValueError("title missing")
            ids.extend(d["_id"] for d in documents)

        yield write
        with open(f"{folder}/{uuid.uuid4().hex}.json", "w") as out:
            out.writelines(json.dumps({"_id": i}) + "\n" for i in ids)

    store = SimpleNamespace(connect=connect, read=lambda spark: spark.read.schema("_id string").json(folder))
    found = jobs.isolate_refused_documents(spark, root, store, folder=str(tmp_path / "run")).collect()
    expected = {d["_id"]: d["title"] is not None for d in append_article_documents(spark, root).collect()}
    assert len(found) == len(expected) and dict(found) == expected
    assert set(expected.values()) == {True, False}
    errors = spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path / "run/failures")).select("error").distinct().collect()
    assert [e.error for e in errors] == ["title missing"]
