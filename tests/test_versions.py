"""The versioned document store: one complete version at any time, and what changed between versions."""

import pytest

from lectern import schemas
from lectern.plans import store
from lectern.sources.tables import read_store
from lectern.sources.versions import VersionedStore


def docs(spark, *rows):
    return spark.createDataFrame([(key, "a", text, None, True) for key, text in rows], schemas.DOCUMENT)


def held(frame):
    return sorted((r._id, r.title) for r in frame.collect())


def test_readers_keep_the_old_version_until_the_new_one_is_whole(spark, tmp_path, monkeypatch):
    kept = VersionedStore(str(tmp_path))
    assert kept.current(spark) is None
    with pytest.raises(ValueError):
        kept.read(spark)
    assert kept.write(docs(spark, ("x", "1"))) == 0
    reader = kept.read(spark)
    # A writer that stops after writing its files and before the last step.
    with monkeypatch.context() as broken:
        broken.setattr(VersionedStore, "_step", lambda *_: (_ for _ in ()).throw(OSError("writer lost")))
        with pytest.raises(OSError):
            kept.write(docs(spark, ("x", "lost")))
    assert kept.current(spark) == 0 and held(kept.read(spark)) == [("x", "1")]
    assert kept.write(docs(spark, ("x", "2"), ("y", None))) == 1
    assert held(reader) == [("x", "1")] and held(kept.read(spark)) == [("x", "2"), ("y", None)]


def test_an_earlier_version_can_be_taken_back(spark, tmp_path):
    kept = VersionedStore(str(tmp_path))
    for text in "012":
        kept.write(docs(spark, ("x", text)))
    kept.take_back(spark, 1)
    assert kept.current(spark) == 1 and held(kept.read(spark)) == [("x", "1")] and held(kept.read(spark, 2)) == [("x", "2")]
    assert kept.write(docs(spark, ("x", "3"))) == 3 and held(kept.read(spark)) == [("x", "3")]
    with pytest.raises(ValueError):
        kept.take_back(spark, 9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_between_versions(spark, data_dir, tmp_path, folder):
    root = f"{data_dir}/{folder}"
    got = store.version_article_store(spark, root, str(tmp_path)).collect()
    kept = VersionedStore(str(tmp_path))
    versions = [{r._id: tuple(r) for r in kept.read(spark, v).collect()} for v in range(3)]
    assert versions[0] == {r._id: tuple(r) for r in read_store(spark, root).collect()}
    assert kept.current(spark) == 2
    want = set()
    for v in (1, 2):
        before, after = versions[v - 1], versions[v]
        want |= {(v, key, "added") for key in after.keys() - before.keys()} | {(v, key, "removed") for key in before.keys() - after.keys()}
        want |= {(v, key, "replaced") for key in before.keys() & after.keys() if before[key] != after[key]}
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert folder != "odd" or {change for _, _, change in want} >= {"added", "removed"}
