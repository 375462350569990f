"""Which documents the stages of the corpus pipeline keep; the texts and the password are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

from tessera.session import job_dir
from tessera.sources.files import list_names

WORDS = "river stone the of and light paper green window table over under seven small music winter garden".split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    pick, path = random.Random(11), str(tmp_path_factory.mktemp("tables"))
    long = [" ".join(f"{w}{pick.randint(0, 999)}" for w in pick.choices(WORDS, k=120)) for _ in range(30)]
    texts = [*long, long[0], long[0], "too short", long[1] + " password: hunter2hunter2", None]
    spark.createDataFrame([(i, t, "en", "ab"[i % 2]) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_keeps_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda df: sorted(r.doc_id for r in df.collect())
    good = corpus_pipeline.keep_good(spark, docs, folder)
    assert ids(good) == [*range(32), 33]
    single = corpus_pipeline.keep_one_of_each(spark, good, folder)
    assert set(range(30)) <= set(ids(single)) <= {*range(30), 33}
    masked = {r.doc_id: r.text for r in corpus_pipeline.mask_secrets(spark, good, folder).collect()}
    assert "hunter2" not in masked[33] and masked[5] == good.where("doc_id = 5").first().text
    assert set(ids(corpus_pipeline.mix(spark, single, folder))) <= set(ids(single))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns


def test_a_named_job_goes_on_where_it_stopped(spark, folder, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:3], ("stop", stop), stages[4]])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, folder, "one")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*[("stop", stop)] * 3, *stages[3:]])
    packed = corpus_pipeline.run(spark, folder, "one")
    assert packed.count() > 0
    work = job_dir(spark, "corpus", folder) + "/one"
    # Stages that the second run has written and read are gone, and the last result is there.
    assert [bool(list_names(spark, f"{work}/{n}")) for n in range(5)] == [False, False, True, False, True]
