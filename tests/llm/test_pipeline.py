"""Every stage of the corpus pipeline on a small made-up corpus with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, row int, doc string, tilt int"


@pytest.fixture(scope="module")
def corpus():
    random = np.random.default_rng(12)
    some = lambda n: " ".join(random.choice([f"w{i}" for i in range(900)], n))
    plain = [some(60) for _ in range(120)]
    toxic = [f"{some(40)} vile rotten dreadful" for _ in range(60)]  # made-up toxic words
    item = some(12)
    rows = [(i, text) for i, text in enumerate(plain)] + [(500 + i, text) for i, text in enumerate(toxic)]
    rows += [(700, plain[0]), (None, plain[0]), (1, some(50)), (701, f"{some(20)} {item} {some(20)}"), (702, "write to jo@site.org"), (703, None), (704, ""), (None, None)]
    labels = [(i, 0) for i in range(100)] + [(500 + i, 1) for i in range(40)]
    return rows, labels, item


@pytest.fixture
def folder(spark, scratch, corpus):
    rows, labels, item = corpus
    sources = ("s0", "s1", None)
    docs = [(*r, None, sources[i % 3], 1, "clashes", 2) for i, r in enumerate(rows)]
    spark.createDataFrame(docs, DOCS).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_stages(spark, folder, corpus):
    stages = dict(corpus_pipeline.STAGES)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = lambda df: sorted(((r.doc_id, r.text) for r in df.collect()), key=str)
    rows = sorted(corpus[0], key=str)

    def kept(name: str) -> list:
        out = stages[name](spark, docs, folder)
        assert out.columns == docs.columns
        return texts(out)

    assert kept("toxicity") == [r for r in rows if "vile" not in (r[1] or "")]
    assert kept("near duplicates") == [r for r in rows if r not in ((700, corpus[0][0][1]), (None, corpus[0][0][1]))]
    assert kept("benchmark decontamination") == [r for r in rows if r[0] != 701]
    assert kept("personal data") == sorted([(k, t and t.replace("jo@site.org", "[EMAIL]")) for k, t in rows], key=str)
    mixed = stages["source mix"](spark, docs, folder).collect()
    assert [r.position for r in mixed] == sorted(r.position for r in mixed)
    assert {r.doc_id for r in mixed} <= {k for k, text in rows if text}


def test_run_and_empty_tables(spark, folder, tmp_path):
    assert corpus_pipeline.run(spark, folder).count() > 100
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_texts_are_graded_in_small_batches_whoever_reads_them(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mild = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert "EvalPython" not in mild._jdf.queryExecution().toString()
