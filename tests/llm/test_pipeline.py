"""The stages of the corpus pipeline, one after the other."""

import re

import corpus_pipeline


def test_stages_take_effect(spark, documents, no_documents):
    docs = documents
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        if name != "byte-level BPE":
            assert docs.columns == documents.columns
            kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert not {4, 5, 6, 7} & kept["language ID"].keys() and {1, 9, 10, 12} <= kept["language ID"].keys()
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", t) for t in kept["exact dedup"].values()]
    assert len(texts) == len(set(texts))
    assert len({1, 15} & kept["n-gram Jaccard join"].keys()) <= 1
    assert {r.doc_id for r in docs.collect()} == kept["source mixing"].keys()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_documents, "").collect() == []


def test_run_reads_the_table(spark, sf0001):
    assert corpus_pipeline.run(spark, sf0001).where("n_tokens > 0").count() > 100
