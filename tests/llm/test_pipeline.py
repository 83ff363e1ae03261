"""The pipeline over the smallest tables, stage by stage."""

import corpus_pipeline
from nearscore.llm.common import read_table, stored


def test_stages_keep_columns_and_clean_documents(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, small_dir))
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.6 * counts[0]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert {r["doc_id"] for r in pieces.select("doc_id").collect()} == {r["doc_id"] for r in docs.select("doc_id").collect()}


def test_stages_take_an_empty_table(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0
