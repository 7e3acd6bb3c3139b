"""The corpus pipeline, stage by stage, on the smallest documents table with a few more rows made up for the test."""

from __future__ import annotations

import corpus_pipeline
from cellwise.llm.common import DOCUMENT_COLUMNS, read_documents, stage_table


def test_every_stage_takes_effect(spark, small_dir):
    docs = read_documents(spark, small_dir).select(*DOCUMENT_COLUMNS)
    longest = docs.where("length(text) between 1000 and 3000").orderBy("doc_id").first()
    words = longest["text"].split(" ")
    near = " ".join([*words[:50], "changed", *words[51:]])
    extra = [(10**9 + i, text, longest["lang"], longest["source"], len(text)) for i, text in enumerate(
        [longest["text"], near, "12345 67890", ""])]
    docs = docs.unionByName(spark.createDataFrame(extra, docs.schema))
    kept, ids = {}, lambda df: {r["doc_id"] for r in df.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_table(stage(spark, docs, small_dir), name)
        kept[name] = ids(docs)
        if name != "bpe":
            assert docs.columns == DOCUMENT_COLUMNS
    added = {row[0] for row in extra}
    assert kept["language_id"] & added == {10**9, 10**9 + 1}
    assert longest["doc_id"] not in kept["exact_dedup"] and 10**9 in kept["exact_dedup"]
    assert len(kept["near_dedup"] & {10**9, 10**9 + 1}) <= 1 and kept["near_dedup"] < kept["exact_dedup"]
    assert kept["mixing"] <= kept["near_dedup"] and kept["bpe"] == kept["mixing"]
    assert docs.where("not round_trip or n_tokens != size(ids)").count() == 0
