"""Tables that grow with the corpus don't pass through the driver when near duplicates are sought."""

from __future__ import annotations

from cellwise.llm import near_dedup


def test_no_table_is_broadcast(spark, monkeypatch):
    plans, stage = [], near_dedup.stage_table

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(df, name)

    monkeypatch.setattr(near_dedup, "stage_table", noted)
    # Made-up texts: three that differ in one word, and one of its own.
    words = [f"word{i}" for i in range(60)]
    texts = [" ".join([*words, last]) for last in ("one", "two", "three")] + ["something else altogether"]
    found = near_dedup.find_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert {r.doc_id: r.group_id for r in found.collect()} == {0: 0, 1: 0, 2: 0, 3: 3}
    assert any("SortMergeJoin" in p for p in plans) and not any("BroadcastExchange" in p for p in plans)
