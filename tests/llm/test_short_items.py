"""Benchmark items too short to allow edits."""

from __future__ import annotations

from waterline.llm import decontamination


def test_short_items_are_found_unchanged_as_whole_words(spark):
    texts = ["He asked: what is the capital of France? Paris.", "What is the capital of Francey", "What was the capital of France?",
             "what is the capital of france", "Somewhat is the capital of France", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, "What is the capital of France?"), (8, "capital of")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits): texts[r.doc_id][r.start:r.end] for r in
             decontamination.benchmark_leaks(docs, items).collect()}
    assert found == {(0, 7, 0): "what is the capital of France", (3, 7, 0): texts[3]}
    assert {r.doc_id for r in decontamination.without_leaks(docs, items).collect()} == {1, 2, 4, 5}
