"""Stages of the corpus pipeline keep the documents' own columns."""

import itertools

import corpus_pipeline


def test_quality_stage_keeps_a_column_named_quality(spark):
    """Made up for the test: sentences of invented words, none of which comes twice."""
    words = ["".join(w) for w in itertools.product("bdfk", "aeiou", "lmnr", "ao")]
    lines = [" ".join(words[i : i + 12]).capitalize() + "." for i in range(0, 156, 12)]
    rows = [(1, "\n".join(lines), 0, "given"), (2, "too short", 0, "other"), (3, None, 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, quality string")
    found = corpus_pipeline.clean_lines(spark, docs, "")
    assert found.columns == docs.columns
    assert [(r.doc_id, r.quality, r.n_chars) for r in found.collect()] == [(1, "given", len("\n".join(lines)))]
