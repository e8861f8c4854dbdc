"""Columns beside long texts pass through encoding, whatever their names."""

from aforo.llm import encoding


def test_columns_named_like_inner_ones_are_kept(spark):
    text = "a long text made up for the test " * 3000
    rows = [(1, text, "mine", "too"), (2, text, None, ""), (3, "short", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, own string")
    found = encoding.encode(docs)
    assert found.columns == ["doc_id", "digest", "own", "ids"]
    got = {r.doc_id: r for r in found.collect()}
    assert {i: (r.digest, r.own) for i, r in got.items()} == {1: ("mine", "too"), 2: (None, ""), 3: ("x", "y")}
    assert got[1].ids == got[2].ids and len(got[1].ids) == 8 * 3000
    assert [c for c in encoding.encode(docs.select("text")).columns] == ["ids"]
