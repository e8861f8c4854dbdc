"""From raw documents to packed training sequences.

Each stage takes (spark, docs, dataset folder) and works on all that the one before it
kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.llm import language, packing, quality
from aforo.llm.near_duplicates import group_near_duplicates
from aforo.llm.tables import staged

LEAST_CERTAINTY = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter and those that no labelled language explains better than all others together.

    Where no document has a language label, all that have a letter stay.
    """
    model = language.learn(docs)
    if not model:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_language", language.predict(F.col("text"), model))
    known = (F.col("_language.lang") != language.UNKNOWN) & (F.col("_language.certainty") >= LEAST_CERTAINTY)
    return found.filter(known).drop("_language")


def clean_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that are not running text, and documents that fail as a whole."""
    given = docs.withColumnRenamed("quality", "_quality")  # documents may have a column of that name
    judged = quality.judge(given).filter("quality.kept").withColumn("text", F.col("quality.cleaned"))
    judged = judged.withColumn("n_chars", F.char_length("text").cast("bigint"))
    return judged.select([F.col("_quality").alias(c) if c == "quality" else c for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and all documents without an id."""
    kept = docs.join(group_near_duplicates(docs).filter("kept").select("doc_id"), "doc_id", "left_semi")
    return kept.unionByName(docs.filter("doc_id IS NULL"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode what is left and pack it into sequences of 1024 tokens: a row for each piece of a document."""
    return packing.pack(packing.pieces(docs)).withColumnRenamed("key", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("quality", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
