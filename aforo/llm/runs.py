"""Corpus jobs as functions of (spark, dataset folder).

Each reads whole tables, one Parquet file or folder per table, and returns one row
per document or page.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.llm import encoding, language, packing, quality, simhash, token_files, toxicity, urls, vector_codes, warc
from aforo.llm.near_duplicates import group_near_duplicates
from aforo.llm.tables import staged
from aforo.session import scratch_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _held_out(key: str = "doc_id") -> Column:
    """A fifth of all documents, fixed by their id, from which no model learns labels."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def identify_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score."""
    docs = _table(spark, root, "documents")
    model = language.learn(docs.filter(~_held_out()))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group of near copies of every document: doc_id, n_shingles, component_id, kept."""
    return group_near_duplicates(_table(spark, root, "documents"))


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every document's ids and the text they decode to, as digests: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    coded = encoding.encode(_table(spark, root, "documents").select("doc_id", "text"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(encoding.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in sequences of 1024 tokens:
    doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    return packing.pack(packing.pieces(_table(spark, root, "documents"))).withColumnRenamed("key", "doc_id")


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted, and the offending spans."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    labels = _table(spark, root, "labels").select("doc_id", "toxic").filter(~_held_out())
    field = toxicity.learn(docs, labels)
    return docs.select("doc_id", _held_out().alias("held_out"), toxicity.score(F.col("text"), field).alias("found")).select(
        "doc_id",
        "held_out",
        "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        "found.spans",
    )


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept."""
    judged = quality.judge(_table(spark, root, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "quality.*").drop("cleaned")


URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's URL: page_id, host, path, rule, verdict, score."""
    return urls.judge(_table(spark, root, "pages").select("page_id", "url"), URL_RULES)


def write_token_matrices(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into token matrices, written under the checkpoint folder, and list every piece there:
    doc_id, piece, start, length, place, matrix."""
    matrices = staged(token_files.pack_matrices(_table(spark, root, "documents")), "matrices")
    numbered = matrices.select("segments", "cu_seqlens", F.monotonically_increasing_id().alias("matrix"))
    return token_files.segments(numbered).withColumnRenamed("key", "doc_id")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and read the archives back: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    folder = scratch_path(spark, "archives")
    warc.write(_table(spark, root, "pages"), folder)
    return warc.read(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def compress_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Code of every complete vector: vec_id, code, error, label_error (summed over equal labels), codebooks_sha256."""
    found, codebooks = vector_codes.encode(_table(spark, root, "embeddings").select("vec_id", "embedding", "label"))
    found = staged(found, "codes")
    by_label = found.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("code", lambda entry: F.lpad(F.hex(entry), 2, "0"))
    numbers = ",".join(str(x) for x in codebooks.ravel().tolist())
    return found.join(by_label, F.col("label").eqNullSafe(F.col("own"))).select(
        "vec_id",
        F.lower(F.array_join(digits, "")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of documents with similar fingerprints: doc_id, fingerprint, component_id."""
    return simhash.group_similar(_table(spark, root, "documents"))
