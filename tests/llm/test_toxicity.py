"""The toxicity field's marginals against all taggings, and its scores on long clean texts."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from aforo.llm import toxicity


def test_marginals_equal_the_sum_over_all_taggings():
    draw = np.random.default_rng(7)
    sizes = [1, 5, 3, 7]
    energy, moves = draw.normal(0, 2, sum(sizes)), draw.normal(0, 1, 3)
    begin = np.cumsum([0, *sizes[:-1]])
    chance, _, _ = toxicity.marginals(energy, begin, np.array(sizes), moves)
    enter, leave, stay = moves
    step = {(0, 0): 0.0, (0, 1): enter, (1, 0): leave, (1, 1): stay}
    for at, size in zip(begin.tolist(), sizes):
        total, toxic = 0.0, np.zeros(size)
        for tags in itertools.product((0, 1), repeat=size):
            weight = np.exp(np.dot(tags, energy[at : at + size]) + sum(step[pair] for pair in zip((0, *tags), tags)))  # a chain starts after another word
            total, toxic = total + weight, toxic + weight * np.array(tags)
        assert np.allclose(chance[at : at + size], toxic / total)


def test_joined_clean_texts_stay_clean(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("doc_id", "text").filter("text IS NOT NULL")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").select("doc_id", "toxic")
    field = toxicity.learn(docs.filter("doc_id % 4 != 0"), labels)
    clean = docs.filter("doc_id % 4 = 0").join(labels.filter("toxic = 0"), "doc_id")
    for texts in (30, 100):
        rows = [r.text for r in clean.orderBy("doc_id").limit(8 * texts).collect()]
        longer = [("\n".join(rows[i : i + texts]),) for i in range(0, len(rows), texts)]
        scores = spark.createDataFrame(longer, "text string").select(toxicity.score(F.col("text"), field).alias("s")).collect()
        assert sum(r.s.score >= 0.5 for r in scores) == 0
