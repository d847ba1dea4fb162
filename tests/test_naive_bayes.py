"""The term classifier against a plain loop, and joins that split frequent keys."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from modelyard.operators import joins
from modelyard.operators.naive_bayes import fit_term_classifier, load_term_classifier
from modelyard.session import output_path

# Made-up documents: id, label, tokens.
DOCS = [(1, "cars", "engine wheel engine road"), (2, "cars", "wheel road road"), (3, "space", "moon engine orbit"),
        (4, "space", "orbit orbit moon moon"), (5, "space", ""), (6, "sea", "ship road")]
NEW = [(10, "engine wheel"), (11, "orbit"), (12, "ship ship moon"), (13, "unknown words"), (14, ""), (15, "road")]


def expected(text):
    filled = [(label, Counter(t.split())) for _, label, t in DOCS if t]
    terms = {t for _, c in filled for t in c}
    idf = {t: math.log((len(filled) + 1) / (sum(t in c for _, c in filled) + 1)) for t in terms}
    best = []
    for label in sorted({d[1] for d in DOCS}):
        weight = {t: idf[t] * sum(c[t] for other, c in filled if other == label) for t in terms}
        score = math.log(sum(d[1] == label for d in DOCS) / len(DOCS))
        for t in text.split():
            if t in terms:
                score += idf[t] * math.log((weight[t] + 1) / (sum(weight.values()) + len(terms)))
        best.append((score, label))
    return max(best)[1]


def _docs(spark, rows, columns):
    return spark.createDataFrame(rows, columns).withColumn("tokens", F.expr("filter(split(text, ' '), t -> t != '')"))


@pytest.mark.parametrize("max_bytes", [joins.BROADCAST_MAX_BYTES, -1])
def test_predictions_equal_a_plain_loop(spark, monkeypatch, max_bytes):
    monkeypatch.setattr(joins.join_per_key, "__defaults__", (max_bytes,))
    path = output_path(spark, "models", "test_classifier")
    fit_term_classifier(_docs(spark, DOCS, "path bigint, label string, text string")).save(path)
    found = load_term_classifier(spark, path).predict(_docs(spark, NEW, "path bigint, text string"))
    assert dict(found.collect()) == {i: expected(text) for i, text in NEW}


def test_nothing_to_learn_from(spark):
    with pytest.raises(ValueError):
        fit_term_classifier(_docs(spark, [], "path bigint, label string, text string"))


def test_frequent_keys_are_split(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEYS", 10)
    rows = spark.range(1000).select("id", F.when(F.col("id") < 700, "common").otherwise(F.col("id").cast("string")).alias("term"))
    per_term = rows.groupBy("term").agg(F.count("*").alias("n"))
    split = joins.join_per_key(rows, per_term, "term", "n", "id", 1000, max_bytes=-1)
    assert sorted(split.select("id", "term", "n").collect()) == [(i, "common", 700) if i < 700 else (i, str(i), 1) for i in range(1000)]
