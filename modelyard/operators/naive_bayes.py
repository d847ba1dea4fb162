"""Multinomial naive Bayes over tf-idf weights, kept as a table with one row per term.

Fitting and scoring are aggregates and joins on the term, so neither the vocabulary nor
the weights ever have to fit the driver or one task.  Only the labels are collected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.joins import join_per_key
from modelyard.operators.text import term_counts
from modelyard.session import cut_lineage


@dataclass
class TermClassifier:
    """``terms``: term, n_docs and one weight per label; ``labels``: label and the log of its share, in that order."""

    terms: DataFrame
    labels: list[tuple[str, float]]

    def save(self, path: str) -> None:
        self.terms.write.parquet(f"{path}/terms")
        rows = [(i, *label) for i, label in enumerate(self.labels)]
        self.terms.sparkSession.createDataFrame(rows, "position INT, label STRING, share DOUBLE").write.parquet(f"{path}/labels")

    def predict(self, docs: DataFrame, id_col: str = "path", tokens_col: str = "tokens") -> DataFrame:
        """``id_col`` and ``prediction``: the likeliest label; without a known term, the most common one."""
        total = self.terms.agg(F.sum("n_docs")).first()[0] or 0
        known = join_per_key(term_counts(docs, id_col, tokens_col), self.terms, "term", "n_docs", id_col, total)
        sums = known.groupBy(id_col).agg(*[
            F.sum(F.col("count") * F.get("weights", F.lit(i))).alias(f"sum_{i}") for i in range(len(self.labels))])
        scores = [F.struct((F.coalesce(F.col(f"sum_{i}"), F.lit(0.0)) + share).alias("score"), F.lit(label).alias("label"))
                  for i, (label, share) in enumerate(self.labels)]
        return docs.select(id_col).join(sums, id_col, "left").select(id_col, F.array_max(F.array(*scores))["label"].alias("prediction"))


def fit_term_classifier(docs: DataFrame, id_col: str = "path", label_col: str = "label",
                        tokens_col: str = "tokens") -> TermClassifier:
    """Fit on one row per document with its label and tokens.

    A term's weight for a label is its inverse document frequency times the log of its share of
    the label's tf-idf weight, with one added to every term's weight.
    """
    sizes = docs.groupBy(label_col).agg(F.count("*").alias("n"), F.count_if(F.size(tokens_col) > 0).alias("filled"))
    sizes = sorted(sizes.where(F.col(label_col).isNotNull()).collect())
    if not sizes:
        raise ValueError("no labelled documents to learn from")
    n_docs, filled = sum(s["n"] for s in sizes), sum(s["filled"] for s in sizes)
    # Counting by document first lets each document count once in a term's frequency.
    each = docs.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).alias("label"), F.explode(tokens_col).alias("term"))
    counts = (each.groupBy(id_col, "label", "term").agg(F.count("*").alias("count"))
              .groupBy("label", "term").agg(F.sum("count").alias("count"), F.count("*").alias("n_docs")))
    per_label = [F.coalesce(F.sum(F.when(F.col("label") == s[0], F.col("count"))), F.lit(0)) for s in sizes]
    terms = counts.groupBy("term").agg(F.sum("n_docs").alias("n_docs"), F.array(*per_label).alias("counts"))
    terms = cut_lineage(terms.withColumn("idf", F.log((F.lit(filled) + 1) / (F.col("n_docs") + 1))))
    weight = [F.col("idf") * F.get("counts", F.lit(i)) for i in range(len(sizes))]
    totals = terms.agg(F.count("*"), *[F.coalesce(F.sum(w), F.lit(0.0)) for w in weight]).first()
    shares = [F.col("idf") * F.log((w + 1) / F.lit(float(totals[0] + total))) for w, total in zip(weight, totals[1:])]
    return TermClassifier(terms.select("term", "n_docs", F.array(*shares).alias("weights")),
                          [(s[0], math.log(s["n"] / n_docs)) for s in sizes])


def load_term_classifier(spark: SparkSession, path: str) -> TermClassifier:
    labels = spark.read.parquet(f"{path}/labels").orderBy("position").collect()
    return TermClassifier(spark.read.parquet(f"{path}/terms"), [(r["label"], r["share"]) for r in labels])
