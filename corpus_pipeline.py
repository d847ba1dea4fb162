"""Turns raw documents into packed training sequences.

Each stage takes (spark, docs, tables_dir), works on all documents that the one before
kept, and is written as Parquet before the next begins.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm import language, line_dedup, packing, simhash, toxicity
from modelyard.session import output_path
from modelyard.sources.tables import table_path

# Rows handed to Python at once.  Spark's default of 10,000 takes up much memory when rows are
# whole texts, in the executor and again in each Python worker.
BATCH_ROWS = 1000


BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _use_small_batches(spark: SparkSession) -> None:
    """From now on the session hands over ``BATCH_ROWS`` rows at a time; results do not change.

    Spark reads the setting when a stage is written, so only :func:`run` can restore it.
    """
    spark.conf.set(BATCH_CONF, BATCH_ROWS)


def _keep(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: Column) -> DataFrame:
    """The documents for which ``condition`` holds on what ``judge`` finds out about their texts.

    Other columns are renamed meanwhile, so that none clashes with a new one.
    """
    hidden = {c: f"kept_{i}" for i, c in enumerate(docs.columns) if c != "text"}
    kept = judge(docs.withColumnsRenamed(hidden)).where(condition)
    return kept.select(*(F.col(hidden.get(c, c)).alias(c) for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without text in any language; where no language is given, those without a letter."""
    _use_small_batches(spark)
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return _keep(docs, lambda texts: language.identify_languages(texts, model), F.col("lang_pred") != language.UNKNOWN)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with a toxic passage."""
    _use_small_batches(spark)
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = toxicity.fit_toxicity(docs, labels)
    return _keep(docs, lambda texts: toxicity.score_toxicity(texts, model), F.col("predicted") == 0)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; ``n_chars`` follows the text."""
    own = docs.withColumnRenamed("removed_lines", "kept_removed_lines")
    cut = line_dedup.remove_repeated_lines(own)
    n_chars = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    cut = cut.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(*own.columns)
    return cut.withColumnRenamed("kept_removed_lines", "removed_lines")


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    _use_small_batches(spark)
    return simhash.keep_first_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 4096."""
    _use_small_batches(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("repeated_passages", cut_repeated_passages),
    ("near_duplicates", keep_one_copy),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    rows_before = spark.conf.get(BATCH_CONF)
    try:
        for name, stage in STAGES:
            path = output_path(spark, "corpus_pipeline", name)
            stage(spark, docs, tables_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    finally:
        spark.conf.set(BATCH_CONF, rows_before)
    return docs
