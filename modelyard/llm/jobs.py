"""The operators applied to whole tables: one function of (spark, tables_dir) per result.

Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names, unless a path is
given.  Every node must be able to read them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm import (
    language, line_dedup, markov, nearest, packing, pieces, quality, simhash, toxicity, vector_dedup, whitening)
from modelyard.llm.sampling import fold_of
from modelyard.llm.vectors import finite, of_one_length
from modelyard.session import cut_lineage
from modelyard.sources.tables import table_path


def _read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, table))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under the Markov model and under unigrams; a tenth is held out."""
    docs = _read(spark, tables_dir, "documents")
    return markov.score_texts(docs, fold_of("doc_id", 10) != 0)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, with its share of the letters and the spans; a quarter is held out."""
    docs = _read(spark, tables_dir, "documents")
    held_out = fold_of("doc_id", 4) == 2
    model = language.fit_languages(docs.where(~held_out))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_spans")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of whole lines, of 50 words or more, that an earlier one has."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a third of them are held out."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold_of("doc_id", 3) == 1
    labels = _read(spark, tables_dir, "labels").where(~held_out)
    model = toxicity.fit_toxicity(docs, labels)
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_pieces(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text back."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    model_file = model_file or _tokenizer("piece_bpe_32k.model")
    decoded = pieces.decode_texts(pieces.encode_texts(docs, model_file), model_file)
    return decoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids",
                          (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("round_trip"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document that links reach."""
    return simhash.near_duplicates(_read(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest.nearest_neighbours(_read(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens, with a checksum of its ids."""
    packed = packing.pack_documents(_read(spark, tables_dir, "documents"), tokenizer_file or _tokenizer("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def vector_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of every vector at cosine 0.9 or more, and the smallest vector they reach."""
    return vector_dedup.near_duplicate_vectors(_read(spark, tables_dir, "embeddings"))


def whitened_vectors(spark: SparkSession, tables_dir: str, components: int = 8) -> DataFrame:
    """The first whitened coordinates of every vector, one per row, with each vector's distance from the mean.

    Components are scaled to whole numbers first, so ``deviation``, the sum of the squares of
    ``n`` times the difference from the mean, is exact; null if it exceeds 64 bits.  Vectors
    with null or non-finite entries, or of another length than most, are left out.
    """
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda c: F.floor(1024 * c).cast("bigint") + 100_000)
    rows = of_one_length(_read(spark, tables_dir, "embeddings").where(finite("embedding")), "embedding")
    rows = rows.select("vec_id", scaled.alias("vector"))
    model = whitening.fit_whitening(rows, "vector", components)
    if model is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
                                         "explained double, identity_error double")
    n, sums = F.lit(model.n).cast("bigint"), F.array(*(F.lit(int(s)).cast("bigint") for s in model.sums))
    apart = F.zip_with("vector", sums, lambda x, s: F.try_subtract(F.try_multiply(n, x), s))
    deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, a: F.try_add(total, F.try_multiply(a, a)))
    share = model.variances / (model.variances.sum() or 1)
    white = whitening.whiten(rows.withColumn("deviation", deviation), model, "vector", components)
    return (white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).cast("int").alias("component"), n.alias("n"), "deviation", "whitened",
                    F.get(F.array(*map(F.lit, share[:components].tolist())), F.col("at")).alias("explained"),
                    F.lit(model.error).alias("identity_error")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts behind the quality rules for every document, and whether it stays."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    # The counts are written without the texts, so these are read once.
    measured = cut_lineage(quality.measure_quality(docs).drop("text"))
    return quality.judge_quality(measured, quality.fit_thresholds(measured)).drop("lang", "source")
