"""Toxicity scores from averaged subword embeddings and a linear softmax.

A window of words is a bag of character n-grams.  Their vectors are averaged and a linear
softmax gives the window's odds of being toxic; a text is as toxic as its worst window, so
one insult counts in a text of any length.  A window is one word by default; wider ones
tell threats made of harmless words.  Vectors and softmax are trained together.  A misspelt word shares most n-grams with the word it hides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.batches import LetterBlock, similar_length_blocks, with_fields
from modelyard.llm.sampling import rows_per_label

BUCKET_BITS = 18
GRAM_LENGTHS = (3, 4, 5, 6)
SCORED_CHARS = 250_000  # in one block; bounds the temporary arrays
_MULTIPLIER = np.uint32(0x01000193)


@dataclass
class ToxicityModel:
    """``embeddings``: a vector per n-gram bucket; ``softmax``: difference of the two class
    vectors; ``bias``: difference of the class biases; ``window``: words in a bag."""

    embeddings: np.ndarray
    softmax: np.ndarray
    bias: float
    window: int

    def gram_scores(self) -> np.ndarray:
        """Each bucket's contribution to the log-odds; averaging is linear, so this is exact."""
        return (self.embeddings @ self.softmax).astype(np.float32)


def _word_grams(block: LetterBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram buckets by (length, position), which of them lie in one word, and word starts.

    A word counts with the gap before and after it, so prefixes and suffixes differ
    from the same letters inside a word.  Positions run over each word and the gap before it.
    """
    x = np.concatenate([block.letters, np.zeros(max(GRAM_LENGTHS), dtype=np.uint32)])
    inside = x[:-1] != 0
    at = np.flatnonzero(inside | (x[1:] != 0))
    widths = block.end - block.start + 1
    first = np.concatenate([[0], np.cumsum(widths)])
    room = np.repeat(block.end, widths) - at + 1
    hashed, buckets, valid = x[at], [], []
    for n in range(2, max(GRAM_LENGTHS) + 1):
        hashed = (hashed * _MULTIPLIER) ^ x[np.minimum(at + n - 1, len(x) - 1)]
        if n in GRAM_LENGTHS:
            mixed = hashed * np.uint32(0x9E3779B1)
            buckets.append((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(32 - BUCKET_BITS))
            valid.append(room >= n)
    return np.array(buckets), np.array(valid), first


def _window_means(grams_upto: np.ndarray, score_upto: np.ndarray, first_word: np.ndarray, window: int) -> np.ndarray:
    """Mean score of the n-grams of each word and up to ``window - 1`` words after it in the same text.

    Both arrays are running totals over words, from 0.
    """
    begin = np.arange(first_word[-1])
    end = np.minimum(begin + window, np.repeat(first_word[1:], np.diff(first_word)))
    return (score_upto[end] - score_upto[begin]) / np.maximum(grams_upto[end] - grams_upto[begin], 1)


def _upto(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.float64)])


def _train(texts: list[str], toxic: np.ndarray, weights: np.ndarray, window: int, size: int,
           steps: int, seed: int) -> ToxicityModel:
    """Fit the n-gram vectors and the softmax by Adam on the worst window of each text.

    Whole passes over the texts are made until there are ``steps`` updates.
    """
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (1 << BUCKET_BITS, size)).astype(np.float32)
    softmax = random.normal(0, 0.5, size).astype(np.float32)
    bias = np.zeros(1, dtype=np.float32)
    parameters = [vectors, softmax, bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    parts = []
    order = random.permutation(len(texts))
    for group in np.array_split(order, max(1, len(order) // 128)):
        block = LetterBlock([texts[i] for i in group])
        if not len(block.start):
            continue
        grams, valid, first = _word_grams(block)
        keep = valid.T.ravel()
        per_word = np.add.reduceat(valid.sum(axis=0), first[:-1])
        parts.append((group, grams.T.ravel()[keep].astype(np.int32), np.concatenate([[0], np.cumsum(per_word)]), block.first_word))
    step = 0
    for _ in range(-(-steps // max(1, len(parts)))):
        for p in random.permutation(len(parts)):
            group, grams, word_at, first_word = parts[p]
            sizes = np.diff(first_word)
            filled = np.flatnonzero(sizes)
            rows = group[filled]
            score_upto = _upto((vectors @ softmax)[grams])[word_at]
            mean = _window_means(word_at, score_upto, first_word, window)
            top = np.maximum.reduceat(mean, first_word[filled])
            # The first window that reaches the text's maximum takes the gradient.
            at = np.flatnonzero(mean == np.repeat(top, sizes[filled]))
            begin = at[np.searchsorted(at, first_word[filled])]
            low, high = word_at[begin], word_at[np.minimum(begin + window, first_word[filled + 1])]
            error = (1 / (1 + np.exp(-np.clip(top + bias[0], -30, 30))) - toxic[rows]) * weights[rows]
            n = high - low
            used = np.concatenate([grams[a:b] for a, b in zip(low, high)])
            slope = np.bincount(used, np.repeat(error / np.maximum(n, 1), n), 1 << BUCKET_BITS).astype(np.float32) / len(rows)
            touched = np.flatnonzero(slope)
            gradients = [slope[touched, None] * softmax, slope[touched] @ vectors[touched], np.array([error.mean()], dtype=np.float32)]
            step += 1
            for p_, g, (m, v), at in zip(parameters, gradients, moments, (touched, slice(None), slice(None))):
                m[at] = 0.9 * m[at] + 0.1 * g
                v[at] = 0.99 * v[at] + 0.01 * g * g
                p_[at] -= 0.02 * (m[at] / (1 - 0.9 ** step)) / (np.sqrt(v[at] / (1 - 0.99 ** step)) + 1e-8)
    return ToxicityModel(vectors, softmax, float(bias[0]), window)


def _probabilities(texts: list[str], table: np.ndarray, bias: float, window: int) -> np.ndarray:
    """Probability of toxic for each text; 0 without a letter."""
    result = np.zeros(len(texts))
    for rows in similar_length_blocks([len(t) for t in texts], SCORED_CHARS):
        block = LetterBlock([texts[i] for i in rows])
        if not len(block.start):
            continue
        grams, valid, first = _word_grams(block)
        score_upto = _upto(np.add.reduceat((table[grams] * valid).sum(axis=0), first[:-1]))
        grams_upto = _upto(np.add.reduceat(valid.sum(axis=0), first[:-1]))
        mean = _window_means(grams_upto, score_upto, block.first_word, window)
        filled = np.flatnonzero(np.diff(block.first_word))
        worst = np.maximum.reduceat(mean, block.first_word[filled])
        result[rows[filled]] = 1 / (1 + np.exp(-np.clip(worst + bias, -30, 30)))
    return result


def training_sample(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
                    rows_per_class: int = 2000, chars_per_class: int = 10_000_000) -> tuple[pd.DataFrame, dict[int, int]]:
    """(key, text, label) of a sample of the labelled rows, and the number of usable keys a class.

    Where a class has more than ``rows_per_class`` keys or ``chars_per_class`` characters, keys
    are chosen by their hash, long texts as often as short ones.  A key with several labels is
    toxic if one of them is; of its texts the first in order counts.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.length("text") > 0)
    usable = known.groupBy("key").agg(F.max("label").alias("label")).join(
        rows.groupBy("key").agg(F.max(F.length("text")).alias("chars")), "key")
    sizes = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    chosen = rows_per_label(usable, "key", "label", rows_per_class, "chars", chars_per_class)
    sample = rows.join(F.broadcast(chosen), "key").groupBy("key").agg(F.min("text").alias("text"), F.max("label").alias("label"))
    return sample.toPandas().sort_values("key", ignore_index=True), sizes


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic",
                 key: str = "doc_id", rows_per_class: int = 2000, chars_per_class: int = 10_000_000,
                 window: int = 1, size: int = 8, steps: int = 360, seed: int = 7) -> ToxicityModel:
    """Train on a bounded sample of the labelled rows (see :func:`training_sample`).

    Classes are weighted by their share of all labelled rows, so scores keep the real
    odds.  With no labelled row, or rows of one class only, every score is that class's.
    """
    sample, sizes = training_sample(docs, labels, text, label, key, rows_per_class, chars_per_class)
    if len(sizes) < 2:
        return ToxicityModel(np.zeros((1 << BUCKET_BITS, 1), np.float32), np.zeros(1, np.float32),
                             30.0 if 1 in sizes else -30.0, window)
    share = np.array([sizes[0], sizes[1]]) / sum(sizes.values())
    toxic = sample["label"].to_numpy()
    weights = (share * len(sample) / np.bincount(toxic, minlength=2))[toxic]
    return _train(sample["text"].tolist(), toxic.astype(np.float64), weights, window, size, steps, seed)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (probability of toxic) and ``predicted`` (1 from ``threshold`` on) to every row.

    A null text, and one without a letter, holds nothing toxic and scores 0.  Existing
    columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.gram_scores(), model.bias, model.window))
    docs = docs.drop("score", "predicted")
    kept = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = _probabilities([t or "" for t in batch[text].to_pylist()], *shared.value)
            columns = [*(batch[c] for c in kept), pa.array(result), pa.array((result >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "score", "predicted"])

    return docs.mapInArrow(score, with_fields(docs.schema, "score double, predicted int"))
