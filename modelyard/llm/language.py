"""Language identification of whole and mixed-language texts.

Each word gets a score per language from letter trigrams.  The script of the word
narrows the candidate languages, and a Viterbi pass over the words, which pays a
penalty for each change of language, labels the spans.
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

UNKNOWN = "und"
BUCKETS = 1 << 16

# First code point of runs of scripts, in order, and the script's number in that run.
SCRIPT_RANGES = [
    (0x0041, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
    (0x0590, "hebrew"), (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"),
    (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"),
    (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"),
    (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"),
    (0xF900, "han"), (0xFB00, "latin"), (0xFB1D, "hebrew"), (0xFB50, "arabic"), (0xFF00, "other"),
    (0x20000, "han"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})
_STARTS = np.array([start for start, _ in SCRIPT_RANGES])
_NUMBERS = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES])

SPAN = "array<struct<start:int,end:int,lang:string>>"


@dataclass
class LanguageModel:
    """``scores``: log-probability of each trigram bucket per language;
    ``scripts``: whether a language is written in a script."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


def _trigrams(block: LetterBlock) -> tuple[np.ndarray, np.ndarray]:
    """The trigram bucket around each letter, and where each word begins among them."""
    x = block.letters
    at = np.flatnonzero(x)
    mixed = (x[at - 1] * np.uint32(0x9E3779B1) + x[at]) * np.uint32(0x85EBCA6B) + x[at + 1]
    mixed *= np.uint32(0xC2B2AE35)
    lengths = block.end - block.start
    return mixed >> np.uint32(16), np.concatenate([[0], np.cumsum(lengths)])


def _word_scripts(block: LetterBlock) -> np.ndarray:
    first = block.letters[block.start]
    return _NUMBERS[np.maximum(np.searchsorted(_STARTS, first, side="right") - 1, 0)]


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                  rows_per_language: int = 2000) -> LanguageModel:
    """Learn trigram and script frequencies from about ``rows_per_language`` rows a language at most."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    chosen = rows_per_label(rows.where("text is not null"), "key", "lang", rows_per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: dict[str, np.ndarray] = {}
        scripts: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch["text"].to_pylist(), np.array(batch["lang"].to_pylist(), dtype=object)
            for name in sorted(set(langs)):
                own = [texts[i] for i in np.flatnonzero(langs == name)]
                for rows_ in similar_length_blocks([len(t) for t in own]):
                    block = LetterBlock([own[i] for i in rows_])
                    found = np.bincount(_trigrams(block)[0], minlength=BUCKETS)
                    grams[name] = grams.get(name, 0) + found
                    words = np.bincount(_word_scripts(block), minlength=len(SCRIPTS))
                    scripts[name] = scripts.get(name, 0) + words
        for name in grams:
            both = np.concatenate([grams[name], scripts[name]])
            at = np.flatnonzero(both)
            yield pa.RecordBatch.from_pydict(
                {"lang": [name] * len(at), "feature": at.astype(np.int32), "n": both[at].astype(np.int64)})

    sample = rows.join(F.broadcast(chosen.select("key").distinct()), "key").where("lang is not null and text is not null")
    counted = (sample.select("text", "lang").mapInArrow(count, "lang string, feature int, n bigint")
               .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    table = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    table[counted["feature"], pd.Categorical(counted["lang"], languages).codes] = counted["n"]
    grams, scripts = table[:BUCKETS] + 0.1, table[BUCKETS:]
    used = scripts > 0.01 * scripts.sum(axis=0, keepdims=True)
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), used)


def _best_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of the words of several texts at once; word ``t`` of all texts advances together."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = first[:-1][order], lengths[order]
    labels = np.zeros(len(scores), dtype=np.int16)
    steps = int(lengths[0]) if len(lengths) else 0
    if not steps:
        return labels
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")
    stayed = np.zeros(scores.shape, dtype=bool)
    came_from = np.zeros(len(scores), dtype=np.int16)
    value = np.zeros((len(lengths), scores.shape[1]), dtype=np.float32)
    for t in range(steps):
        n = active[t]
        at, now = begin[:n] + t, value[:n]
        top = now.argmax(axis=1)
        switch = now[np.arange(n), top] - penalty
        stayed[at] = now >= switch[:, None]
        came_from[at] = top
        now = np.maximum(now, switch[:, None]) + scores[at]
        value[:n] = now - now.max(axis=1, keepdims=True)
    state = value.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        at, now = begin[:n] + t, state[:n]
        labels[at] = now
        state[:n] = np.where(stayed[at, now], now, came_from[at])
    return labels


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text",
                       switch_penalty: float = 12.0) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` to every row.

    ``lang_pred`` is the language of most letters and ``score`` its share of them;
    ``lang_spans`` lists the spans as character offsets.  A null text, and one without
    a letter, gets ``und``, score 0 and no spans.  Existing columns of these names are
    replaced.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score", "lang_spans")
    kept = docs.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        width = len(m.languages)
        barred = np.where(m.scripts | ~m.scripts.any(axis=1, keepdims=True), 0, -100).astype(np.float32)
        for batch in batches:
            texts = [t or "" for t in batch[text].to_pylist()]
            best, share = np.full(len(texts), -1), np.zeros(len(texts))
            spans: list[list[dict]] = [[] for _ in texts]
            for rows in similar_length_blocks([len(t) for t in texts]) if width else ():
                block = LetterBlock([texts[i] for i in rows])
                if not len(block.start):
                    continue
                grams, word_at = _trigrams(block)
                per_word = np.add.reduceat(m.scores[grams], word_at[:-1], axis=0)
                per_word += barred[_word_scripts(block)]
                labels = _best_path(per_word, block.first_word, switch_penalty)
                owner = np.repeat(np.arange(len(rows)), np.diff(block.first_word))
                letters = np.bincount(owner * width + labels, weights=block.end - block.start,
                                      minlength=len(rows) * width).reshape(-1, width)
                total = letters.sum(axis=1)
                best[rows] = np.where(total > 0, letters.argmax(axis=1), -1)
                share[rows] = letters.max(axis=1) / np.maximum(total, 1)
                new = np.flatnonzero(np.r_[True, (np.diff(labels) != 0) | (np.diff(owner) != 0)])
                last = np.r_[new[1:], len(labels)] - 1
                origin = block.text_start[owner[new]]
                for d, a, b, k in zip(owner[new].tolist(), (block.start[new] - origin).tolist(),
                                      (block.end[last] - origin).tolist(), labels[new].tolist()):
                    spans[rows[d]].append({"start": a, "end": b, "lang": m.languages[k]})
            names = [m.languages[k] if k >= 0 else UNKNOWN for k in best]
            columns = [batch[c] for c in kept] + [
                pa.array(names, pa.string()), pa.array(share, pa.float64()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])))]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "lang_pred", "score", "lang_spans"])

    return docs.mapInArrow(
        predict, with_fields(docs.schema, f"lang_pred string, score double, lang_spans {SPAN}"))
