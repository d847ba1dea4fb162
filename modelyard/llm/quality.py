"""Quality rules whose thresholds follow each language and source.

Fixed rules drop texts that are too short or mostly repeat themselves.  The others compare a
text with its peers: quantile sketches of three rates are built for each language and
source, merged for languages and for all texts, and a text goes when a rate lies far outside
the middle half of its group.  So tables, menus and symbol noise stand out in prose, while a
source that is written that way keeps its texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.batches import similar_length_blocks, with_fields
from modelyard.session import cut_lineage

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words that must come again to count as repeated
BLOCK_CHARS = 500_000

# Smallest width of the middle half, by rate, and whether low values are suspicious too.
# Without a width, a group of spotless texts would condemn the first one with a single symbol.
RATES = {"word_length": (0.5, True), "symbols": (0.02, False), "repeated_lines": (0.02, False)}
# Most groups whose thresholds are sent to every task; more are joined by a shuffle.
MAX_BROADCAST_GROUPS = 200_000


def _repeated_words(texts: list[list[bytes]]) -> np.ndarray:
    """For each text, its words inside windows of ``WINDOW`` words that it holds more than once."""
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for words in texts for w in words], dtype=np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(words) for words in texts])
    if len(ids) <= WINDOW:
        return np.zeros(len(texts), dtype=np.int64)
    # Numbers of single words become those of 2, 4 and 8 words in a row.
    size = 1
    while size < WINDOW:
        pairs = ids[:-size] * (ids.max() + 1) + ids[size:]
        ids = np.unique(pairs, return_inverse=True)[1]
        size *= 2
    first = np.flatnonzero(owner[:len(ids)] == owner[WINDOW - 1:])
    _, at, times = np.unique(ids[first] * len(texts) + owner[first], return_inverse=True, return_counts=True)
    again = first[times[at] > 1]
    edges = np.bincount(again, minlength=len(owner) + 1) - np.bincount(again + WINDOW, minlength=len(owner) + 1)
    return np.bincount(owner[np.cumsum(edges)[:-1] > 0], minlength=len(texts))


def _count(texts: list[str]) -> np.ndarray:
    """The ``COUNTS`` of each text as rows."""
    raw = [t.encode() for t in texts]
    words = [r.split() for r in raw]  # bytes are split at ASCII white space only
    out = np.zeros((len(texts), len(COUNTS)), dtype=np.int64)
    out[:, 0] = [len(w) for w in words]
    out[:, 1] = [len(t) - sum(map(t.count, " \t\n\v\f\r")) for t in texts]
    out[:, 2] = [sum(map(t.count, SYMBOLS)) for t in texts]
    for i, r in enumerate(raw):
        lines = [line for line in r.split(b"\n") if line.strip()]
        out[i, 3] = len(lines) - len(set(lines))
    out[:, 4] = _repeated_words(words)
    return out


def measure_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """All rows with counts of words, characters in words, symbols, repeated lines and repeated words.

    A null text counts as empty.  Existing columns of these names are replaced.
    """
    docs = docs.drop(*COUNTS)
    kept = docs.columns

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch[text].to_pylist()]
            counts = np.zeros((len(texts), len(COUNTS)), dtype=np.int64)
            for rows in similar_length_blocks([len(t) for t in texts], BLOCK_CHARS):
                counts[rows] = _count([texts[i] for i in rows])
            columns = [*(batch[c] for c in kept), *(pa.array(c) for c in np.ascontiguousarray(counts.T))]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, *COUNTS])

    return docs.mapInArrow(measure, with_fields(docs.schema, ", ".join(f"{c} bigint" for c in COUNTS)))


def fails_fixed_rules(min_words: int = 20, most_repeated: int = 30) -> Column:
    """Whether a measured text is too short, or over ``most_repeated`` percent of its words repeat."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))


def _rates() -> dict[str, Column]:
    words = F.col("n_words")
    return {"word_length": F.col("word_chars") / words, "symbols": F.col("n_symbols") / words,
            "repeated_lines": F.col("n_dup_lines") / words}


def fit_thresholds(measured: DataFrame, lang: str = "lang", source: str = "source", min_rows: int = 100,
                   fence: float = 3.0) -> DataFrame:
    """(lang, source, limits): the lowest and highest accepted value of each rate for every group.

    Limits lie ``fence`` times the width of the middle half beyond it.  A group with fewer
    than ``min_rows`` texts uses the sketches of its language, or of all texts if that has too
    few as well.  Texts that fail the fixed rules don't count.  A null language or source is
    a group of its own.
    """
    usable = measured.where(~fails_fixed_rules())
    groups = usable.groupBy(F.col(lang).alias("lang"), F.col(source).alias("source")).agg(
        F.count("*").alias("rows"), *(F.kll_sketch_agg_double(rate).alias(name) for name, rate in _rates().items()))
    groups = cut_lineage(groups)

    def merged(level: DataFrame, *by: str) -> DataFrame:
        sketches = [F.kll_merge_agg_double(name).alias(name) for name in RATES]
        return level.groupBy(*by).agg(F.sum("rows").alias("rows"), *sketches)

    languages = merged(groups, "lang")
    wider = languages.select(F.col("lang").alias("of_lang"), F.struct("rows", *RATES).alias("language"))
    widest = merged(languages).select(F.struct("rows", *RATES).alias("all"))
    levels = (groups.select("lang", "source", F.struct("rows", *RATES).alias("group"))
              .join(wider, F.col("lang").eqNullSafe(F.col("of_lang"))).join(F.broadcast(widest)))
    chosen = (F.when(F.col("group.rows") >= min_rows, F.col("group"))
              .when(F.col("language.rows") >= min_rows, F.col("language")).otherwise(F.col("all")))
    levels = levels.select("lang", "source", chosen.alias("used"))

    def limits(name: str, least: float, both: bool) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(f"used.{name}", F.lit(q)) for q in (0.25, 0.75))
        reach = fence * F.greatest(high - low, F.lit(least))
        return F.struct((low - reach if both else F.lit(0.0)).alias("low"), (high + reach).alias("high")).alias(name)

    return levels.select("lang", "source", F.struct(*(limits(name, *rule) for name, rule in RATES.items())).alias("limits"))


def judge_quality(measured: DataFrame, thresholds: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """All measured rows with ``base_failed`` (fixed rules) and ``kept``.

    A text of a group without thresholds is judged by the fixed rules alone.
    """
    thresholds = cut_lineage(thresholds.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.col("limits").alias("_limits")))
    if thresholds.count() <= MAX_BROADCAST_GROUPS:
        thresholds = F.broadcast(thresholds)
    measured = measured.drop("base_failed", "kept")
    kept = measured.columns
    same = F.col(lang).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source"))
    usual = F.lit(True)
    for name, rate in _rates().items():
        usual = usual & rate.between(F.col(f"_limits.{name}.low"), F.col(f"_limits.{name}.high"))
    failed = fails_fixed_rules()
    return measured.join(thresholds, same, "left").select(
        *kept, failed.alias("base_failed"), F.when(failed, False).otherwise(F.coalesce(usual, F.lit(True))).alias("kept"))


def filter_quality(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass the fixed rules and the limits of their language and source."""
    measured = measure_quality(docs, text)
    thresholds = fit_thresholds(measured, lang, source)
    return judge_quality(measured, thresholds, lang, source).where("kept").select(*docs.columns)
