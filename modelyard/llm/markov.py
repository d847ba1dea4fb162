"""A hidden Markov language model that scores whole texts.

Tokens are words and one end per text.  The most frequent words are symbols of their own;
all others share a symbol with the words of the same ending, in which each has its share
of the counts.  Latent states are trained by Baum-Welch: tasks add up expected counts, Spark
adds up those of all tasks.  A scaled forward pass gives a text's exact probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.batches import similar_length_blocks
from modelyard.llm.sampling import about
from modelyard.session import output_path

END = b"\n"  # no word holds white space
SYMBOL_WORDS = 4095
ENDINGS = 1024
SYMBOLS = SYMBOL_WORDS + 1 + ENDINGS
WINDOW = 128
PSEUDO_COUNT = 0.1

# Words that a task counts before it hands the counts on, and words whose counts every
# task holds.  The counts of all other words are joined.
COUNTED_WORDS = 400_000
LEXICON_WORDS = 300_000


def words_of(text: str | None) -> list[bytes]:
    """A-Z in lower case, split at ASCII white space."""
    return (text or "").encode().lower().split()


def _ending(word: bytes) -> int:
    return crc32(word[-3:]) % ENDINGS


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """(word, ending, n, size) of every word and of the end; ``size`` orders words by count coarsely."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def rows() -> pa.RecordBatch:
            words = list(found)
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), pa.array(map(_ending, words), pa.int32()), pa.array(found.values(), pa.int64())],
                names=["word", "ending", "n"])

        for batch in batches:
            for value in batch[0]:
                found.update(words_of(value.as_py()))
                found[END] += 1
                if len(found) > COUNTED_WORDS:
                    yield rows()
                    found.clear()
        yield rows()

    counted = docs.select(text).mapInArrow(count, "word binary, ending int, n bigint")
    return (counted.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))
            .withColumn("size", F.floor(F.log2("n") * 16).cast("int")))


@dataclass
class Lexicon:
    """Counts of the frequent words, most frequent first, and totals of the endings.

    ``tokens`` and ``types`` count all training tokens.  ``ending_log`` is the logarithm of
    the mass of the words that share an ending, including one unseen word.
    """

    words: list[bytes]
    counts: np.ndarray
    smallest_size: int
    tokens: int
    types: int
    symbols: np.ndarray
    ending_log: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> Lexicon:
        by_size = counts.groupBy("size").agg(F.count("*").alias("types"), F.sum("n").alias("tokens")).toPandas()
        by_size = by_size.sort_values("size", ascending=False)
        fitting = by_size[by_size["types"].cumsum() <= LEXICON_WORDS]
        smallest = int(fitting["size"].min()) if len(fitting) else 1 << 30
        held = counts.where((F.col("size") >= smallest) & (F.col("word") != F.lit(END))).select("word", "n").toPandas()
        held = held.sort_values(["n", "word"], ascending=[False, True])
        words, n = [bytes(w) for w in held["word"]], held["n"].to_numpy(np.float64)
        endings = np.array([_ending(w) for w in words], dtype=np.int64)
        totals = counts.where(F.col("word") != F.lit(END)).groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("types")).toPandas()
        mass = np.full(ENDINGS, PSEUDO_COUNT)
        mass[totals["ending"]] += totals["n"] + PSEUDO_COUNT * totals["types"]
        np.subtract.at(mass, endings[:SYMBOL_WORDS], n[:SYMBOL_WORDS] + PSEUDO_COUNT)
        symbols = SYMBOL_WORDS + 1 + endings
        symbols[:SYMBOL_WORDS] = np.arange(len(symbols[:SYMBOL_WORDS]))
        return cls(words, n, smallest, int(by_size["tokens"].sum()), int(by_size["types"].sum()),
                   symbols, np.log10(np.maximum(mass, PSEUDO_COUNT)))


ENCODED = ("row bigint, n_tokens bigint, n_known bigint, base double, share double, symbols binary, rare array<binary>")


def _encode(docs: DataFrame, key: str, text: str, lexicon: Lexicon, end_count: int) -> DataFrame:
    """Each text as symbols, with what the lexicon tells of its probability and its other words.

    ``base`` is the text's unigram log-probability and ``share`` that of its words given
    their symbols, both without the counts of the ``rare`` words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    total = np.log10(lexicon.tokens + PSEUDO_COUNT * (lexicon.types + 1))
    end_log = np.log10(end_count + PSEUDO_COUNT)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lex = shared.value
        number = {w: i for i, w in enumerate(lex.words)}.get
        count_log = np.log10(np.append(lex.counts, 1.0) + PSEUDO_COUNT)
        count_log[-1] = 0.0
        symbols = np.append(lex.symbols, 0)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                out: list[list] = [[] for _ in range(6)]
                for value in part["text"]:
                    words = words_of(value.as_py())
                    ids = np.array([number(w, -1) for w in words], dtype=np.int64)
                    missing = np.flatnonzero(ids < 0)
                    rare = [words[i] for i in missing]
                    own = symbols[ids]
                    own[missing] = [SYMBOL_WORDS + 1 + _ending(w) for w in rare]
                    known = count_log[ids].sum()
                    grouped = own > SYMBOL_WORDS
                    share = count_log[ids[grouped]].sum() - lex.ending_log[own[grouped] - SYMBOL_WORDS - 1].sum()
                    encoded = np.append(own, SYMBOL_WORDS).astype("<u2").tobytes()
                    row = (len(words) + 1, len(words) - len(rare) + (end_count > 0),
                           known + end_log - (len(words) + 1) * total, share, encoded, rare)
                    for column, x in zip(out, row):
                        column.append(x)
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.list_(pa.binary()))
                yield pa.RecordBatch.from_arrays(
                    [part["key"], part["learn"], part["row"], *(pa.array(c, k) for c, k in zip(out, kinds))],
                    names=["key", "learn", "row", "n_tokens", "n_known", "base", "share", "symbols", "rare"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), "learn", F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    return rows.mapInArrow(encode, f"key {kind}, learn boolean, {ENCODED}")


@dataclass
class HiddenMarkov:
    """``start``: probability of each state at a text's start; ``moves``: of the next state;
    ``emits``: of each symbol in a state."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    @classmethod
    def initial(cls, states: int, symbol_counts: np.ndarray, seed: int) -> HiddenMarkov:
        random = np.random.default_rng(seed)
        emits = (symbol_counts + 0.5) * np.exp(random.normal(0, 0.7, (states, SYMBOLS)))
        moves = np.full((states, states), 0.1 / max(states - 1, 1))
        np.fill_diagonal(moves, 0.9)
        return cls(np.full(states, 1 / states), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=1, keepdims=True))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> HiddenMarkov:
        """From expected counts by state: one start, all next states, all symbols."""
        states = len(counts)
        start, moves, emits = np.split(counts, [1, 1 + states], axis=1)
        moves, emits = moves + 0.01, emits + 0.01
        return cls((start[:, 0] + 0.01) / (start + 0.01).sum(), moves / moves.sum(axis=1, keepdims=True),
                   emits / emits.sum(axis=1, keepdims=True))

    def expected_counts(self, texts: list[np.ndarray]) -> np.ndarray:
        """Baum-Welch counts over windows of the texts, in the layout of ``from_counts``.

        Windows after a text's first one start from the long-run share of the states.
        """
        states = len(self.start)
        counts = np.zeros((states, 1 + states + SYMBOLS))
        if not texts:
            return counts
        joined = np.concatenate(texts).astype(np.int64)
        ends = np.cumsum([len(t) for t in texts])
        begins = ends - [len(t) for t in texts]
        steps = -(-(ends - begins) // WINDOW)
        opening = np.concatenate([[0], np.cumsum(steps)[:-1]])
        is_first = np.zeros(steps.sum(), dtype=bool)
        is_first[opening] = True
        at = np.repeat(begins, steps) + WINDOW * (np.arange(len(is_first)) - np.repeat(opening, steps))
        stop = np.repeat(ends, steps)
        long_run = np.linalg.matrix_power(self.moves, 64)[0]
        moves, emits = self.moves.astype(np.float32), np.ascontiguousarray(self.emits.T, dtype=np.float32)
        for b in range(0, len(at), 4096):
            a, s, first = at[b:b + 4096], stop[b:b + 4096], is_first[b:b + 4096]
            place = a + np.arange(WINDOW)[:, None]
            valid = place < s
            symbol = np.where(valid, joined[np.minimum(place, len(joined) - 1)], SYMBOLS)
            seen = np.vstack([emits, np.ones((1, states), np.float32)])[symbol]
            forward = np.empty(seen.shape, dtype=np.float32)
            scale = np.empty(symbol.shape, dtype=np.float32)
            now = np.where(first[:, None], self.start, long_run).astype(np.float32)
            for t in range(WINDOW):
                now = (now @ moves if t else now) * seen[t]
                scale[t] = now.sum(axis=1)
                now /= scale[t][:, None]
                forward[t] = now
            back = np.ones(now.shape, dtype=np.float32)
            pairs = np.zeros((states, states))
            for t in range(WINDOW - 1, -1, -1):
                forward[t] *= back
                if not t:
                    break
                ahead = seen[t] * back / scale[t][:, None]
                pairs += forward[t - 1].T @ (ahead * valid[t][:, None])
                back = ahead @ moves.T
            counts[:, 0] += forward[0][first].sum(axis=0)
            counts[:, 1:1 + states] += pairs * self.moves
            flat = symbol.ravel()
            for k in range(states):
                counts[k, 1 + states:] += np.bincount(flat, forward[:, :, k].ravel(), SYMBOLS + 1)[:SYMBOLS]
        return counts

    def log10_probability(self, texts: list[np.ndarray]) -> np.ndarray:
        """Exact probability of each whole symbol sequence by the scaled forward recursion."""
        result = np.zeros(len(texts))
        emits = np.ascontiguousarray(self.emits.T)
        lengths = np.array([len(t) for t in texts])
        for rows in similar_length_blocks(lengths, 400_000):
            joined = np.concatenate([texts[i] for i in rows])
            own = lengths[rows]
            begin = np.cumsum(own) - own
            active = np.searchsorted(-own, -np.arange(own[0]), side="left")
            state, total = np.tile(self.start, (len(rows), 1)), np.zeros(len(rows))
            for t in range(own[0]):
                n = active[t]
                now = (state[:n] @ self.moves if t else state[:n]) * emits[joined[begin[:n] + t]]
                scale = now.sum(axis=1)
                total[:n] += np.log10(scale)
                state[:n] = now / scale[:, None]
            result[rows] = total
        return result


def _symbols(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), dtype="<u2") for x in column]


def _expected_counts(encoded: DataFrame, model: HiddenMarkov) -> np.ndarray:
    """One Baum-Welch pass over all rows; every task hands on one row of sums per feature."""
    states = len(model.start)
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    names = [f"s{k}" for k in range(states)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((states, 1 + states + SYMBOLS))
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                total += shared.value.expected_counts(_symbols(batch[0].slice(at, 1024)))
        used = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(x[used]) for x in total)], names=["feature", *names])

    added = (encoded.select("symbols").mapInArrow(add, "feature bigint, " + ", ".join(f"{n} double" for n in names))
             .groupBy("feature").agg(*(F.sum(n).alias(n) for n in names)).toPandas())
    counts = np.zeros((states, 1 + states + SYMBOLS))
    counts[:, added["feature"]] = added[names].to_numpy().T
    return counts


def fit_hidden_markov(encoded: DataFrame, states: int = 8, passes: int = 2, first_guess_rows: int = 1500,
                      first_guess_passes: int = 15, seed: int = 3) -> HiddenMarkov:
    """Baum-Welch over all texts, from a first guess made on about ``first_guess_rows`` of them."""
    few = about(encoded, "row", first_guess_rows).select("symbols").toPandas()["symbols"]
    texts = [np.frombuffer(x, dtype="<u2") for x in few]
    counts = np.bincount(np.concatenate(texts), minlength=SYMBOLS) if texts else np.zeros(SYMBOLS)
    model = HiddenMarkov.initial(states, counts, seed)
    for _ in range(first_guess_passes if texts else 0):
        model = HiddenMarkov.from_counts(model.expected_counts(texts))
    for _ in range(passes if texts else 0):
        model = HiddenMarkov.from_counts(_expected_counts(encoded, model))
    return model


def _saved(rows: DataFrame, name: str) -> DataFrame:
    """Written to the shared folder and read back, so that a lost executor costs no earlier step."""
    path = output_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Log-probabilities (base 10) of every whole text under a model of the rows where ``learn`` holds.

    Returns the key, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (smoothed unigrams) and ``score`` (the hidden Markov
    model).  A null or empty text is an end alone.  Rows with equal or null keys are scored
    separately.  With nothing to learn from, all tokens are unseen.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = _saved(count_words(docs.where("learn"), "text"), "word_counts")
    lexicon = Lexicon.of(counts)
    end = counts.where(F.col("word") == F.lit(END)).first()
    end_count = end["n"] if end else 0
    encoded = _saved(_encode(docs, "key", "text", lexicon, end_count), "encoded_texts")
    model = fit_hidden_markov(encoded.where("learn"), **options)

    rare = encoded.select("row", F.explode("rare").alias("word"))
    others = counts.where(F.col("size") < lexicon.smallest_size).select("word", "n")
    looked_up = (rare.join(others, "word", "left").groupBy("row")
                 .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + PSEUDO_COUNT)).alias("rare_log"), F.count("n").alias("rare_known")))

    shared = docs.sparkSession.sparkContext.broadcast(model)

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.log10_probability(_symbols(batch["symbols"]))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(scores)], names=["row", "states"])

    scored = encoded.select("row", "symbols").mapInArrow(forward, "row bigint, states double")
    known = F.coalesce("rare_log", F.lit(0.0))
    return (encoded.drop("symbols", "rare").join(scored, "row").join(looked_up, "row", "left").select(
        F.col("key").alias(key), (~F.col("learn")).alias("held_out"), "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(lexicon.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + known).alias("base_score"), (F.col("states") + F.col("share") + known).alias("score")))
