"""Hidden Markov scores against plain sums over words and over all state paths."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from modelyard.llm import markov

SCHEMA = "doc_id bigint, text string, learn boolean, row string, score string"


def _words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + ["\n"]


def _unigram_scores(rows):
    counts = Counter(w for r in rows if r[2] for w in _words(r[1]))
    total, types = sum(counts.values()), len(counts)
    return [(len(_words(r[1])), sum(w in counts for w in _words(r[1])), total,
             sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (types + 1))) for w in _words(r[1]))) for r in rows]


ROWS = [
    (1, "The cat sat\ton the  mat", True, "x", "y"), (2, "the dog", True, None, None), (3, None, True, "x", "y"),
    (4, "", False, "x", "y"), (5, "unseen words THE", False, "x", "y"), (5, "unseen words THE", False, "x", "y"),
    (None, "cat\u00a0dog Été dog", None, "x", "y"), (7, "mat " * 3000, False, "x", "y"),
]


def _scored(spark, rows, **options):
    docs = spark.createDataFrame(rows, SCHEMA)
    return markov.score_texts(docs, F.col("learn"), first_guess_passes=2, passes=1, states=3, **options).collect()


def _check_base(found, rows):
    got = sorted(((r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) for r in found))
    for g, w in zip(got, sorted(_unigram_scores(rows)), strict=True):
        assert g[:3] == w[:3] and math.isclose(g[3], w[3], rel_tol=1e-9)


def test_counts_and_unigram_scores(spark):
    found = _scored(spark, ROWS)
    _check_base(found, ROWS)
    assert all(math.isfinite(r["score"]) and r["score"] < 0 for r in found)
    assert {r["doc_id"]: r["held_out"] for r in found} == {1: False, 2: False, 3: False, 4: True, 5: True, None: True, 7: True}


def test_words_outside_the_shared_lexicon_are_joined(spark, monkeypatch):
    whole = sorted(r["score"] for r in _scored(spark, ROWS))
    monkeypatch.setattr(markov, "LEXICON_WORDS", 2)
    found = _scored(spark, ROWS)
    _check_base(found, ROWS)
    assert len(found) == len(whole)


def test_nothing_to_learn_from(spark):
    found = _scored(spark, [(1, "a b", False, "", "")])
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"]) for r in found] == [(3, 0, 0)]
    assert _scored(spark, []) == []


def test_forward_pass_sums_over_all_paths():
    source = np.random.default_rng(1)
    start, moves = source.dirichlet(np.ones(3)), source.dirichlet(np.ones(3), 3)
    emits = source.dirichlet(np.ones(5), 3)
    text = np.array([0, 3, 3, 1, 4])
    total = 0.0
    for path in itertools.product(range(3), repeat=len(text)):
        p = start[path[0]] * emits[path[0], text[0]]
        for t in range(1, len(text)):
            p *= moves[path[t - 1], path[t]] * emits[path[t], text[t]]
        total += p
    model = markov.HiddenMarkov(start, moves, emits)
    assert np.allclose(model.log10_probability([text, text[:1]]), [math.log10(total), math.log10(start @ emits[:, 0])])


def test_states_predict_held_out_texts_better_than_unigrams(spark):
    source = random.Random(2)
    topics = [[f"{t}{i}" for i in range(40)] for t in "ab"]
    rows = [(i, " ".join(source.choices(topics[i % 2], k=60)), i >= 40, "", "") for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    held = [r for r in markov.score_texts(docs, F.col("learn"), states=4).collect() if r["held_out"]]
    assert len(held) == 40
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held) + 5 * len(held)


def test_baum_welch_counts_equal_sums_over_all_state_paths():
    random = np.random.default_rng(2)
    states = 3
    model = markov.HiddenMarkov.from_counts(random.random((states, 1 + states + markov.SYMBOLS)) ** 4)
    texts = [random.integers(0, 5, n).astype(np.uint16) for n in (1, 4, 6)]
    expected = np.zeros((states, 1 + states + markov.SYMBOLS))
    for text in texts:
        own, total = np.zeros_like(expected), 0.0
        for path in itertools.product(range(states), repeat=len(text)):
            weight = model.start[path[0]] * np.prod([model.emits[s, x] for s, x in zip(path, text)])
            weight *= np.prod([model.moves[a, b] for a, b in zip(path, path[1:])])
            total += weight
            own[path[0], 0] += weight
            for a, b in zip(path, path[1:]):
                own[a, 1 + b] += weight
            for state, symbol in zip(path, text):
                own[state, 1 + states + symbol] += weight
        expected += own / total
    assert np.allclose(model.expected_counts(texts), expected, atol=1e-4)
