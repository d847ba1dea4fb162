"""Languages of whole and mixed texts, and the word labels against a search over all paths."""

import itertools

import numpy as np
import pytest

from modelyard.llm import language

SENTENCES = {
    "en": "the weather was fine and they walked through the old town with their friends before the evening",
    "de": "das Wetter war schön und sie gingen mit ihren Freunden durch die alte Stadt bevor es Abend wurde",
    "el": "ο καιρός ήταν καλός και περπάτησαν στην πόλη",
}
SCHEMA = "doc_id bigint, text string, lang string, score string, lang_pred int, key int"


@pytest.fixture(scope="module")
def model(spark):
    rows = []
    for lang, sentence in SENTENCES.items():
        words = sentence.split()
        rows += [(len(rows) + i, " ".join(words[i:] + words[:i]), lang, "", 0, 0) for i in range(len(words))]
    rows += [(9000, None, "en", "", 0, 0), (9001, "no language", None, "", 0, 0), (None, "no key", "de", "", 0, 0)]
    return language.fit_languages(spark.createDataFrame(rows, SCHEMA))


def _identified(spark, model, texts):
    docs = spark.createDataFrame([(i, t, None, "old", 1, 2) for i, t in enumerate(texts)], SCHEMA)
    found = language.identify_languages(docs, model)
    assert found.columns == ["doc_id", "text", "lang", "key", "lang_pred", "score", "lang_spans"]
    return found.orderBy("doc_id").collect()


def test_whole_texts(spark, model):
    assert model.languages == ["de", "el", "en"]
    texts = ["they walked before the weather", "die Freunde gingen durch das Wetter", SENTENCES["el"],
             "the old friends " * 20_000, None, "", " 12 !? \n"]
    found = _identified(spark, model, texts)
    assert [r["lang_pred"] for r in found] == ["en", "de", "el", "en", "und", "und", "und"]
    assert all(r["score"] == 1 for r in found[:4]) and all(r["score"] == 0 and r["lang_spans"] == [] for r in found[4:])


def test_spans_of_a_mixed_text(spark, model):
    parts = [SENTENCES["en"], SENTENCES["el"], SENTENCES["de"]]
    text = " / ".join(parts)
    spans = _identified(spark, model, [text])[0]["lang_spans"]
    assert [s["lang"] for s in spans] == ["en", "el", "de"]
    assert [text[s["start"]:s["end"]] for s in spans] == parts


def test_no_languages_learnt_and_no_rows(spark, model):
    empty = language.fit_languages(spark.createDataFrame([], SCHEMA))
    assert [r["lang_pred"] for r in _identified(spark, empty, ["some text", None])] == ["und", "und"]
    assert _identified(spark, model, []) == []


def test_labels_follow_the_best_path():
    source = np.random.default_rng(4)
    lengths = [4, 0, 6, 1]
    first = np.concatenate([[0], np.cumsum(lengths)])
    scores = source.normal(0, 2, (sum(lengths), 3)).astype(np.float32)
    labels = language._best_path(scores, first, penalty=1.5)

    def value(path, own):
        return sum(own[t, s] for t, s in enumerate(path)) - 1.5 * sum(a != b for a, b in zip(path, path[1:]))

    for a, b in zip(first, first[1:]):
        if a < b:
            best = max(itertools.product(range(3), repeat=b - a), key=lambda p: value(p, scores[a:b]))
            assert np.isclose(value(labels[a:b], scores[a:b]), value(best, scores[a:b]), atol=1e-4)
