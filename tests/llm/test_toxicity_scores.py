"""Toxicity on held-out texts.  All texts, insults included, are made up for the test."""

import random

import numpy as np

from modelyard.llm import toxicity

DOCS = "doc_id bigint, text string, score string, label string, key string"
INSULTS = ["blorbhead", "snargwit", "you filthy grumpkin"]
PLAIN = "the report covers water levels in spring while farmers wait for rain and prices of seed rise again".split()


def _text(source, insult=None, words=60):
    chosen = source.choices(PLAIN, k=words)
    if insult:
        chosen.insert(source.randrange(words), insult)
    return " ".join(chosen)


def _fitted(spark, **options):
    source = random.Random(5)
    rows = [(i, _text(source, INSULTS[i % 3] if i % 4 == 0 else None), "old", "x", "y") for i in range(400)]
    labels = [(i, int(i % 4 == 0)) for i in range(400)] + [(1, None), (None, 1), (4, 1), (9999, 1)]
    return toxicity.fit_toxicity(
        spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id bigint, toxic int"), **options)


def _scored(spark, model, texts):
    rows = [(i, t, "old", "x", "y") for i, t in enumerate(texts)]
    found = toxicity.score_toxicity(spark.createDataFrame(rows, DOCS), model)
    assert found.columns == ["doc_id", "text", "label", "key", "score", "predicted"]
    return found.orderBy("doc_id").collect()


def test_held_out_texts_and_misspellings(spark):
    model = _fitted(spark)
    source = random.Random(6)
    clean = [_text(source) for _ in range(40)]
    toxic = [_text(source, INSULTS[i % 3]) for i in range(40)] + [_text(source, INSULTS[0], 20_000)]
    misspelt = [_text(source, w) for w in ("blorbheadd", "blorrbhead", "snargwitt", "SNARGWIT!")]
    found = _scored(spark, model, clean + toxic + misspelt)
    assert [r["predicted"] for r in found] == [0] * 40 + [1] * 45
    assert all(r["predicted"] == (r["score"] >= 0.7) for r in found)


def test_texts_without_letters_score_zero(spark):
    found = _scored(spark, _fitted(spark, steps=1), [None, "", "123 ...", "\n"])
    assert [(r["score"], r["predicted"]) for r in found] == [(0, 0)] * 4


def test_one_class_and_no_labels(spark):
    docs = spark.createDataFrame([(1, "a text", "", "", "")], DOCS)
    for labels, expected in (([(1, 0)], 0), ([(1, 1)], 1), ([], 0)):
        model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
        assert [r["predicted"] for r in _scored(spark, model, ["any text"])] == [expected]


def test_many_rows_with_one_key_give_one_training_text(spark):
    docs = spark.createDataFrame([(1, f"text number {i}", "", "", "") for i in range(50)] + [(2, "other", "", "", "")], DOCS)
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id bigint, toxic int")
    assert sorted(toxicity.training_sample(docs, labels)[0]["key"]) == [1, 2]


def test_long_texts_can_enter_the_sample(spark):
    texts = ["word " * 6000 if i % 2 else "a short text" for i in range(60)]
    docs = spark.createDataFrame([(i, t, "", "", "") for i, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id bigint, toxic int")
    sample, sizes = toxicity.training_sample(docs, labels)
    assert len(sample) == 60 and sizes == {0: 30, 1: 30}
    sample, sizes = toxicity.training_sample(docs, labels, chars_per_class=300_000)
    assert 0 < (sample["text"].str.len() == 30_000).sum() < 20 and (sample["label"] == 0).sum() == 30 and sizes == {0: 30, 1: 30}


def test_wider_windows_see_threats_of_harmless_words():
    source = random.Random(3)
    # Clean texts hold one word of the phrase, toxic ones all of them.
    phrase = "we know your door"

    def text(toxic):
        return _text(source, phrase if toxic else source.choice(phrase.split()), 30)

    toxic = np.arange(400) % 2
    texts = [text(t) for t in toxic]
    held = [text(t) for t in toxic[:200]]

    def right(window):
        model = toxicity._train(texts, toxic.astype(float), np.ones(400), window, 8, 400, 1)
        return ((toxicity._probabilities(held, model.gram_scores(), model.bias, window) >= 0.5) == toxic[:200]).mean()

    assert right(4) > 0.95 > right(1)


def test_scores_equal_a_plain_loop():
    source = random.Random(4)
    texts = ["".join(source.choice("abÜé .1\n") for _ in range(source.randrange(60))) for _ in range(50)]
    table = np.random.default_rng(1).normal(size=1 << toxicity.BUCKET_BITS).astype(np.float32)
    bias = 0.5

    def bucket(gram):
        hashed = 0
        for i, char in enumerate(gram):
            code = 0 if char == " " else ord(char)
            hashed = code if i == 0 else (hashed * 0x01000193 & 0xFFFFFFFF) ^ code
        mixed = hashed * 0x9E3779B1 & 0xFFFFFFFF
        return ((mixed ^ mixed >> 15) * 0x85EBCA6B & 0xFFFFFFFF) >> 32 - toxicity.BUCKET_BITS

    def plain(text, window):
        words = "".join(c.lower() if c.isalpha() else " " for c in text).split()
        grams = [[bucket(f" {w} "[i:i + n]) for n in toxicity.GRAM_LENGTHS for i in range(len(w) + 3 - n)] for w in words]
        bags = [[table[g] for bag in grams[i:i + window] for g in bag] for i in range(len(words))]
        return 1 / (1 + np.exp(-max(sum(b) / max(len(b), 1) for b in bags) - bias)) if bags else 0.0

    for window in (1, 3):
        assert np.allclose(toxicity._probabilities(texts, table, bias, window), [plain(t, window) for t in texts], atol=1e-5)
