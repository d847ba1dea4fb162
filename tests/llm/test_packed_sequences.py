"""Packed sequences must give back every document's ids, and fill as well as any choice could."""

import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from modelyard.llm import packing

TEXTS = [
    "Short text.", "", None, "Some <|endoftext|> inside", "café naïve 你好 \U0001f600 x-y_z 3.14!",
    "repeated row", "repeated row", "many words, " * 9000, " \n\t ", "İstanbul   nbsp em",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _check(rows, texts, tokenizer_file, size):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r["length"] * 4 == len(r["ids"]) and r["length"] > 0
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        documents[r["doc_id"]].append(r)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= size and end & (end - 1) == 0
    for key, text in enumerate(texts):
        own = sorted(documents[key], key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r["start"] for r in own] == list(itertools.accumulate([0] + [r["length"] for r in own]))[:-1]
        assert {r["doc_tokens"] for r in own} == {len(ids)}


def test_every_id_lies_in_one_piece(spark, tokenizer_file):
    source = random.Random(2)
    texts = TEXTS + [" ".join(source.choices(["alpha", "Beta,", "gamma.", "über", "x1"], k=source.randrange(400))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, start int, ids string")
    for size in (256, 4096):
        _check(packing.pack_documents(docs.repartition(3), tokenizer_file, size=size).collect(), texts, tokenizer_file, size)


def test_ids_of_all_letters_and_digits_before_a_comma(tokenizer_file):
    chars = [c for c in map(chr, range(0x80, 0x30000)) if c.isalnum()]
    words = [word for c in chars for word in (f"{c},", f"a{c}.")] + ["BELEDİYESİ,"]
    word_ids = packing.WordIds(tokenizer_file)
    expected = Tokenizer.from_file(tokenizer_file).encode_batch(words, add_special_tokens=False)
    wrong = [w for w, e in zip(words, expected) if np.frombuffer(word_ids.of_text(w), dtype="<u4").tolist() != e.ids]
    assert wrong == []


def test_null_keys_and_no_documents(spark, tokenizer_file):
    docs = spark.createDataFrame([(None, "a b"), (None, None)], "doc_id bigint, text string")
    assert [r["doc_id"] for r in packing.pack_documents(docs, tokenizer_file).collect()][:2] == [None, None]
    assert packing.pack_documents(docs.limit(0), tokenizer_file).collect() == []


def test_chosen_lengths_fill_best():
    source = random.Random(7)
    for _ in range(200):
        lengths = [source.randrange(1, 30) for _ in range(source.randrange(1, 9))]
        capacity = source.randrange(1, 80)
        counts = {n: lengths.count(n) for n in lengths}
        chosen = packing.best_fill(counts, capacity)
        assert all(0 < times <= counts[n] for n, times in chosen.items())
        sums = {sum(c) for k in range(len(lengths) + 1) for c in itertools.combinations(lengths, k)}
        assert sum(n * times for n, times in chosen.items()) == max(s for s in sums if s <= capacity)
