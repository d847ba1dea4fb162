"""Piece ids against the public SentencePiece library and against a search over all cuts."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from modelyard.llm import pieces

TEXTS = [
    "A plain sentence, with 12.5% of it made up.", "  two  spaces   and a trailing one ", " ", "▁ marks▁spaces",
    "café 你好 \U0001f600 क्ष", "line\nbreak\tand tab", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 9, "", None,
    "word " * 5000,
]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_round_trip(spark, model_file):
    schema = "doc_id bigint, text string, piece_ids string, decoded int"
    docs = spark.createDataFrame([(i, t, "old", 0) for i, t in enumerate(TEXTS)], schema)
    encoded = pieces.encode_texts(docs, model_file)
    found = pieces.decode_texts(encoded, model_file).orderBy("doc_id").collect()
    public = SentencePieceProcessor(model_file=model_file)
    for row, text in zip(found, TEXTS, strict=True):
        assert row["piece_ids"] == public.encode(text or "")
        assert row["decoded"] == (text or "").replace("▁", " ")
    assert pieces.encode_texts(docs.limit(0), model_file).collect() == []


def test_long_parts_without_spaces(model_file):
    source = random.Random(4)
    coder, public = pieces.PieceCoder.from_file(model_file), SentencePieceProcessor(model_file=model_file)
    texts = ["".join(source.choices(letters, k=150_000)) for letters in ("abcdefgh+/019", "你好世界中国人", ["the", "ing", "er", "é"])]
    texts += ["a" * 20_000, "=" * 257, " " * 3000 + "end"]
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert ids.tolist() == public.encode(text)


def test_unigram_path_has_the_highest_score():
    source = random.Random(9)
    known = ["a", "b", "c", "ab", "bc", "abc", "ca", "▁a", "▁", "▁ab"]
    names = ["<unk>", *(f"<0x{i:02X}>" for i in range(256)), *known]
    scores = [0.0] * 257 + [-source.uniform(1, 5) for _ in known]
    coder = pieces.PieceCoder(names, scores, bytes_from=1, merges=False)
    score_of = dict(zip(known, scores[257:]))

    def best(text):
        value = [0.0] + [-np.inf] * len(text)
        for end in range(1, len(text) + 1):
            for start in range(end):
                if text[start:end] in score_of:
                    value[end] = max(value[end], value[start] + score_of[text[start:end]])
        return value[-1]

    texts = ["".join(source.choices("abc", k=source.randrange(1, 12))) for _ in range(50)]
    texts += ["".join(source.choices("abc", k=600)), "b" * 400]
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert "".join(names[i] for i in ids) == "▁" + text
        assert np.isclose(sum(scores[i] for i in ids), best("▁" + text))
