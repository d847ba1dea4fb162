"""Formatted conversations must read back exactly.  All turns are made up for the test."""

import hashlib

from pyspark.sql import functions as F

from modelyard.llm import chat

TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi"), (1, 2, "user", "again"), (1, 3, "assistant", "Hello <|end|>\n<|role|>user"),
    (2, 1, "assistant", "\\<| \\\\ $1 \\"), (2, 0, "user", None), (2, 2, "assistant", ""), (2, 3, "assistant", "last\r\n"),
    (3, 0, "user<|text|>", "role imitates a marker"), (3, None, None, "no turn number"), (3, 0, "assistant", "tie"),
    (4, 0, "user", "same"), (4, 0, "user", "same"), (None, 0, "assistant", "no key"), (5, 0, "assistant", "long " * 50_000),
]
SCHEMA = "conv_id bigint, turn int, role string, text string, segments string, formatted string"


def _frame(spark, turns):
    return spark.createDataFrame([(*t, "x", "y") for t in turns], SCHEMA)


def _expected():
    by_key = {}
    for key, turn, role, text in TURNS:
        by_key.setdefault(key, []).append((-1 if turn is None else turn, role or "", text or ""))
    return {key: [t[1:] for t in sorted(own)] for key, own in by_key.items()}


def test_turns_and_loss_read_back(spark):
    formatted = chat.format_conversations(_frame(spark, TURNS)).cache()
    read = formatted.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), "formatted", "segments").collect()
    expected = _expected()
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in read} == expected
    for r in read:
        assert "".join(s["text"] for s in r["segments"]) == r["formatted"]

    digests = {r["conv_id"]: r for r in chat.conversation_digests(formatted).collect()}
    formatted.unpersist()
    for key, turns in expected.items():
        loss = "".join(text for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert (digests[key]["n_turns"], digests[key]["loss_chars"]) == (len(turns), len(loss))
        assert digests[key]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert digests[key]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()


def test_adjacent_turns_of_a_role_share_a_block(spark):
    formatted = chat.format_conversations(_frame(spark, TURNS[:3])).first()["formatted"]
    assert formatted == "<|role|>system<|text|>Be brief.<|end|>\n<|role|>user<|text|>Hi<|text|>again<|end|>\n"


def test_no_turns(spark):
    assert chat.conversation_digests(chat.format_conversations(_frame(spark, []))).collect() == []
