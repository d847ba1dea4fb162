"""Repairs against a search of all edits, and odd conversations."""

import hashlib
import random
import re

from modelyard.llm import repair


def _by_search(codes):
    """The cheapest edits found by trying all, within the cost of deleting every turn."""
    best = (4 * len(codes), "D" * len(codes))

    def extend(at, roles, cost, edits):
        nonlocal best
        if cost > best[0]:
            return
        if at == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, edits))
        for role in "ua":
            if not edits.endswith("II"):
                extend(at, roles + role, cost + 3, edits + "I")
        if at < len(codes):
            own, cut_off = codes[at].lower(), 3 * codes[at].isupper()
            if own in "sua":
                extend(at + 1, roles + own, cost + cut_off, edits + "K")
            if own != repair.MUST_GO:
                for role in "ua":
                    extend(at + 1, roles + role, cost + 3 + cut_off, edits + "R")
            extend(at + 1, roles, cost + 4, edits + "D")

    extend(0, "", 0, "")
    return best


def test_same_as_trying_all_edits():
    source = random.Random(1)
    for _ in range(150):
        codes = "".join(source.choice("suaxSUAX-") for _ in range(source.randrange(5)))
        assert repair.lightest_repair(codes) == _by_search(codes), codes


def test_segments_change_nothing(monkeypatch):
    source = random.Random(2)
    all_codes = ["".join(source.choice("suaxSUAX-") for _ in range(30)) for _ in range(60)] + ["x" * 30, "-" * 30, "ua" * 15]
    whole = [repair.lightest_repair(c) for c in all_codes]
    for size in (1, 4):
        repair.lightest_repair.cache_clear()
        monkeypatch.setattr(repair, "SEGMENT", size)
        assert [repair.lightest_repair(c) for c in all_codes] == whole
    repair.lightest_repair.cache_clear()


def test_repaired_turns_and_odd_rows(spark):
    # Made-up chats.
    rows = [(1, 1, "user", "Hello there."), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."), (1, 5, "user", "Bye."),
            (2, None, None, None), (3, 1, "tool", "What is it?"), (3, 2, "assistant", "A cat"),
            (None, 1, "system", "Be kind."), (None, 2, "user", "Why?"), (None, 3, "assistant", "So.")]
    long = [(9, i, "assistant" if i % 2 else "user", f"Part {i}.") for i in range(2500)]
    schema = "conv_id bigint, turn bigint, role string, text string, place int, step string"
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows + long], schema).repartition(4)
    keys = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,), (9,), (None,)], "conv_id bigint")
    found = {r["conv_id"]: r for r in repair.repair_report(turns, keys).collect()}
    assert len(found) == 6

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert tuple(found[1])[1:] == (2, 0, 1, 0, 1, 7, "KKDKI", sha("user:Hello there.", "assistant:Hello.", "user:Bye.", "assistant:"))
    assert tuple(found[2])[1:] == (0, 1, 0, 0, 0, 4, "D", sha())
    assert tuple(found[3])[1:] == (0, 0, 0, 1, 1, 6, "RK", sha("user:What is it?", "assistant:A cat"))
    assert tuple(found[4])[1:] == (0, 0, 0, 0, 0, 0, "", sha())
    assert tuple(found[None])[6:8] == (0, "KKK")
    assert found[9]["audit"] == "K" * 2500 and found[9]["repaired_sha256"] == sha(*(f"{r[2]}:{r[3]}" for r in long))
    repaired = repair.repaired_turns(turns, repair.find_repairs(turns)).where("conv_id = 1").orderBy("place").collect()
    assert [(r["edit"], r["role"], r["text"]) for r in repaired] == [
        ("K", "user", "Hello there."), ("K", "assistant", "Hello."), ("K", "user", "Bye."), ("I", "assistant", "")]
    assert repair.repair_report(turns.limit(0), keys.limit(0)).collect() == []
