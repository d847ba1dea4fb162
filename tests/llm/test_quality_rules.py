"""Quality counts against plain loops, and verdicts that follow the group."""

import random
import re

from modelyard.llm import quality

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string, kept int"


def _docs(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)


def _by_loops(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, repeated = {}, 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen[line] = True
    covered = set()
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    for i, window in enumerate(windows):
        if windows.count(window) > 1:
            covered.update(range(i, i + 8))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)


def test_counts_equal_plain_loops(spark):
    source = random.Random(5)
    # Made-up texts: few words, so windows repeat, and white space that is none in ASCII.
    words = ["a", "b", "é", "#", "$<", "　", "\x1c", "x y"]
    texts = ["".join(source.choice(words) + source.choice([" ", " ", "\n", "\t", "  ", "\r\n", "\v"]) for _ in range(source.randrange(120)))
             for _ in range(150)]
    texts += [None, "", " \n ", "a " * 20_000, "ab" * 50_000, "one two three four five six seven eight", "z\n" * 9]
    found = quality.measure_quality(_docs(spark, [(i, t, None, None) for i, t in enumerate(texts)]))
    assert found.columns == ["doc_id", "text", "lang", "source", "kept", *quality.COUNTS]
    counts = {r["doc_id"]: tuple(r[c] for c in quality.COUNTS) for r in found.collect()}
    long = texts.index("a " * 20_000)
    assert counts.pop(long) == (20_000, 20_000, 0, 0, 20_000)
    assert counts == {i: _by_loops(t) for i, t in enumerate(texts) if i != long}


def test_limits_follow_language_and_source(spark):
    source = random.Random(6)

    def text(symbol_share):
        return " ".join(source.choice("abcdefghij") * source.randrange(2, 8) + ("#" if source.random() < symbol_share else "")
                        for _ in range(60))

    prose = [(i, text(0), "en", "books") for i in range(200)]
    tables = [(1000 + i, text(0.5), "en", "tables") for i in range(200)]
    few = [(2000, text(0.9), "en", "new"), (2001, text(0), "en", "new"), (2002, text(0), None, None), (2003, text(0.9), None, None)]
    noisy = [(3000, text(0.5), "en", "books"), (3001, "too short", "en", "books"), (3002, "again and " * 100, "en", "tables"), (3003, None, "en", "books")]
    docs = _docs(spark, prose + tables + few + noisy + few[1:2])
    kept = quality.filter_quality(docs)
    assert kept.columns == docs.columns
    found = sorted(r["doc_id"] for r in kept.collect())
    # Symbols are normal among tables, but not among books.
    assert set(range(200)) <= set(found) and set(range(1000, 1200)) <= set(found)
    assert not {3000, 3001, 3002, 3003} & set(found)
    assert found.count(2001) == 2 and 2002 in found
    assert quality.filter_quality(docs.limit(0)).collect() == []
