"""Removed passages against a comparison of every line with every earlier one."""

import random

from modelyard.llm import line_dedup

SCHEMA = "doc_id bigint, text string, runs string, doc int, version int, line int, hash int"


def _kept_by_comparison(texts, min_words):
    """Texts by key without the lines of runs that match earlier lines over ``min_words`` words."""
    lines = [(key, i, " ".join(content.split())) for key, text in sorted(texts.items())
             for i, content in enumerate(text.split("\n")) if content.strip()]
    cut = set()
    for q in range(len(lines)):
        for p in range(q):
            n = words = 0
            while q + n < len(lines) and lines[p + n][2] == lines[q + n][2] and lines[q + n][0] == lines[q][0] \
                    and lines[p + n][0] == lines[p][0]:
                words += len(lines[q + n][2].split())
                n += 1
            if words >= min_words:
                first, last = lines[q][1], lines[q + n - 1][1]
                cut.update((lines[q][0], i) for i in range(first, last + 1))
    return {key: "\n".join(c for i, c in enumerate(text.split("\n")) if (key, i) not in cut) for key, text in texts.items()}


def _removed(spark, rows, **options):
    docs = spark.createDataFrame([(*r, "x", 1, 2, 3, 4) for r in rows], SCHEMA)
    found = line_dedup.remove_repeated_lines(docs, **options)
    assert found.columns == [*docs.columns, "removed_lines"]
    return found.collect()


def test_same_as_comparing_all_lines(spark):
    source = random.Random(8)
    texts = {}
    for key in range(60):
        lines = [source.choice(["a", "b b", "c c c", "d", "", "e e"]) for _ in range(source.randrange(12))]
        texts[key] = "\n".join(lines)
    found = {r["doc_id"]: r["text"] for r in _removed(spark, texts.items(), min_words=6)}
    assert found == _kept_by_comparison(texts, 6)


def test_later_copies_of_a_passage_go(spark):
    passage = "\n".join(f"line {i} of a passage that many documents share word for word" for i in range(5))
    rows = [(3, f"own start\n{passage}\nown end"), (1, f"first\r\n{passage}"), (2, passage.replace("\n", "\n\n")),
            (4, "line 1 of a passage that many documents share word for word"), (5, None), (6, ""), (None, "no key")]
    found = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in _removed(spark, rows)}
    assert found == {1: (rows[1][1], 0), 2: ("", 9), 3: ("own start\nown end", 5), 4: (rows[3][1], 0), 5: (None, 0),
                     6: ("", 0), None: ("no key", 0)}


def test_repeated_rows_are_one_document(spark):
    text = "\n".join("some words that stand in a long text " * 2 + str(i) for i in range(5000))
    found = _removed(spark, [(1, text), (1, text), (2, text)])
    assert sorted((r["doc_id"], r["text"] == text, r["removed_lines"]) for r in found) == [
        (1, True, 0), (1, True, 0), (2, False, 5000)]
    assert _removed(spark, []) == []
