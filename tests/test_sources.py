"""File readers round-trip made-up files; slicing and ordered joins on small cases."""

import datetime as dt
import os
import tempfile

import pytest
from modelyard.sources.files import read_corpus, read_items, read_lookup, read_ratings, read_users


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_read_ratings_keeps_line_order(spark):
    folder = tempfile.mkdtemp(prefix="ratings-")
    # Made-up rating lines: user, item, rating, epoch seconds.
    lines = [f"{(i * 7) % 13}\t{(i * 5) % 17}\t{1 + i % 5}\t{1_000_000 + i}" for i in range(300)]
    path = _write(folder, "u.data", "\n".join(lines) + "\n")
    rows = read_ratings(spark, path).orderBy("seq").collect()
    assert [r["seq"] for r in rows] == list(range(1, 301))
    assert [(r["user_id"], r["item_id"]) for r in rows] == [((i * 7) % 13, (i * 5) % 17) for i in range(300)]
    assert rows[0]["rated_at"] == dt.datetime(1970, 1, 12, 13, 46, 40)


def test_read_users_items_and_lookups(spark):
    folder = tempfile.mkdtemp(prefix="dims-")
    # Made-up user, item and genre records.
    users = _write(folder, "u.user", "1|24|M|technician|07102\n2|53|F|none|A1B2C\n")
    items = _write(folder, "u.item", "1|Film One (1995)|01-Jan-1995||http://x|0|1\n2|Two|31-Feb-1996||\n")
    genres = _write(folder, "u.genre", "unknown|0\nChildren's|3\n\n")
    u = read_users(spark, users).collect()
    assert [r["zip_code"] for r in u] == ["07102", "A1B2C"] and u[1]["occupation"] == "none"
    it = read_items(spark, items).orderBy("item_id").collect()
    assert it[0]["release_date"] == dt.date(1995, 1, 1) and it[1]["release_date"] is None
    assert [r["url"] for r in it] == ["http://x", None]
    g = read_lookup(spark, genres, "genre STRING, genre_id INT").collect()
    assert [(r["genre"], r["genre_id"]) for r in g] == [("unknown", 0), ("Children's", 3)]


def test_read_corpus_tree(spark):
    root = tempfile.mkdtemp(prefix="corpus-")
    # Made-up messages; one file name appears under two groups.
    _write(root, "train/sci.space/101", "From: a\nSubject: s\n\nbody\n")
    _write(root, "train/rec.autos/101", "From: a\nSubject: s\n\nbody\n")
    _write(root, "test/alt.atheism/7", "From: b\r\nSubject: t\r\n\r\nx\r\n")
    rows = sorted((r["split"], r["label"], r["message_id"], r["text"]) for r in read_corpus(spark, root).collect())
    assert rows[0] == ("test", "alt.atheism", "7", "From: b\r\nSubject: t\r\n\r\nx\r\n")
    assert [r[:3] for r in rows[1:]] == [("train", "rec.autos", "101"), ("train", "sci.space", "101")]



def test_sort_ratings_positions(spark):
    from modelyard.operators.cleaning import sort_ratings
    rows = [(1, 1, 10), (2, 2, 10), (3, 1, 2), (4, 1, 30), (5, 2, 20), (6, 3, 10),
            (7, 2, 30), (8, 1, 40), (9, 2, 5), (10, 3, 20)]
    df = spark.createDataFrame(rows, "seq bigint, user_id bigint, item_id bigint").repartition(3)
    got = {r["seq"]: r["pos"] for r in sort_ratings(df).collect()}
    assert [s for s, _ in sorted(got.items(), key=lambda kv: kv[1])] == [3, 1, 4, 8, 9, 2, 5, 7, 6, 10]
