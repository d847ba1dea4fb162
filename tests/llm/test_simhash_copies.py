"""SimHash fingerprints, and their groups against a comparison of all pairs."""

import random

import pytest
import xxhash

from modelyard.llm import simhash
from modelyard.operators.components import connected_components


def _groups(values, linked):
    """Smallest reachable value of each, by comparing all pairs."""
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    ordered = sorted(root)
    for i, a in enumerate(ordered):
        for b in ordered[i + 1:]:
            if linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {v: find(v) for v in ordered}


def _signed(value):
    return value - (1 << 64) if value >> 63 else value


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_links_connect_what_all_pairs_connect(spark, distance):
    source = random.Random(distance)
    prints = set()
    for _ in range(12):
        value = source.getrandbits(64)
        for _ in range(12):
            prints.add(value)
            for bit in source.sample(range(64), source.randrange(1, 6)):
                value ^= 1 << bit
        # Differences that lie in one block of bits
        low = source.choice((0, 22, 43))
        prints.add(value ^ sum(1 << b for b in source.sample(range(low, low + 21), 3)))
    prints |= {0, 1, (1 << 64) - 1}
    rows = spark.createDataFrame([(_signed(p),) for p in prints], "print bigint")
    links = simhash.linked_fingerprints(rows, "print", distance)
    assert all(((r["a"] ^ r["b"]) & (1 << 64) - 1).bit_count() <= distance for r in links.collect())
    roots = {r["node"]: r["root"] for r in connected_components(links, "a", "b").collect()}
    expected = _groups([_signed(p) for p in prints], lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= distance)
    assert {v: roots.get(v, v) for v in expected} == expected


def _plain_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_documents(spark):
    source = random.Random(3)
    vocabulary = [f"word{i}" for i in range(500)]
    base = source.choices(vocabulary, k=400)
    texts = [" ".join(base), " ".join(base).upper(), " ".join([*base[:-1], "changed"]), "one", "One ", "two words", None, "", " \n",
             " ".join(source.choices(vocabulary, k=70_000))]
    texts += [" ".join(source.choices(vocabulary, k=source.randrange(3, 40))) for _ in range(60)]
    rows = [(100 - i, t, "x", 1, 2) for i, t in enumerate(texts)] + [(100, texts[0], "x", 1, 2), (None, "alone here", "x", 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, print string, first int, root int")
    prints = {key: _plain_fingerprint(text or "") for key, text, *_ in rows}
    groups = _groups(set(prints.values()), lambda a, b: (a ^ b).bit_count() <= 3)
    smallest = {}
    for key, value in prints.items():
        if key is not None:
            smallest[groups[value]] = min(key, smallest.get(groups[value], key))
    found = simhash.near_duplicates(docs).collect()
    assert sorted(map(str, found)) == sorted(
        str(type(found[0])(doc_id=k, fingerprint=f"{prints[k]:016x}", component_id=smallest.get(groups[prints[k]]))) for k, *_ in rows)
    kept = simhash.keep_first_copies(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {*smallest.values(), None}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash.near_duplicates(docs).collect() == [] and simhash.keep_first_copies(docs).collect() == []


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 300)] + [(1000, 1000 + i) for i in range(1, 400)] + [(5000, 4999), (4999, 5000), (7, 7)]
    random.Random(1).shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint").repartition(7), "a", "b").collect()
    expected = {i: 0 for i in range(1, 301)} | {1000 + i: 1000 for i in range(1, 400)} | {5000: 4999}
    assert {r["node"]: r["root"] for r in found} == expected and len(found) == len(expected)
