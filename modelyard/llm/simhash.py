"""Near-duplicate documents by SimHash fingerprints and meeting Hamming balls.

Two fingerprints within an even distance have a value in between that lies within half
the distance of both.  Every fingerprint therefore emits all variants within half the
distance, and a shuffle brings equal variants together.  An odd distance leaves one bit
over: one of three blocks of bits is blanked in the variants, and may differ by that bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.operators.components import connected_components
from modelyard.session import cut_lineage

BLOCKS = ((0, 22), (22, 43), (43, 64))
SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of the word shingles of a text; 0 when it has no word.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer words is
    one shingle.  A bit is set when more than half of the shingles' XXH64 values have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, min(shingle_words, len(words)))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for part in np.split(hashes, range(65536, len(hashes), 65536)):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def _flips(positions, most: int, least: int = 0) -> np.ndarray:
    """All masks of ``least`` to ``most`` bits out of ``positions``."""
    return np.array([sum(1 << p for p in c) for n in range(least, most + 1) for c in combinations(positions, n)],
                    dtype=np.uint64)


def _variants(distance: int) -> list[tuple[np.uint64, np.ndarray]]:
    """For each kind of variant the bits it blanks and the flips of the others."""
    if distance % 2 == 0:
        return [(np.uint64(0), _flips(range(64), distance // 2))]
    return [(np.uint64(((1 << high) - 1) ^ ((1 << low) - 1)), _flips([p for p in range(64) if not low <= p < high], distance // 2))
            for low, high in BLOCKS]


def _links_of_task(kinds: np.ndarray, keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a variant within ``distance``, without listing all pairs.

    Fingerprints that agree in the blanked bits are close enough to link to the first of
    them.  Those that differ by one blanked bit link through their firsts.  Three
    differing bits in one blanked block are looked up among equal remainders.
    """
    found = [(np.empty(0, np.uint64), np.empty(0, np.uint64))]
    for kind, (blank, _) in enumerate(_variants(distance)):
        key, value = keys[kinds == kind], prints[kinds == kind]
        order = np.argsort(key)
        key, value = key[order], value[order]
        shared = np.zeros(len(key), dtype=bool)
        same = key[1:] == key[:-1]
        shared[1:] |= same
        shared[:-1] |= same
        if not shared.any():
            continue
        # The key has 0 in all blanked bits, so key | blanked bits names a variant and a block value.
        full = (key | (value & blank))[shared]
        order = np.argsort(full)
        full, value = full[order], value[shared][order]
        new = np.r_[True, full[1:] != full[:-1]]
        firsts, names = value[new], full[new]
        found.append((value[~new], firsts[np.cumsum(new) - 1][~new]))
        if distance % 2:
            bits = [p for p in range(64) if int(blank) >> p & 1]
            exact = (value & ~blank) == (full & ~blank)
            values = np.sort(value[exact])
            for mask in _flips(bits, 1, 1):
                at = np.minimum(np.searchsorted(names, names ^ mask), len(names) - 1)
                hit = (names[at] == names ^ mask) & (names & mask == 0)
                found.append((firsts[hit], firsts[at[hit]]))
            if distance == 3 and len(values):
                remainder, count = np.unique(values & ~blank, return_counts=True)
                several = values[np.isin(values & ~blank, remainder[count > 1])]
                for mask in _flips(bits, 3, 3) if len(several) else ():
                    at = np.minimum(np.searchsorted(values, several ^ mask), len(values) - 1)
                    hit = values[at] == several ^ mask
                    found.append((several[hit], values[at[hit]]))
    a, b = (np.concatenate(side) for side in zip(*found))
    near = (np.bitwise_count(a ^ b) <= distance) & (a != b)
    return a[near], b[near]


def linked_fingerprints(prints: DataFrame, column: str, distance: int) -> DataFrame:
    """Links (a, b) that connect the same fingerprints as all pairs within ``distance`` bits.

    ``prints`` holds each BIGINT fingerprint once.  The distance is 0 to 3 or even.
    """
    if distance < 0 or distance % 2 and distance > 3:
        raise ValueError("the distance must be 0 to 3, or even")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        variants = _variants(distance)
        for batch in batches:
            values = batch[0].to_numpy().view(np.uint64)
            for part in np.split(values, range(2048, len(values), 2048)):
                for kind, (blank, flips) in enumerate(variants):
                    keys = ((part & ~blank)[:, None] ^ flips).ravel()
                    yield pa.RecordBatch.from_pydict({
                        "kind": np.full(len(keys), kind, np.int8), "variant": keys.view(np.int64),
                        "print": np.repeat(part, len(flips)).view(np.int64)})

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if parts:
            kinds, keys, values = (np.concatenate([p[c].to_numpy() for p in parts]) for c in range(3))
            a, b = _links_of_task(kinds, keys.view(np.uint64), values.view(np.uint64), distance)
            yield pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

    emitted = prints.select(column).mapInArrow(emit, "kind tinyint, variant bigint, print bigint")
    return emitted.repartition("variant").mapInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    distance: int = 3) -> DataFrame:
    """One row per document: its key, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest key that links of at most ``distance`` bits reach.
    Texts that are null or have no word share the fingerprint 0 and link like any other.
    """
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch[1]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(values.view(np.int64))], names=["key", "print"])

    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    rows = cut_lineage(rows.mapInArrow(prints, "key bigint, print bigint"))
    distinct = cut_lineage(rows.groupBy("print").agg(F.min("key").alias("first")))
    roots = connected_components(linked_fingerprints(distinct, "print", distance), "a", "b")
    placed = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    members = placed.join(smallest, "root").select("print", "component_id")
    return rows.join(members, "print").select(
        F.col("key").alias(key), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def keep_first_copies(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The documents with the smallest key of each group of near-duplicates."""
    kept = near_duplicates(docs, key, **options).where(F.col(key).eqNullSafe(F.col("component_id")))
    kept = kept.select(F.col(key).alias("_kept")).distinct()
    return docs.join(kept, docs[key].eqNullSafe(kept["_kept"]), "left_semi")
