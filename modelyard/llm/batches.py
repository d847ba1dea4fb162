"""Helpers for functions that process Arrow batches of texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import types as T

# Texts handled together; bounds the temporary arrays, not what is processed.
BLOCK_CHARS = 1_000_000


def similar_length_blocks(sizes, limit: int = BLOCK_CHARS) -> Iterator[np.ndarray]:
    """Row numbers in blocks of rows of similar size, about ``limit`` in total each.

    A row above the limit forms its own block, so nothing is cut.
    """
    sizes = np.asarray(sizes, dtype=np.int64)
    order = np.argsort(-sizes, kind="stable")
    first, total = 0, 0
    for i, row in enumerate(order):
        if total and total + sizes[row] > limit:
            yield order[first:i]
            first, total = i, 0
        total += sizes[row]
    if first < len(order):
        yield order[first:]


@lru_cache(maxsize=1)
def _lower_letters() -> np.ndarray:
    """For each code point its lower-case form if it is a letter, else 0."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


class LetterBlock:
    """Several texts as one array of lower-case letters, 0 for every other character.

    ``letters`` starts with a 0 and has one after each text; word ``w`` covers
    ``letters[start[w]:end[w]]``; the words of text ``d`` are
    ``first_word[d]:first_word[d + 1]``; ``text_start`` is each text's offset.
    """

    def __init__(self, texts: list[str]):
        joined = "\n" + "\n".join(texts) + "\n"
        codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        self.letters = _lower_letters()[codes]
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        self.text_start = np.concatenate([[1], 1 + np.cumsum(lengths + 1)])
        inside = (self.letters != 0).view(np.int8)
        edges = np.diff(inside)
        self.start = np.flatnonzero(edges == 1) + 1
        self.end = np.flatnonzero(edges == -1) + 1
        self.first_word = np.searchsorted(self.start, self.text_start)


def with_fields(schema: T.StructType, extra: str) -> T.StructType:
    """``schema`` followed by the fields of the DDL string ``extra``."""
    return T.StructType(schema.fields + T.StructType.fromDDL(extra).fields)
