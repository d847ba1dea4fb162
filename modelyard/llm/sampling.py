"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold_of(key: str, folds: int):
    """crc32 of the key as text, modulo ``folds``; a null key falls into fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds, F.lit(0)).cast("int")


def rows_per_label(rows: DataFrame, key: str, label: str, limit: int, size: str | None = None,
                   size_limit: int = 0) -> DataFrame:
    """All (key, label) rows of a label, or about ``limit`` chosen by a hash of the key when there are more.

    With a ``size`` column, rows are also left out until a label's sizes add up to about
    ``size_limit`` at most.  Only sums per label are gathered; each task decides on its own rows.
    """
    rows = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull())
    step = F.ceil(F.count("*") / limit)
    if size:
        step = F.greatest(step, F.ceil(F.sum(size) / size_limit))
    steps = rows.groupBy(label).agg(step.alias("_step"))
    return rows.join(steps, label).where(F.pmod(F.xxhash64(key), "_step") == 0).select(key, label)


def about(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """All rows, or about ``limit`` of them chosen by a hash of the key when there are more.

    Each task decides on its own rows, so no candidates are gathered anywhere.
    """
    step = max(1, -(-rows.count() // limit))
    return rows.where(F.pmod(F.xxhash64(key), F.lit(step)) == 0)
