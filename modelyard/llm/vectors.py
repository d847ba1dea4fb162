"""Preparing embedding columns for numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """Whether a vector is not null or empty and all its components are finite numbers."""
    values = F.col(vector).cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(sound & (F.size(values) > 0), F.lit(False))


def usable(vector: str) -> Column:
    """Whether a vector is finite and not zero."""
    return finite(vector) & F.exists(F.col(vector).cast("array<double>"), lambda x: x != 0)


def of_one_length(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector has the commonest length; of equally common ones the shortest counts."""
    size = F.size(vector)
    lengths = rows.groupBy(size.alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(size == lengths["length"]) if lengths else rows


def vectors(rows: DataFrame, key: str, vector: str, *others: Column) -> DataFrame:
    """(id, vector) of the rows with a usable vector, in double precision, and other columns.

    Vectors of another length than most cannot be compared with them and are left out.
    """
    found = of_one_length(rows.where(usable(vector)), vector)
    return found.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"), *others)


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column, all of one length, as rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
