"""Join helpers that only broadcast what has a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.session import cut_lineage

# Largest estimated size of a side that may be shipped to every executor.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
# A key is frequent when it holds more than one part in this many of all rows.
HOT_KEYS = 10_000


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate for ``df`` (from file sizes and column widths), without a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when its estimated size is at most ``max_bytes``, else ``df`` unchanged.

    The estimate comes from the optimizer's statistics (scan file sizes scaled by
    the projected columns), so checking costs no extra pass over the data.  Above
    the bound, or when the estimate is unknown, the side is left to the planner,
    and adaptive execution can still switch to a broadcast once the shuffle has
    measured the side's real size.
    """
    return F.broadcast(df) if is_small(df, max_bytes) else df


def is_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether the estimated size of ``df`` is known and at most ``max_bytes``."""
    try:
        return estimated_bytes(df) <= max_bytes
    except Exception:
        return False


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, n_rows: str, spread: str, total: int,
                 max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``rows`` joined with ``per_key``, which has one row per ``key`` and its number of rows ``n_rows``.

    A large ``per_key`` is joined by shuffle.  Keys with more than a ten-thousandth of the ``total``
    rows, fewer than ``HOT_KEYS`` by definition, are then cut into slices by the hash of column
    ``spread``, so that no task gets all rows of a frequent key.
    """
    if is_small(per_key, max_bytes):
        return rows.join(F.broadcast(per_key), key)
    per_key = cut_lineage(per_key.withColumn("slices", F.ceil(F.col(n_rows) / F.lit(total / HOT_KEYS))))
    hot = F.broadcast(per_key.where("slices > 1").select(key, "slices"))
    sliced = rows.join(hot, key, "left").withColumn("slice", F.pmod(F.xxhash64(spread), F.coalesce("slices", F.lit(1))))
    copies = per_key.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1)))
    return sliced.drop("slices").join(copies.drop("slices"), [key, "slice"]).drop("slice")
