"""Exact global order statistics and running maxima without a single-partition window.

A window with no ``partitionBy`` moves every row to one task.  These helpers
instead look at a histogram of the ordering column (a few hundred numbers sent
to the driver per pass) and keep the row-level work distributed:

* :func:`values_at_ranks` finds the exact values at given 1-based ranks by
  refining an equal-width histogram until the searched bucket is small;
* :func:`prefix_max_before` gives every row the maximum of a value over all rows
  earlier in a global order, using a small table of per-bucket maxima and a
  window per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

HISTOGRAM_BUCKETS = 1024
# Below this many rows the searched range is finished with a sorted take.
SMALL_RANGE_ROWS = 200_000


def _bucket(x: Column, lo, hi, buckets: int) -> Column:
    width = (float(hi) - float(lo)) + 1.0
    raw = F.floor((x.cast("double") - F.lit(float(lo))) * F.lit(float(buckets)) / F.lit(width))
    return F.least(F.greatest(raw, F.lit(0)), F.lit(buckets - 1)).cast("int")


def values_at_ranks(df: DataFrame, col: str, ranks, buckets: int = HISTOGRAM_BUCKETS) -> dict:
    """Exact value of ``col`` at each 1-based rank among its non-null values.

    Returns ``{rank: value}``; ranks outside ``1..n`` map to None.  Each pass is a
    filtered scan plus a ``groupBy(bucket)`` whose result has at most ``buckets``
    rows, so the driver never sees row-level data.  Ranks that fall in the same
    range share a pass; a range holding at most ``SMALL_RANGE_ROWS`` rows is
    finished with one bounded sorted take per rank.
    """
    x = df.select(F.col(col).alias("x")).where(F.col("x").isNotNull())
    stats = x.agg(F.count("*").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    n, lo0, hi0 = stats["n"], stats["lo"], stats["hi"]
    out = {r: None for r in ranks if r < 1 or r > n}
    # rank -> (lo, hi, rank within [lo, hi], rows in [lo, hi])
    pending = {r: (lo0, hi0, r, n) for r in ranks if 1 <= r <= n}
    for _ in range(64):
        if not pending:
            break
        by_range: dict = {}
        for r, (lo, hi, k, c) in pending.items():
            by_range.setdefault((lo, hi, c), []).append((r, k))
        pending = {}
        for (lo, hi, c), items in by_range.items():
            part = x.where(F.col("x").between(lo, hi))
            if lo == hi:
                out.update({r: lo for r, _ in items})
            elif c <= SMALL_RANGE_ROWS:
                for r, k in items:
                    out[r] = part.orderBy("x").offset(k - 1).limit(1).first()["x"]
            else:
                hist = (part.groupBy(_bucket(F.col("x"), lo, hi, buckets).alias("b"))
                        .agg(F.count("*").alias("c"), F.min("x").alias("mn"), F.max("x").alias("mx"))
                        .orderBy("b").collect())
                for r, k in items:
                    seen = 0
                    for row in hist:
                        if seen + row["c"] >= k:
                            pending[r] = (row["mn"], row["mx"], k - seen, row["c"])
                            break
                        seen += row["c"]
    for r, (lo, hi, k, _) in pending.items():
        out[r] = x.where(F.col("x").between(lo, hi)).orderBy("x").offset(k - 1).limit(1).first()["x"]
    return out


def block_boundaries(df: DataFrame, order_col: str, k: int) -> list:
    """Upper bound of each of the first k-1 contiguous blocks of a k-way split.

    With n rows at positions p = 1..n, block(p) = floor((p-1)*k/n) + 1, so block f
    ends at position ceil(f*n/k).  Returns the ``order_col`` values at those
    positions (None for an empty block).
    """
    n = df.where(F.col(order_col).isNotNull()).count()
    ends = [(f * n + k - 1) // k for f in range(1, k)]
    values = values_at_ranks(df, order_col, sorted(set(e for e in ends if e >= 1)))
    return [values.get(e) if e >= 1 else None for e in ends]


def block_of(order_col: str, boundaries: list) -> Column:
    """1 + the number of block boundaries strictly below the row's value."""
    c = F.col(order_col)
    expr = F.lit(1 + sum(1 for b in boundaries if b is None))
    for b in boundaries:
        if b is not None:
            expr = expr + F.when(c > F.lit(b), 1).otherwise(0)
    return expr.cast("int")


def prefix_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                      buckets: int = HISTOGRAM_BUCKETS, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over rows with a smaller ``order_col``.

    ``order_col`` must be unique.  Rows are cut into equal-width buckets of the
    ordering value (at least ``buckets``, and about one per ``rows_per_bucket``
    rows); the per-bucket maxima form a small table whose running maximum comes
    from a window over that table alone, and it joins back through a broadcast.
    A window partitioned by bucket finishes the job.  NULL values are ignored, as
    ``max`` does.
    """
    stats = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"),
                   F.count("*").alias("n")).first()
    if stats["lo"] is None:
        return df.withColumn(out_col, F.lit(None).cast(df.schema[value_col].dataType))
    buckets = max(buckets, -(-stats["n"] // rows_per_bucket))
    with_b = df.withColumn("_bucket", _bucket(F.col(order_col), stats["lo"], stats["hi"], buckets))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per non-empty bucket; the window below runs over this table only.
    offsets = (with_b.groupBy("_bucket").agg(F.max(value_col).alias("_m"))
               .select("_bucket", F.max("_m").over(earlier).alias("_before")))
    w = (Window.partitionBy("_bucket").orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, -1))
    return (with_b.join(F.broadcast(offsets), "_bucket")
            .withColumn(out_col, F.greatest(F.col("_before"), F.max(value_col).over(w)))
            .drop("_bucket", "_before"))


def running_totals_desc(df: DataFrame, group_cols, order_col: str, value_cols,
                        prefix: str = "cum_", buckets: int = HISTOGRAM_BUCKETS) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows of the same group whose ``order_col``
    is greater than or equal to the row's own (a descending running total).

    ``(group_cols, order_col)`` must be unique, as after a ``groupBy`` on them.
    The rows of a group are cut into equal-width buckets of ``order_col``; bucket
    totals get their offsets from a window over at most ``buckets`` rows per group,
    and a window per (group, bucket) finishes the sum, so no group is ever sorted
    in a single task.
    """
    group_cols = list(group_cols)
    x = F.col(order_col).cast("double")
    span = df.groupBy(*group_cols).agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    width = F.col("_hi") - F.col("_lo")
    raw = F.when(width > 0, F.floor((F.col("_hi") - x) * F.lit(float(buckets)) / width)).otherwise(0)
    with_b = (df.join(span, group_cols)
              .withColumn("_b", F.least(raw, F.lit(buckets - 1)).cast("int"))
              .drop("_lo", "_hi"))
    totals = with_b.groupBy(*group_cols, "_b").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    before = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, "_b", *[
        F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in value_cols])
    inside = (Window.partitionBy(*group_cols, "_b").orderBy(F.col(order_col).desc())
              .rowsBetween(Window.unboundedPreceding, 0))
    out = with_b.join(offsets, [*group_cols, "_b"])
    for v in value_cols:
        out = out.withColumn(f"{prefix}{v}", F.col(f"_o_{v}") + F.sum(v).over(inside))
    return out.drop("_b", *[f"_o_{v}" for v in value_cols])


def totals_before(df: DataFrame, key: str, pos_col: str, value_col: str, sum_col: str, count_col: str,
                  rows_per_piece: int = 1_000_000) -> DataFrame:
    """Add the sum and number of ``value_col`` over rows with the same ``key`` and a smaller position.

    Positions (see :func:`with_global_position`) are cut into pieces of ``rows_per_piece``
    rows.  Sums per key and piece, a small table, give each piece its start, and a window
    inside (key, piece) does the rest, so a key that owns most rows is spread over as many
    tasks as it has pieces.
    """
    pieces = df.withColumn("_piece", F.floor((F.col(pos_col) - 1) / rows_per_piece))
    earlier = Window.partitionBy(key).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    totals = pieces.groupBy(key, "_piece").agg(F.sum(value_col).alias("_sum"), F.count(value_col).alias("_count"))
    starts = totals.select(key, "_piece", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("_sum", "_count")))
    inside = Window.partitionBy(key, "_piece").orderBy(pos_col).rowsBetween(Window.unboundedPreceding, -1)
    return (pieces.join(starts, [key, "_piece"])
            .withColumn(sum_col, F.col("_sum") + F.coalesce(F.sum(value_col).over(inside), F.lit(0)))
            .withColumn(count_col, F.col("_count") + F.count(value_col).over(inside))
            .drop("_piece", "_sum", "_count"))


def with_global_position(df: DataFrame, order_cols, name: str = "pos") -> DataFrame:
    """Add the exact 1-based position of every row in a total order (a distributed zip-with-index).

    The rows are range-sorted across partitions and checkpointed to the shared
    folder, which fixes both the partition contents and their order.  Row counts
    per partition (one number per partition) give each partition its offset, and
    ``monotonically_increasing_id`` gives the row's place inside its partition.
    ``order_cols`` must define a total order; with ``None`` the rows are numbered
    densely in the order the checkpoint holds them, without a sort.
    """
    from modelyard.session import cut_lineage

    ordered = cut_lineage(df.orderBy(*order_cols) if order_cols else df)
    tagged = (ordered.withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    counts = dict(tagged.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for pid in range(max(counts) + 1 if counts else 0):
        offsets.append(running)
        running += counts.get(pid, 0)
    if not offsets:
        return ordered.withColumn(name, F.lit(None).cast("bigint"))
    start = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_pid") + 1)
    return tagged.withColumn(name, start + F.col("_local") + 1).drop("_pid", "_local")
