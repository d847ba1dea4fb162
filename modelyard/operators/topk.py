"""Top-k selection: overall, per group, and "best k not yet seen" per user.

Per-group top-k uses ``row_number() <= k``; Spark plans that with a partial
group limit before the shuffle, so a huge group sends at most k rows per map
task.  Unseen top-k never filters after a fixed-size top-k (which returns too
few rows for heavy users): each user asks for exactly ``k + n_seen`` candidates,
enough to survive removing everything the user has seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from modelyard.operators.joins import broadcast_if_small

# Most ranked candidate rows (pos, item, score) shipped to every executor.
MAX_BROADCAST_RANKED = 2_000_000


def top_k(df: DataFrame, order: list[Column], k: int, by=(), rank_col: str = "rank") -> DataFrame:
    """The k best rows under ``order`` (overall, or per ``by`` group), numbered 1..k."""
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_unseen(users: DataFrame, ranked: DataFrame, seen: DataFrame, k: int,
               user: str = "user_id", item: str = "item_id") -> DataFrame:
    """Per user, the k best-ranked items the user has not seen.

    ``users``: (user, n_seen) with n_seen the number of distinct items seen.
    ``ranked``: (pos, item, ...) with pos = 1..n a global rank of candidate items.
    ``seen``: distinct (user, item) pairs.
    Each user expands to positions 1..min(n, k + n_seen), so the work is
    proportional to k * users + seen pairs, never users * items.
    Output: user, rank (1..k), item and the other ``ranked`` columns.
    """
    n = ranked.agg(F.max("pos")).first()[0] or 0
    if n == 0:
        return ranked.limit(0).select(F.lit(None).cast(users.schema[user].dataType).alias(user),
                                      F.lit(None).cast("int").alias("rank"), "*").drop("pos")
    wanted = users.select(user, F.explode(F.sequence(
        F.lit(1).cast("bigint"), F.least(F.col("n_seen").cast("bigint") + k, F.lit(n).cast("bigint"))))
        .alias("pos"))
    # Every user asks for positions 1..k, so the join key is hot at small positions:
    # the ranked side (n rows, counted above) is broadcast when n is within bound.
    ranked_side = F.broadcast(ranked) if n <= MAX_BROADCAST_RANKED else broadcast_if_small(ranked)
    cands = (wanted.join(ranked_side, "pos")
             .join(seen.select(user, item), [user, item], "left_anti"))
    w = Window.partitionBy(user).orderBy("pos")
    return (cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .drop("pos"))


def join_values(df: DataFrame, by, value: str, order_col: str, sep: str = ",",
                chunks: int = 1024, max_piece_rows: int = 50_000) -> DataFrame:
    """Per group, the values joined with ``sep`` in ``order_col`` order; NULL values count as ''.

    Long groups are joined in pieces: first within (group, order bucket), then the
    pieces in bucket order, so a group holding a large share of the rows is spread
    over many tasks.  There are at least ``chunks`` buckets and enough that one
    bucket holds at most ``max_piece_rows`` rows on average even if a single group
    owned every row.  ``order_col`` must be numeric.  Output: by..., n, joined.
    """
    by = list(by)
    stats = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"),
                   F.count("*").alias("n")).first()
    lo, hi = (stats["lo"] or 0), (stats["hi"] or 0)
    chunks = max(chunks, -(-(stats["n"] or 0) // max_piece_rows))
    width = max(1, int((hi - lo) // chunks) + 1)
    sep = "" if sep is None else sep
    pieces = (df.withColumn("_chunk", ((F.col(order_col) - F.lit(lo)) / F.lit(width)).cast("bigint"))
              .withColumn("_v", F.coalesce(F.col(value).cast("string"), F.lit("")))
              .groupBy(*by, "_chunk")
              .agg(F.count("*").alias("_n"),
                   F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(order_col, "_v"))),
                                            lambda x: x["_v"]), sep).alias("_piece")))
    return (pieces.groupBy(*by)
            .agg(F.sum("_n").cast("bigint").alias("n"),
                 F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_chunk", "_piece"))),
                                          lambda x: x["_piece"]), sep).alias("joined")))
