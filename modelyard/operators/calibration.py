"""Calibration of classifier scores by monotone (isotonic) least squares.

Equal scores are pooled by an aggregate.  Each range of scores is then fitted on its own and
reduced to its level blocks; only these blocks, far fewer than scores, meet in one task per model.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = "model string, low double, high double, n bigint, positives bigint"
GROUP_ROWS = 1_000_000


def pool_violators(rows: Iterable[tuple]) -> list[list]:
    """Merge neighbouring (model, low, high, n, positives) rows until no model's share of positives falls."""
    blocks: list[list] = []
    for row in rows:
        blocks.append(list(row))
        while len(blocks) > 1 and blocks[-2][0] == blocks[-1][0] and blocks[-2][4] * blocks[-1][3] >= blocks[-1][4] * blocks[-2][3]:
            _, _, high, n, positives = blocks.pop()
            blocks[-1][2] = high
            blocks[-1][3] += n
            blocks[-1][4] += positives
    return blocks


def _frame(blocks: list[list]) -> pd.DataFrame:
    return pd.DataFrame(blocks, columns=["model", "low", "high", "n", "positives"])


def _fit_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    blocks: list[list] = []
    for batch in batches:
        blocks = pool_violators([*blocks, *batch.itertuples(index=False, name=None)])
    yield _frame(blocks)


def _fit_model(blocks: pd.DataFrame) -> pd.DataFrame:
    return _frame(pool_violators(blocks.sort_values("low").itertuples(index=False, name=None)))


def fit_calibration(scores: DataFrame) -> DataFrame:
    """The level blocks of each model's calibration: ``low``, ``high``, ``n`` and ``positives``.

    ``scores`` holds model, score and label (0 or 1).  The calibrated probability of a block is
    ``positives / n``; it is the non-decreasing function of the score closest to the labels.
    """
    pooled = scores.groupBy("model", "score").agg(F.count("*").alias("n"), F.sum(F.col("label").cast("bigint")).alias("positives"))
    ranges = (pooled.select("model", F.col("score").alias("low"), F.col("score").alias("high"), "n", "positives")
              .repartitionByRange("model", "low").sortWithinPartitions("model", "low"))
    return ranges.mapInPandas(_fit_range, BLOCKS).groupBy("model").applyInPandas(_fit_model, BLOCKS)


def interpolate(score: np.ndarray, low: np.ndarray, high: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Level within a block, on the straight line between blocks, constant beyond the outer ones."""
    before = np.clip(np.searchsorted(low, score, side="right") - 1, 0, len(low) - 1)
    after = np.minimum(before + 1, len(low) - 1)
    gap = low[after] - high[before]
    part = np.clip((score - high[before]) / np.where(gap > 0, gap, 1), 0, 1)
    # Rounding must not lift a value above the next block's.
    return np.minimum(level[before] + part * (level[after] - level[before]), level[after])


def apply_calibration(scores: DataFrame, blocks: DataFrame) -> DataFrame:
    """``scores`` (model, path, score) with the calibrated ``probability``, NULL for a model without blocks."""
    slices = -(-scores.count() // GROUP_ROWS) or 1

    def apply(rows: pd.DataFrame, fitted: pd.DataFrame) -> pd.DataFrame:
        out = rows[["model", "path", "score"]].assign(probability=None)
        if len(rows) and len(fitted):
            fitted = fitted.sort_values("low")
            level = (fitted["positives"] / fitted["n"]).to_numpy()
            out["probability"] = interpolate(rows["score"].to_numpy(), fitted["low"].to_numpy(), fitted["high"].to_numpy(), level)
        return out

    rows = scores.select("model", "path", "score", F.pmod(F.xxhash64("path"), F.lit(slices)).alias("slice"))
    copies = blocks.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(slices - 1).cast("bigint"))))
    return (rows.groupBy("model", "slice").cogroup(copies.groupBy("model", "slice"))
            .applyInPandas(apply, "model string, path string, score double, probability double"))
