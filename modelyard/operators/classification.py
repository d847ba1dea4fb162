"""Quality of binary scorers: accuracy, confusion counts, PR and ROC curves and areas.

Rows are first reduced to one row per (group, distinct score) with the numbers of
positive and negative labels, a map-side-combined aggregate whose size is bounded
by the number of distinct scores.  Curves and areas are then running totals over
that table in descending score order, so tied scores form one point, and each
trapezoid uses the previous point obtained by subtracting the row's own counts
(no global ``lag``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.operators.joins import broadcast_if_small
from modelyard.operators.positions import running_totals_desc

# Decision thresholds 0.1, 0.2, ..., 0.9 as the doubles nearest those decimals.
DECILE_THRESHOLDS = tuple(i / 10 for i in range(1, 10))


def usable_scores(label: str = "label", score: str = "score") -> Column:
    return F.col(label).isNotNull() & F.col(score).isNotNull() & ~F.isnan(F.col(score))


def accuracy_error(df: DataFrame, by=("model",), label: str = "label", score: str = "score",
                   threshold: float = 0.5) -> DataFrame:
    """Share of right and wrong 0/1 predictions (``score >= threshold`` is 1) per group."""
    ok = usable_scores(label, score)
    predicted = (F.col(score) >= F.lit(threshold)).cast("int")
    agg = df.groupBy(*by).agg(
        F.count_if(ok).alias("n"),
        F.count_if(ok & (predicted == F.col(label))).alias("right"))
    acc = F.try_divide(F.col("right").cast("double"), F.col("n"))
    return agg.select(*by, "n", acc.alias("accuracy"), (F.lit(1.0) - acc).alias("error"))


def score_counts(df: DataFrame, by=("model",), label: str = "label", score: str = "score") -> DataFrame:
    """One row per group and distinct score with label-1 (``pos``) and label-0 (``neg``) counts."""
    return (df.where(usable_scores(label, score))
            .groupBy(*by, F.col(score).alias("score"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")))


def precision_recall(df: DataFrame, by=("model",), label: str = "label", score: str = "score",
                     thresholds=DECILE_THRESHOLDS) -> DataFrame:
    """Confusion counts, precision and recall at each threshold (positive: score >= t)."""
    counts = score_counts(df, by, label, score)
    ts = F.array(*[F.lit(float(t)) for t in thresholds])
    per_t = (counts.select(*by, "score", "pos", "neg", F.explode(ts).alias("threshold"))
             .groupBy(*by, "threshold")
             .agg(F.sum(F.when(F.col("score") >= F.col("threshold"), F.col("pos")).otherwise(0)).alias("tp"),
                  F.sum(F.when(F.col("score") >= F.col("threshold"), F.col("neg")).otherwise(0)).alias("fp"),
                  F.sum(F.when(F.col("score") < F.col("threshold"), F.col("pos")).otherwise(0)).alias("fn"),
                  F.sum(F.when(F.col("score") < F.col("threshold"), F.col("neg")).otherwise(0)).alias("tn")))
    return per_t.select(
        *by, "threshold", *[F.col(c).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")],
        F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")).alias("recall"))


def curve_points(df: DataFrame, by=("model",), label: str = "label", score: str = "score") -> DataFrame:
    """Per group and distinct score: cumulative tp/fp at ``score >= s`` and the class totals.

    Columns: by..., score, pos, neg, tp, fp, tp_prev, fp_prev, n_pos, n_neg.
    """
    by = list(by)
    counts = score_counts(df, by, label, score)
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    cum = running_totals_desc(counts, by, "score", ["pos", "neg"])
    return (cum.join(totals, by)
            .select(*by, "score", "pos", "neg",
                    F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"),
                    (F.col("cum_pos") - F.col("pos")).alias("tp_prev"),
                    (F.col("cum_neg") - F.col("neg")).alias("fp_prev"), "n_pos", "n_neg"))


def _ratio(a, b) -> Column:
    return F.try_divide(a.cast("double"), b)


def pr_curve(df: DataFrame, by=("model",), label: str = "label", score: str = "score") -> DataFrame:
    pts = curve_points(df, by, label, score)
    return pts.select(*by, "score", F.col("tp").cast("bigint").alias("tp"),
                      F.col("fp").cast("bigint").alias("fp"),
                      _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                      _ratio(F.col("tp"), F.col("n_pos")).alias("recall"))


def roc_curve(df: DataFrame, by=("model",), label: str = "label", score: str = "score") -> DataFrame:
    pts = curve_points(df, by, label, score)
    return pts.select(*by, "score", _ratio(F.col("tp"), F.col("n_pos")).alias("tpr"),
                      _ratio(F.col("fp"), F.col("n_neg")).alias("fpr"))


def _areas(pts: DataFrame, by) -> DataFrame:
    prec = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    prev_prec = F.when(F.col("tp_prev") + F.col("fp_prev") == 0, prec).otherwise(
        _ratio(F.col("tp_prev"), F.col("tp_prev") + F.col("fp_prev")))
    pr_piece = _ratio(F.col("pos"), F.col("n_pos")) * (prec + prev_prec) / 2
    roc_piece = (_ratio(F.col("neg"), F.col("n_neg"))
                 * (_ratio(F.col("tp"), F.col("n_pos")) + _ratio(F.col("tp_prev"), F.col("n_pos"))) / 2)
    return pts.groupBy(*by).agg(
        F.sum(F.col("pos") + F.col("neg")).cast("bigint").alias("n"),
        F.max("n_pos").alias("n_pos"), F.max("n_neg").alias("n_neg"),
        F.sum(pr_piece).alias("pr"), F.sum(roc_piece).alias("roc"))


def curve_areas(df: DataFrame, by=("model",), label: str = "label", score: str = "score") -> DataFrame:
    """Per group: n rows used, ``auc_pr`` (NULL without label-1 rows) and ``auc_roc``
    (NULL when a class is absent), both by trapezoids from the first point."""
    by = list(by)
    areas = _areas(curve_points(df, by, label, score), by)
    groups = df.select(*by).distinct()
    return (groups.join(areas, by, "left").select(
        *by, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.when(F.col("n_pos") > 0, F.col("pr")).alias("auc_pr"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("roc")).alias("auc_roc")))


def area_under_pr(df: DataFrame, by=("model",), label: str = "label", score: str = "score") -> DataFrame:
    return curve_areas(df, by, label, score).select(*by, "n", F.col("auc_pr").alias("area"))


def area_under_roc(df: DataFrame, by=("model",), label: str = "label", score: str = "score") -> DataFrame:
    return curve_areas(df, by, label, score).select(*by, "n", F.col("auc_roc").alias("auc"))


def best_f1_threshold(train: DataFrame, test: DataFrame, by=("model",), label: str = "label",
                      score: str = "score") -> DataFrame:
    """Per group the ``train`` score with the greatest F1 (ties: the greatest), applied to ``test``.

    Only distinct scores with their label counts are joined, so a group of any size
    costs one aggregate.
    """
    by = list(by)
    points = curve_points(train, by, label, score)
    f1 = F.lit(2.0) * F.col("tp") / (F.col("tp") + F.col("fp") + F.col("n_pos"))
    best = (points.groupBy(*by).agg(F.max(F.struct(f1.alias("f1"), "score")).alias("b"))
            .select(*by, F.col("b.score").alias("threshold"), F.col("b.f1").alias("train_f1")))
    above = F.col("score") >= F.col("threshold")
    reached = (score_counts(test, by, label, score).join(broadcast_if_small(best), by).groupBy(*by)
               .agg(F.sum(F.col("pos") + F.col("neg")).alias("n_test"),
                    F.sum(F.when(above, F.col("pos")).otherwise(0)).alias("tp"),
                    F.sum(F.when(above, F.col("neg")).otherwise(0)).alias("fp"),
                    F.sum(F.when(above, 0).otherwise(F.col("pos"))).alias("fn")))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return (best.join(reached, by, "left").fillna(0, subset=["n_test", "tp", "fp", "fn"])
            .select(*by, "threshold", "train_f1", "n_test", "tp", "fp", "fn",
                    _ratio(tp, tp + fp).alias("precision"), _ratio(tp, tp + fn).alias("recall"),
                    _ratio(2 * tp, 2 * tp + fp + fn).alias("test_f1")))


def classifier_report(df: DataFrame, by=("model",), label: str = "label", score: str = "score",
                      threshold: float = 0.5) -> DataFrame:
    """Accuracy, precision and recall at ``threshold`` and both curve areas per group."""
    by = list(by)
    ok = usable_scores(label, score)
    pos = F.col(score) >= F.lit(threshold)
    y = F.col(label) == 1
    counts = df.groupBy(*by).agg(
        F.count_if(ok).alias("n"),
        F.count_if(ok & (pos == y)).alias("right"),
        F.count_if(ok & pos & y).alias("tp"),
        F.count_if(ok & pos & ~y).alias("fp"),
        F.count_if(ok & ~pos & y).alias("fn"))
    areas = curve_areas(df, by, label, score).drop("n")
    return counts.join(areas, by, "left").select(
        *by, "n", _ratio(F.col("right"), F.col("n")).alias("accuracy"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        "auc_pr", "auc_roc")
