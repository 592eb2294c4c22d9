"""Scoring of saved RUL predictions and ranking of runs, epochs and trials.

Every metric takes an optional ``by`` list so many runs are scored in one
grouped aggregate (partial, map-side combined) instead of one job per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable(pred: DataFrame) -> DataFrame:
    """Rows with a prediction; repeated rows stay and count each time."""
    return pred.filter(F.col("y_pred").isNotNull())


def regression_metrics(pred: DataFrame, by=("run_id",)) -> DataFrame:
    """n, R^2 (null on a constant truth), MAE, RMSE, MAPE over truth > 0 (0 if none).

    R^2 uses sum((y - mean)^2) = n * var_pop(y), so one pass suffices.
    """
    e = F.col("y_pred") - F.col("y_true")
    ss_tot = F.var_pop("y_true") * F.count(F.lit(1))
    ape = F.when(F.col("y_true") > 0, F.abs(e) * 100.0 / F.col("y_true"))
    return usable(pred).groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.when(ss_tot != 0, 1 - F.sum(e * e) / ss_tot).alias("r2"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.coalesce(F.avg(ape), F.lit(0.0)).alias("mape"),
    )


def alert_metrics(pred: DataFrame, thresholds=(5, 10), by=("run_id",)) -> DataFrame:
    """Confusion counts and scores per group and threshold (alert: value <= threshold)."""
    t = F.col("threshold")
    actual = F.col("y_true") <= t
    alert = F.col("y_pred") <= t
    rows = usable(pred).select(*by, "y_true", "y_pred",
                               F.explode(F.array(*[F.lit(int(x)) for x in thresholds])).alias("threshold"))
    counts = rows.groupBy(*by, "threshold").agg(
        F.count_if(actual & alert).alias("tp"),
        F.count_if(~actual & alert).alias("fp"),
        F.count_if(actual & ~alert).alias("fn"),
        F.count_if(~actual & ~alert).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    return counts.select(
        *by, F.col("threshold").cast("int"),
        *[F.col(c).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")],
        ratio(tp + tn, n).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        ratio((tp + fn) * 100, n).alias("positive_pct"),
    )


def grade_predictions(pred: DataFrame, by=("run_id",)) -> DataFrame:
    """Share of absolute errors <= 2 (excellent), <= 5 (ok) and worse (poor) per group."""
    e = F.abs(F.col("y_pred") - F.col("y_true"))
    agg = usable(pred).groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(e <= 2).alias("excellent"),
        F.count_if((e > 2) & (e <= 5)).alias("ok"),
        F.count_if(e > 5).alias("poor"),
    )
    long = agg.unpivot([*by, "_n"], ["excellent", "ok", "poor"], "grade", "n")
    return long.select(*by, "grade", F.col("n").cast("bigint"), (F.col("n") * 100.0 / F.col("_n")).alias("pct"))


ERROR_BINS = (("0-2", None, 2), ("2-5", 2, 5), ("5-10", 5, 10), ("10-30", 10, 30), (">30", 30, None))


def error_distribution(pred: DataFrame, by=("run_id",)) -> DataFrame:
    e = F.abs(F.col("y_pred") - F.col("y_true"))
    aggs = []
    for name, lo, hi in ERROR_BINS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (e > lo)
        if hi is not None:
            cond = cond & (e <= hi)
        aggs.append(F.count_if(cond).alias(name))
    agg = usable(pred).groupBy(*by).agg(*aggs)
    return agg.unpivot(list(by), [b for b, _, _ in ERROR_BINS], "bin", "n").select(
        *by, "bin", F.col("n").cast("bigint"))


def with_error_grades(pred: DataFrame) -> DataFrame:
    """Per row: absolute error, relative error (0 when truth is 0) and its grade."""
    e = F.abs(F.col("y_pred") - F.col("y_true"))
    rel = F.when(F.col("y_true") == 0, F.lit(0.0)).otherwise(e * 100.0 / F.abs(F.col("y_true")))
    return pred.withColumns({"error": e, "rel_error": rel}).withColumn(
        "rel_grade", F.when(F.col("rel_error") < 5, "excellent").when(F.col("rel_error") < 15, "good")
        .when(F.col("rel_error") < 30, "fair").otherwise("poor"))


def failure_date_gap(pred: DataFrame, by=("run_id",)) -> DataFrame:
    """Per group and component: earliest date of minimum truth vs of minimum prediction."""
    g = usable(pred).groupBy(*by, "component").agg(
        F.min_by("date", F.struct("y_true", "date")).alias("true_date"),
        F.min_by("date", F.struct("y_pred", "date")).alias("pred_date"),
    )
    gap = F.datediff("pred_date", "true_date")
    return g.select(*by, "component", "true_date", "pred_date", gap.cast("int").alias("gap_days"),
                    F.when(F.abs(gap) <= 2, "excellent").when(F.abs(gap) <= 5, "ok").otherwise("poor").alias("grade"))


def asymmetric_loss(pred: DataFrame, over: float = 4.0, by=("run_id",)) -> DataFrame:
    """Mean squared error, multiplied by ``over`` where the prediction exceeds the truth."""
    e = F.col("y_pred") - F.col("y_true")
    return usable(pred).groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(e * e * F.when(e > 0, F.lit(over)).otherwise(F.lit(1.0))).alias("loss"),
    )


def leaderboard(runs: DataFrame, key: str = "r2", ascending: bool = False) -> DataFrame:
    """Runs ranked by ``key`` (nulls last, ties by run_id).

    The rank is a global sort over the run table, one row per training run.
    """
    order = F.col(key).asc_nulls_last() if ascending else F.col(key).desc_nulls_last()
    w = Window.orderBy(order, F.col("run_id"))
    return runs.select(F.row_number().over(w).cast("int").alias("rank"), "run_id", "name", "architecture",
                       "mode", "status", "r2", "mae")


def best_epoch(history: DataFrame, runs: DataFrame) -> DataFrame:
    """First epoch with the lowest validation loss (null and 0 skipped), else params['epochs']."""
    valid = history.filter(F.col("val_loss").isNotNull() & (F.col("val_loss") != 0))
    best = valid.groupBy("run_id").agg(
        F.min("val_loss").alias("best_val_loss"),
        F.min_by("epoch", F.struct("val_loss", "epoch")).alias("h_epoch"),
    )
    requested = F.col("params")["epochs"].try_cast("double").try_cast("int")
    return runs.select("run_id", requested.alias("req")).join(best, "run_id", "left").select(
        "run_id",
        F.coalesce(F.col("h_epoch"), F.col("req")).cast("int").alias("best_epoch"),
        F.col("best_val_loss").cast("double"),
        F.col("h_epoch").isNotNull().alias("from_history"),
    )


def rank_trials(trials: DataFrame) -> DataFrame:
    w = Window.orderBy(F.col("cv_mae").asc_nulls_last(), F.col("trial"))
    return trials.select(F.row_number().over(w).cast("int").alias("rank"), "trial", "units", "dropout",
                         "learning_rate", "cv_mae")
