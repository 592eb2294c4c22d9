"""Forecasting jobs: next failures from a stored model, updates with new batches, and checks against the past."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.config import BuildParams, SequenceParams
from faultline.functions.calendar import ts_literal
from faultline.operators import models as mdl
from faultline.operators import sequences as seq
from faultline.operators.plant import work_lists
from faultline.plans.jobs import run_feature_build
from faultline.plans.loads import append_batches
from faultline.plans.training import train_rul_model
from faultline.session import new_output_dir
from faultline.sources.order_log import OrderLog
from faultline.sources.sinks import write_json


def store_latest_windows(scaled: DataFrame, cols, lookback: int, out_dir: str) -> DataFrame:
    """Write each component's latest window, and a report of how many components have too short a history for one."""
    spark = scaled.sparkSession
    windows, skipped = seq.latest_windows(scaled, cols, lookback)
    windows.write.mode("errorifexists").parquet(os.path.join(out_dir, "windows"))
    write_json(spark, os.path.join(out_dir, "report"), {"skipped_components": spark.range(1).select(skipped).first()[0] or 0})
    return spark.read.parquet(os.path.join(out_dir, "windows"))


def forecast(model: mdl.RulModel, features: DataFrame, out_dir: str) -> DataFrame:
    """Write the next failure of every component with a full window in ``features``, most urgent first.

    Windows are scaled with the model's bounds. ``out_dir`` also gets the
    report of skipped components (``latest/report``).
    """
    rows = seq.select_features(features, model.features, keys=("component", "date")).withColumn("component_idx", F.lit(None).cast("int"))
    latest = store_latest_windows(seq.scale_with(rows, model.bounds, model.features), model.features, model.lookback, os.path.join(out_dir, "latest"))
    path = os.path.join(out_dir, "forecasts")
    mdl.forecast_next_failures(model, latest, features).write.mode("errorifexists").parquet(path)
    return features.sparkSession.read.parquet(path).orderBy("predicted_rul", "component")


def updated_features(log: OrderLog, typed: DataFrame, equipment: DataFrame, params: BuildParams, out_dir: str) -> DataFrame:
    """Append new batches and write the features of the whole log."""
    append_batches(log, typed)
    features, _ = run_feature_build(log.read().drop("batch_id"), equipment, params, os.path.join(out_dir, "features"))
    return features


def refresh_forecasts(log: OrderLog, typed: DataFrame, equipment: DataFrame, bundle: str, params: BuildParams) -> DataFrame:
    """Append new batches, rebuild the features over the whole log and forecast with the model stored in ``bundle``.

    Nothing is trained. Components that the model doesn't know count as average ones.
    """
    out = new_output_dir(log.spark, "refresh")
    return forecast(mdl.load_model(log.spark, bundle), updated_features(log, typed, equipment, params, out), out)


def maintenance_plan(model: mdl.RulModel, features: DataFrame, eligible: DataFrame) -> DataFrame:
    """Write the forecasts of all components and, from them, one list of urgent work per machine, earliest due date first."""
    spark, out = features.sparkSession, new_output_dir(features.sparkSession, "plan")
    made = forecast(model, features, out).withColumn("status", mdl.export_status(F.col("predicted_rul")))
    path = os.path.join(out, "work_lists")
    work_lists(made, eligible).orderBy("due", "machine").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).orderBy("due", "machine")


def backtest(orders: DataFrame, equipment: DataFrame, features: DataFrame, cutoffs: list[dt.date],
             params: BuildParams = BuildParams(), sequences: SequenceParams = SequenceParams()) -> DataFrame:
    """What would have been forecast on past days, against what came.

    For each cutoff a model is trained on the orders declared until then.
    ``features`` is the table built from all orders: its label on the day of
    the forecast, capped like the forecasts, is the actual remaining life.
    Also writes a report with the mean absolute error per cutoff.
    """
    spark = orders.sparkSession
    out, compared = new_output_dir(spark, "backtest"), None
    actual = features.select("component", F.col("date").alias("last_date"), F.least("rul", F.lit(sequences.max_rul)).alias("actual_rul"))
    for cutoff in cutoffs:
        folder = os.path.join(out, f"cutoff={cutoff}")
        known = orders.where(F.col("declared_at") < ts_literal(cutoff + dt.timedelta(days=1)))
        then, _ = run_feature_build(known, equipment, replace(params, end=cutoff), os.path.join(folder, "features"))
        _, run = train_rul_model(then, sequences, name=f"backtest-{cutoff}")
        made = forecast(mdl.load_model(spark, run["params"]["bundle"]), then, folder)
        rows = made.join(actual, ["component", "last_date"]).select(
            F.lit(cutoff).alias("cutoff"), "component", "last_date", "predicted_rul", "actual_rul",
            (F.col("predicted_rul") - F.col("actual_rul")).alias("error"))
        compared = rows if compared is None else compared.union(rows)
    compared.write.mode("errorifexists").parquet(os.path.join(out, "compared"))
    stored = spark.read.parquet(os.path.join(out, "compared"))
    errors = stored.groupBy("cutoff").agg(F.avg(F.abs("error")).alias("mae")).orderBy("cutoff").collect()
    write_json(spark, os.path.join(out, "report"), {str(row["cutoff"]): row["mae"] for row in errors})
    return stored
