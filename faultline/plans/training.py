"""Training, scoring and run-bookkeeping jobs.

All runs are in one table below the shared folder: those that jobs train, and
those that ``register_runs`` takes in. A run's newest record counts.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.config import SequenceParams
from faultline.operators import evaluation as ev
from faultline.operators import models as mdl
from faultline.operators import sequences as seq
from faultline.plans.jobs import plan_key
from faultline.plans.preprocessing import Prepared, prepare_sequences
from faultline.session import materialize, new_output_dir, shared_dir
from faultline.sources import sinks
from faultline.sources.records import add_records, latest_records

RUN_SCHEMA = ("run_id bigint, name string, architecture string, mode string, status string, "
              "created_at timestamp_ntz, source_run_id bigint, params map<string,string>, duration_sec double, "
              "r2 double, mae double, rmse double, mape double, accuracy double, precision double, "
              "recall double, f1 double, last_epoch int, best_epoch int, score_origin string")
SCORES = ("r2", "mae", "rmse", "mape", "accuracy", "precision", "recall", "f1")

_PREPARED: dict = {}


def prepared_for(features: DataFrame, params: SequenceParams = SequenceParams()) -> Prepared:
    """The stored sequence table for this feature table and parameters (prepared once per session)."""
    key = (id(features.sparkSession), plan_key(features), params)
    if key not in _PREPARED:
        _PREPARED[key] = prepare_sequences(features, params)
    return _PREPARED[key]


def runs_dir(spark: SparkSession) -> str:
    return os.path.join(shared_dir(spark), "faultline", "runs")


def run_table(spark: SparkSession) -> DataFrame:
    """Every known run once, with its latest scores."""
    return latest_records(spark, runs_dir(spark), RUN_SCHEMA, "run_id")


def record_run(spark: SparkSession, run: dict) -> None:
    """Put one run into the run table."""
    row = {k: run.get(k) for k in [f.split(" ")[0] for f in RUN_SCHEMA.split(", ")]}
    row["params"] = {str(k): str(v) for k, v in (run.get("params") or {}).items()}
    add_records(spark.createDataFrame([row], RUN_SCHEMA).coalesce(1), runs_dir(spark))


def new_run_id() -> int:
    return int(time.time() * 1000) * 1000 + uuid.uuid4().int % 1000


def score_summary(pred: DataFrame, threshold: int = 10) -> dict:
    """Regression and alert scores of one prediction set, as plain numbers."""
    p = pred.withColumn("run", F.lit(0))
    reg = ev.regression_metrics(p, by=("run",)).first()
    alert = ev.alert_metrics(p, (threshold,), by=("run",)).first()
    out = {k: (reg[k] if reg else None) for k in ("r2", "mae", "rmse", "mape")}
    out.update({k: (alert[k] if alert else None) for k in ("accuracy", "precision", "recall", "f1")})
    return out


def inputs_key(*inputs) -> str:
    """Names the files of DataFrames, and parameters, so that a later session finds what was made from them."""
    parts = [sorted(i.inputFiles()) if isinstance(i, DataFrame) else repr(i) for i in inputs]
    return hashlib.sha256(json.dumps(parts).encode()).hexdigest()


def train_rul_model(features: DataFrame, params: SequenceParams = SequenceParams(), model_params: dict | None = None,
                    name: str = "rul-linear", inputs: str | None = None) -> tuple[DataFrame, dict]:
    """Prepare windows, fit on train, score test, save the model bundle and record the run.

    Returns (test predictions, run record). ``stored_bundle`` finds the model by ``inputs``.
    """
    spark = features.sparkSession
    started = time.time()
    prep = prepared_for(features, params)
    index = spark.read.parquet(os.path.join(prep.path, "component_index"))
    model = mdl.fit_rul_model(prep.series.filter(F.col("split") == "train"), index, prep.bounds, params.max_rul,
                              prep.features, params.lookback, **(model_params or {}))
    out = new_output_dir(spark, "models")
    mdl.test_predictions(model, prep.series).write.mode("errorifexists").parquet(os.path.join(out, "test_predictions"))
    stored = spark.read.parquet(os.path.join(out, "test_predictions"))
    run = {"run_id": new_run_id(), "name": name, "architecture": LINEAR, "mode": "manual",
           "status": "completed", "created_at": dt.datetime.now(), "source_run_id": None,
           "params": {"lookback": params.lookback, "max_rul": params.max_rul, "n_features": len(prep.features),
                      **model.meta, "bundle": os.path.join(out, "bundle"), "inputs": inputs},
           "duration_sec": time.time() - started, **score_summary(stored)}
    mdl.save_model(model, run["params"]["bundle"], {k: str(v) for k, v in run.items()})
    record_run(spark, run)
    return stored, run


LINEAR = "LINEAR"


def stored_bundle(spark: SparkSession, inputs: str) -> str | None:
    """The folder of the latest linear model trained from ``inputs``, in any session that shares the folder."""
    runs = run_table(spark).where((F.col("architecture") == LINEAR) & (F.col("params")["inputs"] == inputs))
    row = runs.orderBy(F.desc("created_at"), F.desc("run_id")).select(F.col("params")["bundle"]).first()
    return row[0] if row else None


def evaluate_runs(scores: DataFrame, runs: DataFrame, threshold: int = 10) -> DataFrame:
    """Test scores per run from saved predictions."""
    reg = ev.regression_metrics(scores)
    alert = ev.alert_metrics(scores, (threshold,)).select("run_id", "accuracy", "precision", "recall", "f1")
    return reg.join(alert, "run_id").join(runs.select("run_id", "name"), "run_id", "left").select(
        "run_id", "name", "n", *SCORES)


def export_predictions(scores: DataFrame) -> DataFrame:
    """Write predictions with |error| as a table and as ';' text, read both back and compare."""
    spark = scores.sparkSession
    pred = sinks.with_abs_error(scores).select("run_id", "date", "component", "y_true", "y_pred", "error")
    out = new_output_dir(spark, "predictions")
    sinks.write_predictions(pred, out)
    table = sinks.read_predictions(spark, out, "table")
    text = sinks.read_predictions(spark, out, "text")
    if not (sinks.same_rows(table, pred) and sinks.same_rows(text, pred)):
        raise RuntimeError("predictions read back differ from those written")
    return table


def with_latest_scores(runs: DataFrame, measured: DataFrame, history: DataFrame) -> DataFrame:
    """Runs with the scores that hold for them now, where those come from, and their last and best epochs.

    A run's own scores are the ``measured`` ones, if it has any, else those
    recorded with it. A full refit has no test rows of its own and shows the
    own scores of its source run: none if it names no run, or an unknown one.
    """
    tested = measured.select("run_id", F.lit(True).alias("tested"), *[F.col(c).alias(f"new_{c}") for c in SCORES])
    own = runs.join(tested, "run_id", "left").withColumns(
        {c: F.when(F.col("tested"), F.col(f"new_{c}")).otherwise(F.col(c)) for c in SCORES}).drop(*[f"new_{c}" for c in SCORES])
    of_source = own.select(F.col("run_id").alias("source_run_id"), F.struct(*SCORES).alias("source"))
    full = F.col("mode") == "full"
    epochs = history.groupBy("run_id").agg(F.max("epoch").cast("int").alias("last_epoch"))
    best = ev.best_epoch(history, runs).select("run_id", "best_epoch")
    joined = own.join(of_source, "source_run_id", "left").join(epochs, "run_id", "left").join(best, "run_id", "left")
    return joined.withColumns({c: F.when(full, F.col("source")[c]).otherwise(F.col(c)) for c in SCORES}).withColumn(
        "score_origin", F.when(full, "inherited").when(F.col("tested"), "measured").otherwise("recorded"))


def register_runs(runs: DataFrame, measured: DataFrame, history: DataFrame) -> DataFrame:
    """Put runs with their latest scores into the run table, over older records of the same runs, and return their rows."""
    rows = with_latest_scores(runs, measured, history).select(*[f.split(" ")[0] for f in RUN_SCHEMA.split(", ")])
    rows = materialize(rows, "runs_registered")
    add_records(rows, runs_dir(runs.sparkSession))
    return rows


def evaluate_and_record(scores: DataFrame, runs: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Score every run's saved predictions, and put the runs with their new scores into the run table.

    Returns the scores, the registered rows, and the scores of unknown runs, which aren't registered.
    """
    measured = materialize(evaluate_runs(scores, runs), "runs_scored")
    rows = register_runs(runs, measured, history)
    return measured, rows, materialize(measured.join(runs.select("run_id"), "run_id", "left_anti"), "runs_unknown")


# ---- recurrent network: fit, tune, refit ----------------------------------------------------

def _recurrent_cfg(params: dict) -> dict:
    cfg = {}
    for key, cast, name in (("units", int, "units"), ("dropout", float, "dropout"),
                            ("learning_rate", float, "learning_rate"), ("batch_size", int, "batch_size"),
                            ("embedding_dim", int, "embedding_dim"), ("num_layers", int, "layers")):
        if params.get(key) not in (None, ""):
            cfg[name] = cast(float(params[key])) if cast is int else cast(params[key])
    if params.get("architecture"):
        cfg["cell"] = str(params["architecture"]).upper()
    return cfg


def _n_components(prep: Prepared) -> int:
    return int(prep.sequences.agg(F.max("component_idx")).first()[0]) + 1


def recurrent_test_predictions(model, prep: Prepared) -> DataFrame:
    from faultline.operators.recurrent import predict_scaled
    span = prep.bounds["rul_capped__hi"] - prep.bounds["rul_capped__lo"]
    span = span if span != 0 else 1.0
    lo = prep.bounds["rul_capped__lo"]
    test = predict_scaled(model, prep.sequences.filter(F.col("split") == "test"))
    pred = F.col("prediction") * span + lo
    return test.select("component", "date", (F.col("y").cast("double") * span + lo).alias("y_true"),
                       F.least(F.greatest(pred, F.lit(0.0)), F.lit(float(prep.params.max_rul))).alias("y_pred"))


def save_recurrent(spark: SparkSession, model, prep: Prepared, path: str, run: dict) -> None:
    from faultline.operators.recurrent import _pack
    spark.createDataFrame([(bytearray(_pack(model.params)),)], "weights binary").write.mode(
        "errorifexists").parquet(os.path.join(path, "weights"))
    spark.read.parquet(os.path.join(prep.path, "component_index")).write.mode("errorifexists").parquet(
        os.path.join(path, "component_index"))
    sinks.write_json(spark, os.path.join(path, "meta"), {
        "cfg": model.cfg, "best_epoch": model.best_epoch, "bounds": prep.bounds, "features": list(prep.features),
        "lookback": prep.params.lookback, "max_rul": prep.params.max_rul, "run": {k: str(v) for k, v in run.items()}})


def fit_recurrent_model(features: DataFrame, cfg: dict | None = None, epochs: int = 20, patience: int = 4,
                        params: SequenceParams = SequenceParams(), mode: str = "manual",
                        notes: dict | None = None) -> tuple[DataFrame, dict]:
    """Train the recurrent network with early stopping; write history, bundle and run record (with ``notes``)."""
    from faultline.operators.recurrent import fit_recurrent, spread
    spark = features.sparkSession
    started = time.time()
    prep = prepared_for(features, params)
    cfg = {"cell": "LSTM", "units": 32, "layers": 1, "dropout": 0.2, "learning_rate": 3e-3, "batch_size": 64,
           **(cfg or {})}
    train = spread(prep.sequences.filter(F.col("split") == "train")).persist()
    val = spread(prep.sequences.filter(F.col("split") == "val")).persist()
    span = prep.bounds["rul_capped__hi"] - prep.bounds["rul_capped__lo"]
    model = fit_recurrent(train, val, _n_components(prep), len(prep.features), cfg, epochs, patience,
                          target_span=span or 1.0)
    train.unpersist()
    val.unpersist()
    out = new_output_dir(spark, "recurrent")
    run_id = new_run_id()
    hist = spark.createDataFrame([(run_id, h["epoch"], h["loss"], h["val_loss"], h["mae"], h["val_mae"])
                                  for h in model.history],
                                 "run_id bigint, epoch int, loss double, val_loss double, mae double, val_mae double")
    hist.write.mode("errorifexists").parquet(os.path.join(out, "epoch_history"))
    pred = recurrent_test_predictions(model, prep)
    pred.write.mode("errorifexists").parquet(os.path.join(out, "test_predictions"))
    stored = spark.read.parquet(os.path.join(out, "test_predictions"))
    run = {"run_id": run_id, "name": f"{model.cfg['cell'].lower()}-recurrent", "architecture": model.cfg["cell"],
           "mode": mode, "status": "completed", "created_at": dt.datetime.now(), "source_run_id": None,
           "params": {**model.cfg, "epochs": epochs, "best_epoch": model.best_epoch, "lookback": params.lookback,
                      **(notes or {})},
           "duration_sec": time.time() - started, **score_summary(stored)}
    save_recurrent(spark, model, prep, os.path.join(out, "bundle"), run)
    record_run(spark, run)
    return stored, run


def draw_trials(n: int = 20, seed: int = 42) -> list[dict]:
    """Seeded hyperparameter draws: units 32-128, dropout 0.1-0.4, log-uniform rate 1e-4 to 1e-2."""
    import numpy as np
    rng = np.random.default_rng(seed)
    out = []
    for t in range(1, n + 1):
        out.append({"trial": t, "units": int(rng.integers(32, 129)), "dropout": float(rng.uniform(0.1, 0.4)),
                    "learning_rate": float(10 ** rng.uniform(-4, -2))})
    return out


def search_trials(features: DataFrame, trials: int = 20, k: int = 3, params: SequenceParams = SequenceParams(),
                  base_cfg: dict | None = None, **search) -> DataFrame:
    """Cross-validated error in days of seeded settings of the recurrent network, one row per trial.

    Each trial trains once per walk-forward fold on all of its training
    windows, with early stopping, and is scored on all of its validation
    windows; test windows are never used. ``search`` goes to ``search_errors``. A trial that lacks a fold's
    error has none itself.
    """
    from faultline.operators.recurrent import search_errors
    spark = features.sparkSession
    prep = prepared_for(features, params)
    train = prep.sequences.filter(F.col("split") == "train")
    # Folds are cut on dates alone, so two dates describe each.
    cuts = seq.walk_forward_folds(train, k).where("role = 'validation'").groupBy("fold").agg(
        F.min("date"), F.max("date")).orderBy("fold").collect()
    span = (prep.bounds["rul_capped__hi"] - prep.bounds["rul_capped__lo"]) or 1.0
    drawn = draw_trials(trials)
    settings = [{**(base_cfg or {}), **{name: t[name] for name in TUNED}} for t in drawn]
    errors = search_errors(train, [tuple(c)[1:] for c in cuts], settings, _n_components(prep), len(prep.features),
                           **search) if cuts else {}
    rows, best = [], None
    for number, trial in enumerate(drawn):
        maes = [errors.get((number, fold)) for fold in range(k)]
        cv = None if None in maes else sum(maes) / k * span
        best = min((e for e in (best, cv) if e is not None), default=None)
        rows.append((trial["trial"], *(trial[name] for name in TUNED), cv, best))
    table = spark.createDataFrame(rows, "trial int, units int, dropout double, learning_rate double, "
                                        "cv_mae double, best_so_far double")
    return materialize(table, "tuning")


TUNED = ("units", "dropout", "learning_rate")


def tune_rul_model(features: DataFrame, params: SequenceParams = SequenceParams(), base_cfg: dict | None = None,
                   epochs: int = 20, **search) -> tuple[DataFrame, dict]:
    """Search the network's settings, then fit the best trial on all training windows and record it with its trials."""
    table = search_trials(features, params=params, base_cfg=base_cfg, **search)
    ranked = ev.rank_trials(table).first()
    best = {name: ranked[name] for name in TUNED}
    listed = json.dumps([row.asDict() for row in table.orderBy("trial").collect()])
    pred, run = fit_recurrent_model(features, {**(base_cfg or {}), **best}, epochs, params=params, mode="tuned",
                                    notes={"trials": listed})
    return table, {**run, "tuned": best, "predictions": pred}


def source_run(runs: DataFrame) -> DataFrame:
    """The run a full refit starts from: smallest completed, non-full run with an R^2."""
    return runs.filter((F.col("status") == "completed") & (F.col("mode") != "full") & F.col("r2").isNotNull()) \
        .orderBy("run_id").limit(1)


def refit_all_splits(features: DataFrame, runs: DataFrame, history: DataFrame,
                     params: SequenceParams = SequenceParams()) -> DataFrame:
    """Retrain the source run's settings on every window for its best epoch count; inherit its scores."""
    from faultline.operators.recurrent import fit_recurrent, spread
    spark = features.sparkSession
    src = source_run(runs)
    best = ev.best_epoch(history, src).first()
    row = src.first()
    if row is None:
        return spark.createDataFrame([], "source_run_id bigint, epochs int, r2 double, mae double, rmse double, "
                                         "mape double, accuracy double, precision double, recall double, f1 double")
    epochs = int(best["best_epoch"] or 1)
    cfg = _recurrent_cfg({**(row["params"] or {}), "architecture": row["architecture"]})
    prep = prepared_for(features, params)
    everything = spread(prep.sequences).persist()
    model = fit_recurrent(everything, None, _n_components(prep), len(prep.features), cfg, epochs, patience=epochs)
    everything.unpersist()
    metrics = SCORES
    run = {"run_id": new_run_id(), "name": f"{row['name']}-full", "architecture": row["architecture"],
           "mode": "full", "status": "completed", "created_at": dt.datetime.now(), "source_run_id": row["run_id"],
           "params": {**(row["params"] or {}), "lookback": params.lookback, "max_rul": params.max_rul,
                      "n_features": len(prep.features), "epochs": epochs, "source_run": row["run_id"]},
           "duration_sec": None, **{m: row[m] for m in metrics}}
    save_recurrent(spark, model, prep, os.path.join(new_output_dir(spark, "refit"), "bundle"), run)
    record_run(spark, run)
    return src.select(F.col("run_id").cast("bigint").alias("source_run_id"), F.lit(epochs).cast("int").alias("epochs"),
                      *[F.col(m).cast("double") for m in metrics])
