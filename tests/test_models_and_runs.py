import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from conftest import data_dir
from faultline.config import SequenceParams
from faultline.operators import evaluation as ev
from faultline.operators import models as mdl
from faultline.operators.recurrent import _settings, _start, fit_side_by_side, search_errors
from faultline.operators.sequences import cut_windows
from faultline.plans import queries as q
from faultline.plans.forecasts import backtest
from faultline.plans.training import RUN_SCHEMA, SCORES, evaluate_and_record, record_run, run_table
from faultline.sources import tables

BOUNDS = {"rul_capped__lo": 0.0, "rul_capped__hi": 30.0}
WINDOWS = "component string, component_idx int, x array<array<float>>, y float, weight float"


def made_up_windows(components, each, seed=0):
    """Windows whose target is a level of the component's own plus a share of two inputs."""
    rng = np.random.default_rng(seed)
    level, rows = np.random.default_rng(99).uniform(0.2, 0.8, components), []
    for k in range(components):
        for _ in range(each):
            x = rng.random((2, 2))
            rows.append((f"c{k}", k, x.tolist(), float(level[k] + 0.2 * x[0, 1] - 0.1 * x[1, 0] + rng.normal(0, 0.02)), float(rng.uniform(1, 5))))
    return rows


def test_centred_fit_equals_one_input_per_component(spark, tmp_path):
    rows = made_up_windows(4, 30)
    train, index = spark.createDataFrame(rows, WINDOWS), spark.createDataFrame([(f"c{k}", k) for k in range(4)], "component string, component_idx int")
    model = mdl.fit_rul_model(train, index, BOUNDS, 30, ("a", "b"), 2, ridge=0.0, prior=0.0)
    inputs = np.array([[*np.ravel(r[2]), *np.eye(4)[r[1]]] for r in rows], np.float32)
    root = np.sqrt([r[4] for r in rows])
    direct = np.linalg.lstsq(inputs * root[:, None], np.array([r[3] for r in rows]) * root, rcond=None)[0]
    mdl.save_model(model, str(tmp_path / "bundle"), {})
    loaded = mdl.load_model(spark.newSession(), str(tmp_path / "bundle"))
    unknown = ("new", 9, rows[0][2], 0.0, 1.0)
    got = {(r["component"], str(r["x"])): r for r in mdl.predict_rul(loaded, loaded.index.sparkSession.createDataFrame([*rows, unknown], WINDOWS)).collect()}
    for r, row in zip(inputs, train.collect()):
        assert abs(got[row["component"], str(row["x"])]["y_pred"] - 30 * r @ direct) < 1e-2
    last = got["new", str(train.first()["x"])]
    assert not last["known"] and last["y_pred"] is not None


def test_a_plant_of_5000_components(spark):
    train, test = (spark.createDataFrame(made_up_windows(5000, n, seed), WINDOWS).repartition(8) for n, seed in ((4, 1), (1, 2)))
    index = train.select("component", "component_idx").distinct()
    model = mdl.fit_rul_model(train, index, BOUNDS, 30, ("a", "b"), 2)
    assert len(model.weights) == 4 and model.index.count() == 5000
    error = F.avg(F.abs(F.col("y_pred") - mdl.unscale_target(F.col("y"), model)))
    fitted = mdl.predict_rul(model, test).agg(error).first()[0]
    plain = test.withColumn("y_pred", mdl.weighted_mean_baseline(train, model)).agg(error).first()[0]
    assert fitted < 0.75 * plain


def test_models_trained_together_equal_those_trained_alone(spark):
    rows = [(*r, dt.date(2024, 1, 1 + k % 20)) for k, r in enumerate(made_up_windows(3, 40))]
    windows = spark.createDataFrame(rows, WINDOWS + ", date date").coalesce(1)
    train, val = windows.where("date < '2024-01-15'"), windows.where("date >= '2024-01-15'")
    cfgs = {k: _settings({"units": 4 + k, "learning_rate": 0.01}) for k in range(3)}
    starts = {k: _start(cfg, 3, 2) for k, cfg in cfgs.items()}
    together = fit_side_by_side(train, val, starts, cfgs, 6, 2)
    alone = fit_side_by_side(train, val, {1: starts[1]}, cfgs, 6, 2)[1]
    assert together[1].history == alone.history and all((alone.params[k] == v).all() for k, v in together[1].params.items())
    assert min(h["val_loss"] for h in alone.history) == alone.history[alone.best_epoch - 1]["val_loss"]
    cuts = [(dt.date(2024, 1, 6), dt.date(2024, 1, 10)), (dt.date(2024, 1, 11), dt.date(2024, 1, 15))]
    errors = search_errors(windows, cuts, [{"units": 4}, {"units": 6}], 3, 2)
    assert errors.keys() == {(t, f) for t in range(2) for f in range(2)}


def test_new_scores_reach_the_ranking_once(spark):
    # Made-up runs: 1 is measured anew, 2 is a refit of 1, 3 a refit of an unknown run, 4 has only recorded scores.
    day = dt.datetime(2024, 1, 1)
    columns = [f.split(" ")[0] for f in RUN_SCHEMA.split(", ")]
    run = lambda number, mode, source, r2: {**dict.fromkeys(columns), "run_id": number, "name": f"r{number}", "architecture": "GRU", "mode": mode,
                                            "status": "completed", "created_at": day, "source_run_id": source, "params": {"epochs": "7"}, "r2": r2}
    runs = spark.createDataFrame([run(1, "manual", None, 0.1), run(2, "full", 1, 0.1), run(3, "full", 77, 0.3), run(4, "auto", None, 0.2)], RUN_SCHEMA)
    scores = spark.createDataFrame([(n, day.date(), "A", y, y + 0.1) for n in (1, 88) for y in (1.0, 12.0, 29.0)],
                                   "run_id bigint, date date, component string, y_true double, y_pred double")
    history = spark.createDataFrame([(1, 1, 0.5), (1, 3, 0.4), (1, 4, 0.6)], "run_id bigint, epoch int, val_loss double")
    record_run(spark, run(5, "manual", None, 0.5))
    for _ in range(2):
        _, rows, unknown = evaluate_and_record(scores, runs.drop("last_epoch", "best_epoch", "score_origin"), history)
    got = {r["run_id"]: r for r in rows.collect()}
    assert [got[k]["score_origin"] for k in (1, 2, 3, 4)] == ["measured", "inherited", "inherited", "recorded"]
    assert got[1]["r2"] > 0.99 and got[2]["r2"] == got[1]["r2"] and got[4]["r2"] == 0.2 and all(got[3][s] is None for s in SCORES)
    assert (got[1]["last_epoch"], got[1]["best_epoch"], got[4]["last_epoch"], got[4]["best_epoch"]) == (4, 3, None, 7)
    assert [r["run_id"] for r in unknown.collect()] == [88]
    ranked = [r["run_id"] for r in ev.leaderboard(run_table(spark.newSession())).orderBy("rank").collect() if r["run_id"] < 10]
    assert ranked == [1, 2, 5, 4, 3]


def test_a_stored_model_forecasts_after_new_batches(spark):
    root = data_dir("sf0.001")
    first = q.refresh_forecasts(spark, root).collect()
    trained = run_table(spark).count()
    again = q.refresh_forecasts(spark.newSession(), root).collect()
    assert first and first == again and run_table(spark).count() == trained
    assert all(0 <= r["predicted_rul"] <= 30 and r["predicted_next_failure"] == r["last_date"] + dt.timedelta(r["predicted_rul"]) for r in first)
    assert first == sorted(first, key=lambda r: (r["predicted_rul"], r["component"]))


def test_later_orders_change_no_earlier_forecast(spark):
    root, cutoff = data_dir("sf0.001"), dt.date(2023, 12, 31)
    orders, tree, features = tables.work_orders(spark, root), tables.equipment(spark, root), q.build_feature_table(spark, root)
    keep = F.col("declared_at") < F.lit("2024-01-01").cast("timestamp_ntz")
    fewer = orders.where(keep | (F.col("wo_id") % 3 == 0))
    whole, cut = (backtest(o, tree, features, [cutoff], sequences=SequenceParams(lookback=5)) for o in (orders, fewer))
    predicted = lambda rows: sorted((r["component"], r["last_date"], r["predicted_rul"]) for r in rows.collect())
    assert predicted(whole) == predicted(cut) and whole.count()
    assert whole.where("error <> predicted_rul - actual_rul or error is null or actual_rul > 30").isEmpty()


def test_series_give_what_their_windows_give(spark):
    rng = np.random.default_rng(3)
    rows = [(f"c{k}", "train", k, [dt.date(2024, 1, 1) + dt.timedelta(d) for d in range(n)], rng.random((n, 2)).tolist(),
             rng.random(n).tolist(), rng.uniform(1, 5, n).tolist()) for k, n in enumerate((40, 3, 2, 75))]
    series = spark.createDataFrame(rows, "component string, split string, component_idx int, date array<date>, "
                                         "x array<array<float>>, y array<float>, weight array<float>")
    windows, index = cut_windows(series, 3), series.select("component", "component_idx")
    a, b = (mdl.fit_rul_model(w, index, BOUNDS, 30, ("a", "b"), 3) for w in (series, windows))
    assert np.allclose([*a.weights, a.intercept], [*b.weights, b.intercept])
    one, other = ({(r["component"], r["date"]): r["y_pred"] for r in mdl.predict_rul(a, w).collect()} for w in (series, windows))
    assert len(one) == 37 + 72 and one.keys() == other.keys() and all(abs(one[k] - other[k]) < 1e-6 for k in one)
