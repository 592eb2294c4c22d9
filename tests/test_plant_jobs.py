"""Jobs that start a plant, complete its log, plan its work and watch its features."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import loop_model
from conftest import data_dir
from faultline.config import MODEL_FEATURES, BuildParams
from faultline.operators import feature_stats as fs
from faultline.operators import models as mdl
from faultline.operators.incremental import COMPLETED, completed_orders
from faultline.operators.plant import work_lists
from faultline.plans import loads
from faultline.plans import queries as q
from faultline.plans.streams import run_component_status
from faultline.sources import exports as ex
from faultline.sources import tables

DAY = dt.datetime(2024, 1, 5, 8)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_a_new_plant_is_built_from_its_export(spark, name):
    raw = tables.order_batches(spark, data_dir(name))
    got = loads.onboard_export(raw, BuildParams(end=dt.date(2024, 12, 31))).toPandas()
    log = ex.ingest_batches(raw).toPandas()
    years = log[log["level"].isin([3, 4])]["declared_at"].dt.year.value_counts()
    year = int(min(years[years == years.max()].index))
    tree = log.sort_values("wo_id").rename(columns={"component": "code"}).assign(row_id=lambda t: range(len(t)))
    want = loop_model.build(log, tree, year=year, end=dt.date(2024, 12, 31))
    assert len(got) == len(want) > 0
    key = ["component", "date"]
    got, want = (t.assign(date=t["date"].astype(str)).sort_values(key).reset_index(drop=True) for t in (got, want))
    for column in ("component", "date", "machine", "rul", "failures_30d", "days_since_failure"):
        assert got[column].tolist() == want[column].tolist(), column


def test_an_export_without_required_columns_is_refused(spark):
    with pytest.raises(ValueError):
        loads.onboard_export(tables.order_batches(spark, data_dir("sf0.001")).drop("date_fin"), BuildParams())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_gaps_are_filled_from_the_latest_line_that_has_a_value(spark, name):
    log, typed = tables.work_orders(spark, data_dir(name)), ex.ingest_batches(tables.order_batches(spark, data_dir(name)))
    lines = defaultdict(list)
    for r in sorted(typed.collect(), key=lambda r: (r["batch_id"], r["line_no"])):
        lines[r["declared_at"], r["component"]].append(r)
    want = {}
    for r in log.collect():
        row, matching = r.asDict(), []
        if r["declared_at"] is not None and r["component"] is not None:
            matching = lines.get((r["declared_at"], r["component"]), [])
        for c in COMPLETED:
            values = [m[c] for m in matching if m[c] is not None]
            if row[c] is None and values:
                row[c] = values[-1]
        if row != r.asDict():
            want[r["wo_id"]] = row
    stored = loads.complete_order_log(log, typed)
    assert {r["wo_id"]: r.asDict() for r in stored.collect()} == want
    again = completed_orders(completed_orders(log, typed).drop("gained"), typed)
    assert again.count() == log.count() and again.where(F.size("gained") > 0).isEmpty()


def test_each_urgent_component_is_on_one_list(spark):
    # Made-up forecasts and orders: B has no repair end and no cost, C is healthy, and D's machine is unknown.
    forecasts = spark.createDataFrame(
        [("A", "critical", dt.date(2024, 7, 3)), ("B", "watch", dt.date(2024, 7, 9)), ("C", "healthy", dt.date(2024, 7, 1)),
         ("D", "watch", dt.date(2024, 7, 8))], "component string, status string, predicted_next_failure date")
    orders = spark.createDataFrame(
        [(1, "A", "M", DAY, DAY + dt.timedelta(days=2), 10.0), (2, "A", "M", DAY, DAY + dt.timedelta(days=5), None),
         (3, "B", "M", DAY, None, None), (4, "C", "M", DAY, DAY, 99.0), (5, "D", None, DAY, DAY + dt.timedelta(days=1), -4.0)],
        "wo_id long, component string, machine string, declared_at timestamp_ntz, ended_at timestamp_ntz, cost double")
    for c in ("machine_description", "description", "level", "root"):
        orders = orders.withColumn(c, F.lit(None).cast("string"))
    got = {r["machine"]: tuple(r)[1:] for r in work_lists(forecasts, orders).collect()}
    assert got == {"M": (dt.date(2024, 7, 3), ["A"], ["B"], 3.5, 10.0), None: (dt.date(2024, 7, 8), [], ["D"], 1.0, -4.0)}


def test_drift_is_the_largest_gap_between_the_distributions(spark):
    rng = np.random.default_rng(5)
    a, b = rng.integers(0, 20, 300), rng.integers(5, 25, 200)
    frames = [spark.createDataFrame([(int(v), 1) for v in x], "x int, same int") for x in (a, b)]
    got = {r["feature"]: r for r in fs.feature_drift(*frames, ("x", "same")).collect()}
    assert got["x"]["distance"] == pytest.approx(max(abs((a <= v).mean() - (b <= v).mean()) for v in range(25)))
    assert (got["x"]["lo"], got["x"]["hi"], got["x"]["n_outside"]) == (a.min(), a.max(), (b > a.max()).sum())
    assert tuple(got["same"])[1:] == (1.0, 1.0, 300, 200, 0, 0.0)
    none = fs.feature_drift(frames[0], frames[1].limit(0), ("x",)).first()
    assert none["distance"] is None and none["n_new"] == 0


def test_only_inputs_that_matter_are_important(spark):
    # The made-up target follows input a; b has no weight, and c is the same in all windows.
    rng = np.random.default_rng(6)
    a = rng.random((200, 2))
    rows = [(f"k{i % 3}", dt.date(2024, 1, 1) + dt.timedelta(days=i), [[float(u), 0.5 * i, 7.0], [float(v), 0.1 * i, 7.0]], float(u))
            for i, (u, v) in enumerate(a)]
    windows = spark.createDataFrame(rows, "component string, date date, x array<array<float>>, y float")
    index = spark.createDataFrame([(f"k{i}", i, 0.0) for i in range(3)], "component string, component_idx int, effect double")
    model = mdl.RulModel([1.0, 0.0, 0.3, 0.0, 0.0, 0.3], -4.2, index, {"rul_capped__lo": 0.0, "rul_capped__hi": 30.0}, 30, ("a", "b", "c"), 2)
    got = {r["input"]: r for r in mdl.feature_importance(model, windows).collect()}
    assert got["a"]["rank"] == 1 and got["a"]["base_mae"] < 1e-4 and got["a"]["importance"] > 5
    assert [got[k]["importance"] for k in ("b", "c", "component")] == [0, 0, 0]
    assert [got[k]["rank"] for k in ("b", "c", "component")] == [2, 3, 4]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_component_status_follows_the_stream(spark, name, tmp_path):
    root, (start, end) = data_dir(name), (dt.date(2023, 1, 1), dt.date(2024, 12, 31))
    raw, log = tables.order_batches(spark, root), tables.work_orders(spark, root)
    arriving, out = str(tmp_path / "arriving"), str(tmp_path / "out")
    # The later half arrives first; after a stop, the rest comes with all lines of the first delivery again.
    late = raw.where("batch_id % 2 = 0")
    late.write.parquet(f"{arriving}/first")
    run_component_status(spark, arriving, log, start, end, out)
    raw.write.parquet(f"{arriving}/second")
    got = run_component_status(spark, arriving, log, start, end, out, max_files=1)
    want = {}
    for r in log.select("component", "level", "declared_at", "ended_at").union(
            ex.ingest_batches(raw).select("component", "level", "declared_at", "ended_at")).collect():
        if r["component"] is not None and r["level"] in (3, 4) and r["declared_at"] and start <= r["declared_at"].date() <= end:
            failed, fixed = want.get(r["component"], (dt.date.min, dt.date.min))
            want[r["component"]] = max(failed, r["declared_at"].date()), max(fixed, r["ended_at"].date() if r["ended_at"] else fixed)
    expected = {c: (f, None if m == dt.date.min else m, m < f) for c, (f, m) in want.items()}
    assert {r["component"]: tuple(r)[1:] for r in got.collect()} == expected


def test_whole_jobs_on_stored_tables(spark):
    root = data_dir("sf0.001")
    drift = {r["feature"]: r for r in q.feature_drift(spark, root).collect()}
    assert set(drift) == set(MODEL_FEATURES) and all(0 <= r["distance"] <= 1 for r in drift.values())
    importance = q.feature_importance(spark, root).collect()
    error = q.train_rul_model(spark, root).agg(F.avg(F.abs(F.col("y_true") - F.col("y_pred")))).first()[0]
    assert len(importance) == 12 and importance[0]["base_mae"] == pytest.approx(error)
    plan = q.maintenance_plan(spark, root).collect()
    listed = [c for r in plan for c in [*r["critical"], *r["watch"]]]
    urgent = [r["component"] for r in q.urgency_bands(spark, root).where("status <> 'healthy'").collect()]
    assert sorted(listed) == sorted(urgent)
    assert [r["due"] for r in plan] == sorted(r["due"] for r in plan)
