import datetime as dt

import pandas as pd
import pytest

from conftest import data_dir
from faultline.config import FEATURE_TABLE_COLUMNS, BuildParams
from faultline.plans.feature_build import build_features
from faultline.sources import tables
from loop_model import build as loop_build

D = dt.date
T = dt.datetime


def _wo_rows():
    # Hand-made orders exercising each machine-resolution branch and label edge case.
    rows = [
        (1, "A", 3, "M1", 2, T(2023, 1, 3, 8), T(2023, 1, 5, 9), "MECA"),
        (2, "A", 3, "M1", 2, T(2023, 1, 8, 8), T(2023, 1, 8, 17), "ELEC"),
        (3, "A", 3, "M1", 2, T(2023, 1, 8, 9), T(2023, 1, 8, 12), None),
        (4, "A", 3, "M1", 2, T(2023, 1, 12, 8), T(2023, 1, 20, 8), "MECA"),
        (5, "C", 4, "B", 3, T(2023, 1, 2, 8), T(2023, 1, 9, 8), "MECA"),
        (6, "C", 4, "B", 3, T(2023, 1, 4, 8), T(2023, 1, 5, 8), "MECA"),
        (7, "D", 3, "M1", 2, T(2023, 1, 14, 8), T(2023, 1, 14, 9), "MECA"),
        (8, "X", 4, "GHOST", 3, T(2023, 1, 6, 8), T(2023, 1, 7, 8), "MECA"),
        (9, "M1", 2, None, None, T(2023, 1, 6, 8), T(2023, 1, 6, 9), "MECA"),
        (10, "A", 3, "M1", 2, T(2022, 12, 30, 8), T(2023, 1, 2, 8), "MECA"),
        (11, "Y", None, None, None, T(2023, 1, 7, 8), T(2023, 1, 7, 9), "MECA"),
    ]
    return rows


@pytest.fixture(scope="module")
def fixture_tables(spark):
    wo = spark.createDataFrame(
        [(i, c, lv, p, pl, d, e, e, "R", j, 10.0, f"desc {c}", "team", "manual")
         for i, c, lv, p, pl, d, e, j in _wo_rows()],
        "wo_id bigint, component string, level int, parent string, parent_level int, declared_at timestamp_ntz, "
        "ended_at timestamp_ntz, created_at timestamp_ntz, root string, job_class string, cost double, "
        "description string, action_entity string, source string")
    eq = spark.createDataFrame(
        [(1, "R", 1, None, None, "root"), (2, "M1", 2, "R", 1, "machine 1"), (3, "M2", 2, "R", 1, "machine 2"),
         (4, "A", 3, "M1", 2, "a"), (5, "B", 3, "M2", 2, "b"), (6, "C", 4, "B", 3, "c"), (7, "D", 3, "M1", 2, "d")],
        "row_id bigint, code string, level int, parent string, parent_level int, description string")
    return wo, eq


EXPECTED = {
    "A": {
        "failure": [0, 0, 1, 0, 0, 0, 0, 1, 0, 0, 0, 1],
        "maintenance": [0, 0, 0, 0, 1, 0, 0, 1, 0, 0, 0, 0],
        "rul": [2, 1, 0, 0, 3, 2, 1, 4, 3, 2, 1, 0],
        "failures_7d": [0, 0, 0, 1, 1, 1, 1, 1, 2, 2, 1, 1],
        "maint_7d": [0, 0, 0, 0, 0, 1, 1, 1, 2, 2, 2, 2],
        "days_since_failure": [1, 2, 0, 1, 2, 3, 4, 0, 1, 2, 3, 0],
        "days_since_maint": [1, 2, 3, 4, 0, 1, 2, 0, 1, 2, 3, 4],
        "mtbf": [0, 0, 0, 0, 0, 0, 0, 5, 5, 5, 5, 4.5],
        "days_in_repair": [0, 0, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0],
    },
    "C": {
        "failure": [0, 1, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0],
        "maintenance": [0, 0, 0, 0, 1, 0, 0, 0, 1, 0, 0, 0],
        "rul": [1, 0, 0, 0, 7, 6, 5, 4, 3, 2, 1, 0],
        "failures_7d": [0, 0, 1, 1, 2, 2, 2, 2, 2, 1, 1, 0],
        "maint_7d": [0, 0, 0, 0, 0, 1, 1, 1, 1, 2, 2, 2],
        "days_since_failure": [1, 0, 1, 0, 1, 2, 3, 4, 5, 6, 7, 8],
        "days_since_maint": [1, 2, 3, 4, 0, 1, 2, 3, 0, 1, 2, 3],
        "mtbf": [0, 0, 0, 2, 2, 2, 2, 2, 2, 2, 2, 2],
        "days_in_repair": [0, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0],
    },
}


def test_hand_fixture_golden_rows(fixture_tables):
    wo, eq = fixture_tables
    out = build_features(wo, eq, BuildParams()).toPandas().sort_values(["component", "date"])
    assert sorted(out["component"].unique()) == ["A", "C"]
    assert len(out) == 24
    assert dict(out.groupby("component")["machine"].first()) == {"A": "M1", "C": "M2"}
    for comp, cols in EXPECTED.items():
        sub = out[out.component == comp]
        assert list(sub["date"]) == [D(2023, 1, d) for d in range(1, 13)]
        for col, values in cols.items():
            assert list(sub[col].astype(float)) == [float(v) for v in values], (comp, col)


def test_schema_has_24_columns_and_no_nulls(fixture_tables):
    wo, eq = fixture_tables
    out = build_features(wo, eq, BuildParams())
    assert [(f.name, f.dataType.simpleString()) for f in out.schema.fields] == list(FEATURE_TABLE_COLUMNS)
    pdf = out.toPandas()
    assert not pdf.isna().any().any()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_row_by_row_statement(spark, folder):
    root = data_dir(folder)
    wo = tables.work_orders(spark, root)
    eq = tables.equipment(spark, root)
    got = build_features(wo, eq, BuildParams()).toPandas().sort_values(["component", "date"]).reset_index(drop=True)
    want = loop_build(wo.toPandas(), eq.toPandas()).sort_values(["component", "date"]).reset_index(drop=True)
    assert len(got) == len(want)
    for name, _ in FEATURE_TABLE_COLUMNS:
        if got[name].dtype.kind == "f":
            pd.testing.assert_series_equal(got[name], want[name].astype(float), check_names=False, atol=1e-9)
        else:
            assert list(got[name]) == list(want[name]), name


def test_result_does_not_depend_on_partitioning(spark):
    root = data_dir("sf0.001")
    wo = tables.work_orders(spark, root)
    eq = tables.equipment(spark, root)
    a = build_features(wo, eq).toPandas().sort_values(["component", "date"]).reset_index(drop=True)
    b = build_features(wo.repartition(5), eq.repartition(3)).toPandas().sort_values(
        ["component", "date"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_all_features_take_two_passes_over_the_windows(spark, fixture_tables, capsys):
    build_features(*fixture_tables, BuildParams(2023, D(2023, 1, 31), 2)).select("failures_7d", "mtbf", "rul").explain()
    over_days = [line for line in capsys.readouterr().out.splitlines() if "Window [" in line and "date#" in line]
    assert len(over_days) == 2
