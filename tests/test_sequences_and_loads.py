import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from faultline.config import MODEL_FEATURES, SequenceParams
from faultline.operators import feature_stats as fs
from faultline.operators import sequences as seq
from faultline.plans.feature_build import build_features
from faultline.plans.preprocessing import prepare_sequences
from faultline.session import partitions_for, shuffle_partitions
from faultline.sources import exports as ex
from faultline.sources import tables


@pytest.fixture(scope="module")
def features(spark):
    root = data_dir("sf0.001")
    return build_features(tables.work_orders(spark, root), tables.equipment(spark, root)).cache()


def test_windows_never_cross_component_or_split(features):
    base = seq.cap_and_weight(seq.select_features(features, MODEL_FEATURES, ("component", "date", "rul",
                                                                              "component_num")))
    base = base.withColumn("component_idx", F.col("component_num") - 1)
    scaled, _ = seq.minmax_scale(seq.temporal_split(base))
    windows = seq.make_sequences(scaled, MODEL_FEATURES, 5)
    per_group = scaled.groupBy("component", "split").count().collect()
    expected = sum(max(0, r["count"] - 5) for r in per_group)
    assert windows.count() == expected
    row = windows.orderBy("component", "date").first()
    prev = scaled.filter((F.col("component") == row["component"]) & (F.col("split") == row["split"])
                         & (F.col("date") < row["date"])).orderBy(F.desc("date")).limit(5).collect()
    want = [[float(np.float32(r[f"s_{c}"])) for c in MODEL_FEATURES] for r in reversed(prev)]
    assert [[float(v) for v in vec] for vec in row["x"]] == want


def test_scaling_uses_train_bounds_only(features):
    base = seq.cap_and_weight(features)
    scaled, bounds = seq.minmax_scale(seq.temporal_split(base))
    train = scaled.filter(F.col("split") == "train")
    agg = train.agg(F.min("s_days_since_failure"), F.max("s_days_since_failure")).first()
    assert agg[0] == pytest.approx(0.0) and agg[1] == pytest.approx(1.0)


def test_parameter_ranges_are_checked():
    with pytest.raises(ValueError):
        SequenceParams(lookback=2).validate()


def test_correlation_matches_numpy(features):
    cols = ("days_since_failure", "mtbf", "rul")
    got = {(r["x"], r["y"]): r["corr"] for r in fs.correlation_matrix(features, cols).collect()}
    pdf = features.select(*cols).toPandas().astype(float)
    want = np.corrcoef(pdf.to_numpy().T)
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            assert got[(x, y)] == pytest.approx(round(want[i, j], 3), abs=1.1e-3)


def test_typing_rules(spark):
    # Made-up export values covering each accepted and rejected format.
    rows = [("2023-01-05 10:00:00", " 3 ", "1234.5"), ("2023-01-05T10:00:00", "3.0", "1 234,50"),
            ("2023-01-05", "3.5", "n/a"), ("05/01/2023 10:00", "", "")]
    df = spark.createDataFrame(rows, "declared_at string, level string, cost string")
    out = ex.type_lines(df).select("declared_at", "level", "cost").collect()
    assert out[0]["declared_at"] == dt.datetime(2023, 1, 5, 10) and out[0]["level"] == 3 and out[0]["cost"] == 1234.5
    assert out[1]["declared_at"] == dt.datetime(2023, 1, 5, 10) and out[1]["level"] == 3 and out[1]["cost"] is None
    assert out[2]["declared_at"] == dt.datetime(2023, 1, 5) and out[2]["level"] is None and out[2]["cost"] is None
    assert out[3]["declared_at"] is None and out[3]["level"] is None and out[3]["cost"] is None


def test_stored_sequence_table_has_each_row_once(features):
    made = prepare_sequences(features, SequenceParams(lookback=5))
    stored = features.sparkSession.read.parquet(f"{made.path}/sequences")
    assert stored.select(F.sum(F.size("date"))).first()[0] == features.count()
    assert stored.count() == made.scaled.select("component", "split").distinct().count()
    assert made.sequences.count() == stored.select(F.sum(F.greatest(F.size("date") - 5, F.lit(0)))).first()[0]


def test_tasks_stay_bounded_as_tables_grow(spark):
    assert partitions_for(spark, 10) == shuffle_partitions(spark)
    assert partitions_for(spark, 600_000_000) == 2000


def test_only_latest_rows_are_moved_for_latest_windows(features):
    base = seq.select_features(features, MODEL_FEATURES, ("component", "date")).withColumn("component_idx", F.lit(0))
    scaled = seq.scale_with(base, {f"{c}__{end}": v for c in MODEL_FEATURES for end, v in (("lo", 0), ("hi", 1))})
    windows, _ = seq.latest_windows(scaled, MODEL_FEATURES, 5)
    assert "WindowGroupLimit" in windows._jdf.queryExecution().toString()
    assert windows.where(F.size("x") != 5).isEmpty() and windows.count() == features.select("component").distinct().count()
