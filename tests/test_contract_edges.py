import os

from pyspark.sql import functions as F

from conftest import data_dir
from faultline.functions.stats import histogram
from faultline.operators.feature_stats import correlation_matrix
from faultline.plans.jobs import plan_key
from faultline.plans.streams import run_daily_failures
from faultline.sources.exports import normalize_export, read_checked_export, type_lines


def test_values_on_a_bin_edge_go_to_the_upper_bin(spark):
    rows = {r["bin"]: r["count"] for r in histogram(spark.createDataFrame([(0.0,), (33.0,), (44.0,)], "v double"), "v", 20).collect()}
    assert rows[15] == 1 and rows[14] == 0 and rows[19] == 1


def test_a_constant_column_has_no_correlation_with_itself(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    assert {(r.x, r.y): r["corr"] for r in correlation_matrix(df, ["a", "b"]).collect()} == {
        ("a", "a"): 1.0, ("a", "b"): None, ("b", "a"): None, ("b", "b"): None}


def test_new_files_in_a_folder_are_another_input(spark, tmp_path):
    path = str(tmp_path / "log")
    spark.range(3).write.parquet(path)
    before = plan_key(spark.read.parquet(path))
    spark.range(2).write.mode("append").parquet(path)
    assert plan_key(spark.read.parquet(path)) != before


def test_quotes_and_line_breaks_inside_fields_survive(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text('code;note\n"A";"says ""on""\nthen off"\n', encoding="utf-8")
    assert [tuple(r) for r in read_checked_export(spark, str(path)).collect()] == [("A", 'says "on"\nthen off')]


def test_daily_failures_count_lines_in_any_order_of_arrival(spark, tmp_path):
    lines = spark.read.parquet(os.path.join(data_dir("sf0.001"), "order_batches.parquet"))
    ids = sorted((r[0] for r in lines.select("batch_id").distinct().collect()), reverse=True)
    for place, batch in enumerate([*ids[:3], ids[0]]):  # newest first, and one delivered again
        part = lines.where(F.col("batch_id") == batch).coalesce(1)
        part.write.parquet(str(tmp_path / "in" / f"{place}"))
    got = run_daily_failures(spark, str(tmp_path / "in"), str(tmp_path / "out"), max_files=1)
    whole = type_lines(normalize_export(lines.where(F.col("batch_id").isin(ids[:3])))).dropDuplicates(["batch_id", "line_no"])
    want = whole.where("level in (3, 4) and declared_at is not null").groupBy(F.to_date("declared_at").alias("date")).count()
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in want.collect()}
