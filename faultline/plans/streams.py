"""Streaming jobs run to completion over the lines available now (restartable from their checkpoint)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.session import new_output_dir
from faultline.streaming import order_stream as st


def run_order_stream(spark: SparkSession, batches_path: str, base_log_path: str,
                     out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Ingest every available batch line into a log; returns the added lines."""
    out_dir = out_dir or new_output_dir(spark, "order_stream")
    schema = spark.read.option("recursiveFileLookup", "true").parquet(batches_path).schema
    q = st.start_order_stream(spark, batches_path, base_log_path, os.path.join(out_dir, "log"),
                              os.path.join(out_dir, "checkpoint"), schema, max_files)
    q.awaitTermination()
    return added_lines(spark, os.path.join(out_dir, "log"))


def added_lines(spark: SparkSession, log_path: str) -> DataFrame:
    cols = "batch_id bigint, line_no int, declared_at timestamp_ntz, component string, level int"
    if not st._exists(spark, log_path):
        return spark.createDataFrame([], cols)
    return spark.read.parquet(log_path).select(
        F.col("batch_id").cast("bigint"), "line_no", "declared_at", "component", "level")


def run_daily_failures(spark: SparkSession, batches_path: str, out_dir: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    out_dir = out_dir or new_output_dir(spark, "daily_failures")
    schema = spark.read.option("recursiveFileLookup", "true").parquet(batches_path).schema
    q = st.start_daily_failures(spark, batches_path, os.path.join(out_dir, "counts"),
                                os.path.join(out_dir, "checkpoint"), schema, max_files)
    q.awaitTermination()
    if not st._exists(spark, os.path.join(out_dir, "counts")):
        return spark.createDataFrame([], "date date, n bigint")
    return st.current_daily_counts(spark, os.path.join(out_dir, "counts"))


def run_component_status(spark: SparkSession, batches_path: str, log: DataFrame, start: dt.date, end: dt.date,
                         out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """The state of every component once all available lines have arrived."""
    out_dir = out_dir or new_output_dir(spark, "component_status")
    schema = spark.read.option("recursiveFileLookup", "true").parquet(batches_path).schema
    path = os.path.join(out_dir, "status")
    st.start_component_status(spark, batches_path, log, path, os.path.join(out_dir, "checkpoint"), schema, start, end,
                              max_files).awaitTermination()
    return st.current_component_status(spark, path)
