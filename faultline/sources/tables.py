"""Readers for the stored tables the jobs start from.

Each table is one Parquet dataset named after the table below a root folder.
Reads are lazy: filters and projections applied later reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("work_orders", "equipment", "order_batches", "model_runs", "epoch_history", "rul_scores")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table ``name`` below ``root``."""
    return spark.read.parquet(table_path(root, name))


def work_orders(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "work_orders")


def equipment(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "equipment")


def order_batches(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "order_batches")


def model_runs(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "model_runs")


def epoch_history(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "epoch_history")


def rul_scores(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "rul_scores")
