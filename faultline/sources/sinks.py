"""Writers and readers for derived tables: feature text files, predictions, small JSON documents."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.config import FEATURE_TABLE_COLUMNS
from faultline.operators.features import with_seasonality, with_wear_ratio

PREDICTION_SCHEMA = "run_id bigint, date date, component string, y_true double, y_pred double, error double"
DERIVED_ON_LOAD = ("month_sin", "month_cos", "wear_ratio")


def write_json(spark: SparkSession, path: str, doc: dict) -> None:
    """A small JSON document as a one-line text dataset (works on any shared file system)."""
    spark.createDataFrame([(json.dumps(doc, default=str),)], "doc string").coalesce(1).write.mode(
        "errorifexists").text(path)


def read_json(spark: SparkSession, path: str) -> dict:
    row = spark.read.text(path).first()
    return json.loads(row[0]) if row else {}


def write_features_text(features: DataFrame, path: str, drop=DERIVED_ON_LOAD) -> None:
    """The feature table as ';'-separated text with a header, without the columns rebuilt on load."""
    features.drop(*drop).write.mode("errorifexists").option("header", True).option("sep", ";").options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def read_features_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ';' feature text back with the stored types; rebuild missing season and ratio columns."""
    header = spark.read.text(path).first()[0].split(";")
    types = dict(FEATURE_TABLE_COLUMNS)
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in header)
    df = spark.read.option("header", True).option("sep", ";").schema(schema).csv(path)
    if "month_sin" not in df.columns or "month_cos" not in df.columns:
        df = with_seasonality(df)
    if "wear_ratio" not in df.columns:
        df = with_wear_ratio(df)
    return df


def with_abs_error(pred: DataFrame) -> DataFrame:
    return pred.withColumn("error", F.abs(F.col("y_true") - F.col("y_pred")))


def write_predictions(pred: DataFrame, path: str) -> None:
    """Predictions as a Parquet table and as ';' text, keys beside every value."""
    pred.write.mode("errorifexists").parquet(os.path.join(path, "table"))
    pred.write.mode("errorifexists").option("header", True).option("sep", ";").options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(os.path.join(path, "text"))


def read_predictions(spark: SparkSession, path: str, fmt: str = "table") -> DataFrame:
    if fmt == "table":
        return spark.read.parquet(os.path.join(path, "table"))
    return spark.read.option("header", True).option("sep", ";").schema(PREDICTION_SCHEMA).csv(
        os.path.join(path, "text"))


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when both frames hold the same multiset of rows."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
