"""Small tables that jobs add records to. A newer record replaces an older one with the same key.

Every addition is a dataset of its own below the table's folder, so jobs that
run at the same time never touch each other's files, and any session that
shares the folder reads them all.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def add_records(rows: DataFrame, folder: str) -> None:
    """Adds ``rows``, all of the same age."""
    rows.withColumn("recorded_at", F.lit(time.time_ns())).write.mode("errorifexists").parquet(
        os.path.join(folder, f"{time.time_ns()}-{uuid.uuid4().hex}"))


def latest_records(spark: SparkSession, folder: str, schema: str, key: str) -> DataFrame:
    """One row for each value of ``key``, the one added last; none if nothing was added yet."""
    try:
        rows = spark.read.schema(f"{schema}, recorded_at bigint").parquet(os.path.join(folder, "*"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    newest = Window.partitionBy(key).orderBy(F.desc("recorded_at"))
    return rows.withColumn("age", F.row_number().over(newest)).where("age = 1").drop("age", "recorded_at")
