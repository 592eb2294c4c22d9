"""Jobs that persist their results: the feature build and the reports around it.

A job writes to a fresh folder below the session's shared folder
(``spark.checkpoint.dir``) and returns the table read back from there, so
later stages start from stored Parquet rather than re-running the lineage.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.config import BuildParams
from faultline.operators.scope import require_ready
from faultline.plans.feature_build import build_features
from faultline.session import new_output_dir, shuffle_partitions


def write_table(df: DataFrame, path: str, partition_by=None, cluster_by=None) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return it read back."""
    spark = df.sparkSession
    w = df
    if cluster_by:
        w = w.repartition(shuffle_partitions(spark), *cluster_by).sortWithinPartitions(*cluster_by)
    writer = w.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def run_feature_build(wo: DataFrame, equipment: DataFrame, params: BuildParams = BuildParams(),
                      out_dir: str | None = None) -> tuple[DataFrame, dict]:
    """Check readiness, build, write the feature table and a build summary.

    The table is written in component order (rows of one component together,
    by date), the layout every downstream window reads. Returns the stored
    table and the summary (rows, components, machines, period).
    """
    spark = wo.sparkSession
    require_ready(wo, params.start_year, params.min_failures)
    out_dir = out_dir or new_output_dir(spark, "features")
    features = build_features(wo, equipment, params)
    # The panel is already partitioned by component; sorting within partitions keeps it that way.
    features.sortWithinPartitions("component", "date").write.mode("errorifexists").parquet(
        os.path.join(out_dir, "table"))
    stored = spark.read.parquet(os.path.join(out_dir, "table"))
    row = stored.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("component").alias("components"),
        F.count_distinct("machine").alias("machines"), F.min("date").alias("start"), F.max("date").alias("end"),
    ).first()
    summary = {"rows": row["rows"], "components": row["components"], "machines": row["machines"],
               "period_start": str(row["start"]), "period_end": str(row["end"]),
               "start_year": params.start_year, "end": str(params.end), "min_failures": params.min_failures}
    spark.createDataFrame([(json.dumps(summary),)], "summary string").coalesce(1).write.mode(
        "errorifexists").text(os.path.join(out_dir, "summary"))
    return stored, summary


def feature_table(spark: SparkSession, wo: DataFrame, equipment: DataFrame,
                  params: BuildParams = BuildParams()) -> DataFrame:
    """The stored feature table for these inputs and parameters (built once per session)."""
    key = (id(spark), plan_key(wo), plan_key(equipment), params)
    hit = _BUILT.get(key)
    if hit is not None:
        return hit
    stored, _ = run_feature_build(wo, equipment, params)
    _BUILT[key] = stored
    return stored


def forget_features(spark: SparkSession | None = None) -> None:
    """Drop remembered feature tables (after the log they came from changed)."""
    for k in list(_BUILT):
        if spark is None or k[0] == id(spark):
            del _BUILT[k]


def plan_key(df: DataFrame) -> tuple:
    """The plan and the files it reads, so that a folder with new files is another input."""
    return df.semanticHash(), tuple(sorted(df.inputFiles()))


_BUILT: dict = {}
