"""Loading jobs: typed ingest of raw batches, tree ingest, appends, rollback, merge.

Lines are written as Parquet partitioned by ``batch_id``; a log keeps its
versions (``sources.order_log``), so appends write only new lines.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.config import BuildParams
from faultline.operators import hierarchy as hier
from faultline.operators import incremental as inc
from faultline.operators import plant
from faultline.operators.scope import dominant_year
from faultline.plans.jobs import forget_features, run_feature_build
from faultline.session import new_output_dir
from faultline.sources import exports as ex
from faultline.sources.order_log import OrderLog
from faultline.sources.sinks import write_json


def ingest_work_orders(raw: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Validate, type and write raw batch lines as the log, partitioned by batch."""
    spark = raw.sparkSession
    typed = ex.ingest_batches(raw)
    path = os.path.join(out_dir or new_output_dir(spark, "ingest"), "work_orders")
    # Rebalancing gives each batch few files, and a large one several.
    typed.hint("rebalance", F.col("batch_id")).write.mode("errorifexists").partitionBy("batch_id").parquet(path)
    # A partition column comes back as the narrowest type that fits its values.
    return spark.read.parquet(path).select(*(F.col(c).cast(typed.schema[c].dataType) for c in typed.columns))


def ingest_equipment(equipment: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Check the tree's columns, keep the first line per code and write the dimension."""
    spark = equipment.sparkSession
    ex.check_columns(equipment, ex.REQUIRED_EQUIPMENT_COLUMNS, "equipment")
    tree = hier.dedup_tree(equipment).select("code", "row_id", "level", "parent", "parent_level", "description")
    path = os.path.join(out_dir or new_output_dir(spark, "equipment"), "equipment")
    tree.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def append_batches(log: OrderLog, typed: DataFrame) -> DataFrame:
    """Append typed batch lines to ``log`` and return the figures per batch; feature tables built before are forgotten."""
    stats = log.append(typed)
    forget_features(log.spark)
    return stats


def rollback_last_batch(log: OrderLog) -> DataFrame:
    """Take back the batch applied last; feature tables built before are forgotten."""
    stats = log.rollback()
    forget_features(log.spark)
    return stats


def merge_and_rebuild(log: DataFrame, raw: DataFrame, equipment: DataFrame, params: BuildParams) -> DataFrame:
    """Union every raw batch line with the log (no dedup), persist it, rebuild the features.

    Batches without one of the required columns are refused before anything is written.
    """
    spark = log.sparkSession
    ex.check_columns(ex.normalize_export(raw), ex.REQUIRED_MERGE_COLUMNS, "order batch")
    typed = ex.ingest_batches(raw)
    out = new_output_dir(spark, "merge")
    merged = inc.merged_log(log.select(*[c for c in log.columns if c != "batch_id"]), typed)
    merged.write.mode("errorifexists").parquet(os.path.join(out, "work_orders"))
    stored_log = spark.read.parquet(os.path.join(out, "work_orders"))
    forget_features(spark)
    features, _ = run_feature_build(stored_log, equipment, params, os.path.join(out, "features"))
    return features


def onboard_export(raw: DataFrame, params: BuildParams) -> DataFrame:
    """Build the feature table of a new plant from its raw export alone.

    Writes the typed log, the equipment tree derived from it and the feature
    table. The build starts in the year with most component-level orders
    (``params.start_year`` isn't used), which its stored summary reports, and
    is refused when that year has nothing to model.
    """
    out = new_output_dir(raw.sparkSession, "onboarding")
    log = ingest_work_orders(raw, out)
    tree = ingest_equipment(ex.derive_tree(log), out)
    year = dominant_year(log).first()["year"]
    if year is None:
        raise ValueError("the export has no order with a declaration date")
    features, _ = run_feature_build(log, tree, replace(params, start_year=year), os.path.join(out, "features"))
    return features


def quarantine_orders(orders: DataFrame, equipment: DataFrame, params: BuildParams) -> DataFrame:
    """Write the orders that a build with ``params`` leaves out, and a report of how many there are per reason."""
    spark, out = orders.sparkSession, new_output_dir(orders.sparkSession, "quarantine")
    path = os.path.join(out, "orders")
    plant.rejected_orders(orders, hier.dedup_tree(equipment), params.start, params.end, params.min_failures).write.parquet(path)
    stored = spark.read.parquet(path)
    write_json(spark, os.path.join(out, "report"), dict(map(tuple, stored.groupBy("reason").count().collect())))
    return stored


def complete_order_log(log: DataFrame, typed: DataFrame) -> DataFrame:
    """Write the log with its gaps filled from later exports, and return the orders that gained a value.

    The log is stored in two parts, ``completed=true`` and ``completed=false``,
    beside a report of how many values each column gained. Feature tables
    built before are forgotten.
    """
    spark, out = log.sparkSession, new_output_dir(log.sparkSession, "completed_log")
    path = os.path.join(out, "work_orders")
    filled = inc.completed_orders(log, typed)
    filled.withColumn("completed", F.size("gained") > 0).write.partitionBy("completed").parquet(path)
    forget_features(spark)
    changed = spark.read.schema(f"{_ddl(filled)}, completed boolean").parquet(path).where("completed")
    gains = changed.select(F.explode("gained").alias("column")).groupBy("column").count().collect()
    write_json(spark, os.path.join(out, "report"), dict.fromkeys(inc.COMPLETED, 0) | dict(map(tuple, gains)))
    return changed.select(*log.columns)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def export_and_read_back(raw: DataFrame, sep: str = ";") -> DataFrame:
    """Write raw lines as an export folder with ``sep``, then read it checked.

    Every file has a header that starts with a byte-order mark, the shape in
    which exports arrive, so files are written and read side by side. Empty
    fields come back as null.
    """
    spark = raw.sparkSession
    path = os.path.join(new_output_dir(spark, "exports"), "orders")
    text = raw.select(*[F.col(c).cast("string") for c in raw.columns])
    text.withColumnRenamed(raw.columns[0], "\ufeff" + raw.columns[0]).write.csv(
        path, sep=sep, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return ex.read_checked_export(spark, path, list(ex.NEW_MARKERS))


def reload_features(features: DataFrame) -> DataFrame:
    """Write features as ';' text without the derived columns and load them back rebuilt."""
    from faultline.sources.sinks import read_features_text, write_features_text
    spark = features.sparkSession
    path = os.path.join(new_output_dir(spark, "feature_text"), "features")
    write_features_text(features, path)
    return read_features_text(spark, path)
