"""Streaming ingest of arriving batch lines.

``stream_order_batches`` appends arriving lines to the log with the same
duplicate rule as the batch append: per micro-batch, lines already ingested
(same batch and line) are dropped, and a line is added when its
(declared_at, component) key is absent from the original log and from lines
added by earlier batches. The log sink is Parquet partitioned by batch_id;
progress lives in the query checkpoint, and a replayed micro-batch adds
nothing because its lines are already in the log.

``stream_daily_failures`` keeps a running count of component-level lines per
declaration day. Lines are stored with their key, so lines that arrive late,
out of order or twice count exactly once.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultline.operators.hierarchy import scope_orders
from faultline.sources import exports as ex

KEY = ("declared_at", "component")


def typed_stream(raw: DataFrame) -> DataFrame:
    """Normalize and type a stream of raw batch lines (no deduplication here)."""
    lines = ex.normalize_export(raw)
    ex.check_columns(lines, ex.REQUIRED_ORDER_COLUMNS, "order batch stream")
    typed = ex.type_lines(lines)
    wo_id = (F.lit(ex.BATCH_WO_ID_BASE) + F.col("batch_id").cast("bigint") * F.lit(1 << 31)
             + F.col("line_no").cast("bigint"))
    return typed.select("batch_id", "line_no", wo_id.alias("wo_id"), *[c for c, _ in ex.LOG_COLUMNS])


def _append_micro_batch(spark: SparkSession, base_log_path: str, log_path: str):
    def apply(batch: DataFrame, epoch_id: int) -> None:
        lines = batch.dropDuplicates(["batch_id", "line_no"])
        cols = [c for c, _ in ex.LOG_COLUMNS]
        base = spark.read.parquet(base_log_path).select(*cols, F.lit(None).cast("bigint").alias("batch_id"),
                                                        F.lit(None).cast("int").alias("line_no"))
        if _exists(spark, log_path):
            added_before = spark.read.parquet(log_path).select(*cols, "batch_id", "line_no")
            lines = lines.join(added_before.select("batch_id", "line_no"), ["batch_id", "line_no"], "left_anti")
            known = base.unionByName(added_before)
        else:
            known = base
        known_keys = known.select(*[F.col(k).alias(f"k_{k}") for k in KEY], F.col("batch_id").alias("k_batch"))
        cond = [F.col(k).eqNullSafe(F.col(f"k_{k}")) for k in KEY]
        # a key blocks a line when it is in the original log or was added by an earlier batch
        blocking = known_keys.filter(F.col("k_batch").isNull()).drop("k_batch").distinct()
        fresh = lines.join(blocking, cond, "left_anti")
        earlier = known_keys.filter(F.col("k_batch").isNotNull())
        fresh = fresh.join(earlier, cond + [F.col("k_batch") < F.col("batch_id")], "left_anti")
        first = fresh.groupBy(*[F.col(k).alias(f"k_{k}") for k in KEY]).agg(F.min("batch_id").alias("first"))
        added = fresh.join(first, cond, "inner").filter(F.col("batch_id") == F.col("first")).drop(
            "first", *[f"k_{k}" for k in KEY])
        added.write.mode("append").partitionBy("batch_id").parquet(log_path)
    return apply


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_lines(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A stream of raw lines from a folder of arriving files, or from one file."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_file(spark, path):
        # A single file streams through a one-file glob rooted at its folder.
        return reader.option("basePath", os.path.dirname(path.rstrip("/"))).parquet(path + "*")
    # Arrivals may land in sub-folders (one per delivery), so the folder is listed recursively.
    return reader.option("recursiveFileLookup", "true").parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def start_order_stream(spark: SparkSession, batches_path: str, base_log_path: str, log_path: str,
                       checkpoint: str, schema, max_files: int | None = None, once: bool = True) -> StreamingQuery:
    """Start ingesting ``batches_path`` into the log at ``log_path`` (added lines only)."""
    typed = typed_stream(read_lines(spark, batches_path, schema, max_files))
    writer = typed.writeStream.foreachBatch(_append_micro_batch(spark, base_log_path, log_path)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def failure_lines(typed: DataFrame) -> DataFrame:
    """Level 3-4 lines with a declaration: their key in the delivery and their day."""
    return typed.filter(F.col("level").isin(3, 4) & F.col("declared_at").isNotNull()).select(
        "batch_id", "line_no", F.to_date("declared_at").alias("date"))


def start_daily_failures(spark: SparkSession, batches_path: str, out_path: str, checkpoint: str, schema,
                         max_files: int | None = None, once: bool = True) -> StreamingQuery:
    """Collect the failure lines below ``out_path``, from which ``current_daily_counts`` reads the state.

    Lines of any age count. A line that arrives again, or is written again
    after a stop, keeps its key and so counts once.
    """
    typed = ex.type_lines(ex.normalize_export(read_lines(spark, batches_path, schema, max_files)))

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.distinct().write.mode("append").parquet(out_path)

    writer = failure_lines(typed).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def component_status(orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per component, the latest declaration and repair end of its level 3-4 orders declared in the period."""
    return scope_orders(orders, start, end).groupBy("component").agg(
        F.max(F.to_date("declared_at")).alias("last_failure"), F.max(F.to_date("ended_at")).alias("last_maint"))


def start_component_status(spark: SparkSession, batches_path: str, log: DataFrame, out_path: str, checkpoint: str, schema,
                           start: dt.date, end: dt.date, max_files: int | None = None, once: bool = True) -> StreamingQuery:
    """Follow arriving lines on top of ``log``; ``current_component_status`` reads the state from ``out_path`` at any time.

    The stream's own state is in its checkpoint. Each micro-batch writes the
    components that it changed. Both dates only ever grow, so lines or whole
    micro-batches that come again change nothing, nor does a second start.
    """
    component_status(log, start, end).write.mode("append").parquet(out_path)
    typed = ex.type_lines(ex.normalize_export(read_lines(spark, batches_path, schema, max_files)))

    def write(changed: DataFrame, epoch_id: int) -> None:
        changed.write.mode("append").parquet(out_path)

    writer = component_status(typed, start, end).writeStream.outputMode("update").foreachBatch(write).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_component_status(spark: SparkSession, out_path: str) -> DataFrame:
    """Last failure, last repair and whether it is in repair now, for each component seen so far."""
    latest = spark.read.parquet(out_path).groupBy("component").agg(
        F.max("last_failure").alias("last_failure"), F.max("last_maint").alias("last_maint"))
    return latest.withColumn("in_repair", F.coalesce(F.col("last_maint") < F.col("last_failure"), F.lit(True)))


def current_daily_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Failures per declaration day over all lines that have arrived so far."""
    lines = spark.read.parquet(out_path).dropDuplicates(["batch_id", "line_no"])
    return lines.groupBy("date").agg(F.count(F.lit(1)).alias("n"))
