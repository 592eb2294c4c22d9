"""Dense ranks of sorted keys without funnelling every key through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.session import materialize, shuffle_partitions


def dense_index(df: DataFrame, col: str, name: str, base: int = 1) -> DataFrame:
    """One row per distinct non-null ``col`` with its rank in sorted order.

    Keys are range-partitioned (so partition i holds a sorted slice), numbered
    inside each partition, and shifted by the sizes of the earlier
    partitions. The offsets table has one row per partition, a bound set by
    the partition count, so it is broadcast. The partitioned keys are
    written once to the shared folder so both uses see the same partitioning.
    String order is binary (case-sensitive), as Spark compares strings.
    """
    spark = df.sparkSession
    keys = materialize(
        df.select(F.col(col).alias("key")).filter(F.col("key").isNotNull()).distinct()
        .repartitionByRange(shuffle_partitions(spark), "key")
        .select("key", F.spark_partition_id().alias("pid")),
        "dense_index",
    )
    local = keys.withColumn("local", F.row_number().over(Window.partitionBy("pid").orderBy("key")))
    sizes = keys.groupBy("pid").agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.select(
        "pid",
        F.coalesce(F.sum("n").over(Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("offset"),
    )
    return local.join(F.broadcast(offsets), "pid").select(
        F.col("key").alias(col), (F.col("offset") + F.col("local") - 1 + base).cast("int").alias(name)
    )
