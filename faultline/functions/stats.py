"""Aggregate helpers: equal-width histograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def histogram(df: DataFrame, col: str, bins: int, lo: Column | None = None, hi: Column | None = None) -> DataFrame:
    """Equal-width histogram of ``col`` with empty bins kept.

    Bin edges run from min to max of the column (or the given scalar bounds);
    a flat range is widened by 0.5 on each side. Bin i covers [lo_i, hi_i) and
    the last bin also holds its upper edge. Returns bin, lo, hi, count with
    exactly ``bins`` rows. Counting is one partial aggregate; the bounds are
    scalar subqueries and the bin spine is a ``range`` of ``bins`` rows.
    """
    spark = df.sparkSession
    values = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    if lo is None:
        bounds = values.agg(F.min("v").alias("mn"), F.max("v").alias("mx"))
    else:
        bounds = spark.range(1).select(lo.cast("double").alias("mn"), hi.cast("double").alias("mx"))
    flat = F.col("mn") == F.col("mx")
    lo_s = bounds.select(F.when(flat, F.col("mn") - 0.5).otherwise(F.col("mn"))).scalar()
    hi_s = bounds.select(F.when(flat, F.col("mx") + 0.5).otherwise(F.col("mx"))).scalar()
    width = (hi_s - lo_s) / F.lit(float(bins))
    near = F.floor((F.col("v") - lo_s) / width).cast("int")
    # The rounded width can put a value beside its edge one bin off, so the edges themselves decide.
    idx = near + F.when(F.col("v") < lo_s + near * width, -1).when(F.col("v") >= lo_s + (near + 1) * width, 1).otherwise(0)
    idx = F.greatest(F.least(idx, F.lit(bins - 1)), F.lit(0))
    counts = values.select(idx.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    spine = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return spine.join(counts, "bin", "left").select(
        "bin",
        (lo_s + F.col("bin") * width).alias("lo"),
        F.when(F.col("bin") == bins - 1, hi_s).otherwise(lo_s + (F.col("bin") + 1) * width).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
