"""Feature-table profile: build funnel, overview, descriptive statistics, label checks,
RUL distributions and correlations.

Each report is a single aggregate over the feature table (one scan), with
exact percentiles where the report promises them and long-form output so a
report of many columns is still one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.stats import histogram

DESCRIBE_COLUMNS = ("days_since_failure", "days_since_maint", "mtbf", "has_mtbf", "days_in_repair",
                    "month_sin", "month_cos", "wear_ratio", "rul")

CORRELATION_COLUMNS = ("failure", "maintenance", "failures_7d", "failures_30d", "failures_90d",
                       "maint_7d", "maint_30d", "maint_90d", "days_since_failure", "days_since_maint",
                       "mtbf", "has_mtbf", "days_in_repair", "month_sin", "month_cos", "wear_ratio", "rul")


def feature_overview(features: DataFrame) -> DataFrame:
    rul = F.col("rul")
    return features.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("component").cast("bigint").alias("n_components"),
        F.count_distinct("machine").cast("bigint").alias("n_machines"),
        F.sum("failure").cast("bigint").alias("n_failures"),
        F.sum("maintenance").cast("bigint").alias("n_maintenances"),
        F.min("date").alias("period_start"),
        F.max("date").alias("period_end"),
        F.min(rul).cast("int").alias("rul_min"),
        F.max(rul).cast("int").alias("rul_max"),
        F.avg(rul).alias("rul_mean"),
        F.median(rul).cast("double").alias("rul_median"),
        F.count_if(rul == 0).cast("bigint").alias("rul_zero"),
        (F.count_if(rul == 0) * 100.0 / F.count(F.lit(1))).alias("rul_zero_pct"),
        *[F.count_if(rul <= k).cast("bigint").alias(f"rul_le_{k}") for k in (5, 10, 30, 90)],
    )


def describe_features(features: DataFrame, cols=DESCRIBE_COLUMNS) -> DataFrame:
    """count, mean, sample std, min, exact quartiles, max per column, rounded to 3 decimals.

    The columns are stacked into long form (one row per value and column) and
    aggregated per column in one job.
    """
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v"))
                                for c in cols]))
    long = features.select(stack.alias("s")).select("s.column", "s.v")
    v = F.col("v")
    stats = long.groupBy("column").agg(
        F.count(v).cast("double").alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.percentile(v, [0.25, 0.5, 0.75]).alias("q"),
        F.max(v).alias("max"),
    )

    def r(c):
        return F.bround(c, 3)

    return stats.select(
        "column", r(F.col("count")).alias("count"), r(F.col("mean")).alias("mean"), r(F.col("std")).alias("std"),
        r(F.col("min")).alias("min"), r(F.col("q")[0]).alias("p25"), r(F.col("q")[1]).alias("p50"),
        r(F.col("q")[2]).alias("p75"), r(F.col("max")).alias("max"),
    )


def label_audit(features: DataFrame) -> DataFrame:
    rul = F.col("rul")
    return features.agg(
        F.count_if(rul.isNull()).cast("bigint").alias("null_rul"),
        F.count_if(rul == 0).cast("bigint").alias("zero_rul"),
        F.count_if(rul > 0).cast("bigint").alias("positive_rul"),
        F.count_if((F.col("failure") == 1) & (F.col("maintenance") == 1)).cast("bigint").alias("same_day_repairs"),
        F.count_if((F.col("maintenance") == 1) & (rul == 0)).cast("bigint").alias("maint_zero_rul"),
    )


def rul_histogram(features: DataFrame, bins: int = 50) -> DataFrame:
    pos = features.filter(F.col("rul") > 0)
    stats = pos.agg(F.avg("rul").alias("m"), F.median("rul").cast("double").alias("md"))
    return histogram(pos, "rul", bins).select(
        "*", stats.select("m").scalar().alias("rul_mean"), stats.select("md").scalar().alias("rul_median"))


def rul_ecdf(features: DataFrame, points: int = 500) -> DataFrame:
    """Sorted positive RUL against 100*rank/n, every max(1, n // points)-th rank from the first.

    Values are reduced to (value, count) first; the running rank is an
    unpartitioned window over distinct RUL values (bounded by the label
    range), and the sampled ranks are generated per value as a sequence.
    """
    pos = features.filter(F.col("rul") > 0)
    counts = pos.groupBy("rul").agg(F.count(F.lit(1)).alias("c"))
    n = counts.agg(F.sum("c")).scalar()
    step = F.greatest(F.lit(1), F.floor(n / F.lit(points)))
    w = Window.orderBy("rul").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = counts.select("rul", (F.sum("c").over(w) - F.col("c") + 1).alias("lo"), F.sum("c").over(w).alias("hi"))
    # first sampled rank >= lo is 1 + step * ceil((lo - 1) / step)
    first = F.lit(1) + step * F.ceil((F.col("lo") - 1) / step)
    sampled = ranged.where(first <= F.col("hi")).select(
        "rul", F.explode(F.sequence(first.cast("bigint"), F.col("hi").cast("bigint"),
                                    step.cast("bigint"))).alias("rank"))
    return sampled.select(F.col("rank").cast("bigint"), F.col("rul").cast("int"),
                          (F.col("rank") * 100.0 / n).alias("pct"))


def rul_bands(features: DataFrame, alert_days: int = 10) -> DataFrame:
    rul = F.col("rul")
    a = alert_days
    bands = [("0", rul == 0), (f"1-{a}", (rul >= 1) & (rul <= a)), (f"{a + 1}-90", (rul > a) & (rul <= 90)),
             (">90", rul > 90), ("alert", rul <= a), ("healthy", rul > a)]
    counts = features.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(c).alias(b) for b, c in bands])
    long = counts.unpivot("_n", [b for b, _ in bands], "band", "n")
    return long.select("band", F.col("n").cast("bigint"),
                       F.bround(F.try_divide(F.col("n") * 100.0, F.col("_n")), 1).alias("pct"))


def correlation_matrix(features: DataFrame, cols=CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair, 3 decimals; null when a column is constant.

    MLlib's ``Correlation`` computes the matrix in one distributed
    aggregation (a tree-aggregated Gramian of the assembled vectors); only the
    k x k matrix reaches the driver, and it becomes a long table of k^2 rows.
    A constant column has no correlation, not even with itself, so it gives null.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    spark = features.sparkSession
    vec = VectorAssembler(inputCols=list(cols), outputCol="v").transform(
        features.select(*[F.col(c).cast("double") for c in cols]))
    matrix = Correlation.corr(vec, "v", "pearson").first()[0].toArray()
    constant = features.agg(*(F.min(c).eqNullSafe(F.max(c)).alias(c) for c in cols)).first()
    rows = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            v = float(matrix[i][j])
            rows.append((x, y, None if v != v or constant[x] or constant[y] else v))
    return spark.createDataFrame(rows, "x string, y string, corr double").select(
        "x", "y", F.bround("corr", 3).alias("corr"))


def feature_drift(old: DataFrame, new: DataFrame, cols) -> DataFrame:
    """Per feature, how far its values in ``new`` rows are from those in ``old`` ones.

    ``lo`` and ``hi`` bound the old values, ``n_outside`` counts new rows beyond
    them, and ``distance`` is the Kolmogorov-Smirnov distance (null without new
    rows). Rows are counted per value first; features count days or events, or
    depend on the month, so they have few distinct values.
    """
    def values(df: DataFrame, is_new: int) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])
        return df.select(F.inline(pairs), F.lit(is_new).alias("is_new"))

    counts = values(old, 0).unionByName(values(new, 1)).where("value is not null").groupBy("feature", "value").agg(
        F.count_if(F.col("is_new") == 0).alias("old"), F.count_if(F.col("is_new") == 1).alias("new"))
    whole = Window.partitionBy("feature")
    lo, hi = (f(F.when(F.col("old") > 0, F.col("value"))).over(whole) for f in (F.min, F.max))
    share = lambda c: F.sum(c).over(whole.orderBy("value")) / F.nullif(F.sum(c).over(whole), F.lit(0))
    placed = counts.withColumns({"lo": lo, "hi": hi, "gap": F.abs(share("old") - share("new"))})
    outside = (F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi"))
    return placed.groupBy("feature").agg(
        F.first("lo").alias("lo"), F.first("hi").alias("hi"), F.sum("old").alias("n_old"), F.sum("new").alias("n_new"),
        F.sum(F.when(outside, F.col("new")).otherwise(0)).alias("n_outside"), F.max("gap").alias("distance"))


def target_correlations(features: DataFrame, cols=CORRELATION_COLUMNS, target: str = "rul") -> DataFrame:
    """Features ranked by |corr| with the target, ties by name, nulls last (16 rows)."""
    corr = correlation_matrix(features, cols).filter((F.col("y") == target) & (F.col("x") != target))
    w = Window.orderBy(F.abs(F.col("corr")).desc_nulls_last(), F.col("x"))
    return corr.select(F.row_number().over(w).cast("int").alias("rank"), F.col("x").alias("feature"), "corr")
