"""Work-order profile: counts, missingness, calendar patterns, classes, cost, repair times.

Every report is one or two partial aggregates over the pushed-down scope
scan; spines (months, weekdays, bins) are tiny ``range`` frames, and
report-level scalars come from scalar subqueries instead of joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.calendar import elapsed_days, in_year, since_year
from faultline.functions.stats import histogram
from faultline.operators.scope import COMPONENT_LEVELS

MISSINGNESS_COLUMNS = ("declared_at", "ended_at", "component", "level", "parent", "parent_level",
                       "job_class", "cost")


def scope(wo: DataFrame, year: int, require_component: bool = False) -> DataFrame:
    """Orders declared in or after ``year`` at level 3 or 4 (no upper bound)."""
    out = wo.filter(since_year("declared_at", year) & F.col("level").isin(list(COMPONENT_LEVELS)))
    if require_component:
        out = out.filter(F.col("component").isNotNull())
    return out


def log_overview(wo: DataFrame, year: int, min_failures: int) -> DataFrame:
    in_scope = F.col("declared_at").isNotNull() & since_year("declared_at", year) \
        & F.col("level").isin(list(COMPONENT_LEVELS))
    per_comp = (wo.filter(in_scope & F.col("component").isNotNull()).groupBy("component")
                .agg(F.count(F.lit(1)).alias("n")))
    roots = wo.filter(in_scope).agg(F.count_distinct("root").alias("roots"))
    comps = per_comp.agg(F.count(F.lit(1)).alias("c"), F.count_if(F.col("n") >= min_failures).alias("cm"))
    return wo.agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.min("declared_at").alias("date_min"),
        F.max("declared_at").alias("date_max"),
        F.count_if(in_year("declared_at", year)).alias("orders_in_year"),
        F.count_if(in_scope).alias("orders_in_scope"),
    ).select(
        F.col("n_orders").cast("bigint"), "date_min", "date_max",
        F.col("orders_in_year").cast("bigint"), F.col("orders_in_scope").cast("bigint"),
        comps.select("c").scalar().cast("bigint").alias("components"),
        roots.select("roots").scalar().cast("bigint").alias("roots"),
        comps.select("cm").scalar().cast("bigint").alias("components_min_n"),
    )


def missingness(wo: DataFrame, cols=MISSINGNESS_COLUMNS) -> DataFrame:
    """Null count, present count and % (1 decimal, half-even) per column: one aggregate, then unpivot."""
    counts = wo.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.unpivot("_rows", list(cols), "column", "missing")
    return long.select(
        "column",
        F.col("missing").cast("bigint").alias("missing"),
        (F.col("_rows") - F.col("missing")).cast("bigint").alias("present"),
        F.bround(F.try_divide(F.col("missing") * 100.0, F.col("_rows")), 1).alias("missing_pct"),
    )


def level_distribution(wo: DataFrame, year: int) -> DataFrame:
    since = F.col("declared_at").isNotNull() & since_year("declared_at", year)
    return wo.groupBy("level").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_all"),
        F.count_if(since).cast("bigint").alias("n_since"),
    )


def monthly_failures(scoped: DataFrame) -> DataFrame:
    spark = scoped.sparkSession
    counts = scoped.groupBy(F.month("declared_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("level") == 3).alias("n_level3"),
        F.count_if(F.col("level") == 4).alias("n_level4"),
    )
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    return months.join(counts, "month", "left").select(
        "month", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n", "n_level3", "n_level4")])


def weekday_failures(scoped: DataFrame) -> DataFrame:
    """Orders per weekday, Monday = 0."""
    spark = scoped.sparkSession
    counts = scoped.groupBy(F.weekday("declared_at").alias("weekday")).agg(F.count(F.lit(1)).alias("n"))
    days = spark.range(7).select(F.col("id").cast("int").alias("weekday"))
    return days.join(counts, "weekday", "left").select(
        "weekday", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def cumulative_failures(scoped: DataFrame) -> DataFrame:
    """Orders per declaration day and their running total.

    The running sum is an unpartitioned window over the daily counts (one row
    per day with orders: bounded by the calendar, not by the order count).
    """
    daily = scoped.groupBy(F.to_date("declared_at").alias("date")).agg(F.count(F.lit(1)).alias("n_day"))
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("date", F.col("n_day").cast("bigint"),
                        F.sum("n_day").over(w).cast("bigint").alias("cumulative"))


def component_counts(scoped: DataFrame) -> DataFrame:
    return (scoped.filter(F.col("component").isNotNull())
            .groupBy("component").agg(F.count(F.lit(1)).alias("n")))


def top_components(scoped: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` components with most orders; ties by code. A top-k: Spark keeps k rows per task."""
    counts = component_counts(scoped)
    top = counts.orderBy(F.desc("n"), F.asc("component")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("component"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "component",
                      F.col("n").cast("bigint"))


def failure_frequency(scoped: DataFrame) -> DataFrame:
    n = F.col("n")
    return component_counts(scoped).agg(
        F.count_if(n == 1).cast("bigint").alias("class_1"),
        F.count_if(n == 2).cast("bigint").alias("class_2"),
        F.count_if((n >= 3) & (n <= 4)).cast("bigint").alias("class_3_4"),
        F.count_if(n >= 5).cast("bigint").alias("class_5_plus"),
        F.count(F.lit(1)).cast("bigint").alias("components"),
        F.min(n).cast("bigint").alias("min_orders"),
        F.max(n).cast("bigint").alias("max_orders"),
        F.avg(n).alias("mean_orders"),
        F.median(n).cast("double").alias("median_orders"),
    )


def orders_per_component_histogram(scoped: DataFrame, bins: int = 20) -> DataFrame:
    return histogram(component_counts(scoped), "n", bins)


def with_repair_days(df: DataFrame) -> DataFrame:
    return df.withColumn("repair_days", elapsed_days("declared_at", "ended_at"))


def repair_days_histogram(scoped: DataFrame, bins: int = 30) -> DataFrame:
    pos = with_repair_days(scoped).filter(F.col("repair_days") > 0)
    return histogram(pos, "repair_days", bins)


def job_class_mix(scoped: DataFrame) -> DataFrame:
    """Orders and share per exact class; ``dominant`` on the largest (ties to the smallest string)."""
    total = scoped.agg(F.count(F.lit(1))).scalar()
    per = scoped.filter(F.col("job_class").isNotNull()).groupBy("job_class").agg(F.count(F.lit(1)).alias("n"))
    best = per.agg(F.min_by("job_class", F.struct(-F.col("n"), F.col("job_class")))).scalar()
    return per.select(
        "job_class", F.col("n").cast("bigint"),
        (F.col("n") * 100.0 / total).alias("pct"),
        (F.col("job_class") == best).alias("dominant"),
    )


def cost_stats(scoped: DataFrame) -> DataFrame:
    c = F.col("cost")
    return scoped.agg(
        F.avg(c).alias("mean"),
        F.median(c).cast("double").alias("median"),
        F.max(c).alias("max"),
        F.sum(c).alias("total"),
        F.count(c).cast("bigint").alias("count"),
    )


def monthly_cost(scoped: DataFrame) -> DataFrame:
    spark = scoped.sparkSession
    per = scoped.groupBy(F.month("declared_at").alias("month")).agg(
        F.sum(F.coalesce(F.col("cost"), F.lit(0.0))).alias("cost"))
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    return months.join(per, "month", "left").select(
        "month", F.coalesce(F.col("cost"), F.lit(0.0)).cast("double").alias("cost"))


def repair_stats(scoped: DataFrame) -> DataFrame:
    d = F.col("repair_days")
    return with_repair_days(scoped).agg(
        F.avg(d).alias("mean"),
        F.median(d).cast("double").alias("median"),
        F.max(d).cast("int").alias("max"),
        F.percentile(d, 0.95).cast("double").alias("p95"),
        F.count(d).cast("bigint").alias("count"),
        F.try_divide(F.count_if(d == 0) * 100.0, F.count(F.lit(1))).alias("same_day_pct"),
    )


def executive_summary(scoped: DataFrame) -> DataFrame:
    """Busiest / quietest month (ties to the earliest), worst component, dominant class, cost in millions."""
    months = monthly_failures(scoped)
    busiest = months.agg(F.min_by(F.struct("month", "n"), F.struct(-F.col("n"), F.col("month")))).scalar()
    quietest = months.agg(F.min_by(F.struct("month", "n"), F.struct(F.col("n"), F.col("month")))).scalar()
    worst = component_counts(scoped).agg(
        F.min_by(F.struct("component", "n"), F.struct(-F.col("n"), F.col("component")))).scalar()
    per_class = scoped.filter(F.col("job_class").isNotNull()).groupBy("job_class").agg(F.count(F.lit(1)).alias("n"))
    dominant = per_class.agg(F.min_by("job_class", F.struct(-F.col("n"), F.col("job_class")))).scalar()
    total = scoped.agg(F.sum(F.coalesce(F.col("cost"), F.lit(0.0)))).scalar()
    spark = scoped.sparkSession
    return spark.range(1).select(
        busiest["month"].cast("int").alias("busiest_month"),
        busiest["n"].cast("bigint").alias("busiest_n"),
        quietest["month"].cast("int").alias("quietest_month"),
        quietest["n"].cast("bigint").alias("quietest_n"),
        worst["component"].alias("worst_component"),
        worst["n"].cast("bigint").alias("worst_n"),
        dominant.alias("dominant_class"),
        (F.coalesce(total, F.lit(0.0)) / 1_000_000.0).alias("total_cost_millions"),
    )


def approx_repair_quantiles(scoped: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and p95 of whole repair days (Greenwald-Khanna sketch, ~1/accuracy rank error)."""
    d = F.col("repair_days")
    return with_repair_days(scoped).filter(d.isNotNull()).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx(d, 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx(d, 0.95, accuracy).cast("int").alias("p95"),
    )


def approx_distinct_components(scoped: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct components per month (HyperLogLog++, ~1% relative error)."""
    return (scoped.filter(F.col("component").isNotNull())
            .groupBy(F.trunc(F.to_date("declared_at"), "month").alias("month"))
            .agg(F.approx_count_distinct("component", rsd).cast("bigint").alias("components")))
