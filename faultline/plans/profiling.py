"""Whole profiling reports: the work-order profile and the feature-table profile.

A report is one tidy long table (section, item, value, text), the union of
the individual reports, so it can be stored or rendered as one dataset.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.config import BuildParams
from faultline.operators import feature_stats as fs
from faultline.operators import hierarchy as hier
from faultline.operators import profile as prof
from faultline.plans import feature_build as fb

REPORT_SCHEMA = "section string, item string, value double, text string"


def to_long(df: DataFrame, section: str, key: str | None = None) -> DataFrame:
    """Flatten a report into (section, item, value, text) rows; ``key`` prefixes each item."""
    cols = [c for c in df.columns if c != key]
    entries = []
    for c in cols:
        dtype = dict(df.dtypes)[c]
        numeric = dtype in ("int", "bigint", "double", "float", "boolean", "smallint")
        value = F.col(c).cast("double") if numeric else F.lit(None).cast("double")
        text = F.lit(None).cast("string") if numeric else F.col(c).cast("string")
        item = F.lit(c) if key is None else F.concat_ws(".", F.col(key).cast("string"), F.lit(c))
        entries.append(F.struct(item.alias("item"), value.alias("value"), text.alias("text")))
    return df.select(F.explode(F.array(*entries)).alias("e")).select(
        F.lit(section).alias("section"), "e.item", "e.value", "e.text")


def union_all(parts) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def work_order_profile(wo: DataFrame, year: int, min_failures: int) -> DataFrame:
    scoped = prof.scope(wo, year)
    return union_all([
        to_long(prof.log_overview(wo, year, min_failures), "overview"),
        to_long(prof.missingness(wo), "missingness", key="column"),
        to_long(prof.level_distribution(wo, year), "levels", key="level"),
        to_long(prof.monthly_failures(scoped), "monthly_failures", key="month"),
        to_long(prof.weekday_failures(scoped), "weekday_failures", key="weekday"),
        to_long(prof.top_components(scoped), "top_components", key="rank"),
        to_long(prof.failure_frequency(scoped), "failure_frequency"),
        to_long(prof.orders_per_component_histogram(scoped), "orders_per_component_histogram", key="bin"),
        to_long(prof.job_class_mix(scoped), "job_classes", key="job_class"),
        to_long(prof.cost_stats(scoped), "cost"),
        to_long(prof.monthly_cost(scoped), "monthly_cost", key="month"),
        to_long(prof.repair_stats(scoped), "repair"),
        to_long(prof.repair_days_histogram(scoped), "repair_days_histogram", key="bin"),
        to_long(prof.executive_summary(scoped), "summary"),
    ])


def build_funnel(wo: DataFrame, equipment: DataFrame, params: BuildParams) -> DataFrame:
    """Rows surviving each build step, one row per step."""
    spark = wo.sparkSession
    st = fb.stages(wo, equipment, params)
    in_period = hier.scope_orders(wo, params.start, params.end)
    period_only = wo.filter(F.col("declared_at") >= F.lit(str(params.start)).cast("timestamp_ntz"))
    if params.end is not None:
        period_only = period_only.filter(
            F.to_date("declared_at") <= F.lit(str(params.end)).cast("date"))
    eligible = hier.eligible_orders(st.resolved, params.min_failures)
    comps = st.components
    days = F.datediff(st.end, F.lit(str(params.start)).cast("date")) + 1
    steps = [
        (1, "all_orders", wo.agg(F.count(F.lit(1))).scalar()),
        (2, "in_period", period_only.agg(F.count(F.lit(1))).scalar()),
        (3, "levels_3_4", in_period.agg(F.count(F.lit(1))).scalar()),
        (4, "resolved", st.resolved.agg(F.count(F.lit(1))).scalar()),
        (5, "eligible", comps.agg(F.sum("n_orders")).scalar()),
        (6, "components", comps.agg(F.count(F.lit(1))).scalar()),
        (7, "machines", eligible.agg(F.count_distinct("machine")).scalar()),
        (8, "panel_rows", comps.filter(F.col("last_failure_day").isNotNull()).agg(F.count(F.lit(1))).scalar()
         * days),
    ]
    return union_all([
        spark.range(1).select(F.lit(i).cast("int").alias("step_no"), F.lit(name).alias("step"),
                              F.coalesce(n, F.lit(0)).cast("bigint").alias("n"))
        for i, name, n in steps
    ])


def feature_profile(wo: DataFrame, equipment: DataFrame, features: DataFrame, params: BuildParams) -> DataFrame:
    return union_all([
        to_long(build_funnel(wo, equipment, params), "funnel", key="step"),
        to_long(fs.feature_overview(features), "overview"),
        to_long(fs.describe_features(features), "describe", key="column"),
        to_long(fs.label_audit(features), "label_audit"),
        to_long(fs.rul_bands(features), "rul_bands", key="band"),
        to_long(fs.rul_histogram(features), "rul_histogram", key="bin"),
        to_long(fs.rul_ecdf(features), "rul_ecdf", key="rank"),
        to_long(fs.target_correlations(features), "target_correlations", key="feature"),
        to_long(fs.correlation_matrix(features).select(
            F.concat_ws("~", "x", "y").alias("pair"), "corr"), "correlations", key="pair"),
    ])


