"""Event days and the dense component-by-day panel.

The build reduces resolved orders in two aggregation steps: per (component,
day) and then per component. The first is a partial aggregate, so a
component holding a large share of all orders is combined map-side before
any shuffle; the second sees at most two rows per component and day. The
per-component rows carry the component's descriptive columns, its order
count and its event days as a map, from which the panel is generated without
a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.calendar import date_literal, day
from faultline.session import shuffle_partitions

DIM_COLUMNS = ("machine", "machine_description", "description", "level", "root")


def order_events(resolved: DataFrame) -> DataFrame:
    """Each order as its failure event (declaration day) and maintenance event (end day).

    One pass over the orders; an open order (null end) yields no maintenance event.
    """
    fail = F.struct(day("declared_at").alias("date"), F.lit(1).alias("f"), F.lit(0).alias("m"))
    maint = F.struct(day("ended_at").alias("date"), F.lit(0).alias("f"), F.lit(1).alias("m"))
    cols = ["component", "wo_id", "job_class", *[c for c in DIM_COLUMNS if c in resolved.columns]]
    return (
        resolved.select(*cols, F.inline(F.array(fail, maint)))
        .filter(F.col("date").isNotNull())
    )


def daily_facts(events: DataFrame, lo: dt.date | None = None, hi: dt.date | None = None) -> DataFrame:
    """Per (component, day): failure / maintenance flags, job class and partial per-component facts.

    job_class is that of the highest-wo_id order declared that day (null kept).
    n_orders counts orders declared that day. For each descriptive column the
    lowest wo_id holding a non-null value and that value are kept, so the
    per-component step can finish the 'first non-null' choice. Days outside
    [lo, hi] are dropped (a failure day is never outside the scope).
    """
    if lo is not None:
        events = events.filter(F.col("date") >= date_literal(lo))
    if hi is not None:
        events = events.filter(F.col("date") <= date_literal(hi))
    is_fail = F.col("f") == 1
    aggs = [
        F.max("f").cast("int").alias("failure"),
        F.max("m").cast("int").alias("maintenance"),
        F.max_by("job_class", F.when(is_fail, F.col("wo_id"))).alias("job_class"),
        F.count_if(is_fail).alias("n_orders"),
    ]
    for c in DIM_COLUMNS:
        if c in events.columns:
            first_wo = F.when(F.col(c).isNotNull() & is_fail, F.col("wo_id"))
            aggs += [F.min_by(c, first_wo).alias(f"{c}__v"), F.min(first_wo).alias(f"{c}__wo")]
    return events.groupBy("component", "date").agg(*aggs)


def component_facts(daily: DataFrame, min_failures: int) -> DataFrame:
    """One row per component with at least ``min_failures`` orders.

    Columns: n_orders, the descriptive columns, last_failure_day and
    ``events``: map date -> (failure, maintenance, job_class). Rows are
    hash-partitioned on component into an explicit partition count, which the
    generated panel and its windows inherit.
    """
    spark = daily.sparkSession
    dim = [F.min_by(f"{c}__v", f"{c}__wo").alias(c) for c in DIM_COLUMNS if f"{c}__v" in daily.columns]
    return (
        daily.repartition(shuffle_partitions(spark), "component")
        .groupBy("component")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            *dim,
            F.max(F.when(F.col("failure") == 1, F.col("date"))).alias("last_failure_day"),
            F.map_from_entries(F.collect_list(
                F.struct("date", F.struct("failure", "maintenance", "job_class")))).alias("events"),
        )
        .filter(F.col("n_orders") >= min_failures)
    )


def panel_end(components: DataFrame) -> Column:
    """Latest failure day over the modelled components, as a scalar subquery."""
    return components.agg(F.max("last_failure_day")).scalar()


def expand_panel(components: DataFrame, start: dt.date, end: Column, keep=()) -> DataFrame:
    """One row per component and day from ``start`` to ``end`` with 0/1 flags.

    Days are generated per component row (``explode(sequence)``) and looked
    up in its event map, so the panel keeps the component partitioning.
    Maintenance days after ``end`` are not generated, hence lost.
    """
    ev = F.try_element_at(F.col("events"), F.col("date"))
    return (
        components.select("component", *keep, "events",
                          F.explode(F.sequence(date_literal(start), end)).alias("date"))
        .select(
            "component", "date", *keep,
            F.coalesce(ev["failure"], F.lit(0)).cast("int").alias("failure"),
            F.coalesce(ev["maintenance"], F.lit(0)).cast("int").alias("maintenance"),
            ev["job_class"].alias("job_class"),
        )
    )
