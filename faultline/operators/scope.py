"""Row-level filters and derived calendar columns of the work-order log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.calendar import elapsed_days, in_period, in_year, since_year

COMPONENT_LEVELS = (3, 4)


def with_calendar(wo: DataFrame) -> DataFrame:
    """Declaration year and month, and whole repair days (elapsed 24-hour days, floored)."""
    return wo.withColumns({
        "year": F.year("declared_at"),
        "month": F.month("declared_at"),
        "repair_days": elapsed_days("declared_at", "ended_at"),
    })


def filter_period(wo: DataFrame, start_year: int, end: dt.date | None = None, exact: bool = False) -> DataFrame:
    """Orders declared from 1 January of ``start_year`` (through ``end`` when given).

    ``exact`` keeps only that calendar year. Null declarations drop. The
    condition is a timestamp range, so it is pushed to the Parquet scan.
    """
    if exact:
        return wo.filter(in_year("declared_at", start_year))
    return wo.filter(in_period("declared_at", dt.date(start_year, 1, 1), end))


def filter_levels(wo: DataFrame, levels=COMPONENT_LEVELS) -> DataFrame:
    """Component-level orders; null and other levels drop."""
    return wo.filter(F.col("level").isin(list(levels)))


def component_scope(wo: DataFrame, start_year: int, end: dt.date | None = None,
                    require_component: bool = False) -> DataFrame:
    """Orders of level 3-4 declared in the period: the population every profile uses."""
    out = filter_levels(filter_period(wo, start_year, end))
    if require_component:
        out = out.filter(F.col("component").isNotNull())
    return out


def dominant_year(wo: DataFrame) -> DataFrame:
    """Modal declaration year of level 3-4 orders, else of all orders; ties to the earliest.

    One row, ``year`` int. Both modes come from one pass of per-year counts
    (a partial aggregate), so no year list reaches the driver.
    """
    per_year = (
        wo.filter(F.col("declared_at").isNotNull())
        .groupBy(F.year("declared_at").alias("y"))
        .agg(F.count(F.lit(1)).alias("n_all"),
             F.count_if(F.col("level").isin(list(COMPONENT_LEVELS))).alias("n_comp"))
    )
    best = per_year.agg(
        F.min_by("y", F.struct(-F.col("n_comp"), F.col("y"))).alias("comp_year"),
        F.max("n_comp").alias("max_comp"),
        F.min_by("y", F.struct(-F.col("n_all"), F.col("y"))).alias("all_year"),
    )
    return best.select(
        F.when(F.col("max_comp") > 0, F.col("comp_year")).otherwise(F.col("all_year")).cast("int").alias("year")
    )


def readiness(wo: DataFrame, year: int, min_failures: int) -> DataFrame:
    """Counts that decide whether a build for ``year`` can run.

    available_years, orders_in_year, component_orders, eligible_components,
    max_orders and ready (all four counts positive). Per-component counts are
    a partial aggregate, so a component holding many orders is combined
    map-side before the shuffle.
    """
    dated = wo.filter(F.col("declared_at").isNotNull())
    years = dated.select(F.year("declared_at").alias("y")).distinct().agg(
        F.sort_array(F.collect_list("y")).alias("available_years"))
    in_y = wo.filter(in_year("declared_at", year))
    comp = in_y.filter(F.col("level").isin(list(COMPONENT_LEVELS)))
    counts = in_y.agg(
        F.count(F.lit(1)).alias("orders_in_year"),
        F.count_if(F.col("level").isin(list(COMPONENT_LEVELS))).alias("component_orders"),
    )
    per_comp = (
        comp.filter(F.col("component").isNotNull()).groupBy("component").agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") >= min_failures).alias("eligible_components"),
             F.coalesce(F.max("n"), F.lit(0)).alias("max_orders"))
    )
    # One-row pieces combine as scalar subqueries: no join is planned.
    out = counts.select(
        "*",
        years.select("available_years").scalar().alias("available_years"),
        per_comp.select("eligible_components").scalar().alias("eligible_components"),
        per_comp.select("max_orders").scalar().alias("max_orders"),
    )
    return out.select(
        F.coalesce(F.col("available_years"), F.array().cast("array<int>")).alias("available_years"),
        F.col("orders_in_year").cast("bigint"),
        F.col("component_orders").cast("bigint"),
        F.col("eligible_components").cast("bigint"),
        F.col("max_orders").cast("bigint"),
        ((F.col("orders_in_year") > 0) & (F.col("component_orders") > 0)
         & (F.col("eligible_components") > 0) & (F.col("max_orders") > 0)).alias("ready"),
    )


def require_ready(wo: DataFrame, year: int, min_failures: int) -> None:
    """Raise when a build for ``year`` would have nothing to model."""
    row = readiness(wo, year, min_failures).first()
    if row is None or not row["ready"]:
        raise ValueError(
            f"cannot build features for {year}: orders_in_year={row and row['orders_in_year']}, "
            f"component_orders={row and row['component_orders']}, "
            f"eligible_components={row and row['eligible_components']}, "
            f"max_orders={row and row['max_orders']}, available_years={row and row['available_years']}"
        )


def select_orders_since(wo: DataFrame, year: int) -> DataFrame:
    return wo.filter(since_year("declared_at", year))
