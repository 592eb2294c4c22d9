"""Equipment tree, machine resolution and the modelled-component dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.calendar import in_period
from faultline.functions.ids import dense_index
from faultline.operators.scope import COMPONENT_LEVELS

_KEYS = ("component", "level", "parent", "parent_level")


def dedup_tree(equipment: DataFrame) -> DataFrame:
    """One row per non-null code, every column from its lowest ``row_id`` line.

    A partial ``min_by`` aggregate: duplicated codes are combined map-side.
    """
    first = F.min_by(F.struct("row_id", "level", "parent", "parent_level", "description"), "row_id")
    return (
        equipment.filter(F.col("code").isNotNull())
        .groupBy("code").agg(first.alias("t"))
        .select("code", "t.row_id", "t.level", "t.parent", "t.parent_level", "t.description")
    )


def scope_orders(wo: DataFrame, start: dt.date, end: dt.date | None) -> DataFrame:
    """Orders declared in [start, end] at level 3 or 4 with a component."""
    return wo.filter(
        in_period("declared_at", start, end)
        & F.col("level").isin(list(COMPONENT_LEVELS))
        & F.col("component").isNotNull()
    )


def resolve_machine(scoped: DataFrame, tree: DataFrame) -> DataFrame:
    """Attach ``machine`` and ``machine_description`` to each order; orphans drop.

    Level 3: the order's own parent when its parent level is 2, described from
    the tree ('' when absent). Level 4: the tree parent of the order's parent,
    when both are in the tree and the grandparent is at level 2.

    The tree lookups run on the distinct (component, level, parent,
    parent_level) keys, pre-aggregated map-side, so a component carrying a
    large share of orders is looked up once. The keys then join back to the
    orders; AQE broadcasts them when their measured size is small and splits
    skewed partitions otherwise.
    """
    keys = scoped.select(*_KEYS).distinct()
    p = tree.select(F.col("code").alias("p_code"), F.col("parent").alias("p_parent"),
                    F.col("description").alias("p_desc"))
    g = tree.select(F.col("code").alias("g_code"), F.col("level").alias("g_level"),
                    F.col("description").alias("g_desc"))
    lvl3 = (
        keys.filter((F.col("level") == 3) & (F.col("parent_level") == 2) & F.col("parent").isNotNull())
        .join(p, F.col("parent") == F.col("p_code"), "left")
        .select(*_KEYS, F.col("parent").alias("machine"),
                F.when(F.col("p_code").isNull(), F.lit("")).otherwise(F.col("p_desc")).alias("machine_description"))
    )
    lvl4 = (
        keys.filter(F.col("level") == 4)
        .join(p, F.col("parent") == F.col("p_code"), "inner")
        .join(g, F.col("p_parent") == F.col("g_code"), "inner")
        .filter(F.col("g_level") == 2)
        .select(*_KEYS, F.col("g_code").alias("machine"), F.col("g_desc").alias("machine_description"))
    )
    resolved = lvl3.unionByName(lvl4).select(
        *[F.col(k).alias(f"k_{k}") for k in _KEYS], "machine", "machine_description")
    cond = [F.col(k).eqNullSafe(F.col(f"k_{k}")) for k in _KEYS]
    return scoped.join(resolved, cond, "inner").drop(*[f"k_{k}" for k in _KEYS])


def eligible_orders(resolved: DataFrame, min_failures: int) -> DataFrame:
    """Resolved orders of components with at least ``min_failures`` resolved orders.

    Orders are counted, not days. The count is a partial aggregate and the
    filter a left-semi join on the (small) qualifying component set.
    """
    keep = (resolved.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= min_failures).select("component"))
    return resolved.join(keep, "component", "left_semi")


def component_dim(eligible: DataFrame) -> DataFrame:
    """Per component, each descriptive column from its lowest-``wo_id`` order where it is non-null."""
    cols = ("machine", "machine_description", "description", "level", "root")
    aggs = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("wo_id"))).alias(c) for c in cols]
    return eligible.groupBy("component").agg(*aggs)


def dense_ids(dim: DataFrame) -> DataFrame:
    """component_num / component_idx / machine_num by sorted code; machine_level is 2."""
    comp = dense_index(dim, "component", "component_num", base=1)
    mach = dense_index(dim, "machine", "machine_num", base=1)
    return (
        dim.select("component", "machine")
        .join(comp, "component")
        .join(mach, "machine", "left")
        .select(
            "component", "machine", "component_num",
            (F.col("component_num") - 1).cast("int").alias("component_idx"),
            "machine_num",
            F.lit(2).cast("int").alias("machine_level"),
        )
    )
