"""What the plant's people ask of the log: rejected orders, and failures, outages, survival and work per machine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.calendar import elapsed_days, in_period
from faultline.operators.hierarchy import component_dim
from faultline.operators.scope import COMPONENT_LEVELS


def rejected_orders(orders: DataFrame, tree: DataFrame, start: dt.date, end: dt.date | None, min_orders: int) -> DataFrame:
    """Each order that a feature build leaves out, with the first reason that applies.

    The reasons, in order: ``no_date``, ``period``, ``level``, ``no_component``,
    ``parent`` (missing, unknown, or not a machine for an order of level 3),
    ``machine`` (the parent isn't below a machine) and ``few_orders`` (too few
    orders of the component pass all other checks). ``tree`` has one row per code.
    """
    above = tree.select(F.col("code").alias("above"), F.col("level").alias("above_level"))
    places = tree.select(F.col("code").alias("place"), "parent").join(above, F.col("parent") == F.col("above"), "left").select(
        "place", F.coalesce(F.col("above_level") == 2, F.lit(False)).alias("below_machine"))
    level, parent = F.col("level"), F.col("parent")
    no_parent = F.when(level == 3, parent.isNull() | ~F.col("parent_level").eqNullSafe(2)).otherwise(F.isnull("place"))
    reason = (
        F.when(F.isnull("declared_at"), "no_date").when(~in_period("declared_at", start, end), "period")
        .when(level.isNull() | ~level.isin(*COMPONENT_LEVELS), "level").when(F.isnull("component"), "no_component")
        .when(no_parent, "parent").when((level == 4) & ~F.col("below_machine"), "machine"))
    checked = orders.select("wo_id", "declared_at", "component", "level", "parent", "parent_level").join(
        places, (level == 4) & (parent == F.col("place")), "left").select("wo_id", "component", "level", "parent", reason.alias("reason"))
    few = checked.where("reason is null").groupBy(F.col("component").alias("rare")).agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") < min_orders).select("rare")
    return checked.join(few, F.isnull("reason") & (F.col("component") == F.col("rare")), "left").where(
        "reason is not null or rare is not null").select(
        "wo_id", "component", "level", "parent", F.coalesce("reason", F.lit("few_orders")).alias("reason"))


def failure_rollup(resolved: DataFrame) -> DataFrame:
    """Orders, whole repair days and cost per machine and month; open repairs and unknown costs add 0."""
    days = F.coalesce(elapsed_days("declared_at", "ended_at"), F.lit(0))
    return resolved.where("machine is not null").groupBy(
        "machine", F.trunc("declared_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("failures"), F.sum(days).cast("bigint").alias("repair_days"),
        F.sum(F.coalesce("cost", F.lit(0.0))).alias("cost"))


def availability(context: DataFrame) -> DataFrame:
    """Days without repairs and outages per machine and month, from panel days with ``machine`` and ``in_repair``.

    A machine is down while any of its components is in repair, so repairs
    that overlap count once. An outage belongs to the month it starts in.
    Windows run over the days of one machine, however many components it has.
    """
    daily = context.where("machine is not null").groupBy("machine", "date").agg(F.max("in_repair").alias("down"))
    before = F.lag("down", 1, False).over(Window.partitionBy("machine").orderBy("date"))
    daily = daily.withColumn("starts", F.col("down") & ~before)
    months = daily.groupBy("machine", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("int").alias("days"), F.count_if("down").cast("int").alias("down_days"),
        F.count_if("starts").cast("int").alias("outages"))
    return months.select("machine", "month", "days", "down_days", (1 - F.col("down_days") / F.col("days")).alias("availability"), "outages")


def survival(lives: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per machine from lives with ``machine``, ``rul`` and ``is_censored``.

    Lives are counted per length first, so a window sees at most one row for
    each day of the panel. Lives without a length (never repaired) don't count.
    """
    lengths = lives.where("rul is not null").groupBy("machine", F.col("rul").alias("days")).agg(
        F.count_if(~F.col("is_censored")).alias("failed"), F.count_if("is_censored").alias("censored"))
    machine = Window.partitionBy("machine")
    at_risk = F.sum(F.col("failed") + F.col("censored")).over(machine.orderBy(F.desc("days")))
    return lengths.withColumn("at_risk", at_risk).select(
        "machine", "days", "at_risk", "failed", "censored",
        F.product(1 - F.col("failed") / F.col("at_risk")).over(machine.orderBy("days")).alias("survival"))


def work_lists(forecasts: DataFrame, eligible: DataFrame) -> DataFrame:
    """One list of urgent components per machine, with its due date and the repair days and cost to expect.

    ``forecasts`` have component, status and predicted_next_failure; those that
    are ``healthy`` need no work. ``eligible`` are the orders of the modelled
    components, whose mean repair is what the next one should take.
    """
    usual = eligible.groupBy("component").agg(
        F.avg(elapsed_days("declared_at", "ended_at")).alias("days"), F.avg("cost").alias("cost"))
    urgent = forecasts.where(F.col("status").isin("critical", "watch")).join(
        component_dim(eligible).select("component", "machine"), "component", "left").join(usual, "component", "left")
    listed = lambda status: F.array_sort(F.collect_list(F.when(F.col("status") == status, F.col("component")))).alias(status)
    total = lambda column: F.sum(F.coalesce(column, F.lit(0.0)))
    return urgent.groupBy("machine").agg(
        F.min("predicted_next_failure").alias("due"), listed("critical"), listed("watch"),
        total("days").alias("expected_days"), total("cost").alias("expected_cost"))
