"""Window features of the component-by-day panel: as-of context, RUL and reliability.

All windows share one specification (partition by component, order by date),
so after the panel is partitioned on component they run without another
shuffle. Every frame is either running (unbounded preceding to the current
row) or a fixed offset, which Spark evaluates in one pass; trailing counts
are differences of running sums rather than sliding frames.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.config import TRAILING_WINDOWS
from faultline.functions.calendar import date_literal



def by_component():
    """The one window specification of the panel: per component, by date."""
    return Window.partitionBy("component").orderBy("date")


def running():
    return by_component().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _ignore_nulls(fn: str, expr: str, offset: int) -> Column:
    return F.expr(f"{fn}({expr}, {offset}) ignore nulls").over(by_component())


def _history() -> dict[str, Column]:
    """All that features take from other days, apart from differences of running sums.

    ``_cf`` and ``_cm`` count events up to the day, and ``_p1`` is the failure day before it, ``_p2`` the one before that.
    """
    fd = "CASE WHEN failure = 1 THEN date END"
    return {
        "last_failure": F.max(F.when(F.col("failure") == 1, F.col("date"))).over(running()),
        "last_maint": F.max(F.when(F.col("maintenance") == 1, F.col("date"))).over(running()),
        "next_failure": _ignore_nulls("lead", fd, 1),
        "_cf": F.sum("failure").over(running()),
        "_cm": F.sum("maintenance").over(running()),
        **{f"_p{k}": _ignore_nulls("lag", fd, k) for k in (1, 2, 3, 4)},
    }


def with_history(panel: DataFrame, names=None) -> DataFrame:
    """The panel with the working columns that the steps below share (or those in ``names``), unless it has them.

    Each step adds what it lacks. Added before all of them, they take one pass over the windows instead of four.
    """
    return panel.select("*", *[c.alias(n) for n, c in _history().items() if n in (names or _history()) and n not in panel.columns])


def with_event_context(panel: DataFrame) -> DataFrame:
    """last_failure, last_maint (<= day), next_failure (> day) and in_repair.

    in_repair: a failure exists and no maintenance happened on or after it.
    next_failure is the next non-null failure date (lead ignoring nulls),
    avoiding frames that end at unbounded following.
    """
    return with_history(panel, ("last_failure", "last_maint", "next_failure")).withColumn(
        "in_repair",
        F.col("last_failure").isNotNull()
        & (F.col("last_maint").isNull() | (F.col("last_maint") < F.col("last_failure"))),
    )


def with_rul(ctx: DataFrame, end: Column) -> DataFrame:
    """rul: 0 in repair, else days to the next failure, else days to the panel end.

    is_censored marks the last case (no later failure in the panel).
    """
    return ctx.withColumns({
        "rul": F.when(F.col("in_repair"), F.lit(0))
        .when(F.col("next_failure").isNotNull(), F.datediff("next_failure", "date"))
        .otherwise(F.datediff(end, F.col("date"))).cast("int"),
        "is_censored": ~F.col("in_repair") & F.col("next_failure").isNull(),
    })


def with_trailing_counts(panel: DataFrame, windows=TRAILING_WINDOWS) -> DataFrame:
    """failures_Nd / maint_Nd: event days in [d-N, d-1], as differences of running sums."""
    cum = with_history(panel, ("_cf", "_cm"))
    cols = {}
    for n in windows:
        for src, name in (("_cf", f"failures_{n}d"), ("_cm", f"maint_{n}d")):
            cols[name] = (F.coalesce(F.lag(src, 1).over(by_component()), F.lit(0))
                          - F.coalesce(F.lag(src, n + 1).over(by_component()), F.lit(0))).cast("int")
    return cum.withColumns(cols).drop("_cf", "_cm")


def with_days_since(ctx: DataFrame, anchor: dt.date) -> DataFrame:
    """Days since the last failure / maintenance, counted from ``anchor`` before the first."""
    a = date_literal(anchor)
    return ctx.withColumns({
        "days_since_failure": F.datediff(F.col("date"), F.coalesce(F.col("last_failure"), a)).cast("int"),
        "days_since_maint": F.datediff(F.col("date"), F.coalesce(F.col("last_maint"), a)).cast("int"),
    })


def with_mtbf(panel: DataFrame) -> DataFrame:
    """Rolling mean of the last (up to) three gaps between failure days.

    On and after the k-th failure day the mean of the last m = min(3, k-1)
    gaps is (f_k - f_{k-m}) / m, found with lag-ignoring-nulls over failure
    dates. Rounded to 1 decimal; 0 with has_mtbf = 0 before the
    second failure day.
    """
    past = ("last_failure", "_p1", "_p2", "_p3", "_p4")
    known = with_history(panel, past)

    def gap(k: int) -> Column:
        # On a failure day, the latest failure is the day's own and not yet among the earlier ones.
        earlier = F.when(F.col("failure") == 1, F.col(f"_p{k}")).otherwise(F.col(f"_p{k + 1}"))
        return F.datediff(F.col("last_failure"), earlier) / F.lit(float(k))

    # Means of whole days in thirds or halves are never between two decimals, so this is exact, and cheap for every row.
    mean = F.rint(F.coalesce(gap(3), gap(2), gap(1)) * 10) / 10
    return known.withColumns({
        "mtbf": F.coalesce(mean, F.lit(0.0)).cast("double"),
        "has_mtbf": mean.isNotNull().cast("int"),
    }).drop(*past[1:], *(c for c in past[:1] if c not in panel.columns))


def with_days_in_repair(ctx: DataFrame) -> DataFrame:
    """Days since the failure while in repair, else 0."""
    return ctx.withColumn(
        "days_in_repair",
        F.when(F.col("in_repair"), F.datediff("date", "last_failure")).otherwise(F.lit(0)).cast("int"),
    )


def with_seasonality(df: DataFrame) -> DataFrame:
    """month_sin / month_cos: the month as a point on the unit circle."""
    angle = F.lit(2 * math.pi) * F.month("date") / F.lit(12.0)
    return df.withColumns({"month_sin": F.sin(angle), "month_cos": F.cos(angle)})


def with_wear_ratio(df: DataFrame) -> DataFrame:
    """days_since_failure / (mtbf + 1), on the rounded MTBF."""
    return df.withColumn("wear_ratio", F.col("days_since_failure") / (F.col("mtbf") + F.lit(1.0)))
