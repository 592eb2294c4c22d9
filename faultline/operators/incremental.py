"""Incremental loads: the new lines of batches, a preview of a merge, and the merged log.

Batches apply in batch_id order, but the result is computed set-wise in one
plan rather than batch by batch: a line is added exactly when its
(declared_at, component) key is absent from the original log and the line
belongs to the earliest batch carrying that key (later batches then see the
key in the log; repeats inside that first batch all stay).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ("declared_at", "component")


def _key_cond(left_prefix: str = "", right_prefix: str = "k_"):
    return [F.col(f"{left_prefix}{k}").eqNullSafe(F.col(f"{right_prefix}{k}")) for k in KEY]


def added_lines(log: DataFrame, typed: DataFrame) -> DataFrame:
    """The typed batch lines an in-order append would add to ``log`` (null-safe key match).

    The log's keys are pre-aggregated (distinct) before the anti join; the
    earliest batch per key is a partial aggregate joined back on the key.
    """
    log_keys = log.select(*[F.col(k).alias(f"k_{k}") for k in KEY]).distinct()
    fresh = typed.join(log_keys, _key_cond(), "left_anti")
    first_batch = fresh.groupBy(*[F.col(k).alias(f"k_{k}") for k in KEY]).agg(
        F.min("batch_id").alias("first_batch"))
    return (fresh.join(first_batch, _key_cond(), "inner")
            .filter(F.col("batch_id") == F.col("first_batch"))
            .drop("first_batch", *[f"k_{k}" for k in KEY]))


def merge_preview(log: DataFrame, typed: DataFrame, max_new: int = 20) -> DataFrame:
    """Rows and components before / in the batches / after; common and new components; years."""
    lc = log.select("component").filter(F.col("component").isNotNull()).distinct()
    bc = typed.select("component").filter(F.col("component").isNotNull()).distinct()
    new = bc.subtract(lc)
    common = bc.intersect(lc)
    years = (log.select("declared_at").unionByName(typed.select("declared_at"))
             .filter(F.col("declared_at").isNotNull())
             .select(F.year("declared_at").alias("y")).distinct()
             .agg(F.sort_array(F.collect_list("y")).alias("years")))
    first_new = new.orderBy("component").limit(max_new).agg(
        F.sort_array(F.collect_list("component")).alias("new_first"))
    rows_before = log.agg(F.count(F.lit(1))).scalar()
    rows_batch = typed.agg(F.count(F.lit(1))).scalar()
    spark = log.sparkSession
    return spark.range(1).select(
        rows_before.cast("bigint").alias("rows_before"),
        rows_batch.cast("bigint").alias("rows_batch"),
        (rows_before + rows_batch).cast("bigint").alias("rows_after"),
        lc.agg(F.count(F.lit(1))).scalar().cast("bigint").alias("components_before"),
        bc.agg(F.count(F.lit(1))).scalar().cast("bigint").alias("components_batch"),
        lc.unionByName(bc).distinct().agg(F.count(F.lit(1))).scalar().cast("bigint").alias("components_after"),
        common.agg(F.count(F.lit(1))).scalar().cast("bigint").alias("common"),
        new.agg(F.count(F.lit(1))).scalar().cast("bigint").alias("new"),
        F.coalesce(first_new.select("new_first").scalar(), F.array().cast("array<string>")).alias("new_first"),
        F.coalesce(years.select("years").scalar(), F.array().cast("array<int>")).alias("years"),
    )


#: Columns of logged orders that later exports may complete.
COMPLETED = ("ended_at", "created_at", "level", "parent", "parent_level", "root", "job_class", "cost", "description",
             "action_entity", "source")


def completed_orders(log: DataFrame, typed: DataFrame, columns=COMPLETED) -> DataFrame:
    """The log with its gaps filled from later exports of the same orders, and the names of the columns each order ``gained``.

    Lines match orders with the same declaration time and component. A null
    takes the latest line's value that isn't null, each column on its own;
    values that are there stay. Lines are reduced to one per key before they
    meet the log.
    """
    latest = typed.where("declared_at is not null and component is not null").groupBy(
        *[F.col(k).alias(f"k_{k}") for k in KEY]).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("wo_id"))).alias(f"new_{c}") for c in columns])
    both = log.join(latest, [F.col(k) == F.col(f"k_{k}") for k in KEY], "left")
    gained = F.array_compact(F.array(*[F.when(F.col(c).isNull() & F.col(f"new_{c}").isNotNull(), c) for c in columns]))
    return both.select(*[F.coalesce(c, f"new_{c}").alias(c) if c in columns else F.col(c) for c in log.columns], gained.alias("gained"))


def merged_log(log: DataFrame, typed: DataFrame) -> DataFrame:
    """Every log row plus every batch line, none removed (batch lines rank after by wo_id)."""
    cols = [c for c in log.columns]
    return log.unionByName(typed.select(*cols))
