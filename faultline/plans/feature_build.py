"""The feature build: work-order log + equipment tree -> 24-column feature table.

Plan shape: a pushed-down scan of the scoped orders; tree lookups on distinct
order keys; two aggregation steps (per component-day, then per component)
that reduce orders to at most two rows per panel day before the second
shuffle; a write of the per-component rows (small, bounded by the
calendar span per component) that cuts the lineage; then the panel is
generated inside the component partitions and every feature is a window of
one specification. The panel, the largest intermediate, is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.config import FEATURE_TABLE_COLUMNS, BuildParams
from faultline.operators import features as feat
from faultline.operators import hierarchy as hier
from faultline.operators import panel as pnl
from faultline.session import materialize, partitions_for


@dataclass
class BuildStages:
    """Intermediate frames of one build, for reports that need them."""

    scoped: DataFrame
    tree: DataFrame
    resolved: DataFrame
    components: DataFrame
    end: Column
    ids: DataFrame


def stages(wo: DataFrame, equipment: DataFrame, params: BuildParams = BuildParams(),
           checkpoint: bool = True) -> BuildStages:
    """Scope, resolve and reduce the log to one checkpointed row per modelled component."""
    scoped = hier.scope_orders(wo, params.start, params.end)
    tree = hier.dedup_tree(equipment)
    resolved = hier.resolve_machine(scoped, tree)
    daily = pnl.daily_facts(pnl.order_events(resolved), params.start, params.end)
    components = pnl.component_facts(daily, params.min_failures)
    if checkpoint:
        components = materialize(components, "components")
    end = pnl.panel_end(components)
    ids = hier.dense_ids(components.select("component", "machine"))
    return BuildStages(scoped, tree, resolved, components, end, ids)


def panel_with_dims(st: BuildStages, params: BuildParams) -> DataFrame:
    """The dense panel with per-component columns attached before expansion.

    Components whose panel holds no failure day are dropped.
    """
    per_comp = (
        st.components.filter(F.col("last_failure_day").isNotNull())
        .select("component", "level", "events")
        .join(st.ids.select("component", "machine", "machine_num", "machine_level", "component_num"),
              "component")
    )
    keep = ("machine", "level", "machine_num", "machine_level", "component_num")
    # Dealt out while a component is one row, so that its days, hundreds of times as many, stay where they are made.
    # Its days follow from the calendar, so each task gets a bounded number of them, in the order that windows need.
    count, last = st.components.agg(F.count(F.lit(1)), F.max("last_failure_day")).first()
    days = (last - params.start).days + 1 if last else 0
    per_comp = per_comp.repartition(partitions_for(per_comp.sparkSession, count * days), "component").sortWithinPartitions("component")
    return pnl.expand_panel(per_comp, params.start, st.end, keep=keep)


def label_and_features(panel: DataFrame, end: Column, params: BuildParams) -> DataFrame:
    """All window columns on a panel partitioned by component."""
    ctx = feat.with_event_context(feat.with_history(panel))
    out = feat.with_rul(ctx, end)
    out = feat.with_trailing_counts(out)
    out = feat.with_days_since(out, params.anchor)
    out = feat.with_mtbf(out)
    out = feat.with_days_in_repair(out)
    out = feat.with_seasonality(out)
    return feat.with_wear_ratio(out)


def build_features(wo: DataFrame, equipment: DataFrame, params: BuildParams = BuildParams(),
                   extra: tuple = ()) -> DataFrame:
    """The 24-column feature table (plus any ``extra`` working columns)."""
    st = stages(wo, equipment, params)
    full = label_and_features(panel_with_dims(st, params), st.end, params)
    return full.select(*[F.col(n).cast(t).alias(n) for n, t in FEATURE_TABLE_COLUMNS], *extra)
