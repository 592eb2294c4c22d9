"""Training-set preparation: cap and weight, split, scale, and cut look-back windows.

Order of the steps: cap, weight, index, split, scale, window. Scaling bounds
are one aggregate over the training rows, passed on as one scalar struct (a
single broadcast row). Neighbouring windows share all rows but one, so what is
gathered, moved and stored is each group's series of rows; windows are cut
from it where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.config import MODEL_FEATURES
from faultline.functions.ids import dense_index


def select_features(df: DataFrame, cols=MODEL_FEATURES, keys=("component", "date", "rul")) -> DataFrame:
    """Keys then the listed features, in order; an unknown name is an error naming it."""
    unknown = [c for c in cols if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown feature columns: {', '.join(unknown)}")
    return df.select(*keys, *cols)


def cap_and_weight(df: DataFrame, max_rul: int = 30, factor: float = 4.0) -> DataFrame:
    """rul_capped = clip(rul, 0, max_rul); weight = 1 + factor * (1 - rul_capped / max_rul)."""
    capped = F.least(F.greatest(F.col("rul"), F.lit(0)), F.lit(max_rul)).cast("int")
    return df.withColumn("rul_capped", capped).withColumn(
        "weight", F.lit(1.0) + F.lit(float(factor)) * (F.lit(1.0) - F.col("rul_capped") / F.lit(float(max_rul))))


def split_cuts(df: DataFrame, val_ratio: float = 0.15, test_ratio: float = 0.15) -> tuple[Column, Column]:
    """The two cut days, as scalar subqueries: F + floor(n * r) and F + floor(n * (r + val))."""
    r = 1.0 - val_ratio - test_ratio
    bounds = df.agg(F.min("date").alias("f"), F.max("date").alias("l"))
    n = F.datediff("l", "f").cast("double")
    cut = bounds.select(F.struct(
        F.date_add("f", F.floor(n * F.lit(r)).cast("int")).alias("c1"),
        F.date_add("f", F.floor(n * F.lit(r + val_ratio)).cast("int")).alias("c2"),
    )).scalar()
    return cut["c1"], cut["c2"]


def temporal_split(df: DataFrame, val_ratio: float = 0.15, test_ratio: float = 0.15) -> DataFrame:
    """split: 'train' before the first cut, 'val' before the second, else 'test'."""
    c1, c2 = split_cuts(df, val_ratio, test_ratio)
    return df.withColumn("split", F.when(F.col("date") < c1, "train").when(F.col("date") < c2, "val")
                         .otherwise("test"))


def seeded_uniform(seed: int, *cols) -> Column:
    """A deterministic draw in [0, 1) from the key columns and ``seed`` (xxhash64)."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))


def group_split(df: DataFrame, train_frac: float = 0.8, seed: int = 42) -> DataFrame:
    """Whole components to train (exactly floor(train_frac * n)) or test, by a seeded hash order."""
    comps = df.select("component").distinct()
    keyed = comps.select("component", F.format_string("%016x|%s", F.xxhash64(F.lit(seed), "component"),
                                                      "component").alias("order_key"))
    ranks = dense_index(keyed, "order_key", "r", base=1)
    n = comps.agg(F.count(F.lit(1))).scalar()
    k = F.floor(n * F.lit(float(train_frac)))
    return keyed.join(ranks, "order_key").select(
        "component", F.when(F.col("r") <= k, "train").otherwise("test").alias("split"))


def downsample_healthy(df: DataFrame, max_rul: int = 30, frac: float = 0.3, seed: int = 42) -> DataFrame:
    """Every row with rul < max_rul, and each other row with probability ``frac`` (seeded per row)."""
    keep = (F.col("rul") < max_rul) | (seeded_uniform(seed, "component", "date") < F.lit(frac))
    return df.filter(keep)


def fit_minmax(train: DataFrame, cols) -> dict[str, float | None]:
    """Per column (lo, hi) over the training rows."""
    aggs = []
    for c in cols:
        aggs += [F.min(F.col(c).cast("double")).alias(f"{c}__lo"), F.max(F.col(c).cast("double")).alias(f"{c}__hi")]
    return train.agg(*aggs).first().asDict()


def scale_expr(c: str, bounds: Column) -> Column:
    """(v - lo) / (hi - lo), or (v - lo) / 1 for a flat column; no clipping."""
    lo, hi = bounds[f"{c}__lo"], bounds[f"{c}__hi"]
    span = F.when(hi == lo, F.lit(1.0)).otherwise(hi - lo)
    return (F.col(c).cast("double") - lo) / span


def unscale_expr(v: Column, lo, hi) -> Column:
    lo_c, hi_c = F.lit(lo) if not isinstance(lo, Column) else lo, F.lit(hi) if not isinstance(hi, Column) else hi
    span = F.when(hi_c == lo_c, F.lit(1.0)).otherwise(hi_c - lo_c)
    return v * span + lo_c


def minmax_scale(df: DataFrame, cols=MODEL_FEATURES, target: str = "rul_capped") -> tuple[DataFrame, dict[str, float | None]]:
    """Scale features and target with bounds fitted on 'train' rows; returns (scaled, bounds).

    Bounds are fitted once, not again whenever the scaled rows are read.
    """
    bounds = fit_minmax(df.filter(F.col("split") == "train"), [*cols, target])
    return scale_with(df, bounds, cols).withColumn("y", scale_expr(target, _stored(bounds))), bounds


def _stored(bounds: dict[str, float | None]) -> Column:
    return F.struct(*[F.lit(v).cast("double").alias(k) for k, v in bounds.items()])


def scale_with(df: DataFrame, bounds: dict[str, float | None], cols=MODEL_FEATURES) -> DataFrame:
    """Features scaled with stored bounds, as a model that was trained earlier expects them."""
    return df.select("*", *[scale_expr(c, _stored(bounds)).alias(f"s_{c}") for c in cols])


def gather_series(scaled: DataFrame, cols=MODEL_FEATURES) -> DataFrame:
    """One row per (component, split) group with its rows in arrays, by date: date, x (scaled vectors), y and weight."""
    vec = F.array(*[F.col(f"s_{c}").cast("float") for c in cols])
    row = F.struct("date", vec.alias("x"), F.col("y").cast("float").alias("y"), F.col("weight").cast("float").alias("weight"))
    return scaled.groupBy("component", "split").agg(
        F.first("component_idx").cast("int").alias("component_idx"), F.sort_array(F.collect_list(row)).alias("rows")).select(
        "component", "split", "component_idx", *[F.col("rows")[c].alias(c) for c in ("date", "x", "y", "weight")])


#: Windows that are cut from one piece of a series.
_PIECE = 32


def cut_windows(series: DataFrame, lookback: int = 21) -> DataFrame:
    """One window per row of a series that has ``lookback`` earlier rows.

    x: the preceding rows' scaled vectors, oldest first; y and weight: the row's.
    """
    # Each window is first given a copy of all it is cut from, so series are cut into short pieces before.
    first = F.explode(F.sequence(F.lit(1), F.size("date") - lookback, F.lit(_PIECE))).alias("first")
    piece = lambda c: F.slice(c, F.col("first"), F.lit(lookback + _PIECE)).alias(c)
    pieces = series.where(F.size("date") > lookback).select("*", first).select(
        "component", "split", "component_idx", *map(piece, ("date", "x", "y", "weight")))
    at = F.explode(F.sequence(F.lit(lookback), F.size("date") - 1)).alias("at")
    own = lambda c: F.get(c, F.col("at")).alias(c)
    return pieces.select("*", at).select(
        "component", "split", own("date"), "component_idx",
        F.slice("x", F.col("at") - (lookback - 1), F.lit(lookback)).alias("x"), own("y"), own("weight"))


def make_sequences(scaled: DataFrame, cols=MODEL_FEATURES, lookback: int = 21) -> DataFrame:
    """One window per row with ``lookback`` earlier rows in its (component, split) group."""
    return cut_windows(gather_series(scaled, cols), lookback)


def latest_windows(scaled: DataFrame, cols=MODEL_FEATURES, lookback: int = 21) -> tuple[DataFrame, Column]:
    """Each component's last ``lookback`` rows (last day included), oldest first.

    Returns (windows, skipped) where skipped is a scalar: components with a
    shorter history. Only ``lookback`` rows per component are moved and grouped.
    """
    desc = Window.partitionBy("component").orderBy(F.col("date").desc())
    vec = F.array(*[F.col(f"s_{c}").cast("float") for c in cols])
    ranked = scaled.select("component", "date", "component_idx", vec.alias("v"),
                           F.row_number().over(desc).alias("rn"))
    tail = ranked.filter(F.col("rn") <= lookback)
    grouped = tail.groupBy("component").agg(
        F.max("date").alias("last_date"), F.first("component_idx").alias("component_idx"),
        F.sort_array(F.collect_list(F.struct("date", "v"))).alias("rows"))
    skipped = grouped.agg(F.count_if(F.size("rows") < lookback)).scalar()
    windows = grouped.filter(F.size("rows") == lookback).select(
        "component", "last_date", F.col("component_idx").cast("int"), F.col("rows")["v"].alias("x"))
    return windows, skipped


def sequence_stats(seq: DataFrame, factor: float = 4.0, bins: int = 12) -> DataFrame:
    """Windows per split and the distribution of training weights (population std, 12-bin histogram)."""
    w = F.col("weight").cast("double")
    is_train = F.col("split") == "train"
    counts = seq.agg(*[F.count_if(F.col("split") == s).cast("bigint").alias(f"n_{s}") for s in ("train", "val", "test")])
    train = seq.filter(is_train).select(w.alias("w"))
    top = 1.0 + factor
    stats = train.agg(
        F.min("w").alias("w_min"), F.max("w").alias("w_max"), F.avg("w").alias("w_mean"),
        F.stddev_pop("w").alias("w_std"),
        F.count_if(F.col("w") > 2).cast("bigint").alias("n_gt_2"),
        F.count_if(F.col("w") > 8).cast("bigint").alias("n_gt_8"),
        F.count_if(F.abs(F.col("w") - 1) < 0.1).cast("bigint").alias("n_near_1"),
        F.count_if(F.abs(F.col("w") - top) < 0.1).cast("bigint").alias("n_near_top"),
    )
    packed = stats.select(F.struct(*stats.columns)).scalar()
    hi = F.greatest(F.lit(2.0), packed["w_max"])
    width = (hi - F.lit(1.0)) / F.lit(float(bins))
    idx = F.least(F.greatest(F.floor((F.col("w") - 1.0) / width).cast("int"), F.lit(0)), F.lit(bins - 1))
    per_bin = train.filter((F.col("w") >= 1.0) & (F.col("w") <= hi)).groupBy(idx.alias("b")).agg(
        F.count(F.lit(1)).alias("c"))
    hist = seq.sparkSession.range(bins).select(F.col("id").cast("int").alias("b")).join(per_bin, "b", "left") \
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("b", F.coalesce("c", F.lit(0)).alias("c")))),
                         lambda s: s["c"].cast("bigint")).alias("hist"))
    return counts.select(
        "*", *[packed[c].alias(c) for c in stats.columns], hist.select("hist").scalar().alias("hist"))


def walk_forward_folds(train_windows: DataFrame, k: int = 3) -> DataFrame:
    """Expanding folds cut on target date: fold f validates date ranks
    n-(k-f+1)b+1 .. n-(k-f)b (b = n // (k+1)) and trains on every earlier rank.

    Distinct target dates (bounded by the calendar) are ranked with one
    unpartitioned window; each window row then expands to the folds it
    belongs to, with no join of folds against rows.
    """
    dates = train_windows.select("date").distinct()
    ranked = dates.select("date", F.row_number().over(Window.orderBy("date")).alias("r"))
    n = dates.agg(F.count(F.lit(1))).scalar()
    b = F.floor(n / F.lit(k + 1))
    rows = train_windows.select("component", "date").join(F.broadcast(ranked), "date")
    folds = F.array(*[F.lit(f) for f in range(1, k + 1)])
    exploded = rows.select("component", "date", "r", F.explode(folds).alias("fold"))
    vstart = n - (F.lit(k) - F.col("fold") + 1) * b + 1
    vend = n - (F.lit(k) - F.col("fold")) * b
    role = F.when(F.col("r") < vstart, "train").when(F.col("r") <= vend, "validation")
    return exploded.select(F.col("fold").cast("int"), "component", "date", role.alias("role")).filter(
        F.col("role").isNotNull())
