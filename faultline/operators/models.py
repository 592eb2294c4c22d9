"""The linear RUL model, scoring and forecasting.

The model sees each window flattened (look-back x features) and an effect of
its own for each component. Effects are removed before the fit by centring
every component's windows on their weighted mean, and worked out from what
the fit leaves over, so that the number of inputs stays the same for any
plant. Only sums and weights reach the driver, never windows or effects.

Windows can be given as the series they are cut from. As neighbouring windows
share all rows but one, that moves and reads far less.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from faultline.functions.ids import dense_index
from faultline.session import materialize
from faultline.sources.sinks import read_json, write_json

#: Tasks that add up the sums of all others before the driver does.
_ADDERS = 16


@dataclass
class RulModel:
    """A fitted regressor with everything needed to score later.

    ``index`` holds the known components: (component, component_idx, effect).
    All others share a reserved effect of 0, that of the average component.
    """

    weights: list[float]
    intercept: float
    index: DataFrame
    bounds: dict[str, float]
    max_rul: int
    features: tuple
    lookback: int
    meta: dict = field(default_factory=dict)


def _is_series(rows: DataFrame) -> bool:
    return "date" in rows.columns and isinstance(rows.schema["date"].dataType, ArrayType)


def _matrix(rows: pa.Array) -> np.ndarray:
    """One line of numbers for each row of an array column, however deep its arrays are nested."""
    values = rows
    while pa.types.is_list(values.type) or pa.types.is_large_list(values.type):
        values = values.flatten()
    return values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)


_SUMS = "component string, w double, v array<double>, products binary"


def _sums(**columns: list) -> pa.RecordBatch:
    kinds = {"component": pa.string(), "w": pa.float64(), "v": pa.list_(pa.float64()), "products": pa.binary()}
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns.get(name, [None] * size), kind) for name, kind in kinds.items()], list(kinds))


#: Series that a task looks at together.
_TOGETHER = 64


def _some(batch: pa.RecordBatch | pa.Array) -> Iterator[pa.RecordBatch | pa.Array]:
    """The series of a batch, few at a time, so that memory doesn't follow the size of the batch."""
    return (batch.slice(at, _TOGETHER) for at in range(0, len(batch), _TOGETHER))


def _series_sums(batch: pa.RecordBatch, lookback: int) -> tuple[np.ndarray | int, pa.RecordBatch | None]:
    """The sum of w * v * v' over all windows of some series, and each series' sums of w and of w * v."""
    rows, total, at, sums = _matrix(batch["x"].flatten()), 0, 0, []
    y, w = (batch[c].flatten().to_numpy(zero_copy_only=False).astype(np.float64) for c in ("y", "weight"))
    for name, size in zip(batch["component"].to_pylist(), batch["y"].value_lengths().to_pylist(), strict=True):
        if size > lookback:
            own = slice(at + lookback, at + size)
            x = np.lib.stride_tricks.sliding_window_view(rows[at:at + size - 1], lookback, axis=0).transpose(0, 2, 1)
            v = np.column_stack([x.reshape(size - lookback, -1), y[own]])
            weighted = v * w[own, None]
            total = total + weighted.T @ v
            sums.append((name, w[own].sum(), weighted.sum(axis=0)))
        at += size
    if not sums:
        return 0, None
    names, weights, inputs = zip(*sums, strict=True)
    return total, _sums(component=names, w=weights, v=inputs)


def window_sums(windows: DataFrame, lookback: int) -> DataFrame:
    """What a fit needs of all windows, in one pass; v is a window's inputs followed by its target, w its weight.

    One row per task has the sum of w * v * v' as ``products``. The others have
    the sums of w and of w * v over windows of one component that stand together.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                v = np.column_stack([_matrix(batch["x"]), _matrix(batch["y"])])
                w = batch["weight"].to_numpy(zero_copy_only=False).astype(np.float64)
                weighted = v * w[:, None]
                total = total + weighted.T @ v
                names = batch["component"].dictionary_encode()
                starts = np.flatnonzero(np.diff(names.indices.to_numpy(zero_copy_only=False), prepend=-1))
                yield _sums(component=batch["component"].take(pa.array(starts)), w=np.add.reduceat(w, starts),
                            v=list(np.add.reduceat(weighted, starts)))
        if np.ndim(total):
            yield _sums(products=[total.tobytes()])

    def add_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for some in _some(batch):
                products, sums = _series_sums(some, lookback)
                total = total + products
                if sums:
                    yield sums
        if np.ndim(total):
            yield _sums(products=[total.tobytes()])

    return windows.select("component", "x", "y", "weight").mapInArrow(add_series if _is_series(windows) else add, _SUMS)


def weighted_products(rows: DataFrame) -> DataFrame:
    """The sum of w * v * v' over the rows of (v array<double>, w double) of each task, as ``products``."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                v = _matrix(batch["v"])
                total = total + (v * batch["w"].to_numpy()[:, None]).T @ v
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["products"])

    return rows.select("v", "w").mapInArrow(multiply, "products binary")


def added_products(parts: DataFrame) -> np.ndarray:
    """The sum of all tasks' ``products`` as a square matrix, most of it added up in tasks."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for raw in batch["products"]:
                total = total + np.frombuffer(raw.as_py())
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["products"])

    added = parts.select("products").repartition(_ADDERS).mapInArrow(add, "products binary").collect()
    total = np.sum([np.frombuffer(row["products"]) for row in added], axis=0)
    size = int(np.sqrt(total.size))
    return total.reshape(size, size)


def weighted_sum(values: Column, weights) -> Column:
    """The sum of an array's values, each times its weight."""
    weights = np.asarray(weights)

    @F.arrow_udf("double")
    def summed(rows: pa.Array) -> pa.Array:
        return pa.array(_matrix(rows) @ weights)

    return summed(values)


def weighted_parts(windows: Column, weights: np.ndarray) -> Column:
    """The sum of each feature's values in a window, each times the weight of its step."""
    @F.arrow_udf("array<double>")
    def parts(rows: pa.Array) -> pa.Array:
        x = _matrix(rows).reshape(len(rows), *weights.shape)
        return pa.array(list((x * weights).sum(axis=1)), pa.list_(pa.float64()))

    return parts(windows)


def moving_sums(series: Column, weights: np.ndarray, by_feature: bool = False) -> Column:
    """For each row of a series (scaled vectors), the weighted sum of the window before it, or one sum for each feature.

    ``weights`` has a line for each step of a window. The first rows, which have no whole window, get no meaningful sum.
    """
    steps, features = weights.shape

    def lists(starts: np.ndarray, values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), values)

    def moved(x: pa.Array) -> pa.Array:
        rows = _matrix(x.flatten())
        sums = np.zeros_like(rows)
        for k, w in enumerate(weights):
            sums[steps:] += rows[k:k + max(len(rows) - steps, 0)] * w
        values = lists(np.arange(len(rows) + 1) * features, pa.array(sums.ravel())) if by_feature else pa.array(sums.sum(axis=1))
        return lists(np.cumsum([0, *x.value_lengths().to_pylist()]), values)

    @F.arrow_udf("array<array<double>>" if by_feature else "array<double>")
    def summed(x: pa.Array) -> pa.Array:
        return pa.concat_arrays([moved(some) for some in _some(x)])

    return summed(series)


def summed_windows(model: RulModel, windows: DataFrame, by_feature: bool = False) -> DataFrame:
    """Windows with ``summed``, their inputs times the model's weights (one sum for each feature if asked), and the component's ``effect``.

    Series give a row for each of their windows, without its vectors.
    """
    weights, effects = np.asarray(model.weights).reshape(model.lookback, len(model.features)), model.index.select("component", "effect")
    if not _is_series(windows):
        # Summed up where they are, so that a caller who doesn't need the windows doesn't have them moved by the join.
        summed = weighted_parts(F.col("x"), weights) if by_feature else weighted_sum(F.col("x"), model.weights)
        return windows.withColumn("summed", summed).join(effects, "component", "left")
    of_windows = lambda c: F.slice(c, F.lit(model.lookback + 1), F.size("date")).alias(c)
    kept = ("component", "split", "component_idx")
    summed = windows.where(F.size("date") > model.lookback).withColumn("summed", moving_sums(F.col("x"), weights, by_feature)).select(
        *kept, *map(of_windows, ("date", "y", "weight", "summed")))
    # Series are joined whole, so an effect is looked up once for all windows of a component.
    return summed.join(effects, "component", "left").select(
        *kept, "effect", F.inline(F.arrays_zip("date", "y", "weight", "summed")))


def fit_rul_model(train: DataFrame, index: DataFrame, bounds: dict, max_rul: int, features, lookback: int,
                  ridge: float = 1e-3, prior: float = 20.0) -> RulModel:
    """Weighted least squares on training windows (or their series), with an effect for each component in ``index``.

    ``ridge`` shrinks the weights, relative to each input's own spread.
    ``prior`` shrinks the effects: it is the sum of window weights at which a
    component counts as much as the average of all. One without training
    windows has the effect 0. No training windows are an error.
    """
    sums = materialize(window_sums(train, lookback), "window_sums")
    means = sums.where("products is null").groupBy("component").agg(
        Summarizer.sum(array_to_vector("v")).alias("v"), F.sum("w").alias("w"))
    means = materialize(means.select("component", F.transform(vector_to_array("v"), lambda v: v / F.col("w")).alias("v"), "w"), "component_means")
    if means.isEmpty():
        raise ValueError("there are no training windows")
    # Within a component, products of differences from its mean are those of the values less those of the mean.
    products = added_products(sums.where("products is not null")) - added_products(weighted_products(means))
    inputs = products[:-1, :-1]
    spread = np.diag(inputs)
    weights = np.linalg.solve(inputs + np.diag(ridge * spread + 1e-9 * (spread.sum() + 1)), products[:-1, -1])
    left = means.select("component", "w", weighted_sum(F.col("v"), [*-weights, 1.0]).alias("left"))
    intercept = left.agg(F.sum(F.col("left") * F.col("w")) / F.sum("w")).first()[0]
    effect = (F.col("left") - intercept) * F.col("w") / (F.col("w") + prior)
    effects = index.join(left.select("component", effect.alias("effect")), "component", "left").select(
        "component", "component_idx", F.coalesce("effect", F.lit(0.0)).alias("effect"))
    return RulModel(weights.tolist(), intercept, materialize(effects, "component_effects"), dict(bounds), max_rul,
                    tuple(features), lookback, {"ridge": ridge, "prior": prior})


def unscale_target(v: Column, model: RulModel) -> Column:
    lo, hi = model.bounds["rul_capped__lo"], model.bounds["rul_capped__hi"]
    return v * F.lit(float(hi - lo) or 1.0) + F.lit(float(lo))


def clip_days(v: Column, max_rul: int) -> Column:
    """Clip to [0, max_rul], keeping a missing value null (greatest/least would hide it)."""
    return F.when(v.isNotNull() & ~F.isnan(v), F.least(F.greatest(v, F.lit(0.0)), F.lit(float(max_rul))))


def predict_rul(model: RulModel, windows: DataFrame) -> DataFrame:
    """Windows with ``y_pred``, in days and clipped to [0, max_rul], and whether the model knows the component.

    Series give the same, without the windows' vectors.
    """
    output = F.col("summed") + F.lit(model.intercept) + F.coalesce("effect", F.lit(0.0))
    return summed_windows(model, windows).withColumns({
        "y_pred": clip_days(unscale_target(output, model), model.max_rul), "known": F.isnotnull("effect")}).drop("effect", "summed")


def test_predictions(model: RulModel, windows: DataFrame) -> DataFrame:
    """Test windows, given as such or as series, scored: component, date, y_true (capped days) and y_pred."""
    test = predict_rul(model, windows.filter(F.col("split") == "test"))
    return test.select("component", "date", unscale_target(F.col("y").cast("double"), model).alias("y_true"),
                       F.col("y_pred").cast("double"))


def feature_importance(model: RulModel, windows: DataFrame, seed: int = 42) -> DataFrame:
    """How much the mean absolute error over ``windows`` (or those of series) grows, in days, when one input is scrambled.

    Inputs are the model's features and ``component``, the component's identity.
    Windows stand in a random order that depends on ``seed``, and each takes the
    input of the next one (the last that of the first), so every series is given
    once. The model adds up its inputs, so only each input's part of the
    output has to be exchanged, not the windows.
    """
    inputs = [*model.features, "component"]
    effect = F.coalesce("effect", F.lit(0.0))
    truth = unscale_target(F.col("y").cast("double"), model)
    order = F.format_string("%016x|%s|%s", F.xxhash64(F.lit(seed), "component", "date"), "component", F.col("date").cast("string"))
    scored = materialize(summed_windows(model, windows, by_feature=True).select(
        order.alias("key"), truth.alias("truth"), F.concat("summed", F.array(effect)).alias("parts")), "importance")
    placed = scored.join(dense_index(scored, "key", "place", base=0), "key")
    givers = placed.select(F.pmod(F.col("place") - 1, scored.agg(F.count(F.lit(1))).scalar()).alias("place"), F.col("parts").alias("given"))

    def error(swapped: int | None) -> Column:
        used = [F.col("given" if k == swapped else "parts")[k] for k in range(len(inputs))]
        days = clip_days(unscale_target(sum(used, F.lit(model.intercept)), model), model.max_rul)
        return F.avg(F.abs(days - F.col("truth")))

    errors = placed.join(givers, "place").agg(error(None).alias("base_mae"), F.array(*[
        F.struct(F.lit(name).alias("input"), error(k).alias("shuffled_mae")) for k, name in enumerate(inputs)]).alias("all"))
    # One row for each input of the model.
    return errors.select("base_mae", F.inline("all")).withColumn("importance", F.col("shuffled_mae") - F.col("base_mae")).select(
        "input", "base_mae", "shuffled_mae", "importance",
        F.row_number().over(Window.orderBy(F.desc("importance"), "input")).alias("rank"))


def weighted_mean_baseline(train: DataFrame, model: RulModel) -> Column:
    """The weighted mean training target in days, as a scalar."""
    m = train.agg(F.sum(F.col("y") * F.col("weight")) / F.sum("weight")).scalar()
    return unscale_target(m, model)


def forecast_next_failures(model: RulModel, latest: DataFrame, features: DataFrame) -> DataFrame:
    """Per component: last date, whether the model knows it, rounded predicted RUL, predicted failure date, past failures.

    Past failure dates are gathered per component (bounded by the panel's
    days) and joined to the forecast; the result is ordered most urgent first.
    """
    scored = predict_rul(model, latest)
    rul = F.bround(F.col("y_pred"), 0).cast("int")
    past = features.filter(F.col("failure") == 1).groupBy("component").agg(
        F.array_sort(F.collect_list("date")).alias("past_failures"))
    out = scored.select("component", "last_date", "known", rul.alias("predicted_rul")).join(past, "component", "left")
    return out.select(
        "component", "last_date", "known", "predicted_rul",
        F.date_add("last_date", F.col("predicted_rul")).alias("predicted_next_failure"),
        F.coalesce("past_failures", F.array().cast("array<date>")).alias("past_failures"),
        F.size(F.coalesce("past_failures", F.array())).cast("int").alias("n_failures"),
    ).orderBy("predicted_rul", "component")


def export_status(days: Column) -> Column:
    """< 5 days critical, < 10 watch, else healthy."""
    return F.when(days < 5, "critical").when(days < 10, "watch").otherwise("healthy")


def with_urgency(forecast: DataFrame) -> DataFrame:
    """Display band (<= 7 high, <= 21 medium, else low) and export status."""
    r = F.col("predicted_rul")
    return forecast.select(
        "component", "predicted_rul",
        F.when(r <= 7, "high").when(r <= 21, "medium").otherwise("low").alias("band"),
        export_status(r).alias("status"),
    )


def failure_timeline(forecast: DataFrame) -> DataFrame:
    """Past failures, the data end and the predicted failure as one numbered event list per component."""
    events = forecast.select(
        "component",
        F.concat(
            F.transform("past_failures", lambda d: F.struct(d.alias("date"), F.lit(0).alias("o"),
                                                            F.lit("failure").alias("kind"))),
            F.array(F.struct(F.col("last_date").alias("date"), F.lit(1).alias("o"), F.lit("data_end").alias("kind")),
                    F.struct(F.col("predicted_next_failure").alias("date"), F.lit(2).alias("o"),
                             F.lit("predicted").alias("kind"))),
        ).alias("ev"),
    )
    # Each component's list is bounded by its panel days, so it is numbered within the row.
    sorted_ev = events.select("component", F.array_sort("ev").alias("ev"))
    return sorted_ev.select("component", F.posexplode("ev").alias("p", "e")).select(
        "component", (F.col("p") + 1).cast("int").alias("seq"), F.col("e.date").alias("date"),
        F.col("e.kind").alias("kind"))


def save_model(model: RulModel, path: str, run: dict) -> None:
    """Weights, bounds of all features and the target, feature order, component index and run metadata under ``path``."""
    spark = model.index.sparkSession
    model.index.write.mode("errorifexists").parquet(os.path.join(path, "component_index"))
    write_json(spark, os.path.join(path, "meta"), {
        "weights": model.weights, "intercept": model.intercept, "bounds": model.bounds, "max_rul": model.max_rul,
        "features": list(model.features), "lookback": model.lookback, "model": model.meta, "run": run,
    })


def load_model(spark, path: str) -> RulModel:
    """The model stored under ``path``, ready to score in any session."""
    meta = read_json(spark, os.path.join(path, "meta"))
    return RulModel(meta["weights"], meta["intercept"], spark.read.parquet(os.path.join(path, "component_index")),
                    meta["bounds"], meta["max_rul"], tuple(meta["features"]), meta["lookback"], meta["model"])
