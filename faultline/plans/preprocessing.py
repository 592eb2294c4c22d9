"""Preprocessing job: feature table -> stored, scaled, time-split training windows.

Steps: validate parameters, cap and weight the target, attach the component
index, split by date, fit min-max bounds on the training rows only, scale,
write the sequence table once, and save the fitted bounds and component index
beside it so later jobs score with exactly these. The stored table has every
scaled row once, in series from which its windows are cut on reading: written
out, each row would be stored again for every window that it is in.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.config import MODEL_FEATURES, SequenceParams
from faultline.operators import sequences as seq
from faultline.session import new_output_dir, partitions_for
from faultline.sources.sinks import write_json


@dataclass
class Prepared:
    """A stored sequence table with the state needed to score new windows.

    ``series`` are the stored rows, and ``sequences`` the windows cut from them.
    """

    series: DataFrame
    sequences: DataFrame
    scaled: DataFrame
    bounds: dict
    params: SequenceParams
    features: tuple
    path: str
    report: dict


def scaled_rows(features: DataFrame, params: SequenceParams, cols=MODEL_FEATURES) -> tuple[DataFrame, dict]:
    """Capped, weighted, indexed, split and scaled feature rows (lazy) and the bounds."""
    base = seq.select_features(features, cols, keys=("component", "date", "rul", "component_num"))
    base = seq.cap_and_weight(base, params.max_rul, params.weight_factor).withColumn(
        "component_idx", (F.col("component_num") - 1).cast("int"))
    split = seq.temporal_split(base, params.val_ratio, params.test_ratio)
    return seq.minmax_scale(split, cols, "rul_capped")


def prepare_sequences(features: DataFrame, params: SequenceParams = SequenceParams(),
                      cols=MODEL_FEATURES, out_dir: str | None = None) -> Prepared:
    params.validate()
    spark = features.sparkSession
    out_dir = out_dir or new_output_dir(spark, "sequences")
    scaled, bounds = scaled_rows(features, params, cols)
    # A task gathers a bounded number of rows, however many components there are.
    gathered = seq.gather_series(scaled.repartition(partitions_for(spark, features.count()), "component"), cols)
    gathered.write.mode("errorifexists").partitionBy("split").parquet(os.path.join(out_dir, "sequences"))
    series = spark.read.schema(gathered.schema).parquet(os.path.join(out_dir, "sequences"))
    stored = seq.cut_windows(series, params.lookback)
    index = features.select("component", (F.col("component_num") - 1).cast("int").alias("component_idx")).distinct()
    index.write.mode("errorifexists").parquet(os.path.join(out_dir, "component_index"))
    per_split = series.where(F.size("date") > params.lookback).groupBy("split").agg(
        F.sum(F.size("date") - params.lookback).alias("rows"), F.max(F.element_at("date", -1)).alias("end")).collect()
    stats = seq.sequence_stats(stored, params.weight_factor).first().asDict()
    report = {
        "splits": {r["split"]: {"rows": r["rows"], "end": str(r["end"])} for r in per_split},
        "weights": {k: v for k, v in stats.items()},
        "params": {k: getattr(params, k) for k in SequenceParams.RANGES},
        "features": list(cols),
        "bounds": bounds,
    }
    write_json(spark, os.path.join(out_dir, "state"), report)
    return Prepared(series, stored, scaled, bounds, params, tuple(cols), out_dir, report)
