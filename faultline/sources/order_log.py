"""A work-order log in versions: an unchanged original, and the lines that each applied batch added.

A version is a small table with one row for every batch applied so far, even
one that added nothing, and the folder with its lines. Appends write only new
lines and the next version. A rollback writes the version without the last
batch; no line is rewritten, moved or deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators.incremental import added_lines
from faultline.sources.records import add_records, latest_records

VERSION = ("version bigint, batches array<struct<batch_id: bigint, folder: string, n_existing: bigint, n_batch: bigint, "
           "n_added: bigint, date_min: timestamp_ntz, date_max: timestamp_ntz>>")
STATS = ("batch_id bigint, n_existing bigint, n_batch bigint, n_added bigint, n_duplicates bigint, n_total bigint, "
         "date_min timestamp_ntz, date_max timestamp_ntz")


class OrderLog:
    """The log that started as the Parquet table ``original``, with its versions below ``folder``.

    Any session that names both sees the same log. One job at a time may
    change it.
    """

    def __init__(self, spark: SparkSession, original: str, folder: str):
        self.spark, self.original, self.folder = spark, original, folder

    def _batches(self) -> list:
        """The applied batches, in the order in which they were applied."""
        rows = latest_records(self.spark, os.path.join(self.folder, "versions"), VERSION, "version")
        last = rows.orderBy(F.desc("version")).first()
        self._version = last["version"] if last else 0
        return last["batches"] if last else []

    def _write_version(self, batches: list) -> None:
        row = self.spark.createDataFrame([(self._version + 1, batches)], VERSION)
        add_records(row.coalesce(1), os.path.join(self.folder, "versions"))

    def read(self) -> DataFrame:
        """All lines: the original ones, then those added, each with its ``batch_id`` (null: original)."""
        log = self.spark.read.parquet(self.original)
        base = log.select("*", F.lit(None).cast("bigint").alias("batch_id"))
        folders = [b["folder"] for b in self._batches() if b["n_added"]]
        if not folders:
            return base
        added = self.spark.read.option("basePath", os.path.join(self.folder, "lines")).schema(log.schema).parquet(*folders)
        return base.unionByName(added.select(*log.columns, F.col("batch_id").cast("bigint")))

    def append(self, typed: DataFrame) -> DataFrame:
        """Adds the lines of new batches, in order of ``batch_id``, and returns a row of figures for each batch.

        A line whose declaration time and component are in the log already is
        a duplicate; repeats within a batch stay. Of a batch that was applied
        before, every line is a duplicate.
        """
        applied = self._batches()
        seen, log = {b["batch_id"] for b in applied}, self.read()
        new = typed.where(~F.col("batch_id").isin(*seen)) if seen else typed
        lines = os.path.join(self.folder, "lines", f"append={uuid.uuid4().hex}")
        # Rebalancing gives each batch few files, and a large one several.
        added_lines(log, new).select("batch_id", *[c for c in log.columns if c != "batch_id"]).hint(
            "rebalance", F.col("batch_id")).write.mode("errorifexists").partitionBy("batch_id").parquet(lines)
        written = self.spark.read.schema(log.schema).parquet(lines).groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("n_added"), F.min("declared_at").alias("low"), F.max("declared_at").alias("high"))
        counted = typed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_batch"))
        # One row for each batch.
        rows = counted.join(written, "batch_id", "left").orderBy("batch_id").collect()
        total, low, high = log.agg(F.count(F.lit(1)), F.min("declared_at"), F.max("declared_at")).first()
        batches, figures = [], []
        for row in rows:
            n, before = row["n_added"] or 0, total
            total += n
            low = min((d for d in (low, row["low"]) if d is not None), default=None)
            high = max((d for d in (high, row["high"]) if d is not None), default=None)
            figures.append((row["batch_id"], before, row["n_batch"], n, row["n_batch"] - n, total, low, high))
            if row["batch_id"] not in seen:
                batches.append((row["batch_id"], f"{lines}/batch_id={row['batch_id']}", before, row["n_batch"], n, low, high))
        if batches:
            self._write_version([*applied, *batches])
        return self.spark.createDataFrame(figures, STATS)

    def rollback(self) -> DataFrame:
        """Takes back the batch applied last, and returns a row about it and the restored log; no row without batches."""
        *kept, last = self._batches() or [None]
        schema = "removed_batch_id bigint, n_removed bigint, n_total bigint, date_min timestamp_ntz, date_max timestamp_ntz"
        if last is None:
            return self.spark.createDataFrame([], schema)
        self._write_version(kept)
        low, high = (kept[-1]["date_min"], kept[-1]["date_max"]) if kept else self.spark.read.parquet(self.original).agg(
            F.min("declared_at"), F.max("declared_at")).first()
        return self.spark.createDataFrame([(last["batch_id"], last["n_added"], last["n_existing"], low, high)], schema)
