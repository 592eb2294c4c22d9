import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from faultline.plans.loads import export_and_read_back, ingest_work_orders, merge_and_rebuild
from faultline.config import BuildParams
from faultline.sources import exports as ex
from faultline.sources import tables
from faultline.sources.order_log import OrderLog


def rows(df):
    return sorted(map(str, df.select("wo_id", "declared_at", "component", "cost", "batch_id").collect()))


def appended_plainly(log, lines):
    """Figures per batch, with the lines added one batch after the other."""
    keys, total, figures = {(r["declared_at"], r["component"]) for r in log}, len(log), []
    dates = {d for d, _ in keys if d}
    for batch in sorted({r["batch_id"] for r in lines}):
        own = [r for r in lines if r["batch_id"] == batch]
        new = [(r["declared_at"], r["component"]) for r in own if (r["declared_at"], r["component"]) not in keys]
        keys |= set(new)
        dates |= {d for d, _ in new if d}
        figures.append((batch, total, len(own), len(new), len(own) - len(new), total + len(new), min(dates), max(dates)))
        total += len(new)
    return figures


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_append_rerun_and_rollback(spark, tmp_path, folder):
    root = data_dir(folder)
    original, typed = tables.table_path(root, "work_orders"), ex.ingest_batches(tables.order_batches(spark, root)).cache()
    log = OrderLog(spark, original, str(tmp_path / "log"))
    figures = appended_plainly(spark.read.parquet(original).collect(), typed.collect())
    ids = [f[0] for f in figures]
    assert [tuple(r) for r in log.append(typed.where(F.col("batch_id") < ids[-1])).collect()] == figures[:-1]
    before = rows(log.read())
    assert [tuple(r) for r in log.append(typed.where(F.col("batch_id") == ids[-1])).collect()] == figures[-1:]
    assert log.read().count() == figures[-1][5]
    # Applied batches add nothing, also through another object on the same folder.
    again = OrderLog(spark, original, str(tmp_path / "log"))
    assert all(r["n_added"] == 0 and r["n_total"] == figures[-1][5] for r in again.append(typed).collect())
    removed = again.rollback().first()
    assert removed["removed_batch_id"] == ids[-1] and removed["n_removed"] == figures[-1][3]
    assert (removed["n_total"], removed["date_min"], removed["date_max"]) == (figures[-1][1], *figures[-2][6:])
    assert rows(log.read()) == before


def test_rollback_of_a_batch_that_added_nothing(spark, tmp_path):
    # Made-up orders: batch 2 repeats what the log has.
    day = lambda n: dt.datetime(2024, 1, n)
    original = str(tmp_path / "orders")
    spark.createDataFrame([(1, day(1), "A"), (2, None, None)], "wo_id bigint, declared_at timestamp_ntz, component string").write.parquet(original)
    lines = spark.createDataFrame([(1, 10, day(5), "B"), (1, 11, day(5), "B"), (2, 12, day(1), "A"), (2, 13, None, None)],
                                  "batch_id bigint, wo_id bigint, declared_at timestamp_ntz, component string")
    log = OrderLog(spark, original, str(tmp_path / "log"))
    assert log.rollback().collect() == []
    assert [r["n_added"] for r in log.append(lines).collect()] == [2, 0]
    assert log.rollback().first()[:3] == (2, 0, 4) and log.read().count() == 4
    assert tuple(log.rollback().first()) == (1, 2, 2, day(1), day(1)) and log.read().count() == 2
    assert log.append(lines.where("batch_id = 1")).first()["n_added"] == 2 and log.read().count() == 4


def test_a_merge_needs_the_root_column(spark):
    root = data_dir("sf0.001")
    raw = tables.order_batches(spark, root).drop("system_equipment")
    with pytest.raises(ValueError, match="root"):
        merge_and_rebuild(tables.work_orders(spark, root), raw, tables.equipment(spark, root), BuildParams())


def test_ingested_and_exported_lines_come_back_whole(spark, tmp_path):
    raw = tables.order_batches(spark, data_dir("odd")).repartition(3)
    text = raw.select(*[F.nullif(F.col(c).cast("string"), F.lit("")).alias(c) for c in raw.columns])
    back = export_and_read_back(raw)
    assert back.columns == raw.columns and back.exceptAll(text).isEmpty() and text.exceptAll(back).isEmpty()
    assert len(back.inputFiles()) > 1
    stored, typed = ingest_work_orders(raw, str(tmp_path)), ex.ingest_batches(raw)
    assert stored.exceptAll(typed).isEmpty() and typed.exceptAll(stored).isEmpty()
    batches = typed.select("batch_id").distinct().count()
    assert sum(f.endswith(".parquet") for _, _, files in os.walk(tmp_path) for f in files) == batches
