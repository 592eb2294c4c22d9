import os
import tempfile

from pyspark.sql import functions as F

from conftest import data_dir
from faultline.operators import incremental as inc
from faultline.plans.streams import added_lines, run_daily_failures
from faultline.sources import exports as ex
from faultline.sources import tables
from faultline.streaming import order_stream as st


def test_stream_resumes_and_matches_batch_append(spark):
    root = data_dir("sf0.001")
    raw = tables.order_batches(spark, root)
    work = tempfile.mkdtemp(prefix="stream-test-")
    arrive = os.path.join(work, "arrivals")
    batch_ids = sorted(r[0] for r in raw.select("batch_id").distinct().collect())
    schema = raw.schema
    log_path, ckpt = os.path.join(work, "log"), os.path.join(work, "ckpt")
    base = tables.table_path(root, "work_orders")
    # Lines arrive batch by batch; the query is stopped and restarted between arrivals.
    for i, b in enumerate(batch_ids):
        raw.filter(F.col("batch_id") == b).coalesce(1).write.parquet(os.path.join(arrive, f"b{i:04d}"))
        q = st.start_order_stream(spark, arrive, base, log_path, ckpt, schema)
        q.awaitTermination()
    streamed = added_lines(spark, log_path)
    expected = inc.added_lines(tables.work_orders(spark, root), ex.ingest_batches(raw)).select(
        F.col("batch_id").cast("bigint"), "line_no", "declared_at", "component", "level")
    assert streamed.exceptAll(expected).isEmpty() and expected.exceptAll(streamed).isEmpty()


def test_daily_counts_equal_batch_count(spark):
    root = data_dir("sf0.001")
    path = tables.table_path(root, "order_batches")
    got = run_daily_failures(spark, path)
    typed = ex.ingest_batches(tables.order_batches(spark, root))
    want = (typed.filter(F.col("level").isin(3, 4) & F.col("declared_at").isNotNull())
            .groupBy(F.to_date("declared_at").alias("date")).agg(F.count(F.lit(1)).cast("bigint").alias("n")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
