"""Streaming jobs: restart from checkpoint, no file twice, and final state equal to the batch result."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from carewatch.plans import ingest as I
from carewatch.streaming import arrivals as SA
from carewatch.streaming import ingest as SI
from tests.streaming_input import write_in_order


def _sorted_table(path, keys):
    t = pq.read_table(path)
    return t.take(pc.sort_indices(t, sort_keys=[(k, "ascending") for k in keys]))


def test_auto_ingest_restart_equals_batch(spark, small_root):
    files = _sorted_table(os.path.join(small_root, "csv_deliveries.parquet"), ["load_dt", "modified_time", "file_path"])
    scratch = tempfile.mkdtemp(prefix="stream-ingest-")
    source, ckpt, wh_root = (os.path.join(scratch, d) for d in ("in", "ckpt", "wh"))
    half = files.num_rows // 2
    write_in_order(files, source, 0, half)
    q = SI.auto_ingest(SI.delivery_stream(spark, source, max_files_per_trigger=1), wh_root, ckpt)
    q.awaitTermination()
    write_in_order(files, source, half, files.num_rows)
    q = SI.auto_ingest(SI.delivery_stream(spark, source, max_files_per_trigger=2), wh_root, ckpt)
    q.awaitTermination()
    q = SI.auto_ingest(SI.delivery_stream(spark, source), wh_root, ckpt)  # nothing new: a no-op restart
    q.awaitTermination()

    streamed = I.RawWarehouse(spark, wh_root)
    batch = I.RawWarehouse(spark, tempfile.mkdtemp(prefix="batch-ingest-"))
    I.load_files(batch, spark.read.parquet(os.path.join(small_root, "csv_deliveries.parquet")))
    hist = streamed.history().collect()
    assert len(hist) == files.num_rows == len({r["file_path"] for r in hist})
    cols = ["raw_table", "file_path", "rows_loaded", "rows_rejected"]
    assert sorted(tuple(r[c] for c in cols) for r in hist) == sorted(
        tuple(r[c] for c in cols) for r in batch.history().collect()
    )
    for table in ("penalties", "quality_claims", "ownership"):
        a = streamed.table(table).drop("_load_time")
        b = batch.table(table).drop("_load_time")
        assert a.count() == b.count() and a.exceptAll(b).count() == 0


def _run_events(spark, source, ckpt, build, mode):
    seen = []

    def keep(batch, _):
        seen.extend(batch.collect())

    q = (build(SA.event_stream(spark, source, max_files_per_trigger=3)).writeStream.outputMode(mode)
         .foreachBatch(keep).option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    q.awaitTermination()
    return seen


def _events_in_arrival_order(root):
    return _sorted_table(os.path.join(root, "object_events.parquet"), ["received_at", "id"])
