"""Continuous load: append each newly landed delivery file to its raw table as it arrives.

The stream reads file rows (``file_path``, ``load_dt``, ``modified_time``,
``size``, ``content``) from a folder -- Parquet rows as produced by a landing
job, or Spark's ``binaryFile`` source over the landing folder -- and hands
each micro-batch to :func:`carewatch.plans.ingest.load_files`.

Restart safety comes from two layers: the stream checkpoint records which
source files each micro-batch covered, and the load history skips any file
already loaded, so a replayed micro-batch (``foreachBatch`` is at-least-once)
adds nothing.  Rows whose file did not reach the history are never read, and
the file is loaded again in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from carewatch.plans.ingest import RawWarehouse, load_files
from carewatch.sources.raw import RAW_TABLES

FILE_ROWS_SCHEMA = "file_path string, load_dt date, modified_time timestamp, size bigint, content binary"


def delivery_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of delivered file rows stored as Parquet below ``source_dir``."""
    reader = spark.readStream.schema(FILE_ROWS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def auto_ingest(
    files: DataFrame,
    warehouse_root: str,
    checkpoint_dir: str,
    tables: tuple[str, ...] = RAW_TABLES,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the continuous load of ``files`` into the raw warehouse at ``warehouse_root``."""
    spark = files.sparkSession
    warehouse = RawWarehouse(spark, warehouse_root)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        load_files(warehouse, batch, tables=tables, run_id=f"stream_batch_{batch_id}")

    writer = files.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint_dir)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
