"""Contiguous shards of near-equal size, cut from global prefix sums of byte sizes.

Rows are put in one global order and spread over tasks by range.  Each task
sums the sizes of its own rows only; the totals of the tasks before it, one
small row per task, turn these into global prefix sums.  Cutting them at equal
targets gives contiguous shards, however large a group of equal rows is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carewatch.session import materialize


def running_totals(rows: DataFrame, order: list[str], size: str) -> DataFrame:
    """Add ``bytes_before`` and ``rows_before``: the size and number of all rows that stand earlier in the global order.

    ``rows`` are written once in range partitions; ties in ``order`` may fall
    either way, but do so once for all.
    """
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)

    def within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, total, count = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            sizes = batch.column(batch.schema.get_field_index(size)).to_numpy(zero_copy_only=False).astype(np.int64)
            sums, n = np.cumsum(sizes), len(sizes)
            added = [np.full(n, task), total + sums - sizes, count + np.arange(n)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(a, pa.int64()) for a in added)], [*batch.schema.names, "_task", "bytes_before", "rows_before"])
            total, count = total + int(sizes.sum()), count + n

    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    summed = materialize(ranged.mapInArrow(within_task, f"{kinds}, _task bigint, bytes_before bigint, rows_before bigint"))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    totals = summed.groupBy("_task").agg(F.sum(size).alias("_bytes"), F.count("*").alias("_rows"))
    starts = totals.select("_task", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("_bytes", "_rows")))
    # One row per task of the range partitioning: bounded by the session's number of shuffle partitions.
    placed = summed.join(F.broadcast(starts), "_task")
    return placed.withColumns({"bytes_before": F.col("bytes_before") + F.col("_bytes"), "rows_before": F.col("rows_before") + F.col("_rows")}).drop("_task", "_bytes", "_rows")


def balanced_shards(rows: DataFrame, order: list[str], size: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1, contiguous in ``order``) and ``slot`` (place in the shard, from 0).

    A row goes to the shard in whose range of bytes its middle byte falls, so
    shards differ from the mean by less than the largest row.  Sizes must be
    positive.  An empty input gives an empty result; repeated rows are all kept.
    """
    placed = running_totals(rows, order, size)
    total = placed.agg(F.sum(size)).first()[0] or 1
    middle = 2 * F.col("bytes_before") + F.col(size)
    sharded = placed.withColumn("shard", F.floor(middle * F.lit(shards) / F.lit(2 * total)).cast("int"))
    first = sharded.groupBy("shard").agg(F.min("rows_before").alias("_first"))
    return sharded.join(F.broadcast(first), "shard").withColumn("slot", F.col("rows_before") - F.col("_first")).drop("_first", "bytes_before", "rows_before")


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Put every document into one of eight shards of near-equal bytes, contiguous by ``doc_id``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    sharded = balanced_shards(sized, ["doc_id", "text_crc32"], "size", 8)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
