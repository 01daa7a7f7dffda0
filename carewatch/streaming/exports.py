"""Continuous load of provider exports, whose columns change from month to month.

Files arrive as rows with their bytes.  Each file's own header says which cell
belongs to which column.  A file version is loaded once: the load history is
written after its rows, readers see only rows of recorded runs, and a replayed
micro-batch finds its versions in the history.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carewatch.functions.times import utc_date
from carewatch.plans.ingest import read_or_empty
from carewatch.session import new_run_dir
from carewatch.sources.delivery import parse_named_records, type_leniently
from carewatch.sources.raw import table_path
from carewatch.sources.schemas import FILE_PATTERNS, PROVIDER_EXPORT_DDL

EXPORT_SCHEMA = f"{PROVIDER_EXPORT_DDL}, _load_time timestamp_ntz, _source_file string, _load_id string, load_dt date"
HISTORY_SCHEMA = "version_id string, _source_file string, load_dt date, rows_loaded bigint, run_id string"


def load_exports(files: DataFrame, target: str) -> None:
    """Append the provider exports among ``files`` that the history below ``target`` does not hold yet."""
    spark = files.sparkSession
    exports = files.where((F.col("mime_type") == "text/csv") & F.col("name").rlike(f"^(?:{FILE_PATTERNS['provider_info']})$")).dropDuplicates(["version_id"])
    known = read_or_empty(spark, f"{target}/history", HISTORY_SCHEMA).select("version_id")
    new = exports.join(known, "version_id", "left_anti").withColumn("load_dt", utc_date("modified_time"))
    source = F.concat("folder_id", F.lit("/load_dt="), F.date_format("load_dt", "yyyy-MM-dd"), F.lit("/"), "name")
    listed = new.select("version_id", source.alias("_source_file"), "load_dt")
    columns = [tuple(column.split(" ")) for column in PROVIDER_EXPORT_DDL.split(", ")]
    records = parse_named_records(new.withColumnRenamed("version_id", "file_path"), [name for name, _ in columns])
    rows = records.select(
        *type_leniently(records, columns), F.localtimestamp().alias("_load_time"), F.concat_ws("_", "file_path", "record_number").alias("_load_id"), "load_dt", F.col("file_path").alias("version_id")
    )
    run_id = uuid.uuid4().hex
    rows = rows.join(listed.drop("load_dt"), "version_id").withColumn("run_id", F.lit(run_id))
    rows.write.mode("append").partitionBy("run_id", "load_dt").parquet(f"{target}/rows")
    written = read_or_empty(spark, f"{target}/rows", f"{EXPORT_SCHEMA}, version_id string, run_id string").where(F.col("run_id") == run_id)
    history = listed.join(written.groupBy("version_id").agg(F.count("*").alias("n")), "version_id", "left")
    history = history.select("version_id", "_source_file", "load_dt", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_loaded"), F.lit(run_id).alias("run_id"))
    history.coalesce(1).write.mode("append").parquet(f"{target}/history")


def loaded_exports(spark: SparkSession, target: str) -> DataFrame:
    """The table as loaded so far."""
    rows = read_or_empty(spark, f"{target}/rows", f"{EXPORT_SCHEMA}, version_id string, run_id string")
    runs = read_or_empty(spark, f"{target}/history", HISTORY_SCHEMA).select("run_id").distinct()
    return rows.join(runs, "run_id", "left_semi").select([column.split(" ")[0] for column in EXPORT_SCHEMA.split(", ")])


def export_stream(files: DataFrame, target: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the continuous load of a stream of file versions into the table below ``target``."""
    writer = files.writeStream.foreachBatch(lambda batch, _: load_exports(batch, target)).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def load_provider_exports(spark: SparkSession, root: str) -> DataFrame:
    """Load the provider exports of a source folder as a stream, and return the table."""
    run, path = new_run_dir(spark, "provider_exports"), table_path(root, "source_files")
    # A pattern, since the table may be a single file, and streams take only folders and patterns.
    files = spark.readStream.schema(spark.read.parquet(path).schema).parquet(f"{path[:-1]}[{path[-1]}]")
    export_stream(files, run, f"{run}/_checkpoint").awaitTermination()
    return loaded_exports(spark, run)
