"""Loading delivered CSV files into the raw tables, incrementally and idempotently.

A raw warehouse folder holds one Parquet table per raw table (partitioned by
run and ``load_dt``), quarantined records (``_rejected/<table>``) and a load history
(``_load_history``: one row per loaded file).  The tables of one run load as
concurrent jobs, each writing only its own folders.  A run:

1. lists the routed files that the history does not hold yet;
2. parses them once (persisted for the run) and types each table's records;
3. appends rows and rejects, and only then appends the history rows.

A rerun over the same files therefore adds nothing.  Readers see only the rows
of files in the history, so what a stopped run left behind never shows, and the
next run loads its files again in full.  Purging a delivery takes its files off
the history; their Parquet files are then in no table, and can be deleted by
whatever rule the storage has for old files.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carewatch.plans.publish import Publisher, TableStore
from carewatch.session import new_run_dir
from carewatch.sources import delivery as V
from carewatch.sources.raw import RAW_TABLES, RawTables, table_path
from carewatch.sources.schemas import columns

HISTORY_SCHEMA = (
    "raw_table string, file_path string, rows_loaded bigint, rows_rejected bigint, "
    "load_time timestamp_ntz, run_id string"
)
PURGED_SCHEMA = "run_id string, file_path string"
REJECTED_SCHEMA = "file_path string, record_number bigint, raw_table string, column_name string, raw_value string"


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # a table that was never written has no folder yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def _table_ddl(table: str) -> str:
    cols = ", ".join(f"{n} {t}" for n, t in columns(table))
    return f"{cols}, _load_time timestamp_ntz, _source_file string, _load_id string, load_dt date"


class RawWarehouse:
    """The raw tables, quarantine and load history below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _recorded(self, rows: DataFrame, file_column: str) -> DataFrame:
        """Rows that came from a file of the history, in the run that it names."""
        live = self.history().select("run_id", F.col("file_path").alias(file_column))
        return rows.join(live, ["run_id", file_column], "left_semi").select([c for c in rows.columns if c != "run_id"])

    def table(self, name: str) -> DataFrame:
        return self._recorded(read_or_empty(self.spark, self.path(name), f"{_table_ddl(name)}, run_id string"), "_source_file")

    def history(self) -> DataFrame:
        """The files whose rows are in the tables: those loaded and not purged since."""
        loaded = read_or_empty(self.spark, self.path("_load_history"), HISTORY_SCHEMA)
        purged = read_or_empty(self.spark, self.path("_purged_files"), PURGED_SCHEMA)
        return loaded.join(purged, ["run_id", "file_path"], "left_anti").select(loaded.columns)

    def row_counts(self) -> dict[str, int]:
        """Rows of each table, as the history has them."""
        return {r["raw_table"]: r["n"] for r in self.history().groupBy("raw_table").agg(F.sum("rows_loaded").alias("n")).collect()}

    def purge(self, load_dt: str) -> dict[str, int]:
        """Remove one delivery date from the tables, the quarantine and the history; return the rows removed from each table.

        The history lists what is live, so all three change in one small append,
        whatever the size of the delivery.  A later load finds the files missing
        and loads them again.  Purging again removes nothing.
        """
        files = self.history().where(from_delivery("file_path", load_dt))
        gone = files.select("raw_table", "run_id", "file_path", "rows_loaded").collect()  # one row per file
        if gone:
            rows = self.spark.createDataFrame([(r["run_id"], r["file_path"]) for r in gone], PURGED_SCHEMA)
            rows.coalesce(1).write.mode("append").parquet(self.path("_purged_files"))
        counts: dict[str, int] = {}
        for r in gone:
            counts[r["raw_table"]] = counts.get(r["raw_table"], 0) + r["rows_loaded"]
        return counts

    def rejected(self) -> DataFrame:
        """Quarantined records of every table (one folder per table, so loads can run concurrently)."""
        return self._recorded(read_or_empty(self.spark, self.path("_rejected/*"), f"{REJECTED_SCHEMA}, run_id string"), "file_path")


def load_files(
    warehouse: RawWarehouse,
    files: DataFrame,
    tables: tuple[str, ...] = RAW_TABLES,
    load_time: dt.datetime | None = None,
    run_id: str | None = None,
    by_header: tuple[str, ...] = (),
    aliases: dict[str, str] | None = None,
) -> DataFrame:
    """Load routed files not yet in the history; return this run's history rows.

    Files bind to their table's columns by position, or by header name for
    the tables listed in ``by_header`` (see :func:`carewatch.sources.delivery.bind_by_header`).
    A given ``run_id`` gets a suffix of its own, so that a repeated run never
    shares its name with the rows of a stopped one.
    """
    spark = warehouse.spark
    load_time = load_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run_id = f"{run_id or f'load_{load_time:%Y%m%d_%H%M%S}'}_{uuid.uuid4().hex[:12]}"
    known = warehouse.history().select("file_path")
    routed = files.withColumn("raw_table", V.route(F.col("file_path"))).where(F.col("raw_table").isin(list(tables)))
    candidates = routed.join(known, "file_path", "left_anti")
    todo = candidates.select("raw_table", "file_path").collect()  # one row per new file, not per record
    if not todo:
        return spark.createDataFrame([], HISTORY_SCHEMA)

    by_table: dict[str, list[str]] = {}
    for row in todo:
        by_table.setdefault(row["raw_table"], []).append(row["file_path"])

    def load_table(table: str, paths: list[str]) -> list[tuple]:
        todo_files = candidates.where(F.col("file_path").isin(paths))
        if table in by_header:
            records = V.bind_by_header(V.parse_records(todo_files, keep_header=True), table, aliases)
        else:
            records = V.parse_records(todo_files)
        records = records.persist(StorageLevel.MEMORY_AND_DISK)
        rows, rejected = V.type_records(records, table, load_time)
        run = F.lit(run_id).alias("run_id")
        rows.select("*", run).write.mode("append").partitionBy("run_id", "load_dt").parquet(warehouse.path(table))
        rejected.select("*", run).write.mode("append").parquet(warehouse.path(f"_rejected/{table}"))
        per_file = (
            spark.createDataFrame([(p,) for p in paths], "file_path string")
            .join(
                rows.groupBy(F.col("_source_file").alias("file_path")).agg(F.count(F.lit(1)).alias("rows_loaded")),
                "file_path",
                "left",
            )
            .join(rejected.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows_rejected")), "file_path", "left")
            .select(
                "file_path",
                F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
                F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected"),
            )
            .collect()  # one row per file
        )
        records.unpersist()
        return [(table, r["file_path"], r["rows_loaded"], r["rows_rejected"], load_time, run_id) for r in per_file]

    # Tables load independently: run them as concurrent jobs, then record the history once.
    with ThreadPoolExecutor(max_workers=max(1, len(by_table))) as pool:
        results = list(pool.map(lambda item: load_table(*item), by_table.items()))
    history_parts = [spark.createDataFrame(r, HISTORY_SCHEMA) for r in results if r]

    run_history = history_parts[0]
    for part in history_parts[1:]:
        run_history = run_history.unionByName(part)
    run_history.write.mode("append").parquet(warehouse.path("_load_history"))
    return run_history


# --------------------------------------------------------------------------- jobs over a folder


def _load_one(spark: SparkSession, root: str, table: str) -> DataFrame:
    publisher = Publisher(spark, "raw_load")
    warehouse = RawWarehouse(spark, publisher.run_dir)
    load_files(warehouse, RawTables(spark, root).csv_deliveries, tables=(table,))
    return warehouse.table(table)


def load_raw_penalties(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-load delivered penalty files into a fresh raw warehouse; return the table."""
    return _load_one(spark, root, "penalties")


def load_raw_quality_claims(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-load delivered claims files (strict numbers quarantined); return the table."""
    return _load_one(spark, root, "quality_claims")


def load_raw_ownership(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-load delivered ownership files; return the table."""
    return _load_one(spark, root, "ownership")


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Records a strict cast rejected across the penalty, claims and ownership deliveries."""
    files = RawTables(spark, root).csv_deliveries
    parts = []
    for table in ("penalties", "quality_claims", "ownership"):
        records = V.parse_records(V.routed_files(files, table))
        parts.append(V.type_records(records, table)[1])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------- purge


def from_delivery(source_file: str, load_dt: str) -> Column:
    """Whether a column of landing paths names the delivery of one date."""
    return F.col(source_file).contains(f"load_dt={load_dt}/")


def purge_tables(store: TableStore, names: tuple[str, ...], load_dt: str) -> DataFrame:
    """Remove one delivery date from stored tables; report the counts.

    Rows whose ``_source_file`` contains ``load_dt=<date>/`` go; rows without a
    source file stay.  Each table changes in one step, so after a failure the
    purge can simply run again; it removes nothing twice.
    """
    counts = [(name, *store.delete(name, from_delivery("_source_file", load_dt))) for name in names]
    rows = [(name, before, removed, before - removed) for name, before, removed in counts]
    return store.spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")


# The delivery date removed by the purge job.
PURGE_DATE = "2025-01-08"


def purge_load_date(spark: SparkSession, root: str) -> DataFrame:
    """Remove one delivery date from a store of the eight raw tables; the given files stay as they are."""
    store = TableStore(spark, new_run_dir(spark, "purge"))
    store.point({name: table_path(root, name) for name in RAW_TABLES})
    return purge_tables(store, RAW_TABLES, PURGE_DATE)


DELIVERED_TABLES = ("penalties", "quality_claims", "ownership")


def replay_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Load all deliveries, purge one date, load what is missing then, and report each raw table's rows."""
    files = RawTables(spark, root).csv_deliveries
    warehouse = RawWarehouse(spark, new_run_dir(spark, "replay_delivery"))
    load_files(warehouse, files, DELIVERED_TABLES)
    before = warehouse.row_counts()
    purged = warehouse.purge(PURGE_DATE)
    reloaded = load_files(warehouse, files, DELIVERED_TABLES)
    again = {r["raw_table"]: (r["files"], r["n"]) for r in reloaded.groupBy("raw_table").agg(F.count("*").alias("files"), F.sum("rows_loaded").alias("n")).collect()}
    after = warehouse.row_counts()
    rows = [(name, before.get(name, 0), purged.get(name, 0), *again.get(name, (0, 0)), after.get(name, 0)) for name in DELIVERED_TABLES]
    return spark.createDataFrame(rows, "raw_table string, rows_before bigint, rows_purged bigint, files_reloaded bigint, rows_reloaded bigint, rows_after bigint")
