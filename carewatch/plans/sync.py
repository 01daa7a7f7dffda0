"""Folder-sync jobs over the listings of every hourly run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewatch.operators import sync as Y
from carewatch.sources.raw import RawTables


def _listings(spark: SparkSession, root: str) -> DataFrame:
    return RawTables(spark, root).drive_listings


def sync_source_folder(spark: SparkSession, root: str) -> DataFrame:
    """Each run's CSV files classified new, modified or unchanged, with their landing key."""
    actions = Y.replay(_listings(spark, root))
    return actions.select("folder_id", "run_id", "name", "file_id", "modified_time", "action", "landing_key")


def sync_checkpoint_state(spark: SparkSession, root: str) -> DataFrame:
    """The checkpoint after all runs."""
    listings = _listings(spark, root)
    return Y.checkpoint_state(Y.replay(listings), listings)


def sync_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Run ledger of the folder sync."""
    listings = _listings(spark, root)
    return Y.run_summary(Y.replay(listings), listings)


def file_ledger_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest landing per source file id."""
    return Y.file_ledger_latest(Y.replay(_listings(spark, root)))


def sync_checkpoint_document(spark: SparkSession, root: str) -> DataFrame:
    """The sync checkpoint as stored: one record per folder with its last run and a map of file states."""
    listings = _listings(spark, root)
    state = Y.checkpoint_state(Y.replay(listings), listings)
    return Y.checkpoint_document(state)


# --------------------------------------------------------------------------- one hourly run

CHECKPOINT_SCHEMA = (
    "folder_id string, last_run timestamp, files map<string, struct<file_id: string, drive_modified_time: timestamp, "
    "last_processed: timestamp, last_key: string>>"
)
LEDGER_SCHEMA = (
    "folder_id string, file_id string, file_name string, landing_key string, last_modified timestamp, "
    "file_size bigint, checksum string, ingested_at timestamp, execution_id string, status string"
)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # nothing was stored there yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def current_checkpoint(spark: SparkSession, state_root: str) -> DataFrame:
    """The stored checkpoint as one row per (folder, name), from each folder's newest record."""
    docs = _read(spark, f"{state_root}/checkpoint", CHECKPOINT_SCHEMA)
    latest = docs.groupBy("folder_id").agg(F.max_by("files", "last_run").alias("files"))
    entries = latest.select("folder_id", F.explode("files").alias("name", "s"))
    return entries.select(
        "folder_id", "name", "s.file_id", "s.drive_modified_time", "s.last_processed", "s.last_key"
    )


def sync_run(
    spark: SparkSession,
    listing: DataFrame,
    state_root: str,
    landing_root: str | None = None,
    contents: DataFrame | None = None,
) -> DataFrame:
    """Run one hourly sync over ``listing`` (the rows of one run); return its classified files.

    Appends a RUNNING event, classifies against the stored checkpoint, copies
    new and modified files (when ``contents`` with ``file_id`` and ``content``
    and a ``landing_root`` are given), appends the file-ledger rows and a new
    checkpoint record per folder, and finally a SUCCESS event (or FAILED with
    the error).  Nothing is deleted: the current checkpoint is each folder's
    newest record.
    """
    run = listing.select("run_id", "run_started_at").first()
    run_id, started = run["run_id"], run["run_started_at"]
    events_path = f"{state_root}/run_events"

    def event(status: str, files: int | None = None, names=None, error: str | None = None) -> None:
        when = started if status == "RUNNING" else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        spark.createDataFrame([(run_id, when, status, files, names, error)], Y.RUN_EVENT_SCHEMA).write.mode(
            "append"
        ).parquet(events_path)

    event("RUNNING")
    try:
        lazy = Y.classify_run(listing, current_checkpoint(spark, state_root))
        # One run lists a folder's files; freeze its decisions before the checkpoint moves on.
        classified = spark.createDataFrame(lazy.collect(), lazy.schema)
        landed = classified.where(F.col("action") != "unchanged")
        landed_rows = landed.collect()
        if landing_root and contents is not None and landed_rows:
            Y.land_files(landed.join(contents.select("file_id", "content"), "file_id"), landing_root).collect()
        ledger = landed.select(
            "folder_id", "file_id", F.col("name").alias("file_name"), "landing_key",
            F.col("modified_time").alias("last_modified"), F.col("size").alias("file_size"),
            F.col("md5_checksum").alias("checksum"), F.col("run_started_at").alias("ingested_at"),
            F.col("run_id").alias("execution_id"), F.lit("INGESTED").alias("status"),
        )
        ledger.write.mode("append").parquet(f"{state_root}/file_ledger")
        state = Y.update_checkpoint(current_checkpoint(spark, state_root), landed).withColumn(
            "last_run", F.lit(started).cast("timestamp")
        )
        folders = listing.select("folder_id").distinct()
        doc = Y.checkpoint_document(state.join(folders, "folder_id", "inner"))
        spark.createDataFrame(doc.collect(), CHECKPOINT_SCHEMA).write.mode("append").parquet(f"{state_root}/checkpoint")
        names = sorted(r["name"] for r in landed_rows)
        event("SUCCESS", len(names), names)
        return classified
    except Exception as exc:
        event("FAILED", error=str(exc))
        raise
