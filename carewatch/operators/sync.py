"""Folder sync: classify listed files against a checkpoint, land them, keep ledgers.

The checkpoint maps (folder, file name) to the source modified time stored
when that name was last landed; a listed CSV is ``new_file`` without an entry,
``modified`` when strictly newer than the entry, else ``unchanged``, and
landing stores its time.  Because only newer files land, the stored time is
always the running maximum of the times listed before -- so replaying every
hourly run is one window over (folder, name) ordered by run, with no
sequential state.  :func:`classify_run` and :func:`update_checkpoint` are the
same rule for one run at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carewatch.functions.times import utc_date
from carewatch.session import is_local_path, local_path

CSV_MIME = "text/csv"
ACTIONS = ("new_file", "modified", "unchanged")

CANDIDATE_COLUMNS = ["folder_id", "run_id", "run_started_at", "name", "file_id", "modified_time", "size", "md5_checksum"]


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def landing_key(run_started_at: Column, name: Column) -> Column:
    """Landing key 'load_dt=<UTC date of the run>/<name>'."""
    return F.concat(F.lit("load_dt="), F.date_format(utc_date(run_started_at), "yyyy-MM-dd"), F.lit("/"), name)


def candidates(listings: DataFrame) -> DataFrame:
    """CSV rows of each run, one per (folder, run, name); repeated listing rows count once."""
    csv = listings.where(F.col("mime_type") == CSV_MIME)
    pick = F.max_by(
        F.struct("file_id", "modified_time", "size", "md5_checksum", "run_started_at"),
        F.struct("modified_time", "file_id"),
    )
    return csv.groupBy("folder_id", "run_id", "name").agg(pick.alias("_r")).select(
        "folder_id", "run_id", F.col("_r.run_started_at").alias("run_started_at"), "name",
        F.col("_r.file_id").alias("file_id"), F.col("_r.modified_time").alias("modified_time"),
        F.col("_r.size").alias("size"), F.col("_r.md5_checksum").alias("md5_checksum"),
    )


def _action(modified: Column, stored: Column) -> Column:
    return F.when(stored.isNull(), "new_file").when(modified > stored, "modified").otherwise("unchanged")


def replay(listings: DataFrame) -> DataFrame:
    """Every run's candidates with their action and landing key, as the hourly sync would decide."""
    c = candidates(listings)
    earlier = (
        Window.partitionBy("folder_id", "name")
        .orderBy("run_started_at", "run_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stored = F.max("modified_time").over(earlier)
    out = c.withColumn("action", _action(F.col("modified_time"), stored))
    return out.withColumn(
        "landing_key", F.when(F.col("action") != "unchanged", landing_key(F.col("run_started_at"), F.col("name")))
    )


CHECKPOINT_COLUMNS = ["folder_id", "name", "file_id", "drive_modified_time", "last_processed", "last_key"]


def classify_run(listing: DataFrame, checkpoint: DataFrame) -> DataFrame:
    """One run's candidates classified against a checkpoint (one row per folder and name)."""
    c = candidates(listing)
    state = checkpoint.select("folder_id", "name", F.col("drive_modified_time").alias("_stored"))
    out = c.join(state, ["folder_id", "name"], "left").withColumn(
        "action", _action(F.col("modified_time"), F.col("_stored"))
    )
    return out.drop("_stored").withColumn(
        "landing_key", F.when(F.col("action") != "unchanged", landing_key(F.col("run_started_at"), F.col("name")))
    )


def update_checkpoint(checkpoint: DataFrame, classified: DataFrame) -> DataFrame:
    """Upsert the landed files of a run; entries are never removed."""
    landed = classified.where(F.col("action") != "unchanged").select(
        "folder_id", "name", "file_id", F.col("modified_time").alias("drive_modified_time"),
        F.col("run_started_at").alias("last_processed"), F.col("landing_key").alias("last_key"),
    )
    kept = checkpoint.select(*CHECKPOINT_COLUMNS).join(landed.select("folder_id", "name"), ["folder_id", "name"], "left_anti")
    return kept.unionByName(landed)


def _latest(df: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    pick = F.max_by(F.struct(*fields), F.struct("run_started_at", "run_id"))
    return df.groupBy(*keys).agg(pick.alias("_l")).select(*keys, *[F.col(f"_l.{f}").alias(f) for f in fields])


def checkpoint_state(actions: DataFrame, listings: DataFrame) -> DataFrame:
    """The checkpoint after all runs: one row per landed (folder, name) plus the folder's last run."""
    landed = actions.where(F.col("action") != "unchanged")
    latest = _latest(landed, ["folder_id", "name"], ["file_id", "modified_time", "run_started_at", "landing_key"])
    last_run = listings.groupBy("folder_id").agg(F.max("run_started_at").alias("last_run"))
    return latest.join(last_run, "folder_id", "left").select(
        "folder_id", "name", "file_id", F.col("modified_time").alias("drive_modified_time"),
        F.col("run_started_at").alias("last_processed"), F.col("landing_key").alias("last_key"), "last_run",
    )


def checkpoint_document(state: DataFrame) -> DataFrame:
    """The checkpoint as one record per folder: last run and a map from file name to its state."""
    entry = F.struct(
        F.col("file_id"), F.col("drive_modified_time"), F.col("last_processed"), F.col("last_key")
    )
    return state.groupBy("folder_id").agg(
        F.max("last_run").alias("last_run"),
        F.map_from_entries(F.collect_list(F.struct(F.col("name"), entry))).alias("files"),
    )


def run_summary(actions: DataFrame, listings: DataFrame) -> DataFrame:
    """Run ledger: files seen, copied and skipped per run, and whether loading is due."""
    runs = listings.groupBy("folder_id", "run_id").agg(F.min("run_started_at").alias("run_started_at"))
    a = F.col("action")
    per_run = actions.groupBy("folder_id", "run_id").agg(
        F.count_distinct("name").alias("files_listed"),
        F.count_if(a == "new_file").alias("new_files"),
        F.count_if(a == "modified").alias("modified_files"),
        F.count_if(a == "unchanged").alias("unchanged_files"),
        F.array_sort(F.collect_list(F.when(a != "unchanged", F.col("name")))).alias("file_list"),
    )
    joined = runs.join(per_run, ["folder_id", "run_id"], "left")

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    copied = zero("new_files") + zero("modified_files")
    return joined.select(
        "folder_id", "run_id", "run_started_at",
        zero("files_listed").alias("files_listed"),
        zero("new_files").alias("new_files"),
        zero("modified_files").alias("modified_files"),
        zero("unchanged_files").alias("unchanged_files"),
        copied.alias("files_copied"),
        zero("unchanged_files").alias("files_skipped"),
        F.coalesce(F.col("file_list"), F.array().cast("array<string>")).alias("file_list"),
        F.lit("SUCCESS").alias("status"),
        (copied > 0).alias("downstream_due"),
    )


def file_ledger_latest(actions: DataFrame) -> DataFrame:
    """Latest landing per (folder, source file id)."""
    landed = actions.where(F.col("action") != "unchanged")
    latest = _latest(
        landed, ["folder_id", "file_id"],
        ["name", "landing_key", "modified_time", "size", "md5_checksum", "run_started_at", "run_id"],
    )
    return latest.select(
        "folder_id", "file_id", F.col("name").alias("file_name"), "landing_key",
        F.try_to_date(F.regexp_extract("landing_key", r"^load_dt=([^/]+)/", 1), "yyyy-MM-dd").alias("load_dt"),
        F.col("modified_time").alias("last_modified"), F.col("size").alias("file_size"),
        F.col("md5_checksum").alias("checksum"), F.col("run_started_at").alias("ingested_at"),
        F.col("run_id").alias("execution_id"), F.lit("INGESTED").alias("status"),
    )


RUN_EVENT_SCHEMA = (
    "execution_id string, event_time timestamp, status string, files_processed bigint, "
    "file_list array<string>, error_message string"
)


def run_ledger(events: DataFrame) -> DataFrame:
    """Fold appended run events (RUNNING, then SUCCESS or FAILED) to one row per run."""
    final = F.col("status") != "RUNNING"
    last = F.max_by(
        F.struct("status", "event_time", "files_processed", "file_list", "error_message"),
        F.when(final, F.col("event_time")),
    )
    folded = events.groupBy("execution_id").agg(
        F.min(F.when(F.col("status") == "RUNNING", F.col("event_time"))).alias("start_time"),
        last.alias("_f"),
        F.max(final.cast("int")).alias("_done"),
    )
    return folded.select(
        "execution_id", "start_time",
        F.when(F.col("_done") == 1, F.col("_f.event_time")).alias("end_time"),
        F.when(F.col("_done") == 1, F.col("_f.status")).otherwise(F.lit("RUNNING")).alias("status"),
        F.when(F.col("_done") == 1, F.col("_f.files_processed")).alias("files_processed"),
        F.when(F.col("_done") == 1, F.col("_f.file_list")).alias("file_list"),
        F.when(F.col("_done") == 1, F.col("_f.error_message")).alias("error_message"),
    )


LANDED_COLUMNS = "landing_path string, bytes_written bigint, md5 string"


def land_files(files: DataFrame, landing_root: str, id_column: str = "name") -> DataFrame:
    """Copy new and modified files byte for byte to ``<landing_root>/<landing_key>`` on the executors.

    ``files`` has ``name``, ``landing_key`` and ``content`` (binary).  A
    same-day copy of a name overwrites the earlier one.  Returns one row per
    file written, with ``id_column`` and the size and MD5 of what the store then
    holds.  Rows are written in their order within each partition.
    """
    root = (local_path(landing_root) if is_local_path(landing_root) else landing_root).rstrip("/")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(root) if "://" in root else (fs.LocalFileSystem(), root)
        for batch in batches:
            out = []
            for name, key, content in zip(batch[id_column], batch["landing_key"], batch["content"]):
                data = bytes(content)
                path = f"{base}/{key}"
                filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
                with filesystem.open_output_stream(path) as stream:
                    stream.write(data)
                with filesystem.open_input_stream(path) as stream:
                    landed = stream.read()
                out.append((name, f"{root}/{key}", len(landed), hashlib.md5(landed).hexdigest()))
            yield pd.DataFrame(out, columns=[id_column, "landing_path", "bytes_written", "md5"])

    return files.select(id_column, "landing_key", "content").mapInPandas(write, f"{id_column} string, {LANDED_COLUMNS}")


def versions_to_land(versions: DataFrame, checkpoint: DataFrame) -> DataFrame:
    """The versions of CSV files that are newer than what was landed last, with the ``landing_key`` of each.

    ``versions`` has one row per file version; ``checkpoint`` has the last
    landed ``modified_time`` per ``folder_id`` and ``name``.  Of versions with
    one time, the first by id counts.
    """
    csv = versions.where(F.col("mime_type") == "text/csv")
    first = csv.groupBy("folder_id", "name", "modified_time").agg(F.min("version_id").alias("version_id"))
    stored = checkpoint.select("folder_id", "name", F.col("modified_time").alias("_stored"))
    new = first.join(stored, ["folder_id", "name"], "left").where("_stored is null or modified_time > _stored").select("version_id")
    day = F.date_format(utc_date("modified_time"), "yyyy-MM-dd")
    key = F.concat("folder_id", F.lit("/load_dt="), day, F.lit("/"), "name")
    return csv.join(new, "version_id", "left_semi").withColumn("landing_key", key)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over drive_listings, used by the tests.
# ---------------------------------------------------------------------------

REPLAY_CTE = """
cand AS (
  SELECT folder_id, run_id, name, arg_max(run_started_at, (modified_time, file_id)) AS run_started_at,
         arg_max(file_id, (modified_time, file_id)) AS file_id, max(modified_time) AS modified_time,
         arg_max(size, (modified_time, file_id)) AS size, arg_max(md5_checksum, (modified_time, file_id)) AS md5_checksum
  FROM drive_listings WHERE mime_type = 'text/csv' GROUP BY folder_id, run_id, name
),
acts AS (
  SELECT *, CASE WHEN stored IS NULL THEN 'new_file' WHEN modified_time > stored THEN 'modified'
                 ELSE 'unchanged' END AS action
  FROM (SELECT *, MAX(modified_time) OVER (PARTITION BY folder_id, name ORDER BY run_started_at, run_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stored FROM cand)
),
replay AS (
  SELECT *, CASE WHEN action <> 'unchanged'
                 THEN 'load_dt=' || strftime(CAST(timezone('UTC', run_started_at) AS DATE), '%Y-%m-%d') || '/' || name
            END AS landing_key
  FROM acts
)"""

SYNC_SOURCE_FOLDER_SQL = "WITH" + REPLAY_CTE + """
SELECT folder_id, run_id, name, file_id, modified_time, action, landing_key FROM replay"""

SYNC_CHECKPOINT_STATE_SQL = "WITH" + REPLAY_CTE + """,
latest AS (
  SELECT folder_id, name, arg_max(file_id, (run_started_at, run_id)) AS file_id,
         arg_max(modified_time, (run_started_at, run_id)) AS drive_modified_time,
         max(run_started_at) AS last_processed, arg_max(landing_key, (run_started_at, run_id)) AS last_key
  FROM replay WHERE action <> 'unchanged' GROUP BY folder_id, name
),
last_run AS (SELECT folder_id, max(run_started_at) AS last_run FROM drive_listings GROUP BY folder_id)
SELECT latest.*, last_run.last_run FROM latest LEFT JOIN last_run USING (folder_id)"""

SYNC_RUN_SUMMARY_SQL = "WITH" + REPLAY_CTE + """,
runs AS (SELECT folder_id, run_id, min(run_started_at) AS run_started_at FROM drive_listings GROUP BY ALL),
per AS (
  SELECT folder_id, run_id, count(DISTINCT name) AS files_listed,
         count(*) FILTER (WHERE action = 'new_file') AS new_files,
         count(*) FILTER (WHERE action = 'modified') AS modified_files,
         count(*) FILTER (WHERE action = 'unchanged') AS unchanged_files,
         list_sort(list(name) FILTER (WHERE action <> 'unchanged')) AS file_list
  FROM replay GROUP BY ALL
)
SELECT runs.folder_id, runs.run_id, runs.run_started_at, COALESCE(files_listed, 0) AS files_listed,
       COALESCE(new_files, 0) AS new_files, COALESCE(modified_files, 0) AS modified_files,
       COALESCE(unchanged_files, 0) AS unchanged_files,
       COALESCE(new_files, 0) + COALESCE(modified_files, 0) AS files_copied,
       COALESCE(unchanged_files, 0) AS files_skipped, COALESCE(file_list, []) AS file_list,
       'SUCCESS' AS status, COALESCE(new_files, 0) + COALESCE(modified_files, 0) > 0 AS downstream_due
FROM runs LEFT JOIN per USING (folder_id, run_id)"""

FILE_LEDGER_LATEST_SQL = "WITH" + REPLAY_CTE + """
SELECT folder_id, file_id, arg_max(name, (run_started_at, run_id)) AS file_name,
       arg_max(landing_key, (run_started_at, run_id)) AS landing_key,
       CAST(regexp_extract(arg_max(landing_key, (run_started_at, run_id)), '^load_dt=([^/]+)/', 1) AS DATE) AS load_dt,
       arg_max(modified_time, (run_started_at, run_id)) AS last_modified,
       arg_max(size, (run_started_at, run_id)) AS file_size,
       arg_max(md5_checksum, (run_started_at, run_id)) AS checksum,
       max(run_started_at) AS ingested_at, arg_max(run_id, (run_started_at, run_id)) AS execution_id,
       'INGESTED' AS status
FROM replay WHERE action <> 'unchanged' GROUP BY folder_id, file_id"""
