"""Landing the files of a source folder, byte for byte, with a checkpoint and ledgers."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewatch.operators import sync as Y
from carewatch.plans.ingest import read_or_empty
from carewatch.session import new_run_dir
from carewatch.sources.raw import read_table

CHECKPOINT_SCHEMA = "folder_id string, name string, version_id string, modified_time timestamp"
LEDGER_SCHEMA = (
    "version_id string, landing_key string, folder_id string, name string, modified_time timestamp, size bigint, "
    "checksum string, source_checksum string, execution_id string"
)


class LandingArea:
    """Landed files, checkpoint, file ledger and run ledger below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def checkpoint(self) -> DataFrame:
        """Per folder and name the version landed last."""
        stored = read_or_empty(self.spark, f"{self.root}/checkpoint", CHECKPOINT_SCHEMA)
        last = stored.groupBy("folder_id", "name").agg(F.max(F.struct("modified_time", "version_id")).alias("last"))
        return last.select("folder_id", "name", "last.*")

    def ledger(self) -> DataFrame:
        """One record per landed version."""
        return read_or_empty(self.spark, f"{self.root}/file_ledger", LEDGER_SCHEMA)

    def runs(self) -> DataFrame:
        """One row per run, with its state, times and number of files."""
        return Y.run_ledger(read_or_empty(self.spark, f"{self.root}/run_events", Y.RUN_EVENT_SCHEMA))

    def _record(self, run_id: str, status: str, files: int | None = None, names: list[str] | None = None, error: str | None = None) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        event = self.spark.createDataFrame([(run_id, now, status, files, names, error)], Y.RUN_EVENT_SCHEMA)
        event.coalesce(1).write.mode("append").parquet(f"{self.root}/run_events")

    def land(self, versions: DataFrame) -> int:
        """Copy the CSV versions that are newer than the checkpoint; return how many.

        Versions of one landing key are written by one task in the order of
        their times, so the last one stays.  The checkpoint moves on only after
        all files are written and recorded: a run that fails is made up for by
        the next one.
        """
        run_id = f"ingestion_{dt.datetime.now(dt.timezone.utc):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
        self._record(run_id, "RUNNING")
        try:
            new = Y.versions_to_land(versions, self.checkpoint())
            ordered = new.repartition("landing_key").sortWithinPartitions("landing_key", "modified_time", "version_id")
            landed = Y.land_files(ordered, f"{self.root}/files", "version_id")
            about = new.select("version_id", "landing_key", "folder_id", "name", "modified_time", F.col("md5_checksum").alias("source_checksum"))
            records = landed.join(about, "version_id").select(
                "version_id", "landing_key", "folder_id", "name", "modified_time", F.col("bytes_written").alias("size"), F.col("md5").alias("checksum"), "source_checksum", F.lit(run_id).alias("execution_id")
            )
            records.write.mode("append").parquet(f"{self.root}/file_ledger")
            own = self.ledger().where(F.col("execution_id") == run_id)
            own.select("folder_id", "name", "version_id", "modified_time").write.mode("append").parquet(f"{self.root}/checkpoint")
            names = [r["name"] for r in own.select("name").distinct().orderBy("name").collect()]  # one per file name
            count = own.count()
            self._record(run_id, "SUCCESS", count, names)
            return count
        except Exception as error:
            self._record(run_id, "FAILED", error=str(error))
            raise

    def landed(self) -> DataFrame:
        """Per landing key the file that lies there, and whether its checksum is the one its source gave."""
        last = self.ledger().groupBy("landing_key").agg(F.max(F.struct("modified_time", "version_id", "size", "checksum", "source_checksum")).alias("f"))
        matches = F.lower("f.source_checksum") == F.col("f.checksum")
        return last.select("landing_key", "f.version_id", "f.size", "f.checksum", matches.alias("checksum_matches"))


def land_source_files(spark: SparkSession, root: str) -> DataFrame:
    """Land the CSV files of a source folder and report what lies in the landing area."""
    area = LandingArea(spark, new_run_dir(spark, "landing"))
    area.land(read_table(spark, root, "source_files"))
    return area.landed()
