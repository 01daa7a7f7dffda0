"""Raw loaded tables and the control tables around them.

Each raw table is a Parquet table ``<root>/<name>.parquet`` (a file or a
folder partitioned by ``load_dt``).  Reading is lazy: Catalyst prunes the
columns each job needs and pushes its filters into the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# The eight raw tables, in the order deliveries list them.
RAW_TABLES = (
    "pbj_staffing",
    "vbp_performance",
    "state_averages",
    "quality_claims",
    "penalties",
    "provider_info",
    "survey_summary",
    "ownership",
)

CONTROL_TABLES = ("drive_listings", "object_events", "csv_deliveries")

LINEAGE_COLUMNS = ("_load_time", "_source_file", "_load_id")


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table below ``root``."""
    return spark.read.parquet(table_path(root, name))


class RawTables:
    """Lazy accessor for the tables below one folder.

    >>> t = RawTables(spark, "/data/nh")      # doctest: +SKIP
    >>> t.pbj_staffing.count()                 # doctest: +SKIP
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def pbj_staffing(self) -> DataFrame:
        return self.table("pbj_staffing")

    @cached_property
    def provider_info(self) -> DataFrame:
        return self.table("provider_info")

    @cached_property
    def state_averages(self) -> DataFrame:
        return self.table("state_averages")

    @cached_property
    def quality_claims(self) -> DataFrame:
        return self.table("quality_claims")

    @cached_property
    def penalties(self) -> DataFrame:
        return self.table("penalties")

    @cached_property
    def survey_summary(self) -> DataFrame:
        return self.table("survey_summary")

    @cached_property
    def vbp_performance(self) -> DataFrame:
        return self.table("vbp_performance")

    @cached_property
    def ownership(self) -> DataFrame:
        return self.table("ownership")

    @cached_property
    def drive_listings(self) -> DataFrame:
        return self.table("drive_listings")

    @cached_property
    def object_events(self) -> DataFrame:
        return self.table("object_events")

    @cached_property
    def csv_deliveries(self) -> DataFrame:
        return self.table("csv_deliveries")
