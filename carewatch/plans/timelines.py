"""Jobs over a folder of raw tables: facilities over time, and staffing against published norms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carewatch.operators import norms as S
from carewatch.operators import timelines as T
from carewatch.plans.publish import mart_store
from carewatch.sources.raw import RawTables


def provider_history(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the history of provider records."""
    return mart_store(spark).write("provider_history", T.provider_history(RawTables(spark, root).provider_info))


def understaffing_spells(spark: SparkSession, root: str) -> DataFrame:
    """Runs of days on which a facility was staffed far below its state's average."""
    t = RawTables(spark, root)
    return T.understaffing_spells(t.pbj_staffing, t.provider_info, t.state_averages)


def staffing_around_penalties(spark: SparkSession, root: str) -> DataFrame:
    """Staffing in the weeks before and after penalties."""
    t = RawTables(spark, root)
    return T.staffing_around_penalties(t.pbj_staffing, t.provider_info, t.penalties)


def readmission_staffing_model(spark: SparkSession, root: str) -> DataFrame:
    """How readmissions go with staffing once size, ownership and state are held constant."""
    t = RawTables(spark, root)
    return S.readmission_staffing_model(t.pbj_staffing, t.provider_info, t.quality_claims)


def state_average_validation(spark: SparkSession, root: str) -> DataFrame:
    """Published state averages against those computed from daily staffing."""
    t = RawTables(spark, root)
    return S.state_average_validation(t.pbj_staffing, t.provider_info, t.state_averages)


def preview_table(spark: SparkSession, root: str, name: str = "pbj_staffing", n: int = 10) -> DataFrame:
    """A few rows of a raw table as stored."""
    return RawTables(spark, root).table(name).limit(n)
