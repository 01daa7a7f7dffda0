"""Jobs over a folder of raw tables: intermediate models and the five marts.

Every job takes ``(spark, root)``, where ``root`` holds the raw tables as
``<name>.parquet``, and returns a DataFrame.  Mart jobs also publish their mart,
so that its name leads to the new rows, and return the written copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewatch.operators import marts as M
from carewatch.operators import models as N
from carewatch.plans.publish import mart_store
from carewatch.sources.raw import RawTables


def quality_scores(t: RawTables) -> DataFrame:
    """Facility quality scores of a folder's raw tables."""
    return N.facility_quality_scores(t.provider_info, t.quality_claims, t.penalties, t.survey_summary)


def staffing_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily staffing per facility joined to its provider records."""
    t = RawTables(spark, root)
    return N.staffing_daily(t.pbj_staffing, t.provider_info).select(*N.DAILY_COLUMNS)


def quality_claims_wide(spark: SparkSession, root: str) -> DataFrame:
    """Claims outcomes per facility and processing date."""
    return N.quality_claims_wide(RawTables(spark, root).quality_claims)


def penalty_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Penalty count, fines and latest penalty date per facility."""
    return N.penalty_rollup(RawTables(spark, root).penalties)


def survey_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Health, abuse and infection deficiencies per facility."""
    return N.survey_rollup(RawTables(spark, root).survey_summary)


def facility_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Composite quality score and tier per provider record."""
    return quality_scores(RawTables(spark, root))


def _publish(spark: SparkSession, df: DataFrame, mart: str) -> DataFrame:
    return mart_store(spark).write(mart, df)


def staffing_ratios_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the monthly staffing-ratio mart."""
    t = RawTables(spark, root)
    df = M.staffing_ratios_monthly(t.pbj_staffing, t.provider_info, t.state_averages)
    return _publish(spark, df, "mart_staffing_ratios")


def staffing_vs_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the staffing-versus-occupancy mart."""
    t = RawTables(spark, root)
    return _publish(spark, M.staffing_vs_occupancy(t.pbj_staffing, t.provider_info), "mart_staffing_vs_occupancy")


def staffing_vs_quality(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the staffing-versus-quality mart."""
    t = RawTables(spark, root)
    return _publish(spark, M.staffing_vs_quality(quality_scores(t)), "mart_staffing_vs_quality")


def employee_vs_contractor_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the monthly workforce-mix mart."""
    t = RawTables(spark, root)
    df = M.employee_vs_contractor_monthly(t.pbj_staffing, t.provider_info)
    return _publish(spark, df, "mart_employee_vs_contractor")


def high_risk_facilities(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the facility risk mart."""
    t = RawTables(spark, root)
    return _publish(spark, M.high_risk_facilities(quality_scores(t), t.state_averages), "mart_high_risk_facilities")


# Deliveries that landed before this date make up the earlier build of the comparison.
RESTATED_SINCE = "2025-01-01"


def mart_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Publish the workforce mart as of a date, then with all deliveries, and report the facility-months that changed."""
    t, store = RawTables(spark, root), mart_store(spark)
    earlier = F.col("load_dt") < F.lit(RESTATED_SINCE).cast("date")
    before = store.write("mart_employee_vs_contractor", M.employee_vs_contractor_monthly(t.pbj_staffing.where(earlier), t.provider_info.where(earlier)))
    after = store.write("mart_employee_vs_contractor", M.employee_vs_contractor_monthly(t.pbj_staffing, t.provider_info))
    return M.restatements(before, after)
