"""Data-quality, snapshot, load-history and draft-model jobs over a folder of raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carewatch.operators import checks as C
from carewatch.operators import drafts as D
from carewatch.operators import snapshots as S
from carewatch.plans.refresh import build
from carewatch.sources.raw import RAW_TABLES, RawTables

# Reference time of the freshness check in the nightly run.
HEALTH_AS_OF = dt.datetime(2025, 1, 10, 0, 0, 0)


def data_quality_suite(spark: SparkSession, root: str) -> DataFrame:
    """The fifty declared checks over staging results and marts, one report row each.

    Runs the full build (marts written to a fresh run folder) and returns the
    written check report, so the checks scan the written marts.
    """
    return build(spark, root).checks


def orphan_staffing_facilities(spark: SparkSession, root: str) -> DataFrame:
    """Staffing facility ids without a provider record (relationship check)."""
    t = RawTables(spark, root)
    return C.orphan_staffing_facilities(t.pbj_staffing, t.provider_info)


def raw_table_health(spark: SparkSession, root: str) -> DataFrame:
    """Row-count and freshness checks on the eight raw tables."""
    t = RawTables(spark, root)
    return C.raw_table_health({name: t.table(name) for name in RAW_TABLES}, HEALTH_AS_OF, max_age_hours=48)


def latest_staffing_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Staffing rows of the latest delivery per facility and work date."""
    return S.latest_staffing_snapshot(RawTables(spark, root).pbj_staffing)


def latest_provider_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Provider rows of the latest snapshot per facility."""
    return S.latest_provider_snapshot(RawTables(spark, root).provider_info)


def raw_load_history(spark: SparkSession, root: str) -> DataFrame:
    """Files loaded into the staffing table in the hour before its newest load."""
    return S.load_history(RawTables(spark, root).pbj_staffing, hours=1)


def _metrics(t: RawTables) -> DataFrame:
    return D.facility_metrics_monthly(t.pbj_staffing, t.provider_info, t.quality_claims)


def facility_metrics_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Draft facility-month metrics with claims outcomes."""
    return _metrics(RawTables(spark, root))


def staffing_calculations(spark: SparkSession, root: str) -> DataFrame:
    """Draft facility-month staffing against a state mean computed from the data."""
    return D.staffing_calculations(_metrics(RawTables(spark, root)))


def draft_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Draft facility-month quality score and tier."""
    t = RawTables(spark, root)
    return D.draft_quality_scores(_metrics(t), t.penalties)
