"""Profiling jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carewatch.operators import profiling as R
from carewatch.sources.raw import RAW_TABLES, RawTables


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each of the eight raw tables."""
    t = RawTables(spark, root)
    return R.table_row_counts({name: t.table(name) for name in RAW_TABLES})


def delivery_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every column of each raw delivery beside the delivery before."""
    t = RawTables(spark, root)
    return R.delivery_profile({name: t.table(name) for name in RAW_TABLES})


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Post-load audit of five raw tables."""
    t = RawTables(spark, root)
    return R.load_audit({name: t.table(name) for name in R.AUDIT_TABLES})


def state_benchmark_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Staffing and turnover benchmarks with their source file for NATION, CA, NY, TX and FL."""
    return R.state_benchmark_lookup(RawTables(spark, root).state_averages)


def measure_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows and mean adjusted score per claims measure."""
    return R.measure_distribution(RawTables(spark, root).quality_claims)


def fines_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Fined penalties per penalty type: count, total, mean and largest fine."""
    return R.fines_by_type(RawTables(spark, root).penalties)


def top_fined_facilities(spark: SparkSession, root: str) -> DataFrame:
    """Ten facilities with the largest total fines."""
    return R.top_fined_facilities(RawTables(spark, root).penalties)


def fines_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Fined penalties per state: count, facilities, total and mean fine."""
    return R.fines_by_state(RawTables(spark, root).penalties)


def provider_overview(spark: SparkSession, root: str) -> DataFrame:
    """One-row profile of the provider table."""
    return R.provider_overview(RawTables(spark, root).provider_info)


def five_star_facilities(spark: SparkSession, root: str) -> DataFrame:
    """Ten five-star provider records in id order."""
    return R.five_star_facilities(RawTables(spark, root).provider_info)


def surveys_by_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Per inspection cycle: surveys, facilities, mean deficiencies and date range."""
    return R.surveys_by_cycle(RawTables(spark, root).survey_summary)


def deficiency_categories(spark: SparkSession, root: str) -> DataFrame:
    """Total health deficiencies in ten labelled categories."""
    return R.deficiency_categories(RawTables(spark, root).survey_summary)


def most_deficient_facilities(spark: SparkSession, root: str) -> DataFrame:
    """Twenty facilities with the most health plus fire-safety deficiencies."""
    return R.most_deficient_facilities(RawTables(spark, root).survey_summary)


def owners_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Ownership records and facilities per owner type and per owner role."""
    return R.owners_by_type(RawTables(spark, root).ownership)


def most_owners(spark: SparkSession, root: str) -> DataFrame:
    """Twenty facilities with the most ownership records and their owner types."""
    return R.most_owners(RawTables(spark, root).ownership)


def ownership_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Facilities with at least five ownership records, split by owner kind."""
    return R.ownership_concentration(RawTables(spark, root).ownership)
