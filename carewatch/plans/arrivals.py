"""Notification jobs over the stored storage events (batch form of the streaming jobs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carewatch.operators import arrivals as E
from carewatch.sources.raw import RawTables


def filter_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """New CSV objects under the landing prefix, routed to their raw table."""
    return E.filter_arrivals(RawTables(spark, root).object_events)


def delivery_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per landing bucket and delivery date: all eight datasets present, found and missing."""
    return E.delivery_completeness(RawTables(spark, root).object_events)


def debounce_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Accepted arrivals after suppressing bursts within five minutes per object."""
    return E.debounce_arrivals(RawTables(spark, root).object_events)
