"""Delivery-aware views of the append-only raw tables.

Raw tables only grow: a re-sent delivery adds rows next to the earlier ones.
:func:`latest_snapshot` keeps, per key, every row of the latest delivery (ties
kept).  :func:`load_history` lists
what was loaded into a table during a trailing window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewatch.functions.times import ntz_literal


def keys_with_several_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keys that more than one row has, and the greatest values of the ``order`` columns as the struct ``_newest``."""
    return df.groupBy(*keys).agg(F.max(F.struct(*order)).alias("_newest"), F.count("*").alias("_rows")).where("_rows > 1").drop("_rows")


def latest_snapshot(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Rows whose ``order`` columns equal their key's greatest values; tied rows all stay.

    ``order`` columns compare descending, in the order given, with NULL
    lowest.  The greatest value per key is a ``max`` over a struct -- an
    aggregate that combines map-side, so a key holding a large share of the
    rows does not sort in one task.  A key's only row is its latest, so only keys
    with several rows are shuffled again, for an anti join (NULL matches NULL)
    whose skewed partitions adaptive execution splits.  NULL key
    values group together, as in ``GROUP BY``.
    """
    several = keys_with_several_rows(df, keys, order).withColumnsRenamed({k: f"_k_{k}" for k in keys})
    older = F.struct(*[df[c] for c in order]) != several["_newest"]
    for k in keys:
        older = older & df[k].eqNullSafe(several[f"_k_{k}"])
    return df.join(several, older, "left_anti")


def latest_staffing_snapshot(pbj: DataFrame) -> DataFrame:
    """Per (provnum, workdate) the rows of the latest delivery (load date, then file)."""
    kept = latest_snapshot(
        pbj.select("provnum", "workdate", "_source_file", "_load_id", "load_dt"),
        ["provnum", "workdate"],
        ["load_dt", "_source_file"],
    )
    return kept.select("provnum", "workdate", "_source_file", "_load_id")


def latest_provider_snapshot(provider: DataFrame) -> DataFrame:
    """Per ccn the rows of the latest snapshot (processing date, load date, file)."""
    kept = latest_snapshot(
        provider.select("ccn", "processing_date", "_source_file", "_load_id", "load_dt"),
        ["ccn"],
        ["processing_date", "load_dt", "_source_file"],
    )
    return kept.select("ccn", "processing_date", "_source_file", "_load_id")


def load_history(raw: DataFrame, hours: float = 1, as_of: dt.datetime | Column | None = None) -> DataFrame:
    """Files loaded into ``raw`` in the ``hours`` up to ``as_of`` (default: its newest load), inclusive."""
    if as_of is None:
        end = raw.select(F.max("_load_time")).scalar()
    elif isinstance(as_of, Column):
        end = as_of
    else:
        end = ntz_literal(as_of)
    start = end - F.make_dt_interval(secs=F.lit(float(hours * 3600)))
    window = raw.where((F.col("_load_time") >= start) & (F.col("_load_time") <= end))
    return window.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.min("_load_time").alias("first_load_time"),
        F.max("_load_time").alias("last_load_time"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
# ---------------------------------------------------------------------------

LATEST_STAFFING_SNAPSHOT_SQL = """
SELECT provnum, workdate, _source_file, _load_id FROM pbj_staffing
QUALIFY RANK() OVER (PARTITION BY provnum, workdate ORDER BY load_dt DESC, _source_file DESC) = 1"""

LATEST_PROVIDER_SNAPSHOT_SQL = """
SELECT ccn, processing_date, _source_file, _load_id FROM provider_info
QUALIFY RANK() OVER (PARTITION BY ccn ORDER BY processing_date DESC NULLS LAST, load_dt DESC, _source_file DESC) = 1"""

RAW_LOAD_HISTORY_SQL = """
SELECT _source_file, COUNT(*) AS rows_loaded, MIN(_load_time) AS first_load_time, MAX(_load_time) AS last_load_time
FROM pbj_staffing
WHERE _load_time BETWEEN (SELECT MAX(_load_time) FROM pbj_staffing) - INTERVAL 1 HOUR
                     AND (SELECT MAX(_load_time) FROM pbj_staffing)
GROUP BY _source_file"""
