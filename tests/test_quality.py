"""Checks, snapshots, load history and draft models."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from carewatch.operators import drafts as D
from carewatch.operators import snapshots as S
from carewatch.plans import quality as P
from tests.compare import assert_same, duck

SQL_CASES = [
    ("latest_staffing_snapshot", S.LATEST_STAFFING_SNAPSHOT_SQL),
    ("latest_provider_snapshot", S.LATEST_PROVIDER_SNAPSHOT_SQL),
    ("raw_load_history", S.RAW_LOAD_HISTORY_SQL),
    ("facility_metrics_monthly", D.FACILITY_METRICS_MONTHLY_SQL),
    ("staffing_calculations", D.STAFFING_CALCULATIONS_SQL),
    ("draft_quality_scores", D.DRAFT_QUALITY_SCORES_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    assert_same(getattr(P, name)(spark, root), duck(root), sql)


def test_suite_reports_all_fifty_checks(spark, small_root):
    report = P.data_quality_suite(spark, small_root)
    rows = report.collect()
    assert len(rows) == 50
    assert {r["model"] for r in rows} >= {"stg_pbj_staffing", "mart_high_risk_facilities"}
    assert all(r["passed"] == (r["failures"] == 0) for r in rows)


def test_snapshot_keeps_ties_and_null_keys(spark):
    df = spark.createDataFrame(
        [("1", "2024-01-01", "a", "a_1", "2024-01-01"), ("1", "2024-01-01", "b", "b_1", "2024-02-01"),
         ("1", "2024-01-01", "b", "b_1", "2024-02-01"), ("1", None, "a", "a_2", "2024-01-01")],
        "provnum string, workdate string, _source_file string, _load_id string, load_dt string",
    ).withColumn("workdate", F.to_date("workdate")).withColumn("load_dt", F.to_date("load_dt"))
    got = sorted(tuple(r) for r in S.latest_staffing_snapshot(df).select("provnum", "_load_id").collect())
    assert got == [("1", "a_2"), ("1", "b_1"), ("1", "b_1")]


def test_only_keys_with_several_rows_are_compared_again(spark):
    rows = [("once", 1, 1, "b"), ("once", 1, 1, "b"), ("null", 1, None, None), ("null", 1, None, None),
            ("late", 1, None, "z"), ("late", 1, 1, None), ("late", 1, 1, "a"), ("late", 1, 1, "a"),
            (None, None, 1, "a"), (None, None, 2, "a"), (None, 1, 1, "a")]
    df = spark.createDataFrame(rows, "k string, l int, day int, file string")
    several = S.keys_with_several_rows(df, ["k", "l"], ["day", "file"]).collect()
    newest = {("once", 1): (1, "b"), ("null", 1): (None, None), ("late", 1): (1, "a"), (None, None): (2, "a")}
    assert {(r.k, r.l): tuple(r._newest) for r in several} == newest
    older = [("late", 1, None, "z"), ("late", 1, 1, None), (None, None, 1, "a")]
    kept = [tuple(r) for r in S.latest_snapshot(df, ["k", "l"], ["day", "file"]).collect()]
    assert Counter(kept) == Counter(rows) - Counter(older)
