"""Plan properties: pruned and filtered scans, partial aggregation, broadcast state tables, no Python in models."""

import contextlib
import io

import pytest

from carewatch.operators import marts as M
from carewatch.operators import models as N
from carewatch.plans import profiling as PR
from carewatch.plans import reports as RP
from carewatch.sources.raw import RawTables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def tables(spark, small_root):
    return RawTables(spark, small_root)


def _marts(t):
    return M.build_marts(t)


def test_models_marts_and_reports_run_without_python(spark, small_root, tables):
    frames = list(_marts(tables).values()) + [
        N.staffing_daily(tables.pbj_staffing, tables.provider_info),
        RP.overview_kpis(spark, small_root),
        RP.risk_breakdowns(spark, small_root),
        RP.staffing_top_bottom(spark, small_root),
        PR.deficiency_categories(spark, small_root),
    ]
    for df in frames:
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES), text[:2000]


def test_staffing_scan_is_pruned_and_filtered(tables):
    text = plan_text(M.staffing_ratios_monthly(tables.pbj_staffing, tables.provider_info, tables.state_averages))
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema: struct<provnum")][0]
    assert "hrs_natrn" not in scan and "county_fips" not in scan and "_load_id" not in scan
    assert "GreaterThan(mdscensus,0)" in text


def test_staffing_is_partially_aggregated_before_its_shuffle(tables):
    text = plan_text(M.facility_month_sums(tables.pbj_staffing))
    assert "partial_sum" in text and "partial_count" in text


def test_state_benchmarks_are_broadcast(tables):
    text = plan_text(M.high_risk_facilities(
        N.facility_quality_scores(tables.provider_info, tables.quality_claims, tables.penalties,
                                  tables.survey_summary),
        tables.state_averages,
    ))
    assert "BroadcastExchange" in text


def test_top_k_is_a_bounded_take(spark, small_root):
    text = plan_text(PR.top_fined_facilities(spark, small_root))
    assert "TakeOrderedAndProject" in text
