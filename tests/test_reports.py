"""Report jobs against their DuckDB reference SQL, on the sample and the odd tables."""

import pytest

from carewatch.operators import reports as R
from carewatch.plans import reports as P
from tests.compare import assert_same, duck

NAMES = [
    "risk_distribution", "state_staffing_recent", "quality_distribution", "staffing_model_recent", "overview_kpis",
    "staffing_kpis", "staffing_trend", "benchmark_distribution", "staffing_by_state", "staffing_top_bottom",
    "quality_kpis", "staffing_quality_matrix", "rating_distribution", "quality_tier_stats", "workforce_kpis",
    "staffing_model_latest", "staffing_model_trend", "workforce_trend", "workforce_by_state", "staffing_model_stats",
    "workforce_top", "risk_slice", "risk_kpis", "risk_breakdowns", "top_risk_facilities", "risk_by_state",
    "risk_category_stats", "facility_directory", "facility_profile", "staffing_history", "workforce_history",
    "facility_risk_checklist",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_report_matches_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    sql = getattr(R, name.upper() + "_SQL")
    assert_same(getattr(P, name)(spark, root), duck(root), sql)


@pytest.mark.parametrize("name", ["critical_high_extract", "report_states"])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_extra_reports_match_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    assert_same(getattr(P, name)(spark, root), duck(root), getattr(R, name.upper() + "_SQL"))
