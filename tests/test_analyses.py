"""Analysis jobs against their DuckDB reference SQL, and the approximate quantiles against brute force."""

import numpy as np
import pytest

from carewatch.operators import analyses as A
from carewatch.operators import models as N
from carewatch.plans import analyses as P
from tests.compare import assert_same, duck

NAMES = [
    "direct_care_hours", "top_throughput", "lowest_staffed", "contractor_share_by_role", "turnover_by_state",
    "readmission_rates", "approx_active_facilities", "occupancy_trend", "staffing_by_segment",
    "staffing_occupancy_fit", "occupancy_bands", "staffing_outliers", "staffing_quality_correlations",
    "staffing_quartiles", "contractor_correlations", "overtime_proxy", "weighted_risk_score", "best_performers",
    "state_percentiles",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_analysis_matches_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    sql = getattr(A, name.upper() + "_SQL")
    assert_same(getattr(P, name)(spark, root), duck(root), sql, rel=1e-7, abs_=1e-9)


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_approx_quantiles_within_rank_error(spark, request, which):
    root = request.getfixturevalue(which)
    got = P.approx_state_hprd_quantiles(spark, root).collect()
    con = duck(root)
    values = {}
    for state, v in con.execute(
        "WITH" + N.STAFFING_DAILY_CTE + " SELECT state, total_nursing_hprd FROM staffing_daily "
        "WHERE total_nursing_hprd IS NOT NULL"
    ).fetchall():
        values.setdefault(state, []).append(v)
    assert {r.state for r in got} == set(values)
    for r in got:
        vals = np.array(values[r.state])
        n = len(vals)
        assert r.n == n
        assert (vals <= r.value).sum() >= (r.q - 0.01) * n
        assert (vals >= r.value).sum() >= (1 - r.q - 0.01) * n


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_quarterly_occupancy_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(P.occupancy_trend_quarterly(spark, root), duck(root), A.OCCUPANCY_TREND_QUARTERLY_SQL, rel=1e-7)


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_owner_portfolios_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(P.owner_portfolios(spark, root), duck(root), A.OWNER_PORTFOLIOS_SQL, rel=1e-7)
