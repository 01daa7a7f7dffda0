"""Models and marts against their DuckDB reference SQL, on the sample and the odd tables."""

import pytest

from carewatch.operators import marts as M
from carewatch.operators import models as N
from carewatch.plans import models as P
from tests.compare import assert_same, duck

CASES = [
    (P.staffing_daily, N.STAFFING_DAILY_SQL),
    (P.quality_claims_wide, N.QUALITY_CLAIMS_WIDE_SQL),
    (P.penalty_rollup, N.PENALTY_ROLLUP_SQL),
    (P.survey_rollup, N.SURVEY_ROLLUP_SQL),
    (P.facility_quality_scores, N.FACILITY_QUALITY_SCORES_SQL),
    (P.staffing_ratios_monthly, M.STAFFING_RATIOS_MONTHLY_SQL),
    (P.staffing_vs_occupancy, M.STAFFING_VS_OCCUPANCY_SQL),
    (P.staffing_vs_quality, M.STAFFING_VS_QUALITY_SQL),
    (P.employee_vs_contractor_monthly, M.EMPLOYEE_VS_CONTRACTOR_MONTHLY_SQL),
    (P.high_risk_facilities, M.HIGH_RISK_FACILITIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_model_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)
