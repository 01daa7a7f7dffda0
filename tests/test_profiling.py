"""Profiling jobs against their DuckDB reference SQL, on the sample and the odd tables."""

import pytest

from carewatch.operators import profiling as R
from carewatch.plans import profiling as P
from tests.compare import assert_same, duck

NAMES = [
    "table_row_counts", "load_audit", "state_benchmark_lookup", "measure_distribution", "fines_by_type",
    "top_fined_facilities", "fines_by_state", "provider_overview", "five_star_facilities", "surveys_by_cycle",
    "deficiency_categories", "most_deficient_facilities", "owners_by_type", "most_owners", "ownership_concentration",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_profiling_matches_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    sql = getattr(R, name.upper() + "_SQL")
    assert_same(getattr(P, name)(spark, root), duck(root), sql)
