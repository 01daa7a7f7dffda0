"""Contractor premiums, quartiles among similar facilities, quarterly segments, ownership networks and delivery profiles."""

import pytest

from carewatch.operators import analyses as A
from carewatch.operators import marts as M
from carewatch.operators import networks as O
from carewatch.operators import norms as S
from carewatch.plans import analyses as P
from carewatch.plans import profiling as R
from carewatch.sources.raw import RAW_TABLES
from tests.compare import assert_same, duck

CASES = [
    (P.ownership_networks, O.OWNERSHIP_NETWORKS_SQL),
    (P.contractor_premium_trend, M.CONTRACTOR_PREMIUM_TREND_SQL),
    (P.staffing_quartiles_within_groups, S.STAFFING_QUARTILES_WITHIN_GROUPS_SQL),
    (P.staffing_by_segment_quarterly, A.STAFFING_BY_SEGMENT_QUARTERLY_SQL),
    (P.staffing_by_segment, A.STAFFING_BY_SEGMENT_SQL),
]


def test_networks_follow_chains_of_majority_owners(spark):
    # Made-up owners.  Facilities 1 to 9 form a chain: each shares an owner with the next.
    chain = [(f"{i}", "Corporation", f"Owner {k}", " 50% ") for i in range(1, 10) for k in (i, i + 1)]
    others = [
        ("10", "Corporation", "Owner 1", "49.9%"), ("10", "Individual", "Owner 1", "100%"), ("11", None, "Owner 1", "100%"),
        ("11", "Corporation", None, "100%"), ("12", "Corporation", "owner 1", "75.5%"), ("12", "Corporation", "Owner 1", "NO PERCENTAGE PROVIDED"),
    ]
    rows = spark.createDataFrame(chain + others + chain[:3], "ccn string, owner_type string, owner_name string, ownership_percentage string")
    found = {r[0]: tuple(r)[1:] for r in O.ownership_networks(rows).collect()}
    assert found == {str(i): ("1", 9, 10) for i in range(1, 10)} | {"10": ("10", 1, 0), "11": ("11", 1, 0), "12": ("12", 1, 1)}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_root", "odd_root"])
def test_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql, rel=1e-7, abs_=1e-6)


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_delivery_profile_equals_plain_counts(spark, request, which):
    root = request.getfixturevalue(which)
    con, seen = duck(root), {}
    for row in R.delivery_profile(spark, root).collect():
        seen.setdefault((row["raw_table"], row["column_name"]), []).append(row)
    assert {t for t, _ in seen} == set(RAW_TABLES)
    for (table, column), rows in seen.items():
        kind = con.execute(f'SELECT typeof("{column}") FROM {table} LIMIT 1').fetchone()[0]
        numeric = kind.startswith(("INT", "BIGINT", "SMALLINT", "DOUBLE", "FLOAT", "DECIMAL"))
        mean = f'avg("{column}")' if numeric else "NULL"
        expected = con.execute(f'SELECT load_dt, count(*), 100 - count("{column}") * 100.0 / count(*), {mean}, count(DISTINCT "{column}") FROM {table} GROUP BY 1 ORDER BY 1').fetchall()
        before = (None, None)
        for row, (day, n, missing, average, distinct) in zip(sorted(rows, key=lambda r: r["load_dt"]), expected, strict=True):
            assert (row["load_dt"], row["row_count"]) == (day, n)
            assert row["null_pct"] == pytest.approx(missing, abs=1e-9) and row["mean_value"] == pytest.approx(None if average is None else float(average))
            assert (row["previous_null_pct"], row["previous_mean_value"]) == before
            assert abs(row["distinct_values"] - distinct) <= 0.1 * distinct
            before = (row["null_pct"], row["mean_value"])
