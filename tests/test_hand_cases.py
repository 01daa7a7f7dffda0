"""Hand-computed cases: one made-up facility through all five marts, and threshold and NULL edge cases.

All rows here are invented for the test.  Expected values were worked out by
hand from the model rules, not by running either implementation.
"""

import datetime as dt
import decimal

import pytest

from carewatch.operators import marts as M
from carewatch.operators import models as N
from carewatch.operators import reports as R
from carewatch.sources.schemas import RAW_DDL

LINEAGE = ", _load_time timestamp_ntz, _source_file string, _load_id string, load_dt date"


def table(spark, name, rows):
    schema = RAW_DDL[name] + LINEAGE
    cols = [part.strip().split(" ")[0] for part in spark.createDataFrame([], schema).columns]
    full = []
    for n, r in enumerate(rows):
        base = {c: None for c in cols}
        base.update({"_load_time": dt.datetime(2025, 1, 1), "_source_file": f"f/{name}.csv", "_load_id": f"{name}_{n}",
                     "load_dt": dt.date(2025, 1, 1)})
        base.update(r)
        full.append([base[c] for c in cols])
    return spark.createDataFrame(full, schema)


def staffing_day(provnum, day, census, don=None, rn=None, lpn=None, cna=None, cna_ctr=None, medaide=None):
    def f(x):
        return None if x is None else float(x)

    don, rn, lpn, cna, cna_ctr, medaide = map(f, (don, rn, lpn, cna, cna_ctr, medaide))
    row = {"provnum": provnum, "workdate": dt.date.fromisoformat(day), "mdscensus": census, "hrs_rndon": don,
           "hrs_rn": rn, "hrs_lpn": lpn, "hrs_cna": cna, "hrs_cna_ctr": cna_ctr, "hrs_medaide": medaide,
           "hrs_rndon_emp": don, "hrs_rn_emp": rn, "hrs_lpn_emp": lpn}
    if cna is not None:
        row["hrs_cna_emp"] = cna - (cna_ctr or 0)
    return row


@pytest.fixture(scope="module")
def facility(spark):
    pbj = table(spark, "pbj_staffing", [
        staffing_day("015009", "2024-04-01", 50, 8, 17, 50, 125, 0, 10),
        staffing_day("015009", "2024-04-02", 80, 8, 32, 80, 160, 70, 10),
        staffing_day("015009", "2024-04-03", 90, 8, 37, 90, 135, 80, 10),
        staffing_day("015009", "2024-04-04", 0, 8, 0, 0, 0, 0, 0),
        staffing_day("099999", "2024-04-01", 50, 8, 17, 50, 125, 0, 10),  # no provider row
    ])
    provider = table(spark, "provider_info", [{
        "ccn": "015009", "provider_name": "Made-up Care", "state": "AL", "ownership_type": "For profit",
        "number_of_certified_beds": 100, "overall_rating": 2, "health_inspection_rating": 2, "qm_rating": 3,
        "staffing_rating": 1, "reported_total_nurse_staffing_hours_per_resident_per_day": 3.1,
        "total_nursing_staff_turnover": 61.0,
    }])
    states = table(spark, "state_averages", [{
        "state_or_nation": "AL", "reported_total_nurse_staffing_hours_per_resident_per_day": 4.0,
        "total_nursing_staff_turnover": 50.0,
    }])
    claims = table(spark, "quality_claims", [{"ccn": "015009", "measure_code": 521, "adjusted_score": 25.0}])
    penalties = table(spark, "penalties", [
        {"ccn": "015009", "fine_amount": decimal.Decimal("1000.00")},
        {"ccn": "015009", "fine_amount": decimal.Decimal("500.00")},
        {"ccn": "015009", "penalty_type": "Payment Denial"},
    ])
    surveys = table(spark, "survey_summary", [
        {"ccn": "015009", "total_number_of_health_deficiencies": 25,
         "count_of_abuse_neglect_and_exploitation_deficiencies": 0},
    ])
    quality = N.facility_quality_scores(provider, claims, penalties, surveys)
    return {
        "m01": M.staffing_ratios_monthly(pbj, provider, states).collect(),
        "m02": M.staffing_vs_occupancy(pbj, provider).collect(),
        "m03": M.staffing_vs_quality(quality).collect(),
        "m04": M.employee_vs_contractor_monthly(pbj, provider).collect(),
        "m05": M.high_risk_facilities(quality, states).collect(),
    }


def test_monthly_staffing_ratios(facility):
    (r,) = facility["m01"]
    assert r.facility_id == "015009" and r.days_reported == 3 and r.total_nursing_hours == pytest.approx(750)
    assert r.avg_total_nursing_hprd == pytest.approx(3.5)
    assert (r.avg_rn_hprd, r.avg_lpn_hprd, r.avg_cna_hprd) == pytest.approx((0.5, 1.0, 2.0))
    assert r.variance_from_state_avg == pytest.approx(-0.5)
    assert r.benchmark_category == "Significantly Below Benchmark"


def test_staffing_vs_occupancy(facility):
    (r,) = facility["m02"]
    assert r.avg_occupancy_pct == pytest.approx(73.3333333, rel=1e-6)
    assert (r.min_occupancy_pct, r.max_occupancy_pct) == (50.0, 90.0)
    assert r.occupancy_volatility == pytest.approx(20.8166, rel=1e-4)
    assert r.nursing_hprd_volatility == pytest.approx(0.5)
    assert r.staffing_occupancy_correlation == pytest.approx(-0.9608, rel=1e-3)
    assert (r.days_low_occupancy, r.days_medium_occupancy, r.days_high_occupancy) == (1, 1, 1)
    assert r.staffing_flexibility == "Low Flexibility"
    assert r.occupancy_utilization_category == "Medium Utilization"


def test_staffing_vs_quality(facility):
    (r,) = facility["m03"]
    assert r.composite_quality_score == 54.0
    assert r.total_fines == decimal.Decimal("1500.00") and r.total_penalties == 3
    assert r.quality_tier == "Low Quality"
    assert r.staffing_quality_category == "Low Staffing, Low Quality"


def test_employee_vs_contractor(facility):
    (r,) = facility["m04"]
    assert (r.total_employee_hours, r.total_contractor_hours) == pytest.approx((600, 150))
    assert (r.employee_pct, r.contractor_pct) == pytest.approx((80, 20))
    assert r.staffing_model == "Primarily Employee"
    assert r.estimated_cost_equivalent_hours == pytest.approx(862.5)


def test_high_risk(facility):
    (r,) = facility["m05"]
    flags = (r.risk_low_staffing, r.risk_high_turnover, r.risk_low_rating, r.risk_high_penalties,
             r.risk_high_readmissions, r.risk_abuse_deficiencies)
    assert flags == (1, 1, 1, 1, 0, 0)
    assert (r.total_risk_score, r.risk_category, r.intervention_priority) == (4, "Critical Risk", 1)


def test_edge_cases(spark):
    provider = table(spark, "provider_info", [
        {"ccn": "000001", "state": "ZZ", "reported_total_nurse_staffing_hours_per_resident_per_day": 5.0,
         "number_of_certified_beds": 0, "total_nursing_staff_turnover": 99.0},
        {"ccn": "000002", "state": "AL", "overall_rating": 5, "health_inspection_rating": 5, "qm_rating": 5,
         "staffing_rating": 5, "number_of_certified_beds": 100},
        {"ccn": "000003", "state": "AL", "number_of_certified_beds": 100},
        {"ccn": "000004", "state": "AL", "number_of_certified_beds": 100},
        {"ccn": "000005", "state": "AL", "number_of_certified_beds": 100},
    ])
    states = table(spark, "state_averages", [{"state_or_nation": "AL",
                                              "reported_total_nurse_staffing_hours_per_resident_per_day": 4.0}])
    penalties = table(spark, "penalties", [{"ccn": "000003"} for _ in range(11)])
    surveys = table(spark, "survey_summary", [
        {"ccn": "000002", "total_number_of_health_deficiencies": 2},
        {"ccn": "000003", "total_number_of_health_deficiencies": 30},
    ])
    claims = table(spark, "quality_claims", [])
    quality = {r.facility_id: r for r in N.facility_quality_scores(provider, claims, penalties, surveys).collect()}
    # No claims, penalties or surveys: kept with zero counts and NULL outcomes; all ratings NULL: Very Low Quality.
    q1 = quality["000001"]
    assert (q1.total_penalties, q1.health_deficiencies, q1.readmission_rate_short_stay) == (0, 0, None)
    assert q1.quality_tier == "Very Low Quality" and q1.composite_quality_score == 0.0
    assert quality["000002"].composite_quality_score == 198.0
    assert quality["000003"].composite_quality_score == -40.0
    quads = {r.facility_id: r.staffing_quality_category for r in M.staffing_vs_quality(
        N.facility_quality_scores(provider, claims, penalties, surveys)).collect()}
    assert quads["000001"] == "Low Staffing, Low Quality"
    risk = {r.facility_id: r for r in M.high_risk_facilities(
        N.facility_quality_scores(provider, claims, penalties, surveys), states).collect()}
    # A state without a benchmark raises no staffing or turnover flag; a NULL rating raises no rating flag.
    assert (risk["000001"].risk_low_staffing, risk["000001"].risk_high_turnover, risk["000001"].risk_low_rating) == (0, 0, 0)
    sliced = R.quality_slice(M.staffing_vs_quality(N.facility_quality_scores(provider, claims, penalties, surveys)))
    assert {r.facility_id: r.overall_rating for r in sliced.collect()}["000001"] == 1

    pbj = table(spark, "pbj_staffing", [
        staffing_day("000001", "2024-05-01", 60, rn=60.0),                    # beds 0: no occupancy
        staffing_day("000002", "2024-05-01", 70, rn=70.0, cna=100, cna_ctr=10),  # occupancy exactly 70
        staffing_day("000002", "2024-05-02", 85, rn=85.0, cna=100, cna_ctr=15),  # exactly 85
        staffing_day("000003", "2024-05-01", 85, rn=85.0),
        staffing_day("000003", "2024-06-01", 10),                              # no hours at all
        staffing_day("000004", "2024-05-01", 50, rn=50.0),                     # constant census
        staffing_day("000004", "2024-05-02", 50, rn=100.0),
        staffing_day("000005", "2024-05-01", 40, rn=40.0),                     # a single day
    ])
    occ = {r.facility_id: r for r in M.staffing_vs_occupancy(pbj, provider).collect()}
    assert occ["000001"].avg_occupancy_pct is None
    assert (occ["000001"].days_low_occupancy, occ["000001"].days_medium_occupancy,
            occ["000001"].days_high_occupancy) == (0, 0, 0)
    assert occ["000001"].occupancy_utilization_category == "Low Utilization"
    assert occ["000002"].days_medium_occupancy == 2
    assert occ["000004"].staffing_occupancy_correlation is None
    assert occ["000005"].staffing_occupancy_correlation is None
    assert occ["000005"].nursing_hprd_volatility is None
    daily = {(r.facility_id, r.work_date): r for r in N.staffing_daily(pbj, provider).collect()}
    assert daily[("000003", dt.date(2024, 6, 1))].contractor_pct is None
    work = {(r.facility_id, r.month): r for r in M.employee_vs_contractor_monthly(pbj, provider).collect()}
    june = work[("000003", dt.date(2024, 6, 1))]
    assert (june.employee_pct, june.contractor_pct, june.staffing_model) == (0.0, 0.0, "Employee Only")
    ratios = {r.facility_id: r for r in M.staffing_ratios_monthly(pbj, provider, states).collect()}
    assert ratios["000001"].variance_from_state_avg is None
    assert ratios["000001"].benchmark_category == "Significantly Below Benchmark"


def test_threshold_labels(spark):
    from pyspark.sql import functions as F

    from carewatch.functions import labels as L

    df = spark.createDataFrame([(10.0,), (25.0,), (50.0,), (9.999,), (85.0,)], "v double")
    models = [r[0] for r in df.select(L.staffing_model(F.col("v"))).collect()]
    assert models == ["Primarily Employee", "Mixed Model", "Contractor Dependent", "Employee Only", "Contractor Dependent"]
    assert df.where(F.col("v") == 85.0).select(L.occupancy_utilization(F.col("v"))).first()[0] == "High Utilization"
