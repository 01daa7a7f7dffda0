"""Staging models: typed, renamed projections of the raw tables.

Each function is a narrow ``select`` over one raw table, so Catalyst prunes
every other column from the Parquet scan.  Daily staffing also drops
zero-census days and derives the role totals (NULL hours count as 0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _z(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0.0))


def rn_hours(suffix: str = "") -> Column:
    """Director of nursing + RN admin + RN direct hours (NULL as 0)."""
    return _z(f"hrs_rndon{suffix}") + _z(f"hrs_rnadmin{suffix}") + _z(f"hrs_rn{suffix}")


def lpn_hours(suffix: str = "") -> Column:
    """LPN admin + LPN direct hours (NULL as 0)."""
    return _z(f"hrs_lpnadmin{suffix}") + _z(f"hrs_lpn{suffix}")


def nursing_hours(suffix: str = "") -> Column:
    """RN + LPN + nurse-aide hours; trainee and medication-aide hours enter no total."""
    return rn_hours(suffix) + lpn_hours(suffix) + _z(f"hrs_cna{suffix}")


def stg_pbj_staffing(raw: DataFrame) -> DataFrame:
    """Daily staffing with census > 0, renamed, with role and workforce totals."""
    renames = {
        "provnum": "facility_id", "provname": "facility_name", "state": "state", "city": "city",
        "county_name": "county_name", "workdate": "work_date", "cy_qtr": "calendar_quarter",
        "mdscensus": "daily_census",
    }
    roles = {
        "rndon": "rn_don", "rnadmin": "rn_admin", "rn": "rn_direct", "lpnadmin": "lpn_admin",
        "lpn": "lpn_direct", "cna": "cna", "natrn": "na_training", "medaide": "med_aide",
    }
    cols = [F.col(k).alias(v) for k, v in renames.items()]
    for code, name in roles.items():
        cols += [
            F.col(f"hrs_{code}").alias(f"{name}_hours"),
            F.col(f"hrs_{code}_emp").alias(f"{name}_employee_hours"),
            F.col(f"hrs_{code}_ctr").alias(f"{name}_contractor_hours"),
        ]
    cols += [
        rn_hours().alias("total_rn_hours"),
        rn_hours("_emp").alias("total_rn_employee_hours"),
        rn_hours("_ctr").alias("total_rn_contractor_hours"),
        lpn_hours().alias("total_lpn_hours"),
        lpn_hours("_emp").alias("total_lpn_employee_hours"),
        lpn_hours("_ctr").alias("total_lpn_contractor_hours"),
        nursing_hours().alias("total_nursing_hours"),
        nursing_hours("_emp").alias("total_employee_hours"),
        nursing_hours("_ctr").alias("total_contractor_hours"),
        F.col("_load_time"),
        F.col("_source_file"),
    ]
    return raw.where(F.col("mdscensus") > 0).select(*cols)


def stg_provider_info(raw: DataFrame) -> DataFrame:
    """Facility dimension: identity, beds, ratings, reported staffing, turnover, penalties."""
    return raw.select(
        F.col("ccn").alias("facility_id"),
        F.col("provider_name").alias("facility_name"),
        F.col("provider_address").alias("address"),
        F.col("city_town").alias("city"),
        "state",
        "zip_code",
        "ownership_type",
        F.col("number_of_certified_beds").alias("certified_beds"),
        F.col("average_number_of_residents_per_day").alias("avg_daily_census"),
        "provider_type",
        "overall_rating",
        "health_inspection_rating",
        F.col("qm_rating").alias("quality_measure_rating"),
        "staffing_rating",
        F.col("reported_total_nurse_staffing_hours_per_resident_per_day").alias("reported_total_nursing_hprd"),
        F.col("reported_rn_staffing_hours_per_resident_per_day").alias("reported_rn_hprd"),
        F.col("reported_lpn_staffing_hours_per_resident_per_day").alias("reported_lpn_hprd"),
        F.col("reported_nurse_aide_staffing_hours_per_resident_per_day").alias("reported_cna_hprd"),
        F.col("total_nursing_staff_turnover").alias("total_nurse_turnover_pct"),
        F.col("registered_nurse_turnover").alias("rn_turnover_pct"),
        F.col("number_of_administrators_who_have_left_the_nursing_home").alias("admin_turnover_count"),
        "number_of_fines",
        F.col("total_amount_of_fines_in_dollars").alias("total_fines_amount"),
        "number_of_payment_denials",
        "total_number_of_penalties",
        "total_weighted_health_survey_score",
        "number_of_substantiated_complaints",
        "latitude",
        "longitude",
        "processing_date",
        "_load_time",
    )


# Claims measure codes and the outcome columns they feed.
CLAIM_MEASURES = {
    521: "readmission_rate_short_stay",
    522: "ed_visit_rate_short_stay",
    551: "hospitalization_rate_long_stay",
    552: "ed_visit_rate_long_stay",
}


def stg_quality_claims(raw: DataFrame) -> DataFrame:
    """Claims outcomes pivoted to one row per (facility, processing date).

    A conditional ``max`` per code is a single hash aggregate with map-side
    partial aggregation, cheaper than ``pivot`` (which first collects the
    distinct codes).
    """
    return raw.groupBy(F.col("ccn").alias("facility_id"), "processing_date").agg(
        *[
            F.max(F.when(F.col("measure_code") == code, F.col("adjusted_score"))).alias(name)
            for code, name in CLAIM_MEASURES.items()
        ]
    )


def stg_vbp_performance(raw: DataFrame) -> DataFrame:
    """Value-based purchasing results: ranking, scores, multiplier and readmission rates."""
    return raw.select(
        F.col("ccn").alias("facility_id"),
        F.col("provider_name").alias("facility_name"),
        "state",
        F.col("snf_vbp_program_ranking").alias("vbp_ranking"),
        "achievement_score",
        "improvement_score",
        "performance_score",
        "incentive_payment_multiplier",
        F.col("baseline_period_fy2019_rsrr").alias("baseline_readmission_rate"),
        F.col("performance_period_fy2022_rsrr").alias("performance_readmission_rate"),
        "_load_time",
    )


def stg_state_averages(raw: DataFrame) -> DataFrame:
    """State (and NATION) benchmarks: staffing, turnover and fine averages."""
    return raw.select(
        F.col("state_or_nation").alias("state"),
        F.col("reported_total_nurse_staffing_hours_per_resident_per_day").alias("avg_total_nursing_hprd"),
        F.col("reported_rn_staffing_hours_per_resident_per_day").alias("avg_rn_hprd"),
        F.col("reported_lpn_staffing_hours_per_resident_per_day").alias("avg_lpn_hprd"),
        F.col("reported_nurse_aide_staffing_hours_per_resident_per_day").alias("avg_cna_hprd"),
        F.col("total_nursing_staff_turnover").alias("avg_total_turnover_pct"),
        F.col("registered_nurse_turnover").alias("avg_rn_turnover_pct"),
        F.col("number_of_fines").alias("avg_fines_count"),
        F.col("fine_amount_in_dollars").alias("avg_fine_amount"),
        "processing_date",
        "_load_time",
    )


def stg_penalties(raw: DataFrame) -> DataFrame:
    """Penalties: date, type, fine and payment-denial terms."""
    return raw.select(
        F.col("ccn").alias("facility_id"),
        F.col("provider_name").alias("facility_name"),
        "state",
        "penalty_date",
        "penalty_type",
        "fine_amount",
        "payment_denial_start_date",
        "payment_denial_length_in_days",
        "processing_date",
        "_load_time",
    )


def stg_survey_summary(raw: DataFrame) -> DataFrame:
    """Inspections: cycle, dates, deficiency totals and four category counts."""
    return raw.select(
        F.col("ccn").alias("facility_id"),
        "inspection_cycle",
        "health_survey_date",
        "fire_safety_survey_date",
        "total_number_of_health_deficiencies",
        "total_number_of_fire_safety_deficiencies",
        F.col("count_of_abuse_neglect_and_exploitation_deficiencies").alias("abuse_neglect_deficiencies"),
        F.col("count_of_quality_of_life_and_care_deficiencies").alias("quality_of_life_deficiencies"),
        F.col("count_of_nursing_and_physician_services_deficiencies").alias("nursing_services_deficiencies"),
        F.col("count_of_infection_control_deficiencies").alias("infection_control_deficiencies"),
        "processing_date",
        "_load_time",
    )


def stg_ownership(raw: DataFrame) -> DataFrame:
    """Ownership: role, type, name, percentage and association text."""
    return raw.select(
        F.col("ccn").alias("facility_id"),
        F.col("provider_name").alias("facility_name"),
        F.col("role_played_by_owner_or_manager_in_facility").alias("owner_role"),
        "owner_type",
        "owner_name",
        "ownership_percentage",
        "association_date",
        "processing_date",
        "_load_time",
    )


def staging_models(t) -> dict[str, DataFrame]:
    """The eight staging results of a :class:`carewatch.sources.raw.RawTables`, by model name."""
    return {
        "stg_pbj_staffing": stg_pbj_staffing(t.pbj_staffing),
        "stg_provider_info": stg_provider_info(t.provider_info),
        "stg_quality_claims": stg_quality_claims(t.quality_claims),
        "stg_penalties": stg_penalties(t.penalties),
        "stg_survey_summary": stg_survey_summary(t.survey_summary),
        "stg_vbp_performance": stg_vbp_performance(t.vbp_performance),
        "stg_state_averages": stg_state_averages(t.state_averages),
        "stg_ownership": stg_ownership(t.ownership),
    }
