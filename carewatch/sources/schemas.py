"""Typed schemas of the eight raw tables, in delivered CSV column order.

Lineage columns (``_load_time``, ``_source_file``, ``_load_id``) and the
``load_dt`` partition column are added by the loader and are not listed here.
"""

from __future__ import annotations

import re

# Column DDL per raw table, in the order the delivered CSV files carry them.
RAW_DDL = {
    "pbj_staffing": (
        "provnum string, provname string, city string, state string, county_name string, county_fips string, "
        "cy_qtr string, workdate date, mdscensus bigint, hrs_rndon double, hrs_rndon_emp double, "
        "hrs_rndon_ctr double, hrs_rnadmin double, hrs_rnadmin_emp double, hrs_rnadmin_ctr double, "
        "hrs_rn double, hrs_rn_emp double, hrs_rn_ctr double, hrs_lpnadmin double, hrs_lpnadmin_emp double, "
        "hrs_lpnadmin_ctr double, hrs_lpn double, hrs_lpn_emp double, hrs_lpn_ctr double, hrs_cna double, "
        "hrs_cna_emp double, hrs_cna_ctr double, hrs_natrn double, hrs_natrn_emp double, hrs_natrn_ctr double, "
        "hrs_medaide double, hrs_medaide_emp double, hrs_medaide_ctr double"
    ),
    "vbp_performance": (
        "snf_vbp_program_ranking bigint, footnote_snf_vbp_program_ranking string, ccn string, "
        "provider_name string, provider_address string, city_town string, state string, zip_code string, "
        "baseline_period_fy2019_rsrr double, performance_period_fy2022_rsrr double, achievement_score double, "
        "improvement_score double, performance_score double, incentive_payment_multiplier double"
    ),
    "state_averages": (
        "state_or_nation string, cycle_1_total_number_of_health_deficiencies double, "
        "cycle_1_total_number_of_fire_safety_deficiencies double, average_number_of_residents_per_day double, "
        "reported_nurse_aide_staffing_hours_per_resident_per_day double, "
        "reported_lpn_staffing_hours_per_resident_per_day double, "
        "reported_rn_staffing_hours_per_resident_per_day double, "
        "reported_licensed_staffing_hours_per_resident_per_day double, "
        "reported_total_nurse_staffing_hours_per_resident_per_day double, total_nursing_staff_turnover double, "
        "registered_nurse_turnover double, number_of_administrators_who_have_left_the_nursing_home double, "
        "nursing_case_mix_index double, number_of_fines double, fine_amount_in_dollars double, "
        "pct_short_stay_residents_rehospitalized_after_admission double, "
        "number_of_hospitalizations_per_1000_long_stay_resident_days double, processing_date date"
    ),
    "quality_claims": (
        "ccn string, provider_name string, provider_address string, city_town string, state string, "
        "zip_code string, measure_code bigint, measure_description string, resident_type string, "
        "adjusted_score double, observed_score double, expected_score double, footnote_for_score string, "
        "used_in_quality_measure_five_star_rating string, measure_period string, location string, "
        "processing_date date"
    ),
    "penalties": (
        "ccn string, provider_name string, provider_address string, city_town string, state string, "
        "zip_code string, penalty_date date, penalty_type string, fine_amount decimal(38,2), "
        "payment_denial_start_date date, payment_denial_length_in_days bigint, location string, "
        "processing_date date"
    ),
    "provider_info": (
        "ccn string, provider_name string, provider_address string, city_town string, state string, "
        "zip_code string, telephone_number string, county_parish string, ownership_type string, "
        "number_of_certified_beds bigint, average_number_of_residents_per_day double, provider_type string, "
        "provider_resides_in_hospital string, legal_business_name string, "
        "date_first_approved_to_provide_medicare_medicaid date, affiliated_entity_name string, "
        "special_focus_status string, abuse_icon string, overall_rating bigint, "
        "health_inspection_rating bigint, qm_rating bigint, long_stay_qm_rating bigint, "
        "short_stay_qm_rating bigint, staffing_rating bigint, "
        "reported_nurse_aide_staffing_hours_per_resident_per_day double, "
        "reported_lpn_staffing_hours_per_resident_per_day double, "
        "reported_rn_staffing_hours_per_resident_per_day double, "
        "reported_licensed_staffing_hours_per_resident_per_day double, "
        "reported_total_nurse_staffing_hours_per_resident_per_day double, "
        "weekend_total_nurse_staffing_hours_per_resident_per_day double, total_nursing_staff_turnover double, "
        "registered_nurse_turnover double, number_of_administrators_who_have_left_the_nursing_home bigint, "
        "nursing_case_mix_index double, rating_cycle_1_total_number_of_health_deficiencies bigint, "
        "total_weighted_health_survey_score double, number_of_facility_reported_incidents bigint, "
        "number_of_substantiated_complaints bigint, number_of_fines bigint, "
        "total_amount_of_fines_in_dollars decimal(38,2), number_of_payment_denials bigint, "
        "total_number_of_penalties bigint, latitude double, longitude double, processing_date date"
    ),
    "survey_summary": (
        "ccn string, provider_name string, provider_address string, city_town string, state string, "
        "zip_code string, inspection_cycle bigint, health_survey_date date, fire_safety_survey_date date, "
        "total_number_of_health_deficiencies bigint, total_number_of_fire_safety_deficiencies bigint, "
        "count_of_abuse_neglect_and_exploitation_deficiencies bigint, "
        "count_of_quality_of_life_and_care_deficiencies bigint, "
        "count_of_resident_assessment_and_care_planning_deficiencies bigint, "
        "count_of_nursing_and_physician_services_deficiencies bigint, "
        "count_of_resident_rights_deficiencies bigint, count_of_nutrition_and_dietary_deficiencies bigint, "
        "count_of_pharmacy_service_deficiencies bigint, count_of_environmental_deficiencies bigint, "
        "count_of_administration_deficiencies bigint, count_of_infection_control_deficiencies bigint, "
        "count_of_emergency_preparedness_deficiencies bigint, "
        "count_of_automatic_sprinkler_systems_deficiencies bigint, count_of_construction_deficiencies bigint, "
        "count_of_egress_deficiencies bigint, count_of_electrical_deficiencies bigint, "
        "count_of_smoke_deficiencies bigint, location string, processing_date date"
    ),
    "ownership": (
        "ccn string, provider_name string, provider_address string, city_town string, state string, "
        "zip_code string, role_played_by_owner_or_manager_in_facility string, owner_type string, "
        "owner_name string, ownership_percentage string, association_date string, location string, "
        "processing_date date"
    ),
}

# What is kept of a provider export, whatever columns it has.
PROVIDER_EXPORT_DDL = (
    "ccn string, provider_name string, provider_address string, city_town string, state string, zip_code string, "
    "ownership_type string, number_of_certified_beds bigint, average_number_of_residents_per_day double, "
    "overall_rating bigint, staffing_rating bigint, reported_total_nurse_staffing_hours_per_resident_per_day double, "
    "total_nursing_staff_turnover double, processing_date date"
)

# File-name patterns that route a landed file to its raw table; each is matched
# against the whole path after '.*load_dt=.*/', case-sensitively, first match wins.
FILE_PATTERNS = {
    "pbj_staffing": r"PBJ_Daily_Nurse_Staffing.*\.csv",
    "vbp_performance": r"FY_.*_SNF_VBP_Facility_Performance\.csv",
    "state_averages": r"NH_StateUSAverages.*\.csv",
    "quality_claims": r"NH_QualityMsr_Claims.*\.csv",
    "penalties": r"NH_Penalties.*\.csv",
    "provider_info": r"NH_ProviderInfo.*\.csv",
    "survey_summary": r"NH_SurveySummary.*\.csv",
    "ownership": r"NH_Ownership.*\.csv",
}

# Typed columns whose unparsable text rejects the whole record (all others
# become NULL and the record stays).  Dates other than the staffing work date,
# and every number of the penalty and survey files, are lenient.
STRICT_COLUMNS = {
    "pbj_staffing": "numbers and workdate",
    "vbp_performance": "numbers",
    "state_averages": "numbers",
    "quality_claims": ("measure_code", "adjusted_score", "observed_score", "expected_score"),
    "penalties": (),
    "provider_info": "numbers",
    "survey_summary": (),
    "ownership": (),
}


def columns(table: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a raw table in delivered order."""
    out = []
    for part in re.split(r",(?![^()]*\))", RAW_DDL[table]):
        name, typ = part.strip().split(" ", 1)
        out.append((name, typ.strip()))
    return out


def strict_columns(table: str) -> tuple[str, ...]:
    """Names of the strictly cast columns of a raw table."""
    rule = STRICT_COLUMNS[table]
    if isinstance(rule, tuple):
        return rule
    cols = columns(table)
    strict = [n for n, t in cols if t in ("bigint", "double") or t.startswith("decimal")]
    if "workdate" in rule:
        strict.append("workdate")
    order = [n for n, _ in cols]
    return tuple(sorted(strict, key=order.index))
