"""Intermediate models: daily staffing, claims pivot, rollups, quality and risk scores.

Rollups are aggregated per facility *before* they are joined to the provider
records, which keeps each join one-to-one on the rollup side and avoids
fanning out penalty or survey rows.  Small state benchmark tables are
broadcast only behind a row-count check (:func:`carewatch.session.sized_broadcast`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewatch.functions import labels as L
from carewatch.functions.stats import pct
from carewatch.operators.staging import CLAIM_MEASURES, lpn_hours, nursing_hours, rn_hours
from carewatch.session import sized_broadcast

# State benchmark tables hold one row per state and snapshot; far below this.
STATE_TABLE_MAX_ROWS = 100_000

DAILY_COLUMNS = [
    "facility_id", "facility_name", "state", "ownership_type", "certified_beds", "overall_rating",
    "work_date", "calendar_quarter", "daily_census", "total_rn_hours", "total_lpn_hours", "cna_hours",
    "total_nursing_hours", "total_employee_hours", "total_contractor_hours", "rn_hprd", "lpn_hprd",
    "cna_hprd", "total_nursing_hprd", "occupancy_rate_pct", "contractor_pct",
]


def staffing_hours(pbj: DataFrame) -> DataFrame:
    """Staffing days with census > 0 and their role, employee and contractor totals."""
    return pbj.where(F.col("mdscensus") > 0).select(
        "provnum",
        "state",
        F.col("workdate").alias("work_date"),
        F.col("cy_qtr").alias("calendar_quarter"),
        F.col("mdscensus").alias("daily_census"),
        rn_hours().alias("total_rn_hours"),
        lpn_hours().alias("total_lpn_hours"),
        F.col("hrs_cna").alias("cna_hours"),
        nursing_hours().alias("total_nursing_hours"),
        nursing_hours("_emp").alias("total_employee_hours"),
        nursing_hours("_ctr").alias("total_contractor_hours"),
    )


def staffing_daily(pbj: DataFrame, provider: DataFrame, extra_provider_columns: tuple[str, ...] = ()) -> DataFrame:
    """Daily staffing joined to every matching provider record.

    Each matching provider row yields an output row (repeated snapshots
    multiply).  Ratios are NULL unless their divisor is positive.
    ``extra_provider_columns`` carries more provider columns for analyses.
    """
    hours = staffing_hours(pbj).drop("state")
    prov = provider.select(
        F.col("ccn"),
        F.col("provider_name").alias("facility_name"),
        "state",
        "ownership_type",
        F.col("number_of_certified_beds").alias("certified_beds"),
        "overall_rating",
        *extra_provider_columns,
    )
    joined = hours.join(prov, hours["provnum"] == prov["ccn"], "inner")
    census = F.col("daily_census")
    out = joined.select(
        F.col("provnum").alias("facility_id"),
        "facility_name", "state", "ownership_type", "certified_beds", "overall_rating",
        "work_date", "calendar_quarter", "daily_census", "total_rn_hours", "total_lpn_hours", "cna_hours",
        "total_nursing_hours", "total_employee_hours", "total_contractor_hours",
        (F.col("total_rn_hours") / census).alias("rn_hprd"),
        (F.col("total_lpn_hours") / census).alias("lpn_hprd"),
        (F.col("cna_hours") / census).alias("cna_hprd"),
        (F.col("total_nursing_hours") / census).alias("total_nursing_hprd"),
        F.when(F.col("certified_beds") > 0, census / F.col("certified_beds") * 100).alias("occupancy_rate_pct"),
        pct(F.col("total_contractor_hours"), F.col("total_nursing_hours")).alias("contractor_pct"),
        *extra_provider_columns,
    )
    return out


def quality_claims_wide(claims: DataFrame) -> DataFrame:
    """Claims outcomes pivoted to one row per (facility, processing date)."""
    return claims.groupBy(F.col("ccn").alias("facility_id"), "processing_date").agg(
        *[
            F.max(F.when(F.col("measure_code") == code, F.col("adjusted_score"))).alias(name)
            for code, name in CLAIM_MEASURES.items()
        ]
    )


def penalty_rollup(penalties: DataFrame) -> DataFrame:
    """Per facility: all penalty rows, total fines and the latest penalty date."""
    return penalties.groupBy(F.col("ccn").alias("facility_id")).agg(
        F.count(F.lit(1)).alias("total_penalties_count"),
        F.sum("fine_amount").alias("total_fines_amount"),
        F.max("penalty_date").alias("most_recent_penalty_date"),
    )


def survey_rollup(surveys: DataFrame) -> DataFrame:
    """Per facility over all cycles and deliveries: health, abuse and infection deficiencies."""
    return surveys.groupBy(F.col("ccn").alias("facility_id")).agg(
        F.sum("total_number_of_health_deficiencies").alias("total_health_deficiencies"),
        F.sum("count_of_abuse_neglect_and_exploitation_deficiencies").alias("total_abuse_deficiencies"),
        F.sum("count_of_infection_control_deficiencies").alias("total_infection_deficiencies"),
    )


QUALITY_COLUMNS = [
    "facility_id", "facility_name", "state", "overall_rating", "health_inspection_rating",
    "quality_measure_rating", "staffing_rating", "reported_total_nursing_hprd", "reported_rn_hprd",
    "total_nurse_turnover_pct", "readmission_rate_short_stay", "ed_visit_rate_short_stay",
    "hospitalization_rate_long_stay", "total_penalties", "total_fines", "health_deficiencies",
    "abuse_deficiencies", "infection_deficiencies", "composite_quality_score", "quality_tier",
]


def facility_quality_scores(
    provider: DataFrame, claims: DataFrame, penalties: DataFrame, surveys: DataFrame
) -> DataFrame:
    """Per provider record: ratings, outcomes, penalties, deficiencies, composite score and tier.

    composite = 10 * (sum of four ratings, NULL as 0) - min(2 * penalties, 20)
    - min(health deficiencies, 20); it is deliberately not clamped.
    """
    prov = provider.select(
        F.col("ccn").alias("facility_id"),
        F.col("provider_name").alias("facility_name"),
        "state",
        "overall_rating",
        "health_inspection_rating",
        F.col("qm_rating").alias("quality_measure_rating"),
        "staffing_rating",
        F.col("reported_total_nurse_staffing_hours_per_resident_per_day").alias("reported_total_nursing_hprd"),
        F.col("reported_rn_staffing_hours_per_resident_per_day").alias("reported_rn_hprd"),
        F.col("total_nursing_staff_turnover").alias("total_nurse_turnover_pct"),
    )
    wide = quality_claims_wide(claims).select(
        "facility_id", "readmission_rate_short_stay", "ed_visit_rate_short_stay", "hospitalization_rate_long_stay"
    )
    joined = (
        prov.join(wide, "facility_id", "left")
        .join(penalty_rollup(penalties), "facility_id", "left")
        .join(survey_rollup(surveys), "facility_id", "left")
    )
    penalties_n = F.coalesce(F.col("total_penalties_count"), F.lit(0)).cast("bigint")
    health = F.coalesce(F.col("total_health_deficiencies"), F.lit(0)).cast("bigint")
    ratings = sum(
        F.coalesce(F.col(c), F.lit(0))
        for c in ("overall_rating", "health_inspection_rating", "quality_measure_rating", "staffing_rating")
    )
    score = 10 * ratings - F.least(2 * F.col("total_penalties"), F.lit(20)) - F.least(F.col("health_deficiencies"), F.lit(20))
    return (
        joined.withColumns(
            {
                "total_penalties": penalties_n,
                "total_fines": F.coalesce(F.col("total_fines_amount"), F.lit(0).cast("decimal(38,2)")),
                "health_deficiencies": health,
                "abuse_deficiencies": F.coalesce(F.col("total_abuse_deficiencies"), F.lit(0)).cast("bigint"),
                "infection_deficiencies": F.coalesce(F.col("total_infection_deficiencies"), F.lit(0)).cast("bigint"),
            }
        )
        .withColumns(
            {
                "composite_quality_score": score.cast("double"),
                "quality_tier": L.quality_tier(F.col("overall_rating")),
            }
        )
        .select(*QUALITY_COLUMNS)
    )


RISK_COLUMNS = [
    "facility_id", "facility_name", "state", "overall_rating", "reported_total_nursing_hprd",
    "total_nurse_turnover_pct", "total_penalties", "health_deficiencies", *L.RISK_FLAGS,
    "total_risk_score", "risk_category", "intervention_priority", "state_avg_nursing_hprd",
    "state_avg_turnover_pct",
]


def state_benchmarks(state_averages: DataFrame) -> DataFrame:
    """State (or NATION) staffing and turnover benchmarks, one row per delivered row."""
    return state_averages.select(
        F.col("state_or_nation").alias("benchmark_state"),
        F.col("reported_total_nurse_staffing_hours_per_resident_per_day").alias("state_avg_nursing_hprd"),
        F.col("reported_rn_staffing_hours_per_resident_per_day").alias("state_avg_rn_hprd"),
        F.col("total_nursing_staff_turnover").alias("state_avg_turnover_pct"),
    )


def facility_risk_factors(quality: DataFrame, state_averages: DataFrame) -> DataFrame:
    """Six 0/1 risk flags against state benchmarks, score, category and priority.

    Keeps every quality row plus the readmission and abuse columns the flags use.
    """
    bench = sized_broadcast(state_benchmarks(state_averages).drop("state_avg_rn_hprd"), STATE_TABLE_MAX_ROWS)
    joined = quality.join(bench, quality["state"] == bench["benchmark_state"], "left").drop("benchmark_state")
    flags = {
        "risk_low_staffing": L.flag(F.col("reported_total_nursing_hprd") < 0.8 * F.col("state_avg_nursing_hprd")),
        "risk_high_turnover": L.flag(F.col("total_nurse_turnover_pct") > 1.2 * F.col("state_avg_turnover_pct")),
        "risk_low_rating": L.flag(F.col("overall_rating") <= 2),
        "risk_high_penalties": L.flag(F.col("total_penalties") >= 3),
        "risk_high_readmissions": L.flag(F.col("readmission_rate_short_stay") > 25),
        "risk_abuse_deficiencies": L.flag(F.col("abuse_deficiencies") > 0),
    }
    scored = joined.withColumns(flags).withColumn(
        "total_risk_score", sum(F.col(c) for c in L.RISK_FLAGS).cast("int")
    )
    category = L.risk_category(F.col("total_risk_score"))
    return scored.withColumn("risk_category", category).withColumn(
        "intervention_priority", L.intervention_priority(F.col("risk_category")).cast("int")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
# ---------------------------------------------------------------------------

STAFFING_DAILY_CTE = """
staffing_daily AS (
  SELECT s.provnum AS facility_id, p.provider_name AS facility_name, p.state, p.ownership_type,
         p.number_of_certified_beds AS certified_beds, p.overall_rating, p.provider_type,
         s.workdate AS work_date, s.cy_qtr AS calendar_quarter, s.mdscensus AS daily_census,
         s.total_rn_hours, s.total_lpn_hours, s.hrs_cna AS cna_hours, s.total_nursing_hours,
         s.total_employee_hours, s.total_contractor_hours,
         s.total_rn_hours / s.mdscensus AS rn_hprd,
         s.total_lpn_hours / s.mdscensus AS lpn_hprd,
         s.hrs_cna / s.mdscensus AS cna_hprd,
         s.total_nursing_hours / s.mdscensus AS total_nursing_hprd,
         CASE WHEN p.number_of_certified_beds > 0
              THEN s.mdscensus / p.number_of_certified_beds * 100 END AS occupancy_rate_pct,
         CASE WHEN s.total_nursing_hours > 0
              THEN s.total_contractor_hours / s.total_nursing_hours * 100 END AS contractor_pct
  FROM (
    SELECT *,
      COALESCE(hrs_rndon, 0) + COALESCE(hrs_rnadmin, 0) + COALESCE(hrs_rn, 0) AS total_rn_hours,
      COALESCE(hrs_lpnadmin, 0) + COALESCE(hrs_lpn, 0) AS total_lpn_hours,
      COALESCE(hrs_rndon, 0) + COALESCE(hrs_rnadmin, 0) + COALESCE(hrs_rn, 0)
        + COALESCE(hrs_lpnadmin, 0) + COALESCE(hrs_lpn, 0) + COALESCE(hrs_cna, 0) AS total_nursing_hours,
      COALESCE(hrs_rndon_emp, 0) + COALESCE(hrs_rnadmin_emp, 0) + COALESCE(hrs_rn_emp, 0)
        + COALESCE(hrs_lpnadmin_emp, 0) + COALESCE(hrs_lpn_emp, 0) + COALESCE(hrs_cna_emp, 0) AS total_employee_hours,
      COALESCE(hrs_rndon_ctr, 0) + COALESCE(hrs_rnadmin_ctr, 0) + COALESCE(hrs_rn_ctr, 0)
        + COALESCE(hrs_lpnadmin_ctr, 0) + COALESCE(hrs_lpn_ctr, 0) + COALESCE(hrs_cna_ctr, 0) AS total_contractor_hours
    FROM pbj_staffing WHERE mdscensus > 0
  ) s
  JOIN provider_info p ON s.provnum = p.ccn
)"""

STAFFING_DAILY_SQL = (
    "WITH" + STAFFING_DAILY_CTE + """
SELECT facility_id, facility_name, state, ownership_type, certified_beds, overall_rating, work_date,
       calendar_quarter, daily_census, total_rn_hours, total_lpn_hours, cna_hours, total_nursing_hours,
       total_employee_hours, total_contractor_hours, rn_hprd, lpn_hprd, cna_hprd, total_nursing_hprd,
       occupancy_rate_pct, contractor_pct
FROM staffing_daily"""
)

QUALITY_CLAIMS_WIDE_CTE = """
quality_claims_wide AS (
  SELECT ccn AS facility_id, processing_date,
         MAX(CASE WHEN measure_code = 521 THEN adjusted_score END) AS readmission_rate_short_stay,
         MAX(CASE WHEN measure_code = 522 THEN adjusted_score END) AS ed_visit_rate_short_stay,
         MAX(CASE WHEN measure_code = 551 THEN adjusted_score END) AS hospitalization_rate_long_stay,
         MAX(CASE WHEN measure_code = 552 THEN adjusted_score END) AS ed_visit_rate_long_stay
  FROM quality_claims GROUP BY ccn, processing_date
)"""

QUALITY_CLAIMS_WIDE_SQL = "WITH" + QUALITY_CLAIMS_WIDE_CTE + "\nSELECT * FROM quality_claims_wide"

PENALTY_ROLLUP_CTE = """
penalty_rollup AS (
  SELECT ccn AS facility_id, COUNT(*) AS total_penalties_count, SUM(fine_amount) AS total_fines_amount,
         MAX(penalty_date) AS most_recent_penalty_date
  FROM penalties GROUP BY ccn
)"""

PENALTY_ROLLUP_SQL = "WITH" + PENALTY_ROLLUP_CTE + "\nSELECT * FROM penalty_rollup"

SURVEY_ROLLUP_CTE = """
survey_rollup AS (
  SELECT ccn AS facility_id,
         SUM(total_number_of_health_deficiencies) AS total_health_deficiencies,
         SUM(count_of_abuse_neglect_and_exploitation_deficiencies) AS total_abuse_deficiencies,
         SUM(count_of_infection_control_deficiencies) AS total_infection_deficiencies
  FROM survey_summary GROUP BY ccn
)"""

SURVEY_ROLLUP_SQL = "WITH" + SURVEY_ROLLUP_CTE + "\nSELECT * FROM survey_rollup"

FACILITY_QUALITY_SCORES_CTE = (
    QUALITY_CLAIMS_WIDE_CTE + "," + PENALTY_ROLLUP_CTE + "," + SURVEY_ROLLUP_CTE + """,
quality_base AS (
  SELECT p.ccn AS facility_id, p.provider_name AS facility_name, p.state, p.overall_rating,
         p.health_inspection_rating, p.qm_rating AS quality_measure_rating, p.staffing_rating,
         p.reported_total_nurse_staffing_hours_per_resident_per_day AS reported_total_nursing_hprd,
         p.reported_rn_staffing_hours_per_resident_per_day AS reported_rn_hprd,
         p.total_nursing_staff_turnover AS total_nurse_turnover_pct,
         q.readmission_rate_short_stay, q.ed_visit_rate_short_stay, q.hospitalization_rate_long_stay,
         COALESCE(pr.total_penalties_count, 0) AS total_penalties,
         COALESCE(pr.total_fines_amount, 0) AS total_fines,
         COALESCE(sr.total_health_deficiencies, 0) AS health_deficiencies,
         COALESCE(sr.total_abuse_deficiencies, 0) AS abuse_deficiencies,
         COALESCE(sr.total_infection_deficiencies, 0) AS infection_deficiencies
  FROM provider_info p
  LEFT JOIN quality_claims_wide q ON p.ccn = q.facility_id
  LEFT JOIN penalty_rollup pr ON p.ccn = pr.facility_id
  LEFT JOIN survey_rollup sr ON p.ccn = sr.facility_id
),
facility_quality_scores AS (
  SELECT *,
    CAST(10 * (COALESCE(overall_rating, 0) + COALESCE(health_inspection_rating, 0)
               + COALESCE(quality_measure_rating, 0) + COALESCE(staffing_rating, 0))
         - LEAST(2 * total_penalties, 20) - LEAST(health_deficiencies, 20) AS DOUBLE) AS composite_quality_score,
    CASE WHEN overall_rating >= 4 THEN 'High Quality' WHEN overall_rating >= 3 THEN 'Medium Quality'
         WHEN overall_rating >= 2 THEN 'Low Quality' ELSE 'Very Low Quality' END AS quality_tier
  FROM quality_base
)"""
)

FACILITY_QUALITY_SCORES_SQL = "WITH" + FACILITY_QUALITY_SCORES_CTE + "\nSELECT * FROM facility_quality_scores"

HIGH_RISK_CTE = (
    FACILITY_QUALITY_SCORES_CTE + """,
risk_flags AS (
  SELECT q.*, s.reported_total_nurse_staffing_hours_per_resident_per_day AS state_avg_nursing_hprd,
         s.total_nursing_staff_turnover AS state_avg_turnover_pct,
         CASE WHEN q.reported_total_nursing_hprd < 0.8 * s.reported_total_nurse_staffing_hours_per_resident_per_day
              THEN 1 ELSE 0 END AS risk_low_staffing,
         CASE WHEN q.total_nurse_turnover_pct > 1.2 * s.total_nursing_staff_turnover THEN 1 ELSE 0 END AS risk_high_turnover,
         CASE WHEN q.overall_rating <= 2 THEN 1 ELSE 0 END AS risk_low_rating,
         CASE WHEN q.total_penalties >= 3 THEN 1 ELSE 0 END AS risk_high_penalties,
         CASE WHEN q.readmission_rate_short_stay > 25 THEN 1 ELSE 0 END AS risk_high_readmissions,
         CASE WHEN q.abuse_deficiencies > 0 THEN 1 ELSE 0 END AS risk_abuse_deficiencies
  FROM facility_quality_scores q LEFT JOIN state_averages s ON q.state = s.state_or_nation
),
risk_scored AS (
  SELECT *, risk_low_staffing + risk_high_turnover + risk_low_rating + risk_high_penalties
            + risk_high_readmissions + risk_abuse_deficiencies AS total_risk_score
  FROM risk_flags
),
high_risk_facilities AS (
  SELECT facility_id, facility_name, state, overall_rating, reported_total_nursing_hprd, total_nurse_turnover_pct,
         total_penalties, health_deficiencies, risk_low_staffing, risk_high_turnover, risk_low_rating,
         risk_high_penalties, risk_high_readmissions, risk_abuse_deficiencies, total_risk_score,
         CASE WHEN total_risk_score >= 4 THEN 'Critical Risk' WHEN total_risk_score = 3 THEN 'High Risk'
              WHEN total_risk_score = 2 THEN 'Medium Risk' WHEN total_risk_score = 1 THEN 'Low Risk'
              ELSE 'Minimal Risk' END AS risk_category,
         CASE WHEN total_risk_score >= 4 THEN 1 WHEN total_risk_score = 3 THEN 2
              WHEN total_risk_score = 2 THEN 3 ELSE 4 END AS intervention_priority,
         state_avg_nursing_hprd, state_avg_turnover_pct,
         readmission_rate_short_stay
  FROM risk_scored
)"""
)
