"""Analysis jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carewatch.operators import analyses as A
from carewatch.operators import marts as M
from carewatch.operators import models as N
from carewatch.operators import networks, norms
from carewatch.plans.models import quality_scores
from carewatch.sources.raw import RawTables


def _occupancy(t: RawTables) -> DataFrame:
    return M.staffing_vs_occupancy(t.pbj_staffing, t.provider_info)


def staffing_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Staffing statistics by state, ownership type, provider type and size band."""
    t = RawTables(spark, root)
    return A.staffing_by_segment(N.staffing_daily(t.pbj_staffing, t.provider_info, ("provider_type",)))


def direct_care_hours(spark: SparkSession, root: str) -> DataFrame:
    """Direct-care hours and HPRD per facility, state and month."""
    return A.direct_care_hours(RawTables(spark, root).pbj_staffing)


def occupancy_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean bed utilisation per facility and month."""
    t = RawTables(spark, root)
    return A.occupancy_trend(t.pbj_staffing, t.provider_info, grain="month")


def top_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Ten facilities with the most resident days."""
    return A.top_throughput(RawTables(spark, root).pbj_staffing)


def lowest_staffed(spark: SparkSession, root: str) -> DataFrame:
    """Ten facilities with the lowest direct-care HPRD."""
    return A.lowest_staffed(RawTables(spark, root).pbj_staffing)


def staffing_occupancy_fit(spark: SparkSession, root: str) -> DataFrame:
    """Correlation and regression of staffing on occupancy, overall and per state."""
    return A.staffing_occupancy_fit(_occupancy(RawTables(spark, root)))


def occupancy_bands(spark: SparkSession, root: str) -> DataFrame:
    """Facilities and mean staffing per occupancy band."""
    return A.occupancy_bands(_occupancy(RawTables(spark, root)))


def staffing_outliers(spark: SparkSession, root: str) -> DataFrame:
    """High-occupancy low-staffing and low-occupancy high-staffing facilities."""
    t = RawTables(spark, root)
    return A.staffing_outliers(_occupancy(t), t.state_averages)


def staffing_quality_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of facility staffing with rating, claims outcomes and VBP results."""
    t = RawTables(spark, root)
    return A.staffing_quality_correlations(_occupancy(t), t.provider_info, t.quality_claims, t.vbp_performance)


def staffing_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Mean short-stay readmission per staffing quartile."""
    t = RawTables(spark, root)
    return A.staffing_quartiles(_occupancy(t), t.quality_claims)


def contractor_share_by_role(spark: SparkSession, root: str) -> DataFrame:
    """Contractor share of RN, LPN and aide hours per state."""
    return A.contractor_share_by_role(RawTables(spark, root).pbj_staffing)


def contractor_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of contractor share with rating, turnover and beds."""
    t = RawTables(spark, root)
    return A.contractor_correlations(t.pbj_staffing, t.provider_info)


def overtime_proxy(spark: SparkSession, root: str) -> DataFrame:
    """Facilities whose worked hours most often exceed their reported staffing."""
    t = RawTables(spark, root)
    prov = t.provider_info.withColumnsRenamed(
        {
            "reported_total_nurse_staffing_hours_per_resident_per_day": "reported_hprd",
            "total_nursing_staff_turnover": "turnover",
        }
    )
    daily = N.staffing_daily(t.pbj_staffing, prov, ("reported_hprd", "turnover"))
    return A.overtime_proxy(daily, t.state_averages)


def turnover_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Mean nurse, RN and administrator turnover per state."""
    return A.turnover_by_state(RawTables(spark, root).provider_info)


def readmission_rates(spark: SparkSession, root: str) -> DataFrame:
    """Short-stay readmission and long-stay hospitalisation scores per state."""
    return A.readmission_rates(RawTables(spark, root).quality_claims)


def weighted_risk_score(spark: SparkSession, root: str) -> DataFrame:
    """Alternative weighted risk score against state norms."""
    t = RawTables(spark, root)
    return A.weighted_risk_score(quality_scores(t), t.state_averages, t.vbp_performance)


def best_performers(spark: SparkSession, root: str) -> DataFrame:
    """Ten records strongest on staffing, turnover, quality and penalties."""
    t = RawTables(spark, root)
    return A.best_performers(N.facility_risk_factors(quality_scores(t), t.state_averages))


def state_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """State-month staffing quartiles and each facility-month's percentile rank."""
    t = RawTables(spark, root)
    return A.state_percentiles(M.staffing_ratios_monthly(t.pbj_staffing, t.provider_info, t.state_averages))


def approx_state_hprd_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate deciles of daily staffing per state."""
    t = RawTables(spark, root)
    return A.approx_state_hprd_quantiles(N.staffing_daily(t.pbj_staffing, t.provider_info))


def approx_active_facilities(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reporting facilities per state and month."""
    return A.approx_active_facilities(RawTables(spark, root).pbj_staffing)


def occupancy_trend_quarterly(spark: SparkSession, root: str) -> DataFrame:
    """Mean bed utilisation per facility and calendar quarter."""
    t = RawTables(spark, root)
    return A.occupancy_trend(t.pbj_staffing, t.provider_info, grain="quarter")


def owner_portfolios(spark: SparkSession, root: str) -> DataFrame:
    """Staffing and risk of each owner organisation's facilities."""
    t = RawTables(spark, root)
    risk = M.high_risk_facilities(quality_scores(t), t.state_averages)
    return A.owner_portfolios(t.ownership, risk, _occupancy(t))


def contractor_premium_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly contractor cost premium per state."""
    t = RawTables(spark, root)
    return M.contractor_premium_trend(M.employee_vs_contractor_monthly(t.pbj_staffing, t.provider_info))


def staffing_quartiles_within_groups(spark: SparkSession, root: str) -> DataFrame:
    """Readmissions per staffing quartile among similar facilities."""
    t = RawTables(spark, root)
    return norms.staffing_quartiles_within_groups(t.pbj_staffing, t.provider_info, t.quality_claims)


def ownership_networks(spark: SparkSession, root: str) -> DataFrame:
    """Groups of facilities under common control."""
    return networks.ownership_networks(RawTables(spark, root).ownership)


def staffing_by_segment_quarterly(spark: SparkSession, root: str) -> DataFrame:
    """Staffing statistics by segment and submitted quarter."""
    t = RawTables(spark, root)
    return A.staffing_by_segment(N.staffing_daily(t.pbj_staffing, t.provider_info, ("provider_type",)), by=["calendar_quarter"])
