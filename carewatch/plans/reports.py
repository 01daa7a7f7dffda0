"""Report jobs over a folder of raw tables, with each page's default filters.

Each job composes the mart it needs from the raw tables and applies one
report, so Catalyst sees one plan and reads only the columns the report uses.
A deployment that has already published the marts passes those DataFrames to
:mod:`carewatch.operators.reports` directly instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carewatch.operators import marts as M
from carewatch.operators import reports as R
from carewatch.plans.models import quality_scores
from carewatch.sources.raw import RawTables


class Marts:
    """Lazily built marts over one folder of raw tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.t = RawTables(spark, root)

    @property
    def ratios(self) -> DataFrame:
        t = self.t
        return M.staffing_ratios_monthly(t.pbj_staffing, t.provider_info, t.state_averages)

    @property
    def workforce(self) -> DataFrame:
        return M.employee_vs_contractor_monthly(self.t.pbj_staffing, self.t.provider_info)

    @property
    def occupancy(self) -> DataFrame:
        return M.staffing_vs_occupancy(self.t.pbj_staffing, self.t.provider_info)

    @property
    def quality(self) -> DataFrame:
        return M.staffing_vs_quality(quality_scores(self.t))

    @property
    def risk(self) -> DataFrame:
        return M.high_risk_facilities(quality_scores(self.t), self.t.state_averages)


def overview_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures of the overview page: facilities, critical and high-quality counts and shares, recent state staffing."""
    m = Marts(spark, root)
    return R.overview_kpis(m.risk, m.quality, m.ratios)


def risk_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Risk records per risk category, most severe first."""
    return R.risk_distribution(Marts(spark, root).risk)


def state_staffing_recent(spark: SparkSession, root: str) -> DataFrame:
    """Mean monthly HPRD and facility count per state over the last four months."""
    return R.state_staffing_recent(Marts(spark, root).ratios)


def quality_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Records and mean composite score per quality tier."""
    return R.quality_distribution(Marts(spark, root).quality)


def staffing_model_recent(spark: SparkSession, root: str) -> DataFrame:
    """Facilities and mean contractor share per staffing model over the last two months."""
    return R.staffing_model_recent(Marts(spark, root).workforce)


def _staffing(spark, root) -> DataFrame:
    return R.staffing_slice(Marts(spark, root).ratios)


def staffing_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Staffing page headline figures over the default (unfiltered) slice."""
    return R.staffing_kpis(_staffing(spark, root))


def staffing_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean total, RN, LPN and aide HPRD over the staffing slice."""
    return R.staffing_trend(_staffing(spark, root))


def benchmark_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Facility-months per benchmark category in the staffing slice."""
    return R.benchmark_distribution(_staffing(spark, root))


def staffing_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Twenty best-staffed states of the staffing slice, with mean benchmark and facilities."""
    return R.staffing_by_state(_staffing(spark, root))


def staffing_top_bottom(spark: SparkSession, root: str) -> DataFrame:
    """Ten highest- and ten lowest-staffed facility-months in the slice's latest month."""
    return R.staffing_top_bottom(_staffing(spark, root))


def _quality(spark, root) -> DataFrame:
    return R.quality_slice(Marts(spark, root).quality)


def quality_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Quality page headline figures over the default slice (missing ratings count as one star)."""
    return R.quality_kpis(_quality(spark, root))


def staffing_quality_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Records per staffing-quality quadrant."""
    return R.staffing_quality_matrix(_quality(spark, root))


def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Records per overall star rating, missing ratings as one star."""
    return R.rating_distribution(_quality(spark, root))


def quality_tier_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per quality tier: records and mean score, rating, staffing, readmission, deficiencies, penalties."""
    return R.quality_tier_stats(_quality(spark, root))


def _workforce(spark, root) -> DataFrame:
    return R.workforce_slice(Marts(spark, root).workforce)


def workforce_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Workforce page headline figures over the default slice."""
    return R.workforce_kpis(_workforce(spark, root))


def staffing_model_latest(spark: SparkSession, root: str) -> DataFrame:
    """Facility-months per staffing model in the latest month."""
    return R.staffing_model_latest(_workforce(spark, root))


def staffing_model_trend(spark: SparkSession, root: str) -> DataFrame:
    """Facility-months per month and staffing model."""
    return R.staffing_model_trend(_workforce(spark, root))


def workforce_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean employee and contractor shares and summed hours."""
    return R.workforce_trend(_workforce(spark, root))


def workforce_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Twenty states most reliant on contractors, with employee share and facilities."""
    return R.workforce_by_state(_workforce(spark, root))


def staffing_model_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per staffing model: facilities, shares, hour totals and the implied contractor cost premium."""
    return R.staffing_model_stats(_workforce(spark, root))


def workforce_top(spark: SparkSession, root: str) -> DataFrame:
    """Ten most contractor-reliant and ten most employee-reliant facilities in the latest month."""
    return R.workforce_top(_workforce(spark, root))


def risk_slice(spark: SparkSession, root: str) -> DataFrame:
    """Risk records with the risk page's default filters, most at risk first."""
    return R.risk_slice(Marts(spark, root).risk)


def risk_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Risk page headline figures over the default slice."""
    return R.risk_kpis(risk_slice(spark, root))


def risk_breakdowns(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the risk slice per priority, per score and per risk factor."""
    return R.risk_breakdowns(risk_slice(spark, root))


def top_risk_facilities(spark: SparkSession, root: str) -> DataFrame:
    """Twenty highest-scoring records of the risk slice."""
    return R.top_risk_facilities(risk_slice(spark, root))


def risk_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Twenty states with the highest mean risk score in the slice."""
    return R.risk_by_state(risk_slice(spark, root))


def risk_category_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per risk category of the slice: counts, means and two flag totals."""
    return R.risk_category_stats(risk_slice(spark, root))


def facility_directory(spark: SparkSession, root: str) -> DataFrame:
    """Searchable directory of facilities with their display labels."""
    return R.facility_directory(Marts(spark, root).risk)


def facility_profile(spark: SparkSession, root: str) -> DataFrame:
    """Risk, quality and occupancy profile of every facility."""
    m = Marts(spark, root)
    return R.facility_profile(m.risk, m.quality, m.occupancy)


def staffing_history(spark: SparkSession, root: str) -> DataFrame:
    """Each facility's latest twelve monthly staffing rows, formatted for display."""
    return R.staffing_history(Marts(spark, root).ratios)


def workforce_history(spark: SparkSession, root: str) -> DataFrame:
    """Each facility's latest twelve monthly workforce rows, formatted for display."""
    return R.workforce_history(Marts(spark, root).workforce)


def facility_risk_checklist(spark: SparkSession, root: str) -> DataFrame:
    """Each risk record's six factors as labelled rows."""
    return R.facility_risk_checklist(Marts(spark, root).risk)


def critical_high_extract(spark: SparkSession, root: str) -> DataFrame:
    """The risk slice's Critical and High rows, as the risk page exports them."""
    return R.critical_high_extract(risk_slice(spark, root))


def report_states(spark: SparkSession, root: str) -> DataFrame:
    """States offered by the staffing page filter: distinct non-NULL states of the monthly mart, sorted."""
    return R.distinct_states(Marts(spark, root).ratios, drop_null=True)
