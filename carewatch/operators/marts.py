"""The five mart tables.

The two monthly marts aggregate daily staffing to (facility, month) *before*
joining the provider records: the per-day ratios do not depend on the
provider row, so the join sees one row per facility-month instead of one per
day, and a facility that reports many rows per day is collapsed by map-side
partial aggregation rather than concentrated in one join task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewatch.functions import labels as L
from carewatch.functions.stats import pearson
from carewatch.operators.models import (
    HIGH_RISK_CTE,
    RISK_COLUMNS,
    STAFFING_DAILY_CTE,
    STATE_TABLE_MAX_ROWS,
    FACILITY_QUALITY_SCORES_CTE,
    facility_quality_scores,
    facility_risk_factors,
    staffing_daily,
    staffing_hours,
    state_benchmarks,
)
from carewatch.session import sized_broadcast

MART_NAMES = (
    "mart_staffing_ratios",
    "mart_staffing_vs_occupancy",
    "mart_staffing_vs_quality",
    "mart_employee_vs_contractor",
    "mart_high_risk_facilities",
)


def facility_month_sums(pbj: DataFrame) -> DataFrame:
    """Per (provnum, month): day count and the sums behind every monthly mean and total."""
    hours = staffing_hours(pbj)
    census = F.col("daily_census")
    return hours.groupBy("provnum", F.trunc("work_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(census).alias("census_sum"),
        F.sum(F.col("total_rn_hours") / census).alias("rn_hprd_sum"),
        F.sum(F.col("total_lpn_hours") / census).alias("lpn_hprd_sum"),
        F.sum(F.col("cna_hours") / census).alias("cna_hprd_sum"),
        F.count("cna_hours").alias("cna_days"),
        F.sum(F.col("total_nursing_hours") / census).alias("total_hprd_sum"),
        F.sum("total_nursing_hours").alias("nursing_hours"),
        F.sum("total_employee_hours").alias("employee_hours"),
        F.sum("total_contractor_hours").alias("contractor_hours"),
        F.count_if(F.col("total_nursing_hours") < 0).alias("negative_hours_days"),
        F.count_if(F.col("total_nursing_hours").isNull()).alias("no_hours_days"),
        F.count_if(census.isNull()).alias("no_census_days"),
        F.count_if(census < 0).alias("negative_census_days"),
    )


def _monthly_by_provider(sums: DataFrame, provider: DataFrame) -> DataFrame:
    prov = provider.select(
        F.col("ccn"),
        F.col("provider_name").alias("facility_name"),
        "state",
        "ownership_type",
        F.col("number_of_certified_beds").alias("certified_beds"),
    )
    joined = sums.join(prov, sums["provnum"] == prov["ccn"], "inner")
    beds = F.col("certified_beds")
    # Occupancy depends on the provider row's beds, so its sum is formed per row here.
    return joined.withColumns(
        {
            "occupancy_sum": F.when(beds > 0, F.col("census_sum") / beds * 100),
            "occupancy_days": F.when(beds > 0, F.col("days")).otherwise(F.lit(0)),
        }
    )


MONTH_KEYS = ["facility_id", "facility_name", "state", "ownership_type", "month"]

STAFFING_RATIOS_COLUMNS = [
    "facility_id", "facility_name", "state", "ownership_type", "month", "avg_daily_census",
    "avg_occupancy_pct", "avg_rn_hprd", "avg_lpn_hprd", "avg_cna_hprd", "avg_total_nursing_hprd",
    "total_nursing_hours", "days_reported", "state_benchmark_hprd", "state_benchmark_rn_hprd",
    "variance_from_state_avg", "benchmark_category",
]


def _mean(total: str, n: str):
    return F.when(F.col(n) > 0, F.col(total) / F.col(n))


def staffing_ratios_monthly(pbj: DataFrame, provider: DataFrame, state_averages: DataFrame) -> DataFrame:
    """Monthly staffing ratios per facility against its state benchmark (mean of daily ratios)."""
    return staffing_ratios_from_sums(facility_month_sums(pbj), provider, state_averages)


def staffing_ratios_from_sums(sums: DataFrame, provider: DataFrame, state_averages: DataFrame) -> DataFrame:
    """The monthly staffing-ratio mart from :func:`facility_month_sums` output."""
    monthly = (
        _monthly_by_provider(sums, provider)
        .withColumnRenamed("provnum", "facility_id")
        .groupBy(*MONTH_KEYS)
        .agg(
            F.sum("days").alias("days_reported"),
            F.sum("census_sum").alias("census_sum"),
            F.sum("occupancy_sum").alias("occupancy_sum"),
            F.sum("occupancy_days").alias("occupancy_days"),
            F.sum("rn_hprd_sum").alias("rn_hprd_sum"),
            F.sum("lpn_hprd_sum").alias("lpn_hprd_sum"),
            F.sum("cna_hprd_sum").alias("cna_hprd_sum"),
            F.sum("cna_days").alias("cna_days"),
            F.sum("total_hprd_sum").alias("total_hprd_sum"),
            F.sum("nursing_hours").alias("total_nursing_hours"),
        )
        .select(
            *MONTH_KEYS,
            _mean("census_sum", "days_reported").alias("avg_daily_census"),
            _mean("occupancy_sum", "occupancy_days").alias("avg_occupancy_pct"),
            _mean("rn_hprd_sum", "days_reported").alias("avg_rn_hprd"),
            _mean("lpn_hprd_sum", "days_reported").alias("avg_lpn_hprd"),
            _mean("cna_hprd_sum", "cna_days").alias("avg_cna_hprd"),
            _mean("total_hprd_sum", "days_reported").alias("avg_total_nursing_hprd"),
            "total_nursing_hours",
            F.col("days_reported").cast("bigint"),
        )
    )
    bench = sized_broadcast(state_benchmarks(state_averages).drop("state_avg_turnover_pct"), STATE_TABLE_MAX_ROWS)
    joined = monthly.join(bench, monthly["state"] == bench["benchmark_state"], "left")
    hprd, b = F.col("avg_total_nursing_hprd"), F.col("state_avg_nursing_hprd")
    return joined.select(
        *STAFFING_RATIOS_COLUMNS[:13],
        b.alias("state_benchmark_hprd"),
        F.col("state_avg_rn_hprd").alias("state_benchmark_rn_hprd"),
        (hprd - b).alias("variance_from_state_avg"),
        L.benchmark_category(hprd, b).alias("benchmark_category"),
    )


WORKFORCE_COLUMNS = [
    "facility_id", "facility_name", "state", "ownership_type", "month", "total_employee_hours",
    "total_contractor_hours", "total_nursing_hours", "employee_pct", "contractor_pct", "days_reported",
    "staffing_model", "estimated_cost_equivalent_hours",
]


def employee_vs_contractor_monthly(pbj: DataFrame, provider: DataFrame) -> DataFrame:
    """Monthly employee and contractor hours, shares (0 when no hours), model and cost-equivalent hours."""
    return employee_vs_contractor_from_sums(facility_month_sums(pbj), provider)


def employee_vs_contractor_from_sums(sums: DataFrame, provider: DataFrame) -> DataFrame:
    """The monthly workforce mart from :func:`facility_month_sums` output."""
    monthly = (
        _monthly_by_provider(sums, provider)
        .withColumnRenamed("provnum", "facility_id")
        .groupBy(*MONTH_KEYS)
        .agg(
            F.sum("employee_hours").alias("total_employee_hours"),
            F.sum("contractor_hours").alias("total_contractor_hours"),
            F.sum("nursing_hours").alias("total_nursing_hours"),
            F.sum("days").cast("bigint").alias("days_reported"),
        )
    )
    total = F.col("total_nursing_hours")

    def share(c: str):
        return F.when(total > 0, F.col(c) / total * 100).otherwise(F.lit(0.0))

    return (
        monthly.withColumns(
            {
                "employee_pct": share("total_employee_hours"),
                "contractor_pct": share("total_contractor_hours"),
            }
        )
        .withColumns(
            {
                "staffing_model": L.staffing_model(F.col("contractor_pct")),
                "estimated_cost_equivalent_hours": F.col("total_employee_hours")
                + 1.75 * F.col("total_contractor_hours"),
            }
        )
        .select(*WORKFORCE_COLUMNS)
    )


def contractor_premium_trend(workforce: DataFrame) -> DataFrame:
    """Contractor share and cost premium per state and month, as ratios of summed hours of the monthly workforce mart."""
    sums = workforce.groupBy("state", "month").agg(
        F.count_distinct("facility_id").alias("facilities"),
        F.sum("total_nursing_hours").alias("total_hours"),
        F.sum("total_contractor_hours").alias("contractor_hours"),
        F.sum("estimated_cost_equivalent_hours").alias("cost_equivalent_hours"),
    )
    return sums.withColumns(
        {
            "contractor_pct": F.try_divide("contractor_hours", "total_hours") * 100,
            "cost_premium_pct": (F.try_divide("cost_equivalent_hours", "total_hours") - 1) * 100,
        }
    )


OCCUPANCY_COLUMNS = [
    "facility_id", "facility_name", "state", "avg_occupancy_pct", "min_occupancy_pct", "max_occupancy_pct",
    "occupancy_volatility", "avg_nursing_hprd", "nursing_hprd_volatility", "staffing_occupancy_correlation",
    "days_low_occupancy", "days_medium_occupancy", "days_high_occupancy", "avg_hprd_high_occupancy",
    "avg_hprd_low_occupancy", "total_days", "staffing_flexibility", "occupancy_utilization_category",
]


def staffing_vs_occupancy(pbj: DataFrame, provider: DataFrame) -> DataFrame:
    """Per facility: occupancy statistics, staffing volatility and their correlation."""
    daily = staffing_daily(pbj, provider)
    o, h = F.col("occupancy_rate_pct"), F.col("total_nursing_hprd")
    agg = daily.groupBy("facility_id", "facility_name", "state").agg(
        F.avg(o).alias("avg_occupancy_pct"),
        F.min(o).alias("min_occupancy_pct"),
        F.max(o).alias("max_occupancy_pct"),
        F.stddev_samp(o).alias("occupancy_volatility"),
        F.avg(h).alias("avg_nursing_hprd"),
        F.stddev_samp(h).alias("nursing_hprd_volatility"),
        pearson(h, o).alias("staffing_occupancy_correlation"),
        F.count_if(o < 70).alias("days_low_occupancy"),
        F.count_if((o >= 70) & (o <= 85)).alias("days_medium_occupancy"),
        F.count_if(o > 85).alias("days_high_occupancy"),
        F.avg(F.when(o > 85, h)).alias("avg_hprd_high_occupancy"),
        F.avg(F.when(o < 70, h)).alias("avg_hprd_low_occupancy"),
        F.count(F.lit(1)).alias("total_days"),
    )
    return agg.withColumns(
        {
            "staffing_flexibility": L.staffing_flexibility(
                F.col("avg_hprd_high_occupancy") - F.col("avg_hprd_low_occupancy")
            ),
            "occupancy_utilization_category": L.occupancy_utilization(F.col("avg_occupancy_pct")),
        }
    ).select(*OCCUPANCY_COLUMNS)


QUALITY_MART_COLUMNS = [
    "facility_id", "facility_name", "state", "reported_total_nursing_hprd", "reported_rn_hprd",
    "overall_rating", "health_inspection_rating", "quality_measure_rating", "staffing_rating",
    "readmission_rate_short_stay", "ed_visit_rate_short_stay", "hospitalization_rate_long_stay",
    "total_penalties", "total_fines", "health_deficiencies", "composite_quality_score", "quality_tier",
    "staffing_quality_category",
]


def staffing_vs_quality(quality: DataFrame) -> DataFrame:
    """Quality scores placed in a staffing-quality quadrant (a NULL on either side is Low, Low)."""
    return quality.withColumn(
        "staffing_quality_category",
        L.staffing_quality_quadrant(F.col("reported_total_nursing_hprd"), F.col("overall_rating")),
    ).select(*QUALITY_MART_COLUMNS)


def high_risk_facilities(quality: DataFrame, state_averages: DataFrame) -> DataFrame:
    """Every provider record with its risk flags, score, category and priority."""
    return facility_risk_factors(quality, state_averages).select(*RISK_COLUMNS)


def restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Facility-months of the workforce mart that are new in ``after``, or there with more reported days than ``before``."""
    keys = ["facility_id", "facility_name", "state", "ownership_type", "month"]
    values = {"days": "days_reported", "hours": "total_nursing_hours", "contractor_pct": "contractor_pct"}
    old = before.select(*(F.col(k).alias(f"_{k}") for k in keys), *(F.col(c).alias(f"{v}_before") for v, c in values.items()))
    new = after.select(*keys, *(F.col(c).alias(f"{v}_after") for v, c in values.items()))
    same = [new[k].eqNullSafe(old[f"_{k}"]) for k in keys]
    found = new.join(old, reduce(lambda a, b: a & b, same), "left").where(~F.col("days_before").eqNullSafe(F.col("days_after")))
    change = F.when(F.col("days_before").isNull(), "new").otherwise("restated").alias("change")
    return found.select(*keys, change, *(f"{v}_{side}" for v in values for side in ("before", "after")))


def build_marts(t, month_sums: DataFrame | None = None) -> dict[str, DataFrame]:
    """All five marts from a :class:`carewatch.sources.raw.RawTables`, as lazy DataFrames.

    Pass ``month_sums`` (a written copy of :func:`facility_month_sums`) to
    build both monthly marts from one scan of the staffing table.
    """
    quality = facility_quality_scores(t.provider_info, t.quality_claims, t.penalties, t.survey_summary)
    sums = month_sums if month_sums is not None else facility_month_sums(t.pbj_staffing)
    return {
        "mart_staffing_ratios": staffing_ratios_from_sums(sums, t.provider_info, t.state_averages),
        "mart_staffing_vs_occupancy": staffing_vs_occupancy(t.pbj_staffing, t.provider_info),
        "mart_staffing_vs_quality": staffing_vs_quality(quality),
        "mart_employee_vs_contractor": employee_vs_contractor_from_sums(sums, t.provider_info),
        "mart_high_risk_facilities": high_risk_facilities(quality, t.state_averages),
    }


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
# ---------------------------------------------------------------------------

STAFFING_RATIOS_CTE = (
    STAFFING_DAILY_CTE + """,
ratios_monthly AS (
  SELECT facility_id, facility_name, state, ownership_type, CAST(date_trunc('month', work_date) AS DATE) AS month,
         AVG(daily_census) AS avg_daily_census, AVG(occupancy_rate_pct) AS avg_occupancy_pct,
         AVG(rn_hprd) AS avg_rn_hprd, AVG(lpn_hprd) AS avg_lpn_hprd, AVG(cna_hprd) AS avg_cna_hprd,
         AVG(total_nursing_hprd) AS avg_total_nursing_hprd, SUM(total_nursing_hours) AS total_nursing_hours,
         COUNT(*) AS days_reported
  FROM staffing_daily GROUP BY ALL
),
staffing_ratios_monthly AS (
  SELECT m.*, s.reported_total_nurse_staffing_hours_per_resident_per_day AS state_benchmark_hprd,
         s.reported_rn_staffing_hours_per_resident_per_day AS state_benchmark_rn_hprd,
         m.avg_total_nursing_hprd - s.reported_total_nurse_staffing_hours_per_resident_per_day AS variance_from_state_avg,
         CASE WHEN m.avg_total_nursing_hprd >= s.reported_total_nurse_staffing_hours_per_resident_per_day
                THEN 'At or Above Benchmark'
              WHEN m.avg_total_nursing_hprd >= 0.9 * s.reported_total_nurse_staffing_hours_per_resident_per_day
                THEN 'Slightly Below Benchmark'
              ELSE 'Significantly Below Benchmark' END AS benchmark_category
  FROM ratios_monthly m LEFT JOIN state_averages s ON m.state = s.state_or_nation
)"""
)

STAFFING_RATIOS_MONTHLY_SQL = "WITH" + STAFFING_RATIOS_CTE + "\nSELECT * FROM staffing_ratios_monthly"

WORKFORCE_CTE = (
    STAFFING_DAILY_CTE + """,
workforce_sums AS (
  SELECT facility_id, facility_name, state, ownership_type, CAST(date_trunc('month', work_date) AS DATE) AS month,
         SUM(total_employee_hours) AS total_employee_hours, SUM(total_contractor_hours) AS total_contractor_hours,
         SUM(total_nursing_hours) AS total_nursing_hours, COUNT(*) AS days_reported
  FROM staffing_daily GROUP BY ALL
),
workforce_shares AS (
  SELECT *,
    CASE WHEN total_nursing_hours > 0 THEN total_employee_hours / total_nursing_hours * 100 ELSE 0 END AS employee_pct,
    CASE WHEN total_nursing_hours > 0 THEN total_contractor_hours / total_nursing_hours * 100 ELSE 0 END AS contractor_pct
  FROM workforce_sums
),
employee_vs_contractor_monthly AS (
  SELECT facility_id, facility_name, state, ownership_type, month, total_employee_hours, total_contractor_hours,
         total_nursing_hours, employee_pct, contractor_pct, days_reported,
         CASE WHEN contractor_pct >= 50 THEN 'Contractor Dependent' WHEN contractor_pct >= 25 THEN 'Mixed Model'
              WHEN contractor_pct >= 10 THEN 'Primarily Employee' ELSE 'Employee Only' END AS staffing_model,
         total_employee_hours + 1.75 * total_contractor_hours AS estimated_cost_equivalent_hours
  FROM workforce_shares
)"""
)

EMPLOYEE_VS_CONTRACTOR_MONTHLY_SQL = "WITH" + WORKFORCE_CTE + "\nSELECT * FROM employee_vs_contractor_monthly"

OCCUPANCY_CTE = (
    STAFFING_DAILY_CTE + """,
occupancy_stats AS (
  SELECT facility_id, facility_name, state,
         AVG(occupancy_rate_pct) AS avg_occupancy_pct, MIN(occupancy_rate_pct) AS min_occupancy_pct,
         MAX(occupancy_rate_pct) AS max_occupancy_pct, STDDEV_SAMP(occupancy_rate_pct) AS occupancy_volatility,
         AVG(total_nursing_hprd) AS avg_nursing_hprd, STDDEV_SAMP(total_nursing_hprd) AS nursing_hprd_volatility,
         CASE WHEN REGR_COUNT(total_nursing_hprd, occupancy_rate_pct) >= 2
                   AND MIN(CASE WHEN total_nursing_hprd IS NOT NULL THEN occupancy_rate_pct END)
                       < MAX(CASE WHEN total_nursing_hprd IS NOT NULL THEN occupancy_rate_pct END)
                   AND MIN(CASE WHEN occupancy_rate_pct IS NOT NULL THEN total_nursing_hprd END)
                       < MAX(CASE WHEN occupancy_rate_pct IS NOT NULL THEN total_nursing_hprd END)
              THEN GREATEST(-1.0, LEAST(1.0, CORR(total_nursing_hprd, occupancy_rate_pct))) END
           AS staffing_occupancy_correlation,
         COUNT(*) FILTER (WHERE occupancy_rate_pct < 70) AS days_low_occupancy,
         COUNT(*) FILTER (WHERE occupancy_rate_pct >= 70 AND occupancy_rate_pct <= 85) AS days_medium_occupancy,
         COUNT(*) FILTER (WHERE occupancy_rate_pct > 85) AS days_high_occupancy,
         AVG(CASE WHEN occupancy_rate_pct > 85 THEN total_nursing_hprd END) AS avg_hprd_high_occupancy,
         AVG(CASE WHEN occupancy_rate_pct < 70 THEN total_nursing_hprd END) AS avg_hprd_low_occupancy,
         COUNT(*) AS total_days
  FROM staffing_daily GROUP BY facility_id, facility_name, state
),
staffing_vs_occupancy AS (
  SELECT *,
    CASE WHEN avg_hprd_high_occupancy - avg_hprd_low_occupancy > 0.5 THEN 'High Flexibility'
         WHEN avg_hprd_high_occupancy - avg_hprd_low_occupancy > 0.2 THEN 'Medium Flexibility'
         ELSE 'Low Flexibility' END AS staffing_flexibility,
    CASE WHEN avg_occupancy_pct >= 85 THEN 'High Utilization' WHEN avg_occupancy_pct >= 70 THEN 'Medium Utilization'
         ELSE 'Low Utilization' END AS occupancy_utilization_category
  FROM occupancy_stats
)"""
)

STAFFING_VS_OCCUPANCY_SQL = "WITH" + OCCUPANCY_CTE + "\nSELECT * FROM staffing_vs_occupancy"

STAFFING_VS_QUALITY_TAIL = """
staffing_vs_quality AS (
  SELECT facility_id, facility_name, state, reported_total_nursing_hprd, reported_rn_hprd, overall_rating,
         health_inspection_rating, quality_measure_rating, staffing_rating, readmission_rate_short_stay,
         ed_visit_rate_short_stay, hospitalization_rate_long_stay, total_penalties, total_fines,
         health_deficiencies, composite_quality_score, quality_tier,
         CASE WHEN reported_total_nursing_hprd >= 4.0 AND overall_rating >= 4 THEN 'High Staffing, High Quality'
              WHEN reported_total_nursing_hprd >= 4.0 AND overall_rating < 4 THEN 'High Staffing, Low Quality'
              WHEN reported_total_nursing_hprd < 4.0 AND overall_rating >= 4 THEN 'Low Staffing, High Quality'
              ELSE 'Low Staffing, Low Quality' END AS staffing_quality_category
  FROM facility_quality_scores
)"""

STAFFING_VS_QUALITY_CTE = FACILITY_QUALITY_SCORES_CTE + "," + STAFFING_VS_QUALITY_TAIL

STAFFING_VS_QUALITY_SQL = "WITH" + STAFFING_VS_QUALITY_CTE + "\nSELECT * FROM staffing_vs_quality"

HIGH_RISK_FACILITIES_SQL = "WITH" + HIGH_RISK_CTE + """
SELECT facility_id, facility_name, state, overall_rating, reported_total_nursing_hprd, total_nurse_turnover_pct,
       total_penalties, health_deficiencies, risk_low_staffing, risk_high_turnover, risk_low_rating,
       risk_high_penalties, risk_high_readmissions, risk_abuse_deficiencies, total_risk_score, risk_category,
       intervention_priority, state_avg_nursing_hprd, state_avg_turnover_pct
FROM high_risk_facilities"""

CONTRACTOR_PREMIUM_TREND_SQL = f"""
SELECT state, month, count(DISTINCT facility_id) AS facilities, sum(total_nursing_hours) AS total_hours, sum(total_contractor_hours) AS contractor_hours,
       sum(estimated_cost_equivalent_hours) AS cost_equivalent_hours,
       sum(total_contractor_hours) / nullif(sum(total_nursing_hours), 0) * 100 AS contractor_pct,
       (sum(estimated_cost_equivalent_hours) / nullif(sum(total_nursing_hours), 0) - 1) * 100 AS cost_premium_pct
FROM ({EMPLOYEE_VS_CONTRACTOR_MONTHLY_SQL}) GROUP BY state, month"""

_EARLIER_SQL = ", ".join(f"{t} AS (SELECT * FROM memory.main.{t} WHERE load_dt < DATE '2025-01-01')" for t in ("pbj_staffing", "provider_info"))

MART_RESTATEMENTS_SQL = f"""
WITH after AS ({EMPLOYEE_VS_CONTRACTOR_MONTHLY_SQL}),
before AS (WITH {_EARLIER_SQL} SELECT * FROM ({EMPLOYEE_VS_CONTRACTOR_MONTHLY_SQL}))
SELECT a.facility_id, a.facility_name, a.state, a.ownership_type, a.month, CASE WHEN b.days_reported IS NULL THEN 'new' ELSE 'restated' END AS change,
       b.days_reported AS days_before, a.days_reported AS days_after, b.total_nursing_hours AS hours_before, a.total_nursing_hours AS hours_after,
       b.contractor_pct AS contractor_pct_before, a.contractor_pct AS contractor_pct_after
FROM after a LEFT JOIN before b ON a.facility_id IS NOT DISTINCT FROM b.facility_id AND a.facility_name IS NOT DISTINCT FROM b.facility_name
  AND a.state IS NOT DISTINCT FROM b.state AND a.ownership_type IS NOT DISTINCT FROM b.ownership_type AND a.month IS NOT DISTINCT FROM b.month
WHERE b.days_reported IS DISTINCT FROM a.days_reported"""
