"""Draft facility-month models: metrics, computed state benchmark, and a draft quality score.

These drafts feed no mart.  They are kept because analysts use them: the
metrics model puts claims outcomes beside monthly staffing, the calculation
model benchmarks each facility-month against a state mean computed from the
data, and the draft score is reproduced as written (it rewards low ratings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewatch.functions import labels as L
from carewatch.operators.models import staffing_hours

METRIC_KEYS = [
    "facility_id", "facility_name", "state", "city", "ownership_type", "certified_beds", "overall_rating", "month",
]

METRICS_COLUMNS = [
    *METRIC_KEYS, "avg_monthly_census", "avg_rn_hprd", "avg_lpn_hprd", "avg_cna_hprd", "avg_total_hprd",
    "total_emp_hours", "total_ctr_hours", "emp_pct", "readmission_rate_shortstay",
    "hospitalization_rate_longstay", "ed_visit_rate_shortstay",
]


def claims_outcomes(claims: DataFrame) -> DataFrame:
    """Per ccn over all deliveries: max adjusted score of codes 521, 551 and 522."""
    def best(code: int):
        return F.max(F.when(F.col("measure_code") == code, F.col("adjusted_score")))

    return claims.groupBy(F.col("ccn").alias("facility_id")).agg(
        best(521).alias("readmission_rate_shortstay"),
        best(551).alias("hospitalization_rate_longstay"),
        best(522).alias("ed_visit_rate_shortstay"),
    )


def facility_metrics_monthly(pbj: DataFrame, provider: DataFrame, claims: DataFrame) -> DataFrame:
    """Per facility and month: census, role HPRD, workforce hours and claims outcomes.

    Staffing is summed per (provnum, month) before the provider join, and the
    one-row-per-facility outcomes are joined after grouping.
    """
    h = staffing_hours(pbj)
    census = F.col("daily_census")
    direct_total = (F.col("total_rn_hours") + F.col("total_lpn_hours") + F.col("cna_hours")) / census
    sums = h.groupBy("provnum", F.trunc("work_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(census).alias("census_sum"),
        F.sum(F.col("total_rn_hours") / census).alias("rn_sum"),
        F.sum(F.col("total_lpn_hours") / census).alias("lpn_sum"),
        F.sum(F.col("cna_hours") / census).alias("cna_sum"),
        F.count("cna_hours").alias("cna_n"),
        F.sum(direct_total).alias("total_sum"),
        F.count(direct_total).alias("total_n"),
        F.sum("total_employee_hours").alias("emp"),
        F.sum("total_contractor_hours").alias("ctr"),
        F.sum(F.col("total_employee_hours") + F.col("total_contractor_hours")).alias("emp_ctr"),
    )
    prov = provider.select(
        F.col("ccn"),
        F.col("provider_name").alias("facility_name"),
        "state",
        F.col("city_town").alias("city"),
        "ownership_type",
        F.col("number_of_certified_beds").alias("certified_beds"),
        "overall_rating",
    )
    grouped = (
        sums.join(prov, sums["provnum"] == prov["ccn"], "inner")
        .withColumnRenamed("provnum", "facility_id")
        .groupBy(*METRIC_KEYS)
        .agg(*[F.sum(c).alias(c) for c in ("days", "census_sum", "rn_sum", "lpn_sum", "cna_sum", "cna_n",
                                             "total_sum", "total_n", "emp", "ctr", "emp_ctr")])
    )

    def mean(total: str, n: str):
        return F.when(F.col(n) > 0, F.col(total) / F.col(n))

    metrics = grouped.select(
        *METRIC_KEYS,
        mean("census_sum", "days").alias("avg_monthly_census"),
        mean("rn_sum", "days").alias("avg_rn_hprd"),
        mean("lpn_sum", "days").alias("avg_lpn_hprd"),
        mean("cna_sum", "cna_n").alias("avg_cna_hprd"),
        mean("total_sum", "total_n").alias("avg_total_hprd"),
        F.col("emp").alias("total_emp_hours"),
        F.col("ctr").alias("total_ctr_hours"),
        F.when(F.col("emp_ctr") != 0, F.col("emp") / F.col("emp_ctr") * 100).alias("emp_pct"),
    )
    return metrics.join(claims_outcomes(claims), "facility_id", "left").select(*METRICS_COLUMNS)


def staffing_calculations(metrics: DataFrame) -> DataFrame:
    """Each facility-month against the mean of its state's facility-months.

    The per-state means are a small aggregate; adaptive execution broadcasts
    them at runtime once their real size is known.
    """
    state_avg = (
        metrics.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.avg("avg_total_hprd").alias("state_avg_hprd"))
    )
    joined = metrics.join(state_avg, "state", "left")
    hprd, bench = F.col("avg_total_hprd"), F.col("state_avg_hprd")
    category = (
        F.when(hprd >= 1.2 * bench, "High Staffing")
        .when(hprd >= 0.8 * bench, "Adequate Staffing")
        .otherwise("Low Staffing")
    )
    return joined.select(
        "facility_id", "facility_name", "state", "month", "avg_total_hprd", "state_avg_hprd",
        (hprd - bench).alias("hprd_vs_state"),
        F.when(bench != 0, (hprd / bench - 1) * 100).alias("pct_above_state"),
        F.when(F.col("certified_beds") != 0, F.col("avg_monthly_census") / F.col("certified_beds") * 100).alias(
            "occupancy_rate"
        ),
        category.alias("staffing_category"),
    )


def draft_quality_scores(metrics: DataFrame, penalties: DataFrame) -> DataFrame:
    """Facility-month score ((5 - rating) * 20 + (100 - readmission) + 20 if no fines) / 3 and tier."""
    fines = penalties.groupBy(F.col("ccn").alias("facility_id")).agg(F.sum("fine_amount").alias("fines"))
    joined = metrics.join(fines, "facility_id", "left").withColumn(
        "total_penalties", F.coalesce(F.col("fines"), F.lit(0).cast("decimal(38,2)"))
    )
    r = F.coalesce(F.col("overall_rating"), F.lit(0))
    m = F.coalesce(F.col("readmission_rate_shortstay"), F.lit(0.0))
    bonus = F.when(F.col("total_penalties") == 0, F.lit(20)).otherwise(F.lit(0))
    score = ((5 - r) * 20 + (100 - m) + bonus) / 3.0
    return joined.select(
        "facility_id", "facility_name", "state", "month", "overall_rating", "readmission_rate_shortstay",
        "total_penalties",
        score.cast("double").alias("composite_quality_score"),
        L.quality_tier(F.col("overall_rating")).alias("quality_tier"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
# ---------------------------------------------------------------------------

FACILITY_METRICS_MONTHLY_SQL = """
WITH s AS (
  SELECT provnum, mdscensus, CAST(date_trunc('month', workdate) AS DATE) AS month,
    COALESCE(hrs_rndon, 0) + COALESCE(hrs_rnadmin, 0) + COALESCE(hrs_rn, 0) AS rn,
    COALESCE(hrs_lpnadmin, 0) + COALESCE(hrs_lpn, 0) AS lpn, hrs_cna AS cna,
    COALESCE(hrs_rndon_emp, 0) + COALESCE(hrs_rnadmin_emp, 0) + COALESCE(hrs_rn_emp, 0)
      + COALESCE(hrs_lpnadmin_emp, 0) + COALESCE(hrs_lpn_emp, 0) + COALESCE(hrs_cna_emp, 0) AS emp,
    COALESCE(hrs_rndon_ctr, 0) + COALESCE(hrs_rnadmin_ctr, 0) + COALESCE(hrs_rn_ctr, 0)
      + COALESCE(hrs_lpnadmin_ctr, 0) + COALESCE(hrs_lpn_ctr, 0) + COALESCE(hrs_cna_ctr, 0) AS ctr
  FROM pbj_staffing WHERE mdscensus > 0
),
d AS (
  SELECT s.*, p.provider_name AS facility_name, p.state, p.city_town AS city, p.ownership_type,
         p.number_of_certified_beds AS certified_beds, p.overall_rating
  FROM s JOIN provider_info p ON s.provnum = p.ccn
),
outcomes AS (
  SELECT ccn AS facility_id,
         MAX(CASE WHEN measure_code = 521 THEN adjusted_score END) AS readmission_rate_shortstay,
         MAX(CASE WHEN measure_code = 551 THEN adjusted_score END) AS hospitalization_rate_longstay,
         MAX(CASE WHEN measure_code = 522 THEN adjusted_score END) AS ed_visit_rate_shortstay
  FROM quality_claims GROUP BY ccn
),
g AS (
  SELECT provnum AS facility_id, facility_name, state, city, ownership_type, certified_beds, overall_rating, month,
         AVG(mdscensus) AS avg_monthly_census, AVG(rn / mdscensus) AS avg_rn_hprd, AVG(lpn / mdscensus) AS avg_lpn_hprd,
         AVG(cna / mdscensus) AS avg_cna_hprd, AVG((rn + lpn + cna) / mdscensus) AS avg_total_hprd,
         SUM(emp) AS total_emp_hours, SUM(ctr) AS total_ctr_hours,
         CASE WHEN SUM(emp + ctr) <> 0 THEN SUM(emp) / SUM(emp + ctr) * 100 END AS emp_pct
  FROM d GROUP BY ALL
),
facility_metrics_monthly AS (
  SELECT g.*, o.readmission_rate_shortstay, o.hospitalization_rate_longstay, o.ed_visit_rate_shortstay
  FROM g LEFT JOIN outcomes o USING (facility_id)
)
SELECT * FROM facility_metrics_monthly"""

_METRICS_CTE = FACILITY_METRICS_MONTHLY_SQL[: FACILITY_METRICS_MONTHLY_SQL.rindex("SELECT * FROM")]

STAFFING_CALCULATIONS_SQL = _METRICS_CTE.rstrip() + """,
state_avg AS (
  SELECT state, AVG(avg_total_hprd) AS state_avg_hprd FROM facility_metrics_monthly
  WHERE state IS NOT NULL GROUP BY state
)
SELECT m.facility_id, m.facility_name, m.state, m.month, m.avg_total_hprd, s.state_avg_hprd,
       m.avg_total_hprd - s.state_avg_hprd AS hprd_vs_state,
       CASE WHEN s.state_avg_hprd <> 0 THEN (m.avg_total_hprd / s.state_avg_hprd - 1) * 100 END AS pct_above_state,
       CASE WHEN m.certified_beds <> 0 THEN m.avg_monthly_census / m.certified_beds * 100 END AS occupancy_rate,
       CASE WHEN m.avg_total_hprd >= 1.2 * s.state_avg_hprd THEN 'High Staffing'
            WHEN m.avg_total_hprd >= 0.8 * s.state_avg_hprd THEN 'Adequate Staffing'
            ELSE 'Low Staffing' END AS staffing_category
FROM facility_metrics_monthly m LEFT JOIN state_avg s ON m.state = s.state"""

DRAFT_QUALITY_SCORES_SQL = _METRICS_CTE.rstrip() + """,
fines AS (SELECT ccn AS facility_id, SUM(fine_amount) AS fines FROM penalties GROUP BY ccn),
j AS (
  SELECT m.*, COALESCE(f.fines, 0) AS total_penalties
  FROM facility_metrics_monthly m LEFT JOIN fines f USING (facility_id)
)
SELECT facility_id, facility_name, state, month, overall_rating, readmission_rate_shortstay,
       CAST(total_penalties AS DECIMAL(38, 2)) AS total_penalties,
       ((5 - COALESCE(overall_rating, 0)) * 20 + (100 - COALESCE(readmission_rate_shortstay, 0))
        + CASE WHEN total_penalties = 0 THEN 20 ELSE 0 END) / 3.0 AS composite_quality_score,
       CASE WHEN overall_rating >= 4 THEN 'High Quality' WHEN overall_rating >= 3 THEN 'Medium Quality'
            WHEN overall_rating >= 2 THEN 'Low Quality' ELSE 'Very Low Quality' END AS quality_tier
FROM j"""
