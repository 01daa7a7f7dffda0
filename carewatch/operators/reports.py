"""Report queries over the marts: slices, headline figures, breakdowns and histories.

Each report is a distributed query returning a DataFrame.  Conventions:

* In a slice an empty list (or ``None``) means *no filter*, and the state
  ``"All States"`` means no state filter.
* Top-k lists use ``orderBy(...).limit(k)``, which Spark runs as a per-partition
  top-k followed by a k-row merge; positions are numbered only on those k rows.
* "Latest month" and "last n months" are uncorrelated scalar subqueries.
* Sort keys always end in enough columns to make ties deterministic.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carewatch.functions import labels as L
from carewatch.operators.marts import HIGH_RISK_CTE as _RISK
from carewatch.operators.marts import OCCUPANCY_CTE as _OCC
from carewatch.operators.marts import STAFFING_RATIOS_CTE as _RATIOS
from carewatch.operators.marts import STAFFING_VS_QUALITY_CTE as _QUALITY
from carewatch.operators.marts import STAFFING_VS_QUALITY_TAIL as _QUALITY_TAIL
from carewatch.operators.marts import WORKFORCE_CTE as _WORK

ALL_STATES = "All States"


# --------------------------------------------------------------------------- helpers


def filter_mart(df: DataFrame, filters: dict) -> DataFrame:
    """AND of equality (scalar value) and IN (list value) conditions; empty lists are ignored."""
    cond = F.lit(True)
    for column, value in filters.items():
        if value is None:
            continue
        if isinstance(value, (list, tuple, set, frozenset)):
            values = list(value)
            if not values:
                continue
            cond = cond & F.col(column).isin(values)
        else:
            cond = cond & (F.col(column) == F.lit(value))
    return df.where(cond)


def _state_filter(state: str | None) -> dict:
    return {} if state in (None, ALL_STATES) else {"state": state}


def distinct_states(mart: DataFrame, drop_null: bool = False) -> DataFrame:
    """Sorted distinct states of a mart; the staffing page drops NULL."""
    states = mart.select("state").distinct()
    if drop_null:
        states = states.where(F.col("state").isNotNull())
    return states.orderBy(F.col("state").asc_nulls_first())


def latest_rows(df: DataFrame, column: str = "month", back_months: int = 0) -> DataFrame:
    """Rows whose ``column`` is within ``back_months`` months of its greatest value (inclusive)."""
    latest = df.select(F.max(column)).scalar()
    if back_months:
        latest = F.add_months(latest, -back_months)
    return df.where(F.col(column) >= latest)


def numbered_top(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based position column."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole * 100)


# --------------------------------------------------------------------------- overview page


def risk_distribution(risk: DataFrame) -> DataFrame:
    """Facility records per risk category, most severe first."""
    counts = risk.groupBy("risk_category").agg(F.count(F.lit(1)).alias("facilities"))
    return counts.orderBy(L.category_rank(F.col("risk_category"), L.RISK_CATEGORIES), "risk_category")


def state_staffing_recent(ratios: DataFrame, k: int | None = None) -> DataFrame:
    """Mean monthly HPRD and facility count per state over the last four months."""
    recent = latest_rows(ratios, "month", back_months=3)
    out = recent.groupBy("state").agg(
        F.avg("avg_total_nursing_hprd").alias("avg_hprd"),
        F.count_distinct("facility_id").alias("facilities"),
    )
    out = out.orderBy(F.col("avg_hprd").desc_nulls_last(), F.col("state").asc_nulls_last())
    return out.limit(k) if k else out


def quality_distribution(quality: DataFrame) -> DataFrame:
    """Records and mean composite score per quality tier."""
    out = quality.groupBy("quality_tier").agg(
        F.count(F.lit(1)).alias("facilities"), F.avg("composite_quality_score").alias("avg_score")
    )
    return out.orderBy(F.col("avg_score").desc_nulls_last(), "quality_tier")


def staffing_model_recent(workforce: DataFrame) -> DataFrame:
    """Facilities and mean contractor share per staffing model over the last two months."""
    recent = latest_rows(workforce, "month", back_months=1)
    out = recent.groupBy("staffing_model").agg(
        F.count_distinct("facility_id").alias("facilities"),
        F.avg("contractor_pct").alias("avg_contractor_pct"),
    )
    return out.orderBy(F.col("facilities").desc(), "staffing_model")


def overview_kpis(risk: DataFrame, quality: DataFrame, ratios: DataFrame) -> DataFrame:
    """One row of headline figures.

    The three sources are tagged and unioned so a single aggregate produces the
    row; no join of one-row frames is needed.
    """
    parts = (
        risk.select(F.lit("risk").alias("src"), "facility_id", "risk_category")
        .unionByName(quality.select(F.lit("quality").alias("src"), "quality_tier"), allowMissingColumns=True)
        .unionByName(
            state_staffing_recent(ratios).select(F.lit("state").alias("src"), "avg_hprd"), allowMissingColumns=True
        )
    )
    src = F.col("src")
    agg = parts.agg(
        F.count_distinct(F.when(src == "risk", F.col("facility_id"))).alias("total_facilities"),
        F.count_if((src == "risk") & (F.col("risk_category") == "Critical Risk")).alias("critical_facilities"),
        F.count_if((src == "quality") & (F.col("quality_tier") == "High Quality")).alias("high_quality_facilities"),
        F.avg(F.when(src == "state", F.col("avg_hprd"))).alias("avg_state_hprd"),
    )
    total = F.col("total_facilities")
    return agg.select(
        "total_facilities",
        "critical_facilities",
        _share(F.col("critical_facilities"), total).alias("critical_pct"),
        "high_quality_facilities",
        _share(F.col("high_quality_facilities"), total).alias("high_quality_pct"),
        "avg_state_hprd",
    )


# --------------------------------------------------------------------------- staffing page


def staffing_slice(ratios: DataFrame, state: str | None = ALL_STATES, categories: Iterable[str] = ()) -> DataFrame:
    """Monthly staffing rows for a state and benchmark categories (empty means all)."""
    return filter_mart(ratios, {**_state_filter(state), "benchmark_category": list(categories)})


def staffing_kpis(slice_: DataFrame) -> DataFrame:
    """Distinct facilities, mean of facility mean HPRD, percent at or above benchmark, mean variance."""
    at = F.col("benchmark_category") == L.AT_OR_ABOVE
    per_facility = slice_.groupBy("facility_id").agg(
        F.avg("avg_total_nursing_hprd").alias("facility_hprd"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(at).alias("at_or_above"),
        F.sum("variance_from_state_avg").alias("variance_sum"),
        F.count("variance_from_state_avg").alias("variance_n"),
    )
    rows = F.sum("rows")
    return per_facility.agg(
        F.count("facility_id").alias("facilities"),
        F.avg(F.when(F.col("facility_id").isNotNull(), F.col("facility_hprd"))).alias("avg_hprd"),
        F.when(rows > 0, F.sum("at_or_above") / rows * 100).otherwise(F.lit(0.0)).alias("pct_at_or_above"),
        F.when(F.sum("variance_n") > 0, F.sum("variance_sum") / F.sum("variance_n")).alias("avg_variance"),
    )


def staffing_trend(slice_: DataFrame) -> DataFrame:
    """Per month: mean total, RN, LPN and aide HPRD."""
    return slice_.groupBy("month").agg(
        F.avg("avg_total_nursing_hprd").alias("avg_total_hprd"),
        F.avg("avg_rn_hprd").alias("avg_rn_hprd"),
        F.avg("avg_lpn_hprd").alias("avg_lpn_hprd"),
        F.avg("avg_cna_hprd").alias("avg_cna_hprd"),
    ).orderBy("month")


def benchmark_distribution(slice_: DataFrame) -> DataFrame:
    """Rows per benchmark category, count descending."""
    out = slice_.groupBy("benchmark_category").agg(F.count(F.lit(1)).alias("facility_months"))
    return out.orderBy(F.col("facility_months").desc(), F.col("benchmark_category").asc_nulls_last())


def staffing_by_state(slice_: DataFrame, k: int = 20) -> DataFrame:
    """Top k states by mean HPRD, with mean benchmark and distinct facilities."""
    per_state = slice_.where(F.col("state").isNotNull()).groupBy("state").agg(
        F.avg("avg_total_nursing_hprd").alias("avg_hprd"),
        F.avg("state_benchmark_hprd").alias("avg_benchmark"),
        F.count_distinct("facility_id").alias("facilities"),
    )
    return per_state.orderBy(F.col("avg_hprd").desc_nulls_last(), "state").limit(k)


def staffing_top_bottom(slice_: DataFrame, k: int = 10) -> DataFrame:
    """Highest and lowest k facility-months by HPRD in the slice's latest month."""
    latest = latest_rows(slice_, "month").where(F.col("avg_total_nursing_hprd").isNotNull())
    cols = ["facility_id", "facility_name", "state", "avg_total_nursing_hprd", "benchmark_category"]
    tie = [
        F.col("facility_id").asc_nulls_last(),
        F.col("state_benchmark_hprd").asc_nulls_last(),
        F.col("facility_name").asc_nulls_last(),
        F.col("state").asc_nulls_last(),
        F.col("benchmark_category").asc_nulls_last(),
    ]
    hprd = F.col("avg_total_nursing_hprd")
    top = numbered_top(latest, [hprd.desc(), *tie], k).withColumn("list", F.lit("top"))
    bottom = numbered_top(latest, [hprd.asc(), *tie], k).withColumn("list", F.lit("bottom"))
    return top.unionByName(bottom).select("list", "position", *cols)


# --------------------------------------------------------------------------- quality page


def quality_slice(
    quality: DataFrame,
    tiers: Iterable[str] = (),
    quadrants: Iterable[str] = (),
    state: str | None = ALL_STATES,
) -> DataFrame:
    """Quality rows for tiers, quadrants and a state; a NULL overall rating then counts as 1."""
    sliced = filter_mart(
        quality,
        {"quality_tier": list(tiers), "staffing_quality_category": list(quadrants), **_state_filter(state)},
    )
    return sliced.withColumn("overall_rating", F.coalesce(F.col("overall_rating"), F.lit(1).cast("bigint")))


def quality_kpis(slice_: DataFrame) -> DataFrame:
    """Records, mean score, percent High Quality and mean rating of a quality slice."""
    n = F.count(F.lit(1))
    return slice_.agg(
        n.alias("facilities"),
        F.avg("composite_quality_score").alias("avg_score"),
        F.when(n > 0, F.count_if(F.col("quality_tier") == "High Quality") / n * 100).alias("pct_high_quality"),
        F.avg("overall_rating").alias("avg_rating"),
    )


def staffing_quality_matrix(slice_: DataFrame) -> DataFrame:
    """Records per staffing-quality quadrant, most first."""
    out = slice_.groupBy("staffing_quality_category").agg(F.count(F.lit(1)).alias("facilities"))
    return out.orderBy(F.col("facilities").desc(), F.col("staffing_quality_category").asc_nulls_last())


def rating_distribution(slice_: DataFrame) -> DataFrame:
    """Records per overall rating, ascending."""
    out = slice_.groupBy("overall_rating").agg(F.count(F.lit(1)).alias("facilities"))
    return out.orderBy("overall_rating")


def quality_tier_stats(slice_: DataFrame) -> DataFrame:
    """Per quality tier: records and mean score, rating, staffing, readmission, deficiencies, penalties."""
    return slice_.groupBy("quality_tier").agg(
        F.count(F.lit(1)).alias("facilities"),
        F.avg("composite_quality_score").alias("avg_score"),
        F.avg("overall_rating").alias("avg_rating"),
        F.avg("reported_total_nursing_hprd").alias("avg_hprd"),
        F.avg("readmission_rate_short_stay").alias("avg_readmission"),
        F.avg("health_deficiencies").alias("avg_deficiencies"),
        F.avg("total_penalties").alias("avg_penalties"),
    )


# --------------------------------------------------------------------------- workforce page


def workforce_slice(workforce: DataFrame, models: Iterable[str] = (), state: str | None = ALL_STATES) -> DataFrame:
    """Workforce rows for staffing models and a state (empty means all)."""
    return filter_mart(workforce, {"staffing_model": list(models), **_state_filter(state)})


def workforce_kpis(slice_: DataFrame) -> DataFrame:
    """Distinct facilities, mean of facility mean shares, and total hours of a workforce slice."""
    per_facility = slice_.groupBy("facility_id").agg(
        F.avg("employee_pct").alias("e"), F.avg("contractor_pct").alias("c"), F.sum("total_nursing_hours").alias("h")
    )
    nonnull = F.col("facility_id").isNotNull()
    return per_facility.agg(
        F.count("facility_id").alias("facilities"),
        F.avg(F.when(nonnull, F.col("e"))).alias("avg_employee_pct"),
        F.avg(F.when(nonnull, F.col("c"))).alias("avg_contractor_pct"),
        F.sum("h").alias("total_hours"),
    )


def staffing_model_latest(slice_: DataFrame) -> DataFrame:
    """Rows per staffing model in the slice's latest month."""
    latest = latest_rows(slice_, "month")
    return latest.groupBy("staffing_model").agg(F.count(F.lit(1)).alias("facility_months"))


def staffing_model_trend(slice_: DataFrame) -> DataFrame:
    """Rows per month and staffing model."""
    return slice_.groupBy("month", "staffing_model").agg(F.count(F.lit(1)).alias("facility_months"))


def workforce_trend(slice_: DataFrame) -> DataFrame:
    """Per month: mean employee and contractor shares and summed hours."""
    return slice_.groupBy("month").agg(
        F.avg("employee_pct").alias("avg_employee_pct"),
        F.avg("contractor_pct").alias("avg_contractor_pct"),
        F.sum("total_employee_hours").alias("employee_hours"),
        F.sum("total_contractor_hours").alias("contractor_hours"),
    ).orderBy("month")


def workforce_by_state(slice_: DataFrame, k: int = 20) -> DataFrame:
    """Top k states by mean contractor share, with mean employee share and facilities."""
    per_state = slice_.where(F.col("state").isNotNull()).groupBy("state").agg(
        F.avg("employee_pct").alias("avg_employee_pct"),
        F.avg("contractor_pct").alias("avg_contractor_pct"),
        F.count_distinct("facility_id").alias("facilities"),
    )
    return per_state.orderBy(F.col("avg_contractor_pct").desc_nulls_last(), "state").limit(k)


def staffing_model_stats(slice_: DataFrame) -> DataFrame:
    """Per staffing model: facilities, mean shares, hour totals and contractor cost premium."""
    out = slice_.groupBy("staffing_model").agg(
        F.count_distinct("facility_id").alias("facilities"),
        F.avg("employee_pct").alias("avg_employee_pct"),
        F.avg("contractor_pct").alias("avg_contractor_pct"),
        F.sum("total_employee_hours").alias("employee_hours"),
        F.sum("total_contractor_hours").alias("contractor_hours"),
        F.sum("total_nursing_hours").alias("total_hours"),
        F.sum("estimated_cost_equivalent_hours").alias("cost_equivalent_hours"),
    )
    total = F.col("total_hours")
    premium = F.when(total != 0, (F.col("cost_equivalent_hours") / total - 1) * 100)
    return out.withColumn("cost_premium_pct", premium)


def workforce_top(slice_: DataFrame, k: int = 10) -> DataFrame:
    """Top k contractor-reliant and employee-reliant facilities in the latest month."""
    latest = latest_rows(slice_, "month")
    tie = [
        F.col("facility_id").asc_nulls_last(),
        F.col("facility_name").asc_nulls_last(),
        F.col("state").asc_nulls_last(),
        F.col("ownership_type").asc_nulls_last(),
    ]
    cols = ["list", "position", "facility_id", "facility_name", "state", "share", "staffing_model"]
    ctr = numbered_top(latest, [F.col("contractor_pct").desc(), *tie], k)
    emp = numbered_top(latest, [F.col("employee_pct").desc(), *tie], k)
    return (
        ctr.withColumns({"list": F.lit("contractor"), "share": F.col("contractor_pct")})
        .select(*cols)
        .unionByName(emp.withColumns({"list": F.lit("employee"), "share": F.col("employee_pct")}).select(*cols))
    )


# --------------------------------------------------------------------------- risk page

DEFAULT_RISK_CATEGORIES = ("Critical Risk", "High Risk", "Medium Risk")
DEFAULT_PRIORITIES = (1, 2)


def risk_slice(
    risk: DataFrame,
    categories: Iterable[str] = DEFAULT_RISK_CATEGORIES,
    priorities: Iterable[int] = DEFAULT_PRIORITIES,
    state: str | None = ALL_STATES,
    factors: Iterable[str] = L.RISK_FLAGS,
) -> DataFrame:
    """Risk rows by category, priority, state and any chosen flag set; most at risk first."""
    sliced = filter_mart(
        risk,
        {"risk_category": list(categories), "intervention_priority": list(priorities), **_state_filter(state)},
    )
    chosen = list(factors)
    if chosen:
        any_flag = F.lit(False)
        for name in chosen:
            any_flag = any_flag | (F.col(name) == 1)
        sliced = sliced.where(any_flag)
    return sliced.orderBy(F.col("total_risk_score").desc(), F.col("intervention_priority").asc())


def risk_kpis(slice_: DataFrame) -> DataFrame:
    """Records, critical count and share, mean score and first-priority count of a risk slice."""
    n = F.count(F.lit(1))
    critical = F.count_if(F.col("risk_category") == "Critical Risk")
    return slice_.agg(
        n.alias("facilities"),
        critical.alias("critical"),
        F.when(n > 0, critical / n * 100).alias("critical_pct"),
        F.avg("total_risk_score").alias("avg_risk_score"),
        F.count_if(F.col("intervention_priority") == 1).alias("priority_1"),
    )


def risk_factor_counts(slice_: DataFrame) -> DataFrame:
    """Six (factor label, flag total) rows; totals are 0 for an empty slice."""
    sums = slice_.agg(
        *[F.coalesce(F.sum(flag), F.lit(0)).cast("bigint").alias(label) for flag, label in zip(L.RISK_FLAGS, L.RISK_FACTOR_LABELS)]
    )
    return sums.unpivot([], list(L.RISK_FACTOR_LABELS), "item", "count")


def risk_breakdowns(slice_: DataFrame) -> DataFrame:
    """Counts per intervention priority, per risk score, and per risk factor."""
    by_priority = slice_.groupBy(F.col("intervention_priority").cast("string").alias("item")).agg(
        F.count(F.lit(1)).alias("count")
    )
    by_score = slice_.groupBy(F.col("total_risk_score").cast("string").alias("item")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return (
        by_priority.select(F.lit("priority").alias("breakdown"), "item", "count")
        .unionByName(by_score.select(F.lit("score").alias("breakdown"), "item", "count"))
        .unionByName(risk_factor_counts(slice_).select(F.lit("factor").alias("breakdown"), "item", "count"))
    )


def top_risk_facilities(slice_: DataFrame, k: int = 20) -> DataFrame:
    """Top k records of a risk slice by score, with deterministic tie-breaks."""
    order = [
        F.col("total_risk_score").desc(),
        F.col("intervention_priority").asc(),
        F.col("facility_id").asc_nulls_last(),
        F.col("state_avg_nursing_hprd").asc_nulls_last(),
        F.col("facility_name").asc_nulls_last(),
        F.col("state").asc_nulls_last(),
        F.col("overall_rating").asc_nulls_last(),
        F.col("total_penalties").asc_nulls_last(),
    ]
    return numbered_top(slice_, order, k).select(
        "position", "facility_id", "facility_name", "state", "total_risk_score", "risk_category",
        "intervention_priority", "overall_rating", "total_penalties",
    )


def risk_by_state(slice_: DataFrame, k: int = 20) -> DataFrame:
    """Top k states of a risk slice by mean risk score, with record and critical counts."""
    per_state = slice_.where(F.col("state").isNotNull()).groupBy("state").agg(
        F.count(F.lit(1)).alias("facilities"),
        F.avg("total_risk_score").alias("avg_risk_score"),
        F.count_if(F.col("risk_category") == "Critical Risk").alias("critical"),
    )
    return per_state.orderBy(F.col("avg_risk_score").desc_nulls_last(), "state").limit(k)


def risk_category_stats(slice_: DataFrame) -> DataFrame:
    """Per risk category: count, means and the low-staffing and abuse flag totals."""
    return slice_.groupBy("risk_category").agg(
        F.count(F.lit(1)).alias("facilities"),
        F.avg("total_risk_score").alias("avg_risk_score"),
        F.avg("overall_rating").alias("avg_rating"),
        F.avg("reported_total_nursing_hprd").alias("avg_hprd"),
        F.avg("total_penalties").alias("avg_penalties"),
        F.avg("health_deficiencies").alias("avg_deficiencies"),
        F.sum("risk_low_staffing").cast("bigint").alias("low_staffing"),
        F.sum("risk_abuse_deficiencies").cast("bigint").alias("abuse"),
    )


def critical_high_extract(slice_: DataFrame) -> DataFrame:
    """The slice's Critical and High risk rows, for export."""
    return slice_.where(F.col("risk_category").isin("Critical Risk", "High Risk"))


# --------------------------------------------------------------------------- facility lookup


def _by_ids(df: DataFrame, ids) -> DataFrame:
    """Rows whose facility_id is in ``ids`` (a list, or a DataFrame with facility_id); None keeps all."""
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        return df.join(ids.select("facility_id").distinct(), "facility_id", "left_semi")
    return df.where(F.col("facility_id").isin(list(ids)))


def facility_directory(risk: DataFrame, search: str | None = None) -> DataFrame:
    """Distinct (id, name, state) with a display label; optional case-insensitive search."""
    def part(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit("None"))

    out = risk.select("facility_id", "facility_name", "state").distinct().withColumn(
        "label", F.concat(part("facility_name"), F.lit(" ("), part("state"), F.lit(") - ID: "), part("facility_id"))
    )
    if search:
        out = out.where(F.lower(F.col("label")).contains(search.lower()))
    return out


def facility_profile(risk: DataFrame, quality: DataFrame, occupancy: DataFrame, ids=None) -> DataFrame:
    """Risk record with quality and occupancy behaviour for any set of facility ids."""
    base = _by_ids(risk, ids).select(
        "facility_id", "facility_name", "state", "overall_rating", "total_risk_score", "risk_category",
        "intervention_priority",
    )
    q = quality.select(
        "facility_id", "composite_quality_score", "quality_tier", "readmission_rate_short_stay",
        "staffing_quality_category",
    )
    o = occupancy.select(
        "facility_id", "avg_occupancy_pct", "staffing_occupancy_correlation", "staffing_flexibility",
        "occupancy_utilization_category",
    )
    return base.join(q, "facility_id", "left").join(o, "facility_id", "left")


def _two_decimals(c: str) -> Column:
    return F.when(F.col(c).isNotNull(), F.format_string("%.2f", F.col(c))).otherwise("N/A")


def staffing_history(ratios: DataFrame, ids=None, n: int = 12) -> DataFrame:
    """Each facility's latest n monthly staffing rows, formatted for display."""
    w = Window.partitionBy("facility_id").orderBy(
        F.col("month").desc(), F.col("state_benchmark_hprd").asc_nulls_first(), F.col("facility_name").asc_nulls_first()
    )
    ranked = _by_ids(ratios, ids).withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select(
        "facility_id",
        "rank",
        F.date_format("month", "yyyy-MM").alias("month"),
        _two_decimals("avg_total_nursing_hprd").alias("total_hprd"),
        _two_decimals("avg_rn_hprd").alias("rn_hprd"),
        _two_decimals("avg_lpn_hprd").alias("lpn_hprd"),
        _two_decimals("avg_cna_hprd").alias("cna_hprd"),
        _two_decimals("state_benchmark_hprd").alias("benchmark"),
        _two_decimals("variance_from_state_avg").alias("variance"),
        F.col("benchmark_category").alias("category"),
    )


def workforce_history(workforce: DataFrame, ids=None, n: int = 12) -> DataFrame:
    """Each facility's latest n monthly workforce rows, formatted for display."""
    w = Window.partitionBy("facility_id").orderBy(
        F.col("month").desc(), F.col("facility_name").asc_nulls_first(), F.col("ownership_type").asc_nulls_first()
    )
    ranked = _by_ids(workforce, ids).withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    def hours(c: str) -> Column:
        # Summation order moves the last bits; settle them before rounding half to even.
        return F.format_number(F.round(F.col(c), 6), 0)

    def share(c: str) -> Column:
        return F.format_string("%.1f%%", F.col(c))

    return ranked.select(
        "facility_id",
        "rank",
        F.date_format("month", "yyyy-MM").alias("month"),
        hours("total_nursing_hours").alias("total_hours"),
        hours("total_employee_hours").alias("employee_hours"),
        hours("total_contractor_hours").alias("contractor_hours"),
        share("employee_pct").alias("employee_pct"),
        share("contractor_pct").alias("contractor_pct"),
        "staffing_model",
    )


def facility_risk_checklist(risk: DataFrame, ids=None) -> DataFrame:
    """Six (facility, factor label, flag) rows per risk record."""
    renamed = _by_ids(risk, ids).select(
        "facility_id", *[F.col(f).alias(label) for f, label in zip(L.RISK_FLAGS, L.RISK_FACTOR_LABELS)]
    )
    return renamed.unpivot(["facility_id"], list(L.RISK_FACTOR_LABELS), "factor", "flag").withColumn(
        "flag", F.col("flag").cast("int")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
# ---------------------------------------------------------------------------

RISK_DISTRIBUTION_SQL = "WITH" + _RISK + """
SELECT risk_category, COUNT(*) AS facilities FROM high_risk_facilities GROUP BY risk_category"""

_RECENT_RATIOS = """
SELECT * FROM staffing_ratios_monthly
WHERE month >= CAST((SELECT MAX(month) FROM staffing_ratios_monthly) - INTERVAL 3 MONTH AS DATE)"""

STATE_STAFFING_RECENT_SQL = "WITH" + _RATIOS + """
SELECT state, AVG(avg_total_nursing_hprd) AS avg_hprd, COUNT(DISTINCT facility_id) AS facilities
FROM (""" + _RECENT_RATIOS + """) r GROUP BY state"""

QUALITY_DISTRIBUTION_SQL = "WITH" + _QUALITY + """
SELECT quality_tier, COUNT(*) AS facilities, AVG(composite_quality_score) AS avg_score
FROM staffing_vs_quality GROUP BY quality_tier"""

STAFFING_MODEL_RECENT_SQL = "WITH" + _WORK + """
SELECT staffing_model, COUNT(DISTINCT facility_id) AS facilities, AVG(contractor_pct) AS avg_contractor_pct
FROM employee_vs_contractor_monthly
WHERE month >= CAST((SELECT MAX(month) FROM employee_vs_contractor_monthly) - INTERVAL 1 MONTH AS DATE)
GROUP BY staffing_model"""

OVERVIEW_KPIS_SQL = "WITH" + _RISK + "," + _QUALITY_TAIL + "," + _RATIOS + """,
recent AS (""" + _RECENT_RATIOS + """),
state_recent AS (SELECT state, AVG(avg_total_nursing_hprd) AS avg_hprd FROM recent GROUP BY state),
k AS (
  SELECT (SELECT COUNT(DISTINCT facility_id) FROM high_risk_facilities) AS total_facilities,
         (SELECT COUNT(*) FROM high_risk_facilities WHERE risk_category = 'Critical Risk') AS critical_facilities,
         (SELECT COUNT(*) FROM staffing_vs_quality WHERE quality_tier = 'High Quality') AS high_quality_facilities,
         (SELECT AVG(avg_hprd) FROM state_recent) AS avg_state_hprd
)
SELECT total_facilities, critical_facilities,
       CASE WHEN total_facilities > 0 THEN critical_facilities / total_facilities * 100 END AS critical_pct,
       high_quality_facilities,
       CASE WHEN total_facilities > 0 THEN high_quality_facilities / total_facilities * 100 END AS high_quality_pct,
       avg_state_hprd
FROM k"""

STAFFING_KPIS_SQL = "WITH" + _RATIOS + """
SELECT COUNT(DISTINCT facility_id) AS facilities,
       (SELECT AVG(m) FROM (SELECT AVG(avg_total_nursing_hprd) AS m FROM staffing_ratios_monthly
                            WHERE facility_id IS NOT NULL GROUP BY facility_id)) AS avg_hprd,
       CASE WHEN COUNT(*) > 0
            THEN COUNT(*) FILTER (WHERE benchmark_category = 'At or Above Benchmark') / COUNT(*) * 100
            ELSE 0 END AS pct_at_or_above,
       AVG(variance_from_state_avg) AS avg_variance
FROM staffing_ratios_monthly"""

STAFFING_TREND_SQL = "WITH" + _RATIOS + """
SELECT month, AVG(avg_total_nursing_hprd) AS avg_total_hprd, AVG(avg_rn_hprd) AS avg_rn_hprd,
       AVG(avg_lpn_hprd) AS avg_lpn_hprd, AVG(avg_cna_hprd) AS avg_cna_hprd
FROM staffing_ratios_monthly GROUP BY month"""

BENCHMARK_DISTRIBUTION_SQL = "WITH" + _RATIOS + """
SELECT benchmark_category, COUNT(*) AS facility_months FROM staffing_ratios_monthly GROUP BY benchmark_category"""

STAFFING_BY_STATE_SQL = "WITH" + _RATIOS + """
SELECT state, AVG(avg_total_nursing_hprd) AS avg_hprd, AVG(state_benchmark_hprd) AS avg_benchmark,
       COUNT(DISTINCT facility_id) AS facilities
FROM staffing_ratios_monthly WHERE state IS NOT NULL GROUP BY state
ORDER BY avg_hprd DESC NULLS LAST, state LIMIT 20"""

STAFFING_TOP_BOTTOM_SQL = "WITH" + _RATIOS + """,
latest AS (
  SELECT * FROM staffing_ratios_monthly
  WHERE month = (SELECT MAX(month) FROM staffing_ratios_monthly) AND avg_total_nursing_hprd IS NOT NULL
),
ranked AS (
  SELECT *,
    ROW_NUMBER() OVER (ORDER BY avg_total_nursing_hprd DESC, facility_id NULLS LAST, state_benchmark_hprd NULLS LAST,
                       facility_name NULLS LAST, state NULLS LAST, benchmark_category NULLS LAST) AS top_pos,
    ROW_NUMBER() OVER (ORDER BY avg_total_nursing_hprd ASC, facility_id NULLS LAST, state_benchmark_hprd NULLS LAST,
                       facility_name NULLS LAST, state NULLS LAST, benchmark_category NULLS LAST) AS bottom_pos
  FROM latest
)
SELECT 'top' AS list, CAST(top_pos AS INTEGER) AS position, facility_id, facility_name, state,
       avg_total_nursing_hprd, benchmark_category FROM ranked WHERE top_pos <= 10
UNION ALL
SELECT 'bottom', CAST(bottom_pos AS INTEGER), facility_id, facility_name, state, avg_total_nursing_hprd,
       benchmark_category FROM ranked WHERE bottom_pos <= 10"""

_QSLICE = "(SELECT * REPLACE (COALESCE(overall_rating, 1) AS overall_rating) FROM staffing_vs_quality)"

QUALITY_KPIS_SQL = "WITH" + _QUALITY + """
SELECT COUNT(*) AS facilities, AVG(composite_quality_score) AS avg_score,
       CASE WHEN COUNT(*) > 0 THEN COUNT(*) FILTER (WHERE quality_tier = 'High Quality') / COUNT(*) * 100 END
         AS pct_high_quality,
       AVG(overall_rating) AS avg_rating
FROM """ + _QSLICE + " q"

STAFFING_QUALITY_MATRIX_SQL = "WITH" + _QUALITY + """
SELECT staffing_quality_category, COUNT(*) AS facilities FROM staffing_vs_quality GROUP BY staffing_quality_category"""

RATING_DISTRIBUTION_SQL = "WITH" + _QUALITY + """
SELECT overall_rating, COUNT(*) AS facilities FROM """ + _QSLICE + " q GROUP BY overall_rating"

QUALITY_TIER_STATS_SQL = "WITH" + _QUALITY + """
SELECT quality_tier, COUNT(*) AS facilities, AVG(composite_quality_score) AS avg_score, AVG(overall_rating) AS avg_rating,
       AVG(reported_total_nursing_hprd) AS avg_hprd, AVG(readmission_rate_short_stay) AS avg_readmission,
       AVG(health_deficiencies) AS avg_deficiencies, AVG(total_penalties) AS avg_penalties
FROM """ + _QSLICE + " q GROUP BY quality_tier"

WORKFORCE_KPIS_SQL = "WITH" + _WORK + """
SELECT COUNT(DISTINCT facility_id) AS facilities,
       (SELECT AVG(e) FROM (SELECT AVG(employee_pct) AS e FROM employee_vs_contractor_monthly GROUP BY facility_id))
         AS avg_employee_pct,
       (SELECT AVG(c) FROM (SELECT AVG(contractor_pct) AS c FROM employee_vs_contractor_monthly GROUP BY facility_id))
         AS avg_contractor_pct,
       SUM(total_nursing_hours) AS total_hours
FROM employee_vs_contractor_monthly"""

_LATEST_WORK = """
(SELECT * FROM employee_vs_contractor_monthly
 WHERE month = (SELECT MAX(month) FROM employee_vs_contractor_monthly))"""

STAFFING_MODEL_LATEST_SQL = "WITH" + _WORK + """
SELECT staffing_model, COUNT(*) AS facility_months FROM """ + _LATEST_WORK + " w GROUP BY staffing_model"

STAFFING_MODEL_TREND_SQL = "WITH" + _WORK + """
SELECT month, staffing_model, COUNT(*) AS facility_months FROM employee_vs_contractor_monthly GROUP BY ALL"""

WORKFORCE_TREND_SQL = "WITH" + _WORK + """
SELECT month, AVG(employee_pct) AS avg_employee_pct, AVG(contractor_pct) AS avg_contractor_pct,
       SUM(total_employee_hours) AS employee_hours, SUM(total_contractor_hours) AS contractor_hours
FROM employee_vs_contractor_monthly GROUP BY month"""

WORKFORCE_BY_STATE_SQL = "WITH" + _WORK + """
SELECT state, AVG(employee_pct) AS avg_employee_pct, AVG(contractor_pct) AS avg_contractor_pct,
       COUNT(DISTINCT facility_id) AS facilities
FROM employee_vs_contractor_monthly WHERE state IS NOT NULL GROUP BY state
ORDER BY avg_contractor_pct DESC NULLS LAST, state LIMIT 20"""

STAFFING_MODEL_STATS_SQL = "WITH" + _WORK + """
SELECT staffing_model, COUNT(DISTINCT facility_id) AS facilities, AVG(employee_pct) AS avg_employee_pct,
       AVG(contractor_pct) AS avg_contractor_pct, SUM(total_employee_hours) AS employee_hours,
       SUM(total_contractor_hours) AS contractor_hours, SUM(total_nursing_hours) AS total_hours,
       SUM(estimated_cost_equivalent_hours) AS cost_equivalent_hours,
       CASE WHEN SUM(total_nursing_hours) <> 0
            THEN (SUM(estimated_cost_equivalent_hours) / SUM(total_nursing_hours) - 1) * 100 END AS cost_premium_pct
FROM employee_vs_contractor_monthly GROUP BY staffing_model"""

WORKFORCE_TOP_SQL = "WITH" + _WORK + """,
ranked AS (
  SELECT *,
    ROW_NUMBER() OVER (ORDER BY contractor_pct DESC, facility_id NULLS LAST, facility_name NULLS LAST,
                       state NULLS LAST, ownership_type NULLS LAST) AS c_pos,
    ROW_NUMBER() OVER (ORDER BY employee_pct DESC, facility_id NULLS LAST, facility_name NULLS LAST,
                       state NULLS LAST, ownership_type NULLS LAST) AS e_pos
  FROM """ + _LATEST_WORK + """ w
)
SELECT 'contractor' AS list, CAST(c_pos AS INTEGER) AS position, facility_id, facility_name, state,
       contractor_pct AS share, staffing_model FROM ranked WHERE c_pos <= 10
UNION ALL
SELECT 'employee', CAST(e_pos AS INTEGER), facility_id, facility_name, state, employee_pct, staffing_model
FROM ranked WHERE e_pos <= 10"""

_RISK_SLICE = """
(SELECT * FROM high_risk_facilities
 WHERE risk_category IN ('Critical Risk', 'High Risk', 'Medium Risk') AND intervention_priority IN (1, 2)
   AND (risk_low_staffing = 1 OR risk_high_turnover = 1 OR risk_low_rating = 1 OR risk_high_penalties = 1
        OR risk_high_readmissions = 1 OR risk_abuse_deficiencies = 1))"""

RISK_SLICE_SQL = "WITH" + _RISK + """
SELECT facility_id, facility_name, state, overall_rating, reported_total_nursing_hprd, total_nurse_turnover_pct,
       total_penalties, health_deficiencies, risk_low_staffing, risk_high_turnover, risk_low_rating,
       risk_high_penalties, risk_high_readmissions, risk_abuse_deficiencies, total_risk_score, risk_category,
       intervention_priority, state_avg_nursing_hprd, state_avg_turnover_pct
FROM """ + _RISK_SLICE + " s"

RISK_KPIS_SQL = "WITH" + _RISK + """
SELECT COUNT(*) AS facilities, COUNT(*) FILTER (WHERE risk_category = 'Critical Risk') AS critical,
       CASE WHEN COUNT(*) > 0 THEN COUNT(*) FILTER (WHERE risk_category = 'Critical Risk') / COUNT(*) * 100 END
         AS critical_pct,
       AVG(total_risk_score) AS avg_risk_score, COUNT(*) FILTER (WHERE intervention_priority = 1) AS priority_1
FROM """ + _RISK_SLICE + " s"

RISK_BREAKDOWNS_SQL = "WITH" + _RISK + ", s AS " + _RISK_SLICE + """
SELECT 'priority' AS breakdown, CAST(intervention_priority AS VARCHAR) AS item, COUNT(*) AS count FROM s GROUP BY 2
UNION ALL SELECT 'score', CAST(total_risk_score AS VARCHAR), COUNT(*) FROM s GROUP BY 2
UNION ALL SELECT 'factor', 'Low Staffing', COALESCE(SUM(risk_low_staffing), 0) FROM s
UNION ALL SELECT 'factor', 'High Turnover', COALESCE(SUM(risk_high_turnover), 0) FROM s
UNION ALL SELECT 'factor', 'Low Rating', COALESCE(SUM(risk_low_rating), 0) FROM s
UNION ALL SELECT 'factor', 'High Penalties', COALESCE(SUM(risk_high_penalties), 0) FROM s
UNION ALL SELECT 'factor', 'High Readmissions', COALESCE(SUM(risk_high_readmissions), 0) FROM s
UNION ALL SELECT 'factor', 'Abuse Deficiencies', COALESCE(SUM(risk_abuse_deficiencies), 0) FROM s"""

TOP_RISK_FACILITIES_SQL = "WITH" + _RISK + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_risk_score DESC, intervention_priority, facility_id NULLS LAST,
                               state_avg_nursing_hprd NULLS LAST, facility_name NULLS LAST, state NULLS LAST,
                               overall_rating NULLS LAST, total_penalties NULLS LAST) AS INTEGER) AS position,
       facility_id, facility_name, state, total_risk_score, risk_category, intervention_priority, overall_rating,
       total_penalties
FROM """ + _RISK_SLICE + """ s
QUALIFY position <= 20"""

RISK_BY_STATE_SQL = "WITH" + _RISK + """
SELECT state, COUNT(*) AS facilities, AVG(total_risk_score) AS avg_risk_score,
       COUNT(*) FILTER (WHERE risk_category = 'Critical Risk') AS critical
FROM """ + _RISK_SLICE + """ s WHERE state IS NOT NULL GROUP BY state
ORDER BY avg_risk_score DESC NULLS LAST, state LIMIT 20"""

RISK_CATEGORY_STATS_SQL = "WITH" + _RISK + """
SELECT risk_category, COUNT(*) AS facilities, AVG(total_risk_score) AS avg_risk_score, AVG(overall_rating) AS avg_rating,
       AVG(reported_total_nursing_hprd) AS avg_hprd, AVG(total_penalties) AS avg_penalties,
       AVG(health_deficiencies) AS avg_deficiencies, SUM(risk_low_staffing) AS low_staffing,
       SUM(risk_abuse_deficiencies) AS abuse
FROM """ + _RISK_SLICE + " s GROUP BY risk_category"

FACILITY_DIRECTORY_SQL = "WITH" + _RISK + """
SELECT facility_id, facility_name, state,
       COALESCE(facility_name, 'None') || ' (' || COALESCE(state, 'None') || ') - ID: ' || COALESCE(facility_id, 'None')
         AS label
FROM (SELECT DISTINCT facility_id, facility_name, state FROM high_risk_facilities) d"""

FACILITY_PROFILE_SQL = "WITH" + _RISK + "," + _QUALITY_TAIL + "," + _OCC + """
SELECT r.facility_id, r.facility_name, r.state, r.overall_rating, r.total_risk_score, r.risk_category,
       r.intervention_priority, q.composite_quality_score, q.quality_tier, q.readmission_rate_short_stay,
       q.staffing_quality_category, o.avg_occupancy_pct, o.staffing_occupancy_correlation, o.staffing_flexibility,
       o.occupancy_utilization_category
FROM high_risk_facilities r
LEFT JOIN staffing_vs_quality q ON r.facility_id = q.facility_id
LEFT JOIN staffing_vs_occupancy o ON r.facility_id = o.facility_id"""

STAFFING_HISTORY_SQL = "WITH" + _RATIOS + """,
ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY facility_id ORDER BY month DESC, state_benchmark_hprd NULLS FIRST,
                                    facility_name NULLS FIRST) AS INTEGER) AS rank
  FROM staffing_ratios_monthly
)
SELECT facility_id, rank, strftime(month, '%Y-%m') AS month,
       COALESCE(printf('%.2f', avg_total_nursing_hprd), 'N/A') AS total_hprd,
       COALESCE(printf('%.2f', avg_rn_hprd), 'N/A') AS rn_hprd,
       COALESCE(printf('%.2f', avg_lpn_hprd), 'N/A') AS lpn_hprd,
       COALESCE(printf('%.2f', avg_cna_hprd), 'N/A') AS cna_hprd,
       COALESCE(printf('%.2f', state_benchmark_hprd), 'N/A') AS benchmark,
       COALESCE(printf('%.2f', variance_from_state_avg), 'N/A') AS variance,
       benchmark_category AS category
FROM ranked WHERE rank <= 12"""

WORKFORCE_HISTORY_SQL = "WITH" + _WORK + """,
ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY facility_id ORDER BY month DESC, facility_name NULLS FIRST,
                                    ownership_type NULLS FIRST) AS INTEGER) AS rank
  FROM employee_vs_contractor_monthly
)
SELECT facility_id, rank, strftime(month, '%Y-%m') AS month,
       printf('%,.0f', round_even(round(total_nursing_hours, 6), 0)) AS total_hours,
       printf('%,.0f', round_even(round(total_employee_hours, 6), 0)) AS employee_hours,
       printf('%,.0f', round_even(round(total_contractor_hours, 6), 0)) AS contractor_hours,
       printf('%.1f%%', employee_pct) AS employee_pct,
       printf('%.1f%%', contractor_pct) AS contractor_pct,
       staffing_model
FROM ranked WHERE rank <= 12"""

FACILITY_RISK_CHECKLIST_SQL = "WITH" + _RISK + """
SELECT facility_id, factor, CAST(flag AS INTEGER) AS flag FROM high_risk_facilities
UNPIVOT (flag FOR factor IN (risk_low_staffing AS 'Low Staffing', risk_high_turnover AS 'High Turnover',
         risk_low_rating AS 'Low Rating', risk_high_penalties AS 'High Penalties',
         risk_high_readmissions AS 'High Readmissions', risk_abuse_deficiencies AS 'Abuse Deficiencies'))"""

CRITICAL_HIGH_EXTRACT_SQL = "WITH" + _RISK + """
SELECT facility_id, facility_name, state, overall_rating, reported_total_nursing_hprd, total_nurse_turnover_pct,
       total_penalties, health_deficiencies, risk_low_staffing, risk_high_turnover, risk_low_rating,
       risk_high_penalties, risk_high_readmissions, risk_abuse_deficiencies, total_risk_score, risk_category,
       intervention_priority, state_avg_nursing_hprd, state_avg_turnover_pct
FROM """ + _RISK_SLICE + """ s WHERE risk_category IN ('Critical Risk', 'High Risk')"""

REPORT_STATES_SQL = "WITH" + _RATIOS + """
SELECT DISTINCT state FROM staffing_ratios_monthly WHERE state IS NOT NULL"""
