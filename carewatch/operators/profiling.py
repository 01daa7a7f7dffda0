"""Profiling queries over the raw tables, run after a load to check it.

Each is a single aggregate (partial aggregation on the map side, one shuffle
on the group key) or a bounded top-k.  Several per-table audits are unioned
into one plan instead of being run as separate jobs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from carewatch.sources.raw import LINEAGE_COLUMNS, RAW_TABLES


def _round_half_up(c: Column, scale: int) -> Column:
    return F.round(c, scale)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each raw table (repeated rows included)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def delivery_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every column of every delivery: share of NULLs, mean and distinct values, with share and mean of the delivery before.

    One pass over each table.  Distinct values are estimated by sketches of a
    few kilobytes, with a standard error below 2 percent.
    """
    parts = []
    for name, df in tables.items():
        columns = [f for f in df.schema.fields if f.name not in (*LINEAGE_COLUMNS, "load_dt")]

        def profile(field) -> Column:
            c = F.col(f"`{field.name}`")
            mean = F.avg(c).cast("double") if isinstance(field.dataType, NumericType) else F.lit(None).cast("double")
            distinct = F.hll_sketch_estimate(F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), 12))
            return F.struct(F.lit(field.name).alias("column_name"), F.count(c).alias("filled"), mean.alias("mean_value"), distinct.alias("distinct_values"))

        found = df.groupBy("load_dt").agg(F.count("*").alias("row_count"), F.array(*map(profile, columns)).alias("_c"))
        parts.append(found.select(F.lit(name).alias("raw_table"), "load_dt", "row_count", F.inline("_c")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    rows = rows.withColumn("null_pct", (F.col("row_count") - F.col("filled")) / F.col("row_count") * 100)
    before = Window.partitionBy("raw_table", "column_name").orderBy("load_dt")
    return rows.select(
        "raw_table", "load_dt", "column_name", "row_count", "null_pct", F.lag("null_pct").over(before).alias("previous_null_pct"),
        "mean_value", F.lag("mean_value").over(before).alias("previous_mean_value"), "distinct_values",
    )


# Per table: the column whose distinct values it reports, and whether penalty dates are ranged.
AUDIT_TABLES = {
    "provider_info": None,
    "quality_claims": "measure_code",
    "penalties": None,
    "survey_summary": "inspection_cycle",
    "ownership": "owner_name",
}


def load_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, filled lineage counts, distinct facilities and each table's own measure."""
    parts = []
    for name, other in AUDIT_TABLES.items():
        df = tables[name]
        dated = name == "penalties"
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count("_load_time").alias("load_time_count"),
                F.count("_source_file").alias("source_file_count"),
                F.count("_load_id").alias("load_id_count"),
                F.count_distinct("ccn").alias("distinct_facilities"),
                (F.count_distinct(other) if other else F.lit(None).cast("bigint")).alias("distinct_other"),
                (F.min("penalty_date") if dated else F.lit(None).cast("date")).alias("min_date"),
                (F.max("penalty_date") if dated else F.lit(None).cast("date")).alias("max_date"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_table(raw: DataFrame, n: int = 10) -> DataFrame:
    """Any n rows of a raw table, taken in lineage order so the sample is repeatable."""
    return raw.orderBy("_source_file", "_load_id").limit(n)


DEFAULT_BENCHMARK_STATES = ("NATION", "CA", "NY", "TX", "FL")


def state_benchmark_lookup(state_averages: DataFrame, states: Sequence[str] = DEFAULT_BENCHMARK_STATES) -> DataFrame:
    """Staffing and turnover benchmarks with their source file for listed states."""
    return (
        state_averages.where(F.col("state_or_nation").isin(list(states)))
        .select(
            F.col("state_or_nation").alias("state"),
            F.col("reported_total_nurse_staffing_hours_per_resident_per_day").alias("total_hprd"),
            F.col("reported_rn_staffing_hours_per_resident_per_day").alias("rn_hprd"),
            F.col("total_nursing_staff_turnover").alias("total_turnover"),
            F.col("registered_nurse_turnover").alias("rn_turnover"),
            "_source_file",
        )
        .orderBy("state", "_source_file")
    )


def measure_distribution(claims: DataFrame) -> DataFrame:
    """Rows and mean adjusted score (2 places) per claims measure."""
    out = claims.groupBy("measure_code", "measure_description", "resident_type").agg(
        F.count(F.lit(1)).alias("facility_count"),
        _round_half_up(F.avg("adjusted_score"), 2).alias("avg_adjusted_score"),
    )
    return out.orderBy("measure_code", "measure_description", "resident_type")


def _fined(penalties: DataFrame) -> DataFrame:
    return penalties.where(F.col("fine_amount").isNotNull())


def _cents(c: Column) -> Column:
    return F.round(c, 2).cast("decimal(38,2)")


def fines_by_type(penalties: DataFrame) -> DataFrame:
    """Fined penalties per type: count, total, mean (to cents) and largest fine."""
    out = _fined(penalties).groupBy("penalty_type").agg(
        F.count(F.lit(1)).alias("penalty_count"),
        F.sum("fine_amount").alias("total_fines"),
        _cents(F.avg("fine_amount")).alias("avg_fine_amount"),
        F.max("fine_amount").alias("max_fine_amount"),
    )
    return out.orderBy(F.col("total_fines").desc(), "penalty_type")


def top_fined_facilities(penalties: DataFrame, k: int = 10) -> DataFrame:
    """Top k (ccn, name, state) groups by total fines, with counts and date range."""
    out = _fined(penalties).groupBy("ccn", "provider_name", "state").agg(
        F.count(F.lit(1)).alias("total_penalties"),
        F.sum("fine_amount").alias("total_fine_amount"),
        F.min("penalty_date").alias("earliest_penalty"),
        F.max("penalty_date").alias("latest_penalty"),
    )
    order = [F.col("total_fine_amount").desc(), *[F.col(c).asc_nulls_first() for c in ("ccn", "provider_name", "state")]]
    return out.orderBy(*order).limit(k)


def fines_by_state(penalties: DataFrame) -> DataFrame:
    """Fined penalties per state: count, facilities fined, total and mean fine."""
    out = _fined(penalties).groupBy("state").agg(
        F.count(F.lit(1)).alias("penalty_count"),
        F.count_distinct("ccn").alias("facilities_with_penalties"),
        F.sum("fine_amount").alias("total_fines"),
        _cents(F.avg("fine_amount")).alias("avg_fine"),
    )
    return out.orderBy(F.col("total_fines").desc(), "state")


def provider_overview(provider: DataFrame) -> DataFrame:
    """Rows, distinct ids, states and ownership types, mean rating, staffing and turnover."""
    return provider.agg(
        F.count(F.lit(1)).alias("total_facilities"),
        F.count_distinct("ccn").alias("unique_ccn"),
        F.count_distinct("state").alias("unique_states"),
        F.count_distinct("ownership_type").alias("ownership_types"),
        _round_half_up(F.avg("overall_rating"), 2).alias("avg_overall_rating"),
        _round_half_up(F.avg("reported_total_nurse_staffing_hours_per_resident_per_day"), 2).alias(
            "avg_total_nursing_hours"
        ),
        _round_half_up(F.avg("total_nursing_staff_turnover"), 1).alias("avg_turnover_pct"),
    )


def five_star_facilities(provider: DataFrame, k: int = 10) -> DataFrame:
    """First k five-star provider records by ccn, source file and load id."""
    return (
        provider.where(F.col("overall_rating") == 5)
        .orderBy(F.col("ccn").asc_nulls_first(), F.col("_source_file").asc_nulls_first(), F.col("_load_id").asc_nulls_first())
        .limit(k)
        .select(
            "ccn", "provider_name", "state", "ownership_type", "overall_rating", "health_inspection_rating",
            "qm_rating", "staffing_rating", "reported_total_nurse_staffing_hours_per_resident_per_day",
        )
    )


def surveys_by_cycle(surveys: DataFrame) -> DataFrame:
    """Per inspection cycle: surveys, facilities, mean deficiencies, first and last survey date."""
    out = surveys.groupBy("inspection_cycle").agg(
        F.count(F.lit(1)).alias("survey_count"),
        F.count_distinct("ccn").alias("unique_facilities"),
        _round_half_up(F.avg("total_number_of_health_deficiencies"), 2).alias("avg_health_deficiencies"),
        _round_half_up(F.avg("total_number_of_fire_safety_deficiencies"), 2).alias("avg_fire_safety_deficiencies"),
        F.min("health_survey_date").alias("earliest_survey"),
        F.max("health_survey_date").alias("latest_survey"),
    )
    return out.orderBy("inspection_cycle")


# Health deficiency categories (label, column) in report order.
DEFICIENCY_CATEGORIES = (
    ("Abuse & Neglect", "count_of_abuse_neglect_and_exploitation_deficiencies"),
    ("Quality of Life", "count_of_quality_of_life_and_care_deficiencies"),
    ("Assessment & Planning", "count_of_resident_assessment_and_care_planning_deficiencies"),
    ("Nursing Services", "count_of_nursing_and_physician_services_deficiencies"),
    ("Resident Rights", "count_of_resident_rights_deficiencies"),
    ("Nutrition & Dietary", "count_of_nutrition_and_dietary_deficiencies"),
    ("Pharmacy", "count_of_pharmacy_service_deficiencies"),
    ("Environmental", "count_of_environmental_deficiencies"),
    ("Administration", "count_of_administration_deficiencies"),
    ("Infection Control", "count_of_infection_control_deficiencies"),
)


def deficiency_categories(surveys: DataFrame) -> DataFrame:
    """Totals of ten labelled health categories: one aggregate, then unpivot."""
    sums = surveys.agg(*[F.sum(col).alias(label) for label, col in DEFICIENCY_CATEGORIES])
    labels = [label for label, _ in DEFICIENCY_CATEGORIES]
    long = sums.unpivot([], labels, "category", "total_count")
    return long.orderBy(F.col("total_count").desc_nulls_last(), "category")


def most_deficient_facilities(surveys: DataFrame, k: int = 20) -> DataFrame:
    """Top k facilities by health plus fire-safety deficiencies (NULL totals first)."""
    health, fire = F.col("total_number_of_health_deficiencies"), F.col("total_number_of_fire_safety_deficiencies")
    out = surveys.groupBy("ccn", "provider_name", "state").agg(
        F.count(F.lit(1)).alias("total_surveys"),
        F.sum(health).alias("total_health_deficiencies"),
        F.sum(fire).alias("total_fire_safety_deficiencies"),
        F.sum(health + fire).alias("total_all_deficiencies"),
    )
    order = [
        F.col("total_all_deficiencies").desc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in ("ccn", "provider_name", "state")],
    ]
    return out.orderBy(*order).limit(k)


def owners_by_type(ownership: DataFrame) -> DataFrame:
    """Records and distinct facilities per owner type and per owner role."""
    def breakdown(dimension: str, column: str) -> DataFrame:
        return ownership.groupBy(F.col(column).alias("value")).agg(
            F.count(F.lit(1)).alias("ownership_records"), F.count_distinct("ccn").alias("unique_facilities")
        ).select(F.lit(dimension).alias("dimension"), "value", "ownership_records", "unique_facilities")

    out = breakdown("owner_type", "owner_type").unionByName(
        breakdown("role", "role_played_by_owner_or_manager_in_facility")
    )
    return out.orderBy("dimension", F.col("ownership_records").desc(), "value")


def most_owners(ownership: DataFrame, k: int = 20) -> DataFrame:
    """Top k facilities by ownership records, with their sorted distinct owner types."""
    out = ownership.groupBy("ccn", "provider_name", "state").agg(
        F.count(F.lit(1)).alias("number_of_owners"),
        F.array_join(F.array_sort(F.collect_set("owner_type")), ", ").alias("owner_types"),
    )
    order = [F.col("number_of_owners").desc(), *[F.col(c).asc_nulls_first() for c in ("ccn", "provider_name", "state")]]
    return out.orderBy(*order).limit(k)


def ownership_concentration(ownership: DataFrame, min_owners: int = 5) -> DataFrame:
    """Facilities with at least ``min_owners`` records, split into individual, corporate and government owners."""
    t = F.col("owner_type")
    out = ownership.groupBy("ccn", "provider_name", "state").agg(
        F.count(F.lit(1)).alias("total_owners"),
        F.count_if(t == "Individual").alias("individual_owners"),
        F.count_if(t == "Corporation").alias("corporate_owners"),
        F.count_if(t.contains("Government")).alias("government_owners"),
    )
    return out.where(F.col("total_owners") >= min_owners).orderBy(
        F.col("total_owners").desc(), "ccn", "provider_name", "state"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
# ---------------------------------------------------------------------------

TABLE_ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in RAW_TABLES
)

LOAD_AUDIT_SQL = "\nUNION ALL ".join(
    f"""SELECT '{t}' AS table_name, COUNT(*) AS row_count, COUNT(_load_time) AS load_time_count,
       COUNT(_source_file) AS source_file_count, COUNT(_load_id) AS load_id_count,
       COUNT(DISTINCT ccn) AS distinct_facilities,
       {f'COUNT(DISTINCT {o})' if o else 'CAST(NULL AS BIGINT)'} AS distinct_other,
       {'MIN(penalty_date)' if t == 'penalties' else 'CAST(NULL AS DATE)'} AS min_date,
       {'MAX(penalty_date)' if t == 'penalties' else 'CAST(NULL AS DATE)'} AS max_date
FROM {t}"""
    for t, o in AUDIT_TABLES.items()
)

STATE_BENCHMARK_LOOKUP_SQL = """
SELECT state_or_nation AS state, reported_total_nurse_staffing_hours_per_resident_per_day AS total_hprd,
       reported_rn_staffing_hours_per_resident_per_day AS rn_hprd, total_nursing_staff_turnover AS total_turnover,
       registered_nurse_turnover AS rn_turnover, _source_file
FROM state_averages WHERE state_or_nation IN ('NATION', 'CA', 'NY', 'TX', 'FL')"""

MEASURE_DISTRIBUTION_SQL = """
SELECT measure_code, measure_description, resident_type, COUNT(*) AS facility_count,
       ROUND(AVG(adjusted_score), 2) AS avg_adjusted_score
FROM quality_claims GROUP BY ALL"""

FINES_BY_TYPE_SQL = """
SELECT penalty_type, COUNT(*) AS penalty_count, SUM(fine_amount) AS total_fines,
       CAST(ROUND(AVG(fine_amount), 2) AS DECIMAL(38, 2)) AS avg_fine_amount, MAX(fine_amount) AS max_fine_amount
FROM penalties WHERE fine_amount IS NOT NULL GROUP BY penalty_type"""

TOP_FINED_FACILITIES_SQL = """
SELECT ccn, provider_name, state, COUNT(*) AS total_penalties, SUM(fine_amount) AS total_fine_amount,
       MIN(penalty_date) AS earliest_penalty, MAX(penalty_date) AS latest_penalty
FROM penalties WHERE fine_amount IS NOT NULL GROUP BY ALL
ORDER BY total_fine_amount DESC, ccn NULLS FIRST, provider_name NULLS FIRST, state NULLS FIRST LIMIT 10"""

FINES_BY_STATE_SQL = """
SELECT state, COUNT(*) AS penalty_count, COUNT(DISTINCT ccn) AS facilities_with_penalties,
       SUM(fine_amount) AS total_fines, CAST(ROUND(AVG(fine_amount), 2) AS DECIMAL(38, 2)) AS avg_fine
FROM penalties WHERE fine_amount IS NOT NULL GROUP BY state"""

PROVIDER_OVERVIEW_SQL = """
SELECT COUNT(*) AS total_facilities, COUNT(DISTINCT ccn) AS unique_ccn, COUNT(DISTINCT state) AS unique_states,
       COUNT(DISTINCT ownership_type) AS ownership_types, ROUND(AVG(overall_rating), 2) AS avg_overall_rating,
       ROUND(AVG(reported_total_nurse_staffing_hours_per_resident_per_day), 2) AS avg_total_nursing_hours,
       ROUND(AVG(total_nursing_staff_turnover), 1) AS avg_turnover_pct
FROM provider_info"""

FIVE_STAR_FACILITIES_SQL = """
SELECT ccn, provider_name, state, ownership_type, overall_rating, health_inspection_rating, qm_rating, staffing_rating,
       reported_total_nurse_staffing_hours_per_resident_per_day
FROM provider_info WHERE overall_rating = 5
ORDER BY ccn NULLS FIRST, _source_file NULLS FIRST, _load_id NULLS FIRST LIMIT 10"""

SURVEYS_BY_CYCLE_SQL = """
SELECT inspection_cycle, COUNT(*) AS survey_count, COUNT(DISTINCT ccn) AS unique_facilities,
       ROUND(AVG(total_number_of_health_deficiencies), 2) AS avg_health_deficiencies,
       ROUND(AVG(total_number_of_fire_safety_deficiencies), 2) AS avg_fire_safety_deficiencies,
       MIN(health_survey_date) AS earliest_survey, MAX(health_survey_date) AS latest_survey
FROM survey_summary GROUP BY inspection_cycle"""

DEFICIENCY_CATEGORIES_SQL = "\nUNION ALL ".join(
    f"SELECT '{label}' AS category, SUM({col}) AS total_count FROM survey_summary"
    for label, col in DEFICIENCY_CATEGORIES
)

MOST_DEFICIENT_FACILITIES_SQL = """
SELECT ccn, provider_name, state, COUNT(*) AS total_surveys,
       SUM(total_number_of_health_deficiencies) AS total_health_deficiencies,
       SUM(total_number_of_fire_safety_deficiencies) AS total_fire_safety_deficiencies,
       SUM(total_number_of_health_deficiencies + total_number_of_fire_safety_deficiencies) AS total_all_deficiencies
FROM survey_summary GROUP BY ALL
ORDER BY total_all_deficiencies DESC NULLS FIRST, ccn NULLS FIRST, provider_name NULLS FIRST, state NULLS FIRST
LIMIT 20"""

OWNERS_BY_TYPE_SQL = """
SELECT 'owner_type' AS dimension, owner_type AS value, COUNT(*) AS ownership_records,
       COUNT(DISTINCT ccn) AS unique_facilities
FROM ownership GROUP BY owner_type
UNION ALL
SELECT 'role', role_played_by_owner_or_manager_in_facility, COUNT(*), COUNT(DISTINCT ccn)
FROM ownership GROUP BY role_played_by_owner_or_manager_in_facility"""

MOST_OWNERS_SQL = """
SELECT ccn, provider_name, state, COUNT(*) AS number_of_owners,
       COALESCE(array_to_string(list_sort(list_distinct(list(owner_type))), ', '), '') AS owner_types
FROM ownership GROUP BY ALL
ORDER BY number_of_owners DESC, ccn NULLS FIRST, provider_name NULLS FIRST, state NULLS FIRST LIMIT 20"""

OWNERSHIP_CONCENTRATION_SQL = """
SELECT ccn, provider_name, state, COUNT(*) AS total_owners,
       COUNT(*) FILTER (WHERE owner_type = 'Individual') AS individual_owners,
       COUNT(*) FILTER (WHERE owner_type = 'Corporation') AS corporate_owners,
       COUNT(*) FILTER (WHERE owner_type LIKE '%Government%') AS government_owners
FROM ownership GROUP BY ALL HAVING COUNT(*) >= 5"""
