"""Analyses of staffing, occupancy, workforce mix, quality and risk.

These answer the analysts' questions with the same building blocks as the
marts: per-facility or per-segment aggregates (map-side combined), joins of
pre-aggregated sides, NULL-safe correlation, and the exact distributed ranks
of :mod:`carewatch.operators.ranking` for medians, quartiles and percentiles.
Unstated constants are keyword arguments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewatch.functions import labels as L
from carewatch.functions.stats import pearson, regression_intercept, regression_slope
from carewatch.operators import ranking as K
from carewatch.operators.marts import HIGH_RISK_CTE as _RISK_CTE
from carewatch.operators.marts import OCCUPANCY_CTE as _OCCUPANCY_CTE
from carewatch.operators.marts import STAFFING_RATIOS_CTE as _RATIOS_CTE
from carewatch.operators.models import FACILITY_QUALITY_SCORES_CTE as _QUALITY_CTE
from carewatch.operators.models import STAFFING_DAILY_CTE as _STAFFING_DAILY_CTE
from carewatch.operators.models import STATE_TABLE_MAX_ROWS, staffing_hours
from carewatch.operators.reports import numbered_top
from carewatch.session import materialize, sized_broadcast


def _literal_rows(df: DataFrame, name: str, values: Sequence[str]) -> DataFrame:
    """A small DataFrame with one string column holding ``values``."""
    return df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(v) for v in values])).alias(name))


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0.0))


# --------------------------------------------------------------------------- staffing levels


def size_band(beds: Column) -> Column:
    """Facility size by certified beds: < 50 Small, < 100 Medium, else Large (NULL stays NULL)."""
    return F.when(beds < 50, "Small").when(beds < 100, "Medium").when(beds.isNotNull(), "Large")


SEGMENT_DIMENSIONS = ("state", "ownership_type", "provider_type", "size")


def staffing_by_segment(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Staffing statistics by state, ownership type, provider type and size band, and by further columns ``by`` of the daily rows.

    The daily rows are projected to the columns used and materialized once;
    every pass (statistics, median splits, bucket counts, target buckets)
    expands that narrow copy into its four (dimension, segment) pairs instead
    of recomputing the daily join.  The exact median comes from the bucketed
    ranking.
    """
    groups = [*by, "dimension", "segment"]
    narrow = materialize(daily.select(
        *by, "state", "ownership_type", "provider_type", size_band(F.col("certified_beds")).alias("size"),
        "total_nursing_hprd", "total_nursing_hours", "daily_census", "rn_hprd", "lpn_hprd", "cna_hprd",
        "occupancy_rate_pct", "total_contractor_hours",
    ))
    pairs = F.explode(
        F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("segment"))
                  for d in SEGMENT_DIMENSIONS])
    ).alias("_seg")
    long = narrow.select(
        *by, pairs, "total_nursing_hprd", "total_nursing_hours", "daily_census", "rn_hprd", "lpn_hprd", "cna_hprd",
        "occupancy_rate_pct", "total_contractor_hours",
    ).select("_seg.dimension", "_seg.segment", "*").drop("_seg")
    h = F.col("total_nursing_hprd")
    stats = long.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(h).alias("mean_hprd"),
        F.min(h).alias("min_hprd"),
        F.max(h).alias("max_hprd"),
        F.stddev_samp(h).alias("sd_hprd"),
        F.try_divide(F.sum("total_nursing_hours"), F.sum("daily_census")).alias("pooled_hprd"),
        F.avg("rn_hprd").alias("mean_rn_hprd"),
        F.avg("lpn_hprd").alias("mean_lpn_hprd"),
        F.avg("cna_hprd").alias("mean_cna_hprd"),
        F.avg("occupancy_rate_pct").alias("mean_occupancy_pct"),
        F.sum("total_contractor_hours").alias("_ctr"),
        F.sum("total_nursing_hours").alias("_tot"),
    )
    median = K.exact_median(long, groups, "total_nursing_hprd", materialized=True).withColumnRenamed("median", "median_hprd")
    joined = K.join_null_safe(stats, median, groups, "left")
    return joined.select(
        *groups, "days", "mean_hprd", "median_hprd", "min_hprd", "max_hprd", "sd_hprd",
        "pooled_hprd", "mean_rn_hprd", "mean_lpn_hprd", "mean_cna_hprd", "mean_occupancy_pct",
        F.when(F.col("_tot") != 0, F.col("_ctr") / F.col("_tot") * 100).alias("contractor_share_pct"),
    )


def _direct_hours() -> Column:
    return _z("hrs_rn") + _z("hrs_lpn") + _z("hrs_cna")


def direct_care_hours(pbj: DataFrame) -> DataFrame:
    """Direct RN + LPN + aide hours and HPRD per (facility, state, month)."""
    census = pbj.where(F.col("mdscensus") > 0)
    out = census.groupBy(
        F.col("provnum").alias("facility_id"), "state", F.trunc("workdate", "month").alias("month")
    ).agg(F.sum(_direct_hours()).alias("direct_hours"), F.sum("mdscensus").alias("resident_days"))
    return out.withColumn("direct_hprd", F.col("direct_hours") / F.col("resident_days"))


def occupancy_trend(pbj: DataFrame, provider: DataFrame, grain: str = "month") -> DataFrame:
    """Mean bed utilisation per facility and month (or quarter).

    Census is summed per (facility, period) before the provider join; each
    provider row then contributes its own beds.
    """
    if grain not in ("month", "quarter"):
        raise ValueError("grain must be 'month' or 'quarter'")
    h = staffing_hours(pbj)
    sums = h.groupBy("provnum", F.trunc("work_date", grain).alias("period")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("daily_census").alias("census_sum")
    )
    prov = provider.select("ccn", F.col("number_of_certified_beds").alias("beds"))
    j = sums.join(prov, sums["provnum"] == prov["ccn"], "inner")
    beds = F.col("beds")
    out = j.groupBy(F.col("provnum").alias("facility_id"), "period").agg(
        F.sum(F.when(beds > 0, F.col("census_sum") / beds * 100)).alias("_occ"),
        F.sum(F.when(beds > 0, F.col("days")).otherwise(0)).alias("_occ_days"),
        F.sum("days").cast("bigint").alias("days"),
    )
    return out.select(
        "facility_id", "period",
        F.when(F.col("_occ_days") > 0, F.col("_occ") / F.col("_occ_days")).alias("avg_occupancy_pct"),
        "days",
    )


def top_throughput(pbj: DataFrame, k: int = 10) -> DataFrame:
    """Top k facilities by resident days, with mean census and days."""
    per = pbj.where(F.col("mdscensus") > 0).groupBy(F.col("provnum").alias("facility_id")).agg(
        F.sum("mdscensus").alias("resident_days"),
        F.avg("mdscensus").alias("avg_census"),
        F.count(F.lit(1)).alias("days"),
    )
    return per.orderBy(F.col("resident_days").desc(), "facility_id").limit(k)


def lowest_staffed(pbj: DataFrame, k: int = 10) -> DataFrame:
    """Bottom k facilities by direct-care HPRD (RN + LPN + aide hours per resident day)."""
    per = pbj.where(F.col("mdscensus") > 0).groupBy(F.col("provnum").alias("facility_id")).agg(
        F.sum(_direct_hours()).alias("direct_hours"), F.sum("mdscensus").alias("resident_days")
    )
    per = per.withColumn("direct_hprd", F.col("direct_hours") / F.col("resident_days"))
    return per.orderBy(F.col("direct_hprd").asc_nulls_last(), "facility_id").limit(k)


# --------------------------------------------------------------------------- staffing vs occupancy


def staffing_occupancy_fit(occupancy: DataFrame) -> DataFrame:
    """Pearson and Spearman r, least-squares line and t statistic, overall ('ALL') and per state."""
    x, y = "avg_occupancy_pct", "avg_nursing_hprd"
    # Written once: the ranks are joined back on equal doubles, which a second computation may not give.
    pts = materialize(occupancy.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select("state", x, y))
    groups = F.explode(
        F.when(F.col("state").isNotNull(), F.array(F.lit("ALL"), F.col("state"))).otherwise(F.array(F.lit("ALL")))
    ).alias("group_name")
    long = pts.select(groups, x, y)
    # Rank both variables in one pass: stack them, rank per (group, variable), join the ranks back.
    stacked = long.select(
        "group_name",
        F.explode(F.array(F.struct(F.lit("x").alias("var"), F.col(x).alias("v")),
                          F.struct(F.lit("y").alias("var"), F.col(y).alias("v")))).alias("_s"),
    ).select("group_name", "_s.var", "_s.v")
    vr = K.value_ranks(stacked, ["group_name", "var"], "v").select(
        "group_name", "var", "v", (F.col("n_less") + (F.col("n_equal") + 1) / 2.0).alias("_rank")
    )

    def ranks_of(var: str, column: str, name: str) -> DataFrame:
        return vr.where(F.col("var") == var).select(
            F.col("group_name").alias(f"_g{name}"), F.col("v").alias(f"_v{name}"), F.col("_rank").alias(name)
        )

    rx, ry = ranks_of("x", x, "_rx"), ranks_of("y", y, "_ry")
    ranked = (
        long.join(rx, (F.col("group_name") == F.col("_g_rx")) & (F.col(x) == F.col("_v_rx")), "left")
        .join(ry, (F.col("group_name") == F.col("_g_ry")) & (F.col(y) == F.col("_v_ry")), "left")
    )
    out = ranked.groupBy("group_name").agg(
        F.count(F.lit(1)).alias("n"),
        pearson(F.col(y), F.col(x)).alias("pearson_r"),
        pearson(F.col("_ry"), F.col("_rx")).alias("spearman_r"),
        regression_slope(F.col(y), F.col(x)).alias("slope"),
        regression_intercept(F.col(y), F.col(x)).alias("intercept"),
    )
    r, n = F.col("pearson_r"), F.col("n")
    t = F.when((n >= 3) & (F.abs(r) < 1), r * F.sqrt(n - 2) / F.sqrt(1 - r * r))
    return out.withColumn("t_stat", t)


OCCUPANCY_BANDS = ("< 70", "70-85", "> 85")


def occupancy_bands(occupancy: DataFrame) -> DataFrame:
    """Facilities and mean HPRD below 70, from 70 to 85, and above 85 percent occupancy."""
    o = F.col("avg_occupancy_pct")
    band = F.when(o < 70, "< 70").when(o <= 85, "70-85").otherwise("> 85")
    return (
        occupancy.where(o.isNotNull())
        .groupBy(band.alias("band"))
        .agg(F.count(F.lit(1)).alias("facilities"), F.avg("avg_nursing_hprd").alias("avg_hprd"))
        .orderBy(L.category_rank(F.col("band"), OCCUPANCY_BANDS))
    )


def staffing_outliers(occupancy: DataFrame, state_averages: DataFrame, low: float = 0.8, high: float = 1.2) -> DataFrame:
    """High occupancy with low staffing, and low occupancy with high staffing, against the state benchmark."""
    bench = sized_broadcast(
        state_averages.select(
            F.col("state_or_nation").alias("_bstate"),
            F.col("reported_total_nurse_staffing_hours_per_resident_per_day").alias("state_hprd"),
        ),
        STATE_TABLE_MAX_ROWS,
    )
    j = occupancy.join(bench, occupancy["state"] == bench["_bstate"], "left")
    o, h, b = F.col("avg_occupancy_pct"), F.col("avg_nursing_hprd"), F.col("state_hprd")
    kind = (
        F.when((o > 85) & (h < low * b), "High Occupancy, Low Staffing")
        .when((o < 70) & (h > high * b), "Low Occupancy, High Staffing")
    )
    return j.withColumn("outlier_type", kind).where(F.col("outlier_type").isNotNull()).select(
        "facility_id", "facility_name", "state", "avg_occupancy_pct", "avg_nursing_hprd", "state_hprd", "outlier_type"
    )


# --------------------------------------------------------------------------- staffing vs quality

QUALITY_OUTCOMES = (
    "overall_rating", "claims_521", "claims_522", "claims_551", "claims_552", "vbp_performance_score",
    "vbp_incentive_multiplier", "vbp_readmission_rate",
)


def staffing_quality_correlations(
    occupancy: DataFrame, provider: DataFrame, claims: DataFrame, vbp: DataFrame
) -> DataFrame:
    """Correlation of facility mean HPRD with rating, four claims measures and three VBP results."""
    outcomes = (
        provider.select(F.col("ccn").alias("facility_id"), F.lit("overall_rating").alias("outcome"),
                        F.col("overall_rating").cast("double").alias("y"))
        .unionByName(
            claims.where(F.col("measure_code").isin(521, 522, 551, 552)).select(
                F.col("ccn").alias("facility_id"),
                F.concat(F.lit("claims_"), F.col("measure_code").cast("string")).alias("outcome"),
                F.col("adjusted_score").alias("y"),
            )
        )
        .unionByName(
            vbp.select(
                F.col("ccn").alias("facility_id"),
                F.explode(
                    F.array(
                        F.struct(F.lit("vbp_performance_score").alias("o"), F.col("performance_score").alias("v")),
                        F.struct(F.lit("vbp_incentive_multiplier").alias("o"),
                                 F.col("incentive_payment_multiplier").alias("v")),
                        F.struct(F.lit("vbp_readmission_rate").alias("o"),
                                 F.col("performance_period_fy2022_rsrr").alias("v")),
                    )
                ).alias("_o"),
            ).select("facility_id", F.col("_o.o").alias("outcome"), F.col("_o.v").alias("y"))
        )
        .where(F.col("y").isNotNull())
    )
    xs = occupancy.where(F.col("avg_nursing_hprd").isNotNull()).select(
        "facility_id", F.col("avg_nursing_hprd").alias("x")
    )
    pts = xs.join(outcomes, "facility_id", "inner")
    stats = pts.groupBy("outcome").agg(F.count(F.lit(1)).alias("n"), pearson(F.col("y"), F.col("x")).alias("pearson_r"))
    names = _literal_rows(occupancy, "outcome", QUALITY_OUTCOMES)
    return names.join(stats, "outcome", "left").select(
        "outcome", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "pearson_r"
    )


def facility_readmission(claims: DataFrame) -> DataFrame:
    """Mean adjusted score of code 521 per facility."""
    return claims.where(F.col("measure_code") == 521).groupBy(F.col("ccn").alias("facility_id")).agg(
        F.avg("adjusted_score").alias("readmission")
    )


def quartile_of(position: Column, n: Column, tiles: int = 4) -> Column:
    """1-based tile of a 0-based position: sizes differ by at most one, earlier tiles larger."""
    q, r = F.floor(n / tiles), n % tiles
    big = r * (q + 1)
    return F.when(position < big, F.floor(position / (q + 1)) + 1).otherwise(
        r + F.floor((position - big) / q) + 1
    ).cast("int")


def staffing_quartiles(occupancy: DataFrame, claims: DataFrame) -> DataFrame:
    """Mean short-stay readmission per staffing quartile of facilities."""
    facilities = occupancy.where(F.col("avg_nursing_hprd").isNotNull()).select(
        "facility_id", "facility_name", "avg_nursing_hprd"
    )
    positioned = K.with_row_position(facilities, "avg_nursing_hprd", ["facility_id", "facility_name"])
    tiled = positioned.withColumn("quartile", quartile_of(F.col("_position"), F.col("_n")))
    joined = tiled.join(facility_readmission(claims), "facility_id", "left")
    return joined.groupBy("quartile").agg(
        F.count(F.lit(1)).alias("facilities"),
        F.min("avg_nursing_hprd").alias("min_hprd"),
        F.max("avg_nursing_hprd").alias("max_hprd"),
        F.avg("readmission").alias("avg_readmission"),
    ).orderBy("quartile")


# --------------------------------------------------------------------------- workforce mix


def contractor_share_by_role(pbj: DataFrame, by: str = "state") -> DataFrame:
    """Contractor share of RN, LPN and aide hours per value of ``by``, and the employee-to-contractor ratio."""
    census = pbj.where(F.col("mdscensus") > 0)

    def role(suffix: str, parts: Sequence[str]) -> Column:
        return sum((_z(f"hrs_{p}{suffix}") for p in parts), F.lit(0.0))

    rn, lpn, cna = ("rndon", "rnadmin", "rn"), ("lpnadmin", "lpn"), ("cna",)
    sums = census.groupBy(by).agg(
        *[F.sum(role(s, parts)).alias(f"{name}{s}") for name, parts in (("rn", rn), ("lpn", lpn), ("cna", cna))
          for s in ("", "_ctr", "_emp")]
    )

    def share(name: str) -> Column:
        return F.when(F.col(name) != 0, F.col(f"{name}_ctr") / F.col(name) * 100)

    emp = F.col("rn_emp") + F.col("lpn_emp") + F.col("cna_emp")
    ctr = F.col("rn_ctr") + F.col("lpn_ctr") + F.col("cna_ctr")
    return sums.select(
        by,
        share("rn").alias("rn_contractor_pct"),
        share("lpn").alias("lpn_contractor_pct"),
        share("cna").alias("cna_contractor_pct"),
        F.when(ctr != 0, emp / ctr).alias("emp_to_ctr_ratio"),
    )


CONTRACTOR_MEASURES = ("overall_rating", "total_nursing_staff_turnover", "number_of_certified_beds")


def contractor_correlations(pbj: DataFrame, provider: DataFrame) -> DataFrame:
    """Correlation of facility contractor share with rating, turnover and beds.

    The share is a ratio of sums, which repeated provider rows scale equally,
    so it is computed from staffing alone and joined to each provider row.
    """
    h = staffing_hours(pbj)
    share = h.groupBy(F.col("provnum").alias("facility_id")).agg(
        F.sum("total_contractor_hours").alias("_c"), F.sum("total_nursing_hours").alias("_t")
    ).select("facility_id", F.when(F.col("_t") != 0, F.col("_c") / F.col("_t") * 100).alias("x"))
    measures = provider.select(
        F.col("ccn").alias("facility_id"),
        *[F.col(m).cast("double").alias(m) for m in CONTRACTOR_MEASURES],
    ).unpivot("facility_id", list(CONTRACTOR_MEASURES), "measure", "y")
    pts = share.join(measures, "facility_id", "inner").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = pts.groupBy("measure").agg(F.count(F.lit(1)).alias("n"), pearson(F.col("y"), F.col("x")).alias("pearson_r"))
    names = _literal_rows(pbj, "measure", CONTRACTOR_MEASURES)
    return names.join(stats, "measure", "left").select(
        "measure", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "pearson_r"
    )


def overtime_proxy(
    daily: DataFrame,
    state_averages: DataFrame,
    k: int = 10,
    overtime_factor: float = 1.2,
    variability_limit: float = 0.35,
    hprd_factor: float = 1.2,
    turnover_limit: float = 75,
) -> DataFrame:
    """Facilities whose worked hours most often exceed what their reported HPRD implies.

    ``daily`` is staffing_daily carrying the provider's reported total HPRD
    (``reported_hprd``) and turnover (``turnover``).
    """
    expected = F.col("daily_census") * F.col("reported_hprd")
    over = F.col("total_nursing_hours") > overtime_factor * expected
    per = daily.groupBy("facility_id").agg(
        F.count_if(over).alias("overtime_days"),
        F.sum(F.when(over, F.col("total_nursing_hours") - overtime_factor * expected)).alias("excess_hours"),
        F.try_divide(F.stddev_samp("total_nursing_hours"), F.avg("total_nursing_hours")).alias("variability"),
        F.avg("total_nursing_hprd").alias("mean_hprd"),
        F.max("turnover").alias("_turnover"),
        F.max("state").alias("_state"),
    )
    bench = sized_broadcast(
        state_averages.groupBy(F.col("state_or_nation").alias("_bstate")).agg(
            F.max("reported_total_nurse_staffing_hours_per_resident_per_day").alias("_state_hprd")
        ),
        STATE_TABLE_MAX_ROWS,
    )
    j = per.join(bench, per["_state"] == bench["_bstate"], "left")
    flags = j.select(
        "facility_id", "overtime_days", "excess_hours", "variability", "mean_hprd",
        F.coalesce(F.col("variability") > variability_limit, F.lit(False)).alias("high_variability"),
        F.coalesce(F.col("mean_hprd") > hprd_factor * F.col("_state_hprd"), F.lit(False)).alias("high_hprd"),
        F.coalesce(F.col("_turnover") > turnover_limit, F.lit(False)).alias("high_turnover"),
    )
    return flags.orderBy(
        F.col("overtime_days").desc(), F.col("excess_hours").desc_nulls_last(), "facility_id"
    ).limit(k)


# --------------------------------------------------------------------------- turnover, claims, risk


def turnover_by_state(provider: DataFrame) -> DataFrame:
    """Mean nurse, RN and administrator turnover per state over all provider records."""
    return provider.groupBy("state").agg(
        F.count(F.lit(1)).alias("facilities"),
        F.avg("total_nursing_staff_turnover").alias("avg_nurse_turnover"),
        F.avg("registered_nurse_turnover").alias("avg_rn_turnover"),
        F.avg("number_of_administrators_who_have_left_the_nursing_home").alias("avg_admin_departures"),
    )


def readmission_rates(claims: DataFrame, by: str = "state") -> DataFrame:
    """Facilities and mean scores of codes 521 and 551 per value of ``by``, such as ``state`` or ``ccn``."""
    code = F.col("measure_code")
    return claims.where(code.isin(521, 551)).groupBy(by).agg(
        F.count_distinct("ccn").alias("facilities"),
        F.avg(F.when(code == 521, F.col("adjusted_score"))).alias("avg_readmission_521"),
        F.avg(F.when(code == 551, F.col("adjusted_score"))).alias("avg_hospitalization_551"),
    )


WEIGHTED_FLAGS = ("low_staffing", "high_turnover", "high_fines", "high_readmission", "low_vbp")


def weighted_risk_score(
    quality: DataFrame,
    state_averages: DataFrame,
    vbp: DataFrame,
    weights: dict[str, int] | None = None,
    turnover_limit: float = 50,
) -> DataFrame:
    """Alternative risk score from five weighted flags against state norms, banded High / Medium / Low."""
    weights = {f: 2 for f in WEIGHTED_FLAGS} | (weights or {})
    q = quality.withColumn("_fines", F.col("total_fines").cast("double"))
    bench = sized_broadcast(
        state_averages.groupBy(F.col("state_or_nation").alias("state")).agg(
            F.max("reported_total_nurse_staffing_hours_per_resident_per_day").alias("_b")
        ),
        STATE_TABLE_MAX_ROWS,
    )
    keyed = q.where(F.col("state").isNotNull())
    fines_median = K.exact_median(keyed, ["state"], "_fines").withColumnRenamed("median", "_fines_median")
    readm_mean = keyed.groupBy("state").agg(F.avg("readmission_rate_short_stay").alias("_readm_mean"))
    min_mult = vbp.groupBy(F.col("ccn").alias("facility_id")).agg(
        F.min("incentive_payment_multiplier").alias("_mult")
    )
    j = (
        q.join(bench, "state", "left")
        .join(fines_median, "state", "left")
        .join(readm_mean, "state", "left")
        .join(min_mult, "facility_id", "left")
    )
    flags = {
        "low_staffing": L.flag(F.col("reported_total_nursing_hprd") < 0.8 * F.col("_b")),
        "high_turnover": L.flag(F.col("total_nurse_turnover_pct") > turnover_limit),
        "high_fines": L.flag(F.col("_fines") > F.col("_fines_median")),
        "high_readmission": L.flag(F.col("readmission_rate_short_stay") > F.col("_readm_mean")),
        "low_vbp": L.flag(F.col("_mult") < 1),
    }
    scored = j.withColumns(flags).withColumn(
        "weighted_score", sum(F.col(f) * weights[f] for f in WEIGHTED_FLAGS).cast("int")
    )
    band = F.when(F.col("weighted_score") > 7, "High").when(F.col("weighted_score") >= 4, "Medium").otherwise("Low")
    return scored.withColumn("band", band).select("facility_id", "state", *WEIGHTED_FLAGS, "weighted_score", "band")


def best_performers(risk_factors: DataFrame, k: int = 10) -> DataFrame:
    """Records strongest on staffing, turnover, quality and penalties (one point each)."""
    points = (
        L.flag(F.col("reported_total_nursing_hprd") > F.col("state_avg_nursing_hprd"))
        + L.flag(F.col("total_nurse_turnover_pct") < F.col("state_avg_turnover_pct"))
        + L.flag(F.col("overall_rating") >= 4)
        + L.flag(F.col("total_penalties") == 0)
    )
    scored = risk_factors.withColumns(
        {"performance_score": points.cast("int"), "readmission": F.col("readmission_rate_short_stay")}
    )
    order = [
        F.col("performance_score").desc(),
        F.col("readmission").asc_nulls_last(),
        F.col("facility_id").asc_nulls_last(),
        F.col("facility_name").asc_nulls_last(),
        F.col("state").asc_nulls_last(),
        F.col("state_avg_nursing_hprd").asc_nulls_last(),
    ]
    return numbered_top(scored, order, k).select(
        "position", "facility_id", "facility_name", "state", "performance_score", "readmission"
    )


# --------------------------------------------------------------------------- percentiles and approximations


def state_percentiles(ratios: DataFrame) -> DataFrame:
    """State-month quartiles of monthly HPRD and each facility-month's percentile rank."""
    # Written once: the ranks are joined back on equal doubles, which a second computation may not give.
    rows = materialize(ratios.where(F.col("avg_total_nursing_hprd").isNotNull()).select(
        "facility_id", "state", "month", "avg_total_nursing_hprd"
    ))
    keys = ["state", "month"]
    value = "avg_total_nursing_hprd"
    vr = K.value_ranks(rows, keys, value)
    pct = K.percentiles_from_ranks(vr, keys, value, [0.25, 0.5, 0.75])
    wide = pct.groupBy(*keys).agg(
        *[F.max(F.when(F.col("p") == p, F.col("percentile"))).alias(name)
          for p, name in ((0.25, "state_p25"), (0.5, "state_median"), (0.75, "state_p75"))]
    )
    ranks = vr.select(
        F.col("state").alias("_rs"), F.col("month").alias("_rm"), F.col(value).alias("_rv"),
        F.when(F.col("n") > 1, F.col("n_less") / (F.col("n") - 1)).otherwise(F.lit(0.0)).alias("pct_rank"),
    )
    by_value = (
        F.col("state").eqNullSafe(F.col("_rs")) & F.col("month").eqNullSafe(F.col("_rm")) & (F.col(value) == F.col("_rv"))
    )
    ranked = rows.join(ranks, by_value, "left").drop("_rs", "_rm", "_rv")
    wide = wide.select(F.col("state").alias("_ws"), F.col("month").alias("_wm"), "state_p25", "state_median", "state_p75")
    by_group = F.col("state").eqNullSafe(F.col("_ws")) & F.col("month").eqNullSafe(F.col("_wm"))
    return ranked.join(wide, by_group, "left").select(
        "facility_id", "state", "month", value, "pct_rank", "state_p25", "state_median", "state_p75"
    )


def approx_state_hprd_quantiles(
    daily: DataFrame, probabilities: Sequence[float] = (0.1, 0.5, 0.9), accuracy: int = 10_000
) -> DataFrame:
    """Approximate deciles of daily HPRD per state (rank error at most n / accuracy), with exact n."""
    h = F.col("total_nursing_hprd")
    per = daily.where(h.isNotNull()).groupBy("state").agg(
        F.percentile_approx(h, list(probabilities), accuracy).alias("_v"), F.count(F.lit(1)).alias("n")
    )
    qs = F.array(*[F.lit(float(p)) for p in probabilities])
    return per.select(
        "state", F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))).alias("_z"), "n"
    ).select("state", F.col("_z.q").alias("q"), F.col("_z.value").alias("value"), "n")


def approx_active_facilities(pbj: DataFrame) -> DataFrame:
    """Distinct reporting facilities per state and month, with the row count.

    The count is exact: (state, month, facility) keys are few, so map-side
    partial aggregation shrinks them before the shuffle and a second
    aggregate counts them, which is as cheap as a sketch here.
    """
    census = pbj.where(F.col("mdscensus") > 0)
    per_facility = census.groupBy("state", F.trunc("workdate", "month").alias("month"), "provnum").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return per_facility.groupBy("state", "month").agg(
        F.count(F.lit(1)).alias("facilities"), F.sum("_rows").cast("bigint").alias("rows")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
# ---------------------------------------------------------------------------


def _corr_sql(y: str, x: str) -> str:
    """NULL-safe Pearson r in DuckDB with the same NULL rules as :func:`pearson`."""
    return (
        f"CASE WHEN REGR_COUNT({y}, {x}) >= 2"
        f" AND MIN(CASE WHEN {y} IS NOT NULL THEN {x} END) < MAX(CASE WHEN {y} IS NOT NULL THEN {x} END)"
        f" AND MIN(CASE WHEN {x} IS NOT NULL THEN {y} END) < MAX(CASE WHEN {x} IS NOT NULL THEN {y} END)"
        f" THEN GREATEST(-1.0, LEAST(1.0, CORR({y}, {x}))) END"
    )


_DIRECT = "COALESCE(hrs_rn, 0) + COALESCE(hrs_lpn, 0) + COALESCE(hrs_cna, 0)"

DIRECT_CARE_HOURS_SQL = f"""
SELECT provnum AS facility_id, state, CAST(date_trunc('month', workdate) AS DATE) AS month,
       SUM({_DIRECT}) AS direct_hours, SUM(mdscensus) AS resident_days, SUM({_DIRECT}) / SUM(mdscensus) AS direct_hprd
FROM pbj_staffing WHERE mdscensus > 0 GROUP BY ALL"""

TOP_THROUGHPUT_SQL = """
SELECT provnum AS facility_id, SUM(mdscensus) AS resident_days, AVG(mdscensus) AS avg_census, COUNT(*) AS days
FROM pbj_staffing WHERE mdscensus > 0 GROUP BY provnum ORDER BY resident_days DESC, facility_id LIMIT 10"""

LOWEST_STAFFED_SQL = f"""
SELECT provnum AS facility_id, SUM({_DIRECT}) AS direct_hours, SUM(mdscensus) AS resident_days,
       SUM({_DIRECT}) / SUM(mdscensus) AS direct_hprd
FROM pbj_staffing WHERE mdscensus > 0 GROUP BY provnum ORDER BY direct_hprd NULLS LAST, facility_id LIMIT 10"""

CONTRACTOR_SHARE_BY_ROLE_SQL = """
WITH s AS (
  SELECT state,
    SUM(COALESCE(hrs_rndon, 0) + COALESCE(hrs_rnadmin, 0) + COALESCE(hrs_rn, 0)) AS rn,
    SUM(COALESCE(hrs_rndon_ctr, 0) + COALESCE(hrs_rnadmin_ctr, 0) + COALESCE(hrs_rn_ctr, 0)) AS rn_ctr,
    SUM(COALESCE(hrs_rndon_emp, 0) + COALESCE(hrs_rnadmin_emp, 0) + COALESCE(hrs_rn_emp, 0)) AS rn_emp,
    SUM(COALESCE(hrs_lpnadmin, 0) + COALESCE(hrs_lpn, 0)) AS lpn,
    SUM(COALESCE(hrs_lpnadmin_ctr, 0) + COALESCE(hrs_lpn_ctr, 0)) AS lpn_ctr,
    SUM(COALESCE(hrs_lpnadmin_emp, 0) + COALESCE(hrs_lpn_emp, 0)) AS lpn_emp,
    SUM(COALESCE(hrs_cna, 0)) AS cna, SUM(COALESCE(hrs_cna_ctr, 0)) AS cna_ctr, SUM(COALESCE(hrs_cna_emp, 0)) AS cna_emp
  FROM pbj_staffing WHERE mdscensus > 0 GROUP BY state
)
SELECT state,
  CASE WHEN rn <> 0 THEN rn_ctr / rn * 100 END AS rn_contractor_pct,
  CASE WHEN lpn <> 0 THEN lpn_ctr / lpn * 100 END AS lpn_contractor_pct,
  CASE WHEN cna <> 0 THEN cna_ctr / cna * 100 END AS cna_contractor_pct,
  CASE WHEN rn_ctr + lpn_ctr + cna_ctr <> 0 THEN (rn_emp + lpn_emp + cna_emp) / (rn_ctr + lpn_ctr + cna_ctr) END
    AS emp_to_ctr_ratio
FROM s"""

TURNOVER_BY_STATE_SQL = """
SELECT state, COUNT(*) AS facilities, AVG(total_nursing_staff_turnover) AS avg_nurse_turnover,
       AVG(registered_nurse_turnover) AS avg_rn_turnover,
       AVG(number_of_administrators_who_have_left_the_nursing_home) AS avg_admin_departures
FROM provider_info GROUP BY state"""

READMISSION_RATES_SQL = """
SELECT state, COUNT(DISTINCT ccn) AS facilities,
       AVG(CASE WHEN measure_code = 521 THEN adjusted_score END) AS avg_readmission_521,
       AVG(CASE WHEN measure_code = 551 THEN adjusted_score END) AS avg_hospitalization_551
FROM quality_claims WHERE measure_code IN (521, 551) GROUP BY state"""

APPROX_ACTIVE_FACILITIES_SQL = """
SELECT state, CAST(date_trunc('month', workdate) AS DATE) AS month, COUNT(DISTINCT provnum) AS facilities,
       COUNT(*) AS rows
FROM pbj_staffing WHERE mdscensus > 0 GROUP BY ALL"""

OCCUPANCY_TREND_SQL = "WITH" + _STAFFING_DAILY_CTE + """
SELECT facility_id, CAST(date_trunc('month', work_date) AS DATE) AS period, AVG(occupancy_rate_pct) AS avg_occupancy_pct,
       COUNT(*) AS days
FROM staffing_daily GROUP BY ALL"""

STAFFING_BY_SEGMENT_SQL = "WITH" + _STAFFING_DAILY_CTE + """,
long AS (
  SELECT 'state' AS dimension, state AS segment, * FROM staffing_daily
  UNION ALL SELECT 'ownership_type', ownership_type, * FROM staffing_daily
  UNION ALL SELECT 'provider_type', provider_type, * FROM staffing_daily
  UNION ALL SELECT 'size', CASE WHEN certified_beds < 50 THEN 'Small' WHEN certified_beds < 100 THEN 'Medium'
                              WHEN certified_beds IS NOT NULL THEN 'Large' END, * FROM staffing_daily
)
SELECT dimension, segment, COUNT(*) AS days, AVG(total_nursing_hprd) AS mean_hprd,
       quantile_cont(total_nursing_hprd, 0.5) AS median_hprd, MIN(total_nursing_hprd) AS min_hprd,
       MAX(total_nursing_hprd) AS max_hprd, STDDEV_SAMP(total_nursing_hprd) AS sd_hprd,
       CASE WHEN SUM(daily_census) <> 0 THEN SUM(total_nursing_hours) / SUM(daily_census) END AS pooled_hprd,
       AVG(rn_hprd) AS mean_rn_hprd, AVG(lpn_hprd) AS mean_lpn_hprd, AVG(cna_hprd) AS mean_cna_hprd,
       AVG(occupancy_rate_pct) AS mean_occupancy_pct,
       CASE WHEN SUM(total_nursing_hours) <> 0 THEN SUM(total_contractor_hours) / SUM(total_nursing_hours) * 100 END
         AS contractor_share_pct
FROM long GROUP BY dimension, segment"""

STAFFING_BY_SEGMENT_QUARTERLY_SQL = STAFFING_BY_SEGMENT_SQL.replace("SELECT dimension, segment, COUNT", "SELECT calendar_quarter, dimension, segment, COUNT").replace(
    "GROUP BY dimension, segment", "GROUP BY calendar_quarter, dimension, segment"
)

_POINTS = """
pts AS (
  SELECT 'ALL' AS group_name, avg_occupancy_pct AS x, avg_nursing_hprd AS y FROM staffing_vs_occupancy
  WHERE avg_occupancy_pct IS NOT NULL AND avg_nursing_hprd IS NOT NULL
  UNION ALL
  SELECT state, avg_occupancy_pct, avg_nursing_hprd FROM staffing_vs_occupancy
  WHERE state IS NOT NULL AND avg_occupancy_pct IS NOT NULL AND avg_nursing_hprd IS NOT NULL
),
ranked AS (
  SELECT *,
    RANK() OVER (PARTITION BY group_name ORDER BY x) + (COUNT(*) OVER (PARTITION BY group_name, x) - 1) / 2.0 AS rx,
    RANK() OVER (PARTITION BY group_name ORDER BY y) + (COUNT(*) OVER (PARTITION BY group_name, y) - 1) / 2.0 AS ry
  FROM pts
)"""

STAFFING_OCCUPANCY_FIT_SQL = "WITH" + _OCCUPANCY_CTE + "," + _POINTS + f""",
fit AS (
  SELECT group_name, COUNT(*) AS n, {_corr_sql('y', 'x')} AS pearson_r, {_corr_sql('ry', 'rx')} AS spearman_r,
         CASE WHEN {_corr_sql('y', 'x')} IS NOT NULL THEN REGR_SLOPE(y, x) END AS slope,
         CASE WHEN {_corr_sql('y', 'x')} IS NOT NULL THEN REGR_INTERCEPT(y, x) END AS intercept
  FROM ranked GROUP BY group_name
)
SELECT *, CASE WHEN n >= 3 AND ABS(pearson_r) < 1 THEN pearson_r * SQRT(n - 2) / SQRT(1 - pearson_r * pearson_r) END
  AS t_stat
FROM fit"""

OCCUPANCY_BANDS_SQL = "WITH" + _OCCUPANCY_CTE + """
SELECT CASE WHEN avg_occupancy_pct < 70 THEN '< 70' WHEN avg_occupancy_pct <= 85 THEN '70-85' ELSE '> 85' END AS band,
       COUNT(*) AS facilities, AVG(avg_nursing_hprd) AS avg_hprd
FROM staffing_vs_occupancy WHERE avg_occupancy_pct IS NOT NULL GROUP BY 1"""

STAFFING_OUTLIERS_SQL = "WITH" + _OCCUPANCY_CTE + """
SELECT * FROM (
  SELECT o.facility_id, o.facility_name, o.state, o.avg_occupancy_pct, o.avg_nursing_hprd,
         s.reported_total_nurse_staffing_hours_per_resident_per_day AS state_hprd,
         CASE WHEN o.avg_occupancy_pct > 85
                   AND o.avg_nursing_hprd < 0.8 * s.reported_total_nurse_staffing_hours_per_resident_per_day
              THEN 'High Occupancy, Low Staffing'
              WHEN o.avg_occupancy_pct < 70
                   AND o.avg_nursing_hprd > 1.2 * s.reported_total_nurse_staffing_hours_per_resident_per_day
              THEN 'Low Occupancy, High Staffing' END AS outlier_type
  FROM staffing_vs_occupancy o LEFT JOIN state_averages s ON o.state = s.state_or_nation
) WHERE outlier_type IS NOT NULL"""

STAFFING_QUALITY_CORRELATIONS_SQL = "WITH" + _OCCUPANCY_CTE + f""",
outcomes AS (
  SELECT ccn AS facility_id, 'overall_rating' AS outcome, CAST(overall_rating AS DOUBLE) AS y FROM provider_info
  UNION ALL SELECT ccn, 'claims_' || CAST(measure_code AS VARCHAR), adjusted_score FROM quality_claims
    WHERE measure_code IN (521, 522, 551, 552)
  UNION ALL SELECT ccn, 'vbp_performance_score', performance_score FROM vbp_performance
  UNION ALL SELECT ccn, 'vbp_incentive_multiplier', incentive_payment_multiplier FROM vbp_performance
  UNION ALL SELECT ccn, 'vbp_readmission_rate', performance_period_fy2022_rsrr FROM vbp_performance
),
pts AS (
  SELECT o.outcome, s.avg_nursing_hprd AS x, o.y FROM staffing_vs_occupancy s JOIN outcomes o USING (facility_id)
  WHERE s.avg_nursing_hprd IS NOT NULL AND o.y IS NOT NULL
),
names AS (SELECT unnest(['overall_rating', 'claims_521', 'claims_522', 'claims_551', 'claims_552',
                         'vbp_performance_score', 'vbp_incentive_multiplier', 'vbp_readmission_rate']) AS outcome),
stats AS (SELECT outcome, COUNT(*) AS n, {_corr_sql('y', 'x')} AS pearson_r FROM pts GROUP BY outcome)
SELECT names.outcome, COALESCE(stats.n, 0) AS n, stats.pearson_r FROM names LEFT JOIN stats USING (outcome)"""

STAFFING_QUARTILES_SQL = "WITH" + _OCCUPANCY_CTE + """,
fac AS (
  SELECT facility_id, avg_nursing_hprd,
         NTILE(4) OVER (ORDER BY avg_nursing_hprd, facility_id, facility_name) AS quartile
  FROM staffing_vs_occupancy WHERE avg_nursing_hprd IS NOT NULL
),
readm AS (SELECT ccn AS facility_id, AVG(adjusted_score) AS readmission FROM quality_claims
          WHERE measure_code = 521 GROUP BY ccn)
SELECT CAST(quartile AS INTEGER) AS quartile, COUNT(*) AS facilities, MIN(avg_nursing_hprd) AS min_hprd,
       MAX(avg_nursing_hprd) AS max_hprd, AVG(readmission) AS avg_readmission
FROM fac LEFT JOIN readm USING (facility_id) GROUP BY quartile"""

CONTRACTOR_CORRELATIONS_SQL = "WITH" + _STAFFING_DAILY_CTE + f""",
share AS (
  SELECT facility_id, CASE WHEN SUM(total_nursing_hours) <> 0
                           THEN SUM(total_contractor_hours) / SUM(total_nursing_hours) * 100 END AS x
  FROM staffing_daily GROUP BY facility_id
),
m AS (
  SELECT ccn AS facility_id, 'overall_rating' AS measure, CAST(overall_rating AS DOUBLE) AS y FROM provider_info
  UNION ALL SELECT ccn, 'total_nursing_staff_turnover', total_nursing_staff_turnover FROM provider_info
  UNION ALL SELECT ccn, 'number_of_certified_beds', CAST(number_of_certified_beds AS DOUBLE) FROM provider_info
),
pts AS (SELECT measure, x, y FROM share JOIN m USING (facility_id) WHERE x IS NOT NULL AND y IS NOT NULL),
names AS (SELECT unnest(['overall_rating', 'total_nursing_staff_turnover', 'number_of_certified_beds']) AS measure),
stats AS (SELECT measure, COUNT(*) AS n, {_corr_sql('y', 'x')} AS pearson_r FROM pts GROUP BY measure)
SELECT names.measure, COALESCE(stats.n, 0) AS n, stats.pearson_r FROM names LEFT JOIN stats USING (measure)"""

OVERTIME_PROXY_SQL = "WITH" + _STAFFING_DAILY_CTE + """,
daily AS (
  SELECT x.provnum AS facility_id, p.state, x.mdscensus AS daily_census,
         p.reported_total_nurse_staffing_hours_per_resident_per_day AS r, p.total_nursing_staff_turnover AS turnover,
         COALESCE(hrs_rndon, 0) + COALESCE(hrs_rnadmin, 0) + COALESCE(hrs_rn, 0) + COALESCE(hrs_lpnadmin, 0)
           + COALESCE(hrs_lpn, 0) + COALESCE(hrs_cna, 0) AS total_nursing_hours
  FROM pbj_staffing x JOIN provider_info p ON x.provnum = p.ccn WHERE x.mdscensus > 0
),
per AS (
  SELECT facility_id,
         COUNT(*) FILTER (WHERE total_nursing_hours > 1.2 * daily_census * r) AS overtime_days,
         SUM(CASE WHEN total_nursing_hours > 1.2 * daily_census * r
                  THEN total_nursing_hours - 1.2 * daily_census * r END) AS excess_hours,
         CASE WHEN AVG(total_nursing_hours) <> 0 THEN STDDEV_SAMP(total_nursing_hours) / AVG(total_nursing_hours) END
           AS variability,
         AVG(total_nursing_hours / daily_census) AS mean_hprd, MAX(turnover) AS turnover, MAX(state) AS state
  FROM daily GROUP BY facility_id
),
bench AS (SELECT state_or_nation, MAX(reported_total_nurse_staffing_hours_per_resident_per_day) AS b
          FROM state_averages GROUP BY state_or_nation)
SELECT facility_id, overtime_days, excess_hours, variability, mean_hprd,
       COALESCE(variability > 0.35, FALSE) AS high_variability, COALESCE(mean_hprd > 1.2 * b, FALSE) AS high_hprd,
       COALESCE(turnover > 75, FALSE) AS high_turnover
FROM per LEFT JOIN bench ON per.state = bench.state_or_nation
ORDER BY overtime_days DESC, excess_hours DESC NULLS LAST, facility_id LIMIT 10"""

WEIGHTED_RISK_SCORE_SQL = "WITH" + _QUALITY_CTE + """,
q AS (SELECT *, CAST(total_fines AS DOUBLE) AS fines FROM facility_quality_scores),
bench AS (SELECT state_or_nation AS state, MAX(reported_total_nurse_staffing_hours_per_resident_per_day) AS b
          FROM state_averages GROUP BY 1),
norms AS (SELECT state, quantile_cont(fines, 0.5) AS fines_median, AVG(readmission_rate_short_stay) AS readm_mean
          FROM q WHERE state IS NOT NULL GROUP BY state),
mult AS (SELECT ccn AS facility_id, MIN(incentive_payment_multiplier) AS m FROM vbp_performance GROUP BY ccn),
f AS (
  SELECT q.facility_id, q.state,
    CASE WHEN q.reported_total_nursing_hprd < 0.8 * bench.b THEN 1 ELSE 0 END AS low_staffing,
    CASE WHEN q.total_nurse_turnover_pct > 50 THEN 1 ELSE 0 END AS high_turnover,
    CASE WHEN q.fines > norms.fines_median THEN 1 ELSE 0 END AS high_fines,
    CASE WHEN q.readmission_rate_short_stay > norms.readm_mean THEN 1 ELSE 0 END AS high_readmission,
    CASE WHEN mult.m < 1 THEN 1 ELSE 0 END AS low_vbp
  FROM q LEFT JOIN bench ON q.state = bench.state LEFT JOIN norms ON q.state = norms.state
  LEFT JOIN mult ON q.facility_id = mult.facility_id
)
SELECT *, CAST(2 * (low_staffing + high_turnover + high_fines + high_readmission + low_vbp) AS INTEGER) AS weighted_score,
       CASE WHEN 2 * (low_staffing + high_turnover + high_fines + high_readmission + low_vbp) > 7 THEN 'High'
            WHEN 2 * (low_staffing + high_turnover + high_fines + high_readmission + low_vbp) >= 4 THEN 'Medium'
            ELSE 'Low' END AS band
FROM f"""

BEST_PERFORMERS_SQL = "WITH" + _RISK_CTE + """,
scored AS (
  SELECT *, CAST((CASE WHEN reported_total_nursing_hprd > state_avg_nursing_hprd THEN 1 ELSE 0 END)
          + (CASE WHEN total_nurse_turnover_pct < state_avg_turnover_pct THEN 1 ELSE 0 END)
          + (CASE WHEN overall_rating >= 4 THEN 1 ELSE 0 END)
          + (CASE WHEN total_penalties = 0 THEN 1 ELSE 0 END) AS INTEGER) AS performance_score
  FROM high_risk_facilities
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY performance_score DESC, readmission_rate_short_stay NULLS LAST,
            facility_id NULLS LAST, facility_name NULLS LAST, state NULLS LAST, state_avg_nursing_hprd NULLS LAST)
            AS INTEGER) AS position,
       facility_id, facility_name, state, performance_score, readmission_rate_short_stay AS readmission
FROM scored QUALIFY position <= 10"""

STATE_PERCENTILES_SQL = "WITH" + _RATIOS_CTE + """,
r AS (SELECT facility_id, state, month, avg_total_nursing_hprd FROM staffing_ratios_monthly
      WHERE avg_total_nursing_hprd IS NOT NULL),
g AS (SELECT state, month, quantile_cont(avg_total_nursing_hprd, 0.25) AS state_p25,
             quantile_cont(avg_total_nursing_hprd, 0.5) AS state_median,
             quantile_cont(avg_total_nursing_hprd, 0.75) AS state_p75
      FROM r GROUP BY state, month)
SELECT r.facility_id, r.state, r.month, r.avg_total_nursing_hprd,
       COALESCE(PERCENT_RANK() OVER (PARTITION BY r.state, r.month ORDER BY r.avg_total_nursing_hprd), 0) AS pct_rank,
       g.state_p25, g.state_median, g.state_p75
FROM r JOIN g ON r.state IS NOT DISTINCT FROM g.state AND r.month IS NOT DISTINCT FROM g.month"""

OCCUPANCY_TREND_QUARTERLY_SQL = "WITH" + _STAFFING_DAILY_CTE + """
SELECT facility_id, CAST(date_trunc('quarter', work_date) AS DATE) AS period, AVG(occupancy_rate_pct) AS avg_occupancy_pct,
       COUNT(*) AS days
FROM staffing_daily GROUP BY ALL"""


def owner_portfolios(ownership: DataFrame, risk: DataFrame, occupancy: DataFrame) -> DataFrame:
    """Per owner organisation: facilities, mean staffing, mean risk score and critical facilities.

    Facility measures are reduced to one row per facility before the join,
    and the join to owners (a chain may own a large share of facilities) is
    followed by a map-side combined aggregate, so a dominant owner never
    gathers raw rows in one task.  Individuals are left out; an owner counts
    each facility once whatever its number of roles.
    """
    owners = (
        ownership.where(F.col("owner_name").isNotNull() & (F.coalesce(F.col("owner_type"), F.lit("")) != "Individual"))
        .select("owner_name", F.col("ccn").alias("facility_id"))
        .distinct()
    )
    per_facility_risk = risk.groupBy("facility_id").agg(
        F.avg("total_risk_score").alias("_risk"),
        F.max(F.col("risk_category") == "Critical Risk").alias("_critical"),
        F.avg("overall_rating").alias("_rating"),
    )
    per_facility_hprd = occupancy.groupBy("facility_id").agg(F.avg("avg_nursing_hprd").alias("_hprd"))
    joined = owners.join(per_facility_risk, "facility_id", "left").join(per_facility_hprd, "facility_id", "left")
    return joined.groupBy("owner_name").agg(
        F.count(F.lit(1)).alias("facilities"),
        F.avg("_hprd").alias("avg_nursing_hprd"),
        F.avg("_risk").alias("avg_risk_score"),
        F.count_if(F.col("_critical")).alias("critical_facilities"),
        F.avg("_rating").alias("avg_overall_rating"),
    )


OWNER_PORTFOLIOS_SQL = "WITH" + _RISK_CTE + "," + _OCCUPANCY_CTE + """,
owners AS (
  SELECT DISTINCT owner_name, ccn AS facility_id FROM ownership
  WHERE owner_name IS NOT NULL AND COALESCE(owner_type, '') <> 'Individual'
),
fr AS (
  SELECT facility_id, AVG(total_risk_score) AS risk, MAX(risk_category = 'Critical Risk') AS critical,
         AVG(overall_rating) AS rating
  FROM high_risk_facilities GROUP BY facility_id
),
fh AS (SELECT facility_id, AVG(avg_nursing_hprd) AS hprd FROM staffing_vs_occupancy GROUP BY facility_id)
SELECT owner_name, COUNT(*) AS facilities, AVG(hprd) AS avg_nursing_hprd, AVG(risk) AS avg_risk_score,
       COUNT(*) FILTER (WHERE critical) AS critical_facilities, AVG(rating) AS avg_overall_rating
FROM owners LEFT JOIN fr USING (facility_id) LEFT JOIN fh USING (facility_id)
GROUP BY owner_name"""
