"""Staffing against published norms and outcomes: state averages, and readmissions with other influences held constant."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carewatch.operators import ranking as K
from carewatch.operators.analyses import facility_readmission, quartile_of
from carewatch.operators.models import STAFFING_DAILY_SQL, staffing_hours
from carewatch.session import materialize

#: Roles as published, and the hours that belong to them.
ROLES = {"total": ("total_nurse", "total_nursing_hours"), "rn": ("rn", "total_rn_hours"), "lpn": ("lpn", "total_lpn_hours"), "cna": ("nurse_aide", "cna_hours")}

NATION = "NATION"

#: Claims measures that the staffing model explains: short-stay readmissions and long-stay hospitalisations.
MODEL_MEASURES = (521, 551)

CONTROLS = ("state", "ownership_type", "size")


def state_average_validation(pbj: DataFrame, provider: DataFrame, state_averages: DataFrame) -> DataFrame:
    """Published staffing averages beside those computed from daily staffing, per state and role.

    States on one side only appear too, a missing state among them.
    """
    hprd = {role: F.col(hours) / F.col("daily_census") for role, (_, hours) in ROLES.items()}
    sums = [x for role, v in hprd.items() for x in (F.sum(v).alias(f"{role}_sum"), F.count(v).alias(f"{role}_n"))]
    # A facility's days are added up once, and then count once for each of its provider records.
    facilities = staffing_hours(pbj).groupBy(F.col("provnum").alias("ccn")).agg(*sums)
    records = provider.groupBy("ccn", "state").agg(F.count("*").alias("_records"))
    joined = facilities.join(records, "ccn")
    weighted = [F.sum(F.col(f"{role}_{part}") * F.col("_records")).alias(f"{role}_{part}") for role in ROLES for part in ("sum", "n")]
    per_state = joined.groupBy("state").agg(*weighted)
    nation = joined.agg(*weighted).select(F.lit(NATION).alias("state"), *(f"{role}_{part}" for role in ROLES for part in ("sum", "n")))

    def by_role(value) -> Column:
        return F.explode(F.array(*(F.struct(F.lit(role).alias("role"), value(role).alias("hprd")) for role in ROLES))).alias("r")

    computed = per_state.unionByName(nation).select("state", by_role(lambda role: F.try_divide(f"{role}_sum", f"{role}_n")))
    computed = computed.select(F.col("state").alias("_state"), F.col("r.role").alias("_role"), F.col("r.hprd").alias("computed_hprd"))
    published = state_averages.select(
        F.col("state_or_nation").alias("state"), "processing_date", by_role(lambda role: F.col(f"reported_{ROLES[role][0]}_staffing_hours_per_resident_per_day"))
    ).select("state", "processing_date", F.col("r.role").alias("role"), F.col("r.hprd").alias("published_hprd"))
    both = published.join(computed, (F.col("state") == F.col("_state")) & (F.col("role") == F.col("_role")), "full")
    both = both.where(F.col("role").isNotNull() | ~F.col("_state").eqNullSafe(F.lit(NATION)))
    return both.select(
        F.coalesce("state", "_state").alias("state"),
        F.coalesce("role", "_role").alias("role"),
        "processing_date",
        "computed_hprd",
        "published_hprd",
        ((F.try_divide("computed_hprd", "published_hprd") - 1) * 100).alias("difference_pct"),
    )


def facility_points(pbj: DataFrame, provider: DataFrame) -> DataFrame:
    """Mean staffing per facility, state, ownership type and size; repeated provider records add nothing."""
    hprd = staffing_hours(pbj).groupBy(F.col("provnum").alias("facility_id")).agg(F.avg(F.col("total_nursing_hours") / F.col("daily_census")).alias("hprd"))
    beds = F.col("number_of_certified_beds")
    size = F.when(beds < 50, "Small").when(beds < 100, "Medium").when(beds.isNotNull(), "Large").alias("size")
    return hprd.join(provider.select(F.col("ccn").alias("facility_id"), "state", "ownership_type", size).distinct(), "facility_id")


def staffing_quartiles_within_groups(pbj: DataFrame, provider: DataFrame, claims: DataFrame) -> DataFrame:
    """Mean short-stay readmission per staffing quartile among facilities of one size, ownership type or state.

    A facility counts once for each of its states, ownership types and sizes.
    """
    points = facility_points(pbj, provider).join(facility_readmission(claims), "facility_id", "left")
    segment = F.explode(F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).alias("segment")) for d in ("size", "ownership_type", "state")))).alias("_s")
    # Written first, as ranks are joined back on equal values.  Missing staffing comes first.
    rows = materialize(points.select("*", segment, F.coalesce("hprd", F.lit(float("-inf"))).alias("_key")).select("_s.*", "*").drop("_s"))
    group = ["dimension", "segment"]
    ranked = K.join_null_safe(rows, K.value_ranks(rows, group, "_key", materialized=True), [*group, "_key"])
    ties = F.row_number().over(Window.partitionBy(*group, "_key").orderBy("facility_id", "state", "ownership_type", "size"))
    tiled = ranked.withColumn("quartile", quartile_of(F.col("n_less") + ties - 1, F.col("n")))
    return tiled.groupBy(*group, "quartile").agg(
        F.count("*").alias("facilities"), F.min("hprd").alias("min_hprd"), F.max("hprd").alias("max_hprd"), F.avg("readmission").alias("avg_readmission")
    )


def adjusted_slope(cells: pd.DataFrame) -> tuple[float | None, float | None, float | None]:
    """Slope of y on x with an effect for every level of the controls, its standard error and t statistic.

    ``cells`` has one row per combination of levels: ``n``, the means of x and y,
    and their mean squares and product around them.  All are None if no degrees
    of freedom remain or the controls determine x.
    """
    levels = [pd.factorize(cells[c], use_na_sentinel=False)[0] for c in CONTROLS]
    design = np.concatenate([np.ones((len(cells), 1)), *(np.eye(k.max() + 1)[k] for k in levels)], axis=1)
    n = cells["n"].to_numpy(dtype=float)
    weight, means = np.sqrt(n)[:, None], cells[["mean_x", "mean_y"]].to_numpy()
    means = means - np.average(means, axis=0, weights=n)
    effects, _, rank, _ = np.linalg.lstsq(weight * design, weight * means, rcond=1e-10)
    left = weight * (means - design @ effects)
    xx, xy, yy = ((n * cells[c]).sum() + left[:, i] @ left[:, j] for c, i, j in (("xx", 0, 0), ("xy", 0, 1), ("yy", 1, 1)))
    free = int(n.sum()) - int(rank) - 1
    if free <= 0 or xx <= 1e-12 * ((n * cells["xx"]).sum() + (n * means[:, 0] ** 2).sum()):
        return None, None, None
    slope = xy / xx
    error = float(np.sqrt(max(yy - slope * xy, 0.0) / free / xx))
    return float(slope), error, float(slope / error) if error else None


def readmission_staffing_model(pbj: DataFrame, provider: DataFrame, claims: DataFrame) -> DataFrame:
    """Least-squares slope of readmissions on staffing, alone and with state, ownership type and size held constant.

    Executors add up means, variances and covariances for each combination of
    control levels.  These few rows hold all that the fit needs.
    """
    outcomes = claims.where(F.col("measure_code").isin(*MODEL_MEASURES)).groupBy(F.col("ccn").alias("facility_id"), "measure_code").agg(F.avg("adjusted_score").alias("y"))
    points = facility_points(pbj, provider).withColumnRenamed("hprd", "x").join(outcomes, "facility_id").where("x is not null and y is not null")
    cells = points.groupBy("measure_code", *CONTROLS).agg(
        F.count("*").alias("n"), F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y"), F.var_pop("x").alias("xx"), F.covar_pop("x", "y").alias("xy"), F.var_pop("y").alias("yy")
    )
    found = pd.DataFrame(cells.collect(), columns=cells.columns)
    rows = []
    for code in MODEL_MEASURES:
        own = found[found["measure_code"] == code]
        total = int(own["n"].sum())
        slope = None
        if total > 1:
            x, y = (own[c] - np.average(own[c], weights=own["n"]) for c in ("mean_x", "mean_y"))
            xx, xy = (own["n"] * (own["xx"] + x * x)).sum(), (own["n"] * (own["xy"] + x * y)).sum()
            slope = float(xy / xx) if xx > 0 else None
        rows.append((code, total, slope, *(adjusted_slope(own) if total else (None,) * 3)))
    return pbj.sparkSession.createDataFrame(rows, "measure_code bigint, n bigint, unadjusted_slope double, slope double, std_error double, t_stat double")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by the tests.
# ---------------------------------------------------------------------------

STATE_AVERAGE_VALIDATION_SQL = f"""
WITH daily AS ({STAFFING_DAILY_SQL}),
scoped AS (SELECT state, total_nursing_hprd, rn_hprd, lpn_hprd, cna_hprd FROM daily
           UNION ALL SELECT 'NATION', total_nursing_hprd, rn_hprd, lpn_hprd, cna_hprd FROM daily),
computed AS (
""" + " UNION ALL ".join(
    f"SELECT state, '{role}' AS role, avg({column}) AS computed_hprd FROM scoped GROUP BY state"
    for role, column in (("total", "total_nursing_hprd"), ("rn", "rn_hprd"), ("lpn", "lpn_hprd"), ("cna", "cna_hprd"))
) + "), published AS (" + " UNION ALL ".join(
    f"SELECT state_or_nation AS state, '{role}' AS role, processing_date, reported_{name}_staffing_hours_per_resident_per_day AS published_hprd FROM state_averages"
    for role, (name, _) in ROLES.items()
) + """)
SELECT COALESCE(p.state, c.state) AS state, COALESCE(p.role, c.role) AS role, processing_date, computed_hprd, published_hprd,
       (computed_hprd / NULLIF(published_hprd, 0) - 1) * 100 AS difference_pct
FROM published p FULL JOIN computed c ON p.state = c.state AND p.role = c.role"""

STAFFING_QUARTILES_WITHIN_GROUPS_SQL = f"""
WITH daily AS ({STAFFING_DAILY_SQL}),
points AS (
  SELECT facility_id, state, ownership_type, avg(total_nursing_hprd) AS hprd,
         CASE WHEN certified_beds < 50 THEN 'Small' WHEN certified_beds < 100 THEN 'Medium' WHEN certified_beds IS NOT NULL THEN 'Large' END AS size
  FROM daily GROUP BY ALL
),
segments AS (SELECT *, unnest(['size', 'ownership_type', 'state']) AS dimension, unnest([size, ownership_type, state]) AS segment FROM points),
tiled AS (
  SELECT *, ntile(4) OVER (PARTITION BY dimension, segment ORDER BY hprd NULLS FIRST, facility_id, state NULLS FIRST, ownership_type NULLS FIRST, size NULLS FIRST) AS quartile
  FROM segments
),
claims AS (SELECT ccn AS facility_id, avg(adjusted_score) AS readmission FROM quality_claims WHERE measure_code = 521 GROUP BY ccn)
SELECT dimension, segment, CAST(quartile AS INTEGER) AS quartile, count(*) AS facilities, min(hprd) AS min_hprd, max(hprd) AS max_hprd,
       avg(readmission) AS avg_readmission
FROM tiled LEFT JOIN claims USING (facility_id) GROUP BY dimension, segment, quartile"""
