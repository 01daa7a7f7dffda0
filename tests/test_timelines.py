"""Facility timelines, staffing norms and restated marts, against reference SQL, hand-made cases and a dense solver."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from carewatch.operators import marts as M
from carewatch.operators import norms as S
from carewatch.operators import timelines as T
from carewatch.plans import models as P
from carewatch.plans import timelines as J
from carewatch.sources.raw import RawTables
from tests.compare import assert_same, duck

CASES = [
    (J.provider_history, T.PROVIDER_HISTORY_SQL),
    (J.understaffing_spells, T.UNDERSTAFFING_SPELLS_SQL),
    (J.staffing_around_penalties, T.STAFFING_AROUND_PENALTIES_SQL),
    (J.state_average_validation, S.STATE_AVERAGE_VALIDATION_SQL),
    (P.mart_restatements, M.MART_RESTATEMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_root", "odd_root"])
def test_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def test_history_grows_delivery_by_delivery(spark, mid_root):
    provider = RawTables(spark, mid_root).provider_info
    dates = [r[0] for r in provider.select("load_dt").distinct().orderBy("load_dt").collect()]
    cut = F.lit(dates[len(dates) // 2])
    grown = T.extend_history(T.provider_history(provider.where(F.col("load_dt") < cut)), provider.where(F.col("load_dt") >= cut))
    whole = T.provider_history(provider)
    assert sorted(map(str, grown.collect())) == sorted(map(str, whole.collect()))
    assert not whole.where("not is_current").isEmpty()


def test_spells_end_at_gaps_and_go_over_month_ends(spark):
    # Made-up facility: 1 hour a resident is low, 4 hours are not.
    hours = {"2024-01-30": 1.0, "2024-01-31": 1.0, "2024-02-01": 1.0, "2024-02-02": 4.0, "2024-02-03": 1.0, "2024-02-05": 1.0}
    days = [("000001", dt.date.fromisoformat(d), 10, 10 * h) for d, h in hours.items()] + [("000001", dt.date(2024, 1, 31), 10, 10.0)]
    zero = [F.lit(0.0).alias(f"hrs_{role}{part}") for role in ("rndon", "rnadmin", "rn", "lpnadmin", "lpn") for part in ("", "_emp", "_ctr")]
    pbj = spark.createDataFrame(days, "provnum string, workdate date, mdscensus bigint, hrs_cna double")
    pbj = pbj.select("*", *zero, F.lit("2024Q1").alias("cy_qtr"), F.lit("TX").alias("state"), F.lit(0.0).alias("hrs_cna_emp"), F.lit(0.0).alias("hrs_cna_ctr"))
    provider = spark.createDataFrame([("000001", "TX"), ("000001", "TX"), ("000001", None)], "ccn string, state string")
    norms = spark.createDataFrame([("TX", 4.0, dt.date(2024, 1, 1), "a", "a"), ("TX", 1.0, dt.date(2023, 1, 1), "b", "b")], f"state_or_nation string, {T.REPORTED_HPRD} double, load_dt date, _source_file string, _load_id string")
    out = T.understaffing_spells(pbj, provider, norms).orderBy("first_day").collect()
    assert [(str(r.first_day), str(r.last_day), r.days) for r in out] == [("2024-01-30", "2024-02-01", 3), ("2024-02-03", "2024-02-03", 1), ("2024-02-05", "2024-02-05", 1)]


def test_slope_equals_a_dense_fit():
    rng = np.random.default_rng(4)
    points = pd.DataFrame({"state": rng.choice(["TX", "CA", None], 300), "ownership_type": rng.choice(["a", "b"], 300), "x": rng.normal(4, 1, 300)})
    points["size"] = points["state"]  # says nothing new
    points["y"] = 20 - 1.5 * points["x"] + 3 * (points["state"] == "TX") + rng.normal(0, 1, 300)
    cells = points.groupby(list(S.CONTROLS), dropna=False).apply(
        lambda g: pd.Series({"n": len(g), "mean_x": g.x.mean(), "mean_y": g.y.mean(), "xx": g.x.var(ddof=0), "yy": g.y.var(ddof=0), "xy": (g.x * g.y).mean() - g.x.mean() * g.y.mean()}), include_groups=False
    )
    design = np.column_stack([points["x"], *(points["state"].fillna("-") == s for s in ("TX", "CA", "-")), points["ownership_type"] == "a"]).astype(float)
    fit, rss, rank, _ = np.linalg.lstsq(design, points["y"], rcond=None)
    error = np.sqrt(rss[0] / (300 - rank) * np.linalg.inv(design.T @ design)[0, 0])
    assert S.adjusted_slope(cells.reset_index()) == pytest.approx((fit[0], error, fit[0] / error))
    alone = cells.reset_index().assign(xx=0.0, xy=0.0, mean_x=lambda c: (c["ownership_type"] == "a") * 2.0)
    assert S.adjusted_slope(alone) == (None, None, None)


def test_staffing_model_has_both_measures(spark, mid_root):
    rows = J.readmission_staffing_model(spark, mid_root).collect()
    assert [r.measure_code for r in rows] == [521, 551] and all(r.n > 10 and r.unadjusted_slope is not None for r in rows)
    t = RawTables(spark, mid_root)
    none = S.readmission_staffing_model(t.pbj_staffing.limit(0), t.provider_info, t.quality_claims).collect()
    assert [tuple(r) for r in none] == [(521, 0, None, None, None, None), (551, 0, None, None, None, None)]
