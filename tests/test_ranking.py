"""Exact distributed ranks and percentiles against brute force, including a hot group of tied values."""

import random

import numpy as np

from carewatch.operators import ranking as K


def _rows():
    rng = random.Random(1)
    rows = []
    for group, n in (("a", 1), ("b", 2), ("c", 3000)):
        for i in range(n):
            tied = group == "c" and i % 2
            rows.append((group, float(rng.choice([1, 2, 2, 3, 5, 8, 13])) if tied else rng.random()))
    rows.append(("c", None))
    return rows


def test_percentiles_and_ranks_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.p): r.percentile for r in K.exact_percentiles(df, ["g"], "v", [0.25, 0.5, 0.75], buckets=16).collect()}
    for g in "abc":
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        for p in (0.25, 0.5, 0.75):
            assert abs(got[(g, p)] - float(np.percentile(vals, p * 100))) < 1e-12
    for r in K.value_ranks(df, ["g"], "v", buckets=16).collect():
        vals = [v for gg, v in rows if gg == r.g and v is not None]
        assert r.n_less == sum(x < r.v for x in vals)
        assert r.n_equal == sum(x == r.v for x in vals)
        assert r.n == len(vals)


def test_global_position_is_a_total_order(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double").where("v IS NOT NULL")
    pos = K.with_row_position(df, "v", ["g"], buckets=16).collect()
    assert sorted(r._position for r in pos) == list(range(len(pos)))
    by_pos = {r._position: (r.v, r.g) for r in pos}
    assert [by_pos[i] for i in range(len(pos))] == sorted((r.v, r.g) for r in pos)
    assert {r._n for r in pos} == {len(pos)}


def test_percentiles_from_ranks_match_direct(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double")
    vr = K.value_ranks(df, ["g"], "v", buckets=16)
    a = {(r.g, r.p): r.percentile for r in K.percentiles_from_ranks(vr, ["g"], "v", [0.1, 0.5, 0.9]).collect()}
    b = {(r.g, r.p): r.percentile for r in K.exact_percentiles(df, ["g"], "v", [0.1, 0.5, 0.9], buckets=16).collect()}
    assert a == b


def test_percentiles_of_many_groups_need_no_sketch_per_group(spark):
    # Groups far apart, one without a name, one of NULL values only, one of a single repeated value.
    rows = [(f"g{i}", i * 1000.0 + k * k % 17) for i in range(200) for k in range(i % 7 + 1)]
    rows += [(None, float(k)) for k in (5, -1, 5, 8)] + [("none", None), ("same", 3.0), ("same", 3.0), ("same", 3.0)]
    out = K.exact_percentiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", [0.3, 0.5])
    expected = {
        (g, p): (float(np.percentile([v for h, v in rows if h == g], p * 100)), sum(h == g for h, _ in rows))
        for g in {g for g, v in rows if v is not None} for p in (0.3, 0.5)
    }
    got = {(r.g, r.p): (r.percentile, r.n) for r in out.collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k][0] - v) < 1e-9 and got[k][1] == n for k, (v, n) in expected.items())
    assert "percentile_approx" not in out._jdf.queryExecution().optimizedPlan().toString()
