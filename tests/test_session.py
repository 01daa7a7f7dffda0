"""Session helpers: size-checked broadcast, fresh run folders, written copies."""

import contextlib
import io
import os

from tests.test_plans import plan_text
from carewatch.session import local_path, materialize, short_lived, sized_broadcast


def extended(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(True)
    return buf.getvalue()


def test_sized_broadcast_hints_only_below_the_bound(spark):
    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    facts = spark.range(5000).selectExpr("id % 10 AS k", "id AS v")
    with_small = facts.join(sized_broadcast(small, max_rows=100), "k")
    with_big = facts.join(sized_broadcast(big, max_rows=100), "k")
    assert "strategy=broadcast" in extended(with_small)
    assert "strategy=broadcast" not in extended(with_big)


def test_materialize_round_trip(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    copy = materialize(df)
    assert sorted(map(tuple, copy.collect())) == sorted(map(tuple, df.collect()))
    assert "Scan parquet" in plan_text(copy)


def test_short_lived_copies_go_and_others_stay(spark):
    kept = materialize(spark.range(3))
    with short_lived(spark) as copy:
        brief = copy(spark.range(5))
        folder = os.path.dirname(local_path(brief.inputFiles()[0]))
        assert os.path.isdir(folder)
        total = materialize(brief.selectExpr("sum(id) AS total"))
    assert not os.path.exists(folder)
    assert total.first()["total"] == 10 and kept.count() == 3


def test_command_line_lists_and_runs_a_query(spark, small_root, capsys):
    from carewatch.__main__ import jobs, main

    assert {"staffing_ratios_monthly", "risk_kpis", "owner_portfolios"} <= set(jobs())
    assert main(["query", "risk_kpis", small_root, "--rows", "1"]) == 0
    assert "critical_pct" in capsys.readouterr().out
