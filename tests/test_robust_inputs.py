"""Cases that ordinary samples lack: very long cells, odd numbers, NULL figures and changed file splits."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carewatch.operators import analyses, reports
from carewatch.sources.delivery import _cast, parse_records


def test_a_cell_of_a_megabyte_is_parsed(spark):
    content = b'a,b\n1,"' + b"x" * 1_000_000 + b'"\n'
    files = spark.createDataFrame([("f.csv", dt.date(2024, 1, 1), bytearray(content))], "file_path string, load_dt date, content binary")
    assert [len(c) for c in parse_records(files).first()["cells"]] == [1, 1_000_000]


@pytest.mark.parametrize(("text", "value"), [("12", 12.0), ("-1.5e2", -150.0), (".5", 0.5), ("NaN", None), ("Infinity", None), ("12d", None), ("1f", None)])
def test_only_plain_numbers_are_numbers(spark, text, value):
    assert spark.range(1).select(_cast(F.lit(text), "double")).first()[0] == value


def test_missing_figures_show_as_not_available(spark):
    shown = spark.createDataFrame([(None,), (1.005,)], "x double").select(reports._two_decimals("x").alias("x"))
    assert [r["x"] for r in shown.collect()][0] == "N/A"


def test_percentile_ranks_survive_another_summation_order(spark):
    rows = [(f"f{i % 40}", "TX", dt.date(2024, 1, 1), 0.1 * (i % 7) + 1e-3 * i) for i in range(4000)]
    daily = spark.createDataFrame(rows, "facility_id string, state string, month date, v double")
    # A new shuffle on every run adds the doubles of a facility in another order.
    means = daily.repartition(16, F.rand()).groupBy("facility_id", "state", "month").agg(F.avg("v").alias("avg_total_nursing_hprd"))
    assert analyses.state_percentiles(means).where("pct_rank is null").isEmpty()
