"""Analyses grouped by something other than the state, against figures worked out by hand."""

from pyspark.sql import functions as F

from carewatch.operators import analyses as A


def test_readmission_per_facility(spark):
    rows = [("A", "TX", 521, 20.0), ("A", "TX", 521, 30.0), ("A", "TX", 551, 1.5), ("B", "TX", 521, 10.0), ("B", "TX", 401, 99.0)]
    claims = spark.createDataFrame(rows, "ccn string, state string, measure_code int, adjusted_score double")
    found = {tuple(r) for r in A.readmission_rates(claims, by="ccn").collect()}
    assert found == {("A", 1, 25.0, 1.5), ("B", 1, 10.0, None)}


def test_contractor_share_per_facility(spark):
    days = spark.createDataFrame([("A", 50, 1.0), ("A", 50, 3.0), ("B", 50, 0.0), ("B", 0, 4.0)], "provnum string, mdscensus int, contracted double")
    roles = ("rndon", "rnadmin", "rn", "lpnadmin", "lpn", "cna")
    hours = {f"hrs_{r}": F.lit(4.0) for r in roles} | {f"hrs_{r}_ctr": F.col("contracted") for r in roles}
    hours |= {f"hrs_{r}_emp": 4.0 - F.col("contracted") for r in roles}
    found = {tuple(r) for r in A.contractor_share_by_role(days.withColumns(hours), by="provnum").collect()}
    assert found == {("A", 50.0, 50.0, 50.0, 1.0), ("B", 0.0, 0.0, 0.0, None)}
