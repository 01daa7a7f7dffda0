"""Properties: results do not depend on partitioning; delivery repeats and their snapshot fix; sync reruns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from carewatch.operators import marts as M
from carewatch.operators import sync as Y
from carewatch.sources.raw import RawTables
from tests.compare import _close, _sort_key, spark_rows
from tests.test_hand_cases import table


def _same(a, b):
    ra, rb = sorted(spark_rows(a), key=_sort_key), sorted(spark_rows(b), key=_sort_key)
    assert len(ra) == len(rb) and all(_close(x, y, 1e-9, 1e-9) for x, y in zip(ra, rb))


@pytest.mark.parametrize("parts", [1, 7])
def test_marts_do_not_depend_on_partitioning(spark, small_root, parts):
    t = RawTables(spark, small_root)
    pbj, prov = t.pbj_staffing, t.provider_info
    shuffled = pbj.repartition(parts, F.rand(seed=parts))
    _same(M.staffing_ratios_monthly(pbj, prov, t.state_averages), M.staffing_ratios_monthly(shuffled, prov, t.state_averages))
    _same(M.staffing_vs_occupancy(pbj, prov), M.staffing_vs_occupancy(shuffled, prov))
    _same(M.employee_vs_contractor_monthly(pbj, prov), M.employee_vs_contractor_monthly(shuffled, prov))


LISTING = "folder_id string, run_id string, run_started_at timestamp, file_id string, name string, " \
          "mime_type string, modified_time timestamp, size bigint, md5_checksum string"


def test_nine_files_then_the_same_again(spark):
    t0 = dt.datetime(2024, 10, 1, 3)
    names = [f"file_{i}.csv" for i in range(9)]
    checkpoint = spark.createDataFrame(
        [("f", "file_0.csv", "id0", t0 - dt.timedelta(days=1), t0 - dt.timedelta(days=1), "load_dt=2024-09-30/file_0.csv")],
        "folder_id string, name string, file_id string, drive_modified_time timestamp, last_processed timestamp, "
        "last_key string",
    )
    run = spark.createDataFrame(
        [("f", "r1", t0 + dt.timedelta(hours=7), f"id{i}", n, "text/csv", t0, 10, None) for i, n in enumerate(names)],
        LISTING,
    )
    first = Y.classify_run(run, checkpoint)
    counts = {r["action"]: r["count"] for r in first.groupBy("action").count().collect()}
    assert counts == {"new_file": 8, "modified": 1}
    checkpoint = Y.update_checkpoint(checkpoint, first)
    again = Y.classify_run(run.withColumn("run_id", F.lit("r2")), checkpoint)
    assert {r["action"] for r in again.collect()} == {"unchanged"} and again.count() == 9
