"""Folder sync replay against reference SQL, run-by-run equivalence, ledgers and byte-exact landing."""

import datetime as dt
import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from carewatch.operators import sync as Y
from carewatch.plans import sync as P
from tests.compare import assert_same, duck

NAMES = ["sync_source_folder", "sync_checkpoint_state", "sync_run_summary", "file_ledger_latest"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_sync_matches_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    assert_same(getattr(P, name)(spark, root), duck(root), getattr(Y, name.upper() + "_SQL"))


def test_run_by_run_equals_replay(spark, small_root):
    listings = spark.read.parquet(os.path.join(small_root, "drive_listings.parquet"))
    runs = [r["run_id"] for r in listings.select("run_id", "run_started_at").distinct().orderBy("run_started_at", "run_id").collect()]
    checkpoint = spark.createDataFrame([], "folder_id string, name string, file_id string, drive_modified_time timestamp, "
                                           "last_processed timestamp, last_key string")
    got = []
    for run in runs:
        classified = Y.classify_run(listings.where(F.col("run_id") == run), checkpoint)
        got += [(r["run_id"], r["name"], r["action"], r["landing_key"]) for r in classified.collect()]
        checkpoint = spark.createDataFrame(Y.update_checkpoint(checkpoint, classified).collect(), checkpoint.schema)
    want = [(r["run_id"], r["name"], r["action"], r["landing_key"]) for r in Y.replay(listings).collect()]
    assert sorted(got) == sorted(want)


def test_second_pass_over_unchanged_listing_lands_nothing(spark, small_root):
    listings = spark.read.parquet(os.path.join(small_root, "drive_listings.parquet"))
    last = listings.where(F.col("run_started_at") == listings.select(F.max("run_started_at")).scalar())
    state = Y.checkpoint_state(Y.replay(listings), listings).drop("last_run")
    again = Y.classify_run(last, state)
    assert again.where(F.col("action") != "unchanged").count() == 0


def test_run_ledger_folds_events(spark):
    t = dt.datetime(2025, 1, 1, 10)
    events = spark.createDataFrame(
        [("r1", t, "RUNNING", None, None, None), ("r1", t + dt.timedelta(seconds=30), "SUCCESS", 2, ["a", "b"], None),
         ("r2", t, "RUNNING", None, None, None), ("r3", t, "RUNNING", None, None, None),
         ("r3", t + dt.timedelta(seconds=5), "FAILED", None, None, "boom")],
        Y.RUN_EVENT_SCHEMA,
    )
    got = {r["execution_id"]: r for r in Y.run_ledger(events).collect()}
    assert got["r1"]["status"] == "SUCCESS" and got["r1"]["files_processed"] == 2 and got["r1"]["start_time"] == t
    assert got["r2"]["status"] == "RUNNING" and got["r2"]["end_time"] is None
    assert got["r3"]["status"] == "FAILED" and got["r3"]["error_message"] == "boom"


def test_land_files_copies_bytes(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    blobs = [("a.csv", "load_dt=2025-01-01/a.csv", b"x,y\n1,2\n"), ("b.csv", "load_dt=2025-01-01/b.csv", b"\x00\x92z")]
    df = spark.createDataFrame([(n, k, bytearray(c)) for n, k, c in blobs], "name string, landing_key string, content binary")
    out = {r["name"]: r for r in Y.land_files(df, root).collect()}
    for n, k, c in blobs:
        with open(os.path.join(root, k), "rb") as fh:
            assert fh.read() == c
        assert out[n]["md5"] == hashlib.md5(c).hexdigest() and out[n]["bytes_written"] == len(c)


def test_checkpoint_document_holds_every_landed_name(spark, small_root):
    doc = P.sync_checkpoint_document(spark, small_root).collect()
    state = P.sync_checkpoint_state(spark, small_root).collect()
    assert len(doc) == len({r["folder_id"] for r in state})
    for d in doc:
        names = {r["name"]: r for r in state if r["folder_id"] == d["folder_id"]}
        assert set(d["files"]) == set(names)
        for name, entry in d["files"].items():
            assert entry["last_key"] == names[name]["last_key"]
            assert entry["file_id"] == names[name]["file_id"]


def test_hourly_runs_write_ledgers_and_checkpoint_like_the_replay(spark, small_root):
    listings = spark.read.parquet(os.path.join(small_root, "drive_listings.parquet"))
    runs = [r["run_id"] for r in listings.select("run_id", "run_started_at").distinct()
            .orderBy("run_started_at", "run_id").limit(6).collect()]
    state_root = tempfile.mkdtemp(prefix="sync-state-")
    got = []
    for run in runs:
        got += [(r["run_id"], r["name"], r["action"]) for r in P.sync_run(spark, listings.where(F.col("run_id") == run),
                                                                          state_root).collect()]
    subset = listings.where(F.col("run_id").isin(runs))
    want = [(r["run_id"], r["name"], r["action"]) for r in Y.replay(subset).collect()]
    assert sorted(got) == sorted(want)
    ledger = spark.read.parquet(os.path.join(state_root, "file_ledger"))
    assert ledger.count() == sum(1 for _, _, a in want if a != "unchanged")
    events = Y.run_ledger(spark.read.parquet(os.path.join(state_root, "run_events"))).collect()
    assert {r["execution_id"] for r in events} == set(runs) and {r["status"] for r in events} == {"SUCCESS"}
    stored = {(r["folder_id"], r["name"]): r["last_key"] for r in P.current_checkpoint(spark, state_root).collect()}
    replayed = {(r["folder_id"], r["name"]): r["last_key"] for r in Y.checkpoint_state(Y.replay(subset), subset).collect()}
    assert stored == replayed
